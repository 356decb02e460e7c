"""Register the source tables and observation views in a catalog so analysts can query them in SQL."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from lotwatch.plans.ingest.observations import VIEWS
from lotwatch.session import create_isolated_session
from lotwatch.sources import files
from lotwatch.sources.catalog import Catalog
from lotwatch.sources.reports import ReportWriter, utc_now
from lotwatch.sources.tables import list_table_names, get_table_path

OBSERVATIONS_TABLE = "field_samples"
SOURCE_TABLES = (
    OBSERVATIONS_TABLE,
    "enso_forecasts",
    "enso_indices",
    "lot_climate",
    "harvest_records",
    "lot_shapes",
    "vegetation_indices",
    "radar_readings",
)


def register_sources(catalog: Catalog, locations: Mapping[str, str]) -> dict[str, str]:
    """Register the tables, plus both views if the observations table exists. Return the errors for skipped tables."""
    errors = catalog.publish(locations)
    if catalog.exists(OBSERVATIONS_TABLE):
        for name, condition in VIEWS.items():
            catalog.publish_view(name, OBSERVATIONS_TABLE, condition)
    return errors


def register_folder(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = SOURCE_TABLES,
    database: str | None = None,
    output_dir: str | None = None,
) -> Catalog:
    """Register tables from ``data_dir`` and write a catalog report. The default database name uses the path's hash."""
    path_hash = hashlib.sha256(files.qualified(spark, data_dir).encode()).hexdigest()[
        :8
    ]
    catalog = Catalog(spark, database or f"sources_{path_hash}")
    existing_tables = list_table_names(spark, data_dir)
    locations = {
        name: (
            get_table_path(spark, data_dir, name)
            if name in existing_tables
            else files.join(data_dir, f"{name}.parquet")
        )
        for name in names
    }
    errors = register_sources(catalog, locations)
    report = {
        "created_at_utc": utc_now(),
        "database": catalog.database,
        "relations": catalog.names(),
    }
    ReportWriter(spark, "catalog", output_dir).json(
        "catalog", {**report, "problems": errors}
    )
    return catalog


def query_sources(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run a SQL query that can reference the source tables and observation views by unqualified name."""
    session = create_isolated_session(spark)
    session.catalog.setCurrentDatabase(register_folder(session, data_dir).database)
    return session.sql(statement)


def source_catalog(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Register the sources and both observation views, and list their columns with row counts, nulls and sizes."""
    return register_folder(spark, data_dir, **options).columns()
