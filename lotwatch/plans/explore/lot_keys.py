"""Check that the lot join keys are consistent across source tables."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from lotwatch.functions.sql import to_aliased_columns
from lotwatch.operators.key_sets import (
    approx_key_set_overlap,
    key_overlap,
    distinct_sketch_sql,
    first_keys,
    extract_keys,
)
from lotwatch.sources.tables import read_table

SAMPLES_TABLE = "field_samples"
# The lot key column in each source table.
LOT_COLUMNS = {
    SAMPLES_TABLE: "lote",
    "harvest_records": "lote",
    "vegetation_indices": "lote",
    "radar_readings": "lote",
    "lot_climate": "cod_cg",
}


def _read_key_sets(
    spark: SparkSession, data_dir: str, tables: Collection[str]
) -> dict[str, DataFrame]:
    return {
        name: extract_keys(read_table(spark, data_dir, name), [LOT_COLUMNS[name]])
        for name in tables
    }


def source_key_samples(
    spark: SparkSession, data_dir: str, tables: Collection[str] = tuple(LOT_COLUMNS)
) -> DataFrame:
    """Return the first 20 lot keys per source, and the first 20 composite (farm, lot) keys in the observations."""
    key_sets = _read_key_sets(spark, data_dir, tables)
    if SAMPLES_TABLE in tables:
        key_sets[f"{SAMPLES_TABLE}_combined"] = extract_keys(
            read_table(spark, data_dir, SAMPLES_TABLE), ["codigo_finca", "lote"]
        )
    return first_keys(key_sets).withColumnRenamed("key", "lot_key")


def lot_key_cross_match(
    spark: SparkSession, data_dir: str, tables: Collection[str] = tuple(LOT_COLUMNS)
) -> DataFrame:
    """Count matched and unmatched lot keys between the observations and each other source."""
    key_sets = _read_key_sets(spark, data_dir, tables)
    return key_overlap(key_sets.pop(SAMPLES_TABLE), key_sets).selectExpr(
        "name AS table_name",
        "base_keys AS sample_lots",
        "other_keys AS other_lots",
        "shared_keys AS exact_matches",
        "base_keys - shared_keys AS sample_only",
        "other_keys - shared_keys AS other_only",
    )


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``lot_key_cross_match`` to within a few percent, with one scan per source and no key shuffle."""
    key_sets = _read_key_sets(spark, data_dir, LOT_COLUMNS)
    return approx_key_set_overlap(key_sets.pop(SAMPLES_TABLE), key_sets).toDF(
        "table_name", "n_rows", "sample_lots", "other_lots", "shared_lots"
    )


def mill_lot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations, distinct lots and distinct farms per mill."""
    agg_exprs = {
        "n_rows": "count(*)",
        "distinct_lots": "count(DISTINCT lote)",
        "distinct_farms": "count(DISTINCT codigo_finca)",
    }
    return (
        read_table(spark, data_dir, SAMPLES_TABLE)
        .groupBy("ingenio")
        .agg(*to_aliased_columns(agg_exprs))
    )


def approx_mill_lot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``mill_lot_counts``, using theta sketches to estimate distinct counts to within a few percent."""
    agg_exprs = {
        "n_rows": "count(*)",
        "distinct_lots": f"theta_sketch_estimate({distinct_sketch_sql('lote')})",
        "distinct_farms": f"theta_sketch_estimate({distinct_sketch_sql('codigo_finca')})",
    }
    return (
        read_table(spark, data_dir, SAMPLES_TABLE)
        .groupBy("ingenio")
        .agg(*to_aliased_columns(agg_exprs))
    )
