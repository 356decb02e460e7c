"""Load the map extract into the slim lot-year shape table, omitting the large polygon geometries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwatch.errors import Refused
from lotwatch.functions.numbers import nan_as_null
from lotwatch.functions.sql import to_ddl, to_aliased_columns
from lotwatch.sources.reports import ReportWriter, return_empty_if_refused, utc_now
from lotwatch.sources.schemas import PLACEHOLDER_LOT_KEY, SLIM_SHAPES
from lotwatch.sources.tables import read_table
from lotwatch.sources.versioned import VersionedTable

HAS_LOT_KEY = f"(environmental_lot_key <> '{PLACEHOLDER_LOT_KEY}')"


def clean_shapes(extract: DataFrame) -> DataFrame:
    """Drop null and placeholder lot keys, cast to ``SLIM_SHAPES`` and replace empty strings and NaN with null."""
    null_normalizers = {
        "string": lambda expr: f"nullif({expr}, '')",
        "double": nan_as_null,
    }
    column_exprs = {
        name: null_normalizers.get(dtype, str)(f"CAST({name} AS {dtype})")
        for name, dtype in SLIM_SHAPES.items()
    }
    return extract.filter(HAS_LOT_KEY).select(*to_aliased_columns(column_exprs))


def check_shapes(extract: DataFrame) -> DataFrame:
    """Return one row with dropped and kept row counts, and whether the kept lot-year keys are complete and unique."""
    has_complete_key = "shape_year IS NOT NULL AND environmental_lot_key <> ''"

    def count_rows_where(condition: str) -> str:
        return f"coalesce(sum(if({condition}, count, 0)), 0)"

    agg_exprs = {
        "source_rows": count_rows_where("true"),
        "dropped_rows": count_rows_where(f"{HAS_LOT_KEY} IS NOT TRUE"),
        "kept_rows": count_rows_where(HAS_LOT_KEY),
        "distinct_lots": f"count(DISTINCT if({HAS_LOT_KEY}, nullif(environmental_lot_key, ''), NULL))",
        "year_min": f"min(if({HAS_LOT_KEY}, shape_year, NULL))",
        "year_max": f"max(if({HAS_LOT_KEY}, shape_year, NULL))",
        "incomplete_rows": count_rows_where(
            f"{HAS_LOT_KEY} AND NOT ({has_complete_key})"
        ),
        "repeated_keys": f"count_if({HAS_LOT_KEY} AND {has_complete_key} AND count > 1)",
    }
    summary = (
        extract.groupBy("environmental_lot_key", "shape_year")
        .count()
        .agg(*to_aliased_columns(agg_exprs))
    )
    return summary.selectExpr(
        "*", "incomplete_rows = 0 AND repeated_keys = 0 AS loadable"
    )


def replace_shapes(extract: DataFrame, table: VersionedTable) -> DataFrame:
    """Overwrite ``table`` with the cleaned ``extract`` and return the row count, lot count and year range written.

    Raise ``Refused`` and leave the table unchanged if the extract has incomplete or duplicate keys.
    """
    validation = check_shapes(extract).first()
    if not validation.loadable:
        raise Refused(
            f"The map extract has {validation.incomplete_rows} rows without a year or lot key, "
            f"and {validation.repeated_keys} lot-years on more than one row"
        )
    table.replace(clean_shapes(extract))
    return check_shapes(table.read()).selectExpr(
        "source_rows AS n_rows", "distinct_lots", "year_min", "year_max"
    )


def shape_load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the map extract as a dry run of ``load_lot_shapes``."""
    return check_shapes(read_table(spark, data_dir, "lot_shapes"))


@return_empty_if_refused(to_ddl(SLIM_SHAPES))
def load_lot_shapes(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the map extract from ``data_dir`` into ``target``, write a load report and return the loaded rows."""
    reports = ReportWriter(spark, "load-shapes", output_dir)
    table = VersionedTable(spark, target or reports.path("lot_shapes"))
    load_stats = replace_shapes(read_table(spark, data_dir, "lot_shapes"), table)
    reports.json(
        "load",
        {
            "created_at_utc": utc_now(),
            "table": table.path,
            **load_stats.first().asDict(),
        },
    )
    return table.read()
