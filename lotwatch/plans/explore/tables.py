"""Profile the size, date range and lot key format of the source tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from lotwatch.functions.parsing import parse_date
from lotwatch.functions.sql import literal, to_aliased_columns, quoted
from lotwatch.operators.joins import union_all
from lotwatch.plans.explore import lot_keys
from lotwatch.plans.ingest.observations import observation_summary
from lotwatch.session import run_in_parallel
from lotwatch.sources.literals import create_empty_df
from lotwatch.sources.reports import ReportWriter, utc_now
from lotwatch.sources.tables import read_table, get_table_bytes, list_table_names
from lotwatch.sources.workspace import checkpointed

log = logging.getLogger(__name__)
T = TypeVar("T")

FEATURE_SOURCES = (
    "harvest_records",
    "vegetation_indices",
    "radar_readings",
    "lot_climate",
    "enso_indices",
)
# Date columns are detected by substring, lot key columns by exact name.
DATE_COLUMN_HINTS = ("fecha", "date", "inicio", "cierre")
LOT_KEY_CANDIDATES = ("lote", "cod_cg", "lot_id")


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """Compute a one-row profile in a single scan: size, range of the first date column, format of the first lot key."""
    dtypes = dict(df.dtypes)
    date_column = next(
        (
            column
            for column in dtypes
            if any(hint in column.lower() for hint in DATE_COLUMN_HINTS)
        ),
        None,
    )
    key_column = next(
        (column for column in dtypes if column in LOT_KEY_CANDIDATES), None
    )
    null_string = "CAST(NULL AS STRING)"
    if date_column and dtypes[date_column].startswith(("date", "timestamp")):
        date_expr = f"date({quoted(date_column)})"
    else:
        date_expr = parse_date(
            f"string({quoted(date_column)})" if date_column else null_string
        )
    key_expr = f"trim(string({quoted(key_column)}))" if key_column else null_string
    agg_exprs = {
        "table_name": literal(name),
        "n_columns": str(len(dtypes)),
        "n_rows": "count(*)",
        "date_column": literal(date_column) if date_column else null_string,
        "date_min": f"min({date_expr})",
        "date_max": f"max({date_expr})",
        "key_column": literal(key_column) if key_column else null_string,
        "distinct_lots": (
            f"count(DISTINCT {key_expr})" if key_column else "CAST(NULL AS BIGINT)"
        ),
        "key_len_min": f"min(length({key_expr}))",
        "key_len_max": f"max(length({key_expr}))",
    }
    return df.agg(*to_aliased_columns(agg_exprs))


def explore_sources(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = FEATURE_SOURCES,
    output_dir: str | None = None,
) -> DataFrame:
    """Profile ``tables``, and write a catalogue of ``data_dir`` along with the lot key and observation reports.

    Missing or unreadable tables are recorded in the catalogue and skipped; the rest are still profiled.
    """
    writer = ReportWriter(spark, "explore", output_dir)
    errors: dict[str, str] = {}

    def run_tasks(tasks: dict[str, Callable[[], T]]) -> dict[str, T]:
        def try_run_task(name: str) -> T | None:
            try:
                return tasks[name]()
            except (PySparkException, Py4JJavaError) as error:
                log.warning("Skipping %s: %s", name, error)
                errors[name] = str(error).splitlines()[0]
                return None

        results = run_in_parallel(
            spark, [partial(try_run_task, name) for name in tasks]
        )
        return {
            name: result for name, result in zip(tasks, results) if name not in errors
        }

    existing_tables = list_table_names(spark, data_dir)
    errors.update(
        {
            name: "no such table"
            for name in [*tables, *lot_keys.LOT_COLUMNS]
            if name not in existing_tables
        }
    )
    source_dfs = run_tasks(
        {
            name: partial(read_table, spark, data_dir, name, declared=False)
            for name in existing_tables
        }
    )

    keyed_tables = [name for name in lot_keys.LOT_COLUMNS if name in source_dfs]
    report_dfs = (
        {
            "source_key_samples": lot_keys.source_key_samples(
                spark, data_dir, keyed_tables
            )
        }
        if keyed_tables
        else {}
    )
    if lot_keys.SAMPLES_TABLE in source_dfs:
        report_dfs["observation_summary"] = observation_summary(spark, data_dir)
        report_dfs["mill_lot_counts"] = lot_keys.mill_lot_counts(spark, data_dir)
        if len(keyed_tables) > 1:
            report_dfs["lot_key_cross_match"] = lot_keys.lot_key_cross_match(
                spark, data_dir, keyed_tables
            )
    task_results = run_tasks(
        {name: partial(writer.csv, name, df) for name, df in report_dfs.items()}
        | {
            name: partial(checkpointed, profile_table(name, source_dfs[name]))
            for name in tables
            if name in source_dfs
        }
    )

    empty_profile = profile_table("", create_empty_df(spark, "lote string")).limit(0)
    profiles = union_all(
        [
            empty_profile,
            *(task_results[name] for name in tables if name in task_results),
        ]
    )
    writer.csv("profiles", profiles.coalesce(1))
    catalogue = {
        name: {
            "bytes": get_table_bytes(spark, data_dir, name),
            "columns": dict(df.dtypes),
        }
        for name, df in source_dfs.items()
    }
    writer.json(
        "catalogue",
        {"created_at_utc": utc_now(), "tables": catalogue, "problems": errors},
    )
    return profiles
