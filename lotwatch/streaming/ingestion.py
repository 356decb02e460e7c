"""Streaming ingestion of uploaded observation lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lotwatch.functions.sql import to_ddl
from lotwatch.operators.constraints import get_latest_per_key
from lotwatch.plans.ingest.uploads import (
    LINE_ID_COLUMNS,
    RECENCY_ORDER,
    split_valid_invalid_lines,
)
from lotwatch.sources import files
from lotwatch.sources.schemas import FIELD_SAMPLES
from lotwatch.sources.versioned import VersionedTable
from lotwatch.sources.workspace import temporary_checkpoints
from lotwatch.streaming.runner import (
    Pace,
    read_source_stream,
    run_backfill,
    start_batch_sink,
)

QUARANTINE_TABLE = "quarantined_lines"


def start_upload_ingest(
    spark: SparkSession, source: str, target: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Append each micro-batch's latest valid line per record to ``target``, for ``read_ingested_records`` to read.

    Lines that fail type validation are written, with their rule violations, to ``QUARANTINE_TABLE`` under ``target``.
    Appending a batch reads no existing rows, and the wide rows are not duplicated in a state store.
    """
    column_types = {
        **dict.fromkeys([*LINE_ID_COLUMNS, "n_lines"], "bigint"),
        **FIELD_SAMPLES,
    }
    table = VersionedTable(spark, target).create_if_absent(to_ddl(column_types))
    quarantine = VersionedTable(spark, files.join(target, QUARANTINE_TABLE))

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_checkpoints(spark) as checkpoint:
            valid_df, invalid_df = split_valid_invalid_lines(batch_df, checkpoint)
            if batch_id > quarantine.last_batch:
                quarantine.append(invalid_df, batch_id)
            table.append(
                _get_latest_records(valid_df.selectExpr("*", "1L AS n_lines")), batch_id
            )
        if len(table.folders) > pace.batches_per_rewrite:
            table.replace(_get_latest_records(table.read()))

    return start_batch_sink(
        read_source_stream(spark, source, "sample_uploads", pace),
        table,
        commit_batch,
        pace,
    )


def read_ingested_records(spark: SparkSession, target: str) -> DataFrame:
    """Return the latest valid line ingested for each record, with its count of valid lines in ``n_lines``."""
    return _get_latest_records(VersionedTable(spark, target).read())


def _get_latest_records(lines_df: DataFrame) -> DataFrame:
    return get_latest_per_key(lines_df, "record_id", RECENCY_ORDER, totals=["n_lines"])


def stream_upload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``start_upload_ingest`` over all uploaded lines and return the main columns of each record."""
    records_df = read_ingested_records(
        spark, run_backfill(spark, data_dir, "sample_uploads", start_upload_ingest)
    )
    return records_df.select(
        "record_id",
        *LINE_ID_COLUMNS,
        "n_lines",
        "environmental_lot_key",
        "fecha",
        "ninfas_tallo",
        "ingested_at_utc",
        "flag_ninfas_posible_error_muestreo",
        "flag_duplicado_exacto",
    )
