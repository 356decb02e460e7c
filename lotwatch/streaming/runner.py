"""Helpers for reading file streams and writing their micro-batches to a table."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lotwatch.errors import Refused
from lotwatch.functions.sql import to_ddl
from lotwatch.operators.joins import union_all
from lotwatch.sources import files
from lotwatch.sources.schemas import TABLES
from lotwatch.sources.tables import get_table_path
from lotwatch.sources.versioned import VersionedTable, is_own, is_versioned
from lotwatch.sources.workspace import make_unique_path

_STATE_STORE_CONFIG_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger and compaction settings for a streaming query.

    The query reads up to ``files_per_batch`` files per micro-batch. It triggers every ``interval`` or, if that is
    unset, stops after processing the available data. The target table is compacted into one directory whenever it
    has more than ``batches_per_rewrite`` directories.
    """

    files_per_batch: int = 1000
    interval: str | None = None
    batches_per_rewrite: int = 100


def read_source_stream(
    spark: SparkSession, source: str, table_name: str, options: Pace
) -> DataFrame:
    """Stream a Parquet file, directory or versioned table using the declared schema of ``table_name``."""
    if not files.exists(spark, source):
        raise Refused(f"There is nothing to read at {source}")
    source_table = VersionedTable(spark, source)
    patterns = (
        _get_committed_file_patterns(source_table, options)
        if source_table.exists
        else [_to_stream_path(spark, source)]
    )
    reader = spark.readStream.schema(to_ddl(TABLES[table_name])).option(
        "maxFilesPerTrigger", options.files_per_batch
    )
    return union_all(reader.parquet(pattern) for pattern in patterns).selectExpr(
        *TABLES[table_name]
    )


def _to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single file path to a glob in its parent directory, since file streams monitor directories."""
    parent_dir, _, name = files.qualified(spark, path).rpartition("/")
    return (
        str(path)
        if files.is_folder(spark, path)
        else files.join(parent_dir, f"{{{name}}}")
    )


def _get_committed_file_patterns(table: VersionedTable, options: Pace) -> list[str]:
    """Return glob patterns for the files committed so far. Later commits are picked up when the query restarts."""
    if options.interval or not table.only_grew:
        raise Refused(
            f"The table at {table.path} can feed a stream only without an interval, and while it only grows"
        )
    managed_dirs = ",".join(filter(is_own, table.folders)) or "none"
    external_paths = [
        _to_stream_path(table.spark, folder)
        for folder in table.folders
        if not is_own(folder)
    ]
    return [*external_paths, files.join(table.path, f"{{{managed_dirs}}}")]


def start(writer: DataStreamWriter, target: str, options: Pace) -> StreamingQuery:
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", files.join(target, "_checkpoint"))
        .trigger(**trigger)
        .start()
    )


def start_batch_sink(
    stream_df: DataFrame,
    table: VersionedTable,
    commit_batch: Callable[[DataFrame, int], None],
    options: Pace,
) -> StreamingQuery:
    """Pass each micro-batch's updated rows to ``commit_batch``, which must commit the batch ID to ``table`` with them.

    If the query stops between that commit and Spark's own, the replayed batch is detected and not written again.
    """

    def commit_if_new(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.last_batch:
            commit_batch(batch_df, batch_id)
        else:
            # A replayed batch must still be evaluated, or a stateful query would not save its state.
            batch_df.write.format("noop").mode("append").save()

    return start(
        stream_df.writeStream.outputMode("update").foreachBatch(commit_if_new),
        table.path,
        options,
    )


def start_aggregation_upsert(
    aggregated_df: DataFrame, keys: Sequence[str], target: str, options: Pace
) -> StreamingQuery:
    """Keep the table at ``target`` in sync with a streaming aggregation by upserting the updated groups.

    Rows may arrive years late, so state is never evicted. It is stored on disk in RocksDB unless the session
    configures another state store provider.
    """
    spark = aggregated_df.sparkSession
    table = VersionedTable(spark, target).create_if_absent(aggregated_df.schema)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Rebalance to avoid writing one small file per state partition in every batch.
        table.merge(batch_df.hint("rebalance"), keys, batch_id)
        if len(table.folders) > options.batches_per_rewrite:
            table.compact()

    with _START_LOCK:
        if spark.conf.get(_STATE_STORE_CONFIG_KEY, None):
            return start_batch_sink(aggregated_df, table, upsert_batch, options)
        spark.conf.set(_STATE_STORE_CONFIG_KEY, _ROCKSDB_PROVIDER)
        try:
            return start_batch_sink(aggregated_df, table, upsert_batch, options)
        finally:
            spark.conf.unset(_STATE_STORE_CONFIG_KEY)


def run_backfill(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    start_query: Callable[[SparkSession, str, str], StreamingQuery],
) -> str:
    """Run a streaming query over an entire source table and return the new target directory it wrote to."""
    source = get_table_path(spark, data_dir, table_name)
    target = make_unique_path(spark, f"stream-{table_name}")
    if (
        is_versioned(spark, source)
        and not (source_table := VersionedTable(spark, source)).only_grew
    ):
        # The table's files also contain superseded rows, so stream from a copy of its current snapshot.
        source = make_unique_path(spark, table_name)
        source_table.read().write.parquet(source)
    start_query(spark, source, target).awaitTermination()
    return target
