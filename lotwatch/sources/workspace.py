"""The shared working folder, named by ``spark.checkpoint.dir``, and checkpoints in it.

Whatever a job keeps between its steps lies there, so the loss of an executor loses no result.
"""

from __future__ import annotations

import gc
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from lotwatch.sources import files

_SETUP_LOCK = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. If none is configured, only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    with _SETUP_LOCK:
        active_dir = sc.getCheckpointDir()
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
        if not checkpoint_dir:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="lotwatch-")
        if not active_dir:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def make_unique_path(
    spark: SparkSession, prefix: str, parent_dir: str | None = None
) -> str:
    """Return a unique path under ``parent_dir`` if given, otherwise under the checkpoint directory."""
    name = f"{prefix}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    return files.join(
        parent_dir or files.join(get_checkpoint_dir(spark), "lotwatch"), name
    )


def checkpointed(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to avoid recomputing a result that is read multiple times."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def trigger_shuffle_cleanup(spark: SparkSession) -> None:
    """Force garbage collection, since Spark only removes the shuffle files of unreferenced DataFrames after a GC."""
    gc.collect()
    spark._jvm.System.gc()


@contextmanager
def temporary_checkpoints(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a variant of ``checkpointed`` whose files are deleted on exit, for micro-batches of long-running streams."""
    temp_dir = make_unique_path(spark, "batch")

    def checkpoint(frame: DataFrame) -> DataFrame:
        path = files.join(temp_dir, uuid.uuid4().hex)
        frame.write.parquet(path)
        return frame.sparkSession.read.schema(frame.schema).parquet(path)

    try:
        yield checkpoint
    finally:
        fs, hadoop_path = files.resolve_hadoop_path(spark, temp_dir)
        fs.delete(hadoop_path, True)
