"""The folder of reports that one run of a job leaves behind."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from datetime import datetime, timezone
from functools import partial, wraps
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lotwatch.errors import Refused
from lotwatch.session import run_in_parallel
from lotwatch.sources import files
from lotwatch.sources.csv_files import write_csv
from lotwatch.sources.literals import create_empty_df
from lotwatch.sources.workspace import make_unique_path

log = logging.getLogger(__name__)

Job = Callable[..., DataFrame]


def utc_now() -> str:
    return datetime.now(timezone.utc).isoformat()


def collect_records(summary: DataFrame) -> list[dict[str, Any]]:
    """The rows of a summary whose size does not grow with the data, for a JSON report."""
    return [row.asDict(recursive=True) for row in summary.collect()]


class ReportWriter:
    """A new time-stamped folder below ``output_dir``, or in the shared folder. No run overwrites another."""

    def __init__(self, spark: SparkSession, job: str, output_dir: str | None = None):
        self.spark = spark
        self.folder = make_unique_path(spark, job, output_dir)
        log.info("Writing the reports of %s to %s", job, self.folder)

    @property
    def run_name(self) -> str:
        return self.folder.rpartition("/")[2]

    def path(self, name: str) -> str:
        return files.join(self.folder, name)

    def json(self, name: str, payload: Any) -> None:
        files.write_json(self.spark, self.path(f"{name}.json"), payload)

    def csv(self, name: str, frame: DataFrame) -> None:
        write_csv(frame, self.path(f"{name}.csv"))

    def csv_all(self, frames: Mapping[str, DataFrame]) -> None:
        run_in_parallel(
            self.spark,
            [partial(self.csv, name, frame) for name, frame in frames.items()],
        )

    def parquet(self, name: str, frame: DataFrame) -> DataFrame:
        """Write ``frame`` and return it as read back."""
        path = self.path(f"{name}.parquet")
        frame.write.parquet(path)
        return self.spark.read.schema(frame.schema).parquet(path)


def return_empty_if_refused(schema: str) -> Callable[[Job], Job]:
    """Let a job answer a refusal with a warning, a report of the reason, and no rows of ``schema``."""

    def decorate(job: Job) -> Job:
        @wraps(job)
        def run(spark: SparkSession, *args, **options) -> DataFrame:
            try:
                return job(spark, *args, **options)
            except Refused as reason:
                log.warning("%s was refused: %s", job.__name__, reason)
                refusal = {
                    "created_at_utc": utc_now(),
                    "job": job.__name__,
                    "reason": str(reason),
                }
                ReportWriter(spark, "refused", options.get("output_dir")).json(
                    "refusal", refusal
                )
                return create_empty_df(spark, schema)

        return run

    return decorate
