"""Training dataset export: round trips through storage formats and file fingerprinting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.operators.joins import union_all
from lotwatch.session import run_in_parallel
from lotwatch.sources.datasets import read_dataset
from lotwatch.sources.identity import fingerprint
from lotwatch.sources.reports import ReportWriter, utc_now
from lotwatch.sources.tables import read_table, get_table_path


def read_dataset_formats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the training rows as Parquet part files and CSV, then read both back as a training run would."""
    df = read_table(spark, data_dir, "training_rows")
    if len(df.inputFiles()) == 1:
        df = df.repartition(max(2, spark.sparkContext.defaultParallelism), "record_id")
    writer = ReportWriter(spark, "dataset-export", output_dir)
    paths = {"parquet": writer.path("parts"), "csv": writer.path("rows.csv")}
    run_in_parallel(
        spark,
        [lambda: df.write.parquet(paths["parquet"]), lambda: writer.csv("rows", df)],
    )
    return union_all(
        read_dataset(spark, path, df.schema).select(
            F.lit(file_format).alias("stored_as"), "*"
        )
        for file_format, path in paths.items()
    )


def dataset_identity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the size and SHA-256 of each training data file and of the whole dataset, and write a manifest."""
    identity = fingerprint(spark, get_table_path(spark, data_dir, "training_rows"))
    writer = ReportWriter(spark, "dataset-identity", output_dir)
    writer.json(
        "run_manifest", {"created_at_utc": utc_now(), "dataset": identity.summary}
    )
    summary_types = {
        "n_parts": "bigint",
        "total_bytes": "bigint",
        "dataset_sha256": "string",
    }
    return identity.files.withColumns(
        {
            name: F.lit(identity.summary[name]).cast(dtype)
            for name, dtype in summary_types.items()
        }
    )
