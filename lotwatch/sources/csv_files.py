"""Read and write UTF-8 CSV with a header row in the dialect used by spreadsheets and pandas, preserving text exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def create_csv_reader(spark: SparkSession, multiline: bool = True) -> DataFrameReader:
    """Create a CSV reader. ``multiline`` allows line breaks in values but prevents splitting a file across tasks."""
    return spark.read.format("csv").options(
        **_CSV_OPTIONS, multiLine=multiline, positiveInf="inf", negativeInf="-inf"
    )


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a new directory of CSV part files, each with a header row."""
    df.write.options(**_CSV_OPTIONS).partitionBy(*partition_by).csv(path)
