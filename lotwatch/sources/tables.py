"""Locate, read and validate the source tables in a data directory.

A table called ``name`` is stored either as ``name.parquet`` (a single file or a directory of part files) or as a
versioned table written by the loaders to the directory ``name``. If both exist, the versioned table takes precedence.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lotwatch.errors import Refused
from lotwatch.functions.sql import to_ddl
from lotwatch.session import run_in_parallel
from lotwatch.sources import files
from lotwatch.sources.schemas import TABLES
from lotwatch.sources.versioned import VersionedTable, is_versioned


def get_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a table's path, or raise ``Refused`` if it is missing. Shared by batch, streaming and training jobs."""
    versioned_path = files.join(data_dir, name)
    parquet_path = files.join(data_dir, f"{name}.parquet")
    if is_versioned(spark, versioned_path):
        return versioned_path
    if not files.exists(spark, parquet_path):
        raise Refused(f"{data_dir} lacks the table {name}")
    return parquet_path


def read_table(
    spark: SparkSession, data_dir: str, name: str, declared: bool = True
) -> DataFrame:
    """Read a source table with its declared schema, or infer the schema from its files if ``declared=False``."""
    path = get_table_path(spark, data_dir, name)
    if not path.endswith(".parquet"):
        return VersionedTable(spark, path).read()
    if not declared:
        return spark.read.parquet(path)
    df = spark.read.schema(to_ddl(TABLES[name])).parquet(path)
    # Restore the declared column order, since Spark moves partition columns to the end.
    return df.selectExpr(*TABLES[name]) if files.is_folder(spark, path) else df


def list_table_names(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the sorted names of the tables in ``data_dir``."""
    return sorted(
        {
            name.removesuffix(".parquet")
            for name in files.list_names(spark, data_dir)
            if name.endswith(".parquet")
            or is_versioned(spark, files.join(data_dir, name))
        }
    )


def get_table_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return a table's size in bytes, including earlier versions."""
    return files.get_total_bytes(spark, get_table_path(spark, data_dir, name))


def require_tables(
    spark: SparkSession, data_dir: str, columns_by_table: Mapping[str, Iterable[str]]
) -> None:
    """Raise ``Refused`` if a table or column is missing. A declared schema would silently read a missing column as null."""
    if missing_tables := sorted(
        set(columns_by_table) - set(list_table_names(spark, data_dir))
    ):
        raise Refused(f"{data_dir} lacks the tables {missing_tables}")
    dfs = run_in_parallel(
        spark,
        [
            partial(read_table, spark, data_dir, name, declared=False)
            for name in columns_by_table
        ],
    )
    for (name, required_columns), df in zip(columns_by_table.items(), dfs):
        if missing_columns := sorted(set(required_columns) - set(df.columns)):
            raise Refused(f"Table {name} lacks the columns {missing_columns}")
