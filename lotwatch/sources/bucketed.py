"""Parquet directories with matching bucketing and sort order, which Spark can join without a shuffle.

Spark gets bucketing metadata only from the catalog, so a table is registered temporarily for each read or write.
The table is external, so dropping it does not delete the files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lotwatch.functions.sql import literal, quoted
from lotwatch.sources import files


@dataclass(frozen=True)
class BucketSpec:
    """Rows are hashed into ``count`` buckets by ``key`` and sorted within each bucket by ``key`` and ``then_by``."""

    count: int
    key: str
    then_by: Sequence[str] = ()

    def write(self, df: DataFrame, path: str, is_partitioned: bool = False) -> None:
        """Write a new directory with one file per bucket. A join of such directories is already partitioned."""
        df = df if is_partitioned else df.repartition(self.count, self.key)
        writer = df.write.bucketBy(self.count, self.key).sortBy(self.key, *self.then_by)
        with _temp_table_name(df.sparkSession) as name:
            writer.saveAsTable(
                name, "parquet", path=files.qualified(df.sparkSession, path)
            )

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        sort_columns = ", ".join(map(quoted, [self.key, *self.then_by]))
        with _temp_table_name(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet CLUSTERED BY ({quoted(self.key)})"
                f" SORTED BY ({sort_columns}) INTO {self.count:d} BUCKETS LOCATION {literal(files.qualified(spark, path))}"
            )
            return spark.table(name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"lotwatch_buckets_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
