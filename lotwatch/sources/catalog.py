"""Register and look up tables and views in a database of the session's Spark catalog.

Tables are external, so their files are never copied or modified. With a metastore, entries persist across sessions.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from lotwatch.errors import Refused
from lotwatch.functions.sql import literal, quoted
from lotwatch.operators.joins import union_all
from lotwatch.session import run_in_parallel
from lotwatch.sources import files
from lotwatch.sources.literals import create_empty_df
from lotwatch.sources.versioned import VersionedTable, is_versioned
from lotwatch.sources.workspace import make_unique_path

log = logging.getLogger(__name__)

COLUMN_LISTING_SCHEMA = (
    "relation_name string, kind string, column_name string, position int, data_type string, n_rows bigint,"
    " n_nulls bigint, size_bytes bigint"
)
# A versioned table spans several directories, so it is registered as a view. These properties hold its path and size.
_LOADED_FROM = "lotwatch.loaded_from"
_LOADED_BYTES = "lotwatch.loaded_bytes"


class Relation(NamedTuple):
    """``kind`` is 'table' or 'view', ``columns`` maps names to types in schema order, and views have no size."""

    name: str
    kind: str
    columns: Mapping[str, str]
    size_bytes: int | None


class Catalog:
    """Manages the tables and views in ``database``, creating the database if it does not exist."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.database = database
        location = make_unique_path(spark, "database")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {literal(location)}"
        )

    def qualified(self, name: str) -> str:
        return f"{quoted(self.database)}.{quoted(name)}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def names(self) -> list[str]:
        tables = self.spark.sql(f"SHOW TABLES IN {quoted(self.database)}").collect()
        return sorted(row.tableName for row in tables if not row.isTemporary)

    def publish(self, locations: Mapping[str, str]) -> dict[str, str]:
        """Register each Parquet file, directory or versioned table under its name, replacing any existing entry.

        Return an error message for each missing or unreadable table. The remaining tables are still registered.
        """

        def try_publish(name: str) -> str | None:
            try:
                return self._publish(name, str(locations[name]))
            except (Refused, PySparkException, Py4JJavaError) as error:
                log.warning("Table %s is not published: %s", name, error)
                return str(error).splitlines()[0]

        error_messages = run_in_parallel(
            self.spark, [partial(try_publish, name) for name in locations]
        )
        return {
            name: message for name, message in zip(locations, error_messages) if message
        }

    def publish_view(self, name: str, table: str, condition: str) -> None:
        """Create a view of ``table`` filtered by ``condition``. It is not materialized, so it reflects table changes."""
        query = f"SELECT * FROM {self.qualified(table)} WHERE {condition}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def refresh(self) -> None:
        """Pick up files and commits added by other jobs, and recompute table statistics."""
        for name in self.names():
            entry = self._entry(name)
            if source := entry.get("table_properties", {}).get(_LOADED_FROM):
                self._publish(name, source)
            elif entry["type"] != "VIEW":
                self._measure(name)

    def relation(self, name: str) -> Relation:
        """Return the catalog metadata for a table or view without scanning its rows."""
        if not self.exists(name):
            raise Refused(f"The catalog {self.database} has no table {name}")
        entry = self._entry(name)
        columns = dict(self.spark.table(self.qualified(name)).dtypes)
        if n_bytes := entry.get("table_properties", {}).get(_LOADED_BYTES):
            return Relation(name, "table", columns, int(n_bytes))
        if entry["type"] == "VIEW":
            return Relation(name, "view", columns, None)
        size_match = re.search(r"\d+", str(entry.get("statistics")))
        return Relation(name, "table", columns, size_match and int(size_match[0]))

    def columns(self) -> DataFrame:
        """List all table and view columns as ``COLUMN_LISTING_SCHEMA``, counting rows and nulls in one scan per relation."""
        listings = run_in_parallel(
            self.spark, [partial(self._listing, name) for name in self.names()]
        )
        return union_all(
            [create_empty_df(self.spark, COLUMN_LISTING_SCHEMA), *listings]
        )

    def _listing(self, name: str) -> DataFrame:
        relation = self.relation(name)
        column_structs = ", ".join(
            f"struct({literal(column)} AS column_name, {position} AS position, {literal(dtype)} AS data_type,"
            f" count(*) AS n_rows, count(*) - count({quoted(column)}) AS n_nulls)"
            for position, (column, dtype) in enumerate(
                relation.columns.items(), start=1
            )
        )
        size = "NULL" if relation.size_bytes is None else relation.size_bytes
        stats_df = self.spark.table(self.qualified(name)).selectExpr(
            f"array({column_structs}) AS columns"
        )
        return stats_df.selectExpr(
            f"{literal(name)} AS relation_name",
            f"{literal(relation.kind)} AS kind",
            "inline(columns)",
            f"bigint({size}) AS size_bytes",
        )

    def _entry(self, name: str) -> dict:
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.qualified(name)} AS JSON").first()[
                0
            ]
        )

    def _publish(self, name: str, location: str) -> None:
        spark, table = self.spark, self.qualified(name)
        if not files.exists(spark, location):
            raise Refused(f"There is no table at {location}")
        location = files.qualified(spark, location)
        existing_type = self._entry(name)["type"] if self.exists(name) else None
        if existing_type == "MANAGED":
            raise Refused(
                f"{name} is a managed table, whose files would be lost if it were replaced"
            )
        if is_versioned(spark, location):
            versioned_table = VersionedTable(spark, location)
            n_bytes = sum(
                files.get_total_bytes(spark, versioned_table.location(folder))
                for folder in versioned_table.folders
            )
            properties = f"'{_LOADED_FROM}' = {literal(location)}, '{_LOADED_BYTES}' = '{n_bytes}'"
            if existing_type == "EXTERNAL":
                spark.sql(f"DROP TABLE {table}")
            spark.sql(
                f"CREATE OR REPLACE VIEW {table} TBLPROPERTIES ({properties}) AS {_build_snapshot_query(versioned_table)}"
            )
            return
        schema = spark.read.parquet(location).schema
        if existing_type:
            spark.sql(f"DROP {'VIEW' if existing_type == 'VIEW' else 'TABLE'} {table}")
        # Spark discovers a directory's partition columns only when no schema is specified.
        spark.catalog.createTable(
            table,
            location,
            "parquet",
            None if files.is_folder(spark, location) else schema,
        )
        self._measure(name)

    def _measure(self, name: str) -> None:
        if self._entry(name).get("partition_columns"):
            self.spark.catalog.recoverPartitions(self.qualified(name))
        self.spark.sql(
            f"ANALYZE TABLE {self.qualified(name)} COMPUTE STATISTICS NOSCAN"
        )
        self.spark.catalog.refreshTable(self.qualified(name))


def _build_snapshot_query(table: VersionedTable) -> str:
    """Build a SQL query equivalent to ``table.read()``."""
    dtypes = {
        quoted(field.name): field.dataType.simpleString() for field in table.schema
    }
    if not table.folders:
        return f"SELECT {', '.join(f'CAST(NULL AS {dtype}) AS {name}' for name, dtype in dtypes.items())} WHERE false"
    cast_exprs = ", ".join(
        f"CAST({name} AS {dtype}) AS {name}" for name, dtype in dtypes.items()
    )
    union_query = " UNION ALL ".join(
        f"SELECT {cast_exprs}, {max(batch_number, 0)} AS _batch FROM parquet.{quoted(table.location(folder))}"
        for batch_number, folder in enumerate(
            table.folders, start=table.n_merges + 1 - len(table.folders)
        )
    )
    rank_expr = (
        f"rank() OVER (PARTITION BY {', '.join(map(quoted, table.keys))} ORDER BY _batch DESC)"
        if table.keys
        else 1
    )
    return f"SELECT {', '.join(dtypes)} FROM (SELECT *, {rank_expr} AS _age FROM ({union_query})) WHERE _age = 1"
