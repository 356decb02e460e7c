"""Versioned Parquet tables with atomic commits.

Each change is written to a new folder of plain Parquet files. A numbered manifest, written last, lists the folders
that make up the table, so readers see the previous snapshot until the commit completes and an interrupted job leaves
the table unchanged. Where renames are atomic, as on HDFS, two writers starting from the same version cannot both
commit; on object stores, use one writer per table at a time. Files are never deleted.

Upserts are merge-on-read: a merge writes only the incoming rows with a batch number, and reads keep the latest batch
for each key.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotwatch.errors import Refused
from lotwatch.functions.sql import quoted
from lotwatch.operators.joins import union_all
from lotwatch.sources import files
from lotwatch.sources.literals import create_empty_df

BATCH, FILE = "_batch", "_file"
_COMMITS, _DATA = "_commits", "data/"


def is_versioned(spark: SparkSession, path: str) -> bool:
    return files.exists(spark, files.join(path, _COMMITS))


def is_own(folder: str) -> bool:
    """Return whether ``folder`` is managed under the table path, rather than an absolute path to external Parquet data."""
    return folder.startswith(_DATA)


class VersionedTable:
    """A snapshot of the table at ``path``, as of this instance's creation or its most recent commit.

    The last ``n_merges`` entries of ``folders`` hold rows upserted on ``keys``. ``last_batch`` is the latest committed
    streaming batch ID, used to detect replayed batches. ``only_grew`` is true if the table's history is append-only.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        manifests = (
            files.list_names(spark, files.join(self.path, _COMMITS))
            if is_versioned(spark, self.path)
            else []
        )
        self.version = int(manifests[-1].removesuffix(".json")) if manifests else 0
        self._adopt(
            files.read_json(spark, self._marker_path(self.version)) if manifests else {}
        )

    @property
    def exists(self) -> bool:
        return self.version > 0

    def location(self, folder: str) -> str:
        return files.join(self.path, folder) if is_own(folder) else folder

    def read(self) -> DataFrame:
        return self.current(self.scan(self.folders))

    def scan(self, folders: Sequence[str]) -> DataFrame:
        """Read all rows in ``folders``, including superseded ones, with the ``BATCH`` and ``FILE`` metadata columns."""
        if not self.exists:
            raise FileNotFoundError(f"No table has been committed at {self.path}")
        read_schema = StructType([*self.schema]).add(BATCH, "integer")
        columns = [*map(quoted, read_schema.names), f"_metadata.file_name AS {FILE}"]
        # External data may be partitioned, in which case it can only be read from its own root path.
        managed_paths = [self.location(folder) for folder in folders if is_own(folder)]
        path_groups = [[folder] for folder in folders if not is_own(folder)] + (
            [managed_paths] if managed_paths else []
        )
        dfs = [
            self.spark.read.schema(read_schema).parquet(*paths).selectExpr(*columns)
            for paths in path_groups
        ]
        return (
            union_all(dfs)
            if dfs
            else create_empty_df(self.spark, read_schema.add(FILE, "string"))
        )

    def current(self, scanned_df: DataFrame) -> DataFrame:
        """Drop the rows superseded by a later merge within ``scanned_df``, along with the metadata columns."""
        if self.n_merges:
            window = Window.partitionBy(*map(quoted, self.keys)).orderBy(
                F.desc_nulls_last(BATCH)
            )
            scanned_df = scanned_df.withColumn(BATCH, F.rank().over(window)).filter(
                f"{BATCH} = 1"
            )
        return scanned_df.drop(BATCH, FILE)

    def create_if_absent(self, schema: StructType | str) -> VersionedTable:
        if not self.exists:
            self._commit([], _to_struct_type(schema))
        return self

    def start_from(self, source: str, schema: StructType | str) -> VersionedTable:
        """Create the table, if it doesn't exist, as a shallow clone of the Parquet data or table at ``source``.

        No data is copied, so ``source`` must remain in place.
        """
        source = files.qualified(self.spark, source)
        if not self.exists and is_versioned(self.spark, source):
            source_table = VersionedTable(self.spark, source)
            self._commit(
                [*map(source_table.location, source_table.folders)],
                _to_struct_type(schema),
                None,
                source_table.keys,
                source_table.n_merges,
            )
        elif not self.exists:
            self._commit([source], _to_struct_type(schema))
        return self

    def replace(
        self, rows: DataFrame, validate: Callable[[DataFrame], None] | None = None
    ) -> None:
        """Overwrite the table with ``rows``. ``validate`` receives the written data and may raise to abort the commit."""
        folder = self._write(rows)
        if validate:
            validate(self.spark.read.schema(rows.schema).parquet(self.location(folder)))
        self._commit([folder], rows.schema)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        rows = self._conformed(rows)
        self._commit(
            [*self._without_merges(), self._write(rows)], rows.schema, batch_id
        )

    def merge(
        self, rows: DataFrame, keys: Sequence[str], batch_id: int | None = None
    ) -> None:
        """Upsert ``rows``, replacing existing rows with the same ``keys``."""
        rows, keys = self._conformed(rows), list(keys)
        if not self.folders:
            return self.append(rows, batch_id)
        base_folders, n_merges = (
            (self.folders, self.n_merges + 1)
            if keys == self.keys
            else (self._without_merges(), 1)
        )
        self._commit(
            [*base_folders, self._write(rows.withColumn(BATCH, F.lit(n_merges)))],
            rows.schema,
            batch_id,
            keys,
            n_merges,
        )

    def replace_where(self, rows: DataFrame, condition: Column) -> None:
        """Replace the existing rows matching ``condition`` with ``rows``. Only the affected folders are rewritten."""
        rows = self._conformed(rows)
        base_folders = self._without_merges()
        affected_folders = [
            folder
            for folder in base_folders
            if not self.scan([folder]).filter(condition).isEmpty()
        ]
        retained_folders = [
            folder for folder in base_folders if folder not in affected_folders
        ]
        if (
            affected_folders
            and not (
                unmatched_df := self.scan(affected_folders).filter(
                    ~condition.eqNullSafe(True)
                )
            ).isEmpty()
        ):
            retained_folders.append(self._write(unmatched_df.drop(BATCH, FILE)))
        self._commit([*retained_folders, self._write(rows)], rows.schema)

    def compact(self) -> None:
        """Rewrite the table into a single folder, so reads need no shuffle until the next merge."""
        self.replace(self.read())

    def _without_merges(self) -> list[str]:
        return [self._write(self.read())] if self.n_merges else self.folders

    def _conformed(self, rows: DataFrame) -> DataFrame:
        if not self.exists:
            return rows
        table_dtypes = {
            (field.name, field.dataType.simpleString()) for field in self.schema
        }
        if schema_diff := table_dtypes ^ set(rows.dtypes):
            raise Refused(
                f"The rows do not fit the table at {self.path}: {sorted(schema_diff)}"
            )
        return rows.to(self.schema)

    def _write(self, rows: DataFrame) -> str:
        folder = f"{_DATA}{uuid.uuid4().hex}"
        rows.write.parquet(self.location(folder))
        return folder

    def _commit(
        self,
        folders: list[str],
        schema: StructType,
        batch_id: int | None = None,
        keys: Sequence[str] = (),
        n_merges: int = 0,
    ) -> None:
        manifest = {
            "schema": schema.toNullable().jsonValue(),
            "folders": folders,
            "keys": list(keys),
            "n_merges": n_merges,
            "last_batch": self.last_batch if batch_id is None else batch_id,
            "only_grew": self.only_grew
            and not n_merges
            and set(self.folders) <= set(folders),
        }
        files.write_json(
            self.spark, self._marker_path(self.version + 1), manifest, indent=None
        )
        self.version += 1
        self._adopt(manifest)

    def _adopt(self, manifest: dict) -> None:
        self.schema = StructType.fromJson(manifest["schema"]) if manifest else None
        self.folders: list[str] = manifest["folders"] if manifest else []
        self.keys: list[str] = manifest.get("keys", [])
        self.n_merges: int = manifest.get("n_merges", 0)
        self.last_batch: int = manifest.get("last_batch", -1)
        self.only_grew: bool = manifest.get("only_grew", True)

    def _marker_path(self, version: int) -> str:
        return files.join(self.path, _COMMITS, f"{version:08d}.json")


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
