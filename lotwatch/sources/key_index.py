"""Secondary index for point lookups on a large table without a full scan.

Each data folder has an index table that maps key hashes to the files containing them. The index is range-partitioned
and sorted by hash, so Spark can prune partitions, row groups and pages. It is only used for file skipping: candidate
files are still read and their keys compared exactly. Unindexed folders are scanned in full, so results are always
correct, regardless of which writer updated the table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.errors import Refused
from lotwatch.functions.sql import literal, to_aliased_columns, quoted
from lotwatch.operators.joins import lookup_join
from lotwatch.session import run_in_parallel
from lotwatch.sources import files
from lotwatch.sources.versioned import FILE, VersionedTable

# Above these key or file counts, lookups fall back to a full table scan. The limits bound driver memory usage.
MAX_PROBED_KEYS, MAX_NAMED_FILES = 2_000, 20_000
# Spark cannot compile many more equality predicates than this. Longer key lists only get partition pruning.
_MAX_EQUALITIES = 400
_INDEX_SCHEMA = (
    f"key_hash long, {FILE} string, folder string, first_hash long, last_hash long"
)
# With sorted pages of this size, a lookup reads a few kilobytes, less than a row group's Bloom filter would take.
_PARQUET_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.row.count.limit": 1_000,
    "parquet.enable.dictionary#key_hash": False,
}


@dataclass(frozen=True)
class KeyIndex:
    """Index on ``table`` for named single-column or composite ``keys``. A key containing a null never matches."""

    table: VersionedTable
    keys: Mapping[str, Sequence[str]]
    entries_per_bucket: int = 5_000_000

    def update(self) -> None:
        """Build any missing index tables. The cost is proportional to the rows added since the last update."""
        _, unindexed = self._folders()
        merge_folders = self.table.folders[
            len(self.table.folders) - self.table.n_merges :
        ]
        run_in_parallel(
            self.table.spark,
            [
                partial(self._write, folder)
                for folder in unindexed
                if folder not in merge_folders
            ],
        )

    def candidates(self, lookup_df: DataFrame, names: Collection[str]) -> DataFrame:
        """Return a superset of the table rows that match ``lookup_df`` on any of the keys in ``names``."""
        indexed, unindexed = self._folders()
        if not indexed:
            return self.table.read()
        hashes = [
            value
            for (value,) in self._hashes(lookup_df, names)
            .distinct()
            .take(MAX_PROBED_KEYS + 1)
        ]
        if len(hashes) > MAX_PROBED_KEYS:
            return self.table.read()
        candidate_files = (
            self.entries(hashes).select(FILE).distinct().take(MAX_NAMED_FILES + 1)
            if hashes
            else []
        )
        if len(candidate_files) > MAX_NAMED_FILES:
            return self.table.read()
        pruned_df = self.table.scan(indexed).filter(
            F.col(FILE).isin([name for (name,) in candidate_files])
        )
        return self.table.current(pruned_df.unionByName(self.table.scan(unindexed)))

    def matching(self, key_name: str, values: DataFrame) -> DataFrame:
        """Return the full rows that match ``values`` on the given key. ``values`` must contain the key columns."""
        lookup_df = self._typed(values, [key_name]).distinct()
        candidates_df = self.candidates(lookup_df, [key_name])
        return lookup_join(candidates_df, lookup_df, self.keys[key_name]).select(
            *map(quoted, candidates_df.columns)
        )

    def entries(self, hashes: Sequence[int]) -> DataFrame:
        """Return the index entries for ``hashes``."""
        reader = self.table.spark.read.schema(_INDEX_SCHEMA).option(
            "basePath", self._root
        )
        values = [f"{value}L" for value in hashes]
        partition_filter = f"exists(array({', '.join(values)}), value -> value BETWEEN first_hash AND last_hash)"
        index_df = reader.parquet(*map(self._location, self._folders()[0])).filter(
            partition_filter
        )
        if len(values) > _MAX_EQUALITIES:
            return index_df.filter(f"key_hash IN ({', '.join(values)})")
        return index_df.filter(
            _build_balanced_or([f"key_hash = {value}" for value in values])
        )

    @property
    def _root(self) -> str:
        return files.join(self.table.path, "keys")

    def _location(self, folder: str) -> str:
        signature = repr(
            (
                folder,
                sorted((name, tuple(columns)) for name, columns in self.keys.items()),
            )
        )
        return files.join(
            self._root, f"folder={hashlib.sha256(signature.encode()).hexdigest()[:32]}"
        )

    def _folders(self) -> tuple[list[str], list[str]]:
        """Return the fully indexed and the unindexed folders. Merge folders supersede other rows, so are never indexed."""
        indexed, unindexed = [], []
        for folder in self.table.folders:
            is_indexed = files.exists(
                self.table.spark, files.join(self._location(folder), "_SUCCESS")
            )
            (indexed if is_indexed else unindexed).append(folder)
        return indexed, unindexed

    def _typed(
        self, rows: DataFrame, names: Collection[str], keep: Sequence[str] = ()
    ) -> DataFrame:
        """Cast the columns of the keys in ``names`` to the table's data types, since hashes are type-sensitive."""
        if unknown_keys := sorted(set(names) - set(self.keys)):
            raise Refused(
                f"There are no keys {unknown_keys}; the table has {list(self.keys)}"
            )
        key_columns = dict.fromkeys(
            column for name in names for column in self.keys[name]
        )
        if missing_columns := [
            column for column in key_columns if column not in rows.columns
        ]:
            raise Refused(f"The values lack the key columns {missing_columns}")
        cast_columns = [
            F.col(quoted(name)).try_cast(self.table.schema[name].dataType).alias(name)
            for name in key_columns
        ]
        return rows.select(*cast_columns, *keep)

    def _hashes(
        self, rows: DataFrame, names: Collection[str], keep: Sequence[str] = ()
    ) -> DataFrame:
        typed_df = self._typed(rows, names, keep)
        hash_exprs = []
        for name in names:
            key_columns = [quoted(column) for column in self.keys[name]]
            not_null_expr = " AND ".join(
                f"{key_column} IS NOT NULL" for key_column in key_columns
            )
            hash_exprs.append(
                f"if({not_null_expr}, xxhash64({literal(name)}, {', '.join(key_columns)}), NULL)"
            )
        return typed_df.selectExpr(
            f"explode(array({', '.join(hash_exprs)})) AS key_hash", *keep
        ).dropna(subset="key_hash")

    def _write(self, folder: str) -> None:
        """Write the index table for ``folder``. Appending is safe: entries left by an interrupted write are harmless."""
        rows = self.table.scan([folder])
        n_bits = max(
            rows.count() * len(self.keys) // self.entries_per_bucket, 1
        ).bit_length()
        low_bits_mask = f"{(1 << 64 - n_bits) - 1}L"
        bounds = {
            "first_hash": f"key_hash & ~{low_bits_mask}",
            "last_hash": f"key_hash | {low_bits_mask}",
        }
        entries_df = (
            self._hashes(rows, self.keys, [FILE])
            .distinct()
            .select("*", *to_aliased_columns(bounds))
        )
        sorted_df = entries_df.repartition(1 << n_bits, *bounds).sortWithinPartitions(
            *bounds, "key_hash"
        )
        sorted_df.write.mode("append").partitionBy(*bounds).options(
            **_PARQUET_OPTIONS
        ).parquet(self._location(folder))


def _build_balanced_or(conditions: Sequence[str]) -> str:
    """Build a balanced OR tree. Parquet prunes pages per equality predicate, but treats a long IN list as one range."""
    middle = len(conditions) // 2
    return (
        f"({_build_balanced_or(conditions[:middle])} OR {_build_balanced_or(conditions[middle:])})"
        if middle
        else conditions[0]
    )
