"""Skew-tolerant joins between a large DataFrame and a lookup table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from lotwatch.functions.sql import quoted
from lotwatch.session import get_shuffle_partitions
from lotwatch.sources.workspace import checkpointed

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 << 20
SALT = "_salt"
_ROWS_PER_SALT = 1_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


class Counted:
    """A checkpointed DataFrame with its row count and estimated size, used to choose a join strategy."""

    def __init__(
        self,
        df: DataFrame,
        max_broadcast_rows: int = MAX_BROADCAST_ROWS,
        max_bytes: int = MAX_BROADCAST_BYTES,
    ):
        self.rows = checkpointed(df)
        # Estimate 8 bytes per value, plus the string length of each non-numeric value.
        non_numeric_cols = [
            field.name
            for field in df.schema
            if not isinstance(field.dataType, NumericType)
        ]
        length_exprs = [
            f"coalesce(octet_length(CAST({quoted(name)} AS string)), 0)"
            for name in non_numeric_cols
        ]
        row_bytes = " + ".join([f"{8 * len(df.columns)}L", *length_exprs])
        self.n_rows, self.n_bytes = self.rows.selectExpr(
            "count(*)", f"coalesce(sum({row_bytes}), 0)"
        ).first()
        self.is_small = self.n_rows <= max_broadcast_rows and self.n_bytes <= max_bytes

    def join_side(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it is within the row and byte limits."""
        return F.broadcast(self.rows) if self.is_small else self.rows


def salt_column(spread: Sequence[str], n_salts: int | str) -> Column:
    """Build the ``SALT`` column by hashing the ``spread`` columns into ``n_salts`` buckets."""
    return F.expr(
        f"pmod(xxhash64({', '.join(map(quoted, spread))}), {n_salts}) AS {SALT}"
    )


def salt_hot_keys(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], spread: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add a ``SALT`` join key to both sides to distribute the hot and null keys in ``rows``.

    Only lookup rows with hot keys are replicated. The number of hot keys is capped at a few per shuffle
    partition, since any less frequent key has fewer rows than an average partition.
    """
    limit = 4 * get_shuffle_partitions(rows.sparkSession)
    frequent_keys = (
        rows.groupBy(*on)
        .agg(F.count("*").alias("_rows"))
        .filter(f"_rows > {_ROWS_PER_SALT}")
    )
    top_keys = frequent_keys.orderBy(F.desc("_rows"), *on).limit(limit)
    hot_keys = F.broadcast(
        top_keys.selectExpr(
            *map(quoted, on),
            f"least(ceil(_rows / {_ROWS_PER_SALT}), {limit}) AS _salts",
        )
    )
    has_null_key = " OR ".join(f"{quoted(key)} IS NULL" for key in on)
    salted_df = rows.join(hot_keys, list(on), "left").select(
        *map(quoted, rows.columns),
        salt_column(spread, f"coalesce(_salts, if({has_null_key}, {limit}, 1))"),
    )
    replicated_lookup_df = lookup_df.join(hot_keys, list(on), "left").selectExpr(
        *map(quoted, lookup_df.columns),
        f"explode(sequence(0L, coalesce(_salts, 1) - 1)) AS {SALT}",
    )
    return salted_df, replicated_lookup_df


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join with salted hot keys, for a lookup table that grows with the data."""
    salted_df, replicated_lookup_df = salt_hot_keys(rows, lookup_df, on, spread)
    return salted_df.join(replicated_lookup_df, [*on, SALT], how).drop(SALT)


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Run an inner or left broadcast join, falling back to a salted join if ``lookup_df`` is too large.

    With no join keys, the lookup's single row is added to every row as literal columns.
    """
    if not on:
        lookup_row = lookup_df.first()
        literals = {
            name: F.lit(lookup_row and lookup_row[name]).cast(dtype)
            for name, dtype in lookup_df.dtypes
        }
        return rows.withColumns(literals).filter(
            F.lit(lookup_row is not None or how == "left")
        )
    sized_lookup = Counted(lookup_df, max_rows)
    if sized_lookup.is_small:
        return rows.join(sized_lookup.join_side(), list(on), how)
    return salted_join(rows, sized_lookup.rows, on, rows.columns, how)
