"""Compare key sets across tables.

A key set is a DataFrame with a string column named ``key``. Duplicate and null keys are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwatch.functions.sql import literal, to_aliased_columns, quoted
from lotwatch.operators.joins import union_all

# A sketch with 2^14 entries has a standard error below 1%, and counts small sets exactly.
SKETCH_LG_NOM_ENTRIES = 14


def extract_keys(
    df: DataFrame, columns: Sequence[str], separator: str = "-"
) -> DataFrame:
    """Trim and concatenate ``columns`` into one key per row. The key is null if any of the columns is null."""
    key_expr = f" || {literal(separator)} || ".join(
        f"trim(string({quoted(name)}))" for name in columns
    )
    return df.selectExpr(f"{key_expr} AS key")


def _union_with_set_index(key_sets: Iterable[DataFrame]) -> DataFrame:
    return union_all(
        keys_df.selectExpr(f"{index} AS set_no", "key")
        for index, keys_df in enumerate(key_sets)
    )


def first_keys(key_sets: Mapping[str, DataFrame], limit: int = 20) -> DataFrame:
    """Return the first ``limit`` distinct keys per ``source`` in code point order, with their ``position``."""
    keys_df = (
        _union_with_set_index(key_sets.values()).filter("key IS NOT NULL").distinct()
    )
    # Filtering on row_number lets Spark keep only the top rows of each input partition.
    position = F.row_number().over(Window.partitionBy("set_no").orderBy("key"))
    source = F.lit(list(key_sets))[F.col("set_no")]
    return keys_df.select(
        source.alias("source"), position.alias("position"), "key"
    ).filter(f"position <= {limit}")


def key_overlap(base_df: DataFrame, other_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Count ``base_keys``, ``other_keys`` and ``shared_keys`` for each ``name`` in ``other_dfs``, in one shuffle."""
    keys_df = _union_with_set_index([base_df, *other_dfs.values()]).filter(
        "key IS NOT NULL"
    )
    membership_df = keys_df.groupBy("key").agg(
        *to_aliased_columns(
            {
                f"in_{index}": f"any(set_no = {index})"
                for index in range(len(other_dfs) + 1)
            }
        )
    )
    overlap_exprs = [
        f"struct({literal(name)} AS name, count_if(in_0) AS base_keys, count_if(in_{index}) AS other_keys,"
        f" count_if(in_0 AND in_{index}) AS shared_keys)"
        for index, name in enumerate(other_dfs, start=1)
    ]
    return membership_df.agg(
        *to_aliased_columns({"matches": f"array({', '.join(overlap_exprs)})"})
    ).selectExpr("inline(matches)")


def distinct_sketch_sql(expr: str) -> str:
    """Return SQL for a theta sketch of distinct non-null values, hashed first so that empty strings are counted."""
    return f"theta_sketch_agg(if({expr} IS NULL, NULL, xxhash64({expr})), {SKETCH_LG_NOM_ENTRIES})"


def approx_key_set_overlap(
    base_df: DataFrame, other_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Estimate ``key_overlap`` with theta sketches and add the exact ``n_rows`` for each of ``other_dfs``.

    Only the sketches are shuffled.
    """
    keys_df = _union_with_set_index([base_df, *other_dfs.values()])
    sketches = keys_df.groupBy("set_no").agg(
        *to_aliased_columns(
            {"n_rows": "count(*)", "sketch": distinct_sketch_sql("key")}
        )
    )

    def get_value_sql(column: str, index: int) -> str:
        return f"first(if(set_no = {index}, {column}, NULL), true)"

    def estimate_count_sql(sketch: str) -> str:
        return f"coalesce(theta_sketch_estimate({sketch}), 0)"

    overlap_exprs = []
    for index, name in enumerate(other_dfs, start=1):
        base_sketch = get_value_sql("sketch", 0)
        other_sketch = get_value_sql("sketch", index)
        shared_count = f"least({estimate_count_sql(f'theta_intersection({base_sketch}, {other_sketch})')}, {estimate_count_sql(base_sketch)}, {estimate_count_sql(other_sketch)})"
        overlap_exprs.append(
            f"struct({literal(name)} AS name, coalesce({get_value_sql('n_rows', index)}, 0) AS n_rows,"
            f" {estimate_count_sql(base_sketch)} AS base_keys, {estimate_count_sql(other_sketch)} AS other_keys, {shared_count} AS shared_keys)"
        )
    return sketches.agg(
        *to_aliased_columns({"matches": f"array({', '.join(overlap_exprs)})"})
    ).selectExpr("inline(matches)")
