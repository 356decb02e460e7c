"""Compute interval coverage with a sweep-line algorithm instead of a range join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lotwatch.functions.sql import to_aliased_columns, quoted
from lotwatch.operators.joins import SALT, salt_column
from lotwatch.session import get_shuffle_partitions

# Positions per tile. Tiling bounds the size of each window partition regardless of how many intervals overlap.
TILE_SIZE = 8_192


def covered_length(
    probes_df: DataFrame,
    covering_df: DataFrame,
    line: Sequence[str],
    owner: Sequence[str],
) -> DataFrame:
    """Return the total ``length``, ``covered`` and ``covered_twice`` lengths of the probe intervals per ``owner``.

    Both DataFrames hold integer intervals [``start``, ``stop``) on the axis identified by the ``line`` columns.
    The sweep computes the cumulative covered length within each tile at every endpoint, so an interval's
    coverage is the difference between the values at its two endpoints.
    """
    tile_keys = [*line, "tile"]
    endpoint_keys = [*tile_keys, "position", SALT]
    probe_endpoints_df = _explode_endpoints(
        probes_df.select(
            "*", salt_column(owner, get_shuffle_partitions(probes_df.sparkSession))
        )
    )
    events_df = _explode_endpoints(covering_df).selectExpr(
        *tile_keys, "position", f"0 AS {SALT}", "-sign AS change"
    )
    events_df = events_df.unionByName(
        probe_endpoints_df.selectExpr(*endpoint_keys, "0 AS change")
    )
    window_sql = f"OVER (PARTITION BY {', '.join(map(quoted, tile_keys))} ORDER BY position, {SALT})"
    cumulative_df = (
        events_df.groupBy(*endpoint_keys)
        .agg(
            *to_aliased_columns({"probed": "any(change = 0)", "change": "sum(change)"})
        )
        .selectExpr(
            "*",
            f"sum(change) {window_sql} - change AS depth",
            f"position - lag(position) {window_sql} AS gap",
        )
        .selectExpr(
            "*",
            f"sum(if(depth >= 1, gap, 0)) {window_sql} AS once",
            f"sum(if(depth >= 2, gap, 0)) {window_sql} AS twice",
        )
        .filter("probed")
    )
    length_exprs = {
        "length": "sum(sign * position)",
        "covered": "sum(sign * once)",
        "covered_twice": "sum(sign * twice)",
    }
    return (
        probe_endpoints_df.join(cumulative_df, endpoint_keys)
        .groupBy(*owner)
        .agg(*to_aliased_columns(length_exprs))
    )


def _explode_endpoints(intervals_df: DataFrame) -> DataFrame:
    """Split intervals at tile boundaries and emit a row per endpoint, with ``sign`` -1 for start and 1 for stop."""
    tiled_df = intervals_df.filter("start < stop").selectExpr(
        "*",
        f"explode(sequence(floor(start / {TILE_SIZE}), floor((stop - 1) / {TILE_SIZE}))) AS tile",
    )
    endpoints_expr = f"stack(2, greatest(start, tile * {TILE_SIZE}), -1, least(stop, (tile + 1) * {TILE_SIZE}), 1) AS (position, sign)"
    return tiled_df.selectExpr("* EXCEPT (start, stop)", endpoints_expr)
