"""Running totals, row numbers and interval lookups over groups of any size.

A window over a whole group runs in a single task. These operators split the sort order into ranges of similar
size, process each range independently, and combine only one summary row per range.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwatch.functions.sql import quoted
from lotwatch.operators.joins import lookup_join
from lotwatch.session import get_shuffle_partitions
from lotwatch.sources.workspace import checkpointed

BUCKET = "_bucket"
MIN_BUCKETS, MAX_BUCKETS = 128, 20_000
_INTERVAL_BUCKETS = 256
_MAX_SKETCH_SIZE = 65_535


def approx_bucket_boundaries(
    df: DataFrame, column: str, n_buckets: int | None = None
) -> list[float]:
    """Return approximate quantiles that split ``column`` into equal-frequency buckets. Frequent values may repeat.

    The boundaries only affect load balancing, not results.
    """
    n_buckets = n_buckets or min(
        max(4 * get_shuffle_partitions(df.sparkSession), MIN_BUCKETS), MAX_BUCKETS
    )
    probabilities = ", ".join(f"{i / n_buckets!r}D" for i in range(1, n_buckets))
    quoted_col = quoted(column)
    sketch = f"kll_sketch_agg_double(double({quoted_col}), {min(16 * n_buckets, _MAX_SKETCH_SIZE)})"
    quantiles = f"if(count({quoted_col}) > 0, kll_sketch_get_quantile_double({sketch}, array({probabilities})), array())"
    return df.selectExpr(quantiles).first()[0]


def with_bucket(
    df: DataFrame, column: str, boundaries: Iterable[float], output_col: str = BUCKET
) -> DataFrame:
    """Add a bucket index: the number of distinct ``boundaries`` at or below the value, which must not be null or NaN."""
    # Adding zero normalizes -0.0 to 0.0, since Bucketizer treats them as different values.
    inner_splits = sorted(
        {boundary + 0.0 for boundary in boundaries if math.isfinite(boundary)}
    ) or [0.0]
    bucketizer = Bucketizer(
        splits=[-math.inf, *inner_splits, math.inf],
        inputCol="_sort_value",
        outputCol="_slot",
    )
    bucketed_df = bucketizer.transform(
        df.selectExpr("*", f"{quoted(column)} + 0D AS _sort_value")
    )
    return bucketed_df.selectExpr(
        "* EXCEPT (_sort_value, _slot)", f"coalesce(int(_slot), 0) AS {output_col}"
    )


def running_totals(
    counts_df: DataFrame,
    by: Sequence[str],
    order_col: str,
    measures: Sequence[str],
    boundaries: Sequence[float],
) -> DataFrame:
    """Compute cumulative sums of each group's measures in descending order of ``order_col``.

    ``counts_df`` has one row per group and ``order_col`` value. For each measure ``m`` the result adds
    ``m_from_top``, its sum over values at or above the current row's, and ``m_total``, its sum over the group.
    """
    bucketed_df = with_bucket(counts_df, order_col, boundaries)
    # Put the bucket first because Spark's sort starts by comparing a short prefix of the first key.
    keys = [BUCKET, *by]
    # This window processes only one row per bucket.
    bucket_window = Window.partitionBy(*by).orderBy(F.desc(BUCKET))
    preceding_window = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        bucketed_df.groupBy(*keys)
        .agg(*[F.sum(name).alias(name) for name in measures])
        .select(
            *keys,
            *[
                F.sum(name).over(preceding_window).alias(f"{name}_above")
                for name in measures
            ],
            *[
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in measures
            ],
        )
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc(order_col))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed_df.select(
            "*",
            *[
                F.sum(name).over(running_window).alias(f"{name}_within")
                for name in measures
            ],
        )
        .join(offsets, keys)
        .selectExpr(
            *map(quoted, counts_df.columns),
            *[
                f"{name}_within + coalesce({name}_above, 0) AS {name}_from_top"
                for name in measures
            ],
            *[f"{name}_total" for name in measures],
        )
    )


def with_row_number(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, sorted by ``order_by``, which should have no ties."""
    partitioned_df = checkpointed(
        df.repartitionByRange(*by, *order_by)
        .sortWithinPartitions(*by, *order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _serial",
        )
    )
    keys = [*by, "_range"]
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned_df.groupBy(*keys)
        .agg(F.count("*").alias("_rows"), F.min("_serial").alias("_first"))
        .withColumn("_before", F.sum("_rows").over(preceding_window))
    )
    row_number_expr = (
        f"coalesce(_before, 0) + _serial - _first + 1 AS {quoted(output_col)}"
    )
    return lookup_join(partitioned_df, offsets, keys).selectExpr(
        *map(quoted, df.columns), row_number_expr
    )


def interval_join(
    df: DataFrame, intervals: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    """Join each row to its group's interval where ``lower <= value_col < upper``, dropping unmatched rows.

    Intervals are exploded into the buckets they overlap, so each row is compared with only a few candidates.
    """
    intervals = checkpointed(intervals)
    boundaries = approx_bucket_boundaries(intervals, "lower", _INTERVAL_BUCKETS)
    bucket_ranges = with_bucket(
        with_bucket(intervals, "lower", boundaries, "_first"),
        "upper",
        boundaries,
        "_last",
    )
    bucketed_intervals = bucket_ranges.selectExpr(
        "* EXCEPT (_first, _last)", f"explode(sequence(_first, _last)) AS {BUCKET}"
    )
    candidates = lookup_join(
        with_bucket(df, value_col, boundaries), bucketed_intervals, [*by, BUCKET]
    )
    return candidates.filter(
        f"{quoted(value_col)} >= lower AND {quoted(value_col)} < upper"
    ).drop(BUCKET)
