"""Profile missing values, moments and percentiles across many columns at once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.numbers import finite_or_null
from lotwatch.functions.sql import literal, name_at_index, to_aliased_columns, quoted
from lotwatch.operators.joins import union_all
from lotwatch.operators.ordered import BUCKET, approx_bucket_boundaries, with_bucket
from lotwatch.sources.literals import create_literal_df
from lotwatch.sources.workspace import checkpointed

PERCENTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def finite_array_sql(columns: Sequence[str]) -> str:
    """Build a SQL expression that packs the columns into an array of doubles, with null for non-finite values."""
    return f"array({', '.join(finite_or_null(quoted(name)) for name in columns)})"


def missingness(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rank columns by null or NaN count, returning position, column_name, n_missing and missing_rate."""
    dtypes = dict(df.dtypes)

    def build_missing_count_sql(name: str) -> str:
        is_nan = (
            f" OR isnan({quoted(name)})" if dtypes[name] in ("double", "float") else ""
        )
        return f"struct(-count_if({quoted(name)} IS NULL{is_nan}) AS negated, {literal(name)} AS name)"

    totals_df = df.agg(
        *to_aliased_columns(
            {
                "n_rows": "count(*)",
                "counts": f"array({', '.join(map(build_missing_count_sql, columns))})",
            }
        )
    )
    return totals_df.selectExpr(
        "n_rows", "posexplode(sort_array(counts)) AS (place, entry)"
    ).selectExpr(
        "place + 1 AS position",
        "entry.name AS column_name",
        "-entry.negated AS n_missing",
        "try_divide(-entry.negated, n_rows) AS missing_rate",
    )


def describe(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Mapping[str, float] = PERCENTILES,
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact interpolated percentiles of each column's finite values.

    Per-bucket counts identify which buckets contain the percentiles, so only those few buckets are
    shuffled and sorted. Scans ``df`` three times.
    """
    values_df = df.selectExpr(
        f"posexplode({finite_array_sql(columns)}) AS (slot, value)"
    ).filter("value IS NOT NULL")
    bucketed_df = with_bucket(
        values_df, "value", approx_bucket_boundaries(values_df, "value")
    )
    bucket_agg_exprs = {
        "n": "count(*)",
        "mean": "avg(value)",
        "variance": "var_pop(value)",
    }
    bucket_stats_df = checkpointed(
        bucketed_df.groupBy("slot", BUCKET)
        .agg(
            *to_aliased_columns(
                {**bucket_agg_exprs, "low": "min(value)", "high": "max(value)"}
            )
        )
        .selectExpr(
            "*",
            f"sum(n) OVER (PARTITION BY slot ORDER BY {BUCKET}) - n AS n_before",
            "sum(n) OVER (PARTITION BY slot) AS n_all",
            "sum(n * mean) OVER (PARTITION BY slot) / sum(n) OVER (PARTITION BY slot) AS mean_all",
        )
    )
    sum_squares = "sum(n * (variance + pow(mean - mean_all, 2)))"
    agg_exprs = {
        "n_values": "sum(n)",
        "mean_value": "if(min(low) = max(high), min(low), first(mean_all))",
        "std_value": f"CASE WHEN sum(n) > 1 THEN if(min(low) = max(high), 0D, sqrt({sum_squares} / (sum(n) - 1))) END",
        "min_value": "min(low)",
        "max_value": "max(high)",
    }
    stats_df = (
        bucket_stats_df.groupBy("slot")
        .agg(*to_aliased_columns(agg_exprs))
        .join(_exact_percentiles(bucketed_df, bucket_stats_df, percentiles), "slot")
    )
    features_df = create_literal_df(
        df.sparkSession, enumerate(columns), "slot int, feature string"
    )
    return features_df.join(stats_df, "slot", "left").selectExpr(
        "feature",
        "coalesce(n_values, 0) AS n_values",
        "mean_value",
        "std_value",
        "min_value",
        *percentiles,
        "max_value",
    )


def _exact_percentiles(
    bucketed_df: DataFrame, bucket_stats_df: DataFrame, percentiles: Mapping[str, float]
) -> DataFrame:
    rank_exprs = {
        name: f"({probability!r}D * (n_all - 1))"
        for name, probability in percentiles.items()
    }

    def build_contains_sql(index: str) -> str:
        return f"{index} BETWEEN n_before AND n_before + n - 1"

    bucket_filter = " OR ".join(
        build_contains_sql(f"{rounding}{rank}")
        for rank in rank_exprs.values()
        for rounding in ("floor", "ceil")
    )
    # Small enough to broadcast: at most two buckets per column and percentile.
    target_buckets_df = F.broadcast(
        bucket_stats_df.filter(bucket_filter).selectExpr(
            "slot", BUCKET, "n_before AS n_below_range", "n_all"
        )
    )
    cumulative_counts_df = (
        bucketed_df.join(target_buckets_df, ["slot", BUCKET])
        .groupBy("slot", BUCKET, "n_below_range", "n_all", "value")
        .agg(*to_aliased_columns({"n": "count(*)"}))
        .selectExpr(
            "*",
            f"n_below_range + sum(n) OVER (PARTITION BY slot, {BUCKET} ORDER BY value) - n AS n_before",
        )
    )

    def build_interpolation_sql(rank: str) -> str:
        lower, upper = (
            f"max(if({build_contains_sql(rounding + rank)}, value, NULL))"
            for rounding in ("floor", "ceil")
        )
        return f"{lower} + ({upper} - {lower}) * ({rank} - floor{rank})"

    return cumulative_counts_df.groupBy("slot", "n_all").agg(
        *to_aliased_columns(
            {name: build_interpolation_sql(rank) for name, rank in rank_exprs.items()}
        )
    )


def distribution_shift(
    known: DataFrame, new: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compare each column's missing rate and mean between the ``known`` baseline and the ``new`` data.

    ``shift`` is the change in mean divided by the baseline's standard deviation.
    """
    dfs_by_side = {"known": known, "new": new}
    values_df = union_all(
        df.selectExpr(
            f"'{side}' AS side",
            f"posexplode({finite_array_sql(columns)}) AS (slot, value)",
        )
        for side, df in dfs_by_side.items()
    )
    agg_exprs = {
        f"{side}_missing_rate": f"avg(if(side = '{side}', int(value IS NULL), NULL))"
        for side in dfs_by_side
    }
    agg_exprs |= {
        f"{side}_mean": f"avg(if(side = '{side}', value, NULL))" for side in dfs_by_side
    }
    known_value = "if(side = 'known', value, NULL)"
    stddev_agg = {
        "deviation": f"if(min({known_value}) < max({known_value}), stddev_samp({known_value}), NULL)"
    }
    return (
        values_df.groupBy("slot")
        .agg(*to_aliased_columns(agg_exprs | stddev_agg))
        .selectExpr(
            f"{name_at_index(columns, 'slot')} AS feature",
            *agg_exprs,
            "(new_mean - known_mean) / deviation AS shift",
        )
    )


def approx_percentiles(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    percentiles: Mapping[str, float] = PERCENTILES,
    accuracy: int = 4_000,
) -> DataFrame:
    """Compute exact count, min and max, and percentiles with a rank error of at most n / ``accuracy``, in one pass."""
    probabilities_sql = ", ".join(
        f"{probability!r}D" for probability in percentiles.values()
    )
    agg_exprs = {
        "n_values": "count(value)",
        "min_value": "min(value)",
        "estimates": f"percentile_approx(value, array({probabilities_sql}), {accuracy})",
        "max_value": "max(value)",
    }
    values_df = df.selectExpr(
        *map(quoted, by), f"posexplode({finite_array_sql(columns)}) AS (slot, value)"
    )
    return (
        values_df.groupBy(*by, "slot")
        .agg(*to_aliased_columns(agg_exprs))
        .selectExpr(
            *map(quoted, by),
            f"{name_at_index(columns, 'slot')} AS feature",
            "n_values",
            "min_value",
            *[
                f"estimates[{index}] AS {name}"
                for index, name in enumerate(percentiles)
            ],
            "max_value",
        )
    )
