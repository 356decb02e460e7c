"""Point-in-time features and as-of joins at (entity, period) grain, with no leakage from later periods."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwatch.functions.sql import quoted
from lotwatch.operators.joins import SALT, salt_hot_keys, union_all


@dataclass(frozen=True)
class LookbackAggregate:
    """A SQL aggregate over the ``periods`` periods before the current one, or all earlier periods if unset."""

    aggregate: str
    periods: int | None = None


@dataclass(frozen=True)
class FeatureHistory:
    """A ``facts`` table with at most one row per entity and period, and the ``features`` to compute from it."""

    facts: DataFrame
    features: Mapping[str, LookbackAggregate]


def with_history_features(
    panel: DataFrame, histories: Sequence[FeatureHistory], entity_col: str, period: str
) -> DataFrame:
    """Add aggregates over strictly earlier periods to every panel row.

    Panel rows and all facts are unioned into one timeline per entity, so any number of histories takes one
    shuffle and no joins. Periods are integers, and missing periods count toward the lookback window. Each
    timeline has only a few rows per period, regardless of the entity's raw row count.
    """
    timeline = union_all(
        [
            panel.selectExpr("*", "true AS _in_panel"),
            *(history.facts for history in histories),
        ]
    )
    window = f"PARTITION BY {quoted(entity_col)} ORDER BY {quoted(period)}"
    feature_exprs = [
        f"{lookback.aggregate} OVER ({window} RANGE BETWEEN {lookback.periods or 'UNBOUNDED'} PRECEDING AND 1 PRECEDING)"
        f" AS {quoted(name)}"
        for history in histories
        for name, lookback in history.features.items()
    ]
    features_df = timeline.selectExpr(
        *map(quoted, panel.columns), "_in_panel", *feature_exprs
    )
    return features_df.filter("_in_panel").drop("_in_panel")


def build_validity_intervals(
    records: DataFrame, key: str, period: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Keep the maximum ``order_by`` struct per key and period as ``output_col``, valid over ``[_from, _until)``."""
    return (
        records.filter(f"{quoted(key)} IS NOT NULL AND {quoted(period)} IS NOT NULL")
        .groupBy(key, F.col(period).alias("_from"))
        .agg(F.max(F.struct(*order_by)).alias(output_col))
        .withColumn(
            "_until", F.lead("_from").over(Window.partitionBy(key).orderBy("_from"))
        )
    )


def asof_join(
    panel: DataFrame,
    records: DataFrame,
    key: str,
    period: str,
    order_by: Sequence[str],
    output_col: str,
    spread: Sequence[str] = (),
) -> DataFrame:
    """Add the latest record as of each panel row's period as the struct ``output_col``, or null if there is none.

    Both DataFrames have the join key ``key``. In ``records``, ``period`` is the first period in which the record is
    available. Ties within a period are resolved by taking the maximum by the ``order_by`` columns (null lowest,
    NaN highest), which also make up the struct.

    Records are deduplicated by key and period before the shuffle, and each is valid until the next, so a
    panel row matches at most one. If the panel's keys are skewed, enable salting by passing columns that
    distinguish rows with the same key as ``spread``.
    """
    intervals = build_validity_intervals(records, key, period, order_by, output_col)
    left_df, join_keys = panel, [key]
    if spread:
        left_df, intervals = salt_hot_keys(panel, intervals, join_keys, spread)
        join_keys = [key, SALT]
    panel_period = f"panel.{quoted(period)}"
    conditions = [
        f"panel.{quoted(column)} = known.{quoted(column)}" for column in join_keys
    ]
    conditions += [
        f"_from <= {panel_period}",
        f"(_until IS NULL OR {panel_period} < _until)",
    ]
    joined_df = left_df.alias("panel").join(
        intervals.alias("known"), F.expr(" AND ".join(conditions)), "left"
    )
    return joined_df.selectExpr("panel.*", f"known.{quoted(output_col)}").drop(SALT)
