"""Streaming aggregations: infestation per lot-season, weather per lot-year, and recall per model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lotwatch.functions.sql import to_aliased_columns
from lotwatch.operators.metrics import (
    ALERT_METRICS,
    DEFAULT_THRESHOLD,
    IS_VALID_SCORE,
    confusion_counts,
)
from lotwatch.operators.thresholds import TARGET_RECALL, meets_recall_sql
from lotwatch.plans.features.climate import aggregate_annual_climate
from lotwatch.plans.features.seasons import (
    DEFAULT_RULES,
    GRAIN,
    LOT,
    VALID_READING,
    VISIT_AGGREGATES,
    SeasonRules,
    filter_season_visits,
    target_aggregates,
)
from lotwatch.plans.scores.evaluation import FOLD_KEY
from lotwatch.sources.versioned import VersionedTable
from lotwatch.streaming.runner import (
    Pace,
    read_source_stream,
    run_backfill,
    start_aggregation_upsert,
)

_STATUS_COLUMNS = (
    "n_observations",
    "first_visit",
    "last_visit",
    "n_valid_nymph_observations",
    "target_max_valid_ninfas",
    "target_plague_gt_050_clean",
)


def start_season_targets(
    spark: SparkSession,
    source: str,
    target: str,
    pace: Pace = Pace(),
    rules: SeasonRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Aggregate streaming observations into each lot-season's infestation status and first threshold exceedance date."""
    batch_agg_exprs = {**VISIT_AGGREGATES, **target_aggregates(rules)}
    agg_exprs = {name: batch_agg_exprs[name] for name in _STATUS_COLUMNS}
    agg_exprs["first_exceedance"] = (
        f"min(if({rules.is_high(VALID_READING)}, visit_date, NULL))"
    )
    visits_df = filter_season_visits(
        read_source_stream(spark, source, "field_samples", pace), rules
    )
    status_df = visits_df.groupBy(*GRAIN).agg(*to_aliased_columns(agg_exprs))
    return start_aggregation_upsert(status_df, GRAIN, target, pace)


def start_climate_annual(
    spark: SparkSession,
    source: str,
    target: str,
    pace: Pace = Pace(),
    rules: SeasonRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Aggregate streaming five-day weather into a rainy-season summary per lot and year, including unsampled ones."""
    summary_df = aggregate_annual_climate(
        read_source_stream(spark, source, "lot_climate", pace), rules
    )
    return start_aggregation_upsert(summary_df, [LOT, "climate_year"], target, pace)


def start_recall_monitor(
    spark: SparkSession,
    source: str,
    target: str,
    pace: Pace = Pace(),
    threshold: float = DEFAULT_THRESHOLD,
    goal: float = TARGET_RECALL,
) -> StreamingQuery:
    """Aggregate streaming labelled scores into confusion counts per model and period, flagging recall below ``goal``."""
    counts_df = (
        read_source_stream(spark, source, "risk_scores", pace)
        .groupBy(*FOLD_KEY)
        .agg(
            *to_aliased_columns(
                {"ignored_rows": f"count_if(({IS_VALID_SCORE}) IS NOT TRUE)"}
            ),
            *confusion_counts(f"{float(threshold)!r}D"),
        )
    )
    metric_exprs = {name: ALERT_METRICS[name] for name in ("precision", "recall")}
    metric_exprs["below_goal"] = f"tp + fn > 0 AND NOT {meets_recall_sql(goal)}"
    return start_aggregation_upsert(
        counts_df.select("*", *to_aliased_columns(metric_exprs)), FOLD_KEY, target, pace
    )


def stream_season_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``start_season_targets`` over all observations and return the result."""
    return VersionedTable(
        spark, run_backfill(spark, data_dir, "field_samples", start_season_targets)
    ).read()


def stream_climate_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``start_climate_annual`` over all five-day weather data and return the result."""
    return VersionedTable(
        spark, run_backfill(spark, data_dir, "lot_climate", start_climate_annual)
    ).read()


def stream_recall_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``start_recall_monitor`` over the entire score log and return the result."""
    return VersionedTable(
        spark, run_backfill(spark, data_dir, "risk_scores", start_recall_monitor)
    ).read()
