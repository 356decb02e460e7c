"""Per-lot infestation history features, and a check of their point-in-time correctness as of January 31."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwatch.functions.sql import to_aliased_columns
from lotwatch.operators.panel import (
    FeatureHistory,
    LookbackAggregate,
    with_history_features,
)
from lotwatch.plans.features.seasons import (
    CORE,
    DEFAULT_RULES,
    GRAIN,
    LOT,
    VALID_READING,
    YEAR,
    SeasonRules,
    lot_seasons,
    read_seasons,
    visits,
)
from lotwatch.sources.tables import read_table

RECENT_YEARS = 3

# With no known years, sums are null and counts are 0. This distinguishes "never sampled" from "never infested".
FEATURES = {
    "plague_prev_year": LookbackAggregate("max(clean_target)", 1),
    "plague_count_last3": LookbackAggregate("sum(clean_target)", RECENT_YEARS),
    "plague_known_years_last3": LookbackAggregate("count(clean_target)", RECENT_YEARS),
    "plague_count_all_prior": LookbackAggregate("sum(clean_target)"),
    "plague_known_years_all_prior": LookbackAggregate("count(clean_target)"),
    "plague_prior_mean_max_valid_ninfas": LookbackAggregate("avg(max_valid_ninfas)"),
    "plague_prior_max_valid_ninfas": LookbackAggregate("max(max_valid_ninfas)"),
}


def _core_visits(samples: DataFrame, rules: SeasonRules) -> DataFrame:
    return visits(samples, rules).filter(f"target_year_rule = '{CORE}'")


def yearly_outcomes(
    samples: DataFrame, rules: SeasonRules = DEFAULT_RULES
) -> DataFrame:
    """Compute ``clean_target`` and ``max_valid_ninfas`` per lot and year, using only the core months."""
    agg_exprs = {
        "clean_target": rules.target(VALID_READING),
        "max_valid_ninfas": f"max({VALID_READING})",
    }
    return (
        _core_visits(samples, rules).groupBy(*GRAIN).agg(*to_aliased_columns(agg_exprs))
    )


def plague_history(
    samples: DataFrame, rules: SeasonRules = DEFAULT_RULES
) -> FeatureHistory:
    return FeatureHistory(yearly_outcomes(samples, rules), FEATURES)


def compare_point_in_time_history(
    samples: DataFrame, rules: SeasonRules = DEFAULT_RULES
) -> DataFrame:
    """Compare each lot-season's history features from all samples with those from samples ingested by January 31."""
    ingest_date = (
        "date_from_unix_date(int(floor(unix_seconds(ingested_at_utc) / 86400)))"
    )
    first_available_year = f"year({ingest_date}) + if(month({ingest_date}) = 1, 0, 1)"
    # Each lot's array has one entry per sample year and first available year, regardless of sample count.
    lot_histories = (
        _core_visits(samples, rules)
        .groupBy(
            LOT, *to_aliased_columns({"year": YEAR, "known_from": first_available_year})
        )
        .agg(
            *to_aliased_columns(
                {"n": "count(*)", "target": rules.target(VALID_READING)}
            )
        )
        .groupBy(LOT)
        .agg(
            *to_aliased_columns(
                {"ledger": "collect_list(struct(year, known_from, n, target))"}
            )
        )
    )

    def count_samples(history_col: str) -> str:
        return f"coalesce(aggregate({history_col}.n, 0L, (total, n) -> total + n), 0)"

    def count_infested_years(history_col: str, lookback: int | None) -> str:
        recent_entries = (
            f"filter({history_col}, e -> e.year >= {YEAR} - {lookback})"
            if lookback
            else history_col
        )
        infested_count = f"bigint(size(array_distinct(filter({recent_entries}, e -> e.target = 1).year)))"
        return f"if(array_max({recent_entries}.target) IS NULL, NULL, {infested_count})"

    def build_feature_exprs(history_col: str, prefix: str = "") -> dict[str, str]:
        return {
            f"{prefix}plague_prev_year": f"int({count_infested_years(history_col, 1)})",
            f"{prefix}plague_count_last3": count_infested_years(
                history_col, RECENT_YEARS
            ),
            f"{prefix}plague_count_all_prior": count_infested_years(history_col, None),
        }

    count_exprs = {
        "history_samples": count_samples("prior"),
        "late_samples": f"{count_samples('prior')} - {count_samples('known')}",
    }
    mismatch_expr = " OR ".join(
        f"NOT ({name} <=> known_{name})" for name in build_feature_exprs("prior")
    )
    return (
        lot_seasons(samples, rules)
        .join(lot_histories, LOT, "left")
        .selectExpr(*GRAIN, f"filter(ledger, e -> e.year < {YEAR}) AS prior")
        .selectExpr("*", f"filter(prior, e -> e.known_from <= {YEAR}) AS known")
        .select(
            *GRAIN,
            *to_aliased_columns(
                {
                    **count_exprs,
                    **build_feature_exprs("prior"),
                    **build_feature_exprs("known", "known_"),
                }
            ),
        )
        .selectExpr("*", f"{mismatch_expr} AS leaks")
    )


def lot_year_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean May-October target per lot and year, the input to the history features."""
    return yearly_outcomes(read_table(spark, data_dir, "field_samples"))


def plague_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each lot-season's infestation features for the previous year, last three years and all prior years."""
    history = plague_history(read_table(spark, data_dir, "field_samples"))
    return with_history_features(read_seasons(spark, data_dir), [history], LOT, YEAR)


def late_sample_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag lot-seasons whose history depends on samples ingested after January, which inflates backtest scores."""
    return compare_point_in_time_history(read_table(spark, data_dir, "field_samples"))
