"""Audit lot-seasons, targets and join coverage before a dataset is approved."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

from lotwatch.functions.sql import to_aliased_columns
from lotwatch.operators.joins import salted_join
from lotwatch.plans.dataset.assembly import Sources
from lotwatch.plans.features import enso
from lotwatch.plans.features.climate import filter_rainy_months
from lotwatch.plans.features.harvest import HARVEST_KEY
from lotwatch.plans.features.seasons import (
    SUSPECT_NEGATIVE,
    GRAIN,
    LOT,
    NEGATIVE,
    POSITIVE,
    UNKNOWN,
    VISIT_AGGREGATES,
    YEAR,
    SeasonRules,
    lot_seasons,
    filter_season_visits,
    target_aggregates,
)
from lotwatch.plans.features.shapes import clean_lot_maps
from lotwatch.sources.reports import ReportWriter, collect_records, utc_now
from lotwatch.sources.tables import read_table
from lotwatch.sources.workspace import checkpointed

# The audit is used to decide which years to exclude, so it must cover all of them.
ALL_YEARS_RULES = SeasonRules(excluded_years=())
RAW = "target_plague_gt_050_raw"
CLEAN = "target_plague_gt_050_clean"

COVERAGE_FLAGS = {
    "has_core_enso_forecast": enso.HAS_ALL_WINDOWS,
    "has_prior_rainy_climate_history": f"(first_climate_year < {YEAR}) IS TRUE",
    "has_target_year_rainy_climate": f"array_contains(climate_seasons, {YEAR}) IS TRUE",
    "has_any_productividad": "harvest_seasons IS NOT NULL",
    "has_same_label_productividad": f"array_contains(harvest_seasons, {YEAR}) IS TRUE",
    "has_any_spatial": "mapped_years IS NOT NULL",
    "has_same_year_spatial": f"array_contains(mapped_years, {YEAR}) IS TRUE",
}
REVIEW_REASONS = {
    "mixed_zafra": "contains(plague_zafras, ',')",
    "edge_month": "n_edge_month_observations > 0",
    "target_delta": f"({RAW} <=> 1) <> ({CLEAN} <=> 1)",
}


def _season_label(year: str, separator: str) -> str:
    """Return SQL for the label of the harvest season ending in ``year``, such as 2019_2020."""
    return f"concat(bigint({year}) - 1, '{separator}', {year})"


def _labelled_years(separator: str) -> str:
    """Return a SQL aggregate collecting the end years of ``zafra`` values that exactly match a season label."""
    year = f"try_cast(substring_index(zafra, '{separator}', -1) AS INT)"
    return f"collect_set(if(zafra = {_season_label(year, separator)}, {year}, NULL))"


def build_audit_rows(
    sources: Sources, rules: SeasonRules = ALL_YEARS_RULES
) -> DataFrame:
    """Return every lot-season with its targets and source coverage flags.

    Each source is first aggregated to one row per lot, listing the years it covers.
    """
    qa_aggregates = {
        "n_review_or_duplicate_status": "count_if(qa_status IN ('review', 'duplicate'))"
    }
    seasons_df = (
        filter_season_visits(sources.field_samples, rules)
        .groupBy(*GRAIN)
        .agg(
            *to_aliased_columns(
                {**VISIT_AGGREGATES, **target_aggregates(rules), **qa_aggregates}
            )
        )
    )
    climate_df = (
        filter_rainy_months(sources.lot_climate, rules)
        .groupBy("cod_cg", "zafra")
        .agg(*to_aliased_columns({"first_day": "min(fecha_inicio)"}))
        .groupBy(*to_aliased_columns({LOT: "cod_cg"}))
        .agg(
            *to_aliased_columns(
                {
                    "first_climate_year": "year(min(first_day))",
                    "climate_seasons": _labelled_years("_"),
                }
            )
        )
    )
    harvests_df = sources.harvest_records.groupBy(
        *to_aliased_columns({HARVEST_KEY: "lote"})
    ).agg(*to_aliased_columns({"harvest_seasons": _labelled_years("-")}))
    shapes_df = (
        clean_lot_maps(sources.lot_shapes)
        .groupBy(LOT)
        .agg(*to_aliased_columns({"mapped_years": "collect_set(shape_year)"}))
    )

    coverage_df = salted_join(
        seasons_df, harvests_df, [HARVEST_KEY], spread=[LOT], how="left"
    )
    coverage_df = coverage_df.join(climate_df, LOT, "left").join(shapes_df, LOT, "left")
    context_columns = {
        f"enso_{index}_january": f"enso_jan_{index}"
        for index in ("oni", "nino34", "soi", "mei")
    }
    context_columns["climate_zafra_for_target"] = _season_label(YEAR, "_")
    return enso.with_enso_features(
        coverage_df, sources.enso_forecasts, sources.enso_indices
    ).select(
        *to_aliased_columns(
            {
                **{name: name for name in seasons_df.columns},
                **context_columns,
                **COVERAGE_FLAGS,
            }
        )
    )


def summarize_by_year(audit_df: DataFrame) -> DataFrame:
    """Count the lots that are labelled, infested and covered by each source, per season year."""
    raw_positives = f"count_if({RAW} = 1)"
    clean_positives = f"count_if({CLEAN} = 1)"
    n_trainable = "count_if(target_trainable)"
    aggregates = {
        "n_rows": "count(*)",
        # Each lot has one row per year, so no distinct count is needed.
        "n_lots": f"count({LOT})",
        "trainable_rows": n_trainable,
        "positives_raw": raw_positives,
        "positives_clean": clean_positives,
        "unknown_targets": f"count_if(target_status = '{UNKNOWN}')",
        SUSPECT_NEGATIVE: f"count_if(target_status = '{SUSPECT_NEGATIVE}')",
        "possible_sampling_error_rows": "sum(n_possible_sampling_error)",
        "edge_month_rows": "sum(n_edge_month_observations)",
        **{flag: f"count_if({flag})" for flag in COVERAGE_FLAGS},
        "positive_rate_raw": f"{raw_positives} / count(*)",
        "positive_rate_clean_trainable": f"try_divide({clean_positives}, {n_trainable})",
        "target_delta": f"{raw_positives} - {clean_positives}",
    }
    return audit_df.groupBy(YEAR).agg(*to_aliased_columns(aggregates))


def summary(audit_df: DataFrame) -> DataFrame:
    """Summarize totals, target statuses, review counts and join coverage as ``(section, name, n, rate)`` rows."""
    conditions = {
        "total_rows": "true",
        "trainable_rows": "target_trainable",
        "positive_raw": f"{RAW} = 1",
        "positive_clean": f"{CLEAN} = 1",
        **{
            status: f"target_status = '{status}'"
            for status in (POSITIVE, NEGATIVE, SUSPECT_NEGATIVE, UNKNOWN)
        },
        **REVIEW_REASONS,
        **{flag: flag for flag in COVERAGE_FLAGS},
    }
    # Pre-aggregate by lot to compute both distinct counts in a single pass.
    per_lot_df = audit_df.groupBy(LOT).agg(
        *to_aliased_columns(
            {
                "years": f"collect_set({YEAR})",
                **{
                    name: f"count_if({condition})"
                    for name, condition in conditions.items()
                },
            }
        )
    )
    sum_exprs = {
        name: f"coalesce(sum(if(nth = 0, {name}, 0)), 0)" for name in conditions
    }
    totals_df = per_lot_df.selectExpr("*", "posexplode(years) AS (nth, year)").agg(
        *to_aliased_columns(
            {
                **sum_exprs,
                "distinct_lots": "count_if(nth = 0)",
                "distinct_years": "size(collect_set(year))",
            }
        )
    )
    sections = {
        "totals": ["total_rows", "trainable_rows", "distinct_lots", "distinct_years"]
        + ["positive_raw", "positive_clean", "positive_delta"],
        "target_status": [POSITIVE, NEGATIVE, SUSPECT_NEGATIVE, UNKNOWN],
        "review": list(REVIEW_REASONS),
        "join_coverage": list(COVERAGE_FLAGS),
    }
    denominators = {
        "positive_clean": "trainable_rows",
        **dict.fromkeys(["positive_raw", *COVERAGE_FLAGS], "total_rows"),
    }
    entries = [
        f"struct('{section}' AS section, '{name}' AS name, bigint({name}) AS n,"
        f" try_divide({name}, {denominators.get(name, 0)}) AS rate)"
        for section, names in sections.items()
        for name in names
    ]
    return (
        totals_df.selectExpr("*", "positive_raw - positive_clean AS positive_delta")
        .selectExpr(f"inline(array({', '.join(entries)}))")
        .filter("section <> 'target_status' OR n > 0")
    )


def find_rows_to_review(seasons_df: DataFrame) -> DataFrame:
    """Return the lot-seasons flagged for manual review, with one row per matching ``reason``."""
    reasons = ", ".join(
        f"if({condition}, '{reason}', NULL)"
        for reason, condition in REVIEW_REASONS.items()
    )
    return seasons_df.selectExpr(
        f"explode(array({reasons})) AS reason",
        *GRAIN,
        "plague_zafras",
        "n_observations",
        "n_edge_month_observations",
        "n_possible_sampling_error",
        RAW,
        CLEAN,
        "target_status",
    ).filter("reason IS NOT NULL")


def spine_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit all lot-seasons and write the audit rows, yearly counts, rows to review and summary."""
    audit_df = checkpointed(build_audit_rows(Sources.read(spark, data_dir)))
    yearly_df = checkpointed(summarize_by_year(audit_df).orderBy(YEAR))
    writer = ReportWriter(spark, "spine-audit", output_dir)
    review_dfs = {
        f"review_{reason}": audit_df.filter(condition)
        for reason, condition in REVIEW_REASONS.items()
    }
    writer.csv_all({"lot_seasons": audit_df, "by_year": yearly_df, **review_dfs})
    sections = defaultdict(dict)
    for section, name, count, rate in summary(audit_df).collect():
        sections[section][name] = {"n": count, "rate": rate}
    writer.json(
        "summary",
        {
            "created_at_utc": utc_now(),
            **sections,
            "by_year": collect_records(yearly_df),
        },
    )
    return audit_df


def spine_audit_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lots that are labelled, infested and covered by each source, per season year."""
    return summarize_by_year(build_audit_rows(Sources.read(spark, data_dir)))


def spine_audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit summary: totals, target statuses, review counts and join coverage."""
    return summary(build_audit_rows(Sources.read(spark, data_dir)))


def spine_review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lot-seasons with mixed season labels, edge-month visits, or a target that depends on suspect readings."""
    return find_rows_to_review(
        lot_seasons(read_table(spark, data_dir, "field_samples"), ALL_YEARS_RULES)
    )
