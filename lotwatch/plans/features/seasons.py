"""Aggregate field observations into lot-seasons: one row per lot and rainy season, with its infestation target."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.functions.sql import to_aliased_columns
from lotwatch.sources.tables import read_table

LOT = "lot_key"
YEAR = "target_rainy_year"
GRAIN = [LOT, YEAR]

SUSPECT_FLAG = "flag_ninfas_posible_error_muestreo"
VALID_READING = f"if({SUSPECT_FLAG}, NULL, ninfas_tallo)"

# Values of target_year_rule: a visit's month relative to the rainy season of its calendar year.
EARLY = "early_jan_apr_review"
LATE = "late_nov_dec_review"
CORE = "rainy_core_may_oct"
UNDATED = "missing_date"

# Values of target_status: a lot-season's infestation status.
UNKNOWN = "unknown_no_valid_nymph_observation"
POSITIVE = "clean_positive"
SUSPECT_NEGATIVE = "clean_negative_with_suspicious_measurement"
NEGATIVE = "clean_negative"


@dataclass(frozen=True)
class SeasonRules:
    """Agronomic settings that define seasons and targets.

    A lot is infested when a reading is strictly above ``nymph_limit`` nymphs per stem. ``excluded_years`` have
    too few samples to be prediction targets, but still count as history. Only visits in ``target_months``
    contribute to a lot-season.
    """

    nymph_limit: float = 0.50
    target_months: tuple[int, int] = (1, 12)
    core_months: tuple[int, int] = (5, 10)
    climate_months: tuple[int, int] = (6, 10)
    excluded_years: tuple[int, ...] = (2021,)

    def is_high(self, reading: str) -> str:
        return f"({reading} > {self.nymph_limit!r}D)"

    def target(self, reading: str) -> str:
        """Return a SQL aggregate for the binary target. With no readings it is null (unknown) rather than 0."""
        return f"int({self.is_high(f'max({reading})')})"


DEFAULT_RULES = SeasonRules()
STANDARD_RECIPE = "standard"
# Named rule sets for building and storing datasets.
RECIPES = {
    STANDARD_RECIPE: DEFAULT_RULES,
    "core": SeasonRules(
        nymph_limit=0.30, target_months=DEFAULT_RULES.core_months, excluded_years=()
    ),
}

_MATCHED_RULES_SQL = ", ".join(
    f"if(bool_or(target_year_rule = '{rule}'), '{rule}', NULL)"
    for rule in (EARLY, LATE, CORE)
)

VISIT_AGGREGATES = {
    **{
        name: f"min({name})"
        for name in ("productivity_lot_key", "ingenio", "mill_name")
    },
    "plague_zafras": "array_join(sort_array(collect_set(plague_zafra)), ', ')",
    "n_observations": "count(*)",
    "n_core_rainy_observations": f"count_if(target_year_rule = '{CORE}')",
    "n_edge_month_observations": f"count_if(target_year_rule IN ('{EARLY}', '{LATE}'))",
    "first_visit": "min(visit_date)",
    "last_visit": "max(visit_date)",
    "n_extreme_ninfas": "count_if(flag_ninfas_extremo)",
    "n_ninfas_outlier": "count_if(flag_ninfas_outlier)",
    "has_suspicious_date": "any(flag_fecha_sospechosa)",
    "has_ambiguous_lot_zero": "any(flag_lote_cero_extra_ambiguo)",
    "has_possible_lot_zero": "any(flag_lote_posible_cero_extra)",
    "target_year_rules": f"concat_ws(', ', {_MATCHED_RULES_SQL})",
}


def target_aggregates(rules: SeasonRules = DEFAULT_RULES) -> dict[str, str]:
    """Return the SQL aggregates that label a lot-season, with ("raw") and without ("clean") suspect readings."""
    clean_target = rules.target(VALID_READING)
    negative_status = f"if(any({SUSPECT_FLAG}), '{SUSPECT_NEGATIVE}', '{NEGATIVE}')"
    return {
        "n_nymph_observations_raw": "count(ninfas_tallo)",
        "n_valid_nymph_observations": f"count({VALID_READING})",
        "n_obs_gt_050_raw": f"count_if({rules.is_high('ninfas_tallo')})",
        "n_valid_obs_gt_050": f"count_if({rules.is_high(VALID_READING)})",
        "n_possible_sampling_error": f"count_if({SUSPECT_FLAG})",
        "target_max_ninfas_raw": "max(ninfas_tallo)",
        "target_max_valid_ninfas": f"max({VALID_READING})",
        "target_plague_gt_050_raw": rules.target("ninfas_tallo"),
        "target_plague_gt_050_clean": clean_target,
        "target_status": f"CASE {clean_target} WHEN 1 THEN '{POSITIVE}' WHEN 0 THEN {negative_status} ELSE '{UNKNOWN}' END",
        "target_trainable": f"{clean_target} IS NOT NULL",
    }


def visits(samples: DataFrame, rules: SeasonRules = DEFAULT_RULES) -> DataFrame:
    """Assign samples to seasons, dropping flagged duplicates and rows missing a lot key or season label.

    The year comes from the visit date alone, because season labels are entered manually and often disagree.
    """
    start_month, end_month = rules.core_months
    season_exprs = {
        LOT: "environmental_lot_key",
        "plague_zafra": "zafra",
        "plague_zafra_norm": "translate(zafra, '/', '_')",
        "visit_date": "fecha",
        "visit_month": "month(fecha)",
        YEAR: "year(fecha)",
        "target_year_rule": f"""
            CASE WHEN month(fecha) < {start_month} THEN '{EARLY}' WHEN month(fecha) > {end_month} THEN '{LATE}'
                 WHEN fecha IS NOT NULL THEN '{CORE}' ELSE '{UNDATED}' END""",
    }
    valid_samples = samples.filter(
        "NOT flag_duplicado_exacto AND environmental_lot_key IS NOT NULL AND zafra IS NOT NULL"
    )
    return valid_samples.select("*", *to_aliased_columns(season_exprs))


def filter_eligible_visits(
    samples: DataFrame, rules: SeasonRules = DEFAULT_RULES
) -> DataFrame:
    """Keep visits that have the join key to the harvest records, which a lot-season requires."""
    return visits(samples, rules).filter("productivity_lot_key IS NOT NULL")


def filter_season_visits(
    samples: DataFrame, rules: SeasonRules = DEFAULT_RULES
) -> DataFrame:
    """Keep eligible visits that fall in the target months and outside the excluded years."""
    in_target_months = F.col("visit_month").between(*rules.target_months)
    return filter_eligible_visits(samples, rules).filter(
        in_target_months & ~F.col(YEAR).isin(*rules.excluded_years)
    )


def lot_seasons(samples: DataFrame, rules: SeasonRules = DEFAULT_RULES) -> DataFrame:
    """Compute identifiers, visit counts, quality flags and targets per lot-season in a single aggregation."""
    return (
        filter_season_visits(samples, rules)
        .groupBy(*GRAIN)
        .agg(*to_aliased_columns({**VISIT_AGGREGATES, **target_aggregates(rules)}))
    )


def read_seasons(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Build lot-seasons from the samples in ``data_dir`` and select their keys plus ``columns``."""
    return lot_seasons(read_table(spark, data_dir, "field_samples")).select(
        *GRAIN, *columns
    )


def eligible_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations eligible for a lot-season, with their season year and its assignment rule."""
    return filter_eligible_visits(read_table(spark, data_dir, "field_samples")).select(
        "record_id",
        LOT,
        "productivity_lot_key",
        "plague_zafra",
        "plague_zafra_norm",
        "ingenio",
        "mill_name",
        "visit_date",
        "visit_month",
        YEAR,
        "target_year_rule",
        "ninfas_tallo",
        "adultos_tallo",
        "qa_status",
        SUSPECT_FLAG,
    )


def season_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per lot and rainy season, with identifiers, visit counts and quality flags."""
    return read_seasons(spark, data_dir, *VISIT_AGGREGATES)


def season_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each lot-season as positive, negative or unknown, with and without suspected sampling errors."""
    return read_seasons(spark, data_dir, *target_aggregates())
