"""Build the January risk dataset: one row per labelled lot-season, with every feature family."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lotwatch.functions.sql import to_aliased_columns
from lotwatch.operators.joins import Counted
from lotwatch.operators.key_filter import KeyFilter
from lotwatch.operators.panel import with_history_features
from lotwatch.plans.features import climate, enso, harvest, plague, shapes
from lotwatch.plans.features.seasons import (
    DEFAULT_RULES,
    LOT,
    YEAR,
    SeasonRules,
    lot_seasons,
)
from lotwatch.sources.schemas import SLIM_SHAPES, TABLES
from lotwatch.sources.tables import read_table, require_tables
from lotwatch.sources.workspace import checkpointed

# Sampling began in this year; earlier dates are data entry errors.
FIRST_SEASON = 2018
UPCOMING_SEASON = 2026
SPINE = "season_spine"
RECORD_ID = f"concat_ws('__', {LOT}, {YEAR})"

IDENTITY_COLUMNS = (
    "record_id",
    LOT,
    "productivity_lot_key",
    YEAR,
    "plague_zafras",
    "ingenio",
    "mill_name",
)
# Lot attributes that are available before any field visit.
LOT_ATTRIBUTE_COLUMNS = ("productivity_lot_key", "ingenio", "mill_name")
# Available only after the season has been sampled. They leak the target and must never be used as features.
OUTCOME_COLUMNS = (
    "first_visit",
    "last_visit",
    "n_observations",
    "n_core_rainy_observations",
    "n_edge_month_observations",
    "n_nymph_observations_raw",
    "n_valid_nymph_observations",
    "target_max_ninfas_raw",
    "target_max_valid_ninfas",
    "target_plague_gt_050_raw",
    "target",
    "target_status",
    "n_possible_sampling_error",
    "n_extreme_ninfas",
    "n_ninfas_outlier",
    "target_year_rules",
)
FEATURE_FAMILIES = {
    "enso": enso.FEATURES,
    "climate": tuple(climate.FEATURES),
    "plague": tuple(plague.FEATURES),
    "harvest": tuple(harvest.FEATURES),
    "shape": tuple(shapes.FEATURES),
}
FAMILY_COLUMNS = tuple(name for family in FEATURE_FAMILIES.values() for name in family)
DATASET_COLUMNS = (*IDENTITY_COLUMNS, *OUTCOME_COLUMNS, *FAMILY_COLUMNS)

MODEL_FEATURES = tuple(
    name for name in FAMILY_COLUMNS if name not in harvest.PROVENANCE_COLUMNS
)
NUMERIC_FEATURES = tuple(
    name for name in MODEL_FEATURES if name not in harvest.CATEGORICAL_COLUMNS
)

# Training settings that assign roles to this dataset's columns.
ROLE_SETTINGS = {
    "period_column": YEAR,
    "metadata_columns": (LOT,),
    "feature_columns": MODEL_FEATURES,
    "categorical_columns": harvest.CATEGORICAL_COLUMNS,
    "audit_columns": tuple(name for name in OUTCOME_COLUMNS if name != "target"),
}


@dataclass(frozen=True)
class Sources:
    """The source tables used to build the dataset."""

    field_samples: DataFrame
    enso_forecasts: DataFrame
    enso_indices: DataFrame
    lot_climate: DataFrame
    harvest_records: DataFrame
    lot_shapes: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Sources:
        return cls(*(read_table(spark, data_dir, table.name) for table in fields(cls)))

    @classmethod
    def require(cls, spark: SparkSession, data_dir: str) -> None:
        """Raise an error if ``data_dir`` is missing a required table or column."""
        schemas = {table.name: TABLES[table.name] for table in fields(cls)}
        require_tables(spark, data_dir, {**schemas, "lot_shapes": SLIM_SHAPES})

    def with_weather_of(self, lots: Counted) -> Sources:
        """Return a copy with ``lot_climate``, the largest source, prefiltered to ``lots`` before aggregation.

        The filter is approximate, so rows for other lots may remain.
        """
        return replace(
            self, lot_climate=KeyFilter(lots, LOT).keep(self.lot_climate, "cod_cg")
        )

    def of_lots(self, lots: Counted) -> Sources:
        """Return a copy with the lot-level sources prefiltered to ``lots``.

        The filter is approximate. Harvest records are filtered only if ``lots`` includes the harvest join key.
        """
        lot_filter = KeyFilter(lots, LOT)
        harvests = self.harvest_records
        if harvest.HARVEST_KEY in lots.rows.columns:
            harvests = KeyFilter(lots, harvest.HARVEST_KEY).keep(harvests, "lote")
        return replace(
            self,
            field_samples=lot_filter.keep(self.field_samples, "environmental_lot_key"),
            lot_climate=lot_filter.keep(self.lot_climate, "cod_cg"),
            lot_shapes=lot_filter.keep(self.lot_shapes, "environmental_lot_key"),
            harvest_records=harvests,
        )


# Each builder adds a single feature family to a DataFrame of lot-season keys.
FAMILY_BUILDERS: Mapping[
    str, Callable[[DataFrame, Sources, SeasonRules], DataFrame]
] = {
    "enso_features": lambda keys, sources, _: enso.with_enso_features(
        keys, sources.enso_forecasts, sources.enso_indices
    ),
    "climate_history_features": lambda keys, sources, rules: with_history_features(
        keys, [climate.climate_history(sources.lot_climate, rules)], LOT, YEAR
    ),
    "plague_history_features": lambda keys, sources, rules: with_history_features(
        keys, [plague.plague_history(sources.field_samples, rules)], LOT, YEAR
    ),
    "harvest_asof_features": lambda keys, sources, _: harvest.with_harvest_features(
        keys, sources.harvest_records
    ),
    "shape_asof_features": lambda keys, sources, _: shapes.with_shape_features(
        keys, sources.lot_shapes
    ),
}


def with_features(
    seasons: DataFrame,
    sources: Sources,
    rules: SeasonRules = DEFAULT_RULES,
    observe: Callable[..., DataFrame] = lambda df, *families: df,
) -> DataFrame:
    """Add ``FAMILY_COLUMNS`` to labelled or unlabelled lot-seasons, applying ``observe`` after each step.

    Every source is reduced to at most one row per lot and year before it is shuffled. The harvest lookup
    uses a different join key and runs first, while the rows are narrow. Both histories and the lot shapes then
    share one partitioning by lot, and the ENSO features are looked up by year.
    """
    histories = [
        climate.climate_history(sources.lot_climate, rules),
        plague.plague_history(sources.field_samples, rules),
    ]
    df = observe(
        harvest.with_harvest_features(seasons, sources.harvest_records),
        "harvest_asof_features",
    )
    df = observe(
        with_history_features(df, histories, LOT, YEAR),
        "climate_history_features",
        "plague_history_features",
    )
    df = observe(
        shapes.with_shape_features(df, sources.lot_shapes), "shape_asof_features"
    )
    df = observe(
        enso.with_enso_features(df, sources.enso_forecasts, sources.enso_indices),
        "enso_features",
    )
    return df.drop(enso.HAS_ALL_WINDOWS)


def build_feature_families(
    seasons: DataFrame, sources: Sources, rules: SeasonRules = DEFAULT_RULES
) -> dict[str, DataFrame]:
    """Return the spine and one DataFrame per feature family, by name. Each includes the lot-season keys."""
    keys = seasons.select(LOT, YEAR, harvest.HARVEST_KEY)
    return {
        SPINE: seasons,
        **{
            name: build(keys, sources, rules) for name, build in FAMILY_BUILDERS.items()
        },
    }


def register_family_views(sources: Sources, rules: SeasonRules = DEFAULT_RULES) -> None:
    """Register each DataFrame from ``build_feature_families`` as a temporary view."""
    for name, family_df in build_feature_families(
        lot_seasons(sources.field_samples, rules), sources, rules
    ).items():
        family_df.createOrReplaceTempView(name)


def build_spine(
    samples: DataFrame, rules: SeasonRules = DEFAULT_RULES, limit: int | None = None
) -> DataFrame:
    """Return all lot-seasons or, for smoke tests, the first ``limit`` with a known target."""
    seasons = lot_seasons(samples, rules)
    return (
        seasons
        if limit is None
        else seasons.filter("target_trainable").orderBy(YEAR, LOT).limit(limit)
    )


def select_identity_and_outcomes(seasons: DataFrame) -> DataFrame:
    """Select the identity and outcome columns of lot-seasons, using the dataset's column names."""
    labelled_df = seasons.select(
        "*",
        *to_aliased_columns(
            {"record_id": RECORD_ID, "target": "target_plague_gt_050_clean"}
        ),
    )
    return labelled_df.selectExpr(*IDENTITY_COLUMNS, *OUTCOME_COLUMNS)


def labelled_seasons(
    samples: DataFrame, rules: SeasonRules = DEFAULT_RULES
) -> DataFrame:
    """Return the identity and outcome columns of lot-seasons with a known target."""
    return select_identity_and_outcomes(lot_seasons(samples, rules)).filter(
        "target IS NOT NULL"
    )


def build_dataset_rows(
    seasons: DataFrame, sources: Sources, rules: SeasonRules = DEFAULT_RULES
) -> DataFrame:
    """Build dataset rows for the lot-seasons marked as trainable."""
    labelled_df = select_identity_and_outcomes(seasons.filter("target_trainable"))
    return with_features(labelled_df, sources, rules).selectExpr(*DATASET_COLUMNS)


def assemble(sources: Sources, rules: SeasonRules = DEFAULT_RULES) -> DataFrame:
    """Build the dataset as a single query plan."""
    return build_dataset_rows(lot_seasons(sources.field_samples, rules), sources, rules)


def assemble_and_count(
    sources: Sources, rules: SeasonRules = DEFAULT_RULES, limit: int | None = None
) -> tuple[DataFrame, dict[str, int]]:
    """Return the materialized dataset and the lot-season counts before and after each feature family join.

    The counts are collected during execution and include seasons without a target. A mismatch indicates a faulty
    join. If ``limit`` is set, features are computed only for the lots in the first ``limit`` spine rows.
    """
    spine = Counted(
        select_identity_and_outcomes(build_spine(sources.field_samples, rules, limit))
    )
    observations = {}
    sources = (
        sources.with_weather_of(spine) if limit is None else sources.of_lots(spine)
    )

    def observe_row_count(df: DataFrame, *families: str) -> DataFrame:
        observations.update(dict.fromkeys(families, Observation()))
        return df.observe(observations[families[0]], F.count("*").alias("n_rows"))

    dataset = checkpointed(
        with_features(spine.rows, sources, rules, observe_row_count)
        .filter("target IS NOT NULL")
        .selectExpr(*DATASET_COLUMNS)
    )
    # Spark skips stages downstream of an empty one, so an empty spine produces no observed metrics.
    counts = {
        family: spine.n_rows and observation.get["n_rows"]
        for family, observation in observations.items()
    }
    return dataset, {SPINE: spine.n_rows, **counts}


def get_mapped_lots(lot_shapes: DataFrame, season: int) -> DataFrame:
    """Return every lot mapped in or before ``season``, with its latest non-empty productivity key and mill."""

    def latest_non_empty_expr(column: str) -> str:
        value = f"nullif({column}, '')"
        return f"max(struct({value} IS NOT NULL, shape_year, {value} AS value)).value"

    attribute_exprs = dict(
        zip(
            LOT_ATTRIBUTE_COLUMNS,
            map(
                latest_non_empty_expr,
                ("productivity_lot_key", "mill_code", "mill_name"),
            ),
        )
    )
    lot_maps = shapes.clean_lot_maps(lot_shapes).filter(f"shape_year <= {season:d}")
    return (
        lot_maps.groupBy(LOT)
        .agg(*to_aliased_columns(attribute_exprs))
        .selectExpr("*", f"{season:d} AS {YEAR}")
    )


def build_scoring_rows(
    sources: Sources, season: int, rules: SeasonRules = DEFAULT_RULES
) -> DataFrame:
    """Build features for every lot from ``get_mapped_lots``, including lots that have never been sampled."""
    lots = get_mapped_lots(sources.lot_shapes, season).select(
        LOT, harvest.HARVEST_KEY, YEAR
    )
    return with_features(lots, sources, rules).selectExpr(
        f"{RECORD_ID} AS record_id", *lots.columns, *FAMILY_COLUMNS
    )


def labelled_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dataset from the tables in ``data_dir`` without writing it."""
    return assemble(Sources.read(spark, data_dir))


def january_scoring_features(
    spark: SparkSession, data_dir: str, season: int = UPCOMING_SEASON
) -> DataFrame:
    """Build the model input for the upcoming season: all mapped lots, with the same features as the labelled rows."""
    return build_scoring_rows(Sources.read(spark, data_dir), season)
