"""Build the dataset manifest: recipe metadata, summary statistics and column roles."""

from __future__ import annotations

import hashlib
import inspect
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from lotwatch.functions.sql import to_aliased_columns
from lotwatch.operators import panel
from lotwatch.operators.distributions import missingness
from lotwatch.operators.joins import union_all
from lotwatch.plans.dataset import assembly
from lotwatch.plans.dataset.assembly import (
    DATASET_COLUMNS,
    IDENTITY_COLUMNS,
    OUTCOME_COLUMNS,
    ROLE_SETTINGS,
    Sources,
)
from lotwatch.plans.features import climate, enso, harvest, plague, seasons, shapes
from lotwatch.plans.features.seasons import (
    DEFAULT_RULES,
    GRAIN,
    STANDARD_RECIPE,
    YEAR,
    SeasonRules,
)
from lotwatch.sources.reports import ReportWriter, utc_now
from lotwatch.sources.workspace import checkpointed

FIRST_VERSION = "v001"
TOP_MISSING_COLUMNS = 20
_FEATURE_TYPES = (
    "string",
    "boolean",
    "tinyint",
    "smallint",
    "int",
    "bigint",
    "float",
    "double",
    "decimal",
)
_RECIPE_MODULES = (seasons, enso, climate, plague, harvest, shapes, assembly, panel)


def count_family_rows(
    sources: Sources, rules: SeasonRules = DEFAULT_RULES
) -> DataFrame:
    """Count the rows in the lot-season spine and in each feature family. A mismatch indicates a faulty join."""
    spine = checkpointed(
        seasons.lot_seasons(sources.field_samples, rules).select(
            *GRAIN, harvest.HARVEST_KEY
        )
    )
    families = assembly.build_feature_families(spine, sources, rules)
    combined_df = union_all(
        family.selectExpr(f"'{name}' AS family") for name, family in families.items()
    )
    return _aggregate_section(
        "view_counts",
        combined_df,
        {name: f"count_if(family = '{name}')" for name in families},
    )


def compute_dataset_stats(
    labelled_df: DataFrame, columns: Sequence[str] = DATASET_COLUMNS
) -> DataFrame:
    """Compute size, class balance and counts by year and target status from the dataset or its labelled lot-seasons."""
    grouped_df = checkpointed(
        labelled_df.groupBy(YEAR, "target_status", "target").agg(
            *to_aliased_columns({"n": "count(*)"})
        )
    )
    summary_exprs = {
        "rows": "coalesce(sum(n), 0)",
        "columns": str(len(columns)),
        # The season year also counts as a feature because it is known in January.
        "feature_columns": str(
            len(set(columns) - {*IDENTITY_COLUMNS, *OUTCOME_COLUMNS}) + 1
        ),
        "target_positive": "coalesce(sum(n * target), 0)",
        "target_negative": "coalesce(sum(n * (1 - target)), 0)",
        "target_rate": "sum(n * target) / sum(n)",
    }
    unpivot_expr = f"stack(2, 'target_years', string({YEAR}), 'target_status_counts', target_status) AS (section, name)"
    counts_df = (
        grouped_df.selectExpr(unpivot_expr, "n")
        .groupBy("section", "name")
        .agg(*to_aliased_columns({"value": "double(sum(n))"}))
    )
    return _aggregate_section("summary", grouped_df, summary_exprs).unionByName(
        counts_df
    )


def _aggregate_section(
    section: str, df: DataFrame, agg_exprs: dict[str, str]
) -> DataFrame:
    map_entries = ", ".join(
        f"'{name}', double({expr})" for name, expr in agg_exprs.items()
    )
    totals_df = df.agg(
        *to_aliased_columns({"n_rows": "count(*)", "figures": f"map({map_entries})"})
    )
    return totals_df.selectExpr(
        f"'{section}' AS section", "explode(figures) AS (name, value)"
    )


def emptiest_columns(dataset: DataFrame, top_n: int = TOP_MISSING_COLUMNS) -> DataFrame:
    return missingness(dataset, dataset.columns).filter(
        f"position <= {top_n} AND missing_rate IS NOT NULL"
    )


def infer_role_settings(
    dtypes: Mapping[str, str], non_feature_columns: Collection[str] = ()
) -> dict:
    """Infer training settings from column types. Added columns become features, with strings treated as categorical."""
    added_columns = [
        name
        for name, dtype in dtypes.items()
        if name not in DATASET_COLUMNS and dtype.partition("(")[0] in _FEATURE_TYPES
    ]
    feature_columns = [
        name
        for name in (*assembly.MODEL_FEATURES, *added_columns)
        if name in dtypes and name not in non_feature_columns
    ]
    categorical_columns = [
        name
        for name in feature_columns
        if name in harvest.CATEGORICAL_COLUMNS or dtypes[name] == "string"
    ]
    return {
        **ROLE_SETTINGS,
        "feature_columns": feature_columns,
        "categorical_columns": categorical_columns,
    }


def build_manifest(
    stats_df: DataFrame, recipe: str, version: str, rules: SeasonRules = DEFAULT_RULES
) -> dict:
    """Build a manifest with statistics by section, recipe metadata, the target definition and column roles."""
    sections = defaultdict(dict)
    for section, name, value in sorted(stats_df.collect(), key=lambda row: row[:2]):
        sections[section][name] = value if name == "target_rate" else int(value)
    module_hashes = {
        module.__name__: hashlib.sha256(inspect.getsource(module).encode()).hexdigest()
        for module in _RECIPE_MODULES
    }
    return {
        "recipe": recipe,
        "version": version,
        "created_at_utc": utc_now(),
        **sections,
        "recipe_sha256": module_hashes,
        "recipe_fingerprint": hashlib.sha256(
            repr((rules, module_hashes)).encode()
        ).hexdigest(),
        "target": {
            "one_row_per": GRAIN,
            "infested_if": f"a reading of ninfas_tallo without {seasons.SUSPECT_FLAG} is above {rules.nymph_limit}",
            "left_out": seasons.UNKNOWN,
        },
        "season_rules": asdict(rules),
        "training_settings": ROLE_SETTINGS,
    }


def dataset_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Preview a build with its manifest statistics as (section, name, value) rows. No feature values are needed."""
    sources = Sources.read(spark, data_dir)
    labelled_df = assembly.labelled_seasons(sources.field_samples)
    stats_df = checkpointed(
        count_family_rows(sources).unionByName(compute_dataset_stats(labelled_df))
    )
    ReportWriter(spark, "dataset-manifest", output_dir).json(
        "manifest", build_manifest(stats_df, STANDARD_RECIPE, FIRST_VERSION)
    )
    return stats_df


def dataset_missingness_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 dataset columns with the highest missing rates."""
    return emptiest_columns(assembly.labelled_dataset(spark, data_dir))
