"""Store the dataset with its manifest and refresh it incrementally as new observations arrive."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.errors import Refused
from lotwatch.operators.joins import Counted
from lotwatch.plans.dataset.assembly import (
    Sources,
    assemble_and_count,
    labelled_seasons,
    with_features,
)
from lotwatch.plans.dataset.manifest import (
    FIRST_VERSION,
    compute_dataset_stats,
    emptiest_columns,
    build_manifest,
    infer_role_settings,
)
from lotwatch.plans.features import plague
from lotwatch.plans.features.seasons import (
    LOT,
    RECIPES,
    STANDARD_RECIPE,
    YEAR,
    SeasonRules,
    visits,
)
from lotwatch.session import run_in_parallel
from lotwatch.sources import files
from lotwatch.sources.versioned import VersionedTable, is_versioned
from lotwatch.sources.workspace import checkpointed, make_unique_path

LAST_BUILD_TIME = datetime(2025, 7, 1, tzinfo=timezone.utc)


class DatasetStore:
    """Manages the versioned table at ``<output_dir>/<recipe>_<version>``, with one manifest per commit.

    ``recipe`` is either a key of ``RECIPES`` or a custom name for the given ``rules``.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        version: str = FIRST_VERSION,
        recipe: str = STANDARD_RECIPE,
        rules: SeasonRules | None = None,
    ):
        if (recipe in RECIPES) == (rules is not None):
            raise Refused(
                f"The recipe {recipe!r} must be one of {list(RECIPES)}, or else come with rules of its own"
            )
        self.recipe = recipe
        self.version = version
        self.rules = rules or RECIPES[recipe]
        self.table = VersionedTable(
            spark, files.join(output_dir, f"{recipe}_{version}")
        )

    def build(self, sources: Sources, limit: int | None = None) -> None:
        """Build and overwrite the dataset. ``limit`` caps the row count for smoke tests."""
        dataset, row_counts = assemble_and_count(sources, self.rules, limit)
        self.replace(dataset)
        self.write_manifest(view_counts=row_counts)

    def replace(
        self, dataset: DataFrame, validator: Callable[[DataFrame], None] | None = None
    ) -> None:
        """Overwrite the table with ``dataset``, unless ``validator`` raises on it."""
        self.table.replace(_cluster_by_season(dataset), validator)

    def refresh(self, sources: Sources, new_samples: DataFrame) -> None:
        """Upsert the rows affected by ``new_samples``, which are in ``sources`` but not yet reflected in the table.

        A sample affects only its own lot, from its season onward. Those rows are recomputed from all their
        samples rather than adjusted in place, so the refresh is idempotent.
        """
        affected_lots = Counted(
            visits(new_samples, self.rules)
            .groupBy(LOT)
            .agg(F.min(YEAR).alias("changed_from"))
        )
        sources = sources.of_lots(affected_lots)
        labelled_df = labelled_seasons(sources.field_samples, self.rules).join(
            affected_lots.join_side(), LOT
        )
        affected_seasons = labelled_df.filter(f"{YEAR} >= changed_from").drop(
            "changed_from"
        )
        self.table.merge(
            _cluster_by_season(
                checkpointed(with_features(affected_seasons, sources, self.rules))
            ),
            ["record_id"],
        )
        self.write_manifest(refreshed_lots=affected_lots.n_rows)

    def write_manifest(
        self, non_feature_columns: Collection[str] = (), **metadata
    ) -> None:
        """Write the stored dataset's manifest. Added columns are features unless listed in ``non_feature_columns``."""
        spark = self.table.spark
        dataset = self.table.read()
        manifest, missing_rates = run_in_parallel(
            spark,
            [
                lambda: build_manifest(
                    compute_dataset_stats(dataset, dataset.columns),
                    self.recipe,
                    self.version,
                    self.rules,
                ),
                lambda: dict(
                    emptiest_columns(dataset)
                    .select("column_name", "missing_rate")
                    .collect()
                ),
            ],
        )
        manifest.update(
            metadata,
            path=self.table.path,
            commit=self.table.version,
            emptiest_columns=missing_rates,
        )
        manifest["training_settings"] = infer_role_settings(
            dict(dataset.dtypes), non_feature_columns
        )
        files.write_json(spark, _manifest_path(self.table), manifest)


def _cluster_by_season(df: DataFrame) -> DataFrame:
    """Range-partition and sort by season and lot, so training scans that filter by season can skip files."""
    return df.repartitionByRange(YEAR, LOT).sortWithinPartitions(YEAR, LOT)


def _manifest_path(table: VersionedTable) -> str:
    return files.join(table.path, "manifests", f"{table.version:08d}.json")


def read_manifest(spark: SparkSession, path: str) -> dict | None:
    """Return the manifest for the current version of the dataset at ``path``, or None if it has none."""
    if not is_versioned(spark, path):
        return None
    manifest_path = _manifest_path(VersionedTable(spark, path))
    return (
        files.read_json(spark, manifest_path)
        if files.exists(spark, manifest_path)
        else None
    )


def build_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    version: str = FIRST_VERSION,
    limit: int | None = None,
    recipe: str = STANDARD_RECIPE,
    rules: SeasonRules | None = None,
) -> DataFrame:
    """Build the dataset from the source tables, store it with its manifest and return the stored rows."""
    Sources.require(spark, data_dir)
    sources = Sources.read(spark, data_dir)
    store = DatasetStore(
        spark, output_dir or make_unique_path(spark, "dataset"), version, recipe, rules
    )
    store.build(sources, limit)
    return store.table.read()


def dataset_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    version: str = FIRST_VERSION,
    since: datetime = LAST_BUILD_TIME,
    recipe: str = STANDARD_RECIPE,
    rules: SeasonRules | None = None,
) -> DataFrame:
    """Refresh the dataset with samples ingested at or after ``since`` and return its rows with their previous targets.

    If no dataset exists yet, it is first built from the samples ingested before ``since``.
    """
    sources = Sources.read(spark, data_dir)
    is_new = F.col("ingested_at_utc") >= F.lit(since)
    store = DatasetStore(
        spark, output_dir or make_unique_path(spark, "dataset"), version, recipe, rules
    )
    if not store.table.exists:
        store.build(
            replace(sources, field_samples=sources.field_samples.filter(~is_new))
        )
    previous_targets = store.table.read().selectExpr(
        "record_id", "target AS previous_target"
    )
    store.refresh(sources, sources.field_samples.filter(is_new))
    return (
        store.table.read()
        .join(previous_targets, "record_id", "left")
        .selectExpr(
            "record_id",
            LOT,
            YEAR,
            "previous_target IS NULL AS is_new",
            "previous_target",
            "target",
            "productivity_lot_key",
            "n_observations",
            *plague.FEATURES,
            "hist_rainy_precip_sum_mm_mean",
            "prod_cierre_date",
            "spatial_shape_year",
        )
    )
