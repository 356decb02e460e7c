"""Store the lot-season spine and each feature family as separate tables, all bucketed by lot.

Sources are updated at different times. When new climate or shape data arrives, only the affected family is
recomputed, and the dataset is reassembled with bucketed sort-merge joins that need no shuffle.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotwatch.errors import Refused
from lotwatch.operators.joins import Counted
from lotwatch.plans.dataset.assembly import (
    DATASET_COLUMNS,
    FAMILY_BUILDERS,
    SPINE,
    Sources,
    select_identity_and_outcomes,
)
from lotwatch.plans.features.harvest import HARVEST_KEY
from lotwatch.plans.features.seasons import (
    DEFAULT_RULES,
    GRAIN,
    LOT,
    YEAR,
    SeasonRules,
    lot_seasons,
)
from lotwatch.session import run_in_parallel, get_shuffle_partitions
from lotwatch.sources import files
from lotwatch.sources.bucketed import BucketSpec
from lotwatch.sources.workspace import make_unique_path

DATASET = "dataset"


class FamilyTables:
    """Bucketed tables under ``folder``. Each build commits a numbered manifest of table paths; reads use the latest.

    The bucket count is fixed when the spine is built and defaults to the session's number of shuffle partitions.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: SeasonRules = DEFAULT_RULES
    ):
        self.spark = spark
        self.folder = str(folder)
        self.rules = rules
        manifest_dir = files.join(self.folder, "builds")
        self._n_builds = (
            len(files.list_names(spark, manifest_dir))
            if files.exists(spark, manifest_dir)
            else 0
        )
        self._build = (
            files.read_json(spark, self._build_path(self._n_builds))
            if self._n_builds
            else None
        )

    def build(self, sources: Sources, n_buckets: int | None = None) -> None:
        """Compute and write the spine, every feature family and the dataset."""
        manifest = {
            "rules": repr(self.rules),
            "n_buckets": n_buckets or get_shuffle_partitions(self.spark),
            "tables": {},
        }
        self._write(manifest, SPINE, lot_seasons(sources.field_samples, self.rules))
        self._complete(manifest, sources, FAMILY_BUILDERS)

    def rebuild(self, sources: Sources, families: Collection[str]) -> None:
        """Recompute ``families`` for the stored spine, reading only their sources, and reassemble the dataset."""
        if unknown := sorted(set(families) - set(FAMILY_BUILDERS)):
            raise Refused(
                f"There are no families {unknown}; there are {list(FAMILY_BUILDERS)}"
            )
        if not self._build or self._build["rules"] != repr(self.rules):
            raise Refused(
                f"{self.folder} holds no tables that were built under these rules"
            )
        self._complete(
            {**self._build, "tables": dict(self._build["tables"])}, sources, families
        )

    def read(self, name: str = DATASET) -> DataFrame:
        """Read a stored table. Joins and windows on the lot key need no shuffle, and filtering on a lot reads one bucket."""
        return self._read(self._build, name)

    def path(self, name: str = DATASET) -> str:
        """Return the table's path, which can also be read as plain Parquet."""
        return files.join(self.folder, self._build["tables"][name]["folder"])

    def assemble(self) -> DataFrame:
        """Build the dataset by joining the stored spine and feature families."""
        return self._assemble(self._build)

    def _complete(
        self, manifest: dict, sources: Sources, families: Collection[str]
    ) -> None:
        keys = Counted(self._read(manifest, SPINE).select(*GRAIN, HARVEST_KEY))
        sources = sources.with_weather_of(keys)

        def write_family(name: str) -> None:
            self._write(
                manifest,
                name,
                FAMILY_BUILDERS[name](keys.rows, sources, self.rules).drop(HARVEST_KEY),
            )

        run_in_parallel(self.spark, [partial(write_family, name) for name in families])
        self._write(manifest, DATASET, self._assemble(manifest), is_dealt=True)
        files.write_json(
            self.spark, self._build_path(self._n_builds + 1), manifest, indent=None
        )
        self._n_builds, self._build = self._n_builds + 1, manifest

    def _assemble(self, manifest: dict) -> DataFrame:
        # BETWEEN keeps the year out of the equi-join keys. It is not a bucket column, so Spark would shuffle both sides.
        join_condition = F.expr(f"{LOT} = _lot AND {YEAR} BETWEEN _year AND _year")
        df = select_identity_and_outcomes(self._read(manifest, SPINE)).filter(
            "target IS NOT NULL"
        )
        for name in FAMILY_BUILDERS:
            family_df = self._read(manifest, name).withColumnsRenamed(
                {LOT: "_lot", YEAR: "_year"}
            )
            df = df.join(family_df.hint("merge"), join_condition, "left").drop(
                "_lot", "_year"
            )
        return df.selectExpr(*DATASET_COLUMNS)

    def _write(
        self, manifest: dict, name: str, df: DataFrame, is_dealt: bool = False
    ) -> None:
        path = make_unique_path(self.spark, name, self.folder)
        _get_bucket_spec(manifest).write(df, path, is_dealt)
        manifest["tables"][name] = {
            "folder": path.rpartition("/")[2],
            "schema": df.schema.jsonValue(),
        }

    def _read(self, manifest: dict | None, name: str) -> DataFrame:
        if not manifest or name not in manifest["tables"]:
            raise Refused(f"{self.folder} holds no table {name}")
        table = manifest["tables"][name]
        path = files.join(self.folder, table["folder"])
        schema = StructType.fromJson(table["schema"])
        return _get_bucket_spec(manifest).read(self.spark, path, schema)

    def _build_path(self, build_number: int) -> str:
        return files.join(self.folder, "builds", f"{build_number:08d}.json")


def _get_bucket_spec(manifest: dict) -> BucketSpec:
    return BucketSpec(manifest["n_buckets"], LOT, [YEAR])


def bucketed_dataset(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    n_buckets: int | None = None,
    only: Collection[str] | None = None,
) -> DataFrame:
    """Write the families and dataset bucketed by lot, or rebuild the families in ``only``. Return the stored dataset."""
    Sources.require(spark, data_dir)
    tables = FamilyTables(spark, folder or make_unique_path(spark, "families"))
    sources = Sources.read(spark, data_dir)
    if only:
        tables.rebuild(sources, only)
    else:
        tables.build(sources, n_buckets)
    return tables.read()
