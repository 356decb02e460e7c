"""Build datasets from a directory of SQL steps, so new feature families need no Python changes.

Steps can read other steps, tables in the data directory and ``BUILT_IN_STEPS``. The ``dataset`` step produces the
stored output. An optional ``recipe.json`` can set default ``parameters``, ``season_rules`` overrides, added columns
to exclude from the features (``not_features``), and the date column of each custom table (``dated_by``).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, fields
from functools import cached_property, partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lotwatch.errors import Refused
from lotwatch.operators.joins import Counted
from lotwatch.plans.dataset import assembly
from lotwatch.plans.dataset.assembly import FAMILY_BUILDERS, SPINE, Sources
from lotwatch.plans.dataset.cutoff import JanuaryCutoff
from lotwatch.plans.dataset.manifest import FIRST_VERSION
from lotwatch.plans.dataset.storage import DatasetStore
from lotwatch.plans.features import climate, neighbors, plague, satellite, seasons
from lotwatch.plans.features.harvest import HARVEST_KEY
from lotwatch.plans.features.seasons import GRAIN, YEAR, SeasonRules
from lotwatch.session import run_in_parallel, create_isolated_session
from lotwatch.sources import files
from lotwatch.sources.schemas import TABLES
from lotwatch.sources.sql_steps import SqlSteps
from lotwatch.sources.tables import read_table, list_table_names
from lotwatch.sources.workspace import checkpointed, make_unique_path

FINAL_STEP = "dataset"
REQUIRED_COLUMNS = ("record_id", *GRAIN, "target", "target_status")
FARM_RECIPE_DIR = f"file://{Path(__file__).parents[2] / 'recipes' / 'farm_pressure'}"


@dataclass
class RecipeInputs:
    """Inputs to the built-in steps. The lot-season spine is computed lazily and cached."""

    table: Callable[[str], DataFrame]
    rules: SeasonRules
    limit: int | None = None
    january: JanuaryCutoff | None = None

    @cached_property
    def spine(self) -> DataFrame:
        sampled_df = assembly.build_spine(
            self.table("field_samples"), self.rules, self.limit
        )
        return checkpointed(
            self.january.spine(sampled_df) if self.january else sampled_df
        )

    @cached_property
    def keys(self) -> Counted:
        return Counted(self.spine.select(*GRAIN, HARVEST_KEY))

    @cached_property
    def sources(self) -> Sources:
        sources = Sources(*(self.table(source.name) for source in fields(Sources)))
        return (
            sources.with_weather_of(self.keys)
            if self.limit is None
            else sources.of_lots(self.keys)
        )


def _build_family(name: str, made_of: RecipeInputs) -> DataFrame:
    return FAMILY_BUILDERS[name](
        made_of.keys.rows, made_of.sources, made_of.rules
    ).drop(HARVEST_KEY)


def _build_outcomes(made_of: RecipeInputs) -> DataFrame:
    return plague.yearly_outcomes(made_of.table("field_samples"), made_of.rules)


_STEPS_REQUIRING_ALL_SOURCES = ("labelled_dataset", *FAMILY_BUILDERS)
BUILT_IN_STEPS: Mapping[str, Callable[[RecipeInputs], DataFrame]] = {
    SPINE: lambda made_of: made_of.spine,
    "labelled_dataset": lambda made_of: assembly.build_dataset_rows(
        made_of.spine, made_of.sources, made_of.rules
    ),
    **{name: partial(_build_family, name) for name in FAMILY_BUILDERS},
    "eligible_observations": lambda made_of: seasons.filter_eligible_visits(
        made_of.table("field_samples"), made_of.rules
    ),
    "lot_year_targets": _build_outcomes,
    "climate_annual": lambda made_of: climate.aggregate_annual_climate(
        made_of.table("lot_climate"), made_of.rules
    ),
    "neighbor_pressure_features": lambda made_of: neighbors.neighbor_pressure(
        made_of.spine, _build_outcomes(made_of), made_of.table("lot_shapes")
    ),
    "satellite_features": lambda made_of: satellite.with_satellite_features(
        made_of.spine.select(*GRAIN, HARVEST_KEY),
        made_of.table("vegetation_indices"),
        made_of.table("radar_readings"),
    ).drop(HARVEST_KEY),
}


class SqlRecipe:
    """A recipe loaded from and named after ``folder``. Steps receive the season rules as additional parameters."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        parameters: Mapping[str, object] | None = None,
    ):
        self.spark = spark
        self.name = files.qualified(spark, folder).rpartition("/")[2]
        self.steps = SqlSteps(spark, folder)
        if FINAL_STEP not in self.steps.steps:
            raise Refused(
                f"The recipe {self.name} lacks its final step, {FINAL_STEP}.sql"
            )
        config_path = files.join(folder, "recipe.json")
        config = (
            files.read_json(spark, config_path)
            if files.exists(spark, config_path)
            else {}
        )
        rule_overrides = config.get("season_rules", {})
        unknown_keys = set(config) - {
            "parameters",
            "season_rules",
            "not_features",
            "dated_by",
        }
        if unknown_keys := unknown_keys | (
            set(rule_overrides) - {rule.name for rule in fields(SeasonRules)}
        ):
            raise Refused(f"Unknown entries in {config_path}: {sorted(unknown_keys)}")
        self.rules = SeasonRules(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in rule_overrides.items()
            }
        )
        self.parameters = {**config.get("parameters", {}), **(parameters or {})}
        self.not_features = config.get("not_features", [])
        self.dated_by = config.get("dated_by", {})

    def build(
        self, data_dir: str, output_dir: str, version: str, limit: int | None = None
    ) -> DatasetStore:
        """Run the steps and store the dataset with its manifest. ``limit`` caps the number of labelled lot-seasons."""
        store = DatasetStore(self.spark, output_dir, version, self.name, self.rules)
        self.rehearse(data_dir)
        results = self.run(data_dir, limit)
        store.replace(results[FINAL_STEP], _require_unique_ids)
        row_counts = run_in_parallel(self.spark, [df.count for df in results.values()])
        step_metadata = {
            name: self.steps.steps[name].description(n_rows)
            for name, n_rows in zip(results, row_counts)
        }
        store.write_manifest(
            self.not_features, steps=step_metadata, parameters=self.parameters
        )
        return store

    def rehearse(self, data_dir: str) -> None:
        """Dry-run all steps on empty tables to catch errors before any data is processed."""
        self._require_inputs(data_dir)
        final_df = self.steps.check(
            self._session(data_dir, with_rows=False), self._arguments()
        )[FINAL_STEP]
        if missing_columns := [
            name for name in REQUIRED_COLUMNS if name not in final_df.columns
        ]:
            raise Refused(f"The step {FINAL_STEP} lacks the columns {missing_columns}")

    def run(self, data_dir: str, limit: int | None = None) -> dict[str, DataFrame]:
        """Run all steps and return their results keyed by step name."""
        return self.steps.run(self._session(data_dir, limit=limit), self._arguments())

    def run_in_january(self, data_dir: str, season: int, lots: DataFrame) -> DataFrame:
        """Build rows for ``lots`` in ``season`` from source data as of its January 31. All outcome columns are null."""
        session = self._session(
            data_dir, january=JanuaryCutoff(season, lots, self.dated_by)
        )
        season_df = self.steps.run(session, self._arguments())[FINAL_STEP].filter(
            f"{YEAR} = {season:d}"
        )
        _require_unique_ids(season_df)
        return season_df

    def _arguments(self) -> dict[str, object]:
        rules = {
            name: list(value) if isinstance(value, tuple) else value
            for name, value in asdict(self.rules).items()
        }
        return rules | self.parameters

    def _require_inputs(self, data_dir: str) -> None:
        tables = list_table_names(self.spark, data_dir)
        if unknown_tables := sorted(self.dated_by.keys() - tables):
            raise Refused(
                f"The recipe {self.name} dates the tables {unknown_tables}, which do not exist"
            )
        available_inputs = {*BUILT_IN_STEPS, *tables}
        if name_collisions := sorted(available_inputs & self.steps.steps.keys()):
            raise Refused(
                f"The steps {name_collisions} have the names of tables or built-in results"
            )
        for step in self.steps.steps.values():
            if missing_inputs := sorted(
                step.reads - available_inputs - self.steps.steps.keys()
            ):
                raise Refused(
                    f"{step.file_name} reads {missing_inputs}, but no such step, table or built-in result exists"
                )
        if self.steps.inputs.intersection(_STEPS_REQUIRING_ALL_SOURCES):
            Sources.require(self.spark, data_dir)

    def _session(
        self,
        data_dir: str,
        with_rows: bool = True,
        limit: int | None = None,
        january: JanuaryCutoff | None = None,
    ) -> SparkSession:
        """Create an isolated session with temp views for the step inputs, leaving the caller's views unchanged."""
        session = create_isolated_session(self.spark)

        def load_table(name: str) -> DataFrame:
            df = read_table(session, data_dir, name, declared=name in TABLES)
            df = january.known_rows(name, df) if january else df
            return df if with_rows else df.limit(0)

        recipe_inputs = RecipeInputs(load_table, self.rules, limit, january)
        for name in sorted(self.steps.inputs):
            (
                BUILT_IN_STEPS[name](recipe_inputs)
                if name in BUILT_IN_STEPS
                else load_table(name)
            ).createOrReplaceTempView(name)
        return session


def _require_unique_ids(dataset: DataFrame) -> None:
    """Raise on duplicate or null record IDs. Joining a step that is not keyed by lot and year causes row fan-out."""
    if (
        violation := dataset.groupBy("record_id")
        .count()
        .filter("count > 1 OR record_id IS NULL")
        .first()
    ):
        raise Refused(
            f"The step {FINAL_STEP} gives {violation['count']} rows with the record_id {violation.record_id!r}"
        )


def build_from_sql(
    spark: SparkSession,
    data_dir: str,
    recipe_dir: str,
    output_dir: str | None = None,
    version: str = FIRST_VERSION,
    parameters: Mapping[str, object] | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Build a dataset from the SQL recipe in ``recipe_dir`` and return the stored rows."""
    recipe = SqlRecipe(spark, str(recipe_dir), parameters)
    return recipe.build(
        data_dir, output_dir or make_unique_path(spark, "dataset"), version, limit
    ).table.read()


def sql_recipe_build(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Build the farm pressure recipe and return its prior-year farm infestation features alongside one feature
    from each other family."""
    return build_from_sql(spark, data_dir, FARM_RECIPE_DIR, **options).select(
        "record_id",
        *GRAIN,
        "target",
        "enso_jan_oni",
        "hist_rainy_precip_sum_mm_mean",
        "plague_prev_year",
        "prod_cierre_date",
        "spatial_shape_year",
        "farm_known_lots",
        "farm_infested_lots",
        "farm_infested_share",
    )
