"""Command-line interface: ``python -m lotwatch COMMAND``. Validation failures are logged and exit with status 2."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lotwatch.errors import Refused
from lotwatch.learning.run import run_training
from lotwatch.learning.settings import RunSettings
from lotwatch.learning.shapley import SamplingConfig, mean_absolute_contributions
from lotwatch.learning.tracking import RunLog
from lotwatch.operators.categories import RARE_MAX_ROWS
from lotwatch.plans.dataset import (
    audit,
    category_qa,
    family_tables,
    recipe_replay,
    recipes,
    sql_recipe,
    storage,
)
from lotwatch.plans.dataset.assembly import FAMILY_BUILDERS
from lotwatch.plans.dataset.manifest import FIRST_VERSION
from lotwatch.plans.explore import locations, source_catalog, tables
from lotwatch.plans.features.seasons import RECIPES, STANDARD_RECIPE
from lotwatch.plans.ingest import database, deliveries, lookup, map_extract, uploads
from lotwatch.plans.ingest.observations import OBSERVATION_KEYS
from lotwatch.plans.scores import tracking
from lotwatch.plans.training import (
    encodings,
    explanations,
    final_model,
    january,
    studies,
)
from lotwatch.session import build_session
from lotwatch.sources import files
from lotwatch.sources.datasets import read_dataset
from lotwatch.sources.jdbc import Database
from lotwatch.sources.reports import ReportWriter
from lotwatch.sources.versioned import VersionedTable
from lotwatch.streaming import ingestion, scoring, summaries
from lotwatch.streaming.runner import Pace

log = logging.getLogger("lotwatch")

Command = Callable[..., DataFrame | None]
_COMMANDS: dict[str, tuple[Command, dict[str, dict]]] = {}
_MAX_DISPLAY_ROWS = 30


def _required_option(help_text: str, **kwargs) -> dict:
    return {"required": True, "help": help_text, **kwargs}


_DATA_DIR_OPTION = _required_option("the folder of source tables")
_OUTPUT_DIR_OPTION = _required_option("where the run gets a folder of reports")
_STORE_OPTION = _required_option("the folder of stored datasets")
_TARGET_OPTION = _required_option("the table to write")
_VERSION_OPTION = {"default": FIRST_VERSION, "help": "the dataset's version name"}
_RECIPE_OPTION = {
    "default": STANDARD_RECIPE,
    "choices": list(RECIPES),
    "help": "the rules for seasons and targets",
}
_RECIPE_DIR_OPTION = _required_option(
    "the folder of SQL steps, which also names the recipe"
)
_PARAMETERS_OPTION = {
    "type": json.loads,
    "help": "JSON of values for the steps' named parameters",
}
_LIMIT_OPTION = {"type": int, "help": "build only this many rows, for a smoke test"}
_BUNDLE_OPTION = _required_option("the folder of a serving bundle")
_CONFIG_OPTION = {"help": "a JSON file of training settings to change"}
_STREAMING_JOBS = {
    "uploads": ingestion.start_upload_ingest,
    "season-targets": summaries.start_season_targets,
    "climate": summaries.start_climate_annual,
    "recall": summaries.start_recall_monitor,
    "scoring": scoring.start_scoring,
}


def _register_command(name: str, **options: dict) -> Callable[[Command], Command]:
    """Register a function as a subcommand. Each option holds the ``add_argument`` kwargs for one of its arguments."""

    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


@_register_command(
    "load-observations",
    source=_required_option("a CSV file, or a folder of deliveries"),
    target=_TARGET_OPTION,
    line_breaks={
        "action": argparse.BooleanOptionalAction,
        "default": True,
        "help": "whether values may hold line breaks; without them, a large file is read in parallel",
    },
)
def _load_observations(spark: SparkSession, **options) -> DataFrame:
    """Load each CSV delivery into the observation table atomically."""
    return deliveries.load_deliveries(spark, **options).orderBy("upload_id")


@_register_command(
    "upsert-observations",
    data_dir=_DATA_DIR_OPTION,
    target_dir=_required_option("where the merged table lies"),
)
def _upsert_observations(
    spark: SparkSession, data_dir: str, target_dir: str
) -> DataFrame:
    """Upsert delivered rows into the observation table, keeping the latest version of each record."""
    return (
        uploads.upsert_observations(spark, data_dir, target_dir)
        .groupBy("action")
        .count()
    )


@_register_command(
    "find-observations",
    table=_required_option("the loaded observation table"),
    key=_required_option("the key to look up", choices=list(OBSERVATION_KEYS)),
    value=_required_option(
        "the parts of one value; may be given several times", nargs="+", action="append"
    ),
)
def _find_observations(
    spark: SparkSession, table: str, key: str, value: list[list[str]]
) -> DataFrame:
    """Look up stored observations by one or more key values."""
    return lookup.find_observations(spark, table, key, value)


@_register_command(
    "load-shapes",
    source=_required_option("the Parquet map extract"),
    target=_TARGET_OPTION,
)
def _load_shapes(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Overwrite the compact shape table from a map extract."""
    return map_extract.replace_shapes(
        spark.read.parquet(source), VersionedTable(spark, target)
    )


@_register_command(
    "extract",
    config=_required_option(
        "JSON with url, properties, and extracts of name, query and split_column"
    ),
    data_dir=_DATA_DIR_OPTION,
    connections={"type": int, "default": 8, "help": "parallel connections per table"},
)
def _extract(
    spark: SparkSession, config: str, data_dir: str, connections: int
) -> DataFrame:
    """Copy tables or query results from a relational database."""
    db_config = files.read_json(spark, config)
    extracts = [database.Extract(**extract) for extract in db_config.pop("extracts")]
    return database.extract_tables(
        spark, Database(**db_config), extracts, data_dir, connections
    )


@_register_command(
    "explore",
    data_dir=_DATA_DIR_OPTION,
    output_dir=_OUTPUT_DIR_OPTION,
    names={
        "nargs": "+",
        "default": tables.FEATURE_SOURCES,
        "help": "the tables to profile",
    },
)
def _explore(
    spark: SparkSession, data_dir: str, output_dir: str, names: Sequence[str]
) -> DataFrame:
    """Profile the source tables and compare their lot keys."""
    return tables.explore_sources(spark, data_dir, names, output_dir)


@_register_command(
    "catalog",
    data_dir=_DATA_DIR_OPTION,
    output_dir=_OUTPUT_DIR_OPTION,
    names={
        "nargs": "+",
        "default": source_catalog.SOURCE_TABLES,
        "help": "the tables to publish",
    },
    database={
        "help": "the catalog database; by default one that is named after the data folder"
    },
)
def _publish_catalog(spark: SparkSession, **options) -> DataFrame:
    """Register the source tables and observation views in the Spark catalog and show their sizes."""
    columns_df = source_catalog.source_catalog(spark, **options)
    return (
        columns_df.groupBy("relation_name", "kind", "n_rows", "size_bytes")
        .count()
        .orderBy("relation_name")
    )


@_register_command(
    "sql", data_dir=_DATA_DIR_OPTION, statement=_required_option("a Spark SQL query")
)
def _run_sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Query the source tables and the observation views by name."""
    return source_catalog.query_sources(spark, data_dir, statement)


@_register_command(
    "audit-locations", data_dir=_DATA_DIR_OPTION, output_dir=_OUTPUT_DIR_OPTION
)
def _audit_locations(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Check each observation's coordinates against the lot map."""
    audit_df = locations.sample_location_audit(spark, data_dir)
    return (
        ReportWriter(spark, "locations", output_dir)
        .parquet("samples", audit_df)
        .groupBy("status")
        .count()
    )


@_register_command("audit", data_dir=_DATA_DIR_OPTION, output_dir=_OUTPUT_DIR_OPTION)
def _audit(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Audit the lot-seasons, their targets and their source coverage."""
    return audit.summary(audit.spine_audit(spark, data_dir, output_dir))


@_register_command(
    "build-dataset",
    data_dir=_DATA_DIR_OPTION,
    output_dir=_STORE_OPTION,
    recipe=_RECIPE_OPTION,
    version=_VERSION_OPTION,
    limit=_LIMIT_OPTION,
)
def _build_dataset(spark: SparkSession, **options) -> DataFrame:
    """Build and store the January risk dataset with its manifest."""
    return storage.build_dataset(spark, **options).groupBy("target_status").count()


@_register_command(
    "build-sql",
    data_dir=_DATA_DIR_OPTION,
    recipe_dir=_RECIPE_DIR_OPTION,
    output_dir=_STORE_OPTION,
    version=_VERSION_OPTION,
    parameters=_PARAMETERS_OPTION,
    limit=_LIMIT_OPTION,
)
def _build_sql(spark: SparkSession, **options) -> DataFrame:
    """Build and store a dataset from a folder of SQL steps."""
    return sql_recipe.build_from_sql(spark, **options).groupBy("target_status").count()


@_register_command(
    "describe-season",
    data_dir=_DATA_DIR_OPTION,
    recipe_dir=_RECIPE_DIR_OPTION,
    season=_required_option("the year of the coming rainy season", type=int),
    output_dir=_OUTPUT_DIR_OPTION,
    parameters=_PARAMETERS_OPTION,
)
def _build_season_features(spark: SparkSession, **options) -> DataFrame:
    """Build and store a SQL recipe's scoring features for every mapped lot in an upcoming season."""
    return (
        recipe_replay.recipe_scoring_features(spark, **options)
        .groupBy("mill_name")
        .count()
    )


@_register_command(
    "audit-leakage",
    data_dir=_DATA_DIR_OPTION,
    recipe_dir=_RECIPE_DIR_OPTION,
    seasons={
        "nargs": "+",
        "type": int,
        "default": argparse.SUPPRESS,
        "help": "by default all past seasons",
    },
    output_dir=_OUTPUT_DIR_OPTION,
    parameters=_PARAMETERS_OPTION,
)
def _audit_leakage(spark: SparkSession, **options) -> DataFrame:
    """Show the features of a SQL recipe that leak data dated after January 31 of their season."""
    return (
        recipe_replay.recipe_leakage_audit(spark, **options)
        .filter("leaks")
        .orderBy("feature")
    )


@_register_command(
    "build-families",
    data_dir=_DATA_DIR_OPTION,
    folder=_required_option("where the bucketed tables lie"),
    n_buckets={"type": int, "help": "by default the number of shuffle partitions"},
    only={
        "nargs": "+",
        "choices": list(FAMILY_BUILDERS),
        "help": "renew just these families of an earlier build",
    },
)
def _build_feature_families(spark: SparkSession, **options) -> DataFrame:
    """Store each feature family bucketed by lot, and join them into the dataset without a shuffle."""
    return (
        family_tables.bucketed_dataset(spark, **options)
        .groupBy("target_status")
        .count()
    )


@_register_command(
    "refresh-dataset",
    data_dir=_DATA_DIR_OPTION,
    output_dir=_STORE_OPTION,
    recipe=_RECIPE_OPTION,
    version=_VERSION_OPTION,
    since=_required_option(
        "when it was last built; UTC unless an offset is given",
        type=datetime.fromisoformat,
    ),
)
def _refresh_dataset(spark: SparkSession, since: datetime, **options) -> DataFrame:
    """Refresh a stored dataset with newly arrived observations."""
    since = since if since.tzinfo else since.replace(tzinfo=timezone.utc)
    return (
        storage.dataset_refresh(spark, since=since, **options)
        .groupBy("is_new", "previous_target", "target")
        .count()
    )


@_register_command(
    "compare-recipes",
    data_dir=_DATA_DIR_OPTION,
    output_dir=_STORE_OPTION,
    version=_VERSION_OPTION,
    recipes=_required_option("the two recipes", nargs=2, choices=list(RECIPES)),
)
def _compare_recipes(spark: SparkSession, **options) -> DataFrame:
    """Build and store the dataset under two recipes, and count the rows that differ."""
    return recipes.recipe_comparison(spark, **options).groupBy("outcome").count()


@_register_command(
    "category-qa",
    dataset=_required_option("the stored dataset"),
    output_dir=_OUTPUT_DIR_OPTION,
    rare_rows={
        "type": int,
        "default": RARE_MAX_ROWS,
        "help": "a value on at most this many rows is rare",
    },
)
def _run_category_qa(spark: SparkSession, **options) -> DataFrame:
    """Run data quality checks on a dataset's categorical columns."""
    return category_qa.write_category_reports(spark, **options)


def _build_training_options() -> dict[str, dict]:
    options = {}
    for setting in fields(RunSettings):
        arg_type = (
            type(setting.default) if isinstance(setting.default, (int, float)) else str
        )
        options[setting.name] = {
            "type": json.loads if setting.name == "fixed_params" else arg_type,
            "choices": list(filter(None, setting.metadata.get("choices") or ()))
            or None,
            "help": setting.metadata["help"],
            "default": argparse.SUPPRESS,
        }
    return options


@_register_command(
    "train",
    config={"help": "a JSON file of settings; arguments take precedence"},
    **_build_training_options(),
)
def _train(spark: SparkSession, config: str | None, **given) -> DataFrame:
    """Run a training stage. A stored dataset's manifest supplies its column roles."""
    given = {**(files.read_json(spark, config) if config else {}), **given}
    manifest = (
        storage.read_manifest(spark, given["dataset"]) if given.get("dataset") else None
    )
    run = run_training(
        spark,
        RunSettings.from_mapping(
            {**(manifest or {}).get("training_settings", {}), **given}
        ),
    )
    return run.tables.get("fold_metrics", run.tables["folds"])


@_register_command(
    "regularisation",
    data_dir=_DATA_DIR_OPTION,
    output_dir=_OUTPUT_DIR_OPTION,
    config=_CONFIG_OPTION,
    leaf_sizes={
        "nargs": "*",
        "type": int,
        "default": argparse.SUPPRESS,
        "help": "least numbers of rows in a leaf",
    },
    penalties={
        "nargs": "*",
        "type": float,
        "default": argparse.SUPPRESS,
        "help": "L2 penalties on leaves",
    },
)
def _compare_regularisation(
    spark: SparkSession, config: str | None, **options
) -> DataFrame:
    """Compare leaf sizes and L2 penalties of the boosted trees on the walk-forward folds."""
    overrides = files.read_json(spark, config) if config else {}
    return studies.regularisation_study(spark, **{**overrides, **options}).orderBy(
        "setting", "fold"
    )


@_register_command(
    "leaf-penalties",
    data_dir=_DATA_DIR_OPTION,
    output_dir=_OUTPUT_DIR_OPTION,
    config=_CONFIG_OPTION,
    penalties={
        "type": json.loads,
        "default": argparse.SUPPRESS,
        "help": "JSON of [l1, l2] pairs",
    },
)
def _compare_leaf_penalties(
    spark: SparkSession, config: str | None, **options
) -> DataFrame:
    """Compare L1 and L2 penalties on the leaf values of boosted trees on the walk-forward folds."""
    overrides = files.read_json(spark, config) if config else {}
    return studies.leaf_penalty_study(spark, **{**overrides, **options}).orderBy(
        "setting", "fold"
    )


@_register_command(
    "ablation",
    data_dir=_DATA_DIR_OPTION,
    output_dir=_OUTPUT_DIR_OPTION,
    config=_CONFIG_OPTION,
    groups={
        "type": json.loads,
        "default": argparse.SUPPRESS,
        "help": "JSON of names with their lists of features",
    },
)
def _run_ablation(spark: SparkSession, config: str | None, **options) -> DataFrame:
    """Retrain the January model with each feature group left out. Groups default to the feature families."""
    overrides = files.read_json(spark, config) if config else {}
    ablation_df = studies.feature_family_ablation(spark, **{**overrides, **options})
    return ablation_df.select("left_out", "mean_ap_loss").distinct()


@_register_command(
    "compare-encodings",
    data_dir=_DATA_DIR_OPTION,
    output_dir=_OUTPUT_DIR_OPTION,
    config=_CONFIG_OPTION,
)
def _compare_encodings(spark: SparkSession, config: str | None, **options) -> DataFrame:
    """Compare categorical levels with target encoding from prior periods on the walk-forward folds."""
    overrides = files.read_json(spark, config) if config else {}
    return encodings.category_encoding_study(spark, **{**overrides, **options}).orderBy(
        "encoding", "fold"
    )


@_register_command(
    "leaderboard",
    tracking_dir=_required_option("the run log"),
    data_dir={"help": "first enter the models of this folder's score log"},
    experiment={"help": "the only experiment to enter and show"},
)
def _build_leaderboard(
    spark: SparkSession, tracking_dir: str, data_dir: str | None, experiment: str | None
) -> DataFrame:
    """Rank the logged runs within their experiments."""
    if data_dir:
        tracking.experiment_leaderboard(spark, data_dir, tracking_dir, experiment)
    leaderboard = (
        RunLog(spark, tracking_dir).leaderboard().orderBy("experiment", "position")
    )
    return (
        leaderboard.filter(leaderboard["experiment"] == experiment)
        if experiment
        else leaderboard
    )


@_register_command(
    "score",
    dataset=_required_option("the rows to score"),
    bundle=_BUNDLE_OPTION,
    target=_TARGET_OPTION,
    periods=_required_option("the periods to score", nargs="+"),
    period_column={"default": RunSettings.period_column},
    carry={
        "nargs": "+",
        "default": [RunSettings.row_id_column],
        "help": "columns to keep beside the scores",
    },
)
def _score(
    spark: SparkSession,
    dataset: str,
    bundle: str,
    target: str,
    periods: list[str],
    period_column: str,
    carry: list[str],
) -> DataFrame:
    """Score periods with a saved bundle, overwriting their existing scores."""
    df = _read_scoring_dataset(spark, bundle, dataset, carry)
    return final_model.score_periods(df, bundle, target, period_column, periods, carry)


@_register_command(
    "explain",
    dataset=_required_option("the rows to explain"),
    bundle=_BUNDLE_OPTION,
    output_dir=_OUTPUT_DIR_OPTION,
    row_id={"default": RunSettings.row_id_column},
    max_error={
        "type": float,
        "default": SamplingConfig.max_error,
        "help": "the largest standard error to accept",
    },
)
def _explain(
    spark: SparkSession, dataset: str, bundle: str, max_error: float, **options
) -> DataFrame:
    """Explain a saved model's predicted probability for each row with per-feature Shapley values."""
    df = _read_scoring_dataset(spark, bundle, dataset, [options["row_id"]])
    shapley_df = explanations.explain_records(
        df, bundle, precision=SamplingConfig(max_error), **options
    )
    return mean_absolute_contributions(shapley_df)


def _read_scoring_dataset(
    spark: SparkSession, bundle: str, dataset: str, extra_text_columns: Sequence[str]
) -> DataFrame:
    bundle_metadata = files.read_json(spark, files.join(bundle, "bundle.json"))
    categorical_columns = [
        *bundle_metadata["category_levels"],
        *bundle_metadata.get("rate_columns", []),
    ]
    return read_dataset(
        spark, dataset, text_columns=[*categorical_columns, *extra_text_columns]
    )


@_register_command(
    "rank-season",
    data_dir=_DATA_DIR_OPTION,
    season=_required_option("the year of the coming rainy season", type=int),
    output_dir=_OUTPUT_DIR_OPTION,
    target=_TARGET_OPTION,
    config=_CONFIG_OPTION,
)
def _rank_season(spark: SparkSession, config: str | None, **options) -> DataFrame:
    """Train on all earlier seasons and rank every mapped lot by its risk."""
    overrides = files.read_json(spark, config) if config else {}
    return january.rank_season(spark, **{**overrides, **options}).orderBy("risk_rank")


@_register_command(
    "stream",
    job=_required_option("what to keep current", choices=list(_STREAMING_JOBS)),
    source=_required_option("the folder in which Parquet files arrive"),
    target=_required_option("the folder of the result and its checkpoint"),
    bundle={"help": "the serving bundle of the scoring job"},
    interval={
        "help": "keep running and poll this often, such as '5 minutes'; otherwise stop when caught up"
    },
    files_per_batch={"type": int, "default": Pace.files_per_batch},
)
def _run_stream(
    spark: SparkSession, job: str, source: str, target: str, bundle: str | None, **pace
) -> None:
    """Run a streaming job that updates its output as files arrive."""
    if (job == "scoring") != bool(bundle):
        raise Refused("The scoring job needs --bundle, and no other job takes it")
    start_query = (
        partial(_STREAMING_JOBS[job], bundle_dir=bundle)
        if bundle
        else _STREAMING_JOBS[job]
    )
    start_query(spark, source, target, Pace(**pace)).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lotwatch", description="Seasonal pest-risk analytics for cane lots."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option, kwargs in options.items():
            subparser.add_argument(f"--{option.replace('_', '-')}", **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    handler, _ = _COMMANDS[options.pop("command")]
    try:
        result = handler(SparkSession.getActiveSession() or build_session(), **options)
    except Refused as exc:
        log.error("Refused: %s", exc)
        return 2
    if result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
    return 0
