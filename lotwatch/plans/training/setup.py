"""Default training setup for the prebuilt ``training_rows`` table.

Jobs on this table accept any ``RunSettings`` field as a keyword argument to override its default.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lotwatch.learning.rates import with_target_rates
from lotwatch.learning.roles import ColumnRoles, resolve_roles
from lotwatch.learning.settings import RunSettings
from lotwatch.sources.tables import read_table, get_table_path

DEFAULT_SETTINGS = {
    "stage": "baseline",
    "model": "boosted_trees",
    "train_periods": range(2019, 2024),
    "evaluation_periods": (2024, 2025),
    "metadata_columns": ("lote",),
    "categorical_columns": ("ingenio", "variedad", "grupo_de_suelo"),
    # Treatment cost is known only after the season, so using it would cause data leakage.
    "forbidden_columns": ("treatment_cost",),
}
METADATA_DDL = "record_id string, zafra int, prediction_date string, lote string"


class TrainingSetup(NamedTuple):
    dataset: DataFrame
    roles: ColumnRoles
    settings: RunSettings


def build_default_settings(
    spark: SparkSession, data_dir: str, **changes
) -> RunSettings:
    return RunSettings.from_mapping(
        {
            **DEFAULT_SETTINGS,
            "dataset": get_table_path(spark, data_dir, "training_rows"),
            **changes,
        }
    )


def build_default_setup(spark: SparkSession, data_dir: str, **changes) -> TrainingSetup:
    settings = build_default_settings(spark, data_dir, **changes)
    dataset = with_target_rates(read_table(spark, data_dir, "training_rows"), settings)
    return TrainingSetup(dataset, resolve_roles(dataset.schema, settings), settings)
