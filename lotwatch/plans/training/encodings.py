"""Compare level encoding with target encoding for categorical features."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.learning.backtest import Backtest
from lotwatch.learning.roles import resolve_roles
from lotwatch.operators.joins import union_all
from lotwatch.operators.target_rates import rate_column_names
from lotwatch.plans.training.setup import build_default_settings, build_default_setup
from lotwatch.session import run_in_parallel
from lotwatch.sources.reports import ReportWriter, return_empty_if_refused
from lotwatch.sources.workspace import checkpointed


@return_empty_if_refused(
    "encoding string, fold int, validation_period string, n_features int, n_rows bigint, positives bigint,"
    " average_precision double, roc_auc double, brier_score double, ap_gain double"
)
def category_encoding_study(spark: SparkSession, data_dir: str, **changes) -> DataFrame:
    """Backtest three categorical encodings on the standard folds, using logistic regression by default.

    'levels' indexes each level and 'rates' encodes it as its target rate in earlier periods. 'rates_with_keys' also
    target-encodes high-cardinality columns: ``rate_columns`` if set, otherwise the metadata columns, such as the lot.
    ``ap_gain`` is a fold's average precision minus that of 'levels'. The first period has no history, so it has no rates.
    """
    changes = {"model": "logistic_regression", **changes}
    base_settings = build_default_settings(spark, data_dir, **changes)
    categorical_columns = base_settings.categorical_columns
    key_columns = [
        name
        for name in base_settings.rate_columns or base_settings.metadata_columns
        if name not in categorical_columns
    ]
    dataset, roles, settings = build_default_setup(
        spark,
        data_dir,
        **{**changes, "rate_columns": (*categorical_columns, *key_columns)},
    )
    backtest = Backtest(dataset, roles, settings.for_trials())
    excluded_by_encoding = {
        "levels": rate_column_names(settings.rate_columns),
        "rates": (*categorical_columns, *rate_column_names(key_columns)),
        "rates_with_keys": categorical_columns,
    }

    def predict_with_encoding(encoding: str) -> DataFrame:
        excluded = (*settings.exclude_features, *excluded_by_encoding[encoding])
        encoding_roles = resolve_roles(
            dataset.schema, replace(settings, exclude_features=excluded)
        )
        predictions = backtest.with_only(encoding_roles).out_of_fold(
            settings.fixed_params
        )
        return predictions.withColumns(
            {
                "encoding": F.lit(encoding),
                "n_features": F.lit(len(encoding_roles.features)),
            }
        )

    predictions = union_all(
        run_in_parallel(
            spark,
            [
                partial(predict_with_encoding, encoding)
                for encoding in excluded_by_encoding
            ],
        )
    )
    baseline_ap = (
        "max(if(encoding = 'levels', average_precision, NULL)) OVER (PARTITION BY fold)"
    )
    results_df = checkpointed(
        backtest.fold_metrics(predictions, ["encoding", "n_features"]).selectExpr(
            *(
                "encoding",
                "fold",
                "validation_period",
                "n_features",
                "n_rows",
                "positives",
            ),
            *(
                "average_precision",
                "roc_auc",
                "brier_score",
                f"average_precision - {baseline_ap} AS ap_gain",
            ),
        )
    )
    ReportWriter(spark, "encodings", settings.output_dir).csv(
        "encodings", results_df.orderBy("encoding", "fold")
    )
    return results_df
