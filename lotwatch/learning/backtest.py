"""Walk-forward validation: each period is predicted by a model trained only on earlier periods."""

from __future__ import annotations

import copy
import threading
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.errors import Refused
from lotwatch.functions.sql import to_aliased_columns, quoted
from lotwatch.learning.boosting import EarlyStopping, BestRoundEstimator
from lotwatch.learning.fit_store import fit_or_load_model
from lotwatch.learning.folds import Fold, build_walk_forward_folds
from lotwatch.learning.inputs import INPUTS, ROUNDED, TrainingSet, build_training_set
from lotwatch.learning.models import Model
from lotwatch.learning.roles import ColumnRoles
from lotwatch.learning.settings import RunSettings
from lotwatch.operators.joins import union_all
from lotwatch.operators.metrics import LABEL, classification_metrics
from lotwatch.session import run_in_parallel
from lotwatch.sources.workspace import checkpointed


@dataclass(frozen=True)
class PreparedFold:
    """An encoded fold. ``validation`` holds the metadata, ``LABEL`` and ``INPUTS`` from the training set's encoder."""

    fold: Fold
    training: TrainingSet
    validation: DataFrame
    n_validation_rows: int
    forecast: BestRoundEstimator = field(default_factory=BestRoundEstimator)

    def with_only(self, features: Sequence[str]) -> PreparedFold:
        """Restrict the fold to ``features``. Features are encoded independently, so no re-encoding is needed."""
        encoder = self.training.encoder
        inputs, rounded = (
            F.expr(
                f"array({', '.join(f'{name}[{encoder.features.index(feature)}]' for feature in features)})"
            )
            for name in (INPUTS, ROUNDED)
        )
        levels = {
            name: feature_levels
            for name, feature_levels in encoder.levels.items()
            if name in features
        }
        train_df = self.training.rows.withColumns({INPUTS: inputs, ROUNDED: rounded})
        training = replace(
            self.training,
            encoder=replace(encoder, features=features, levels=levels),
            rows=train_df,
        )
        return replace(
            self,
            training=training,
            validation=self.validation.withColumn(INPUTS, inputs),
        )


def prepare_fold(
    dataset: DataFrame, roles: ColumnRoles, fold: Fold, settings: RunSettings
) -> PreparedFold:
    """Encode the training and validation sets once for reuse across fits. Raise ``Refused`` if either is empty."""
    validation_df = roles.labelled_rows_of(dataset, [fold.validation_period])
    n_rows = validation_df.count()
    if not n_rows:
        raise Refused(
            f"Fold {fold.number} has no labelled rows to validate on in period {fold.validation_period}"
        )
    training = build_training_set(dataset, roles, fold.train_periods, settings)
    encoded_df = training.encoder.encode(validation_df).select(
        *map(quoted, roles.metadata), *to_aliased_columns({LABEL: roles.label}), INPUTS
    )
    return PreparedFold(fold, training, checkpointed(encoded_df), n_rows)


def fit_fold(
    prepared_fold: PreparedFold, settings: RunSettings, params: Mapping[str, float]
) -> Model:
    """Fit one fold. The validation set is used only for early stopping, which makes its metrics slightly optimistic."""
    early_stopping = EarlyStopping(
        prepared_fold.validation, settings.early_stopping_rounds, prepared_fold.forecast
    )
    return fit_or_load_model(prepared_fold.training, settings, params, early_stopping)


def fit_final(
    dataset: DataFrame,
    roles: ColumnRoles,
    settings: RunSettings,
    params: Mapping[str, float],
) -> tuple[Model, TrainingSet]:
    """Fit on all training periods and no other rows, without early stopping. Return the model and its training set."""
    training = build_training_set(dataset, roles, settings.train_periods, settings)
    return fit_or_load_model(training, settings, params), training


class Backtest:
    """Fits and evaluates models on a dataset's prepared walk-forward folds."""

    def __init__(self, dataset: DataFrame, roles: ColumnRoles, settings: RunSettings):
        self.spark = dataset.sparkSession
        self.roles = roles
        self.settings = settings
        self._turns = threading.Semaphore(settings.parallel_fits)
        folds = build_walk_forward_folds(
            settings.train_periods, settings.min_train_periods
        )
        self.folds = run_in_parallel(
            self.spark,
            [partial(prepare_fold, dataset, roles, fold, settings) for fold in folds],
        )

    def with_only(self, roles: ColumnRoles) -> Backtest:
        """Return a copy restricted to the features in ``roles``, reusing the prepared folds."""
        subset = copy.copy(self)
        subset.roles, subset.folds = roles, [
            prepared_fold.with_only(roles.features) for prepared_fold in self.folds
        ]
        return subset

    def fit(self, params: Mapping[str, float]) -> list[Model]:
        """Fit one model per fold, largest first. Concurrency is limited to ``parallel_fits`` across all callers."""

        def fit_with_semaphore(prepared_fold: PreparedFold) -> Model:
            with self._turns:
                return fit_fold(prepared_fold, self.settings, params)

        return run_in_parallel(
            self.spark,
            [
                partial(fit_with_semaphore, prepared_fold)
                for prepared_fold in reversed(self.folds)
            ],
        )[::-1]

    def predict(self, models: Sequence[Model]) -> DataFrame:
        """Return the out-of-fold predictions: ``fold``, the metadata, ``LABEL`` and ``SCORE``.

        Each fold is checkpointed separately; otherwise every task of the union would receive all folds' models.
        """

        def predict_and_checkpoint(
            prepared_fold: PreparedFold, model: Model
        ) -> DataFrame:
            predictions = model.predict(prepared_fold.validation).drop(INPUTS)
            return checkpointed(
                predictions.select(F.lit(prepared_fold.fold.number).alias("fold"), "*")
            )

        pairs = zip(self.folds, models, strict=True)
        return union_all(
            run_in_parallel(
                self.spark, [partial(predict_and_checkpoint, *pair) for pair in pairs]
            )
        )

    def out_of_fold(self, params: Mapping[str, float]) -> DataFrame:
        return self.predict(self.fit(params))

    def fold_metrics(self, predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Compute each fold's ranking metrics and its alert metrics at a threshold of 0.5."""
        with_period_df = predictions.selectExpr(
            "*", f"string({quoted(self.roles.period)}) AS validation_period"
        )
        return classification_metrics(
            with_period_df, [*by, "fold", "validation_period"]
        )
