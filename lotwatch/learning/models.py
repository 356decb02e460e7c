"""A common interface for fitting, scoring and saving Spark ML classifiers."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.errors import Refused
from lotwatch.learning.boosting import (
    MARGIN_TO_LOG_ODDS,
    EarlyStopping,
    fit_with_early_stopping,
)
from lotwatch.learning.inputs import (
    INPUTS,
    MAX_SLOT_CARDINALITY,
    VECTOR,
    WEIGHT,
    FeatureEncoder,
    FeatureSlot,
    TrainingSet,
    vector,
)
from lotwatch.learning.leaf_penalties import EnsembleLeaves
from lotwatch.operators.metrics import LABEL, SCORE
from lotwatch.sources import files

DEFAULT_PARAMS = {
    "boosted_trees": {
        "n_trees": 500,
        "learning_rate": 0.05,
        "max_depth": 6,
        "row_fraction": 1.0,
        "feature_fraction": 1.0,
        "min_leaf_rows": 20,
        "min_split_gain": 0.0,
        "leaf_l1": 0.0,
        "leaf_l2": 0.0,
    },
    "random_forest": {
        "n_trees": 200,
        "max_depth": 8,
        "row_fraction": 1.0,
        "feature_fraction": 0.33,
        "min_leaf_rows": 10,
        "min_split_gain": 0.0,
    },
    "logistic_regression": {"penalty": 0.01, "l1_share": 0.0, "max_iterations": 100},
    # Standard L2 objective on standardised numeric features: summed log loss + penalty * ||w||^2 / 2.
    "ridge_regression": {"penalty": 1.0, "max_iterations": 500},
}
LINEAR_FAMILIES = ("logistic_regression", "ridge_regression")
# With 0/1 labels, a regression forest splits by Gini impurity and predicts the positive rate. Spark's
# classification forest would merge leaves with the same majority class, giving coarser probabilities.
_MODEL_CLASSES = {
    "boosted_trees": GBTClassificationModel,
    "random_forest": RandomForestRegressionModel,
    **dict.fromkeys(LINEAR_FAMILIES, LogisticRegressionModel),
}


@dataclass(frozen=True)
class Model:
    """A fitted classifier and its feature encoder. ``slot_places`` lists the slot indices to use (all if empty)."""

    family: str
    params: Mapping[str, float]
    encoder: FeatureEncoder
    predictor: (
        GBTClassificationModel | RandomForestRegressionModel | LogisticRegressionModel
    )
    validation_losses: Sequence[float] = ()
    slot_places: Sequence[int] = ()

    @property
    def slots(self) -> list[FeatureSlot]:
        return _get_slots(self.family, self.encoder, self.slot_places)

    @property
    def terms(self) -> list[str]:
        """SQL expressions over ``INPUTS`` for each feature's contribution to a linear model's log-odds.

        A categorical feature looks up the coefficient of its level. Unseen levels contribute zero.
        """
        weights = [{} for _ in self.encoder.features]
        for slot, weight in zip(
            self.slots, self.predictor.coefficients.toArray().tolist(), strict=True
        ):
            weights[slot.feature][slot.sql] = weight
        terms = []
        for index, (name, slot_weights) in enumerate(
            zip(self.encoder.features, weights)
        ):
            if name in self.encoder.levels:
                level_weights_sql = f"from_json('{json.dumps(list(slot_weights.values()))}', 'array<double>')"
                terms.append(
                    f"coalesce(get({level_weights_sql}, int({INPUTS}[{index}])), 0D)"
                )
            else:
                terms.append(
                    f"({' + '.join(f'{weight!r}D * double({sql})' for sql, weight in slot_weights.items())})"
                )
        return terms

    def predict(self, encoded_df: DataFrame, output: str | None = None) -> DataFrame:
        """Add ``SCORE`` to a DataFrame that has an ``INPUTS`` column.

        If ``output`` is set, also add a column of that name with the log-odds (the probability for a random forest).
        """
        row = F.struct("*").alias("row")
        if self.family in LINEAR_FAMILIES:
            log_odds = F.expr(_balanced_sum_sql(self.terms)) + self.predictor.intercept
            predictions_df = encoded_df.select(row, log_odds.alias("log_odds"))
            raw = F.col("log_odds")
            score = F.expr("1 - 1 / (1 + exp(log_odds))")
        else:
            predictions_df = self.predictor.transform(
                encoded_df.select(row, vector(self.slots))
            )
            if self.family == "random_forest":
                raw = score = F.least("prediction", F.lit(1.0))
            else:
                raw = vector_to_array("rawPrediction")[1] * MARGIN_TO_LOG_ODDS
                score = vector_to_array("probability")[1]
        new_columns = {SCORE: score, output: raw} if output else {SCORE: score}
        columns = {
            name: F.col("row")[name] for name in encoded_df.columns
        } | new_columns
        return predictions_df.select(
            *(column.alias(name) for name, column in columns.items())
        )

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``SCORE``, the positive-class probability. Handles missing values and unseen categories."""
        return self.predict(self.encoder.encode(rows)).drop(INPUTS)

    def save(self, spark: SparkSession, folder: str) -> None:
        self.predictor.save(files.join(folder, "predictor"))
        metadata = {
            "family": self.family,
            "params": self.params,
            "encoder": vars(self.encoder),
        }
        metadata.update(
            validation_losses=self.validation_losses, slot_places=self.slot_places
        )
        files.write_json(spark, files.join(folder, "model.json"), metadata, indent=None)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Model:
        metadata = files.read_json(spark, files.join(folder, "model.json"))
        predictor = _MODEL_CLASSES[metadata["family"]].load(
            files.join(folder, "predictor")
        )
        return cls(
            **metadata
            | {"encoder": FeatureEncoder(**metadata["encoder"]), "predictor": predictor}
        )


def resolve_params(family: str, overrides: Mapping[str, float]) -> dict[str, float]:
    """Merge ``overrides`` into the family's default parameters and validate the result."""
    defaults = DEFAULT_PARAMS[family]
    if unknown := sorted(set(overrides) - set(defaults)):
        raise Refused(f"{family} has no parameters {unknown}; it has {list(defaults)}")
    params = {
        name: type(default)(overrides.get(name, default))
        for name, default in defaults.items()
    }
    zero_allowed = ("penalty", "l1_share", "min_split_gain", "leaf_l1", "leaf_l2")
    if invalid := [
        name
        for name, value in params.items()
        if value < 0 or (value == 0 and name not in zero_allowed)
    ]:
        raise Refused(f"The parameters {invalid} must be positive")
    return params


def fit_model(
    family: str,
    training: TrainingSet,
    params: Mapping[str, float],
    seed: int,
    stopping: EarlyStopping | None = None,
) -> Model:
    """Fit one model. Early stopping applies only to boosted trees, and leaf regularisation is applied after it."""
    params = resolve_params(family, params)
    losses = ()
    estimator = _build_estimator(family, params, training.n_rows, seed)
    df = learning_rows(family, training, params)
    indices = _select_slot_indices(family, training, params)
    if family == "boosted_trees" and stopping:
        stopping = replace(
            stopping,
            rows=stopping.rows.select(
                vector(_get_slots(family, training.encoder, indices)), LABEL
            ),
        )
        predictor, losses = fit_with_early_stopping(
            estimator, df, training.n_rows, stopping
        )
    else:
        predictor = estimator.fit(df)
    if params.get("leaf_l1") or params.get("leaf_l2"):
        leaves = EnsembleLeaves(predictor, df)
        predictor = leaves.with_log_odds(
            *leaves.log_odds(params["leaf_l1"], params["leaf_l2"])
        )
    return Model(family, params, training.encoder, predictor, tuple(losses), indices)


def learning_rows(
    family: str, training: TrainingSet, params: Mapping[str, float] | None = None
) -> DataFrame:
    """Return ``VECTOR``, ``LABEL`` and ``WEIGHT`` for the family's estimator, using ``params`` or the defaults."""
    if family not in LINEAR_FAMILIES:
        indices = _select_slot_indices(
            family, training, resolve_params(family, params or {})
        )
        return training.tree_rows_of(_get_slots(family, training.encoder, indices))
    return training.linear_rows(standardised=family == "ridge_regression")


def _select_slot_indices(
    family: str, training: TrainingSet, params: Mapping[str, float]
) -> tuple[int, ...]:
    """Return the indices of the slots to train on, or an empty tuple for all slots.

    Boosting skips slots it would never split on. Feature subsampling needs every slot to keep the samples unchanged.
    """
    return (
        training.distinct_slots
        if family == "boosted_trees" and params["feature_fraction"] == 1
        else ()
    )


def _get_slots(
    family: str, encoder: FeatureEncoder, places: Sequence[int]
) -> list[FeatureSlot]:
    slots = encoder.slots(
        linear=family in LINEAR_FAMILIES, standardised=family == "ridge_regression"
    )
    return [slots[index] for index in places] or slots


def _balanced_sum_sql(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced tree, since Spark cannot analyse a chain of hundreds of additions."""
    mid = len(terms) // 2
    return (
        f"({_balanced_sum_sql(terms[:mid])} + {_balanced_sum_sql(terms[mid:])})"
        if mid
        else terms[0]
    )


def _build_estimator(
    family: str, params: Mapping[str, float], n_rows: int, seed: int
) -> GBTClassifier | RandomForestRegressor | LogisticRegression:
    col_params = {"featuresCol": VECTOR, "labelCol": LABEL, "weightCol": WEIGHT}
    if family == "logistic_regression":
        reg_params = {
            "regParam": params["penalty"],
            "elasticNetParam": params["l1_share"],
        }
        return LogisticRegression(
            maxIter=params["max_iterations"], **reg_params, **col_params
        )
    if family == "ridge_regression":
        reg_params = {
            "regParam": params["penalty"] / n_rows,
            "standardization": False,
            "tol": 1e-10,
        }
        return LogisticRegression(
            maxIter=params["max_iterations"], **reg_params, **col_params
        )
    tree_params = {
        "maxDepth": params["max_depth"],
        "maxBins": MAX_SLOT_CARDINALITY,
        "minInstancesPerNode": params["min_leaf_rows"],
        "minInfoGain": params["min_split_gain"],
        "subsamplingRate": params["row_fraction"],
        "featureSubsetStrategy": repr(params["feature_fraction"]),
        "seed": seed,
    }
    if family == "random_forest":
        return RandomForestRegressor(
            numTrees=params["n_trees"], **tree_params, **col_params
        )
    return GBTClassifier(
        maxIter=params["n_trees"],
        stepSize=params["learning_rate"],
        **tree_params,
        **col_params,
    )
