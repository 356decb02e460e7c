"""Early stopping with patience for Spark ML's gradient-boosted trees.

Spark's GBT takes one gradient step per tree. Its built-in early stopping halts at the first tree that does not improve
the loss, and training cannot be resumed. With a fixed seed, however, a shorter fit is a prefix of a longer one. The
model is therefore refitted with more trees until patience is exhausted, which matches incremental early stopping.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Spark's GBT margin is half the log-odds, and its reported loss is twice the log loss.
MARGIN_TO_LOG_ODDS = 2
# Larger datasets take longer to overfit. The best loss is expected before the cumulative learning rate reaches
# sqrt(n_rows) times this factor, or the minimum total if that is larger. Both values affect only runtime.
_RATE_PER_ROOT_OF_ROWS = 0.15
_LEAST_TOTAL_RATE = 3
# Out-of-time loss often reaches its minimum much sooner than the row count suggests. A short trial at a high learning
# rate checks for this when the first fit would be at least eight times as long. This also affects only runtime.
_TRIAL_TREES, _TRIAL_RATE = 40, 0.2
_MIN_TREES_FOR_TRIAL = 8 * _TRIAL_TREES
# The loss counts as still improving if the best round is within this fraction of the patience from the last round.
_STILL_IMPROVING_FRACTION = 0.2
# Trees with no splits keep reducing the loss by vanishing amounts. Improvements beyond this precision are ignored.
_LOSS_DIGITS = 7
# Falling even one tree short forces a full refit, so the estimated tree count is padded by this fraction.
_FORECAST_MARGIN = 0.2


class BestRoundEstimator:
    """Estimates the tree count from completed fits on the same fold. Affects runtime only, never results.

    Best rounds are stored as cumulative learning rates, so they transfer to fits with other learning rates.
    """

    def __init__(self):
        self._best_totals: list[float] = []

    @property
    def is_guess(self) -> bool:
        """Whether the estimate relies on the row count alone because no fit has completed yet."""
        return not self._best_totals

    def record(self, best_round: int, learning_rate: float) -> None:
        self._best_totals.append(best_round * learning_rate)

    def n_trees(self, n_rows: int, learning_rate: float, patience: int) -> int:
        """Return the tree count that would have been cheapest for past fits, including refits, plus a margin."""
        required_sizes = [
            round(total / learning_rate) + patience for total in self._best_totals
        ]
        if not required_sizes:
            return estimate_best_round(n_rows, learning_rate) + patience
        best_size = min(
            required_sizes,
            key=lambda size: size * len(required_sizes)
            + sum(n for n in required_sizes if n > size),
        )
        return math.ceil(best_size * (1 + _FORECAST_MARGIN))


@dataclass(frozen=True)
class EarlyStopping:
    """Stop after ``patience`` trees with no improvement in unweighted log loss on the encoded, labelled ``rows``."""

    rows: DataFrame
    patience: int
    forecast: BestRoundEstimator = field(default_factory=BestRoundEstimator)


def fit_with_early_stopping(
    estimator: GBTClassifier, rows: DataFrame, n_rows: int, stopping: EarlyStopping
) -> tuple[GBTClassificationModel, list[float]]:
    """Return the best-round model and the validation losses up to the stop. Validation rows are never trained on."""
    validation_df = stopping.rows.withColumn(estimator.getWeightCol(), F.lit(1.0))
    max_trees = estimator.getMaxIter()
    learning_rate = estimator.getStepSize()
    n_refitted = 0
    n_trees = stopping.forecast.n_trees(n_rows, learning_rate, stopping.patience)
    if stopping.forecast.is_guess and min(n_trees, max_trees) >= _MIN_TREES_FOR_TRIAL:
        trial_model = estimator.fit(
            rows, {estimator.maxIter: _TRIAL_TREES, estimator.stepSize: _TRIAL_RATE}
        )
        n_trees = estimate_initial_n_trees(
            trial_model.evaluateEachIteration(validation_df),
            n_trees,
            learning_rate,
            stopping.patience,
        )
        log.info(
            "A trial of %d trees suggests %d", _TRIAL_TREES, min(n_trees, max_trees)
        )
    while True:
        n_trees = max_trees if 1.25 * n_trees > max_trees else n_trees
        model = estimator.fit(rows, {estimator.maxIter: n_trees})
        all_losses = [
            round(loss / 2, _LOSS_DIGITS)
            for loss in model.evaluateEachIteration(validation_df)
        ]
        losses = truncate_losses_at_stop(all_losses, stopping.patience)
        if (
            n_trees == max_trees
            or len(losses) == find_best_round(losses) + stopping.patience
        ):
            log.info(
                "%d trees needed, %d grown, %d of them again",
                len(losses),
                n_trees + n_refitted,
                n_refitted,
            )
            stopping.forecast.record(find_best_round(losses), learning_rate)
            return (
                truncate_ensemble(rows.sparkSession, model, find_best_round(losses)),
                losses,
            )
        n_refitted = n_refitted + n_trees
        n_trees = estimate_next_n_trees(
            losses, n_rows, learning_rate, stopping.patience
        )


def estimate_initial_n_trees(
    losses: Sequence[float], default_n_trees: int, learning_rate: float, patience: int
) -> int:
    """Return ``default_n_trees``, lowering it only if the trial's ``losses`` did not improve in their last third.

    Smaller learning rates overfit later, so the estimate allows for twice the trial's cumulative learning rate.
    """
    best_round = find_best_round(losses)
    if 3 * best_round > 2 * len(losses):
        return default_n_trees
    return min(
        default_n_trees, round(2 * best_round * _TRIAL_RATE / learning_rate) + patience
    )


def estimate_next_n_trees(
    losses: Sequence[float], n_rows: int, learning_rate: float, patience: int
) -> int:
    """Return the tree count to try after a fit that ended before patience was exhausted.

    Allows for a best round 50% later or, if the loss is still improving, as late as the row count suggests.
    """
    best_round = find_best_round(losses)
    is_improving = len(losses) - best_round <= _STILL_IMPROVING_FRACTION * patience
    return (
        max(
            math.ceil(1.5 * best_round),
            estimate_best_round(n_rows, learning_rate) if is_improving else 0,
        )
        + patience
    )


def estimate_best_round(n_rows: int, learning_rate: float) -> int:
    """Estimate how long the loss may keep improving. On large data this exceeds any limit, so one refit is enough."""
    return math.ceil(
        max(_RATE_PER_ROOT_OF_ROWS * math.sqrt(n_rows), _LEAST_TOTAL_RATE)
        / learning_rate
    )


def truncate_ensemble(
    spark: SparkSession, model: GBTClassificationModel, n_trees: int
) -> GBTClassificationModel:
    """Return ``model`` truncated to its first ``n_trees`` trees, using a constructor exposed only in Scala."""
    java_model = model._java_obj
    java_class = spark._jvm.org.apache.spark.ml.classification.GBTClassificationModel
    truncated = java_class(
        model.uid, java_model.trees()[:n_trees], java_model.treeWeights()[:n_trees]
    )
    return GBTClassificationModel(truncated).setFeaturesCol(model.getFeaturesCol())


def find_best_round(losses: Sequence[float]) -> int:
    """Return the smallest tree count that achieves the minimum loss."""
    return losses.index(min(losses)) + 1


def truncate_losses_at_stop(losses: Sequence[float], patience: int) -> list[float]:
    """Return the losses up to and including the first round that is ``patience`` rounds past the best so far."""
    best_index = 0
    for index, loss in enumerate(losses):
        if loss < losses[best_index]:
            best_index = index
        elif index - best_index == patience:
            return list(losses[: index + 1])
    return list(losses)
