"""Training run settings, supplied through CLI arguments, JSON or code and validated together."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, fields, replace
from typing import Any

from lotwatch.errors import Refused
from lotwatch.operators import calibration, thresholds
from lotwatch.operators.metrics import DEFAULT_THRESHOLD, OBJECTIVE_METRICS
from lotwatch.operators.target_rates import SMOOTHING

STAGES = ("diagnostics", "baseline", "search")
COMPARED_MODELS = ("boosted_trees", "random_forest", "logistic_regression")
MODELS = (*COMPARED_MODELS, "ridge_regression")
SEARCH_METHODS = ("hypercube", "parzen", "frugal")
FIT_REUSE_MODES = ("no", "session", "always")
CLASS_WEIGHT_SCHEMES = ("none", "balanced", "ratio")
RECALL_GOAL_SETTINGS = {
    "calibration": "isotonic",
    "threshold_strategy": "recall_constraint",
}


def _setting_field(
    default: Any, help_text: str, choices: tuple | None = None, least: int | None = None
):
    return field(
        default=default,
        metadata={"help": help_text, "choices": choices, "least": least},
    )


@dataclass(frozen=True)
class RunSettings:
    """Configuration for a training run.

    List settings accept sequences or comma-separated strings. Periods are compared as strings.
    """

    stage: str = _setting_field("diagnostics", "what to run", STAGES)
    dataset: str | None = _setting_field(
        None, "a Parquet file or folder, a stored dataset, or CSV"
    )
    output_dir: str | None = _setting_field(
        None, "where each run gets a folder of reports"
    )
    model_dir: str | None = _setting_field(
        None, "where each run gets a serving bundle; by default beside its reports"
    )
    tracking_dir: str | None = _setting_field(
        None, "the run log; by default 'tracking' in the output folder"
    )
    experiment: str | None = _setting_field(
        None, "groups the run with others in the log; by default the dataset's name"
    )

    row_id_column: str = _setting_field("record_id", "identifies a row")
    period_column: str = _setting_field("zafra", "places a row in time")
    date_column: str = _setting_field(
        "prediction_date", "carried into predictions if the dataset has it"
    )
    target_column: str = _setting_field("target", "the label, 1 or 0")
    metadata_columns: tuple[str, ...] = _setting_field(
        (), "carried into predictions, never features"
    )
    feature_columns: tuple[str, ...] = _setting_field(
        (), "the features; by default all columns without another role"
    )
    categorical_columns: tuple[str, ...] = _setting_field(
        (), "the features that are categories"
    )
    rate_columns: tuple[str, ...] = _setting_field(
        (), "categories that a model sees as their earlier target rates"
    )
    rate_smoothing: float = _setting_field(
        SMOOTHING, "the rows of the overall rate that are added to each level", least=0
    )
    exclude_features: tuple[str, ...] = _setting_field(
        (), "columns to leave out of the model"
    )
    forbidden_columns: tuple[str, ...] = _setting_field(
        (), "columns that should not be there; dropped with a warning"
    )
    audit_columns: tuple[str, ...] = _setting_field(
        (), "columns derived from the target; refused as features"
    )

    train_periods: tuple[str, ...] = _setting_field(
        (), "the periods to learn from, oldest first"
    )
    evaluation_periods: tuple[str, ...] = _setting_field(
        (), "labelled periods held out for the final evaluation"
    )
    scoring_periods: tuple[str, ...] = _setting_field(
        (), "periods without labels, scored by the final model"
    )
    min_train_periods: int = _setting_field(
        1, "the number of periods that the first fold trains on", least=1
    )

    model: str | None = _setting_field(None, "the classifier family", (None, *MODELS))
    fixed_params: Mapping[str, float] = field(
        default_factory=dict, metadata={"help": "model parameters, as JSON"}
    )
    imbalance: str = _setting_field(
        "balanced", "how the classes are weighted", CLASS_WEIGHT_SCHEMES
    )
    max_bins: int = _setting_field(
        32, "the ranges of a number that a tree tells apart, up to 256", least=2
    )
    early_stopping_rounds: int = _setting_field(
        50, "trees without a better validation loss before a fold stops", least=1
    )
    random_seed: int = _setting_field(
        42, "seeds learning, search and sampling", least=0
    )
    parallel_fits: int = _setting_field(
        8, "how many models learn at the same time", least=1
    )
    reuse_fits: str = _setting_field(
        "session",
        "whether a model that was fitted before is loaded again",
        FIT_REUSE_MODES,
    )

    trials: int = _setting_field(
        20, "how many parameter sets the search tries", least=1
    )
    search_method: str = _setting_field(
        "hypercube", "how the trials' parameters are proposed", SEARCH_METHODS
    )
    wave_trials: int = _setting_field(
        4, "how many trials the adaptive methods propose at a time", least=1
    )
    objective_metric: str = _setting_field(
        "average_precision", "the fold metric that the search raises", OBJECTIVE_METRICS
    )
    stability_penalty: float = _setting_field(
        0.0, "what a unit of deviation between folds costs", least=0
    )

    calibration: str = _setting_field(
        "none", "how probabilities are calibrated", calibration.METHODS
    )
    threshold_strategy: str = _setting_field(
        "fixed", "how the alert threshold is chosen", thresholds.STRATEGIES
    )
    fixed_threshold: float = _setting_field(
        DEFAULT_THRESHOLD, "the threshold of the fixed strategy"
    )
    minimum_recall: float = _setting_field(
        thresholds.TARGET_RECALL, "the goal of the recall_constraint strategy"
    )
    attribution_sample: int = _setting_field(
        1000, "held-out rows to explain; 0 for none", least=0
    )

    @classmethod
    def from_mapping(cls, values: Mapping[str, Any]) -> RunSettings:
        kwargs = {name.replace("-", "_"): value for name, value in values.items()}
        if unknown := sorted(set(kwargs) - {setting.name for setting in fields(cls)}):
            raise Refused(f"Unknown settings: {unknown}")
        return cls(**kwargs)

    def __post_init__(self) -> None:
        for setting in fields(self):
            value = getattr(self, setting.name)
            constraints = setting.metadata
            if setting.default == ():
                items = value.split(",") if isinstance(value, str) else map(str, value)
                object.__setattr__(
                    self, setting.name, tuple(filter(None, map(str.strip, items)))
                )
            if constraints.get("choices") and value not in constraints["choices"]:
                raise Refused(
                    f"{setting.name} must be one of {constraints['choices']}, not {value!r}"
                )
            if constraints.get("least") is not None and value < constraints["least"]:
                raise Refused(f"{setting.name} must be at least {constraints['least']}")
        periods = [*self.labelled_periods, *self.scoring_periods]
        conflict_checks = {
            "the diagnostics stage takes no model, and the other stages need one": (
                self.stage == "diagnostics"
            )
            != (self.model is None),
            "train_periods must hold more than min_train_periods, so that one is left to validate on": len(
                self.train_periods
            )
            <= self.min_train_periods,
            "a period may be named only once among the train, evaluation and scoring periods": len(
                set(periods)
            )
            < len(periods),
        }
        if errors := [
            message for message, has_conflict in conflict_checks.items() if has_conflict
        ]:
            raise Refused(f"Contradictory settings: {'; '.join(errors)}")
        self.threshold_rule()

    @property
    def labelled_periods(self) -> tuple[str, ...]:
        return self.train_periods + self.evaluation_periods

    def for_trials(self) -> RunSettings:
        """Return the settings for trial models, which no other job needs and are persisted only to resume a run."""
        return self if self.reuse_fits == "always" else replace(self, reuse_fits="no")

    def threshold_rule(self) -> thresholds.ThresholdRule:
        return thresholds.ThresholdRule(
            self.threshold_strategy, self.fixed_threshold, self.minimum_recall
        )
