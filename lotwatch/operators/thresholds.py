"""Evaluate candidate alert thresholds and select one per strategy."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from lotwatch.errors import Refused
from lotwatch.functions.numbers import fraction_sort_key
from lotwatch.functions.sql import to_aliased_columns, quoted
from lotwatch.operators.metrics import (
    ALERT_METRICS,
    DEFAULT_THRESHOLD,
    cumulative_confusion_counts,
)

STRATEGIES = ("fixed", "f2", "recall_constraint")
# Missing an outbreak costs far more than a false alarm, so alerts must detect this fraction of infested lots.
TARGET_RECALL = 0.85
THRESHOLD_GRID = tuple(hundredths / 100 for hundredths in range(1, 100))


@dataclass(frozen=True)
class ThresholdRule:
    """A threshold selection strategy and its parameters.

    ``fixed`` uses ``fixed_threshold``. ``f2`` maximizes F2, breaking ties by highest precision, then lowest
    threshold. ``recall_constraint`` maximizes precision subject to ``minimum_recall``, breaking ties by
    highest threshold; if no candidate meets the constraint, it falls back to the lowest threshold.
    """

    strategy: str = "recall_constraint"
    fixed_threshold: float = DEFAULT_THRESHOLD
    minimum_recall: float = TARGET_RECALL

    def __post_init__(self) -> None:
        if self.strategy not in STRATEGIES:
            raise Refused(
                f"threshold_strategy must be one of {STRATEGIES}, not {self.strategy!r}"
            )
        for name in ("fixed_threshold", "minimum_recall"):
            if not 0 <= getattr(self, name) <= 1:
                raise Refused(f"{name} must lie within [0, 1]")

    def merit(self) -> str:
        """Return a SQL sort key whose maximum identifies the sweep row to select."""
        precision = fraction_sort_key("tp", "tp + fp")
        if self.strategy == "fixed":
            return f"threshold = {float(self.fixed_threshold)!r}D"
        if self.strategy == "f2":
            return f"struct({fraction_sort_key('5 * tp', '5 * tp + 4 * fn + fp')}, {precision}, -threshold)"
        meets_recall = meets_recall_sql(self.minimum_recall)
        return f"struct(if({meets_recall}, {precision}, NULL), if({meets_recall}, threshold, -threshold))"


def meets_recall_sql(minimum_recall: float) -> str:
    """Return a SQL predicate on tp and fn for recall >= ``minimum_recall``, using exact fractions; 0/0 counts as 0."""
    fraction = Fraction(minimum_recall).limit_denominator(1_000_000)
    return f"(tp * {fraction.denominator}L >= greatest(tp + fn, 1) * {fraction.numerator}L)"


def threshold_sweep(
    scores_df: DataFrame, group_cols: Sequence[str], also: Sequence[float] = ()
) -> DataFrame:
    """Compute alert metrics per group at each distinct score, ``THRESHOLD_GRID`` value and extra threshold in ``also``."""
    counts_df = cumulative_confusion_counts(
        scores_df, group_cols, [*THRESHOLD_GRID, *also]
    )
    return counts_df.select(
        *group_cols,
        *to_aliased_columns({"threshold": "score"}),
        "tp",
        "fp",
        "fn",
        "tn",
        *to_aliased_columns(ALERT_METRICS),
    )


def choose_thresholds(
    sweep_df: DataFrame, group_cols: Sequence[str], rules: Sequence[ThresholdRule]
) -> DataFrame:
    """Return the best sweep row per group and rule, tagged with the rule's ``strategy``."""
    fields_sql = ", ".join(
        quoted(name) for name in sweep_df.columns if name not in group_cols
    )
    rules_by_column = {f"_merit_{index}": rule for index, rule in enumerate(rules)}
    best_row_exprs = [
        f"max_by(struct('{rule.strategy}' AS strategy, {fields_sql}), {name})"
        for name, rule in rules_by_column.items()
    ]
    scored_df = sweep_df.select(
        "*",
        *to_aliased_columns(
            {name: rule.merit() for name, rule in rules_by_column.items()}
        ),
    )
    selected_df = scored_df.groupBy(*group_cols).agg(
        *to_aliased_columns(
            {"_picks": f"array_compact(array({', '.join(best_row_exprs)}))"}
        )
    )
    return selected_df.selectExpr(*map(quoted, group_cols), "inline(_picks)")
