"""Approximate metrics for very large score logs, using quantile sketches and counts to avoid a sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwatch.functions.numbers import ratio_or_zero
from lotwatch.functions.sql import to_aliased_columns, quoted
from lotwatch.operators.joins import lookup_join
from lotwatch.operators.metrics import ALERT_METRICS, LABEL, SCORE, confusion_counts
from lotwatch.operators.ordered import interval_join
from lotwatch.operators.thresholds import TARGET_RECALL

# The sketch's relative rank error is at most 1 / accuracy.
_SKETCH_ACCURACY = 10_000
_POSITIVE_SCORE = f"if({LABEL} = 1, {SCORE} + 0D, NULL)"


def approx_ranking_metrics(
    scores: DataFrame, by: Sequence[str], n_bins: int = 500
) -> DataFrame:
    """Compute exact counts and approximate ROC AUC and average precision in two passes, with no large shuffle.

    Each group's scores are binned at quantiles of its positive-class scores. Rows exactly on a boundary are true
    ties and are counted separately, so only the order within a bin is unknown. Each bin holds about 1 / ``n_bins``
    of the positives regardless of the score distribution, which bounds the error at 1 / ``n_bins`` for ROC AUC
    and about 4 / ``n_bins`` for average precision.
    """
    probabilities = ", ".join(f"{i / n_bins!r}D" for i in range(n_bins + 1))
    quantiles = f"percentile_approx({_POSITIVE_SCORE}, array({probabilities}), {_SKETCH_ACCURACY})"
    boundaries = f"concat(array(double('-inf')), array_distinct(coalesce({quantiles}, array())), array(double('inf')))"
    intervals = (
        scores.groupBy(*by)
        .agg(*to_aliased_columns({"borders": boundaries}))
        .selectExpr(
            *map(quoted, by),
            "inline(transform(slice(borders, 2, size(borders)), (upper, i) -> struct(borders[i] AS lower, upper)))",
        )
    )
    binned_df = interval_join(scores.select(*by, LABEL, SCORE), intervals, by, SCORE)
    counts_df = binned_df.groupBy(
        *by, "lower", *to_aliased_columns({"tied": f"{SCORE} = lower"})
    ).agg(*to_aliased_columns({"pos": f"sum({LABEL})", "neg": f"sum(1 - {LABEL})"}))
    # Each group has at most two rows per bin.
    running_window = Window.partitionBy(*by).orderBy(F.desc("lower"), "tied")
    cumulative_df = counts_df.withColumns(
        {
            "tp": F.sum("pos").over(running_window),
            "fp": F.sum("neg").over(running_window),
        }
    )
    # Assume the classes are evenly mixed within a bin, and use the precision at its median positive for the whole bin.
    precision = "if(tied, tp / (tp + fp), (tp - (pos - 1) / 2) / (tp - (pos - 1) / 2 + fp - neg / 2))"
    metric_exprs = {
        "n_rows": "sum(pos + neg)",
        "positives": "sum(pos)",
        "roc_auc": "try_divide(sum(neg * (tp - pos / 2)), double(sum(pos)) * sum(neg))",
        "average_precision": ratio_or_zero(f"sum(pos * {precision})", "sum(pos)"),
    }
    return cumulative_df.groupBy(*by).agg(*to_aliased_columns(metric_exprs))


def approx_recall_threshold(
    scores: DataFrame,
    by: Sequence[str],
    period: str,
    target_recall: float = TARGET_RECALL,
    tolerance: float = 0.005,
) -> DataFrame:
    """Find a threshold that meets ``target_recall`` in each group's latest period, with its exact alert metrics.

    The threshold is an approximate quantile of the positive-class scores, or null if there are no positives. It targets
    the midpoint of ``[target_recall, target_recall + tolerance]`` so that sketch error cannot cross either bound.
    """
    quantile_level = max(1 - target_recall - tolerance / 2, 0.0)
    accuracy = max(_SKETCH_ACCURACY, round(4 / tolerance))
    agg_exprs = {
        "positives": f"sum({LABEL})",
        "threshold": f"percentile_approx({_POSITIVE_SCORE}, {quantile_level}D, {accuracy})",
    }
    latest_df = (
        scores.groupBy(*by, period)
        .agg(*to_aliased_columns(agg_exprs))
        .groupBy(*by)
        .agg(F.max(F.struct(period, "positives", "threshold")).alias("latest"))
        .select(*by, "latest.*")
    )
    keys = [*by, period, "positives", "threshold"]
    counts_df = (
        lookup_join(scores, latest_df, [*by, period])
        .groupBy(*keys)
        .agg(*confusion_counts("threshold"))
    )
    rate_exprs = {
        name: f"if(positives > 0, {ALERT_METRICS[name]}, NULL)"
        for name in ("recall", "precision", "alert_rate")
    }
    return counts_df.select(*keys, *to_aliased_columns(rate_exprs))
