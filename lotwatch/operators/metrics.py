"""Exact binary classification metrics, computed for any number of groups at once.

A scores DataFrame has the label column ``actual_target`` (0 or 1) and the score column ``predicted_probability``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.numbers import ratio_or_zero
from lotwatch.functions.sql import to_aliased_columns, quoted
from lotwatch.operators.ordered import approx_bucket_boundaries, running_totals

LABEL = "actual_target"
SCORE = "predicted_probability"
# Spark sorts NaN above every number, so the range check excludes it.
IS_VALID_SCORE = f"{LABEL} IN (0, 1) AND {SCORE} BETWEEN 0 AND 1"
DEFAULT_THRESHOLD = 0.5

# Alert metrics, derived from the confusion counts.
ALERT_METRICS = {
    "precision": ratio_or_zero("tp", "tp + fp"),
    "recall": ratio_or_zero("tp", "tp + fn"),
    "f1": ratio_or_zero("2 * tp", "2 * tp + fn + fp"),
    "f2": ratio_or_zero("5 * tp", "5 * tp + 4 * fn + fp"),
    "accuracy": ratio_or_zero("tp + tn", "tp + fp + fn + tn"),
    "alert_rate": ratio_or_zero("tp + fp", "tp + fp + fn + tn"),
}


def _sum_over_positives(rate_expr: str) -> str:
    """Return SQL that sums ``rate_expr`` over positives, using decimals so row order cannot affect the result."""
    return (
        f"double(sum(CAST(if(pos > 0, pos * ({rate_expr}), NULL) AS DECIMAL(38, 20))))"
    )


# Ranking metrics, aggregated over each group's distinct scores.
RANKING_AGGREGATES = {
    "n_rows": "sum(pos + neg)",
    "positives": "sum(pos)",
    "positive_rate": "sum(pos) / sum(pos + neg)",
    "average_precision": ratio_or_zero(
        _sum_over_positives("tp / (tp + fp)"), "sum(pos)"
    ),
    "roc_auc": f"try_divide({_sum_over_positives('try_divide(tn + neg / 2, fp + tn)')}, sum(pos))",
    "brier_score": "sum(pos * (1 - score) * (1 - score) + neg * score * score) / sum(pos + neg)",
}

SUMMARY_METRICS = (
    "average_precision",
    "roc_auc",
    "brier_score",
    "threshold",
    *ALERT_METRICS,
    "positive_rate",
)
OBJECTIVE_METRICS = ("average_precision", "roc_auc", "f2", "recall")


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a binary label and a score in [0, 1]."""
    return scores.filter(IS_VALID_SCORE)


def score_counts(
    scores: DataFrame, by: Sequence[str], extra_scores: Sequence[float] = ()
) -> DataFrame:
    """Count positives (``pos``) and negatives (``neg``) per group and distinct ``score``.

    Every group also gets a row for each of ``extra_scores``, with zero counts if no row has that score.
    """
    counts_df = scores.select(
        *by,
        *to_aliased_columns(
            {"score": SCORE, "pos": f"int({LABEL})", "neg": f"1 - int({LABEL})"}
        ),
    )
    if extra_scores:
        score_literals = ", ".join(f"{float(score)!r}D" for score in extra_scores)
        zero_count_cols = to_aliased_columns(
            {"score": f"explode(array({score_literals}))", "pos": "0", "neg": "0"}
        )
        groups = scores.groupBy(*by).count().filter("count > 0")
        counts_df = counts_df.unionByName(groups.select(*by, *zero_count_cols))
    return counts_df.groupBy(*by, "score").agg(
        *to_aliased_columns({"pos": "sum(pos)", "neg": "sum(neg)"})
    )


def cumulative_confusion_counts(
    scores: DataFrame, by: Sequence[str], extra_scores: Sequence[float] = ()
) -> DataFrame:
    """Return ``score_counts`` with tp, fp, fn and tn, using each score as the alert threshold."""
    counts_df = score_counts(scores, by, extra_scores)
    confusion_exprs = {
        "tp": "pos_from_top",
        "fp": "neg_from_top",
        "fn": "pos_total - pos_from_top",
        "tn": "neg_total - neg_from_top",
    }
    totals_df = running_totals(
        counts_df, by, "score", ["pos", "neg"], approx_bucket_boundaries(scores, SCORE)
    )
    return totals_df.select(
        *by, "score", "pos", "neg", *to_aliased_columns(confusion_exprs)
    )


def score_curves(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute precision-recall and ROC curves, with one point per group and distinct score."""
    rate_exprs = {
        "precision": ALERT_METRICS["precision"],
        "recall": ALERT_METRICS["recall"],
        "false_positive_rate": ratio_or_zero("fp", "fp + tn"),
    }
    return cumulative_confusion_counts(scores, by).select(
        *by, "score", "tp", "fp", *to_aliased_columns(rate_exprs)
    )


def ranking_metrics(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute counts, positive rate, non-interpolated average precision, ROC AUC (ties count half) and Brier score."""
    return (
        cumulative_confusion_counts(scores, by)
        .groupBy(*by)
        .agg(*to_aliased_columns(RANKING_AGGREGATES))
    )


def budget_metrics(
    scores: DataFrame, by: Sequence[str], budgets: Sequence[float]
) -> DataFrame:
    """Compute precision and recall when only the top ``budget`` fraction of each group's rows is selected.

    Rows tied at the cutoff count proportionally, as if ties were broken at random.
    """
    n_selected = "least(pos + neg, greatest(0, budget * (tp + fp + fn + tn) - (tp + fp - pos - neg)))"
    agg_exprs = {
        "n_rows": "sum(pos + neg)",
        "positives": "sum(pos)",
        "caught": f"sum(pos * {n_selected} / (pos + neg))",
    }
    confusion_df = cumulative_confusion_counts(scores, by).withColumn(
        "budget", F.explode(F.lit([float(budget) for budget in budgets]))
    )
    rate_exprs = {
        "recall": "try_divide(caught, positives)",
        "precision": "caught / (budget * n_rows)",
    }
    return (
        confusion_df.groupBy(*by, "budget")
        .agg(*to_aliased_columns(agg_exprs))
        .select("*", *to_aliased_columns(rate_exprs))
    )


def reliability_curve(
    scores: DataFrame, by: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compute the mean predicted probability and observed positive rate per equal-width score ``band`` (1-based)."""
    bin_expr = {"band": f"int(least(floor({SCORE} * {n_bins}) + 1, {n_bins}))"}
    agg_exprs = {
        "n_rows": "count(*)",
        "mean_probability": f"avg({SCORE})",
        "positive_rate": f"avg({LABEL})",
    }
    return scores.groupBy(*by, *to_aliased_columns(bin_expr)).agg(
        *to_aliased_columns(agg_exprs)
    )


def confusion_counts(threshold_expr: str) -> list[Column]:
    """Build tp, fp, fn and tn aggregates over valid rows. ``threshold_expr`` is SQL for an inclusive threshold."""
    is_alert = f"{SCORE} >= {threshold_expr}"
    return to_aliased_columns(
        {
            "tp": f"count_if({IS_VALID_SCORE} AND {is_alert} AND {LABEL} = 1)",
            "fp": f"count_if({IS_VALID_SCORE} AND {is_alert} AND {LABEL} = 0)",
            "fn": f"count_if({IS_VALID_SCORE} AND NOT {is_alert} AND {LABEL} = 1)",
            "tn": f"count_if({IS_VALID_SCORE} AND NOT {is_alert} AND {LABEL} = 0)",
        }
    )


def threshold_metrics(
    scores: DataFrame, by: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute confusion counts and alert metrics at one threshold, in a single pass."""
    threshold_expr = f"{float(threshold)!r}D"
    counts_df = scores.groupBy(*by).agg(
        *to_aliased_columns({"threshold": threshold_expr}),
        *confusion_counts(threshold_expr),
    )
    return counts_df.select("*", *to_aliased_columns(ALERT_METRICS))


def classification_metrics(
    scores: DataFrame, by: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute both ``ranking_metrics`` and ``threshold_metrics`` with a single sort of the scores."""
    threshold_expr = f"{float(threshold)!r}D"
    threshold_aggs = {
        "threshold": threshold_expr,
        "tp": f"sum(if(score >= {threshold_expr}, pos, 0))",
        "fp": f"sum(if(score >= {threshold_expr}, neg, 0))",
        "fn": f"sum(if(score < {threshold_expr}, pos, 0))",
        "tn": f"sum(if(score < {threshold_expr}, neg, 0))",
    }
    metrics_df = (
        cumulative_confusion_counts(scores, by)
        .groupBy(*by)
        .agg(*to_aliased_columns({**RANKING_AGGREGATES, **threshold_aggs}))
    )
    return metrics_df.select("*", *to_aliased_columns(ALERT_METRICS))


def unpivot_metrics(
    metrics_df: DataFrame, keys: Sequence[str], metric_names: Sequence[str]
) -> DataFrame:
    """Unpivot the ``metric_names`` columns into rows of ``metric`` and ``value``, keeping nulls."""
    stack_args = ", ".join(f"'{name}', double({quoted(name)})" for name in metric_names)
    return metrics_df.selectExpr(
        *map(quoted, keys),
        f"stack({len(metric_names)}, {stack_args}) AS (metric, value)",
    )


def summarize_folds(
    fold_metrics: DataFrame,
    by: Sequence[str],
    metric_names: Sequence[str] = SUMMARY_METRICS,
) -> DataFrame:
    """Compute each metric's mean and population standard deviation across a group's folds, ignoring nulls."""
    agg_exprs = {
        "mean_value": "avg(value)",
        "std_value": "stddev_pop(value)",
        "n_folds": "count(*)",
    }
    return (
        unpivot_metrics(fold_metrics, by, metric_names)
        .groupBy(*by, "metric")
        .agg(*to_aliased_columns(agg_exprs))
    )


def stability_objective(penalty: Column | float) -> Column:
    """Score ``summarize_folds`` output as the mean minus ``penalty`` times the standard deviation."""
    return F.col("mean_value") - F.col("std_value") * penalty
