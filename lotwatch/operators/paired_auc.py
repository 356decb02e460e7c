"""DeLong test comparing two models' ROC AUCs on the same records (DeLong, DeLong and Clarke-Pearson, 1988).

A record's *placement value* is the fraction of the opposite class that it is ranked correctly against. It is derived
from the cumulative counts at the record's score, which avoids pairwise record comparisons.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lotwatch.functions.sql import to_aliased_columns, quoted
from lotwatch.operators.joins import lookup_join
from lotwatch.operators.metrics import LABEL, SCORE, cumulative_confusion_counts
from lotwatch.sources.workspace import checkpointed

# Critical z-value for a two-sided test at the 5% significance level.
CRITICAL_VALUE = 1.96


def paired_auc_test(
    scores: DataFrame, by: Sequence[str], model_col: str, record_col: str
) -> DataFrame:
    """Compute both AUCs and the standard error of their difference on shared records, per group and model pair.

    ``scores`` has one row per group, model and record. A record counts as shared only if its label also matches.
    """
    remaining_entries = "slice(entries, place + 2, size(entries))"
    pairs_expr = f"flatten(transform(entries, (a, place) -> transform({remaining_entries}, b -> (a, b))))"
    keys = [*by, "model_a", "model_b"]
    paired_scores = checkpointed(
        scores.groupBy(*by, record_col, LABEL)
        .agg(
            *to_aliased_columns(
                {
                    "entries": f"sort_array(collect_list(struct({quoted(model_col)} AS model, {SCORE} AS score)))"
                }
            )
        )
        .selectExpr(*map(quoted, by), LABEL, f"inline({pairs_expr}) AS (a, b)")
        .select(
            *by,
            LABEL,
            *to_aliased_columns(
                {
                    f"{name}_{side}": f"{side}.{name}"
                    for name in ("model", "score")
                    for side in "ab"
                }
            ),
        )
    )
    placements_df = paired_scores
    for side in "ab":
        confusion_df = cumulative_confusion_counts(
            paired_scores.select(
                *keys, LABEL, *to_aliased_columns({SCORE: f"score_{side}"})
            ),
            keys,
        )
        # Double the concordant pair counts so they stay integers when ties count as half.
        placement_exprs = {
            f"score_{side}": "score",
            f"wins_{side}": "array(2 * tp - pos, 2 * tn + neg)",
        }
        placements_df = lookup_join(
            placements_df,
            confusion_df.select(*keys, *to_aliased_columns(placement_exprs)),
            [*keys, f"score_{side}"],
        )

    placement_diff = f"wins_a[{LABEL}] - wins_b[{LABEL}]"
    agg_exprs = {
        "n_records": "count(*)",
        "positives": f"sum({LABEL})",
        "negatives": f"sum(1 - {LABEL})",
    }
    agg_exprs |= {
        f"won_{side}": f"double(sum(CAST({LABEL} * wins_{side}[1] AS DECIMAL(28, 0))))"
        for side in "ab"
    }
    agg_exprs |= {
        f"variance_{label}": f"var_samp(if({LABEL} = {label}, {placement_diff}, NULL))"
        for label in (0, 1)
    }
    metric_exprs = {
        f"auc_{side}": f"try_divide(won_{side}, 2D * positives * negatives)"
        for side in "ab"
    }
    metric_exprs["standard_error"] = (
        "try_divide(sqrt(positives * variance_1 + negatives * variance_0), 2D * positives * negatives)"
    )
    is_significant = f"abs(auc_a - auc_b) > {CRITICAL_VALUE}D * standard_error"
    metric_exprs["better_model"] = (
        f"CASE WHEN {is_significant} THEN if(auc_a > auc_b, model_a, model_b) END"
    )
    return (
        placements_df.groupBy(*keys)
        .agg(*to_aliased_columns(agg_exprs))
        .select(*keys, "n_records", "positives", *to_aliased_columns(metric_exprs))
    )
