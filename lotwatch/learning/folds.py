"""Expanding-window walk-forward folds: each validates on one period and trains on all earlier periods."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.errors import Refused
from lotwatch.functions.sql import to_aliased_columns, quoted
from lotwatch.learning.roles import ColumnRoles
from lotwatch.sources.literals import create_literal_df

SPLITS = ("train", "validation")


@dataclass(frozen=True)
class Fold:
    number: int
    train_periods: tuple[str, ...]
    validation_period: str


def build_walk_forward_folds(
    periods: Sequence[str], min_train_periods: int = 1
) -> list[Fold]:
    """Build walk-forward folds over ``periods``, which must be in chronological order."""
    if not 0 < min_train_periods < len(periods):
        raise Refused(
            f"The periods {list(periods)} give no fold that trains on {min_train_periods} or more"
        )
    validation_periods = enumerate(periods[min_train_periods:], start=1)
    return [
        Fold(number, tuple(periods[: periods.index(period)]), period)
        for number, period in validation_periods
    ]


def assign_folds(
    dataset: DataFrame, roles: ColumnRoles, folds: Sequence[Fold]
) -> DataFrame:
    """Return each row once per ``fold`` it belongs to, with its ``role`` in that fold: 'train' or 'validation'."""
    assignments = [
        (period, fold.number, "train")
        for fold in folds
        for period in fold.train_periods
    ]
    assignments += [
        (fold.validation_period, fold.number, "validation") for fold in folds
    ]
    assignments_df = F.broadcast(
        create_literal_df(
            dataset.sparkSession, assignments, "_period string, fold int, role string"
        )
    )
    filtered_df = roles.rows_of(dataset, {period for period, *_ in assignments})
    return filtered_df.join(
        assignments_df, F.expr(f"string({quoted(roles.period)}) = _period")
    ).drop("_period")


def class_weight_sql(scheme: str, label: str, positives: str, negatives: str) -> str:
    """Return the SQL expression for a training row's class weight. The weight is 1 if only one class is present.

    'balanced' preserves the total weight and gives each class half of it; 'ratio' scales the positives
    to match the total weight of the negatives.
    """
    weight_sql = {
        "none": "1D",
        "balanced": f"({positives} + {negatives}) / (2D * if({label} = 1, {positives}, {negatives}))",
        "ratio": f"if({label} = 1, {negatives} / double({positives}), 1D)",
    }[scheme]
    return f"if({positives} > 0 AND {negatives} > 0, {weight_sql}, 1D)"


def count_classes(
    dataset: DataFrame, roles: ColumnRoles, periods: Sequence[str]
) -> DataFrame:
    """Return ``n_rows``, ``positives`` and ``negatives`` for each non-empty period in ``periods``."""
    count_exprs = {
        "n_rows": "count(*)",
        "positives": f"count_if({roles.label} = 1)",
        "negatives": f"count_if({roles.label} = 0)",
    }
    return (
        roles.rows_of(dataset, periods)
        .groupBy(quoted(roles.period))
        .agg(*to_aliased_columns(count_exprs))
    )


def summarise_folds(
    dataset: DataFrame, roles: ColumnRoles, folds: Sequence[Fold]
) -> DataFrame:
    """Return the size and class balance of each fold's splits, and whether each split contains both classes."""
    periods = [*folds[-1].train_periods, folds[-1].validation_period]
    sum_exprs = {
        f"{split}_{name}": f"sum(if(role = '{split}', {count_col}, 0))"
        for split in SPLITS
        for name, count_col in (
            ("rows", "n_rows"),
            ("positives", "positives"),
            ("negatives", "negatives"),
        )
    }
    totals_df = (
        assign_folds(count_classes(dataset, roles, periods), roles, folds)
        .groupBy("fold")
        .agg(*to_aliased_columns(sum_exprs))
    )
    folds_df = create_literal_df(
        dataset.sparkSession,
        [
            (fold.number, ",".join(fold.train_periods), fold.validation_period)
            for fold in folds
        ],
        "fold int, train_periods string, validation_period string",
    )
    stat_exprs = []
    for split in SPLITS:
        rate_expr = (
            f"try_divide({split}_positives, {split}_rows) AS {split}_positive_rate"
        )
        stat_exprs += [f"{split}_rows", f"{split}_positives", rate_expr]
    viability_exprs = [
        f"{split}_positives > 0 AND {split}_negatives > 0 AS viable_two_class_{split}"
        for split in SPLITS
    ]
    return (
        folds_df.join(totals_df, "fold", "left")
        .fillna(0)
        .selectExpr(*folds_df.columns, *stat_exprs, *viability_exprs)
    )


def assign_weighted_folds(
    dataset: DataFrame, roles: ColumnRoles, folds: Sequence[Fold]
) -> DataFrame:
    """Apply ``assign_folds`` to labelled rows, adding ``balanced_weight`` and ``ratio_weight`` for training rows."""
    train_counts_df = assign_folds(
        count_classes(dataset, roles, folds[-1].train_periods), roles, folds
    ).filter("role = 'train'")
    # One row per fold, so it is small enough to broadcast.
    totals_df = F.broadcast(
        train_counts_df.groupBy("fold").agg(
            *to_aliased_columns({"_pos": "sum(positives)", "_neg": "sum(negatives)"})
        )
    )
    weight_exprs = {
        f"{scheme}_weight": f"if(role = 'train', {class_weight_sql(scheme, roles.label, '_pos', '_neg')}, NULL)"
        for scheme in ("balanced", "ratio")
    }
    labelled_df = assign_folds(
        dataset.filter(f"{roles.label} IS NOT NULL"), roles, folds
    )
    return (
        labelled_df.join(totals_df, "fold", "left")
        .select("*", *to_aliased_columns(weight_exprs))
        .drop("_pos", "_neg")
    )
