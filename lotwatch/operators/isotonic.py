"""Exact per-group isotonic regression of labels on scores, using the pool adjacent violators algorithm (PAVA).

Adjacent scores that are pooled within a score bucket remain pooled in the fit for the whole group.
Buckets are therefore pooled in parallel, and only the resulting blocks are merged with those of adjacent
buckets. Blocks have distinct positive rates, so n rows produce at most about n^(2/3) blocks,
and typically about n^(1/3).
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.sql import to_ddl, quoted
from lotwatch.operators.metrics import SCORE, score_counts
from lotwatch.operators.ordered import (
    BUCKET,
    approx_bucket_boundaries,
    interval_join,
    with_bucket,
)

# The fit is piecewise linear: each segment is constant from `lower` to `flat_until`, then rises to
# `next_level` at `upper`.
SEGMENT_COLUMNS = ("lower", "flat_until", "upper", "level", "next_level")


def fit_isotonic(
    scores_df: DataFrame, by: Sequence[str], fan_in: int = 1024
) -> DataFrame:
    """Return the segments of each group's least-squares monotonic fit, skipping groups without both classes."""
    boundaries = approx_bucket_boundaries(scores_df, SCORE)
    points_df = score_counts(scores_df, by).selectExpr(
        "* EXCEPT (score)", "score AS lower", "score AS flat_until"
    )
    blocks_df = with_bucket(points_df, "lower", boundaries)
    n_buckets = len(boundaries) + 1
    while n_buckets > 1:
        pooled_df = blocks_df.groupBy(*by, BUCKET).applyInArrow(
            _pool_adjacent_violators, to_ddl(dict(blocks_df.dtypes))
        )
        blocks_df = pooled_df.withColumn(BUCKET, F.expr(f"int({BUCKET} DIV {fan_in})"))
        n_buckets = -(-n_buckets // fan_in)
    output_dtypes = {
        **dict(blocks_df.select(*by).dtypes),
        **dict.fromkeys(SEGMENT_COLUMNS, "double"),
    }
    return blocks_df.groupBy(*by).applyInArrow(
        _blocks_to_segments, to_ddl(output_dtypes)
    )


def apply_isotonic(
    rows: DataFrame, pieces: DataFrame, by: Sequence[str], score: str, name: str
) -> DataFrame:
    """Add the calibrated ``score`` as column ``name``. Scores in the same constant interval get identical values."""
    increment = f"(next_level - level) * (({quoted(score)} - flat_until) / (upper - flat_until))"
    calibrated_expr = f"if({quoted(score)} <= flat_until, level, least(level + {increment}, next_level)) AS {quoted(name)}"
    return interval_join(rows, pieces, by, score).selectExpr(
        *map(quoted, rows.columns), calibrated_expr
    )


def _with_columns(table: pa.Table, **columns: np.ndarray) -> pa.Table:
    return pa.table(dict(zip(table.column_names, table.columns)) | columns)


def _pool_adjacent_violators(blocks: pa.Table) -> pa.Table:
    """Merge adjacent blocks until their positive rates are strictly increasing."""
    blocks = blocks.sort_by("lower")
    pos = blocks["pos"].to_numpy()
    neg = blocks["neg"].to_numpy()
    first_indices = np.arange(len(blocks))
    while True:
        starts = np.flatnonzero(np.diff(pos / (pos + neg), prepend=-1.0) > 0)
        if len(starts) == len(first_indices):
            break
        pos = np.add.reduceat(pos, starts)
        neg = np.add.reduceat(neg, starts)
        first_indices = first_indices[starts]
    last_indices = np.append(first_indices[1:], len(blocks)) - 1
    return _with_columns(
        blocks.take(first_indices),
        pos=pos,
        neg=neg,
        flat_until=blocks["flat_until"].to_numpy()[last_indices],
    )


def _blocks_to_segments(blocks: pa.Table) -> pa.Table:
    blocks = _pool_adjacent_violators(blocks)
    pos = blocks["pos"].to_numpy()
    neg = blocks["neg"].to_numpy()
    positive_rates = pos / (pos + neg)
    boundaries = blocks["lower"].to_numpy()[1:]
    segments = _with_columns(
        blocks.drop_columns(["pos", "neg", BUCKET]),
        lower=np.append(-np.inf, boundaries),
        upper=np.append(boundaries, np.inf),
        level=positive_rates,
        next_level=np.append(positive_rates[1:], positive_rates[-1]),
    )
    return segments if pos.any() and neg.any() else segments.slice(0, 0)
