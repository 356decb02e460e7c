"""Approximate Spearman correlation for wide tables, with a guaranteed error bound and no shuffle of input rows.

Each column is split into quantile bins, and each value gets its bin's mean rank among the pairwise complete rows.
The bin sizes bound the error of these ranks. Column pairs whose bound exceeds the tolerance fall back to the
exact computation. Tasks emit only partial aggregates, at most a columns x bins x columns count table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.operators.correlation import cosine, spearman
from lotwatch.operators.distributions import finite_array_sql
from lotwatch.session import get_shuffle_partitions
from lotwatch.sources.literals import create_literal_df

# Approximate cell limit for the count table; wider tables get fewer bins and more exact fallbacks.
_MAX_CELLS = 16_000_000
_CHUNK_CELLS = 2_000_000


def approx_spearman(
    df: DataFrame, columns: Sequence[str], tolerance: float = 0.02, bins: int = 256
) -> DataFrame:
    """Estimate the Spearman correlation of each column pair to within ``tolerance``.

    Returns feature_a and feature_b (in name order), the exact n_pairs and rho. Scans ``df`` three times.
    """
    spark, columns = df.sparkSession, sorted(columns)
    width = len(columns)
    vectors_df = df.selectExpr(f"{finite_array_sql(columns)} AS cells").coalesce(
        4 * get_shuffle_partitions(spark)
    )
    bin_edges = _compute_bin_edges(
        vectors_df, width, max(1, min(bins, _MAX_CELLS // (2 * width**2)))
    )
    counts = _count_bins(vectors_df, bin_edges)

    # Axes: column, bin, paired column. Even bins lie between two edges, so the order within them is unknown.
    centered_ranks = (
        2 * counts.cumsum(axis=1) - counts - counts.sum(axis=1, keepdims=True)
    )
    sum_squares = (counts * centered_ranks**2).sum(axis=1)
    within_bin_sum_squares = ((counts[:, ::2] ** 3 - counts[:, ::2]) / 3).sum(axis=1)
    # Correlation is the cosine of the angle between two rank vectors; binning rotates each by at most this angle.
    max_angle_error = np.arctan2(np.sqrt(within_bin_sum_squares), np.sqrt(sum_squares))
    within_tolerance = max_angle_error + max_angle_error.T <= tolerance
    pair_counts = counts.sum(axis=1)

    pairs = list(combinations(range(width), 2))
    approx_pairs_df = create_literal_df(
        spark,
        [
            (
                columns[a],
                columns[b],
                a * width + b,
                int(pair_counts[a, b]),
                sum_squares[a, b],
                sum_squares[b, a],
            )
            for a, b in pairs
            if within_tolerance[a, b]
        ],
        "feature_a string, feature_b string, pair bigint, n_pairs bigint, squares_a double, squares_b double",
    )
    result_df = approx_pairs_df.join(
        _sum_cross_products(vectors_df, bin_edges, centered_ranks), "pair", "left"
    ).selectExpr(
        "feature_a",
        "feature_b",
        "n_pairs",
        f"{cosine('products', 'squares_a', 'squares_b')} AS rho",
    )
    if fallback_pairs := [
        (columns[a], columns[b]) for a, b in pairs if not within_tolerance[a, b]
    ]:
        exact_df = spearman(
            df, sorted({name for pair in fallback_pairs for name in pair})
        )
        fallback_pairs_df = create_literal_df(
            spark, fallback_pairs, "feature_a string, feature_b string"
        )
        result_df = result_df.unionByName(
            exact_df.join(fallback_pairs_df, ["feature_a", "feature_b"], "left_semi")
        )
    return result_df


def _compute_bin_edges(
    vectors_df: DataFrame, width: int, bins: int
) -> list[np.ndarray]:
    probabilities_sql = ", ".join(f"{step / bins!r}D" for step in range(bins + 1))
    quantiles = F.expr(
        f"percentile_approx(value, array({probabilities_sql}), {8 * bins})"
    )
    quantiles_by_column = dict(
        vectors_df.selectExpr("posexplode(cells) AS (slot, value)")
        .groupBy("slot")
        .agg(quantiles)
        .collect()
    )
    return [
        np.unique(quantiles_by_column.get(col_index) or [0.0])
        for col_index in range(width)
    ]


def _iter_binned_chunks(
    batches: Iterable[pa.RecordBatch], bin_edges: list[np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bin indices and a non-null mask per chunk of rows. Values equal to an edge get their own odd bin."""
    chunk_size = max(1, _CHUNK_CELLS // len(bin_edges) ** 2)
    for batch in batches:
        values = (
            batch["cells"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, len(bin_edges))
        )
        bin_indices = np.empty(values.shape, np.int64)
        for col_index, edges in enumerate(bin_edges):
            bin_indices[:, col_index] = edges.searchsorted(
                values[:, col_index], "left"
            ) + edges.searchsorted(values[:, col_index], "right")
        for start in range(0, len(values), chunk_size):
            yield bin_indices[start : start + chunk_size], ~np.isnan(
                values[start : start + chunk_size]
            )


def _count_bins(vectors_df: DataFrame, bin_edges: list[np.ndarray]) -> np.ndarray:
    """Count the rows per (column, bin, paired column) where both columns are non-null."""
    width = len(bin_edges)
    n_bins = 2 * max(map(len, bin_edges)) + 1

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((width, width * n_bins), np.int64)
        for bin_indices, not_null in _iter_binned_chunks(batches, bin_edges):
            flat_indices = bin_indices + np.arange(width) * n_bins
            for paired_index in range(width):
                totals[paired_index] += np.bincount(
                    flat_indices[not_null & not_null[:, [paired_index]]],
                    minlength=width * n_bins,
                )
        nonzero_cells = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": nonzero_cells, "n": totals.ravel()[nonzero_cells]}
        )

    cell_counts = (
        vectors_df.mapInArrow(count_partition, "cell bigint, n bigint")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(width * width * n_bins)
    counts[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()
    return counts.reshape(width, width, n_bins).transpose(1, 2, 0).copy()


def _sum_cross_products(
    vectors_df: DataFrame, bin_edges: list[np.ndarray], centered_ranks: np.ndarray
) -> DataFrame:
    """Sum the products of centered ranks over all rows for each column ``pair``."""
    width = len(bin_edges)

    def sum_partition_products(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((width, width))
        for bin_indices, not_null in _iter_binned_chunks(batches, bin_edges):
            row_ranks = (
                centered_ranks[np.arange(width), bin_indices] * not_null[:, :, None]
            )
            totals += np.einsum("rab,rba->ab", row_ranks, row_ranks)
        yield pa.record_batch(
            {"pair": np.arange(width * width), "products": totals.ravel()}
        )

    partial_sums_df = vectors_df.mapInArrow(
        sum_partition_products, "pair bigint, products double"
    )
    return partial_sums_df.groupBy("pair").agg(F.sum("products").alias("products"))
