"""Test nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from lotwatch.errors import Refused
from lotwatch.llm.neighbours import IndexConfig, VectorIndex
from lotwatch.llm.queries import nearest_neighbours
from lotwatch.llm.vantage_tree import (
    VantageTree,
    required_depth,
    build_tree,
    leaf_bounds,
)
from lotwatch.sources.literals import create_literal_df
from tests.llm.corpus import read_table_rows, with_conflicting_columns

pytestmark = pytest.mark.usefixtures("side_by_side")

SMALL_INDEX_SHAPE = IndexConfig(shard_values=600, leaf_size=4)


def make_vectors_df(spark, rows):
    return create_literal_df(
        spark, rows, "vec_id long, embedding array<double>"
    ).coalesce(2)


def random_vectors(seed: int, n_rows: int, width: int) -> list[tuple]:
    return list(
        enumerate(np.random.default_rng(seed).normal(size=(n_rows, width)).tolist())
    )


def brute_force_knn(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    def cosine_similarity(left: list, right: list) -> float:
        norms = math.hypot(*left), math.hypot(*right)
        return math.fsum(a / norms[0] * (b / norms[1]) for a, b in zip(left, right))

    neighbours = []
    for query_id, query in queries:
        ranked = sorted(
            (-cosine_similarity(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        neighbours += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], start=1)
        ]
    return sorted(neighbours)


def assert_neighbours_match(df, expected: list[tuple]) -> None:
    actual = sorted(map(tuple, df.collect()))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-12
    )


def test_search_with_factor_one_is_exact_across_shards_with_duplicate_vectors(spark):
    rows = random_vectors(1, 900, 6)
    rows = [
        (vec_id, rows[0][1] if vec_id % 3 == 0 else vector) for vec_id, vector in rows
    ]
    index = VectorIndex.build(make_vectors_df(spark, rows), shape=SMALL_INDEX_SHAPE)
    shard_sizes = [
        row["count"] for row in index.entries.groupBy("cell", "shard").count().collect()
    ]
    assert (
        sum(shard_sizes) == 900
        and len(shard_sizes) > 10
        and max(shard_sizes) < 1.5 * index.shard_rows
    )
    assert_neighbours_match(
        index.search(make_vectors_df(spark, rows[:400]), 5),
        brute_force_knn(rows, rows[:400], 5),
    )


def test_search_remains_exact_after_extending_saved_index(spark, tmp_path):
    rows = random_vectors(4, 600, 6)
    rows[500:] = [(vec_id, rows[0][1]) for vec_id in range(500, 600)]
    VectorIndex.build(make_vectors_df(spark, rows[:300]), shape=SMALL_INDEX_SHAPE).save(
        str(tmp_path / "index")
    )
    loaded_index = VectorIndex.load(spark, str(tmp_path / "index"))
    index = loaded_index.extended(make_vectors_df(spark, [*rows[300:], (600, None)]))
    queries = rows[::10]
    assert_neighbours_match(
        index.search(make_vectors_df(spark, queries), 5),
        brute_force_knn(rows, queries, 5),
    )
    with pytest.raises(Refused, match="6 components"):
        loaded_index.extended(make_vectors_df(spark, random_vectors(5, 1, 7)))


def test_single_cell_index_round_trips_and_accepts_empty_extension(spark, tmp_path):
    rows = random_vectors(6, 4, 3)
    VectorIndex.build(make_vectors_df(spark, rows)).save(str(tmp_path / "index"))
    index = VectorIndex.load(spark, str(tmp_path / "index")).extended(
        make_vectors_df(spark, [])
    )
    assert_neighbours_match(
        index.search(make_vectors_df(spark, rows), 5), brute_force_knn(rows, rows, 5)
    )


def test_recall_matches_brute_force_and_decreases_as_factor_increases(spark):
    rows = random_vectors(2, 800, 12)
    index = VectorIndex.build(make_vectors_df(spark, rows), shape=SMALL_INDEX_SHAPE)
    queries_df = make_vectors_df(spark, rows[:60])
    recall = index.recall(queries_df, 5, [1.0, 3.0, 30.0])
    ground_truth = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_knn(rows, rows[:60], 5)
    }
    retrieved = {
        (row.query_id, row.neighbour_id)
        for row in index.search(queries_df, 5, 3.0).collect()
    }
    assert 1 == recall[1.0] > recall[3.0] > recall[30.0]
    assert recall[3.0] == pytest.approx(
        len(retrieved & ground_truth) / len(ground_truth)
    )


def test_tree_pruning_keeps_all_points_above_similarity_threshold():
    points = np.random.default_rng(3).normal(size=(4000, 3))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    order, vantage_indices, radii = build_tree(points, required_depth(len(points), 16))
    tree = VantageTree(points[vantage_indices], radii)
    queries = points[:50]
    bounds = leaf_bounds(len(points), tree.n_leaves)
    visited = np.zeros((50, 4000), bool)
    for leaf, query_indices in tree.reachable(queries, np.full(50, 0.995), np.ones(50)):
        visited[np.ix_(query_indices, order[bounds[leaf] : bounds[leaf + 1]])] = True
    assert visited[queries @ points.T >= 0.995].all() and visited.mean() < 0.05


def test_edge_case_rows(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [2.0]),
        (3, [1e300, 1e300]),
        (4, [0.0, -1e-300, 1e-300]),
    ]
    invalid_rows = [
        (5, None),
        (6, []),
        (7, [0.0, 0.0]),
        (8, [1.0, None]),
        (9, [math.nan, 1.0]),
        (10, [math.inf, 1.0]),
    ]
    vectors_df = with_conflicting_columns(
        make_vectors_df(spark, [*valid_rows, *invalid_rows, (None, [1.0, 0.0])])
    )
    index = VectorIndex.build(vectors_df)
    higher_dim_queries = [(11, [1.0, 2.0, 3.0, 4.0])]
    assert_neighbours_match(
        index.search(vectors_df, 9), brute_force_knn(valid_rows, valid_rows, 9)
    )
    assert_neighbours_match(
        index.search(make_vectors_df(spark, higher_dim_queries), 2),
        brute_force_knn(valid_rows, higher_dim_queries, 2),
    )
    with pytest.raises(Refused):
        index.search(vectors_df, 0)


def test_empty_tables(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(0, [1.0, 2.0])])
    assert VectorIndex.build(empty_df).search(single_row_df, 5).isEmpty()
    assert VectorIndex.build(single_row_df).tune(empty_df, 5)[1] == 1


def test_job_meets_recall_target_with_exact_scores(spark, data_dir):
    rows = read_table_rows(data_dir, "embeddings", "vec_id", "embedding")
    ranked = brute_force_knn(rows, [row for row in rows if row[0] % 50 == 0], len(rows))
    exact_scores = {(query_id, vec_id): score for query_id, _, vec_id, score in ranked}
    ground_truth = {
        (query_id, vec_id) for query_id, rank, vec_id, _ in ranked if rank <= 5
    }
    retrieved = {
        (row.query_id, row.vec_id): row.score
        for row in nearest_neighbours(spark, data_dir).collect()
    }
    assert len(retrieved) == len(ground_truth) and len(
        ground_truth & retrieved.keys()
    ) >= 0.95 * len(ground_truth)
    assert retrieved == pytest.approx(
        {pair: exact_scores[pair] for pair in retrieved}, abs=1e-12
    )
