import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from lotwatch.llm.embedding_dedup import find_near_duplicate_vectors
from lotwatch.llm.queries import embedding_groups
from lotwatch.sources.literals import create_literal_df
from tests.llm import corpus
from tests.llm.corpus import to_sorted_tuples

pytestmark = pytest.mark.usefixtures("side_by_side")


def make_vectors_df(spark, rows):
    return create_literal_df(
        spark, rows, "vec_id long, embedding array<double>, label int"
    ).coalesce(2)


def brute_force_dedup(rows, min_cosine=0.98):
    def to_unit_vector(vector, label):
        is_valid = (
            label is not None
            and vector
            and all(x is not None and math.isfinite(x) for x in vector)
            and any(vector)
        )
        return np.array(vector) / math.hypot(*vector) if is_valid else None

    unit_vectors = [to_unit_vector(vector, label) for _, vector, label in rows]
    valid_indices = [i for i, vector in enumerate(unit_vectors) if vector is not None]
    candidate_pairs = (
        (a, b)
        for a, b in combinations(valid_indices, 2)
        if rows[a][2] == rows[b][2] and len(unit_vectors[a]) == len(unit_vectors[b])
    )
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if unit_vectors[a] @ unit_vectors[b] >= min_cosine
    ]
    degrees = Counter(node for edge in edges for node in edge)
    min_ids = [
        corpus.min_non_null(rows[member][0] for member in component)
        for component in corpus.find_connected_components(len(rows), edges)
    ]
    return to_sorted_tuples(
        (row[0], degrees[i], min_id, row[0] == min_id)
        for i, (row, min_id) in enumerate(zip(rows, min_ids))
    )


@pytest.mark.parametrize(
    ("n_dims", "min_cosine", "work"),
    [
        (64, 0.98, ()),
        (64, 0.98, (8, 40, 0)),
        (64, 0.98, (11, 20, 3)),
        (10, 0.9, (4, 25, 1)),
        (10, 0.9, (4, 10)),
    ],
)
def test_degrees_and_groups_match_brute_force(spark, n_dims, min_cosine, work):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(60, n_dims))[np.maximum(rng.integers(-25, 60, 450), 0)]
    noise = (
        rng.normal(size=centres.shape)
        * rng.uniform(0.4, 1.5, (450, 1))
        * math.sqrt(1 - min_cosine)
    )
    vectors = ((centres + noise) * rng.uniform(0.1, 9, (450, 1))).tolist()
    rows = [
        (i * 7919 % 1009, vector, i % 450 % 7 // 6)
        for i, vector in enumerate(vectors + vectors[:30])
    ]
    result_df = find_near_duplicate_vectors(
        make_vectors_df(spark, rows), min_cosine, *work
    )
    assert to_sorted_tuples(result_df.collect()) == brute_force_dedup(rows, min_cosine)


def test_job_matches_brute_force(spark, data_dir):
    rows = corpus.read_table_rows(
        data_dir, "embeddings", "vec_id", "embedding", "label"
    )
    assert to_sorted_tuples(
        embedding_groups(spark, data_dir).collect()
    ) == brute_force_dedup(rows)


def test_edge_cases(spark):
    def make_unit_vector(cosine):
        return [cosine, math.sqrt(1 - cosine**2)]

    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0, 0.0, 0.0], 1),
    ]
    rows += [
        (30, [1.0, 0.0], 1),
        (30, [1.0, 0.0], 1),
        (None, [1.0, -0.0], 1),
        (31, [1e300, 0.0], 1),
        (32, [1e-300, 0.0], 1),
    ]
    rows += [
        (40, make_unit_vector(0.980001), 2),
        (41, [-1.0, 0.0], 2),
        (50, make_unit_vector(1.0), 3),
        (51, make_unit_vector(0.979999), 3),
        (None, [5.0], 4),
    ]
    rows += [(60, [1.0] * 2_000, 1), (61, [1.0] * 1_999 + [0.0], 1)]
    actual = to_sorted_tuples(
        find_near_duplicate_vectors(
            corpus.with_conflicting_columns(make_vectors_df(spark, rows))
        ).collect()
    )
    assert actual == brute_force_dedup(rows)
    assert {(31, 4, 30, False), (40, 1, 22, False), (51, 0, 51, True)} <= set(actual)


def test_empty_table(spark):
    assert find_near_duplicate_vectors(make_vectors_df(spark, [])).collect() == []
