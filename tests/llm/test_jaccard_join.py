from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lotwatch.llm.jaccard_join import (
    PartitionConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from lotwatch.llm.parity_sketch import ShingleSets, SimilarityConfig
from lotwatch.llm.queries import text_groups
from tests.llm import corpus
from tests.llm.corpus import (
    to_sorted_tuples,
    make_docs_df,
    replace_random_words,
    random_words,
    random_sentence,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

SMALL_TASK_SIZES = PartitionConfig(hot_key_holders=4, chunk_texts=7)


def shingle_set(text, size=5):
    words = corpus.spaced_words(text)
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, min(len(words), 1)))
    }


def brute_force_clusters(rows, similarity=SimilarityConfig()):
    shingle_sets = [shingle_set(text, similarity.shingle_words) for _, text in rows]
    threshold = Fraction(str(similarity.threshold))
    candidate_pairs = (
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if not shingle_sets[a].isdisjoint(shingle_sets[b])
    )
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if Fraction(
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        >= threshold
    ]
    return to_sorted_tuples(
        (
            doc_id,
            len(shingles),
            corpus.min_non_null(rows[member][0] for member in group),
            len(group),
        )
        for (doc_id, _), shingles, group in zip(
            rows, shingle_sets, corpus.find_connected_components(len(rows), edges)
        )
    )


def make_borderline_texts():
    """Build variants near the similarity threshold and size-band boundaries, a transitive chain, and texts sharing a passage."""
    texts = []
    for size in (5, 8, 12, 30, 36, 40, 66, 70, 132, 150, 300):
        words = random_words(size, size)
        texts += [
            " ".join(words[: size - n_trimmed])
            for n_trimmed in range(0, size // 2, max(1, size // 9))
        ]
        texts += [
            replace_random_words(
                random_words(-size, size), (size, seed), 1 + seed * size // 300
            )
            for seed in range(12)
        ]
    texts += [
        replace_random_words(random_words("crowd", 120), seed, 1 + seed % 5)
        for seed in range(90)
    ]
    texts += [
        " ".join(random_words("chain", 400)[start : start + 104])
        for start in range(0, 290, 14)
    ]
    return texts + [
        f"{random_sentence('passage', 80)} {random_sentence(('own', seed), 3 + seed)}"
        for seed in range(30)
    ]


@pytest.mark.parametrize(
    ("similarity", "sizes"),
    [
        (SimilarityConfig(), PartitionConfig()),
        (SimilarityConfig(), SMALL_TASK_SIZES),
        (SimilarityConfig(0.5, 2), SMALL_TASK_SIZES),
        (SimilarityConfig(0.9, 3), SMALL_TASK_SIZES),
    ],
)
def test_groups_match_brute_force(spark, similarity, sizes):
    rows = [(i * 7919 % 1009, text) for i, text in enumerate(make_borderline_texts())]
    assert to_sorted_tuples(
        find_near_duplicate_groups(
            make_docs_df(spark, rows), similarity, sizes
        ).collect()
    ) == brute_force_clusters(rows, similarity)


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    texts = list(dict.fromkeys(make_borderline_texts()))
    shingle_sets = [shingle_set(text) for text in texts]
    overlaps = (
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(range(len(texts)), 2)
    )
    expected = [
        (a, b, intersection, intersection / union)
        for a, b, intersection, union in overlaps
        if 4 * intersection >= 3 * union
    ]
    assert to_sorted_tuples(
        find_similar_pairs(
            make_docs_df(spark, enumerate(texts * 2)), sizes=SMALL_TASK_SIZES
        ).collect()
    ) == to_sorted_tuples(expected)


def test_job_matches_brute_force(spark, data_dir):
    expected = brute_force_clusters(
        corpus.read_table_rows(data_dir, "documents", "doc_id", "text")
    )
    assert to_sorted_tuples(text_groups(spark, data_dir).collect()) == expected


def test_similar_sets_pass_key_overlap_and_hamming_distance_filters():
    texts = make_borderline_texts()
    shingle_sets = ShingleSets(pa.array(texts), SimilarityConfig())
    exact_sets = [shingle_set(text) for text in texts]
    sketches = shingle_sets.sketches()
    bitmaps = shingle_sets.folded
    keys = [
        set(sketches.keys[sketches.key_sketch == sketch_idx])
        for sketch_idx in range(len(sketches.text))
    ]
    for a, b in combinations(range(len(texts)), 2):
        assert np.bitwise_count(bitmaps[a] ^ bitmaps[b]).sum() <= len(
            exact_sets[a] ^ exact_sets[b]
        )
        if 4 * len(exact_sets[a] & exact_sets[b]) >= 3 * len(
            exact_sets[a] | exact_sets[b]
        ):
            sketch_pairs = [
                (x, y)
                for x in np.flatnonzero(sketches.text == a)
                for y in np.flatnonzero(sketches.text == b)
            ]
            assert any(
                len(keys[x] & keys[y]) > max(sketches.spare[x], sketches.spare[y])
                for x, y in sketch_pairs
            )


LONG_DOC_WORDS = random_words("long", 300_000)
EDGE_CASE_ROWS = [
    *[(1, None), (2, ""), (2, ""), (3, " \n"), (None, None)],
    *[
        (10, "Two Words"),
        (11, "two\twords "),
        (12, "two words more"),
        (13, "TWO WÖRDS"),
        (14, "two wörds"),
    ],
    *[(20, "a b c d e f g"), (21, "a b c d e f g h"), (22, "a b c d e f x")],
    *[
        (30, "repeated row"),
        (30, "repeated row"),
        (30, "Repeated row"),
        (30, "other text"),
        (None, "repeated row"),
    ],
    *[
        (None, "never named"),
        (None, "never named"),
        (41, " ".join(LONG_DOC_WORDS)),
        (40, replace_random_words(LONG_DOC_WORDS, 1, 2_000)),
    ],
]


def test_edge_case_rows(spark):
    groups = to_sorted_tuples(
        find_near_duplicate_groups(
            corpus.with_conflicting_columns(make_docs_df(spark, EDGE_CASE_ROWS))
        ).collect()
    )
    assert groups == brute_force_clusters(EDGE_CASE_ROWS)
    assert (21, 4, 20, 2) in groups


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = corpus.with_conflicting_columns(make_docs_df(spark, EDGE_CASE_ROWS))
    deduped_df = drop_near_duplicates(docs_df)
    rows = deduped_df.collect()
    assert deduped_df.columns == docs_df.columns and all(
        set(row[2:]) == {"untouched"} for row in rows
    )
    assert to_sorted_tuples(row[:1] for row in rows) == to_sorted_tuples(
        [doc_id]
        for doc_id in (1, 2, 2, 3, None, 10, 12, 13, 14, 20, 22, 30, 30, None, 40)
    )


def test_empty_table(spark):
    assert drop_near_duplicates(make_docs_df(spark, [])).collect() == []
