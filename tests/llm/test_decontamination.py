import random

import pytest

from lotwatch.llm.decontamination import (
    OverlapConfig,
    compute_benchmark_overlap,
    drop_contaminated,
)
from lotwatch.llm.queries import contamination_report
from tests.llm import corpus
from tests.llm.corpus import (
    to_sorted_tuples,
    make_docs_df,
    random_words,
    random_sentence,
)
from tests.support import assert_matches_spec

pytestmark = pytest.mark.usefixtures("side_by_side")

BENCHMARK_ITEM_WORDS = random_words("item", 30)


def brute_force_overlap(docs, items, window_words=13):
    rows = []
    for doc_id, text in docs:
        words = corpus.plain_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for item_id, item_words in (
            (item_id, corpus.plain_words(text)) for item_id, text in items
        ):
            ngram_size = min(window_words, len(item_words))
            ngrams = {
                tuple(item_words[start : start + ngram_size])
                for start in range(len(item_words) - ngram_size + 1)
                if ngram_size
            }
            for start in range(len(words)):
                if tuple(words[start : start + ngram_size]) in ngrams:
                    matched_positions.update(range(start, start + ngram_size))
                    matched_item_ids.add(item_id)
        rows.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(matched_item_ids - {None}),
                bool(matched_positions) and 20 * len(matched_positions) >= len(words),
            )
        )
    return to_sorted_tuples(rows)


def compute_overlap(spark, docs, items, rules=OverlapConfig()):
    input_dfs = (
        corpus.with_conflicting_columns(df)
        for df in (make_docs_df(spark, docs), make_docs_df(spark, items, "item_id"))
    )
    return compute_benchmark_overlap(*input_dfs, rules)


@pytest.mark.parametrize("size", [13, 7, 3])
def test_overlap_matches_brute_force_on_two_word_vocabulary(spark, size):
    rng = random.Random(size)
    docs = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randint(0, 120))))
        for doc_id in range(60)
    ]
    items = [
        (item_id, ", ".join(rng.choices("AB", k=length)))
        for item_id, length in enumerate((4, 5, 9, 13, 14, 60, 90))
    ]
    overlap_df = compute_overlap(spark, docs, items, OverlapConfig(window_words=size))
    assert to_sorted_tuples(overlap_df.drop("spans").collect()) == brute_force_overlap(
        docs, items, size
    )


def test_job_matches_spec(spark, data_dir):
    report = contamination_report(spark, data_dir).toArrow()
    assert any(report["contaminated"].to_pylist())
    assert_matches_spec(report, "contamination_report", data_dir)


EDGE_CASE_DOCS = [
    *[
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "Solo!"),
        (4, "solos"),
        (5, "no name"),
        (6, " ".join(BENCHMARK_ITEM_WORDS[:12])),
    ],
    *[(7, " ".join(BENCHMARK_ITEM_WORDS))] * 2,
    *[
        (8, " ".join(BENCHMARK_ITEM_WORDS[:13] + random_words(8, 247))),
        (9, " ".join(random_words(9, 248) + BENCHMARK_ITEM_WORDS[-13:])),
    ],
    (
        10,
        f"{random_sentence(10, 200_000)} {'-'.join(BENCHMARK_ITEM_WORDS[5:20]).title().replace('É', 'é')}",
    ),
]
EDGE_CASE_ITEMS = [
    (1, None),
    (2, ""),
    (3, "solo"),
    (None, "no name"),
    *[(10, " ".join(BENCHMARK_ITEM_WORDS))] * 2,
    (9, " ".join(BENCHMARK_ITEM_WORDS[:14])),
]


def test_edge_cases(spark):
    actual = to_sorted_tuples(
        compute_overlap(spark, EDGE_CASE_DOCS, EDGE_CASE_ITEMS).drop("spans").collect()
    )
    assert actual == brute_force_overlap(EDGE_CASE_DOCS, EDGE_CASE_ITEMS)
    assert (8, 260, 13, [9, 10], True) in actual and (9, 261, 13, [10], False) in actual


def test_drops_only_contaminated_rows(spark):
    docs_df = corpus.with_conflicting_columns(make_docs_df(spark, EDGE_CASE_DOCS))
    decontaminated_df = drop_contaminated(
        docs_df, make_docs_df(spark, EDGE_CASE_ITEMS, "item_id")
    )
    assert decontaminated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in decontaminated_df.collect()) == [
        1,
        2,
        3,
        4,
        6,
        9,
        10,
    ]


def test_fuzzy_match_allows_changed_word_and_merges_spans(spark):
    docs = [
        (
            1,
            " ".join(
                [
                    "x",
                    *BENCHMARK_ITEM_WORDS[:6],
                    "changed",
                    *BENCHMARK_ITEM_WORDS[7:13],
                    "y",
                    "z",
                ]
            ),
        ),
        (2, " ".join(["x", *BENCHMARK_ITEM_WORDS, "y", *BENCHMARK_ITEM_WORDS])),
    ]
    actual = compute_overlap(
        spark,
        docs,
        [(1, " ".join(BENCHMARK_ITEM_WORDS))],
        OverlapConfig(max_changed_words=1),
    ).collect()
    assert {row.doc_id: to_sorted_tuples(row.spans) for row in actual} == {
        1: [(1, 14)],
        2: [(1, 31), (32, 62)],
    }


@pytest.mark.parametrize(
    ("docs", "items"), [([], EDGE_CASE_ITEMS), (EDGE_CASE_DOCS[:8], [])]
)
def test_empty_tables(spark, docs, items):
    assert to_sorted_tuples(
        compute_overlap(spark, docs, items).drop("spans").collect()
    ) == brute_force_overlap(docs, items)
