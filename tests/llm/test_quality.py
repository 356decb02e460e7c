"""Tests for document quality scoring. The high- and low-quality texts defined here are synthetic."""

import math
import zlib

import pytest
import zstandard

from lotwatch.llm.quality import QualityModel
from lotwatch.llm.queries import quality_scores
from lotwatch.sources.literals import create_literal_df
from tests.llm import corpus
from tests.llm.corpus import (
    to_sorted_tuples,
    make_docs_df,
    random_words,
    random_sentence,
)

pytestmark = pytest.mark.usefixtures("side_by_side")


def make_low_quality_text(seed, n_words=80):
    return "?! ".join(random_words(seed, n_words)).upper()


DOCS = [
    (
        doc_id,
        (
            random_sentence(doc_id, 5 + doc_id)
            if doc_id % 4
            else make_low_quality_text(doc_id, 5 + doc_id)
        ),
    )
    for doc_id in range(200)
]
LABELS = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)]


def fit(spark, docs=DOCS, labels=LABELS, **fit_options):
    return QualityModel.fit(
        make_docs_df(spark, docs),
        create_literal_df(spark, labels, "doc_id long, quality int"),
        **fit_options,
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark)


def test_job_is_accurate_on_holdout_without_label_leakage(spark, data_dir, tmp_path):
    labels = dict(corpus.read_table_rows(data_dir, "labels", "doc_id", "quality"))
    rows = quality_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert sum(is_correct) >= 0.96 * len(is_correct)

    holdout_ids = {row.doc_id for row in rows if row.held_out}
    flipped_labels = [
        (doc_id, quality ^ (doc_id in holdout_ids))
        for doc_id, quality in labels.items()
    ]
    create_literal_df(spark, flipped_labels, "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    spark.read.parquet(f"{data_dir}/documents.parquet").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert to_sorted_tuples(
        quality_scores(spark, str(tmp_path)).collect()
    ) == to_sorted_tuples(rows)


def test_scores_match_reference_implementation(spark, model):
    def compressed_size(chunk, dictionary):
        options = {"level": 3, "write_dict_id": False, "write_content_size": False}
        compressor = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary), **options
        )
        return len(compressor.compress(chunk)) - 9

    def compute_reference_score(data):
        n_chunks = math.ceil(len(data) / 1024)
        chunks = [
            data[len(data) * index // n_chunks : len(data) * (index + 1) // n_chunks]
            for index in range(n_chunks)
        ]
        bad_size, good_size = (
            sum(
                min(compressed_size(chunk, dictionary) for dictionary in class_dicts)
                for chunk in chunks
            )
            for class_dicts in model.dictionaries
        )
        features = [
            value / (len(data) + 32)
            for value in (bad_size - good_size, max(bad_size, good_size) + 16, 32)
        ]
        return 1 / (
            1
            + math.exp(
                -sum(
                    weight * value
                    for weight, value in zip(model.weights, [*features, 1])
                )
            )
        )

    texts = [
        "",
        "é",
        *(
            f"{random_sentence('good', 40 * step)} {make_low_quality_text('bad', 400 - 40 * step)}"
            for step in range(11)
        ),
    ]
    scores = [
        row.score
        for row in model.score(make_docs_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    ]
    assert scores == pytest.approx(
        [compute_reference_score(text.encode()) for text in texts], rel=1e-9
    )
    assert scores[2] < scores[7] < scores[-1]


def test_edge_case_rows_are_scored_on_full_text(spark, model):
    mostly_low_quality = (
        f"{random_sentence('start', 2_000)} {make_low_quality_text('end', 200_000)}"
    )
    rows = [
        (1, None),
        (2, ""),
        (None, random_sentence("new", 90)),
        *[(3, make_low_quality_text("new"))] * 2,
        (4, mostly_low_quality),
    ]
    docs_df = corpus.with_conflicting_columns(make_docs_df(spark, rows))
    scores = [row.score for row in model.score(docs_df).collect()]
    assert (
        0 <= scores[0] == scores[1] <= 1
        and scores[2] > 0.9
        and scores[3] == scores[4] < 0.1
        and scores[5] < 0.1
    )
    accepted_df = model.accepted(docs_df.filter("text != ''"))
    assert accepted_df.columns == docs_df.columns and [
        (row.doc_id, row.score) for row in accepted_df.collect()
    ] == [(None, "untouched")]


def test_fit_ignores_invalid_and_duplicate_rows(spark, model):
    docs = [
        *DOCS,
        *DOCS[:50],
        (None, "x"),
        (300, None),
        (301, ""),
        (302, "y"),
        (303, "z"),
    ]
    assert (
        fit(
            spark,
            docs,
            [
                *LABELS,
                *LABELS[:9],
                (None, 1),
                (300, 0),
                (301, 0),
                (302, None),
                (303, 7),
                (999, 1),
            ],
        )
        == model
    )


@pytest.mark.parametrize("bound", [{"max_labelled_rows": 20}, {"max_pieces": 5}])
def test_small_training_sample_separates_classes(spark, bound):
    scored_df = fit(spark, **bound).score(
        make_docs_df(
            spark, [(1, random_sentence("new", 90)), (2, make_low_quality_text("new"))]
        )
    )
    assert [row.score > 0.5 for row in scored_df.collect()] == [True, False]


@pytest.mark.parametrize(
    ("docs", "labels", "score"),
    [([], LABELS, 0.5), (DOCS, [], 0.5), (DOCS, LABELS[1:4], 0.8)],
)
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, docs, labels, score):
    assert fit(spark, docs, labels).score(
        make_docs_df(spark, DOCS[:1])
    ).first().score == pytest.approx(score)


def test_empty_table(spark, model):
    assert model.accepted(make_docs_df(spark, [])).collect() == []
