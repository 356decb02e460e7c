"""Corpus pipeline tests using synthetic clean and low-quality documents."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lotwatch.llm import pieces
from lotwatch.llm.jaccard_join import find_near_duplicate_groups
from lotwatch.llm.queries import read_corpus_table
from lotwatch.sources.literals import create_literal_df
from lotwatch.sources.workspace import checkpointed
from tests.llm import corpus
from tests.llm.corpus import (
    to_sorted_tuples,
    make_docs_df,
    replace_random_words,
    random_words,
    random_sentence,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

FOOTER = random_sentence("footer", 8)
QUESTION = random_sentence("question", 30)
CLEAN_DOCS = [(i, random_sentence(i, 1 + 2 * i)) for i in range(80)]
LOW_QUALITY_DOCS = [
    (100 + i, "?! ".join(random_words(i, 80)).upper()) for i in range(30)
]


def write_docs(spark, data_dir, rows):
    docs_df = corpus.with_conflicting_columns(make_docs_df(spark, rows)).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    labels = [
        (doc_id, int(doc_id < 100))
        for doc_id, _ in CLEAN_DOCS[:60] + LOW_QUALITY_DOCS[:20]
    ]
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    make_docs_df(spark, [(1, QUESTION)], "item_id").write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    create_literal_df(spark, labels, "doc_id long, quality int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return docs_df


def run_pipeline(spark, data_dir, rows):
    write_docs(spark, data_dir, rows)
    return corpus_pipeline.run(spark, str(data_dir))


def test_pipeline_applies_all_stages_and_keeps_clean_docs(spark, tmp_path):
    footer_docs = [(200 + i, random_sentence(("signed", i), 70)) for i in range(4)]
    duplicates = [
        (300, CLEAN_DOCS[70][1]),
        (301, replace_random_words(random_words(75, 151), "edit", 2)),
        CLEAN_DOCS[60],
    ]
    edge_cases = [
        (None, random_sentence("unnamed", 50)),
        (400, None),
        (401, ""),
        (402, random_sentence("long", 100_000)),
    ]
    contaminated_doc = (500, f"{random_sentence('leak', 90)} {QUESTION}")
    quoting_doc = (600, random_sentence("quoting", 90))
    rows = [
        *CLEAN_DOCS,
        *LOW_QUALITY_DOCS,
        *((doc_id, f"{text}\n{FOOTER}") for doc_id, text in footer_docs),
        *duplicates,
        *edge_cases,
        contaminated_doc,
    ]
    rows.append((quoting_doc[0], f"{quoting_doc[1]}\n{CLEAN_DOCS[30][1]}"))

    result = pieces.decode(
        run_pipeline(spark, tmp_path, rows), pieces.load_transducer()
    ).collect()
    assert to_sorted_tuples(
        (row.doc_id, row.text) for row in result
    ) == to_sorted_tuples(
        [
            *CLEAN_DOCS,
            (200, f"{footer_docs[0][1]}\n{FOOTER}"),
            *footer_docs[1:],
            *edge_cases,
            quoting_doc,
        ]
    )
    for row in result:
        assert row.round_trips and row.n_tokens == len(row.token_ids or [])
        assert (row.n_chars or 0) == len(row.text or "")
        assert {row[name] for name in corpus.CONFLICTING_COLUMNS} == {"untouched"}


TWICE = (403, random_sentence("twice", 60))
LONG = (402, random_sentence("long", 50_000))
DUPLICATE_ID_DOCS = [
    (404, random_sentence("one", 60)),
    (404, random_sentence("other", 60)),
]
EDGE_CASE_DOCS = [
    (None, random_sentence("unnamed", 50)),
    (400, None),
    (401, ""),
    (401, ""),
    LONG,
    TWICE,
    *DUPLICATE_ID_DOCS,
]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, tmp_path, name, stage):
    docs_df = write_docs(
        spark, tmp_path, [*CLEAN_DOCS, *LOW_QUALITY_DOCS, *EDGE_CASE_DOCS, TWICE]
    ).withColumn("n_tokens", F.lit(-1))
    result_df = stage(spark, docs_df, str(tmp_path))
    if name == "encoding":
        assert (
            result_df.filter("n_tokens < 0").isEmpty()
            and result_df.columns.count("n_tokens") == 1
        )
        result_df = pieces.decode(result_df, pieces.load_transducer())
    else:
        assert result_df.dtypes == docs_df.dtypes
    rows = result_df.collect()
    expected = [
        *CLEAN_DOCS,
        *LOW_QUALITY_DOCS * (name != "quality"),
        *EDGE_CASE_DOCS,
        *[TWICE] * (name != "near_dedup"),
    ]
    assert to_sorted_tuples((row.doc_id, row.text) for row in rows) == to_sorted_tuples(
        expected
    )
    assert {row[column] for row in rows for column in corpus.CONFLICTING_COLUMNS} == {
        "untouched"
    }
    assert stage(spark, docs_df.limit(0), str(tmp_path)).isEmpty()


def test_removes_near_duplicate_shortened_by_line_dedup(spark, tmp_path):
    shared_line = random_sentence("shared", 200)
    docs_df = write_docs(
        spark,
        tmp_path,
        [
            (doc_id, f"{shared_line}\n{random_sentence(doc_id, 10)}")
            for doc_id in (1, 2, 3)
        ],
    )
    cleaned_df = corpus_pipeline.dedup_lines(spark, docs_df, str(tmp_path)).select(
        "doc_id", "text"
    )
    assert cleaned_df.filter("doc_id = 2").first().text == random_sentence(2, 10)
    # This row reuses an ID from the duplicate group, but its text is not derived from that document.
    input_df = cleaned_df.filter("doc_id < 3").union(
        make_docs_df(spark, [(3, random_sentence("unrelated", 30))])
    )
    assert to_sorted_tuples(
        corpus_pipeline.dedup_documents(spark, input_df, str(tmp_path))
        .select("doc_id")
        .collect()
    ) == [(1,), (3,)]


def test_keeps_at_most_one_doc_per_duplicate_group(spark, data_dir):
    docs_df = read_corpus_table(spark, data_dir, "documents")
    cleaned_df = checkpointed(corpus_pipeline.dedup_lines(spark, docs_df, data_dir))
    deduped_df = corpus_pipeline.dedup_documents(spark, cleaned_df, data_dir).join(
        find_near_duplicate_groups(docs_df), "doc_id"
    )
    groups = deduped_df.select("component_size", "component_id").collect()
    assert len(groups) == len(set(groups)) and max(groups).component_size > 1


def test_empty_table(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, []).collect() == []
