import random

import pytest

from lotwatch.errors import Refused
from lotwatch.llm.license_scan import scan_licenses
from lotwatch.llm.license_templates import (
    KEY_PHRASES,
    TEMPLATES,
    LicenseTemplate,
    load_full_text_templates,
)
from lotwatch.llm.queries import license_report
from tests.llm import corpus
from tests.llm.corpus import (
    to_sorted_tuples,
    make_docs_df,
    random_words,
    random_sentence,
)

pytestmark = pytest.mark.usefixtures("side_by_side")


def find_phrase_positions(text):
    words = corpus.plain_words(text)
    phrases = {phrase.label: phrase.text.split() for phrase in KEY_PHRASES}
    return [
        (start, label)
        for start in range(len(words))
        for label, phrase_words in phrases.items()
        if words[start : start + len(phrase_words)] == phrase_words
    ]


def test_job_finds_all_key_phrases_without_python_workers(spark, data_dir):
    report_df = license_report(spark, data_dir)
    rows = report_df.collect()
    texts = dict(corpus.read_table_rows(data_dir, "documents", "doc_id", "text"))
    assert len(rows) == len(texts) and not corpus.uses_python_worker(report_df)
    for row in rows:
        matches = find_phrase_positions(texts[row.doc_id])
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        start_range = (min(starts, default=None), max(starts, default=None))
        assert row[1:6] == (
            len(corpus.plain_words(texts[row.doc_id])),
            len(matches),
            *start_range,
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(",")) and (row.score > 0) == bool(
            row.labels
        )
        assert ("mit" in row.labels) == ("MIT License" in texts[row.doc_id])


def test_neighbouring_diagonals_merge_and_spans_are_verified(spark):
    notice = random_words("notice", 40)
    cases = {
        "verbatim": (["a", "b", *notice], [(2, 42, 1.0)]),
        "twice": (notice * 2, [(0, 40, 1.0), (40, 80, 1.0)]),
        "words added": ([*notice[:20], "x", "y", *notice[20:]], [(0, 42, 40 / 42)]),
        "words lost and changed": (
            [*notice[:10], *notice[13:25], "x", *notice[26:]],
            [(0, 37, 36 / 40)],
        ),
        "half": (notice[:20], []),
        "halves swapped": (notice[20:] + notice[:20], []),
        "halves far apart": (notice[:20] + random_words("gap", 30) + notice[20:], []),
        "phrases out of order": (
            [
                word
                for start in range(0, 40, 8)
                for word in notice[start + 4 : start + 8] + notice[start : start + 4]
            ],
            [],
        ),
    }
    docs_df = make_docs_df(
        spark, enumerate(" ".join(words) for words, _ in cases.values())
    )
    rows = (
        scan_licenses(docs_df, [LicenseTemplate("own", " ".join(notice))])
        .orderBy("doc_id")
        .collect()
    )
    actual = {
        name: [(span.start, span.end, span.similarity) for span in row.spans]
        for name, row in zip(cases, rows)
    }
    assert actual == {name: spans for name, (_, spans) in cases.items()}


def find_best_alignment(words, notice):
    """Return (n_aligned, start, end) for the best in-order alignment of runs of 3+ words, using dynamic programming."""
    best = {}
    for end in range(len(words) + 1):
        for notice_end in range(len(notice) + 1):
            candidates = [
                best.get((end - 1, notice_end), (0, 0, 0)),
                best.get((end, notice_end - 1), (0, 0, 0)),
            ]
            run_length = 1
            while (
                run_length <= min(end, notice_end)
                and words[end - run_length] == notice[notice_end - run_length]
            ):
                n_aligned, start, _ = best[end - run_length, notice_end - run_length]
                candidates += [
                    (
                        n_aligned + run_length,
                        start if n_aligned else end - run_length,
                        end,
                    )
                ] * (run_length >= 3)
                run_length += 1
            best[end, notice_end] = max(candidates)
    return best[len(words), len(notice)]


def test_spans_match_best_alignment_under_random_edits(spark):
    notice = random_words("notice", 60)
    rng = random.Random(1)
    texts = []
    expected = []
    for doc_id in range(60):
        words = list(notice)
        for edit in range(doc_id % 12):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 2)] = random_words(
                (doc_id, edit), rng.randint(0, 2)
            )
        texts.append(
            [*random_words(doc_id, doc_id % 5), *words, *random_words(-doc_id, 3)]
        )
        n_aligned, start, end = find_best_alignment(texts[-1], notice)
        similarity = n_aligned / max(len(notice), end - start)
        expected.append([(start, end, 0, "own", similarity)] * (similarity >= 0.8))
    result_df = scan_licenses(
        make_docs_df(spark, enumerate(map(" ".join, texts))),
        [LicenseTemplate("own", " ".join(notice))],
    )
    assert [row.spans for row in result_df.orderBy("doc_id").collect()] == expected
    assert 10 < sum(map(len, expected)) < 55


def test_labels_full_license_texts_and_spdx_tags(spark, tmp_path):
    templates = load_full_text_templates()
    texts = [
        f"{random_sentence(0, 7)} {template.text} {random_sentence(1, 9)}"
        for template in templates
    ]
    texts += [
        corpus.replace_random_words(
            words := corpus.plain_words(template.text), 2, len(words) // 50
        )
        for template in templates
    ]
    rows = (
        scan_licenses(make_docs_df(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    for template, verbatim_row, edited_row in zip(
        templates, rows, rows[len(templates) :]
    ):
        template_idx, n_words = TEMPLATES.index(template), len(
            corpus.plain_words(template.text)
        )
        assert (7, 7 + n_words, template_idx, template.label, 1.0) in verbatim_row.spans
        assert [
            0.9 < span.similarity < 1
            for span in edited_row.spans
            if span.template == template_idx
        ] == [True]

    tags = [
        "// SPDX-License-Identifier: MIT",
        "# SPDX-License-Identifier: GPL-2.0-only",
        "SPDX is a standard",
    ]
    make_docs_df(spark, enumerate(tags)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report_df = (
        license_report(spark, str(tmp_path)).orderBy("doc_id").select("labels", "score")
    )
    assert report_df.collect() == [("mit", 1.0), ("gpl-2.0", 1.0), ("", 0.0)]


def test_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "cc"),
        (None, "CC-BY cc\nby cc cc by"),
        *[(4, "(All) rights_RESERVED!")] * 3,
    ]
    rows += [
        (4, "general public licenses, écc by"),
        (5, f"{random_sentence(5, 200_000)} cc by"),
        (6, "cc by " * 20_000),
    ]
    actual = scan_licenses(
        corpus.with_conflicting_columns(make_docs_df(spark, rows)), KEY_PHRASES
    ).collect()
    assert to_sorted_tuples(
        (row.doc_id, row.n_words, [(span.start, span.label) for span in row.spans])
        for row in actual
    ) == to_sorted_tuples(
        (doc_id, len(corpus.plain_words(text)), find_phrase_positions(text))
        for doc_id, text in rows
    )


def test_case_folding_is_ascii_only(spark):
    docs_df = make_docs_df(spark, [(1, "KEEP ÖFF"), (2, "Keep Öff"), (3, "keep öff")])
    assert [
        row.doc_id
        for row in scan_licenses(
            docs_df, [LicenseTemplate("own", "keep Öff")]
        ).collect()
        if row.spans
    ] == [1]


def test_empty_table_and_empty_templates(spark):
    assert scan_licenses(make_docs_df(spark, [])).collect() == []
    assert to_sorted_tuples(
        scan_licenses(make_docs_df(spark, [(1, "cc by")]), []).collect()
    ) == [(1, 2, [])]
    with pytest.raises(Refused):
        scan_licenses(make_docs_df(spark, []), [LicenseTemplate("own", "?")])
