"""The names and addresses in these tests are fictitious."""

import re
from collections import defaultdict
from itertools import accumulate
from os.path import commonprefix

import pytest
import xxhash

from lotwatch.llm.line_dedup import (
    LineDedupConfig,
    drop_recurring_lines,
    remove_boilerplate,
)
from lotwatch.llm.queries import texts_without_boilerplate
from tests.llm import corpus
from tests.llm.corpus import (
    to_sorted_tuples,
    make_docs_df,
    replace_random_words,
    random_words,
    random_sentence,
    spaced_words,
)

pytestmark = pytest.mark.usefixtures("side_by_side")


def find_duplicate_passage_lines(docs):
    """Return (doc_id, line number) pairs for passages of over 50 words that also appear in an earlier document."""
    seen, duplicate_lines = defaultdict(list), set()
    for doc_id, text in sorted(docs):
        numbered_lines = [
            (line_no, line.strip(" \t\r"))
            for line_no, line in enumerate(text.split("\n"))
            if spaced_words(line)
        ]
        lines = [line for _, line in numbered_lines]
        for start, line in enumerate(lines):
            for earlier_lines, pos in seen[line]:
                if start and pos and lines[start - 1] == earlier_lines[pos - 1]:
                    continue
                word_counts = [
                    len(spaced_words(shared_line))
                    for shared_line in commonprefix(
                        [lines[start:], earlier_lines[pos:]]
                    )
                ]
                duplicate_lines |= {
                    (doc_id, numbered_lines[start + offset][0])
                    for first in range(len(word_counts))
                    for offsets in (
                        range(first, len(word_counts)),
                        range(first, -1, -1),
                    )
                    for offset in find_shortest_passage(offsets, word_counts)
                }
        for pos, line in enumerate(lines):
            seen[line].append((lines, pos))
    return duplicate_lines


def find_shortest_passage(offsets, word_counts):
    for n_lines, total_words in enumerate(
        accumulate(word_counts[offset] for offset in offsets), 1
    ):
        if total_words > 50:
            last_line_words = word_counts[offsets[n_lines - 1]]
            return (
                []
                if last_line_words > 50 and total_words - last_line_words in (1, 2)
                else offsets[:n_lines]
            )
    return []


def hash_line(line):
    return int.from_bytes(xxhash.xxh64_digest(line, 42), signed=True)


def brute_force_dedup(docs):
    """Apply the default deduplication rules by comparing tokens directly."""
    doc_ids_by_line, tokens_by_line, lines_by_block, first_doc_by_line = (
        defaultdict(set),
        {},
        defaultdict(list),
        {},
    )
    for doc_id, text in docs:
        for line in text.split("\n"):
            doc_ids_by_line[line.strip(" \t\r")].add(doc_id)
    for line in doc_ids_by_line:
        tokens = [
            "<*>" if re.search("[0-9@]|://", token) else token
            for token in re.findall(r"[^ \t-\r]+", line)
        ]
        tokens_by_line[line], suffix_len = tokens, len(tokens) - 2
        for block_idx in range(
            n_blocks := min(suffix_len, max(3 * len(tokens) // 10 + 1, 8))
        ):
            block = tokens[
                2
                + block_idx * suffix_len // n_blocks : 2
                + (block_idx + 1) * suffix_len // n_blocks
            ]
            lines_by_block[len(tokens), *tokens[:2], block_idx, *block].append(line)
    scores = defaultdict(int)
    lines_by_template = {line: {line} for line in doc_ids_by_line}
    for lines in (
        candidate_groups := [
            lines for lines in lines_by_block.values() if len(lines) > 1
        ]
    ):
        for line in lines:
            scores[line] += len(lines).bit_length()
    for lines in candidate_groups:
        representative = max(lines, key=lambda line: (scores[line], hash_line(line)))
        for line in lines:
            matching_tokens = [
                token
                for token, template_token in zip(
                    tokens_by_line[line], tokens_by_line[representative]
                )
                if token == template_token
            ]
            if (
                10 * len(matching_tokens) >= 7 * len(tokens_by_line[line])
                and len(matching_tokens) - matching_tokens.count("<*>") >= 3
            ):
                lines_by_template[representative].add(line)
    for template, lines in lines_by_template.items():
        doc_ids, tokens = [
            doc_id for line in lines for doc_id in doc_ids_by_line[line]
        ], tokens_by_line[template]
        if len(doc_ids) >= 3 <= len(tokens) or (
            len(doc_ids) >= 5 and tokens and re.search(r"[^\W_]$|[>»→…]$", tokens[-1])
        ):
            first_doc_by_line |= {
                line: min(*doc_ids, first_doc_by_line.get(line, doc_ids[0]))
                for line in lines
            }
    passage_lines = find_duplicate_passage_lines(docs)
    return {
        doc_id: "\n".join(
            line
            for line_no, line in enumerate(text.split("\n"))
            if first_doc_by_line.get(line.strip(" \t\r"), doc_id) == doc_id
            and (doc_id, line_no) not in passage_lines
        )
        for doc_id, text in docs
    }


def make_page_lines(doc_id):
    name = ("Ana", "Ana", "Ana", "Luis", "Marta", "Zoe")[doc_id]
    return [
        f"Posted by {name} in the farm diary",
        random_sentence(("body", doc_id), 20),
        f"The same {random_sentence(('rest', doc_id), 5)}",
        "Yes.",
        "",
        replace_random_words(
            random_words("passage", 60), doc_id, 0 if doc_id < 3 else 1
        ),
        f"{doc_id}/3/2021 page was last changed by user{doc_id}@example.org",
        "All rights reserved." + " " * doc_id,
    ]


@pytest.mark.parametrize("keep_first", [True, False])
def test_drops_templated_lines_and_keeps_prose(spark, keep_first):
    docs = [(doc_id, "\n".join(make_page_lines(doc_id))) for doc_id in range(6)]
    rows = drop_recurring_lines(
        make_docs_df(spark, docs), LineDedupConfig(keep_first=keep_first)
    ).collect()
    expected = [
        (doc_id, "\n".join(make_page_lines(doc_id)[1:5]), [0, 5, 6, 7], False)
        for doc_id in range(6)
    ]
    assert to_sorted_tuples(rows) == (
        [(*docs[0], [], False), *expected[1:]] if keep_first else expected
    )


def dropped_lines(spark, docs):
    cleaned_df = drop_recurring_lines(
        make_docs_df(spark, [(doc_id, "\n".join(lines)) for doc_id, lines in docs])
    )
    return {
        row.doc_id: row.dropped_lines
        for row in cleaned_df.collect()
        if row.dropped_lines
    }


def test_template_matching_is_per_token_for_any_line_length(spark):
    def make_templated_line(n_tokens, n_variable, seed):
        positions = [2 + i * (n_tokens - 2) // n_variable for i in range(n_variable)]
        replacements = dict(zip(positions, random_words(seed, n_variable)))
        return " ".join(
            replacements.get(pos, word)
            for pos, word in enumerate(random_words((n_tokens, n_variable), n_tokens))
        )

    line_specs = [
        (34, 3),
        (10, 3),
        (40, 12),
        (1_000, 300),
        (10, 4),
        (40, 13),
        (1_000, 301),
    ]
    docs = [
        (doc_id, [make_templated_line(*spec, doc_id) for spec in line_specs])
        for doc_id in range(1, 21)
    ]
    # Add an earlier line in the same parse tree leaf that shares a block but does not match the template.
    docs.append(
        (
            0,
            [
                " ".join(
                    [
                        *make_templated_line(34, 3, 1).split()[:12],
                        *random_words("other", 22),
                    ]
                )
            ],
        )
    )
    assert dropped_lines(spark, docs) == dict.fromkeys(range(2, 21), [0, 1, 2, 3])


def test_short_labels_need_higher_doc_frequency_and_short_sentences_are_kept(spark):
    docs = [
        (
            doc_id,
            ["Read more", "Yes.", "Share" * (doc_id < 4), random_sentence(doc_id, 9)],
        )
        for doc_id in range(5)
    ]
    assert dropped_lines(spark, docs) == dict.fromkeys(range(1, 5), [0])


def test_deduplicates_passages_shared_by_two_documents(spark):
    passage = random_sentence("passage", 51)
    too_short = random_sentence("too short", 50)
    docs = [
        (1, [random_sentence(1, 60), passage, too_short]),
        (2, [too_short, passage, random_sentence(2, 60)]),
        *(
            (doc_id, [random_sentence("copied", 70), random_sentence("end", 5)])
            for doc_id in (3, 4)
        ),
        *(
            (
                doc_id,
                [random_sentence("kept", 70), random_sentence("edited", 68 + doc_id)],
            )
            for doc_id in (5, 6)
        ),
        (7, [random_sentence("quoted", 55), random_sentence("book", 2_000)]),
        (8, [random_sentence("quoted", 55)]),
        *[(9, [random_sentence("twice in one", 55)] * 2)] * 2,
    ]
    assert dropped_lines(spark, docs) == {2: [1], 4: [0, 1], 6: [0], 8: [0]}


def test_deduplicates_multiline_passages(spark):
    def make_lines(seed, *word_counts):
        return [
            random_sentence((seed, i), n_words) for i, n_words in enumerate(word_counts)
        ]

    common_line, (head, tail), separated_lines = (
        random_sentence("common", 8),
        make_lines("around", 22, 21),
        make_lines("apart", 30, 30),
    )
    lines_by_doc = {
        0: [common_line],
        **dict.fromkeys((1, 2), make_lines("three", 37, 30, 37)),
        **dict.fromkeys((3, 4), make_lines("too short", 25, 25)),
        **dict.fromkeys((5, 6), [head, common_line, tail]),
        **dict.fromkeys((7, 8), make_lines("mixed", 10, 60, 10)),
        9: make_lines("brief", 25, 1, 25),
        10: ["\r\n\n".join(make_lines("brief", 25, 1, 25))],
        11: [separated_lines[0], random_sentence("between", 5), separated_lines[1]],
        12: separated_lines,
        13: make_lines("reversed", 30, 30),
        14: make_lines("reversed", 30, 30)[::-1],
        15: make_lines("twice in one", 30, 30) * 2,
    }
    docs = [
        (doc_id, [random_sentence(doc_id, 80), *doc_lines])
        for doc_id, doc_lines in lines_by_doc.items()
    ]
    expected = {2: [1, 2, 3], 5: [2], 6: [1, 2, 3], 8: [1, 2, 3], 10: [1, 3, 5]}
    assert dropped_lines(spark, docs + docs[2:5]) == expected


def test_word_list_document_is_dropped_only_if_no_words_remain(spark):
    shared_text = "\n".join(random_words("list", 60))
    unique_text = "\n".join(random_words("own", 5))
    docs = [
        (1, shared_text),
        (2, f"{shared_text}\n{unique_text}"),
        (3, f"{shared_text}\n"),
        (4, f"{shared_text}\n{random_sentence(4, 9)}"),
    ]
    assert to_sorted_tuples(
        remove_boilerplate(make_docs_df(spark, docs)).collect()
    ) == [(1, shared_text), (2, unique_text), (4, random_sentence(4, 9))]


def test_job_matches_brute_force_without_python_workers(spark, data_dir):
    docs = corpus.read_table_rows(data_dir, "documents", "doc_id", "text")
    cleaned_df = texts_without_boilerplate(spark, data_dir)
    assert (
        {row.doc_id: row.text for row in cleaned_df.collect()}
        == brute_force_dedup(docs)
        != dict(docs)
    )
    assert not corpus.uses_python_worker(cleaned_df)


FOOTER = "follow us for more"
LONG = "\n".join(random_sentence(seed, 6) for seed in range(30_000))
UNCHANGED_DOCS = [
    *[
        (1, None),
        (2, ""),
        (3, "\n \n"),
        (4, "only in this text\n" * 5),
        *[(5, "a row given thrice")] * 3,
    ],
    *[(6, "in just two texts"), (7, "in just two texts"), (8, FOOTER), (8, FOOTER)],
]
CHANGED_DOCS = [
    (None, f"x y z\n{FOOTER}"),
    (9, f"{FOOTER}\r\nHi"),
    (10, f"{LONG}\n{FOOTER}"),
    (10, f"{'w' * 500_000} a b\n{FOOTER}"),
]
EXPECTED_DEDUPED_DOCS = [
    (None, "x y z"),
    (9, "Hi"),
    (10, LONG),
    (10, f"{'w' * 500_000} a b"),
]


def test_edge_case_rows(spark):
    rows = drop_recurring_lines(
        corpus.with_conflicting_columns(
            make_docs_df(spark, UNCHANGED_DOCS + CHANGED_DOCS)
        )
    ).collect()
    assert to_sorted_tuples(row[:2] for row in rows) == to_sorted_tuples(
        UNCHANGED_DOCS + EXPECTED_DEDUPED_DOCS
    )
    assert [row.doc_id for row in rows if row.is_emptied] == [9]


def test_drops_emptied_rows_and_preserves_other_columns(spark):
    docs_df = corpus.with_conflicting_columns(
        make_docs_df(spark, UNCHANGED_DOCS + CHANGED_DOCS[:2])
    )
    passthrough_values = ("untouched",) * len(corpus.CONFLICTING_COLUMNS)
    assert to_sorted_tuples(remove_boilerplate(docs_df).collect()) == to_sorted_tuples(
        row + passthrough_values for row in UNCHANGED_DOCS + EXPECTED_DEDUPED_DOCS[:1]
    )


def test_empty_table(spark):
    assert drop_recurring_lines(make_docs_df(spark, [])).collect() == []
