"""Compare the filter audit with a brute-force reference that applies every filter order to every document."""

import re
from collections import Counter
from fractions import Fraction
from itertools import permutations
from math import factorial

import pytest
from pyspark.sql import functions as F

from lotwatch.errors import Refused
from lotwatch.llm.filter_audit import (
    audit_filters,
    evaluate_filters,
    compute_shapley_weights,
)
from lotwatch.llm.queries import filter_interactions
from lotwatch.sources.literals import create_literal_df
from tests.llm.corpus import (
    to_sorted_tuples,
    uses_python_worker,
    random_sentence,
    with_conflicting_columns,
)
from tests.support import assert_matches_spec

pytestmark = pytest.mark.usefixtures("side_by_side")

DOCS = "doc_id long, text string, source string"
LABELS = "doc_id long, quality int, toxic int"


def get_failed_filters(doc_id: int | None, text: str, docs: list[tuple]) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    earlier_texts = [
        other_text or ""
        for other_id, other_text, _ in docs
        if None not in (other_id, doc_id) and other_id < doc_id
    ]
    conditions = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": any(symbol in text for symbol in "#$%&*|"),
        "E": text in earlier_texts,
    }
    return {filter_id for filter_id, fails in conditions.items() if fails}


def brute_force_audit(docs: list[tuple], labels: list[tuple]) -> list[tuple]:
    high_quality_ids, toxic_ids = (
        {row[0] for row in labels if row[index] == 1} - {None} for index in (1, 2)
    )
    rows, shapley = [], Counter()
    for source_key in {source or "" for *_, source in docs}:
        evaluated = [
            (doc_id, get_failed_filters(doc_id, text or "", docs))
            for doc_id, text, source in docs
            if (source or "") == source_key
        ]
        for order in permutations("ABCDE"):
            remaining = evaluated
            for step, filter_id in enumerate(order, start=1):
                removed_ids = [
                    doc_id for doc_id, failed in remaining if filter_id in failed
                ]
                remaining = [doc for doc in remaining if filter_id not in doc[1]]
                n_redundant = sum(filter_id in failed for _, failed in evaluated) - len(
                    removed_ids
                )
                n_unique = sum(failed == {filter_id} for _, failed in evaluated)
                removed_per_label = [
                    sum(doc_id in labelled_ids for doc_id in removed_ids)
                    for labelled_ids in (high_quality_ids, toxic_ids)
                ]
                rows.append(
                    (
                        source_key,
                        "".join(order),
                        step,
                        len(remaining),
                        len(removed_ids),
                        n_redundant,
                        n_unique,
                        *removed_per_label,
                    )
                )
                shapley[source_key, filter_id] += len(removed_ids)
    return to_sorted_tuples((*row, shapley[row[0], row[1][row[2] - 1]]) for row in rows)


@pytest.mark.parametrize("n_filters", range(1, 7))
def test_least_squares_weights_match_shapley_formula(n_filters):
    for player, weights in enumerate(compute_shapley_weights(n_filters)):
        for coalition, weight in list(enumerate(weights))[1:]:
            is_member = coalition >> player & 1
            n_others = coalition.bit_count() - is_member
            coefficient = Fraction(
                factorial(n_others) * factorial(n_filters - n_others - 1),
                factorial(n_filters),
            )
            assert weight == (coefficient if is_member else -coefficient)


def test_matches_brute_force_on_thresholds_and_edge_cases(spark):
    clean_text = random_sentence(1, 50)
    texts = [clean_text, clean_text, random_sentence(2, 49), None, "", " \t\n"]
    texts += ["A" + "😀" * 19, "A" + "😀" * 18, "É" * 9, "a|b", "a|b"]
    texts += [
        f"{random_sentence(3, n_distinct - 1)}{' x' * (101 - n_distinct)}"
        for n_distinct in (64, 65)
    ]
    texts += [
        "x X " * 30,
        "a b " * 30,
        "BUY $ " * 40,
        f"{random_sentence(4, 200_000)} #",
    ]
    docs = [
        (doc_id, text, ["web", None, "", "Web"][doc_id % 4])
        for doc_id, text in enumerate(texts)
    ]
    docs += [
        docs[0],
        docs[1],
        (None, clean_text, "web"),
        (None, "only mine", "web"),
        (99, "only mine", "web"),
    ]
    labels = [
        (1, 1, 0),
        (1, 1, 1),
        (2, 1, None),
        (9, None, 1),
        (15, 0, 1),
        (None, 1, 1),
        (500, 1, 1),
    ]
    input_dfs = [
        with_conflicting_columns(create_literal_df(spark, *table))
        for table in ((docs, DOCS), (labels, LABELS))
    ]
    audit_df = audit_filters(
        *(df.withColumns({"part": F.lit(1), "failed": F.lit(1)}) for df in input_dfs)
    )
    assert to_sorted_tuples(audit_df.collect()) == brute_force_audit(docs, labels)
    assert not uses_python_worker(audit_df)
    evaluated = (
        evaluate_filters(input_dfs[0]).select("doc_id", "failed_letters").collect()
    )
    assert to_sorted_tuples(evaluated) == to_sorted_tuples(
        (doc_id, "".join(sorted(get_failed_filters(doc_id, text or "", docs))))
        for doc_id, text, _ in docs
    )


def test_custom_filters(spark):
    docs_df = create_literal_df(
        spark, [(1, "lorem", "a"), (2, "lorem", "a"), (3, "ipsum", "a")], DOCS
    )
    labels_df = create_literal_df(spark, [], LABELS)
    filters = {"L": lambda doc: doc.text.contains("lorem")}
    audit_df = audit_filters(docs_df, labels_df, filters, losses={}).select(
        "filter_order", "step", "removed", "shapley"
    )
    assert to_sorted_tuples(audit_df.collect()) == [
        ("EL", 1, 1, 1),
        ("EL", 2, 1, 3),
        ("LE", 1, 2, 3),
        ("LE", 2, 0, 1),
    ]
    with pytest.raises(Refused):
        audit_filters(docs_df, labels_df, filters, copy_filter="L")


def test_empty_table_returns_no_rows(spark):
    assert audit_filters(
        create_literal_df(spark, [], DOCS), create_literal_df(spark, [], LABELS)
    ).isEmpty()


def test_job_matches_spec(spark, data_dir):
    assert_matches_spec(
        filter_interactions(spark, data_dir).toArrow(), "filter_interactions", data_dir
    )
