"""Audit overlap between document filters: each filter's removals under every ordering, and its Shapley value.

A single pass counts documents by the set of filters they fail. These counts give the removals of every *coalition*
(subset) of filters, and each step of an ordering is the difference between two coalitions. Shapley values are the
kernel-weighted least-squares additive fit to the coalitions, constrained to sum to the total removed by all filters
(Charnes et al., 1988). The linear system is solved in exact rational arithmetic.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import permutations
from math import comb, factorial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.errors import Refused
from lotwatch.functions.sql import literal, to_aliased_columns, quoted
from lotwatch.llm.words import WHITE_SPACE, split_words, text_id
from lotwatch.sources.workspace import checkpointed

# With more filters, the permutations would produce millions of rows per ``part``.
MAX_FILTERS = 7
LOSS_CONDITIONS = {"good_lost": "quality = 1", "toxic_lost": "toxic = 1"}


class TokenisedText(NamedTuple):
    """The input to a filter: a document's text (empty if null) and its whitespace-separated words."""

    text: Column
    words: Column


TextFilter = Callable[[TokenisedText], Column]

# Failure predicates: too short (A), repetitive (B), too much uppercase (C) and contains symbols (D).
TEXT_FILTERS: Mapping[str, TextFilter] = {
    "A": lambda doc: F.size(doc.words) < 50,
    "B": lambda doc: 100 * F.size(F.array_distinct(doc.words)).cast("long")
    < 65 * F.size(doc.words).cast("long"),
    "C": lambda doc: 20 * F.regexp_count(doc.text, F.lit("[A-Z]")).cast("long")
    > F.length(doc.text),
    "D": lambda doc: doc.text.rlike("[#$%&*|]"),
}


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, TextFilter] = TEXT_FILTERS,
    copy_filter: str = "E",
    losses: Mapping[str, str] = LOSS_CONDITIONS,
    part_column: str = "source",
) -> DataFrame:
    """Run ``compute_ordering_steps`` for the text ``filters`` plus an exact-duplicate filter named ``copy_filter``.

    A document is a duplicate if one with a smaller ``doc_id`` has the same text. Filter names are single letters.
    ``losses`` maps names to conditions on ``labels``; a document counts towards one if any of its label rows matches.

    A null text or part is treated as empty, and texts are not truncated. Every row is counted, but rows with the same
    id are not duplicates of each other. A row with a null id has no label and is excluded from duplicate detection.
    Other columns are ignored, and empty input has no parts and so yields no rows.
    """
    flag_exprs = {name: f"any({condition})" for name, condition in losses.items()}
    label_flags = labels.groupBy("doc_id").agg(
        F.count("*").alias("n_labels"), *to_aliased_columns(flag_exprs)
    )
    evaluated = evaluate_filters(docs, filters, copy_filter, part_column).join(
        label_flags, "doc_id", "left"
    )
    filter_names = [*filters, copy_filter]
    return compute_ordering_steps(
        count_coalition_removals(evaluated, len(filter_names), list(losses)),
        filter_names,
        list(losses),
    )


def evaluate_filters(
    docs: DataFrame,
    filters: Mapping[str, TextFilter] = TEXT_FILTERS,
    copy_filter: str = "E",
    part_column: str = "source",
) -> DataFrame:
    """Evaluate the filters on each document as described in ``audit_filters``. Returns ``doc_id``, ``part`` and the
    failed filters, both as the bitmask ``failed`` (see ``build_failure_bitmask``) and the string ``failed_letters``.
    """
    text = F.coalesce("text", F.lit(""))
    part = F.coalesce(F.col(quoted(part_column)).cast("string"), F.lit("")).alias(
        "part"
    )
    tokenised = docs.select(
        "doc_id",
        part,
        text.alias("text"),
        split_words(text, WHITE_SPACE).alias("words"),
    )
    bitmask = build_failure_bitmask(
        [
            predicate(TokenisedText(F.col("text"), F.col("words")))
            for predicate in filters.values()
        ]
    )
    evaluated = checkpointed(
        tokenised.select(
            "doc_id", "part", text_id(text).alias("text_id"), bitmask.alias("failed")
        )
    )

    # Including doc_id in the join key avoids shuffling all duplicates of a text to the same partition.
    originals = evaluated.groupBy("text_id").agg(
        F.min("doc_id").alias("doc_id"), F.lit(True).alias("is_original")
    )
    result = evaluated.join(originals, ["doc_id", "text_id"], "left")
    is_duplicate = F.expr("int(doc_id IS NOT NULL AND is_original IS NULL)")
    result = result.withColumn(
        "failed", F.col("failed") + F.shiftleft(is_duplicate, len(filters))
    )
    letter_exprs = [
        f"repeat({literal(name)}, getbit(failed, {i}))"
        for i, name in enumerate([*filters, copy_filter])
    ]
    return result.selectExpr(
        "doc_id",
        "part",
        "failed",
        f"concat({', '.join(letter_exprs)}) AS failed_letters",
    )


def build_failure_bitmask(conditions: Sequence[Column]) -> Column:
    """Build a bitmask with bit i set if the i-th condition is true. Null is treated as false."""
    return sum(
        (
            F.when(condition, 1 << i).otherwise(0)
            for i, condition in enumerate(conditions)
        ),
        F.lit(0),
    )


def count_coalition_removals(
    df: DataFrame, n_filters: int, flag_columns: Sequence[str] = ()
) -> DataFrame:
    """Count ``n_docs``, ``removed`` and the removed documents with each flag, per ``part`` and ``coalition`` bitmask.

    ``df`` must have ``part``, ``failed`` (see ``build_failure_bitmask``) and the boolean ``flag_columns``.
    """
    if not 0 < n_filters <= MAX_FILTERS:
        raise Refused(f"An audit takes 1 to {MAX_FILTERS} filters")
    count_exprs = {
        "removed": "count(*)",
        **{name: f"count_if({quoted(name)})" for name in flag_columns},
    }
    failure_counts = df.groupBy("part", "failed").agg(*to_aliased_columns(count_exprs))
    removal_exprs = {
        name: f"sum(if(failed & coalition != 0, {quoted(name)}, 0))"
        for name in count_exprs
    }
    exploded = failure_counts.selectExpr(
        "*", f"explode(sequence(0, {(1 << n_filters) - 1})) AS coalition"
    )
    return exploded.groupBy("part", "coalition").agg(
        *to_aliased_columns({"n_docs": "sum(removed)", **removal_exprs})
    )


def compute_shapley_weights(n_filters: int) -> list[list[Fraction]]:
    """Compute the weight of each coalition's removal count in each filter's Shapley value.

    The normal equations, augmented with the constraint, have a data-independent coefficient matrix and a right-hand
    side that is linear in the removals. They are therefore solved once, with one right-hand side per coalition.
    """
    players = range(n_filters)
    grand_coalition = (1 << n_filters) - 1

    def kernel_weight(coalition: int, *members: int) -> Fraction:
        size = coalition.bit_count()
        if coalition == grand_coalition or not all(
            coalition >> member & 1 for member in members
        ):
            return Fraction(0)
        return Fraction(
            n_filters - 1, comb(n_filters, size) * size * (n_filters - size)
        )

    coalitions = range(grand_coalition + 1)
    matrix = [
        [
            sum(kernel_weight(coalition, i, j) for coalition in coalitions)
            for j in players
        ]
        + [Fraction(1), *(kernel_weight(coalition, i) for coalition in coalitions)]
        for i in players
    ]
    matrix.append(
        [
            *map(
                Fraction,
                [1] * n_filters
                + [0]
                + [coalition == grand_coalition for coalition in coalitions],
            )
        ]
    )
    return _solve_linear_system(matrix)[:n_filters]


def _solve_linear_system(matrix: list[list[Fraction]]) -> list[list[Fraction]]:
    """Solve a square system, augmented with any number of right-hand sides, by Gauss-Jordan elimination."""
    size = len(matrix)
    for column in range(size):
        pivot = matrix.pop(next(i for i in range(column, size) if matrix[i][column]))
        pivot = [value / pivot[column] for value in pivot]
        matrix = [
            [
                value - row[column] * pivot_value
                for value, pivot_value in zip(row, pivot)
            ]
            for row in matrix
        ]
        matrix.insert(column, pivot)
    return [row[size:] for row in matrix]


def compute_ordering_steps(
    removals: DataFrame, filter_names: Sequence[str], flag_columns: Sequence[str] = ()
) -> DataFrame:
    """Expand the output of ``count_coalition_removals`` to one row per ``part``, ``filter_order`` and ``step``.

    ``kept`` counts the documents remaining after the step and ``removed`` those it drops; each of ``flag_columns``
    counts the dropped documents with that flag. ``redundant`` counts documents that fail the step's filter but were
    already removed, and ``unique_fails`` those that fail only this filter. ``shapley`` is the filter's Shapley value
    times the number of orderings, which equals its total removals across all orderings.
    """
    if len(set(filter_names)) < len(filter_names) or any(
        len(name) != 1 for name in filter_names
    ):
        raise Refused(
            f"Filters need different names of one letter, not {list(filter_names)}"
        )
    n_filters = len(filter_names)
    grand_coalition = (1 << len(filter_names)) - 1

    def build_shapley_expr(weights: Sequence[Fraction]) -> str:
        scaled = [weight * factorial(n_filters) for weight in weights]
        return " + ".join(
            f"{weight}L * by_coalition[{coalition}].removed"
            for coalition, weight in enumerate(scaled)
        )

    def build_marginal_expr(name: str, coalition: str = "before") -> str:
        return f"(by_coalition[({coalition}) | bit].{quoted(name)} - by_coalition[{coalition}].{quoted(name)})"

    by_coalition = F.sort_array(
        F.collect_list(F.struct("coalition", "removed", *map(quoted, flag_columns)))
    )
    parts = removals.groupBy("part").agg(
        F.max("n_docs").alias("n_docs"), by_coalition.alias("by_coalition")
    )
    shapley_expr = f"array({', '.join(map(build_shapley_expr, compute_shapley_weights(n_filters)))}) AS shares"
    orderings_expr = f"explode(array({', '.join(literal(''.join(order)) for order in permutations(filter_names))})) AS filter_order"
    indices_expr = f"transform(split(filter_order, ''), letter -> instr({literal(''.join(filter_names))}, letter) - 1)"
    steps = (
        parts.selectExpr("*", shapley_expr)
        .selectExpr("*", orderings_expr)
        .selectExpr("*", f"{indices_expr} AS places")
        .selectExpr("*", "posexplode(places) AS (n_earlier, place)")
        .selectExpr(
            "*",
            "shiftleft(1, place) AS bit",
            "aggregate(slice(places, 1, n_earlier), 0, (bits, earlier) -> bits | shiftleft(1, earlier)) AS before",
        )
    )
    output_columns = {
        "step": "n_earlier + 1",
        "kept": "n_docs - by_coalition[before | bit].removed",
        "removed": build_marginal_expr("removed"),
        "redundant": f"by_coalition[bit].removed - {build_marginal_expr('removed')}",
        "unique_fails": build_marginal_expr("removed", f"{grand_coalition} - bit"),
        **{name: build_marginal_expr(name) for name in flag_columns},
        "shapley": "shares[place]",
    }
    return steps.select("part", "filter_order", *to_aliased_columns(output_columns))
