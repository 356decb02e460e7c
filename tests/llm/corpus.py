"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.sources.literals import create_literal_df

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score",
    "kept",
    "row",
    "count",
    "root",
    "node",
    "text_id",
    "n_words",
    "spans",
    "size",
    "is_emptied",
    "a.b",
)


def random_words(seed: object, n_words: int) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghijklmnoé", k=rng.randint(3, 11)))
        for _ in range(n_words)
    ]


def random_sentence(seed: object, n_words: int) -> str:
    return " ".join(random_words(seed, n_words))


def replace_random_words(words: Sequence[str], seed: object, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words and return the joined text."""
    positions = random.Random(str(seed)).sample(range(len(words)), n_edits)
    replacements = dict(zip(positions, random_words(seed, n_edits)))
    return " ".join(
        replacements.get(position, word) for position, word in enumerate(words)
    )


def make_docs_df(
    spark: SparkSession, rows: Iterable[tuple], id_column: str = "doc_id"
) -> DataFrame:
    return create_literal_df(spark, rows, f"{id_column} long, text string").coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("untouched").alias(name) for name in CONFLICTING_COLUMNS)
    )


def spaced_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_MAP)
    )


def plain_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWERCASE_MAP)
    )


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(
                Path(data_dir) / f"{table_name}.parquet", columns=list(columns)
            )
            .to_pydict()
            .values()
        )
    )


def find_connected_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each node, indexed by node."""
    components = [{node} for node in range(n_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for node in list(components[dst]):
                components[node] = components[src]
    return components


def min_non_null(ids: Iterable[int | None]) -> int | None:
    return min((value for value in ids if value is not None), default=None)


def to_sorted_tuples(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def uses_python_worker(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
