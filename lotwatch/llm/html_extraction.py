"""Extract the main text of web pages with a decision tree over shallow text block features.

Following Kohlschütter et al. (2010), a block is classified by its own word count and link density and those of its
two neighbours. Markup hints are additional features. Spark ML trains the tree on the blocks of a few labelled pages,
both with and without their hints. The tree is applied as a column expression over each page's block array, so
inference needs no explode or shuffle.
"""

from __future__ import annotations

import math
import random
import re
from collections.abc import Sequence
from dataclasses import dataclass
from importlib import resources

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.learning.nodes import extract_tree_nodes
from lotwatch.llm.batches import (
    Columns,
    append_columns,
    unpack_passthrough_columns,
    pack_passthrough_columns,
)
from lotwatch.llm.html_blocks import BLOCK_SCHEMA, parse_text_blocks
from lotwatch.sources.literals import create_literal_df

_CONTENT_SIGN, _VARIANTS = "¶", 10
_MIN_PARAGRAPH_WORDS = 30
_SHALLOW_FEATURES = ("n_words", "link_density")
_HINT_FEATURES = (
    "is_heading",
    "is_boxed",
    "is_before_headline",
    "furniture",
    "article",
)


def strip_semantic_hints(html: str) -> str:
    """Replace semantic elements with ``div`` and remove class, id and role attributes."""
    plain_html = re.sub(
        r"<(/?)(?:article|aside|dialog|footer|header|main|nav|section)\b",
        r"<\1div",
        html,
    )
    return re.sub(r'\s(?:class|id|role)="[^"]*"', "", plain_html)


def load_labelled_blocks(spark: SparkSession) -> DataFrame:
    """Load the blocks of the bundled labelled pages, both as written and after ``strip_semantic_hints``.

    Prose-like boilerplate, such as a reader comment, is identifiable only by its hints, so stripped pages omit it.
    To prevent overfitting, each page is augmented with variants that randomly drop blocks and scale word counts.
    """
    pages = (
        resources.files(__package__).joinpath("labelled_pages.txt").read_text("utf-8")
    )
    rows = []
    for name, html in re.findall(
        r"^=== (.+?)\n(.+?)(?=^===|\Z)", pages, re.DOTALL | re.MULTILINE
    ):
        stripped_blocks = parse_text_blocks(strip_semantic_hints(html))
        stripped_blocks = [
            block
            for block in stripped_blocks
            if _is_content(block) or not _is_running_text(block)
        ]
        for variant, blocks in enumerate(
            [parse_text_blocks(html), stripped_blocks] * _VARIANTS
        ):
            page_id = f"{name} {variant}"
            variant_blocks = (
                _augment_blocks(blocks, random.Random(page_id))
                if variant > 1
                else blocks
            )
            rows += [
                (page_id, idx, block, _is_content(block))
                for idx, block in enumerate(variant_blocks)
            ]
    labelled_df = create_literal_df(
        spark, rows, f"page string, place int, block {BLOCK_SCHEMA}, is_content boolean"
    )
    return labelled_df.select("page", "place", "block.*", "is_content")


def _augment_blocks(blocks: list[dict], rng: random.Random) -> list[dict]:
    sampled = [block for block in blocks if rng.random() < 0.8]
    return [
        block | {"n_words": math.ceil(block["n_words"] * 2 ** rng.uniform(-1.5, 1))}
        for block in sampled
    ]


def _is_content(block: dict) -> bool:
    return block["text"].startswith(_CONTENT_SIGN)


def _is_running_text(block: dict) -> bool:
    is_paragraph = not block["is_boxed"] or block["n_words"] >= _MIN_PARAGRAPH_WORDS
    return (
        is_paragraph
        and not block["is_before_headline"]
        and block["link_density"] <= 0.5
    )


@dataclass(frozen=True)
class BlockClassifier:
    """A decision tree, stored as a list of nodes, that classifies blocks as content or boilerplate."""

    nodes: Sequence[dict]

    @classmethod
    def fit(cls, blocks: DataFrame, max_depth: int = 8) -> BlockClassifier:
        """Train on the ``is_content`` labels of complete pages, grouped by ``page`` and ordered by ``place``.

        The remaining columns are the fields returned by ``parse_text_blocks``.
        """
        block = F.struct("place", *_SHALLOW_FEATURES, *_HINT_FEATURES, "is_content")
        pages = blocks.groupBy("page").agg(
            F.sort_array(F.collect_list(block)).alias("blocks")
        )
        training_df = pages.select(
            "blocks", F.posexplode("blocks").alias("place", "block")
        ).select(
            array_to_vector(
                F.array(*_build_block_features(F.col("blocks"), F.col("place")))
            ).alias("features"),
            F.col("block.is_content").cast("double").alias("label"),
        )
        estimator = DecisionTreeClassifier(
            maxDepth=max_depth,
            minInstancesPerNode=5,
            maxBins=128,
            impurity="entropy",
            seed=0,
        )
        # Use a single partition: the training set is small and is scanned once per tree level.
        model = estimator.fit(training_df.coalesce(1))
        return cls(extract_tree_nodes(blocks.sparkSession, model).to_pylist())

    def is_content(self, blocks: Column, idx: Column) -> Column:
        """Return a boolean column predicting whether the block at ``idx`` in a page's ``blocks`` is content."""
        features = _build_block_features(blocks, idx)

        def predict(node: dict) -> Column:
            if node["left"] < 0:
                return F.lit(node["prediction"] == 1)
            goes_left = features[node["feature"]] <= node["test"][0]
            return F.when(goes_left, predict(self.nodes[node["left"]])).otherwise(
                predict(self.nodes[node["right"]])
            )

        return predict(self.nodes[0])


def extract_main_text(
    pages: DataFrame,
    classifier: BlockClassifier | None = None,
    passthrough_cols: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Return ``passthrough_cols``, the main ``text`` extracted from ``html``, and ``n_blocks`` for each input row.

    ``text`` holds the content blocks in page order, one per line, and is empty for null or empty pages and pages with
    no content. ``n_blocks`` counts all blocks. Pages are parsed in full regardless of length or depth, and malformed
    markup is parsed on a best-effort basis. Duplicate rows are preserved, other columns are ignored, and empty input
    returns no rows. If no ``classifier`` is given, one is trained on ``load_labelled_blocks``.
    """
    classifier = classifier or BlockClassifier.fit(
        load_labelled_blocks(pages.sparkSession)
    )

    def parse_batch(htmls: pa.Array) -> Columns:
        raw_pages = htmls.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return [
            [
                parse_text_blocks(raw_page.decode(errors="replace"))
                for raw_page in raw_pages
            ]
        ]

    input_df = pages.select(pack_passthrough_columns(passthrough_cols), "html")
    parsed_df = append_columns(
        input_df, "html", parse_batch, f"blocks array<{BLOCK_SCHEMA}>", ["kept"]
    )
    texts = F.transform(
        "blocks",
        lambda block, idx: F.when(
            classifier.is_content(F.col("blocks"), idx), block["text"]
        ),
    )
    return unpack_passthrough_columns(
        parsed_df, {"text": F.array_join(texts, "\n"), "n_blocks": F.size("blocks")}
    )


def _build_block_features(blocks: Column, idx: Column) -> list[Column]:
    """Return word count and link density for the block and its neighbours (0 if out of bounds), then its hints."""
    current, previous, following = (
        F.get(blocks, idx + offset) for offset in (0, -1, 1)
    )
    features = [
        block[name]
        for block in (current, previous, following)
        for name in _SHALLOW_FEATURES
    ] + [current[name] for name in _HINT_FEATURES]
    return [F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features]
