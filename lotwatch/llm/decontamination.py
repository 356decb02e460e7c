"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of shingles with their offsets. A document that contains the window with at
most m mismatched shingles must contain one of any m + 1, so only the m + 1 rarest in the corpus are joined. A match
determines the window's start position; if the window is within the document's bounds, it is verified word by word.

Both inputs may be of any size because they are matched with a shuffle join. A bounded-size Bloom filter is only an
optimisation that prunes non-matching shingles before the join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwatch.llm.batches import (
    Columns,
    append_columns,
    unpack_passthrough_columns,
    pack_passthrough_columns,
    group_structs_by_row,
    map_slices,
    lengths_to_offsets,
    ranges,
)
from lotwatch.llm.words import (
    NON_ALPHANUMERIC,
    TokenizedTexts,
    ascii_lower,
    split_words,
    text_id,
)
from lotwatch.operators.joins import Counted
from lotwatch.sources.workspace import checkpointed

# Cap the Bloom filter at 16 MB. Beyond a few million shingles, false positives rise and more rows reach the join.
_MAX_FILTER_WORDS = 1 << 21
_FILTER_WORDS_PER_SHINGLE = 8
_BLOOM_BIT_SHIFTS = (40, 46, 52, 58)


@dataclass(frozen=True)
class OverlapConfig:
    """Settings for matching benchmark passages and flagging a document as contaminated."""

    window_words: int = 13
    shingle_words: int = 5
    # Word substitutions allowed per match, capped so that at least one shingle of the window always stays intact.
    max_changed_words: int = 0
    min_hit_share: float = 0.05


class _ShingleBloomFilter:
    """A blocked Bloom filter over a DataFrame's ``shingle`` column, plus the distinct shingle sizes in words."""

    def __init__(self, shingles: DataFrame):
        n_shingles, self.sizes = shingles.agg(
            F.count("*"), F.collect_set("size")
        ).first()
        n_words = min(
            1 << (n_shingles * _FILTER_WORDS_PER_SHINGLE).bit_length(),
            _MAX_FILTER_WORDS,
        )
        mask = " | ".join(
            f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
            for shift in _BLOOM_BIT_SHIFTS
        )
        blocks = (
            shingles.groupBy(F.expr(f"shingle & {n_words - 1}"))
            .agg(F.expr(f"bit_or({mask})"))
            .toArrow()
        )
        self._words = np.zeros(n_words, np.int64)
        self._words[blocks[0].to_numpy()] = blocks[1].to_numpy()

    def scan(self, words: TokenizedTexts) -> np.ndarray:
        """Return the shingles that may be in the filter as four rows: text index, position, size and hash."""
        matches = [np.empty((4, 0), np.int64)]
        for size in self.sizes:
            hashes = words.grams(size).view(np.int64)
            blocks = self._words[hashes & (len(self._words) - 1)]
            indices = np.flatnonzero(blocks)
            for shift in _BLOOM_BIT_SHIFTS:
                indices = indices[
                    (blocks[indices] >> (hashes[indices] >> shift & 63)) & 1 == 1
                ]
            text_idx = np.searchsorted(words.offsets, indices, side="right") - 1
            hits = np.stack(
                [
                    text_idx,
                    indices - words.offsets[text_idx],
                    np.full(len(indices), size),
                    hashes[indices],
                ]
            )
            matches.append(hits[:, indices + size <= words.offsets[text_idx + 1]])
        return np.concatenate(matches, axis=1)


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: OverlapConfig = OverlapConfig(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute the overlap of each row of ``docs`` (``text``) with ``benchmark`` (``item_id``, ``text``).

    Returns the ``keep`` columns, ``n_words``, ``n_hit`` (words covered by a matched window), ``spans`` (contiguous
    ranges of those words, from ``start`` to ``end`` exclusive), ``item_ids`` (sorted) and ``contaminated``.

    Words are runs of letters, digits and non-ASCII characters. An item shorter than a window is a single window. Null
    and empty texts have no words, and long texts are not truncated. Duplicate documents each get a row. Duplicate
    items count once, and an item with a null id produces hits but is omitted from ``item_ids``. Other columns are
    ignored. Empty ``docs`` yields no rows, and an empty ``benchmark`` yields no hits.
    """
    item_windows = checkpointed(_extract_benchmark_windows(benchmark, rules))
    prefixes = checkpointed(_select_prefix_shingles(item_windows, docs, rules))
    probe = partial(
        _probe_bloom_filter, known=_ShingleBloomFilter(prefixes), rules=rules
    )
    schema = "n_words long, probes array<struct<shingle: long, place: long, n_before: long, around: array<string>>>"
    probed = append_columns(
        docs.select(pack_passthrough_columns(keep), "text"),
        "text",
        probe,
        schema,
        ["kept"],
    )
    rows = checkpointed(probed.withColumn("row", F.monotonically_increasing_id()))

    candidates = rows.select("row", "n_words", F.inline("probes")).join(
        prefixes, "shingle"
    )
    in_bounds = candidates.filter(
        "place >= offset AND place - offset + length <= n_words"
    )
    mismatches = "zip_with(slice(around, n_before - offset + 1, length), split(passage, ' '), (a, b) -> a != b)"
    matches = in_bounds.filter(
        f"if(n_before >= offset, size(array_remove({mismatches}, false)) <= max_changed, false)"
    )
    hits = checkpointed(
        matches.selectExpr(
            "row",
            "passage",
            "place - offset AS start",
            "place - offset + length AS end",
        )
    )
    items = (
        hits.select("row", "passage")
        .distinct()
        .join(item_windows, "passage")
        .groupBy("row")
    )
    items = items.agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))

    numerator, denominator = (
        Fraction(rules.min_hit_share).limit_denominator(1_000_000).as_integer_ratio()
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    output_columns = {
        "n_words": F.col("n_words"),
        "n_hit": n_hit,
        "spans": F.coalesce("spans", F.array()),
        "item_ids": F.coalesce("item_ids", F.array()),
        "contaminated": (n_hit > 0)
        & (denominator * n_hit >= numerator * F.col("n_words")),
    }
    return unpack_passthrough_columns(
        rows.drop("probes")
        .join(_merge_hit_spans(hits), "row", "left")
        .join(items, "row", "left"),
        output_columns,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows of ``docs`` that ``compute_benchmark_overlap`` flags as contaminated, keeping all columns."""
    hashed_docs = docs.select(text_id(F.col("text")).alias("text_id"), "text")
    overlap = compute_benchmark_overlap(hashed_docs, benchmark, rules, keep=["text_id"])
    contaminated = Counted(
        overlap.filter("contaminated").select("text_id").distinct()
    ).join_side()
    return docs.join(
        contaminated, text_id(docs["text"]) == contaminated["text_id"], "left_anti"
    )


def _extract_benchmark_windows(benchmark: DataFrame, rules: OverlapConfig) -> DataFrame:
    items = benchmark.select(
        "item_id",
        split_words(ascii_lower(F.col("text")), NON_ALPHANUMERIC).alias("words"),
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - rules.window_words + 1, F.lit(1))
    )
    passages = F.transform(
        starts,
        lambda start: F.array_join(F.slice("words", start, rules.window_words), " "),
    )
    return (
        items.select("item_id", F.explode(passages).alias("passage"))
        .filter("passage != ''")
        .distinct()
    )


def _select_prefix_shingles(
    item_windows: DataFrame, docs: DataFrame, rules: OverlapConfig
) -> DataFrame:
    """Select the rarest shingles of each distinct window, then drop those absent from the corpus."""

    def hash_shingles(passages: pa.Array) -> Columns:
        words = TokenizedTexts(passages, NON_ALPHANUMERIC)
        hashes, offsets = words.shingles(rules.shingle_words)
        return [words.counts, pa.ListArray.from_arrays(offsets, hashes.view(np.int64))]

    windows = item_windows.select("passage").distinct()
    windows = append_columns(
        windows, "passage", hash_shingles, "length long, shingles array<long>", None
    )
    shingles = checkpointed(
        windows.selectExpr(
            "passage",
            "length",
            f"least(length, {rules.shingle_words}) AS size",
            f"least({rules.max_changed_words}, (size(shingles) - 1) div {rules.shingle_words}) AS max_changed",
            "posexplode(shingles) AS (offset, shingle)",
        )
    )
    bloom_filter = _ShingleBloomFilter(shingles)

    def count_shingles(batch: pa.RecordBatch) -> Columns:
        *_, hashes = bloom_filter.scan(TokenizedTexts(batch["text"], NON_ALPHANUMERIC))
        return np.unique(hashes, return_counts=True)

    counts = map_slices(
        docs.select("text"), "text", count_shingles, "shingle long, frequency long"
    )
    counts = counts.groupBy("shingle").agg(F.sum("frequency").alias("frequency"))
    rarest_first = Window.partitionBy("passage").orderBy(
        F.asc_nulls_first("frequency"), "shingle", "offset"
    )
    ranked = shingles.join(counts, "shingle", "left").withColumn(
        "rank", F.row_number().over(rarest_first)
    )
    return ranked.filter("rank <= max_changed * size + 1 AND frequency > 0").drop(
        "rank", "frequency"
    )


def _probe_bloom_filter(
    texts: pa.Array, known: _ShingleBloomFilter, rules: OverlapConfig
) -> Columns:
    """Return each text's word count and candidate prefix shingles, with the context words a window could span."""
    words = TokenizedTexts(texts, NON_ALPHANUMERIC)
    text_idx, positions, sizes, hashes = known.scan(words)
    margin = np.where(
        sizes < rules.shingle_words, 0, max(rules.window_words - rules.shingle_words, 0)
    )
    n_before = np.minimum(positions, margin)
    lengths = n_before + np.minimum(words.counts[text_idx] - positions, sizes + margin)
    context_words = words.spelled(
        ranges(words.offsets[text_idx] + positions - n_before, lengths)
    )
    contexts = pa.ListArray.from_arrays(lengths_to_offsets(lengths), context_words)
    return [
        words.counts,
        group_structs_by_row(
            text_idx,
            len(texts),
            shingle=hashes,
            place=positions,
            n_before=n_before,
            around=contexts,
        ),
    ]


def _merge_hit_spans(hits: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent hits into spans and compute their total length in words."""
    by_start = Window.partitionBy("row").orderBy("start", "end")
    prev_end = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    flagged = hits.withColumn("opens", F.col("start") > prev_end).withColumn(
        "run", F.count_if("opens").over(by_start)
    )
    spans = flagged.groupBy("row", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy("row").agg(
        F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
    )
