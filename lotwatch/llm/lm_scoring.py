"""Text likelihood scoring with a log-bilinear model of the corpus and a smoothed unigram baseline.

Texts are split on whitespace and terminated by an end token. Tokens are identified by 64-bit hashes, and their counts
over the whole training corpus are kept in a DataFrame. Every token has an embedding. The most frequent tokens each get
a dedicated row in the network. The rest use a subword encoding (their *spelling*) of three hashed rows, for the prefix,
the suffix and the whole token. Tokens that collide on all three split their probability in proportion to their counts.
The model is therefore a proper distribution over the same vocabulary as the unigram model, including the unknown token,
so the two scores are comparable.

Training uses parameter averaging: in each stage, every shard of texts trains its own copy of the network. The number of
stages grows with the corpus. Sharding is content-based, so the model is independent of core count and file layout.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.errors import Refused
from lotwatch.functions.sql import to_aliased_columns
from lotwatch.llm.batches import (
    Columns,
    append_columns,
    unpack_passthrough_columns,
    to_binary_array,
    flatten_bytes,
    pack_passthrough_columns,
    map_groups,
    map_slices,
)
from lotwatch.llm.log_bilinear import (
    DIGIT_BITS,
    SPELLING_BITS,
    NetworkConfig,
    LogBilinear,
)
from lotwatch.llm.words import WHITE_SPACE, TokenizedTexts
from lotwatch.sources.workspace import checkpointed

_END_TOKEN = 0
_SMOOTHING = 0.5
# Prefix and suffix length in bytes, and the number of prefix hash buckets. Suffixes are hashed to one digit.
_AFFIX_BYTES, _N_BEGINNINGS = 3, 1024


@dataclass(frozen=True)
class TrainingConfig:
    """Vocabulary limits, sharding and training schedule."""

    # Maximum number of tokens with a dedicated unit, including the unknown token.
    max_units: int = 8_192
    # Maximum number of token counts shipped with each task. The rest are looked up by a join, with the same result.
    max_resident_tokens: int = 500_000
    epochs: int = 1
    # One extra stage is added each time the shard count doubles.
    stages: int = 3
    shard_tokens: int = 1_500_000
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 1
            <= self.max_units
            <= (limit := (1 << 31 - SPELLING_BITS) - _N_BEGINNINGS)
        ):
            raise Refused(
                f"A token's code is stored in four bytes, so max_units must lie between 1 and {limit}"
            )


@dataclass(frozen=True)
class _Vocabulary:
    """The most frequent ``tokens`` and their ``counts``, in descending order, plus corpus-wide totals."""

    tokens: pd.Index
    counts: np.ndarray
    n_tokens: int
    n_distinct: int
    # Units below this index are the most frequent tokens. Units above it are the observed prefix buckets.
    unknown_unit: int
    unit_of_beginning: np.ndarray

    @property
    def total_mass(self) -> float:
        return self.n_tokens + _SMOOTHING * (self.n_distinct + 1)

    def has_unit(self, ranks: np.ndarray) -> np.ndarray:
        return (ranks >= 0) & (ranks < self.unknown_unit)

    def codes(self, ranks: np.ndarray, subword_codes: np.ndarray) -> np.ndarray:
        units = np.where(
            self.has_unit(ranks),
            ranks,
            self.unit_of_beginning[subword_codes >> SPELLING_BITS],
        )
        digits = np.where(
            units > self.unknown_unit, subword_codes & (1 << SPELLING_BITS) - 1, 0
        )
        return (units << SPELLING_BITS | digits).astype(np.int32)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network, the full ``counts`` table (``token``, ``count``) and a vocabulary of the top tokens."""

    counts: DataFrame
    vocabulary: _Vocabulary
    network: LogBilinear

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        architecture: NetworkConfig = NetworkConfig(),
        plan: TrainingConfig = TrainingConfig(),
    ) -> LanguageModel:
        """Train a model on every token in ``docs`` (``doc_id``, ``text``).

        A null or empty text is a single end token. Rows with the same id and text all contribute to the token counts,
        but are deduplicated for network training. On empty input, the model has only the unknown token, with
        probability 1.
        """

        def count_tokens(batch: pa.RecordBatch) -> Columns:
            tokens, subword_codes, _ = _tokenise(batch["text"])
            token_ids, unique_tokens = pd.factorize(tokens)
            subword_code_by_id = np.empty(len(unique_tokens), np.int32)
            subword_code_by_id[token_ids] = subword_codes
            return [unique_tokens, subword_code_by_id, np.bincount(token_ids)]

        counts = map_slices(
            docs.select("text"),
            "text",
            count_tokens,
            "token long, spelling int, count long",
        )
        counts = checkpointed(
            counts.groupBy("token").agg(
                *to_aliased_columns(
                    {"spelling": "min(spelling)", "count": "sum(count)"}
                )
            )
        )
        vocabulary, subword_freqs = _build_vocabulary(counts, plan)
        token_freqs = (
            np.append(vocabulary.counts[: vocabulary.unknown_unit], 0) + _SMOOTHING
        )
        network = LogBilinear(
            np.append(token_freqs, subword_freqs.sum((1, 2), np.float64)),
            architecture,
            plan.seed,
            subword_freqs,
        )

        def encode(texts: pa.Array) -> Columns:
            tokens, subword_codes, offsets = _tokenise(texts)
            return [
                to_binary_array(
                    vocabulary.codes(
                        vocabulary.tokens.get_indexer(tokens), subword_codes
                    ),
                    offsets,
                )
            ]

        texts = docs.select(F.xxhash64("doc_id", "text").alias("name"), "text")
        encoded = checkpointed(
            append_columns(texts, "text", encode, "codes binary", ["name"]).distinct()
        )
        total_shards = max(math.ceil(vocabulary.n_tokens / plan.shard_tokens), 1)
        n_stages = plan.stages + total_shards.bit_length() - 1
        for epoch in range(plan.epochs):
            rehashed = encoded.withColumn(
                "name", F.xxhash64("name", F.lit(plan.seed), F.lit(epoch))
            )
            for stage in range(n_stages):
                stage_docs = rehashed.where(F.pmod("name", n_stages) == stage)
                network.weights += _average_shard_updates(
                    network, stage_docs, math.ceil(total_shards / n_stages)
                )
        return cls(counts, vocabulary, network)

    def score(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Score the full ``text`` of each row in ``docs`` and return the ``keep`` columns with the scores.

        ``n_tokens`` is the token count and ``n_known`` the number seen in training. ``score`` and ``base_score`` are
        the log10 probabilities under the network and the unigram model. ``perplexity`` is the network's per-token
        perplexity. Null text is scored as empty text. Duplicate rows each get a result, other columns are ignored, and
        empty input produces empty output.
        """
        vocabulary = self.vocabulary
        score_batch = partial(_measure, vocabulary=vocabulary, network=self.network)
        schema = "n_tokens long, n_known long, base_score double, score double, unresolved array<long>, lifts array<float>"
        scored = append_columns(
            docs.select(pack_passthrough_columns(keep), "text"),
            "text",
            score_batch,
            schema,
            ["kept"],
        )
        rows = checkpointed(scored.withColumn("row", F.monotonically_increasing_id()))

        # Tokens missing from the in-memory vocabulary were scored as unknown. For those in the counts table, correct
        # both scores by their counts, and add the in-context log ratio of subword to unknown (lift) to the network's.
        unresolved = rows.selectExpr(
            "row", "inline(arrays_zip(unresolved, lifts)) AS (token, lift)"
        )
        aggregates = {
            "n_found": "count(*)",
            "gain": f"sum(log10(count / {_SMOOTHING!r}D + 1))",
            "lift": "sum(lift)",
        }
        corrections = (
            unresolved.join(self.counts, "token")
            .groupBy("row")
            .agg(*to_aliased_columns(aggregates))
        )
        rows = (
            rows.drop("unresolved", "lifts")
            .join(corrections, "row", "left")
            .fillna(0, list(aggregates))
        )
        results = {
            "n_tokens": "n_tokens",
            "n_known": "n_known + n_found",
            "base_score": "base_score + gain",
            "score": "score + gain + lift",
            "perplexity": "power(10, -(score + gain + lift) / n_tokens)",
        }
        return unpack_passthrough_columns(
            rows, {name: F.expr(expression) for name, expression in results.items()}
        )


def _tokenise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token hashes, their subword codes (a prefix bucket and two digits) and the text offsets."""
    words = TokenizedTexts(texts, WHITE_SPACE)
    prefixes, suffixes = words.affixes(_AFFIX_BYTES)
    digits = suffixes >> 64 - DIGIT_BITS << DIGIT_BITS | words.hashes >> 64 - DIGIT_BITS
    subword_codes = (prefixes % _N_BEGINNINGS << SPELLING_BITS | digits).astype(
        np.int32
    )
    terminated = [
        np.insert(arr, words.offsets[1:], _END_TOKEN)
        for arr in (words.hashes.view(np.int64), subword_codes)
    ]
    return *terminated, words.offsets + np.arange(len(words.offsets))


def _build_vocabulary(
    counts: DataFrame, plan: TrainingConfig
) -> tuple[_Vocabulary, np.ndarray]:
    """Build the vocabulary and the smoothed counts of subword-encoded tokens by observed prefix and digit pair."""
    # Safe to collect: a corpus of N tokens has fewer than sqrt(2 N) distinct counts.
    histogram = (
        counts.groupBy("count")
        .agg(F.count("*").alias("n_types"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    count = histogram["count"].to_numpy()
    n_types = histogram["n_types"].to_numpy()
    resident_cutoff, min_unit_count = (
        int(count[np.cumsum(n_types) > limit].max(initial=0))
        for limit in (plan.max_resident_tokens, plan.max_units)
    )
    # Without the filter, every task would send its local top tokens to the single task that applies the limit.
    units = (
        counts.where(F.col("count") >= min_unit_count)
        .orderBy(F.desc("count"), "token")
        .limit(plan.max_units - 1)
    )
    resident = counts.where(F.col("count") > resident_cutoff).union(
        units.where(F.col("count") <= resident_cutoff)
    )
    table = (
        resident.drop("spelling")
        .toArrow()
        .sort_by([("count", "descending"), ("token", "ascending")])
    )
    tokens = pd.Index(table["token"].to_numpy())
    unknown_unit = min(len(table), plan.max_units - 1)

    prefixes, subword_freqs = _compute_spelling_masses(
        counts.join(F.broadcast(units), "token", "left_anti")
    )
    unit_by_prefix = np.full(_N_BEGINNINGS, unknown_unit)
    unit_by_prefix[prefixes] += 1 + np.arange(len(prefixes))
    totals = int(count @ n_types), int(n_types.sum())
    return (
        _Vocabulary(
            tokens, table["count"].to_numpy(), *totals, unknown_unit, unit_by_prefix
        ),
        subword_freqs,
    )


def _compute_spelling_masses(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the observed prefixes and their smoothed digit-pair counts. The size is bounded for any corpus."""
    smoothed_count = F.sum(F.col("count") + _SMOOTHING).cast("float")
    codes, freqs = (
        column.to_numpy()
        for column in counts.groupBy("spelling").agg(smoothed_count).toArrow().columns
    )
    table = np.zeros((_N_BEGINNINGS, 1 << DIGIT_BITS, 1 << DIGIT_BITS), np.float32)
    table.ravel()[codes] = freqs
    prefixes = np.flatnonzero(table.any(axis=(1, 2)))
    return prefixes, table[prefixes]


def _average_shard_updates(
    network: LogBilinear, encoded: DataFrame, n_shards: int
) -> np.ndarray:
    """Train a copy of the network on each shard and average the weight deltas, weighted by shard token count."""
    n_rows, n_columns = network.weights.shape
    columns = [f"change_{column}" for column in range(n_columns)]

    def train_shard(shard: pa.Table) -> Columns:
        shard = shard.sort_by("name")
        data, offsets = flatten_bytes(shard["codes"])
        replica = copy.copy(network)
        replica.weights = network.weights.copy()
        replica.train(
            data.view(np.int32),
            offsets // 4,
            np.random.default_rng(abs(shard["name"][0].as_py())),
        )
        delta = (replica.weights - network.weights).astype(np.float64)
        return [np.arange(n_rows), np.full(n_rows, len(data)), *(len(data) * delta).T]

    sharded = encoded.withColumn(
        "shard", F.pmod(F.xxhash64("name"), n_shards)
    ).repartition(4 * n_shards, "shard")
    schema = "row long, size long, " + ", ".join(f"{name} double" for name in columns)
    means = [(F.sum(name) / F.sum("size")).alias(name) for name in columns]
    table = (
        map_groups(sharded, ["shard"], train_shard, schema)
        .groupBy("row")
        .agg(*means)
        .toArrow()
    )
    delta = np.zeros_like(network.weights)
    delta[table["row"].to_numpy()] = np.column_stack(
        [table[name].to_numpy() for name in columns]
    )
    return delta


def _measure(texts: pa.Array, vocabulary: _Vocabulary, network: LogBilinear) -> Columns:
    tokens, subword_codes, offsets = _tokenise(texts)
    ranks = vocabulary.tokens.get_indexer(tokens)
    codes = vocabulary.codes(ranks, subword_codes)
    log_freqs = np.log10(np.append(vocabulary.counts, 0)[ranks] + _SMOOTHING)
    log_probabilities = network.log_probabilities(codes, offsets) / math.log(10)
    subword_idx = np.flatnonzero(codes >> SPELLING_BITS > vocabulary.unknown_unit)
    bucket_freqs = np.maximum(
        network.spelling_masses(codes[subword_idx]), _SMOOTHING, dtype=np.float64
    )
    log_probabilities[subword_idx] += log_freqs[subword_idx] - np.log10(bucket_freqs)

    unresolved = np.flatnonzero(ranks < 0)
    unknown_code = vocabulary.unknown_unit << SPELLING_BITS
    unknown_log_probabilities = network.log_probabilities(
        codes, offsets, unresolved, unknown_code
    ) / math.log(10)
    lifts = (log_probabilities[unresolved] - unknown_log_probabilities).astype(
        np.float32
    )
    log_probabilities[unresolved] = unknown_log_probabilities
    unresolved_offsets = np.searchsorted(unresolved, offsets)
    return [
        np.diff(offsets),
        np.diff(offsets - unresolved_offsets),
        np.add.reduceat(log_freqs - math.log10(vocabulary.total_mass), offsets[:-1]),
        np.add.reduceat(log_probabilities, offsets[:-1]),
        pa.ListArray.from_arrays(unresolved_offsets, tokens[unresolved]),
        pa.ListArray.from_arrays(unresolved_offsets, lifts),
    ]
