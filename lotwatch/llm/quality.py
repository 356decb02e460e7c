"""Compression-based text quality classifier.

A few zstandard dictionaries are trained for each class (good and bad), specialising in its languages or types of junk.
The per-byte difference between a text's smallest compressed sizes under the two classes is calibrated by logistic
regression on labelled texts held out from dictionary training. Overall compressibility and shortness are also features,
because highly repetitive texts and very short texts both show no difference, for opposite reasons.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.llm.batches import (
    Columns,
    append_columns,
    map_groups,
    map_slices,
    with_positional_names,
)
from lotwatch.sources.literals import create_literal_df
from lotwatch.sources.workspace import checkpointed

# Dropping a good text costs more than keeping a bad one, so the threshold favours recall.
MIN_SCORE = 0.3

# Compress texts in chunks. Otherwise a long text acts as its own dictionary, and its length masks the class signal.
_PIECE_BYTES = 1024
_DICTIONARY_BYTES = 32 << 10
_DOUBLINGS = 2
# Splitting a smaller cluster would leave each half with too little text to fill a dictionary.
_MIN_PIECES_TO_SPLIT = 4 * _DICTIONARY_BYTES // _PIECE_BYTES
_COMPRESSION_LEVEL = 3
_FRAME_OVERHEAD_BYTES = 9
# Additive smoothing: ratios for texts of about this length are shrunk halfway to neutral.
_SMOOTHING_BYTES = 32
_PENALTY = 0.1


@dataclass(frozen=True)
class QualityModel:
    """Compression dictionaries per class (bad, then good) and calibration weights (intercept last)."""

    dictionaries: Sequence[Sequence[bytes]]
    weights: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_labelled_rows: int = 12_000,
        max_pieces: int = 16_000,
    ) -> QualityModel:
        """Fit on the ``docs`` (``doc_id``, ``text``) that have a row in ``labels`` (``doc_id``, ``quality``).

        At most ``max_labelled_rows`` rows are sampled by hash. Half of each class trains its dictionaries on an
        executor, using at most ``max_pieces`` 1 KB chunks; the other half is used for calibration. Documents are never
        collected to the driver.

        Labels other than 0 and 1, null ids and empty texts are ignored, and texts are deduplicated per label. If either
        class has fewer than two texts, every score is the smoothed proportion of good texts.
        """
        valid_labels = labels.filter("quality IN (0, 1)").select(
            "doc_id", F.col("quality").cast("int")
        )
        valid_labels = valid_labels.join(
            docs.select("doc_id"), "doc_id", "left_semi"
        ).distinct()
        sampled_labels = valid_labels.orderBy(
            F.xxhash64("doc_id"), "doc_id", "quality"
        ).limit(max_labelled_rows)
        texts = (
            docs.select("doc_id", "text")
            .filter("text != ''")
            .join(F.broadcast(sampled_labels), "doc_id")
        )
        texts = checkpointed(
            texts.selectExpr(
                "quality", "xxhash64(text) AS hash", "binary(text) AS text"
            ).distinct()
        )

        keys = (
            texts.select("quality", "hash")
            .orderBy(F.xxhash64("hash"), "hash", "quality")
            .take(max_labelled_rows)
        )
        bad_keys, good_keys = (
            sorted(key for key in keys if key.quality == label) for label in (0, 1)
        )
        if min(len(bad_keys), len(good_keys)) < 2:
            return cls(
                ([b""], [b""]),
                (0.0, 0.0, 0.0, math.log((len(good_keys) + 1) / (len(bad_keys) + 1))),
            )

        def select_split(parity: int) -> DataFrame:
            split_keys = create_literal_df(
                docs.sparkSession,
                bad_keys[parity::2] + good_keys[parity::2],
                "quality int, hash long",
            )
            return texts.join(F.broadcast(split_keys), split_keys.columns)

        dictionaries = _train_class_dictionaries(select_split(1), max_pieces)

        def compute_features(contents: pa.Array) -> Columns:
            return [_extract_features(contents, dictionaries).tolist()]

        held_out = append_columns(
            select_split(0),
            "text",
            compute_features,
            "features array<double>",
            ["quality", "hash"],
        )
        calibration_set = held_out.toArrow().sort_by(
            [("quality", "ascending"), ("hash", "ascending")]
        )
        return cls(
            dictionaries,
            _fit_logistic_regression(
                np.array(calibration_set["features"].to_pylist()),
                calibration_set["quality"].to_numpy(),
            ),
        )

    def score(self, docs: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
        """Return the ``keep`` columns (default: all) plus ``score``, the probability that the full ``text`` is good.

        The score depends only on the text, so duplicate rows get the same score. Null text is scored as empty. An
        existing ``score`` column is replaced, and empty input gives empty output.
        """
        score_fn = partial(
            _score_texts, dictionaries=self.dictionaries, weights=self.weights
        )
        return append_columns(docs, "text", score_fn, "score double", keep)

    def accepted(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Filter ``docs`` to rows scoring at least ``min_score``, preserving all input columns."""
        scored = self.score(with_positional_names(docs, "text"))
        return (
            scored.filter(F.col("score") >= min_score).drop("score").toDF(*docs.columns)
        )


def _split_into_chunks(text: bytes) -> list[bytes]:
    n_chunks = math.ceil(len(text) / _PIECE_BYTES)
    return [
        text[i * len(text) // n_chunks : (i + 1) * len(text) // n_chunks]
        for i in range(n_chunks)
    ]


def _train_class_dictionaries(texts: DataFrame, max_pieces: int) -> list[list[bytes]]:
    """Train dictionaries for the bad and the good ``texts``, each on a sample of that class's chunks."""

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        chunks = pa.array(
            map(_split_into_chunks, batch["text"].to_pylist()), pa.list_(pa.binary())
        )
        return [batch["quality"], batch["hash"], chunks]

    def train(sample: pa.Table) -> Columns:
        sorted_sample = sample.sort_by([("hash", "ascending"), ("number", "ascending")])
        return [
            sample["quality"][:1],
            [_train_specialised_dictionaries(sorted_sample["piece"].to_pylist())],
        ]

    chunked_texts = map_slices(
        texts, "text", chunk_batch, "quality int, hash long, pieces array<binary>"
    )
    chunks = chunked_texts.selectExpr(
        "quality", "hash", "posexplode(pieces) AS (number, piece)"
    )
    bad_chunks, good_chunks = (
        chunks.filter(f"quality = {label}")
        .orderBy(F.xxhash64("hash", "number"))
        .limit(max_pieces)
        for label in (0, 1)
    )
    trained = map_groups(
        bad_chunks.union(good_chunks),
        ["quality"],
        train,
        "quality int, own array<binary>",
    )
    return [
        list(map(bytes, class_dicts)) for _, class_dicts in sorted(trained.collect())
    ]


def _train_dictionary(chunks: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, chunks, k=256, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Too little training data; fall back to a raw-content dictionary.
        return b"".join(chunks)


def _train_specialised_dictionaries(chunks: list[bytes]) -> list[bytes]:
    """Train several dictionaries for one class, since a single one would only fit its most common type of text.

    As in vector quantisation, each round replaces a dictionary with two: one trained on the half of its chunks that it
    compresses better, and one on the rest. Every chunk is then reassigned to the dictionary that compresses it best.
    """

    def train_per_cluster(clusters: Iterable[np.ndarray]) -> list[bytes]:
        return [
            _train_dictionary([chunks[i] for i in np.sort(cluster)])
            for cluster in clusters
            if len(cluster)
        ]

    def assign_chunks(dictionaries: list[bytes]) -> list[np.ndarray]:
        sizes = _compressed_sizes(chunks, dictionaries)
        order = np.argsort(
            sizes.min(axis=0) / [len(chunk) for chunk in chunks], kind="stable"
        )
        return [
            order[sizes.argmin(axis=0)[order] == i] for i in range(len(dictionaries))
        ]

    dictionaries = [_train_dictionary(chunks)]
    for _ in range(_DOUBLINGS):
        clusters = assign_chunks(dictionaries)
        halves = [
            half
            for cluster in clusters
            for half in np.array_split(
                cluster, 2 if len(cluster) >= _MIN_PIECES_TO_SPLIT else 1
            )
        ]
        dictionaries = train_per_cluster(assign_chunks(train_per_cluster(halves)))
    return dictionaries


def _compressed_sizes(chunks: list[bytes], dictionaries: Sequence[bytes]) -> np.ndarray:
    """Return a matrix of compressed sizes with one row per dictionary and one column per chunk."""
    settings = {
        "level": _COMPRESSION_LEVEL,
        "write_dict_id": False,
        "write_content_size": False,
    }
    zstd_dicts = map(zstandard.ZstdCompressionDict, dictionaries)
    compressors = (
        zstandard.ZstdCompressor(dict_data=dictionary, **settings)
        for dictionary in zstd_dicts
    )
    return np.array(
        [
            [
                len(compressor.compress(chunk)) - _FRAME_OVERHEAD_BYTES
                for chunk in chunks
            ]
            for compressor in compressors
        ]
    )


def _extract_features(
    texts: pa.Array, dictionaries: Sequence[Sequence[bytes]]
) -> np.ndarray:
    """Return each text's features: size difference per byte, larger size per byte, shortness and an intercept term."""
    contents = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    chunked = [_split_into_chunks(text) for text in contents]
    chunks = [chunk for text_chunks in chunked for chunk in text_chunks]
    text_indices = np.repeat(np.arange(len(chunked)), [*map(len, chunked)])
    bad_size, good_size = (
        np.bincount(
            text_indices, _compressed_sizes(chunks, class_dicts).min(axis=0), len(texts)
        )
        for class_dicts in dictionaries
    )
    length = np.array([*map(len, contents)]) + _SMOOTHING_BYTES
    max_size = np.maximum(bad_size, good_size) + _SMOOTHING_BYTES / 2
    return np.column_stack(
        [
            (bad_size - good_size) / length,
            max_size / length,
            _SMOOTHING_BYTES / length,
            np.ones(len(texts)),
        ]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _score_texts(
    texts: pa.Array, dictionaries: Sequence[Sequence[bytes]], weights: Sequence[float]
) -> Columns:
    return [_sigmoid((_extract_features(texts, dictionaries) * weights).sum(axis=1))]


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression by Newton's method, with a small ridge penalty on the standardised weights."""
    ridge = np.diag(_PENALTY * features.var(axis=0) + 1e-9)
    weights = np.zeros(features.shape[1])
    for _ in range(50):
        predicted = _sigmoid(features @ weights)
        hessian = (features.T * (predicted * (1 - predicted))) @ features + ridge
        weights -= np.linalg.solve(
            hessian, features.T @ (predicted - labels) + ridge @ weights
        )
    return tuple(weights.tolist())
