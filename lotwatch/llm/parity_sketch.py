"""Parity sketches of shingle sets.

Each shingle flips the sketch bit indexed by its hash. Shingles shared by two sets cancel out, so the Hamming distance
between two sketches is at most the size of the sets' symmetric difference. If both sketches are split into the same
blocks, at most that many blocks differ and the rest are equal.

A sketch is 2**64 bits wide and very sparse. For the join, each block is represented by the XOR of the positions of
its set bits. For the distance check, the sketch is folded to a few bits per shingle, which never increases a distance.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lotwatch.errors import Refused
from lotwatch.llm.batches import ranges, find_run_starts
from lotwatch.llm.words import WHITE_SPACE, TokenizedTexts, mix64

# Band b holds sets of up to 2**b shingles.
_MIN_SIZE_BAND = 5
# Use more blocks than can differ, so that empty blocks and the most frequent ones can be skipped.
_BLOCKS_PER_DIFFERENCE, _EXTRA_BLOCKS = 1.75, 32
_FOLDED_BITS_PER_SHINGLE = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match when the Jaccard similarity of their word shingle sets is at least ``threshold``."""

    threshold: float = 0.75
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0.5 <= self.threshold <= 1 or self.shingle_words < 1:
            raise Refused(
                "The threshold must lie between 0.5 and 1, and a shingle needs a word"
            )

    def as_ratio(self) -> tuple[int, int]:
        """Return the threshold as an integer ratio, so that rounding never drops a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()


class Sketches(NamedTuple):
    """Sketches for a batch of sets, one per set and size band in which it may have a match."""

    text: np.ndarray
    band: np.ndarray
    # Number of join keys a sketch can drop while still sharing a key with every match.
    spare: np.ndarray
    keys: np.ndarray
    key_sketch: np.ndarray


class ShingleSets:
    """The sorted, deduplicated shingle hashes of each text in a batch."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray, similarity: SimilarityConfig):
        shingles, offsets = TokenizedTexts(texts, WHITE_SPACE).shingles(
            similarity.shingle_words
        )
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        distinct_idx = find_run_starts(
            shingles, np.repeat(np.arange(len(texts)), np.diff(offsets))
        )
        self._shingles = shingles[distinct_idx]
        self._offsets = np.searchsorted(distinct_idx, offsets)
        self._part, self._whole = similarity.as_ratio()
        self.sizes = np.diff(self._offsets)

    def allowed_difference(
        self, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        """Return the largest symmetric difference at which sets of these sizes still match."""
        return (
            (size + other_size)
            * (self._whole - self._part)
            // (self._whole + self._part)
        )

    def within_distance(self, text_idx: int, candidates: np.ndarray) -> list[int]:
        """Return the ``candidates`` whose sketches are within the allowed Hamming distance of text ``text_idx``."""
        distances = np.bitwise_count(
            self.folded[candidates] ^ self.folded[text_idx]
        ).sum(axis=1)
        return candidates[
            distances
            <= self.allowed_difference(self.sizes[text_idx], self.sizes[candidates])
        ].tolist()

    def overlap_if_linked(self, left_idx: int, right_idx: int) -> int:
        """Return the number of shared shingles if the pair meets the similarity threshold, otherwise 0."""
        left, right = (
            self._shingles[self._offsets[idx] : self._offsets[idx + 1]]
            for idx in (left_idx, right_idx)
        )
        n_shared = np.count_nonzero(
            left.take(left.searchsorted(right), mode="clip") == right
        )
        return (
            n_shared
            if self._whole * n_shared
            >= self._part * (len(left) + len(right) - n_shared)
            else 0
        )

    def sketches(self) -> Sketches:
        """Compute join keys for the non-empty blocks. A pair is joined in the size band of its larger set."""
        non_empty = np.flatnonzero(self.sizes)
        max_match_size = self.sizes * self._whole // self._part
        own_band = _get_size_band(self.sizes[non_empty])
        max_band = _get_size_band(max_match_size[non_empty])
        text_idx = np.concatenate([non_empty, non_empty[max_band > own_band]])
        band = np.concatenate([own_band, max_band[max_band > own_band]])
        size, band_limit = self.sizes[text_idx], 1 << band
        max_difference = self.allowed_difference(
            size, np.minimum(max_match_size[text_idx], band_limit)
        )
        n_blocks = (
            self.allowed_difference(band_limit, band_limit) * _BLOCKS_PER_DIFFERENCE
        ).astype(np.uint64) + _EXTRA_BLOCKS

        sketch_idx = np.repeat(np.arange(len(text_idx)), size)
        bits = self._shingles[ranges(self._offsets[text_idx], size)]
        block_starts = find_run_starts(
            sketch_idx, (bits >> 32) * n_blocks[sketch_idx] >> 32
        )
        n_filled = np.bincount(sketch_idx[block_starts], minlength=len(text_idx))
        # If all of a sketch's non-empty blocks can differ, it may share only empty blocks with a match.
        sparse_idx = np.flatnonzero(n_filled <= max_difference)
        key_sketch = np.concatenate([sketch_idx[block_starts], sparse_idx])
        blocks = np.concatenate(
            [
                np.bitwise_xor.reduceat(bits, block_starts),
                np.zeros(len(sparse_idx), np.uint64),
            ]
        )
        keys = mix64(blocks + band.astype(np.uint64)[key_sketch]).view(np.int64)
        return Sketches(
            text_idx,
            band,
            np.maximum(n_filled - max_difference - 1, 0),
            keys,
            key_sketch,
        )

    @cached_property
    def folded(self) -> np.ndarray:
        """The sketches XOR-folded to a common width, as one row of 64-bit words per text."""
        n_words = int(self.sizes.max()) * _FOLDED_BITS_PER_SHINGLE // 64 + 1
        row_starts = np.repeat(np.arange(len(self.sizes)) * n_words, self.sizes)
        words = np.zeros(len(self.sizes) * n_words, np.uint64)
        word_idx = row_starts + ((self._shingles >> 6) % n_words).astype(np.int64)
        np.bitwise_xor.at(words, word_idx, np.uint64(1) << (self._shingles & 63))
        return words.reshape(-1, n_words)


def _get_size_band(sizes: np.ndarray) -> np.ndarray:
    return np.maximum(np.frexp(sizes - 1)[1], _MIN_SIZE_BAND).astype(np.int64)
