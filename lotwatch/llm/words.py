"""Words and their hashes, as column expressions and for a batch of texts at once.

Only A to Z are lower-cased, and only ASCII characters separate words, so results depend on no locale or Unicode
version. A null text has no words.
"""

from __future__ import annotations

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lotwatch.llm.batches import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    ranges,
)

WHITE_SPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# The increment and the two multipliers of the SplitMix64 generator.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column, separators: bytes) -> Column:
    """The words of a text in their own case."""
    pattern = "[" + "".join(f"\\x{code:02x}" for code in separators) + "]+"
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), pattern), "")


def text_id(text: Column) -> Column:
    """A 128-bit name that equal texts share, whatever the ids of their rows."""
    return F.substring(F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)), 1, 16)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, one to one."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


class TokenizedTexts:
    """The lower-cased words of several texts, numbered in one row. Text i has those from ``offsets[i]`` on."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray, separators: bytes):
        data, bounds = flatten_bytes(texts)
        blanked = bytes.maketrans(separators, b" " * len(separators)).lower()
        # A blank before each text keeps texts apart, and those at the end let any word be read eight bytes at a time.
        spaced = (
            np.insert(data, bounds[:-1], ord(" ")).tobytes().translate(blanked)
            + b" " * 8
        )
        self._data = np.frombuffer(spaced, np.uint8)
        self._edges = np.flatnonzero(np.diff(self._data != ord(" "))) + 1
        self.offsets = np.searchsorted(
            self._edges[::2], bounds + np.arange(len(bounds))
        )
        self.counts = np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        starts = self._edges[::2]
        lengths = self._edges[1::2] - starts
        eights = self._eights()
        hashes = (
            mix64(eights[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.astype(np.uint64) * _STEP
        )
        longer = np.flatnonzero(lengths > 8)
        n_parts = (lengths[longer] - 1) // 8
        word = np.repeat(longer, n_parts)
        skipped = 8 * ranges(np.ones_like(longer), n_parts)
        parts = (
            eights[starts[word] + skipped]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word] - skipped, 8)]
        )
        np.add.at(hashes, word, mix64(parts + skipped.astype(np.uint64) * _STEP))
        return mix64(hashes)

    def affixes(self, n_bytes: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the first and of the last ``n_bytes`` of each word, at most eight."""
        starts = self._edges[::2]
        ends = self._edges[1::2]
        eights = self._eights()
        sizes = np.minimum(ends - starts, n_bytes)
        return mix64(eights[starts] & _LOW_BYTE_MASKS[sizes]), mix64(
            eights[ends - sizes] & _LOW_BYTE_MASKS[sizes]
        )

    def grams(self, size: int) -> np.ndarray:
        """For each word, a hash of the ``size`` words from it on. Those that overrun their text mean nothing."""
        grams = self.hashes.copy()
        for step in range(1, size):
            grams *= _STEP
            grams[:-step] += self.hashes[step:]
        return mix64(grams)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of each text's runs of ``size`` words, and their offsets. A shorter text is one run."""
        n_shingles = np.maximum(self.counts - size + 1, np.minimum(self.counts, 1))
        offsets = lengths_to_offsets(n_shingles)
        shingles = self.grams(size)[ranges(self.offsets[:-1], n_shingles)]
        for length in range(1, size):
            if len(short := np.flatnonzero(self.counts == length)):
                shingles[offsets[short]] = self.grams(length)[self.offsets[short]]
        return shingles, offsets

    def spelled(self, numbers: np.ndarray) -> pa.Array:
        """The words with these numbers, as strings."""
        words_and_gaps = to_binary_array(
            self._data, np.append(self._edges, len(self._data))
        )
        return words_and_gaps.take(2 * numbers).cast(pa.binary()).view(pa.string())

    def _eights(self) -> np.ndarray:
        """The eight bytes from each place on, as a number."""
        return np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
