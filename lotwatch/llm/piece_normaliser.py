"""Character and whitespace normalisation, the first transducer in the SentencePiece cascade."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotwatch.llm.batches import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    ranges,
)
from lotwatch.llm.piece_model import SPACE_MARK, PieceModel


class Normaliser:
    """A deterministic transducer that maps each text to its normalised form.

    The model's character map is already an automaton (a double-array trie followed by its outputs) and is run directly.
    """

    def __init__(self, model: PieceModel):
        trie_bytes = int.from_bytes(model.character_map[:4], "little")
        self._cells = np.frombuffer(
            model.character_map[4 : 4 + trie_bytes], "<u4"
        ).astype(np.int64)
        self._outputs = np.frombuffer(model.character_map[4 + trie_bytes :], np.uint8)
        self._prefix = b" " if model.add_dummy_prefix else b""
        self._remove_extra_spaces = model.remove_extra_spaces

    def __call__(self, texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        is_empty = pc.equal(pc.binary_length(texts), 0)
        normalised = self._mapped(texts) if len(self._cells) else texts
        if self._remove_extra_spaces:
            normalised = pc.replace_substring_regex(normalised, "^ +|( ) +", r"\1")
        normalised = pc.binary_replace_slice(
            pc.replace_substring(normalised, SPACE_MARK, " "), 0, 0, self._prefix
        )
        if self._remove_extra_spaces:
            normalised = pc.replace_substring_regex(normalised, " +$", "")
        return pc.if_else(is_empty, texts, normalised)

    def _mapped(self, texts: pa.Array) -> pa.Array:
        """Apply the character map using leftmost-longest matching."""
        data, offsets = flatten_bytes(texts)
        lengths, output_offsets = self._longest_rules(
            data, np.repeat(offsets[1:], np.diff(offsets))
        )
        applied, last_end = [], 0
        matches = np.flatnonzero(lengths)
        for start, end in zip(matches.tolist(), (matches + lengths[matches]).tolist()):
            if start >= last_end:
                applied.append(start)
                last_end = end
        applied = np.array(applied, np.int64)

        sources = np.arange(len(data))
        sizes = np.ones(len(data), np.int64)
        sizes[ranges(applied, lengths[applied])] = 0
        terminators = np.flatnonzero(self._outputs == 0)
        sizes[applied] = (
            terminators[np.searchsorted(terminators, output_offsets[applied])]
            - output_offsets[applied]
        )
        sources[applied] = len(data) + output_offsets[applied]
        return to_binary_array(
            np.concatenate([data, self._outputs])[ranges(sources, sizes)],
            lengths_to_offsets(sizes)[offsets],
        )

    def _longest_rules(
        self, data: np.ndarray, text_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the match length and output offset of the longest rule starting at each byte."""
        units = self._cells
        labels = units & 0x800000FF
        has_output = units >> 8 & 1 == 1
        jumps = (units >> 10) << ((units & 0x200) >> 6)
        lengths, output_offsets = np.zeros((2, len(data)), np.int32)
        starts = np.arange(len(data))
        states = np.full(len(data), jumps[0])
        length = 0
        while len(starts):
            children = states ^ data[starts + length]
            has_transition = labels[children] == data[starts + length]
            starts = starts[has_transition]
            children = children[has_transition]
            length = length + 1
            states = children ^ jumps[children]
            is_match = has_output[children]
            lengths[starts[is_match]], output_offsets[starts[is_match]] = (
                length,
                units[states[is_match]] & 0x7FFFFFFF,
            )
            has_more = starts + length < text_ends[starts]
            starts = starts[has_more]
            states = states[has_more]
        return lengths, output_offsets
