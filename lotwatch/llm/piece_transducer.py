"""SentencePiece as a weighted finite-state transducer, run on a batch of texts at once.

A model compiles into a cascade: the normaliser, a lexicon that reads bytes and writes pieces, with a fallback for
characters that have none, and for BPE the acceptor of its merges. Composed with a text, the cascade is an acyclic
lattice. The encoding is its shortest path in the tropical semiring, where weights add along a path and the least wins.

No path crosses a pair of bytes that no piece contains. Texts are cut there, and equal segments are solved once.
"""

from __future__ import annotations

import re
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from lotwatch.llm.batches import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    ranges,
    find_run_starts,
)
from lotwatch.llm.piece_grammar import MergeGrammar
from lotwatch.llm.piece_model import PieceType, PieceModel
from lotwatch.llm.piece_normaliser import Normaliser

# How much less than its rarest piece a unigram model scores an unknown character.
_UNKNOWN_PENALTY = 10
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


class PieceTransducer:
    """A compiled model. It holds a few megabytes of arrays, and travels with the tasks."""

    def __init__(self, model: PieceModel):
        self._normalise = Normaliser(model)
        self._grammar = MergeGrammar(model) if model.is_bpe else None
        (self._unknown,) = model.ids_of(PieceType.UNKNOWN).values()
        byte_ids = {
            int(text[1:-1], 16): number
            for text, number in model.ids_of(PieceType.BYTE).items()
        }
        self._byte_ids = (
            np.array([byte_ids[byte] for byte in range(256)])
            if model.byte_fallback
            else None
        )
        pieces = {
            text.encode(): number
            for text, number in model.ids_of(PieceType.NORMAL).items()
            if not self._grammar or self._grammar.can_arise(number)
        }
        self._compile_lexicon(pieces)
        self._weights = np.array(
            [0.0 if model.is_bpe else -piece.score for piece in model.pieces]
        )
        self._weights[self._unknown] = self._weights.max() + _UNKNOWN_PENALTY

        surfaces = [
            piece.text.encode() if piece.kind == PieceType.NORMAL else b""
            for piece in model.pieces
        ]
        drops_prefix = model.add_dummy_prefix or model.remove_extra_spaces
        self._has_prefix = np.array(
            [drops_prefix and surface.startswith(b" ") for surface in surfaces]
        )
        surfaces[self._unknown] = model.unknown_surface
        self._opens_text = ~np.isin(
            surfaces, [b"", b" "] if model.remove_extra_spaces else [b""]
        )
        for byte, number in byte_ids.items():
            surfaces[number], self._opens_text[number] = bytes([byte]), True
        self._surfaces = pa.array(surfaces, pa.large_binary())

    def _compile_lexicon(self, pieces: dict[bytes, int]) -> None:
        """A trie whose arc number n, keyed by its source state and byte, leads to state n + 1."""
        arcs, final = {}, {}
        self._inside_piece = np.zeros((256, 256), bool)
        self._inside_piece[:, 0x80:0xC0] = True
        for text, number in pieces.items():
            state = 0
            for byte in text:
                state = arcs.setdefault(state << 8 | byte, len(arcs) + 1)
            final[state] = number
            self._inside_piece[list(text[:-1]), list(text[1:])] = True
        self._arcs = pd.Index(list(arcs), dtype=np.int64)
        self._piece_of_state = np.full(len(arcs) + 1, -1, np.int32)
        self._piece_of_state[list(final)] = list(final.values())

    def encode(self, texts: pa.Array) -> pa.Array:
        """The list of ids of each text, or null for a null."""
        data, offsets = flatten_bytes(self._normalise(texts))
        is_cut = np.ones(len(data) + 1, bool)
        is_cut[1:-1] = ~self._inside_piece.ravel().take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_cut[offsets] = True
        cuts = np.flatnonzero(is_cut)
        segments = to_binary_array(data, cuts).dictionary_encode()
        encoded = self._shortest_paths(*flatten_bytes(segments.dictionary)).take(
            segments.indices
        )
        ids = encoded.values.to_numpy()
        id_offsets = encoded.offsets.to_numpy()[np.searchsorted(cuts, offsets)]
        if self._byte_ids is None:
            # Without byte fallback, a run of unknown characters is one unknown piece.
            text_of_id = np.repeat(np.arange(len(texts)), np.diff(id_offsets))
            kept = find_run_starts(
                np.where(ids == self._unknown, -1, np.arange(len(ids))), text_of_id
            )
            ids = ids[kept]
            id_offsets = np.searchsorted(kept, id_offsets)
        return pa.ListArray.from_arrays(id_offsets, ids, mask=texts.is_null())

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of each list of ids: the lexicon read backwards, without the space that normalising put first."""
        numbers = ids.flatten().fill_null(-1).to_numpy()
        numbers = np.where(
            (numbers >= 0) & (numbers < len(self._surfaces)), numbers, self._unknown
        )
        data, places = flatten_bytes(self._surfaces.take(numbers))
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        openers = np.append(np.flatnonzero(self._opens_text[numbers]), len(numbers))
        first = openers[np.searchsorted(openers, offsets[:-1])]
        ends = places[offsets[1:]]
        starts = np.minimum(
            places[first] + np.append(self._has_prefix[numbers], False)[first], ends
        )
        skipped_and_written = to_binary_array(
            data, np.append(0, np.column_stack([starts, ends]))
        )
        texts = skipped_and_written.take(np.arange(1, 2 * len(ids), 2))
        return pc.if_else(ids.is_null(), None, _decode_utf8(texts))

    def _lattice(
        self, data: np.ndarray, room: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and piece of every arc, shortest first. ``room`` is what is left of its segment at each byte."""
        opens_segment = np.diff(room, prepend=0) >= 0
        characters = np.flatnonzero((data & 0xC0 != 0x80) | opens_segment).astype(
            np.int32
        )
        character_ends = np.append(characters, np.int32(len(data)))[1:]
        next_character = np.zeros(len(data), np.int32)
        next_character[characters] = character_ends

        found, is_spelled = [], np.zeros(len(data), bool)
        starts = characters
        states = np.zeros(len(characters), np.int64)
        length = 0
        while len(starts):
            states = self._arcs.get_indexer(states << 8 | data[starts + length]) + 1
            length = length + 1
            pieces = self._piece_of_state[states]
            final = np.flatnonzero(pieces >= 0)
            begun = starts[final]
            found.append((begun, begun + length, pieces[final]))
            is_spelled[begun[next_character[begun] == begun + length]] = True
            alive = np.flatnonzero((states > 0) & (room[starts] > length))
            starts, states = starts[alive], states[alive]
        unspelled = characters[~is_spelled[characters]]
        found.insert(
            0,
            (
                unspelled,
                next_character[unspelled],
                np.full(len(unspelled), self._unknown, np.int32),
            ),
        )
        return tuple(map(np.concatenate, zip(*found)))

    def _shortest_paths(self, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """The ids of each segment. All segments advance together, one byte of depth at a time."""
        sizes = np.diff(offsets)
        depth = ranges(np.zeros_like(sizes), sizes).astype(np.int32)
        starts, ends, pieces = self._lattice(
            data, np.repeat(sizes.astype(np.int32), sizes) - depth
        )
        end_depths = depth.astype(np.min_scalar_type(sizes.max(initial=0)))[ends - 1]
        order = np.argsort(end_depths, kind="stable")

        # Node n lies after byte n - 1, and node 0 is the start of every segment. The grammar leaves one path to
        # each node, so the best arc into a node also tells the grammar's state there.
        node_at = np.where(depth > 0, np.arange(len(data), dtype=np.int32), 0)
        distance = np.full(len(data) + 1, np.inf)
        came_from = np.zeros(len(data) + 1, np.int32)
        last_piece = np.full(len(data) + 1, self._unknown, np.int32)
        distance[0] = 0
        for low, high in pairwise(lengths_to_offsets(np.bincount(end_depths)).tolist()):
            arcs = order[low:high]
            if self._grammar:
                arcs = arcs[
                    self._grammar.allows(
                        last_piece[node_at[starts[arcs]]], pieces[arcs]
                    )
                ]
            targets = ends[arcs]
            totals = distance[node_at[starts[arcs]]] + self._weights[pieces[arcs]]
            np.minimum.at(distance, targets, totals)
            best = arcs[totals == distance[targets]]
            came_from[ends[best]], last_piece[ends[best]] = starts[best], pieces[best]

        written = np.full(len(data), -1, np.int32)
        nodes = offsets[1:]
        while len(nodes):
            written[came_from[nodes]] = last_piece[nodes]
            nodes = node_at[came_from[nodes]]
            nodes = nodes[nodes > 0]
        places = np.flatnonzero(written >= 0)
        if self._byte_ids is not None:
            unknown = written[places] == self._unknown
            spelled_out = ranges(
                places[unknown], np.diff(places, append=len(data))[unknown]
            )
            written[spelled_out] = self._byte_ids[data[spelled_out]]
            places = np.flatnonzero(written >= 0)
        return pa.ListArray.from_arrays(
            np.searchsorted(places, offsets), written[places]
        )


def _decode_utf8(texts: pa.Array) -> pa.Array:
    """Bytes as text, with a replacement character for each byte that is not part of a character."""
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [
                _ESCAPED_BYTE.sub("�", text.decode(errors="surrogateescape"))
                for text in texts.to_pylist()
            ]
        )
