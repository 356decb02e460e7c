"""Byte-pair encoding as a finite-state acceptor.

BPE scores rank merges and cannot be summed into a path weight. However, a piece sequence is the BPE encoding if and
only if every adjacent pair, encoded on its own, yields the same two pieces (Berglund et al., 2024). An acceptor whose
state is the previous piece therefore leaves exactly one finite-weight path through any text. The full acceptor would
need an arc for every pair of pieces, so arcs are expanded lazily.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd

from lotwatch.llm.piece_model import PieceType, PieceModel

# Number of slots in the cache of expanded arcs (a prime).
_ARC_CACHE_SIZE = 1_048_573


class MergeGrammar:
    """Stores each piece's merge history: the cost of each step, and the first and last symbols before that step."""

    def __init__(self, model: PieceModel):
        ids = model.ids_of(PieceType.NORMAL)
        costs = {text: -model.pieces[piece_id].score for text, piece_id in ids.items()}
        (unk_id,) = model.ids_of(PieceType.UNKNOWN).values()
        self._n_ids = len(model.pieces)

        # Step 0 is reserved for the unknown piece, which never merges.
        steps = [(math.inf, unk_id, unk_id)]
        self._first_step = np.zeros(self._n_ids, np.int64)
        for text, piece_id in ids.items():
            history = _compute_merge_history(text, costs)
            if history[-1][1] == text:
                self._first_step[piece_id] = len(steps)
                steps += [
                    (cost, ids.get(first, unk_id), ids.get(last, unk_id))
                    for cost, first, last in history
                ]
        self._step_cost, self._first_symbol, self._last_symbol = map(
            np.array, zip(*steps)
        )

        splits = (
            (text[:pos], text[pos:]) for text in ids for pos in range(1, len(text))
        )
        merges = {
            ids[a] * self._n_ids + ids[b]: costs[a + b]
            for a, b in splits
            if a in ids and b in ids
        }
        self._merges = pd.Index(list(merges), dtype=np.int64)
        self._merge_cost = np.array([*merges.values(), math.inf])

    def can_arise(self, piece_id: int) -> bool:
        """Return whether applying BPE merges to the piece's own characters produces the piece."""
        return self._first_step[piece_id] > 0

    def allows(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return whether each piece in ``right_ids`` may follow the corresponding piece in ``left_ids``."""
        arcs = left_ids.astype(np.int64) * self._n_ids + right_ids
        cached = self._remembered[arcs % _ARC_CACHE_SIZE]
        if len(cache_misses := np.flatnonzero(cached >> 1 != arcs)):
            codes, new_arcs = pd.factorize(arcs[cache_misses])
            entries = 2 * new_arcs + self._stay_apart(*np.divmod(new_arcs, self._n_ids))
            self._remembered[new_arcs % _ARC_CACHE_SIZE] = entries
            cached[cache_misses] = entries[codes]
        return cached & 1 == 1

    @cached_property
    def _remembered(self) -> np.ndarray:
        return np.full(_ARC_CACHE_SIZE, -1)

    def _stay_apart(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Replay each pair's merges (lowest cost first, then leftmost) and return whether none crosses the boundary."""
        is_separate = np.ones(len(left_ids), bool)
        pairs = np.arange(len(left_ids))
        left = self._first_step[left_ids]
        right = self._first_step[right_ids]
        while len(pairs):
            boundary_key = (
                self._last_symbol[left] * self._n_ids + self._first_symbol[right]
            )
            boundary_cost = self._merge_cost[self._merges.get_indexer(boundary_key)]
            left_cost = self._step_cost[left]
            right_cost = self._step_cost[right]
            is_merged = (boundary_cost < left_cost) & (boundary_cost <= right_cost)
            is_separate[pairs[is_merged]] = False
            is_active = ~is_merged & (np.minimum(left_cost, right_cost) < math.inf)
            advance_left = left_cost <= right_cost
            pairs = pairs[is_active]
            left = (left + advance_left)[is_active]
            right = (right + ~advance_left)[is_active]
        return is_separate


def _compute_merge_history(
    text: str, costs: Mapping[str, float]
) -> list[tuple[float, str, str]]:
    symbols, history = list(text), []
    while True:
        pair_costs = [
            costs.get(left + right, math.inf) for left, right in pairwise(symbols)
        ]
        min_cost = min(pair_costs, default=math.inf)
        history.append((min_cost, symbols[0], symbols[-1]))
        if min_cost == math.inf:
            return history
        pos = pair_costs.index(min_cost)
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
