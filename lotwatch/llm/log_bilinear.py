"""A log-bilinear language model in NumPy.

Each token is encoded as a vocabulary unit. Subword-encoded (*spelled*) tokens have two additional digits.

The predicted embedding is the position-weighted sum of the preceding tokens' embeddings. A candidate's score is the dot
product of the prediction and the candidate's embedding, plus its log frequency (Mnih and Teh, 2012). The output is a
hierarchical softmax over a frequency class, then a unit in that class, then each digit, so a few small softmaxes
normalise it exactly. Training avoids them by using noise-contrastive estimation (NCE). A context token's embedding is
the sum of its unit and digit embeddings.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# The low bits of a code hold its digits, and the high bits hold its unit.
DIGIT_BITS, N_DIGITS = 6, 2
SPELLING_BITS = DIGIT_BITS * N_DIGITS
_DIGIT_BASE = 1 << DIGIT_BITS
_BATCH_TOKENS = 1024
_NOISE_TABLE_SIZE = 4096
# Scores are clipped to keep every exponential within float32 range.
_MAX_SCORE = 30


@dataclass(frozen=True)
class NetworkConfig:
    """Network size and training hyperparameters. ``dimensions`` must be even."""

    context: int = 3
    dimensions: int = 16
    noise_samples: int = 2
    learning_rate: float = 0.1


class _Context(NamedTuple):
    """Row indices into ``weights`` for a batch's context tokens. Only those indexed by ``spelled`` have digits."""

    unit_rows: np.ndarray
    spelled: np.ndarray
    digit_rows: np.ndarray


class LogBilinear:
    """A log-bilinear network over units with the given ``frequencies``.

    The trailing units are subword-encoded, and ``subword_freqs`` holds the digit-pair frequencies for each of them.

    All parameters are rows of ``weights``: output embeddings for each unit, class and digit, input embeddings for each
    unit and digit and for the start of a text, and the weights of each context position. Before training, the network
    is equivalent to the unigram model.
    """

    def __init__(
        self,
        frequencies: np.ndarray,
        architecture: NetworkConfig,
        seed: int,
        subword_freqs: np.ndarray | None = None,
    ):
        self.architecture = architecture
        probs = frequencies / frequencies.sum()
        # Binning units into classes with a total sqrt(probability) of about 1 minimises the cost of the two softmaxes.
        sqrt_probs = np.sqrt(probs)
        _, self._class_starts, self._class_of = np.unique(
            np.floor(np.cumsum(sqrt_probs) - sqrt_probs),
            return_index=True,
            return_inverse=True,
        )
        self._class_sizes = np.bincount(self._class_of)
        class_probs = np.bincount(self._class_of, probs)
        self._priors = np.concatenate(
            [probs / class_probs[self._class_of], class_probs]
        ).astype(np.float32)

        subword_freqs = (
            np.zeros((0, _DIGIT_BASE, _DIGIT_BASE), np.float32)
            if subword_freqs is None
            else subword_freqs
        )
        self._first_spelled = len(probs) - len(subword_freqs) << SPELLING_BITS
        # For each digit position, the frequency of each value given the preceding part of the code.
        self._digit_masses = [
            subword_freqs.sum(axis=2),
            subword_freqs.reshape(-1, _DIGIT_BASE),
        ]
        digit_probs = (
            np.concatenate([freqs.sum(axis=0) for freqs in self._digit_masses])
            / frequencies.sum()
        )

        outputs = np.concatenate([probs, class_probs, digit_probs])
        inputs = architecture.context * np.concatenate([probs, probs[:1], digit_probs])
        self._n_units = len(probs)
        self._first_input = len(outputs)
        embeddings = np.random.default_rng(seed).normal(
            0, 0.1, (len(outputs) + len(inputs), architecture.dimensions)
        )
        embeddings[: self._first_input] = 0
        position_weights = np.full(
            (architecture.context, architecture.dimensions),
            1 / np.sqrt(architecture.context),
        )
        self.weights = np.concatenate([embeddings, position_weights]).astype(np.float32)
        # Rows updated many times per batch get a lower learning rate so their accumulated updates do not overshoot.
        update_freqs = np.concatenate([outputs, inputs, np.ones(len(position_weights))])
        self._rates = (
            architecture.learning_rate / (1 + update_freqs * _BATCH_TOKENS / 8)
        ).astype(np.float32)

    def spelling_masses(self, codes: np.ndarray) -> np.ndarray:
        """Return the frequency of each subword code."""
        return self._digit_masses[-1].ravel()[codes - self._first_spelled]

    def log_probabilities(
        self,
        codes: np.ndarray,
        offsets: np.ndarray,
        indices: np.ndarray | None = None,
        target_code: int | None = None,
    ) -> np.ndarray:
        """Return the natural log probability of each code given its context. ``offsets`` mark the text boundaries.

        If ``indices`` is given, score only those positions, using ``target_code`` in place of the actual code.
        """
        targets, indices = (
            (codes, np.arange(len(codes)))
            if indices is None
            else (np.full(len(indices), target_code), indices)
        )
        classes = self._class_of[targets >> SPELLING_BITS]
        order = np.argsort(classes.astype(np.uint16), kind="stable")
        bounds = np.searchsorted(classes[order], np.arange(len(self._class_starts) + 1))
        positions = _get_token_positions(offsets, self.architecture.context)
        probs = np.empty(len(indices))
        all_classes = slice(self._n_units, len(self._priors))
        for class_id, (low, high) in enumerate(pairwise(bounds)):
            first_unit = self._class_starts[class_id]
            members = slice(first_unit, first_unit + self._class_sizes[class_id])
            for start in range(low, high, _BATCH_TOKENS):
                batch = order[start : min(start + _BATCH_TOKENS, high)]
                predicted = self._predict(
                    self._inputs(self._context(codes, positions, indices[batch]))
                )
                labels = targets[batch]
                class_probs = self._softmax(predicted, all_classes, class_id)
                probs[batch] = class_probs * self._softmax(
                    predicted, members, (labels >> SPELLING_BITS) - first_unit
                )
                if len(subword_idx := np.flatnonzero(labels >= self._first_spelled)):
                    probs[batch[subword_idx]] *= self._spelling_probabilities(
                        predicted[subword_idx], labels[subword_idx]
                    )
        return np.log(probs, out=np.full(len(indices), -np.inf), where=probs > 0)

    def train(
        self, codes: np.ndarray, offsets: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one pass of stochastic gradient ascent on the NCE objective over all ``codes``."""
        positions = _get_token_positions(offsets, self.architecture.context)
        n_samples = self.architecture.noise_samples
        n_batches = -(-len(codes) // _BATCH_TOKENS)
        # Noise classes are sampled from a table that approximates their frequencies. Noise units are uniform per class.
        n_entries = np.ceil(self._priors[self._n_units :] * _NOISE_TABLE_SIZE).astype(
            int
        )
        class_table = np.repeat(np.arange(self._n_units, len(self._priors)), n_entries)
        noise_probs = np.bincount(class_table) / len(class_table)
        noise_probs[: self._n_units] = 1 / self._class_sizes[self._class_of]
        log_odds = np.log(self._priors / (noise_probs * n_samples)).astype(np.float32)
        for start in rng.permutation(n_batches):
            # Use strided batches so that each one spans many texts.
            batch = np.arange(start, len(codes), n_batches)
            targets = codes[batch].astype(np.int64)
            context = self._context(codes, positions, batch)
            classes = self._class_of[targets >> SPELLING_BITS]
            draws = rng.random((2, n_samples, len(batch)))
            noise_units = self._class_starts[classes] + (
                draws[0] * self._class_sizes[classes]
            ).astype(np.int64)
            noise_classes = class_table[(draws[1] * len(class_table)).astype(np.int64)]
            candidates = np.vstack(
                [
                    targets >> SPELLING_BITS,
                    self._n_units + classes,
                    noise_units,
                    noise_classes,
                ]
            )

            inputs = self._inputs(context)
            subword_idx = np.flatnonzero(targets >= self._first_spelled)
            predicted = self._predict(inputs)
            grad = self._contrast(predicted, candidates, log_odds[candidates])
            if len(subword_idx):
                grad[subword_idx] += self._contrast(
                    predicted[subword_idx],
                    *self._digit_candidates(targets[subword_idx], rng),
                )
            self._move_inputs(context, inputs, grad)

    def _digit_candidates(
        self, codes: np.ndarray, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of the true digits followed by uniform noise samples, and their prior log odds."""
        n_samples = self.architecture.noise_samples
        digits = _split_digits(codes)
        values = np.concatenate(
            [digits[None], rng.integers(_DIGIT_BASE, size=(n_samples, *digits.shape))]
        )
        probs = np.empty(values.shape, np.float32)
        for position, freqs in enumerate(self._masses_after_beginnings(codes)):
            probs[:, position] = freqs[
                np.arange(len(codes)), values[:, position]
            ] / freqs.sum(axis=1)
        rows = len(self._priors) + _DIGIT_BASE * np.arange(N_DIGITS)[:, None] + values
        log_odds = np.log(
            np.maximum(probs * (_DIGIT_BASE / n_samples), np.finfo(np.float32).tiny)
        )
        return rows.reshape(-1, len(codes)), log_odds.reshape(-1, len(codes))

    def _spelling_probabilities(
        self, predicted: np.ndarray, codes: np.ndarray
    ) -> np.ndarray:
        scores = (
            predicted
            @ self.weights[len(self._priors) : self._first_input]
            .reshape(N_DIGITS, _DIGIT_BASE, -1)
            .mT
        )
        np.exp(scores.clip(-_MAX_SCORE, _MAX_SCORE, out=scores), out=scores)
        probs = np.ones(len(codes))
        rows = np.arange(len(codes))
        for digit_scores, freqs, digit in zip(
            scores, self._masses_after_beginnings(codes), _split_digits(codes)
        ):
            totals = np.maximum(
                np.einsum("bv,bv->b", digit_scores, freqs), np.finfo(np.float32).tiny
            )
            probs *= (
                digit_scores[rows, digit].astype(np.float64)
                * freqs[rows, digit]
                / totals
            )
        return probs

    def _masses_after_beginnings(self, codes: np.ndarray) -> list[np.ndarray]:
        relative_codes = codes - self._first_spelled
        return [
            freqs[relative_codes >> SPELLING_BITS - DIGIT_BITS * i]
            for i, freqs in enumerate(self._digit_masses)
        ]

    def _contrast(
        self, predicted: np.ndarray, candidates: np.ndarray, log_odds: np.ndarray
    ) -> np.ndarray:
        """Update the candidates' output embeddings and return the NCE gradient with respect to ``predicted``.

        The first two rows of ``candidates`` are the positive examples.
        """
        outputs = self.weights.take(candidates, axis=0)
        errors = -0.5 - 0.5 * np.tanh(
            0.5 * (np.einsum("cbd,bd->cb", outputs, predicted) + log_odds)
        )
        errors[:2] += 1
        self._add(
            candidates,
            np.einsum("cb,bd->cbd", errors * self._rates[candidates], predicted),
        )
        return np.einsum("cb,cbd->bd", errors, outputs)

    def _move_inputs(
        self, context: _Context, inputs: np.ndarray, grad: np.ndarray
    ) -> None:
        position_weights = self.weights[-len(inputs) :]
        input_grads = grad * position_weights[:, None]
        self._add(
            context.unit_rows, input_grads * self._rates[context.unit_rows][:, :, None]
        )
        if len(context.spelled):
            subword_grads = input_grads.reshape(-1, input_grads.shape[-1])[
                context.spelled
            ]
            self._add(
                context.digit_rows,
                subword_grads * self._rates[context.digit_rows][:, :, None],
            )
        position_weights += self._rates[-1] * np.einsum("pbd,bd->pd", inputs, grad)

    def _add(self, rows: np.ndarray, updates: np.ndarray) -> None:
        # Scatter-add is the most expensive part of a step. A complex view updates two dimensions per operation.
        weights = self.weights.view(np.complex64)
        updates = np.ascontiguousarray(updates).view(np.complex64)
        for pair in range(weights.shape[1]):
            np.add.at(
                weights[:, pair], rows.ravel(), updates.reshape(rows.size, -1)[:, pair]
            )

    def _context(
        self, codes: np.ndarray, positions: np.ndarray, batch: np.ndarray
    ) -> _Context:
        lags = np.arange(1, self.architecture.context + 1)[:, None]
        previous = codes.take(batch - lags, mode="clip").astype(np.int64)
        is_in_text = positions[batch] >= lags
        subword_idx = np.flatnonzero(is_in_text & (previous >= self._first_spelled))
        start = self._first_input + self._n_units
        digit_rows = (
            start
            + 1
            + _DIGIT_BASE * np.arange(N_DIGITS)[:, None]
            + _split_digits(previous.ravel()[subword_idx])
        )
        return _Context(
            np.where(
                is_in_text, self._first_input + (previous >> SPELLING_BITS), start
            ),
            subword_idx,
            digit_rows,
        )

    def _inputs(self, context: _Context) -> np.ndarray:
        inputs = self.weights.take(context.unit_rows, axis=0)
        inputs.reshape(-1, inputs.shape[-1])[context.spelled] += self.weights.take(
            context.digit_rows, axis=0
        ).sum(0)
        return inputs

    def _predict(self, inputs: np.ndarray) -> np.ndarray:
        return np.einsum("pbd,pd->bd", inputs, self.weights[-len(inputs) :])

    def _softmax(
        self, predicted: np.ndarray, candidates: slice, targets: np.ndarray | int
    ) -> np.ndarray:
        scores = self.weights[candidates] @ predicted.T
        np.exp(scores.clip(-_MAX_SCORE, _MAX_SCORE, out=scores), out=scores)
        priors = self._priors[candidates]
        return (
            scores[targets, np.arange(len(predicted))].astype(np.float64)
            * priors[targets]
            / (priors @ scores)
        )


def _split_digits(codes: np.ndarray) -> np.ndarray:
    return codes >> DIGIT_BITS * np.arange(N_DIGITS)[::-1, None] & _DIGIT_BASE - 1


def _get_token_positions(offsets: np.ndarray, max_position: int) -> np.ndarray:
    """Return each token's zero-based position within its text, capped at ``max_position``."""
    positions = np.full(offsets[-1] + max_position, max_position, np.uint8)
    for position in reversed(range(max_position)):
        positions[offsets[:-1] + position] = position
    return positions
