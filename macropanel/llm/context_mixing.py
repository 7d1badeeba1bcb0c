"""Logistic context mixing (based on Mahoney, 2005) over byte n-gram counts.

Each byte is predicted as eight binary decisions. For each decision:

1. each *predictor* counts the zeros and ones observed after the same context (the preceding bytes
   and the current byte's earlier bits) and outputs the log-odds of a 1;
2. the *mixer* computes a weighted sum of those log-odds, using a weight vector that a *gate*
   selects from the bit position and the frequencies of the two longest contexts;
3. an *adaptive probability map* (APM) calibrates the sum against previously observed outcomes.

An *n-gram* is packed into one integer, with the target byte in the lowest 8 bits and its context
above. Identical n-grams get the same prediction, so each is processed once, weighted by its count.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from macropanel.llm.arrays import lengths_to_offsets, runs, splitmix64, concat_ranges
from macropanel.llm.words import Words

# Sentinel byte that never occurs in UTF-8. Terminates each text and left-pads its initial context.
END = 0xFF

_PSEUDO_COUNT = 0.4
_CONFIDENCE_LEVELS = 4
_NUM_GATES = 8 * _CONFIDENCE_LEVELS**2
_KNOTS, _MAX_ODDS = 25, 12.0
_MAP_CELLS = 256 * _KNOTS
# Damping for weight updates (as an effective number of decisions), and the maximum step size.
_INERTIA, _MAX_STEP = 20.0, 0.25
_LEARNING_BATCH, _SCORING_BATCH = 512, 4096
_BIT_POSITIONS = np.arange(8)


def extract_byte_ngrams(words: Words, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return an n-gram with `order` context bytes per byte and terminator, plus text offsets."""
    text_bounds = words.bounds[words.offsets]
    data = np.insert(words.data, text_bounds[1:], END)
    offsets = text_bounds + np.arange(len(text_bounds))
    # Read overlapping big-endian int64 values, one ending at each byte.
    padded = np.concatenate([np.full(7, END, np.uint8), data])
    ngrams = np.ndarray(len(data), ">i8", padded, strides=1).astype(np.int64)
    prefix_lengths = np.minimum(np.diff(offsets), order)
    positions = concat_ranges(np.zeros_like(prefix_lengths), prefix_lengths)
    ngrams[concat_ranges(offsets[:-1], prefix_lengths)] |= -1 << 8 * (positions + 1)
    ngrams &= ngram_mask(order)
    return ngrams, offsets


def ngram_mask(order: int) -> int:
    """Return the bitmask for an n-gram's target byte and `order` bytes of context."""
    return (1 << 8 * (order + 1)) - 1


@dataclass(frozen=True)
class Predictor:
    """Exact counts for one context length: sorted `grams`, with count prefix sums in `before`.

    N-grams that share a context and the target byte's leading bits are adjacent, so the count of
    any bit context is the difference of two prefix sums.
    """

    order: int
    grams: np.ndarray
    before: np.ndarray

    @classmethod
    def of(cls, order: int, ngrams: np.ndarray, counts: np.ndarray) -> Predictor:
        """Build a predictor from counts of n-grams with at least `order` bytes of context."""
        ngrams = ngrams & ngram_mask(order)
        sort_indices = np.argsort(ngrams)
        bounds = runs(ngrams[sort_indices])
        return cls(
            order,
            ngrams[sort_indices[bounds[:-1]]],
            lengths_to_offsets(counts[sort_indices])[bounds],
        )

    def counts(self, ngrams: np.ndarray) -> np.ndarray:
        """Count each context followed by the target's first k bits (0 to 8), by (n-gram, k)."""
        unique_ngrams, inverse = np.unique(
            ngrams & ngram_mask(self.order), return_inverse=True
        )
        suffix_masks = 0xFF >> np.arange(9)
        start = self.grams.searchsorted(unique_ngrams[:, None] & ~suffix_masks)
        end = self.grams.searchsorted(unique_ngrams[:, None] | suffix_masks, "right")
        return (self.before[end] - self.before[start])[inverse]


@dataclass(frozen=True)
class MixingModel:
    """A model of `predictors` by ascending order, per-gate `weights` and APM `refinements`."""

    predictors: tuple[Predictor, ...]
    weights: np.ndarray
    refinements: np.ndarray

    @classmethod
    def untrained(cls, predictors: tuple[Predictor, ...]) -> MixingModel:
        """Create a model with uniform mixer weights and no APM correction."""
        weights = np.full((_NUM_GATES, len(predictors)), 1 / len(predictors))
        return cls(predictors, weights, np.zeros(_MAP_CELLS))

    def counting(
        self, ngrams: np.ndarray, counts: np.ndarray, min_order: int
    ) -> MixingModel:
        """Return a copy with predictors of order `min_order` and up rebuilt from these counts."""
        predictors = (
            (
                Predictor.of(predictor.order, ngrams, counts)
                if predictor.order >= min_order
                else predictor
            )
            for predictor in self.predictors
        )
        return replace(self, predictors=tuple(predictors))

    def costs(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of each n-gram's target byte."""
        costs = np.empty(len(ngrams))
        for batch in _make_batch_slices(len(ngrams), _SCORING_BATCH):
            inputs, gates = self._opinions(ngrams[batch])
            logits = np.einsum("pgb,gbp->gb", inputs, self.weights.take(gates, axis=0))
            cell, fraction = _locate_map_cells(ngrams[batch], logits)
            calibrated = (
                logits
                + (1 - fraction) * self.refinements[cell]
                + fraction * self.refinements[cell + 1]
            )
            odds_against = np.exp(
                np.where(_extract_bits(ngrams[batch]), -calibrated, calibrated).clip(
                    -30, 30
                )
            )
            costs[batch] = np.log2((1 + odds_against).prod(axis=1))
        return costs

    def learn(self, ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Run one online training pass over n-gram counts and return a flat statistics vector.

        Each mini-batch applies a damped Newton step, which shrinks as the Hessian accumulates.
        Statistics from different sets of n-grams are additive; pass their sum to `taught`.
        """
        weights = self.weights.copy()
        num_inputs = len(self.predictors)
        hessian = np.zeros((_NUM_GATES, num_inputs, num_inputs))
        apm_stats = np.zeros((2, _MAP_CELLS))
        permutation = np.argsort(splitmix64(ngrams))
        for batch in _make_batch_slices(len(ngrams), _LEARNING_BATCH):
            batch_ngrams = ngrams[permutation[batch]]
            batch_counts = counts[permutation[batch], None]
            inputs, gates = self._opinions(batch_ngrams, leave_out=True)
            logits = np.einsum("pgb,gbp->gb", inputs, weights[gates]).clip(
                -_MAX_ODDS, _MAX_ODDS
            )
            probs = 1 / (1 + np.exp(-logits))
            error = batch_counts * (_extract_bits(batch_ngrams) - probs)
            curvature = batch_counts * probs * (1 - probs)

            hessian += _sum_by_cell(
                gates, curvature * inputs[:, None] * inputs[None], _NUM_GATES
            )
            gradient = _sum_by_cell(gates, error * inputs[:, None], _NUM_GATES)
            step = np.linalg.solve(hessian + _INERTIA * np.eye(num_inputs), gradient)[
                ..., 0
            ]
            weights += step / np.maximum(
                np.abs(step).max(axis=1, keepdims=True) / _MAX_STEP, 1
            )

            cell, fraction = _locate_map_cells(batch_ngrams, logits)
            for knot, knot_weight in ((cell, 1 - fraction), (cell + 1, fraction)):
                apm_stats += _sum_by_cell(
                    knot, knot_weight * np.stack([error, curvature]), _MAP_CELLS
                ).T
        parts = hessian, hessian @ (weights - self.weights)[..., None], apm_stats
        return np.concatenate([part.ravel() for part in parts])

    @property
    def lesson_length(self) -> int:
        return self.weights.size * (len(self.predictors) + 1) + 2 * _MAP_CELLS

    def taught(self, training_stats: np.ndarray) -> MixingModel:
        """Return a copy with the Hessian-weighted mean weight update applied and the APM refit."""
        num_inputs = len(self.predictors)
        split_indices = self.weights.size * num_inputs, self.weights.size * (
            num_inputs + 1
        )
        hessian, weighted_deltas, apm_stats = np.split(training_stats, split_indices)
        hessian = hessian.reshape(_NUM_GATES, num_inputs, num_inputs) + 1e-6 * np.eye(
            num_inputs
        )
        weights = (
            self.weights
            + np.linalg.solve(
                hessian, weighted_deltas.reshape(_NUM_GATES, num_inputs, 1)
            )[..., 0]
        )
        error, curvature = apm_stats.reshape(2, _MAP_CELLS)
        refinements = (error / (curvature + _INERTIA)).clip(-1, 1)
        return replace(self, weights=weights, refinements=refinements)

    def _opinions(
        self, ngrams: np.ndarray, leave_out: bool = False
    ) -> tuple[np.ndarray, ...]:
        """Return log-odds of shape (predictor, n-gram, bit) and gates of shape (n-gram, bit).

        Training sets `leave_out` to use leave-one-out counts, so the mixer learns how reliable
        each predictor is on unseen text.
        """
        counts = np.stack(
            [predictor.counts(ngrams) for predictor in self.predictors]
        ) - int(leave_out)
        match_counts = counts[..., 1:]
        mismatch_counts = -np.diff(counts)
        context_counts = counts[-2:, :, :-1]
        # Bucket the context counts into 0, 1-7, 8-63 and 64+.
        confidence = np.minimum(
            (np.frexp(context_counts)[1] + 2) // 3, _CONFIDENCE_LEVELS - 1
        )
        gates = (
            confidence[-1] * _CONFIDENCE_LEVELS + confidence[0]
        ) * 8 + _BIT_POSITIONS
        logits = np.log(
            (match_counts + _PSEUDO_COUNT) / (mismatch_counts + _PSEUDO_COUNT)
        )
        return logits * (2 * _extract_bits(ngrams) - 1), gates


def _extract_bits(ngrams: np.ndarray) -> np.ndarray:
    return ngrams[:, None] >> 7 - _BIT_POSITIONS & 1


def _get_bit_contexts(ngrams: np.ndarray) -> np.ndarray:
    """Return the target byte's preceding bits at each bit position, prefixed with a 1 bit."""
    return (ngrams[:, None] & 0xFF | 0x100) >> 8 - _BIT_POSITIONS


def _locate_map_cells(
    ngrams: np.ndarray, logits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the APM cell of each logit's lower knot and the upper knot's interpolation weight."""
    position = (logits.clip(-_MAX_ODDS, _MAX_ODDS) / _MAX_ODDS + 1) * ((_KNOTS - 1) / 2)
    knot = np.minimum(position.astype(np.int64), _KNOTS - 2)
    return _get_bit_contexts(ngrams) * _KNOTS + knot, position - knot


def _sum_by_cell(cells: np.ndarray, values: np.ndarray, num_cells: int) -> np.ndarray:
    """Sum `values` of shape (..., n-gram, bit), grouped by `cells`, into shape (cell, ...)."""
    sums = [
        np.bincount(cells.ravel(), row, num_cells)
        for row in values.reshape(-1, cells.size)
    ]
    return np.transpose(sums).reshape(num_cells, *values.shape[:-2])


def _make_batch_slices(length: int, batch_size: int) -> list[slice]:
    return [slice(start, start + batch_size) for start in range(0, length, batch_size)]
