"""Batched training and scoring for a hashed maximum-entropy language model.

Each token has its own output ID, and IDs within a group are contiguous. The model uses a hierarchical softmax: outputs
are recursively split into seven classes of roughly equal mass until each leaf holds one token. The tree grows with the
vocabulary, and predicting a token takes about one softmax decision per three bits of its information content.

A feature is a pattern of preceding tokens. At every level of the tree, each feature is hashed with the class to a row
in that feature's table. A row stores one weight per subclass followed by its update count, so a single 32-byte read
fetches everything needed for scoring and training. Both operate on exponentiated weights, called factors, which
reduces the softmax to a normalized elementwise product of rows.
"""

import operator
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from phenorisk.llm.text import lengths_to_offsets

_WIDTH_BITS = 3
WIDTH = 2**_WIDTH_BITS
SUBCLASSES = WIDTH - 1

# Lags of the context tokens in each feature: a bigram, a trigram and a skip-gram.
FEATURES = ((1,), (1, 2), (2,))
# Additional features use the context tokens' groups, which are informative even for unseen tokens.
GROUP_FEATURES = ((1,), (2,))

_CONTEXT_LENGTH = max(map(max, FEATURES))
_BOS_TOKEN = -1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Batches are sized so their rows stay in the CPU cache until written, and shrink if there would be too few batches.
_BATCH_TOKENS, _MIN_BATCHES = 512, 512
_SCORING_TOKENS = 2048
# Weight-independent data is precomputed for this many batches at a time.
_BUNDLE_BATCHES = 16

# A row's step size starts at the learning rate and decays until its update count reaches ``_SETTLED``.
_LEARNING_RATE = 0.25
_STEPS_PER_DECAY = 4
_SETTLED = 4095
# Counts in the factor table are offset by 0.5 so they can be updated multiplicatively and safely truncated to int.
_HALF = 0.5
# One-hot target for each subclass. The last column increments the row's update count.
_TARGETS = np.column_stack([np.eye(SUBCLASSES), np.ones(SUBCLASSES)]).astype(np.float32)
# Clipping weights to this limit keeps factor products from overflowing and probabilities from underflowing to 0.
_MAX_WEIGHT = 10
_ONES = np.ones(WIDTH, np.float32)


def _build_step_table() -> np.ndarray:
    """Map each update count to the factors' step size and the relative step that adds 1 to the count (0 at the cap)."""
    counts = np.arange(4 * _SETTLED)
    step_sizes = 1 / (1 / _LEARNING_RATE + counts.clip(max=_SETTLED) / _STEPS_PER_DECAY)
    return np.column_stack(
        [*[step_sizes] * SUBCLASSES, (counts < counts[-1]) / (counts + _HALF)]
    ).astype(np.float32)


def gather_token_contexts(
    positions: np.ndarray, tokens: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    """Return an array whose row ``n`` holds the tokens at ``positions - n``, padded with BOS at text boundaries."""
    indices = positions - np.arange(_CONTEXT_LENGTH + 1)[:, None]
    contexts = tokens.take(indices, mode="clip")
    boundary_masks = is_text_start.take(indices[:-1], mode="clip")
    for lag, crosses_boundary in enumerate(boundary_masks, 1):
        np.copyto(contexts[lag:], _BOS_TOKEN, where=crosses_boundary)
    return contexts


def _hash_keys(keys: np.ndarray) -> np.ndarray:
    keys = keys.astype(np.int64).view(np.uint64)
    for _ in range(2):
        keys *= _HASH_MULTIPLIER
        keys ^= keys >> 32
    return keys.astype(np.int32)


def _hash_features(
    hashes: np.ndarray, features: Iterable[tuple[int, ...]]
) -> Iterator[np.ndarray]:
    """Yield each feature's combined hash, where row ``n`` of ``hashes`` holds the context hashes at lag ``n``."""
    for lags in features:
        yield reduce(lambda acc, x: 3 * acc + x, (hashes[lag] for lag in lags))


def _rows(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``table[indices]`` for indices known to be valid. Clipping is cheaper than bounds checking."""
    return table.take(indices, axis=0, mode="clip")


def _put_rows(table: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Assign ``table[indices] = rows``. Viewing each row as a single value makes this several times faster."""
    row_dtype = f"V{table.strides[0]}"
    table.view(row_dtype).put(indices, rows.view(row_dtype), mode="clip")


class _Paths(NamedTuple):
    """Root-to-leaf paths in the class tree. The path of output ``i`` is ``choices[offsets[i]:offsets[i + 1]]``."""

    offsets: np.ndarray
    # One row per decision: (class index * ``WIDTH`` + chosen subclass, class hash).
    choices: np.ndarray
    # Prior distribution over the subclasses of each class.
    priors: np.ndarray


class _Choices(NamedTuple):
    """Softmax decisions for one batch of tokens. The decisions for token ``i`` begin at ``starts[i]``."""

    starts: np.ndarray
    chosen: np.ndarray
    # Row indices into the weight table, with shape (features, decisions).
    rows: np.ndarray
    priors: np.ndarray

    def odds(self, factors: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return unnormalized subclass probabilities and their sums given each feature's rows. Mutates ``priors``."""
        odds = reduce(operator.imul, factors, self.priors)
        # A dot product with ones is much faster than summing over such a short axis.
        return odds, odds @ _ONES


@dataclass
class Maxent:
    # Outputs in [``bounds[i]``, ``bounds[i + 1]``) belong to ``groups[i]``, and each has prior mass ``masses[i]``.
    bounds: np.ndarray
    groups: np.ndarray
    masses: np.ndarray
    # Concatenated weight tables of all features.
    weights: np.ndarray

    @classmethod
    def untrained(
        cls,
        masses: np.ndarray,
        table_bits: int,
        bounds: np.ndarray | None = None,
        groups: np.ndarray | None = None,
    ) -> "Maxent":
        """Create a model that predicts in proportion to ``masses`` in any context. Defaults to one output per mass."""
        bounds = np.arange(len(masses) + 1) if bounds is None else bounds
        groups = np.arange(len(masses)) if groups is None else groups
        return cls(
            bounds,
            groups,
            masses,
            np.zeros((len(FEATURES + GROUP_FEATURES) << table_bits, WIDTH), np.float32),
        )

    def _factors(self) -> np.ndarray:
        """Return the table with exponentiated weights, aligned so that no row straddles two cache lines."""
        buffer = np.empty(self.weights.size + WIDTH, np.float32)
        padding = -buffer.ctypes.data // buffer.itemsize % WIDTH
        factors = buffer[padding : padding + self.weights.size].reshape(-1, WIDTH)
        np.exp(self.weights.clip(-_MAX_WEIGHT, _MAX_WEIGHT, out=factors), out=factors)
        factors[:, SUBCLASSES] = (
            self.weights[:, SUBCLASSES].clip(max=_SETTLED).astype(np.int32) + _HALF
        )
        return factors

    def _paths(self, outputs: np.ndarray) -> _Paths:
        """Build the tree paths for sorted, distinct ``outputs`` by splitting their classes one level at a time."""
        bounds = self.bounds.astype(np.float64)
        cum_mass = np.append(0, np.cumsum(self.masses * np.diff(self.bounds)))
        split_idx = np.arange(WIDTH)
        depths = np.zeros(len(outputs), np.int32)
        levels = []
        priors = []
        low = bounds[:1, None]
        high = bounds[-1:, None]
        active_idx = np.arange(len(outputs))
        while len(active_idx):
            mass_low = np.interp(low, bounds, cum_mass)
            mass_high = np.interp(high, bounds, cum_mass)
            splits = np.interp(
                mass_low + (mass_high - mass_low) * (split_idx / SUBCLASSES),
                cum_mass,
                bounds,
            ).round()
            # Spread out the split points so that a subclass is empty only if the class has too few outputs.
            splits = np.minimum(
                np.maximum.accumulate(splits - split_idx, axis=1),
                np.maximum(high - SUBCLASSES, low),
            )
            splits = np.minimum(splits + split_idx, high)
            chosen = (
                np.searchsorted(splits.reshape(-1), outputs.take(active_idx), "right")
                - 1
            )
            # The first split point uniquely identifies a class.
            class_hashes = _hash_keys(splits[:, 1]).take(chosen // WIDTH)
            levels.append(
                (
                    active_idx,
                    np.column_stack(
                        [
                            chosen.astype(np.int32) + WIDTH * sum(map(len, priors)),
                            class_hashes,
                        ]
                    ),
                )
            )
            priors.append(
                (
                    np.diff(np.interp(splits, bounds, cum_mass), append=mass_high)
                    / (mass_high - mass_low)
                ).astype(np.float32)
            )
            depths[active_idx] = len(levels)
            is_splittable = splits.take(chosen + 1) - splits.take(chosen) > 1
            active_idx = active_idx[is_splittable]
            chosen = chosen[is_splittable]
            chosen = chosen[np.diff(chosen, prepend=-1) > 0, None]
            low = splits.take(chosen)
            high = splits.take(chosen + 1)

        offsets = lengths_to_offsets(depths)
        choices = np.empty((offsets[-1], 2), np.int32)
        for depth, (active_idx, level_choices) in enumerate(levels):
            _put_rows(choices, offsets.take(active_idx) + depth, level_choices)
        return _Paths(offsets, choices, np.concatenate(priors))

    def _choices(
        self, outputs: np.ndarray, offsets: np.ndarray, batches: Sequence[range]
    ) -> Iterator[_Choices]:
        """Yield the softmax decisions for each batch of token positions."""
        encoded = pa.array(outputs).dictionary_encode()
        codes = encoded.indices.to_numpy()
        distinct = encoded.dictionary.to_numpy()
        order = np.argsort(distinct)
        distinct = distinct.take(order)
        is_text_start = np.zeros(len(outputs), bool)
        is_text_start[offsets[:-1]] = True
        paths = self._paths(distinct)
        groups = self.groups.take(np.searchsorted(self.bounds, distinct, "right") - 1)
        # Path offset, path length, token hash and group hash per distinct token. The last row is for BOS padding.
        token_lookup = np.full((len(distinct) + 1, 4), _BOS_TOKEN, np.int32)
        token_lookup.T[:, order] = (
            paths.offsets[:-1],
            np.diff(paths.offsets),
            _hash_keys(distinct),
            _hash_keys(groups),
        )

        mask = len(self.weights) // len(FEATURES + GROUP_FEATURES) - 1
        table_offsets = np.arange(0, len(self.weights), mask + 1)[:, None]
        paths.choices[:, 1] &= mask
        for first_batch in range(0, len(batches), _BUNDLE_BATCHES):
            batch_positions = [
                np.arange(batch.start, batch.stop, batch.step)
                for batch in batches[first_batch : first_batch + _BUNDLE_BATCHES]
            ]
            contexts = gather_token_contexts(
                np.concatenate(batch_positions), codes, is_text_start
            )
            (path_starts, *_), (depths, *_), token_hashes, group_hashes = (
                token_lookup.take(contexts, axis=0).transpose(2, 0, 1)
            )
            features = np.array(
                [
                    *_hash_features(token_hashes, FEATURES),
                    *_hash_features(group_hashes, GROUP_FEATURES),
                ]
            )
            features = features & mask | table_offsets
            choice_offsets = lengths_to_offsets(depths)
            token_idx = np.arange(len(depths)).repeat(depths)
            path_choices = _rows(
                paths.choices,
                _rows(path_starts - choice_offsets[:-1], token_idx)
                + np.arange(len(token_idx)),
            )
            for start, end in pairwise(
                accumulate(map(len, batch_positions), initial=0)
            ):
                batch_slice = slice(choice_offsets[start], choice_offsets[end])
                choices, class_hashes = path_choices[batch_slice].T.astype(
                    np.intp, order="C"
                )
                row_indices = features.take(token_idx[batch_slice], axis=1, mode="clip")
                row_indices ^= class_hashes
                priors = _rows(paths.priors, choices >> _WIDTH_BITS)
                yield _Choices(
                    choice_offsets[start:end] - batch_slice.start,
                    choices & WIDTH - 1,
                    row_indices,
                    priors,
                )

    def log10_probabilities(
        self, outputs: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probability of each text ``outputs[offsets[i]:offsets[i + 1]]``. Texts must be non-empty."""
        positions = range(len(outputs))
        table = self._factors()
        text_log_probs = np.zeros(len(offsets) - 1)
        batches = [
            positions[start : start + _SCORING_TOKENS]
            for start in positions[::_SCORING_TOKENS]
        ]
        for batch, choices in zip(batches, self._choices(outputs, offsets, batches)):
            odds, totals = choices.odds(
                _rows(table, row_indices) for row_indices in choices.rows
            )
            log_probs = np.log(
                _rows(odds.reshape(-1), np.arange(0, odds.size, WIDTH) + choices.chosen)
                / totals
            )
            first_text, last_text = (
                offsets.searchsorted((batch[0], batch[-1]), "right") - 1
            )
            text_starts = choices.starts.take(
                offsets[first_text : last_text + 1] - batch.start, mode="clip"
            )
            text_log_probs[first_text : last_text + 1] += np.add.reduceat(
                log_probs.astype(np.float64), text_starts
            )
        return text_log_probs / np.log(10)

    def learn(self, outputs: np.ndarray, offsets: np.ndarray) -> None:
        """Run one epoch of minibatch gradient descent on the log loss, replacing ``weights`` with a new array.

        Batches are strided, so each mixes tokens from across the texts. When several tokens update the same row, the
        last write wins, as in lock-free SGD (Recht et al., 2011), so frequently used rows cannot overshoot. A step of
        ``x`` multiplies a factor by ``1 + x``, which to first order adds ``x`` to its weight.
        """
        positions = range(len(outputs))
        table = self._factors()
        step_table = _build_step_table()
        stride = max(len(outputs) // _BATCH_TOKENS, _MIN_BATCHES)
        counts = table[:, SUBCLASSES].copy()
        for choices in self._choices(
            outputs, offsets, [positions[start::stride] for start in positions[:stride]]
        ):
            feature_factors = _rows(table, choices.rows)
            odds, totals = choices.odds(feature_factors)
            odds /= totals[:, None]
            gradient = np.subtract(_rows(_TARGETS, choices.chosen), odds, out=odds)
            for row_indices, factors in zip(choices.rows, feature_factors):
                new_factors = _rows(step_table, factors[:, SUBCLASSES].astype(np.intp))
                new_factors *= gradient
                new_factors *= factors
                new_factors += factors
                _put_rows(table, row_indices, new_factors)
        counts = self.weights[:, SUBCLASSES] + (table[:, SUBCLASSES] - counts).round()
        self.weights = np.log(table, out=table)
        self.weights[:, SUBCLASSES] = counts
