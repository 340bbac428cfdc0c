"""Prediction by partial matching (PPM) with static counts, escape method C and full exclusion.

An n-gram is a context followed by the byte it predicts. Its key is an integer encoding a leading 1 followed by its
bytes, so all orders share one sorted array: the root is 1, and a node's parent (its context) is `key >> 8`.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MAX_ORDER = 6
ROOT = 1


def ngram_keys(data: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """Return the key for each byte and the preceding `order` bytes, left-padding texts with 0xFF (invalid in UTF-8)."""
    trailing_windows = np.ndarray(len(data), ">i8", np.pad(data, (7, 1)), strides=(1,))
    keys = _suffix_keys(trailing_windows, order + 1)
    lengths = np.diff(offsets)
    for position in range(order):
        keys[offsets[:-1][lengths > position] + position] |= 256 ** (
            order + 1
        ) - 256 ** (position + 1)
    return keys


def _suffix_keys(keys: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    return keys & (256**length - 1) | 256**length


class ContextTree(NamedTuple):
    """A PPM model storing each node's cost in bits to encode its last byte in context and to escape from the node."""

    keys: np.ndarray
    symbol_bits: np.ndarray
    escape_bits: np.ndarray

    @classmethod
    def from_counts(cls, keys: np.ndarray, counts: np.ndarray) -> ContextTree:
        """Build a static model from n-gram counts of all lengths. `keys` must include every suffix of each n-gram.

        After an escape, bytes seen in the longer context are excluded from the shorter one. This scales all remaining
        probabilities by the same factor, which is precomputed into the escape cost rather than applied per byte.
        """
        nodes = np.unique(np.concatenate([[ROOT], keys, keys >> 8]))
        node_indices = np.searchsorted(nodes, keys)
        context_indices = np.searchsorted(nodes, keys >> 8)
        escape_counts = np.bincount(context_indices, minlength=len(nodes))
        totals = escape_counts + np.bincount(context_indices, counts, len(nodes))

        symbol_probs = np.zeros(len(nodes))
        symbol_probs[node_indices] = counts / totals[context_indices]
        symbol_probs[0] = 1 / 256
        lengths = np.searchsorted(
            256 ** np.arange(1, MAX_ORDER + 2), keys, side="right"
        )
        excluded_mass = np.bincount(
            context_indices,
            symbol_probs[np.searchsorted(nodes, _suffix_keys(keys, lengths - 1))],
            len(nodes),
        )
        escape_weights = np.divide(
            escape_counts,
            totals * (1 - excluded_mass),
            out=np.ones(len(nodes)),
            where=escape_counts > 0,
        )
        with np.errstate(divide="ignore"):
            return cls(nodes, -np.log2(symbol_probs), -np.log2(escape_weights))

    def code_lengths(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return the exact code length in bits of each n-gram's last byte, backing off from the longest context."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length in range(order + 1, 0, -1):
            keys = _suffix_keys(ngrams[pending], length)
            cost = self._lookup(self.symbol_bits, keys, np.inf)
            escaped = np.isinf(cost)
            cost[escaped] = self._lookup(self.escape_bits, keys[escaped] >> 8, 0.0)
            bits[pending] += cost
            pending = pending[escaped]
        bits[pending] += 8
        return bits

    def _lookup(
        self, values: np.ndarray, keys: np.ndarray, default: float
    ) -> np.ndarray:
        node_indices = np.searchsorted(self.keys, keys, side="right") - 1
        return np.where(self.keys[node_indices] == keys, values[node_indices], default)
