"""Vectorized shingling and SuperMinHash signatures (Ertl, 2017) for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pharmalake.llm.arrays import (
    hash_spans,
    splitmix64,
    lengths_to_offsets,
    span_indices,
    to_utf8_buffers,
)

# An odd multiplier: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
UNSET = np.iinfo(np.uint64).max


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_utf8_buffers(pc.ascii_lower(texts))
    is_space = (data == ord(" ")) | (
        data - np.uint8(ord("\t")) <= ord("\r") - ord("\t")
    )
    after_boundary = np.append(True, is_space)
    before_boundary = np.append(is_space, True)
    after_boundary[offsets] = before_boundary[offsets] = True
    starts = np.flatnonzero(after_boundary[:-1] & ~is_space)
    ends = np.flatnonzero(before_boundary[1:] & ~is_space)
    return hash_spans(data, starts, ends + 1 - starts), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct `width`-word shingles as sorted 64-bit hashes, along with per-text offsets.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than `width` words produces
    a single shingle, and a text with no words produces none.
    """
    word_hashes, word_offsets = _hash_words(texts)
    n_words = np.diff(word_offsets)
    padded_offsets = lengths_to_offsets(n_words + width)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[span_indices(padded_offsets[:-1], n_words)] = word_hashes
    ngram_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(width):
        ngram_hashes = (
            ngram_hashes * np.uint64(GOLDEN_RATIO_64)
            + padded[shift : shift + len(ngram_hashes)]
        )

    counts = np.maximum(n_words - width + 1, n_words > 0)
    shingles = ngram_hashes[span_indices(padded_offsets[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first_occurrence = np.append(shingles != np.roll(shingles, 1), True)
    is_first_occurrence[offsets] = True
    distinct_indices = np.flatnonzero(is_first_occurrence[:-1])
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, n_slots: int
) -> np.ndarray:
    """Compute a signature of `n_slots` values per set. A slot's collision probability equals the Jaccard similarity.

    Each element generates its own permutation of the slots, and its candidate value for the `rank`-th slot is `rank`
    plus a random fraction. No element can fill many slots at a low rank, so slots are negatively correlated, which
    reduces variance. A higher rank never produces a smaller value, so a set stops early once all its slots are filled.
    """
    signatures = np.full((len(offsets) - 1, n_slots), UNSET)
    set_ids = np.repeat(np.arange(len(signatures)), np.diff(offsets))

    def draw_candidates(rank: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each element's Fisher-Yates swap index and fixed-point candidate value."""
        bits = splitmix64(elements + np.uint64(GOLDEN_RATIO_64 * (rank + 1) % 2**64))
        return (
            rank + ((bits & 0xFFFFFF) * (n_slots - rank) >> 24).astype(np.intp),
            bits >> 24 | rank << 40,
        )

    def update_signatures(slots: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Update the slot minimums and return the indices of elements whose set still has unfilled slots."""
        np.minimum.at(signatures.reshape(-1), set_ids * n_slots + slots, values)
        return np.flatnonzero((signatures.max(axis=1) == UNSET)[set_ids])

    # Large sets finish after the first rank, so their permutations are never allocated.
    swap_indices, values = draw_candidates(0)
    active = update_signatures(swap_indices, values)
    elements, set_ids, row_offsets = (
        elements[active],
        set_ids[active],
        np.arange(len(active)) * n_slots,
    )
    permutations = np.tile(
        np.arange(n_slots, dtype=np.min_scalar_type(n_slots - 1)), len(active)
    )
    permutations[row_offsets + swap_indices[active]] = 0
    for rank in range(1, n_slots):
        if not len(elements):
            break
        swap_indices, values = draw_candidates(rank)
        slots = permutations[row_offsets + swap_indices]
        permutations[row_offsets + swap_indices] = permutations[row_offsets + rank]
        active = update_signatures(slots, values)
        elements, set_ids, row_offsets = (
            elements[active],
            set_ids[active],
            row_offsets[active],
        )
    return signatures


def band_keys(signatures: np.ndarray, band_width: int) -> np.ndarray:
    """Hash each signature into one LSH key per band of `band_width` slots."""
    n_bands = signatures.shape[1] // band_width
    slots = np.arange(n_bands * band_width, dtype=np.uint64)
    salted = splitmix64(
        signatures[:, : len(slots)] + slots * np.uint64(GOLDEN_RATIO_64)
    )
    return salted.reshape(len(signatures), n_bands, band_width).sum(axis=2)


def choose_band_width(similarity: float, n_slots: int, max_miss_rate: float) -> int:
    """Return the largest band width whose false negative rate at `similarity` is at most `max_miss_rate`.

    Assumes independent slots, and falls back to 1 if no width qualifies.
    """
    widths = range(1, n_slots + 1)
    return max(
        (
            width
            for width in widths
            if (1 - similarity**width) ** (n_slots // width) <= max_miss_rate
        ),
        default=1,
    )
