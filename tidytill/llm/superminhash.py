"""Compute shingle sets and SuperMinHash signatures (Ertl, "SuperMinHash", 2017) for batches of texts."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import xxhash

from tidytill.llm.words import (
    lengths_to_offsets,
    expand_ranges,
    run_start_mask,
    split_words,
)

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

FRACTION_BITS = 48
_UNSET = np.iinfo(np.uint64).max


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def shingle_sets(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return each text's distinct `width`-word shingles as sorted 64-bit hashes, after lowercasing A-Z.

    A text shorter than `width` produces a single shingle of all its words. A text with no words produces none.
    """
    words = split_words([text.lower() for text in texts])
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.vocabulary.to_pylist()), np.uint64
    )
    lengths = np.diff(words.bounds)
    # Zero-pad each text so that short texts still produce a full-width shingle.
    padded_offsets = lengths_to_offsets(lengths + width)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[expand_ranges(padded_offsets[:-1], lengths)] = word_hashes[words.codes]
    shingles = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(width):
        shingles *= _MULTIPLIERS[0]
        shingles += padded[shift : shift + len(shingles)]
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    sorted_hashes = (
        np.sort(shingles[start : start + count])
        for start, count in zip(padded_offsets, counts)
    )
    return [hashes[run_start_mask(hashes)] for hashes in sorted_hashes]


def draw_swap_and_fraction(
    elements: np.ndarray, rank: int, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a Fisher-Yates swap index from `rank` to `size - 1` and a pseudorandom fraction for each element."""
    bits = _mix(elements + np.uint64((rank + 1) * _INCREMENT % 2**64))
    swap_indices = rank + ((bits >> 32) * (size - rank) >> 32).astype(np.int64)
    return swap_indices, (bits * _MULTIPLIERS[0]) >> (64 - FRACTION_BITS)


def signatures(sets: Sequence[np.ndarray], size: int) -> np.ndarray:
    """Return a signature of `size` slots per set. Slots match with probability equal to the sets' Jaccard similarity.

    Each element assigns ranks 0, 1, ... to the slots using its own random permutation, and each slot keeps
    the minimum rank plus fraction. An element can therefore be the minimum in only a few slots, giving lower
    variance than independent hashes. Each Fisher-Yates step is vectorized across all elements. A set exits
    early once all its slots are filled, since later ranks cannot lower any of them.
    """
    slots = np.full((len(sets), size), _UNSET)
    elements = np.concatenate(sets)
    set_ids = np.repeat(
        np.arange(len(sets)), [len(shingle_set) for shingle_set in sets]
    )
    for rank in range(size):
        swap_indices, fractions = draw_swap_and_fraction(elements, rank, size)
        if rank == 0:
            target_slots = swap_indices
        else:
            target_slots = permutations[row_offsets + swap_indices]
            permutations[row_offsets + swap_indices] = permutations[row_offsets + rank]
        np.minimum.at(
            slots.reshape(-1),
            set_ids * size + target_slots,
            fractions + np.uint64(rank << FRACTION_BITS),
        )
        is_active = (slots.max(axis=1) == _UNSET)[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        if not len(elements):
            break
        if rank == 0:
            # Large sets are already complete, so allocate permutations only for the elements of small sets.
            permutations = np.tile(
                np.arange(size, dtype=np.min_scalar_type(size)), len(elements)
            )
            row_offsets = np.arange(len(elements)) * size
            permutations[row_offsets + swap_indices[is_active]] = 0
        else:
            row_offsets = row_offsets[is_active]
    return slots


def band_keys(sets: Sequence[np.ndarray], bands: int, rows_per_band: int) -> np.ndarray:
    """Hash each LSH band of each set's signature. Keys are seeded with the band index, so they differ across bands."""
    keys = np.tile(np.arange(bands, dtype=np.uint64), (len(sets), 1))
    signature_matrix = signatures(sets, bands * rows_per_band)
    for start, stop in pairwise(range(0, bands * rows_per_band + 1, bands)):
        keys = _mix(_mix(keys) + signature_matrix[:, start:stop])
    return keys.view(np.int64)


def choose_bands(size: int, similarity: float, miss_rate: float) -> tuple[int, int]:
    """Return the most selective (bands, rows per band) with a false negative rate <= `miss_rate` at `similarity`."""
    for rows_per_band in range(size, 0, -1):
        if (1 - similarity**rows_per_band) ** (size // rows_per_band) <= miss_rate:
            return size // rows_per_band, rows_per_band
    raise ValueError(
        f"A signature of {size} values is too short for a similarity of {similarity}."
    )
