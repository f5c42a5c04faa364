"""Tokenize a batch of texts into words, stored as flat arrays."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITESPACE = b" \t\n\v\f\r"


class TokenizedTexts(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in their original order.

    The words of text `i` have indices `bounds[i]` to `bounds[i + 1] - 1`. Byte offsets are cumulative
    across texts, and text `i` starts at `origins[i]`.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    byte_starts: np.ndarray
    byte_ends: np.ndarray
    origins: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by their total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand (start, length) ranges into one concatenated array of indices."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def dictionary_encode_slices(
    content: bytes, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode the slices of `content` between consecutive offsets, returning (dictionary, indices)."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def split_words(
    texts: Sequence[bytes], separators: bytes = WHITESPACE
) -> TokenizedTexts:
    """Split UTF-8 texts on runs of ASCII separators. `separators` must include the space character."""
    joined = b" ".join([b"", *texts, b""])
    in_word = np.frombuffer(
        joined.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    transitions = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = transitions[::2], transitions[1::2]
    text_offsets = lengths_to_offsets([len(text) + 1 for text in texts])
    bounds = np.searchsorted(starts, text_offsets)
    vocabulary, codes = dictionary_encode_slices(
        joined.translate(None, separators), lengths_to_offsets(ends - starts)
    )
    return TokenizedTexts(vocabulary, codes, bounds, starts, ends, text_offsets)
