"""Cache tokenized text pieces so that a worker encodes each distinct piece only once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Every lookup scans the entire cache, so callers should batch up to this many bytes of text per call.
LOOKUP_BYTES = 4 * 2**20

_PIECES = pa.schema({"piece": pa.large_binary(), "ids": pa.large_binary()})


class PieceCache:
    """Arrow-backed cache of packed token ids, keyed by text piece. Cleared once it exceeds `max_bytes`."""

    def __init__(
        self,
        encode_pieces: Callable[[list[bytes]], list[bytes]],
        max_bytes: int = 80 * 2**20,
    ):
        self._encode_pieces = encode_pieces
        self._max_bytes = max_bytes
        self._known = _PIECES.empty_table()

    def encode(
        self, vocabulary: pa.Array, codes: np.ndarray, offsets: np.ndarray
    ) -> pa.Array:
        """Return packed token ids per text. Text `i` is `vocabulary` indexed by `codes[offsets[i] : offsets[i + 1]]`."""
        if self._known.nbytes > self._max_bytes:
            self._known = _PIECES.empty_table()
        indices = pc.index_in(self._known["piece"], vocabulary)
        cached_indices = indices.drop_null().to_numpy()
        cached_ids = self._known["ids"].filter(indices.is_valid())
        is_miss = np.ones(len(vocabulary), bool)
        is_miss[cached_indices] = False
        new_pieces = vocabulary.filter(is_miss)
        new_entries = pa.table(
            [new_pieces, self._encode_pieces(new_pieces.to_pylist())], schema=_PIECES
        )
        self._known = pa.concat_tables([self._known, new_entries])

        row_by_code = np.empty(len(vocabulary), np.int32)
        row_by_code[np.concatenate([cached_indices, np.flatnonzero(is_miss)])] = (
            np.arange(len(vocabulary))
        )
        ids = pa.concat_arrays(cached_ids.chunks + new_entries["ids"].chunks).take(
            row_by_code[codes]
        )
        _, byte_offsets, data = ids.buffers()
        text_offsets = pa.py_buffer(np.frombuffer(byte_offsets, np.int64)[offsets])
        return pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, [None, text_offsets, data]
        )
