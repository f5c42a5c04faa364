"""Read and write shards of token ids in the Zstandard seekable format.

    one frame per document | a skippable frame with the id width and document ids | the seek table

Any Zstandard tool can decompress a shard to a raw stream of little-endian ids. The seek table stores each
frame's sizes and checksum, so a reader can decompress only the documents it needs.
"""

import struct
from collections.abc import Iterable
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from tidytill.llm.words import lengths_to_offsets

# Magic numbers, flag and struct layouts of the seekable format. The index uses its own skippable-frame magic number.
_INDEX_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


class CorruptShardError(ValueError):
    """Raised when a shard fails an integrity check."""


class ShardSummary(NamedTuple):
    """A shard's document id range, document count and token count."""

    first_doc_id: int
    last_doc_id: int
    n_documents: int
    n_tokens: int


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content


def write_shard(
    stream: BinaryIO, documents: Iterable[tuple[int, np.ndarray]], id_bytes: int
) -> ShardSummary:
    """Write (doc_id, token ids) pairs as a shard. `documents` must be non-empty and sorted by ascending doc_id."""
    compressor = zstandard.ZstdCompressor()
    doc_ids, entries, n_tokens = [], [], 0
    for doc_id, token_ids in documents:
        content = token_ids.astype(f"<u{id_bytes}").tobytes()
        frame = compressor.compress(content)
        stream.write(frame)
        doc_ids.append(doc_id)
        entries.append(_ENTRY.pack(len(frame), len(content), _checksum(content)))
        n_tokens += len(token_ids)
    index = np.array([id_bytes, *doc_ids], "<i8").tobytes()
    index_frame = _pack_skippable_frame(
        _INDEX_MAGIC, index + xxhash.xxh64_digest(index)
    )
    entries.append(_ENTRY.pack(len(index_frame), 0, _checksum(b"")))
    footer = _FOOTER.pack(len(entries), _HAS_CHECKSUMS, _SEEKABLE_MAGIC)
    stream.write(
        index_frame
        + _pack_skippable_frame(_SEEK_TABLE_MAGIC, b"".join(entries) + footer)
    )
    return ShardSummary(doc_ids[0], doc_ids[-1], len(doc_ids), n_tokens)


class ShardReader:
    """Random-access shard reader. Frame `i` holds document `doc_ids[i]`, starting at token offset `token_starts[i]`."""

    def __init__(self, file: pa.NativeFile, name: str):
        self._file, self._name = file, name
        table_end = file.size() - _FOOTER.size
        self._require(table_end > 0, "it is cut short")
        n_frames, flags, magic = _FOOTER.unpack(file.read_at(_FOOTER.size, table_end))
        table_start = table_end - n_frames * _ENTRY.size
        self._require(
            (flags, magic) == (_HAS_CHECKSUMS, _SEEKABLE_MAGIC) and table_start > 0,
            "it has no seek table",
        )
        seek_table = np.frombuffer(
            file.read_at(table_end - table_start, table_start), "<u4"
        )
        compressed_sizes, decompressed_sizes, self._checksums = seek_table.reshape(
            -1, 3
        ).T
        self._frame_starts = lengths_to_offsets(compressed_sizes)
        self._require(
            self._frame_starts[-1] + _SKIPPABLE_HEADER.size == table_start,
            "its seek table does not fit it",
        )
        index = self._frame(n_frames - 1)[_SKIPPABLE_HEADER.size :]
        self._require(
            xxhash.xxh64_digest(index[:-8]) == index[-8:],
            "its document index is damaged",
        )
        index_values = np.frombuffer(index[:-8], "<i8")
        self._id_bytes = int(index_values[0])
        self.doc_ids = index_values[1:]
        self.token_starts = (
            lengths_to_offsets(decompressed_sizes[:-1]) // self._id_bytes
        )

    def _require(self, condition: bool, message: str) -> None:
        if not condition:
            raise CorruptShardError(f"{self._name} is corrupt: {message}")

    def _frame(self, frame_index: int) -> bytes:
        start, end = self._frame_starts[frame_index : frame_index + 2]
        return self._file.read_at(end - start, start)

    def read(self, frame_index: int) -> np.ndarray:
        """Decompress one frame, verify its checksum and return its token ids."""
        try:
            content = zstandard.decompress(self._frame(frame_index))
        except zstandard.ZstdError as error:
            raise CorruptShardError(
                f"{self._name} is corrupt: frame {frame_index} cannot be unpacked"
            ) from error
        self._require(
            _checksum(content) == self._checksums[frame_index],
            f"frame {frame_index} fails its checksum",
        )
        return np.frombuffer(content, f"<u{self._id_bytes}")
