"""Shuffle-free column functions for byte-level BPE using a `.tiktoken` rank file.

Each pre-token is first looked up in the vocabulary with a single probe of a minimal perfect hash. On a
miss, its bytes are merged using a linked list and a heap of adjacent pairs, which takes O(n log n) steps
even for long inputs. Workers cache the results, so each encodes a frequent word only once.
"""

import base64
from collections.abc import Mapping
from functools import cached_property
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tidytill.llm.perfect_hash import PerfectHash
from tidytill.llm.piece_cache import LOOKUP_BYTES, PieceCache
from tidytill.llm.tasks import apply_text_udf
from tidytill.llm.tokenizing import ID_BYTES, pack_ids
from tidytill.llm.words import WHITESPACE, dictionary_encode_slices, lengths_to_offsets
from tidytill.sources.shipping import ship_package

# Pre-tokenization pattern used by the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_DECODE_BATCH_ROWS = 256


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a token-to-rank mapping from a file with one base64 token and its rank per line."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _safe_split_table(pattern: str) -> np.ndarray:
    """Build a lookup table of the adjacent byte pairs that always have a pre-token boundary between them.

    With `SPLIT_PATTERN`, a match always ends between an ASCII letter and an ASCII non-letter, and where
    whitespace begins. No boundaries are assumed for other patterns.
    """
    can_split = np.zeros((256, 256), bool)
    if pattern == SPLIT_PATTERN:
        is_letter = np.array([bytes([byte]).isalpha() for byte in range(128)])
        can_split[:128, :128] = np.outer(is_letter, ~is_letter)
        can_split[:, list(WHITESPACE)] = True
        can_split[
            [
                chr(code_point).encode()[-1]
                for code_point in range(0x3001)
                if chr(code_point).isspace()
            ]
        ] = False
    return can_split


class Vocabulary:
    """A byte-level BPE vocabulary, which must include all 256 single bytes. A token's id is its rank."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary must hold every single byte.")
        self._pattern = regex.compile(pattern)
        self._cuts = _safe_split_table(pattern)
        self._merge_ranks = dict(ranks)
        self._hash = PerfectHash(ranks.keys())
        self._slots = sorted(ranks.items(), key=lambda entry: self._hash.slot(entry[0]))

    def rank(self, piece: bytes) -> int | None:
        """Return the rank of `piece`, or None if it is not in the vocabulary."""
        token, rank = self._slots[self._hash.slot(piece)]
        return rank if token == piece else None

    def merge(self, piece: bytes) -> list[int]:
        """Repeatedly merge the lowest-ranked adjacent pair (leftmost on ties) and return the resulting token ids."""
        size, get_rank = len(piece), self._merge_ranks.get
        # Segments are indexed by start offset. An end of 0 marks a segment merged into its left neighbor.
        ends = list(range(1, size + 1))
        previous = list(range(-1, size))
        heap = [
            (rank, i, i + 1, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(piece[i : i + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, middle, end = heappop(heap)
            if ends[start] == middle and ends[middle] == end:
                ends[start], ends[middle], previous[end] = end, 0, start
                if (
                    start
                    and (rank := get_rank(piece[previous[start] : end])) is not None
                ):
                    heappush(heap, (rank, previous[start], start, end))
                if (
                    end < size
                    and (rank := get_rank(piece[start : ends[end]])) is not None
                ):
                    heappush(heap, (rank, start, end, ends[end]))
        return [get_rank(piece[start:end]) for start, end in enumerate(ends) if end]

    def _encode_stretch(self, span: bytes) -> bytes:
        ids = []
        for piece in map(str.encode, self._pattern.findall(span.decode())):
            rank = self.rank(piece)
            ids += self.merge(piece) if rank is None else [rank]
        return pack_ids(ids)

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache(lambda spans: list(map(self._encode_stretch, spans)))

    @cached_property
    def _tokens_by_id(self) -> pa.Array:
        tokens = {rank: token for token, rank in self._slots}
        return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        """Encode each UTF-8 text as a list of token ids."""
        content = b"".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        data = np.frombuffer(content, np.uint8)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-1] = self._cuts[data[:-1], data[1:]]
        is_boundary[text_offsets] = True
        splits = np.flatnonzero(is_boundary)
        packed = self._cache.encode(
            *dictionary_encode_slices(content, splits),
            np.searchsorted(splits, text_offsets),
        ).to_pylist()
        id_offsets = lengths_to_offsets([len(ids) // ID_BYTES for ids in packed])
        return pa.ListArray.from_arrays(
            id_offsets.astype(np.int32), np.frombuffer(b"".join(packed), "<i4")
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, or null if the list is null or contains a null or unknown id."""
        flat_ids = ids.flatten()
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens_by_id))
        )
        tokens = self._tokens_by_id.take(pc.if_else(in_range, flat_ids, None))
        token_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(lengths).astype(np.int32), tokens, mask=ids.is_null()
        )
        return pc.binary_join(token_lists, b"")


class BytePairCodec:
    """Encodes and decodes columns using a vocabulary that is built once and broadcast."""

    def __init__(
        self, spark: SparkSession, rank_file: str, pattern: str = SPLIT_PATTERN
    ):
        ship_package(spark)
        self._spark = spark
        self._vocabulary = spark.sparkContext.broadcast(
            Vocabulary(read_ranks(rank_file), pattern)
        )

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids, with no special tokens. Null or empty text yields an empty array."""
        vocabulary = self._vocabulary

        def encode(texts: list[bytes]) -> pa.Array:
            return vocabulary.value.encode(texts)

        return apply_text_udf(
            self._spark, encode, "array<int>", text, size=LOOKUP_BYTES
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes, which may not be valid UTF-8. Return null if any id is null or unknown."""
        vocabulary = self._vocabulary

        def decode(id_lists: pa.Array) -> pa.Array:
            batches = (
                id_lists[i : i + _DECODE_BATCH_ROWS]
                for i in range(0, len(id_lists), _DECODE_BATCH_ROWS)
            )
            return pa.chunked_array(
                map(vocabulary.value.decode, batches), pa.binary()
            ).combine_chunks()

        return F.arrow_udf(decode, "binary")(ids)
