"""Pack documents into training sequences by minimum bin slack (Gupta and Ho, 1999; Fleszar and Hindi, 2002).

Packing shuffles only chunk metadata. Chunks are hash-partitioned into pools of bounded size with the same length
distribution, and each pool is packed independently. The overhead is about one partially filled sequence per pool.
"""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidytill.llm.rows import deduplicate_by_id
from tidytill.llm.tokenizing import ID_BYTES, encode_documents
from tidytill.sources.shipping import ship_package
from tidytill.sources.tables import stage

_PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]


def best_subset_sum(
    length_counts: Iterable[tuple[int, int]], capacity: int
) -> list[int]:
    """Select lengths from (length, available count) pairs to maximize their sum without exceeding `capacity`.

    Uses a bitset in which bit `s` is set if some subset sums to `s`. The search stops at the first exact fit,
    so earlier entries in `length_counts` are preferred.
    """
    reachable, capacity_mask = 1, (2 << capacity) - 1
    steps = []
    for length, available in length_counts:
        for _ in range(available):
            next_reachable = (reachable | reachable << length) & capacity_mask
            if next_reachable == reachable:
                break
            steps.append((length, reachable))
            reachable = next_reachable
        if reachable >> capacity:
            break
    selected, total = [], reachable.bit_length() - 1
    for length, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected.append(length)
            total -= length
    return selected


def pack_bins(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield the item indices in each bin. Lengths must be between 1 and `capacity`.

    Each bin gets the longest remaining item plus the best-fitting subset of the rest. Longer items are preferred,
    saving short ones to fill later gaps. Each packing pattern is reused while enough items remain.
    """
    pending: dict[int, list[int]] = {}
    for index in reversed(range(len(lengths))):
        pending.setdefault(lengths[index], []).append(index)
    remaining_lengths = sorted(pending)
    while remaining_lengths:
        longest = remaining_lengths[-1]
        candidate_lengths = reversed(
            remaining_lengths[: bisect_right(remaining_lengths, capacity - longest)]
        )
        length_counts = (
            (length, len(pending[length]) - (length == longest))
            for length in candidate_lengths
        )
        pattern = [longest, *best_subset_sum(length_counts, capacity - longest)]
        pattern_counts = Counter(pattern)
        for _ in range(
            min(
                len(pending[length]) // count
                for length, count in pattern_counts.items()
            )
        ):
            yield [pending[length].pop() for length in pattern]
        for length in pattern_counts:
            if not pending[length]:
                remaining_lengths.remove(length)


def chunk_documents(
    documents: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into chunks if it exceeds `capacity` tokens.

    Returns (doc_id, piece, start, length, ids_crc32, ids). A null or empty text produces one chunk containing
    only `end_id`. Null and duplicate document ids are handled by `deduplicate_by_id`, and other columns are ignored.
    """
    encoded = encode_documents(
        deduplicate_by_id(documents.select("doc_id", "text"), "doc_id"),
        tokenizer_file,
        end_id,
    )
    chunk_bytes = capacity * ID_BYTES
    chunks_expr = f"transform(sequence(1, length(ids), {chunk_bytes}), first -> substring(ids, first, {chunk_bytes}))"
    return encoded.selectExpr(
        "doc_id", f"posexplode({chunks_expr}) AS (piece, ids)"
    ).selectExpr(
        "doc_id",
        "piece",
        f"piece * {capacity}L AS start",
        f"length(ids) DIV {ID_BYTES} AS length",
        "crc32(ids) AS ids_crc32",
        "ids",
    )


def pack_pieces(
    chunks: DataFrame, capacity: int, pool_pieces: int = 25_000
) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each chunk from `chunk_documents`, dropping the `ids` column.

    Sequences have no gaps and hold at most `capacity` tokens. Chunks of equal length are assigned in
    (doc_id, piece) order, so the result does not depend on partitioning. Empty input returns no rows.
    """
    ship_package(chunks.sparkSession)
    chunks = stage(chunks.select(*_PIECE_COLUMNS))
    n_pools = max(math.ceil(chunks.count() / pool_pieces), 1)

    def pack_pool(key: tuple, pool: pa.Table) -> pa.Table:
        pool = pool.select(_PIECE_COLUMNS).sort_by(
            [("doc_id", "ascending"), ("piece", "ascending")]
        )
        lengths = pool["length"].to_pylist()
        pool_id = key[0].as_py()
        sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
        for bin_id, indices in enumerate(pack_bins(lengths, capacity)):
            offset = 0
            for index in indices:
                sequence_ids[index], offsets[index] = bin_id * n_pools + pool_id, offset
                offset += lengths[index]
        return pool.append_column("sequence_id", [sequence_ids]).append_column(
            "offset", [offsets]
        )

    output_schema = chunks.selectExpr(
        "*", "0L AS sequence_id", "0L AS offset"
    ).schema.toNullable()
    pooled = chunks.withColumn(
        "pool", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_pools))
    )
    return pooled.groupBy("pool").applyInArrow(pack_pool, output_schema)


def assemble_sequences(assignments: DataFrame, chunks: DataFrame) -> DataFrame:
    """Build training sequences as (sequence_id, ids, doc_ids, offsets), where `offsets` holds each chunk's start."""
    joined = assignments.join(
        chunks.select("doc_id", "piece", "ids"), ["doc_id", "piece"]
    )
    parts = joined.groupBy("sequence_id").agg(
        F.expr("array_sort(collect_list(struct(offset, doc_id, ids))) AS parts")
    )
    return parts.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, binary(''), (joined, part) -> concat(joined, part)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )
