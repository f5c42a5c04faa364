"""Pairwise item co-occurrence counts, computed as the upper triangle of a sparse matrix product."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ITEMS_PER_CHUNK = 512

_PAIRS_IN_MEMORY = 1_000_000


def _pieces(itemsets: DataFrame, items_col: str, items_per_chunk: int) -> DataFrame:
    """Split each itemset's pair generation into chunks and repartition them across all cores.

    A chunk is a suffix (`tail`) of an itemset. It covers the pairs starting at its first `items_per_chunk` items.
    """
    starts = F.explode(
        F.sequence(F.lit(1), F.size(items_col) - 1, F.lit(items_per_chunk))
    )
    suffixes = (
        itemsets.filter(F.size(items_col) > 1)
        .withColumn("start", starts)
        .select(F.slice(items_col, F.col("start"), F.size(items_col)).alias("tail"))
    )
    return suffixes.repartition(itemsets.sparkSession.sparkContext.defaultParallelism)


def count_cooccurrences(
    itemsets: DataFrame, items_col: str, items_per_chunk: int = ITEMS_PER_CHUNK
) -> DataFrame:
    """Return pair counts (item_a, item_b, together) with item_a < item_b, from ascending arrays of distinct longs.

    A self-join would produce a row for every pair in every itemset, which is too expensive for large itemsets.
    Instead, each task processes thousands of itemsets per batch and counts co-occurrences one item at a time,
    so each pair is emitted once per batch, pre-aggregated. Very large itemsets are split across tasks.
    """
    pairs_in_memory = _PAIRS_IN_MEMORY

    # Both functions are nested so that they are pickled by value and executors do not need this package installed.
    def count_pairs_by_item(suffixes: pa.ListArray) -> Iterator[np.ndarray]:
        """Yield a three-row array per item: the item, the larger items it co-occurs with, and their counts."""
        items = suffixes.flatten().to_numpy()
        sizes = suffixes.value_lengths().to_numpy()
        num_following = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(items)) - 1
        anchor_indices = np.flatnonzero(
            np.repeat(sizes, sizes) - num_following <= items_per_chunk
        )
        sorted_indices = anchor_indices[np.argsort(items[anchor_indices])]
        anchors, starts = np.unique(items[sorted_indices], return_index=True)
        for anchor, indices in zip(anchors, np.split(sorted_indices, starts[1:])):
            lengths = num_following[indices]
            paired_indices = np.repeat(
                indices + 1 - (np.cumsum(lengths) - lengths), lengths
            ) + np.arange(lengths.sum())
            paired_items, counts = np.unique(items[paired_indices], return_counts=True)
            yield np.stack([np.full(len(paired_items), anchor), paired_items, counts])

    def count_partition_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        columns = ["item_a", "item_b", "together"]
        buffer = []
        num_buffered = 0
        for batch in batches:
            for pairs in count_pairs_by_item(batch.column("tail")):
                buffer.append(pairs)
                num_buffered += pairs.shape[1]
                if num_buffered >= pairs_in_memory:
                    yield pa.record_batch(list(np.hstack(buffer)), names=columns)
                    buffer, num_buffered = [], 0
        if buffer:
            yield pa.record_batch(list(np.hstack(buffer)), names=columns)

    return (
        _pieces(itemsets, items_col, items_per_chunk)
        .mapInArrow(count_partition_pairs, "item_a long, item_b long, together long")
        .groupBy("item_a", "item_b")
        .agg(F.expr("sum(together) AS together"))
    )
