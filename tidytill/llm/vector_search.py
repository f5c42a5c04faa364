"""Exact top-k inner product search with FEXIPRO pruning (Li, Chan, Yiu and Mamoulis, 2017).

1. Vectors are sorted by descending norm and partitioned into blocks of bounded size. Each task searches one
   vector block for one query block.
2. All queries search the highest-norm block first. A query's k-th score there becomes its threshold, and it only
   searches further blocks whose norms are large enough to reach it. Blocks no query needs are not shuffled again.
3. Within a task, a query terminates early once the product of the norms falls below its k-th score. Until then, a
   vector is scored only if its upper bound reaches that score. The bound is the partial inner product over the
   leading singular directions plus the Cauchy-Schwarz bound on the rest.

Scores are integers, so rounding errors in the rotation never affect the results.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidytill.llm.rows import deduplicate_by_id
from tidytill.operators.ranking import rank_rows
from tidytill.operators.rows import top_per_group
from tidytill.sources.errors import InputError
from tidytill.sources.shipping import Batches, map_batches
from tidytill.sources.tables import stage

# The rotation matrix is dimensions x dimensions, so this limits its broadcast size to 128 MiB.
MAX_DIMENSIONS = 4_096

_LEADING_ENERGY = 0.85
_PAIRS_PER_STEP = 2**19
_CELLS_PER_PRODUCT = 2**20
_LENGTH_MARKS = 256
_ROUNDING_TOLERANCE = 1e-9
_NO_SCORE = -np.iinfo(np.int64).max


class _Block(NamedTuple):
    """Vectors sorted by descending norm. The inner product of two `summaries` upper-bounds that of their vectors.

    `floors` holds each query's score threshold, below which candidates are pruned.
    """

    ids: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray
    summaries: np.ndarray
    floors: np.ndarray


def quantize(embedding: str, scale: int) -> Column:
    """Return floor(scale * x) for each component, or null if the embedding or a component is null, NaN or infinite."""
    is_finite = F.forall(embedding, lambda x: F.abs(x) < math.inf)
    return F.when(
        is_finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    )


def _to_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    matrix[np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _right_singular_vectors(
    vectors: DataFrame, dimensions: int
) -> tuple[np.ndarray, int]:
    """Return the right singular vectors as columns by descending singular value, and how many capture most energy."""

    def compute_gram(batches: Batches) -> Batches:
        partial_gram = np.zeros((dimensions, dimensions))
        for batch in batches:
            matrix = _to_matrix(batch["vector"], dimensions).astype(float)
            partial_gram += matrix.T @ matrix
        yield pa.record_batch(
            {"cell": np.arange(partial_gram.size), "value": partial_gram.ravel()}
        )

    cells = (
        map_batches(vectors, compute_gram, "cell long, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
    )
    gram = (
        cells.toArrow()
        .sort_by("cell")["value"]
        .to_numpy()
        .reshape(dimensions, dimensions)
    )
    basis, energies, _ = np.linalg.svd(gram, hermitian=True)
    return (
        basis,
        int(np.searchsorted(np.cumsum(energies), _LEADING_ENERGY * energies.sum())) + 1,
    )


def _build_block(table: pa.Table, basis: np.ndarray, n_leading: int) -> _Block:
    ids = table["vec_id"].to_numpy()
    vectors = _to_matrix(table["vector"].combine_chunks(), len(basis))
    rotated = vectors @ basis
    norms = np.linalg.norm(rotated, axis=1)
    residuals = np.linalg.norm(rotated[:, n_leading:], axis=1)
    summaries = np.column_stack(
        [rotated[:, :n_leading], residuals, norms * math.sqrt(_ROUNDING_TOLERANCE)]
    )
    thresholds = (
        table["floor"].to_numpy()
        if "floor" in table.column_names
        else np.full(len(ids), _NO_SCORE)
    )
    order = np.lexsort((ids, -norms))
    return _Block(
        ids[order],
        vectors[order],
        norms[order] * (1 + _ROUNDING_TOLERANCE),
        summaries[order],
        thresholds[order],
    )


def _exact_scores(
    queries: _Block, block: _Block, askers: np.ndarray, found: np.ndarray
) -> np.ndarray:
    n_chunks = len(askers) * queries.vectors.shape[1] // _CELLS_PER_PRODUCT + 1
    pairs = zip(np.array_split(askers, n_chunks), np.array_split(found, n_chunks))
    return np.concatenate(
        [np.einsum("ij,ij->i", queries.vectors[a], block.vectors[b]) for a, b in pairs]
    )


def _search_block(
    queries: _Block, block: _Block, k: int, skip_own_id: bool
) -> pa.Table:
    best_scores = np.full((len(queries.ids), k), _NO_SCORE)
    best_ids = np.zeros_like(best_scores)
    start = 0
    while start < len(block.ids):
        thresholds = np.maximum(best_scores[:, -1], queries.floors)
        active = np.flatnonzero(queries.lengths * block.lengths[start] >= thresholds)
        if not len(active):
            break
        # Start with small steps, because nothing can be pruned until the queries have score thresholds.
        stop = start + max(min(start + k, _PAIRS_PER_STEP // len(active)), 1)
        rows, columns = np.nonzero(
            queries.summaries[active] @ block.summaries[start:stop].T
            >= thresholds[active, None]
        )
        query_idx = active[rows]
        vector_idx = columns + start
        start = stop
        scores = _exact_scores(queries, block, query_idx, vector_idx)
        eligible = (scores >= thresholds[query_idx]) & ~(
            skip_own_id & (queries.ids[query_idx] == block.ids[vector_idx])
        )

        changed = np.unique(query_idx[eligible])
        query_idx = np.concatenate([np.repeat(changed, k), query_idx[eligible]])
        scores = np.concatenate([best_scores[changed].ravel(), scores[eligible]])
        ids = np.concatenate(
            [best_ids[changed].ravel(), block.ids[vector_idx[eligible]]]
        )
        order = np.lexsort((ids, -scores, query_idx))
        top_k = order[
            np.searchsorted(query_idx[order], changed)[:, None] + np.arange(k)
        ]
        best_scores[changed], best_ids[changed] = scores[top_k], ids[top_k]
    filled = np.nonzero(best_scores != _NO_SCORE)
    return pa.table(
        {
            "query_id": queries.ids[filled[0]],
            "vec_id": best_ids[filled],
            "score": best_scores[filled],
        }
    )


def _materialize_valid_vectors(df: DataFrame) -> tuple[DataFrame, int, int, float]:
    """Materialize valid, deduplicated vectors with their norm as `length`. Return (df, count, max size, max norm)."""
    df = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    df = deduplicate_by_id(df.filter("forall(vector, x -> x IS NOT NULL)"), "vec_id")
    df = stage(
        df.selectExpr(
            "*",
            "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x)) AS length",
        )
    )
    count, dimensions, max_norm = df.selectExpr(
        "count(*)", "max(size(vector))", "max(length)"
    ).first()
    return df, count, dimensions or 1, max_norm or 0.0


def _partition_by_norm(vectors: DataFrame, block_rows: int) -> DataFrame:
    """Assign `vector_block` by descending norm and materialize the result. Equal norms may span multiple blocks."""
    ranked = rank_rows(vectors, [F.desc("length"), "vec_id"], "number")
    return stage(
        ranked.selectExpr(
            *vectors.columns, f"int((number - 1) DIV {block_rows}) AS vector_block"
        )
    )


def _open_queries(
    queries: DataFrame, found: DataFrame, k: int, vectors: DataFrame, blocks: int
) -> DataFrame:
    """Return the queries still pending given the block 0 results in `found`, with their `floor` and `last_block`.

    Maximum norms are collected for at most `_LENGTH_MARKS` evenly spaced blocks. A query stops before the first
    sampled block whose norm is too small to reach its score threshold (`floor`).
    """
    step = math.ceil(blocks / _LENGTH_MARKS)
    sampled_blocks = (
        vectors.filter(F.col("vector_block") % step == 0)
        .groupBy("vector_block")
        .max("length")
    )
    max_norms = F.lit(
        [norm * (1 + _ROUNDING_TOLERANCE) for _, norm in sampled_blocks.collect()]
    )
    thresholds = found.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.when(F.count("*") == k, F.min("score")).alias("floor")
    )
    n_eligible_samples = F.size(
        F.filter(
            max_norms, lambda max_norm: max_norm * F.col("length") >= F.col("floor")
        )
    )
    return (
        queries.join(thresholds, "vec_id", "left")
        .withColumn("floor", F.coalesce("floor", F.lit(_NO_SCORE)))
        .withColumn("last_block", F.least(n_eligible_samples * step, F.lit(blocks)) - 1)
        .filter("last_block > 0")
    )


def _build_tiles(queries: DataFrame, vectors: DataFrame, n_query_blocks: int):
    """Hash-partition the queries for each `vector_block` into blocks and cogroup each with the matching vectors."""
    bucketed = queries.withColumn(
        "query_block", F.pmod(F.hash("vec_id"), F.lit(n_query_blocks))
    )
    replicated = vectors.withColumn(
        "query_block", F.explode(F.sequence(F.lit(0), F.lit(n_query_blocks - 1)))
    )
    return bucketed.groupBy("query_block", "vector_block").cogroup(
        replicated.groupBy("query_block", "vector_block")
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    skip_own_id: bool = False,
    block_cells: int = 2**20,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for up to k vectors with the highest inner product per query.

    Both inputs need a `vec_id` and an integer `vector`; see `quantize`. Ties are broken by the smaller id.
    `skip_own_id` excludes the vector with the same id as the query. Vectors that are null or contain nulls
    are dropped, and shorter vectors are zero-padded. Null and duplicate ids are handled by
    `deduplicate_by_id`, other columns are ignored, and empty input produces an empty result. Each block holds
    about `block_cells` components; larger blocks use more memory but shuffle less data.
    """
    queries, n_queries, query_dimensions, max_query_norm = _materialize_valid_vectors(
        queries
    )
    vectors, n_vectors, vector_dimensions, max_vector_norm = _materialize_valid_vectors(
        vectors
    )
    dimensions = max(query_dimensions, vector_dimensions)
    if (
        dimensions > MAX_DIMENSIONS
        or max_query_norm * max_vector_norm * (1 + _ROUNDING_TOLERANCE) >= -_NO_SCORE
    ):
        raise InputError(
            f"vectors must have at most {MAX_DIMENSIONS} dimensions, and scores must fit in 64 bits"
        )
    rotation = vectors.sparkSession.sparkContext.broadcast(
        _right_singular_vectors(vectors, dimensions)
    )
    block_rows = max(block_cells // dimensions, 1)

    def search_tile(query_rows: pa.Table, vector_rows: pa.Table) -> pa.Table:
        return _search_block(
            _build_block(query_rows, *rotation.value),
            _build_block(vector_rows, *rotation.value),
            k,
            skip_own_id,
        )

    def search(
        block_queries: DataFrame, query_count: int, candidates: DataFrame
    ) -> DataFrame:
        tiles = _build_tiles(block_queries, candidates, query_count // block_rows + 1)
        return tiles.applyInArrow(search_tile, "query_id long, vec_id long, score long")

    n_blocks = math.ceil(n_vectors / block_rows)
    vectors = _partition_by_norm(vectors, block_rows)
    matches = search(
        queries.withColumn("vector_block", F.lit(0)),
        n_queries,
        vectors.filter("vector_block = 0"),
    )
    if n_blocks > 1:
        matches = stage(matches)
        pending = stage(_open_queries(queries, matches, k, vectors, n_blocks))
        n_pending, max_block = pending.selectExpr(
            "count(*)", "coalesce(max(last_block), 0)"
        ).first()
        block_queries = pending.withColumn(
            "vector_block", F.explode(F.sequence(F.lit(1), "last_block"))
        )
        matches = matches.union(
            search(
                block_queries,
                n_pending,
                vectors.filter(F.col("vector_block").between(1, max_block)),
            )
        )
    ranked = top_per_group(
        matches, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")
