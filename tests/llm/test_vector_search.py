"""Tests that compare the pruned vector search with brute-force scoring of all pairs."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows, evaluate, create_df
from tidytill.llm import vector_search
from tidytill.llm.vector_search import quantize, top_inner_products
from tidytill.sources.errors import InputError

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def _make_skewed_vectors(num_vectors: int) -> list[list[int]]:
    rng = np.random.default_rng(0)
    return (
        (
            rng.normal(size=(num_vectors, 12))
            * rng.lognormal(3, 1, (num_vectors, 1))
            / np.arange(1, 13)
        )
        .astype(int)
        .tolist()
    )


CASES = {
    "uneven": _make_skewed_vectors(300),
    "ties": [[2, 1]] * 40
    + [[0, 0], [1, 2], [-2, -1], [], [3], [1, 1, 1]] * 5
    + [None, [1, None]],
    "few": [[1, 0], [-5, 2], [2**30, 2**30 + 1]],
    "none": [],
}


@pytest.mark.parametrize("case", CASES)
def test_top_inner_products_match_brute_force(spark, together, case):
    def check(case: str) -> None:
        rows = list(enumerate(CASES[case]))
        valid_rows = [
            (vec_id, vector)
            for vec_id, vector in rows
            if vector is not None and None not in vector
        ]
        expected = []
        for query_id, query in valid_rows:
            scores = [
                (-sum(a * b for a, b in zip(query, vector)), vec_id)
                for vec_id, vector in valid_rows
                if vec_id != query_id
            ]
            expected += [
                (query_id, rank, vec_id, -score)
                for rank, (score, vec_id) in enumerate(sorted(scores)[:5], 1)
            ]
        vectors_df = with_conflicting_columns(
            create_df(spark, rows + rows[:2] + [(None, [9, 9])], VECTORS_SCHEMA)
        )
        assert_rows(
            top_inner_products(
                vectors_df, vectors_df, 5, skip_own_id=True, block_cells=1_000
            ),
            expected,
        )

    together(check)


def test_score_bounds_prune_most_candidates(monkeypatch):
    vectors = _make_skewed_vectors(4_000)
    scored_counts = []
    table = pa.table({"vec_id": range(len(vectors)), "vector": vectors})
    svd_basis = np.linalg.svd(vectors, full_matrices=False).Vh.T
    original_exact_scores = vector_search._exact_scores
    monkeypatch.setattr(
        vector_search,
        "_exact_scores",
        lambda *args: scored_counts.append(len(args[-1]))
        or original_exact_scores(*args),
    )
    queries, block = (
        vector_search._build_block(rows, svd_basis, 4) for rows in (table[:50], table)
    )
    assert len(vector_search._search_block(queries, block, 5, skip_own_id=False)) == 250
    assert sum(scored_counts) < 0.02 * 50 * len(vectors)


@pytest.mark.parametrize(
    "marks, last_blocks", [(256, [(2, 1), (3, 9)]), (4, [(1, 2), (2, 2), (3, 9)])]
)
def test_prunes_blocks_by_vector_norm(
    spark, as_if_large, monkeypatch, marks, last_blocks
):
    high_norm_vectors = [[100 + i, 0] for i in range(10)]
    medium_norm_vectors = [[50, 50]] * 10
    vectors = (
        [[1, 1]] * 79
        + [[-1, -1]]
        + medium_norm_vectors
        + high_norm_vectors[2:]
        + [[90, 50]] * 2
    )
    queries_df = create_df(
        spark, [(1, [1, 0]), (2, [0, 1]), (3, [-1, -1])], VECTORS_SCHEMA
    )
    original_open_queries = vector_search._open_queries
    open_query_dfs = []
    monkeypatch.setattr(vector_search, "_LENGTH_MARKS", marks)
    monkeypatch.setattr(
        vector_search,
        "_open_queries",
        lambda *args: open_query_dfs.append(original_open_queries(*args))
        or open_query_dfs[0],
    )
    result_df = top_inner_products(
        queries_df,
        create_df(spark, enumerate(vectors), VECTORS_SCHEMA),
        2,
        block_cells=20,
    )
    expected = [
        (1, 1, 97, 109),
        (1, 2, 96, 108),
        (2, 1, 80, 50),
        (2, 2, 81, 50),
        (3, 1, 79, 2),
        (3, 2, 0, -2),
    ]
    assert_rows(result_df, expected)
    assert_rows(open_query_dfs[0].select("vec_id", "last_block"), last_blocks)


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    embeddings = [[0.5, -0.001], [], None, [1.0, None], [float("nan")], [float("-inf")]]
    expected = [[128, -1], [], None, None, None, None]
    assert (
        evaluate(
            spark, lambda column: quantize(column, 256), embeddings, "array<float>"
        )
        == expected
    )


def test_raises_if_scores_would_overflow(spark):
    vectors_df = create_df(spark, [(1, [2**40])], VECTORS_SCHEMA)
    with pytest.raises(InputError, match="64 bits"):
        top_inner_products(vectors_df, vectors_df, 1)
