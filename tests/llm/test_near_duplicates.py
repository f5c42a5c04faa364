"""Test SuperMinHash against a reference implementation and near-duplicate groups against an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, prose
from tests.support import assert_rows, create_df
from tidytill.llm import near_duplicates
from tidytill.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tidytill.llm.superminhash import (
    FRACTION_BITS,
    choose_bands,
    draw_swap_and_fraction,
    signatures,
)
from tidytill.llm.union_find import LINKS_SCHEMA, find_roots


def _reference_signature(elements: np.ndarray, size: int) -> list[int]:
    """Compute a SuperMinHash signature from every rank of every element, without early stopping."""
    signature = [2**64 - 1] * size
    for element in elements.reshape(-1, 1):
        permutation = list(range(size))
        for rank in range(size):
            (swap_index,), (fraction,) = draw_swap_and_fraction(element, rank, size)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], (rank << FRACTION_BITS) + int(fraction)
            )
    return signature


def test_early_stopping_does_not_change_signatures():
    sets = [
        np.random.default_rng(n).integers(2**64, size=n, dtype=np.uint64)
        for n in (0, 1, 2, 9, 40, 200)
    ]
    assert signatures(sets, 16).tolist() == [
        _reference_signature(elements, 16) for elements in sets
    ]


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = np.random.default_rng(1).integers(2**64, size=(600, 40), dtype=np.uint64)
    estimates = (
        signatures(list(elements[:, :30]), 128)
        == signatures(list(elements[:, 10:]), 128)
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 128


def test_lsh_bands_depend_on_similarity_threshold():
    assert choose_bands(192, 0.85, 1e-6) == (32, 6)
    assert choose_bands(192, 0.8, 1e-6) == (38, 5)
    with pytest.raises(ValueError, match="too short"):
        choose_bands(4, 0.5, 1e-6)


def _brute_force_groups(texts: list[str | None]) -> list[tuple]:
    word_lists = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in word_lists
    ]
    groups = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= 85 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            min_group, max_group = sorted((groups[a], groups[b]))
            groups = [min_group if group == max_group else group for group in groups]
    return [(i, len(shingles[i]), group, group == i) for i, group in enumerate(groups)]


def _make_near_duplicate_texts() -> list[str | None]:
    """Generate a transitive chain, mutated variants, borderline pairs, boilerplate, exact duplicates and edge cases."""
    rng = random.Random(5)
    chain_words = prose(1, 400)
    borderline = prose(2, 104)
    boilerplate = prose(3, 80)
    variants = [prose(4, 120)]
    for i in range(120):
        variant = list(rng.choice(variants[: 1 + i // 4]))
        for word in prose(100 + i, rng.randint(1, 3)):
            variant[rng.randrange(120)] = word
        variants.append(variant)
    chain = [chain_words[start : start + 100] for start in range(0, 300, 6)]
    boilerplate_docs = [boilerplate + prose(300 + i, 20) for i in range(60)]
    texts = [
        " ".join(words)
        for words in [
            *chain,
            *variants,
            *boilerplate_docs,
            borderline,
            borderline[:89],
            borderline[16:],
        ]
    ]
    texts += [
        "Same Few words",
        "same\tfew  WORDS",
        "Été",
        "été",
        *["one of many copies of a text"] * 100,
    ]
    texts += [*EDGE_CASE_TEXTS, None, "", EDGE_CASE_TEXTS[-1] + " the end"]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "case", ["one block", "few blocks", "many blocks", "empty", "filter"]
)
def test_groups_match_brute_force(spark, together, case):
    def check(case: str) -> None:
        texts = [] if case == "empty" else _make_near_duplicate_texts()
        rows = list(enumerate(texts))
        docs_df = create_documents_df(spark, rows + rows[:5] + [(None, "no id")])
        config = SimilarityConfig(
            0.85, block_documents={"few blocks": 40, "many blocks": 12}.get(case, 1_000)
        )
        if case == "filter":
            deduped_df = drop_near_duplicates(docs_df, config)
            assert deduped_df.columns == docs_df.columns
            assert_rows(
                deduped_df.select("doc_id", "text"),
                [rows[i] for i, _, _, is_kept in _brute_force_groups(texts) if is_kept],
            )
        else:
            assert_rows(
                near_duplicate_groups(docs_df, config), _brute_force_groups(texts)
            )

    together(check)


def test_verification_cost_is_linear_with_shared_boilerplate(spark, monkeypatch):
    boilerplate = prose(3, 80)
    texts = [
        " ".join([*boilerplate, *prose(500 + pair, 25), suffix])
        for pair in range(200)
        for suffix in ("one", "two")
    ]
    original_verify = near_duplicates._verify
    candidate_counts = []

    def verify_spy(candidates_df, config):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, config)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    groups_df = near_duplicate_groups(
        create_documents_df(spark, enumerate(texts)),
        SimilarityConfig(0.85, block_documents=8),
    )
    assert_rows(groups_df, _brute_force_groups(texts))
    assert sum(candidate_counts) < 3 * len(texts)


def test_connected_components_are_merged_across_tasks(spark):
    edges = [(node + 1, node) for node in range(-5, 10) if node != 3]
    expected = [(node, -5 if node <= 3 else 4) for node in range(-4, 11) if node != 4]
    assert_rows(
        find_roots(create_df(spark, edges, LINKS_SCHEMA), links_per_task=4), expected
    )
