"""Test suffix arrays against naive sorting and quality rules against sliding-window n-gram counts."""

import os
import random
from collections import Counter

import numpy as np

from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, prose
from tests.support import assert_rows
from tidytill.llm.repetition import (
    filter_by_quality,
    maximal_repeats,
    measure_quality,
    suffix_array,
)


def _count_words_in_repeats(words: list, ngram_size: int) -> int:
    ngrams = [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    return len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(ngram_size)
        }
    )


def test_suffix_array_and_repeat_coverage_match_brute_force():
    rng = random.Random(0)
    for _ in range(300):
        symbols = rng.choices(range(rng.randint(1, 4)), k=rng.randint(0, 40))
        suffix_starts, lcp = suffix_array(np.array(symbols, int))
        suffixes = [symbols[start:] for start in suffix_starts]
        assert suffixes == sorted(symbols[start:] for start in range(len(symbols)))
        assert lcp[:-1].tolist() == [
            len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
        ]
        spans = list(zip(*maximal_repeats(np.array(symbols, int))))
        for ngram_size in (1, 3, 8):
            covered = {
                start + i
                for start, length in spans
                if length >= ngram_size
                for i in range(length)
            }
            assert len(covered) == _count_words_in_repeats(symbols, ngram_size)


def _reference_base_metrics(text: str | None) -> tuple:
    words = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    n_symbols, n_repeated = sum(
        map("".join(words).count, "#*$%&|<>")
    ), _count_words_in_repeats(words, 3)
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_base_metrics_match_reference(spark):
    passage = prose(1, 15)
    boundary_cases = [
        prose(2, 49),
        prose(2, 50),
        passage + prose(3, 30) + passage,
        passage + prose(3, 29) + passage,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a #b\n\n \n \na #b\na #b\r\n<a> #b\na #b",
        "a a a a",
        *map(" ".join, boundary_cases),
    ]
    rows = [*enumerate(texts), (3, "One"), (None, "no id")]
    metrics_df = measure_quality(create_documents_df(spark, rows))
    assert_rows(
        metrics_df.select(metrics_df.columns[:7]),
        [(doc_id, *_reference_base_metrics(text)) for doc_id, text in rows],
    )
    assert measure_quality(create_documents_df(spark, [])).collect() == []


def test_enforces_repeat_coverage_and_longest_repeat_thresholds(spark):
    short_passage = prose(1, 30)
    long_passage = prose(2, 101)
    cases = [
        (short_passage, 140),
        (short_passage, 139),
        (long_passage, 700),
        (long_passage, 900),
    ]
    docs_df = create_documents_df(
        spark,
        enumerate(
            " ".join(passage + prose(3, gap) + passage) for passage, gap in cases
        ),
    )
    metrics = measure_quality(docs_df).orderBy("doc_id").collect()
    assert [
        (row.base_failed, row.kept, row.n_covered_words, row.longest_repeat)
        for row in metrics
    ] == [
        (False, True, 60, 30),
        (False, False, 60, 30),
        (False, False, 202, 101),
        (False, True, 202, 101),
    ]
    assert metrics[0].repeated_spans == [(0, 30), (170, 30)]
    assert_rows(filter_by_quality(docs_df), docs_df.filter("doc_id IN (0, 3)"))
