"""Tests for maximal segments (against a brute-force reference) and toxicity scoring (using synthetic insults)."""

import random
from itertools import accumulate

from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, prose
from tests.support import create_df
from tidytill.llm.toxicity import maximal_segments, score_toxicity, train_toxicity_model

LABELS_SCHEMA = "doc_id long, toxic int"


def _reference_maximal_segments(scores: list[int], start: int, end: int) -> list[tuple]:
    """Find the shortest maximum-sum segment by brute force, then recurse on both sides of it."""
    segments = [
        (sum(scores[i:j]), i - j, i, j)
        for i in range(start, end)
        for j in range(i + 1, end + 1)
    ]
    best_score, _, best_start, best_end = max(segments, default=(0, 0, 0, 0))
    if best_score <= 0:
        return []
    return [
        *_reference_maximal_segments(scores, start, best_start),
        (best_start, best_end - 1, best_score),
        *_reference_maximal_segments(scores, best_end, end),
    ]


def test_maximal_segments_match_brute_force():
    rng = random.Random(0)
    for _ in range(500):
        scores = [rng.randint(-5, 4) for _ in range(rng.randint(0, 25))]
        prefix_sums = list(accumulate(scores, initial=0))
        positive_steps = [
            (i, prefix_sums[i], prefix_sums[i + 1])
            for i, score in enumerate(scores)
            if score > 0
        ]
        assert maximal_segments(positive_steps) == _reference_maximal_segments(
            scores, 0, len(scores)
        )


def test_detects_toxic_passages_at_any_offset_without_false_positives(spark):
    rng = random.Random(1)
    neutral_words = prose(1, 60)
    cooccurring_text = " ".join(prose(2, 30))

    def make_text(n_words: int) -> str:
        return " ".join(rng.choices(neutral_words, k=n_words))

    examples = [(make_text(60), 0) for _ in range(300)] + [
        (f"{make_text(30)} zorg grawlix {make_text(30)}", 1) for _ in range(60)
    ]
    examples += [(f"{cooccurring_text} zorg", 1)] * 100 + [(None, 0), ("zorg", None)]
    labels_df = create_df(
        spark,
        [(doc_id, toxic) for doc_id, (_, toxic) in enumerate(examples)]
        + [(0, 0), (None, 1)],
        LABELS_SCHEMA,
    )
    model = train_toxicity_model(
        create_documents_df(spark, enumerate(text for text, _ in examples)), labels_df
    )

    long_text = f"Ça été {make_text(200)} Zorg, grawlix! {make_text(20_000)} «GRAWLIX» {neutral_words[0]} zorg."
    clean_texts = [*EDGE_CASE_TEXTS, make_text(20_000), cooccurring_text]
    rows = [
        (-1, long_text),
        (-2, "you grawlixes"),
        (None, "zorg"),
        (None, "zorg"),
        *enumerate(clean_texts),
    ]
    scored_rows = score_toxicity(create_documents_df(spark, rows), model).collect()
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        is_toxic = row.doc_id in (-1, -2, None)
        assert (
            0 <= row.score <= 1 and (row.score >= 0.3) == bool(row.passages) == is_toxic
        ), row
    passages = next(row.passages for row in scored_rows if row.doc_id == -1)
    passage_texts = [
        long_text[passage.start : passage.start + passage.length]
        for passage in passages
    ]
    assert passage_texts == ["Zorg, grawlix", f"«GRAWLIX» {neutral_words[0]} zorg"]


def test_model_trained_without_labels_scores_zero(spark):
    model = train_toxicity_model(
        create_documents_df(spark, []), create_df(spark, [], LABELS_SCHEMA)
    )
    assert score_toxicity(
        create_documents_df(spark, [(1, "zorg")]), model
    ).collect() == [(1, 0.0, [])]
    assert score_toxicity(create_documents_df(spark, []), model).collect() == []
