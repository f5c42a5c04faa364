"""Detect toxic passages and documents using maximal scoring segment search.

1. A token's score is its toxic-versus-clean log-odds under a Dirichlet prior (Monroe, Colaresi
   and Quinn, 2008), minus a small drift so that ordinary text scores below zero.
2. One linear scan finds all maximal scoring segments of a text (Ruzzo and Tompa, 1999).
3. Clean text of n tokens has about K * n * exp(-lambda * S) segments that score S or more (Karlin and
   Altschul, 1990). This E-value measures a segment's significance, adjusted for text length.
4. A document's evidence aggregates its segments' negative log E-values. Platt scaling maps it to a probability.

K, lambda and the Platt scaling parameters are fitted on out-of-fold scores of labelled documents.
"""

import math
import string
from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidytill.llm.rows import with_flag, semi_join_ids
from tidytill.llm.superminhash import band_keys, shingle_sets
from tidytill.llm.tasks import chunks, map_texts, apply_text_udf, utf8
from tidytill.llm.words import WHITESPACE, TokenizedTexts, run_start_mask, split_words
from tidytill.sources.shipping import Batches
from tidytill.sources.tables import checkpoint, stage

_SEPARATORS = WHITESPACE + string.punctuation.encode()
_OTHER_PUNCTUATION = "¡¿«»‹›‘’‚“”„–—…·、。！，？\u00a0"
_STEM_CHARS = 5
_FOLDS = 4
_COUNT_COLUMNS = [
    f"{label}_{fold}" for label in ("clean", "toxic") for fold in range(_FOLDS)
]
_SCAN_SCHEMA = (
    "n_tokens long, segments array<struct<start: long, length: long, score: double>>"
)


class Lexicon(NamedTuple):
    """Discriminative words and stems. Row `f` of `log_odds` holds out fold `f`, and the last row uses all folds."""

    terms: pa.Array
    log_odds: np.ndarray
    drift: float


class ToxicityModel(NamedTuple):
    """A lexicon, K (`rate`) and lambda (`decay`) for segments in clean text, and the Platt scaling parameters."""

    lexicon: Lexicon
    rate: float
    decay: float
    intercept: float
    slope: float


def maximal_segments(
    positive_steps: Iterable[tuple[int, float, float]],
) -> list[tuple[int, int, float]]:
    """Return (first position, last position, score) for all maximal scoring segments, in linear time.

    `positive_steps` lists each position with a positive score, along with the running total before and after it.
    """
    # Each candidate links to the nearest earlier one with a lower starting total, which avoids rescanning.
    candidates: list[tuple[int, int, float, float, int]] = []
    for last, low, high in positive_steps:
        first, prev_index = last, len(candidates) - 1
        while True:
            while prev_index >= 0 and candidates[prev_index][2] >= low:
                prev_index = candidates[prev_index][4]
            if prev_index < 0 or candidates[prev_index][3] >= high:
                break
            first, _, low, _, back_pointer = candidates[prev_index]
            del candidates[prev_index:]
            prev_index = back_pointer
        candidates.append((first, last, low, high, prev_index))
    return [(first, last, high - low) for first, last, low, high, _ in candidates]


def _tokenize(texts: list[bytes]) -> tuple[TokenizedTexts, pa.Array]:
    """Split texts into words and return them with the normalized, lowercase token for each vocabulary entry."""
    words = split_words(texts, _SEPARATORS)
    return words, pc.utf8_trim(
        pc.utf8_lower(words.vocabulary.cast(pa.string())), _OTHER_PUNCTUATION
    )


def _count_document_frequencies(batches: Batches) -> Batches:
    """Yield each token's document frequency by class and fold, one batch per chunk."""
    for chunk in (batch[rows] for batch in batches for rows in chunks(batch["text"])):
        words, tokens = _tokenize(chunk["text"].to_pylist())
        tokens = tokens.dictionary_encode()
        token_doc_keys = np.sort(
            tokens.indices.to_numpy().astype(np.int64)[words.codes] * len(chunk)
            + words.owners()
        )
        codes, doc_indices = np.divmod(
            token_doc_keys[run_start_mask(token_doc_keys)], len(chunk)
        )
        size = len(tokens.dictionary)
        counts = np.bincount(
            chunk["tally"].to_numpy()[doc_indices] * size + codes,
            minlength=len(_COUNT_COLUMNS) * size,
        )
        yield pa.record_batch(
            [tokens.dictionary, *counts.reshape(len(_COUNT_COLUMNS), size)],
            ["term", *_COUNT_COLUMNS],
        )


def _deduplicated_ids(labelled: DataFrame, bands: int = 8) -> DataFrame:
    """Return ids of documents with no earlier near-duplicate, so a repeated insult cannot skew its words' log-odds."""

    def compute_band_keys(texts: list[bytes]) -> list[np.ndarray]:
        return list(band_keys(shingle_sets(texts, 3), bands, 3))

    keyed = labelled.withColumn(
        "keys",
        apply_text_udf(labelled.sparkSession, compute_band_keys, "array<long>", "text"),
    )
    bucket_entries = keyed.select(
        "doc_id", "toxic", F.explode_outer("keys").alias("key")
    )
    first_per_bucket = bucket_entries.groupBy("toxic", "key").agg(
        F.min("doc_id").alias("doc_id")
    )
    return (
        first_per_bucket.groupBy("doc_id")
        .count()
        .filter(F.col("count") >= bands)
        .select("doc_id")
    )


def _log_odds(
    toxic: str, clean: str, toxic_fraction: float, prior: float, min_deviance: float
) -> Column:
    """Return a term's log-odds, or 0 if it is not significant under a likelihood-ratio test.

    The prior's pseudo-count is split in proportion to class size, which shrinks the estimate towards 0.
    """
    classes = [(f"({toxic})", toxic_fraction), (f"({clean})", 1 - toxic_fraction)]
    deviance = " + ".join(
        f"IF({n} = 0, 0, 2 * {n} * ln({n} / (({toxic} + {clean}) * {p}D)))"
        for n, p in classes
    )
    log_odds = " - ".join(f"ln({n} / {p}D + {prior}D)" for n, p in classes)
    return F.expr(f"IF({deviance} >= {min_deviance}D, {log_odds}, 0)")


def _learn_lexicon(
    labelled: DataFrame, prior: float, drift: float, max_terms: int
) -> Lexicon:
    deduplicated = semi_join_ids(labelled, _deduplicated_ids(labelled), "doc_id")
    texts = deduplicated.select(
        utf8("text").alias("text"),
        (F.col("toxic") * _FOLDS + F.col("fold")).alias("tally"),
    )
    sums = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    schema = ", ".join(["term string", *(f"{name} long" for name in _COUNT_COLUMNS)])
    words = stage(
        map_texts(texts, _count_document_frequencies, schema).groupBy("term").agg(*sums)
    )
    stems = words.groupBy(
        F.concat(F.substring("term", 1, _STEM_CHARS), F.lit("-")).alias("term")
    ).agg(*sums)

    def sum_folds(label: str, held_out_fold: int = _FOLDS) -> str:
        return " + ".join(
            f"{label}_{fold}" for fold in range(_FOLDS) if fold != held_out_fold
        )

    n_words, toxic, clean = words.selectExpr(
        "count(*)", f"sum({sum_folds('toxic')})", f"sum({sum_folds('clean')})"
    ).first()
    toxic_fraction = ((toxic or 0) + 1) / ((toxic or 0) + (clean or 0) + 2)
    # At this threshold, fewer than one false positive is expected across the vocabulary.
    min_deviance = 2 * math.log(n_words + 2)
    fold_log_odds = [
        _log_odds(
            sum_folds("toxic", fold),
            sum_folds("clean", fold),
            toxic_fraction,
            prior,
            min_deviance,
        )
        for fold in range(_FOLDS + 1)
    ]
    scored = words.unionByName(stems).select(
        "term", F.array(*fold_log_odds).alias("log_odds")
    )
    significant = scored.filter("exists(log_odds, x -> x != 0)").orderBy(
        F.abs(F.col("log_odds")[_FOLDS]).desc(), "term"
    )
    terms, log_odds = (
        column.combine_chunks()
        for column in significant.limit(max_terms).toArrow().columns
    )
    return Lexicon(
        terms, log_odds.flatten().to_numpy().reshape(-1, _FOLDS + 1).T, drift
    )


def _to_char_spans(
    text: bytes, byte_spans: Iterable[tuple[int, int, float]]
) -> list[tuple[int, int, float]]:
    """Convert ascending (start, end, score) byte spans to (start, length, score) character spans."""
    char_spans, bytes_read, characters_read = [], 0, 0
    for start, end, score in byte_spans:
        char_start = characters_read + len(text[bytes_read:start].decode())
        length = len(text[start:end].decode())
        char_spans.append((char_start, length, score))
        bytes_read = end
        characters_read = char_start + length
    return char_spans


def _scan_texts(
    texts: list[bytes], folds: list[bytes], lexicon: Lexicon
) -> list[tuple]:
    words, tokens = _tokenize(texts)
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(tokens, 0, _STEM_CHARS), "-", ""
    )
    term_ids = (
        pc.index_in(pa.concat_arrays([tokens, stems]), lexicon.terms)
        .fill_null(-1)
        .to_numpy()
    )
    log_odds = np.pad(lexicon.log_odds, [(0, 0), (0, 1)])
    token_folds = np.array([int(fold) for fold in folds])[words.owners()]
    word_scores, stem_scores = (
        log_odds[token_folds, ids[words.codes]]
        for ids in term_ids.reshape(2, len(tokens))
    )
    all_scores = np.where(word_scores != 0, word_scores, stem_scores) - lexicon.drift
    scans = []
    for text, offset, (start, end) in zip(
        texts, words.origins, pairwise(words.bounds.tolist())
    ):
        scores = all_scores[start:end]
        positive = np.flatnonzero(scores > 0)
        totals = np.cumsum(scores)[positive]
        segments = maximal_segments(
            zip(
                (start + positive).tolist(),
                (totals - scores[positive]).tolist(),
                totals.tolist(),
            )
        )
        spans = (
            (words.byte_starts[a] - offset, words.byte_ends[b] - offset, score)
            for a, b, score in segments
        )
        scans.append((end - start, _to_char_spans(text, spans)))
    return scans


def _scan(
    df: DataFrame, lexicon: Lexicon, fold: Column, passthrough_col: str
) -> DataFrame:
    """Return (`passthrough_col`, n_tokens, segments) for each row, scored with `fold` held out of the lexicon."""
    spark = df.sparkSession
    lexicon_bc = spark.sparkContext.broadcast(lexicon)
    scan = apply_text_udf(
        spark,
        lambda texts, folds: _scan_texts(texts, folds, lexicon_bc.value),
        _SCAN_SCHEMA,
        "text",
        fold,
    )
    return df.select(passthrough_col, scan.alias("it")).select(passthrough_col, "it.*")


def _neg_log_e_value(segment: Column, rate: float, decay: float) -> Column:
    """Return -log of the expected number of segments scoring at least this high in clean text of the same length."""
    return decay * segment["score"] - F.log(rate * F.col("n_tokens"))


def _evidence(rate: float, decay: float) -> Column:
    zero = F.lit(0.0)
    total = F.aggregate(
        "segments",
        zero,
        lambda acc, x: acc + F.greatest(_neg_log_e_value(x, rate, decay), zero),
    )
    return F.log1p(total)


def _fit_platt_scaling(
    evidence: np.ndarray, n_toxic: np.ndarray, n_clean: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling to the document counts at each evidence level and return (intercept, slope)."""
    targets = n_toxic * (n_toxic.sum() + 1) / (n_toxic.sum() + 2) + n_clean / (
        n_clean.sum() + 2
    )
    features = np.column_stack([np.ones(len(evidence)), evidence])
    weights = np.zeros(2)
    # Scale updates by an upper bound on the Hessian so they cannot overshoot.
    step = np.linalg.pinv((features.T * (n_toxic + n_clean)) @ features / 4)
    for _ in range(5_000):
        weights += (
            step
            @ features.T
            @ (
                targets
                - (n_toxic + n_clean) * (1 + np.tanh(features @ weights / 2)) / 2
            )
        )
    return float(weights[0]), max(float(weights[1]), 0.0)


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    prior: float = 1.0,
    drift: float = 1.0,
    max_terms: int = 200_000,
) -> ToxicityModel:
    """Train a model on the full text of all documents that have a label (doc_id, toxic) of 0 or 1.

    `prior` is the Dirichlet pseudo-count per term. The model keeps the `max_terms` most discriminative terms, which
    bounds its broadcast size. Null labels are ignored, and a document with conflicting labels is treated as toxic.
    If there are no toxic documents, the model scores every text 0.
    """
    valid_labels = labels.filter("toxic IN (0, 1)").selectExpr(
        "doc_id", "toxic = 1 AS toxic"
    )
    labelled = with_flag(
        documents.select("doc_id", "text"), valid_labels, "doc_id", "toxic"
    )
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(_FOLDS))
    # Training reads these texts three times, so materialize them to avoid rescanning the corpus.
    labelled = stage(
        labelled.withColumns({"toxic": F.col("toxic").cast("int"), "fold": fold})
    )
    lexicon = _learn_lexicon(labelled, prior, drift, max_terms)
    scans = checkpoint(_scan(labelled, lexicon, F.col("fold"), "toxic"))

    # Peaks-over-threshold model: constant segment rate and exponential scores, smoothed with one segment of score 1.
    clean_stats = scans.filter("toxic = 0").selectExpr(
        "1 + coalesce(sum(n_tokens), 0)",
        "1 + coalesce(sum(size(segments)), 0)",
        "1 + coalesce(sum(aggregate(segments.score, 0D, (total, score) -> total + score)), 0)",
    )
    n_tokens, n_segments, total_score = clean_stats.first()
    rate = n_segments / n_tokens
    decay = n_segments / total_score
    by_level = scans.groupBy(F.round(_evidence(rate, decay), 2).alias("evidence"))
    counts = by_level.agg(
        F.expr("count_if(toxic = 1) AS toxic"), F.expr("count_if(toxic = 0) AS clean")
    ).toArrow()
    evidence, n_toxic, n_clean = (
        column.to_numpy() for column in counts.sort_by("evidence").columns
    )
    platt_params = (
        _fit_platt_scaling(evidence, n_toxic, n_clean)
        if n_toxic.any()
        else (-math.inf, 0.0)
    )
    return ToxicityModel(lexicon, rate, decay, *platt_params)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, significance: float = 0.05
) -> DataFrame:
    """Return (doc_id, score, passages) for each row, where `score` is the probability that the document is toxic.

    `passages` lists every segment whose `p_value` is at most `significance`, with its zero-based `start` and
    `length` in characters. Null or empty text has no evidence and gets the lowest score. Null ids and
    duplicate rows are preserved, other columns are ignored, and empty input produces an empty result.
    """

    def with_p_value(segment: Column) -> Column:
        return segment.withField(
            "p_value",
            -F.expm1(-F.exp(-_neg_log_e_value(segment, model.rate, model.decay))),
        )

    score = 1 / (
        1 + F.exp(-(model.intercept + model.slope * _evidence(model.rate, model.decay)))
    )
    passages = F.filter(
        F.transform("segments", with_p_value),
        lambda passage: passage["p_value"] <= significance,
    )
    scans = _scan(documents, model.lexicon, F.lit(_FOLDS), "doc_id")
    return scans.select("doc_id", score.alias("score"), passages.alias("passages"))
