"""Language identification using multinomial naive Bayes over hashed character n-grams.

Features are the 1-, 2- and 3-grams of lowercased words, where a word is a run of Unicode letters and marks
padded with a blank on each side. Feature hashing keeps the model size independent of the corpus size.

Scoring includes an unknown-language class with a uniform distribution over buckets. Text in an unseen script
therefore scores near 0 instead of being assigned to a trained language with high confidence.
"""

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Collection
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidytill.llm.tasks import chunks, map_texts, apply_text_udf, utf8
from tidytill.llm.words import run_start_mask
from tidytill.sources.errors import InputError
from tidytill.sources.shipping import Batches

UNDETERMINED = "und"
BUCKET_BITS = 16
BUCKETS = 2**BUCKET_BITS

# Caps the broadcast matrix at 128 MiB (four bytes per bucket per language).
MAX_LANGUAGES = 512

# Odd hash multipliers for the first, second and third character of an n-gram.
_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
_BLANK = 1
_UNKNOWN_PRIOR = 1e-3


class LanguageModel(NamedTuple):
    """Naive Bayes parameters: language log priors and bucket log likelihoods (one row per language)."""

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray


@cache
def _case_folding_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and marks and maps everything else to `_BLANK`."""
    characters = map(chr, range(sys.maxunicode + 1))
    folded = (
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else _BLANK
        for char in characters
    )
    return np.fromiter(folded, np.uint32)


def count_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count hashed n-grams per text, returning a sparse matrix as (row, bucket, count) arrays sorted by row."""
    characters = _case_folding_table().take(
        np.frombuffer(f" {'  '.join(texts)}   ".encode("utf-32-le"), "<u4")
    )
    rows = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << BUCKET_BITS,
        [len(text) + 2 for text in texts],
    )
    in_word = characters != _BLANK
    ngram_masks = (in_word[:-2], in_word[:-2] | in_word[1:-1], in_word[1:-1])
    hashes, keys = np.zeros(len(rows), np.uint32), []
    for offset, (multiplier, mask) in enumerate(zip(_MULTIPLIERS, ngram_masks)):
        hashes = (
            (hashes ^ (hashes >> 15)) + characters[offset : offset + len(rows)]
        ) * np.uint32(multiplier)
        keys.append((rows | hashes >> (32 - BUCKET_BITS))[mask])
    keys = np.concatenate(keys)
    keys.sort()
    run_starts = np.flatnonzero(run_start_mask(keys))
    return (
        keys[run_starts] >> BUCKET_BITS,
        keys[run_starts] % BUCKETS,
        np.diff(run_starts, append=len(keys)),
    )


def _count_by_language(batches: Batches) -> Batches:
    """Yield one task's partial n-gram counts by language and bucket."""
    totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(BUCKETS, np.int64))
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for rows in chunks(texts):
                _, buckets, counts = count_ngrams(
                    [text.decode() for text in texts[rows].to_pylist()]
                )
                np.add.at(totals[language.as_py()], buckets, counts)
    for language, counts in totals.items():
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero)),
                "bucket": nonzero,
                "count": counts[nonzero],
            }
        )


def train_language_model(documents: DataFrame, smoothing: float = 0.1) -> LanguageModel:
    """Train on the full text of every row with non-null `text` and `lang`. Rows are not deduplicated."""
    labeled = documents.select("lang", "text").dropna()
    doc_counts = dict(
        labeled.groupBy("lang").count().orderBy("lang").head(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise InputError(f"lang has more than {MAX_LANGUAGES} different values")
    texts = labeled.withColumn("text", utf8("text"))
    partial_counts = map_texts(
        texts, _count_by_language, "lang string, bucket long, count long"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.full((len(doc_counts), BUCKETS), smoothing)
    language_indices = pc.index_in(
        totals["lang"], pa.array(doc_counts.keys(), pa.string())
    )
    counts[language_indices.to_numpy(), totals["bucket"].to_numpy()] += totals[
        "count"
    ].to_numpy()
    likelihoods = counts / counts.sum(axis=1, keepdims=True)
    priors = np.array(
        [doc_count / sum(doc_counts.values()) for doc_count in doc_counts.values()]
    )
    return LanguageModel(
        list(doc_counts), np.log(priors), np.log(likelihoods).astype(np.float32)
    )


def _predict(utf8_texts: list[bytes], model: LanguageModel) -> list[tuple[str, float]]:
    texts = [text.decode() for text in utf8_texts]
    if not model.languages:
        return [(UNDETERMINED, 0.0)] * len(texts)
    rows, buckets, counts = (column.astype(np.intp) for column in count_ngrams(texts))
    dot_products = [
        np.bincount(rows, weights[buckets] * counts, len(texts))
        for weights in model.log_likelihoods
    ]
    scores = np.stack(dot_products, axis=1) + model.log_priors
    unknown_scores = np.log(_UNKNOWN_PRIOR) - np.bincount(
        rows, counts, len(texts)
    ) * np.log(BUCKETS)
    log_odds = np.column_stack([scores, unknown_scores]) - scores.max(
        axis=1, keepdims=True
    )
    posteriors = np.exp(-np.logaddexp.reduce(log_odds, axis=1))
    return [
        (
            (model.languages[best_index], posterior)
            if any(map(str.isalpha, text))
            else (UNDETERMINED, 0.0)
        )
        for text, best_index, posterior in zip(texts, scores.argmax(axis=1), posteriors)
    ]


def _prediction_column(documents: DataFrame, model: LanguageModel) -> Column:
    spark = documents.sparkSession
    model_bc = spark.sparkContext.broadcast(model)
    return apply_text_udf(
        spark,
        lambda texts: _predict(texts, model_bc.value),
        "lang_pred string, score double",
        "text",
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return (doc_id, lang_pred, score) per row: the most likely language of the full text and its posterior.

    Text that is null or has no letters is labeled `und` with score 0, as is all text if the model has no
    languages. Ties are broken alphabetically by language. Null ids and duplicate rows are preserved, other
    columns are ignored, and empty input produces empty output.
    """
    return documents.select(
        "doc_id", _prediction_column(documents, model).alias("it")
    ).select("doc_id", "it.*")


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of `languages` (default: any trained) with at least `min_score`, with all columns."""
    prediction = _prediction_column(documents, model)
    allowed = set(model.languages if languages is None else languages) - {UNDETERMINED}
    return documents.filter(
        prediction["lang_pred"].isin(sorted(allowed))
        & (prediction["score"] >= min_score)
    )
