"""Quality filters for repetitive text, using a suffix array over each document's words.

Words are split on ASCII whitespace and compared exactly. Each document is evaluated independently, so no
shuffle is needed.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame

from tidytill.llm.tasks import apply_text_udf
from tidytill.llm.words import (
    WHITESPACE,
    lengths_to_offsets,
    run_start_mask,
    split_words,
)

SYMBOLS = b"#*$%&|<>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,
    kept boolean, n_covered_words long, longest_repeat long, repeated_spans array<struct<start: long, length: long>>
"""


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds, all measured in words.

    The base rules require at least `min_words`, with at most `max_phrase_percent` in repeats of `phrase_words`
    or more. In addition, repeats of `passage_words` or more may cover at most `max_covered_percent`. The
    longest repeat may exceed `max_repeat_words` only if it is at most `max_repeat_percent` of the text, so
    that a book is not rejected because of one repeated page.
    """

    min_words: int = 50
    phrase_words: int = 3
    max_phrase_percent: int = 50
    passage_words: int = 20
    max_covered_percent: int = 30
    max_repeat_words: int = 100
    max_repeat_percent: int = 10


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the longest common prefix (LCP) length of each suffix with the next.

    Uses prefix doubling, re-sorting only the suffixes that are still tied. The ranks for prefix lengths
    1, 2, 4, ... are then used to compute each LCP by binary lifting.
    """
    size = len(symbols)
    order = np.arange(size)
    positions = np.arange(size)
    keys = symbols
    rank, levels = np.full(size + 1, -1, np.int32), []
    while len(positions):
        by_key = np.argsort(keys)
        suffixes = order[positions] = order[positions][by_key]
        is_first = run_start_mask(keys[by_key])
        rank = rank.copy()
        rank[suffixes] = np.maximum.accumulate(np.where(is_first, positions, 0))
        is_tied = ~(is_first & np.append(is_first[1:], True))
        positions = positions[is_tied]
        suffixes = suffixes[is_tied]
        keys = (
            rank[suffixes].astype(np.int64) * (size + 1)
            + rank[suffixes + (1 << len(levels))]
        )
        levels.append(rank)

    pairs = np.flatnonzero(~run_start_mask(symbols[order])[1:])
    left, right = order[pairs], order[pairs + 1]
    matched = np.zeros(len(pairs), np.int64)
    for level in reversed(range(len(levels) - 1)):
        matched += (levels[level][left + matched] == levels[level][right + matched]) * (
            1 << level
        )
    lcp = np.zeros(size, np.int64)
    lcp[pairs] = matched
    return order, lcp


def maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of repeat occurrences not contained in a longer one, ordered by start.

    The depth of a suffix's innermost LCP interval is the larger of its LCPs with its two neighbours in the
    suffix array. This is the length of the longest repeat starting at that position. The repeat is maximal
    unless it is contained in the one that starts one symbol earlier.
    """
    order, lcp = suffix_array(symbols)
    depth = np.zeros(len(symbols), np.int64)
    depth[order] = np.maximum(lcp, np.roll(lcp, 1))
    starts = np.flatnonzero((depth > 0) & (np.diff(depth, prepend=0) >= 0))
    return starts, depth[starts]


def _coverage_mask(
    starts: np.ndarray, lengths: np.ndarray, min_length: int, size: int
) -> np.ndarray:
    """Return a mask of the positions covered by any span of at least `min_length`."""
    starts, ends = (
        starts[lengths >= min_length],
        (starts + lengths)[lengths >= min_length],
    )
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:-1]
        > 0
    )


def _mask_to_spans(mask: np.ndarray) -> list[tuple[int, int]]:
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
    return [
        (start, end - start) for start, end in zip(boundaries[::2], boundaries[1::2])
    ]


def _surface_counts(text: bytes) -> tuple[int, int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_chars = len(text.translate(None, WHITESPACE + _CONTINUATION_BYTES))
    return (
        word_chars,
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
    )


def _compute_metrics(texts: list[bytes], rules: QualityRules) -> list[tuple]:
    words = split_words(texts)
    text_indices = words.owners()
    # Give each text a disjoint alphabet so that one suffix array covers the batch and no repeat spans two texts.
    starts, lengths = maximal_repeats(
        text_indices * len(words.vocabulary) + words.codes
    )
    in_phrase = _coverage_mask(starts, lengths, rules.phrase_words, len(words.codes))
    in_passage = _coverage_mask(starts, lengths, rules.passage_words, len(words.codes))
    n_words = np.diff(words.bounds)
    n_repeat, n_covered = (
        np.diff(lengths_to_offsets(mask)[words.bounds])
        for mask in (in_phrase, in_passage)
    )
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, text_indices[starts], lengths)

    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat > rules.max_phrase_percent * n_words
    )
    coverage_failed = 100 * n_covered > rules.max_covered_percent * n_words
    repeat_length_failed = (longest > rules.max_repeat_words) & (
        100 * longest > rules.max_repeat_percent * n_words
    )
    passed = ~(base_failed | coverage_failed | repeat_length_failed)
    spans = [
        _mask_to_spans(in_passage[a:b]) if n else []
        for (a, b), n in zip(pairwise(words.bounds), n_covered)
    ]
    metrics = (
        column.tolist()
        for column in (n_repeat, base_failed, passed, n_covered, longest)
    )
    return list(
        zip(n_words.tolist(), *zip(*map(_surface_counts, texts)), *metrics, spans)
    )


def _metrics_column(documents: DataFrame, rules: QualityRules) -> Column:
    return apply_text_udf(
        documents.sparkSession,
        lambda texts: _compute_metrics(texts, rules),
        _METRICS_SCHEMA,
        "text",
    )


def measure_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's `doc_id`, quality metrics and pass/fail flags, computed over its full text.

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (characters in `SYMBOLS`).
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`, `n_covered_words`: words in any occurrence of a repeated phrase or passage, respectively.
    - `longest_repeat`, and `repeated_spans`: covered spans as zero-based word offsets. Occurrences may overlap.
    - `base_failed`, `kept`: whether the document fails the base rules, and whether it passes all rules.

    A null text is treated as empty, so its metrics are 0 and it fails the length check. Null ids and duplicate
    rows pass through, other columns are ignored, and empty input returns no rows.
    """
    return documents.select(
        "doc_id", _metrics_column(documents, rules).alias("it")
    ).select("doc_id", "it.*")


def filter_by_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that `measure_quality` marks as `kept`, preserving all columns."""
    return documents.filter(_metrics_column(documents, rules)["kept"])
