"""Validate every corpus job on the sample tables against SQL, a reference implementation or held-out labels."""

import hashlib
import html
import re
import zlib
from itertools import accumulate

import pytest
import tiktoken

from tests.llm.corpus import reference_token_ids, query_corpus
from tests.support import assert_rows
from tidytill.llm import jobs, statements
from tidytill.llm.__main__ import main
from tidytill.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from tidytill.llm.tokenizing import pack_ids, vocabulary_path

TEXTS_SQL = "SELECT doc_id, text FROM documents ORDER BY doc_id"


def _check_near_duplicates(rows, data_dir):
    assert_rows(rows, query_corpus(data_dir, statements.NEAR_DUPLICATES_SQL))


def _check_web_archive(rows, data_dir):
    assert_rows(rows, query_corpus(data_dir, statements.WEB_ARCHIVE_SQL))


def _check_nearest_vectors(rows, data_dir):
    assert_rows(rows, query_corpus(data_dir, statements.NEAREST_VECTORS_SQL))


def _check_packed_sequences(rows, data_dir):
    n_tokens = sum(
        len(ids) + 1
        for ids in reference_token_ids(
            text for _, text in query_corpus(data_dir, TEXTS_SQL)
        )
    )
    assert sum(row.length for row in rows) == n_tokens
    assert len({row.sequence_id for row in rows}) <= n_tokens / 2048 + 2


def _check_main_text(rows, data_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", page[page.index("<article>") : page.index("</article>")]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    pages = query_corpus(data_dir, "SELECT page_id, url, html FROM pages")
    assert_rows(
        rows,
        [
            (page_id, url, extract_article(page), len(extract_article(page)))
            for page_id, url, page in pages
        ],
    )


def _check_quality_rules(rows, data_dir):
    quality_labels = dict(query_corpus(data_dir, "SELECT doc_id, quality FROM labels"))
    assert all(
        row.kept
        for row in rows
        if quality_labels.get(row.doc_id) == 1 and row.n_words >= 50
    )
    assert not all(
        row.kept
        for row in rows
        if quality_labels.get(row.doc_id) == 0 and row.n_words >= 50
    )


def _check_token_shards(rows, data_dir):
    doc_ids, texts = zip(*query_corpus(data_dir, TEXTS_SQL))
    token_ids = [ids + [1] for ids in reference_token_ids(texts)]
    lengths = list(map(len, token_ids))
    assert_rows(
        rows,
        zip(
            doc_ids,
            accumulate(lengths, initial=0),
            lengths,
            (zlib.crc32(pack_ids(ids)) for ids in token_ids),
        ),
    )


def _check_byte_bpe_round_trip(rows, data_dir):
    ranks = read_ranks(vocabulary_path(jobs.BYTE_VOCABULARY))
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = []
    for doc_id, text in query_corpus(data_dir, TEXTS_SQL):
        token_ids = encoding.encode_ordinary(text)
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, token_ids)), text)
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert_rows(rows, expected)


def _check_languages(rows, data_dir):
    labels = dict(query_corpus(data_dir, "SELECT doc_id, lang FROM documents"))
    assert_rows(
        [row[:2] for row in rows],
        [(doc_id, zlib.crc32(b"%d" % doc_id) % 5 == 0) for doc_id in labels],
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def _check_toxicity_scores(rows, data_dir):
    labels = dict(
        query_corpus(
            data_dir,
            "SELECT doc_id, toxic FROM documents LEFT JOIN labels USING (doc_id)",
        )
    )
    assert_rows(
        [row[:2] for row in rows],
        [(doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id in labels],
    )
    outcomes = [(labels[row.doc_id], row.predicted) for row in rows if row.held_out]
    true_positives, false_negatives, false_positives = (
        outcomes.count(outcome) for outcome in [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        2 * true_positives / (2 * true_positives + false_negatives + false_positives)
        >= 0.8
    )


CHECKS = {
    jobs.near_duplicates: _check_near_duplicates,
    jobs.toxicity_scores: _check_toxicity_scores,
    jobs.packed_sequences: _check_packed_sequences,
    jobs.web_archive: _check_web_archive,
    jobs.main_text: _check_main_text,
    jobs.quality_rules: _check_quality_rules,
    jobs.token_shards: _check_token_shards,
    jobs.byte_bpe_round_trip: _check_byte_bpe_round_trip,
    jobs.nearest_vectors: _check_nearest_vectors,
    jobs.languages: _check_languages,
}


@pytest.mark.parametrize("job", CHECKS)
def test_job_on_sample_tables(spark, together, medium_shop, job):
    together(lambda job: CHECKS[job](job(spark, medium_shop).collect(), medium_shop))


def test_cli_writes_result_and_archive(spark, small_shop, tmp_path):
    main(["web_archive", "--data-dir", small_shop, "--out-dir", str(tmp_path)])
    _check_web_archive(
        spark.read.parquet(str(tmp_path / "web_archive.parquet")), small_shop
    )
    assert {path.name for path in (tmp_path / "web_archive").iterdir()} == {
        "headers",
        "payloads",
    }
