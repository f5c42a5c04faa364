"""Test minimum bin slack packing against exhaustive search and packed sequences against the reference tokenizer."""

import random
import zlib
from itertools import combinations

import numpy as np

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    reference_token_ids,
    prose,
)
from tests.support import assert_rows
from tidytill.llm.jobs import WORD_VOCABULARY
from tidytill.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_bins,
    pack_pieces,
)
from tidytill.llm.tokenizing import pack_ids, vocabulary_path


def test_each_bin_has_minimum_slack_given_its_longest_item():
    rng = random.Random(0)
    for _ in range(150):
        lengths = [rng.randint(1, 30) for _ in range(rng.randint(0, 10))]
        remaining = sorted(lengths)
        bins = list(pack_bins(lengths, 30))
        assert sorted(sum(bins, [])) == list(range(len(lengths)))
        for indices in bins:
            sums = {
                remaining[-1] + sum(subset)
                for n in range(len(remaining))
                for subset in combinations(remaining[:-1], n)
            }
            assert sum(lengths[index] for index in indices) == max(
                total for total in sums if total <= 30
            )
            for index in indices:
                remaining.remove(lengths[index])


def test_uses_fewer_bins_than_first_fit_decreasing():
    assert len(list(pack_bins([3, 3, 2, 2, 2, 2] * 10, 7))) == 20


def test_sequences_contain_every_token_once_without_gaps(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 255,
        "a " * 256,
        *(" ".join(prose(n, n % 50)) for n in range(200)),
    ]
    rows = list(enumerate(texts))
    docs_df = create_documents_df(spark, rows + rows[:4] + [(None, "no id")])
    chunks_df = chunk_documents(
        docs_df, vocabulary_path(WORD_VOCABULARY), 256, end_id=0
    )
    packed_df = pack_pieces(chunks_df, 256, pool_pieces=300)
    expected = {
        (doc_id, start // 256, start): (ids + [0])[start : start + 256]
        for doc_id, ids in enumerate(reference_token_ids(texts))
        for start in range(0, len(ids) + 1, 256)
    }
    packed_rows = packed_df.collect()
    expected_checksums = [
        (*key, len(ids), zlib.crc32(pack_ids(ids))) for key, ids in expected.items()
    ]
    assert_rows([row[:5] for row in packed_rows], expected_checksums)

    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df, chunks_df).collect()
    }
    for row in packed_rows:
        assert (
            sequences[row.sequence_id][row.offset : row.offset + row.length].tolist()
            == expected[row[:3]]
        )
    lengths = [len(ids) for ids in sequences.values()]
    assert max(lengths) == 256 and sum(lengths) == sum(
        row.length for row in packed_rows
    )
    assert len(lengths) <= sum(lengths) / 256 * 1.01


def test_empty_input_returns_no_chunks(spark):
    assert (
        pack_pieces(
            chunk_documents(
                create_documents_df(spark, []), vocabulary_path(WORD_VOCABULARY), 8, 0
            ),
            8,
        ).collect()
        == []
    )
