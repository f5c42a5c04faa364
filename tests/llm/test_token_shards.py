"""Tests for token shards: round trips, Zstandard compatibility, selective reads and corruption detection."""

import io
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, reference_token_ids
from tests.support import assert_rows, create_df
from tidytill.llm.jobs import WORD_VOCABULARY
from tidytill.llm.seekable import CorruptShardError, ShardReader, write_shard
from tidytill.llm.tasks import create_file
from tidytill.llm.token_shards import read_token_shards, write_token_shards
from tidytill.llm.tokenizing import pack_ids, vocabulary_path

SHARD_DOCUMENTS = {-4: [70_000, 2], 9: [5] * 50, 11: [1]}


def _build_shard() -> bytes:
    stream = io.BytesIO()
    assert write_shard(
        stream, ((doc_id, np.array(ids)) for doc_id, ids in SHARD_DOCUMENTS.items()), 4
    ) == (-4, 11, 3, 53)
    return stream.getvalue()


def test_standard_zstd_reader_decompresses_shard_to_token_ids():
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(_build_shard(), read_across_frames=True)
        .read()
    )
    assert decompressed == pack_ids(sum(SHARD_DOCUMENTS.values(), []))


def test_corrupt_byte_never_returns_incorrect_ids():
    shard, n_detected = _build_shard(), 0
    for offset in range(len(shard)):
        corrupt_shard = bytearray(shard)
        corrupt_shard[offset] ^= 1
        try:
            reader = ShardReader(pa.BufferReader(corrupt_shard), "shard")
            assert {
                doc_id: reader.read(i).tolist()
                for i, doc_id in enumerate(reader.doc_ids)
            } == SHARD_DOCUMENTS
        except CorruptShardError:
            n_detected += 1
    assert n_detected > len(shard) / 2


def test_interrupted_write_is_not_committed_and_retry_succeeds(tmp_path):
    path = tmp_path / "a shard"
    with pytest.raises(InterruptedError), create_file(path.as_uri()) as stream:
        stream.write(b"half")
        raise InterruptedError
    assert not path.exists()
    with create_file(path.as_uri()) as stream:
        stream.write(b"whole")
    assert path.read_bytes() == b"whole"


def test_round_trip_orders_by_id_and_decompresses_only_requested_documents(
    spark, tmp_path, as_if_large
):
    rows = [
        (7 * i - 20, text) for i, text in enumerate(EDGE_CASE_TEXTS + ["a text"] * 30)
    ]
    docs_df = create_documents_df(spark, rows[::-1] + rows[:3] + [(None, "no id")])
    write_token_shards(
        docs_df,
        str(tmp_path),
        vocabulary_path(WORD_VOCABULARY),
        end_id=1,
        shard_documents=3,
    )
    token_ids = [ids + [1] for ids in reference_token_ids(text for _, text in rows)]
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (row[0], offset, len(ids), pack_ids(ids))
        for row, offset, ids in zip(rows, offsets, token_ids)
    ]
    assert_rows(read_token_shards(spark, str(tmp_path)), expected)

    first_shard = min(tmp_path.glob("tokens-*"))
    first_shard.write_bytes(b"junk" + first_shard.read_bytes()[4:])
    requested_ids_df = create_df(
        spark, [(-13,), (-13,), (50,), (51,), (None,)], "doc_id long"
    )
    assert_rows(
        read_token_shards(spark, str(tmp_path), requested_ids_df),
        [expected[1], expected[10]],
    )
    with pytest.raises(Exception, match=f"{first_shard.name} is corrupt"):
        read_token_shards(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_corpus(spark, tmp_path):
    write_token_shards(
        create_documents_df(spark, []),
        str(tmp_path),
        vocabulary_path(WORD_VOCABULARY),
        end_id=1,
    )
    assert read_token_shards(spark, str(tmp_path)).collect() == []
