"""Tests that the WARC archive restores records exactly, deduplicates payloads and detects corruption."""

import gzip
import hashlib
import io

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_rows, create_df
from tidytill.llm.warc_archive import (
    archive_pages,
    archive_records,
    header_field,
    page_id,
    restore_records,
)
from tidytill.llm.warc_files import read_warc_files, split_records, write_warc_files
from tidytill.sources.errors import InputError

PAGES_SCHEMA = "page_id long, url string, html string"


def _make_warc_record(header_fields: bytes, content_block: bytes) -> bytes:
    return b"WARC/1.0\r\n%s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (
        header_fields,
        len(content_block),
        content_block,
    )


def test_pages_round_trip_through_archive_and_warc_files(spark, tmp_path, as_if_large):
    # Inject synthetic WARC header fields into the url and html values.
    injected_headers = "\r\nWARC-Refers-To: <urn:tidytill:page:1>\r\n\r\nWARC/1.1\r\n"
    html_bodies = ["é" * 50] * 3 + ["y" * 99] * 2 + [injected_headers, *EDGE_CASE_TEXTS]
    rows = [
        (i - 1, [None, "", "http://a.example/" + injected_headers][i % 3], html)
        for i, html in enumerate(html_bodies)
    ]
    archive_dir, warc_dir, reimport_dir = (
        str(tmp_path / name) for name in ("first", "warc files", "second")
    )
    archive_pages(
        with_conflicting_columns(
            create_df(spark, rows + rows[:2] + [(None, "", "no id")], PAGES_SCHEMA)
        ),
        archive_dir,
    )
    restored_df = restore_records(spark, archive_dir)

    payloads = [(html or "").encode() for html in html_bodies]
    revisits = dict.fromkeys([0, 1], ("revisit", -1))
    expected = [
        (record_id, payload, *revisits.get(record_id, ("response", None)))
        for record_id, payload in enumerate(payloads, -1)
    ]
    header_columns = header_field("record", "WARC-Type").alias("type"), page_id(
        header_field("record", "WARC-Refers-To")
    )
    assert_rows(restored_df.select("record_id", "payload", *header_columns), expected)
    assert_rows(
        pq.read_table(f"{archive_dir}/payloads"),
        [(hashlib.sha256(payload).hexdigest(), payload) for payload in set(payloads)],
    )

    write_warc_files(restored_df, warc_dir)
    archive_records(read_warc_files(spark, warc_dir), reimport_dir)
    assert_rows(
        restore_records(spark, reimport_dir).drop("record_id"),
        restored_df.drop("record_id"),
    )


def test_external_records_are_restored_byte_for_byte(spark, tmp_path):
    response = _make_warc_record(
        b"warc-type:response\r\ncontent-type: application/http",
        b"HTTP/1.0 200\nX: \xe9\n\n\xff\x00",
    )
    content = (
        _make_warc_record(
            b"WARC-Type: warcinfo\r\nX-Odd:  \xff kept ", b"a: b\r\n\r\nc"
        )
        + response * 2
    )
    (tmp_path / "a.warc").write_bytes(content)
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(content))
    archive_records(read_warc_files(spark, str(tmp_path)), str(tmp_path / "archive"))
    rows = (
        restore_records(spark, str(tmp_path / "archive")).orderBy("record_id").collect()
    )
    assert b"".join(row.record for row in rows) == content * 2
    stored_payloads = pq.read_table(tmp_path / "archive/payloads", columns=["payload"])
    assert_rows(stored_payloads, [(b"a: b\r\n\r\nc",), (b"\xff\x00",)])


@pytest.mark.parametrize(
    "broken",
    [
        b"not a record",
        b"WARC/1.1\r\nA: b\r\n\r\n",
        _make_warc_record(b"A: b", b"payload")[:-6],
    ],
)
def test_rejects_malformed_warc_files(broken):
    with pytest.raises(InputError, match="a.warc"):
        list(split_records(io.BytesIO(broken), "a.warc"))


@pytest.mark.parametrize(
    "digest, problem", [(b"wanted", "Damaged payload"), (b"stored", "Missing payload")]
)
def test_restore_raises_on_corrupt_or_missing_payload(spark, tmp_path, digest, problem):
    expected_digest = hashlib.sha256(b"wanted").hexdigest()
    headers = {
        "record_id": [1],
        "header": [b"WARC/1.1"],
        "digest": [expected_digest],
        "inline": [True],
    }
    pq.write_table(pa.table(headers), tmp_path / "headers")
    payloads = {"digest": [hashlib.sha256(digest).hexdigest()], "payload": [b"stored"]}
    pq.write_table(pa.table(payloads), tmp_path / "payloads")
    with pytest.raises(Exception, match=problem):
        restore_records(spark, str(tmp_path)).collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive_pages(create_df(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert restore_records(spark, str(tmp_path)).collect() == []
