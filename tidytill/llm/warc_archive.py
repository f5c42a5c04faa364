"""A content-addressed web archive: two Parquet tables from which WARC records are rebuilt byte for byte.

- `headers` has one row per record: its `record_id`, its raw `header` (all bytes before the payload), the
  SHA-256 `digest` of its payload, and whether that payload is `inline`, as in a response, or only
  referenced, as in a revisit.
- `payloads` stores each distinct `payload` once, keyed by `digest`.

Duplicates are detected on the narrow header rows, so even a payload shared by a third of all records
is not shuffled into a single partition.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidytill.llm.rows import deduplicate_by_id, anti_join_ids
from tidytill.llm.tasks import utf8
from tidytill.llm.warc_files import RECORD_END
from tidytill.operators.joins import lookup_join, salted_join
from tidytill.sources.folders import join_path
from tidytill.sources.tables import checkpoint_with_size, stage

_PAGE_URN = "urn:tidytill:page:"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_IN_URI = "\r\n\t <>"


def header_field(record: Column | str, name: str) -> Column:
    """Extract a WARC field, such as `WARC-Type`, from a record or its header. Return null if it is missing."""
    fields = F.substring(
        record, F.lit(1), F.octet_length(F.substring_index(record, "\r\n\r\n", 1))
    ).cast("string")
    return F.nullif(
        F.regexp_extract(fields, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1), F.lit("")
    )


def page_id(record_id: Column) -> Column:
    """Parse the page id from a WARC record id written by `archive_pages`."""
    return F.regexp_extract(record_id, rf"^<{_PAGE_URN}(-?\d+)>$", 1).try_cast("long")


def _add_payload_digests(df: DataFrame) -> DataFrame:
    """Replace `payload` with its digest, its size and an independent hash for collision detection."""
    metadata_cols = {
        "digest": F.sha2("payload", 256),
        "size": F.length("payload"),
        "witness": F.xxhash64("payload"),
    }
    return df.withColumns(metadata_cols).drop("payload")


def _with_canonical_id(df: DataFrame) -> DataFrame:
    """Add `first_id`, the smallest id with the same payload, or null if that is the row's own id.

    Fails on a digest collision.
    """
    digest_stats = df.groupBy("digest").agg(
        F.min("record_id").alias("first_id"),
        F.count("*").alias("holders"),
        F.expr("min(witness) = max(witness) AND min(size) = max(size) AS agree"),
    )
    verified_id = "IF(agree, first_id, raise_error('Different payloads have the digest ' || digest)) AS first_id"
    duplicates = checkpoint_with_size(
        digest_stats.filter("holders > 1").selectExpr("digest", verified_id)
    )
    return lookup_join(df, duplicates, ["digest"]).withColumn(
        "first_id", F.nullif("first_id", "record_id")
    )


def _write_archive(headers: DataFrame, payloads: DataFrame, folder: str) -> None:
    """Write both tables, payloads first, so that the presence of `headers` marks a complete archive."""
    unique_payloads = anti_join_ids(
        payloads, headers.filter("first_id IS NOT NULL"), "record_id"
    )
    payloads_by_digest = unique_payloads.select(
        F.sha2("payload", 256).alias("digest"), "payload"
    )
    payloads_by_digest.write.parquet(join_path(folder, "payloads"), compression="zstd")
    headers = headers.select("record_id", "header", "digest", "inline")
    headers.write.parquet(join_path(folder, "headers"), compression="zstd")


def _build_page_header(captured_at: str) -> Column:
    uri = reduce(
        lambda url, c: F.replace(url, F.lit(c), F.lit(f"%{ord(c):02X}")),
        _UNSAFE_IN_URI,
        F.col("url"),
    )
    is_revisit = ~F.col("inline")
    http_header = F.format_string(_HTTP_HEADER, "size")
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.format_string(f"<{_PAGE_URN}%d>", "record_id"),
        "WARC-Date": F.lit(captured_at),
        "WARC-Target-URI": F.coalesce(F.nullif(uri, F.lit("")), F.lit("about:blank")),
        "WARC-Payload-Digest": F.format_string("sha256:%s", "digest"),
        "WARC-Profile": F.when(
            is_revisit,
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ),
        "WARC-Refers-To": F.when(
            is_revisit, F.format_string(f"<{_PAGE_URN}%d>", "first_id")
        ),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": (
            F.length(http_header) + F.when(is_revisit, 0).otherwise(F.col("size"))
        ).cast("string"),
    }
    lines = (F.concat(F.lit(f"{name}: "), value) for name, value in fields.items())
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), http_header).cast(
        "binary"
    )


def archive_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured_at: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write a new archive with a WARC 1.1 record for each (page_id, url, html).

    When pages share a payload of at least `min_revisit_bytes`, the one with the smallest id becomes a
    response record and the others become revisit records. Smaller payloads are always responses, but are
    still stored only once. Null html becomes an empty payload, and a missing url becomes `about:blank`.
    Null and duplicate ids are handled by `deduplicate_by_id`, other columns are ignored, and empty input
    produces an empty archive.
    """
    pages = pages.select(
        F.col("page_id").alias("record_id"), "url", utf8("html").alias("payload")
    )
    pages = deduplicate_by_id(pages, "record_id")
    captures = _with_canonical_id(stage(_add_payload_digests(pages)))
    captures = captures.withColumn(
        "inline", F.col("first_id").isNull() | (F.col("size") < min_revisit_bytes)
    )
    _write_archive(
        captures.withColumn("header", _build_page_header(captured_at)), pages, folder
    )


def archive_records(records: DataFrame, folder: str) -> None:
    """Write a new archive from (record_id, header, payload) rows, such as the output of `read_warc_files`.

    If a record declares a hexadecimal SHA-256 payload digest, its payload must match or the job fails.
    In a revisit record, the declared digest is instead treated as a reference to that payload.
    """
    payload = F.coalesce("payload", F.lit(b"")).alias("payload")
    records = deduplicate_by_id(
        records.select("record_id", "header", payload).dropna(), "record_id"
    )
    declared = F.regexp_extract(
        F.lower(header_field("header", "WARC-Payload-Digest")),
        "^sha-?256:([0-9a-f]{64})$",
        1,
    )
    is_reference = (declared != "") & header_field("header", "WARC-Type").eqNullSafe(
        "revisit"
    )
    error = F.raise_error(
        F.format_string(
            "The payload of %s does not have its declared digest", "record_id"
        )
    )
    digest = (
        F.when(is_reference, declared)
        .when((declared != "") & (declared != F.col("digest")), error)
        .otherwise(F.col("digest"))
    )
    headers = _with_canonical_id(stage(_add_payload_digests(records)))
    _write_archive(
        headers.withColumns(
            {"digest": digest, "inline": ~is_reference.eqNullSafe(True)}
        ),
        records,
        folder,
    )


def restore_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return (record_id, record, payload) with each record's exact bytes and its resolved payload.

    Each payload is verified against its digest. A corrupt or missing payload fails the job, except that
    a revisit record gets a null payload if the referenced one was never archived.
    """
    verified_payload = "IF(sha2(payload, 256) = digest, payload, raise_error('Damaged payload ' || digest)) AS payload"
    payloads = spark.read.parquet(join_path(folder, "payloads")).selectExpr(
        "digest", verified_payload
    )
    joined = salted_join(
        spark.read.parquet(join_path(folder, "headers")), payloads, ["digest"]
    )
    body = F.expr(
        "IF(inline, coalesce(payload, raise_error('Missing payload ' || digest)), binary(''))"
    )
    return joined.select(
        "record_id",
        F.concat("header", body, F.lit(RECORD_END)).alias("record"),
        "payload",
    )
