"""Read and write standard WARC files for `warc_archive` import and export. Tasks stream them record by record."""

import gzip
import io
import re
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tidytill.llm.tasks import create_file, open_file
from tidytill.sources.errors import InputError
from tidytill.sources.folders import join_path, qualify_path
from tidytill.sources.shipping import Batches, map_batches

RECORD_END = b"\r\n\r\n"

_BATCH_BYTES = 2**23
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d+)\s*$", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT_TYPE = re.compile(
    rb"^content-type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)
_BLANK_LINE = re.compile(rb"\r?\n\r?\n|\Z")


def split_records(stream: BinaryIO, source_name: str) -> Iterator[tuple[bytes, bytes]]:
    """Yield (header, payload) for each record, with any HTTP headers included in the header.

    Raises `InputError` on a malformed record.
    """
    while version := stream.readline():
        lines = [version]
        while version.startswith(b"WARC/") and lines[-1].strip(b"\r\n"):
            lines.append(stream.readline())
        header = b"".join(lines)
        length_match = _CONTENT_LENGTH.search(header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(RECORD_END)) != RECORD_END:
            raise InputError(f"{source_name} holds a broken WARC record")
        payload_start = (
            _BLANK_LINE.search(block).end() if _HTTP_CONTENT_TYPE.search(header) else 0
        )
        yield header + block[:payload_start], block[payload_start:]


def _read_files(batches: Batches) -> Batches:
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        with open_file(path) as file:
            stream = (
                gzip.GzipFile(fileobj=file)
                if path.endswith(".gz")
                else io.BufferedReader(file)
            )
            rows, buffered_bytes = [], 0
            for index, (header, payload) in enumerate(split_records(stream, path)):
                rows.append(
                    {
                        "record_id": f"{path}#{index:010d}",
                        "header": header,
                        "payload": payload,
                    }
                )
                buffered_bytes += len(header) + len(payload)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, buffered_bytes = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows)


def read_warc_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files in a folder as (record_id, header, payload) rows.

    The id combines the file path and the record's index, so sorting by it restores the original order.
    """
    files = spark.read.load(folder, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    paths = files.selectExpr("_metadata.file_path AS path")
    return map_batches(
        paths, _read_files, "record_id string, header binary, payload binary"
    )


def write_warc_files(records: DataFrame, folder: str) -> None:
    """Write each partition's `record` bytes to a `.warc.gz` file in a new folder, one gzip member per record.

    The Parquet table `_manifest` is committed last and lists the files.
    """
    output_dir = qualify_path(records.sparkSession, folder)

    def write_partition(batches: Batches) -> Batches:
        record_iter = (
            record.as_py() for batch in batches for record in batch["record"]
        )
        if (first := next(record_iter, None)) is not None:
            file_name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
            with create_file(join_path(output_dir, file_name)) as stream:
                for record in chain([first], record_iter):
                    stream.write(gzip.compress(record, compresslevel=6, mtime=0))
            yield pa.record_batch({"file": [file_name]})

    map_batches(
        records.select("record").dropna(), write_partition, "file string"
    ).write.parquet(join_path(folder, "_manifest"))
