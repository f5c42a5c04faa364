"""Parallel validation and parsing of CSV files of any size, including multiline quoted values.

Files are split into sections at line feeds, so a task cannot tell whether its section starts inside quotes.
Each task therefore summarizes its section for both start states. A pass over each file's few summaries then
resolves the actual states and validates the file, and a second scan parses each section from the correct state.
Only lines from records that span a section boundary are shuffled. Both scans process sections in chunks, so
task memory scales with the longest record rather than the section size.

Outside quotes, LF, CRLF and CR each terminate a record, and records containing only spaces and tabs are skipped.
A quote is special only at the start of a field.
"""

import io
import math
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidytill.sources.shipping import Batches, map_batches

PARSE_ERRORS = {
    "bad_quotes": "a quote that is not closed properly",
    "extra_fields": "more fields than the header",
}

_PIECE_BYTES = 2**20

# By default Spark sends long lines to Python in 64 MiB batches, and a worker holds more than one batch in memory.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * 2**20

# Buffer limit for a section's first record, which may be the header. A section that starts with a closing quote can
# look like one huge record, so a longer record is read only once it is confirmed to be the header.
_HEAD_BYTES = 2**20

_QUOTED_FIELD = re.compile(rb'"(?<![^,\r\n]")[^"]*(?:""[^"]*)*("?)')
_TEXT_AFTER_CLOSING_QUOTE = re.compile(rb'"(?<![^,\r\n]")"[^,\r\n]')
_FIELD = rb'(?:"[^"]*(?:""[^"]*)*"|(?!")[^,\r\n]*)'
_RECORD = re.compile(rb"(?:[ \t]*[\r\n])*(%s(?:,%s)*)[\r\n]" % (_FIELD, _FIELD))

_SCAN_STATE_SCHEMA = "struct<records: long, widest: array<array<long>>, last_commas: long, ending: string>"
_SUMMARY_SCHEMA = f"file string, section long, first_record string, unquoted {_SCAN_STATE_SCHEMA}, quoted {_SCAN_STATE_SCHEMA}"
_VALIDATION_SCHEMA = (
    "file string, verdict string, bad_record long, num_records long,"
    " header string, header_section long, continued array<array<long>>"
)


class CsvLayout(NamedTuple):
    """A valid file's header section, and a map from each section starting mid-record to that record's first section."""

    header_section: int
    continued: dict[int, int]


class _ScanState(NamedTuple):
    """Scan progress: record count, (position, comma count) of each new widest record, and the last record's state."""

    records: int = 0
    widest: Sequence[Sequence[int]] = ()
    last_commas: int = 0
    ending: str = "closed"


def read_file_sections(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or folder as (file, section, line) rows. Sections are Spark's input splits."""
    lines_df = spark.read.text(str(path), lineSep="\n")
    return lines_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS section",
        "value AS line",
    )


def _pieces(batches: Batches) -> Iterator[tuple[tuple[str, int], bytes]]:
    for batch in filter(len, batches):
        files = batch["file"]
        sections = batch["section"]
        lines = batch["line"].cast(pa.binary())
        is_new_section = pc.or_(
            pc.not_equal(files[1:], files[:-1]),
            pc.not_equal(sections[1:], sections[:-1]),
        )
        is_chunk_full = (
            np.diff(np.cumsum(pc.binary_length(lines).to_numpy() + 1) // _PIECE_BYTES)
            > 0
        )
        boundaries = (
            np.flatnonzero(
                is_new_section.to_numpy(zero_copy_only=False) | is_chunk_full
            )
            + 1
        )
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            chunk = pc.binary_join(
                pa.ListArray.from_arrays([start, end], lines), b"\n"
            )[0].as_py()
            yield (files[start].as_py(), sections[start].as_py()), chunk + b"\n"


def _iter_sections(batches: Batches) -> Iterator[tuple[str, int, Iterator[bytes]]]:
    """Yield (file, section, chunks) for each section. Every chunk ends with a line feed."""
    for (file, section), keyed_chunks in groupby(
        _pieces(batches), key=lambda item: item[0]
    ):
        yield file, section, (chunk for _, chunk in keyed_chunks)


def _advance_scan(state: _ScanState, chunk: bytes) -> _ScanState:
    """Return the scan state after consuming the next chunk."""
    if state.ending == "broken":
        return state
    in_quotes = state.ending == "open"
    stripped = _QUOTED_FIELD.sub(rb'"\1', b'"' + chunk if in_quotes else chunk)
    ending = "closed" if stripped.endswith(b"\n") else "open"
    if quote_error := _TEXT_AFTER_CLOSING_QUOTE.search(stripped):
        stripped, ending = stripped[: quote_error.end()], "broken"
    comma_counts = np.array(
        [
            record.count(b",")
            for record in stripped.splitlines()
            if record.strip(b" \t")
        ],
        np.int64,
    )
    if in_quotes:
        comma_counts[0] += state.last_commas
    num_complete = state.records - in_quotes
    max_commas = state.widest[-1][1] if state.widest else -1
    new_max_idx = np.flatnonzero(
        np.diff(np.maximum.accumulate(np.append(max_commas, comma_counts)))
    )
    widest = dict(state.widest) | dict(
        zip((new_max_idx + num_complete).tolist(), comma_counts[new_max_idx].tolist())
    )
    return _ScanState(
        num_complete + len(comma_counts),
        list(widest.items()),
        int(comma_counts[-1:].sum()),
        ending,
    )


def _summarize_sections(
    batches: Batches, head_bytes: float = _HEAD_BYTES
) -> Iterator[tuple]:
    for file, section, chunks in _iter_sections(batches):
        unquoted = _ScanState()
        quoted = _ScanState(records=1, ending="open")
        head_buffer = bytearray()
        for chunk in chunks:
            if not unquoted.records:
                head_buffer = bytearray(chunk)
            elif head_buffer and unquoted.records == 1 and unquoted.ending == "open":
                if len(head_buffer) > head_bytes:
                    head_buffer.clear()
                else:
                    head_buffer += chunk
            unquoted = _advance_scan(unquoted, chunk)
            quoted = _advance_scan(quoted, chunk)
        first_record = _RECORD.match(head_buffer)
        yield file, section, first_record and first_record[1].decode(
            errors="replace"
        ), unquoted, quoted


def _validate_file(summaries: Sequence[dict]) -> tuple:
    """Validate one file from its section summaries, stopping at the first error."""
    total_records = 0
    header_commas = None
    header = None
    continued = []
    pending_section, pending_commas = None, 0
    for summary in sorted(summaries, key=lambda item: item["section"]):
        state = summary["unquoted" if pending_section is None else "quoted"]
        if pending_section is not None:
            continued.append([summary["section"], pending_section])
        if header is None and state["records"]:
            header = summary["first_record"], summary["section"]
        num_complete = state["records"] - (state["ending"] != "closed")
        for position, comma_count in state["widest"]:
            comma_count += pending_commas if position == 0 else 0
            if position < num_complete and header_commas is None:
                header_commas = comma_count
            elif position < num_complete and comma_count > header_commas:
                return "extra_fields", total_records + position + 1
        total_records += num_complete
        if num_complete:
            pending_section, pending_commas = None, 0
        if state["ending"] != "closed":
            pending_section = (
                summary["section"] if pending_section is None else pending_section
            )
            pending_commas += state["last_commas"]
        if state["ending"] == "broken":
            break
    if pending_section is not None:
        return "bad_quotes", total_records + 1
    return (
        ("ok", None, total_records - 1, *header, continued)
        if total_records
        else ("empty",)
    )


def _validate_batches(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        yield from (
            (row["file"], *_validate_file(row["summaries"]))
            for row in batch.to_pylist()
        )


def _map_to_rows(df: DataFrame, partition_func, schema: str) -> DataFrame:
    """Map each partition to the few tuples yielded by `partition_func`. Short tuples are padded with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Batches) -> Batches:
        yield pa.RecordBatch.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in partition_func(batches)],
            arrow_schema,
        )

    return map_batches(df, map_partition, schema)


def validate_files(lines_df: DataFrame) -> DataFrame:
    """Validate (file, section, line) rows and return one row per file.

    Each section's lines must be contiguous and in order.

    `verdict` is 'ok', 'empty' or the `PARSE_ERRORS` key of the first error, and `bad_record` is that error's
    record number, counting the header as 1. Valid files also have `num_records` (excluding the header), `header`
    and the `CsvLayout` fields. A very long `header` may be null here; use `read_header` to fetch it.

    Sets a small Arrow batch size on the session if none is configured. This also applies to the parsing scan.
    """
    if lines_df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        lines_df.sparkSession.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))
    summaries_df = _map_to_rows(lines_df, _summarize_sections, _SUMMARY_SCHEMA)
    by_file_df = summaries_df.groupBy("file").agg(
        F.collect_list(F.struct(*summaries_df.columns[1:])).alias("summaries")
    )
    return _map_to_rows(by_file_df, _validate_batches, _VALIDATION_SCHEMA)


def read_header(lines_df: DataFrame, file: str, header_section: int) -> str | None:
    """Read a validated file's header with no size limit. Return None if it spans a section boundary."""
    section_df = lines_df.where(
        (F.col("file") == file) & (F.col("section") == header_section)
    )
    (summary,) = _map_to_rows(
        section_df, partial(_summarize_sections, head_bytes=math.inf), _SUMMARY_SCHEMA
    ).collect()
    return summary.first_record


def _end_of_records(chunk: bytes, start: int) -> int:
    """Return the end offset of the last complete record in a valid chunk. `start` must be a record boundary."""
    if _QUOTED_FIELD.sub(rb'"\1', chunk[start:]).endswith(b"\n"):
        return len(chunk)
    while record := _RECORD.match(chunk, start):
        start = record.end()
    return start


def _split_section(
    chunks: Iterable[bytes], section: int, layout: CsvLayout
) -> Iterator[tuple[int | None, bytes]]:
    """Split a section into complete records and fragments of records that span sections.

    Yields (None, records) for complete records, excluding the header, and (start section, fragment) for fragments.
    """
    start_section = layout.continued.get(section)
    has_header = section == layout.header_section
    pending = []
    for chunk in chunks:
        start = 0
        if pending or start_section is not None:
            record_tail = _RECORD.match(b'"' + chunk)
            start = record_tail.end() - 1 if record_tail else len(chunk)
            pending.append(chunk[:start])
            if not record_tail:
                continue
        if start_section is not None:
            yield start_section, b"".join(pending)
            start_section, pending = None, []
        end = _end_of_records(chunk, start)
        records = b"".join([*pending, chunk[start:end]])
        pending = [chunk[end:]] if end < len(chunk) else []
        if has_header and records.strip(b" \t\r\n"):
            records = records[_RECORD.match(records).end() :]
            has_header = False
        if not has_header:
            yield None, records
    if pending:
        yield section if start_section is None else start_section, b"".join(pending)


def _parse_records(
    records: bytes, width: int, column_indices: Mapping[str, int]
) -> Batches:
    """Parse the selected columns from complete, valid records. Short records are padded with empty fields."""
    padded_rows = []

    def pad_short_row(row: csv.InvalidRow) -> str:
        if row.text.strip(" \t"):
            padded_rows.append(f"{row.text}{',' * (width - row.actual_columns)}\n")
        return "skip" if row.actual_columns < width else "error"

    column_names = [str(position) for position in range(width)]
    # Prepend a line feed so that Arrow does not strip a byte-order mark from the first value.
    text = b"\n" + records.decode(errors="replace").encode()
    table = csv.read_csv(
        io.BytesIO(text),
        csv.ReadOptions(
            column_names=column_names, use_threads=False, block_size=len(text)
        ),
        csv.ParseOptions(newlines_in_values=True, invalid_row_handler=pad_short_row),
        csv.ConvertOptions(
            column_types=dict.fromkeys(column_names, pa.string()), check_utf8=False
        ),
    )
    yield from table.select(list(column_indices.values())).rename_columns(
        list(column_indices)
    ).to_batches(10_000)
    if padded_rows:
        yield from _parse_records("".join(padded_rows).encode(), width, column_indices)


def read_fields(
    lines_df: DataFrame,
    layouts: Mapping[str, CsvLayout],
    width: int,
    column_indices: Mapping[str, int],
) -> DataFrame:
    """Read the fields in `column_indices` (output name to position) as string columns.

    `lines_df` must be the same DataFrame that passed validation.
    """
    default_layout = CsvLayout(0, {})
    layout_overrides = {
        file: layout for file, layout in layouts.items() if layout != default_layout
    }

    def parse_complete_records(batches: Batches) -> Batches:
        for file, section, chunks in _iter_sections(batches):
            for start_section, records in _split_section(
                chunks, section, layout_overrides.get(file, default_layout)
            ):
                if start_section is None:
                    yield from _parse_records(records, width, column_indices)

    def extract_fragments(batches: Batches) -> Iterator[tuple]:
        for file, section, chunks in _iter_sections(batches):
            for start_section, fragment in (
                _split_section(chunks, section, layout_overrides[file])
                if file in layout_overrides
                else ()
            ):
                if start_section is not None:
                    yield file, start_section, section, fragment.decode(
                        errors="replace"
                    )

    def parse_reassembled_records(batches: Batches) -> Batches:
        for batch in batches:
            yield from _parse_records(
                "".join(batch["record"].to_pylist()).encode(), width, column_indices
            )

    schema = ", ".join(f"`{name}` string" for name in column_indices)
    records_df = map_batches(lines_df, parse_complete_records, schema)
    if not any(layout.continued for layout in layout_overrides.values()):
        return records_df
    fragments_df = _map_to_rows(
        lines_df,
        extract_fragments,
        "file string, began long, section long, part string",
    )
    record_expr = F.expr(
        "array_join(array_sort(collect_list(struct(section, part))).part, '') AS record"
    )
    return records_df.unionByName(
        map_batches(
            fragments_df.groupBy("file", "began").agg(record_expr),
            parse_reassembled_records,
            schema,
        )
    )
