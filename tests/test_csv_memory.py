"""Tests that tasks stream CSV sections one chunk at a time. All data, including malformed input, is synthetic."""

import random
import tracemalloc
from collections import defaultdict

import pyarrow as pa
import pytest

from tests.support import assert_rows
from tests.test_files import write_files
from tests.test_malformed_csv import random_records, reference_parse_csv
from tidytill.schemas import RAW_PRODUCTS
from tidytill.sources import csv_sections
from tidytill.sources.csv_sections import CsvLayout
from tidytill.sources.shipping import map_batches
from tidytill.sources.text_files import csv_scan, open_csv

LINE = f'1,"{"x," * 500}"'
BATCHES, BATCH_LINES = 10, 5_000
SECTION_BYTES = BATCHES * BATCH_LINES * len(LINE)


def make_batch(lines: list[str]) -> pa.RecordBatch:
    return pa.record_batch(
        {"file": ["a.csv"] * len(lines), "section": [0] * len(lines), "line": lines}
    )


def make_large_section(lines: list[str] | None = None) -> list[pa.RecordBatch]:
    return [
        make_batch(["id,note"]),
        *[make_batch(lines or [LINE] * BATCH_LINES)] * BATCHES,
    ]


def measure_peak_memory(fn) -> tuple:
    tracemalloc.start()
    try:
        return fn(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.fixture
def count_rows(monkeypatch):
    """Return a function that runs the CSV read task in-process and counts its output rows."""
    monkeypatch.setattr(
        csv_sections,
        "map_batches",
        lambda batches, kernel, schema: kernel(iter(batches)),
    )
    return lambda batches: sum(
        map(len, csv_sections.read_fields(batches, {}, 2, {"id": 0, "note": 1}))
    )


def test_summarizing_section_uses_bounded_memory():
    section = make_large_section()
    (summary,), peak_bytes = measure_peak_memory(
        lambda: list(csv_sections._summarize_sections(iter(section)))
    )
    assert summary[2] == "id,note" and summary[3][0] == 1 + BATCHES * BATCH_LINES
    assert peak_bytes < SECTION_BYTES / 4


def test_reading_section_uses_bounded_memory(count_rows):
    section = make_large_section()
    num_rows, peak_bytes = measure_peak_memory(lambda: count_rows(section))
    assert num_rows == BATCHES * BATCH_LINES and peak_bytes < SECTION_BYTES / 4


def test_memory_is_bounded_when_most_lines_end_inside_quotes(count_rows):
    section = make_large_section(
        ['1,"', *["x" * 1_000] * 248, '"'] * (BATCH_LINES // 250)
    )
    num_rows, peak_bytes = measure_peak_memory(lambda: count_rows(section))
    assert num_rows == BATCHES * BATCH_LINES // 250 and peak_bytes < SECTION_BYTES / 4


def test_memory_is_bounded_when_section_starts_with_closing_quote():
    section = [
        make_batch(['"']),
        *[make_batch([LINE.replace('"', "")] * BATCH_LINES)] * BATCHES,
    ]
    (summary,), peak_bytes = measure_peak_memory(
        lambda: list(csv_sections._summarize_sections(iter(section)))
    )
    assert (
        summary[4].records == 1 + BATCHES * BATCH_LINES
        and summary[4].ending == "closed"
    )
    assert peak_bytes < SECTION_BYTES / 4


@pytest.mark.parametrize("chosen", [None, 100_000])
def test_arrow_batch_size_is_bounded_for_long_lines(
    spark, tmp_path, monkeypatch, chosen
):
    session = spark.newSession()
    product_name = "x" * 10_000
    if chosen:
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(chosen))

    def check_batch_size(batch: pa.RecordBatch) -> pa.RecordBatch:
        if batch.nbytes > 1.5 * (chosen or 2**21):
            raise ValueError(f"a batch of {batch.nbytes} bytes")
        return batch

    def map_batches_with_size_check(df, kernel, schema):
        return map_batches(
            df, lambda batches: kernel(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(csv_sections, "map_batches", map_batches_with_size_check)
    text = ",".join(RAW_PRODUCTS.names) + f"\nP1,{product_name},Garden,2.5" * 1_000
    products_df = csv_scan(
        session,
        f"{write_files(tmp_path, {'products': text})}/products.csv",
        RAW_PRODUCTS,
    )
    assert_rows(products_df, [["P1", product_name, "Garden", 2.5]] * 1_000)


@pytest.mark.parametrize("piece_bytes", [1, 7, 30])
def test_summaries_are_independent_of_chunk_size(monkeypatch, piece_bytes):
    rng = random.Random(2)
    texts = [
        random_records(rng, rng.randint(0, 8), ('"', '"a"b')[: i % 3])
        for i in range(500)
    ]

    def summarize(text: str) -> tuple:
        ((_, _, first_record, *parse_results),) = csv_sections._summarize_sections(
            iter([make_batch(text.split("\n"))])
        )
        has_complete_record = parse_results[0].records > (
            parse_results[0].ending != "closed"
        )
        return has_complete_record and first_record, [
            result._replace(last_commas=0) if result.ending == "closed" else result
            for result in parse_results
        ]

    expected = list(map(summarize, texts))
    monkeypatch.setattr(csv_sections, "_PIECE_BYTES", piece_bytes)
    assert list(map(summarize, texts)) == expected


def test_split_section_separates_fragments_of_records_spanning_sections():
    chunks = [b"a\n", b'b"\n1,"c\n', b'd"\n2,"e\n', b"f\n"]
    fragments = defaultdict(bytes)
    for start_section, text in csv_sections._split_section(
        chunks, 5, CsvLayout(0, {5: 0, 9: 5})
    ):
        fragments[start_section] += text
    assert fragments == {0: b'a\nb"\n', None: b'1,"c\nd"\n', 5: b'2,"e\nf\n'}


@pytest.mark.parametrize(("batch_lines", "split_bytes"), [(1, 200), (3, 2**27)])
def test_reassembles_records_across_chunk_boundaries(
    spark, tmp_path, configure, batch_lines, split_bytes
):
    header = ",".join(RAW_PRODUCTS.names) + ',"a\nnote"\n'
    text = (
        "\n \n" * 3
        + header
        + 'P,"'
        + "many\nlines\n" * 60
        + '"\n'
        + random_records(random.Random(3), 200)
    )
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_lines),
            "spark.sql.files.maxPartitionBytes": str(split_bytes),
        }
    )
    products_df = csv_scan(
        spark, f"{write_files(tmp_path, {'products': text})}/products.csv", RAW_PRODUCTS
    )
    records = reference_parse_csv(text)[1][1:]
    assert_rows(
        products_df,
        [
            [field or None for field in record] + [None] * (4 - len(record))
            for record in records
        ],
    )


@pytest.mark.parametrize("blank_lines", [0, 4_500])
def test_reads_multi_megabyte_header_without_truncation(
    spark, tmp_path, configure, blank_lines
):
    long_name = ("x" * 999 + "\n") * 100
    header = ",".join([f'"{long_name}"'] * 30 + RAW_PRODUCTS.names)
    text = (
        " " * 999 + "\n"
    ) * blank_lines + f"{header}\n{',' * 30}P1,Rake,Garden,2.5\n"
    configure({"spark.sql.files.maxPartitionBytes": str(2**22)})
    path = f"{write_files(tmp_path, {'products': text})}/products.csv"
    assert open_csv(spark, path).header == [long_name] * 30 + RAW_PRODUCTS.names
    assert_rows(csv_scan(spark, path, RAW_PRODUCTS), [["P1", "Rake", "Garden", 2.5]])
