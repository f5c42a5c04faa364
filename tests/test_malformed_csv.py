"""Test chunked CSV validation and parsing against a character-level reference parser. Malformed input is synthetic."""

import random

import pytest

from tests.support import assert_rows, create_df, run_sql
from tests.test_files import write_files
from tidytill.schemas import INPUT_TABLES, RAW_PRODUCTS
from tidytill.sources import folders
from tidytill.sources.text_files import csv_scan
from tidytill.uploads.jobs import reject_malformed_csv
from tidytill.uploads.parsing import validate_uploads


def reference_parse_csv(text: str) -> tuple[str, list[list[str]]]:
    """Return the validation status of the CSV text and the records parsed before the first error."""
    records = []
    fields = [""]
    state = "start"
    has_quotes = False
    for character in text.removeprefix("\N{BYTE ORDER MARK}") + "\n":
        if character == '"' and state != "plain":
            fields[-1] += '"' * (state == "closed")
            state = "closed" if state == "quoted" else "quoted"
            has_quotes = True
        elif state == "quoted" or character not in ",\r\n":
            if state == "closed":
                return "bad_quotes", records
            fields[-1] += character
            state = "plain" if state == "start" else state
        elif character == ",":
            fields, state = [*fields, ""], "start"
        else:
            if records and len(fields) > len(records[0]):
                return "extra_fields", records
            records += [fields] * bool(has_quotes or ",".join(fields).strip(" \t"))
            fields, state, has_quotes = [""], "start", False
    return "bad_quotes" if state == "quoted" else "ok" if records else "empty", records


def expected_validation_result(text: str) -> tuple:
    status, records = reference_parse_csv(text)
    is_malformed = status in ("bad_quotes", "extra_fields")
    return (
        status,
        len(records) + 1 if is_malformed else None,
        len(records) - 1 if status == "ok" else None,
    )


def random_records(
    rng: random.Random, count: int, bad_fields: tuple[str, ...] = ()
) -> str:
    fields = [
        "a",
        "",
        " ",
        '5" é',
        "\N{BYTE ORDER MARK}",
        '""',
        '" "',
        '"x,\ny"',
        '"\r\n""\n,\n\n"',
        '"\n"',
        *bad_fields,
    ]
    records = (",".join(rng.choices(fields, k=rng.randint(1, 3))) for _ in range(count))
    return "".join(
        record + rng.choice(["\n", "\n", "\r\n", "\r", "\n \t\n"]) for record in records
    )


@pytest.mark.parametrize("section_lines", [1, 3, 1_000])
def test_validation_is_independent_of_chunk_boundaries(spark, together, section_lines):
    rng = random.Random(0)
    texts = [
        random_records(rng, rng.randint(0, 6), ('"', '"a"b')[: file_id % 3])
        for file_id in range(600)
    ]
    files_df = create_df(
        spark, [(file_id,) for file_id in range(len(texts) + 1)], "file_id long"
    )
    lines = [
        (n, index, line or None)
        for n, text in enumerate(texts)
        for index, line in enumerate(text.split("\n"), 1)
    ]
    expected = [
        (file_id, *expected_validation_result(text))
        for file_id, text in enumerate([*texts, ""])
    ]
    assert {row[1] for row in expected} == {"ok", "empty", "bad_quotes", "extra_fields"}
    lines = create_df(spark, lines, INPUT_TABLES["csv_lines"])
    together(
        lambda section_lines: assert_rows(
            validate_uploads(files_df, lines, section_lines), expected
        )
    )


def test_shop_upload_validation_matches_reference_parser(spark, small_shop, empty_shop):
    query = """SELECT file_id, coalesce(string_agg(coalesce(line_text, ''), chr(10) ORDER BY line_no), '') AS text
        FROM csv_files LEFT JOIN csv_lines USING (file_id) GROUP BY file_id"""
    expected = [
        (row["file_id"], *expected_validation_result(row["text"]))
        for row in run_sql(small_shop, query).to_pylist()
    ]
    assert_rows(reject_malformed_csv(spark, small_shop), expected)
    assert reject_malformed_csv(spark, empty_shop).isEmpty()


@pytest.mark.parametrize("split_bytes", [61, 2**27])
def test_csv_scan_handles_blank_lines_and_mixed_line_endings_at_any_split_size(
    spark, tmp_path, configure, split_bytes
):
    multiline_row = 'P,"' + "many\nlines\n" * 20 + '"\n'
    text = (
        "\n" * 70
        + ",".join(RAW_PRODUCTS.names)
        + "\r\n"
        + multiline_row
        + random_records(random.Random(1), 80)
        + "end"
    )
    configure({"spark.sql.files.maxPartitionBytes": str(split_bytes)})
    scanned_df = csv_scan(
        spark, f"{write_files(tmp_path, {'products': text})}/products.csv", RAW_PRODUCTS
    )
    records = reference_parse_csv(text)[1][1:]
    assert_rows(
        scanned_df,
        [
            [field or None for field in record] + [None] * (4 - len(record))
            for record in records
        ],
    )


def test_large_and_small_folder_listing_strategies_match(spark, tmp_path, monkeypatch):
    folder = write_files(
        tmp_path, {"a b%20": "x", "empty": "", "_hidden": "x", "c": "xy"}
    )
    default_listing = folders.list_data_files(spark, folder)
    monkeypatch.setattr(folders, "_FEW_FILES", 0)
    assert folders.list_data_files(spark, folder) == default_listing
    assert [file[:2] for file in default_listing] == [("a b%20.csv", 1), ("c.csv", 2)]
