"""I/O for CSV with headers and JSON Lines. The CSV table `orders` is the file or folder of part files `orders.csv`."""

import csv
import io
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tidytill.functions.text import parse_number, text_or_null
from tidytill.sources.csv_sections import (
    PARSE_ERRORS,
    CsvLayout,
    read_file_sections,
    validate_files,
    read_fields,
    read_header,
)
from tidytill.sources.errors import InputError, require_columns
from tidytill.sources.folders import join_path, exists, is_hidden, list_names

# Standard CSV: embedded quotes are doubled, and leading and trailing whitespace is preserved.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Keep part files small, because most tools cannot split a multiline CSV file across tasks.
_MAX_ROWS_PER_FILE = 1_000_000


def csv_path(folder: str, name: str) -> str:
    """Return the path of the CSV table `name` in `folder`."""
    return join_path(folder, f"{name}.csv")


def _cast_field(field: StructField) -> Column:
    if field.dataType == DoubleType():
        return parse_number(field.name).alias(field.name)
    return text_or_null(field.name, ("",)).try_cast(field.dataType).alias(field.name)


class CsvInput(NamedTuple):
    """A validated CSV file, or folder of part files that share a header."""

    lines: DataFrame
    layouts: dict[str, CsvLayout]
    header: list[str]
    num_records: int


def check_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Run `validate_files` on `folder` and return (file_name, verdict, bad_record, num_records) for each file."""
    file_names = [(name,) for name in list_names(spark, folder) if not is_hidden(name)]
    file_name_expr = F.expr(
        "url_decode(replace(substring_index(file, '/', -1), '+', '%2B'))"
    )
    validation_df = validate_files(read_file_sections(spark, folder)).withColumn(
        "file_name", file_name_expr
    )
    all_files_df = spark.createDataFrame(file_names, "file_name string").join(
        validation_df, "file_name", "left"
    )
    return all_files_df.selectExpr(
        "file_name",
        "coalesce(verdict, 'empty') AS verdict",
        "bad_record",
        "num_records",
    )


def open_csv(spark: SparkSession, path: str) -> CsvInput:
    """Validate a CSV input in one parallel scan.

    Raises `InputError` if the input is missing, empty or malformed, listing every malformed file.
    Part files must share a header; a mismatched file is rejected rather than read with misaligned columns.
    Collects one row per file to the driver, which is comparable to the file listing Spark already holds.
    """
    if not exists(spark, path):
        raise InputError(f"{path} does not exist")
    lines_df = read_file_sections(spark, path)
    files = sorted(
        file for file in validate_files(lines_df).collect() if file.verdict != "empty"
    )
    if not files:
        raise InputError(f"{path} is empty")
    if malformed := [file for file in files if file.verdict in PARSE_ERRORS]:
        raise InputError(
            "; ".join(
                f"{f.file} has {PARSE_ERRORS[f.verdict]} in record {f.bad_record}"
                for f in malformed
            )
        )
    raw_headers = (
        file.header or read_header(lines_df, file.file, file.header_section)
        for file in files
    )
    headers = [
        next(csv.reader(io.StringIO(text, newline="")), []) for text in raw_headers
    ]
    if mismatched := [
        file.file for file, header in zip(files, headers) if header != headers[0]
    ]:
        raise InputError(
            f"the header of {', '.join(mismatched)} differs from that of {files[0].file}"
        )
    layouts = {
        file.file: CsvLayout(file.header_section, dict(file.continued))
        for file in files
    }
    return CsvInput(
        lines_df, layouts, headers[0], sum(file.num_records for file in files)
    )


def read_validated_csv(
    spark: SparkSession, path: str, schema: StructType, *, allow_empty: bool = False
) -> DataFrame:
    """Validate the input with `open_csv`, then read the columns in `schema` by header name.

    Empty fields, fields missing from short records and values that cannot be cast become null. Raises
    `InputError` if a column is missing, or if there are no data rows and `allow_empty` is False.
    """
    source = open_csv(spark, path)
    require_columns(path, source.header, schema.names)
    if not (allow_empty or source.num_records):
        raise InputError(f"{path} has no rows")
    column_indices = {name: source.header.index(name) for name in schema.names}
    return read_fields(
        source.lines, source.layouts, len(source.header), column_indices
    ).select(*map(_cast_field, schema))


def csv_scan(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV input with `read_validated_csv`, allowing header-only input."""
    return read_validated_csv(spark, path, schema, allow_empty=True)


def csv_sink(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the CSV table `name` in `folder` and read it back.

    Nulls are written as empty fields and dates as YYYY-MM-DD. Sort order is preserved across part files.
    """
    path = csv_path(folder, name)
    rows_per_file = (
        int(df.sparkSession.conf.get("spark.sql.files.maxRecordsPerFile"))
        or _MAX_ROWS_PER_FILE
    )
    df.write.options(**_DIALECT, maxRecordsPerFile=rows_per_file).csv(
        path, mode="overwrite"
    )
    return df.sparkSession.read.options(**_DIALECT).csv(
        path, df.schema, multiLine=True, lineSep="\n"
    )


def json_record(*columns: str) -> Column:
    """Serialize the columns as a flat JSON object, including null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def json_sink(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the JSON Lines table `name` in `folder` and read it back."""
    path = join_path(folder, f"{name}.json")
    df.write.json(path, mode="overwrite", ignoreNullFields=False)
    return df.sparkSession.read.json(path, df.schema)
