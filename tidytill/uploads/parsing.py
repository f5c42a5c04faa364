"""Validate and parse uploads. Each file has its own header, and a malformed file or line never blocks the rest.

Lines are joined to their file's layout rather than grouped by file, so even a very large file
stays distributed across the cluster.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tidytill.functions.csv_text import split_fields, unquote
from tidytill.functions.text import has_content, parse_number, text_or_null
from tidytill.operators.joins import lookup_join
from tidytill.operators.rows import filter_not_null
from tidytill.schemas import RAW_CUSTOMERS, RAW_ORDERS
from tidytill.sources.csv_sections import validate_files
from tidytill.sources.tables import checkpoint_with_size

_BOM_PATTERN = "^\N{BYTE ORDER MARK}"

DATASETS = {"customers": RAW_CUSTOMERS, "orders": RAW_ORDERS}


def _required_columns() -> Column:
    columns_by_dataset = (
        F.when(F.col("dataset") == name, F.lit(schema.names))
        for name, schema in DATASETS.items()
    )
    return F.coalesce(*columns_by_dataset, F.array())


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    return lines.filter("line_no > 1").filter(has_content("line_text"))


def _parse_headers(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Parse each file's header into its `width`, the `positions` of the required columns and any `header_fault`."""
    headers = lines.filter("line_no = 1").select(
        "file_id", F.regexp_replace("line_text", _BOM_PATTERN, "").alias("header")
    )
    is_invalid = F.expr("names IS NULL OR missing_columns != ''")
    return (
        files.join(headers, "file_id", "left")
        .withColumns(
            {
                "names": F.transform(split_fields("header"), unquote),
                "required": _required_columns(),
            }
        )
        .withColumns(
            {
                "width": F.array_size("names"),
                "positions": F.expr(
                    "transform(required, name -> CAST(array_position(names, name) AS INT) - 1)"
                ),
                "missing_columns": F.expr(
                    "array_join(array_except(required, coalesce(names, array())), ',')"
                ),
            }
        )
        .withColumn(
            "header_fault",
            F.when(~has_content("header"), "empty").when(is_invalid, "bad_header"),
        )
    )


def check_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return a `verdict` for each file: 'empty', 'bad_header', 'header_only' or 'ok'."""
    line_counts = (
        _filter_data_lines(lines)
        .groupBy("file_id")
        .agg(F.expr("count(*) AS data_lines"))
    )
    return (
        _parse_headers(files, lines)
        .join(line_counts, "file_id", "left")
        .selectExpr(
            "file_id",
            "dataset",
            "coalesce(header_fault, IF(data_lines IS NULL, 'header_only', 'ok')) AS verdict",
            "missing_columns",
            "coalesce(data_lines, 0) AS data_lines",
        )
    )


def split_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Split the data lines of files with a valid header into `fields`, and attach each file's layout."""
    valid_files = _parse_headers(files, lines).filter("header_fault IS NULL")
    layouts = checkpoint_with_size(
        valid_files.select("file_id", "dataset", "received_at", "width", "positions")
    )
    lines_with_layout = lookup_join(
        _filter_data_lines(lines), layouts, ["file_id"], "inner"
    )
    return lines_with_layout.withColumn("fields", split_fields("line_text"))


def get_rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return `split_lines` rows with malformed quoting or more fields than the header. Fewer fields are allowed."""
    reason = F.expr(
        "CASE WHEN fields IS NULL THEN 'bad_quotes' WHEN size(fields) > width THEN 'extra_fields' END"
    )
    rejected_lines = filter_not_null(
        parsed_lines.withColumn("reason", reason), "reason"
    )
    return rejected_lines.select("file_id", "line_no", "dataset", "reason", "line_text")


def read_records(parsed_lines: DataFrame, dataset: str) -> DataFrame:
    """Return one dataset's valid `split_lines` rows as file_id, line_no, its raw columns and received_at."""
    schema = DATASETS[dataset]
    valid_lines = filter_not_null(
        parsed_lines.filter(F.col("dataset") == dataset), "fields"
    ).filter("size(fields) <= width")
    typed_columns = {
        f.name: (
            parse_number(f.name) if f.dataType == DoubleType() else text_or_null(f.name)
        )
        for f in schema
    }
    return (
        valid_lines.withColumns(
            {
                name: F.expr(f"get(fields, positions[{i}])")
                for i, name in enumerate(schema.names)
            }
        )
        .withColumns({name: unquote(name) for name in schema.names})
        .withColumns(typed_columns)
        .select("file_id", "line_no", *schema.names, "received_at")
    )


def validate_uploads(
    files: DataFrame, lines: DataFrame, lines_per_section: int = 10_000
) -> DataFrame:
    """Return (file_id, verdict, bad_record, num_records) for every file, using the rules of `validate_files`.

    Files are partitioned into sections of `lines_per_section` lines, so a large file is spread across many tasks.
    """
    first_line_numbers = checkpoint_with_size(
        lines.groupBy("file_id").agg(F.expr("min(line_no) AS first_line"))
    )
    text = F.coalesce("line_text", F.lit(""))
    text_without_bom = F.regexp_replace(text, _BOM_PATTERN, "")
    sections = lookup_join(lines, first_line_numbers, ["file_id"]).select(
        F.col("file_id").cast("string").alias("file"),
        F.expr(f"line_no DIV {lines_per_section} AS section"),
        "line_no",
        F.when(F.expr("line_no = first_line"), text_without_bom)
        .otherwise(text)
        .alias("line"),
    )
    validation_results = validate_files(
        sections.repartition("file", "section").sortWithinPartitions("file", "line_no")
    )
    all_files = files.join(
        validation_results.withColumn("file_id", F.col("file").cast("long")),
        "file_id",
        "left",
    )
    return all_files.selectExpr(
        "file_id", "coalesce(verdict, 'empty') AS verdict", "bad_record", "num_records"
    )
