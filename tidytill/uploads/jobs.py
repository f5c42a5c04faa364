"""Jobs that validate and load uploaded CSV files."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidytill.cleaning.customers import clean_customers
from tidytill.cleaning.orders import clean_orders
from tidytill.reports.files import unpivot_reports, write_standard_reports
from tidytill.session import run_concurrently
from tidytill.shop import Shop
from tidytill.sources.folders import resolve_output_folder
from tidytill.sources.tables import read_input, stage, write_table
from tidytill.uploads.parsing import (
    DATASETS,
    check_files,
    validate_uploads,
    read_records,
    get_rejected_lines,
    split_lines,
)

log = logging.getLogger(__name__)


def _read_uploads(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "csv_files"), read_input(
        spark, data_dir, "csv_lines"
    )


def _read_dataset(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    files, lines = _read_uploads(spark, data_dir)
    return read_records(
        split_lines(files.filter(F.col("dataset") == dataset), lines), dataset
    )


def check_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded file so that its branch can be notified before anything is loaded.

    The `verdict` is 'empty', 'bad_header', 'header_only' or 'ok'. Each row also includes the required columns
    missing from the header and the file's data line count.
    """
    return check_files(*_read_uploads(spark, data_dir))


def reject_malformed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify uploaded files that must be rejected entirely because parsing would drop rows or shift columns.

    This check supports multiline quoted values. The first malformed record determines the verdict: 'bad_quotes'
    for an unclosed quote or text after a closing quote, and 'extra_fields' for more fields than the header.
    `bad_record` is its position, counting the header as 1. Other files are 'empty', or 'ok' with `num_records`.
    """
    return validate_uploads(*_read_uploads(spark, data_dir))


def quarantine_csv_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write malformed lines from accepted files to the `quarantine` table.

    The reason is 'bad_quotes', or 'extra_fields' for a line with more fields than its header. Each line is stored
    unchanged with its file id and line number, and never affects the parsing of adjacent lines.
    """
    rejected_lines = get_rejected_lines(split_lines(*_read_uploads(spark, data_dir)))
    return write_table(
        rejected_lines, resolve_output_folder(spark, out_dir), "quarantine"
    )


def read_customer_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of all accepted customer uploads, with their file id, line number and arrival time.

    Fields are mapped to columns using each file's own header. Missing values become null; no other cleaning is
    applied.
    """
    return _read_dataset(spark, data_dir, "customers")


def read_order_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of all accepted order uploads, with their file id and line number.

    Fields are mapped to columns using each file's own header. Missing values and amounts that are not plain
    numbers, such as '$12.50', become null; no other cleaning is applied.
    """
    return _read_dataset(spark, data_dir, "orders").drop("received_at")


def load_csv_uploads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline from branch uploads to reports, quarantining invalid input.

    Writes `rejected_files`, `quarantine`, both clean tables and the four standard reports, using only the uploads
    and the catalogue. Returns the reports in long format, with one row per measure.
    """
    folder = resolve_output_folder(spark, out_dir)
    files, lines = _read_uploads(spark, data_dir)
    rejected_files, parsed_lines = run_concurrently(
        spark,
        partial(
            write_table,
            check_files(files, lines).filter("verdict != 'ok'"),
            folder,
            "rejected_files",
        ),
        partial(stage, split_lines(files, lines)),
    )
    raw_tables = {
        name: read_records(parsed_lines, name).select(*schema.names)
        for name, schema in DATASETS.items()
    }
    quarantined_lines, customers, orders = run_concurrently(
        spark,
        partial(write_table, get_rejected_lines(parsed_lines), folder, "quarantine"),
        partial(
            write_table,
            clean_customers(raw_tables["customers"]),
            folder,
            "customers_clean",
        ),
        lambda: write_table(
            clean_orders(stage(raw_tables["orders"])), folder, "orders_clean"
        ),
    )
    log.info(
        "Rejected %d files and %d lines; see %s",
        rejected_files.count(),
        quarantined_lines.count(),
        folder,
    )
    return unpivot_reports(
        write_standard_reports(orders, customers, Shop(spark, data_dir).catalog, folder)
    )
