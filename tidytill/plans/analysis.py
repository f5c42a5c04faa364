"""The analysis stage and the end-to-end pipeline from raw files to reports."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidytill.plans.cleaning import (
    CleaningResult,
    find_pending_exports,
    read_raw,
    write_cleaned,
)
from tidytill.plans.outputs import CLEAN_TABLES, OutputFolder
from tidytill.quality.reconciliation import aggregate_audit_metrics, log_unmatched
from tidytill.reports.files import build_report, report_sort_order
from tidytill.reports.summaries import summarize_orders
from tidytill.schemas import REPORTS
from tidytill.session import run_concurrently, map_concurrently
from tidytill.sources.folders import fingerprint
from tidytill.sources.tables import checkpoint, stage
from tidytill.sources.text_files import csv_path

log = logging.getLogger(__name__)


def _write_reports(
    outputs: OutputFolder,
    raw_dir: str,
    products_df: DataFrame,
    cleaning_results: Mapping[str, CleaningResult],
    resume: bool,
) -> list[str]:
    spark = outputs.spark
    source_fingerprint = fingerprint(
        spark, *map(outputs.path, CLEAN_TABLES), csv_path(raw_dir, "products")
    )
    pending_reports = [
        name
        for name in REPORTS
        if not (resume and outputs.is_current(name, source_fingerprint))
    ]
    if not pending_reports:
        return []

    def load_table(name: str) -> DataFrame:
        # Both summaries scan the orders, so stage as Parquet to parse the CSV only once.
        return (
            cleaning_results[name].rows
            if name in cleaning_results
            else stage(outputs.read(name, allow_empty=False))
        )

    orders_df, customers_df = run_concurrently(
        spark, lambda: load_table("orders_clean"), lambda: load_table("customers_clean")
    )
    summaries = summarize_orders(orders_df, customers_df, products_df)

    def write_report(name: str) -> None:
        outputs.write(
            name,
            build_report(name, summaries).orderBy(*report_sort_order(name)),
            source_fingerprint,
        )
        log.info("Wrote %s", outputs.path(name))

    audit_df = aggregate_audit_metrics(summaries.by_customer)
    run_concurrently(
        spark,
        lambda: log_unmatched(audit_df),
        lambda: map_concurrently(spark, write_report, pending_reports),
    )
    return pending_reports


def run_analysis(
    spark: SparkSession, processed_dir: str, raw_dir: str, *, resume: bool = False
) -> list[str]:
    """Write the four standard reports into `processed_dir`, from its clean tables and the raw `products.csv`.

    Fails before writing if an input is missing, malformed, partly written or has no rows. With `resume`,
    a report that is complete for these very inputs is left alone. Returns the names of the reports written.
    """
    products_df = checkpoint(read_raw(spark, raw_dir, "products"))
    return _write_reports(
        OutputFolder(spark, processed_dir), raw_dir, products_df, {}, resume
    )


def run_end_to_end(
    spark: SparkSession, raw_dir: str, out_dir: str, *, resume: bool = False
) -> list[str]:
    """Build two clean tables and four reports in `out_dir` from the three CSV inputs in `raw_dir`.

    Fails before writing if an input is missing, empty, malformed or lacks a column. With `resume`,
    continues where a previous run on the same inputs stopped. Returns the names of the outputs written.
    """
    outputs = OutputFolder(spark, out_dir)
    fingerprints = find_pending_exports(raw_dir, outputs, resume)
    raw_dfs = map_concurrently(
        spark, partial(read_raw, spark, raw_dir), ["products", *fingerprints]
    )
    products_df, cleaning_results = run_concurrently(
        spark,
        lambda: checkpoint(raw_dfs["products"]),
        lambda: write_cleaned(outputs, raw_dfs, fingerprints),
    )
    return [
        *cleaning_results,
        *_write_reports(outputs, raw_dir, products_df, cleaning_results, resume),
    ]
