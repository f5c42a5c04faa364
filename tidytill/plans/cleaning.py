"""The cleaning stage, which transforms raw CSV files into clean CSV files."""

import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidytill.cleaning.customers import (
    UNPARSEABLE_SIGNUP,
    as_clean_customers,
    dedup_latest,
    standardize_customers,
)
from tidytill.cleaning.orders import (
    UNPARSEABLE_ORDER_DATE,
    impute_amounts,
    standardize_and_filter_orders,
)
from tidytill.operators.rows import missing_to_null
from tidytill.operators.summaries import observe_counts
from tidytill.plans.outputs import OutputFolder
from tidytill.quality.profiles import (
    find_unparseable_order_dates,
    find_unparseable_signup_dates,
)
from tidytill.schemas import CLEAN_ORDERS, RAW_CUSTOMERS, RAW_ORDERS, RAW_PRODUCTS
from tidytill.session import run_concurrently, map_concurrently
from tidytill.sources.folders import fingerprint
from tidytill.sources.tables import stage
from tidytill.sources.text_files import read_validated_csv, csv_path

log = logging.getLogger(__name__)

RAW_FILES = {"customers": RAW_CUSTOMERS, "orders": RAW_ORDERS, "products": RAW_PRODUCTS}


class CleaningResult(NamedTuple):
    """The rows (cheap to rescan) and cleaning metrics of a newly written clean table."""

    rows: DataFrame
    counts: dict[str, int]


class _PreparedTable(NamedTuple):
    """A clean table ready to be written. Call `counts` only after writing `to_write`."""

    rows: DataFrame
    to_write: DataFrame
    date_rejects: DataFrame
    counts: Callable[[], dict[str, int]]


def read_raw(
    spark: SparkSession, raw_dir: str, name: str, *, allow_empty: bool = False
) -> DataFrame:
    """Read and validate one of the `RAW_FILES` with its schema, converting missing values to null."""
    return missing_to_null(
        read_validated_csv(
            spark, csv_path(raw_dir, name), RAW_FILES[name], allow_empty=allow_empty
        )
    )


def _profile_conditions(columns: Sequence[str], phase: str) -> dict[str, str]:
    return {f"rows_{phase}": "true"} | {
        f"{column}_nulls_{phase}": f"{column} IS NULL" for column in columns
    }


def _prepare_customers(raw: DataFrame) -> _PreparedTable:
    raw, get_before_counts = observe_counts(
        raw, **_profile_conditions(raw.columns, "before")
    )
    standardized_df, get_issue_counts = observe_counts(
        standardize_customers(raw), unreadable_dates=UNPARSEABLE_SIGNUP
    )
    standardized_df = stage(standardized_df)
    clean_df = stage(as_clean_customers(dedup_latest(standardized_df)))
    output_df, get_after_counts = observe_counts(
        clean_df,
        **_profile_conditions(raw.columns, "after"),
        invalid_emails="NOT is_valid_email",
    )

    def get_counts() -> dict[str, int]:
        counts = get_before_counts() | get_after_counts() | get_issue_counts()
        return counts | {
            "duplicates_removed": counts["rows_before"] - counts["rows_after"]
        }

    return _PreparedTable(
        clean_df, output_df, find_unparseable_signup_dates(standardized_df), get_counts
    )


def _prepare_orders(raw: DataFrame) -> _PreparedTable:
    raw, get_before_counts = observe_counts(
        raw, **_profile_conditions(raw.columns, "before")
    )
    standardized_df, get_issue_counts = observe_counts(
        standardize_and_filter_orders(raw),
        unreadable_dates=UNPARSEABLE_ORDER_DATE,
        amounts_missing="amount IS NULL",
    )
    # Imputation scans the orders more than once, so stage as Parquet to avoid reparsing the CSV.
    standardized_df = stage(
        standardized_df.selectExpr(
            *CLEAN_ORDERS.names, "IF(order_date IS NULL, date_text, NULL) AS date_text"
        )
    )
    clean_df = impute_amounts(standardized_df.drop("date_text"))
    output_df, get_after_counts = observe_counts(
        clean_df, **_profile_conditions(raw.columns, "after")
    )

    def get_counts() -> dict[str, int]:
        counts = get_before_counts() | get_after_counts() | get_issue_counts()
        return counts | {
            "dropped_keyless": counts["rows_before"] - counts["rows_after"],
            "amounts_filled": counts["amounts_missing"] - counts["amount_nulls_after"],
        }

    return _PreparedTable(
        clean_df, output_df, find_unparseable_order_dates(standardized_df), get_counts
    )


_CLEANERS = {"customers": _prepare_customers, "orders": _prepare_orders}


def _build_cleaning_log(
    table_name: str, counts: dict[str, int], date_rejects_df: DataFrame
) -> DataFrame:
    def format_entry(metric: str) -> str:
        column, _, phase = metric.partition("_nulls_")
        return f"'nulls_{phase}', '{column}'" if phase else f"'{metric}', 'all'"

    values = (
        f"('{table_name}', {format_entry(metric)}, {n}L)"
        for metric, n in counts.items()
        if metric != "unreadable_dates"
    )
    grouped_rejects = date_rejects_df.groupBy(
        "table_name",
        F.expr("'unreadable_date' AS entry"),
        F.expr("date_text AS detail"),
    )
    metrics_df = date_rejects_df.sparkSession.sql(
        f"VALUES {', '.join(values)}"
    ).coalesce(1)
    return grouped_rejects.agg(F.expr("count(*) AS num_rows")).union(metrics_df)


def find_pending_exports(
    raw_dir: str, outputs: OutputFolder, resume: bool
) -> dict[str, str]:
    """Return the fingerprint of each export to clean. With `resume`, skip those with complete, up-to-date outputs."""
    fingerprints = {
        name: fingerprint(outputs.spark, csv_path(raw_dir, name)) for name in _CLEANERS
    }

    def is_up_to_date(name: str) -> bool:
        return all(
            outputs.is_current(f"{name}_{suffix}", fingerprints[name])
            for suffix in ("clean", "date_rejects", "log")
        )

    return {
        name: source_fingerprint
        for name, source_fingerprint in fingerprints.items()
        if not (resume and is_up_to_date(name))
    }


def write_cleaned(
    outputs: OutputFolder, raw: dict[str, DataFrame], fingerprints: dict[str, str]
) -> dict[str, CleaningResult]:
    """Clean the `raw` tables selected by `find_pending_exports`. Write each with its date rejects, then its log."""
    spark = outputs.spark

    def clean_and_write(name: str) -> CleaningResult:
        table = _CLEANERS[name](raw[name])
        outputs.begin(f"{name}_log")
        run_concurrently(
            spark,
            lambda: outputs.write(f"{name}_clean", table.to_write, fingerprints[name]),
            lambda: outputs.write(
                f"{name}_date_rejects", table.date_rejects, fingerprints[name]
            ),
        )
        counts = table.counts()
        outputs.write(
            f"{name}_log",
            _build_cleaning_log(name, counts, table.date_rejects),
            fingerprints[name],
        )
        log.info(
            "Wrote %s: %s",
            outputs.path(f"{name}_clean"),
            ", ".join(f"{k}={n}" for k, n in counts.items()),
        )
        return CleaningResult(table.rows, counts)

    return {
        f"{name}_clean": result
        for name, result in map_concurrently(
            spark, clean_and_write, fingerprints
        ).items()
    }


def run_cleaning(
    spark: SparkSession, raw_dir: str, out_dir: str, *, resume: bool = False
) -> dict[str, CleaningResult]:
    """Clean `customers.csv` and `orders.csv` of `raw_dir` into `customers_clean.csv` and `orders_clean.csv`.

    Beside each go `<table>_date_rejects.csv`, the records whose date is unreadable, and `<table>_log.csv`.
    Both inputs are checked before anything is written. With `resume`, a table whose outputs are complete for
    this very input is left alone. Returns each clean table written, by name.
    """
    outputs = OutputFolder(spark, out_dir)
    fingerprints = find_pending_exports(raw_dir, outputs, resume)
    raw_dfs = map_concurrently(
        spark, partial(read_raw, spark, raw_dir, allow_empty=True), fingerprints
    )
    return write_cleaned(outputs, raw_dfs, fingerprints)


def read_cleaning_log(spark: SparkSession, processed_dir: str) -> DataFrame:
    """Read the logs written by `run_cleaning` as (table_name, entry, detail, num_rows).

    'unreadable_date' has one row per distinct unparseable string; 'nulls_before' and 'nulls_after' have one per
    raw column. The other entries are the row counts from the two cleaning reports, with `detail` set to 'all'.
    """
    logs = map_concurrently(
        spark, OutputFolder(spark, processed_dir).read, ["customers_log", "orders_log"]
    )
    return logs["customers_log"].unionByName(logs["orders_log"])
