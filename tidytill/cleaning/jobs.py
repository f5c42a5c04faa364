"""Jobs that clean the raw exports and report how their values are parsed."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidytill.cleaning.customers import (
    UNPARSEABLE_SIGNUP,
    as_clean_customers,
    dedup_latest,
    merge_records,
)
from tidytill.cleaning.free_text_dates import guess_dates
from tidytill.cleaning.orders import UNPARSEABLE_ORDER_DATE, product_medians
from tidytill.functions.dates import (
    order_date_form,
    parse_order_date,
    parse_signup_time,
)
from tidytill.functions.text import text_or_null
from tidytill.operators.summaries import observe_counts
from tidytill.quality.profiles import date_rejects
from tidytill.schemas import CLEAN_ORDERS
from tidytill.shop import Shop
from tidytill.sources.folders import resolve_output_folder
from tidytill.sources.tables import write_table

log = logging.getLogger(__name__)


def clean_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write `customers_clean`, with one standardized row per customer.

    Deduplicates by id, keeping the record with the latest signup without merging fields. Strings are trimmed,
    emails are lowercased, and blank regions become 'Unknown'. Invalid emails are kept and flagged by
    `is_valid_email`, so those customers' orders still count. Logs the number of unparseable signup dates.
    """
    records, get_counts = observe_counts(
        Shop(spark, data_dir).customer_records, unreadable=UNPARSEABLE_SIGNUP
    )
    output_df = write_table(
        as_clean_customers(dedup_latest(records)),
        resolve_output_folder(spark, out_dir),
        "customers_clean",
    )
    log.info("Unreadable signup dates: %d", get_counts()["unreadable"])
    return output_df


def clean_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write `orders_clean`, the typed order table for downstream reports.

    Drops only rows missing both order id and customer id; duplicates are kept. Dates are parsed from mixed
    formats, missing amounts are imputed with the exact product median, and status is normalized to completed,
    pending, cancelled or refunded. Logs the number of unparseable dates.
    """
    orders, get_counts = observe_counts(
        Shop(spark, data_dir).filled_orders, unreadable=UNPARSEABLE_ORDER_DATE
    )
    output_df = write_table(
        orders.select(*CLEAN_ORDERS.names),
        resolve_output_folder(spark, out_dir),
        "orders_clean",
    )
    log.info("Unreadable order dates: %d", get_counts()["unreadable"])
    return output_df


def merge_customer_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write `customers_merged`, with the latest usable name, email and region for each customer.

    `clean_customers` keeps the latest record even if an older one is more complete. This table, intended for
    mailings and support, instead takes each field from the latest record with a usable value. It also includes
    the first and last signup dates and the record count.
    """
    merged_df = merge_records(Shop(spark, data_dir).customer_records)
    return write_table(
        merged_df, resolve_output_folder(spark, out_dir), "customers_merged"
    )


def product_median_amounts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write `product_medians`, the per-product medians used to impute missing amounts.

    Contains one row per distinct product string in the orders, with counts of known and missing amounts. The
    median is exact, covers all statuses, and is null for products with no known amount.
    """
    orders = Shop(spark, data_dir).unfilled_orders
    counts = (
        orders.filter("product IS NOT NULL")
        .groupBy("product")
        .agg(
            F.expr("count(amount) AS known_amounts"),
            F.expr("count_if(amount IS NULL) AS missing_amounts"),
        )
    )
    medians = counts.join(product_medians(orders), "product", "left")
    return write_table(
        medians, resolve_output_folder(spark, out_dir), "product_medians"
    )


def _count_date_strings(raw_df: DataFrame, column: str) -> DataFrame:
    date_strings = raw_df.select(text_or_null(column).alias("date_text")).dropna()
    return date_strings.groupBy("date_text").agg(F.expr("count(*) AS num_rows"))


def parse_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed date and row count for each distinct order date string.

    `date_form` is the matched format: 'iso', 'day_first' for slashes, 'month_first' for hyphens, 'fallback' for
    any other signup format, or 'unreadable'. Use it to check a new source for swapped days and months.
    """
    return _count_date_strings(Shop(spark, data_dir).raw_orders, "order_date").select(
        "date_text",
        parse_order_date("date_text").alias("order_date"),
        order_date_form("date_text").alias("date_form"),
        "num_rows",
    )


def parse_signup_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed date, time and row count for each distinct signup string.

    Unlike order dates, ambiguous signup dates are always parsed month-first. The time is included because it
    orders same-day records during deduplication. Date and time are both null for unparseable strings.
    """
    return (
        _count_date_strings(Shop(spark, data_dir).raw_customers, "signup_date")
        .withColumn("signup_at", parse_signup_time("date_text"))
        .selectExpr(
            "date_text",
            "CAST(signup_at AS DATE) AS signup_date",
            "right(CAST(signup_at AS STRING), 8) AS signup_time",
            "num_rows",
        )
    )


def guess_free_text_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a date for each unparseable date string, or report the failure reason.

    Returns one row per source table and string, with its row count. Handles two-digit years, weekdays, ordinals,
    time zones, Unix timestamps and spreadsheet serial dates; `reading` names the matching rule. Inferred dates
    are suggestions for correcting the source data and are never written to the clean tables.
    """
    shop = Shop(spark, data_dir)
    rejected_df = date_rejects(shop.customer_records, shop.unfilled_orders)
    date_strings = rejected_df.groupBy("table_name", "date_text").agg(
        F.expr("count(*) AS num_rows")
    )
    return guess_dates(
        date_strings, "date_text", slashes_day_first=F.expr("table_name = 'orders'")
    )
