"""Order filters by status, date and recency, shared across reports."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidytill.functions.dates import year_month
from tidytill.operators.rows import filter_not_null

CHURN_DAYS = 90
COMPLETED = "status = 'completed'"


def filter_completed(orders: DataFrame) -> DataFrame:
    """Return completed orders, which count toward revenue."""
    return orders.filter(COMPLETED)


def filter_dated(orders: DataFrame) -> DataFrame:
    """Return orders with a successfully parsed date. Downstream date or month filters do not reparse it."""
    return filter_not_null(orders, "order_date").withColumn(
        "order_year_month", year_month("order_date")
    )


def filter_purchases(orders: DataFrame) -> DataFrame:
    """Return the purchase history: completed orders with a non-null date and customer ID."""
    return filter_dated(filter_completed(orders).filter("customer_id IS NOT NULL"))


def latest_order_date(orders: DataFrame) -> date | None:
    """Return the latest order date across all statuses, or None if no order has a date."""
    return orders.agg(F.max("order_date")).first()[0]


def recency_cutoff(latest_date: date | None, days: int = CHURN_DAYS) -> date | None:
    """Return the inclusive start date of the lookback window, or None if `latest_date` is None."""
    return latest_date and latest_date - timedelta(days)


def date_literal(value: date | None) -> Column:
    """Return a date literal, or a date-typed null if `value` is None."""
    return F.lit(value).cast("date")


def is_churned(last_purchase_col: str, cutoff: date | None) -> Column:
    """Return a non-null flag that is true unless the last completed order is on or after the cutoff."""
    return F.coalesce(F.col(last_purchase_col) < date_literal(cutoff), F.lit(True))


def filter_recent(orders: DataFrame, cutoff: date | None) -> DataFrame:
    """Return orders dated on or after the cutoff."""
    return filter_dated(orders).filter(F.col("order_date") >= date_literal(cutoff))
