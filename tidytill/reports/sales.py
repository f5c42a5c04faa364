"""The four standard sales reports.

Their totals differ by design: each excludes orders that lack its grouping key, and only the regional
report includes all statuses. Orders are aggregated per customer before joining to customers, so
high-volume accounts do not skew the join.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidytill.functions.money import (
    comparable,
    money_sum,
    money_total,
    round_money,
    safe_ratio,
)
from tidytill.reports.enrichment import (
    ORDER_COUNT_EXPR,
    categorize_orders,
    with_listings,
)
from tidytill.reports.selection import filter_completed, filter_dated, is_churned

TOP_CUSTOMERS = 10
IS_NAMED = "name IS NOT NULL AND region IS NOT NULL"


def monthly_revenue(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute unrounded revenue from completed orders by month, omitting months that have none."""
    return (
        with_listings(filter_dated(filter_completed(orders)), catalog)
        .groupBy("order_year_month")
        .agg(money_total(times="listings").alias("total_revenue"))
    )


def select_named_customers(customers: DataFrame) -> DataFrame:
    """Select the ID, name and region of customers eligible for ranking (non-null name and region)."""
    return customers.filter(IS_NAMED).select("customer_id", "name", "region")


def customer_spend(
    orders: DataFrame, customers: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute each named customer's exact `total_spend` and `last_purchase` date from completed orders."""
    return (
        with_listings(filter_completed(orders), catalog)
        .groupBy("customer_id")
        .agg(
            money_sum(times="listings").alias("total_spend"),
            F.expr("max(order_date) AS last_purchase"),
        )
        .join(select_named_customers(customers), "customer_id")
    )


def spend_sort_order() -> list[Column]:
    """Return the sort keys for all customer rankings: spend descending, then customer ID ascending."""
    return [comparable("total_spend").desc(), F.col("customer_id")]


def spend_and_churn_columns(cutoff: date | None) -> list[Column]:
    """Return the `total_spend` and `churned` output columns for a ranking over `customer_spend`."""
    return [
        F.col("total_spend").cast("double"),
        is_churned("last_purchase", cutoff).alias("churned"),
    ]


def top_customers(
    orders: DataFrame,
    customers: DataFrame,
    catalog: DataFrame,
    cutoff: date | None,
    limit: int = TOP_CUSTOMERS,
) -> DataFrame:
    """Return the top customers by lifetime spend, flagged as churned if they have no completed order since `cutoff`."""
    return top_spenders(customer_spend(orders, customers, catalog), cutoff, limit)


def top_spenders(
    spend: DataFrame, cutoff: date | None, limit: int = TOP_CUSTOMERS
) -> DataFrame:
    """Build the `top_customers` report from the output of `customer_spend`."""
    top_rows = spend.orderBy(*spend_sort_order()).limit(limit)
    return top_rows.select(
        "customer_id", "name", "region", *spend_and_churn_columns(cutoff)
    )


def category_totals(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate completed orders by category into exact `revenue` and counts of non-null amounts and order IDs."""
    return (
        categorize_orders(filter_completed(orders), catalog)
        .groupBy("category")
        .agg(
            money_sum(times="listings").alias("revenue"),
            F.expr("sum(IF(amount IS NULL, 0, listings)) AS num_amounts"),
            F.expr(ORDER_COUNT_EXPR),
        )
    )


def category_performance(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute revenue, average value and count of completed orders per category, with amounts rounded to cents."""
    return compute_category_metrics(category_totals(orders, catalog))


def compute_category_metrics(totals: DataFrame) -> DataFrame:
    """Build the `category_performance` report from the output of `category_totals`."""
    return totals.select(
        "category",
        round_money("revenue").alias("total_revenue"),
        round_money(safe_ratio("revenue", "num_amounts")).alias("avg_order_value"),
        "num_orders",
    )


def regional_analysis(
    orders: DataFrame, customers: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Aggregate orders of all statuses by region into order count, customer count and revenue rounded to cents."""
    return compute_regional_metrics(
        with_listings(orders, catalog)
        .groupBy("customer_id")
        .agg(F.expr(ORDER_COUNT_EXPR), money_sum(times="listings").alias("revenue"))
        .join(customers, "customer_id")
    )


def compute_regional_metrics(by_customer: DataFrame) -> DataFrame:
    """Build `regional_analysis` from the `region`, `num_orders` and `revenue` of each customer with orders."""
    return (
        by_customer.filter("region IS NOT NULL")
        .groupBy("region")
        .agg(
            F.expr("sum(num_orders) AS num_orders"),
            round_money(F.sum("revenue")).alias("total_revenue"),
            F.expr("count(*) AS num_customers"),
            round_money(safe_ratio(F.sum("revenue"), F.count("*"))).alias(
                "avg_revenue_per_customer"
            ),
        )
    )
