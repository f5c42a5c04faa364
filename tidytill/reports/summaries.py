"""Shared aggregates that produce all standard reports in two scans of the orders instead of one or two per report."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidytill.functions.dates import year_month
from tidytill.functions.money import money_sum
from tidytill.reports import sales
from tidytill.reports.enrichment import (
    ORDER_COUNT_EXPR,
    MATCH_COUNTS,
    join_products,
    with_match_counts,
)
from tidytill.reports.selection import COMPLETED, filter_completed
from tidytill.session import run_concurrently
from tidytill.sources.tables import checkpoint


class OrderSummaries(NamedTuple):
    """Checkpointed aggregates of all orders by customer ID, and of completed orders by month and category.

    Each report method returns the same result as the function of the same name in `sales`.
    """

    by_customer: DataFrame
    by_month_and_category: DataFrame

    def latest_order_date(self) -> date | None:
        return self.by_customer.agg(F.max("last_order")).first()[0]

    def monthly_revenue(self) -> DataFrame:
        by_month = self.by_month_and_category.filter(
            "order_year_month IS NOT NULL"
        ).groupBy("order_year_month")
        return by_month.agg(F.expr("double(sum(revenue)) AS total_revenue"))

    def top_customers(self, cutoff: date | None) -> DataFrame:
        return sales.top_spenders(
            self.by_customer.filter(f"has_purchased AND {sales.IS_NAMED}"), cutoff
        )

    def category_performance(self) -> DataFrame:
        return sales.compute_category_metrics(
            _sum_totals(
                self.by_month_and_category.filter("category IS NOT NULL"), "category"
            )
        )

    def regional_analysis(self) -> DataFrame:
        return sales.compute_regional_metrics(self.by_customer)


def _sum_totals(totals: DataFrame, *keys: str) -> DataFrame:
    return totals.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("revenue", "num_amounts", "num_orders"))
    )


def _aggregate_by_customer(
    orders: DataFrame, customers: DataFrame, catalog: DataFrame
) -> DataFrame:
    return (
        with_match_counts(orders, catalog)
        .groupBy("customer_id")
        .agg(
            *map(F.expr, (*MATCH_COUNTS, ORDER_COUNT_EXPR)),
            money_sum(times="listings").alias("revenue"),
            money_sum(times="listings", where=COMPLETED).alias("total_spend"),
            F.expr(f"bool_or({COMPLETED}) AS has_purchased"),
            F.expr(f"max(IF({COMPLETED}, order_date, NULL)) AS last_purchase"),
            F.expr("max(order_date) AS last_order"),
        )
        .join(customers.select("customer_id", "name", "region"), "customer_id", "left")
    )


def _aggregate_by_month_and_category(
    orders: DataFrame, catalog: DataFrame
) -> DataFrame:
    by_product = (
        filter_completed(orders)
        .groupBy("product", year_month("order_date").alias("order_year_month"))
        .agg(
            money_sum().alias("revenue"),
            F.expr("count(amount) AS num_amounts"),
            F.expr("count(order_id) num_orders"),
        )
    )
    with_category = join_products(
        by_product, catalog.select("product_name", "category")
    )
    return _sum_totals(with_category, "order_year_month", "category")


def summarize_orders(
    orders: DataFrame, customers: DataFrame, catalog: DataFrame
) -> OrderSummaries:
    """Compute and checkpoint both summaries concurrently."""
    summaries = run_concurrently(
        orders.sparkSession,
        lambda: checkpoint(_aggregate_by_customer(orders, customers, catalog)),
        lambda: checkpoint(_aggregate_by_month_and_category(orders, catalog)),
    )
    return OrderSummaries(*summaries)
