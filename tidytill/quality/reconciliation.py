"""Join audit metrics and reconciliation of totals across the standard reports."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidytill.functions.money import money_sum
from tidytill.operators.joins import SkewProfile
from tidytill.reports.enrichment import MATCH_COUNTS, with_listings, with_match_counts
from tidytill.reports.sales import TOP_CUSTOMERS, spend_sort_order
from tidytill.reports.selection import COMPLETED
from tidytill.sources.tables import checkpoint

log = logging.getLogger(__name__)

# Exclusion reasons and their SQL predicates for each report. The first match takes precedence.
_EXCLUSIONS = {
    "monthly_revenue": {"not_completed": "NOT is_completed", "no_date": "NOT has_date"},
    "top_customers": {
        "not_completed": "NOT is_completed",
        "no_customer": "NOT has_name",
        "below_top_ten": "is_leader IS NULL",
    },
    "category_performance": {
        "not_completed": "NOT is_completed",
        "no_category": "has_category IS NOT TRUE",
    },
    "regional_analysis": {"no_region": "NOT has_region"},
}


def join_audit(
    orders: DataFrame,
    customers: DataFrame,
    catalog: DataFrame,
    skew: SkewProfile | None = None,
) -> DataFrame:
    """Return one row of audit metrics for the enriched orders without materializing the full join.

    The metrics are the joined row count, the extra rows caused by duplicate catalog names, and the number
    of rows missing a customer name or a category.
    """
    counts = (
        with_match_counts(orders, catalog, skew)
        .groupBy("customer_id")
        .agg(*map(F.expr, MATCH_COUNTS))
    )
    return aggregate_audit_metrics(counts.join(customers, "customer_id", "left"))


def aggregate_audit_metrics(by_customer: DataFrame) -> DataFrame:
    """Aggregate per-customer rows with `MATCH_COUNTS` and `name` into the `join_audit` metrics."""
    metrics = {
        "joined_rows": "joined",
        "added_rows": "joined - num_rows",
        "unmatched_customers": "IF(name IS NULL, joined, 0)",
        "unmatched_products": "uncategorized",
    }
    return by_customer.selectExpr(
        *(f"coalesce(sum({expr}), 0) AS {name}" for name, expr in metrics.items())
    )


def log_unmatched(audit: DataFrame) -> None:
    """Log the unmatched row counts from `join_audit`."""
    counts = audit.first()
    log.info("Orders without a matching customer: %d", counts.unmatched_customers)
    log.info("Orders without a matching product: %d", counts.unmatched_products)


def _outcome_case_expr(exclusions: dict[str, str]) -> str:
    when_clauses = " ".join(
        f"WHEN {predicate} THEN '{reason}'" for reason, predicate in exclusions.items()
    )
    return f"CASE {when_clauses} ELSE 'included' END"


def report_reconciliation(
    orders: DataFrame, customers: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the row count and amount that each standard report includes or excludes, by exclusion reason."""
    order_groups = checkpoint(
        with_listings(
            orders,
            catalog.withColumn("has_category", F.expr("category IS NOT NULL")),
            "has_category",
        )
        .groupBy(
            "customer_id",
            "has_category",
            F.expr(COMPLETED).alias("is_completed"),
            F.expr("order_date IS NOT NULL").alias("has_date"),
        )
        .agg(
            F.expr("sum(listings) AS num_rows"),
            money_sum(times="listings").alias("amount"),
        )
        .join(
            customers.selectExpr(
                "customer_id",
                "name IS NOT NULL AS has_name",
                "region IS NOT NULL AS has_region",
            ),
            "customer_id",
            "left",
        )
        .fillna(False, ["has_name", "has_region"])
    )
    top_customers = (
        order_groups.filter("is_completed AND has_name")
        .groupBy("customer_id")
        .agg(F.expr("sum(amount) AS total_spend"))
        .orderBy(*spend_sort_order())
        .limit(TOP_CUSTOMERS)
        .selectExpr("customer_id", "true AS is_leader")
    )
    stack_args = ", ".join(
        f"'{report}', {_outcome_case_expr(exclusions)}"
        for report, exclusions in _EXCLUSIONS.items()
    )
    return (
        order_groups.join(F.broadcast(top_customers), "customer_id", "left")
        .selectExpr(
            f"stack({len(_EXCLUSIONS)}, {stack_args}) AS (report, outcome)",
            "num_rows",
            "amount",
        )
        .groupBy("report", "outcome")
        .agg(
            F.expr("sum(num_rows) AS num_rows"),
            F.expr("CAST(sum(amount) AS DOUBLE) AS total_amount"),
        )
    )
