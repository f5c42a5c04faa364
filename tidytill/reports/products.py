"""Reports on products and categories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidytill.functions.money import comparable, money_sum, money_total
from tidytill.functions.status import STATUS_ALIASES
from tidytill.operators.rows import top_per_group
from tidytill.operators.summaries import share_of_total
from tidytill.reports.enrichment import categorize_orders, join_products
from tidytill.reports.selection import filter_completed, filter_dated

TOP_PRODUCTS = 5
_IS_CANCELLED_OR_REFUNDED = "status IN ('cancelled', 'refunded')"


def orders_per_product(orders: DataFrame) -> DataFrame:
    """Count orders of all statuses per non-null `product` value, as `num_rows`."""
    return (
        orders.filter("product IS NOT NULL")
        .groupBy("product")
        .agg(F.expr("count(*) AS num_rows"))
    )


def top_products(
    orders: DataFrame, catalog: DataFrame, limit: int = TOP_PRODUCTS
) -> DataFrame:
    """Return each category's top catalog rows by completed-order revenue, with their share of the category total."""
    product_sales = (
        filter_completed(orders)
        .groupBy("product")
        .agg(money_sum().alias("revenue"), F.expr("count(order_id) AS num_orders"))
    )
    categorized = (
        join_products(product_sales, catalog)
        .filter("category IS NOT NULL")
        .withColumn("revenue_share", share_of_total("revenue", "category"))
    )
    ranked = top_per_group(
        categorized,
        ["category"],
        [comparable("revenue").desc(), "product_id"],
        limit,
        "category_rank",
    )
    return ranked.selectExpr(
        "category",
        "category_rank",
        "product_id",
        "product_name",
        "CAST(revenue AS DOUBLE) AS total_revenue",
        "num_orders",
        "revenue_share",
    )


def status_mix(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count orders by status per category and month, with the share and amount lost to cancellations and refunds."""
    return (
        categorize_orders(filter_dated(orders), catalog)
        .groupBy("category", "order_year_month")
        .agg(
            *(
                F.expr(f"sum(IF(status = '{status}', listings, 0)) AS {status}_rows")
                for status in STATUS_ALIASES
            ),
            F.expr(
                f"sum(IF({_IS_CANCELLED_OR_REFUNDED}, listings, 0)) / sum(listings) AS lost_share"
            ),
            money_total(times="listings", where=_IS_CANCELLED_OR_REFUNDED).alias(
                "lost_amount"
            ),
        )
    )
