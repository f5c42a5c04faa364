"""Audits of the product catalog and of order amounts against list prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidytill.cleaning.orders import amount_histogram
from tidytill.functions.money import cents
from tidytill.operators.joins import lookup_join
from tidytill.reports.enrichment import deduplicate_catalog
from tidytill.reports.products import orders_per_product
from tidytill.sources.tables import checkpoint_with_size


def catalog_audit(catalog_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Return each catalog row with the listing and order counts for its name, and its first failed check."""
    listing_counts_df = catalog_df.groupBy("product_name").agg(
        F.expr("count(*) AS listings")
    )
    order_counts_df = orders_per_product(orders_df).selectExpr(
        "product AS product_name", "num_rows AS matched_rows"
    )
    finding_expr = """CASE
        WHEN product_name IS NULL THEN 'no_name'
        WHEN listings > 1 THEN 'repeated_name'
        WHEN category IS NULL THEN 'no_category'
        WHEN unit_price IS NULL OR unit_price <= 0 THEN 'no_price'
        WHEN matched_rows = 0 THEN 'never_ordered'
        ELSE 'ok'
    END AS finding"""
    return (
        catalog_df.join(listing_counts_df, "product_name", "left")
        .join(order_counts_df, "product_name", "left")
        .fillna(0, ["listings", "matched_rows"])
        .selectExpr(
            "product_id", "product_name", "listings", "matched_rows", finding_expr
        )
    )


def price_check(orders_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Count the non-null amounts that are and are not exact multiples of the list price, per priced product."""
    prices_df = deduplicate_catalog(catalog_df).select(
        "product", "unit_price", cents("unit_price").alias("price")
    )
    at_list_price = "paid > 0 AND paid % price = 0"
    return (
        lookup_join(
            amount_histogram(orders_df),
            checkpoint_with_size(prices_df.filter("price >= 1")),
            ["product"],
            "inner",
        )
        .withColumn("paid", cents("amount"))
        .groupBy("product", "unit_price")
        .agg(
            F.expr(f"sum(IF({at_list_price}, weight, 0)) AS list_price_rows"),
            F.expr(
                f"sum(IF({at_list_price}, weight * CAST(paid / price AS BIGINT), 0)) AS list_price_units"
            ),
            F.expr("sum(IF(paid <= 0, weight, 0)) AS not_positive_rows"),
            F.expr(
                "sum(IF(paid > 0 AND paid % price != 0, weight, 0)) AS off_price_rows"
            ),
        )
    )
