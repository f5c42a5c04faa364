"""Enrich orders with customer and catalog data using exact-match left joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidytill.operators.joins import SkewProfile, lookup_join
from tidytill.operators.rows import first_per_key
from tidytill.sources.tables import checkpoint_with_size

# Aggregate over `with_listings` output: count of orders with a non-null ID, weighted by `listings`.
ORDER_COUNT_EXPR = "sum(IF(order_id IS NULL, 0, listings)) AS num_orders"

# Aggregates over `with_match_counts` output: input rows, joined rows, and joined rows without a category.
MATCH_COUNTS = (
    "count(*) AS num_rows",
    "sum(listings) AS joined",
    "sum(uncategorized) AS uncategorized",
)


def join_customers(
    orders: DataFrame, customers: DataFrame, skew: SkewProfile | None = None
) -> DataFrame:
    """Left join orders to customers on `customer_id`."""
    return lookup_join(
        orders, checkpoint_with_size(customers), ["customer_id"], skew=skew
    )


def join_products(
    orders: DataFrame, catalog: DataFrame, skew: SkewProfile | None = None
) -> DataFrame:
    """Left join orders to the catalog on product name. Duplicate catalog names fan out to one row per match."""
    return lookup_join(
        orders,
        checkpoint_with_size(catalog.selectExpr("product_name AS product", "*")),
        ["product"],
        skew=skew,
    )


def enrich_orders(
    orders: DataFrame,
    customers: DataFrame,
    catalog: DataFrame,
    skew: SkewProfile | None = None,
) -> DataFrame:
    """Add all customer and catalog columns to the orders."""
    return join_products(join_customers(orders, customers, skew), catalog, skew)


def deduplicate_catalog(catalog: DataFrame) -> DataFrame:
    """Keep the row with the smallest ID per non-null `product_name`, and rename that column to `product`."""
    named_products = catalog.filter("product_name IS NOT NULL").withColumnRenamed(
        "product_name", "product"
    )
    return first_per_key(named_products, ["product"], ["product_id"])


def with_listings(orders: DataFrame, catalog: DataFrame, *columns: str) -> DataFrame:
    """Join orders to a pre-aggregated catalog to avoid the fan-out of `join_products`.

    Adds the given catalog columns and `listings`, the number of joined rows that each row represents
    (1 if the product is unmatched). Reports use it as a weight.
    """
    listing_counts = catalog.groupBy(
        F.col("product_name").alias("product"), *columns
    ).agg(F.expr("count(*) AS listings"))
    return lookup_join(
        orders, checkpoint_with_size(listing_counts), ["product"]
    ).withColumn("listings", F.expr("coalesce(listings, 1)"))


def with_match_counts(
    orders: DataFrame, catalog: DataFrame, skew: SkewProfile | None = None
) -> DataFrame:
    """Add `listings` as in `with_listings`, and `uncategorized`, the number of those joined rows without a category."""
    listing_counts = catalog.groupBy(F.col("product_name").alias("product")).agg(
        F.expr("count(*) AS listings"),
        F.expr("count_if(category IS NULL) AS uncategorized"),
    )
    return lookup_join(
        orders, checkpoint_with_size(listing_counts), ["product"], skew=skew
    ).fillna(1, ["listings", "uncategorized"])


def categorize_orders(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add `category` and `listings`, dropping orders without a category."""
    return with_listings(orders, catalog, "category").filter("category IS NOT NULL")
