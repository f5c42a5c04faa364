"""Fuzzy matching for product names that are missing from the catalog."""

from pyspark.sql import DataFrame

from tidytill.functions.text import fold_text
from tidytill.operators.fuzzy import edit_distance_join
from tidytill.operators.rows import first_per_key
from tidytill.reports.products import orders_per_product
from tidytill.sources.tables import checkpoint

MAX_EDITS = 2


def suggest_products(
    orders: DataFrame, catalog: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Match each unknown product to the closest catalog name within `max_edits`, ignoring case and padding.

    Ties are broken by smallest product id. Products without a match are returned with null match columns.
    """
    products = catalog.filter("product_name IS NOT NULL").select(
        "product_id", "product_name"
    )
    known_names = products.selectExpr("product_name AS product")
    unmatched = checkpoint(
        orders_per_product(orders).join(known_names, "product", "anti")
    )
    catalog_keys = first_per_key(
        products.withColumn("listed_text", fold_text("product_name")),
        ["listed_text"],
        ["product_id"],
    )
    unmatched_keys = unmatched.select(
        "product", fold_text("product").alias("ordered_text")
    )
    candidates = edit_distance_join(
        unmatched_keys, "ordered_text", catalog_keys, "listed_text", max_edits
    )
    best_matches = first_per_key(
        candidates, ["product"], ["edit_distance", "product_id"]
    )
    return unmatched.join(best_matches, "product", "left").select(
        "product", "num_rows", "product_id", "product_name", "edit_distance"
    )
