"""Jobs that suggest matches missed by exact joins."""

from pyspark.sql import DataFrame, SparkSession

from tidytill.matching.customers import (
    build_identity_groups,
    find_similar_customers,
    suggest_customers,
)
from tidytill.matching.products import MAX_EDITS, suggest_products
from tidytill.shop import Shop


def match_unknown_products(
    spark: SparkSession, data_dir: str, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Suggest a catalog product for each ordered product name missing from the catalog.

    The suggestion is the closest name within edit distance `max_edits`, ignoring case and padding, or null if
    there is none. `num_rows` is the number of orders that the match would restore to the category report.
    """
    shop = Shop(spark, data_dir)
    return suggest_products(shop.unfilled_orders, shop.catalog, max_edits)


def match_unknown_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a match for each customer id that appears in orders but not in the customer export.

    `matched_id` is a known id that differs only in case or padding, or null if there is none. Each row includes
    the order count and completed revenue missing from the customer reports.
    """
    shop = Shop(spark, data_dir)
    return suggest_customers(shop.orders, shop.customer_records)


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked directly or transitively by shared valid email addresses.

    Superseded records are included. Every customer id is returned with the smallest id in its group and the
    group size, which is 1 for an unlinked id.
    """
    return build_identity_groups(Shop(spark, data_dir).customer_records)


def link_similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link accounts that likely belong to the same person, allowing for typos and changed addresses.

    Both name and email must match, allowing a typo in one of them; placeholder addresses are ignored. Returns
    one row per linked id, with its `person_id`, that person's number of ids, the strongest `evidence`, and the
    name and email for manual review.
    """
    shop = Shop(spark, data_dir)
    contacts = shop.customers.select("customer_id", "name", "email")
    return find_similar_customers(shop.customer_records).join(contacts, "customer_id")
