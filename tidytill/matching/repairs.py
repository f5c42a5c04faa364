"""Apply suggested customer ids and product names to orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidytill.matching.customers import suggest_customers
from tidytill.matching.products import suggest_products
from tidytill.operators.joins import SkewProfile, lookup_join
from tidytill.sources.tables import checkpoint_with_size


def repair_orders(
    orders: DataFrame, customer_records: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Replace each unknown customer id and product in `orders` with its suggested match, if there is one."""
    suggestions = {
        "customer_id": suggest_customers(orders, customer_records).selectExpr(
            "customer_id", "matched_id AS repaired"
        ),
        "product": suggest_products(orders, catalog).selectExpr(
            "product", "product_name AS repaired"
        ),
    }
    skew = SkewProfile(orders, *suggestions)
    for column, replacements in suggestions.items():
        orders = lookup_join(
            orders, checkpoint_with_size(replacements.dropna()), [column], skew=skew
        )
        orders = orders.withColumn(column, F.coalesce("repaired", column)).drop(
            "repaired"
        )
    return orders
