"""Order cleaning: drop keyless rows, read dates and statuses, and fill missing amounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidytill.functions.dates import parse_order_date, year_month
from tidytill.functions.status import normalize_status
from tidytill.functions.text import finite_or_null, text_or_null
from tidytill.operators.joins import SkewProfile, salted_join
from tidytill.operators.quantiles import exact_median, histogram
from tidytill.schemas import CLEAN_ORDERS
from tidytill.sources.tables import SizedTable, checkpoint_with_size

MISSING_BOTH_KEYS = "(order_id IS NULL AND customer_id IS NULL)"
UNPARSEABLE_ORDER_DATE = "date_text IS NOT NULL AND order_date IS NULL"


def drop_rows_without_keys(orders: DataFrame) -> DataFrame:
    """Leave out rows that have neither an order id nor a customer id."""
    return orders.filter(f"NOT {MISSING_BOTH_KEYS}")


def standardize_orders(raw: DataFrame) -> DataFrame:
    """Every raw row, keyless ones too, with the clean columns but no amount filled in yet.

    The values as given stay in `known_amount`, `date_text` and `status_text` for audits, and cost
    nothing where they are not selected. Further columns pass through.
    """
    columns = {
        "order_id": text_or_null("order_id"),
        "customer_id": text_or_null("customer_id"),
        "product": text_or_null("product"),
        "amount": finite_or_null("amount"),
        "order_date": parse_order_date("order_date"),
        "status": normalize_status("status"),
        "known_amount": finite_or_null("amount"),
        "date_text": text_or_null("order_date"),
        "status_text": text_or_null("status"),
    }
    return raw.withColumns(columns).withColumn(
        "order_year_month", year_month("order_date")
    )


def standardize_and_filter_orders(raw: DataFrame) -> DataFrame:
    """The standardised rows that cleaning keeps. Enough for every job that adds up no money."""
    return drop_rows_without_keys(standardize_orders(raw))


def amount_histogram(kept: DataFrame) -> DataFrame:
    """How often (`weight`) each product was ordered for each known amount, over all statuses."""
    return histogram(kept.filter("product IS NOT NULL"), ["product"], "amount")


def histogram_medians(amounts: SizedTable) -> DataFrame:
    """The exact `median_amount` of each product of an `amount_histogram`."""
    return exact_median(amounts, ["product"], "amount", "median_amount")


def product_medians(kept: DataFrame) -> DataFrame:
    """The exact `median_amount` of each product that has a known amount."""
    return histogram_medians(checkpoint_with_size(amount_histogram(kept)))


def fill_amounts(
    orders: DataFrame, medians: SizedTable, skew: SkewProfile | None = None
) -> DataFrame:
    """Give orders without an amount their product's `median_amount`, if it has one.

    Misspellings make the product list grow with the data. Once it is too large to broadcast, only the
    few rows that lack an amount enter the join, so the bulk of the orders is never shuffled.
    """
    if medians.is_small:
        values = F.broadcast(
            medians.rows.selectExpr("product AS _product", "median_amount AS _median")
        )
        matched = orders.join(
            values, F.expr("IF(amount IS NULL, product, NULL) = _product"), "left"
        )
        return matched.withColumn("amount", F.expr("coalesce(amount, _median)")).drop(
            "_product", "_median"
        )
    fillable = "amount IS NULL AND product IS NOT NULL"
    values = medians.rows.selectExpr("product", "median_amount AS amount")
    filled = salted_join(
        orders.filter(fillable).drop("amount"), values, ["product"], skew=skew
    )
    return orders.filter(f"NOT ({fillable})").unionByName(filled)


def impute_amounts(kept: DataFrame, skew: SkewProfile | None = None) -> DataFrame:
    """Fill missing amounts from the medians of these same orders, which are computed right away."""
    return fill_amounts(kept, checkpoint_with_size(product_medians(kept)), skew)


def clean_orders(raw: DataFrame) -> DataFrame:
    """The clean order table. Repeated rows and repeated ids stay."""
    return impute_amounts(standardize_and_filter_orders(raw)).select(
        *CLEAN_ORDERS.names
    )
