"""Estimate an order's amount as the product's unit value times the customer's typical quantity.

A per-product correction factor adjusts for systematic bias, such as a product that rarely sells at list price.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidytill.cleaning.orders import product_medians
from tidytill.functions.money import money_total, round_money
from tidytill.operators.joins import lookup_join
from tidytill.operators.quantiles import exact_median, histogram
from tidytill.reports.enrichment import deduplicate_catalog
from tidytill.reports.selection import date_literal
from tidytill.sources.tables import checkpoint, checkpoint_with_size, stage

# Unit counts outside this range come from data entry errors or refunds, so they do not reflect quantity.
_PLAUSIBLE_UNITS = "BETWEEN 0.25 AND 20"
_IS_WHOLE_QUANTITY = f"units {_PLAUSIBLE_UNITS} AND abs(units - rint(units)) < 0.01"

# Pseudo-count of orders used to shrink each product's correction factor toward 1.
_PRIOR_ORDERS = 20


def _estimate_unit_values(train_df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each product's `median_amount` and `unit_value` (the list price if plausible, otherwise an estimate)."""
    products = checkpoint(
        product_medians(train_df)
        .join(
            deduplicate_catalog(catalog).select("product", "unit_price"),
            "product",
            "left",
        )
        .selectExpr("*", "try_divide(median_amount, unit_price) AS units")
    )
    plausible = products.filter(f"units {_PLAUSIBLE_UNITS}")
    (mean_units,) = plausible.agg(
        F.coalesce(F.try_divide(money_total("units"), F.count("*")), F.lit(1.0))
    ).first()
    unit_value = f"IF(units {_PLAUSIBLE_UNITS}, unit_price, median_amount / {mean_units}D) AS unit_value"
    return products.selectExpr("product", "median_amount", unit_value)


def _estimate_customer_quantities(train_df: DataFrame) -> tuple[DataFrame, float]:
    """Return each customer's typical `quantity` and the global mean.

    Customer means are shrunk toward the global mean by the ratio of within-customer to between-customer
    variance (empirical Bayes), so customers with fewer orders are shrunk more.
    """
    customer_stats = checkpoint(
        train_df.filter(f"customer_id IS NOT NULL AND {_IS_WHOLE_QUANTITY}")
        .groupBy("customer_id")
        .agg(
            F.expr("count(*) AS n"),
            money_total("units").alias("total"),
            money_total("units * units").alias("squares"),
        )
    )
    (
        num_customers,
        num_orders,
        sum_of_means,
        sum_of_squared_means,
        sum_of_inverses,
        ss_within,
    ) = customer_stats.agg(
        F.count("*"),
        F.sum("n"),
        *map(
            money_total,
            ("total / n", "pow(total / n, 2)", "1 / n", "squares - total * total / n"),
        ),
    ).first()
    mean = sum_of_means / num_customers if num_customers else 1.0
    var_within = (
        ss_within / max(num_orders - num_customers, 1) if num_customers else 0.0
    )
    var_between = (
        (sum_of_squared_means - var_within * sum_of_inverses) / num_customers - mean**2
        if num_customers
        else 0.0
    )
    prior_orders = max(var_within, 0.0) / max(var_between, 1e-6)
    quantity = f"(total + {prior_orders * mean}D) / (n + {prior_orders}D) AS quantity"
    return customer_stats.selectExpr("customer_id", quantity), mean


def _estimate_correction_factors(train_df: DataFrame) -> DataFrame:
    """Return each product's `correction`: the median amount-to-`estimate` ratio, shrunk toward 1 for small samples."""
    ratios = train_df.selectExpr(
        "product", "rint(100 * try_divide(amount, estimate)) / 100 AS ratio"
    )
    ratio_histogram = checkpoint_with_size(histogram(ratios, ["product"], "ratio"))
    order_counts = ratio_histogram.rows.groupBy("product").agg(
        F.expr("sum(weight) AS n")
    )
    return (
        exact_median(ratio_histogram, ["product"], "ratio", "usual_ratio")
        .join(order_counts, "product")
        .selectExpr(
            "product",
            f"(n * usual_ratio + {_PRIOR_ORDERS}) / (n + {_PRIOR_ORDERS}) AS correction",
        )
    )


def predict_amounts(
    valid_orders: DataFrame, catalog: DataFrame, cutoff: date | None
) -> DataFrame:
    """Return `predicted_amount` and the product's `median_amount` for each 'missing' or 'held_out' order.

    An order is 'missing' if its amount is null, and 'held_out' if it has an amount and is dated on or after
    the cutoff. Only the remaining orders are used for training.
    """
    role = F.when(F.expr("amount IS NULL"), "missing").when(
        F.col("order_date") >= date_literal(cutoff), "held_out"
    )
    orders = stage(
        valid_orders.select(
            "order_id",
            "customer_id",
            "product",
            "order_date",
            role.alias("row_role"),
            "amount",
        )
    )
    unit_values = _estimate_unit_values(orders.filter("row_role IS NULL"), catalog)
    enriched = lookup_join(orders, checkpoint_with_size(unit_values), ["product"])
    train_df = enriched.filter("row_role IS NULL").withColumn(
        "units", F.try_divide("amount", "unit_value")
    )
    quantities, mean_quantity = _estimate_customer_quantities(train_df)
    estimate = F.col("unit_value") * F.coalesce("quantity", F.lit(mean_quantity))
    estimated = lookup_join(
        enriched, checkpoint_with_size(quantities), ["customer_id"]
    ).withColumn("estimate", estimate)
    corrections = checkpoint_with_size(
        _estimate_correction_factors(estimated.filter("row_role IS NULL"))
    )
    return lookup_join(
        estimated.filter("row_role IS NOT NULL"), corrections, ["product"]
    ).select(
        "order_id",
        "customer_id",
        "product",
        "order_date",
        "row_role",
        F.col("amount").alias("known_amount"),
        round_money(F.expr("estimate * coalesce(correction, 1)")).alias(
            "predicted_amount"
        ),
        "median_amount",
    )


def evaluate(predictions: DataFrame) -> dict[str, float]:
    """Return the mean absolute error of the model and the product-median baseline on held-out orders."""
    errors = predictions.selectExpr(
        "avg(abs(predicted_amount - known_amount)) AS model_error",
        "avg(abs(median_amount - known_amount)) AS median_error",
    )
    return errors.first().asDict()
