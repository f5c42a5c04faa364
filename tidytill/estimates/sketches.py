"""Approximate quantiles, distinct counts and frequent items."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidytill.functions.text import strip_text
from tidytill.operators.rows import missing_to_null
from tidytill.reports.enrichment import join_products
from tidytill.reports.selection import filter_completed, filter_dated

PERCENT_POINTS = (25, 50, 75, 90, 99)
FREQUENT_SHARE = 0.01

# Quantiles have a rank error of at most 1/_ACCURACY. Distinct counts have a standard error of about 0.7%.
_ACCURACY = 2_000
_HLL_LG_CONFIG_K = 14


def _distinct_sketch(column: str) -> Column:
    return F.hll_sketch_agg(column, _HLL_LG_CONFIG_K)


def approximate_medians(orders: DataFrame) -> DataFrame:
    """Approximate `product_medians` in a single pass, with a rank error of at most 0.05%."""
    return (
        orders.dropna(subset=["product", "amount"])
        .groupBy("product")
        .agg(F.percentile_approx("amount", 0.5, _ACCURACY).alias("median_amount"))
    )


def amount_quantiles(
    orders: DataFrame, catalog: DataFrame, percentiles: Sequence[int] = PERCENT_POINTS
) -> DataFrame:
    """Estimate the given `percentiles` of completed order amounts per category."""
    quantiles = F.percentile_approx(
        "amount", [percentile / 100 for percentile in percentiles], _ACCURACY
    )
    return (
        join_products(filter_completed(orders), catalog)
        .filter("category IS NOT NULL AND amount IS NOT NULL")
        .groupBy("category")
        .agg(
            F.expr("count(*) AS num_amounts"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("quantiles"),
        )
        .selectExpr("*", "explode(quantiles) AS (percent_point, approx_amount)")
        .select("category", "percent_point", "num_amounts", "approx_amount")
    )


def monthly_customer_sketches(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Count dated orders and build a mergeable HyperLogLog sketch of customer ids per region and month."""
    return (
        filter_dated(orders)
        .groupBy("customer_id", "order_year_month")
        .count()
        .join(customers, "customer_id")
        .groupBy("region", "order_year_month")
        .agg(
            F.expr("sum(count) AS num_rows"),
            _distinct_sketch("customer_id").alias("customer_sketch"),
        )
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Roll up `monthly_customer_sketches` into distinct customer estimates per region by month, year and 'all'."""
    return (
        sketches.selectExpr(
            "*",
            "explode(array(order_year_month, left(order_year_month, 4), 'all')) AS order_period",
        )
        .groupBy("region", "order_period")
        .agg(
            F.expr("sum(num_rows) AS num_rows"),
            F.expr(
                "hll_sketch_estimate(hll_union_agg(customer_sketch)) AS approx_customers"
            ),
        )
    )


def column_profile(table_name: str, raw_df: DataFrame) -> DataFrame:
    """Profile each string column: non-missing and padded counts, maximum length and approximate distinct count."""

    def build_profile(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("present_values"),
            F.count_if(strip_text(name) != F.col(name)).alias("padded_values"),
            F.max(F.length(name)).alias("max_length"),
            F.hll_sketch_estimate(_distinct_sketch(name)).alias("approx_distinct"),
        )

    profiles = F.array(
        *(build_profile(name) for name, dtype in raw_df.dtypes if dtype == "string")
    )
    return (
        missing_to_null(raw_df)
        .agg(profiles.alias("profiles"))
        .select(F.lit(table_name).alias("table_name"), F.inline("profiles"))
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], share: float = FREQUENT_SHARE
) -> DataFrame:
    """Find the values in the string `columns` that account for at least `share` of all rows.

    The first pass finds candidates using 2 / `share` counters per column, with no false negatives. The second
    counts only those candidates. Neither pass shuffles the long tail of rare values.
    """
    candidates = df.freqItems(list(columns), share / 2).first()
    candidate_columns = {
        name: F.when(
            F.col(name).isin([value for value in values if value is not None]),
            F.col(name),
        )
        for name, values in zip(columns, candidates)
    }
    return (
        df.withColumns(candidate_columns)
        .unpivot([], list(columns), "column_name", "key_value")
        .groupBy("column_name", "key_value")
        .agg(F.expr("count(*) AS approx_rows"))
        .selectExpr(
            "*", "sum(approx_rows) OVER (PARTITION BY column_name) AS total_rows"
        )
        .filter(f"key_value IS NOT NULL AND approx_rows >= {share} * total_rows")
    )
