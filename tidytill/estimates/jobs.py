"""Jobs that compute approximate results, trading a small, documented error for lower cost."""

from pyspark.sql import DataFrame, SparkSession

from tidytill.cleaning.orders import fill_amounts
from tidytill.estimates import sketches
from tidytill.estimates.sampling import stratified_sample
from tidytill.functions.draws import DEFAULT_SEED
from tidytill.shop import Shop
from tidytill.sources.folders import resolve_output_folder
from tidytill.sources.tables import checkpoint_with_size, write_table

AUDIT_SAMPLE_SIZE = 20


def approx_median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing order amounts with approximate medians, computed in one pass with fixed memory per product.

    Imputed values have a rank error of at most 0.05%. Returns every order retained by cleaning, with its
    original amount, its amount after imputation and a `was_filled` flag.
    """
    orders = Shop(spark, data_dir).unfilled_orders
    # Sketches depend on input order. Checkpoint the medians so that retried tasks impute the same values.
    medians = checkpoint_with_size(sketches.approximate_medians(orders))
    return fill_amounts(orders, medians).selectExpr(
        "order_id",
        "customer_id",
        "product",
        "known_amount",
        "amount",
        "known_amount IS NULL AND amount IS NOT NULL AS was_filled",
    )


def approx_active_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate each region's distinct ordering customers per month, per year and overall, to within about 1%.

    Distinct counts are not additive, so a mergeable sketch per region and month is written to
    `customer_sketches`. Longer periods are rolled up from those sketches alone.
    """
    shop = Shop(spark, data_dir)
    monthly_df = sketches.monthly_customer_sketches(
        shop.unfilled_orders, shop.customers
    )
    return sketches.active_customers(
        write_table(
            monthly_df, resolve_output_folder(spark, out_dir), "customer_sketches"
        )
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of completed order amounts for each category.

    Returns one row per category and percentile (25, 50, 75, 90 and 99), with a rank error of at most 0.05%.
    """
    shop = Shop(spark, data_dir)
    return sketches.amount_quantiles(shop.orders, shop.catalog)


def approx_frequent_keys(
    spark: SparkSession, data_dir: str, share: float = sketches.FREQUENT_SHARE
) -> DataFrame:
    """Find the customers and products that each account for at least `share` of all orders.

    These hot keys skew joins and dominate reports. A sketch finds the candidates, and only those are
    counted.
    """
    return sketches.frequent_values(
        Shop(spark, data_dir).unfilled_orders, ["customer_id", "product"], share
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each string column of the raw customer and order exports.

    Each row reports the counts of non-missing and whitespace-padded values, the maximum length and the
    approximate distinct count (to within about 1%).
    """
    shop = Shop(spark, data_dir)
    customers_profile = sketches.column_profile("customers", shop.raw_customers)
    return customers_profile.unionByName(
        sketches.column_profile("orders", shop.raw_orders)
    )


def audit_sample_orders(
    spark: SparkSession,
    data_dir: str,
    size: int = AUDIT_SAMPLE_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Draw a stratified random sample of `size` clean orders per month and status for auditing.

    The sample is deterministic for a given seed. `sample_weight` is the number of orders each sampled row
    represents, so findings can be extrapolated to the full table.
    """
    return stratified_sample(
        Shop(spark, data_dir).orders, ["order_year_month", "status"], size, seed
    )
