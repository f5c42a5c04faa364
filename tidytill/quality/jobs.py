"""Jobs that audit the raw tables and the effect of cleaning them."""

from pyspark.sql import DataFrame, SparkSession

from tidytill.quality import (
    catalog,
    customers,
    orders,
    outliers,
    profiles,
    reconciliation,
)
from tidytill.shop import Shop
from tidytill.sources.folders import resolve_output_folder
from tidytill.sources.tables import write_table


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-column null counts before and after cleaning.

    `nulls_before` counts missing values in the export, including tokens such as 'N/A'. `nulls_after` counts
    nulls in the clean table, and is increased by unparseable dates and blank names.
    """
    shop = Shop(spark, data_dir)
    customer_profile_df = profiles.null_profile(
        "customers", shop.raw_customers, shop.customers
    )
    return customer_profile_df.unionByName(profiles.order_null_profile(shop.raw_orders))


def customer_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of control totals for `clean_customers`.

    Includes row counts before and after cleaning, duplicates removed, and remaining customers without a valid
    email.
    """
    shop = Shop(spark, data_dir)
    return profiles.customer_cleaning_report(shop.raw_customers, shop.customers)


def order_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of control totals for `clean_orders`.

    Includes row counts before and after cleaning, rows dropped for missing both keys, and the number of
    missing and imputed amounts.
    """
    return profiles.order_cleaning_report(Shop(spark, data_dir).raw_orders)


def date_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write records with unparseable dates to the `date_rejects` table for review.

    Each row has the source table, record id and original date string. Excludes records with no date and
    orders missing both keys.
    """
    shop = Shop(spark, data_dir)
    rejects_df = profiles.date_rejects(shop.customer_records, shop.unfilled_orders)
    return write_table(
        rejects_df, resolve_output_folder(spark, out_dir), "date_rejects"
    )


def join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of metrics on joining orders to customers and the catalog.

    Counts the rows from `enrich_orders`, the extra rows from join fan-out on duplicate product names, the rows
    without a customer name, and the rows without a category.
    """
    shop = Shop(spark, data_dir)
    return reconciliation.join_audit(shop.unfilled_orders, shop.customers, shop.catalog)


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the differing totals of the four standard reports.

    For each report, every enriched order is labelled 'included' or with its first exclusion reason, such as
    'not_completed' or 'no_category'. Returns the row count and amount per report and outcome.
    """
    shop = Shop(spark, data_dir)
    return reconciliation.report_reconciliation(
        shop.orders, shop.customers, shop.catalog
    )


def status_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw status values, to catch unmapped ones before they cause underreported revenue.

    Returns one row per trimmed, lowercased value, with its normalized status, order count and known amounts.
    `defaulted` flags unrecognized values that fell back to pending.
    """
    return orders.status_spellings(Shop(spark, data_dir).unfilled_orders)


def email_domain_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean customers by email domain and validation result.

    `verdict` is 'valid', 'missing', 'no_at', 'many_at', 'no_local' or 'bad_domain'. A cluster of failures
    suggests a faulty signup form or import.
    """
    return customers.email_domain_quality(Shop(spark, data_dir).customers)


def duplicate_customer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit customers with duplicate records.

    Returns one row per duplicated id, with distinct counts of names, emails and regions. The two flags show
    where keeping the latest record lost a valid email or a region from an older one.
    """
    return customers.duplicate_customers(Shop(spark, data_dir).customer_records)


def duplicate_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit duplicate order ids in the clean table.

    Orders are not deduplicated, so reports count every copy. Returns one row per duplicated id, with its row
    count, distinct versions and `excess_revenue` (the sum of completed amounts minus the largest).
    """
    return orders.duplicate_orders(Shop(spark, data_dir).orders)


def flag_problem_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write raw orders that fail data quality checks to `problem_orders`, listing every failed check.

    `problems` is 'keyless', or a comma-separated list of 'no_order_id', 'no_customer_id', 'unknown_customer',
    'unknown_product', 'no_amount', 'no_date' and 'unknown_status'. The stored table also keeps the raw
    values so that they can be corrected and resubmitted.
    """
    shop = Shop(spark, data_dir)
    flagged_df = orders.flag_problems(
        shop.raw_orders, shop.customer_records, shop.catalog
    )
    stored_df = write_table(
        flagged_df, resolve_output_folder(spark, out_dir), "problem_orders"
    )
    return stored_df.select("order_id", "customer_id", "product", "problems")


def imputation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and imputed revenue by month.

    Completed orders are split by whether their amount was known, imputed with a median, or is still missing.
    Months with a high `filled_share` are less reliable.
    """
    return orders.imputation_impact(Shop(spark, data_dir).filled_orders)


def ambiguous_date_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantify the impact of dates whose day and month may be swapped.

    A string such as 05/03/2023 can be parsed either way. Returns one row per pair of parsed and alternative
    month, with the completed orders and revenue affected.
    """
    return orders.ambiguous_date_impact(Shop(spark, data_dir).filled_orders)


def catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each catalog row with a data quality finding for the catalog's maintainers.

    `finding` is the first match among 'no_name', 'repeated_name', 'no_category', 'no_price' and 'never_ordered',
    or 'ok' if none applies. The order count for each name helps prioritize fixes.
    """
    shop = Shop(spark, data_dir)
    return catalog.catalog_audit(shop.catalog, shop.unfilled_orders)


def price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare order amounts with the list price for each product.

    Non-null amounts are counted as exact multiples of the price, non-positive, or off price. Summing the
    multiples gives the units sold at list price, which the orders themselves do not record.
    """
    shop = Shop(spark, data_dir)
    return catalog.price_check(shop.unfilled_orders, shop.catalog)


def amount_outliers(
    spark: SparkSession, data_dir: str, threshold: float = outliers.OUTLIER_SCORE
) -> DataFrame:
    """Find orders whose amount is an outlier for their product.

    Uses a robust z-score based on the product's median and median absolute deviation, so outliers are not
    masked by an inflated variance. Returns orders whose absolute score exceeds `threshold`.
    """
    return outliers.amount_outliers(Shop(spark, data_dir).unfilled_orders, threshold)


def clipped_product_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's sigma-clipped mean order value, which is robust to data entry errors.

    Non-null amounts more than three standard deviations from the mean are removed iteratively until
    convergence. Each row also includes the number of iterations and of retained and removed amounts.
    """
    return outliers.clipped_means(Shop(spark, data_dir).unfilled_orders)
