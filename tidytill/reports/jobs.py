"""End-to-end jobs that build sales reports from the raw tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tidytill.quality.reconciliation import join_audit, log_unmatched
from tidytill.reports import (
    baskets,
    customers,
    dashboard,
    enrichment,
    products,
    retention,
    sales,
    trends,
)
from tidytill.reports.files import compute_and_log_cutoff, write_report
from tidytill.reports.selection import (
    CHURN_DAYS,
    filter_completed,
    date_literal,
    filter_recent,
    recency_cutoff,
)
from tidytill.session import run_concurrently
from tidytill.shop import Shop
from tidytill.sources.folders import resolve_output_folder
from tidytill.sources.tables import checkpoint

# Saved dashboard queries, used as defaults when the caller provides none.
SAVED_RANGES = {
    "between": ("2024-03", "2025-02"),
    "from": ("2025-07", None),
    "until": (None, "2023-04"),
}
SAVED_SEARCHES = ("MAR", "île", "ËBREK", "k, ")


def enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join cleaned orders to customers and products to build a denormalized table for ad hoc analysis.

    Join keys must match exactly. Unmatched orders are kept with nulls, and duplicate catalog names fan out to
    one row per match. Logs the number of rows without a matching customer and without a matching product.
    """
    shop = Shop(spark, data_dir)
    skew = shop.order_skew
    orders, clean_customers = run_concurrently(
        spark, lambda: shop.orders, lambda: checkpoint(shop.customers)
    )
    enriched, _ = run_concurrently(
        spark,
        lambda: enrichment.enrich_orders(orders, clean_customers, shop.catalog, skew),
        lambda: log_unmatched(
            join_audit(shop.unfilled_orders, clean_customers, shop.catalog, skew)
        ),
    )
    return enriched


def monthly_revenue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write `monthly_revenue.csv`: what completed orders brought in, month by month.

    Totals are unrounded and include orders of unknown customers and products. Undated orders are left out, and
    so are months without a completed order.
    """
    shop = Shop(spark, data_dir)
    report = sales.monthly_revenue(shop.orders, shop.catalog)
    return write_report(
        report, resolve_output_folder(spark, out_dir), "monthly_revenue"
    )


def _top_customers(
    shop: Shop, limit: int = sales.TOP_CUSTOMERS, churn_days: int = CHURN_DAYS
) -> DataFrame:
    orders, latest_date, _ = shop.tallied_orders()
    return sales.top_customers(
        orders,
        shop.customers,
        shop.catalog,
        compute_and_log_cutoff(latest_date, churn_days),
        limit,
    )


def top_customers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limit: int = sales.TOP_CUSTOMERS,
    churn_days: int = CHURN_DAYS,
) -> DataFrame:
    """Write `top_customers.csv`: the biggest spenders, and whether they have stopped buying.

    Spend covers a named customer's completed orders of all time; ties go to the smaller id. A customer has
    `churned` if none of those falls in the last `churn_days` before the latest order date in the data. Logs
    that date and the cutoff.
    """
    report = _top_customers(Shop(spark, data_dir), limit, churn_days)
    return write_report(report, resolve_output_folder(spark, out_dir), "top_customers")


def category_performance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write `category_performance.csv`: sales metrics per product category, sorted by revenue descending.

    Covers completed orders only. Reports revenue and average order value, both rounded to cents, and the count
    of orders with a non-null ID. Orders whose product has no category are excluded.
    """
    shop = Shop(spark, data_dir)
    report = sales.category_performance(shop.orders, shop.catalog)
    return write_report(
        report, resolve_output_folder(spark, out_dir), "category_performance"
    )


def regional_analysis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write `regional_analysis.csv`: the demand in each sales region.

    Gives orders, revenue, customers who ordered and revenue per such customer, rounded to cents. Unlike the
    other reports it counts every status. Orders of unknown customers are left out, while 'Unknown' holds known
    customers without a region.
    """
    shop = Shop(spark, data_dir)
    report = sales.regional_analysis(shop.orders, shop.customers, shop.catalog)
    return write_report(
        report, resolve_output_folder(spark, out_dir), "regional_analysis"
    )


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs as a single row.

    Includes the counts of cleaned orders and customers, plus the total revenue and number of months in
    `monthly_revenue`.
    """
    shop = Shop(spark, data_dir)
    customer_ids = shop.customer_records.select("customer_id").distinct()
    order_stats, num_customers = run_concurrently(
        spark, shop.tallied_orders, customer_ids.count
    )
    return dashboard.kpi_summary(
        order_stats.num_rows,
        num_customers,
        sales.monthly_revenue(order_stats.orders, shop.catalog),
    )


def revenue_month_range(
    spark: SparkSession,
    data_dir: str,
    start: str | None = None,
    end: str | None = None,
    ranges: Mapping[str, dashboard.MonthRange] = SAVED_RANGES,
) -> DataFrame:
    """Filter `monthly_revenue` to the month range selected on the dashboard.

    `start` and `end` are optional, inclusive 'YYYY-MM' bounds. If neither is given, all named `ranges` are
    evaluated in one pass and labeled by `range_name`. Filtering does not change any month's total.
    """
    shop = Shop(spark, data_dir)
    selected_ranges = {"requested": (start, end)} if start or end else ranges
    return dashboard.label_month_ranges(
        sales.monthly_revenue(shop.orders, shop.catalog), selected_ranges
    )


def search_top_customers(
    spark: SparkSession, data_dir: str, text: str = SAVED_SEARCHES[0]
) -> DataFrame:
    """Filter the dashboard's top customers by `text` and number the matching rows.

    Uses a case-insensitive substring match on name or region. The top customers are selected before filtering,
    so the search never returns a customer outside that list.
    """
    return dashboard.search_top_customers(_top_customers(Shop(spark, data_dir)), text)


def search_all_customers(
    spark: SparkSession, data_dir: str, texts: Sequence[str] = SAVED_SEARCHES
) -> DataFrame:
    """Search customer names and regions for each substring in `texts` in one pass.

    Returns one row per search text and matching customer; `matched_in` is 'name', 'region' or 'both'. Matching
    is case-insensitive and accent-sensitive, and does not support wildcards.
    """
    return dashboard.search_customers(Shop(spark, data_dir).customers, texts)


def category_order_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's share of completed orders and revenue for the category chart.

    Orders without a category are excluded from the totals, so each share column sums to 1.
    """
    shop = Shop(spark, data_dir)
    return dashboard.category_order_share(shop.orders, shop.catalog)


def recent_completed_orders(
    spark: SparkSession, data_dir: str, days: int = CHURN_DAYS
) -> DataFrame:
    """Return the completed orders within the churn lookback window.

    These are dated on or after `cutoff_date`, which is `days` before the latest order date in the data. The
    system clock is not used, so runs on historical data are reproducible.
    """
    orders, latest_date, _ = Shop(spark, data_dir).tallied_orders()
    cutoff = recency_cutoff(latest_date, days)
    return filter_recent(filter_completed(orders), cutoff).withColumn(
        "cutoff_date", date_literal(cutoff)
    )


def customer_churn_flags(
    spark: SparkSession, data_dir: str, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Compute churn flags for all customers, as input for win-back campaigns.

    Returns one row per customer, with the date of their last completed order and the days from then to the
    latest order date. A customer with no completed, dated order counts as churned.
    """
    shop = Shop(spark, data_dir)
    return retention.churn_flags(
        shop.unfilled_orders, shop.customers, shop.latest_date, churn_days
    )


def customer_spend_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all buyers with a name by spend to show revenue concentration.

    `spend_rank` has no gaps or ties, and `running_share` is the cumulative share of total spend from this
    customer and those ranked higher.
    """
    shop = Shop(spark, data_dir)
    return customers.spend_ranking(
        sales.customer_spend(shop.orders, shop.customers, shop.catalog)
    )


def top_customers_by_region(
    spark: SparkSession, data_dir: str, limit: int = sales.TOP_CUSTOMERS
) -> DataFrame:
    """Return the top `limit` customers by spend in each region.

    Spend and the churn flag are defined as in `top_customers`, with the same cutoff for all regions.
    """
    shop = Shop(spark, data_dir)
    orders, latest_date, _ = shop.tallied_orders()
    spend = sales.customer_spend(orders, shop.customers, shop.catalog)
    return customers.top_by_region(spend, recency_cutoff(latest_date), limit)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores for customer targeting.

    Each score is a quintile from 1 to 5, and equal values get the same score.
    Only completed, dated orders count, and a matching customer record is not required.
    """
    orders, latest_date, _ = Shop(spark, data_dir).tallied_orders()
    return customers.rfm_scores(customers.buying_profiles(orders, latest_date))


def customer_active_spells(
    spark: SparkSession, data_dir: str, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Sessionize each customer's purchases into active periods to identify reactivations after churn.

    A gap of more than `churn_days` starts a new period. Returns one row per period, with its start and end
    dates, order count, spend and the preceding gap in days.
    """
    return retention.active_spells(Shop(spark, data_dir).orders, churn_days)


def monthly_churn(
    spark: SparkSession, data_dir: str, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Track the size of the active customer base at each month end.

    Returns one row per month from the first purchase to the last, with counts of active and churned customers
    and of state transitions: new, newly churned and reactivated.
    """
    return retention.monthly_churn(Shop(spark, data_dir).unfilled_orders, churn_days)


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer retention by monthly signup cohort.

    Returns one row per signup month and number of months since signup, with the cohort size and that month's
    buyer count, retention rate and revenue from completed orders.
    """
    shop = Shop(spark, data_dir)
    return retention.cohort_retention(shop.orders, shop.customers)


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of completed orders by month, region and category for drill-down analysis.

    Each row has revenue, order count and distinct customer count. `rollup_level` is a bitmask of the rolled-up
    dimensions (month = 4, region = 2, category = 1), which distinguishes subtotals from actual null values.
    """
    shop = Shop(spark, data_dir)
    return trends.revenue_cube(shop.orders, shop.customers, shop.catalog)


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's revenue growth from completed orders.

    Returns one row per region and month, with 0 for months without sales. Includes month-over-month and
    year-over-year comparisons, a three-month moving average and a running total.
    """
    shop = Shop(spark, data_dir)
    return trends.regional_growth(shop.orders, shop.customers, shop.catalog)


def top_products_by_category(
    spark: SparkSession, data_dir: str, limit: int = products.TOP_PRODUCTS
) -> DataFrame:
    """Return the top `limit` products in each category.

    Catalog rows are ranked by revenue from completed orders. `revenue_share` is relative to the whole category,
    not just the returned products.
    """
    shop = Shop(spark, data_dir)
    return products.top_products(shop.orders, shop.catalog, limit)


def status_mix_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down orders by status to track cancellations and refunds.

    Returns one row per category and month, with counts per status and the cancelled or refunded share and amount.
    """
    shop = Shop(spark, data_dir)
    return products.status_mix(shop.orders, shop.catalog)


def products_bought_together(
    spark: SparkSession, data_dir: str, min_baskets: int = baskets.MIN_BASKETS
) -> DataFrame:
    """Find pairs of products to bundle or cross-sell.

    A basket holds the products in one customer's completed orders on one day. Returns one row per pair of
    catalog products that co-occur in at least `min_baskets` baskets, with association rule confidence in both
    directions and lift.
    """
    shop = Shop(spark, data_dir)
    return baskets.bought_together(shop.unfilled_orders, shop.catalog, min_baskets)
