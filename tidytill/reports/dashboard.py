"""KPIs, filters and search queries for the sales dashboard."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidytill.functions.money import money_total
from tidytill.functions.text import contains_text
from tidytill.operators.summaries import share_of_total
from tidytill.reports.sales import spend_sort_order, category_totals

MonthRange = tuple[str | None, str | None]


def kpi_summary(
    num_orders: int, num_customers: int, monthly_revenue: DataFrame
) -> DataFrame:
    """Return one row with the order and customer counts, plus total revenue and month count from `monthly_revenue`."""
    return monthly_revenue.agg(
        F.expr(f"{num_orders}L AS total_orders"),
        F.expr(f"{num_customers}L AS total_customers"),
        money_total("total_revenue").alias("total_revenue"),
        F.expr("count(*) AS active_months"),
    )


def _in_month_range(start: str | None, end: str | None) -> Column:
    month = F.col("order_year_month")
    return (month >= start if start else F.lit(True)) & (
        month <= end if end else F.lit(True)
    )


def filter_month_range(
    df: DataFrame, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Filter to an inclusive 'YYYY-MM' range. A bound that is None or empty is ignored."""
    return df.filter(_in_month_range(start, end))


def label_month_ranges(df: DataFrame, ranges: Mapping[str, MonthRange]) -> DataFrame:
    """Apply multiple month range filters in one pass, emitting each row once per matching `range_name`."""
    range_names = F.array(
        *(F.when(_in_month_range(*bounds), name) for name, bounds in ranges.items())
    )
    return df.select(F.explode(range_names).alias("range_name"), "*").filter(
        "range_name IS NOT NULL"
    )


def search_rows(customers: DataFrame, text: str) -> DataFrame:
    """Return rows whose name or region contains `text` (case-insensitive, no wildcards)."""
    return customers.filter(contains_text("name", text) | contains_text("region", text))


def search_top_customers(top_customers: DataFrame, text: str) -> DataFrame:
    """Search a precomputed top customers report and add row numbers to the small result set."""
    position = F.row_number().over(Window.orderBy(*spend_sort_order())).cast("long")
    return search_rows(top_customers, text).select(position.alias("row_position"), "*")


def search_customers(customers: DataFrame, texts: Sequence[str]) -> DataFrame:
    """Run multiple searches in one pass and report which fields matched each search text."""

    def build_match_struct(text: str) -> Column:
        in_name = contains_text("name", text)
        in_region = contains_text("region", text)
        matched_in = F.when(in_name, F.when(in_region, "both").otherwise("name")).when(
            in_region, "region"
        )
        return F.struct(
            F.lit(text).alias("search_text"), matched_in.alias("matched_in")
        )

    return (
        customers.select(
            "*", F.inline(F.array(*map(build_match_struct, dict.fromkeys(texts))))
        )
        .filter("matched_in IS NOT NULL")
        .select("search_text", "customer_id", "name", "region", "matched_in")
    )


def category_order_share(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each category's share of completed orders and revenue, excluding uncategorized orders."""
    return category_totals(orders, catalog).select(
        "category",
        "num_orders",
        share_of_total("num_orders").alias("order_share"),
        share_of_total("revenue").alias("revenue_share"),
    )
