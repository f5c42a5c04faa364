"""Build the four standard reports and write them as sorted CSV files."""

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidytill.operators.summaries import union_by_name
from tidytill.reports import sales
from tidytill.reports.selection import CHURN_DAYS, recency_cutoff
from tidytill.reports.summaries import OrderSummaries, summarize_orders
from tidytill.schemas import REPORTS
from tidytill.session import map_concurrently
from tidytill.sources.text_files import csv_sink

log = logging.getLogger(__name__)


def compute_and_log_cutoff(
    latest_date: date | None, days: int = CHURN_DAYS
) -> date | None:
    """Compute the churn cutoff and log it with the latest order date."""
    cutoff = recency_cutoff(latest_date, days)
    log.info("Latest order date: %s; churn cutoff: %s", latest_date, cutoff)
    return cutoff


def build_report(name: str, summaries: OrderSummaries) -> DataFrame:
    """Build the named standard report from the order summaries."""
    match name:
        case "monthly_revenue":
            return summaries.monthly_revenue()
        case "top_customers":
            return summaries.top_customers(
                compute_and_log_cutoff(summaries.latest_order_date())
            )
        case "category_performance":
            return summaries.category_performance()
        case "regional_analysis":
            return summaries.regional_analysis()
    raise ValueError(f"Unknown report: {name}")


def report_sort_order(name: str) -> list[Column]:
    """Return the sort keys that give a report a deterministic display order."""
    return {
        "monthly_revenue": [F.col("order_year_month")],
        "top_customers": sales.spend_sort_order(),
        "category_performance": [F.desc("total_revenue"), F.col("category")],
        "regional_analysis": [F.col("region")],
    }[name]


def write_report(report: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Write a standard report as CSV in its display order, and read it back."""
    return csv_sink(report.orderBy(*report_sort_order(name)), out_dir, name)


def write_standard_reports(
    orders: DataFrame, customers: DataFrame, catalog: DataFrame, out_dir: str
) -> dict[str, DataFrame]:
    """Write all four reports. `orders` is scanned twice, so materialize it first to avoid rerunning the cleaning."""
    summaries = summarize_orders(orders, customers, catalog)

    def build_and_write(name: str) -> DataFrame:
        return write_report(build_report(name, summaries), out_dir, name)

    return map_concurrently(orders.sparkSession, build_and_write, REPORTS)


def unpivot_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot and union reports into (report, row_key, measure, measure_value) rows. Booleans become 1 or 0."""

    def unpivot_report(name: str, report: DataFrame) -> DataFrame:
        measures = [
            F.col(column).cast("double")
            for column, dtype in report.dtypes
            if dtype != "string"
        ]
        labeled = report.select(
            F.lit(name).alias("report"),
            F.col(report.columns[0]).alias("row_key"),
            *measures,
        )
        return labeled.unpivot(["report", "row_key"], None, "measure", "measure_value")

    return union_by_name(
        unpivot_report(name, report) for name, report in reports.items()
    )
