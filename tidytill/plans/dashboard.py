"""Serve dashboard requests from the output folder of a previous run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidytill.operators.summaries import union_by_name
from tidytill.plans.outputs import CLEAN_TABLES, OutputFolder
from tidytill.reports.dashboard import (
    filter_month_range,
    kpi_summary,
    search_top_customers,
)
from tidytill.schemas import REPORTS
from tidytill.session import run_concurrently, map_concurrently


def _unpivot_panel(
    name: str, df: DataFrame, key_expr: str, **label_cols: str
) -> DataFrame:
    measure_cols = [
        F.col(column).cast("double") for column, dtype in df.dtypes if dtype != "string"
    ]
    key_cols = [F.lit(name).alias("panel"), F.expr(key_expr).alias("row_key")]
    wide_df = df.select(
        *key_cols,
        *(F.col(column).alias(label) for label, column in label_cols.items()),
        *measure_cols
    )
    return wide_df.unpivot(
        ["panel", "row_key", *label_cols], None, "measure", "measure_value"
    )


def build_dashboard(
    spark: SparkSession,
    processed_dir: str,
    start: str | None = None,
    end: str | None = None,
    search: str = "",
) -> DataFrame:
    """Build all five dashboard panels, one row per measure value, without modifying the stored outputs.

    The inclusive 'YYYY-MM' bounds filter only the 'revenue' panel. `search` filters only 'customers', whose
    rows also include the name and region. Fails if an output is missing, zero-length or partially written.
    A header-only report yields no rows.
    """
    outputs = OutputFolder(spark, processed_dir)
    reports, row_counts = run_concurrently(
        spark,
        lambda: map_concurrently(spark, outputs.read, REPORTS),
        lambda: map_concurrently(spark, outputs.count, CLEAN_TABLES),
    )
    monthly_df = reports["monthly_revenue"]
    matched_customers_df = search_top_customers(reports["top_customers"], search)
    return union_by_name(
        [
            _unpivot_panel(
                "summary",
                kpi_summary(
                    row_counts["orders_clean"],
                    row_counts["customers_clean"],
                    monthly_df,
                ),
                "'all'",
            ),
            _unpivot_panel(
                "revenue",
                filter_month_range(monthly_df, start, end),
                "order_year_month",
            ),
            _unpivot_panel(
                "customers",
                matched_customers_df,
                "customer_id",
                customer_name="name",
                customer_region="region",
            ),
            _unpivot_panel("categories", reports["category_performance"], "category"),
            _unpivot_panel("regions", reports["regional_analysis"], "region"),
        ]
    )
