"""Raw and cleaned tables for a single shop, used as the input to every job."""

from datetime import date
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidytill.cleaning.customers import (
    as_clean_customers,
    dedup_latest,
    standardize_customers,
)
from tidytill.cleaning.orders import (
    fill_amounts,
    histogram_medians,
    impute_amounts,
    standardize_and_filter_orders,
)
from tidytill.functions.dates import parse_order_date
from tidytill.operators.joins import SkewProfile
from tidytill.operators.rows import missing_to_null
from tidytill.reports.selection import filter_dated, latest_order_date
from tidytill.schemas import CLEAN_ORDERS
from tidytill.session import run_concurrently
from tidytill.sources.tables import SizedTable, checkpoint_with_size, read_input


class OrdersWithStats(NamedTuple):
    """The cleaned orders table with its latest order date and row count."""

    orders: DataFrame
    latest_date: date | None
    num_rows: int


class Shop:
    """Lazy views of the Parquet tables in `data_dir`.

    Two small results are computed on first access and then cached: the product medians used by `orders`, and
    `latest_date`.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def read(self, name: str) -> DataFrame:
        """Read an input table without cleaning it."""
        return read_input(self.spark, self.data_dir, name)

    @cached_property
    def raw_customers(self) -> DataFrame:
        """The raw customer export."""
        return self.read("raw_customers")

    @cached_property
    def raw_orders(self) -> DataFrame:
        """The raw order export."""
        return self.read("raw_orders")

    @cached_property
    def catalog(self) -> DataFrame:
        """The product catalog, with missing values converted to null and no other cleaning."""
        return missing_to_null(self.read("raw_products"))

    @cached_property
    def customer_records(self) -> DataFrame:
        """All standardized customer records, before deduplication."""
        return standardize_customers(self.raw_customers)

    @cached_property
    def customers(self) -> DataFrame:
        """The cleaned, deduplicated customers table."""
        return as_clean_customers(dedup_latest(self.customer_records))

    @cached_property
    def unfilled_orders(self) -> DataFrame:
        """Cleaned orders before amount imputation, including the raw values."""
        return standardize_and_filter_orders(self.raw_orders)

    @cached_property
    def order_skew(self) -> SkewProfile:
        """The skew profile of orders by customer and by product."""
        return SkewProfile(self.unfilled_orders, "customer_id", "product")

    @cached_property
    def filled_orders(self) -> DataFrame:
        """Cleaned orders after amount imputation, including the raw values."""
        return impute_amounts(self.unfilled_orders, self.order_skew)

    @cached_property
    def orders(self) -> DataFrame:
        """The cleaned orders table."""
        return self.filled_orders.select(*CLEAN_ORDERS.names)

    @cached_property
    def order_days(self) -> DataFrame:
        """The `order_date` of each parseable date string. Strings are deduplicated so each is parsed only once."""
        date_strings_df = self.unfilled_orders.select("date_text").distinct()
        return filter_dated(
            date_strings_df.withColumn("order_date", parse_order_date("date_text"))
        )

    @cached_property
    def latest_date(self) -> date | None:
        """The latest order date across all statuses, used as the reference date in all recency rules."""
        return latest_order_date(self.order_days)

    def tallied_orders(self) -> OrdersWithStats:
        """Return `orders`, `latest_date` and the order count, reusing the single scan needed for the medians."""
        grouping_sets = [["product", "amount"], ["date_text"]]
        grouped = self.unfilled_orders.groupingSets(
            grouping_sets, "product", "amount", "date_text"
        )
        counts = checkpoint_with_size(grouped.agg(F.expr("count(*) AS weight")))
        histogram = SizedTable(counts.rows.drop("date_text").dropna(), counts.is_small)
        stats_df = counts.rows.agg(
            F.max(parse_order_date("date_text")), F.sum("weight")
        )
        medians, (latest_date, total_weight) = run_concurrently(
            self.spark,
            lambda: checkpoint_with_size(histogram_medians(histogram)),
            stats_df.first,
        )
        orders_df = fill_amounts(self.unfilled_orders, medians, self.order_skew).select(
            *CLEAN_ORDERS.names
        )
        return OrdersWithStats(
            orders_df, latest_date, (total_weight or 0) // len(grouping_sets)
        )
