"""A streaming consumer that raises and retracts churn alerts."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidytill.cleaning.orders import standardize_and_filter_orders
from tidytill.incremental.batches import KeyedTable, stored_once
from tidytill.reports.selection import (
    CHURN_DAYS,
    date_literal,
    latest_order_date,
    filter_purchases,
)
from tidytill.shop import Shop
from tidytill.sources.folders import join_path
from tidytill.sources.tables import stage

_PURCHASE_DAY_SCHEMA = "customer_id string, order_date date"
_ALERT_SCHEMA = (
    "customer_id string, last_purchase_date date, churn_date date, returned_date date"
)


def _churn_date() -> Column:
    return F.date_add("order_date", CHURN_DAYS + 1)


def _latest_order_date(orders_df: DataFrame) -> DataFrame:
    return orders_df.selectExpr("max(order_date) AS order_date")


def find_lapses(purchase_days_df: DataFrame) -> DataFrame:
    """Given distinct purchase days, return those with no repeat purchase by the customer within `CHURN_DAYS`."""
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    return purchase_days_df.select(
        "customer_id",
        F.col("order_date").alias("last_purchase_date"),
        _churn_date().alias("churn_date"),
        F.lead("order_date").over(customer_window).alias("returned_date"),
    ).filter("returned_date IS NULL OR returned_date >= churn_date")


class ChurnAlerts:
    """Maintains alerts for churn dates after the export's end date and up to the feed's latest order date.

    Each batch recomputes only customers with a new purchase day or a churn date that the feed has just
    reached. All of their alerts are replaced, which retracts any invalidated by a late-arriving order.
    """

    def __init__(self, shop: Shop, folder: str):
        self.folder = folder
        spark = shop.spark
        export_end_df = stored_once(
            spark,
            join_path(folder, "export_end"),
            lambda: _latest_order_date(shop.order_days),
        )
        self.export_end = latest_order_date(export_end_df)
        self.clock = KeyedTable(
            spark, join_path(folder, "feed_end"), "order_date date", ["order_date"]
        )
        self.days = KeyedTable(
            spark,
            join_path(folder, "purchase_days"),
            _PURCHASE_DAY_SCHEMA,
            ["customer_id"],
        )
        self.alerts = KeyedTable(
            spark, join_path(folder, "churn_alerts"), _ALERT_SCHEMA, ["customer_id"]
        )
        self.days.replace(0, self._open_days(shop.unfilled_orders))

    def _open_days(self, orders_df: DataFrame) -> DataFrame:
        """Return distinct purchase days with a churn date after the export ends. Older ones cannot affect alerts."""
        is_due_after_export = _churn_date() > date_literal(self.export_end)
        return (
            filter_purchases(orders_df)
            .filter(is_due_after_export)
            .select("customer_id", "order_date")
            .distinct()
        )

    def _advance_clock(
        self, version: int, orders_df: DataFrame
    ) -> tuple[date | None, date | None]:
        previous_df = self.clock.read(version - 1)
        self.clock.replace(
            version,
            _latest_order_date(orders_df.select("order_date").unionByName(previous_df)),
        )
        return latest_order_date(previous_df) or self.export_end, latest_order_date(
            self.clock.read(version)
        )

    def apply(self, version: int, batch_df: DataFrame) -> None:
        orders_df = standardize_and_filter_orders(batch_df)
        previous_date, current_date = self._advance_clock(version, orders_df)
        previous_date_lit = date_literal(previous_date)
        current_date_lit = date_literal(current_date)

        new_days_df = stage(self._open_days(orders_df))
        self.days.upsert(
            version,
            self.days.read(version - 1, only=new_days_df)
            .unionByName(new_days_df)
            .distinct(),
        )

        # Stored purchase days become due only when the feed date advances, so skip the scan otherwise.
        stored_days_df = self.days.read(
            version - 1, where=F.lit(previous_date != current_date)
        )
        newly_due_df = stored_days_df.filter(
            (_churn_date() > previous_date_lit) & (_churn_date() <= current_date_lit)
        )
        affected_df = stage(
            newly_due_df.unionByName(new_days_df).select("customer_id").distinct()
        )
        alerts_df = find_lapses(self.days.read(version, only=affected_df)).filter(
            F.col("churn_date") <= current_date_lit
        )
        self.alerts.upsert(
            version,
            affected_df.join(alerts_df, "customer_id", "left"),
            delete_where="churn_date IS NULL",
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
