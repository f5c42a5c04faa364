"""Message-level stream consumers for cleaning, data quality metrics and status tracking."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidytill.cleaning.orders import MISSING_BOTH_KEYS, standardize_orders
from tidytill.functions.dates import utc_day
from tidytill.functions.text import text_or_null
from tidytill.incremental.batches import KeyedTable, MessageLog, near_keys
from tidytill.incremental.feeds import clean_messages, stored_medians
from tidytill.incremental.totals import Totals
from tidytill.operators.joins import lookup_join
from tidytill.operators.summaries import union_by_name
from tidytill.schemas import CLEAN_MESSAGES, INPUT_TABLES, to_ddl
from tidytill.shop import Shop
from tidytill.sources.folders import join_path
from tidytill.sources.tables import checkpoint_with_size


class CleanOrders:
    """Deduplicates, cleans and appends order messages. Those missing both keys go to `quarantine` unchanged."""

    def __init__(self, shop: Shop, folder: str):
        self.folder = folder
        self.medians = stored_medians(shop.unfilled_orders, folder)
        self.clean = MessageLog(
            shop.spark, join_path(folder, "orders_clean"), to_ddl(CLEAN_MESSAGES)
        )
        self.quarantine = MessageLog(
            shop.spark,
            join_path(folder, "quarantine"),
            to_ddl(INPUT_TABLES["order_feed"]),
        )

    def apply(self, version: int, batch: DataFrame) -> None:
        missing_both_keys = (
            text_or_null("order_id").isNull() & text_or_null("customer_id").isNull()
        )
        self.quarantine.add(version, batch.filter(missing_both_keys))
        self.clean.add(version, clean_messages(batch, self.medians))

    def result(self) -> DataFrame:
        return self.clean.read()


class FeedQuality:
    """Counts deliveries, distinct messages and data quality failures by UTC send date."""

    _CHECKS = {
        "messages": "true",
        "keyless": MISSING_BOTH_KEYS,
        "missing_amounts": "amount IS NULL",
        "bad_dates": "order_date IS NULL",
        "back_dated": "order_date < trunc(sent_day, 'month')",
    }

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        flags_ddl = ", ".join(f"{name} boolean" for name in self._CHECKS)
        self.seen = MessageLog(
            spark,
            join_path(folder, "messages"),
            f"message_id long, sent_at timestamp, sent_day date, {flags_ddl}",
        )
        count_types = dict.fromkeys(self._CHECKS, "long")
        self.days = Totals(
            spark, join_path(folder, "daily_counts"), {"sent_day": "date"}, count_types
        )

    def apply(self, version: int, batch: DataFrame) -> None:
        deliveries = standardize_orders(batch).withColumn(
            "sent_day", utc_day("sent_at")
        )
        flags = {name: F.expr(condition) for name, condition in self._CHECKS.items()}
        new_messages = self.seen.add(version, deliveries.withColumns(flags))
        # Every delivery increments the daily row count; new messages contribute only to the flag counts.
        changes = union_by_name(
            [
                deliveries.selectExpr("sent_day", "1 AS sign"),
                new_messages.selectExpr("*", "0 AS sign"),
            ]
        )
        self.days.apply(
            version, changes, **{name: F.count_if(name) for name in self._CHECKS}
        )

    def result(self) -> DataFrame:
        return self.days.read().withColumnRenamed("num_rows", "deliveries")


def _merge_runs(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Merge runs of consecutive messages into one run per group. A group's runs must not overlap in time."""
    time_window = Window.partitionBy(*keys).orderBy("first_sent_at", "first_message_id")
    unbounded_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        runs.withColumns(
            {
                "status_before": F.lag("current_status").over(time_window),
                "opening_status": F.first("first_status").over(unbounded_window),
                "closing_status": F.last("current_status").over(unbounded_window),
            }
        )
        .groupBy(*keys, "opening_status", "closing_status")
        .agg(
            F.expr("sum(num_messages) AS num_messages"),
            F.expr(
                "sum(status_changes) + count_if(first_status != status_before) AS status_changes"
            ),
            F.expr("min(first_sent_at) AS first_sent_at"),
            F.expr("min(first_message_id) AS first_message_id"),
            F.expr("min(completed_at) AS completed_at"),
        )
        .withColumnsRenamed(
            {"opening_status": "first_status", "closing_status": "current_status"}
        )
    )


def status_history(messages: DataFrame) -> DataFrame:
    """Summarise each order's deduplicated messages, ordered by `sent_at` and then `message_id`.

    Aggregates in two stages, per minute and then per order, to handle skew: if a faulty producer
    reuses one order id for everything, no single task has to sort all of its messages.
    """
    single_message_runs = messages.selectExpr(
        "order_id",
        "floor(unix_seconds(sent_at) / 60) AS minute",
        "1L AS num_messages",
        "status AS first_status",
        "status AS current_status",
        "0L AS status_changes",
        "sent_at AS first_sent_at",
        "message_id AS first_message_id",
        "IF(status = 'completed', sent_at, NULL) AS completed_at",
    )
    return _merge_runs(
        _merge_runs(single_message_runs, ["order_id", "minute"]), ["order_id"]
    )


class OrderStatus:
    """Maintains `status_history`. Messages can arrive out of order, so each affected order is fully recomputed."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.seen = MessageLog(
            spark,
            join_path(folder, "messages"),
            "message_id long, order_id string, status string, sent_at timestamp",
        )
        schema = (
            "order_id string, num_messages long, first_status string, current_status string,"
            " status_changes long, first_sent_at timestamp, completed_at timestamp"
        )
        self.statuses = KeyedTable(
            spark, join_path(folder, "order_status"), schema, ["order_id"]
        )

    def apply(self, version: int, batch: DataFrame) -> None:
        new_messages = self.seen.add(
            version,
            standardize_orders(batch).filter("order_id IS NOT NULL"),
            sorted_by="order_id",
        )
        affected_ids = checkpoint_with_size(new_messages.select("order_id").distinct())
        candidate_messages = self.seen.read(version).filter(
            near_keys(affected_ids.rows, "order_id")
        )
        messages = lookup_join(candidate_messages, affected_ids, ["order_id"], "semi")
        self.statuses.upsert(version, status_history(messages))

    def result(self) -> DataFrame:
        return self.statuses.read()
