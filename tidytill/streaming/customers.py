"""Streaming consumers of the customer feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidytill.cleaning.customers import (
    RECORD_COLUMNS,
    as_clean_customers,
    dedup_sort_keys,
    standardize_customers,
)
from tidytill.cleaning.orders import standardize_orders
from tidytill.functions.emails import validate_email
from tidytill.incremental.batches import AppendTable, KeyedTable, MessageLog, sent_span
from tidytill.operators.joins import lookup_join
from tidytill.operators.summaries import union_by_name
from tidytill.schemas import CLEAN_CUSTOMERS, to_ddl
from tidytill.sources.folders import join_path
from tidytill.sources.tables import checkpoint_with_size

_MICROS_PER_DAY = 24 * 60 * 60 * 1_000_000


def latest_records(customer_feed: DataFrame) -> DataFrame:
    """Return the latest record for each customer. State is one row per customer, regardless of message count."""
    latest_record = F.min_by(F.struct(*RECORD_COLUMNS), F.struct(*dedup_sort_keys()))
    latest_df = (
        standardize_customers(customer_feed)
        .groupBy("customer_id")
        .agg(latest_record.alias("winner"), F.expr("max(sent_at) AS last_sent_at"))
    )
    return as_clean_customers(
        latest_df.select("winner.*", "last_sent_at"), "last_sent_at"
    )


class LatestCustomers:
    """Upserts the `latest_records` rows updated by each micro-batch."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        schema = f"{to_ddl(CLEAN_CUSTOMERS)}, last_sent_at timestamp"
        self.customers = KeyedTable(
            spark, join_path(folder, "customers"), schema, ["customer_id"]
        )

    def apply(self, version: int, batch_df: DataFrame) -> None:
        # Spark commits aggregation state as the batch is computed, so force evaluation even on a replay.
        batch_df.persist().count()
        try:
            self.customers.upsert(version, batch_df)
        finally:
            batch_df.unpersist()

    def result(self) -> DataFrame:
        return self.customers.read()


def union_feeds(order_feed: DataFrame, customer_feed: DataFrame) -> DataFrame:
    """Standardize and union both feeds, dropping messages without a customer ID. `is_order` identifies the source."""
    common_columns = ("message_id", "customer_id", "sent_at")
    orders_df = standardize_orders(order_feed).selectExpr(
        *common_columns, "order_id", "status", "true AS is_order"
    )
    updates_df = standardize_customers(customer_feed).select(
        *common_columns,
        "region",
        validate_email("email").alias("is_valid_email"),
        F.expr("false AS is_order"),
    )
    return union_by_name([orders_df, updates_df]).filter("customer_id IS NOT NULL")


def join_within_24_hours(orders_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Join order messages to updates for the same customer sent at most 24 hours earlier or later.

    Each update is exploded into its own day bucket and the two adjacent ones, so the join compares only
    messages that are close in time, no matter how many a customer has.
    """
    day_expr = f"floor(unix_micros(sent_at) / {_MICROS_PER_DAY}BD)"
    bucketed_updates_df = updates_df.selectExpr(
        "message_id AS customer_message_id",
        "customer_id",
        "region",
        "is_valid_email",
        "sent_at AS updated_at",
        f"explode(sequence(bigint({day_expr}) - 1, bigint({day_expr}) + 1)) AS day",
    )
    # High-volume customers have a large join fan-out, so repartition even small batches across all cores.
    repartitioned_df = orders_df.repartition(
        orders_df.sparkSession.sparkContext.defaultParallelism, "message_id"
    )
    bucketed_orders_df = repartitioned_df.selectExpr(
        "*", "message_id AS order_message_id", f"bigint({day_expr}) AS day"
    )
    gap_expr = "(unix_micros(sent_at) - unix_micros(updated_at))"
    return (
        lookup_join(
            bucketed_orders_df,
            checkpoint_with_size(bucketed_updates_df),
            ["customer_id", "day"],
            "inner",
        )
        .filter(f"abs{gap_expr} <= {_MICROS_PER_DAY}")
        .withColumn("gap_seconds", F.expr(f"{gap_expr} / 1e6"))
    )


class OrdersNearUpdates:
    """Appends each matching order/update pair from `union_feeds` in the batch where its second message arrives."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        message_ddl = "message_id long, customer_id string, sent_at timestamp"
        order_ddl = "order_id string, status string"
        update_ddl = "region string, is_valid_email boolean"
        self.orders = MessageLog(
            spark, join_path(folder, "order_messages"), f"{message_ddl}, {order_ddl}"
        )
        self.updates = MessageLog(
            spark,
            join_path(folder, "customer_messages"),
            f"{message_ddl}, {update_ddl}",
        )
        ids_ddl = "order_message_id long, customer_message_id long, customer_id string"
        self.pairs = AppendTable(
            spark,
            join_path(folder, "pairs"),
            f"{ids_ddl}, {order_ddl}, {update_ddl}, gap_seconds double",
        )

    def apply(self, version: int, batch_df: DataFrame) -> None:
        new_orders_df = self.orders.add(version, batch_df.filter("is_order"))
        new_updates_df = self.updates.add(version, batch_df.filter("NOT is_order"))
        time_range = sent_span(
            union_by_name([new_orders_df, new_updates_df]), margin=_MICROS_PER_DAY
        )
        new_order_pairs_df = join_within_24_hours(
            new_orders_df, self.updates.read(version, time_range)
        )
        prior_order_pairs_df = join_within_24_hours(
            self.orders.read(version - 1, time_range), new_updates_df
        )
        self.pairs.append(version, new_order_pairs_df.unionByName(prior_order_pairs_df))

    def result(self) -> DataFrame:
        return self.pairs.read()
