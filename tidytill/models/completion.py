"""Predict whether an order will complete rather than be cancelled or refunded."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidytill.models.classification import area_under_roc, fit_logistic
from tidytill.operators.joins import lookup_join
from tidytill.reports.enrichment import deduplicate_catalog
from tidytill.reports.selection import COMPLETED, date_literal
from tidytill.sources.tables import SizedTable, checkpoint, checkpoint_with_size

_ORDER_COLUMNS = ("order_id", "customer_id", "product", "order_date", "status")

# Pseudo-count of orders used to shrink customer and category completion rates toward the overall rate.
_PRIOR_ORDERS = 5


def _aggregate_completion_stats(
    outcomes: DataFrame, key: str, prefix: str
) -> SizedTable:
    aggs = {
        f"{prefix}_orders": "sum(count)",
        f"{prefix}_completed": "sum(IF(is_completed, count, 0))",
    }
    return checkpoint_with_size(
        outcomes.groupBy(key).agg(
            *(F.expr(expr).alias(name) for name, expr in aggs.items())
        )
    )


def _log_odds(prefix: str, overall_rate: float) -> Column:
    """Return the smoothed historical log-odds of completion, excluding the current order (leave-one-out)."""
    completed = F.expr(f"coalesce({prefix}_completed - own_completed, 0)")
    failed = F.expr(f"coalesce({prefix}_orders - own_orders, 0)") - completed
    return F.log(
        (completed + _PRIOR_ORDERS * overall_rate)
        / (failed + _PRIOR_ORDERS * (1 - overall_rate))
    )


def predict_completion(
    orders: DataFrame, catalog: DataFrame, cutoff: date | None
) -> DataFrame:
    """Predict `completion_probability` for every order that is pending or dated on or after the cutoff.

    The features are the completion log-odds of the order's customer and category, both computed from
    non-pending orders before the cutoff.
    """
    categorized = lookup_join(
        orders,
        checkpoint_with_size(
            deduplicate_catalog(catalog).select("product", "category")
        ),
        ["product"],
    )
    orders = categorized.selectExpr(
        *_ORDER_COLUMNS, "coalesce(category, '') AS category"
    )
    is_recent = F.col("order_date") >= date_literal(cutoff)
    is_pending = F.col("status") == "pending"
    outcomes = checkpoint(
        orders.filter(~is_recent & ~is_pending)
        .groupBy("customer_id", "category", F.expr(COMPLETED).alias("is_completed"))
        .count()
    )
    smoothed_rate = (
        "coalesce((sum(IF(is_completed, count, 0)) + 1) / (sum(count) + 2), 0.5D)"
    )
    (overall_rate,) = outcomes.selectExpr(smoothed_rate).first()
    customer_stats = _aggregate_completion_stats(outcomes, "customer_id", "customer")
    category_stats = _aggregate_completion_stats(outcomes, "category", "category")

    def join_completion_stats(df: DataFrame) -> DataFrame:
        return lookup_join(
            lookup_join(df, customer_stats, ["customer_id"]),
            category_stats,
            ["category"],
        )

    train_df = join_completion_stats(outcomes).selectExpr(
        "*", "1 AS own_orders", "int(is_completed) AS own_completed"
    )
    features = {
        f"{prefix}_odds": _log_odds(prefix, overall_rate)
        for prefix in ("customer", "category")
    }
    probability = fit_logistic(train_df, features, "is_completed", weight="count")
    return (
        join_completion_stats(orders.filter(is_recent | is_pending))
        .selectExpr("*", "0 AS own_orders", "0 AS own_completed")
        .select(*_ORDER_COLUMNS, probability.alias("completion_probability"))
    )


def evaluate(predictions: DataFrame) -> dict[str, float]:
    """Return the predicted and actual completion rates and the ROC AUC on non-pending held-out orders."""
    test_df = predictions.filter("status != 'pending'")
    rates = test_df.selectExpr(
        "avg(completion_probability) AS predicted_rate",
        f"avg(int({COMPLETED})) AS actual_rate",
    )
    return rates.first().asDict() | {
        "auc": area_under_roc(test_df, "completion_probability", COMPLETED)
    }
