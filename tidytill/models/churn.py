"""Predict customer churn, defined as completing no order in the next period."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidytill.models.classification import area_under_roc, fit_logistic
from tidytill.reports.selection import (
    CHURN_DAYS,
    COMPLETED,
    filter_dated,
    date_literal,
    filter_purchases,
    recency_cutoff,
)
from tidytill.sources.tables import checkpoint

# Point-in-time customer features. `age` is an order's age in days as of the snapshot date.
_FEATURE_EXPRS = {
    "days_inactive": f"min(IF(age > 0 AND {COMPLETED}, age, NULL))",
    "days_silent": "min(IF(age > 0, age, NULL))",
    "days_known": "max(IF(age > 0, age, NULL))",
    "orders_ever": "count_if(age > 0)",
    "orders_in_year": "count_if(age BETWEEN 1 AND 365)",
    "orders_in_quarter": "count_if(age BETWEEN 1 AND 90)",
}


def _training_days(orders: DataFrame, cutoff: date | None, days: int) -> int:
    """Return the label window: `days`, capped at half the median buyer's tenure to leave history for features."""
    tenure = F.datediff(date_literal(cutoff), F.min("order_date"))
    tenures = filter_purchases(orders).groupBy("customer_id").agg(tenure.alias("age"))
    (median_days,) = (
        tenures.filter("age > 0")
        .selectExpr(f"median(least(age DIV 2, {days}))")
        .first()
    )
    return int(median_days or 0)


def _build_snapshots(orders: DataFrame, cutoff: date | None, days: int) -> DataFrame:
    """Compute each buyer's features and churn label as of the cutoff and, for training, `days` before it."""
    snapshot_dates = F.array(
        F.struct(
            F.lit(False).alias("is_training"), date_literal(cutoff).alias("as_of")
        ),
        F.struct(
            F.lit(True).alias("is_training"),
            date_literal(recency_cutoff(cutoff, days)).alias("as_of"),
        ),
    )
    return (
        filter_dated(orders.filter("customer_id IS NOT NULL"))
        .select("customer_id", "order_date", "status", F.inline(snapshot_dates))
        .withColumn("age", F.datediff("as_of", "order_date"))
        .filter(f"NOT is_training OR age > {-days}")
        .groupBy("customer_id", "is_training")
        .agg(
            *(
                F.expr(f"{feature_expr} AS {name}")
                for name, feature_expr in _FEATURE_EXPRS.items()
            ),
            F.expr(f"NOT bool_or(age <= 0 AND {COMPLETED}) AS churned"),
        )
        .filter("days_inactive IS NOT NULL")
    )


def predict_churn(
    orders: DataFrame, cutoff: date | None, days: int = CHURN_DAYS
) -> DataFrame:
    """Return `churn_probability`, `days_inactive` and `churned` for each customer who bought before the cutoff.

    The model is trained on a snapshot taken `days` earlier, which prevents leakage of data from the cutoff on.
    With a short order history the label window shrinks, which ranks customers similarly but overestimates risk.
    If the training data lacks either class, the probability falls back to an increasing function of inactivity.
    """
    snapshots = checkpoint(
        _build_snapshots(orders, cutoff, _training_days(orders, cutoff, days))
    )
    features = {f"log_{name}": F.log1p(name) for name in _FEATURE_EXPRS}
    inactivity_score = F.expr(f"days_inactive / (days_inactive + {days})")
    probability = fit_logistic(
        snapshots.filter("is_training"), features, "churned", fallback=inactivity_score
    )
    return snapshots.filter("NOT is_training").select(
        "customer_id",
        "churned",
        probability.alias("churn_probability"),
        "days_inactive",
    )


def evaluate(predictions: DataFrame) -> dict[str, float]:
    """Return the ROC AUC of the model and of a baseline that ranks by days of inactivity."""
    return {
        "model_auc": area_under_roc(predictions, "churn_probability", "churned"),
        "inactivity_auc": area_under_roc(predictions, "days_inactive", "churned"),
    }
