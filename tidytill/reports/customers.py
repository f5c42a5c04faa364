"""Spend rankings and RFM scores across all customers."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidytill.functions.money import comparable, money_sum, safe_ratio
from tidytill.operators.quantiles import histogram, order_statistics
from tidytill.operators.ranking import running_totals
from tidytill.operators.rows import top_per_group
from tidytill.reports.sales import (
    TOP_CUSTOMERS,
    spend_sort_order,
    spend_and_churn_columns,
)
from tidytill.reports.selection import date_literal, filter_purchases
from tidytill.sources.tables import checkpoint

_SCORE_LEVELS = 5


def spend_ranking(spend: DataFrame) -> DataFrame:
    """Rank all rows of `customer_spend` and add the cumulative share of total spend."""
    ranked = running_totals(
        spend.select("customer_id", "total_spend"),
        spend_sort_order(),
        {"spend_rank": F.lit(1), "spent": F.col("total_spend")},
    )
    return ranked.select(
        "customer_id",
        F.col("total_spend").cast("double"),
        "spend_rank",
        safe_ratio("spent", "spent_overall").alias("running_share"),
    )


def top_by_region(
    spend: DataFrame, cutoff: date | None, limit: int = TOP_CUSTOMERS
) -> DataFrame:
    """Return the top `limit` customers per region from `customer_spend`, with churn flags."""
    top_customers = top_per_group(
        spend, ["region"], spend_sort_order(), limit, "region_rank"
    )
    return top_customers.select(
        "region", "region_rank", "customer_id", "name", *spend_and_churn_columns(cutoff)
    )


def buying_profiles(orders: DataFrame, latest_date: date | None) -> DataFrame:
    """Compute each buyer's recency in days as of `latest_date`, purchase count and exact total spend."""
    return (
        filter_purchases(orders)
        .groupBy("customer_id")
        .agg(
            F.datediff(date_literal(latest_date), F.max("order_date")).alias(
                "recency_days"
            ),
            F.expr("count(*) AS frequency"),
            money_sum().alias("total_spend"),
        )
    )


def rfm_scores(profiles: DataFrame) -> DataFrame:
    """Score each metric in `buying_profiles` from 1 to 5 by the share of customers with a strictly worse value.

    At least k/5 of customers rank below a value if and only if it exceeds the k-th quintile boundary.
    Four exact thresholds per metric therefore replace three global rankings.
    """
    profiles = checkpoint(profiles)
    metrics = {
        "recency_score": (-F.col("recency_days")).cast("double"),
        "frequency_score": F.col("frequency").cast("double"),
        "spend_score": comparable("total_spend").cast("double"),
    }
    unpivoted = profiles.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    ranks = {
        f"step_{k}": f"({k} * total + {_SCORE_LEVELS - 1}) DIV {_SCORE_LEVELS}"
        for k in range(1, _SCORE_LEVELS)
    }
    quintiles = order_statistics(
        checkpoint(histogram(unpivoted, ["score"], "merit")), ["score"], "merit", ranks
    ).collect()
    thresholds = {score_col: boundaries for score_col, *boundaries in quintiles}
    scores = {
        score_col: sum(
            (
                (metric > threshold).cast("int")
                for threshold in thresholds.get(score_col, ())
            ),
            F.lit(1),
        )
        for score_col, metric in metrics.items()
    }
    return profiles.withColumns(scores).withColumn(
        "total_spend", F.col("total_spend").cast("double")
    )
