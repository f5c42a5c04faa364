"""Per-product outlier detection and sigma clipping for order amounts."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidytill.cleaning.orders import amount_histogram
from tidytill.operators.joins import lookup_join
from tidytill.operators.quantiles import exact_median
from tidytill.operators.summaries import union_by_name
from tidytill.sources.tables import SizedTable, checkpoint, checkpoint_with_size, stage

# Scales the median absolute deviation to a standard deviation of normally distributed values.
_NORMAL_SCALE = 0.6745
OUTLIER_SCORE = 3.5

CLIP_DEVIATIONS = 3
_CLIP_SLACK = 0.001
MAX_AMOUNTS_IN_MEMORY = 20_000


def _join_on_product(
    amounts_df: DataFrame, products: SizedTable, how: str = "inner"
) -> DataFrame:
    return lookup_join(amounts_df, products, ["product"], how)


def amount_outliers(
    orders_df: DataFrame, threshold: float = OUTLIER_SCORE
) -> DataFrame:
    """Return orders whose non-null amount has an absolute robust z-score above `threshold` for their product.

    Medians, deviations and scores are computed on the amount histogram, and only outliers are joined to the orders.
    """
    histogram = checkpoint_with_size(amount_histogram(orders_df))
    with_median_df = _join_on_product(
        histogram.rows,
        checkpoint_with_size(
            exact_median(histogram, ["product"], "amount", "median_amount")
        ),
    )
    deviations = checkpoint_with_size(
        with_median_df.selectExpr(
            "product", "abs(amount - median_amount) AS distance", "weight"
        )
    )
    outliers = checkpoint_with_size(
        _join_on_product(
            with_median_df,
            checkpoint_with_size(
                exact_median(deviations, ["product"], "distance", "spread")
            ),
        )
        .withColumn(
            "score",
            F.expr(f"try_divide({_NORMAL_SCALE}D * (amount - median_amount), spread)"),
        )
        .where(F.abs("score") > threshold)
        .select("product", "amount", "median_amount", "score")
    )
    order_amounts_df = orders_df.select("order_id", "customer_id", "product", "amount")
    return lookup_join(order_amounts_df, outliers, ["product", "amount"], "inner")


def _clip_in_memory(histogram_df: DataFrame) -> DataFrame:
    """Sigma-clip an `amount_histogram` in a pandas UDF. Each product's distinct amounts must fit in one array."""
    num_stddevs = CLIP_DEVIATIONS
    tolerance = _CLIP_SLACK

    def sigma_clip(values: np.ndarray, weights: np.ndarray) -> tuple[int, int, float]:
        for iteration in count():
            total_weight = weights.sum()
            mean = values @ weights / total_weight
            deviations = np.abs(values - mean)
            is_outlier = (
                deviations
                > num_stddevs * np.sqrt(deviations**2 @ weights / total_weight)
                + tolerance
            )
            if not is_outlier.any():
                return iteration, total_weight, mean
            values = values[~is_outlier]
            weights = weights[~is_outlier]

    @F.pandas_udf("rounds int, kept_rows long, clipped_mean double")
    def sigma_clip_udf(values: pd.Series, weights: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(sigma_clip, values, weights),
            columns=["rounds", "kept_rows", "clipped_mean"],
        )

    return (
        histogram_df.groupBy("product")
        .agg(F.expr("sort_array(collect_list(struct(amount, weight))) AS bars"))
        .select("product", sigma_clip_udf("bars.amount", "bars.weight").alias("result"))
        .select("product", "result.*")
    )


def _clip_iteratively(
    orders_df: DataFrame, products: SizedTable
) -> Iterator[DataFrame]:
    """Sigma-clip `products` with one aggregation per iteration, yielding products as they converge.

    A product's retained amounts always form a contiguous range, so each iteration only narrows `low` and `high`.
    """
    amounts_df = stage(
        _join_on_product(
            orders_df.select("product", "amount").dropna(), products, "semi"
        )
    )
    bounds_df = products.rows.selectExpr(
        "product", "double('-inf') AS low", "double('inf') AS high"
    )
    for iteration in count():
        inliers_df = _join_on_product(
            amounts_df, SizedTable(bounds_df, products.is_small)
        ).where("amount BETWEEN low AND high")
        stats_df = checkpoint(
            inliers_df.groupBy("product").agg(
                F.expr("count(*) AS kept_rows"),
                F.expr("avg(amount) AS clipped_mean"),
                F.expr(
                    f"{CLIP_DEVIATIONS} * stddev_pop(amount) + {_CLIP_SLACK}D AS reach"
                ),
                F.expr("min(amount) AS low"),
                F.expr("max(amount) AS high"),
            )
        )
        has_converged = F.expr(
            "low >= clipped_mean - reach AND high <= clipped_mean + reach"
        )
        yield stats_df.where(has_converged).selectExpr(
            "product", f"{iteration} AS rounds", "kept_rows", "clipped_mean"
        )
        bounds_df = stats_df.where(~has_converged).selectExpr(
            "product",
            "greatest(low, clipped_mean - reach) AS low",
            "least(high, clipped_mean + reach) AS high",
        )
        if bounds_df.isEmpty():
            return


def clipped_means(
    orders_df: DataFrame, max_in_memory: int = MAX_AMOUNTS_IN_MEMORY
) -> DataFrame:
    """Return each product's mean non-null amount after iterative sigma clipping at three standard deviations.

    A product with at most `max_in_memory` distinct amounts runs all its iterations in a single task. Larger
    products use one distributed aggregation per iteration.
    """
    histogram_df = checkpoint(amount_histogram(orders_df))
    counts_df = histogram_df.groupBy("product").agg(
        F.expr("sum(weight) AS all_rows"), F.expr("count(*) AS distinct_amounts")
    )
    large_products = checkpoint_with_size(
        counts_df.where(F.col("distinct_amounts") > max_in_memory)
    )
    clipped_dfs = [
        _clip_in_memory(_join_on_product(histogram_df, large_products, "anti"))
    ]
    if not large_products.rows.isEmpty():
        clipped_dfs.extend(_clip_iteratively(orders_df, large_products))
    return (
        union_by_name(clipped_dfs)
        .join(counts_df, "product")
        .selectExpr(
            "product",
            "rounds",
            "kept_rows",
            "all_rows - kept_rows AS removed_rows",
            "clipped_mean",
        )
    )
