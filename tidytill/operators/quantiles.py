"""Exact medians and other order statistics for groups of any size.

Spark's `median` holds all distinct values of a group in one task's memory. Here values are counted
first and then assigned to narrow buckets (`band`). A group's bucket totals, a few thousand rows for any
realistic range of amounts, identify the bucket containing a target position, and only that bucket is sorted.
A bucket with too many distinct values for one task is first subdivided, repeatedly if needed.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidytill.operators.joins import lookup_join
from tidytill.sources.tables import SizedTable, checkpoint, checkpoint_with_size

# asinh preserves order and sign and grows logarithmically, so a bucket's width is about 0.1% of its values.
_BUCKET_EXPR = "floor(nanvl(asinh({value}), double('inf')) * 1024)"
_SUB_BUCKET_EXPR = (
    "floor(double({value} - extent.low) / double(extent.high - extent.low) * 4096)"
)


def histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and distinct non-null value, with its row count as `weight`."""
    return (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*keys, value_col)
        .agg(F.expr("count(*) AS weight"))
    )


def _select_target_buckets(
    bucketed: DataFrame, keys: Sequence[str], value_col: str, target_condition: str
) -> DataFrame:
    """Return the buckets containing a target position. A parent bucket is identified by the total weight `below` it."""
    bucket_window = Window.partitionBy(*keys, "below").orderBy("band")
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weight = F.sum("weight")
    return (
        bucketed.groupBy(*keys, "below", "total", "band")
        .agg(
            weight.alias("weight"),
            F.expr(
                f"struct(min({value_col}) low, max({value_col}) high, count(*) size) AS extent"
            ),
        )
        .withColumn("through", F.col("below") + weight.over(bucket_window))
        .withColumn("total", F.coalesce("total", weight.over(full_window)))
        .filter(target_condition)
        .selectExpr(
            *keys, "below", "band", "total", "extent", "through - weight AS below_band"
        )
    )


def order_statistics(
    value_counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions: Mapping[str, str],
    max_bucket_size: int = 1_000_000,
) -> DataFrame:
    """Return each group's values at the given ascending positions, from a materialised `histogram` with non-null keys.

    `positions` maps each output column to a SQL expression for a position from 1 to `total`, the
    group's total weight. No task sorts more than `max_bucket_size` values from one bucket.
    """
    conditions = {
        name: f"({position}) BETWEEN through - weight + 1 AND through"
        for name, position in positions.items()
    }
    is_oversized = f"extent.size > {max(max_bucket_size, 2)}"
    candidates = value_counts.selectExpr(
        *keys, value_col, "weight", "0L AS below", "bigint(NULL) AS total"
    )
    bucket_expr = _BUCKET_EXPR
    while True:
        bucketed = candidates.withColumn(
            "band", F.expr(bucket_expr.format(value=value_col))
        )
        target_buckets = checkpoint_with_size(
            _select_target_buckets(
                bucketed, keys, value_col, " OR ".join(conditions.values())
            )
        )
        matched = lookup_join(
            bucketed.drop("total", "extent"),
            target_buckets,
            [*keys, "below", "band"],
            "inner",
        )
        candidates = matched.selectExpr(
            *keys, value_col, "weight", "below_band AS below", "total", "extent"
        )
        if target_buckets.rows.filter(is_oversized).isEmpty():
            break
        candidates = checkpoint(candidates)
        bucket_expr = f"IF({is_oversized}, {_SUB_BUCKET_EXPR}, 0)"

    running_window = (
        Window.partitionBy(*keys, "below")
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        candidates.withColumn(
            "through", F.col("below") + F.sum("weight").over(running_window)
        )
        .groupBy(*keys)
        .agg(
            *(
                F.expr(f"max(IF({condition}, {value_col}, NULL)) AS {name}")
                for name, condition in conditions.items()
            )
        )
    )


def exact_median(
    value_counts: SizedTable, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median per group of a `histogram`, averaging the two middle values for even counts.

    If the whole histogram is small, so is every group, and Spark's built-in aggregate saves several shuffles.
    """
    if value_counts.is_small:
        return value_counts.rows.groupBy(*keys).agg(
            F.percentile(value_col, 0.5, F.col("weight")).alias(output_col)
        )
    middle_values = order_statistics(
        value_counts.rows,
        keys,
        value_col,
        {"low": "(total + 1) DIV 2", "high": "total DIV 2 + 1"},
    )
    return middle_values.selectExpr(*keys, f"low / 2 + high / 2 AS {output_col}")
