"""Global row numbers and running totals without a single-partition sort."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidytill.sources.tables import checkpoint


def running_totals(
    df: DataFrame, order_by: Sequence[Column | str], sums: Mapping[str, Column]
) -> DataFrame:
    """Add a running total in `order_by` order and a grand total (`<name>_overall`) for each entry of `sums`.

    Rows are range-partitioned and checkpointed to fix the boundaries. Each partition is summed independently
    and offset by the totals of the preceding partitions. Those totals have one row per partition,
    which bounds the size of both their window and their broadcast. `order_by` must have no ties.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    partition_window = Window.orderBy("_range")
    preceding_window = partition_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy("_range")
        .agg(*(F.sum(value).alias(name) for name, value in sums.items()))
        .select(
            "_range",
            *(
                F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                    f"_{name}_before"
                )
                for name in sums
            ),
            *(F.sum(name).over(full_window).alias(f"{name}_overall") for name in sums),
        )
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(F.broadcast(offsets), "_range")
        .withColumns(
            {
                name: F.col(f"_{name}_before") + F.sum(value).over(running_window)
                for name, value in sums.items()
            }
        )
        .drop("_range", *(f"_{name}_before" for name in sums))
    )


def rank_rows(
    df: DataFrame, order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Add a global 1-based row number as `rank_col`, ordered by `order_by`."""
    return running_totals(df, order_by, {rank_col: F.lit(1)}).drop(
        f"{rank_col}_overall"
    )
