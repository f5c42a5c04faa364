"""Operators that combine or reshape summaries."""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tidytill.functions.money import safe_ratio


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_single_row_summaries(*summary_dfs: DataFrame) -> DataFrame:
    """Merge single-row summaries into one row. Unlike a join, this computes them in parallel."""
    union_df = union_by_name(summary_dfs)
    return union_df.selectExpr(*(f"max({name}) AS {name}" for name in union_df.columns))


def _count_if_exprs(conditions: dict[str, str]) -> list[Column]:
    return [
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    ]


def count_matching(df: DataFrame, **conditions: str) -> DataFrame:
    """Return a single row with the count of rows matching each named SQL condition."""
    return df.agg(*_count_if_exprs(conditions))


def observe_counts(
    df: DataFrame, **conditions: str
) -> tuple[DataFrame, Callable[[], dict[str, int]]]:
    """Attach the counts from `count_matching` as observed metrics, avoiding an extra scan.

    Run an action on the returned DataFrame, then call the returned function to get the counts.
    """
    observation = Observation()
    return (
        df.observe(observation, *_count_if_exprs(conditions)),
        lambda: observation.get,
    )


def share_of_total(value_col: str, *partition_cols: str) -> Column:
    """Return each row's fraction of its group total, or null if the total is 0. Use on aggregated rows only."""
    return safe_ratio(
        value_col, F.sum(value_col).over(Window.partitionBy(*partition_cols))
    )
