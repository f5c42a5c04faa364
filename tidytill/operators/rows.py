"""Operators that clean, filter or number rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidytill.functions.text import MISSING_TOKENS, finite_or_null, text_or_null
from tidytill.operators.joins import lookup_join
from tidytill.sources.tables import checkpoint_with_size


def missing_to_null(df: DataFrame, tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Replace missing-value tokens in string columns, and NaN or infinity in double columns, with null."""
    string_cols = {
        name: text_or_null(name, tuple(tokens))
        for name, dtype in df.dtypes
        if dtype == "string"
    }
    double_cols = {
        name: finite_or_null(name) for name, dtype in df.dtypes if dtype == "double"
    }
    return df.withColumns(string_cols | double_cols)


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Keep rows where an expensive computed column is not null, without re-evaluating it.

    Predicate pushdown inlines the column's expression into an ordinary filter, so Spark evaluates it
    two or more times. The single-element explode blocks pushdown of any filter on the column.
    """
    return df.withColumn(column, F.expr(f"explode(array({column}))")).filter(
        f"{column} IS NOT NULL"
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `limit` rows of each group, numbered from 1 in `rank_col`.

    Spark applies a limit of up to 1,000 on both sides of the shuffle, so a hot key shuffles only
    `limit` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {limit}")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row in `order_by` order. Null keys form one group."""
    return top_per_group(df, keys, order_by, 1, "_position").drop("_position")


def find_duplicates_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return rows whose non-null key occurs more than once. Only the keys are shuffled to detect duplicates."""
    duplicate_keys = df.select(key).dropna().groupBy(key).count().filter("count > 1")
    return lookup_join(
        df, checkpoint_with_size(duplicate_keys.select(key)), [key], "semi"
    )


def number_duplicates(df: DataFrame, chunk_size: int = 10_000) -> DataFrame:
    """Add `copy_no` (1, 2, ...) to distinguish identical rows, independent of input order.

    Duplicates are counted and then exploded back into rows, because a window would send them all to one task.
    A row with more than `chunk_size` copies is exploded across several tasks.
    """
    counts = df.groupBy(*df.columns).agg(F.expr("count(*) AS _copies"))
    small_groups = counts.filter(f"_copies <= {chunk_size}").withColumn(
        "_first", F.lit(1).cast("long")
    )
    large_group_chunks = (
        counts.filter(f"_copies > {chunk_size}")
        .withColumn("_first", F.expr(f"explode(sequence(1L, _copies, {chunk_size}L))"))
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, "_first", *df.columns
        )
    )
    copy_no = F.expr(
        f"explode(sequence(_first, least(_first + {chunk_size - 1}, _copies))) AS copy_no"
    )
    return small_groups.unionByName(large_group_chunks).select(*df.columns, copy_no)
