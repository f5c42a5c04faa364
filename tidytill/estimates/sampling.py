"""Deterministic stratified sampling.

Rows are ordered pseudo-randomly within each stratum by a hash of their values (`ticket`). Systematic
sampling then selects evenly spaced positions from a random offset. Duplicate rows share a hash but occupy
separate positions, so a row's inclusion probability does not depend on how often it is duplicated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidytill.functions.draws import DEFAULT_SEED, KeyedRandom
from tidytill.operators.joins import lookup_join
from tidytill.sources.tables import checkpoint_with_size

_MIN_BANDS = 512
_BANDS_PER_CORE = 16


def _sample_count(size: int) -> Column:
    """Count the sampled positions among the `count` rows ending at position `through` out of `total`."""

    def count_samples_up_to(position: str) -> str:
        return f"(({position}) * least(total, {size}) + start) DIV total"

    return F.expr(
        f"int({count_samples_up_to('through')} - {count_samples_up_to('through - count')})"
    )


def stratified_sample(
    df: DataFrame, strata: Sequence[str], size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly `size` rows per stratum (all rows of smaller strata) and add their `sample_weight`.

    The result depends only on the row values and the seed. Rows are first counted per hash bucket (`band`),
    so only the few buckets that contain a sampled position are shuffled and sorted.
    """
    num_buckets = max(
        _MIN_BANDS, _BANDS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    )
    hashed_df = df.select(
        F.struct(*strata).alias("stratum"),
        F.struct("*").alias("row"),
        KeyedRandom(df.columns, seed).uniform("ticket").alias("ticket"),
    ).withColumn("band", F.floor(F.col("ticket") * num_buckets))

    row_count = F.sum("count")
    stratum_window = Window.partitionBy("stratum")
    sampled_buckets = (
        hashed_df.groupBy("stratum", "band")
        .count()
        .withColumns(
            {
                "through": row_count.over(stratum_window.orderBy("band")),
                "total": row_count.over(stratum_window),
            }
        )
        .withColumn(
            "start",
            F.floor(KeyedRandom(["stratum"], seed).uniform("start") * F.col("total")),
        )
        .filter(_sample_count(size) > 0)
        .selectExpr("stratum", "band", "total", "start", "through - count AS below")
    )
    bucket_window = Window.partitionBy("stratum", "band").orderBy("ticket", "row")
    return (
        lookup_join(
            hashed_df,
            checkpoint_with_size(sampled_buckets),
            ["stratum", "band"],
            "inner",
        )
        .groupBy(*sampled_buckets.columns, "ticket", "row")
        .count()
        .withColumn("through", F.col("below") + row_count.over(bucket_window))
        .select(
            F.inline(F.array_repeat("row", _sample_count(size))),
            F.expr(f"total / least(total, {size}) AS sample_weight"),
        )
    )
