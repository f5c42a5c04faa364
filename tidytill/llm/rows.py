"""Join, filter and deduplicate corpus rows by id while shuffling as little text as possible.

Sets of integer ids are stored as bitmaps, with one row per 64 consecutive ids. For dense ids, the bitmap stays
small enough to broadcast at scales where a plain id list would not. Its size is still checked before broadcasting.
"""

from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tidytill.sources.tables import checkpoint, checkpoint_with_size


def _word_and_bit(df: DataFrame, key: str, is_packed: bool) -> tuple[Column, Column]:
    """Return the bitmap word index and bit mask for each row's id."""
    if not is_packed:
        return df[key], F.lit(1)
    id_col = df[key].cast("long")
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), id_col.bitwiseAND(63).cast("int")
    )
    return F.shiftright(id_col, 6), bit


def _join_bitmap(
    df: DataFrame, ids_df: DataFrame, key: str, how: str, *flags: str
) -> DataFrame:
    """Join `df` to a bitmap of the ids in `ids_df`. Each boolean column in `flags` is encoded as a separate bitmap."""
    is_packed = all(
        isinstance(side.schema[key].dataType, IntegralType) for side in (df, ids_df)
    )
    word, bit = _word_and_bit(ids_df, key, is_packed)
    flag_aggs = (
        F.bit_or(F.when(ids_df[flag], bit).otherwise(0)).alias(flag) for flag in flags
    )
    bitmap, can_broadcast = checkpoint_with_size(
        ids_df.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"), *flag_aggs)
    )

    word, bit = _word_and_bit(df, key, is_packed)
    join_condition = (word == bitmap["word"]) & (bitmap["bits"].bitwiseAND(bit) != 0)
    joined = df.join(
        F.broadcast(bitmap) if can_broadcast else bitmap, join_condition, how
    )
    return joined.select(
        df["*"], *((bitmap[flag].bitwiseAND(bit) != 0).alias(flag) for flag in flags)
    )


def semi_join_ids(df: DataFrame, ids_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose id is in `ids_df`, with columns unchanged."""
    return _join_bitmap(df, ids_df, key, "semi")


def anti_join_ids(df: DataFrame, ids_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose id is null or not in `ids_df`, with columns unchanged."""
    return _join_bitmap(df, ids_df, key, "anti")


def with_flag(df: DataFrame, flags_df: DataFrame, key: str, flag: str) -> DataFrame:
    """Keep the rows with a match in `flags_df` and append `flag`, which is true if it is true for any match."""
    return _join_bitmap(df, flags_df, key, "inner", flag)


def join_by_id(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner-join a wide DataFrame to a narrow lookup table on `key`.

    If its measured size allows, the lookup table is broadcast to avoid shuffling the wide rows. Otherwise a
    semi-join drops unmatched rows before the shuffle.
    """
    lookup, can_broadcast = checkpoint_with_size(lookup)
    return (
        df.join(F.broadcast(lookup), key)
        if can_broadcast
        else semi_join_ids(df, lookup, key).join(lookup, key)
    )


def _orderable(name: str, kind: str) -> Column:
    column = F.col(f"`{name.replace('`', '``')}`")
    return column.cast("string") if "map<" in kind else column


def deduplicate_by_id(df: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null id and keep the smallest row per id, comparing columns in order.

    An id-only scan finds duplicate ids, so only their rows are grouped. Map columns are compared as strings.
    """
    df = df.filter(F.col(key).isNotNull())
    id_counts = df.select(F.col(key).alias("id")).groupBy("id").count()
    duplicate_ids = checkpoint(
        id_counts.filter("count > 1").select(F.col("id").alias(key))
    )
    if duplicate_ids.isEmpty():
        return df
    min_row = F.min_by(F.struct("*"), F.struct(*starmap(_orderable, df.dtypes))).alias(
        "smallest"
    )
    deduplicated = (
        semi_join_ids(df, duplicate_ids, key)
        .groupBy(key)
        .agg(min_row)
        .select("smallest.*")
    )
    return anti_join_ids(df, duplicate_ids, key).union(deduplicated)
