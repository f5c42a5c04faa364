"""Joins for tables that cannot be pre-aggregated."""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidytill.sources.tables import SizedTable, checkpoint, small_table_bytes

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 5
_MAX_HOT_KEYS = 1_000

# Several salts can hash to the same partition, so each gets only a fraction of one task's share of rows.
_SALTS_PER_TASK = 8

# Blocked Bloom filter: a key sets one bit in each 64-bit word of its block. The false positive rate is about 0.1%.
_BLOCK_WORDS = 8
_KEYS_PER_BLOCK = 32
_BROADCAST_BLOCK_BYTES = 128


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the key columns from `left`."""
    right_keys = {key: f"_other_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {right_key}" for key, right_key in right_keys.items())
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def _sample_keys(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return facts.select(*keys).sample(_SAMPLE_FRACTION, seed=0)


class SkewProfile:
    """A lazily computed sample of a table's join keys, reusable across joins to detect hot keys."""

    def __init__(self, facts: DataFrame, *keys: str):
        self._facts, self._keys = facts, keys

    @cached_property
    def sample(self) -> DataFrame:
        """The checkpointed key sample."""
        return checkpoint(_sample_keys(self._facts, self._keys))


def _key_hash(facts: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys after casting to their types in `facts`, since equal keys of different types hash differently."""
    schema = facts.schema.toNullable()
    return F.xxhash64(*(F.col(key).try_cast(schema[key].dataType) for key in keys))


def _estimate_salt_counts(sample: DataFrame, keys: Sequence[str]) -> Column:
    """Estimate salt counts for the 1,000 most frequent keys, in proportion to the number of tasks each would fill.

    Key frequencies come from a sample. They affect only partitioning, never the join result.
    """
    key_hash = _key_hash(sample, keys)
    hashes = sample.select(key_hash.alias("key_hash"))
    frequent_keys = (
        hashes.rollup("key_hash").count().filter(F.col("count") >= _MIN_SAMPLED_ROWS)
    )
    key_counts = dict(
        frequent_keys.orderBy(F.desc("count"), "key_hash").head(_MAX_HOT_KEYS + 1)
    )
    rows_per_task = key_counts.pop(None, 0) / int(
        sample.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salt_counts = {
        key: _SALTS_PER_TASK * math.ceil(size / rows_per_task)
        for key, size in key_counts.items()
        if size > rows_per_task
    }
    if not salt_counts:
        return F.lit(1)
    salt_count_map = F.expr(
        f"map({', '.join(f'{key}L, {count}' for key, count in salt_counts.items())})"
    )
    return F.when(key_hash.isin(*salt_counts), salt_count_map[key_hash]).otherwise(1)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    skew: SkewProfile | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join, salting hot keys to distribute their rows across tasks.

    Fact rows with a hot key, which may be null, are salted with their input partition ID. The ID is
    stable across task retries and also distributes exact duplicate rows. Lookup rows with
    hot keys are replicated for every salt. Both sides are shuffled immediately before the join, so
    adaptive query execution can handle any remaining skew from less frequent keys.

    Detecting hot keys requires a scan of the fact keys unless `skew` is provided. If the facts are stored in key
    order, each key spans few partitions, so pass additional columns to hash into the salt as `spread_by`.
    """
    num_salts = _estimate_salt_counts(
        skew.sample if skew else _sample_keys(facts, keys), keys
    )
    salt_offset = F.hash(*spread_by) % num_salts if spread_by else 0
    salted_facts = facts.withColumn(
        "_salt", F.pmod(F.spark_partition_id() + salt_offset, num_salts)
    )
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    facts: DataFrame,
    lookup: SizedTable,
    keys: Sequence[str],
    how: str = "left",
    **salt_options,
) -> DataFrame:
    """Join skewed facts to a lookup table, using a broadcast join if its measured size is small, else `salted_join`.

    The result has the fact columns followed by the remaining lookup columns. `salt_options` are passed to
    `salted_join`.
    """
    if lookup.is_small:
        joined = facts.join(F.broadcast(lookup.rows), list(keys), how)
    else:
        joined = salted_join(facts, lookup.rows, keys, how, **salt_options)
    return joined.select(*dict.fromkeys([*facts.columns, *joined.columns]))


def _add_bloom_filter_flag(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `_may_match`, which is true for every fact row whose key is in `lookup`, plus a few false positives.

    The keys are broadcast as a Bloom filter capped at the small-table size; beyond that, false positives increase.
    """
    max_blocks = small_table_bytes(facts.sparkSession) // _BROADCAST_BLOCK_BYTES
    num_blocks = max(1, min(max_blocks, lookup.count() // _KEYS_PER_BLOCK))
    key_hash = _key_hash(facts, keys)
    hash_cols = {
        "_block": F.pmod(key_hash, F.lit(num_blocks)),
        "_bits": F.xxhash64(key_hash),
    }
    bit_masks = {
        f"_word{n}": f"shiftleft(1L, int(shiftright(_bits, {6 * n}) & 63))"
        for n in range(_BLOCK_WORDS)
    }
    words = (F.expr(f"bit_or({mask}) AS {word}") for word, mask in bit_masks.items())
    # Shuffle the hashes before aggregating, so that each task does not build and send its own full-size filter.
    blocks = checkpoint(
        lookup.withColumns(hash_cols)
        .repartition("_block")
        .groupBy("_block")
        .agg(*words)
    )
    all_bits_set = " AND ".join(
        f"({word} & {mask}) != 0" for word, mask in bit_masks.items()
    )
    probed = facts.withColumns(hash_cols).join(F.broadcast(blocks), "_block", "left")
    return probed.select(
        *facts.columns, F.expr(f"coalesce({all_bits_set}, false) AS _may_match")
    )


def sparse_join(
    facts: DataFrame,
    lookup: SizedTable,
    keys: Sequence[str],
    how: str = "left",
    **salt_options,
) -> DataFrame:
    """Perform a `lookup_join` where few fact rows match, using a Bloom filter to avoid shuffling most unmatched rows.

    A small lookup is simply broadcast. Otherwise, left and anti joins rescan the facts for rows that cannot match.
    """
    if lookup.is_small:
        return lookup_join(facts, lookup, keys, how)
    flagged = _add_bloom_filter_flag(facts, lookup.rows, keys)
    joined = lookup_join(
        flagged.filter("_may_match").drop("_may_match"),
        lookup,
        keys,
        how,
        **salt_options,
    )
    if how in ("inner", "semi"):
        return joined
    return joined.unionByName(
        flagged.filter("NOT _may_match").drop("_may_match"), allowMissingColumns=True
    )
