"""An exact similarity join on edit distance, based on Li et al., "Pass-Join" (2011).

If a string is split into k + 1 segments, k edits leave at least one segment intact and near its original
position. An equi-join on those segments therefore finds every match without a cross join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidytill.operators.joins import lookup_join
from tidytill.sources.tables import checkpoint_with_size


def _segment_key(text_col: str, num_segments: int) -> str:
    """Build the SQL join key for segment `_piece` of a string of `_length`, read from `text_col` offset by `_shift`."""
    start, end = (
        f"({index}) * _length DIV {num_segments}" for index in ("_piece", "_piece + 1")
    )
    return f"xxhash64(_length, _piece, substring({text_col}, {start} + _shift + 1, {end} - {start})) AS _key"


def generate_deletion_keys(df: DataFrame, text_col: str, key_col: str) -> DataFrame:
    """Replace a non-empty string with hash keys in `key_col`: one for itself and one per single-character deletion.

    Two strings one edit apart share at least one key. A key is the XOR of the hashes of all (character,
    position) pairs, so cumulative XORs compute all keys in time and space linear in the string's length.
    The other columns are repeated for each key, so their values should be small.
    """
    other_cols = [column for column in df.columns if column != text_col]
    chars = df.distinct().selectExpr(
        *other_cols,
        f"xxhash64({text_col}) AS _text",
        f"posexplode(array_append(split({text_col}, ''), '')) AS (_place, _letter)",
    )
    char_hash, shifted_hash = (
        F.expr(f"IF(_letter = '', 0, xxhash64(_letter, _place - {shift}))")
        for shift in (0, 1)
    )
    char_window = Window.partitionBy(*other_cols, "_text").orderBy("_place")
    running_window = char_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = char_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_hash = F.bit_xor(char_hash).over(running_window).bitwiseXOR(char_hash)
    suffix_hash = (
        F.bit_xor(shifted_hash)
        .over(full_window)
        .bitwiseXOR(F.bit_xor(shifted_hash).over(running_window))
    )
    return chars.select(*other_cols, prefix_hash.bitwiseXOR(suffix_hash).alias(key_col))


def edit_distance_join(
    left: DataFrame, left_col: str, right: DataFrame, right_col: str, max_distance: int
) -> DataFrame:
    """Return all distinct row pairs whose strings are within `max_distance` edits, with their `edit_distance`.

    An edit inserts, deletes or replaces one code point. The DataFrames must not share column names.
    """
    num_segments = max_distance + 1
    right_segments = right.selectExpr(
        "*",
        f"length({right_col}) AS _length",
        "0 AS _shift",
        f"explode(sequence(0, {max_distance})) AS _piece",
    )
    index = checkpoint_with_size(
        right_segments.selectExpr(*right.columns, _segment_key(right_col, num_segments))
    )

    # At least one intact segment has no more edits than segments before it, and likewise after it.
    probes = ", ".join(
        f"struct({length_diff}, {segment}, {shift})"
        for length_diff in range(-max_distance, max_distance + 1)
        for segment in range(num_segments)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_distance - segment
    )
    left_probes = left.selectExpr(
        "*", f"inline(array({probes})) AS (_surplus, _piece, _shift)"
    ).selectExpr("*", f"length({left_col}) - _surplus AS _length")
    return (
        lookup_join(
            left_probes.selectExpr(*left.columns, _segment_key(left_col, num_segments)),
            index,
            ["_key"],
            "inner",
        )
        .withColumn("edit_distance", F.levenshtein(left_col, right_col, max_distance))
        .filter("edit_distance >= 0")
        .drop("_key")
        .distinct()
    )
