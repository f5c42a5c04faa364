"""Test that selecting corpus rows by ID matches set semantics and avoids shuffling the text column."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows, executed_plan, create_df
from tidytill.llm.rows import (
    join_by_id,
    deduplicate_by_id,
    with_flag,
    semi_join_ids,
    anti_join_ids,
)
from tidytill.sources.tables import SMALL_TABLE_SETTING

IDS = [-(2**63), -65, -64, -1, 0, 1, 31, 32, 63, 63, 64, 127, 2**40, 2**63 - 1, None]
FLAG_ROWS = [
    (-(2**63), True),
    (-1, False),
    (0, None),
    (32, True),
    (63, False),
    (63, True),
    (65, True),
    (None, True),
]
EXPECTED_FLAGS = {-(2**63): True, -1: False, 0: False, 32: True, 63: True}


@pytest.mark.parametrize("is_large", [False, True])
@pytest.mark.parametrize("kind", ["long", "string"])
def test_id_joins_match_set_semantics(spark, request, kind, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    df = create_df(spark, [(key,) for key in IDS], "word long").selectExpr(
        "*", "7 AS bits"
    )
    df = df.withColumn("id", F.col("word").cast(kind))
    flags_df = create_df(spark, FLAG_ROWS, "id long, marked boolean").withColumn(
        "id", F.col("id").cast(kind)
    )
    assert_rows(
        semi_join_ids(df, flags_df, "id").drop("id"),
        [(key, 7) for key in IDS if key in EXPECTED_FLAGS],
    )
    assert_rows(
        anti_join_ids(df, flags_df, "id").drop("id"),
        [(key, 7) for key in IDS if key not in EXPECTED_FLAGS],
    )
    expected_flagged = [
        (key, 7, EXPECTED_FLAGS[key]) for key in IDS if key in EXPECTED_FLAGS
    ]
    assert_rows(with_flag(df, flags_df, "id", "marked").drop("id"), expected_flagged)
    expected_joined = [
        (key, flag)
        for key in IDS
        for flag_key, flag in FLAG_ROWS
        if key == flag_key and key is not None
    ]
    assert_rows(
        join_by_id(df, flags_df, "id").select("word", "marked"), expected_joined
    )


def test_anti_join_avoids_shuffle_for_large_id_set(spark, configure):
    configure(
        {SMALL_TABLE_SETTING: "200000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    df = spark.range(100_000).selectExpr("id", "string(id) AS text")
    unmatched_df = anti_join_ids(df, df.filter("id % 1000 != 0"), "id")
    assert "hashpartitioning" not in executed_plan(unmatched_df)
    assert_rows(unmatched_df, [(key, str(key)) for key in range(0, 100_000, 1000)])


def test_deduplicate_keeps_smallest_row_per_id_regardless_of_schema(spark):
    rows = [(1, "b"), (1, "a"), (1, "a"), (2, "c"), (3, None), (3, "d"), (None, "e")]
    df = with_conflicting_columns(
        create_df(spark, rows, "id long, text string")
    ).selectExpr("*", "map('of', text) AS `meta.data`")
    deduped_df = deduplicate_by_id(df, "id")
    assert deduped_df.dtypes == df.dtypes
    assert_rows(
        deduped_df.selectExpr("id", "text", "`meta.data`['of']"),
        [(1, "a", "a"), (2, "c", "c"), (3, None, None)],
    )
