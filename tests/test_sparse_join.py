"""Tests for sparse_join, which shuffles only potentially matching rows when the lookup is too large to broadcast."""

import pytest

from tests.support import assert_rows
from tidytill.operators.joins import sparse_join
from tidytill.sources.tables import SMALL_TABLE_SETTING, SizedTable


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_sparse_join_with_saturated_filter_matches_standard_join(
    spark, together, configure, how
):
    configure({SMALL_TABLE_SETTING: "256"})
    fact_df = spark.range(3_000).selectExpr("id", "int(nullif(id % 1000, 5)) AS key")
    lookup_df = spark.range(300).selectExpr(
        "nullif(id % 250 * 5, 10) AS key", "id AS value"
    )

    def assert_matches_standard_join(how: str) -> None:
        joined_df = sparse_join(fact_df, SizedTable(lookup_df, False), ["key"], how)
        assert joined_df.columns[:2] == fact_df.columns
        assert_rows(
            joined_df, fact_df.join(lookup_df, "key", how).select(*joined_df.columns)
        )

    together(assert_matches_standard_join)
