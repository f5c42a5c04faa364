"""Test DataFrame operators against brute-force results, using the query plans chosen for large tables."""

import random
import statistics
from collections import Counter
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows,
    edit_distance,
    executed_plan,
    create_df,
    collect_sorted_rows,
)
from tidytill.operators import cooccurrence
from tidytill.operators.components import connected_components
from tidytill.operators.cooccurrence import count_cooccurrences
from tidytill.operators.fuzzy import edit_distance_join
from tidytill.operators.joins import lookup_join
from tidytill.operators.quantiles import exact_median, histogram, order_statistics
from tidytill.operators.ranking import running_totals
from tidytill.operators.rows import number_duplicates
from tidytill.sources.tables import (
    SMALL_TABLE_SETTING,
    SizedTable,
    checkpoint_with_size,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.mark.parametrize("is_small", [True, False])
def test_exact_median(spark, is_small):
    rng = random.Random(1)
    groups = {
        "single": [4.0],
        "far apart": [-1e300, 1e300],
        "zeros": [0.0, -0.0, 0.0, 5.0],
        "one band": [100 + rng.random() / 1e6 for _ in range(200)],
        "copies": [1.0] * 50 + [2.0] * 50,
        **{
            f"size {size}": [round(rng.gauss(0, 50), 1) for _ in range(size)]
            for size in (2, 3, 500, 501)
        },
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("all null", None)]
    histogram_df = histogram(
        create_df(spark, rows, "key string, value double"), ["key"], "value"
    )
    medians_df = exact_median(
        SizedTable(histogram_df, is_small), ["key"], "value", "median"
    )
    assert dict(medians_df.collect()) == {
        key: statistics.median(values) for key, values in groups.items()
    }


def test_order_statistics_splits_oversized_buckets_to_fit_one_task(spark):
    rng = random.Random(3)
    groups = {
        "nested": [
            100 + rng.random() / 10**digits for digits in (2, 8, 8) for _ in range(300)
        ],
        "copies": [7.0] * 500 + [7.0 + step / 1e9 for step in range(100)],
        "few": [-1.0, 2.0, float("inf")],
    }
    df = create_df(
        spark,
        [(key, x) for key, values in groups.items() for x in values],
        "key string, value double",
    )
    positions = {"lowest": "1", "middle": "total DIV 2 + 1", "highest": "total"}
    stats_df = order_statistics(
        checkpoint_with_size(histogram(df, ["key"], "value")).rows,
        ["key"],
        "value",
        positions,
        10,
    )
    expected = [
        (key, min(values), statistics.median_high(values), max(values))
        for key, values in groups.items()
    ]
    assert sorted(map(tuple, stats_df.collect())) == sorted(expected)


def test_running_totals_span_partitions_and_break_ties(spark):
    rng = random.Random(2)
    rows = sorted(
        (rng.choice([0, rng.randrange(-50, 50)]), row_id) for row_id in range(600)
    )
    df = running_totals(
        create_df(spark, rows, "value long, id long"),
        ["value", "id"],
        {"so_far": F.col("value")},
    )
    sums = list(accumulate(value for value, _ in rows))
    assert_rows(
        df.select("id", "so_far", "so_far_overall"),
        [(row[1], s, sums[-1]) for row, s in zip(rows, sums)],
    )


def test_numbers_duplicates_and_spreads_hot_keys_across_partitions(spark):
    sizes = {"hot": 1_001, "edge": 100, "once": 1, None: 3}
    df = create_df(
        spark,
        [(key,) for key, size in sizes.items() for _ in range(size)],
        "key string",
    )
    numbered_df = number_duplicates(df, chunk_size=100)
    assert_rows(
        numbered_df, [(key, i + 1) for key, size in sizes.items() for i in range(size)]
    )
    assert (
        len(
            set(
                collect_sorted_rows(
                    numbered_df.filter("key = 'hot'").select(F.spark_partition_id())
                )
            )
        )
        > 3
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_large_lookup_join_matches_standard_join_without_skew(spark, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 5000 END AS key"
    fact_df = spark.range(0, 60_000, 1, 32).selectExpr(key_expr, "id")
    lookup_df = spark.range(4_000).selectExpr("int(id) AS key", "-id AS label")
    joined_df = lookup_join(fact_df, checkpoint_with_size(lookup_df), ["key"], how)
    assert "Broadcast" not in executed_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        fact_df.join(lookup_df, "key", how)
    )
    partition_sizes = Counter(
        collect_sorted_rows(joined_df.select(F.spark_partition_id()))
    )
    assert max(partition_sizes.values()) < 15_000


def test_table_size_is_measured_in_bytes(spark, configure):
    df = create_df(
        spark, [("é" * 500, 1.0), (None, None)], "product string, median_amount double"
    )
    configure({SMALL_TABLE_SETTING: "2000"})
    assert (
        checkpoint_with_size(df).is_small and checkpoint_with_size(df.limit(0)).is_small
    )
    assert not checkpoint_with_size(df.select(F.array_repeat("product", 2))).is_small
    configure({SMALL_TABLE_SETTING: "1000"})
    assert not checkpoint_with_size(df).is_small


def test_connected_components_of_chains_stars_and_cycles(spark):
    nodes = [f"n{i}" for i in range(1_500)] + ["é", "ｚ", "🌿"]
    random.Random(3).shuffle(nodes)
    chain = nodes[:700]
    star = nodes[700:1_400]
    cycle = nodes[1_400:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star[1:]),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    edges_df = create_df(
        spark,
        [(max(edge), min(edge)) for edge in edges * 2],
        "node string, root string",
    )
    expected = [
        (node, min(group), len(group))
        for group in (chain, star, cycle)
        for node in group
    ]
    assert_rows(connected_components(edges_df).select("node", "root", "size"), expected)


@pytest.mark.parametrize("limit", [0, 1, 2, 3])
def test_edit_distance_join_matches_brute_force(spark, limit):
    rng = random.Random(limit)
    texts = ["".join(rng.choices("ab🌿", k=rng.randrange(9))) for _ in range(300)]
    left, right = set(texts[:150]), set(texts[150:])
    left_df = create_df(spark, zip(left), "x string")
    right_df = create_df(spark, zip(right), "y string")
    distances = ((x, y, edit_distance(x, y)) for x in left for y in right)
    expected = [row for row in distances if row[2] <= limit]
    assert_rows(edit_distance_join(left_df, "x", right_df, "y", limit), expected)


@pytest.mark.parametrize("items_per_piece", [1, 7, 100])
def test_counts_cooccurrences_across_batches_and_chunks(
    spark, configure, monkeypatch, items_per_piece
):
    monkeypatch.setattr(cooccurrence, "_PAIRS_IN_MEMORY", 200)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "17"})
    rng = random.Random(4)
    itemsets = [
        sorted(rng.sample(range(60), rng.choice([0, 1, 2, 3, 8, 60])))
        for _ in range(300)
    ]
    expected = Counter(pair for items in itemsets for pair in combinations(items, 2))
    counts_df = count_cooccurrences(
        create_df(spark, zip(itemsets), "items array<long>"), "items", items_per_piece
    )
    assert_rows(counts_df, [(*pair, count) for pair, count in expected.items()])
