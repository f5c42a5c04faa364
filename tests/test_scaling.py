"""Tests for physical plan properties that matter at scale and for code paths used only on large datasets."""

import random
import statistics
from collections import defaultdict
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows,
    executed_plan,
    create_df,
    select,
)
from tidytill.quality.jobs import clipped_product_means
from tidytill.quality.outliers import clipped_means
from tidytill.quality.reconciliation import aggregate_audit_metrics
from tidytill.reports import sales
from tidytill.reports.files import build_report
from tidytill.reports.summaries import summarize_orders
from tidytill.schemas import REPORTS
from tidytill.shop import Shop
from tidytill.sources.folders import get_shared_folder
from tidytill.sources.tables import checkpoint, stage
from tidytill.sql_definitions import get_definition


def test_order_cleaning_avoids_shuffle(spark, small_shop):
    plan = executed_plan(Shop(spark, small_shop).orders)
    assert "Exchange hashpartitioning" not in plan
    assert "Python" not in plan
    assert plan.count("FileScan") == 1


def test_imputation_matches_sql_when_medians_are_too_large_to_broadcast(
    spark, awkward_shop, as_if_large
):
    imputed_df = Shop(spark, awkward_shop).orders
    assert "Broadcast" not in executed_plan(imputed_df)
    assert_matches_sql(imputed_df, awkward_shop, get_definition("clean_orders"))


def test_superseded_customers_are_dropped_before_shuffle(spark, small_shop):
    plan = executed_plan(Shop(spark, small_shop).customers)
    assert "WindowGroupLimit" in plan.partition("Exchange hashpartitioning")[2]


def test_reports_parse_each_date_at_most_once(spark, small_shop, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    shop = Shop(spark, small_shop)
    calls_per_parse = executed_plan(shop.orders.select("order_date")).count(
        "regexp_replace"
    )
    assert (
        executed_plan(sales.monthly_revenue(shop.orders, shop.catalog)).count(
            "regexp_replace"
        )
        == calls_per_parse
    )
    assert "order_date" not in executed_plan(
        sales.category_performance(shop.orders, shop.catalog)
    )


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert all(
        file.startswith(checkpoint_dir.as_uri())
        for file in stage(spark.range(3)).inputFiles()
    )
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(3))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
        and checkpointed_df.count() == 3
    )


def test_cluster_requires_checkpoint_dir():
    cluster_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_spark)


def with_read_counter(df):
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


@pytest.mark.parametrize(("is_large", "scans"), [(False, 2), (True, 4)])
def test_reports_and_audit_share_two_summaries(
    spark, awkward_shop, request, is_large, scans
):
    shop = Shop(spark, awkward_shop)
    orders_df = stage(shop.orders)
    if is_large:
        request.getfixturevalue("as_if_large")
    instrumented_df, rows_read = with_read_counter(orders_df)
    summaries = summarize_orders(instrumented_df, shop.customers, shop.catalog)
    for name in REPORTS:
        assert_matches_sql(
            build_report(name, summaries), awkward_shop, get_definition(name)
        )
    assert_matches_sql(
        aggregate_audit_metrics(summaries.by_customer),
        awkward_shop,
        get_definition("join_audit"),
    )
    assert rows_read.value == scans * orders_df.count()


def reference_clip(rows: list[tuple[str, float]]) -> list[tuple]:
    amounts_by_product = defaultdict(list)
    for product, amount in rows:
        amounts_by_product[product].append(amount)
    results = []
    for product, values in amounts_by_product.items():
        inliers, iterations = values, 0
        while True:
            mean, threshold = (
                statistics.fmean(inliers),
                3 * statistics.pstdev(inliers) + 0.001,
            )
            next_inliers = [
                value for value in inliers if abs(value - mean) <= threshold
            ]
            if next_inliers == inliers:
                break
            inliers, iterations = next_inliers, iterations + 1
        results.append(
            (product, iterations, len(inliers), len(values) - len(inliers), mean)
        )
    return results


def test_clipped_product_means_match_reference(spark, small_shop):
    query = "SELECT product, known_amount FROM filled_orders WHERE product IS NOT NULL AND known_amount IS NOT NULL"
    assert_rows(
        clipped_product_means(spark, small_shop),
        reference_clip(select(small_shop, "filled_orders", query)),
    )


@pytest.mark.parametrize("max_in_memory", [0, 41])
def test_distributed_sigma_clipping_matches_reference(spark, max_in_memory):
    rng = random.Random(1)
    rows = [("long tail", 10 + rng.random()) for _ in range(40)]
    rows += [("long tail", 10.0**power) for power in (2, 4, 6)]
    rows += (
        [("flat", 5.0)] * 30
        + [("single", -3.0)]
        + [("wide", float(i)) for i in range(60)]
    )
    clipped_df = clipped_means(
        create_df(spark, rows, "product string, amount double"), max_in_memory
    )
    assert_rows(clipped_df, reference_clip(rows))
