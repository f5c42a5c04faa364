"""Test that the recommender scales with purchase volume by adding tasks rather than increasing task size."""

from tests.support import assert_rows
from tidytill.models import recommendations
from tidytill.reports.selection import recency_cutoff
from tidytill.shop import Shop


def test_task_count_scales_with_candidate_count(spark, small_shop, monkeypatch):
    shop = Shop(spark, small_shop)
    recommender = recommendations.Recommender(
        shop.unfilled_orders, shop.catalog, recency_cutoff(shop.latest_date)
    )
    expected = recommender.recommend().collect()
    num_tasks = spark.sparkContext.defaultParallelism + 8
    monkeypatch.setattr(
        recommendations,
        "_ROWS_PER_TASK",
        (len(expected) + recommender.owned.count()) // num_tasks,
    )
    recommendations_df = recommender.recommend()
    assert recommendations_df.rdd.getNumPartitions() >= num_tasks
    assert_rows(recommendations_df, expected)
