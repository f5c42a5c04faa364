"""Tests for model accuracy on held-out data, data leakage and reproducibility."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from functools import cache

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows,
    create_df,
    copy_dataset_with_overrides,
    collect_sorted_rows,
    select,
    write_dataset,
)
from tidytill.models import amounts, jobs
from tidytill.models.categories import classify
from tidytill.models.classification import area_under_roc
from tidytill.models.forecast import forecast_revenue, growth_factors
from tidytill.models.segments import segment_customers
from tidytill.reports.selection import recency_cutoff
from tidytill.schemas import RAW_PRODUCTS
from tidytill.session import run_concurrently
from tidytill.shop import Shop

MODELS = (
    jobs.churn_prediction,
    jobs.order_completion_model,
    jobs.learned_amount_imputation,
    jobs.customer_segments,
    jobs.product_recommendations,
    jobs.category_revenue_forecast,
    jobs.predict_product_category,
)
CUTOFF = "((FROM latest_date) - 90)"


def run_all(spark, data_dir: str, models=MODELS) -> dict:
    return dict(
        zip(
            models,
            run_concurrently(
                spark,
                *(
                    lambda job=job: collect_sorted_rows(job(spark, data_dir))
                    for job in models
                ),
            ),
        )
    )


@pytest.fixture(scope="module")
def results(spark, medium_shop):
    return run_all(spark, medium_shop)


@pytest.fixture(scope="module")
def ask(medium_shop):
    return cache(
        lambda query: select(
            medium_shop, "enrich_orders, purchases, latest_date, rfm_scores", query
        )
    )


def auc(scores, labels) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    labels = np.array(labels)
    positives = labels.sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_churn_model_beats_inactivity_baseline(results, ask):
    ground_truth = ask(
        f"""SELECT customer_id, max(order_date) < {CUTOFF}, {CUTOFF} - max(order_date) FILTER (order_date < {CUTOFF})
        FROM purchases GROUP BY customer_id HAVING min(order_date) < {CUTOFF}"""
    )
    predicted = results[jobs.churn_prediction]
    assert [row[:2] for row in predicted] == [row[:2] for row in ground_truth]
    _, churned, probabilities = zip(*predicted)
    assert 0 <= min(probabilities) and max(probabilities) <= 1
    assert auc(probabilities, churned) > auc([row[2] for row in ground_truth], churned)


def test_completion_model_is_calibrated_and_meets_auc_threshold(results, ask):
    predicted = results[jobs.order_completion_model]
    query = f"""SELECT order_id, customer_id, product, order_date, status FROM clean_orders
        WHERE status = 'pending' OR order_date >= {CUTOFF}"""
    assert_rows([row[:5] for row in predicted], ask(query))
    completed, probabilities = zip(
        *((row[4] == "completed", row[5]) for row in predicted if row[4] != "pending")
    )
    assert abs(np.mean(probabilities) - np.mean(completed)) < 0.05
    assert auc(probabilities, completed) > 0.65


def test_amount_imputation_beats_median_baseline(results, ask):
    predicted = results[jobs.learned_amount_imputation]
    query = f"""SELECT order_id, customer_id, product, order_date, if(known_amount IS NULL, 'missing', 'held_out'),
        known_amount FROM filled_orders WHERE known_amount IS NULL OR order_date >= {CUTOFF}"""
    assert_rows([row[:6] for row in predicted], ask(query))
    medians = dict(
        ask(
            f"""SELECT product, median(known_amount) FROM filled_orders WHERE product IS NOT NULL
            AND known_amount IS NOT NULL AND coalesce(order_date < {CUTOFF}, true) GROUP BY product"""
        )
    )
    assert all((row[6] is not None) == (row[2] in medians) for row in predicted)
    held_out = [row for row in predicted if row[4] == "held_out" and row[2] in medians]
    assert sum(abs(row[6] - row[5]) for row in held_out) < 0.8 * sum(
        abs(medians[row[2]] - row[5]) for row in held_out
    )


def test_amount_imputation_is_robust_to_best_seller_deviating_from_list_price(
    spark, medium_shop
):
    shop = Shop(spark, medium_shop)
    (best_seller,) = shop.unfilled_orders.select(F.mode("product")).first()
    relabelled_product = F.when(F.xxhash64("order_id") % 3 == 0, best_seller).otherwise(
        F.col("product")
    )
    orders_df = shop.unfilled_orders.withColumn("product", relabelled_product)
    errors = amounts.evaluate(
        amounts.predict_amounts(
            orders_df, shop.catalog, recency_cutoff(shop.latest_date)
        )
    )
    assert errors["model_error"] < 0.95 * errors["median_error"]


def test_segment_clusters_are_compact_and_converged(results, ask):
    predicted = results[jobs.customer_segments]
    assert_rows(
        [row[:4] for row in predicted], [row[:4] for row in ask("FROM rfm_scores")]
    )
    points = np.log1p(np.maximum([row[1:4] for row in predicted], 0))
    points, segments = (points - points.mean(axis=0)) / points.std(axis=0), np.array(
        [row[4] for row in predicted]
    )
    assert set(segments) == set(range(5))
    distances = np.array(
        [
            ((points - points[segments == s].mean(axis=0)) ** 2).sum(axis=1)
            for s in range(5)
        ]
    )
    assert (distances.argmin(axis=0) == segments).mean() >= 0.95
    assert distances[segments, np.arange(len(points))].sum() <= 0.35 * (points**2).sum()


@pytest.mark.parametrize("kinds", [1, 3])
def test_one_segment_per_distinct_profile_when_fewer_profiles_than_segments(
    spark, kinds
):
    profiles = [(f"C{i}", 10 * (i % kinds), 1, 5.0) for i in range(12)]
    schema = "customer_id string, recency_days int, frequency long, total_spend double"
    segments_df = segment_customers(create_df(spark, profiles, schema))
    assert_rows(
        segments_df.select("recency_days", "segment").distinct(),
        [(10 * i, i) for i in range(kinds)],
    )


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    results, ask
):
    train_items = defaultdict(set)
    test_items = defaultdict(set)
    recommendations = defaultdict(list)
    purchases_query = f"""SELECT customer_id, product, order_date < {CUTOFF}
        FROM purchases SEMI JOIN catalog_rows ON product = product_name"""
    for customer, product, is_before_cutoff in ask(purchases_query):
        (train_items if is_before_cutoff else test_items)[customer].add(product)
    for customer, *recommendation in results[jobs.product_recommendations]:
        recommendations[customer].append(recommendation)
    buyer_counts = Counter(
        product for products in train_items.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    assert recommendations.keys() == train_items.keys()
    hits = baseline_hits = 0
    for customer, recommended in recommendations.items():
        ranks, products, scores = zip(*recommended)
        assert ranks == (1, 2, 3, 4, 5) and list(scores) == sorted(scores, reverse=True)
        assert (
            len(
                {product for product in products if product in buyer_counts}
                - train_items[customer]
            )
            == 5
        )
        baseline = [
            p
            for p in best_sellers[: len(train_items[customer]) + 5]
            if p not in train_items[customer]
        ][:5]
        hits += bool(test_items[customer].intersection(products))
        baseline_hits += bool(test_items[customer].intersection(baseline))
    assert hits > 1.5 * baseline_hits


def test_forecast_beats_yearly_mean_baseline(results, ask):
    query = """SELECT category, order_year_month, coalesce(sum(amount), 0) FROM enrich_orders
        WHERE status = 'completed' AND category IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL"""
    revenue = defaultdict(
        float,
        {(category, pd.Period(month)): total for category, month, total in ask(query)},
    )
    categories = {category for category, _ in revenue}
    latest_month = max(month for _, month in revenue)
    predicted = results[jobs.category_revenue_forecast]
    months = [latest_month + offset for offset in range(-2, 4)]
    expected = [
        (c, str(m), revenue[c, m] if m <= latest_month else None)
        for c in categories
        for m in months
    ]
    assert_rows([row[:3] for row in predicted], expected)
    assert all(row[3] >= 0 for row in predicted)
    means = {
        c: np.mean([revenue[c, latest_month - lag] for lag in range(3, 15)])
        for c in categories
    }
    held_out = [row for row in predicted if row[2] is not None]
    assert sum(abs(row[3] - row[2]) for row in held_out) < 0.8 * sum(
        abs(means[row[0]] - row[2]) for row in held_out
    )


def test_growth_factors_extrapolate_trend_and_seasonality():
    trend = np.arange(100.0, 136.0)
    assert np.allclose(
        np.array(growth_factors(trend, 2)) * trend[-12:].mean(), [136, 137]
    )
    seasonal = np.tile([30.0, *[10.0] * 11], 3)
    assert np.allclose(
        np.array(growth_factors(seasonal, 2)) * seasonal[-12:].mean(), [30, 10]
    )


def test_forecast_is_robust_to_single_outlier_amount(spark):
    catalog = [(f"P{i}", f"Pan {i}", f"Aisle {i}", 100.0) for i in range(4)]
    months = [
        date(year, month, 1) for year in (2023, 2024, 2025) for month in range(1, 13)
    ]
    orders = [
        (name, 100.0, month, "completed")
        for _, name, _, _ in catalog
        for month in months
    ]
    orders.append(("Pan 0", 10_000.0, date(2024, 11, 5), "completed"))
    forecast_df = forecast_revenue(
        create_df(
            spark,
            orders,
            "product string, amount double, order_date date, status string",
        ),
        create_df(spark, catalog, RAW_PRODUCTS),
    )
    assert [
        value
        for (value,) in collect_sorted_rows(forecast_df.select("forecast_revenue"))
    ] == pytest.approx([100] * 24, rel=0.05)


def test_predicts_categories_of_held_out_products(results, ask):
    labelled = ask(
        """SELECT product_name, arg_min(category, product_id) FROM catalog_rows
        WHERE product_name IS NOT NULL AND category IS NOT NULL GROUP BY product_name"""
    )
    num_orders = Counter(
        product
        for (product,) in ask(
            "SELECT product FROM clean_orders WHERE product IS NOT NULL"
        )
    )
    held_out = [
        (name, "held_out", num_orders[name], category)
        for name, category in labelled[4::5]
    ]
    unlabelled = [
        (name, "unlabelled", num_orders[name], None)
        for name in num_orders.keys() - dict(labelled).keys()
    ]
    predicted = results[jobs.predict_product_category]
    assert_rows([row[:4] for row in predicted], held_out + unlabelled)
    assert {row[4] for row in predicted} <= {category for _, category in labelled}
    assert sum(row[3] == row[4] for row in predicted) >= 0.9 * len(held_out)


def test_category_classifier_is_robust_to_typos_case_and_notes(spark):
    categories = {"Kettle": "Kitchen", "Teapot": "Kitchen", "Trowel": "Garden"}
    brands = ("Arvo", "Belt", "Cora")
    train_rows = [
        (f"{brand} {item}", category)
        for brand in brands
        for item, category in categories.items()
    ]
    trowel_variants = (" ARVO TROWEL\t", "Cora Trowl", "Zed Trowel - leave at door")
    expected = dict.fromkeys(trowel_variants, "Garden") | {"?": "Kitchen"}
    train_df = create_df(spark, train_rows, "product string, category string")
    predicted_df = classify(create_df(spark, zip(expected), "product string"), train_df)
    assert dict(predicted_df.collect()) == expected


def test_roc_auc_gives_ties_half_weight(spark):
    rows = [(0.1, False), (0.5, False), (0.5, True), (0.9, True)]
    assert (
        area_under_roc(
            create_df(spark, rows, "score double, label boolean"), "score", "label"
        )
        == 0.875
    )


def test_models_are_independent_of_row_order_and_partitioning(
    spark, results, medium_shop, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "128k",
            "spark.sql.shuffle.partitions": "5",
        }
    )
    reorder_queries = {
        table: f"FROM {table} ORDER BY hash({table})"
        for table in ("raw_orders", "raw_products")
    }
    assert (
        run_all(
            spark, copy_dataset_with_overrides(medium_shop, tmp_path, **reorder_queries)
        )
        == results
    )


def write_perturbed_recent_orders(data_dir: str, output_dir, amount_factor: int) -> str:
    """Copy the dataset, scaling the amounts of orders on or after the cutoff and marking most of them refunded."""
    query = f"""-- uses: latest_date
        SELECT raw_orders.* REPLACE (
            if(order_day >= {CUTOFF}, amount * {amount_factor}, amount) AS amount,
            if(order_day >= {CUTOFF} AND day(order_day) < 25, 'refunded', status) AS status
        )
        FROM raw_orders LEFT JOIN date_readings ON date_text = order_date"""
    return copy_dataset_with_overrides(data_dir, output_dir, raw_orders=query)


def test_held_out_orders_do_not_leak_into_predictions(
    spark, results, medium_shop, tmp_path
):
    unaffected_columns = {
        jobs.churn_prediction: (0, 2),
        jobs.order_completion_model: (0, 1, 2, 5),
        jobs.learned_amount_imputation: (0, 1, 2, 6),
        jobs.product_recommendations: (0, 1, 2, 3),
    }
    rerun = run_all(
        spark,
        write_perturbed_recent_orders(medium_shop, tmp_path, amount_factor=3),
        unaffected_columns,
    )
    for job, columns in unaffected_columns.items():
        assert_rows(
            *(
                [[row[column] for column in columns] for row in run[job]]
                for run in (rerun, results)
            )
        )


def test_held_out_revenue_does_not_leak_into_forecast(
    spark, results, medium_shop, tmp_path
):
    # Keep amounts unchanged: their medians are used to impute earlier months, so scaling them would alter the history.
    rerun = collect_sorted_rows(
        jobs.category_revenue_forecast(
            spark, write_perturbed_recent_orders(medium_shop, tmp_path, 1)
        )
    )
    held_out = [
        [r for r in rows if r[2] is not None]
        for rows in (rerun, results[jobs.category_revenue_forecast])
    ]
    assert sum(row[2] for row in held_out[0]) < sum(row[2] for row in held_out[1]) / 2
    assert_rows(*([(*row[:2], row[3]) for row in rows] for rows in held_out))


def test_models_handle_edge_cases_and_empty_input(spark, awkward_shop, empty_shop):
    for job, rows in run_all(spark, awkward_shop).items():
        assert rows and (
            job is jobs.learned_amount_imputation
            or not any(pd.isna(row[-1]) for row in rows)
        )
    assert not any(run_all(spark, empty_shop).values())


def write_purchases_dataset(output_dir, purchases) -> str:
    rows = [
        (f"O{n}", f"C{buyer}", "Mug", amount, str(day), "done")
        for n, (buyer, day, amount) in enumerate(purchases)
    ]
    return write_dataset(
        output_dir,
        {"raw_orders": rows, "raw_products": [("P1", "Mug", "Kitchen", 4.0)]},
    )


def test_no_empty_segments_for_similar_customers_with_one_outlier(spark, tmp_path):
    amounts = [100 + cents / 100 for cents in range(200)] + [1e6]
    data_dir = write_purchases_dataset(
        tmp_path, [(n, date(2024, 1, 1), amount) for n, amount in enumerate(amounts)]
    )
    assert {
        row.segment for row in jobs.customer_segments(spark, data_dir).collect()
    } == set(range(5))


@pytest.mark.parametrize("history_days", [170, 93])
def test_churn_model_is_comparable_to_inactivity_baseline_with_short_history(
    spark, tmp_path, history_days
):
    rng = np.random.default_rng(0)
    start_date = date(2024, 1, 1)
    last_days = np.minimum(
        rng.exponential(history_days - 85, 1_500).astype(int), history_days - 1
    )
    last_days[0] = history_days - 1
    days = {
        buyer: {0, *range(last, -1, -rng.integers(1, 9))}
        for buyer, last in enumerate(last_days)
    }
    purchases = [
        (buyer, start_date + timedelta(day), 4.0)
        for buyer in days
        for day in days[buyer]
    ]
    churn_pdf = jobs.churn_prediction(
        spark, write_purchases_dataset(tmp_path, purchases)
    ).toPandas()
    inactivity = [
        -max(day for day in days[int(key[1:])] if day < history_days - 91)
        for key in churn_pdf.customer_id
    ]
    assert (
        auc(churn_pdf.churn_probability, churn_pdf.churned)
        >= auc(pd.Series(inactivity), churn_pdf.churned) - 0.02
    )


def test_forecast_uses_full_five_year_history(spark, tmp_path):
    def forecast_january(first_revenue: float) -> float:
        purchases = [
            (1, date(2020 + n // 12, n % 12 + 1, 1), 100.0 if n else first_revenue)
            for n in range(60)
        ]
        df = jobs.category_revenue_forecast(
            spark, write_purchases_dataset(tmp_path / str(first_revenue), purchases)
        )
        return df.where("order_year_month = '2025-01'").first().forecast_revenue

    baseline, with_spike = run_concurrently(
        spark, lambda: forecast_january(100.0), lambda: forecast_january(200.0)
    )
    assert baseline == pytest.approx(100) and with_spike > 105


def test_growth_factors_ignore_isolated_early_observation():
    history = np.arange(100.0, 136.0)
    assert growth_factors(
        np.concatenate([[5.0], np.zeros(600), history]), 3
    ) == growth_factors(history, 3)
