"""Tests that compare approximate aggregates and samples with exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.support import assert_rows, create_df, collect_sorted_rows, select
from tidytill.estimates import jobs
from tidytill.estimates.sampling import stratified_sample
from tidytill.functions.text import MISSING_TOKENS
from tidytill.shop import Shop


@pytest.fixture(params=["medium_shop", "awkward_shop"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def is_quantile(
    value: float, sorted_values: list[float], quantile: float, rank_error: float
) -> bool:
    lower_rank = bisect_left(sorted_values, value)
    upper_rank = bisect_right(sorted_values, value)
    return lower_rank <= (quantile + rank_error) * len(
        sorted_values
    ) and upper_rank >= (quantile - rank_error) * len(sorted_values)


def test_imputed_amounts_approximate_product_median(spark, data_dir):
    result = collect_sorted_rows(jobs.approx_median_imputation(spark, data_dir))
    query = "SELECT order_id, customer_id, product, known_amount FROM filled_orders"
    assert_rows([row[:4] for row in result], select(data_dir, "filled_orders", query))
    known_amounts = defaultdict(list)
    imputed_amounts = defaultdict(set)
    for _, _, product, known_amount, amount, was_imputed in result:
        assert was_imputed == (known_amount is None and amount is not None)
        if known_amount is None:
            imputed_amounts[product].add(amount)
        else:
            assert amount == known_amount
            known_amounts[product].append(amount)
    for product, (imputed_amount,) in imputed_amounts.items():
        assert (
            is_quantile(imputed_amount, sorted(known_amounts[product]), 0.5, 0.01)
            if product and known_amounts[product]
            else imputed_amount is None
        )


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    query = """SELECT category, list(amount ORDER BY amount) FROM enrich_orders
        WHERE status = 'completed' AND amount IS NOT NULL AND category IS NOT NULL GROUP BY category"""
    amounts = dict(select(data_dir, "enrich_orders", query))
    result = collect_sorted_rows(jobs.approx_amount_quantiles(spark, data_dir))
    percentiles = (25, 50, 75, 90, 99)
    assert [row[:3] for row in result] == [
        (category, percentile, len(amounts[category]))
        for category in sorted(amounts)
        for percentile in percentiles
    ]
    assert all(
        is_quantile(value, amounts[category], percentile / 100, 0.005)
        for category, percentile, _, value in result
    )


def test_active_customers_are_counted_once_per_period(spark, data_dir):
    query = """SELECT region, span, count(*), count(DISTINCT customer_id)
        FROM (SELECT *, unnest([order_year_month, order_year_month[:4], 'all']) AS span FROM clean_orders)
        JOIN clean_customers USING (customer_id) WHERE order_date IS NOT NULL GROUP BY ALL"""
    exact_rows = select(data_dir, "clean_orders, clean_customers", query)
    result = collect_sorted_rows(jobs.approx_active_customers(spark, data_dir))
    assert [row[:3] for row in result] == [row[:3] for row in exact_rows]
    assert all(
        is_close(approx_row[3], exact_row[3])
        for approx_row, exact_row in zip(result, exact_rows)
    )


def test_frequent_keys_use_one_percent_threshold(spark, data_dir):
    orders = select(
        data_dir, "clean_orders", "SELECT customer_id, product FROM clean_orders"
    )
    expected = [
        (column, value, count, len(orders))
        for column, values in zip(("customer_id", "product"), zip(*orders))
        for value, count in Counter(values).items()
        if value is not None and 100 * count >= len(orders)
    ]
    assert_rows(jobs.approx_frequent_keys(spark, data_dir), expected)


def test_column_profile(spark, data_dir):
    result = collect_sorted_rows(jobs.approx_column_profile(spark, data_dir))
    tables = {
        name: Shop(spark, data_dir).read(f"raw_{name}").toArrow()
        for name in ("customers", "orders")
    }
    assert len(result) == 10
    for table, column, num_present, num_padded, max_length, approx_distinct in result:
        values = [
            value
            for value in tables[table][column].to_pylist()
            if value not in (None, *MISSING_TOKENS)
        ]
        assert (num_present, num_padded, max_length) == (
            len(values),
            sum(v != v.strip() for v in values),
            max(map(len, values)),
        )
        assert is_close(approx_distinct, len(set(values)))


def test_audit_sample_has_expected_rows_stratum_sizes_and_weights(spark, data_dir):
    orders = select(data_dir, "clean_orders", "FROM clean_orders")
    sample = collect_sorted_rows(jobs.audit_sample_orders(spark, data_dir))
    stratum_sizes = Counter(row[5:7] for row in orders)
    assert Counter(row[:7] for row in sample) <= Counter(orders)
    assert Counter(row[5:7] for row in sample) == {
        stratum: min(size, 20) for stratum, size in stratum_sizes.items()
    }
    assert all(row[7] == max(stratum_sizes[row[5:7]] / 20, 1) for row in sample)
    expected_early_month_count = sum(
        min(20 / stratum_sizes[row[5:7]], 1)
        for row in orders
        if row[4] and row[4].day <= 15
    )
    assert abs(
        sum(1 for row in sample if row[4] and row[4].day <= 15)
        - expected_early_month_count
    ) <= 3 * math.sqrt(len(sample))


def test_stratified_sample_is_unbiased_for_duplicates_and_ignores_input_order(spark):
    rows = [(stratum, i if i % 2 else -1) for stratum in range(100) for i in range(60)]

    def collect_sample(input_rows: list, seed: int) -> list[tuple]:
        return collect_sorted_rows(
            stratified_sample(
                create_df(spark, input_rows, "stratum int, value int"),
                ["stratum"],
                10,
                seed,
            )
        )

    sample = collect_sample(rows, seed=1)
    assert 440 < sum(value == -1 for _, value, _ in sample) < 560
    assert sample == collect_sample(rows[::-1], seed=1) != collect_sample(rows, seed=2)
