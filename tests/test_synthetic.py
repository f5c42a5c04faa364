"""Tests that synthetic data has the expected fault rates and is independent of input order and partitioning."""

import math
from collections import Counter
from datetime import date

from tests.support import assert_rows, create_df, collect_sorted_rows, select
from tidytill.cleaning.customers import clean_customers
from tidytill.cleaning.orders import standardize_orders
from tidytill.functions.status import recognized_status
from tidytill.schemas import RAW_CUSTOMERS, RAW_ORDERS
from tidytill.synthetic import generators, jobs
from tidytill.synthetic.faults import corrupt_orders


def assert_rate(outcomes, rate: float) -> None:
    outcomes = list(outcomes)
    assert abs(sum(outcomes) - rate * len(outcomes)) <= 4 * math.sqrt(
        len(outcomes) * rate * (1 - rate)
    )


def assert_fault_rates(rows: list[tuple]) -> None:
    assert_rate((row[4] is None for row in rows if row[1] is not None), 0.02)
    assert_rate((row[5] is None for row in rows if row[2] is not None), 0.06)
    assert all(row[4] in (None, row[1]) and row[5] in (None, row[2]) for row in rows)
    assert all((row[6] is None) == (row[3] is None) for row in rows)
    for date_format in ("%Y-%m-%d", "%d/%m/%Y", "%m-%d-%Y"):
        assert_rate(
            (row[6] == row[3].strftime(date_format) for row in rows if row[3]), 1 / 3
        )


def test_fault_injection_matches_rates_and_preserves_original_values(
    spark, medium_shop
):
    rows = collect_sorted_rows(jobs.inject_order_faults(spark, medium_shop))
    expected = select(
        medium_shop,
        "clean_orders",
        "SELECT order_id, customer_id, amount, order_date FROM clean_orders",
    )
    assert_rows([row[:4] for row in rows], expected)
    assert_fault_rates(rows)


def test_duplicate_rows_are_corrupted_independently_and_deterministically(spark):
    orders = [("O1", "C1", 5.0, date(2024, 3, 15))] * 25_000 + [
        (None, "C2", None, None)
    ]
    schema = "order_id string, customer_id string, amount double, order_date date"
    rows = collect_sorted_rows(corrupt_orders(create_df(spark, orders, schema)))
    assert_fault_rates(rows)
    assert rows == collect_sorted_rows(
        corrupt_orders(create_df(spark, orders[::-1], schema).repartition(7))
    )
    assert rows != collect_sorted_rows(
        corrupt_orders(create_df(spark, orders, schema), seed=1)
    )


def test_generated_customers_are_dirty_but_cleanable(spark, medium_shop):
    generated_df = jobs.generate_customers(spark, medium_shop)
    assert generated_df.columns == RAW_CUSTOMERS.names
    rows = collect_sorted_rows(generated_df)
    unique_customers = {row[0]: row for row in rows}.values()
    assert_rate(
        (count == 2 for count in Counter(row[0] for row in rows).values()),
        generators.DUPLICATE_CUSTOMER_RATE,
    )
    assert_rate((row[2] is None for row in unique_customers), 0.08)
    assert_rate(("@" not in row[2] for row in unique_customers if row[2]), 0.06)
    assert_rate((row[3] is None for row in unique_customers), 1 / 8)
    assert_rate(
        (row[3] is not None and row[3] != row[3].strip() for row in unique_customers),
        2 / 8,
    )
    ids_query = "SELECT customer_id FROM clean_customers WHERE customer_id IS NOT NULL"
    expected_ids = select(medium_shop, "clean_customers", ids_query)
    assert_rows(
        clean_customers(generated_df)
        .filter("signup_date IS NOT NULL")
        .select("customer_id"),
        expected_ids,
    )


def test_generated_order_amounts_are_multiples_of_catalog_prices(spark, small_shop):
    generated_df = jobs.generate_orders(spark, small_shop)
    assert generated_df.columns == RAW_ORDERS.names
    expected_ids = select(
        small_shop,
        "order_records",
        "SELECT order_id FROM order_records WHERE message_id IS NULL",
    )
    assert_rows(generated_df.select("order_id"), expected_ids)
    prices_query = (
        "SELECT product_name, unit_price FROM catalog_rows WHERE unit_price > 0"
    )
    catalog_prices = select(small_shop, "catalog_rows", prices_query)
    valid_amounts = {
        (name, round(price * units, 2))
        for name, price in catalog_prices
        for units in range(1, 6)
    }
    product_amounts = collect_sorted_rows(generated_df.select("product", "amount"))
    assert {row for row in product_amounts if row[1] is not None} <= valid_amounts
    assert_rate((amount is None for _, amount in product_amounts), 0.06)
    orders = standardize_orders(generated_df)
    assert orders.filter(
        orders.order_date.isNull() | recognized_status("status_text").isNull()
    ).isEmpty()
