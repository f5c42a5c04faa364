"""Tests for fuzzy matching. All customer names and email addresses are synthetic."""

import random
import string
from collections import Counter, defaultdict
from itertools import product

import pytest

from tests.support import (
    assert_rows,
    edit_distance,
    collect_sorted_rows,
    select,
    write_dataset,
)
from tidytill.matching import jobs


@pytest.mark.parametrize("shop", ["small_shop", "awkward_shop"])
def test_product_suggestions_match_brute_force(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    catalog_query = "SELECT product_id, product_name FROM catalog_rows WHERE product_name IS NOT NULL"
    catalog = select(data_dir, "catalog_rows", catalog_query)
    unmatched_query = """SELECT product, count(*) FROM clean_orders ANTI JOIN catalog_rows ON product = product_name
        WHERE product IS NOT NULL GROUP BY product"""
    normalized_catalog = [
        (row, row[1].strip().lower(), set(row[1].strip().lower())) for row in catalog
    ]
    expected = []
    for product, count in select(
        data_dir, "clean_orders, catalog_rows", unmatched_query
    ):
        text = product.strip().lower()
        # Two edits change at most four distinct characters, so this prefilter skips most expensive comparisons.
        candidates = [
            (row, name)
            for row, name, chars in normalized_catalog
            if len(chars ^ set(text)) <= 4
        ]
        distances = [(edit_distance(text, name), *row) for row, name in candidates]
        distance, *best_match = min(
            (entry for entry in distances if entry[0] <= 2), default=(None, None, None)
        )
        expected.append((product, count, *best_match, distance))
    assert_rows(jobs.match_unknown_products(spark, data_dir), expected)


def test_links_similar_customers(spark, tmp_path):
    people = {
        "ada": [
            ("A1", "Ada Lindqvist", "ada.l77@post.example"),
            ("A2", "LINDQVIST, ADA", "ada_l77@post.example"),
            ("A3", "Ada Lindqvst", "ada.l77post.example"),
            ("A4", 'Adà "Addy" Lindqvist', "ada.l77+shop@inbox.example"),
            ("A5", "Lindqvist Ada", "ada.l77@psot.example"),
            ("A6", "Ada Lindqvist", "adda.l77@post.example"),
        ],
        "bo, who changed address": [
            ("B1", "Bo Tran", "botran@old.example"),
            ("B2", "Bo Tran", "botran@@old"),
            ("B2", "Bo Tran", "skipper@new.example"),
            ("B3", "Bo Tarn", "skipper@new.example"),
        ],
    }
    non_matches = [
        ("namesake", "Ada Lindqvist", "ada.l78@post.example"),
        ("same household", "Per Lindqvist", "ada.l77@post.example"),
        ("common name 1", "Jo Smith", "jo.smith@post.example"),
        ("common name 2", "Jo Smith", "jo.smith@inbox.example"),
        ("no email 1", "Kim Lee", None),
        ("no email 2", "Kim Lee", "?"),
        ("no email 3", "Kim Lee", "?"),
        ("no name", None, "ada.l77@post.example"),
        (None, "Ada Lindqvist", "ada.l77@post.example"),
        *(
            (f"walk-in {n}", f"Guest {chr(97 + n % 26) * 3}", "none@shop.invalid")
            for n in range(52)
        ),
    ]
    rows = [
        (*record, "North", "2024-01-01")
        for records in (*people.values(), non_matches)
        for record in records
    ]
    linked_df = jobs.link_similar_customers(
        spark, write_dataset(tmp_path, {"raw_customers": rows * 2})
    )
    groups = [{record[0] for record in records} for records in people.values()]
    expected = [
        (member, min(group), len(group)) for group in groups for member in group
    ]
    assert_rows(linked_df.select("customer_id", "person_id", "num_ids"), expected)
    evidence = dict(linked_df.select("customer_id", "evidence").collect())
    assert [evidence[key] for key in ("A2", "A4", "A6")] == [
        "same_address",
        "same_mailbox",
        "mistyped_address",
    ]


def test_links_shop_customers_with_identical_name_and_email(spark, medium_shop):
    person_ids = dict(
        collect_sorted_rows(
            jobs.link_similar_customers(spark, medium_shop).select(
                "customer_id", "person_id"
            )
        )
    )
    query = """SELECT DISTINCT email, name, customer_id FROM customer_records
        WHERE message_id IS NULL AND is_valid_email AND name IS NOT NULL AND customer_id IS NOT NULL"""
    records = select(medium_shop, "customer_records", query)
    email_counts = Counter(email for email, _, _ in records)
    ids_by_match_key = defaultdict(list)
    for email, name, customer_id in records:
        if email_counts[email] < 10:
            ids_by_match_key[email, name].append(customer_id)
    exact_matches = [ids for ids in ids_by_match_key.values() if len(ids) > 1]
    assert exact_matches and all(
        len({person_ids[member] for member in ids}) == 1 for ids in exact_matches
    )


def test_links_duplicates_with_common_local_part_or_very_long_name(spark, tmp_path):
    long_name = "".join(random.Random(0).choices(string.ascii_lowercase, k=50_000))
    names = ["".join(letters) for letters in product("bcdfghklmnprs", repeat=3)]
    people = [
        ("A1", "Ada Lindqvist", "info@lindqvist.example"),
        ("A2", "Ada Lindqvist", "info@lindqvist.example"),
        ("namesake", "Ada Lindqvist", "info@elsewhere.example"),
        ("B1", long_name + "a", "b7@post.example"),
        ("B2", long_name + "b", "b7@post.example"),
        ("differs at the end", long_name + "xyz", "b7@post.example"),
        *((name, name, f"info@{name}.example") for name in names),
    ]
    data_dir = write_dataset(
        tmp_path,
        {"raw_customers": [(*person, "North", "2024-01-01") for person in people]},
    )
    linked_df = jobs.link_similar_customers(spark, data_dir).select(
        "customer_id", "person_id"
    )
    assert_rows(linked_df, [("A1", "A1"), ("A2", "A1"), ("B1", "B1"), ("B2", "B1")])
