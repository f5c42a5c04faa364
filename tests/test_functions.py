"""Unit tests for column functions. All email addresses, names and malformed strings are synthetic."""

import csv
import random
import re
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import evaluate, create_df
from tidytill.cleaning.free_text_dates import guess_dates
from tidytill.functions import csv_text, dates, emails, money, names, status, text

SIGNUP_FORMATS = (
    *(
        "%Y-%m-%d",
        "%d-%b-%Y",
        "%m/%d/%Y",
        "%d/%m/%Y",
        "%m-%d-%Y",
        "%d-%m-%Y",
        "%Y/%m/%d",
        "%Y%m%d",
    ),
    *("%b %d, %Y", "%B %d, %Y", "%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S"),
)
ORDER_FORMATS = ("%Y-%m-%d", "%d/%m/%Y", "%m-%d-%Y", *SIGNUP_FORMATS)


def assert_maps(spark, function, expected: dict, data_type: str = "string") -> None:
    assert (
        dict(zip(expected, evaluate(spark, function, expected, data_type))) == expected
    )


def try_formats(date_str: str, formats: tuple[str, ...]) -> datetime | None:
    date_str = date_str.strip()
    for pattern in formats:
        try:
            parsed = datetime.strptime(date_str, pattern)
        except ValueError:
            continue
        if dates.FIRST_YEAR <= parsed.year <= dates.LAST_YEAR and (
            pattern != "%Y%m%d" or len(date_str) == 8
        ):
            return parsed
    return None


@pytest.fixture(scope="module")
def nearly_dates() -> list[str]:
    choice = random.Random(3).choice
    years = [
        "2023",
        "2024",
        "2000",
        "2100",
        "1900",
        "1677",
        "1678",
        "2261",
        "2262",
        "24",
        "0000",
        "20245",
    ]
    numbers = [
        "0",
        "00",
        "1",
        "01",
        "2",
        "02",
        "04",
        "9",
        "12",
        "13",
        "28",
        "29",
        "30",
        "31",
        "32",
        "001",
    ]
    months = ["Feb", "FEB", "apr", "May", "September", "Sept", "february", "Foo"]
    times = ["0", "00", "7", "23", "24", "59", "62"]
    fields = {
        "Y": years,
        "m": numbers,
        "d": numbers,
        "b": months,
        "B": months,
        "H": times,
        "M": times,
        "S": times,
    }
    padding = ["", "", "", "", " ", "\t", "\N{EM SPACE}", "x"]
    return [
        choice(padding)
        + re.sub("%(.)", lambda m: choice(fields[m[1]]), choice(ORDER_FORMATS))
        + choice(padding)
        for _ in range(12_000)
    ]


def test_parse_order_date_matches_strptime(spark, nearly_dates):
    parsed = {
        date_str: try_formats(date_str, ORDER_FORMATS) for date_str in nearly_dates
    }
    assert sum(map(bool, parsed.values())) > 1_000
    assert_maps(
        spark,
        dates.parse_order_date,
        {key: dt and dt.date() for key, dt in parsed.items()},
    )


def test_parse_signup_time_matches_strptime(spark, nearly_dates):
    assert_maps(
        spark,
        dates.parse_signup_time,
        {key: try_formats(key, SIGNUP_FORMATS) for key in nearly_dates},
    )


def test_parse_order_date_validates_every_character_of_zero_padded_dates(spark):
    date_strings = {
        padded[:index] + char + padded[index + 1 :]
        for padded in ("2024-11-12", "12/11/2024", "11-12-2024")
        for index in range(len(padded))
        for char in "09T+-/.x\x01\x7fé"
    }
    parsed = {
        date_str: try_formats(date_str, ORDER_FORMATS) for date_str in date_strings
    }
    expected = {date_str: dt and dt.date() for date_str, dt in parsed.items()}
    assert_maps(
        spark,
        dates.parse_order_date,
        expected | {"1 /11/2024": None, "11-1 -2024": None, "2024-11- 1": None},
    )


def test_ambiguous_order_date_is_resolved_by_separator(spark):
    date_strings = [
        "05/03/2023",
        "05-03-2023",
        "05/15/2024",
        "2024-05-15",
        "invalid-date",
        None,
    ]
    expected_dates = [
        date(2023, 3, 5),
        date(2023, 5, 3),
        date(2024, 5, 15),
        date(2024, 5, 15),
        None,
        None,
    ]
    expected_formats = [
        "day_first",
        "month_first",
        "fallback",
        "iso",
        "unreadable",
        "unreadable",
    ]
    assert evaluate(spark, dates.parse_order_date, date_strings) == expected_dates
    assert evaluate(spark, dates.order_date_form, date_strings) == expected_formats


def test_parses_date_skipped_by_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Apia"})
    assert_maps(
        spark,
        dates.parse_order_date,
        dict.fromkeys(["30-Dec-2011", "30/12/2011"], date(2011, 12, 30)),
    )


def test_utc_day_ignores_session_time_zone(spark):
    timestamps = [
        datetime(*parts, 23, 59, 59, 999_999, timezone.utc)
        for parts in [(2026, 1, 31), (1969, 12, 31)]
    ]
    assert_maps(
        spark,
        dates.utc_day,
        {timestamp: timestamp.date() for timestamp in timestamps},
        "timestamp",
    )


def test_parses_free_text_dates(spark):
    day = date(2023, 3, 5)
    expected = {
        "Sunday, 5th of March 2023": (day, "month_name"),
        "Sun Mar  5 14:02:11 UTC 2023": (day, "month_name"),
        "Sun, 05 Mar 2023 23:30:00 -0800": (day, "month_name"),
        "05MAR23": (day, "month_name"),
        "2023 mar. 5 at 5 pm": (day, "month_name"),
        "Sept 5, '23": (date(2023, 9, 5), "month_name"),
        "2023-03-05T23:30:00.123+05:30": (day, "year_first"),
        "2023.03.05 9:15": (day, "year_first"),
        "2023年3月5日": (day, "year_first"),
        "2023-25-03": (date(2023, 3, 25), "year_first"),
        "5.3.2023": (day, "year_last"),
        "05/03/23": (day, "two_digit_year"),
        "03-05-23": (day, "two_digit_year"),
        "25-03-99": (date(1999, 3, 25), "two_digit_year"),
        "99-03-05": (date(1999, 3, 5), "two_digit_year"),
        "20230305T101500Z": (day, "digits_only"),
        "03052023": (day, "digits_only"),
        "1678017600": (day, "unix_time"),
        "1678017600000": (day, "unix_time"),
        "44990": (day, "spreadsheet_day"),
        "March 2023": (date(2023, 3, 1), "month_only"),
        "2023-03": (date(2023, 3, 1), "month_only"),
        "2023": (date(2023, 1, 1), "year_only"),
        "31/02/2024": (None, "impossible_day"),
        "30 February 24": (None, "impossible_day"),
        "9999-12-31": (None, "placeholder"),
        "0000-00-00": (None, "placeholder"),
        "market stall 2023": (None, "not_a_date"),
        "1" * 40: (None, "not_a_date"),
        " ": (None, "not_a_date"),
    }
    parsed_df = guess_dates(
        create_df(spark, [(key,) for key in expected], "spelling string"),
        "spelling",
        F.lit(True),
    )
    assert {
        date_str: tuple(result) for date_str, *result in parsed_df.collect()
    } == expected


def test_strip_text_matches_python_for_all_whitespace(spark):
    padded = [f"{space}a b{space}" for space in text.WHITESPACE] + [
        "",
        " ",
        "é ",
        "~",
        "~ ",
        "a\N{ZERO WIDTH SPACE}",
    ]
    assert_maps(spark, text.strip_text, {value: value.strip() for value in padded})


def test_whitespace_regex_matches_python_isspace(spark):
    characters = [chr(code) for code in range(1, 0x3100)]
    assert_maps(
        spark,
        lambda name: F.col(name).rlike(text.WHITESPACE_CLASS),
        {c: c.isspace() for c in characters},
    )


def test_only_exact_missing_tokens_become_null(spark):
    assert_maps(
        spark,
        text.text_or_null,
        dict.fromkeys(text.MISSING_TOKENS) | {" NA": " NA", "na": "na", " ": " "},
    )


def test_parse_number_accepts_only_plain_finite_numbers(spark):
    invalid = dict.fromkeys(
        [
            "$12.50",
            "12,50",
            "free",
            "1e999",
            "Infinity",
            "12d",
            "0x10",
            ".",
            "１２",
            None,
        ]
    )
    assert_maps(
        spark,
        text.parse_number,
        {" 12.5\t": 12.5, "-.5": -0.5, "+5.": 5.0, "1.5E2": 150.0} | invalid,
    )


def test_email_validation(spark):
    expected = {
        **dict.fromkeys(
            ["user@post.example", "first.last@office.example", "a b@c.d", "a@b.."],
            "valid",
        ),
        **dict.fromkeys(["user@example", "a@.c", "a@b.", "a@"], "bad_domain"),
        **{
            "userpost.example": "no_at",
            "": "no_at",
            "a@@b.c": "many_at",
            "@b.c": "no_local",
            None: "missing",
        },
    }
    assert_maps(spark, emails.email_verdict, expected)
    assert_maps(
        spark,
        emails.validate_email,
        {email: result == "valid" for email, result in expected.items()},
    )


def test_unknown_statuses_default_to_pending(spark):
    expected = {
        " dOnE\t": "completed",
        "Complete": "completed",
        "CANCELED": "cancelled",
        "Refunded": "refunded",
    }
    defaulted = dict.fromkeys(["shipped", "not completed", "", None], "pending")
    assert_maps(spark, status.normalize_status, expected | defaulted)


def test_round_money_rounds_scaled_double_half_to_even(spark):
    expected = {0.125: 0.12, 1.005: 1.0, 1.015: 1.01, 15.125: 15.12, 45.375: 45.38}
    assert_maps(spark, money.round_money, expected, "double")


def test_money_sums_are_exact(spark):
    rng = random.Random(5)
    amounts = [
        Decimal(rng.randrange(-(10**9), 10**10)) / 10 ** rng.choice([3, 8])
        for _ in range(3_000)
    ]
    amounts += [Decimal("1e9"), Decimal("-4e15"), Decimal("0.00000001")]
    df = create_df(
        spark,
        [(float(amount), 3) for amount in amounts] + [(None, 1)],
        "amount double, copies int",
    )
    totals_df = df.agg(
        money.money_sum(),
        money.money_sum(times="copies"),
        money.money_sum(where="amount IS NULL"),
    )
    assert {data_type for _, data_type in totals_df.dtypes} == {money.MONEY_TYPE}
    assert tuple(totals_df.first()) == (sum(amounts), 3 * sum(amounts), 0)


@pytest.mark.parametrize(
    "figures",
    [
        ["1000000000.01"] * 20_000,
        ["1e15", "1000000000.01", "-1e15"],
        ["-123456789012.345", "1e22", "0.1"],
    ],
)
def test_large_money_sums_are_exact_order_independent_and_reversible(spark, figures):
    for amounts in (figures, figures[1:] + figures[:1]):
        signed_rows = [(float(amount), sign) for sign in (1, -1) for amount in amounts]
        df = create_df(spark, signed_rows, "amount double, sign int")
        totals_df = df.agg(
            money.money_sum(where="sign > 0"), money.money_sum(times="sign")
        )
        assert tuple(totals_df.first()) == (sum(map(Decimal, figures)), 0)


def test_split_fields_matches_strict_csv_reader(spark):
    def parse_strict(line: str) -> list[str] | None:
        try:
            return next(csv.reader([line], strict=True))
        except csv.Error:
            return None

    rng = random.Random(7)
    lines = [
        "".join(rng.choices('aé ,,""\\', k=rng.randint(1, 9))) for _ in range(4_000)
    ]
    lines += ['"' + 'x""' * 20_000 + '"', '"",' * 20_000]
    expected = {line: parse_strict(line) for line in lines}
    assert_maps(
        spark,
        lambda name: F.transform(csv_text.split_fields(name), csv_text.unquote),
        expected,
    )


def test_name_keys_ignore_order_case_accents_and_annotations(spark):
    variants = [
        "Zoë Ash",
        "ASH, ZOE",
        'Zoe "Zed"\nAsh',
        "Zoe  Ash (call first, weekdays only)",
    ]
    assert set(evaluate(spark, names.name_in_order, variants)) == {"zoeash"}
    assert set(evaluate(spark, names.name_sorted, [*variants, "Ash Zoe"])) == {"ashzoe"}
