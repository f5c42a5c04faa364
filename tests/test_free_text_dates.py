"""Tests for the free-text date inference job, using exports with synthetic dates in non-standard formats."""

from datetime import date, timedelta

from tests.support import assert_rows, write_dataset
from tidytill.cleaning.jobs import guess_free_text_dates

FREE_TEXT_FORMATS = (
    "%m-%d-%y",
    "%d.%m.%Y",
    "%A, %d %B %Y",
    "%a %b %d 09:30:00 GMT %Y",
    "%Y-%m-%dT23:15:00.250+02:00",
    "ordered %d%b%y at 5pm",
    "%Y%m%d101500",
    "%Y-%m-%d+0200",
    "%Y-%m-%d-0500",
    "%a %d %b %Y GMT+2",
    "%Y-%m-%d 10:00 CET+1",
)


def test_parses_free_text_signup_and_order_dates(spark, tmp_path):
    days = [date(2023, 3, 5) + timedelta(offset) for offset in range(0, 1_000, 13)]
    unparseable_dates = {"3 мая 2023": None, "3 maggio 2023": None, "soon": None}
    signup_dates = {
        day.strftime(fmt): day
        for day in days
        for fmt in (*FREE_TEXT_FORMATS, "%m/%d/%y")
    } | unparseable_dates
    order_dates = {
        day.strftime(fmt): day
        for day in days
        for fmt in (*FREE_TEXT_FORMATS, "%d/%m/%y")
    } | unparseable_dates
    tables = {
        "raw_customers": [
            ("C1", "Ann", None, None, text) for text in [*signup_dates, "2023-03-05"]
        ],
        "raw_orders": [
            ("O1", "C1", "Mug", 4.0, text, "done") for text in [*order_dates, None]
        ]
        * 2,
    }
    result_df = guess_free_text_dates(spark, write_dataset(tmp_path, tables))
    expected = [("customers", text, 1, day) for text, day in signup_dates.items()]
    expected += [("orders", text, 2, day) for text, day in order_dates.items()]
    assert_rows(result_df.drop("reading"), expected)
