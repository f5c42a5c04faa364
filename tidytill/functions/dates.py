"""Date parsing for mixed formats.

Trying formats one by one makes Spark throw and catch an exception for every failed parse. Instead, a
regular expression detects the format and rewrites the value as year-month-day for a single cast,
which also rejects invalid calendar dates.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidytill.functions.builders import column_function
from tidytill.functions.text import WHITESPACE_CLASS

FIRST_YEAR, LAST_YEAR = 1678, 2261
MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

# Supported formats, in order of precedence. 05/03/2023 parses as 3 May for signups and 5 March for orders.
SIGNUP_DATE_FORMATS = (
    "{Y}-{M}-{D}",
    "{M}/{D}/{Y}",
    "{D}/{M}/{Y}",
    "{M}-{D}-{Y}",
    "{D}-{M}-{Y}",
    "{Y}/{M}/{D}",
    "{Y}{MM}{DD}",
    "{Y}-{M}-{D}[ T]{Time}",
)
ORDER_DATE_FORMATS = {
    "iso": "{Y}-{M}-{D}",
    "day_first": "{D}/{M}/{Y}",
    "month_first": "{M}-{D}-{Y}",
}
NAMED_MONTH_FORMATS = ("{D}-{Mon}-{Y}", "{Mon} {D}, {Y}", "{Month} {D}, {Y}")

# The common zero-padded variants of the order date formats, used for the fast path.
_ZERO_PADDED_PATTERNS = {
    "iso": r"20\d\d-(?:0\d|1[0-2])-\d\d",
    "day_first": r"\d\d/(?:0\d|1[0-2])/20\d\d",
    "month_first": r"(?:0\d|1[0-2])-\d\d-20\d\d",
}

# Each pattern has one capture group; the key's first letter identifies it as the year, month, day or time.
# Years outside FIRST_YEAR to LAST_YEAR are treated as placeholders (such as 9999) and do not match.
_FIELD_PATTERNS = {
    "Y": r"(2[01]\d\d|1[7-9]\d\d|16[89]\d|167[89]|22[0-5]\d|226[01])",
    "M": r"(0?[1-9]|1[0-2])",
    "MM": r"(0[1-9]|1[0-2])",
    "Mon": f"((?i:{'|'.join(name[:3] for name in MONTH_NAMES)}))",
    "Month": f"(?=(...))(?i:{'|'.join(MONTH_NAMES)})",
    "D": r"(0?[1-9]|[12]\d|3[01])",
    "DD": r"(0[1-9]|[12]\d|3[01])",
    "Time": r"((?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d)",
}


def _pattern(*formats: str) -> str:
    alternatives = "|".join(fmt.format(**_FIELD_PATTERNS) for fmt in formats)
    return rf"^{WHITESPACE_CLASS}*+(?:{alternatives}){WHITESPACE_CLASS}*+\z"


def _normalize_date_text(text: Column, *formats: str) -> Column:
    """Rewrite `text` as 'year-month-day time' using the first matching format, or return null.

    Capture groups of unmatched formats are empty, so one replacement string works for all formats.
    """
    field_codes = re.findall(r"\{(\w)", "".join(formats))
    year, month, day, time = (
        "".join(
            f"${group}" for group, code in enumerate(field_codes, 1) if code == part
        )
        for part in "YMDT"
    )
    pattern = _pattern(*formats)
    return F.when(
        text.rlike(pattern),
        F.regexp_replace(text, pattern, f"{year}-{month}-{day} {time}".strip()),
    )


def _parse_named_month_date(text: Column) -> Column:
    # Parse as midnight UTC, because the date may not exist in the session time zone.
    utc_text = F.concat(_normalize_date_text(text, *NAMED_MONTH_FORMATS), F.lit("Z"))
    return utc_day(F.try_to_timestamp(utc_text, F.lit("yyyy-MMM-dX")))


def _parse_padded_order_date(text: Column) -> Column:
    """Parse a zero-padded order date in the years 2000-2099, or return null.

    This fast path covers about 90% of order dates, and fixed-position substrings halve their parsing cost.
    """
    year = text.substr(7, 4)
    iso_text = (
        F.when(
            text.contains("/"),
            F.concat_ws("-", year, text.substr(4, 2), text.substr(1, 2)),
        )
        .when(text.startswith("20"), text)
        .otherwise(F.concat_ws("-", year, text.substr(1, 5)))
    )
    return F.when(
        text.rlike(rf"^(?:{'|'.join(_ZERO_PADDED_PATTERNS.values())})\z"), iso_text
    ).try_cast("date")


@column_function
def parse_signup_time(text: Column) -> Column:
    """Parse a signup string as `timestamp_ntz` (midnight if it has no time), or return null."""
    numeric = F.when(text.rlike(rf"^{_ZERO_PADDED_PATTERNS['iso']}\z"), text).otherwise(
        _normalize_date_text(text, *SIGNUP_DATE_FORMATS)
    )
    return F.coalesce(
        numeric.try_cast("timestamp_ntz"),
        _parse_named_month_date(text).cast("timestamp_ntz"),
    )


@column_function
def parse_order_date(text: Column) -> Column:
    """Parse an order date using the order formats, then the signup formats. Return null if unparseable."""
    numeric = _normalize_date_text(
        text, *dict.fromkeys((*ORDER_DATE_FORMATS.values(), *SIGNUP_DATE_FORMATS))
    )
    return F.coalesce(
        _parse_padded_order_date(text),
        numeric.try_cast("date"),
        _parse_named_month_date(text),
    )


@column_function
def order_date_form(text: Column) -> Column:
    """Return an order date's format label: a key of `ORDER_DATE_FORMATS`, 'fallback' or 'unreadable'."""
    label = F.when(parse_order_date(text).isNull(), "unreadable")
    for name, fmt in ORDER_DATE_FORMATS.items():
        label = label.when(text.rlike(_pattern(fmt)), name)
    return label.otherwise("fallback")


@column_function
def reads_both_ways(text: Column) -> Column:
    """Check for ambiguous day/month order, where both numbers before the year are valid months."""
    return text.rlike(_pattern("{M}/{M}/{Y}", "{M}-{M}-{Y}"))


@column_function
def year_month(day: Column) -> Column:
    """Format a date as 'YYYY-MM'. Unlike `date_format`, this avoids a time-zone-dependent timestamp cast."""
    return F.concat(
        F.year(day).cast("string"),
        F.lit("-"),
        F.lpad(F.month(day).cast("string"), 2, "0"),
    )


@column_function
def month_start(day: Column) -> Column:
    """Return the first day of the month."""
    return F.trunc(day, "month")


@column_function
def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86_400).cast("int"))
