"""Best-effort parsing of dates that the supported formats cannot parse.

Each string is tokenized into an optional month name and its numbers. Each rule below builds a candidate
date from those tokens, and the first valid candidate is used. Cleaning never applies the inferred
dates; they are only suggestions for correcting the source data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidytill.functions.dates import FIRST_YEAR, LAST_YEAR, MONTH_NAMES

# Two-digit years below this are in the 2000s, the others in the 1900s.
CENTURY_PIVOT = 69

_CLOCK = r"(?<![\d:])\d{1,2}:\d{1,2}(?::\d{1,2}(?:[.,]\d+)?)?|(?<=\d)t\d{4}(?:\d\d)?|\b\d{1,2}(?=\s*[ap]\.?m\b)"
_TIME_OF_DAY = (
    rf"(?:{_CLOCK})\s*(?:[ap]\.?m\b\.?)?\s*(?:z\b|utc|gmt)?\s*(?:[+-]\d\d?(?::?\d\d)?)?"
)
# Common time zone abbreviations. Without a time component, a bare offset only matches at the end of the string.
_ZONE_NAMES = "utc|gmt|bst|ist|jst|msk|[cew]es?t|a?[cempw][sd]t"
_ZONE = (
    rf"(?<!\p{{L}})(?:{_ZONE_NAMES})(?!\p{{L}})\s*(?:[+-]\d\d?(?::?\d\d)?)?"
    r"|(?:\+|(?<=\s|\d{4}-\d\d-\d\d)-)[01]\d:?[0-5]\d\s*$"
)
_MONTH_WORD = r"(?<!\p{{L}})({}|sept)(?!\p{{L}})".format(
    "|".join(f"{name}|{name[:3]}" for name in MONTH_NAMES)
)


def _date_sql(year: str, month: str, day: str) -> str:
    century = f"IF({year} < '{CENTURY_PIVOT}', '20', '19')"
    full_year = (
        f"CASE length({year}) WHEN 4 THEN {year} WHEN 2 THEN {century} || {year} END"
    )
    return f"try_cast(concat({full_year}, '-', {month}, '-', {day}) AS DATE)"


def _ambiguous_date_sql(year: str, first: str, second: str) -> str:
    day_first = _date_sql(year, second, first)
    month_first = _date_sql(year, first, second)
    return f"coalesce(IF(day_first, {day_first}, NULL), {month_first}, {day_first})"


# Each rule is (name, SQL condition, candidate date SQL). `a`, `b` and `c` are the raw numeric tokens.
# `shape` lists the token lengths, prefixed with 'M' if the string contains a month name.
_RULES = (
    ("month_name", "shape RLIKE '^M [12] [24]$'", _date_sql("b", "month", "a")),
    ("month_name", "shape RLIKE '^M 4 [12]$'", _date_sql("a", "month", "b")),
    (
        "year_first",
        "shape RLIKE '^4 [12] [12]$'",
        f"coalesce({_date_sql('a', 'b', 'c')}, {_date_sql('a', 'c', 'b')})",
    ),
    ("year_last", "shape RLIKE '^[12] [12] 4$'", _ambiguous_date_sql("c", "a", "b")),
    (
        "two_digit_year",
        "shape RLIKE '^2 [12] [12]$' AND a > '31'",
        _date_sql("a", "b", "c"),
    ),
    (
        "two_digit_year",
        "shape RLIKE '^[12] [12] 2$'",
        _ambiguous_date_sql("c", "a", "b"),
    ),
    (
        "digits_only",
        "shape IN ('8', '12', '14')",
        _date_sql("left(a, 4)", "substr(a, 5, 2)", "substr(a, 7, 2)"),
    ),
    (
        "digits_only",
        "shape = '8'",
        _ambiguous_date_sql("right(a, 4)", "left(a, 2)", "substr(a, 3, 2)"),
    ),
    (
        "unix_time",
        "is_bare AND shape IN ('10', '13') AND a < '2'",
        "date_from_unix_date(int(bigint(left(a, 10)) DIV 86400))",
    ),
    (
        "spreadsheet_day",
        "is_bare AND shape = '5' AND a BETWEEN '3' AND '6'",
        "date_add(DATE '1899-12-30', int(a))",
    ),
    ("month_only", "shape = 'M 4'", _date_sql("a", "month", "'1'")),
    ("month_only", "is_bare AND shape RLIKE '^4 [12]$'", _date_sql("a", "b", "'1'")),
    ("month_only", "is_bare AND shape RLIKE '^[12] 4$'", _date_sql("b", "a", "'1'")),
    ("year_only", "is_bare AND shape = '4'", _date_sql("a", "'1'", "'1'")),
)


def _first_valid_date() -> Column:
    candidates = ", ".join(
        f"struct('{rule}' AS reading, IF({cond}, {sql}, NULL) AS day)"
        for rule, cond, sql in _RULES
    )
    return F.expr(
        f"get(filter(array({candidates}), p -> year(p.day) BETWEEN {FIRST_YEAR} AND {LAST_YEAR}), 0)"
    )


def guess_dates(
    df: DataFrame, text_column: str, slashes_day_first: Column
) -> DataFrame:
    """Add `guessed_date` and `reading`, which holds the matching rule name or the failure reason.

    Ambiguous dates are parsed day-first if dot-separated, or if slash-separated and `slashes_day_first`
    is true; otherwise month-first. Times and time zones are ignored, so the calendar date is never
    shifted. Month-only and year-only values resolve to the first day of the period. If no date can be
    inferred, `reading` is 'placeholder', 'impossible_day' or 'not_a_date'.
    """
    day_first = F.col(text_column).rlike(r"\d\. ?\d+\.") | (
        F.col(text_column).contains("/") & slashes_day_first
    )
    month_abbr = F.left(F.regexp_extract("rest", _MONTH_WORD, 1), F.lit(3))
    failure_reason = """CASE
        WHEN array_contains(numbers, '0000') OR array_contains(numbers, '9999') THEN 'placeholder'
        WHEN shape RLIKE '^[M124] [124] [124]$' THEN 'impossible_day'
        ELSE 'not_a_date'
    END"""
    text_without_time = F.regexp_replace(
        F.lower(text_column), f"{_ZONE}|{_TIME_OF_DAY}", " "
    )
    return (
        df.withColumns({"rest": text_without_time, "day_first": day_first})
        .withColumns(
            {
                "numbers": F.regexp_extract_all("rest", F.lit(r"(\d+)")),
                "month": F.nullif(
                    F.array_position(
                        F.lit([name[:3] for name in MONTH_NAMES]), month_abbr
                    ),
                    F.lit(0),
                ),
                "is_bare": ~F.col("rest").rlike(r"\p{L}"),
            }
        )
        .selectExpr(
            "*",
            "concat_ws(' ', nvl2(month, 'M', NULL), transform(numbers, n -> string(length(n)))) AS shape",
            *(f"get(numbers, {index}) AS {name}" for index, name in enumerate("abc")),
        )
        .withColumn("guess", _first_valid_date())
        .selectExpr(
            *df.columns,
            "guess.day AS guessed_date",
            f"coalesce(guess.reading, {failure_reason}) AS reading",
        )
    )
