"""String column functions for missing values, whitespace and number parsing."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidytill.functions.builders import column_function

# Placeholders that spreadsheets and DataFrame libraries write for missing values.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# All Unicode whitespace characters. Spark's `trim` only removes the ASCII space.
WHITESPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)
WHITESPACE_CLASS = r"[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

_NUMBER_PATTERN = rf"^{WHITESPACE_CLASS}*+([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?){WHITESPACE_CLASS}*+\z"


@column_function
def text_or_null(text: Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Replace exact matches of `tokens` with null. A length check skips the lookup for most values."""
    max_token_bytes = max((len(token.encode()) for token in tokens), default=0)
    return F.when((F.octet_length(text) > max_token_bytes) | ~text.isin(*tokens), text)


@column_function
def finite_or_null(number: Column) -> Column:
    """Replace infinities and NaN (which Spark orders above infinity) with null."""
    return F.when(F.abs(number) < math.inf, number)


@column_function
def strip_text(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace.

    Trimming by a character set is slow, so it is skipped for text that starts and ends with printable ASCII.
    """
    is_trimmed = text.between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITESPACE)))


@column_function
def strip_to_null(text: Column) -> Column:
    """Return the stripped text, or null if it is blank."""
    return F.nullif(strip_text(text), F.lit(""))


@column_function
def fill_blank(text: Column, default: str) -> Column:
    """Return the stripped text, or `default` if it is null or blank."""
    return F.coalesce(strip_to_null(text), F.lit(default))


@column_function
def fold_text(text: Column) -> Column:
    """Strip and lowercase the text for comparisons that ignore case and surrounding whitespace."""
    return F.lower(strip_text(text))


@column_function
def has_content(text: Column) -> Column:
    """Return whether the text is neither null nor blank."""
    return text.isNotNull() & (strip_text(text) != "")


@column_function
def contains_text(text: Column, search: str) -> Column:
    """Return whether the text is non-empty and contains the literal `search`, ignoring case. Never null."""
    return (
        text.isNotNull() & (text != "") & F.lower(text).contains(F.lower(F.lit(search)))
    )


@column_function
def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, or return null. A plain cast would also accept '12d', '0x1p3' and 'inf'."""
    number = F.regexp_extract(text, _NUMBER_PATTERN, 1).try_cast("double")
    return F.nullif(F.nullif(number, F.lit(math.inf)), F.lit(-math.inf))
