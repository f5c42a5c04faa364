"""Matching keys that normalize different spellings of a person's name."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidytill.functions.builders import column_function

_ACCENT_FOLDING_MAP = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xC0, 0x180))
    if letter.islower() and len(unicodedata.normalize("NFD", letter)) > 1
}

# Matches a parenthesized note or a quoted nickname.
_ANNOTATION_PATTERN = r'\([^)]*+\)?|"[^"]*+"'


def _strip_annotations_and_accents(name: Column) -> Column:
    without_annotations = F.regexp_replace(F.lower(name), _ANNOTATION_PATTERN, " ")
    return F.translate(
        without_annotations,
        "".join(_ACCENT_FOLDING_MAP),
        "".join(_ACCENT_FOLDING_MAP.values()),
    )


@column_function
def name_in_order(name: Column) -> Column:
    """Return a lowercase, unaccented, letters-only key, reordering 'Family, Given' to put the given name first."""
    return F.regexp_replace(
        F.regexp_replace(
            _strip_annotations_and_accents(name), r"(?s)^([^,]*+),(.*)", "$2$1"
        ),
        r"\P{L}",
        "",
    )


@column_function
def name_sorted(name: Column) -> Column:
    """Return a lowercase, unaccented, letters-only key with the words sorted alphabetically."""
    return F.array_join(
        F.sort_array(F.split(_strip_annotations_and_accents(name), r"\P{L}+")), ""
    )
