"""Order status normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidytill.functions.builders import column_function
from tidytill.functions.text import fold_text

# Maps each canonical status to its lowercase aliases.
STATUS_ALIASES = {
    "completed": ("done", "complete", "completed"),
    "pending": ("pending",),
    "cancelled": ("canceled", "cancelled"),
    "refunded": ("refunded",),
}
DEFAULT_STATUS = "pending"


@column_function
def recognized_status(text: Column) -> Column:
    """Return the canonical status, ignoring case and surrounding whitespace, or null if unrecognized.

    The lookup also includes common capitalizations, so most rows match without string normalization.
    """
    entries = [
        F.lit(entry)
        for status, aliases in STATUS_ALIASES.items()
        for alias in aliases
        for variant in (alias, alias.title(), alias.upper())
        for entry in (variant, status)
    ]
    lookup = F.create_map(*entries)
    return F.coalesce(
        F.try_element_at(lookup, text), F.try_element_at(lookup, fold_text(text))
    )


@column_function
def normalize_status(text: Column, default: str = DEFAULT_STATUS) -> Column:
    """Return the canonical status, or `default` for null or unrecognized values."""
    return F.coalesce(recognized_status(text), F.lit(default))
