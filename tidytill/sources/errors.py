"""The exception raised by all readers for invalid input."""

from collections.abc import Sequence


class InputError(ValueError):
    """Raised when an input is missing, empty or incomplete. The message identifies the input."""


def require_columns(
    path: str, actual_columns: Sequence[str], required_columns: Sequence[str]
) -> None:
    """Raise `InputError` if the input at `path` lacks a required column, which would otherwise be read as all null."""
    missing_columns = [name for name in required_columns if name not in actual_columns]
    if missing_columns:
        raise InputError(f"{path} lacks the column(s) {', '.join(missing_columns)}")
