"""Email normalization and validation. Validation is deliberately lenient and only flags invalid addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidytill.functions.builders import column_function
from tidytill.functions.text import strip_to_null

# A valid address has exactly one '@', a non-empty local part and a dot inside the domain.
EMAIL_PATTERN = r"^[^@]+@[^@]+\.[^@]+$"


@column_function
def normalize_email(text: Column) -> Column:
    """Trim and lowercase an address, or return null if it is blank."""
    return F.lower(strip_to_null(text))


@column_function
def validate_email(email: Column) -> Column:
    """Check whether a normalized address has a valid format. Never returns null."""
    return F.coalesce(email.rlike(EMAIL_PATTERN), F.lit(False))


@column_function
def email_domain(email: Column) -> Column:
    """Return the domain if the address has exactly one '@', otherwise null."""
    return F.when(
        F.regexp_count(email, F.lit("@")) == 1, F.substring_index(email, "@", -1)
    )


@column_function
def email_verdict(email: Column) -> Column:
    """Return 'valid' or the first validation failure for a normalized address."""
    return (
        F.when(validate_email(email), "valid")
        .when(email.isNull(), "missing")
        .when(~email.contains("@"), "no_at")
        .when(email_domain(email).isNull(), "many_at")
        .when(email.startswith("@"), "no_local")
        .otherwise("bad_domain")
    )


@column_function
def address_key(email: Column) -> Column:
    """Build an alphanumeric match key without the '+tag' or top-level domain. Tolerates a missing or doubled '@'."""
    return F.regexp_replace(email, r"\+[^@]*+(?=@)|\.\p{L}++\z|[^\p{L}\p{N}]", "")


@column_function
def mailbox_key(email: Column) -> Column:
    """Build an alphanumeric match key from the local part, without its '+tag'. Return null if there is no '@'."""
    return F.when(
        email.contains("@"), F.regexp_replace(email, r"(?s)[+@].*|[^\p{L}\p{N}]", "")
    )
