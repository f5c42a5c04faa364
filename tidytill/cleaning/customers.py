"""Customer cleaning: standardize all records, then deduplicate to the latest record per customer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidytill.functions.dates import parse_signup_time
from tidytill.functions.emails import normalize_email, validate_email
from tidytill.functions.text import fill_blank, strip_to_null
from tidytill.operators.rows import first_per_key, missing_to_null
from tidytill.schemas import CLEAN_CUSTOMERS

UNKNOWN_REGION = "Unknown"

# Fields needed to deduplicate a record against later arrivals, including the full signup timestamp.
RECORD_SCHEMA = "customer_id string, name string, email string, region string, signup_at timestamp_ntz"
RECORD_COLUMNS = ("customer_id", "name", "email", "region", "signup_at")

UNPARSEABLE_SIGNUP = "date_text IS NOT NULL AND signup_at IS NULL"


def standardize_customers(raw_df: DataFrame) -> DataFrame:
    """Normalize the string columns and parse `signup_at`, keeping all rows.

    The original signup string is preserved in `date_text`. Additional columns pass through.
    """
    return (
        missing_to_null(raw_df)
        .withColumnRenamed("signup_date", "date_text")
        .withColumns(
            {
                "name": strip_to_null("name"),
                "email": normalize_email("email"),
                "region": fill_blank("region", UNKNOWN_REGION),
                "signup_at": parse_signup_time("date_text"),
            }
        )
    )


def dedup_sort_keys() -> list[Column]:
    """Return ascending sort keys that rank the record with the latest signup first.

    Ties are broken by name, email and region in ascending order. Nulls sort last.
    """
    signup_desc = (
        "timestampdiff(SECOND, signup_at, TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    )
    keys = (
        "signup_at IS NULL",
        signup_desc,
        "name IS NULL",
        "name",
        "email IS NULL",
        "email",
        "region",
    )
    return [F.expr(key) for key in keys]


def dedup_latest(records: DataFrame) -> DataFrame:
    """Return the latest record for each customer, without merging fields. Null ids count as one customer."""
    return first_per_key(records, ["customer_id"], dedup_sort_keys())


def as_clean_customers(records: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Project records to the clean customer schema, followed by any `extra_columns`."""
    derived_columns = {
        "signup_date": F.expr("CAST(signup_at AS DATE)"),
        "is_valid_email": validate_email("email"),
    }
    return records.withColumns(derived_columns).select(
        *CLEAN_CUSTOMERS.names, *extra_columns
    )


def clean_customers(raw_df: DataFrame) -> DataFrame:
    """Return one standardized row per customer. Invalid emails are flagged, not dropped."""
    return as_clean_customers(dedup_latest(standardize_customers(raw_df)))


def merge_records(records: DataFrame) -> DataFrame:
    """Merge records into one row per customer id, taking the latest usable value of each field.

    Valid emails take precedence over invalid ones, and known regions over `UNKNOWN_REGION`.
    """

    def get_latest(column: str, is_usable: Column) -> Column:
        return F.min_by(column, F.when(is_usable, F.col("precedence")))

    email = F.coalesce(
        get_latest("email", validate_email("email")),
        get_latest("email", F.col("email").isNotNull()),
    )
    return (
        records.filter("customer_id IS NOT NULL")
        .withColumn("precedence", F.struct(*dedup_sort_keys()))
        .groupBy("customer_id")
        .agg(
            get_latest("name", F.col("name").isNotNull()).alias("name"),
            email.alias("email"),
            F.coalesce(
                get_latest("region", F.col("region") != UNKNOWN_REGION),
                F.lit(UNKNOWN_REGION),
            ).alias("region"),
            F.bool_or(validate_email("email")).alias("is_valid_email"),
            F.expr("CAST(min(signup_at) AS DATE) AS first_signup"),
            F.expr("CAST(max(signup_at) AS DATE) AS last_signup"),
            F.expr("count(*) AS num_records"),
        )
    )
