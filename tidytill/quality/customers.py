"""Audits of customer records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidytill.cleaning.customers import UNKNOWN_REGION, as_clean_customers, dedup_latest
from tidytill.functions.emails import email_domain, email_verdict, validate_email
from tidytill.operators.rows import find_duplicates_by_key


def email_domain_quality(customers_df: DataFrame) -> DataFrame:
    """Count clean customers by email domain and validation result."""
    grouped = customers_df.groupBy(
        email_domain("email").alias("email_domain"),
        email_verdict("email").alias("verdict"),
    )
    return grouped.agg(F.expr("count(*) AS num_customers"))


def duplicate_customers(standardized_df: DataFrame) -> DataFrame:
    """Count conflicting values for each duplicated customer id, and flag data lost in deduplication."""
    duplicates_df = find_duplicates_by_key(standardized_df, "customer_id")
    conflicts_df = duplicates_df.groupBy("customer_id").agg(
        F.expr("count(*) AS num_rows"),
        F.expr("count(DISTINCT name) AS distinct_names"),
        F.expr("count(DISTINCT email) AS distinct_emails"),
        F.expr(
            f"count(DISTINCT nullif(region, '{UNKNOWN_REGION}')) AS distinct_regions"
        ),
        F.bool_or(validate_email("email")).alias("any_valid_email"),
    )
    latest_df = as_clean_customers(dedup_latest(duplicates_df))
    return conflicts_df.join(latest_df, "customer_id").selectExpr(
        "customer_id",
        "num_rows",
        "distinct_names",
        "distinct_emails",
        "distinct_regions",
        "any_valid_email AND NOT is_valid_email AS lost_valid_email",
        f"distinct_regions > 0 AND region = '{UNKNOWN_REGION}' AS lost_region",
    )
