"""Data profiling metrics that compare a table before and after cleaning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidytill.cleaning.customers import UNPARSEABLE_SIGNUP
from tidytill.cleaning.orders import MISSING_BOTH_KEYS, UNPARSEABLE_ORDER_DATE
from tidytill.functions.dates import parse_order_date
from tidytill.operators.rows import missing_to_null
from tidytill.operators.summaries import count_matching, merge_single_row_summaries


def _null_counts(df: DataFrame, columns: Sequence[str], count_col: str) -> DataFrame:
    counts_df = count_matching(
        df, **{column: f"{column} IS NULL" for column in columns}
    )
    return counts_df.unpivot([], None, "column_name", count_col)


def null_profile(table_name: str, raw_df: DataFrame, clean_df: DataFrame) -> DataFrame:
    """Count missing values before cleaning and nulls after cleaning for each raw column."""
    before_df = _null_counts(missing_to_null(raw_df), raw_df.columns, "nulls_before")
    after_df = _null_counts(clean_df, raw_df.columns, "nulls_after")
    return before_df.join(after_df, "column_name").select(
        F.lit(table_name).alias("table_name"), "*"
    )


def order_null_profile(raw_df: DataFrame) -> DataFrame:
    """Compute the orders' `null_profile` in one scan. A null amount is imputed unless its product has no known amount."""
    null_count_exprs = (
        F.expr(f"count_if({column} IS NULL) AS no_{column}")
        for column in raw_df.columns
    )
    per_product_df = (
        missing_to_null(raw_df)
        .withColumn("day", parse_order_date("order_date"))
        .groupBy("product", F.expr(MISSING_BOTH_KEYS).alias("keyless"))
        .agg(
            F.expr("count(amount) AS known"),
            F.expr("count_if(day IS NULL) AS no_day"),
            *null_count_exprs,
        )
    )
    nulls_after_overrides = {
        "amount": "IF(product IS NULL OR known = 0, no_amount, 0)",
        "order_date": "no_day",
        "status": "0",
    }
    profile_exprs = (
        f"struct('{column}' AS column_name, coalesce(sum(no_{column}), 0) AS nulls_before,"
        f" coalesce(sum(IF(keyless, 0, {nulls_after_overrides.get(column, f'no_{column}')})), 0) AS nulls_after)"
        for column in raw_df.columns
    )
    totals_df = per_product_df.selectExpr(
        f"array({', '.join(profile_exprs)}) AS columns"
    )
    return totals_df.selectExpr("'orders' AS table_name", "inline(columns)")


def customer_cleaning_report(raw_df: DataFrame, clean_df: DataFrame) -> DataFrame:
    """Return one row of counts: rows before and after cleaning, duplicates removed, and remaining invalid emails."""
    counts_df = merge_single_row_summaries(
        count_matching(raw_df, rows_before="true"),
        count_matching(
            clean_df, rows_after="true", invalid_emails="NOT is_valid_email"
        ),
    )
    return counts_df.selectExpr(
        "rows_before",
        "rows_after",
        "rows_before - rows_after AS duplicates_removed",
        "invalid_emails",
    )


def order_cleaning_report(raw_df: DataFrame) -> DataFrame:
    """Return one row of counts: rows before and after cleaning, rows dropped, and amounts missing and imputed.

    A null amount is imputed unless its product has no known amount, so this needs only one scan and no medians.
    """
    per_product_df = (
        missing_to_null(raw_df)
        .groupBy("product", F.expr(MISSING_BOTH_KEYS).alias("keyless"))
        .agg(F.expr("count(*) AS num_rows"), F.expr("count(amount) AS known"))
    )
    metric_exprs = {
        "rows_before": "num_rows",
        "dropped_keyless": "IF(keyless, num_rows, 0)",
        "amounts_missing": "IF(keyless, 0, num_rows - known)",
        "amounts_filled": "IF(keyless OR product IS NULL OR known = 0, 0, num_rows - known)",
        "rows_after": "IF(keyless, 0, num_rows)",
    }
    return per_product_df.selectExpr(
        *(f"coalesce(sum({expr}), 0) AS {name}" for name, expr in metric_exprs.items())
    )


def find_unparseable_signup_dates(customers_df: DataFrame) -> DataFrame:
    """Return (table_name, record_id, date_text) for standardized customers whose date is present but unparseable."""
    rejects_df = customers_df.filter(UNPARSEABLE_SIGNUP)
    return rejects_df.selectExpr(
        "'customers' AS table_name", "customer_id AS record_id", "date_text"
    )


def find_unparseable_order_dates(orders_df: DataFrame) -> DataFrame:
    """Return (table_name, record_id, date_text) for standardized orders whose date is present but unparseable."""
    rejects_df = orders_df.filter(UNPARSEABLE_ORDER_DATE)
    return rejects_df.selectExpr(
        "'orders' AS table_name", "order_id AS record_id", "date_text"
    )


def date_rejects(customers_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Return the unparseable dates from both the standardized customers and orders."""
    return find_unparseable_signup_dates(customers_df).unionByName(
        find_unparseable_order_dates(orders_df)
    )
