"""Jobs that export the shop's tables as files for downstream systems."""

from pyspark.sql import DataFrame, SparkSession

from tidytill.cleaning.customers import merge_records
from tidytill.cleaning.orders import impute_amounts
from tidytill.matching.repairs import repair_orders
from tidytill.operators.rows import missing_to_null
from tidytill.plans.publishing import publish_reports
from tidytill.reports.files import unpivot_reports, write_standard_reports
from tidytill.schemas import CLEAN_ORDERS, RAW_CUSTOMERS
from tidytill.session import run_concurrently
from tidytill.shop import Shop
from tidytill.sources.folders import (
    join_path,
    resolve_output_folder,
    create_scratch_folder,
)
from tidytill.sources.tables import stage, write_table
from tidytill.sources.text_files import csv_path, csv_scan, csv_sink


def publish_report_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the four standard reports as CSV, then convert those files to JSON Lines for a dashboard.

    Returns each record as a JSON string with its report, key and display position. Null fields are written
    explicitly so that every record in a report has the same schema.
    """
    shop = Shop(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    orders_df, customers_df = run_concurrently(
        spark, lambda: stage(shop.orders), lambda: stage(shop.customers)
    )
    write_standard_reports(orders_df, customers_df, shop.catalog, folder)
    return publish_reports(spark, folder, folder)


def run_repaired_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the clean tables and the four reports with the suggested repairs, and compare to the baseline.

    The ids and names suggested by `match_unknown_customers` and `match_unknown_products` are applied to orders
    before amounts are imputed, and customers are merged field by field. Outputs go to the `repaired` subfolder.
    Returns `value_before` and `value_after` for each report measure, null where one side lacks the row.
    """
    shop = Shop(spark, data_dir)
    folder = join_path(resolve_output_folder(spark, out_dir), "repaired")

    def build_baseline_reports() -> DataFrame:
        reports = write_standard_reports(
            stage(shop.orders),
            stage(shop.customers),
            shop.catalog,
            create_scratch_folder(spark),
        )
        return unpivot_reports(reports).withColumnRenamed(
            "measure_value", "value_before"
        )

    def build_repaired_reports() -> DataFrame:
        repaired_df = repair_orders(
            shop.unfilled_orders.select(*CLEAN_ORDERS.names),
            shop.customer_records,
            shop.catalog,
        )
        orders_df = write_table(
            impute_amounts(stage(repaired_df)), folder, "orders_clean"
        )
        customers_df = write_table(
            merge_records(shop.customer_records), folder, "customers_merged"
        )
        reports = write_standard_reports(orders_df, customers_df, shop.catalog, folder)
        return unpivot_reports(reports).withColumnRenamed(
            "measure_value", "value_after"
        )

    before_df, after_df = run_concurrently(
        spark, build_baseline_reports, build_repaired_reports
    )
    return before_df.join(after_df, ["report", "row_key", "measure"], "full")


def customer_csv_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the raw customers as `customers.csv`, and return what a reader of that export gets.

    Commas, quotes, line breaks, padding and all scripts survive. Only missing values change: they come back as
    null.
    """
    folder = resolve_output_folder(spark, out_dir)
    csv_sink(Shop(spark, data_dir).raw_customers, folder, "customers")
    return missing_to_null(
        csv_scan(spark, csv_path(folder, "customers"), RAW_CUSTOMERS)
    )
