"""Publish the stored reports as JSON for a dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidytill.operators.ranking import rank_rows
from tidytill.operators.summaries import union_by_name
from tidytill.plans.outputs import OutputFolder
from tidytill.reports.files import report_sort_order
from tidytill.schemas import REPORTS
from tidytill.session import map_concurrently
from tidytill.sources.text_files import json_record, json_sink


def publish_reports(spark: SparkSession, processed_dir: str, out_dir: str) -> DataFrame:
    """Write each CSV report in `processed_dir` as JSON Lines, and return all records with their positions.

    Fails before publishing anything if a report is missing, zero-length or partially written.
    A header-only report is published with no records.
    """
    reports = map_concurrently(spark, OutputFolder(spark, processed_dir).read, REPORTS)

    def publish_report(name: str) -> DataFrame:
        report_df = reports[name]
        published_df = json_sink(
            report_df.orderBy(*report_sort_order(name)), out_dir, name
        )
        return rank_rows(published_df, report_sort_order(name), "row_position").select(
            F.lit(name).alias("report"),
            "row_position",
            F.col(report_df.columns[0]).alias("row_key"),
            json_record(*report_df.columns).alias("json_record"),
        )

    return union_by_name(map_concurrently(spark, publish_report, REPORTS).values())
