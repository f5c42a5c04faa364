"""A CSV output folder that tracks the completion status of each output."""

from pyspark.sql import DataFrame, SparkSession

from tidytill.schemas import (
    CLEAN_CUSTOMERS,
    CLEAN_ORDERS,
    CLEANING_LOG,
    DATE_REJECTS,
    REPORTS,
)
from tidytill.sources.errors import InputError
from tidytill.sources.folders import join_path, fingerprint, read_marker, write_marker
from tidytill.sources.text_files import read_validated_csv, csv_path, csv_sink, open_csv

CLEAN_TABLES = {"customers_clean": CLEAN_CUSTOMERS, "orders_clean": CLEAN_ORDERS}
OUTPUTS = CLEAN_TABLES | REPORTS
AUDIT_TABLES = {
    "customers_date_rejects": DATE_REJECTS,
    "customers_log": CLEANING_LOG,
    "orders_date_rejects": DATE_REJECTS,
    "orders_log": CLEANING_LOG,
}

_STATUS_WRITING = "writing"


class OutputFolder:
    """A folder holding the clean tables, their audit tables and the reports.

    Each output has a marker file in `_status` that records either a write in progress or the fingerprints
    of its input and output files. This ensures that an interrupted write is never treated as complete,
    and that a stale or corrupted output is never reused.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        """Return the CSV path of an output."""
        return csv_path(self.folder, name)

    def _note_path(self, name: str) -> str:
        return join_path(self.folder, "_status", name)

    def _receipt(self, name: str, source_fingerprint: str) -> str:
        return (
            f"complete {source_fingerprint} {fingerprint(self.spark, self.path(name))}"
        )

    def is_current(self, name: str, source_fingerprint: str) -> bool:
        """Return whether the output is complete, unmodified and built from inputs matching `source_fingerprint`."""
        return read_marker(self.spark, self._note_path(name)) == self._receipt(
            name, source_fingerprint
        )

    def begin(self, name: str) -> None:
        """Mark an output as in progress so that reads fail until the write completes."""
        write_marker(self.spark, self._note_path(name), _STATUS_WRITING)

    def write(self, name: str, df: DataFrame, source_fingerprint: str) -> None:
        """Overwrite an output with `df` and mark it complete for `source_fingerprint`."""
        self.begin(name)
        csv_sink(df, self.folder, name)
        write_marker(
            self.spark, self._note_path(name), self._receipt(name, source_fingerprint)
        )

    def _complete_path(self, name: str) -> str:
        if read_marker(self.spark, self._note_path(name)) in (_STATUS_WRITING, ""):
            raise InputError(f"{self.path(name)} is only partly written")
        return self.path(name)

    def read(self, name: str, allow_empty: bool = True) -> DataFrame:
        """Read an output with its declared schema. Files without a marker are assumed to be external and complete."""
        return read_validated_csv(
            self.spark,
            self._complete_path(name),
            (OUTPUTS | AUDIT_TABLES)[name],
            allow_empty=allow_empty,
        )

    def count(self, name: str) -> int:
        """Count the rows in an output without parsing their values."""
        return open_csv(self.spark, self._complete_path(name)).num_records
