"""Parquet table I/O and durable intermediate results that survive executor loss."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from tidytill.schemas import INPUT_TABLES
from tidytill.sources.errors import InputError, require_columns
from tidytill.sources.folders import (
    join_path,
    exists,
    create_scratch_folder,
    get_shared_folder,
)

# Session config key for the maximum size, in bytes, of a table that may be broadcast or processed by a single task.
SMALL_TABLE_SETTING = "spark.tidytill.smallTableBytes"
_DEFAULT_SMALL_TABLE_BYTES = 64 * 2**20
_ROW_OVERHEAD_BYTES = 48


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, `<name>.parquet`, which is a single file or a folder of part files."""
    return join_path(data_dir, f"{name}.parquet")


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. Raise `InputError` if the table or a column is missing."""
    path = input_path(data_dir, name)
    schema = INPUT_TABLES[name]
    if not exists(spark, path):
        raise InputError(f"{path} does not exist")
    require_columns(path, spark.read.parquet(path).columns, schema.names)
    return spark.read.schema(schema).parquet(path)


def write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the Parquet table `name` in `folder` and read it back."""
    path = join_path(folder, name)
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared folder. Cheaper than `stage` for aggregates that are read in full."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a temporary Parquet table.

    Unlike a checkpoint, it supports column pruning and gives the planner accurate size statistics, so a join
    broadcasts it exactly when it is small enough.
    """
    spark = rows.sparkSession
    path = join_path(create_scratch_folder(spark), "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class SizedTable(NamedTuple):
    """A materialized DataFrame and whether its measured size fits in a single task's memory."""

    rows: DataFrame
    is_small: bool


def _byte_size_expr(field: StructField) -> str:
    if isinstance(field.dataType, (StringType, BinaryType)) or not isinstance(
        field.dataType, AtomicType
    ):
        return f"coalesce(octet_length(string(`{field.name}`)), 0)"
    return "8"


def small_table_bytes(spark: SparkSession) -> int:
    """Return the maximum size, in bytes, of a table that may be broadcast or processed by a single task."""
    return int(spark.conf.get(SMALL_TABLE_SETTING, str(_DEFAULT_SMALL_TABLE_BYTES)))


def checkpoint_with_size(rows: DataFrame) -> SizedTable:
    """Checkpoint `rows` and measure their size in the same pass, rather than relying on a planner estimate."""
    max_bytes = small_table_bytes(rows.sparkSession)
    row_size_expr = " + ".join(
        [f"{_ROW_OVERHEAD_BYTES}L", *map(_byte_size_expr, rows.schema)]
    )
    observation = Observation()
    checkpointed_df = checkpoint(
        rows.observe(observation, F.expr(f"coalesce(sum({row_size_expr}), 0) AS bytes"))
    )
    return SizedTable(checkpointed_df, observation.get["bytes"] <= max_bytes)
