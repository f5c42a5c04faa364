"""Helpers for running NumPy code in Spark tasks: size-bounded text chunking and shared storage access."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tidytill.sources.folders import join_path
from tidytill.sources.shipping import Batches, map_batches, ship_package

# Small chunks keep a kernel's working arrays in the CPU cache.
CHUNK_BYTES = 2**19
CHUNK_ROWS = 2**11

# Several copies of each batch and its result are held off-heap, where Spark cannot spill them.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 2**20


def utf8(text: Column | str) -> Column:
    """Convert a text column to valid UTF-8 bytes. Nulls become empty and invalid byte sequences become U+FFFD."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(text.cast("string")), F.lit("")).cast("binary")


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of about `size` bytes. Texts are never split, so an oversized text gets its own slice."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        stop_by_size = int(
            np.searchsorted(
                end_offsets, size + (end_offsets[start - 1] if start else 0), "right"
            )
        )
        stop = min(max(stop_by_size, start + 1), start + CHUNK_ROWS)
        yield slice(start, stop)
        start = stop


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `BATCH_BYTES` unless the session already configures a limit."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def _release_memory() -> None:
    """Release unused memory to the OS. Workers are reused and would otherwise stay at their peak memory usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_texts(
    df: DataFrame, kernel: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run `map_batches` on rows with full texts, limiting the batch size and releasing memory afterwards."""
    _limit_arrow_batch_size(df.sparkSession)

    def compute(batches: Batches) -> Batches:
        yield from kernel(batches)
        _release_memory()

    return map_batches(df, compute, schema)


def apply_text_udf(
    spark: SparkSession,
    kernel: Callable[..., Sequence],
    ddl_type: str,
    *texts: Column | str,
    size: int = CHUNK_BYTES,
) -> Column:
    """Apply `kernel` to text columns as an Arrow UDF and return a column of type `ddl_type`.

    Only those columns are sent to Python. The kernel receives chunks as lists of bytes and returns one value per row.
    """
    ship_package(spark)
    _limit_arrow_batch_size(spark)
    result_type = DataType.fromDDL(ddl_type)
    arrow_type = to_arrow_type(result_type)

    def compute(*columns: pa.Array) -> pa.Array:
        results = (
            kernel(*(column[rows].to_pylist() for column in columns))
            for rows in chunks(columns[0], size)
        )
        values = pa.chunked_array(
            [pa.array(result, arrow_type) for result in results], arrow_type
        ).combine_chunks()
        _release_memory()
        return values

    return F.arrow_udf(compute, result_type)(*map(utf8, texts))


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def open_file(uri: str) -> pa.NativeFile:
    """Open a file on shared storage for random-access reads."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a temporary file on shared storage and rename it on success, so a failed task never leaves `uri` partial."""
    file_system, path = _resolve_filesystem(uri)
    parent_dir = path.rpartition("/")[0]
    temp_path = join_path(parent_dir, f".draft-{uuid.uuid4().hex}")
    file_system.create_dir(parent_dir)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)
