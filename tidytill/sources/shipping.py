"""Distribute this package to executors so that Python workers can import it."""

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

import tidytill
from tidytill.sources.folders import (
    join_path,
    qualify_path,
    create_scratch_folder,
    write_bytes,
)

Batches = Iterator[pa.RecordBatch]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on all current and future executors, unless it was loaded from an archive."""
    package_dir = Path(tidytill.__file__).parent
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.writestr(
                    source_file.relative_to(package_dir.parent).as_posix(),
                    source_file.read_bytes(),
                )
        path = join_path(
            create_scratch_folder(spark), f"tidytill-{uuid.uuid4().hex}.zip"
        )
        write_bytes(spark, path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(qualify_path(spark, path))
        _shipped_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this package to the executors, then apply `func` with `mapInArrow`."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)
