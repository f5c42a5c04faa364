"""Path helpers for any file system Spark supports, and the shared folder for intermediate data."""

import hashlib
import logging
import tempfile
import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Fetching metadata takes several JVM calls per file, so folders with more files than this are listed by a Spark scan.
_FEW_FILES = 64


class FileInfo(NamedTuple):
    """Metadata for one of a table's data files."""

    name: str
    size: int
    modified: int


def join_path(folder: str, *names: str) -> str:
    """Join path segments onto `folder`, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI that resolves to the same location on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a single file rather than a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def _list_statuses(spark: SparkSession, path: str):
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers ignore files with this name."""
    return name.startswith(("_", "."))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """The sorted names in a folder; none if it does not exist. They come from the JVM as one text."""
    statuses = _list_statuses(spark, folder)
    if not len(statuses):
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return sorted(path.rpartition("/")[2] for path in joined_paths.split("\0"))


def list_data_files(spark: SparkSession, path: str) -> list[FileInfo]:
    """List the non-empty, non-hidden files at `path`, which may be a file or a folder."""
    statuses = _list_statuses(spark, path)
    if len(statuses) <= _FEW_FILES:
        files = [
            (status.getPath().getName(), status.getLen(), status.getModificationTime())
            for status in statuses
        ]
    else:
        columns = (
            "substring_index(path, '/', -1)",
            "length",
            "unix_millis(modificationTime)",
        )
        files = spark.read.load(str(path), "binaryFile").selectExpr(*columns).collect()
    return sorted(
        FileInfo(name, size, modified)
        for name, size, modified in files
        if size and not is_hidden(name)
    )


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Hash the metadata of the data files at `paths` to detect changes without reading their contents."""
    listing = [[tuple(file) for file in list_data_files(spark, path)] for path in paths]
    return hashlib.sha256(repr(listing).encode()).hexdigest()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a single-line marker file."""
    write_bytes(spark, path, text.encode("ascii"))


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the text written to `path` by `write_marker`, or None if the file does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return stream.readLine() or ""
    finally:
        stream.close()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by `spark.checkpoint.dir`.

    Only a session on a single machine may fall back to a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="tidytill-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def resolve_output_folder(spark: SparkSession, chosen: str | None) -> str:
    """Return `chosen` if provided, otherwise a unique path under the shared folder."""
    folder = (
        str(chosen)
        if chosen
        else join_path(get_shared_folder(spark), f"tidytill-output-{uuid.uuid4().hex}")
    )
    log.info("Output folder: %s", folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a uniquely named folder for intermediate data. It is deleted when the application exits."""
    path = join_path(get_shared_folder(spark), f"tidytill-scratch-{uuid.uuid4().hex}")
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path
