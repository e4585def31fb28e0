"""Utilities for Hadoop-compatible file systems and for temporary tables in the cluster's shared folder."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from tillscope.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_RUN_NAME = f"run-{uuid.uuid4().hex}"
_JOB_CLEANUP: ContextVar[ExitStack | None] = ContextVar("job_cleanup", default=None)


def join_path(folder: str, *segments: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or folder in bytes."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so that it resolves identically on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they don't already exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def read_metadata_file(spark: SparkSession, path: str) -> str:
    """Return the text of a small metadata file, or an empty string if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small metadata file. Raises ``FileExistsError`` if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(f"another writer has created {path}")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors.

    The setting is optional only in local mode, which falls back to a warehouse subfolder deleted on exit.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _create_temp_folder(
        spark, join_path(spark.conf.get("spark.sql.warehouse.dir"), _RUN_NAME), None
    )


def make_unique_path(spark: SparkSession, purpose: str) -> str:
    """Generate a path in the shared folder that is unique across runs."""
    return join_path(
        get_shared_folder(spark), "tillscope", f"{purpose}-{uuid.uuid4().hex}"
    )


def make_temp_path(spark: SparkSession, cleanup: ExitStack | None = None) -> str:
    """Return a new temporary path, deleted by ``cleanup`` if given, else after :func:`publishing_job` or on exit."""
    return join_path(
        _create_temp_folder(
            spark, make_unique_path(spark, "work"), cleanup or _JOB_CLEANUP.get()
        ),
        "data",
    )


def _create_temp_folder(
    spark: SparkSession, path: str, cleanup: ExitStack | None
) -> str:
    """Create a folder and register it for deletion. ``path`` must be unique to this run."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    if cleanup is None:
        file_system.deleteOnExit(hadoop_path)
    else:
        cleanup.callback(file_system.delete, hadoop_path, True)
    return path


@contextmanager
def publishing_job() -> Iterator[None]:
    """Delete a job's temporary tables when the block exits. The job must publish all its results before then."""
    with ExitStack() as cleanup:
        cleanup.callback(_JOB_CLEANUP.reset, _JOB_CLEANUP.set(cleanup))
        yield


def materialize(frame: DataFrame, compression: str = "snappy") -> DataFrame:
    """Write a DataFrame to a temporary table (see :func:`make_temp_path`) and read it back.

    This truncates the lineage, so the result stays the same even if executors are lost.
    """
    return materialize_parquet(frame, make_temp_path(frame.sparkSession), compression)


@contextmanager
def staging(
    spark: SparkSession, compression: str = "snappy"
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like :func:`materialize` whose temporary tables are deleted when the ``with`` block exits."""
    with ExitStack() as cleanup:

        def stage(frame: DataFrame) -> DataFrame:
            # A micro-batch is bound to its stream's session, so read the staged copy with the caller's session.
            return materialize_parquet(
                frame, make_temp_path(spark, cleanup), compression, reader=spark
            )

        yield stage


def materialize_parquet(
    frame: DataFrame,
    path: str,
    compression: str = "snappy",
    reader: SparkSession | None = None,
) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. ``path`` must not already exist."""
    frame.write.mode("errorifexists").parquet(path, compression=compression)
    return (reader or frame.sparkSession).read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block, preserving its partitions and their order."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
