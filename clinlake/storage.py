"""Helpers for accessing the cluster's shared file system and materializing intermediate results."""

from __future__ import annotations

import atexit
import contextlib
import contextvars
import functools
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

_SCRATCH_FOLDER = f"clinlake-scratch-{uuid.uuid4().hex}"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scratch_scope: contextvars.ContextVar[str] = contextvars.ContextVar(
    "scratch_scope", default="application"
)


def get_shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``, or a temporary one in local mode."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_root()


@functools.cache
def _get_local_root() -> str:
    root = tempfile.mkdtemp(prefix="clinlake-")
    atexit.register(shutil.rmtree, root, ignore_errors=True)
    return root


def new_output_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared root, for output that persists as long as the root does."""
    return f"{get_shared_root(spark)}/clinlake-{purpose}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in this application's scratch folder, which is deleted on exit."""
    root = f"{get_shared_root(spark)}/{_SCRATCH_FOLDER}"
    fs, path = _resolve_hadoop_path(spark, root)
    if not fs.exists(path) and fs.mkdirs(path):
        fs.deleteOnExit(path)
    return f"{root}/{_scratch_scope.get()}/{uuid.uuid4().hex}"


@contextlib.contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch folders created within the block when it exits, so that streams don't accumulate them."""
    scope_id = uuid.uuid4().hex
    token = _scratch_scope.set(scope_id)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        fs, scope_path = _resolve_hadoop_path(
            spark, f"{get_shared_root(spark)}/{_SCRATCH_FOLDER}/{scope_id}"
        )
        fs.delete(scope_path, True)


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage, optionally partitioned by a column, and read it back.

    This truncates the lineage, survives executor loss, and gives the planner accurate size statistics.
    """
    return _materialize_to_parquet(df, new_scratch_path(df.sparkSession), partition_by)


def materialize_steps(
    spark: SparkSession, run_steps: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of a multi-step job and clean up its intermediate data.

    Anything ``run_steps`` materializes is deleted at the end. Shuffle files are deleted as soon as their step is
    written, so the job needs disk space for its largest step rather than for all steps combined.
    """
    path = new_scratch_path(spark)
    previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        with short_lived_scratch(spark):
            return _materialize_to_parquet(run_steps(), path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_cleanup)


def _materialize_to_parquet(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    df.write.parquet(path, partitionBy=partition_by, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
    fs, pattern = _resolve_hadoop_path(
        spark, re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", folder) + "/*"
    )
    return [entry.getPath().getName() for entry in fs.globStatus(pattern)]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and any missing parent folders."""
    write_bytes(spark, path, b"")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with contextlib.closing(fs.create(hadoop_path)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with contextlib.closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
