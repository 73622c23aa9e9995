"""Helpers for managing checkpoints and scratch files on storage shared by all executors."""

import atexit
import logging
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from itertools import count

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

# Checkpoints created within the innermost ``releasing_checkpoints`` block.
_checkpoints_to_release: ContextVar[list[DataFrame] | None] = ContextVar(
    "checkpoints to release", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory configured by ``spark.checkpoint.dir``.

    It is optional only in local mode, which falls back to a temporary directory deleted on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="plimsoll-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch directory path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/plimsoll/{purpose}-{uuid.uuid4().hex}"


def resolve_output_dir(
    spark: SparkSession, purpose: str, output_dir: str | None
) -> str:
    """Log and return the output directory, defaulting to a new scratch directory."""
    resolved_dir = output_dir or new_scratch_dir(spark, purpose)
    log.info("writing %s to %s", purpose, resolved_dir)
    return resolved_dir


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new scratch directory path and delete the directory on exit."""
    scratch_dir = new_scratch_dir(spark, purpose)
    try:
        yield scratch_dir
    finally:
        _delete_dir(spark, scratch_dir)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the data survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    if (checkpoints := _checkpoints_to_release.get()) is not None:
        checkpoints.append(checkpointed_df)
    return checkpointed_df


@contextmanager
def releasing_checkpoints() -> Iterator[None]:
    """Delete the checkpoints created in a ``with`` block or decorated function when it exits.

    Any result needed afterwards must be written to a table or collected first.
    """
    checkpoints = []
    token = _checkpoints_to_release.set(checkpoints)
    try:
        yield
    finally:
        _checkpoints_to_release.reset(token)
        for df in checkpoints:
            checkpoint_path = (
                df._jdf.queryExecution().logical().rdd().getCheckpointFile()
            )
            _delete_dir(df.sparkSession, checkpoint_path.get())


@contextmanager
def discarding_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query, for blocks that checkpoint every step.

    Otherwise shuffle files from all steps accumulate until the next garbage collection.
    """
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def checkpoint_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and return the checkpointed DataFrame and its row count.

    An ``Observation`` would avoid the second pass, but in Spark 4.1 using one leaves the session
    unable to score with any Spark ML model that has a training summary.
    """
    checkpointed_df = checkpoint(rows)
    return checkpointed_df, checkpointed_df.count()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def evolving(
    spark: SparkSession, rows: RDD, checkpoint_every: int = 25
) -> Iterator[Callable[..., RDD]]:
    """Yield a function that iteratively maps ``rows``. Materialise each result before the next call.

    Only the last two RDDs are cached. Checkpoints truncate lineage to limit recomputation on executor loss.
    """
    cached_rdds = [rows]
    checkpointed_rdds = []
    step_counter = count(1)
    get_checkpoint_dir(spark)

    def delete_checkpoint(rdd: RDD) -> None:
        if checkpoint_path := rdd.getCheckpointFile():
            _delete_dir(spark, checkpoint_path)

    def update(map_fn: Callable) -> RDD:
        if len(cached_rdds) > 1:
            cached_rdds.pop(0).unpersist()
        if len(checkpointed_rdds) > 1:
            delete_checkpoint(checkpointed_rdds.pop(0))
        cached_rdds.append(
            cached_rdds[-1].map(map_fn).persist(StorageLevel.MEMORY_AND_DISK)
        )
        if next(step_counter) % checkpoint_every == 0:
            cached_rdds[-1].checkpoint()
            checkpointed_rdds.append(cached_rdds[-1])
        return cached_rdds[-1]

    try:
        yield update
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
        for rdd in checkpointed_rdds:
            delete_checkpoint(rdd)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern on any Hadoop-compatible file system."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a path or glob pattern matches an existing file or directory."""
    return bool(glob_paths(spark, path))


def is_dir(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def file_size(spark: SparkSession, path: str) -> int:
    """Return the size of a file in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, creating parent directories as needed. Fails if the file already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(content))


def copy_dir(spark: SparkSession, source: str, target: str) -> None:
    """Copy a directory of small files to a new path."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    copy = spark._jvm.org.apache.hadoop.fs.FileUtil.copy
    copy(
        *_get_fs_and_path(spark, source),
        *_get_fs_and_path(spark, target),
        False,
        hadoop_conf,
    )


def _delete_dir(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
