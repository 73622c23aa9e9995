"""Helpers for SparkSession setup, concurrent jobs, and collecting or creating small DataFrames."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plimsoll.settings import CONCURRENT_JOBS

Item = TypeVar("Item")
Result = TypeVar("Result")

# The streaming jobs never evict state, so use RocksDB to keep it off the executor heap.
_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def get_session(app_name: str = "plimsoll") -> SparkSession:
    """Get or create a SparkSession. Master, memory and checkpoint directory come from spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            _ROCKSDB_STATE_STORE_PROVIDER,
        )
        .config(
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled",
            "true",
        )
        .getOrCreate()
    )


def get_case_sensitive_session(spark: SparkSession) -> SparkSession:
    """Return a new session in the same application with case-sensitive column names."""
    session = spark.newSession()
    session.conf.set("spark.sql.caseSensitive", "true")
    return session


def map_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int | None = None,
) -> list[Result]:
    """Run ``job`` on each item in a thread pool and return the results in input order.

    Iterative fits leave executors idle between their many short stages, so running independent fits
    concurrently improves utilisation. The threads only submit Spark jobs and wait for them.
    """
    pool = ThreadPoolExecutor(max_workers or CONCURRENT_JOBS.get(spark))
    try:
        # Each thread needs its own copy of the caller's Spark local properties and context variables.
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run zero-argument callables concurrently and return their results in input order."""
    return map_concurrently(spark, lambda job: job(), jobs)


def collect_at_most(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``ValueError`` if it has more than ``max_rows`` rows."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"found more than {max_rows} {description}")
    return rows


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
