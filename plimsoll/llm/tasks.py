"""Run this package's NumPy and Arrow code inside Spark tasks, on batches of bounded size."""

import io
import re
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plimsoll.llm.ragged import lengths_to_offsets
from plimsoll.operators.columns import unique_column_name
from plimsoll.storage import new_scratch_dir, qualify_path, write_bytes

# Output columns, in schema order.
Columns = Sequence[pa.Array | np.ndarray | list]

# The JVM and the Python worker each hold two copies of a batch during transfer, so Spark's 64 MB default
# puts small executors under memory pressure. This size applies unless the session config sets one.
_BATCH_BYTES = 2 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Bytes of text a task processes at a time. Intermediate arrays are a few dozen times larger.
SLICE_BYTES = 2 << 20

# Per-row overhead, so that slices of very short texts are also bounded.
_ROW_BYTES = 16

_shipped_contexts = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on current and future executors, once per application."""
    sc = spark.sparkContext
    package_root = Path(__file__).parents[1]
    with _ship_lock:
        # If the package is not a directory, it was already submitted as an archive.
        if sc in _shipped_contexts or not package_root.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_root.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_root.parent).as_posix(),
                    source.read_bytes(),
                )
        path = qualify_path(
            spark,
            f"{new_scratch_dir(spark, 'library')}/{package_root.name}-sources.zip",
        )
        write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_contexts.add(sc)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield columns matching ``schema``."""
    spark_schema, arrow_schema = _prepare_arrow_udf(df, schema)

    def process_partition(batches):
        for columns in func(batches):
            yield _to_record_batch(columns, arrow_schema)
            _release_unused_memory()

    return df.mapInArrow(process_partition, spark_schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Map each group to columns matching ``schema`` using ``func``. The caller must keep groups small."""
    spark_schema, arrow_schema = _prepare_arrow_udf(df, schema)

    def process_group(group: pa.Table) -> pa.Table:
        columns = func(pa.concat_batches(group.to_batches()))
        return pa.Table.from_batches([_to_record_batch(columns, arrow_schema)])

    return df.groupBy(*keys).applyInArrow(process_group, spark_schema)


def with_computed_columns(
    df: DataFrame,
    input_col: str | Column,
    func: Callable[[pa.Array], Columns],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to a string or array column.

    Existing columns with the same names are overwritten; all others are preserved.
    """
    spark_schema, arrow_schema = _prepare_arrow_udf(df, schema)

    @arrow_udf(spark_schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for start, end in _slice_bounds(values):
                yield _to_record_batch(
                    func(values[start:end]), arrow_schema
                ).to_struct_array()
        _release_unused_memory()

    # Marked nondeterministic only to stop Catalyst from re-evaluating the UDF for a filter on its output.
    udf = compute_columns.asNondeterministic()
    struct_col = unique_column_name(df, "computed")
    fields = {name: col(struct_col)[name] for name in spark_schema.names}
    return (
        df.withColumn(struct_col, udf(input_col)).withColumns(fields).drop(struct_col)
    )


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``SLICE_BYTES`` of ``text``. Oversized texts are not split."""
    for batch in batches:
        for start, end in _slice_bounds(batch["text"]):
            yield batch.slice(start, end - start)


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow filesystem and path for use inside a task."""
    scheme, authority, location = re.fullmatch(
        r"(\w+):(?://([^/]*))?(/.*)", path, re.DOTALL
    ).groups("")
    if scheme == "file":
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(location)}"
    )


def _prepare_arrow_udf(df: DataFrame, schema: str) -> tuple[StructType, pa.Schema]:
    spark = df.sparkSession
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    spark_schema = StructType.fromDDL(schema)
    return spark_schema, to_arrow_schema(spark_schema)


def _release_unused_memory() -> None:
    """Release unused Arrow memory so that reused Python workers do not stay at their peak footprint."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        column.cast(dtype) if isinstance(column, pa.Array) else pa.array(column, dtype)
        for column, dtype in zip(columns, schema.types, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def _slice_bounds(values: pa.Array) -> Iterator[tuple[int, int]]:
    if pa.types.is_list(values.type):
        sizes = pc.list_value_length(values).fill_null(0).to_numpy() * np.int64(4)
    else:
        sizes = pc.binary_length(values).fill_null(0).to_numpy()
    slice_ids = lengths_to_offsets(sizes + _ROW_BYTES)[:-1] // SLICE_BYTES
    return pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(values)]
    )
