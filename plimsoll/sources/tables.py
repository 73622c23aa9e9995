"""Batch and streaming readers for Parquet tables, and writers for job reports."""

from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from plimsoll.session import map_concurrently
from plimsoll.storage import file_size, is_dir

_MIN_BYTES_PER_TASK = 200_000


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``. It may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table keyed by its first column and repartition on that key if needed (see ``spread``)."""
    df = read_table(spark, data_dir, name)
    return spread(df, df.columns[0])


def spread(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition data read from a few large files to parallelise expensive per-row work.

    A Parquet row group or a CSV file is read by a single task. The input is returned unchanged if it
    has at least as many files as there are cores, or is too small to benefit from a shuffle.
    """
    spark, files = df.sparkSession, df.inputFiles()
    parallelism = spark.sparkContext.defaultParallelism
    if len(files) >= parallelism:
        return df
    total_bytes = sum(file_size(spark, unquote(path)) for path in files)
    num_partitions = min(parallelism, total_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions, partition_key)
        if num_partitions > 2 * len(files)
        else df
    )


def stream_table(
    spark: SparkSession, path: str, schema: str, max_files_per_trigger: int = 1_000
) -> DataFrame:
    """Stream Parquet files from a directory, or stream a single file as one micro-batch."""
    if not is_dir(spark, path):
        # The file source only accepts directories and globs, so convert the file path to a glob.
        parent_dir, _, file_name = path.rpartition("/")
        path = f"{parent_dir or '.'}/{{{file_name}}}"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    return reader.parquet(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return a DataFrame backed by the written files."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_report(
    output_dir: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write independent tables concurrently to ``output_dir/<name>`` and read them back, keyed by name."""
    spark = next(iter(tables.values())).sparkSession

    def write(name: str) -> DataFrame:
        return write_table(tables[name], f"{output_dir}/{name}")

    return dict(zip(tables, map_concurrently(spark, write, tables)))
