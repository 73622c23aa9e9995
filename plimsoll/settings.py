"""Size limits that control how work is distributed. Each can be set in the Spark configuration."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer Spark configuration entry with a default value."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum row count for broadcasting a lookup table.
MAX_BROADCAST_ROWS = Setting("spark.plimsoll.broadcastRows", 500_000)

# Maximum number of rows to sort without range partitioning first.
SORT_ROWS = Setting("spark.plimsoll.sortRows", 250_000)

# Maximum number of points per cell in the nearest-neighbour search.
CELL_POINTS = Setting("spark.plimsoll.cellPoints", 2_000)

# Maximum number of one-hot columns, model inputs or model terms. A model stores a value for each.
MAX_INPUTS = Setting("spark.plimsoll.maxInputs", 250_000)

# Maximum row count for training boosted trees, forests or deep trees with Spark ML's built-in trainers.
# They save an initial pass but cache hundreds of bytes per row. Larger datasets use compact binned features.
UNBINNED_ROWS = Setting("spark.plimsoll.unbinnedRows", 250_000)

# Maximum number of binned values (one byte per row and feature) a task uses to build a deep tree's subtrees.
BRANCH_BINS = Setting("spark.plimsoll.branchBins", 32_000_000)

# Number of independent Spark jobs, such as per-fold fits, to submit concurrently.
# Also limits the number of concurrent fits across the whole application.
CONCURRENT_JOBS = Setting("spark.plimsoll.concurrentJobs", 8)
