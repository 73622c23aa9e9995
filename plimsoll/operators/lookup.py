"""Skew-resistant joins against lookup tables of any size with one row per key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, desc, expr

from plimsoll.settings import MAX_BROADCAST_ROWS
from plimsoll.storage import checkpoint, checkpoint_and_count

# How many of the most frequent keys bypass the shuffle. Any other key accounts for at most
# 1 / _MAX_HOT_KEYS of the rows.
_MAX_HOT_KEYS = 10_000

# Number of salt buckets used to spread one key's rows across tasks in a micro-batch.
_STREAM_SALT_BUCKETS = 8


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named keys using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one row per key and an upper bound on its size, measured in narrow rows."""

    table: DataFrame
    keys: Sequence[str]
    size: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], row_weight: int = 1) -> "Lookup":
        """Checkpoint and count the DataFrame once. A wide row counts as ``row_weight`` narrow rows."""
        checkpointed_df, row_count = checkpoint_and_count(df)
        return cls(checkpointed_df, keys, row_count * row_weight)

    def attach(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Add the lookup table's non-key columns to ``df`` with a left or inner join.

        A small table is broadcast. For a large one, only the entries for the most frequent keys in
        ``df`` are broadcast, so hot keys skip the shuffle and the remaining rows shuffle evenly. A
        stream's hot keys are not known in advance, so its rows are salted instead.
        """
        broadcast_limit = MAX_BROADCAST_ROWS.get(df.sparkSession)
        if self.size <= broadcast_limit:
            return null_safe_join(df, broadcast(self.table), self.keys, how)
        if df.isStreaming:
            salted_df = df.withColumn(
                "_salt", expr(f"pmod(hash(*), {_STREAM_SALT_BUCKETS})")
            )
            replicated_df = self.table.withColumn(
                "_salt", expr(f"explode(sequence(0, {_STREAM_SALT_BUCKETS - 1}))")
            )
            return null_safe_join(
                salted_df, replicated_df, [*self.keys, "_salt"], how
            ).drop("_salt")

        key_counts_df = df.groupBy(*self.keys).agg(count("*").alias("_rows"))
        top_keys_df = key_counts_df.orderBy(desc("_rows")).limit(
            min(_MAX_HOT_KEYS, broadcast_limit)
        )
        hot_keys_df = broadcast(checkpoint(top_keys_df.drop("_rows")))
        hot_lookup_df = broadcast(
            null_safe_join(self.table, hot_keys_df, self.keys, "semi")
        )
        hot_rows_df = null_safe_join(df, hot_keys_df, self.keys, "semi")
        remaining_df = null_safe_join(df, hot_keys_df, self.keys, "anti")
        return null_safe_join(hot_rows_df, hot_lookup_df, self.keys, how).unionByName(
            null_safe_join(remaining_df, self.table, self.keys, how)
        )
