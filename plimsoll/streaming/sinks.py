"""Exactly-once streaming sinks for keyed tables.

Writes are versioned by micro-batch ID. Spark replays an interrupted batch with the same ID
and the same rows, so a restart neither loses nor duplicates data.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from plimsoll.sources.keyed_table import KeyedTable
from plimsoll.storage import cached


@dataclass(frozen=True)
class LiveTable:
    """A stored table and the streaming queries that update it."""

    table: KeyedTable
    queries: Sequence[StreamingQuery]

    def result(self) -> DataFrame:
        """Wait for the queries to terminate and return the table. If one fails, the others are stopped."""
        try:
            for query in self.queries:
                query.awaitTermination()
        finally:
            for query in self.queries:
                query.stop()
        return self.table.read()


def start(
    writer: DataStreamWriter, checkpoint_dir: str, every: str | None
) -> StreamingQuery:
    """Start a query with trigger interval ``every`` (e.g. ``"1 minute"``), or ``availableNow`` if unset."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def start_upsert_sink(
    agg_df: DataFrame, keys: Sequence[str], output_dir: str, every: str | None
) -> LiveTable:
    """Upsert a streaming aggregate with one row per key, writing only the rows that each batch changed."""
    table = KeyedTable(agg_df.sparkSession, f"{output_dir}/table", keys)
    writer = agg_df.writeStream.outputMode("update").foreachBatch(table.upsert)
    return LiveTable(table, [start(writer, f"{output_dir}/checkpoint", every)])


def start_overwrite_sink(
    agg_df: DataFrame,
    keys: Sequence[str],
    output_dir: str,
    every: str | None,
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> LiveTable:
    """Overwrite the table with a small streaming aggregate on every batch, applying ``finish`` first."""
    table = KeyedTable(agg_df.sparkSession, f"{output_dir}/table", keys)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Spark requires every batch to be fully consumed, which ``finish`` alone might not do.
            batch_df.count()
            table.replace(finish(batch_df), batch_id)

    writer = agg_df.writeStream.outputMode("complete").foreachBatch(write_batch)
    return LiveTable(table, [start(writer, f"{output_dir}/checkpoint", every)])


@dataclass(frozen=True)
class IncrementalCounts:
    """Incrementally maintained counts per group, where a correction can move a record between groups.

    ``counts`` maps column names to the conditions to count; ``derived`` defines columns computed from them.
    Records with a null in any ``groups`` column are excluded, as are groups whose counts are all 0.
    """

    groups: Sequence[str]
    counts: Mapping[str, Column]
    derived: Mapping[str, Column]

    def keep_current(
        self, changes_df: DataFrame, output_dir: str, every: str | None
    ) -> LiveTable:
        """Aggregate a ``build_changelog`` stream. Each batch reads only its own rows and the previous totals."""
        table = KeyedTable(changes_df.sparkSession, f"{output_dir}/table", self.groups)
        deltas_df = changes_df.dropna(subset=list(self.groups)).select(
            *self.groups,
            *(
                when(condition, col("sign")).otherwise(0).alias(name)
                for name, condition in self.counts.items()
            ),
        )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if table.last_write(before=batch_id) is not None:
                batch_df = batch_df.unionByName(
                    table.read(before=batch_id).drop(*self.derived)
                )
            table.replace(self._add_up(batch_df), batch_id)

        writer = deltas_df.writeStream.outputMode("append").foreachBatch(write_batch)
        return LiveTable(table, [start(writer, f"{output_dir}/checkpoint", every)])

    def _add_up(self, counts_df: DataFrame) -> DataFrame:
        totals_df = counts_df.groupBy(*self.groups).agg(
            *(F.sum(name).alias(name) for name in self.counts)
        )
        nonzero_df = totals_df.filter(
            " OR ".join(f"{name} != 0" for name in self.counts)
        )
        return nonzero_df.withColumns(dict(self.derived))
