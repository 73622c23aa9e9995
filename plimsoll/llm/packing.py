"""Best-fit bin packing of token pieces into training sequences, planned from a histogram of piece lengths.

Pieces of equal length are interchangeable, as are sequences with equal remaining capacity. The plan
therefore assigns pieces in bulk, and its size depends only on the capacity (Krell et al., "Efficient
Sequence Packing without Cross-contamination", 2021). It produces exactly as many sequences as running
best-fit decreasing on the individual pieces.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from plimsoll.llm.tokens import token_pieces
from plimsoll.session import collect_at_most, create_small_dataframe
from plimsoll.storage import checkpoint


class SlotRange(NamedTuple):
    """Assigns pieces of one length with ranks in ``[first_rank, end_rank)`` to consecutive sequences.

    Each sequence holds ``per_sequence`` contiguous pieces, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    count: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Build a best-fit decreasing plan: longest pieces first, each into the fullest sequence it fits.

    Each length adds at most two sequence runs, and each fill at least halves a run's remaining
    capacity, so the plan has at most ``2 * capacity * (log2(capacity) + 1)`` entries.
    """
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    plan, open_runs, n_sequences = [], [], 0
    for length, total in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < total:
            best_idx = bisect_left(open_runs, (length,))
            is_new = best_idx == len(open_runs)
            remaining, start, n_available = (
                (capacity, n_sequences, total) if is_new else open_runs.pop(best_idx)
            )
            per_seq = min(remaining // length, total - rank)
            n_used = min(n_available, (total - rank) // per_seq)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    rank + n_used * per_seq,
                    start,
                    per_seq,
                    capacity - remaining,
                )
            )
            rank += n_used * per_seq
            insort(open_runs, _SequenceRun(remaining - per_seq * length, start, n_used))
            if is_new:
                n_sequences += n_used
            elif n_used < n_available:
                insort(
                    open_runs,
                    _SequenceRun(remaining, start + n_used, n_available - n_used),
                )
    return plan


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, key: str = "doc_id"
) -> DataFrame:
    """Add a ``sequence_id`` and a contiguous ``offset`` to pieces with ``length`` and ``key`` columns.

    Each piece is assigned a slot by its rank among pieces of the same length. Ranks are computed within
    each input partition and offset by the counts of preceding partitions, so a heavily skewed length
    is never sorted in a single task. Partitioning affects which pieces share a sequence, but not the
    number of sequences.

    Duplicate rows and null ids get their own slots. Other columns are preserved, but existing
    ``sequence_id`` and ``offset`` columns are replaced. Empty input produces an empty DataFrame.
    """
    spark = pieces.sparkSession
    checkpointed_df = checkpoint(
        pieces.select(
            struct("*").alias("row"),
            col("length").cast("long"),
            spark_partition_id().alias("part"),
        )
    )
    counts_df = checkpoint(checkpointed_df.groupBy("length", "part").count())
    histogram = dict(
        collect_at_most(counts_df.groupBy("length").sum("count"), capacity, "lengths")
    )
    schema = ", ".join(f"{name} long" for name in SlotRange._fields)
    plan_df = create_small_dataframe(spark, plan_slots(histogram, capacity), schema)

    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("part"))
    rank_offsets_df = counts_df.select(
        "length", "part", (running_count - col("count")).alias("before")
    )
    local_rank = row_number().over(
        Window.partitionBy("length", "part").orderBy(col("row")[key])
    )
    passthrough_cols = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    return (
        checkpointed_df.withColumn("place", local_rank)
        .join(rank_offsets_df, ["length", "part"])
        .withColumn("rank", expr("before + place - 1"))
        .join(broadcast(plan_df), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .select(
            *(col("row")[name].alias(name) for name in passthrough_cols),
            expr(
                "first_sequence + (rank - first_rank) div per_sequence AS sequence_id"
            ),
            expr(
                "first_offset + (rank - first_rank) % per_sequence * length AS offset"
            ),
        )
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    eos_id: int = 0,
    key: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents with ``token_pieces`` and assign the pieces to sequences with ``pack_pieces``."""
    return pack_pieces(
        token_pieces(docs, tokenizer_path, capacity, eos_id, key, text_col),
        capacity,
        key,
    )


def assemble_sequences(packed_df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and its pieces' ``documents`` and ``offsets``."""
    pieces = sort_array(
        collect_list(struct("offset", col(key).alias("document"), "ids"))
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("pieces.document").alias("documents"),
            col("pieces.offset").alias("offsets"),
        )
    )
