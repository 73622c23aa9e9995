"""Exact deduplication that shuffles a few bytes per document, and full texts only for candidate duplicates.

1. Each input partition sorts its text fingerprints and sends each reducer its range, Golomb-coded.
2. Each reducer responds to every message with a bitmap marking the fingerprints it saw more than once.
3. The input partition reads its responses and rules out the rows whose fingerprint is unique.
4. The remaining candidates are grouped by their bytes, which also resolves hash collisions.

See Sanders, Schlag and Mueller, "Communication Efficient Algorithms for Fundamental Big Data
Problems", 2013. Messages and responses are written to shared storage, so a task retried on another
executor can read them. A row is ruled out only when a bitmap confirms it is unique; if rows land in
different partitions on the second scan, more of them become candidates but the result is unchanged.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, lower

from plimsoll.llm import golomb
from plimsoll.llm.ragged import lengths_to_offsets
from plimsoll.llm.survivors import deduplicate_by_group, text_hash
from plimsoll.llm.tasks import (
    Columns,
    resolve_filesystem,
    map_groups,
    map_partitions,
    slice_text_batches,
)
from plimsoll.llm.words import as_bytes, hash_texts
from plimsoll.storage import checkpoint, qualify_path, scratch_folder

_FINGERPRINTS_PER_PARTITION = 2_000_000

# Map tasks share buckets to limit the number of directories.
_MAP_TASKS_PER_BUCKET = 16


def group_exact_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", spare_bits: int = 10
) -> DataFrame:
    """Group texts that are identical after ASCII lowercasing, marking the largest id as kept.

    Returns one row per input row: ``key``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` of
    the normalised text, and ``text_hash``. About one in ``2 ** spare_bits`` unique texts is a false
    positive and is shuffled unnecessarily.

    Null text is treated as empty. Duplicate rows count towards ``group_size`` and get the same result.
    A null id is kept only if every id in its group is null. Other columns are ignored, and empty input
    produces empty output.
    """
    spark = docs.sparkSession
    rows = docs.select(
        col(key).cast("long").alias("id"),
        text_hash(text),
        coalesce(text, lit("")).alias("text"),
    )
    row_count = rows.count()
    num_reducers = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(row_count / _FINGERPRINTS_PER_PARTITION),
    )
    with scratch_folder(spark, "fingerprints") as folder:
        exchange = _FingerprintExchange(
            qualify_path(spark, folder),
            num_reducers,
            (row_count << spare_bits) // num_reducers + 1,
        )
        exchange.trade(rows)
        flagged_rows = checkpoint(exchange.screened(rows))

    # Partial aggregation reduces a large duplicate group to one text per task before the shuffle.
    candidates = flagged_rows.filter("suspect IS NOT NULL")
    group_stats = candidates.groupBy("sha256", "suspect").agg(
        F.max("id").alias("keep_id"), count("*").alias("group_size")
    )
    grouped_rows = candidates.drop("suspect").join(
        checkpoint(group_stats.drop("suspect")), "sha256"
    )
    unique_rows = flagged_rows.filter("suspect IS NULL").selectExpr(
        "*", "id AS keep_id", "1L AS group_size"
    )
    return grouped_rows.unionByName(unique_rows.drop("suspect")).select(
        col("id").alias(key),
        "keep_id",
        "group_size",
        expr("id <=> keep_id AS kept"),
        lower(F.hex("sha256")).alias("text_sha256"),
        "text_hash",
    )


def drop_exact_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Keep exactly one row per group from ``group_exact_duplicates``, preserving all columns."""
    return deduplicate_by_group(
        docs, group_exact_duplicates(docs, key, text), "text_sha256", key, text
    )


@dataclass(frozen=True)
class _FingerprintExchange:
    """Range-partitions fingerprints across ``owners`` reducers to detect duplicates.

    Reducer ``i`` handles the range ``[i * span, (i + 1) * span)``.
    """

    folder: str
    owners: int
    span: int

    def trade(self, rows: DataFrame) -> None:
        """Send text fingerprints to their reducers and write the responses to shared storage."""
        routing_schema = "sender int, owner int"
        messages = map_partitions(
            rows.select("text"),
            self._send,
            f"{routing_schema}, count long, code binary",
        )
        responses = map_groups(
            self._post(messages, "sent"),
            ["owner"],
            self._answer,
            f"{routing_schema}, bitmap binary",
        )
        self._post(responses, "answers")

    def screened(self, rows: DataFrame) -> DataFrame:
        """Compute each row's SHA-256, retaining its text as ``suspect`` unless a bitmap marks it unique."""
        return map_partitions(
            rows, self._screen, "id long, text_hash long, sha256 binary, suspect binary"
        )

    def _send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Emit one message per reducer. Each fingerprint is sent at most twice, enough to detect a duplicate."""
        fingerprints = [
            self._fingerprints(pc.ascii_lower(batch["text"]))
            for batch in slice_text_batches(batches)
        ]
        if not fingerprints:
            return
        distinct, counts = np.unique(np.concatenate(fingerprints), return_counts=True)
        reducer_ids, values = np.divmod(
            np.repeat(distinct, np.minimum(counts, 2)), self.span
        )
        target_reducers, starts = np.unique(reducer_ids, return_index=True)
        messages = np.split(values, starts[1:])
        sender_ids = np.full(len(messages), TaskContext.get().partitionId())
        yield sender_ids, target_reducers, list(map(len, messages)), list(
            map(golomb.encode, messages)
        )

    def _answer(self, messages: pa.RecordBatch) -> Columns:
        """Return a bitmap per message, in its fingerprint order, marking those received more than once."""
        counts = messages["count"].to_pylist()
        values = np.concatenate(
            list(map(golomb.decode, messages["code"].to_pylist(), counts))
        )
        _, inverse, occurrences = np.unique(
            values, return_inverse=True, return_counts=True
        )
        duplicate_masks = np.split(
            occurrences[inverse] > 1, lengths_to_offsets(counts)[1:-1]
        )
        return (
            messages["sender"],
            messages["owner"],
            [np.packbits(mask).tobytes() for mask in duplicate_masks],
        )

    def _screen(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        unique = self._unique_fingerprints(TaskContext.get().partitionId())
        for batch in slice_text_batches(batches):
            texts = pc.ascii_lower(batch["text"])
            fingerprints = self._fingerprints(texts)
            is_unique = unique[unique.searchsorted(fingerprints)] == fingerprints
            digests = [hashlib.sha256(content).digest() for content in as_bytes(texts)]
            yield batch["id"], batch["text_hash"], digests, pc.if_else(
                is_unique, None, texts
            )

    def _post(self, messages: DataFrame, kind: str) -> DataFrame:
        """Write messages to Parquet, partitioned by sender bucket, and read them back."""
        bucketed = messages.withColumn(
            "box", expr(f"sender div {_MAP_TASKS_PER_BUCKET}")
        )
        bucketed.hint("rebalance", "box").write.partitionBy("box").parquet(
            f"{self.folder}/{kind}"
        )
        return messages.sparkSession.read.schema(bucketed.schema).parquet(
            f"{self.folder}/{kind}"
        )

    def _fingerprints(self, texts: pa.Array) -> np.ndarray:
        return (hash_texts(texts) % np.uint64(self.owners * self.span)).astype(np.int64)

    def _unique_fingerprints(self, sender_id: int) -> np.ndarray:
        """Return the sender's globally unique fingerprints, sorted and followed by an upper-bound sentinel."""
        bitmaps = {
            response["owner"]: response["bitmap"]
            for response in self._fetch("answers", sender_id)
        }
        unique = [np.array([self.owners * self.span])]
        for message in self._fetch("sent", sender_id):
            duplicate_mask = np.unpackbits(
                np.frombuffer(bitmaps[message["owner"]], np.uint8),
                count=message["count"],
            )
            values = (
                golomb.decode(message["code"], message["count"])
                + message["owner"] * self.span
            )
            unique.append(values[duplicate_mask == 0])
        return np.sort(np.concatenate(unique))

    def _fetch(self, kind: str, sender_id: int) -> list[dict]:
        filesystem, bucket_path = resolve_filesystem(
            f"{self.folder}/{kind}/box={sender_id // _MAP_TASKS_PER_BUCKET}"
        )
        if filesystem.get_file_info(bucket_path).type == fs.FileType.NotFound:
            return []
        sender_filter = [("sender", "=", sender_id)]
        return pq.read_table(
            bucket_path, filesystem=filesystem, filters=sender_filter, use_threads=False
        ).to_pylist()
