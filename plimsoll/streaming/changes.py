"""Convert versioned messages into a changelog so that aggregates can account for corrections."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    lit,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import IntegralType

from plimsoll.functions.arrays import register_pickle_by_value
from plimsoll.operators.columns import tagged_union

register_pickle_by_value(__name__)

# A null version sorts below all other versions.
_MIN_VERSION = -(2**63)

# Approximate bytes of messages a task buffers before flushing them as one serialized batch per shard.
_BATCH_BUFFER_BYTES = 32 << 20


def build_changelog(*feeds: DataFrame, shards: int = 4_096) -> DataFrame:
    """Track the latest message per key in each feed and emit the merged record whenever it changes.

    Each feed's columns are the key, two integer version columns (major, minor), and any value columns.
    A record combines the values of all feeds, with nulls for feeds that have no message for the key.
    A change retracts the old record with ``sign`` -1 and emits the new one with +1. The old record
    comes from state, which holds one message per key and feed, so earlier input is never reread.

    The per-row input, output and state overhead of Spark's stateful Python operator far exceeds the cost
    of tracking a key. Keys are therefore hashed into ``shards`` compressed state rows, messages and changes
    are passed as serialized Arrow batches, and a micro-batch rewrites only the shards it modifies. The shard
    count must stay fixed for the lifetime of a checkpoint; use roughly one shard per 10,000 keys.
    """
    num_feeds = len(feeds)
    value_schemas = {}
    feed_dfs = {}
    has_integer_keys = all(
        isinstance(feed.schema[0].dataType, IntegralType) for feed in feeds
    )
    for feed_no, feed in enumerate(feeds):
        key, major, minor, *value_cols = feed.columns
        value_schemas[f"_{feed_no}"] = feed.select(*value_cols).schema
        version_cols = (
            coalesce(col(name).cast("bigint"), lit(_MIN_VERSION))
            for name in (major, minor)
        )
        # JSON encoding lets values of any type share one column and be compared.
        key = col(key).cast("bigint") if has_integer_keys else to_json(array(key))
        feed_dfs[feed_no] = feed.select(
            key, *version_cols, to_json(struct(*value_cols))
        ).toDF("key", "major", "minor", "values")
    json_fields = [(name, pa.string()) for name in value_schemas]
    change_schema = pa.schema([("sign", pa.int32()), *json_fields])
    message_schema = pa.schema(
        {
            "key": pa.int64() if has_integer_keys else pa.string(),
            "feed_no": pa.int16(),
            "major": pa.int64(),
            "minor": pa.int64(),
            "values": pa.string(),
        }
    )

    def update_shard_state(_, batches, state):
        state_batches = list(pa.ipc.open_stream(state.get[0])) if state.exists else []
        payloads = (
            payload for batch in batches for payload in batch["parcel"].tolist()
        )
        messages = pa.concat_batches(
            [
                *state_batches,
                *(_deserialize_batch(payload, message_schema) for payload in payloads),
            ]
        )
        num_stored = sum(map(len, state_batches))
        old_indices, new_indices = _find_latest_indices(messages, num_stored, num_feeds)
        if (new_indices >= num_stored).any():
            state.update(
                (_compress_messages(messages.take(new_indices[new_indices >= 0])),)
            )
            if len(
                changes := pa.record_batch(
                    _build_change_arrays(messages["values"], old_indices, new_indices),
                    schema=change_schema,
                )
            ):
                yield pd.DataFrame({"parcel": [changes.serialize().to_pybytes()]})

    def deserialize_changes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _deserialize_batch(payload.as_py(), change_schema)
            for batch in batches
            for payload in batch["parcel"]
        )

    changes_df = (
        tagged_union(feed_dfs, "feed_no")
        .withColumn("shard", pmod(xxhash64("key"), lit(shards)))
        .mapInArrow(
            lambda batches: _serialize_batches(batches, message_schema),
            "shard bigint, parcel binary",
        )
        .groupBy("shard")
        .applyInPandasWithState(
            update_shard_state,
            outputStructType="parcel binary",
            stateStructType="messages binary",
            outputMode="append",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
        .mapInArrow(
            deserialize_changes,
            ", ".join(["sign int", *(f"{name} string" for name in value_schemas)]),
        )
    )
    parsed_cols = {
        name: from_json(name, schema) for name, schema in value_schemas.items()
    }
    return changes_df.withColumns(parsed_cols).select(
        "sign", *(f"{name}.*" for name in parsed_cols)
    )


def _serialize_batches(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    def serialize_by_shard(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        messages = pa.concat_batches(buffer).sort_by("shard")
        shard_ids, row_counts = np.unique(
            messages["shard"].to_numpy(), return_counts=True
        )
        messages, ends = (
            messages.select(schema.names).cast(schema),
            row_counts.cumsum().tolist(),
        )
        payloads = [
            messages[start:end].serialize().to_pybytes()
            for start, end in zip([0, *ends], ends)
        ]
        return pa.record_batch({"shard": shard_ids, "parcel": payloads})

    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= _BATCH_BUFFER_BYTES:
            yield serialize_by_shard(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield serialize_by_shard(buffer)


def _deserialize_batch(payload: bytes, schema: pa.Schema) -> pa.RecordBatch:
    return pa.ipc.read_record_batch(pa.py_buffer(payload), schema)


def _compress_messages(messages: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, messages.schema, options=options) as writer:
        writer.write_batch(messages)
    return sink.getvalue().to_pybytes()


def _find_latest_indices(
    messages: pa.RecordBatch, num_stored: int, num_feeds: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the latest message's index per key and feed (-1 if none), among stored and among all messages.

    The first ``num_stored`` messages come from state and are unique per key and feed.
    Version ties resolve to the first occurrence.
    """
    keys = messages["key"].dictionary_encode(null_encoding="encode")
    group_ids = (
        keys.indices.to_numpy().astype(np.intp) * num_feeds
        + messages["feed_no"].to_numpy()
    )
    num_groups = len(keys.dictionary) * num_feeds
    row_indices = np.arange(len(messages))
    old_indices = np.full(num_groups, -1)
    new_indices = np.full(num_groups, len(messages))
    old_indices[group_ids[:num_stored]] = row_indices[:num_stored]
    for name in ("major", "minor"):
        versions = messages[name].to_numpy()[row_indices]
        max_versions = np.full(num_groups, _MIN_VERSION)
        np.maximum.at(max_versions, group_ids, versions)
        is_latest = versions == max_versions[group_ids]
        group_ids = group_ids[is_latest]
        row_indices = row_indices[is_latest]
    np.minimum.at(new_indices, group_ids, row_indices)
    new_indices[new_indices == len(messages)] = -1
    return old_indices.reshape(-1, num_feeds), new_indices.reshape(-1, num_feeds)


def _build_change_arrays(
    values: pa.Array, old_indices: np.ndarray, new_indices: np.ndarray
) -> list[pa.Array]:
    """Return sign and per-feed value arrays with the old record (if any) and new record of each changed key."""
    codes = np.append(values.dictionary_encode().indices.to_numpy(), -1)
    is_changed = (codes[old_indices] != codes[new_indices]).any(axis=1)
    emit_mask = np.column_stack(
        [is_changed & (old_indices >= 0).any(axis=1), is_changed]
    )
    signs = np.broadcast_to(np.array([-1, 1], np.int32), emit_mask.shape)[emit_mask]
    record_indices = np.stack([old_indices, new_indices], axis=1)[emit_mask]
    return [
        pa.array(signs),
        *(
            values.take(pa.array(indices, mask=indices < 0))
            for indices in record_indices.T
        ),
    ]
