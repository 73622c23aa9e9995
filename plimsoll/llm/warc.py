"""Write web pages to WARC archives, and recover records from archives that may be corrupt."""

import io
import re
import string
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    sha2,
    substring_index,
    unhex,
)

from plimsoll.llm.tasks import (
    SLICE_BYTES,
    Columns,
    resolve_filesystem,
    map_partitions,
    slice_text_batches,
)
from plimsoll.llm.warc_records import Archive, Record, format_record, format_sha1_digest
from plimsoll.operators.lookup import Lookup
from plimsoll.storage import checkpoint, exists, qualify_path, write_bytes

QUARANTINED = "quarantined"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_HTTP_LENGTH = re.compile(rb"(?im)^content-length: *([0-9]{1,18})\r?$")

_RANGE_SCHEMA = "path string, size long, start long, limit long"
_ENTRY_SCHEMA = (
    "path string, offset long, length long, problem string, "
    "fields map<string, string>, payload_bytes long, payload binary"
)


def write_warc(
    pages_df: DataFrame,
    output_dir: str,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    revisit_from_bytes: int = 0,
    compressed: bool = True,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row and one archive per partition; return each ``path`` and ``records`` count.

    Payloads of at least ``revisit_from_bytes`` are deduplicated: the page with the smallest id is written
    as a response and the others as revisit records that refer to it. Duplicates are found by grouping
    on digests only. Each archive is written to a temporary file and renamed when complete, so tasks are
    safe to retry. ``_SUCCESS`` marks job completion. ``output_dir`` must be empty or not exist.

    Null html becomes an empty payload, and a missing URL defaults to the record id. Rows that share the
    smallest id are all responses. A page with a null id is a revisit if a page with an id has the same
    payload. Other columns are ignored, and empty input produces a directory with no archives.
    """
    spark = pages_df.sparkSession
    if exists(spark, f"{output_dir}/*"):
        raise FileExistsError(f"{output_dir} is not empty")
    hashed_df = pages_df.select(
        col(key).cast("long").alias("id"),
        col(url).cast("binary").alias("url"),
        coalesce(html, lit("")).cast("binary").alias("text"),
    ).withColumn("sha256", unhex(sha2("text", 256)))
    originals_df = (
        hashed_df.filter(length("text") >= revisit_from_bytes)
        .groupBy("sha256")
        .agg(F.min("id").alias("original_id"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    writer = _WarcWriter(qualify_path(spark, output_dir), warc_date, compressed)
    records_df = (
        Lookup.of(originals_df, ["sha256"])
        .attach(hashed_df)
        .select("id", "url", "text", "original_id")
    )
    archives_df = checkpoint(
        map_partitions(records_df, writer.write, "path string, records long")
    )
    write_bytes(spark, f"{output_dir}/_SUCCESS", b"")
    return archives_df


def read_warc(spark: SparkSession, path: str, split_bytes: int = 2 << 30) -> DataFrame:
    """Read the archives in a directory or matching a glob, recovering every valid record.

    Each record's gzip CRC, header syntax, length and digests are validated. On failure, the reader
    skips to the next gzip member or version line that starts a valid record. The skipped bytes are
    reported as a row with ``record_type`` ``quarantined`` and the error in ``problem``, so the
    ``offset`` and ``length`` of a ``path``'s rows cover the entire file.

    Records include all their ``fields``, the ``payload``, and ``url``, ``page_id``, ``refers_to``,
    ``payload_bytes`` and ``payload_digest`` where available. A revisit has no payload of its own, so
    the last two describe the payload it refers to. Empty files produce no rows.

    Each task streams its archive, loading one member at a time. Archives larger than ``split_bytes``
    are split across tasks, after a first pass finds where the records of each byte range end.
    """
    files_df = (
        spark.read.format("binaryFile").load(path).selectExpr("path", "length AS size")
    )
    ranges_df = files_df.filter("size > 0").selectExpr(
        "*", f"explode(sequence(0L, size - 1, {split_bytes}L)) AS start"
    )
    ranges_df = checkpoint(
        ranges_df.selectExpr("*", f"least(start + {split_bytes}L, size) AS limit")
    )
    num_ranges, num_mid_file_ranges = ranges_df.selectExpr(
        "count(*)", "count_if(start > 0)"
    ).first()
    num_partitions = max(1, num_ranges)
    if num_mid_file_ranges:
        # A range may start inside a payload that looks like WARC records, so resume where prior ranges end.
        probed_df = map_partitions(
            ranges_df.repartition(num_partitions),
            _probe_range_ends,
            f"{_RANGE_SCHEMA}, end long",
        )
        preceding_window = (
            Window.partitionBy("path")
            .orderBy("start")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        aligned_df = probed_df.withColumn(
            "start", coalesce(F.max("end").over(preceding_window), lit(0))
        )
        ranges_df = checkpoint(aligned_df.filter("start < limit").drop("end"))

    fields = col("fields")
    return map_partitions(
        ranges_df.repartitionByRange(num_partitions, "path", "start"),
        _read,
        _ENTRY_SCHEMA,
    ).select(
        "path",
        "offset",
        "length",
        coalesce(fields["warc-type"], lit(QUARANTINED)).alias("record_type"),
        "problem",
        fields["warc-target-uri"].alias("url"),
        fields["page-id"].try_cast("long").alias("page_id"),
        fields["refers-to-page-id"].try_cast("long").alias("refers_to"),
        "payload_bytes",
        substring_index(fields["warc-payload-digest"], ":", -1).alias("payload_digest"),
        "fields",
        "payload",
    )


@dataclass(frozen=True)
class _WarcWriter:
    folder: str
    moment: str
    compressed: bool

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pages = (
            page for batch in slice_text_batches(batches) for page in batch.to_pylist()
        )
        if (first_page := next(pages, None)) is None:
            return
        task_context = TaskContext.get()
        filename = f"part-{task_context.partitionId():06}.warc{'.gz' if self.compressed else ''}"
        fs, output_dir = resolve_filesystem(self.folder)
        fs.create_dir(output_dir)
        temp_path = f"{output_dir}/_{filename}.{task_context.taskAttemptId()}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=SLICE_BYTES
        ) as stream:
            for record_count, page in enumerate(chain([first_page], pages), start=1):
                stream.write(
                    self._record(
                        page["id"], page["url"], page["text"], page["original_id"]
                    )
                )
        fs.move(temp_path, f"{output_dir}/{filename}")
        yield [f"{self.folder}/{filename}"], [record_count]

    def _record(
        self,
        page_id: int | None,
        url: bytes | None,
        payload: bytes,
        original_id: int | None,
    ) -> bytes:
        digest = format_sha1_digest(payload)
        record_id = self._record_id(page_id, digest)
        http_headers = _HTTP_HEAD.format(len(payload)).encode()
        fields = {
            "WARC-Type": "response",
            "WARC-Record-ID": f"<{record_id}>",
            "WARC-Date": self.moment,
            "WARC-Target-URI": (
                quote(url, safe=string.punctuation) if url else record_id
            ),
            "WARC-Payload-Digest": digest,
            "Content-Type": "application/http;msgtype=response",
            "Page-ID": page_id,
        }
        if original_id in (None, page_id):
            return format_record(fields, http_headers + payload, self.compressed)
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{self._record_id(original_id, digest)}>",
            "Refers-To-Page-ID": original_id,
        }
        return format_record(fields, http_headers, self.compressed)

    def _record_id(self, page_id: int | None, digest: str) -> str:
        """Return a deterministic id, so tasks writing revisits can derive the original response's id."""
        return uuid.uuid5(uuid.NAMESPACE_URL, f"{self.moment}/{page_id}/{digest}").urn


@contextmanager
def _open_archive(path: str, size: int) -> Iterator[Archive]:
    fs, fs_path = resolve_filesystem(path)
    with io.BufferedReader(fs.open_input_file(fs_path), SLICE_BYTES) as stream:
        yield Archive(stream, size)


def _iter_ranges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, int, int, int]]:
    return (tuple(row.values()) for batch in batches for row in batch.to_pylist())


def _probe_range_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Add the offset where reading stops after the records that start in each range, or 0 if none do."""
    for path, size, start, limit in _iter_ranges(batches):
        with _open_archive(path, size) as archive:
            first_offset = archive.next_sound_start(start, limit) if start else 0
            end = (
                0
                if first_offset is None
                else max(
                    segment.end for segment in archive.stretches(first_offset, limit)
                )
            )
        yield [path], [size], [start], [limit], [end]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    entries, buffered_bytes = [], 0
    for path, size, start, limit in _iter_ranges(batches):
        with _open_archive(path, size) as archive:
            for segment in archive.stretches(start, limit):
                metadata = (
                    path,
                    segment.start,
                    segment.end - segment.start,
                    segment.problem,
                )
                contents = list(map(_extract_record_contents, segment.records)) or [
                    (None, None, None)
                ]
                entries += [(*metadata, *content) for content in contents]
                buffered_bytes += (
                    segment.end
                    - segment.start
                    + sum(len(record.block) for record in segment.records)
                )
                if buffered_bytes >= SLICE_BYTES:
                    yield list(zip(*entries))
                    entries, buffered_bytes = [], 0
    if entries:
        yield list(zip(*entries))


def _extract_record_contents(record: Record) -> tuple:
    http_headers, payload = record.http_parts()
    if record.fields["warc-type"] != "revisit":
        return record.fields, len(payload), payload
    length_match = _HTTP_LENGTH.search(http_headers)
    return record.fields, int(length_match[1]) if length_match else None, None
