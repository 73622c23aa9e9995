"""Tests for writing WARC archives and recovering corrupt ones. All pages and corruption are synthetic."""

import base64
import gzip
import hashlib
import io
from itertools import accumulate, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plimsoll.llm.warc import QUARANTINED, read_warc, write_warc
from plimsoll.llm.warc_records import Archive, format_record
from tests.llm.corpus import collect_sorted_by_id, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"


def make_warc_record(record_id: int, block: bytes, compressed: bool) -> bytes:
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:test:{record_id}>",
        "WARC-Date": "2020-01-01",
    }
    return format_record(headers, block, compressed)


def read_archive_segments(content: bytes) -> list:
    return list(Archive(io.BytesIO(content), len(content)).stretches(0, len(content)))


@pytest.mark.parametrize("compressed", [True, False])
def test_pages_round_trip_with_duplicates_as_revisits(spark, tmp_path, compressed):
    nested = make_warc_record(0, b"inner", compressed=False).decode()
    pages = [
        (None, "http://example.com/unnumbered", "<p>é🙂</p>"),
        (1, None, None),
        (2, "http://example.com/a b\r\nWARC-Type: x", ""),
        (3, "http://example.com/é", "<p>é🙂</p>"),
        (4, "http://example.com/copy", "<p>é🙂</p>"),
        (5, "http://example.com/nested", "\r\n\r\n" + nested),
        (6, "http://example.com/long", "long " * 1_000_000),
        (7, "http://example.com/twice", "twice"),
        (7, "http://example.com/twice", "twice"),
    ]
    output_dir = str(tmp_path / "with space")
    pages_df = with_conflicting_columns(spark.createDataFrame(pages, PAGE_SCHEMA))
    assert (
        sum(
            row.records
            for row in write_warc(pages_df, output_dir, compressed=compressed).collect()
        )
        == 9
    )

    columns = (
        "refers_to",
        "record_type",
        "payload_bytes",
        "payload_digest",
        "payload",
        "url",
    )
    actual = collect_sorted_by_id(
        read_warc(spark, output_dir).select("page_id", *columns), *columns
    )
    for (_, _, html), original_id, row in zip(
        pages, [3, None, 1, None, 3, *[None] * 4], actual, strict=True
    ):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type, stored_payload = (
            ("revisit", None) if original_id else ("response", payload)
        )
        assert row[:5] == (
            original_id,
            record_type,
            len(payload),
            digest,
            stored_payload,
        )
    assert actual[2][-1] == "http://example.com/a%20b%0D%0AWARC-Type:%20x"


def test_archives_are_valid_gzip_and_revisits_reference_original_response(
    spark, tmp_path, as_if_large
):
    pages = [
        (page_id, "http://example.com/", "ab" * (page_id % 6)) for page_id in range(12)
    ]
    write_warc(
        spark.createDataFrame(pages, PAGE_SCHEMA), str(tmp_path), revisit_from_bytes=3
    )
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    )
    assert content.count(b"WARC/1.1\r\n") == 12

    headers_by_id = dict(
        read_warc(spark, str(tmp_path)).select("page_id", "fields").collect()
    )
    references = {
        page_id: headers["warc-refers-to"]
        for page_id, headers in headers_by_id.items()
        if headers["warc-type"] == "revisit"
    }
    assert references == {
        page_id: headers_by_id[page_id - 6]["warc-record-id"]
        for page_id in range(8, 12)
    }
    with pytest.raises(FileExistsError):
        write_warc(spark.createDataFrame(pages, PAGE_SCHEMA), str(tmp_path))


def test_empty_input_writes_no_records(spark, tmp_path):
    write_warc(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path / "none"))
    assert read_warc(spark, str(tmp_path / "none")).count() == 0


@settings(max_examples=300, deadline=None)
@given(
    st.booleans(),
    st.integers(0, 5),
    st.integers(0, 400),
    st.integers(0, 60),
    st.binary(max_size=30),
)
def test_corrupt_record_does_not_affect_other_records(
    compressed, corrupt_index, offset, num_removed, inserted
):
    blocks = [f"block {i} ".encode() * (i + 1) for i in range(6)]
    records = [make_warc_record(i, block, compressed) for i, block in enumerate(blocks)]
    offset %= len(records[corrupt_index])
    records[corrupt_index] = (
        records[corrupt_index][:offset]
        + inserted
        + records[corrupt_index][offset + num_removed :]
    )

    segments = read_archive_segments(b"".join(records))
    recovered = [record.block for segment in segments for record in segment.records]
    assert recovered in (blocks, blocks[:corrupt_index] + blocks[corrupt_index + 1 :])
    assert [0, *(segment.end for segment in segments)] == [
        *(segment.start for segment in segments),
        sum(map(len, records)),
    ]


@pytest.mark.parametrize(
    ("compressed", "damage", "problem"),
    [
        (True, lambda record: record[:-6] + b"\0" * 6, "gzip member is corrupt"),
        (False, lambda record: b"junk" * 10_000, "no version line"),
        (
            False,
            lambda record: record.replace(b"block", b"blokk"),
            "block digest differs",
        ),
        (
            False,
            lambda record: record.replace(b"h: 5", b"h: 99999999999"),
            "block does not end at its stated length",
        ),
        (
            False,
            lambda record: record.replace(b"WARC-Date", b"Date"),
            "header lacks warc-date",
        ),
    ],
)
def test_corrupt_segment_reports_byte_range_and_cause(compressed, damage, problem):
    records = [make_warc_record(i, b"block", compressed) for i in range(3)]
    records[1] = damage(records[1])
    byte_ranges = pairwise(accumulate(map(len, records), initial=0))
    actual = [
        ((segment.start, segment.end), segment.problem)
        for segment in read_archive_segments(b"".join(records))
    ]
    assert actual == list(zip(byte_ranges, [None, problem, None]))


def test_split_read_matches_whole_file_read(spark, tmp_path):
    nested = b"".join(
        make_warc_record(i, b"inner", compressed=i % 2 == 0) for i in range(100, 112)
    )
    records = [
        make_warc_record(i, nested if i % 5 == 0 else b"block", compressed=i % 3 == 0)
        for i in range(20)
    ]
    records[6], records[11], records[-1] = (
        b"\0" * 2_000,
        records[11][:40],
        records[-1][:-9],
    )
    (tmp_path / "damaged.warc").write_bytes(b"junk" + b"".join(records))
    (tmp_path / "empty.warc").touch()

    whole_file_rows, split_rows = (
        sorted(
            read_warc(spark, str(tmp_path), split_size)
            .select("offset", "length", "record_type")
            .collect()
        )
        for split_size in (1 << 20, 700)
    )
    assert split_rows == whole_file_rows
    assert [row.record_type for row in whole_file_rows].count(QUARANTINED) == 4 and len(
        whole_file_rows
    ) == 21
