"""Tests for Golomb coding and exact deduplication."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from plimsoll.llm import golomb
from plimsoll.llm.exact_dedup import (
    _FingerprintExchange,
    drop_exact_duplicates,
    group_exact_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    fold,
    random_text,
    with_conflicting_columns,
)


@given(st.lists(st.integers(0, 2**60) | st.integers(0, 5), min_size=1, max_size=50))
def test_golomb_encoding_round_trips(numbers):
    values = np.array(sorted(numbers))
    assert golomb.decode(golomb.encode(values), len(values)).tolist() == values.tolist()


def test_golomb_encoded_size_is_near_entropy_bound():
    values = np.sort(np.random.default_rng(1).integers(10_000 << 10, size=10_000))
    assert 8 * len(golomb.encode(values)) / len(values) < 11.7


@pytest.mark.parametrize("spare_bits", [0, 10])
def test_groups_match_reference_despite_fingerprint_collisions(spark, spare_bits):
    rng = random.Random(1)
    long_text = "long " * 1_000_000
    texts = [random_text(rng, 2, 25) for _ in range(400)] + ["Hot", "hOT"] * 100
    texts += [
        *EDGE_CASE_TEXTS,
        "É",
        "é",
        long_text + "a",
        long_text + "A",
        long_text + "b",
    ]
    rng.shuffle(texts)

    ids_by_text = {}
    for doc_id, text in enumerate(texts):
        ids_by_text.setdefault(fold(text), []).append(doc_id)
    digests = {text: hashlib.sha256(text.encode()).hexdigest() for text in ids_by_text}
    expected = [
        (
            ids_by_text[text][-1],
            len(ids_by_text[text]),
            doc_id == ids_by_text[text][-1],
            digests[text],
        )
        for doc_id, text in enumerate(map(fold, texts))
    ]
    groups_df = group_exact_duplicates(
        with_conflicting_columns(create_documents_df(spark, texts)),
        spare_bits=spare_bits,
    )
    assert (
        collect_sorted_by_id(groups_df, "keep_id", "group_size", "kept", "text_sha256")
        == expected
    )


def test_flags_duplicate_candidates_even_if_partitioning_changes_between_scans(
    spark, tmp_path
):
    exchange = _FingerprintExchange(f"file:{tmp_path}", owners=3, span=1 << 30)

    def create_input_df(num_partitions: int):
        ids_df = spark.range(100, numPartitions=num_partitions)
        return ids_df.selectExpr("id", "id AS text_hash", "string(id % 95) AS text")

    exchange.trade(create_input_df(4))
    duplicate_ids = {*range(5), *range(95, 100)}
    candidates, repartitioned_candidates = (
        {
            row.id
            for row in exchange.screened(create_input_df(n)).collect()
            if row.suspect
        }
        for n in (4, 20)
    )
    assert candidates == duplicate_ids and repartitioned_candidates > duplicate_ids


def test_keeps_one_row_per_duplicate_group(spark):
    rows = [
        (None, "z"),
        (None, "a"),
        (1, "A"),
        (2, "b"),
        (2, "b"),
        (3, "c"),
        (3, "d"),
        (4, "D"),
        (5, None),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
        )
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_by_id(deduped_df, "doc_id", "text") == [
        (None, "z"),
        (1, "A"),
        (2, "b"),
        (3, "c"),
        (4, "D"),
        (5, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert group_exact_duplicates(create_documents_df(spark, [])).collect() == []
