"""Tests for tokenisation, chunking and best-fit sequence packing."""

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from plimsoll.llm.packing import (
    assemble_sequences,
    pack_documents,
    pack_pieces,
    plan_slots,
)
from plimsoll.llm.queries import PACKING_VOCABULARY
from plimsoll.llm.tokens import _Encoder, token_pieces, tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_text,
    with_conflicting_columns,
)


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        candidates = [load for load in loads if load + length <= capacity]
        if candidates:
            loads.remove(max(candidates))
        loads.append(max(candidates, default=0) + length)
    return sorted(loads)


def check_contiguous_loads(placements: list[tuple[int, int, int]]) -> list[int]:
    loads = Counter()
    for sequence, offset, length in sorted(placements):
        assert offset == loads[sequence]
        loads[sequence] += length
    return sorted(loads.values())


@given(st.lists(st.integers(1, 24), max_size=80))
def test_plan_matches_best_fit_decreasing(lengths):
    plan = plan_slots(Counter(lengths), 24)
    placements = []
    ranks = Counter()
    for slots in plan:
        assert slots.first_rank == ranks[slots.length]
        ranks[slots.length] = slots.end_rank
        for i in range(slots.end_rank - slots.first_rank):
            sequence, slot_index = divmod(i, slots.per_sequence)
            offset = slots.first_offset + slot_index * slots.length
            placements.append((slots.first_sequence + sequence, offset, slots.length))
    assert ranks == Counter(lengths)
    assert check_contiguous_loads(placements) == best_fit_decreasing(lengths, 24)


def test_plan_size_is_bounded_regardless_of_counts():
    assert (
        len(plan_slots({length: 10**12 // length for length in range(1, 2049)}, 2048))
        < 2 * 2048 * 12
    )
    with pytest.raises(ValueError):
        plan_slots({25: 1}, 24)


@pytest.mark.parametrize("vocabulary", [PACKING_VOCABULARY, "byte_bpe_50k.json"])
def test_pieces_contain_all_token_ids(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 15,
        "a " * 16,
        "it's<|endoftext|>x ́y",
        random_text(random.Random(1), 20_000),
    ]
    tokenizer = Tokenizer.from_file(tokenizer_file(vocabulary))
    expected = []
    for doc_id, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for start in range(0, len(ids), 16):
            piece = np.array(ids[start : start + 16], "<u4")
            expected.append((doc_id, start // 16, start, len(piece), piece.tobytes()))
    pieces_df = token_pieces(
        with_conflicting_columns(create_documents_df(spark, texts)),
        tokenizer_file(vocabulary),
        capacity=16,
    )
    assert sorted(pieces_df.collect()) == expected


@pytest.fixture(scope="module")
def encoders():
    path = tokenizer_file(PACKING_VOCABULARY)
    return _Encoder(Path(path).read_bytes()), Tokenizer.from_file(path)


FRAGMENTS = [
    *"aBJsS'.,!?- 7éÉΣİ\u030c\u0958\u00a0^",
    "Word",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@settings(deadline=None, max_examples=500)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=4
    )
)
def test_word_variants_share_cache_without_changing_token_ids(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder._folds_and_detaches
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_preserves_boundaries_of_words_with_separator_or_no_tokens(spark):
    texts = [
        random_text(random.Random(3), 2_000),
        "x^2",
        "^",
        "a ^ b ^^ c^",
        "\u00a0",
        "\u2003 d \u0301",
    ]
    path = tokenizer_file(PACKING_VOCABULARY)
    encodings = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    pieces_df = token_pieces(
        create_documents_df(spark, texts).coalesce(1), path, capacity=100_000
    )
    actual = [
        np.frombuffer(row.ids, "<u4").tolist() for row in sorted(pieces_df.collect())
    ]
    assert actual == [encoding.ids + [0] for encoding in encodings]


def test_assigns_each_piece_a_unique_slot(spark):
    rng = random.Random(2)
    texts = (
        [random_text(rng, rng.randrange(30)) for _ in range(150)]
        + ["a common text"] * 90
        + EDGE_CASE_TEXTS
    )
    doc_ids = [
        None,
        None,
        *range(148),
        *[7] * 90,
        *range(200, 200 + len(EDGE_CASE_TEXTS)),
    ]
    packed_df = pack_documents(
        create_documents_df(spark, texts, doc_ids),
        tokenizer_file(PACKING_VOCABULARY),
        capacity=64,
    )

    rows = sorted(packed_df.collect(), key=lambda row: (row.sequence_id, row.offset))
    assert sum(row.piece == 0 for row in rows) == len(texts)
    loads = check_contiguous_loads(
        [(row.sequence_id, row.offset, row.length) for row in rows]
    )
    assert loads == best_fit_decreasing([row.length for row in rows], 64)
    sequences = sorted(assemble_sequences(packed_df).collect())
    assert b"".join(row.ids for row in sequences) == b"".join(row.ids for row in rows)


def test_preserves_extra_columns(spark):
    pieces_df = with_conflicting_columns(
        spark.createDataFrame([(1, 3), (2, 5)], "doc_id long, length int")
    )
    packed_df = pack_pieces(pieces_df, capacity=8).select(
        "doc_id", "sequence_id", "offset", "rank"
    )
    assert sorted(packed_df.collect()) == [(1, 0, 5, "extra"), (2, 0, 0, "extra")]


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_documents(
            create_documents_df(spark, []), tokenizer_file(PACKING_VOCABULARY)
        ).collect()
        == []
    )
