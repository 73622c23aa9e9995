"""Tests for the double-array trie and unigram encoding against brute force and the SentencePiece library."""

import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from plimsoll.llm.double_array import DoubleArray
from plimsoll.llm.queries import PIECE_VOCABULARY
from plimsoll.llm.ragged import to_lists
from plimsoll.llm.sentence_pieces import PieceModel, with_decoded, with_piece_ids
from plimsoll.llm.tokens import tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    random_text,
    with_conflicting_columns,
)

BYTE_PIECES = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(tokenizer_file(PIECE_VOCABULARY))


def encode(model: PieceModel, texts: list[str]) -> pa.ListArray:
    return to_lists(*model.encode(pa.array(texts, pa.string())))


@given(st.sets(st.binary(min_size=1, max_size=4), max_size=40), st.data())
def test_trie_finds_every_key_at_every_position(keys, data):
    key_ids = {key: key_id for key_id, key in enumerate(keys)}
    content = b"".join(
        data.draw(
            st.lists(st.sampled_from([*sorted(keys), b"\0", b"\xff"]), max_size=8)
        )
    )
    remaining_bytes = np.arange(len(content), 0, -1)
    matches = DoubleArray.of(key_ids).matches(
        np.frombuffer(content, np.uint8), remaining_bytes
    )
    actual = {
        (offset, size, key_id)
        for size, match in enumerate(matches, start=1)
        for offset, key_id in zip(*match)
    }
    assert actual == {
        (offset, len(key), key_id)
        for key, key_id in key_ids.items()
        for offset in range(len(content))
        if content.startswith(key, offset)
    }


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("ab▁", min_size=2, max_size=4), st.integers(-12, -1), max_size=12
    ),
    st.lists(st.text("ab ", min_size=1, max_size=10), max_size=4),
)
def test_selects_highest_scoring_segmentation(multi_char_scores, texts):
    scores = {"a": -4, "b": -5, "▁": -3, **multi_char_scores}
    model = PieceModel.of([None, *BYTE_PIECES, *scores.items()])

    def find_best_score(suffix: str) -> int:
        return max(
            (
                score + find_best_score(suffix[len(piece) :])
                for piece, score in scores.items()
                if suffix.startswith(piece)
            ),
            default=0,
        )

    encoded = encode(model, texts)
    assert model.decode(encoded).to_pylist() == [text.encode() for text in texts]
    for text, ids in zip(texts, encoded.to_pylist()):
        assert model.scores[ids].sum() == find_best_score("▁" + text.replace(" ", "▁"))


def serialize_unigram_model(pieces: dict[str, float]) -> bytes:
    """Build the protocol buffer for a unigram model that uses byte fallback and preserves whitespace."""

    def serialize_piece(text: str, score: float, piece_type: int) -> bytes:
        fields = b"\x0a%c%b\x15%b\x18%c" % (
            len(text.encode()),
            text.encode(),
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%b" % (len(fields), fields)

    normal_type, unknown_type, byte_type = 1, 2, 6
    entries = [
        ("<unk>", 0, unknown_type),
        *((*piece, byte_type) for piece in BYTE_PIECES),
    ]
    entries += [(*piece, normal_type) for piece in pieces.items()]
    trainer_spec = b"\x12\x05\x18\x01\x98\x02\x01"
    normalizer_spec = b"\x1a\x02\x20\x00"
    return (
        b"".join(serialize_piece(*entry) for entry in entries)
        + trainer_spec
        + normalizer_spec
    )


def test_unigram_ids_match_sentencepiece(tmp_path):
    rng = random.Random(1)
    path = tmp_path / "unigram.model"
    stems = ("".join(rng.choices("abcé", k=rng.randint(1, 4))) for _ in range(150))
    pieces = ["▁", *"abcé", *("▁" * rng.randrange(3) + stem for stem in stems)]
    path.write_bytes(
        serialize_unigram_model({piece: -rng.randint(4, 24) / 4 for piece in pieces})
    )
    texts = [
        "".join(rng.choices("aabbcé  \n🦩", k=rng.randrange(60))) for _ in range(500)
    ]
    expected = SentencePieceProcessor(model_file=str(path)).encode(texts)
    assert encode(PieceModel.load(str(path)), texts).to_pylist() == expected


def test_bpe_vocabulary_token_count_is_close_to_sentencepiece(spark, small_dir, model):
    texts = (
        spark.read.parquet(f"{small_dir}/documents.parquet")
        .toArrow()["text"]
        .to_pylist()
    )
    bpe_ids = SentencePieceProcessor(
        model_file=tokenizer_file(PIECE_VOCABULARY)
    ).encode(texts)
    assert len(encode(model, texts).flatten()) == pytest.approx(
        sum(map(len, bpe_ids)), rel=0.03
    )


@settings(deadline=None)
@given(st.lists(st.text() | st.text(" ▁a\n"), max_size=5))
def test_round_trip_preserves_arbitrary_text(model, texts):
    assert model.decode(encode(model, texts)).to_pylist() == [
        text.encode() for text in texts
    ]


def test_spark_round_trip_handles_edge_cases(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n🦩",
        "a\n🦩",
        "<s> <0x41>",
        " " * 3_000,
        random_text(random.Random(1), 500_000),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, texts))
    rows = collect_sorted_by_id(
        with_decoded(with_piece_ids(docs_df, model), model), "decoded", "n_byte_pieces"
    )
    assert [decoded for decoded, _ in rows] == [text or "" for text in texts]
    assert rows[len(EDGE_CASE_TEXTS)][1] == 5
    assert with_piece_ids(create_documents_df(spark, []), model).collect() == []


def test_decode_handles_null_special_and_invalid_ids(spark, model):
    id_lists = [None, [], [1, 2], [0, None, -1, 32_000], [int(model.byte_ids[0xFF])]]
    df = spark.createDataFrame(enumerate(id_lists), "doc_id long, ids array<int>")
    assert collect_sorted_by_id(with_decoded(df, model), "decoded") == [
        "",
        "",
        "",
        "⁇  ⁇  ⁇  ⁇ ",
        "�",
    ]
