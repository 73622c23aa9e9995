"""SentencePiece encoding and decoding with the unigram language model (Kudo, 2018).

Text is segmented into the pieces with the highest total log score. Out-of-vocabulary characters use
byte fallback. Text is not normalised, and a literal ``▁`` is encoded as bytes rather than
treated as a space, so the encode/decode round trip is lossless.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from plimsoll.llm.double_array import DoubleArray
from plimsoll.llm.ragged import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    sums,
    to_binary,
    to_lists,
)
from plimsoll.llm.tasks import Columns, with_computed_columns
from plimsoll.llm.words import WordTokenCache, Words

MARKER = "▁"

# SentencePiece's penalty for an unknown character (relative to the lowest score) and its surface form.
_UNKNOWN_PENALTY = 10.0
_UNKNOWN_SURFACE = " ⁇ ".encode()

_SPACE = ord(" ")


@dataclass
class PieceModel:
    """A unigram vocabulary with ``surfaces`` and log ``scores`` indexed by token id.

    ``byte_ids`` maps each byte to its fallback token id. Surface forms and ``trie`` keys use a space in
    place of the whitespace marker. If ``dummy_prefix`` is set, a space is prepended before encoding.
    """

    surfaces: pa.BinaryArray
    scores: np.ndarray
    byte_ids: np.ndarray
    trie: DoubleArray
    unknown_score: float
    dummy_prefix: bool
    spans_words: bool

    @classmethod
    def of(
        cls,
        pieces: Sequence[tuple[str, float] | None],
        unknown_id: int = 0,
        dummy_prefix: bool = True,
    ) -> "PieceModel":
        """Build a model from ``(piece, score)`` pairs indexed by id, with None for ids that have no text.

        All byte fallback pieces, ``<0x00>`` to ``<0xFF>``, are required.
        """
        surfaces = [b""] * len(pieces)
        scores = np.zeros(len(pieces))
        surface_to_id = {}
        byte_ids = {}
        for piece_id, (piece, score) in (
            (i, entry) for i, entry in enumerate(pieces) if entry
        ):
            if match := re.fullmatch("<0x([0-9A-F]{2})>", piece):
                surfaces[piece_id], byte_ids[int(match[1], 16)] = (
                    bytes.fromhex(match[1]),
                    piece_id,
                )
            else:
                surfaces[piece_id], scores[piece_id] = (
                    piece.replace(MARKER, " ").encode(),
                    score,
                )
                surface_to_id[surfaces[piece_id]] = piece_id
        if len(byte_ids) < 256:
            raise ValueError("the vocabulary has no byte fallback")
        surfaces[unknown_id] = _UNKNOWN_SURFACE
        return cls(
            surfaces=pa.array([*surfaces, _UNKNOWN_SURFACE], pa.binary()),
            scores=scores,
            byte_ids=np.array([byte_ids[byte] for byte in range(256)], np.int32),
            trie=DoubleArray.of(surface_to_id),
            unknown_score=scores.min() - _UNKNOWN_PENALTY,
            dummy_prefix=dummy_prefix,
            spans_words=any(b" " in surface.lstrip(b" ") for surface in surface_to_id),
        )

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load the pieces and scores from a SentencePiece model file.

        BPE vocabularies store negative ranks instead of log probabilities. These are converted using
        Zipf's law, under which a piece's probability is inversely proportional to its rank.
        """
        processor = SentencePieceProcessor(model_file=path)
        scores = np.array(
            [
                processor.get_score(piece_id)
                for piece_id in range(processor.get_piece_size())
            ]
        )
        if np.array_equal(scores, scores.round()):
            inverse_ranks = 1 / (1 + np.minimum(-scores, len(scores)))
            scores = np.log(inverse_ranks / inverse_ranks[scores < 0].sum())
        pieces = [
            (
                None
                if processor.is_control(piece_id)
                or processor.is_unknown(piece_id)
                or processor.is_unused(piece_id)
                else (processor.id_to_piece(piece_id), score)
            )
            for piece_id, score in enumerate(scores.astype(np.float32).tolist())
        ]
        return cls.of(
            pieces,
            processor.unk_id(),
            processor.encode("a", out_type=str)[0].startswith(MARKER),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets."""
        content, offsets = from_binary(texts)
        if self.dummy_prefix:
            nonempty = np.diff(offsets) > 0
            content = np.insert(content, offsets[:-1][nonempty], _SPACE)
            offsets = offsets + lengths_to_offsets(nonempty)
        # Unless pieces span words, each word and its leading spaces can be segmented independently.
        is_boundary = np.zeros(len(content) + 1, bool)
        if not self.spans_words:
            is_boundary[1:-1] = (content[1:] == _SPACE) & (content[:-1] != _SPACE)
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        return self._memo.ids(
            Words.of(to_lists(to_binary(content, bounds), bounds.searchsorted(offsets)))
        )

    def decode(self, id_lists: pa.Array) -> pa.BinaryArray:
        """Decode each list of token ids to bytes."""
        ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
        vocab_size = len(self.scores)
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, vocab_size)
        content, piece_offsets = from_binary(self.surfaces.take(ids))
        offsets = piece_offsets[
            lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        has_prefix = (np.diff(offsets) > 0) & self.dummy_prefix
        has_prefix[has_prefix] = content[offsets[:-1][has_prefix]] == _SPACE
        return to_binary(
            np.delete(content, offsets[:-1][has_prefix]),
            offsets - lengths_to_offsets(has_prefix),
        )

    @cached_property
    def _memo(self) -> WordTokenCache:
        return WordTokenCache(self._split, capacity=300_000)

    def _split(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and offsets of each word's highest-scoring segmentation."""
        content, offsets = from_binary(words)
        starts, ends, ids = self._lattice(content, offsets)
        scores = np.where(ids < 0, self.unknown_score, self.scores[ids])
        path = _viterbi_path(starts, ends, scores, len(content))

        token_at = np.full(len(content), -1, np.int32)
        token_at[starts[path]] = ids[path]
        unknown_edges = path[ids[path] < 0]
        fallback_positions = concat_ranges(
            starts[unknown_edges], ends[unknown_edges] - starts[unknown_edges]
        )
        token_at[fallback_positions] = self.byte_ids[content[fallback_positions]]
        token_positions = np.flatnonzero(token_at >= 0)
        return token_at[token_positions], token_positions.searchsorted(offsets)

    def _lattice(
        self, content: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, end and piece id of every lattice edge, with id -1 for unknown characters."""
        remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(content))
        is_char_boundary = np.append(content & 0xC0 != 0x80, True)
        is_char_boundary[offsets] = True
        char_offsets = np.flatnonzero(is_char_boundary)
        unmatched_len = np.zeros(len(content), np.int32)
        unmatched_len[char_offsets[:-1]] = np.diff(char_offsets)

        edges = []
        for length, (starts, ids) in enumerate(
            self.trie.matches(content, remaining * (unmatched_len > 0)), start=1
        ):
            unmatched_len[starts[unmatched_len[starts] == length]] = 0
            edges.append(np.array([starts, starts + length, ids], np.int32))
        starts = np.flatnonzero(unmatched_len)
        edges.append(
            np.array(
                [starts, starts + unmatched_len[starts], np.full(len(starts), -1)],
                np.int32,
            )
        )
        return tuple(np.concatenate(edges, axis=1))


def _viterbi_path(
    starts: np.ndarray, ends: np.ndarray, scores: np.ndarray, size: int
) -> np.ndarray:
    """Return the edges of the highest-scoring path from 0 to ``size``. Ties go to the longer last piece.

    Positions that no edge spans are cut points, which every path must visit. The segments between them
    are independent, so they are vectorised and advance together one byte per step.
    """
    n_spanning = np.cumsum(
        np.bincount(starts + 1, minlength=size + 1)
        - np.bincount(ends, minlength=size + 1)
    )
    cut_points = np.flatnonzero(n_spanning == 0)
    depths = starts - np.repeat(cut_points[:-1], np.diff(cut_points))[starts]
    # A narrow dtype enables radix sort, and a stable order keeps memory access sequential in each step.
    by_depth = depths.astype(np.min_scalar_type(depths.max(initial=0))).argsort(
        kind="stable"
    )

    best_scores = np.full(size + 1, -np.inf)
    backpointers = np.zeros(size + 1, np.int64)
    for depth, (lo, hi) in enumerate(
        pairwise(lengths_to_offsets(np.bincount(depths)).tolist())
    ):
        edges = by_depth[lo:hi]
        path_scores = scores[edges] + (best_scores.take(starts[edges]) if depth else 0)
        targets = ends[edges]
        improved = np.flatnonzero(path_scores > best_scores.take(targets))
        best_scores.put(targets[improved], path_scores[improved])
        backpointers.put(targets[improved], edges[improved])

    on_path = np.zeros(len(starts), bool)
    positions = cut_points[1:]
    while len(positions):
        edges = backpointers[positions]
        on_path[edges] = True
        positions = starts[edges[depths[edges] > 0]]
    return np.flatnonzero(on_path)


def with_piece_ids(docs: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """Encode the full text and add its token ``ids``, total ``log_score`` and ``n_byte_pieces``.

    Byte fallback pieces do not count towards the score. Null or empty text has no ids. Rows are encoded
    independently, so duplicates are safe. Existing columns with the output names are overwritten, and
    empty input returns an empty DataFrame.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def encode(texts: pa.Array) -> Columns:
        ids, offsets = model_bc.value.encode(texts)
        is_byte = np.isin(ids, model_bc.value.byte_ids, kind="table")
        return (
            to_lists(ids, offsets),
            sums(model_bc.value.scores[ids], offsets),
            sums(is_byte, offsets),
        )

    schema = "ids array<int>, log_score double, n_byte_pieces long"
    return with_computed_columns(docs, text, encode, schema)


def with_decoded(df: DataFrame, model: PieceModel, ids: str = "ids") -> DataFrame:
    """Decode each list of token ids into a ``decoded`` text column.

    A null or empty list decodes to an empty string. Control ids are skipped, null or unknown ids decode
    to `` ⁇ ``, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    model_bc = df.sparkSession.sparkContext.broadcast(model)
    binary_df = with_computed_columns(
        df, ids, lambda batch: [model_bc.value.decode(batch)], "decoded binary"
    )
    return binary_df.withColumn(
        "decoded", make_valid_utf8(col("decoded").cast("string"))
    )
