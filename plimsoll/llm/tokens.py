"""Tokenize text with a ``tokenizers`` file and split the ids into chunks that fit the sequence length."""

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from plimsoll.llm.ragged import (
    from_binary,
    lengths_to_offsets,
    owners,
    concat_ranges,
    to_binary,
    to_lists,
)
from plimsoll.llm.tasks import Columns, map_partitions, slice_text_batches
from plimsoll.llm.words import WordTokenCache, Words, split_words

_WORDS_PER_CALL = 256

# Encodes to a single token in common vocabularies and is rare in prose.
_SEPARATOR = " ^ "

# Punctuation that commonly follows a word.
_TRAILING_PUNCTUATION = ".,:;!?"


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    eos_id: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize the full text, append ``eos_id``, and split it into chunks of ``capacity`` tokens.

    A document's last chunk may be shorter. Each output row has the document's ``key``, the zero-based
    chunk index ``piece``, the token offset ``start``, the ``length``, and the ``ids`` packed as
    little-endian uint32. The tokenizer file is read on the driver and broadcast.

    Null or empty text produces one chunk containing only ``eos_id``. Rows with null or duplicate ids
    are still encoded. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    encoder_bc = docs.sparkSession.sparkContext.broadcast(
        _Encoder(Path(tokenizer_path).read_bytes())
    )

    def tokenize_and_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_text_batches(batches):
            ids, offsets = encoder_bc.value.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id).astype("<u4")
            doc_lengths = np.diff(offsets) + 1
            n_chunks = -(-doc_lengths // capacity)
            doc_idx = owners(lengths_to_offsets(n_chunks))
            chunk_idx = concat_ranges(np.zeros_like(n_chunks), n_chunks)
            chunk_lengths = np.minimum(
                doc_lengths[doc_idx] - chunk_idx * capacity, capacity
            )
            packed_ids = to_binary(ids, lengths_to_offsets(chunk_lengths))
            yield batch["id"].take(
                doc_idx
            ), chunk_idx, chunk_idx * capacity, chunk_lengths, packed_ids

    df = docs.select(
        col(key).cast("long").alias("id"), make_valid_utf8(text).alias("text")
    )
    return map_partitions(
        df,
        tokenize_and_chunk,
        f"`{key}` long, piece int, start long, length long, ids binary",
    )


@dataclass
class _Encoder:
    """A tokenizer wrapper with a per-word token cache.

    It lives as long as its broadcast variable, so a worker reuses the cache across all tasks of a job.
    """

    definition: bytes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets."""
        if not self._memo:
            ids, lengths = self._encode_each(texts.fill_null("").to_pylist())
            return ids, lengths_to_offsets(lengths)
        words = split_words(texts)
        if self._folds_and_detaches:
            return words.expand(
                *self._memo.ids(_split_trailing_punctuation(words.distinct))
            )
        return self._memo.ids(words)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memo(self) -> WordTokenCache | None:
        """The word cache, or None unless the tokenizer drops whitespace and encodes words independently."""
        probe = " One  word,\tit's\n\n2 ...\x0b3\x0cmore\r\nwords "
        per_word_ids, _ = self._encode_each(probe.split())
        return (
            WordTokenCache(self._encode_words)
            if self._ids(probe) == per_word_ids.tolist()
            else None
        )

    @cached_property
    def _folds_and_detaches(self) -> bool:
        """Whether the tokenizer is case-insensitive and encodes trailing punctuation separately."""
        added_stems = (
            token.content.strip(_TRAILING_PUNCTUATION)
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = " ".join(
            f"WoRd{punct} Élan{punct}{punct}" for punct in _TRAILING_PUNCTUATION
        )
        split_probe = " ".join(
            f"word {punct} Élan {punct}{punct}" for punct in _TRAILING_PUNCTUATION
        )
        return all(stem and not stem.isalpha() for stem in added_stems) and self._ids(
            probe
        ) == self._ids(split_probe)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_each(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text separately and return the flattened token ids and per-text token counts."""
        encoded = list(map(self._ids, texts))
        return np.fromiter(chain.from_iterable(encoded), np.int32), np.fromiter(
            map(len, encoded), np.int64
        )

    def _encode_joined(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Like ``_encode_each``, but encode all words in one call with a separator after each.

        This is twice as fast as having the tokenizer map tokens back to words. If a word also produces
        the separator's id, the boundaries are ambiguous and each word is encoded separately instead.
        """
        ids = np.array(self._ids(_SEPARATOR.join([*words, ""])), np.int32)
        separator_ids = self._ids(_SEPARATOR)
        if len(separator_ids) == 1 and len(
            ends := np.flatnonzero(ids == separator_ids[0])
        ) == len(words):
            return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1
        return self._encode_each(words)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_batches = list(
            batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL)
        ) or [()]
        ids, lengths = map(np.concatenate, zip(*map(self._encode_joined, word_batches)))
        return ids, lengths_to_offsets(lengths)


def _split_trailing_punctuation(words: pa.Array) -> Words:
    """Lowercase ASCII and split off trailing punctuation so ``Word,`` and ``word`` share a cache entry.

    Only alphabetic words with optional trailing punctuation are changed. Punctuation is split off only
    after an ASCII letter, since normalising other letters may leave a combining mark that attaches to it.
    """
    stems = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
    is_alpha = pc.utf8_is_alpha(stems)
    content, offsets = from_binary(pc.if_else(is_alpha, pc.ascii_lower(words), words))
    stem_ends = offsets[:-1] + pc.binary_length(stems).to_numpy()
    alpha_idx = np.flatnonzero(is_alpha.to_numpy(zero_copy_only=False))
    split_idx = alpha_idx[content[stem_ends[alpha_idx] - 1] < 128]
    bounds = np.repeat(offsets, 2)[1:]
    bounds[2 * split_idx + 1] = stem_ends[split_idx]
    return Words.of(
        to_lists(
            to_binary(content, bounds).cast(pa.string()), 2 * np.arange(len(offsets))
        )
    )
