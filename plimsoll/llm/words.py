"""Split batches of texts into dictionary-encoded words, so each distinct word is processed once."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from plimsoll.llm.ragged import lengths_to_offsets, concat_ranges

# The multipliers of the SplitMix64 generator.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text ``i`` consists of ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, word_lists: pa.ListArray) -> "Words":
        """Dictionary-encode one list of words per text, dropping empty strings."""
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
        is_empty = pc.binary_length(encoded.dictionary).to_numpy() == 0
        empty_indices = np.flatnonzero(is_empty[codes])
        return cls(
            encoded.dictionary,
            np.delete(codes, empty_indices),
            offsets - empty_indices.searchsorted(offsets),
        )

    def expand(
        self, values: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand one list of values per distinct word into flat values and per-text offsets."""
        lengths = np.diff(offsets)[self.codes]
        return (
            values[concat_ranges(offsets[self.codes], lengths)],
            lengths_to_offsets(lengths)[self.offsets],
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. A null text has no words."""
    return Words.of(pc.ascii_split_whitespace(texts.fill_null("")))


def split_lowercase_words(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split the texts into words."""
    return split_words(pc.ascii_lower(texts))


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Convert each text to a UTF-8 encoded Python ``bytes`` object."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each text that is stable across processes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(texts)), np.uint64, len(texts)
    )


def chain_hashes(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Combine two arrays of hashes element-wise. The result depends on argument order."""
    mixed = earlier * _STEP + later
    mixed ^= mixed >> np.uint64(31)
    mixed *= _SCRAMBLE
    return mixed


class WordTokenCache:
    """Caches token ids by word, so that a worker encodes each word roughly once.

    ``encode`` returns the token ids and offsets for distinct words. The cache is cleared when it
    exceeds ``capacity`` words or the words take more than ``16 * capacity`` bytes.
    """

    def __init__(
        self,
        encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
        capacity: int = 1_000_000,
    ) -> None:
        self._encode, self._capacity = encode, capacity
        self._forget()

    def ids(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-text offsets, encoding only the cache misses."""
        if (
            len(self._known) > self._capacity
            or self._known.nbytes > 16 * self._capacity
        ):
            self._forget()
        distinct_words = words.distinct.cast(pa.binary())
        # Probe with the cached words so the hash table is only as large as this batch.
        batch_indices = pc.index_in(self._known, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            batch_indices.is_valid()
        ).to_numpy()

        miss_indices = np.flatnonzero(cache_indices < 0)
        cache_indices[miss_indices] = len(self._known) + np.arange(len(miss_indices))
        token_ids, offsets = self._encode(words.distinct.take(miss_indices))
        self._known = pa.concat_arrays([self._known, distinct_words.take(miss_indices)])
        self._offsets = np.concatenate([self._offsets, offsets[1:] + len(self._ids)])
        self._ids = np.concatenate([self._ids, token_ids], dtype=np.int32)

        lengths = self._offsets[cache_indices + 1] - self._offsets[cache_indices]
        return words.expand(
            self._ids[concat_ranges(self._offsets[cache_indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def _forget(self) -> None:
        self._known = pa.array([], pa.binary())
        self._ids, self._offsets = np.zeros(0, np.int32), np.zeros(1, np.int64)
