"""Build word shingle sets: hashed for indexing, or dictionary-encoded for exact verification."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from plimsoll.llm.ragged import lengths_to_offsets, owners, concat_ranges
from plimsoll.llm.words import Words, chain_hashes, split_lowercase_words, hash_texts

# Maximum number of document-by-shingle matrix cells held in memory at once.
_MATRIX_CELLS = 1 << 22


def hashed_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles."""
    words = split_lowercase_words(texts)
    return _build_shingle_sets(words, hash_texts(words.distinct), width, chain_hashes)


def shingle_overlaps(texts: pa.Array, width: int) -> np.ndarray:
    """Return the pairwise shingle intersection sizes for a small batch of texts.

    The diagonal holds the set sizes. Shingles are dictionary-encoded rather than hashed, so the counts
    are exact.
    """

    def encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            pa.array(left << 32 | right)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )

    words = split_lowercase_words(texts)
    shingle_sets = _build_shingle_sets(
        words, np.arange(1, len(words.distinct) + 1), width, encode_pairs
    )
    sizes = list(map(len, shingle_sets))
    shingle_ids = np.concatenate(shingle_sets)
    is_shared = np.bincount(shingle_ids) > 1
    mask = is_shared[shingle_ids]
    row_idx = owners(lengths_to_offsets(sizes))[mask]
    col_idx = (np.cumsum(is_shared) - 1)[shingle_ids[mask]]

    overlaps = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    n_cols = int(is_shared.sum())
    block_size = max(1, _MATRIX_CELLS // len(shingle_sets))
    for start in range(0, n_cols, block_size):
        in_block = (col_idx >= start) & (col_idx < start + block_size)
        matrix = np.zeros(
            (len(shingle_sets), min(block_size, n_cols - start)), np.float32
        )
        matrix[row_idx[in_block], col_idx[in_block] - start] = 1
        overlaps += (matrix @ matrix.T).astype(np.int64)
    np.fill_diagonal(overlaps, sizes)
    return overlaps


def _build_shingle_sets(
    words: Words,
    word_ids: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> list[np.ndarray]:
    """Return the distinct ids of each text's ``width``-word shingles.

    A text with at least one word but fewer than ``width`` is zero-padded to a single shingle.
    """
    lengths = np.diff(words.offsets)
    padded = np.insert(
        word_ids[words.codes], np.repeat(words.offsets[1:], width - 1), 0
    )
    shingles = padded
    for shift in range(1, width):
        shingles = combine(shingles[:-1], padded[shift:])

    counts = np.maximum(lengths - width + 1, lengths > 0)
    shingles = shingles[
        concat_ranges(lengths_to_offsets(lengths + width - 1)[:-1], counts)
    ]
    return [
        _distinct(doc_shingles)
        for doc_shingles in np.split(shingles, lengths_to_offsets(counts)[1:-1])
    ]


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
