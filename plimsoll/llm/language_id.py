"""Language identification with a byte-level GRU whose predictions are mean-pooled over each text."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from plimsoll.llm.byte_gru import PADDING, ByteGru
from plimsoll.llm.learning import Adam, sample_texts
from plimsoll.llm.ragged import (
    from_binary,
    lengths_to_offsets,
    owners,
    concat_ranges,
    to_lists,
)
from plimsoll.llm.tasks import Columns, with_computed_columns

UNDETERMINED = "und"

_LETTER = r"\p{L}"

# Inference splits texts into consecutive byte windows and processes them in batches.
_WINDOW_SIZE_BYTES = 128
_WINDOWS_PER_BATCH = 768

_TRAINING_WINDOW_BYTES = 48
_TRAINING_WINDOWS = 96


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. ``languages`` follows the output order; ``network`` is None if it is empty."""

    languages: tuple[str, ...]
    network: ByteGru | None

    def predict(self, texts: pa.Array) -> Columns:
        """Return the most likely language of each text and its probability."""
        has_letter = pc.match_substring_regex(texts, _LETTER).fill_null(False)
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        content, offsets = _to_lowercase_bytes(texts)
        pooled = np.zeros((len(texts), len(self.languages)))
        for text_idx, _, _, probabilities in self._read(content, offsets):
            np.add.at(pooled, text_idx, probabilities.sum(axis=0).T)
        predictions = pa.array(self.languages).take(pooled.argmax(axis=1))
        scores = pooled.max(axis=1) / np.maximum(pooled.sum(axis=1), 0.5)
        return pc.if_else(has_letter, predictions, UNDETERMINED), pc.if_else(
            has_letter, scores, 0.0
        )

    def spans(self, texts: pa.Array) -> Columns:
        """Split each text into contiguous byte spans with the same predicted language."""
        if not self.languages:
            return ([[]] * len(texts),)
        content, offsets = _to_lowercase_bytes(texts)
        labels = np.empty(len(content), np.int16)
        for _, starts, lengths, probabilities in self._read(content, offsets):
            valid_mask = np.arange(len(probabilities)) < lengths[:, None]
            labels[concat_ranges(starts, lengths)] = probabilities.argmax(axis=1).T[
                valid_mask
            ]
        boundaries = np.union1d(np.flatnonzero(np.diff(labels)) + 1, offsets)
        span_offsets = boundaries.searchsorted(offsets)
        text_starts = offsets[owners(span_offsets)]
        span_fields = [
            pa.array(self.languages).take(labels[boundaries[:-1]]),
            boundaries[:-1] - text_starts,
            boundaries[1:] - text_starts,
        ]
        return (
            to_lists(
                pa.StructArray.from_arrays(span_fields, ["lang", "start", "end"]),
                span_offsets,
            ),
        )

    def _read(
        self, content: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Run batched inference, yielding each window's text index, start, length and probabilities."""
        window_counts = -(-np.diff(offsets) // _WINDOW_SIZE_BYTES)
        text_idx = owners(lengths_to_offsets(window_counts))
        starts = (
            offsets[text_idx]
            + concat_ranges(np.zeros_like(window_counts), window_counts)
            * _WINDOW_SIZE_BYTES
        )
        lengths = np.minimum(offsets[text_idx + 1] - starts, _WINDOW_SIZE_BYTES)
        length_order = lengths.argsort(kind="stable")
        for batch_start in range(0, len(length_order), _WINDOWS_PER_BATCH):
            batch_idx = length_order[batch_start : batch_start + _WINDOWS_PER_BATCH]
            windows = _extract_windows(content, starts[batch_idx], lengths[batch_idx])
            yield text_idx[batch_idx], starts[batch_idx], lengths[
                batch_idx
            ], self.network.probabilities(windows)


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    language: str = "lang",
    sample_bytes: int = 8 << 20,
    hidden_size: int = 12,
    steps: int = 400,
    seed: int = 432,
) -> LanguageModel:
    """Train on random windows from a sample of about ``sample_bytes``, split evenly across languages.

    Only the text and language columns are read. Rows with no language or no letters are ignored.
    ``hidden_size`` is the state size per direction; increase it and ``steps`` for many languages.
    """
    examples = docs.select(
        col(language).cast("string").alias("label"), col(text).alias("text")
    )
    sample = sample_texts(examples.filter(col("text").rlike(_LETTER)), sample_bytes)
    return train_network(sample, hidden_size, steps, seed)


def train_network(
    sample: pa.Table, hidden_size: int, steps: int, seed: int
) -> LanguageModel:
    """Fit a model to a table of ``label`` and non-empty ``text``, sampling languages uniformly."""
    if not len(sample):
        return LanguageModel((), None)
    sample = sample.sort_by("label")
    rng = np.random.default_rng(seed)
    counts = sample["label"].value_counts()
    languages = counts.field("values").to_pylist()
    label_offsets = lengths_to_offsets(counts.field("counts").to_numpy())
    content, offsets = _to_lowercase_bytes(sample["text"].combine_chunks())

    network = ByteGru.untrained(hidden_size, len(languages), rng)
    optimiser = Adam(vars(network), rate=0.03, steps=steps)
    for _ in range(steps):
        labels = rng.integers(len(languages), size=_TRAINING_WINDOWS)
        text_idx = rng.integers(label_offsets[labels], label_offsets[labels + 1])
        # A third of the windows are shorter, so that the network also learns to classify single words.
        target_lengths = rng.integers(
            4, 3 * _TRAINING_WINDOW_BYTES, len(text_idx)
        ).clip(max=_TRAINING_WINDOW_BYTES)
        lengths = np.minimum(target_lengths, offsets[text_idx + 1] - offsets[text_idx])
        starts = rng.integers(offsets[text_idx], offsets[text_idx + 1] - lengths + 1)
        optimiser.step(
            network.gradients(_extract_windows(content, starts, lengths), labels)
        )
    return LanguageModel(tuple(languages), network)


def with_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``lang_score``, using the full text.

    Texts that are null or have no letters get ``und`` with a score of 0, as do all texts if the model
    has no languages. Ties go to the language that sorts first. Rows are scored independently, so
    duplicates have no effect. Existing output columns are replaced, and empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_computed_columns(
        docs,
        text,
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, lang_score double",
    )


def with_language_spans(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_spans``, listing each span's ``lang`` and its ``start`` and ``end`` byte offsets."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_spans array<struct<lang: string, start: long, end: long>>"
    return with_computed_columns(
        docs, text, lambda texts: broadcast_model.value.spans(texts), schema
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4, text: str = "text"
) -> DataFrame:
    """Drop rows that are classified as ``und`` or score below ``min_score``, leaving columns unchanged.

    A model with no languages cannot score texts, so only rows without letters are dropped.
    """
    if not model.languages:
        return docs.filter(col(text).rlike(_LETTER))
    scored = with_language(
        docs.select(struct("*").alias("row"), col(text).alias("text")), model
    )
    is_accepted = (col("lang_pred") != UNDETERMINED) & (col("lang_score") >= min_score)
    return scored.filter(is_accepted).select("row.*")


def _to_lowercase_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return ASCII-lowercased bytes and offsets, since samples have too little uppercase text to train on."""
    return from_binary(pc.ascii_lower(texts))


def _extract_windows(
    content: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    position = np.arange(lengths.max())[:, None]
    return np.where(
        position < lengths,
        content.take(starts + position, mode="clip"),
        np.intp(PADDING),
    )
