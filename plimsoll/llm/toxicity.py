"""Score toxicity with a convolutional network and calibrate per-language thresholds.

Scores depend only on the text. The language determines only the threshold for flagging a document.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    floor,
    least,
    lit,
    make_valid_utf8,
    max_by,
    xxhash64,
)

from plimsoll.llm.learning import Adam, sample_texts
from plimsoll.llm.tasks import slice_text_batches, with_computed_columns
from plimsoll.llm.word_cnn import PADDING_ID, WordCnn
from plimsoll.llm.words import Words, hash_texts, split_words
from plimsoll.operators.columns import unique_column_name
from plimsoll.operators.lookup import Lookup
from plimsoll.storage import checkpoint

DEFAULT_THRESHOLD = 0.5

_TEXTS_PER_STEP = 32


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier over 32-bit word hashes. Only the sorted ``buckets`` from training have embeddings."""

    buckets: np.ndarray
    network: WordCnn

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        words = _tokenize_alphanumeric(texts)
        word_ids = self.rows_of(_hash_to_buckets(words))[words.codes]
        windows = [
            self.network.strongest_windows(seq)
            for seq in np.split(word_ids, words.offsets[1:-1])
        ]
        return self.network.probabilities(np.stack(windows))

    def rows_of(self, buckets: np.ndarray) -> np.ndarray:
        """Map hash buckets to embedding table rows, using ``PADDING_ID`` for unknown buckets."""
        indices = self.buckets.searchsorted(buckets, side="right")
        return np.where(
            indices > self.buckets.searchsorted(buckets), indices, PADDING_ID
        ).astype(np.int32)


@dataclass(frozen=True)
class ToxicityLearner:
    """An estimator for ``ToxicityModel`` that holds the architecture and training hyperparameters.

    Training uses at most ``sample_rows`` labelled documents and about ``sample_bytes`` of text, with both
    limits split evenly between the classes. ``fewest_texts`` is the minimum document frequency for a word
    to get an embedding.
    """

    sample_rows: int = 20_000
    sample_bytes: int = 24 << 20
    fewest_texts: int = 3
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    steps: int = 400
    rate: float = 0.02
    seed: int = 432

    def fit(
        self,
        docs: DataFrame,
        labels: DataFrame,
        key: str = "doc_id",
        text: str = "text",
        label: str = "toxic",
    ) -> ToxicityModel:
        """Fit a model on the documents labelled 0 or 1 in ``labels``.

        Other labels and null ids are ignored, and an id with both labels is treated as toxic. With no
        training examples, the model gives every text the same low score.
        """
        valid_labels = checkpoint(_get_valid_labels(labels, key, label))
        negatives, positives = (
            valid_labels.filter(col("label") == value)
            .orderBy(xxhash64("id"))
            .limit(self.sample_rows // 2)
            for value in (0, 1)
        )
        sampled_labels = broadcast(checkpoint(negatives.unionByName(positives)))
        examples = docs.select(col(key).alias("id"), col(text).alias("text")).join(
            sampled_labels, "id"
        )
        examples = examples.withColumn("text", make_valid_utf8("text"))
        return self.train(sample_texts(examples, self.sample_bytes))

    def train(self, sample: pa.Table) -> ToxicityModel:
        """Train a model on an Arrow table with ``label`` and ``text`` columns."""
        rng, labels, sequences = (
            np.random.default_rng(self.seed),
            sample["label"].to_numpy(),
            [],
        )
        for batch in slice_text_batches(sample.to_batches()):
            words = _tokenize_alphanumeric(batch["text"])
            sequences += np.split(
                _hash_to_buckets(words)[words.codes], words.offsets[1:-1]
            )
        buckets, log_odds_ratios = self._vocabulary(sequences, labels)
        network = WordCnn.untrained(
            log_odds_ratios, self.dimensions, self.widths, self.filters_per_width, rng
        )
        model = ToxicityModel(buckets, network)

        sequences = [model.rows_of(seq) for seq in sequences]
        optimiser = Adam(network.weights(), self.rate, self.steps)
        for _ in range(self.steps if sequences else 0):
            batch_idx = rng.integers(len(sequences), size=_TEXTS_PER_STEP)
            windows = np.stack(
                [network.strongest_windows(sequences[i]) for i in batch_idx]
            )
            gradients, words = network.gradients(windows, labels[batch_idx])
            optimiser.step(gradients, rows={"embeddings": words})
        return model

    def _vocabulary(
        self, sequences: list[np.ndarray], labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the buckets to embed and each embedding row's log-odds ratio for label 1, floored at 0."""
        bucket_sets = [np.unique(seq) for seq in sequences]
        buckets, bucket_idx, doc_freq = np.unique(
            np.concatenate([np.zeros(0, np.uint32), *bucket_sets]),
            return_inverse=True,
            return_counts=True,
        )
        toxic_counts = np.bincount(
            bucket_idx, np.repeat(labels, list(map(len, bucket_sets))), len(buckets)
        )
        prior = (labels.sum() + 1) / (len(labels) + 2)
        # Smooth towards the prior with pseudocounts so that rare words carry little weight.
        smoothed_prob = (toxic_counts + 4 * prior) / (doc_freq + 4)
        log_odds_ratios = np.log(smoothed_prob / (1 - smoothed_prob)) - np.log(
            prior / (1 - prior)
        )
        is_frequent = doc_freq >= self.fewest_texts
        return buckets[is_frequent], np.concatenate(
            [[0], log_odds_ratios[is_frequent].clip(min=0)]
        )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, computed over the full text without truncation.

    Null or empty text scores the same as text with no known words, and invalid UTF-8 bytes act as word
    separators. Rows are scored independently, so duplicates are safe. An existing ``toxicity`` column
    is overwritten, and empty input returns an empty DataFrame.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    valid_text = make_valid_utf8(text)
    return with_computed_columns(
        docs,
        valid_text,
        lambda texts: [model_bc.value.scores(texts)],
        "toxicity double",
    )


def calibrate_thresholds(
    scored_df: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    language: str = "lang",
    label: str = "toxic",
    min_rows_per_class: int = 10,
) -> DataFrame:
    """Return the ``threshold`` that maximises F1 over all labelled rows for each ``language``.

    Thresholds are searched in steps of 0.01. Ties go to the one nearest the default, then to the lower
    one. Null languages form their own group. Languages with fewer than ``min_rows_per_class`` rows in
    either class are omitted.
    """
    df = scored_df.select(
        col(key).alias("id"), col(language).alias("language"), "toxicity"
    )
    histogram = (
        df.join(_get_valid_labels(labels, key, label), "id")
        .groupBy("language", "label", floor(col("toxicity") * 100).alias("percent"))
        .count()
    )
    threshold_stats = (
        histogram.withColumn("cut", expr("explode(sequence(1, 99))"))
        .groupBy("language", "cut")
        .agg(
            expr("sum(count * label) AS toxic"),
            expr("sum(count * (1 - label)) AS harmless"),
            expr("sum(if(percent >= cut, count, 0)) AS flagged"),
            expr("sum(if(percent >= cut, count * label, 0)) AS caught"),
        )
        .filter(least("toxic", "harmless") >= max(1, min_rows_per_class))
    )
    rank_key = expr(
        f"struct(2 * caught / (toxic + flagged), -abs(cut - {100 * DEFAULT_THRESHOLD}), -cut)"
    )
    return threshold_stats.groupBy("language").agg(
        (max_by("cut", rank_key) / 100).alias("threshold")
    )


def with_toxicity_flags(
    scored_df: DataFrame, thresholds: DataFrame, language: str = "lang"
) -> DataFrame:
    """Add the per-language ``threshold``, falling back to the default, and a boolean ``flagged`` column."""
    join_key = unique_column_name(scored_df, "language")
    calibrated_col = unique_column_name(scored_df, "calibrated")
    lookup = Lookup.of(
        thresholds.select("language", "threshold").toDF(join_key, calibrated_col),
        [join_key],
    )
    threshold = coalesce(calibrated_col, lit(DEFAULT_THRESHOLD))
    return (
        lookup.attach(scored_df.withColumn(join_key, col(language)))
        .withColumns({"threshold": threshold, "flagged": col("toxicity") >= threshold})
        .drop(join_key, calibrated_col)
    )


def _get_valid_labels(labels: DataFrame, key: str, label: str) -> DataFrame:
    df = labels.select(col(key).alias("id"), col(label).cast("int").alias("label"))
    return (
        df.filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )


def _tokenize_alphanumeric(texts: pa.Array) -> Words:
    """Split texts into alphanumeric tokens. The expensive regex split runs once per distinct word."""
    words = split_words(texts)
    tokens = Words.of(pc.split_pattern_regex(words.distinct, r"[^\p{L}\p{M}\p{N}]+"))
    return Words(tokens.distinct, *words.expand(tokens.codes, tokens.offsets))


def _hash_to_buckets(words: Words) -> np.ndarray:
    return hash_texts(pc.utf8_lower(words.distinct)).astype(np.uint32)
