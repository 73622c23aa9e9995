"""Text scoring with a language model trained on the full corpus.

Each text is tokenized into its words (ASCII-lowercased) plus one end token. The base model is a unigram
model with add-one smoothing: a token with count c has probability (c + 1) / (N + V + 1), where N is the
number of training tokens and V is the vocabulary size. The maximum-entropy model predicts the next token
from its context, with one outcome per vocabulary token and one for all out-of-vocabulary tokens.

Word counts are exact and stay in a DataFrame, along with each word's frequency rank. Only frequent words
are broadcast. Other ranks are looked up with a join, once per word and block of texts, to avoid key skew.
"""

import math
from collections.abc import Iterator, Sequence
from contextvars import copy_context
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    size,
)

from plimsoll.llm.class_tree import ClassTree
from plimsoll.llm.maxent import FEATURES, MaxEnt, Tokens
from plimsoll.llm.ragged import (
    from_binary,
    lengths_to_offsets,
    sums,
    to_binary,
    to_lists,
)
from plimsoll.llm.tasks import Columns, map_partitions, slice_text_batches
from plimsoll.llm.totals import sum_partitions
from plimsoll.llm.words import Words, as_bytes, split_lowercase_words, hash_texts
from plimsoll.storage import checkpoint, discarding_shuffles, releasing_checkpoints

# Words are never empty, so the empty string is a safe end-of-text sentinel.
_END_TOKEN = ""

_SLICES_PER_COUNT = 6

_SEED = 42

_TEXT_BLOCK_SCHEMA = (
    "ids array<long>, draws array<long>, lengths array<long>, codes binary"
)

# Weight updates are quantized to multiples of this value so that they compress well.
_UPDATE_UNIT = 2.0**-10

# monotonically_increasing_id() stores the row index in this many low bits, below the partition id.
_ROW_BITS = 33


@dataclass(frozen=True)
class Vocabulary:
    """Frequent ``words`` in rank order, plus a histogram: ``repeats[i]`` words occur ``counts[i]`` times.

    The histogram covers the full vocabulary. Ranks are 0-based, in descending order of count.
    Out-of-vocabulary words share the rank after the last word, represented by a trailing 0 in ``counts``.
    """

    words: pa.Array
    counts: np.ndarray
    repeats: np.ndarray

    @property
    def n_tokens(self) -> int:
        return int(self.counts @ self.repeats)

    @property
    def n_distinct(self) -> int:
        return int(self.repeats.sum()) - 1

    @property
    def denominator(self) -> int:
        return self.n_tokens + self.n_distinct + 1

    def base_scores(self, ranks: np.ndarray) -> np.ndarray:
        """Return the base model's log10 probability for each rank."""
        scores = np.log10((self.counts + 1) / self.denominator)
        return scores[np.cumsum(self.repeats).searchsorted(ranks, "right")]

    def ranks(self, words: pa.Array) -> np.ndarray:
        """Look up ranks by hash, comparing bytes to rule out collisions. Return -1 for words not found."""
        hash_index, rank_lookup = self._index
        ranks = rank_lookup[hash_index.get_indexer(hash_texts(words))]
        is_match = pc.equal(self.words.take(pa.array(ranks, mask=ranks < 0)), words)
        return np.where(
            is_match.fill_null(False).to_numpy(zero_copy_only=False), ranks, -1
        )

    @cached_property
    def _index(self) -> tuple[pd.Index, np.ndarray]:
        """Unique word hashes and their ranks, built once per worker and reused across slices."""
        unique_hashes, ranks = np.unique(hash_texts(self.words), return_index=True)
        return pd.Index(unique_hashes), np.append(ranks, -1)


@dataclass(frozen=True)
class TextModel:
    """A fitted model: the ``count`` and ``rank`` per training ``word``, a vocabulary summary and the weights.

    ``training`` holds the token ranks of the training texts if the model was fitted with a key.
    """

    counts: DataFrame
    vocabulary: Vocabulary
    maxent: MaxEnt
    training: DataFrame | None = None

    def score(
        self, docs: DataFrame, key: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Compute each text's log10 probability under the base (``base_score``) and maxent (``score``) models.

        Returns one row per input row, including ``key``, ``n_tokens``, ``n_known`` (in-vocabulary tokens)
        and ``train_tokens``. A null or empty text is scored as just the end token. Null and duplicate ids
        are allowed, other columns are ignored, and empty input produces an empty DataFrame.
        """
        blocks = _split_blocks(docs, col(key), text_col)
        return self._scores(_add_token_ranks(blocks, self.counts, self.vocabulary), key)

    def score_training(self, key: str = "doc_id") -> DataFrame:
        """Score the training rows as ``score`` does, without repeating tokenization and rank lookup."""
        if self.training is None:
            raise ValueError(
                "only a model that was fitted with a key keeps its training texts"
            )
        return self._scores(self.training, key)

    @cached_property
    def _shared(self) -> Broadcast:
        return self.counts.sparkSession.sparkContext.broadcast(
            (self.vocabulary, self.maxent)
        )

    def _scores(self, blocks: DataFrame, key: str) -> DataFrame:
        schema = "id long, n_tokens long, n_known long, base_score double, score double"
        return map_partitions(
            blocks, partial(_score_partition, self._shared), schema
        ).select(
            col("id").alias(key),
            "n_tokens",
            "n_known",
            lit(self.vocabulary.n_tokens).cast("long").alias("train_tokens"),
            "base_score",
            "score",
        )


@dataclass(frozen=True)
class TextModelLearner:
    """Holds the hyperparameters and trains a ``TextModel`` for one epoch over the corpus.

    Each node of the class tree has at most ``classes`` children, and the weight table has
    ``2 ** table_bits`` rows of that width. Texts are split by hash into ``rounds``. In each round, every
    task starts from the broadcast weights and runs gradient descent on its texts. The deltas are then
    averaged per row, weighted by each task's update count, so the weights (unlike the counts) vary
    slightly with partitioning. At most ``frequent_words`` words are broadcast, purely to reduce lookups.
    """

    classes: int = 32
    table_bits: int = 17
    features: Sequence[Sequence[int]] = FEATURES
    rounds: int = 3
    rate: float = 0.5
    frequent_words: int = 200_000

    def fit(
        self, docs: DataFrame, text_col: str = "text", key: str | None = None
    ) -> TextModel:
        """Train on all rows, including duplicates. With empty input, every token is out of vocabulary.

        Pass the ``key`` column name to score the same rows later with ``score_training``.
        """
        # Checkpoints retained by the model are created in the caller's context and released with it.
        caller_context = copy_context()
        with discarding_shuffles(docs.sparkSession), releasing_checkpoints():
            blocks = checkpoint(
                _split_blocks(docs, col(key) if key else lit(0), text_col)
            )
            partial_counts = map_partitions(
                blocks.drop("codes"), _count_words, "word string, count long"
            )
            counts = checkpoint(
                partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
            )
            counts, vocabulary = caller_context.run(self._rank, counts)
            blocks = _add_token_ranks(blocks, counts, vocabulary)
            blocks = (
                caller_context.run(checkpoint, blocks) if key else checkpoint(blocks)
            )
            model = self._train(blocks, vocabulary)
        return TextModel(counts, vocabulary, model, blocks if key else None)

    def _train(self, blocks: DataFrame, vocabulary: Vocabulary) -> MaxEnt:
        sc = blocks.sparkSession.sparkContext
        tree = ClassTree(vocabulary.counts + 1, vocabulary.repeats, self.classes)
        model = MaxEnt.untrained(tree, self.table_bits, self.features)
        # Each task returns a full delta table regardless of input size, so target about one token per weight.
        cores = sc.defaultParallelism
        tokens_per_task = self.rounds * model.weights.size
        training_df = blocks.coalesce(
            cores * (1 + vocabulary.n_tokens // (cores * tokens_per_task))
        )
        for round_no in range(self.rounds):
            shared = sc.broadcast((vocabulary, model))
            train_fn = partial(
                _train_partition, shared, self.rate, round_no, self.rounds
            )
            totals = sum_partitions(
                training_df, train_fn, model.weights.size + model.uses.size
            )
            shared.destroy()
            counts = totals[: model.uses.size]
            deltas = totals[model.uses.size :].reshape(model.weights.shape)
            weights = (
                model.weights + deltas * _UPDATE_UNIT / np.maximum(counts, 1)[:, None]
            )
            model = replace(model, weights=weights, uses=model.uses + counts)
        return model

    def _rank(self, counts: DataFrame) -> tuple[DataFrame, Vocabulary]:
        """Add each word's ``rank``, and collect the frequent words and count histogram to the driver."""
        sorted_df = counts.orderBy(desc("count"), "word").withColumn(
            "row", monotonically_increasing_id()
        )
        sorted_df = checkpoint(sorted_df).withColumn(
            "part", shiftright("row", _ROW_BITS).cast("int")
        )
        # Safe to collect: N tokens produce fewer than sqrt(2N) distinct counts.
        histogram = (
            sorted_df.groupBy("part", "count")
            .agg(F.count("*").alias("words"))
            .toArrow()
        )
        partition_ids, count, n_words = (
            column.to_numpy() for column in histogram.columns
        )
        offset = lit(
            lengths_to_offsets(np.bincount(partition_ids, n_words).astype(np.int64))
        )[col("part")]
        ranked_df = sorted_df.select(
            "word", "count", (offset + col("row") % (1 << _ROW_BITS)).alias("rank")
        )

        frequent = (
            ranked_df.where(col("rank") < self.frequent_words).toArrow().sort_by("rank")
        )
        repeats = (
            pd.Series(np.append(n_words, 1))
            .groupby(np.append(count, 0))
            .sum()
            .iloc[::-1]
        )
        summary = (
            frequent["word"].combine_chunks(),
            repeats.index.to_numpy(),
            repeats.to_numpy(),
        )
        return ranked_df, Vocabulary(*summary)


def tokenize_texts(texts: pa.Array) -> Words:
    """Split each text into lowercase words and append the end token."""
    words = split_lowercase_words(texts)
    dictionary = pa.concat_arrays(
        [words.distinct, pa.array([_END_TOKEN], words.distinct.type)]
    )
    codes = np.insert(words.codes, words.offsets[1:], len(words.distinct))
    return Words(dictionary, codes, lengths_to_offsets(np.diff(words.offsets) + 1))


def _split_blocks(docs: DataFrame, key: Column, text_col: str) -> DataFrame:
    """Dictionary-encode each slice of texts as one row: distinct words, their counts and token indices.

    ``draws`` holds a hash of each text, used to assign it to a training round.
    """
    df = docs.select(key.cast("long").alias("id"), col(text_col).alias("text"))
    return map_partitions(
        df, _split, f"{_TEXT_BLOCK_SCHEMA}, letters binary, sizes binary, counts binary"
    )


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in slice_text_batches(batches):
        words = tokenize_texts(batch["text"])
        word_bytes, offsets = from_binary(words.distinct)
        per_text_columns = (
            batch["id"],
            _hash_texts(batch["text"]),
            np.diff(words.offsets),
        )
        yield (
            *(
                to_lists(values, np.array([0, len(values)]))
                for values in per_text_columns
            ),
            [_pack(words.codes)],
            [zstandard.compress(word_bytes.tobytes(), 1)],
            [_pack(np.diff(offsets))],
            [_pack(np.bincount(words.codes, minlength=len(words.distinct)))],
        )


def _pack(values: np.ndarray) -> bytes:
    # Byte-shuffle the integers (all first bytes, then all second bytes, etc.) for better compression.
    return zstandard.compress(
        values.astype("<u4").view(np.uint8).reshape(-1, 4).T.copy().tobytes(), 1
    )


def _unpack(packed: pa.BinaryScalar) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8).reshape(
        4, -1
    )
    return np.stack(byte_planes, axis=1).view("<u4").ravel()


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    for batch in batches:
        yield from batch.to_struct_array()


def _distinct_words(block: pa.StructScalar) -> pa.Array:
    word_bytes = np.frombuffer(zstandard.decompress(block["letters"].as_py()), np.uint8)
    return to_binary(word_bytes, lengths_to_offsets(_unpack(block["sizes"]))).view(
        pa.string()
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    # Pre-aggregate several slices at a time to shuffle fewer rows.
    for blocks in batched(_iter_blocks(batches), _SLICES_PER_COUNT):
        words = pa.concat_arrays(
            [_distinct_words(block) for block in blocks]
        ).dictionary_encode()
        counts = np.bincount(
            words.indices,
            np.concatenate([_unpack(block["counts"]) for block in blocks]),
        )
        yield words.dictionary.filter(counts > 0), counts[counts > 0].astype(np.int64)


def _add_token_ranks(
    blocks: DataFrame, counts: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Add the columns that ``_decode`` needs to recover the rank of every token.

    ``known`` holds rank + 1 for each frequent word in the block and 0 for each rare word. For each
    in-vocabulary rare word, ``found`` packs its index among the rare words and its rank into one integer.
    """
    shared = blocks.sparkSession.sparkContext.broadcast(vocabulary)
    blocks = map_partitions(
        blocks,
        partial(_encode, shared),
        f"{_TEXT_BLOCK_SCHEMA}, known binary, rare array<string>",
    )
    blocks = checkpoint(blocks.withColumn("block", monotonically_increasing_id()))
    packed_pos_rank = col("pos").cast("long") * vocabulary.n_distinct + col("rank")
    # Blocks are small but expensive to process, so preserve the input partition count.
    n_partitions = max(1, blocks.rdd.getNumPartitions())
    rare_ranks_df = (
        blocks.select("block", posexplode("rare").alias("pos", "word"))
        .join(counts, "word")
        .select("block", packed_pos_rank.alias("pair"))
        .repartition(n_partitions, "block")
        .groupBy("block")
        .agg(collect_list("pair").alias("found"))
    )
    encoded_df = blocks.withColumn("n_rare", size("rare")).drop("rare")
    return encoded_df.repartition(n_partitions, "block").join(
        rare_ranks_df.hint("merge"), "block", "left"
    )


def _encode(shared: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    vocabulary = shared.value
    for batch in batches:
        for i, block in enumerate(batch.to_struct_array()):
            words = _distinct_words(block)
            ranks = vocabulary.ranks(words)
            rare_words = words.filter(ranks < 0)
            passthrough = batch[i : i + 1].select(["ids", "draws", "lengths", "codes"])
            yield *passthrough.columns, [_pack(ranks + 1)], to_lists(
                rare_words, np.array([0, len(rare_words)])
            )


def _hash_texts(texts: pa.Array) -> np.ndarray:
    """Hash each text, matching Spark's ``xxhash64``."""
    digests = (
        _SEED if text is None else xxhash.xxh64_intdigest(text, _SEED)
        for text in as_bytes(texts)
    )
    return np.fromiter(digests, np.uint64, len(texts)).view(np.int64)


def _decode(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch], passthrough_col: str
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the ``passthrough_col`` values, text lengths and token ranks of each block."""
    for block in _iter_blocks(batches):
        rare_ranks = np.full(block["n_rare"].as_py(), vocabulary.n_distinct)
        if block["found"].is_valid:
            positions, ranks = np.divmod(
                block["found"].values.to_numpy(), vocabulary.n_distinct
            )
            rare_ranks[positions] = ranks
        ranks = _unpack(block["known"]).astype(np.int64) - 1
        ranks[ranks < 0] = rare_ranks
        yield block[passthrough_col].values, block[
            "lengths"
        ].values.to_numpy(), ranks.take(_unpack(block["codes"]))


def _train_partition(
    shared: Broadcast,
    rate: float,
    round_no: int,
    rounds: int,
    batches: Iterator[pa.RecordBatch],
) -> np.ndarray:
    """Train on one partition. Return per-row update counts, followed by weight deltas scaled by them."""
    vocabulary, initial = shared.value
    model = replace(
        initial, weights=initial.weights.copy(), uses=initial.uses.astype(np.float64)
    )
    for text_hashes, lengths, ranks in _decode(vocabulary, batches, "draws"):
        in_round = text_hashes.to_numpy() % rounds == round_no
        model.learn(
            Tokens.of(ranks[np.repeat(in_round, lengths)], lengths[in_round]), rate
        )
    update_counts = (model.uses - initial.uses).astype(np.float32)
    deltas = (
        np.rint((model.weights - initial.weights) / _UPDATE_UNIT)
        * update_counts[:, None]
    )
    return np.concatenate([update_counts, deltas.ravel()])


def _score_partition(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield each text's id, token count, in-vocabulary token count, base score and maxent score."""
    vocabulary, model = shared.value
    for ids, lengths, ranks in _decode(vocabulary, batches, "ids"):
        offsets = lengths_to_offsets(lengths)
        yield (
            ids,
            lengths,
            sums(ranks < vocabulary.n_distinct, offsets),
            sums(vocabulary.base_scores(ranks), offsets),
            sums(model.log_probabilities(Tokens.of(ranks, lengths)), offsets)
            / math.log(10),
        )
