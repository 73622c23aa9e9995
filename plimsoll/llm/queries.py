"""Queries that run the corpus operators with production settings. Each takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    sha2,
    size,
    transform,
)

from plimsoll.llm.embedding_dedup import group_similar_embeddings
from plimsoll.llm.exact_dedup import group_exact_duplicates
from plimsoll.llm.jaccard_join import JaccardJoin
from plimsoll.llm.language_id import fit_language_model, with_language
from plimsoll.llm.lm_scoring import TextModelLearner
from plimsoll.llm.packing import pack_pieces
from plimsoll.llm.secret_scan import BASE_RULES, with_secrets
from plimsoll.llm.sentence_pieces import PieceModel, with_decoded, with_piece_ids
from plimsoll.llm.tokens import token_pieces, tokenizer_file
from plimsoll.llm.toxicity import (
    DEFAULT_THRESHOLD,
    ToxicityLearner,
    calibrate_thresholds,
    with_toxicity,
    with_toxicity_flags,
)
from plimsoll.llm.warc import read_warc, write_warc
from plimsoll.sources.tables import read_repartitioned, read_table
from plimsoll.storage import checkpoint, scratch_folder

PACKING_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def held_out(folds: int, fold: int) -> Column:
    """Flag holdout documents: those where the CRC-32 of the id string, modulo ``folds``, equals ``fold``.

    Documents with a null id are never held out.
    """
    return (
        (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold).alias("held_out")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per base kind, a digest of those spans, and all detected spans."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return array_join(formatted, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    return with_secrets(read_repartitioned(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives, read them back and return the record metadata.

    The archives are temporary unless ``output_dir`` is set.
    """
    with scratch_folder(spark, "archives") as temp_dir:
        write_warc(read_repartitioned(spark, data_dir, "pages"), output_dir or temp_dir)
        records = read_warc(spark, output_dir or temp_dir)
        return checkpoint(
            records.select(
                "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
            )
        )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's degree and connected component, linking same-label vectors at cosine >= 0.98."""
    return group_similar_embeddings(
        read_table(spark, data_dir, "embeddings"), threshold=0.98
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's token id checksum and its position in a 2048-token sequence."""
    docs = read_repartitioned(spark, data_dir, "documents")
    pieces = token_pieces(docs, tokenizer_file(PACKING_VOCABULARY, tokenizer_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 80% of the labels.

    ``predicted`` uses a global threshold, while ``flagged`` uses a per-language threshold.
    """
    is_held_out = held_out(folds=5, fold=0)
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    model = ToxicityLearner().fit(read_table(spark, data_dir, "documents"), labels)
    scored_df = with_toxicity(read_repartitioned(spark, data_dir, "documents"), model)
    scored_df = checkpoint(scored_df.select("doc_id", "lang", "toxicity"))
    return with_toxicity_flags(
        scored_df, calibrate_thresholds(scored_df, labels)
    ).select(
        "doc_id",
        is_held_out,
        col("toxicity").alias("score"),
        (col("toxicity") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "flagged",
    )


def sentence_piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether decoding them reproduces the original text."""
    model = PieceModel.load(tokenizer_file(PIECE_VOCABULARY, tokenizer_dir))
    docs = read_repartitioned(spark, data_dir, "documents")
    docs = docs.select(
        "doc_id", "text", sha2(coalesce("text", lit("")), 256).alias("text_sha256")
    )
    decoded_df = with_decoded(with_piece_ids(docs, model), model)
    return decoded_df.withColumn("decoded_sha256", sha2("decoded", 256)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "n_byte_pieces",
        "log_score",
        "decoded_sha256",
        expr("decoded_sha256 = text_sha256 AS round_trip"),
        "ids",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    is_held_out = held_out(folds=4, fold=2)
    model = fit_language_model(
        read_table(spark, data_dir, "documents").filter(~is_held_out)
    )
    predictions = with_language(read_repartitioned(spark, data_dir, "documents"), model)
    return predictions.select(
        "doc_id", is_held_out, "lang_pred", col("lang_score").alias("score")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group (ignoring ASCII case) and which document to keep."""
    return group_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at Jaccard similarity >= 0.9 on three-word shingles."""
    docs = read_repartitioned(spark, data_dir, "documents")
    return JaccardJoin(width=3, threshold=0.9).groups(docs).drop("text_hash")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under language models trained on 6/7 of the documents."""
    docs = read_repartitioned(spark, data_dir, "documents")
    is_held_out = held_out(folds=7, fold=2)
    model = TextModelLearner().fit(docs.filter(~is_held_out), key="doc_id")
    scores = model.score_training().unionByName(model.score(docs.filter(is_held_out)))
    return scores.select("doc_id", is_held_out, *scores.columns[1:])
