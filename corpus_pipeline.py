"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the input columns. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from plimsoll.llm.exact_dedup import drop_exact_duplicates
from plimsoll.llm.jaccard_join import JaccardJoin
from plimsoll.llm.language_id import fit_language_model, filter_by_language_score
from plimsoll.llm.packing import pack_documents
from plimsoll.llm.queries import PACKING_VOCABULARY
from plimsoll.llm.secret_scan import redact_secrets
from plimsoll.llm.tokens import tokenizer_file
from plimsoll.sources.tables import read_repartitioned, write_table
from plimsoll.storage import resolve_output_dir, releasing_checkpoints, scratch_folder


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language ID model on the labelled rows and drop documents that match no known language.

    Null texts and texts without letters are dropped. If no row has a language label, all other
    documents are kept.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest id per group."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles)."""
    return JaccardJoin(width=5, threshold=0.8).drop_near_copies(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``. No rows are dropped."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's token ids and its position in a 2048-token sequence."""
    packed_df = pack_documents(docs, tokenizer_file(PACKING_VOCABULARY))
    return packed_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and write the result to ``output_dir/pieces``.

    Each stage's output is materialized in shared storage, so losing an executor only recomputes
    part of one stage. The intermediate tables are deleted once the final output is written.
    """
    *cleaning_stages, (_, packing_stage) = STAGES
    docs = read_repartitioned(spark, sf_dir, "documents")
    with scratch_folder(spark, "corpus") as scratch_dir:
        for name, stage in cleaning_stages:
            with releasing_checkpoints():
                docs = write_table(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
        with releasing_checkpoints():
            packed_df = packing_stage(spark, docs, sf_dir)
            return write_table(
                packed_df,
                resolve_output_dir(spark, "sequences", output_dir) + "/pieces",
            )
