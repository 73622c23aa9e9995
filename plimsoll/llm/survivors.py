"""Filter documents using deduplication results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from plimsoll.operators.lookup import Lookup


def text_hash(text: str) -> Column:
    """Hash the text column to distinguish rows with the same id but different text."""
    return xxhash64(coalesce(text, lit(""))).alias("text_hash")


def deduplicate_by_group(
    docs: DataFrame, decisions: DataFrame, group: str, key: str, text: str
) -> DataFrame:
    """Keep all documents without duplicates, plus one ``kept`` row from each duplicate group.

    ``decisions`` must contain the ``key`` column, ``text_hash``, ``group_size`` and ``kept``.
    Only decisions for groups with more than one row are joined to the documents.
    """
    join_keys = [col(key).alias("id"), "text_hash"]
    duplicates_df = decisions.filter("group_size > 1").select(
        *join_keys, col(group).alias("group"), "kept"
    )
    keyed_df = docs.select(
        struct("*").alias("row"), col(key).alias("id"), text_hash(text)
    )
    joined_df = Lookup.of(
        duplicates_df.distinct(), ["id", "text_hash"], row_weight=2
    ).attach(keyed_df)
    canonical_df = joined_df.filter("kept").dropDuplicates(["group"])
    return joined_df.filter("kept IS NULL").unionByName(canonical_df).select("row.*")
