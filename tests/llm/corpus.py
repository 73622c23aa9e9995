"""Small test corpora and brute-force reference implementations. All texts are synthetic."""

import random
import re
import string
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "ONE",
    "two words",
    "  padded\twith \n space  ",
    "Éclair ÉCLAIR straße İstanbul",
    "no break and\x1cother\x85spaces",
    "beyond 16 bits: 🙂𝒳, combining: é J̌",
    "nul\x00inside",
    "12345 !!!",
    "x" * 5_000,
]

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "id row node size count block bit part rank place label vector score kept group digest sha256 "
    "text_hash computed _computed _block _bitmaps _secrets length piece offset keep_id component_id"
).split()

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def fold(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", fold(text))


def random_text(rng: random.Random, num_words: int, vocabulary: int = 2_000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with up to ``num_edits`` random word substitutions, insertions or deletions."""
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"n{rng.getrandbits(30)}"] * (
            rng.random() < 0.8
        )
    return " ".join(words)


def create_documents_df(
    spark, texts: Sequence[str | None], ids: Sequence[int | None] | None = None
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` with three partitions. IDs default to 0, 1, 2, etc."""
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def collect_sorted_by_id(df: DataFrame, *columns: str) -> list:
    """Collect the values of ``columns``, sorted by the DataFrame's first column with nulls first."""
    sorted_rows = sorted(
        df.collect(), key=lambda row: (row[0] is not None, row[0] or 0, repr(row))
    )
    return [
        row[columns[0]] if len(columns) == 1 else tuple(row[name] for name in columns)
        for row in sorted_rows
    ]


def brute_force_components(
    num_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[int]:
    """Label each node with the smallest node ID in its connected component by checking all pairs."""
    labels = list(range(num_nodes))
    for right in range(num_nodes):
        for left in range(right):
            if labels[left] != labels[right] and has_edge(left, right):
                min_label, max_label = sorted((labels[left], labels[right]))
                labels = [
                    min_label if label == max_label else label for label in labels
                ]
    return labels


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
