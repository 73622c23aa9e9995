"""Small synthetic tables covering edge cases: nulls, ties, duplicates and unusual text."""

import random
from datetime import UTC, datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from plimsoll.schema import (
    BOOKING_SCHEMA,
    MANIFEST_HEADER,
    MANIFEST_LINE_SCHEMA,
    OUTCOME_SCHEMA,
)
from tests.support import PASSENGER_SCHEMA, TEN_PASSENGERS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# Values to sample from for each column after the ID and the label.
_VALUE_POOLS = (
    [1, 2, 3, 3, 3, 0, None],
    [
        "Oak, Mr. Al",
        "Oak, Mr. Bo",
        "Elm, Miss. Cy",
        "Fir, Dr. Di",
        "Yew, MR. Ed",
        "de St. Ash, Mrs. Fi",
        "Box, Señor. Gil",
        'Bay, Mr. "Hal", jr\\',
        " Fig, Mme. Io\nJo ",
        "Gum, Mr. Kai\r\nLo\rMo",
        "Ivy, Rev. 𝒩é",
        "NA",
        "",
        None,
    ],
    ["male", "male", "female", "female", "Male", "male ", "", None],
    [
        0.0,
        0.5,
        12.0,
        18.0,
        25.0,
        25.0,
        30.5,
        35.0,
        60.0,
        80.0,
        100.0,
        130.0,
        -1.0,
        None,
        None,
    ],
    [0, 0, 0, 1, 2, 9, -1, None],
    [0, 0, 0, 1, 3, None],
    ["100", "100", "N 7", "٣٤", " 12", "😀 5", "", None],
    [7.5, 7.5, 7.5, 7.5, 0.0, 25.0, 26.25, 50.0, 600.0, 900.0, -3.0, 1e-7, None],
    ["A1", "b2", "C3 C4", "😀", "￮", "", None, None, None],
    ["S", "S", "C", "Q", "s", "S ", "", None],
)

# Deliberately corrupt or borderline records, each paired with its expected parse status.
MANIFEST_RECORDS = [
    ('1,1,1,"Arden, Mr. Tom",male,21,1,0,A/5 100,8,,S', "ok"),
    ('1,0,2,"Arden, Mr. ""T""",female,NA,1,0,"",n/a,None,null', "ok"),
    ('" 900 ",+1, 03 , Lee ,male,.5,-1,0,7,1.5E2,NA ,"S"', "ok"),
    ("901,0,,,,5.,,,,,,", "ok"),
    ('902,1,3,"two\nlines",male,1,0,0,7,1,,S', "ok"),
    ('903,1,3,"' + 'long ""name"", ' * 3000 + '",male,1,0,0,7,1,,S', "ok"),
    ("9223372036854775807,0,3,Max,male,1,0,0,7,1,,S", "ok"),
    ("9223372036854775808,0,3,Over,male,1,0,0,7,1,,S", "bad_number"),
    ("904,0,2147483648,Wide,male,1,0,0,7,1,,S", "bad_number"),
    ("904,0,3.0,Point,male,1,0,0,7,1,,S", "bad_number"),
    ("904,0,3,Huge,male,1e999,0,0,7,1,,S", "bad_number"),
    ("904,0,3,Word,male,inf,0,0,7,1,,S", "bad_number"),
    ("904,0,3,Suffix,male,1d,0,0,7,1,,S", "bad_number"),
    ("904,0,3,Blank,male, ,0,0,7,1,,S", "bad_number"),
    ("904,0,3,Tab,male,1\t,0,0,7,1,,S", "bad_number"),
    ("904,0,٣,Script,male,1,0,0,7,1,,S", "bad_number"),
    (",".join(MANIFEST_HEADER), "bad_number"),
    ("NA,2,3,Nobody,male,1,0,0,7,1,,S", "no_id"),
    ("905,2,3,Two,male,1,0,0,7,1,,S", "bad_label"),
    ("905,,3,None,male,1,0,0,7,1,,S", "bad_label"),
    ("906,0,3,Comma, Mr. Al,male,1,0,0,7,1,,S", "malformed"),
    ('906,0,3,Stray "quote",male,1,0,0,7,1,,S', "malformed"),
    ('906,0,3,"Trailing" ,male,1,0,0,7,1,,S', "malformed"),
    ('906,0,3,"Cut off', "malformed"),
    (" ", "malformed"),
]


def write_parquet(path: Path, rows: list[tuple], schema: str) -> None:
    """Write tuples to a Parquet file using a Spark DDL schema string."""
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(","))
        ]
    )
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        path,
    )


def write_edge_case_tables(output_dir: Path) -> None:
    """Write all eight edge-case tables as Parquet files."""
    rng = random.Random(5)
    choose = rng.choice

    def random_passenger() -> tuple:
        return tuple(map(choose, _VALUE_POOLS))

    def random_timestamp() -> datetime:
        return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(
            hours=choose([-1, 0, 11, 13, 23.99, 24])
        )

    def write_table(name: str, rows: list[tuple], schema: str) -> None:
        write_parquet(output_dir / f"{name}.parquet", rows, schema)

    all_nulls = (None,) * 10
    outlier = (4, "Nut, Prof. Zed", "other", None, 7, 7, "Z", 5e3, "Z9", "Z")
    labelled_rows = [
        (i, choose([0, 0, 1]), *random_passenger()) for i in range(20, 200)
    ]
    write_table(
        "passengers",
        [*TEN_PASSENGERS, *labelled_rows, (2**40, 1, *all_nulls)],
        PASSENGER_SCHEMA,
    )
    unlabelled_rows = [
        (500, *all_nulls),
        (501, *outlier),
        *((i, *random_passenger()) for i in range(502, 560)),
    ]
    write_table(
        "new_passengers",
        unlabelled_rows,
        PASSENGER_SCHEMA.replace("survived int, ", ""),
    )

    texts = [text for text, _ in MANIFEST_RECORDS] + [None, "", MANIFEST_RECORDS[2][0]]
    lines = [(i, f"file_{i % 3}.csv", 2 + i, text) for i, text in enumerate(texts)]
    write_table(
        "manifest_lines",
        [*lines, (99, "header_only.csv", 1, texts[0])],
        MANIFEST_LINE_SCHEMA,
    )

    bookings = [
        (
            i,
            random_timestamp(),
            random_timestamp(),
            choose(range(30)),
            *random_passenger(),
        )
        for i in range(80)
    ]
    bookings.append((80, random_timestamp(), random_timestamp(), 31, *outlier))
    write_table("booking_feed", bookings + bookings[::7], BOOKING_SCHEMA)
    outcomes = [
        (
            i,
            random_timestamp(),
            random_timestamp(),
            choose(range(10, 40)),
            choose([0, 1, None]),
        )
        for i in range(60)
    ]
    write_table("outcome_feed", outcomes + outcomes[::9], OUTCOME_SCHEMA)

    scores = [0.0, 0.25, 0.25, 0.5, 0.5, 0.6, 0.75, 1.0, None]
    labels_by_model = {
        **dict.fromkeys(["forest", "booster", "logistic", "Forest"], [0, 0, 1, None]),
        "only zeros": [0],
        "only ones": [1],
        "unlabelled": [None],
    }
    score_rows = [
        (choose(range(30)), model, choose(labels_by_model[model]), choose(scores))
        for model, _ in product(labels_by_model, range(40))
    ]
    write_table(
        "score_log",
        score_rows,
        "passenger_id bigint, model_name string, survived int, probability double",
    )
    write_table(
        "fold_scores",
        [
            (
                i,
                candidate,
                repeat,
                fold,
                "test" if i % 3 == fold else "train",
                i % 2,
                choose(scores),
            )
            for i, candidate, repeat, fold in product(
                range(8), (1, 2, 3), (1, 2), (1, 2)
            )
        ],
        "passenger_id bigint, candidate_no int, repeat_no int, fold_no int, side string, "
        "survived int, probability double",
    )
    terms = [
        ("intercept", "ignored", 0.5, 2.0, 0.3),
        ("age", None, 30.0, 14.0, -0.4),
        ("age", "25.0", 0.1, 1.0, 0.7),
        ("sex", "female", 0.4, 0.5, 0.9),
        ("sex", "female", 0.0, 0.0, 0.1),
        ("sex", None, 0.2, 1.0, 0.5),
        ("cabin_letter", "", 0.1, 0.3, 0.2),
        ("fare_group", "High", 0.25, 0.4, 0.2),
        ("fare_per_person", None, 20.0, 300.0, 0.3),
        ("name_length", None, 10.0, 5.0, 0.0),
        ("title", "Mr", 0.5, 0.5, -0.1),
        ("passenger_id", None, 1.0, 1.0, 0.05),
    ]
    write_table(
        "model_terms",
        [(i, *term) for i, term in enumerate(terms)],
        "term_id bigint, feature string, category string, center double, spread double, weight double",
    )
