"""Tests for the Jaccard similarity join against a brute-force reference."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plimsoll.llm.jaccard_join import JaccardJoin
from plimsoll.llm.shingles import hashed_shingles, shingle_overlaps
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    brute_force_components,
    create_documents_df,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
    split_words,
)


def make_shingles(text: str | None, width: int) -> set:
    words = split_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def make_varied_corpus(rng: random.Random) -> list[str | None]:
    """Generate clusters of varying size and similarity, a chain of edits, a shared passage, and edge cases."""
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    for cluster_size in [1, 1, 2, 2, 3, 5, 8, 13] * 3 + [150]:
        original = random_text(rng, rng.randint(20, 200))
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 6))
            for _ in range(cluster_size)
        ]
    texts.append(random_text(rng, 120))
    for _ in range(30):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    passage = random_text(rng, 60)
    texts += [f"{passage} {random_text(rng, rng.randint(0, 25))}" for _ in range(60)]
    texts += [random_text(rng, rng.randint(1, 12), vocabulary=2) for _ in range(60)]
    rng.shuffle(texts)
    return texts


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aAb \n", max_size=25), min_size=1, max_size=6),
    st.integers(1, 5),
)
def test_shingle_counts_and_overlaps_match_reference(texts, width):
    shingle_sets = [make_shingles(text, width) for text in texts]
    text_array = pa.array(texts, pa.string())
    assert list(map(len, hashed_shingles(text_array, width))) == list(
        map(len, shingle_sets)
    )
    assert shingle_overlaps(text_array, width).tolist() == [
        [len(a & b) for b in shingle_sets] for a in shingle_sets
    ]


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(3, 0.9),
        JaccardJoin(5, 0.8, counter_bits=3, crowd=3, block_size=8),
        JaccardJoin(2, 0.85, crowd=1_000),
    ],
)
def test_components_match_brute_force(spark, join):
    texts = make_varied_corpus(random.Random(join.width))
    threshold = Fraction(str(join.threshold))
    shingle_sets = [make_shingles(text, join.width) for text in texts]

    def is_similar(a: int, b: int) -> bool:
        return bool(shingle_sets[a]) and len(
            shingle_sets[a] & shingle_sets[b]
        ) >= threshold * len(shingle_sets[a] | shingle_sets[b])

    expected = brute_force_components(len(shingle_sets), is_similar)
    assert collect_sorted_by_id(
        join.groups(create_documents_df(spark, texts)),
        "n_shingles",
        "component_id",
        "group_size",
    ) == [
        (len(shingles), component_id, expected.count(component_id))
        for shingles, component_id in zip(shingle_sets, expected)
    ]


def test_prefix_is_extended_only_when_it_reduces_cost():
    def choose_prefix(lengths_by_position: dict[int, int]) -> tuple[int, int]:
        positions, lengths = np.array(list(lengths_by_position.items())).T
        return JaccardJoin(3, 0.9)._cheapest_prefix(200, positions, lengths)

    assert choose_prefix({22: 5}) == (1, 1)
    assert choose_prefix({3: 2, 9: 4}) == (3, 3)
    assert choose_prefix({3: 5_000, 9: 5_000}) == (3, 1)
    assert choose_prefix(dict.fromkeys(range(28), 5_000)) == (1, -20)


def test_keeps_one_row_per_component(spark, as_if_large):
    rng = random.Random(1)
    long_text = random_text(rng, 100_000)
    boundary_text = " ".join(map(str, range(12)))
    rows = [
        (None, "alone in the corpus"),
        (None, boundary_text),
        (1, long_text),
        (2, apply_random_edits(rng, long_text, 100)),
        (3, long_text[: len(long_text) * 8 // 10]),
        # These two share 9 of 10 shingles, exactly the threshold.
        (4, boundary_text),
        (5, boundary_text.removesuffix(" 11")),
        (5, "the same id with another text"),
        (6, "a repeated row"),
        (6, "a repeated row"),
        (7, None),
        (8, None),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
        )
    )
    deduped_df = JaccardJoin(3, 0.9).drop_near_copies(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_by_id(deduped_df, "doc_id", "text") == [
        rows[i] for i in (0, 2, 4, 5, 7, 8, 10, 11)
    ]


def test_keeps_one_row_per_component_when_near_duplicates_share_an_id(spark):
    originals = [random_text(random.Random(seed), 100) for seed in (1, 2)]
    docs_df = create_documents_df(
        spark,
        [text + suffix for text in originals for suffix in ("", " more")],
        [7] * 4,
    )
    deduped_texts = collect_sorted_by_id(
        JaccardJoin().drop_near_copies(docs_df), "text"
    )
    assert sorted(text.removesuffix(" more") for text in deduped_texts) == sorted(
        originals
    )


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().groups(create_documents_df(spark, [])).collect() == []
