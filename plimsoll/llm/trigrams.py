"""A trigram inverted index, and Boolean trigram queries derived from regular expressions.

A text can match ``api_?key`` only if it contains ``api`` and ``key``, and either ``pik`` and ``ike`` or
``pi_``, ``i_k`` and ``_ke`` (Cox, "Regular Expression Matching with a Trigram Index", 2012). The index
and queries are case-insensitive and cover printable ASCII, so a query may return false positives but
never false negatives.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    exists,
    lit,
    lower,
    map_from_entries,
    regexp_replace,
    shiftright,
    struct,
    substring,
)

# Size limits for expanding a character class or a subexpression into a set of exact strings.
_MAX_CHAR_CLASS_SIZE = 8
_MAX_EXACT_STRINGS = 16


@dataclass(frozen=True)
class AllOf:
    """An AND query: matches texts that satisfy every subquery."""

    parts: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    """An OR query: matches texts that satisfy at least one subquery."""

    parts: frozenset["Query"]


Query = str | AllOf | AnyOf

MATCH_ALL = AllOf(frozenset())


def trigram_query(pattern: str) -> Query:
    """Build a trigram query satisfied by every text that contains a match of the Java regex.

    Returns ``MATCH_ALL`` if no trigram is required, or if the pattern uses Java-only syntax.
    """
    if re.search(r"&&|\[(?:\\.|[^\]\\])*\[", pattern):
        return MATCH_ALL
    try:
        return _as_query(_analyze_sequence(syntax.parse(pattern)))
    except re.error:
        return MATCH_ALL


def trigrams_in(query: Query) -> set[str]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.parts))
    )


def bitmap_block_id(key: Column) -> Column:
    """Return the index of the 64-id block that contains an id. A null id is treated as id 0."""
    return shiftright(_key_to_long(key), 6)


def bitmap_bit_mask(key: Column) -> Column:
    """Return the bit mask for an id within its block's bitmaps."""
    return call_function(
        "shiftleft", lit(1).cast("long"), _key_to_long(key).bitwiseAND(63).cast("int")
    )


def trigram_postings(
    docs_df: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Build the inverted index: a bitmap of matching ``documents`` per ``trigram`` and id ``block``.

    The index can be stored and reused when rules change. If it is queried directly, Catalyst pushes
    the trigram filter below the shuffle, so only the requested postings are built.
    """
    # Cast to binary: bytes allow random access, whereas character offsets need a scan from the start.
    normalized_text = lower(regexp_replace(text, "[^ -~]+", "\n")).cast("binary")
    texts_df = docs_df.select(
        bitmap_block_id(col(key)).alias("block"),
        bitmap_bit_mask(col(key)).alias("bit"),
        normalized_text.alias("folded"),
    )
    positions_df = texts_df.selectExpr(
        "*", "explode(sequence(1, greatest(length(folded) - 2, 1))) AS place"
    )
    trigram = substring("folded", col("place"), 3).cast("string").alias("trigram")
    return positions_df.groupBy(trigram, "block").agg(bit_or("bit").alias("documents"))


def candidate_bitmaps(postings_df: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Evaluate queries against the postings. ``bitmaps[i]`` marks query i's candidates in a ``block``.

    Blocks with no candidates are dropped. Every query must reference at least one trigram.
    """

    def build_bitmap(query: Query) -> Column:
        if isinstance(query, str):
            return coalesce(col("lists")[query], lit(0))
        if isinstance(query, AllOf):
            return reduce(
                lambda left, right: left.bitwiseAND(right),
                map(build_bitmap, query.parts),
            )
        return reduce(
            lambda left, right: left.bitwiseOR(right), map(build_bitmap, query.parts)
        )

    query_trigrams = sorted(set().union(*map(trigrams_in, queries)))
    postings_map = map_from_entries(collect_list(struct("trigram", "documents"))).alias(
        "lists"
    )
    return (
        postings_df.filter(col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(postings_map)
        .select("block", array(*map(build_bitmap, queries)).alias("bitmaps"))
        .filter(exists("bitmaps", lambda bitmap: bitmap != 0))
    )


def _key_to_long(key: Column) -> Column:
    return coalesce(key.cast("long"), lit(0))


# Analysis result for a subpattern: the exact set of strings it can match, or a query as a fallback.
_MatchInfo = frozenset[str] | Query


def _analyze_sequence(items: Iterable[tuple]) -> _MatchInfo:
    """Take the cross product of adjacent exact sets up to the size limit, then AND the results."""
    conjuncts, exact_strings = [], frozenset({""})
    for match_info in (_analyze_item(*item) for item in items):
        if not isinstance(match_info, frozenset):
            conjuncts += [exact_strings, match_info]
            exact_strings = frozenset({""})
        elif len(exact_strings) * len(match_info) > _MAX_EXACT_STRINGS:
            conjuncts.append(exact_strings)
            exact_strings = match_info
        else:
            exact_strings = frozenset(
                left + right for left in exact_strings for right in match_info
            )
    return (
        _combine(AllOf, map(_as_query, [*conjuncts, exact_strings]))
        if conjuncts
        else exact_strings
    )


def _analyze_item(opcode: int, value) -> _MatchInfo:
    match opcode:
        case syntax.LITERAL:
            return _analyze_char_class([value])
        case syntax.IN if all(
            member_op in (syntax.LITERAL, syntax.RANGE) for member_op, _ in value
        ):
            bounds = [
                (arg, arg) if member_op == syntax.LITERAL else arg
                for member_op, arg in value
            ]
            return _analyze_char_class(
                [code for low, high in bounds for code in range(low, high + 1)]
            )
        case syntax.SUBPATTERN:
            return _analyze_sequence(value[-1])
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return frozenset({""})
        case syntax.BRANCH:
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in value[1]]
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_count, max_count, body = value
            if max_count <= 3:
                return _analyze_alternation(
                    [
                        _analyze_sequence(list(body) * n)
                        for n in range(min_count, max_count + 1)
                    ]
                )
            return _as_query(_analyze_sequence(list(body) * min(min_count, 3)))
    return MATCH_ALL


def _analyze_char_class(code_points: Sequence[int]) -> _MatchInfo:
    lowercase_chars = frozenset(chr(code).lower() for code in code_points)
    is_printable = all(0x20 <= code <= 0x7E for code in code_points)
    return (
        lowercase_chars
        if is_printable and len(lowercase_chars) <= _MAX_CHAR_CLASS_SIZE
        else MATCH_ALL
    )


def _analyze_alternation(branches: Sequence[_MatchInfo]) -> _MatchInfo:
    if all(isinstance(branch, frozenset) for branch in branches):
        return frozenset().union(*branches)
    return _combine(AnyOf, map(_as_query, branches))


def _as_query(known: _MatchInfo) -> Query:
    if not isinstance(known, frozenset):
        return known
    trigram_lists = (
        [string[i : i + 3] for i in range(len(string) - 2)] for string in known
    )
    return _combine(AnyOf, (_combine(AllOf, trigrams) for trigrams in trigram_lists))


def _combine(query_type: type[AllOf | AnyOf], queries: Iterable[Query]) -> Query:
    parts = set()
    for query in queries:
        parts |= query.parts if isinstance(query, query_type) else {query}
    if MATCH_ALL in parts:
        return MATCH_ALL
    return parts.pop() if len(parts) == 1 else query_type(frozenset(parts))
