"""Detect and redact credentials using only built-in Spark functions.

A trigram index prefilters the documents, so each rule's regex runs only on its candidates. A rule with
no required trigram, such as a sequence of hex digits, runs on every document.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    call_function,
    coalesce,
    col,
    flatten,
    get,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    regexp_like,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from plimsoll.functions.arithmetic import collection_literal
from plimsoll.llm.trigrams import (
    MATCH_ALL,
    bitmap_bit_mask,
    bitmap_block_id,
    candidate_bitmaps,
    trigram_postings,
    trigram_query,
)
from plimsoll.operators.columns import unique_column_name
from plimsoll.operators.lookup import Lookup

_RULE_TYPE = "struct<kind: string, pattern: string, shortest: int, group: int, no: int, query_no: int>"


@dataclass(frozen=True)
class Rule:
    """A secret detection rule that finds the leftmost, non-overlapping matches of a Java regex.

    A match is dropped if its capture ``group`` has fewer than ``shortest`` characters. The reported
    span covers the whole match. The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    shortest: int = 1
    group: int = 0


# Credential assignments, AWS access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        shortest=6,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# The base rules plus the published formats of other common credentials.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    Rule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{24,}"),
    Rule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s/:@]{1,64}:[^\s/@]{3,128}@"),
)


def with_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    key: str = "doc_id",
    text: str = "text",
    postings: DataFrame | None = None,
    output: str = "secrets",
) -> DataFrame:
    """Add an ``output`` column with the ``kind``, ``start`` and ``end`` of every secret in the full text.

    Spans are zero-based, end-exclusive code point offsets, ordered by start and then by rule.
    Spans of different kinds may overlap. Pass ``postings`` to reuse a precomputed ``trigram_postings``
    index of the same documents.

    Null or empty text has no secrets. Rows are verified independently, so duplicate rows and null or
    duplicate ids are safe. An existing ``output`` column is overwritten; all others are preserved.
    Empty input returns an empty DataFrame.
    """
    queries = [trigram_query(rule.pattern) for rule in rules]
    indexed_queries = [query for query in queries if query != MATCH_ALL]
    rule_records = [
        {
            **asdict(rule),
            "no": i,
            "query_no": (
                indexed_queries.index(query) if query in indexed_queries else None
            ),
        }
        for i, (rule, query) in enumerate(zip(rules, queries))
    ]
    rules_array = collection_literal(rule_records, f"array<{_RULE_TYPE}>")
    if not indexed_queries:
        return docs.withColumn(output, _verify(col(text), rules_array))

    if postings is None:
        postings = trigram_postings(docs, key, text)
    block_col = unique_column_name(docs, "block")
    bitmaps_col = unique_column_name(docs, "bitmaps")
    candidates = candidate_bitmaps(postings, indexed_queries).toDF(
        block_col, bitmaps_col
    )
    lookup = Lookup.of(
        candidates, [block_col], row_weight=1 + len(indexed_queries) // 4
    )

    def is_candidate(rule: Column) -> Column:
        is_bit_set = (
            get(bitmaps_col, rule["query_no"]).bitwiseAND(bitmap_bit_mask(col(key)))
            != 0
        )
        return rule["query_no"].isNull() | is_bit_set

    return (
        lookup.attach(docs.withColumn(block_col, bitmap_block_id(col(key))))
        .withColumn(output, _verify(col(text), F.filter(rules_array, is_candidate)))
        .drop(block_col, bitmaps_col)
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    key: str = "doc_id",
    text: str = "text",
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Replace every secret with ``placeholder``, merging overlapping spans into one replacement.

    All rows and columns are preserved. Null text and text without secrets are unchanged.
    """
    spans_col = unique_column_name(docs, "secrets")
    scanned_df = with_secrets(docs, rules, key, text, output=spans_col)
    redacted = when(
        F.size(spans_col) > 0, _redact(col(text), col(spans_col), placeholder)
    )
    return scanned_df.withColumn(text, redacted.otherwise(col(text))).drop(spans_col)


def _verify(text: Column, rules: Column) -> Column:
    """Run each rule's regex on the text and return all spans in one sorted array."""
    matching_rules = F.filter(rules, lambda rule: regexp_like(text, rule["pattern"]))
    spans = sort_array(
        flatten(transform(matching_rules, lambda rule: _find_spans(text, rule)))
    )
    return transform(
        spans,
        lambda span: struct(*(span[n].alias(n) for n in ("kind", "start", "end"))),
    )


def _find_spans(text: Column, rule: Column) -> Column:
    """Return the spans matched by one rule.

    Spark extracts matches without offsets, so end offsets are the prefix sums of gap and match lengths.
    """

    def group_lengths(group: Column) -> Column:
        return transform(
            regexp_extract_all(text, rule["pattern"], group), lambda x: F.length(x)
        )

    def build_span(end: Column, length: Column) -> Column:
        fields = {
            "start": end - length,
            "no": rule["no"],
            "end": end,
            "kind": rule["kind"],
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def locate_matches(match_lengths: Column) -> Column:
        gaps = F.slice(split(text, rule["pattern"]), 1, F.size(match_lengths))
        end_deltas = zip_with(
            gaps, match_lengths, lambda gap, length: F.length(gap) + length
        )
        return zip_with(
            _prefix_scan(end_deltas, operator.add), match_lengths, build_span
        )

    spans = _let(group_lengths(lit(0)), locate_matches)
    capture_lengths = group_lengths(rule["group"])
    return array_compact(
        zip_with(
            spans, capture_lengths, lambda x, size: when(size >= rule["shortest"], x)
        )
    )


def _redact(text: Column, spans: Column, placeholder: str) -> Column:
    def replace_spans(characters: Column) -> Column:
        def extract_gap(prev_end: Column, start: Column) -> Column:
            gap = array_join(F.slice(characters, prev_end + 1, start - prev_end), "")
            return when(start >= prev_end, gap)

        prev_ends = array_prepend(_prefix_scan(spans["end"], greatest), 0)
        starts = array_append(spans["start"], F.size(characters))
        return array_join(zip_with(prev_ends, starts, extract_gap), placeholder)

    # Slicing a character array is O(slice length), whereas each substring call would rescan the text.
    return _let(split(text, ""), replace_spans)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan (Hillis-Steele) in O(log n) passes, doubling the stride each pass."""

    def scan_step(acc: Column, pass_idx: Column) -> Column:
        stride = call_function("shiftleft", lit(1), pass_idx)
        return transform(
            acc, lambda x, i: coalesce(combine(x, get(acc, i - stride)), x)
        )

    return aggregate(
        sequence(lit(0), log2(F.size(values) + 1).cast("int")), values, scan_step
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated once, even if ``body`` references it multiple times."""
    return transform(array(value), lambda bound: body(bound))[0]
