"""Row-level feature expressions for passenger data."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    substring,
    try_element_at,
    when,
)

from plimsoll.functions.arithmetic import collection_literal
from plimsoll.functions.binning import bin_label

# A title is a sequence of letters between a space and a full stop.
TITLE_PATTERN = r" ([A-Za-z]+)\."

# Variant spellings and rare titles, keyed by canonical title.
TITLE_GROUPS = {
    "Miss": ("Mlle", "Ms"),
    "Mrs": ("Mme",),
    "Rare": (
        "Lady",
        "Countess",
        "Capt",
        "Col",
        "Don",
        "Dr",
        "Major",
        "Rev",
        "Sir",
        "Jonkheer",
        "Dona",
    ),
}

# Age bin edges (in years), age bin labels and fare quartile labels.
AGE_GROUP_EDGES = (0, 12, 18, 35, 60, 100)
AGE_GROUPS = ("Child", "Teen", "Adult", "Middle", "Senior")
FARE_GROUPS = ("Very_Low", "Low", "Medium", "High")

UNKNOWN_DECK = "U"
NUMBERED_TICKET = "N"
MISSING_LEVEL = "nan"


def extract_title(name: Column | str = "full_name") -> Column:
    """Extract the raw title from a name, or return null if there is none."""
    return call_function("nullif", regexp_extract(name, TITLE_PATTERN, 1), lit(""))


def normalize_title(title: Column) -> Column:
    """Map variant and rare titles to their canonical title, leaving all others unchanged."""
    title_map = {
        variant: group for group, titles in TITLE_GROUPS.items() for variant in titles
    }
    return coalesce(
        try_element_at(collection_literal(title_map, "map<string, string>"), title),
        title,
    )


def first_character(text: Column | str) -> Column:
    """Return the first code point, or an empty string for empty input."""
    return substring(text, 1, 1)


def cabin_deck(cabin: Column | str = "cabin") -> Column:
    """Return the cabin's deck letter, or ``UNKNOWN_DECK`` if the cabin is null."""
    return coalesce(first_character(cabin), lit(UNKNOWN_DECK))


def ticket_class(ticket: Column | str = "ticket") -> Column:
    """Return the ticket's first character, mapping any Unicode digit to ``NUMBERED_TICKET``."""
    first_char = first_character(ticket)
    return when(first_char.rlike(r"\p{Nd}"), NUMBERED_TICKET).otherwise(first_char)


def family_size(siblings_col: str = "sibsp", parents_col: str = "parch") -> Column:
    """Count the passenger plus their relatives aboard, using bigint to avoid overflow."""
    return col(siblings_col).cast("bigint") + col(parents_col) + 1


def to_indicator(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def age_group(age: Column) -> Column:
    """Return the age group label, or null if the age is missing or out of range."""
    return bin_label(age, AGE_GROUP_EDGES, AGE_GROUPS)


def cross_features(first: Column, *others: Column) -> Column:
    """Concatenate values with underscores into a feature cross, or return null if any is null."""
    parts = [first.cast("string")]
    for other in others:
        parts += [lit("_"), other.cast("string")]
    return concat(*parts)
