"""Random splits and folds of exact sizes, without sorting or shuffling the rows.

Each row's key is hashed to a pseudorandom 64-bit draw. A split is a range of draws, so only the
split boundaries need to be computed. These are found by radix selection over histograms of draw
prefixes. Split assignment is then a plain expression that any later scan can evaluate.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lit,
    posexplode,
    raise_error,
    shiftright,
    when,
)

from plimsoll.functions.binning import select_by_index
from plimsoll.functions.draws import random_bits

# Maps row counts per label to split sizes per label.
SplitSizer = Callable[[Mapping[int, int]], Mapping[int, Sequence[int]]]

# Each histogram pass resolves _BITS_PER_PASS more bits of the boundary draws. Once at most
# _LAST_PASS_ROWS rows match their prefixes, a final pass collects those rows' draws.
_BITS_PER_PASS = 10
_LAST_PASS_ROWS = 100_000


def random_split(
    rows: DataFrame, key: str, test_fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add ``split_name``: ``test`` for the given fraction of rows, rounded up, otherwise ``train``."""

    def compute_sizes(counts: Mapping[int, int]) -> dict[int, list[int]]:
        test_counts = _allocate_quotas(counts, test_fraction)
        return {
            label: [test_counts[label], n - test_counts[label]]
            for label, n in counts.items()
        }

    split_df = deal(
        rows, {"split_name": random_bits(seed, "split", key)}, compute_sizes
    )
    return split_df.withColumn(
        "split_name", select_by_index(col("split_name"), ["test", "train"])
    )


def stratified_split(
    rows: DataFrame,
    key: str,
    label: str,
    test_fraction: float = 0.2,
    validation_fraction: float = 0.15,
    seed: int = 432,
) -> DataFrame:
    """Add ``split_name``, preserving the class proportions of a 0/1 label in every split.

    ``test`` gets its fraction of all rows and ``validation`` its fraction of the remaining rows,
    both rounded up. The rest are assigned to ``train``.
    """

    def compute_sizes(counts: Mapping[int, int]) -> dict[int, list[int]]:
        test_counts = _allocate_quotas(counts, test_fraction)
        remaining_counts = {
            value: n - test_counts[value] for value, n in counts.items()
        }
        validation_counts = _allocate_quotas(remaining_counts, validation_fraction)
        return {
            value: [
                test_counts[value],
                validation_counts[value],
                remaining_counts[value] - validation_counts[value],
            ]
            for value in counts
        }

    split_df = deal(
        rows, {"split_name": random_bits(seed, "split", key)}, compute_sizes, label
    )
    return split_df.withColumn(
        "split_name",
        select_by_index(col("split_name"), ["test", "validation", "train"]),
    )


def with_folds(
    rows: DataFrame,
    key: str,
    label: str,
    folds: int,
    columns: Sequence[str],
    seed: int = 432,
) -> DataFrame:
    """Add each of ``columns`` as an independent stratified fold assignment, numbered from 1.

    Fold sizes differ by at most one, both within each label and in total.
    """
    if folds < 2 or not columns:
        raise ValueError("cross-validation needs at least two folds and one repeat")

    def compute_sizes(counts: Mapping[int, int]) -> dict[int, list[int]]:
        sizes, offset = {}, 0
        for value, n in sorted(counts.items()):
            # Assign remainder rows round-robin, continuing from where the previous label stopped.
            sizes[value] = [
                n // folds + ((i - offset) % folds < n % folds) for i in range(folds)
            ]
            offset += n
        return sizes

    draws = {
        name: random_bits(seed, f"folds {i}", key) for i, name in enumerate(columns)
    }
    return deal(rows, draws, compute_sizes, label)


def stratified_folds(
    rows: DataFrame, key: str, label: str, folds: int = 5, seed: int = 432
) -> DataFrame:
    """Add ``fold_no``, the fold in which the row is held out."""
    return with_folds(rows, key, label, folds, ["fold_no"], seed)


def repeated_stratified_folds(
    rows: DataFrame,
    key: str,
    label: str,
    folds: int = 10,
    repeats: int = 5,
    seed: int = 432,
) -> DataFrame:
    """Return each row once per ``repeat_no``, with an independently assigned ``fold_no`` per repeat."""
    columns = [f"_fold_{i}" for i in range(repeats)]
    exploded_df = with_folds(rows, key, label, folds, columns, seed).select(
        *rows.columns, posexplode(array(*columns)).alias("repeat_no", "fold_no")
    )
    return exploded_df.withColumn("repeat_no", col("repeat_no") + 1)


def deal(
    rows: DataFrame,
    draws: Mapping[str, Column],
    compute_sizes: SplitSizer,
    label: str | None = None,
) -> DataFrame:
    """Assign rows to splits, adding a column with the 1-based split number for each name in ``draws``.

    Rows are stratified by the 0/1 ``label``, using the split sizes returned by ``compute_sizes``.
    Without a label, all rows are treated as label 0.
    """
    stratum = validate_binary_label(label) if label else lit(0)
    # The "deck" column is a group id that encodes the (draw column index, label) pair.
    draws_df = rows.select(
        stratum.alias("stratum"), posexplode(array(*draws.values()))
    ).select((col("pos") * 2 + col("stratum")).alias("deck"), col("col").alias("draw"))
    histogram = _count_prefixes(draws_df, 64 - _BITS_PER_PASS)
    label_totals = histogram[histogram["deck"] < 2].groupby("deck")["count"].sum()
    counts = {int(value): int(n) for value, n in label_totals.items()}
    boundary_ranks = {
        value: [rank for rank in accumulate(sizes) if rank < counts[value]]
        for value, sizes in compute_sizes(counts).items()
    }
    targets = [
        (2 * draw_idx + value, rank)
        for draw_idx in range(len(draws))
        for value, ranks in boundary_ranks.items()
        for rank in ranks
    ]
    boundaries = _find_draws_at_ranks(draws_df, histogram, targets)

    split_exprs = {}
    for draw_idx, name in enumerate(draws):
        cases = []
        for value, ranks in boundary_ranks.items():
            label_condition = f"`{label}` = {value}" if label else "true"
            conditions = [
                f"`{name}` < {boundaries[2 * draw_idx + value, rank]}L"
                for rank in ranks
            ]
            when_clauses = (
                f"WHEN {condition} THEN {i}"
                for i, condition in enumerate([*conditions, "true"], 1)
            )
            cases.append(
                f"WHEN {label_condition} THEN CASE {' '.join(when_clauses)} END"
            )
        split_exprs[name] = expr(f"CASE {' '.join(cases)} END" if cases else "1")
    return rows.withColumns(dict(draws)).withColumns(split_exprs)


def validate_binary_label(label: str) -> Column:
    """Cast the label to an integer, failing the job on any value other than 0 or 1."""
    error_expr = raise_error(lit(f"{label} must be 0 or 1 in every row"))
    return when(col(label).isin(0, 1), col(label).cast("int")).otherwise(error_expr)


def _allocate_quotas(counts: Mapping[int, int], fraction: float) -> dict[int, int]:
    """Allocate a fraction of all rows, rounded up, by largest remainder; ties go to the lower label."""
    total = sum(counts.values())
    sample_size = math.ceil(Fraction(str(fraction)) * total)
    exact_quotas = {
        label: Fraction(sample_size * n, total or 1) for label, n in counts.items()
    }
    quotas = {label: math.floor(quota) for label, quota in exact_quotas.items()}
    by_remainder = sorted(
        exact_quotas, key=lambda label: (quotas[label] - exact_quotas[label], label)
    )
    for label in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def _count_prefixes(draws_df: DataFrame, shift: int) -> pd.DataFrame:
    counts_df = draws_df.groupBy(
        "deck", shiftright("draw", shift).alias("prefix")
    ).count()
    return counts_df.toArrow().to_pandas().sort_values("prefix")


def _find_draws_at_ranks(
    draws_df: DataFrame, histogram: pd.DataFrame, targets: Sequence[tuple[int, int]]
) -> dict[tuple[int, int], int]:
    """Find the draw at each target (group, rank) by radix selection on its leading bits."""
    shift = 64 - _BITS_PER_PASS
    buckets = {
        (group, rank): _locate_rank(histogram[histogram["deck"] == group], rank)
        for group, rank in targets
    }
    while buckets and shift > 0:
        candidate_count = sum(size for _, _, size in buckets.values())
        step = (
            shift if candidate_count <= _LAST_PASS_ROWS else min(shift, _BITS_PER_PASS)
        )
        pairs_sql = ", ".join(
            f"({group}, {prefix}L)" for (group, _), (prefix, _, _) in buckets.items()
        )
        candidates_df = draws_df.where(
            f"(deck, shiftright(draw, {shift})) IN ({pairs_sql})"
        )
        shift -= step
        histogram = _count_prefixes(candidates_df, shift)
        parent_prefixes = histogram["prefix"].to_numpy() >> step
        buckets = {
            (group, rank): _locate_rank(
                histogram[(histogram["deck"] == group) & (parent_prefixes == prefix)],
                offset,
            )
            for (group, rank), (prefix, offset, _) in buckets.items()
        }
    return {target: draw for target, (draw, _, _) in buckets.items()}


def _locate_rank(histogram: pd.DataFrame, rank: int) -> tuple[int, int, int]:
    """Return the prefix of the bucket containing ``rank``, the offset within it, and its row count."""
    sizes = histogram["count"].to_numpy()
    position = int(sizes.cumsum().searchsorted(rank, side="right"))
    prefix = int(histogram["prefix"].iloc[position])
    return prefix, rank - int(sizes[:position].sum()), int(sizes[position])
