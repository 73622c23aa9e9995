"""Encode features as a single array of named numeric model inputs."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    expr,
    get,
    lit,
    zip_with,
)

from plimsoll.functions.arithmetic import collection_literal
from plimsoll.functions.passenger import MISSING_LEVEL
from plimsoll.models.persistence import SavedStage
from plimsoll.operators.columns import numeric_columns
from plimsoll.operators.quantiles import MEDIAN, quantiles
from plimsoll.session import collect_at_most, create_small_dataframe
from plimsoll.settings import MAX_INPUTS

INPUTS = "inputs"

# Maximum number of one-hot indicators to inline as separate expressions in a single array.
_MAX_INLINE_TERMS = 500


@dataclass(eq=False)
class InputEncoder(Estimator):
    """Estimator that computes categorical levels and numeric medians in a single scan.

    Levels are sorted in ascending order. Null is appended as a separate level if it occurs in the training
    data, unless ``drop_first`` enables dummy coding, which encodes both the first level and null as zeros.
    """

    categorical: Sequence[str]
    numeric: Sequence[str]
    drop_first: bool = False

    def __post_init__(self) -> None:
        Estimator.__init__(self)

    def _fit(self, df: DataFrame) -> "FittedEncoder":
        unpivoted_df = _unpivot_features(df, self.categorical, self.numeric)
        summaries = collect_at_most(
            quantiles(unpivoted_df, ["no", "level"], "value", MEDIAN),
            MAX_INPUTS.get(df.sparkSession),
            "model inputs",
        )

        levels = {}
        numeric_cols = set(numeric_columns(df))
        for index, name in enumerate(self.categorical):
            seen = {row.level for row in summaries if row.no == index}
            sorted_levels = sorted(
                seen - {None}, key=float if name in numeric_cols else None
            )
            levels[name] = (
                sorted_levels[1:]
                if self.drop_first
                else sorted_levels + [None] * (None in seen)
            )
        median_by_index = {row.no: row.median for row in summaries}
        medians = {
            name: median_by_index.get(index) or 0.0
            for index, name in enumerate(self.numeric, start=len(self.categorical))
        }
        return FittedEncoder(levels, medians)


@dataclass(eq=False)
class FittedEncoder(SavedStage):
    """Adds the ``inputs`` array: one-hot indicators followed by median-imputed numeric features.

    A category not seen during training is encoded as all zeros.
    """

    levels: dict[str, list[str | None]]
    medians: dict[str, float]

    @property
    def input_names(self) -> list[str]:
        """The name of each slot in ``inputs``, in order."""
        indicators = [
            f"cat__{name}_{MISSING_LEVEL if level is None else level}"
            for name, levels in self.levels.items()
            for level in levels
        ]
        return indicators + [f"num__{name}" for name in self.medians]

    def slot_of(self, numeric_feature: str) -> int:
        """Return the index of a numeric feature in ``inputs``."""
        return self.input_names.index(f"num__{numeric_feature}")

    def name_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame mapping ``slot_no`` to ``input_name``."""
        return create_small_dataframe(
            spark, enumerate(self.input_names), "slot_no int, input_name string"
        )

    def entries(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return a (``slot_no``, ``input_value``) row for each numeric value and nonzero indicator."""
        # Treat a numeric feature as categorical with a single null level, so it occupies one slot.
        levels = [*self.levels.values(), *[[None]] * len(self.medians)]
        offsets = list(accumulate(map(len, levels), initial=0))

        def lookup_by_feature(values: list, sql_type: str) -> Column:
            return get(collection_literal(values, f"array<{sql_type}>"), "no")

        level_index = coalesce(
            array_position(
                lookup_by_feature(levels, "array<string>"), col("level")
            ).cast("int"),
            lookup_by_feature(list(map(_null_level_index, levels)), "int"),
        )
        fill_value = lookup_by_feature(
            [1.0] * len(self.levels) + list(self.medians.values()), "double"
        )
        unpivoted_df = _unpivot_features(
            df, list(self.levels), list(self.medians), keep
        )
        return (
            unpivoted_df.withColumn("level_no", level_index)
            .filter("level_no > 0")
            .select(
                *keep,
                (lookup_by_feature(offsets, "int") + col("level_no") - 1).alias(
                    "slot_no"
                ),
                coalesce("value", fill_value).alias("input_value"),
            )
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        # The lambda excludes this wide projection from whole-stage code generation, which would
        # otherwise produce a method too large for the JVM to compile.
        raw_values = array(*(col(name).cast("double") for name in self.medians))
        fill_values = collection_literal(list(self.medians.values()), "array<double>")
        imputed_values = zip_with(
            raw_values, fill_values, lambda value, median: coalesce(value, median)
        )
        inputs = concat(*self._indicators(), imputed_values)
        level_indices = self._level_numbers()
        return (
            df.withColumns(level_indices)
            .withColumn(INPUTS, inputs)
            .drop(*level_indices)
        )

    def _indicators(self) -> list[Column]:
        """Build the one-hot indicator arrays from the level index columns."""
        sizes = {
            f"_level_{index}": len(levels)
            for index, levels in enumerate(self.levels.values())
        }
        if 0 < sum(sizes.values()) <= _MAX_INLINE_TERMS:
            terms = (
                f"if({level} = {i + 1}, 1D, 0D)"
                for level, size in sizes.items()
                for i in range(size)
            )
            return [expr(f"array({', '.join(terms)})")]
        # Zero-padding with array_repeat keeps the expression small regardless of cardinality.
        return [
            expr(
                f"if({level} = 0, array_repeat(0D, {size}), concat("
                f"array_repeat(0D, int({level} - 1)), array(1D), array_repeat(0D, int({size} - {level}))))"
            )
            for level, size in sizes.items()
        ]

    def _level_numbers(self) -> dict[str, Column]:
        """Return a 1-based level index column per categorical feature, with 0 for unmatched values."""
        return {
            f"_level_{index}": coalesce(
                array_position(
                    collection_literal(levels, "array<string>"),
                    col(name).cast("string"),
                ),
                lit(_null_level_index(levels)),
            )
            for index, (name, levels) in enumerate(self.levels.items())
        }


def _null_level_index(levels: Sequence[str | None]) -> int:
    return len(levels) if None in levels else 0


def _unpivot_features(
    df: DataFrame,
    categorical: Sequence[str],
    numeric: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one row per feature index ``no``, with a categorical ``level`` or a numeric ``value``."""
    levels = [f"string(`{name}`)" for name in categorical] + ["string(NULL)"] * len(
        numeric
    )
    values = ["double(NULL)"] * len(categorical) + [
        f"double(`{name}`)" for name in numeric
    ]
    arrays_df = df.selectExpr(
        *keep,
        f"array({', '.join(levels)}) AS _levels",
        f"array({', '.join(values)}) AS _values",
    )
    exploded_df = arrays_df.selectExpr(
        *keep, "_values", "posexplode_outer(_levels) AS (no, level)"
    )
    return exploded_df.selectExpr(*keep, "no", "level", "_values[no] AS value")
