"""Optional pipeline stages: target encoding, hierarchical median imputation and robust scaling."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, transform

from plimsoll.functions.arithmetic import collection_literal
from plimsoll.models.inputs import INPUTS
from plimsoll.models.persistence import SavedStage
from plimsoll.operators.encode import learn_fold_rates, target_encode_by_fold
from plimsoll.operators.impute import fill_from_medians, learn_group_medians
from plimsoll.operators.lookup import Lookup
from plimsoll.operators.quantiles import QUARTILES, quantiles
from plimsoll.operators.slots import count_slot_values

# Present only in training data. Stages fitted on labels exclude the row's own fold to avoid target leakage.
TRAINING_FOLD = "_training_fold"


@dataclass(eq=False)
class _LookupStage(SavedStage):
    """A stage whose ``lookup`` is saved as a Parquet table because it can be arbitrarily large."""

    lookup: Lookup

    def save_state(self, spark: SparkSession, path: str) -> dict:
        self.lookup.table.write.parquet(f"{path}/lookup")
        return {
            **super().save_state(spark, path),
            "lookup": [list(self.lookup.keys), self.lookup.size],
        }

    @classmethod
    def from_state(cls, spark: SparkSession, path: str, state: dict) -> "_LookupStage":
        return cls(
            **{
                **state,
                "lookup": Lookup(
                    spark.read.parquet(f"{path}/lookup"), *state["lookup"]
                ),
            }
        )


@dataclass(eq=False)
class GroupRates(Estimator):
    """Target encoder that computes the mean ``label`` by ``keys``. Requires the training fold column."""

    keys: Sequence[str]
    label: str
    output: str
    folds: int = 5

    def __post_init__(self) -> None:
        Estimator.__init__(self)

    def _fit(self, df: DataFrame) -> "FittedGroupRates":
        rates = learn_fold_rates(df, self.keys, self.label, self.folds, TRAINING_FOLD)
        return FittedGroupRates(rates, self.output)


@dataclass(eq=False)
class FittedGroupRates(_LookupStage):
    """Adds the group's mean label as ``output``: out-of-fold for training rows, otherwise over all folds."""

    output: str

    def _transform(self, df: DataFrame) -> DataFrame:
        fold = (
            col(TRAINING_FOLD) if TRAINING_FOLD in df.columns else lit(None).cast("int")
        )
        encoded_df = target_encode_by_fold(df, self.lookup, fold)
        return encoded_df.withColumn(self.output, col("group_rate")).drop(
            "group_rows", "group_rate"
        )


@dataclass(eq=False)
class TierImputer(Estimator):
    """Computes medians of ``column`` for named tiers of grouping keys, ordered from finest to coarsest."""

    column: str
    tiers: Mapping[str, Sequence[str]]

    def __post_init__(self) -> None:
        Estimator.__init__(self)

    def _fit(self, df: DataFrame) -> "FittedTierImputer":
        return FittedTierImputer(
            learn_group_medians(df, self.column, self.tiers), self.column, self.tiers
        )


@dataclass(eq=False)
class FittedTierImputer(_LookupStage):
    """Imputes ``column`` from the first tier with a median and records it in ``<column>_filled_from``."""

    column: str
    tiers: Mapping[str, Sequence[str]]

    def _transform(self, df: DataFrame) -> DataFrame:
        return fill_from_medians(
            df, self.column, self.tiers, self.lookup, f"{self.column}_filled_from"
        )


@dataclass(eq=False)
class BatchScaler(SavedStage):
    """Centers and scales each input using its median and interquartile range (IQR) in the current batch.

    This compensates for distribution shift between training and scoring data. It also makes a row's score
    depend on the rest of its batch, so it is best suited to large batches and does not support streaming.
    """

    def _transform(self, df: DataFrame) -> DataFrame:
        if df.isStreaming:
            raise ValueError(
                "a model with robust scaling scores whole batches, not streams"
            )
        counts_df = count_slot_values(df, INPUTS)
        slot_stats = sorted(
            quantiles(
                counts_df, ["slot_no"], "value", QUARTILES, times="times"
            ).collect()
        )
        medians = collection_literal([row.q2 for row in slot_stats], "array<double>")
        iqrs = collection_literal(
            [(row.q3 - row.q1) or 1.0 for row in slot_stats], "array<double>"
        )
        return df.withColumn(
            INPUTS, transform(INPUTS, lambda x, i: (x - medians[i]) / iqrs[i])
        )
