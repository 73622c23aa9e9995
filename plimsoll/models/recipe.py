"""Feature engineering recipes that derive model features from raw passenger records."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnull,
    length,
    lit,
    struct,
    try_divide,
    when,
)

from plimsoll.functions import passenger
from plimsoll.functions.binning import unbounded_bin_number, select_by_index
from plimsoll.models.persistence import SavedStage
from plimsoll.operators.encode import DEFAULT_RATE
from plimsoll.operators.lookup import Lookup
from plimsoll.operators.quantiles import MEDIAN, QUARTILES, quantiles
from plimsoll.storage import checkpoint_and_count


def with_title(df: DataFrame) -> DataFrame:
    """Add a ``title`` column extracted from the name, normalizing rare and variant titles."""
    raw_title_df = df.withColumn("title", passenger.extract_title())
    return raw_title_df.withColumn("title", passenger.normalize_title(col("title")))


def derive_batch_features(df: DataFrame) -> DataFrame:
    """Derive features using statistics computed from ``df`` itself."""
    return FeatureRecipe().fit(df).transform(df)


def derive_features_by_batch(df: DataFrame, batch_col: str) -> DataFrame:
    """Derive features for each ``batch_col`` group using its own statistics, all in one job."""
    summary_df, row_count = checkpoint_and_count(_summarize_groups(df, [batch_col]))
    is_fare = col("subject") == "fare"
    is_port = col("subject") == "port"
    stats_df = summary_df.groupBy(batch_col).agg(
        F.min(when(is_port, struct(-col("n"), "category")))["category"].alias("_port"),
        *(
            F.max(when(is_fare, col(name))).alias(f"_{name}")
            for name in (*MEDIAN, *QUARTILES)
        ),
    )
    features_df = _apply_recipe(
        Lookup.of(stats_df, [batch_col]).attach(df),
        Lookup(
            _median_ages_by_title(summary_df, [batch_col]),
            [batch_col, "_age_title"],
            row_count,
        ),
        port=col("_port"),
        median_fare=col("_median"),
        fare_quartiles=[col(f"_{name}") for name in QUARTILES],
        family_rate=lit(DEFAULT_RATE),
    )
    return features_df.drop(*stats_df.columns[1:])


@dataclass(eq=False)
class FeatureRecipe(Estimator):
    """Estimator that computes all imputation and binning statistics in one scan of the training data.

    ``family_survival`` is constant unless ``has_family_rates`` indicates that an earlier stage provides it.
    """

    has_family_rates: bool = False

    def __post_init__(self) -> None:
        Estimator.__init__(self)

    def _fit(self, df: DataFrame) -> "FittedRecipe":
        summary_df, row_count = checkpoint_and_count(_summarize_groups(df, []))
        # The single fare row sorts first, followed by the most frequent port.
        sorted_df = summary_df.filter("subject != 'age'").orderBy(
            "subject", desc("n"), "category"
        )
        stats_by_subject = {row.subject: row for row in sorted_df.take(2)}
        fare = stats_by_subject.get("fare")
        port = stats_by_subject.get("port")
        return FittedRecipe(
            commonest_port=port.category if port else None,
            median_fare=fare.median if fare else None,
            fare_quartiles=(
                [fare[name] for name in QUARTILES] if fare and fare.n else None
            ),
            title_ages=Lookup(
                _median_ages_by_title(summary_df, []), ["_age_title"], row_count
            ),
            has_family_rates=self.has_family_rates,
        )


@dataclass(eq=False)
class FittedRecipe(SavedStage):
    """Imputes missing port, fare and age values, and adds the title and derived features.

    Features depend only on the row itself and the fitted statistics, so this stage supports both
    batch and streaming DataFrames.
    """

    commonest_port: str | None
    median_fare: float | None
    fare_quartiles: list[float] | None
    title_ages: Lookup
    has_family_rates: bool = False

    def _transform(self, df: DataFrame) -> DataFrame:
        family_rate = (
            col("family_survival") if self.has_family_rates else lit(DEFAULT_RATE)
        )
        port = lit(self.commonest_port)
        fare = lit(self.median_fare)
        return _apply_recipe(
            df, self.title_ages, port, fare, self.fare_quartiles, family_rate
        )

    def save_state(self, spark: SparkSession, path: str) -> dict:
        self.title_ages.table.toDF("title", "median_age").write.parquet(
            f"{path}/title_ages"
        )
        return {**super().save_state(spark, path), "title_ages": self.title_ages.size}

    @classmethod
    def from_state(cls, spark: SparkSession, path: str, state: dict) -> "FittedRecipe":
        ages_df = spark.read.schema("title string, median_age double").parquet(
            f"{path}/title_ages"
        )
        lookup = Lookup(
            ages_df.toDF("_age_title", "_title_age"),
            ["_age_title"],
            state["title_ages"],
        )
        return cls(**{**state, "title_ages": lookup})


@dataclass(eq=False)
class ShortRecipe(SavedStage):
    """Stateless transformer that adds only ``title``, ``family_size`` and ``is_alone``."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return with_title(df).withColumns(_family_columns())


def _summarize_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute age quantiles by title, fare quantiles and row counts by port for each group."""
    unpivoted_df = with_title(df).selectExpr(
        *keys,
        """stack(3,
            'age',  title,    double(age),
            'fare', '',       double(fare),
            'port', embarked, 0D
        ) AS (subject, category, value)""",
    )
    non_null_df = unpivoted_df.filter("category IS NOT NULL")
    return quantiles(
        non_null_df,
        [*keys, "subject", "category"],
        "value",
        MEDIAN,
        shares_once_filled=QUARTILES,
    )


def _median_ages_by_title(summary_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    ages_df = summary_df.filter("subject = 'age'")
    return ages_df.selectExpr(*keys, "category AS _age_title", "median AS _title_age")


def _apply_recipe(
    df: DataFrame,
    title_ages: Lookup,
    port: Column,
    median_fare: Column,
    fare_quartiles: Sequence[Column | float] | None,
    family_rate: Column,
) -> DataFrame:
    # Extract the title lookup key only where age is null, to avoid parsing most names.
    keyed_df = df.withColumn(
        "_age_title", when(isnull("age"), passenger.extract_title())
    )
    keyed_df = keyed_df.withColumn(
        "_age_title", passenger.normalize_title(col("_age_title"))
    )
    imputed_df = title_ages.attach(keyed_df).withColumns(
        {
            "age": coalesce("age", "_title_age"),
            "fare": coalesce("fare", median_fare),
            "embarked": coalesce("embarked", port),
        }
    )

    age, fare, pclass, sex = (col(name) for name in ("age", "fare", "pclass", "sex"))
    age_group = passenger.age_group(age)
    fare_group = null_string = lit(None).cast("string")
    if fare_quartiles:
        fare_group = select_by_index(
            unbounded_bin_number(fare, fare_quartiles), passenger.FARE_GROUPS
        )
    return with_title(imputed_df.drop("_age_title", "_title_age")).withColumns(
        {
            **_family_columns(),
            "age_group": age_group,
            "fare_group": fare_group,
            "cabin_letter": passenger.cabin_deck(
                "cabin" if "cabin" in df.columns else null_string
            ),
            "ticket_first_char": passenger.first_character("ticket"),
            "age_sex": passenger.cross_features(
                coalesce(age_group, lit(passenger.MISSING_LEVEL)), sex
            ),
            "name_length": length("full_name"),
            "class_sex": passenger.cross_features(pclass, sex),
            "family_survival": family_rate,
            "fare_per_person": try_divide(fare, passenger.family_size()),
            "age_class": age * pclass,
        }
    )


def _family_columns() -> dict[str, Column]:
    size = passenger.family_size()
    return {
        "family_size": size.try_cast("int"),
        "is_alone": passenger.to_indicator(size == 1),
    }
