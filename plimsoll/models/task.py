"""Classification task definitions: the key column, label column and preprocessing stages."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.sql import DataFrame

from plimsoll.models.base import (
    Learner,
    Scorer,
    TrainingSet,
    fit_learners,
    repartition_and_sort,
    num_fit_partitions,
)
from plimsoll.models.inputs import INPUTS, FittedEncoder, InputEncoder
from plimsoll.models.recipe import FeatureRecipe, ShortRecipe
from plimsoll.models.stages import TRAINING_FOLD, BatchScaler, GroupRates
from plimsoll.operators.balance import oversample
from plimsoll.operators.splits import with_folds
from plimsoll.schema import (
    CATEGORICAL_INPUTS,
    FAMILY_KEY,
    ID,
    LABEL,
    NUMERIC_INPUTS,
    RAW_NUMERIC_COLUMNS,
)
from plimsoll.sources.tables import spread


@dataclass(frozen=True)
class Task:
    """A classification task. Its Spark ML ``stages`` must include an encoder that adds ``inputs``."""

    key: str
    label: str
    stages: Sequence[Estimator | Transformer]

    def as_training_rows(self, df: DataFrame) -> DataFrame:
        """Assign rows to folds if any stage uses target encoding, to prevent target leakage."""
        fold_counts = [
            stage.folds for stage in self.stages if isinstance(stage, GroupRates)
        ]
        if not fold_counts or TRAINING_FOLD in df.columns:
            return df
        return with_folds(df, self.key, self.label, min(fold_counts), [TRAINING_FOLD])

    def preprocess(self, df: DataFrame) -> PipelineModel:
        """Fit the preprocessing pipeline using only ``df``."""
        return Pipeline(stages=list(self.stages)).fit(self.as_training_rows(df))

    def encode(
        self, df: DataFrame, oversampled: bool = False, for_sampling: bool = True
    ) -> "Encoded":
        """Fit the preprocessing pipeline on ``df`` and transform it.

        ``for_sampling`` repartitions and sorts by key, as required by learners that sample rows.
        """
        df = self.as_training_rows(df)
        preprocessing = self.preprocess(df)
        keys = [self.key]
        partitions = (
            num_fit_partitions(df.count()) if for_sampling or oversampled else None
        )
        # Shuffle before encoding, since raw rows are narrower than encoded rows.
        encoded_df = preprocessing.transform(
            repartition_and_sort(df, keys, partitions)
            if partitions
            else spread(df, self.key)
        )
        if oversampled:
            keys = [self.key, "synthetic_no"]
            encoded_df = repartition_and_sort(
                oversample(encoded_df, self.key, self.label, INPUTS), keys, partitions
            )
        return Encoded(
            preprocessing, encoded_df.select(*keys, self.label, INPUTS), keys
        )

    def prepare(
        self, df: DataFrame, oversampled: bool = False, for_sampling: bool = True
    ) -> "Prepared":
        """Encode ``df`` and persist the result for reuse across fits."""
        encoded = self.encode(df, oversampled, for_sampling)
        return Prepared(
            encoded.preprocessing,
            TrainingSet.of(encoded.rows, self.label, encoded.width),
        )

    def fit(
        self, df: DataFrame, learner: Learner, oversampled: bool = False
    ) -> PipelineModel:
        """Fit an end-to-end pipeline that produces predictions from raw rows."""
        return self.prepare(df, oversampled, learner.draws_samples).fit([learner])[0]


@dataclass(frozen=True)
class Encoded:
    """A fitted preprocessing pipeline, its output rows and their unique key columns."""

    preprocessing: PipelineModel
    rows: DataFrame
    keys: Sequence[str]

    @property
    def width(self) -> int:
        return len(get_encoder(self.preprocessing).input_names)


@dataclass(frozen=True)
class Prepared:
    """A fitted preprocessing pipeline and its training set, reusable across learners."""

    preprocessing: PipelineModel
    training: TrainingSet

    def fit(self, learners: Sequence[Learner]) -> list[PipelineModel]:
        scorers = fit_learners(learners, self.training)
        return [
            PipelineModel([*self.preprocessing.stages, scorer]) for scorer in scorers
        ]


def get_encoder(model: PipelineModel) -> FittedEncoder:
    """Return the encoder stage, which defines the model's input names."""
    return next(stage for stage in model.stages if isinstance(stage, FittedEncoder))


def split_pipeline_model(
    model: PipelineModel,
) -> tuple[PipelineModel, FittedEncoder, Scorer]:
    """Return a fitted model's preprocessing pipeline, that pipeline's encoder and the classifier."""
    *stages, scorer = model.stages
    return PipelineModel(stages), get_encoder(model), scorer


def survival_task(family_rates: bool = False, robust_scaling: bool = False) -> Task:
    """Build the survival prediction task using the full feature recipe.

    ``family_rates`` enables target encoding for ``family_survival``, which is otherwise constant.
    ``robust_scaling`` scales each batch's inputs using that batch's own quartiles.
    """
    stages = (
        *([GroupRates(FAMILY_KEY, LABEL, "family_survival")] if family_rates else []),
        FeatureRecipe(has_family_rates=family_rates),
        InputEncoder(CATEGORICAL_INPUTS, NUMERIC_INPUTS),
        *([BatchScaler()] if robust_scaling else []),
    )
    return Task(ID, LABEL, stages)


SURVIVAL = survival_task()

SURVIVAL_FROM_SHORT_RECIPE = Task(
    ID,
    LABEL,
    (
        ShortRecipe(),
        InputEncoder(
            categorical=("sex", "embarked", "title"),
            numeric=(*RAW_NUMERIC_COLUMNS, "family_size", "is_alone"),
            drop_first=True,
        ),
    ),
)
