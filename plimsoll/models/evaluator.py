"""A Spark ML evaluator that uses any confusion matrix metric as the tuning objective."""

from dataclasses import dataclass

from pyspark.ml.evaluation import Evaluator
from pyspark.sql import DataFrame

from plimsoll.functions.confusion import Confusion, Metric
from plimsoll.operators.metrics import confusion_counts


@dataclass(eq=False)
class ConfusionEvaluator(Evaluator):
    """Lets ``CrossValidator`` maximise a metric that Spark ML does not provide, such as Matthews correlation."""

    metric: Metric
    label: str = "label"
    prediction: str = "prediction"

    def __post_init__(self) -> None:
        Evaluator.__init__(self)

    def _evaluate(self, dataset: DataFrame) -> float:
        counts_df = confusion_counts(dataset, [], self.label, self.prediction)
        return counts_df.select(self.metric(Confusion.from_columns())).first()[0]
