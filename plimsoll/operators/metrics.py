"""Binary classification metrics, computed for any number of models, folds or cohorts at once.

Every function takes rows with a 0/1 label and a positive-class probability, and returns its result
grouped by ``keys``. Rows with a null label or probability are excluded unless stated otherwise.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from plimsoll.functions import confusion
from plimsoll.functions.arithmetic import EPSILON, sum_columns
from plimsoll.functions.confusion import METRICS, Confusion, Metric, predicted_label
from plimsoll.operators.curves import cumulative_label_counts, ranking_aggregates


def confusion_counts(
    df: DataFrame, keys: Sequence[str], label_col: str, probability_col: str
) -> DataFrame:
    """Return the ``tn``, ``fp``, ``fn`` and ``tp`` counts per group."""
    valid_df = df.filter(col(label_col).isNotNull() & col(probability_col).isNotNull())
    count_exprs = _confusion_aggregates(
        1 - col(label_col), col(label_col), col(probability_col)
    )
    return valid_df.groupBy(*keys).agg(*count_exprs)


def with_metrics(
    counts_df: DataFrame, metrics: Mapping[str, Metric] = METRICS
) -> DataFrame:
    """Add the row count ``n`` and a column per metric to a table of confusion counts."""
    matrix = Confusion.from_columns()
    metric_exprs = {name: metric(matrix) for name, metric in metrics.items()}
    return counts_df.withColumns({"n": expr("tn + fp + fn + tp"), **metric_exprs})


def evaluate(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    probability_col: str,
    metrics: Mapping[str, Metric] = METRICS,
) -> DataFrame:
    """Compute confusion counts, their metrics, ROC AUC and average precision in a single scan."""
    cumulative_df = cumulative_label_counts(df, keys, label_col, probability_col)
    count_exprs = _confusion_aggregates(
        col("negatives"), col("positives"), col("threshold")
    )
    return with_metrics(
        cumulative_df.groupBy(*keys).agg(*count_exprs, *ranking_aggregates()), metrics
    )


def confusion_matrix(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot confusion counts into four rows per group, with ``actual``, ``predicted`` and ``n``."""
    stack_sql = (
        "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, n)"
    )
    return counts_df.select(*keys, expr(stack_sql))


def class_report(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Report per-class precision, recall, F1 and support, plus accuracy and macro and weighted averages.

    A class is reported, and included in the macro average, if it appears in the labels or predictions.
    """
    positive = Confusion.from_columns()
    negative = positive.swapped()
    metrics = (confusion.precision, confusion.recall, confusion.f1)
    has_positive = positive.rows > positive.tn
    has_negative = positive.rows > positive.tp
    num_classes = has_positive.cast("int") + has_negative.cast("int")
    always = lit(True)
    null_score = lit(None).cast("double")

    def build_row(
        name: str, include: Column, scores: Sequence[Column], support: Column
    ) -> Column:
        score_cols = ("class_precision", "class_recall", "class_f1")
        return struct(
            lit(name).alias("report_row"),
            *(score.alias(score_col) for score, score_col in zip(scores, score_cols)),
            support.cast("bigint").alias("support"),
            include.alias("_shown"),
        )

    neg_scores, pos_scores = (
        [metric(matrix) for metric in metrics] for matrix in (negative, positive)
    )
    report_rows = array(
        build_row("0", has_negative, neg_scores, positive.negatives),
        build_row("1", has_positive, pos_scores, positive.positives),
        build_row(
            "accuracy",
            always,
            [null_score, null_score, confusion.accuracy(positive)],
            positive.rows,
        ),
        build_row(
            "macro avg",
            always,
            [(a + b) / num_classes for a, b in zip(neg_scores, pos_scores)],
            positive.rows,
        ),
        build_row(
            "weighted avg",
            always,
            [confusion.weighted(m)(positive) for m in metrics],
            positive.rows,
        ),
    )
    return counts_df.select(*keys, inline(report_rows)).filter("_shown").drop("_shown")


def prediction_summary(
    df: DataFrame, keys: Sequence[str], label_col: str, prediction_col: str
) -> DataFrame:
    """Count scored rows and predicted positives, and compute accuracy on the labelled rows.

    Unlabelled rows are included in the counts, and the label column may be absent altogether.
    """
    actual = col(label_col) if label_col in df.columns else lit(None).cast("int")
    predicted = col(prediction_col)
    row_count = count("*")
    positive_count = count_if(predicted == 1)
    labelled_count = count(actual)
    return (
        df.filter(predicted.isNotNull())
        .groupBy(*keys)
        .agg(
            row_count.alias("n"),
            positive_count.alias("predicted_positives"),
            try_divide(100 * positive_count, row_count).alias("predicted_pct"),
            labelled_count.alias("n_labelled"),
            try_divide(100 * count_if(actual == predicted), labelled_count).alias(
                "accuracy_pct"
            ),
        )
    )


def soft_vote(
    df: DataFrame,
    key: str,
    model_col: str,
    model_names: Sequence[str],
    probability_col: str,
) -> DataFrame:
    """Return the ensemble's mean ``probability`` and ``prediction`` for each key scored by every model.

    Multiple scores from one model for a key are averaged into a single vote. A tie predicts 0.
    """
    votes = [
        avg(when(col(model_col) == name, col(probability_col))) for name in model_names
    ]
    ensemble_df = (
        df.filter(col(model_col).isin(*model_names) & col(probability_col).isNotNull())
        .groupBy(key)
        .agg((sum_columns(votes) / len(model_names)).alias("probability"))
        .filter(col("probability").isNotNull())
    )
    margin = col("probability") - confusion.DECISION_THRESHOLD
    return ensemble_df.withColumn("prediction", (margin > EPSILON).cast("int"))


def _confusion_aggregates(
    negatives: Column, positives: Column, probability: Column
) -> list[Column]:
    predicted = predicted_label(probability)
    return [
        F.sum(negatives * (1 - predicted)).alias("tn"),
        F.sum(negatives * predicted).alias("fp"),
        F.sum(positives * (1 - predicted)).alias("fn"),
        F.sum(positives * predicted).alias("tp"),
    ]
