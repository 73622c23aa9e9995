"""Queries that evaluate logged predictions from earlier models and a hyperparameter search."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plimsoll.functions.confusion import METRICS, matthews_correlation, predicted_label
from plimsoll.operators import curves, metrics, selection
from plimsoll.schema import ID, LABEL, PREDICTION, PROBABILITY
from plimsoll.sources.tables import read_table

_MODEL_KEYS = ["model_name"]
_SPLIT_KEYS = ["candidate_no", "repeat_no", "fold_no", "side"]
_SCORE = "probability"


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by actual and predicted label for each model."""
    return metrics.confusion_matrix(
        _confusion_counts_by_model(spark, data_dir), _MODEL_KEYS
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all confusion matrix metrics for each model."""
    return metrics.with_metrics(_confusion_counts_by_model(spark, data_dir)).select(
        *_MODEL_KEYS, "n", *METRICS
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision, recall, F1 and support per model and label, with summary rows."""
    return metrics.class_report(
        _confusion_counts_by_model(spark, data_dir), _MODEL_KEYS
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve for each model."""
    return curves.roc_curve(
        read_table(spark, data_dir, "score_log"), _MODEL_KEYS, LABEL, _SCORE
    )


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision and recall at every threshold."""
    scores_df = read_table(spark, data_dir, "score_log")
    return curves.precision_recall_curve(scores_df, _MODEL_KEYS, LABEL, _SCORE)


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC and average precision."""
    return curves.ranking_metrics(
        read_table(spark, data_dir, "score_log"), _MODEL_KEYS, LABEL, _SCORE
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC from sketches."""
    return curves.estimate_roc_auc(
        read_table(spark, data_dir, "score_log"), _MODEL_KEYS, LABEL, _SCORE
    )


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's scored row count, predicted survivors and accuracy on labelled rows."""
    scores_df = read_table(spark, data_dir, "score_log")
    predictions_df = scores_df.withColumn(PREDICTION, predicted_label(col(_SCORE)))
    summary_df = metrics.prediction_summary(
        predictions_df, _MODEL_KEYS, LABEL, PREDICTION
    )
    return summary_df.withColumnRenamed("predicted_positives", "predicted_survivors")


def soft_vote_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each passenger by soft voting over the logged forest, booster and logistic probabilities."""
    scores_df = read_table(spark, data_dir, "score_log")
    ensemble_df = metrics.soft_vote(
        scores_df, ID, "model_name", ("forest", "booster", "logistic"), _SCORE
    )
    return ensemble_df.selectExpr(
        ID, f"prediction AS {PREDICTION}", f"probability AS {PROBABILITY}"
    )


def metrics_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy, recall and ROC AUC by sex and passenger class."""
    cohort_cols = ["sex", "pclass"]
    labels_df = (
        read_table(spark, data_dir, "passengers")
        .select(ID, LABEL, *cohort_cols)
        .dropna()
    )
    scores_df = read_table(spark, data_dir, "score_log").select(
        ID, *_MODEL_KEYS, _SCORE
    )
    labelled_df = scores_df.join(labels_df, ID)
    metric_fns = {name: METRICS[name] for name in ("accuracy", "positive_recall")}
    metrics_df = metrics.evaluate(
        labelled_df, [*_MODEL_KEYS, *cohort_cols], LABEL, _SCORE, metric_fns
    )
    return metrics_df.select(
        *_MODEL_KEYS, *cohort_cols, "n", "positives", *metric_fns, "roc_auc"
    )


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all train and test metrics for each candidate and split in the logged search."""
    metrics_df = metrics.evaluate(
        read_table(spark, data_dir, "fold_scores"), _SPLIT_KEYS, LABEL, _SCORE
    )
    return metrics_df.select(*_SPLIT_KEYS, "n", *METRICS, "roc_auc")


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, standard deviation and train-test gap per candidate and metric."""
    return selection.summarise_splits(fold_metrics(spark, data_dir), ["candidate_no"])


def best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best logged candidate for each of four objectives, using only held-out rows."""
    objectives = {
        **{
            name: METRICS[name]
            for name in ("accuracy", "positive_recall", "balanced_accuracy")
        },
        # Any function of the confusion counts can be an objective.
        "mcc": matthews_correlation,
    }
    test_df = read_table(spark, data_dir, "fold_scores").filter(col("side") == "test")
    counts_df = metrics.confusion_counts(test_df, _SPLIT_KEYS, LABEL, _SCORE)
    return selection.best_candidates(
        metrics.with_metrics(counts_df, objectives), list(objectives)
    )


def _confusion_counts_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_counts(
        read_table(spark, data_dir, "score_log"), _MODEL_KEYS, LABEL, _SCORE
    )
