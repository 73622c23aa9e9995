"""Exact, tie-aware ROC and precision-recall curves and the areas under them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    desc,
    expr,
    lit,
    percentile_approx,
    posexplode_outer,
    try_divide,
    when,
)

from plimsoll.functions.arithmetic import collection_literal, safe_divide
from plimsoll.operators.ordering import running_totals


def cumulative_label_counts(
    df: DataFrame, keys: Sequence[str], label: str, probability: str
) -> DataFrame:
    """Return cumulative label counts per group and distinct probability, accumulated in descending order."""
    valid_df = df.filter(col(label).isNotNull() & col(probability).isNotNull())
    counts_df = (
        valid_df.groupBy(*keys, col(probability).alias("threshold"))
        .agg(
            count_if(col(label) == 1).alias("positives"),
            count_if(col(label) == 0).alias("negatives"),
        )
        .withColumns({"_falling": -col("threshold"), "points": lit(1)})
    )
    return running_totals(
        counts_df, keys, ["_falling"], ["positives", "negatives", "points"]
    )


def ranking_aggregates() -> list[Column]:
    """Return aggregates over ``cumulative_label_counts``: class counts, ROC AUC and average precision."""
    positives = col("positives")
    true_positives = col("positives_through")
    precision = true_positives / (true_positives + col("negatives_through"))
    return [
        F.sum(positives).alias("positives"),
        F.sum("negatives").alias("negatives"),
        _roc_auc_expr(positives, col("negatives"), true_positives).alias("roc_auc"),
        safe_divide(F.sum(positives * precision), F.sum(positives)).alias(
            "average_precision"
        ),
    ]


def ranking_metrics(
    df: DataFrame, keys: Sequence[str], label: str, probability: str
) -> DataFrame:
    """Compute ROC AUC (null if only one class is present) and non-interpolated average precision."""
    return (
        cumulative_label_counts(df, keys, label, probability)
        .groupBy(*keys)
        .agg(*ranking_aggregates())
    )


def roc_curve(
    df: DataFrame, keys: Sequence[str], label: str, probability: str
) -> DataFrame:
    """Return every point of the ROC curve, starting with the origin as point 0.

    ``is_kept`` is false for a redundant point between two identical steps, so that a chart can
    omit it.
    """
    points_sql = """inline(array(
        named_struct(
            'point_no', points_through, 'threshold', _threshold,
            'tp', positives_through, 'fp', negatives_through,
            'is_kept', points_through = 1
                OR NOT (positives <=> positives_next AND negatives <=> negatives_next)),
        if(points_through = 1,
           named_struct('point_no', 0L, 'threshold', NULL, 'tp', 0L, 'fp', 0L, 'is_kept', true),
           NULL)))"""
    return (
        cumulative_label_counts(df, keys, label, probability)
        .withColumnRenamed("threshold", "_threshold")
        .select(*keys, "positives_total", "negatives_total", expr(points_sql))
        .filter(col("point_no").isNotNull())
        .select(
            *keys,
            "point_no",
            "threshold",
            "tp",
            "fp",
            try_divide("tp", "positives_total").alias("tpr"),
            try_divide("fp", "negatives_total").alias("fpr"),
            "is_kept",
        )
    )


def precision_recall_curve(
    df: DataFrame, keys: Sequence[str], label: str, probability: str
) -> DataFrame:
    """Compute precision and recall using each distinct probability as an inclusive threshold."""
    true_positives = col("positives_through")
    predicted_positives = true_positives + col("negatives_through")
    return cumulative_label_counts(df, keys, label, probability).select(
        *keys,
        col("points_through").alias("point_no"),
        "threshold",
        predicted_positives.alias("flagged"),
        true_positives.alias("tp"),
        (true_positives / predicted_positives).alias("precision_at"),
        safe_divide(true_positives, col("positives_total")).alias("recall_at"),
    )


def estimate_roc_auc(
    df: DataFrame,
    keys: Sequence[str],
    label: str,
    probability: str,
    n_quantiles: int = 2_000,
) -> DataFrame:
    """Estimate ROC AUC in a single pass that shuffles only quantile sketches.

    Each class's probabilities are approximated by ``n_quantiles`` evenly spaced quantiles. The error
    in each CDF is below ``1 / n_quantiles``, and the error in the AUC is at most twice that,
    regardless of clustering or ties.
    """
    fractions = collection_literal(
        [(i + 0.5) / n_quantiles for i in range(n_quantiles)], "array<double>"
    )

    def build_sketch(label_value: int) -> Column:
        scores = when(col(label) == label_value, col(probability))
        return percentile_approx(scores, fractions, 5 * n_quantiles)

    valid_df = df.filter(col(label).isNotNull() & col(probability).isNotNull())
    sketches_df = valid_df.groupBy(*keys).agg(
        count_if(col(label) == 1).alias("positives"),
        count_if(col(label) == 0).alias("negatives"),
        concat(build_sketch(1), build_sketch(0)).alias("_scores"),
    )
    group_cols = [*keys, "positives", "negatives"]
    score_window = Window.partitionBy(*group_cols).orderBy(desc("_score"))
    quantile_counts_df = (
        sketches_df.select(
            *group_cols, posexplode_outer("_scores").alias("_no", "_score")
        )
        .groupBy(*group_cols, "_score")
        .agg(
            count_if(col("_no") < n_quantiles).alias("_ones"),
            count_if(col("_no") >= n_quantiles).alias("_zeros"),
        )
        .withColumn("_found", F.sum("_ones").over(score_window))
    )
    auc = _roc_auc_expr(col("_ones"), col("_zeros"), col("_found"))
    return quantile_counts_df.groupBy(*group_cols).agg(auc.alias("roc_auc"))


def _roc_auc_expr(
    positives: Column, negatives: Column, cumulative_positives: Column
) -> Column:
    """Compute ROC AUC as the fraction of concordant positive-negative pairs, counting ties as half."""
    concordant_pairs = F.sum(negatives * (cumulative_positives - positives / 2))
    return try_divide(
        concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
    )
