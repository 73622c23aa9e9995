"""DuckDB SQL for the evaluation queries."""

from plimsoll.operators.selection import SUMMARY_METRICS
from plimsoll.queries.common_sql import unpivot_sql

_SPLIT_KEYS = "candidate_no, repeat_no, fold_no, side"
_OBJECTIVES = ("accuracy", "positive_recall", "balanced_accuracy", "mcc")


def _evaluation_ctes(table: str, keys: str) -> str:
    """Build CTEs for valid rows and per-group label stats, thresholds, and label and ranking metrics."""
    return f"""usable AS (
    SELECT *, (probability > 0.5)::INT AS predicted
    FROM {table} WHERE survived IS NOT NULL AND probability IS NOT NULL
), per_label AS (
    SELECT
        {keys},
        label,
        count(*) FILTER (survived = label) AS support,
        count(*) FILTER (survived = predicted) AS hits,
        coalesce(hits / nullif(count(*) FILTER (predicted = label), 0), 0) AS p,
        coalesce(hits / nullif(support, 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM usable, (VALUES (0), (1)) AS labels(label)
    WHERE label IN (survived, predicted) GROUP BY {keys}, label
), correlations AS (
    SELECT {keys}, coalesce(nullif(corr(survived, predicted), 'NaN'::DOUBLE), 0) AS mcc
    FROM usable GROUP BY {keys}
), label_metrics AS (
    SELECT
        {keys},
        sum(support)::BIGINT AS n,
        sum(hits) / n AS accuracy,
        avg(r) FILTER (support > 0) AS balanced_accuracy,
        sum(p * support) / n AS weighted_precision,
        sum(r * support) / n AS weighted_recall,
        sum(f * support) / n AS weighted_f1,
        coalesce(max(r) FILTER (label = 1), 0) AS positive_recall,
        mcc
    FROM per_label JOIN correlations USING ({keys}) GROUP BY {keys}, mcc
), thresholds AS (
    SELECT
        {keys},
        probability AS threshold,
        count(*) FILTER (survived = 1) AS ones,
        count(*) FILTER (survived = 0) AS zeros,
        row_number() OVER from_top AS point_no,
        (sum(ones) OVER from_top)::BIGINT AS tp,
        (sum(zeros) OVER from_top)::BIGINT AS fp
    FROM usable GROUP BY {keys}, probability
    WINDOW from_top AS (PARTITION BY {keys} ORDER BY probability DESC)
), rank_metrics AS (
    SELECT
        {keys},
        max(tp) AS positives,
        max(fp) AS negatives,
        1 - sum(ones * (fp - zeros / 2)) / nullif(positives * negatives, 0) AS roc_auc,
        coalesce(sum(ones * tp / (tp + fp)) / nullif(positives, 0), 0) AS average_precision
    FROM thresholds GROUP BY {keys}
)"""


_MODEL_EVALUATION_CTES = _evaluation_ctes("score_log", "model_name")

CONFUSION_MATRIX = f"""
WITH {_MODEL_EVALUATION_CTES}
SELECT model_name, actual, guess AS predicted,
       count(*) FILTER (survived = actual AND usable.predicted = guess) AS n
FROM usable, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells(actual, guess)
GROUP BY model_name, actual, guess
"""

CLASSIFICATION_METRICS = f"WITH {_MODEL_EVALUATION_CTES} FROM label_metrics"

CLASSIFICATION_REPORT = f"""
WITH {_MODEL_EVALUATION_CTES}
SELECT model_name, label::VARCHAR AS report_row, p AS class_precision, r AS class_recall,
       f AS class_f1, support
FROM per_label
UNION ALL
SELECT model_name, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT
FROM per_label GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', weighted_precision, weighted_recall, weighted_f1, n
FROM label_metrics
UNION ALL
SELECT model_name, 'accuracy', NULL, NULL, accuracy, n FROM label_metrics
"""

ROC_CURVE = f"""
WITH {_MODEL_EVALUATION_CTES}, points AS (
    SELECT model_name, point_no, threshold, tp, fp FROM thresholds
    UNION ALL
    SELECT DISTINCT model_name, 0, NULL, 0, 0 FROM thresholds
)
SELECT
    *,
    tp / nullif(max(tp) OVER (PARTITION BY model_name), 0) AS tpr,
    fp / nullif(max(fp) OVER (PARTITION BY model_name), 0) AS fpr,
    point_no <= 1 OR coalesce(
        lag(tp) OVER curve + lead(tp) OVER curve != 2 * tp
        OR lag(fp) OVER curve + lead(fp) OVER curve != 2 * fp, true) AS is_kept
FROM points WINDOW curve AS (PARTITION BY model_name ORDER BY point_no)
"""

PR_CURVE = f"""
WITH {_MODEL_EVALUATION_CTES}
SELECT model_name, point_no, threshold, tp + fp AS flagged, tp, tp / flagged AS precision_at,
       coalesce(tp / nullif(positives, 0), 0) AS recall_at
FROM thresholds JOIN rank_metrics USING (model_name)
"""

RANKING_METRICS = f"WITH {_MODEL_EVALUATION_CTES} FROM rank_metrics"

PREDICTION_SUMMARY = """
SELECT
    model_name,
    count(*) AS n,
    count(*) FILTER (probability > 0.5) AS predicted_survivors,
    100 * predicted_survivors / n AS predicted_pct,
    count(survived) AS n_labelled,
    100 * avg((survived = (probability > 0.5)::INT)::INT) AS accuracy_pct
FROM score_log WHERE probability IS NOT NULL GROUP BY model_name
"""

SOFT_VOTE_SCORES = """
WITH votes AS (
    SELECT passenger_id, avg(probability) AS vote FROM score_log
    WHERE model_name IN ('forest', 'booster', 'logistic') GROUP BY passenger_id, model_name
)
SELECT passenger_id, (avg(vote) - 0.5 > 1e-12)::INT AS survived_predicted,
       avg(vote) AS survival_probability
FROM votes GROUP BY passenger_id HAVING count(vote) = 3
"""

METRICS_BY_COHORT = f"""
WITH labelled AS (
    SELECT model_name, sex, pclass, passengers.survived, probability
    FROM score_log JOIN passengers USING (passenger_id)
    WHERE sex IS NOT NULL AND pclass IS NOT NULL
), {_evaluation_ctes("labelled", "model_name, sex, pclass")}
SELECT model_name, sex, pclass, n, positives, accuracy, positive_recall, roc_auc
FROM label_metrics JOIN rank_metrics USING (model_name, sex, pclass)
"""

FOLD_METRICS = f"""
WITH {_evaluation_ctes("fold_scores", _SPLIT_KEYS)}
SELECT label_metrics.*, roc_auc FROM label_metrics JOIN rank_metrics USING ({_SPLIT_KEYS})
"""

CV_SUMMARY = f"""
WITH splits AS ({FOLD_METRICS}), summary AS (
    SELECT
        candidate_no,
        feature AS metric,
        avg(value) FILTER (side = 'train') AS train_mean,
        stddev_pop(value) FILTER (side = 'train') AS train_sd,
        avg(value) FILTER (side = 'test') AS test_mean,
        stddev_pop(value) FILTER (side = 'test') AS test_sd,
        train_mean - test_mean AS gap
    FROM {unpivot_sql("splits", SUMMARY_METRICS, "DOUBLE", "candidate_no, side")}
    GROUP BY candidate_no, feature
)
SELECT candidate_no, metric, if(abs(COLUMNS('mean|sd|gap')) < 1e-12, 0, COLUMNS('mean|sd|gap'))
FROM summary
"""

BEST_CANDIDATE = f"""
WITH splits AS ({FOLD_METRICS}), means AS (
    SELECT feature AS objective, candidate_no, count(*)::INT AS n_splits, avg(value) AS mean_score
    FROM {unpivot_sql("splits", _OBJECTIVES, "DOUBLE", "candidate_no, side")}
    WHERE side = 'test' GROUP BY feature, candidate_no
    QUALIFY mean_score >= max(mean_score) OVER (PARTITION BY feature) - 1e-12
)
FROM means QUALIFY candidate_no = min(candidate_no) OVER (PARTITION BY objective)
"""
