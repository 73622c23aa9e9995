"""DuckDB SQL for the expected output of the streaming jobs after all input has been processed."""

from plimsoll.queries.common_sql import MESSAGES_CTE, features, unpivot_sql
from plimsoll.queries.drift_sql import chi_square_tests
from plimsoll.queries.ingestion_sql import PARSED_LINES_CTES
from plimsoll.queries.jobs_sql import scored
from plimsoll.schema import ID
from plimsoll.streaming.bookings import MONITORED_FEATURES

_SCORED_MESSAGES_CTES = f"""{MESSAGES_CTE}, {features("derived", "passengers", "messages")},
{scored("message_id")}, latest AS (
    FROM scored
    QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY sent_at DESC, message_id DESC) = 1
)"""

STREAM_SCORE_BOOKINGS = f"""
WITH {_SCORED_MESSAGES_CTES}
SELECT passenger_id, message_id, survived_predicted, survival_probability FROM latest
"""

STREAM_DAILY_PREDICTION_SUMMARY = f"""
WITH {_SCORED_MESSAGES_CTES}
SELECT
    sent_day,
    count(*) AS n_messages,
    sum(survived_predicted)::BIGINT AS predicted_survivors,
    100 * predicted_survivors / n_messages AS predicted_pct,
    avg(survival_probability) AS mean_probability
FROM scored GROUP BY sent_day
"""

STREAM_DRIFT_MONITOR = f"""
WITH {MESSAGES_CTE}, baseline AS (
    SELECT feature, value, count(*) AS n
    FROM {unpivot_sql("passengers", MONITORED_FEATURES, "VARCHAR", ID)} GROUP BY feature, value
), aligned AS (
    SELECT sent_day, feature, sum(trained) AS train_n, sum(booked) AS new_n
    FROM (
        SELECT sent_day, feature, value, 0 AS trained, 1 AS booked
        FROM {unpivot_sql("messages", MONITORED_FEATURES, "VARCHAR", "sent_day")}
        UNION ALL
        SELECT sent_day, feature, value, n, 0 FROM baseline, (SELECT DISTINCT sent_day FROM messages))
    WHERE value IS NOT NULL GROUP BY sent_day, feature, value
)
SELECT sent_day, feature, n, statistic, p_value, p_value < 0.05 AS drifted
FROM {chi_square_tests("aligned", "sent_day, feature")} WHERE statistic IS NOT NULL
"""

STREAM_OUTCOME_ACCURACY = f"""
WITH {_SCORED_MESSAGES_CTES}, outcomes AS (
    SELECT passenger_id, survived FROM outcome_feed WHERE survived IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY passenger_id ORDER BY reported_at DESC, report_id DESC) = 1
)
SELECT
    sent_day,
    count(*) AS n_passengers,
    count(*) FILTER (survived = 0 AND survived_predicted = 0) AS tn,
    count(*) FILTER (survived = 0 AND survived_predicted = 1) AS fp,
    count(*) FILTER (survived = 1 AND survived_predicted = 0) AS fn,
    count(*) FILTER (survived = 1 AND survived_predicted = 1) AS tp,
    avg((survived = survived_predicted)::INT) AS accuracy
FROM latest LEFT JOIN outcomes USING (passenger_id)
GROUP BY sent_day
"""

STREAM_MANIFEST_COHORT_RATES = f"""
WITH {PARSED_LINES_CTES}
SELECT sex, pclass, count(*) AS n, sum(survived)::BIGINT AS survivors,
       100 * survivors / n AS survival_pct
FROM winners WHERE sex IS NOT NULL AND pclass IS NOT NULL
GROUP BY sex, pclass
"""
