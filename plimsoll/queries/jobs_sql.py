"""DuckDB SQL for jobs whose results do not depend on model fitting or random sampling."""

from plimsoll.queries.common_sql import TITLED_CTE, features, unpivot_sql
from plimsoll.schema import ID, LABEL, NUMERIC_FEATURES, TEXT_FEATURES

_CHARTS = ("overall", "sex", "pclass", "embarked", "family_size", "sex_pclass")


def scored(key: str) -> str:
    """Build the ``scored`` CTE, which scores ``derived`` with the coefficients in ``model_terms``."""
    return f"""numbers AS {unpivot_sql("derived", NUMERIC_FEATURES, "DOUBLE", key)},
texts AS {unpivot_sql("derived", TEXT_FEATURES, "VARCHAR", key)},
log_odds AS (
    SELECT {key}, sum(weight * (
        CASE WHEN feature = 'intercept' THEN 1
             WHEN category IS NOT NULL THEN if(texts.value = category, 1, 0)
             WHEN numbers.feature_no IS NULL THEN 0
             ELSE coalesce(numbers.value, center) END - center) / if(spread = 0, 1, spread)) AS z
    FROM (SELECT {key}, model_terms.* FROM derived, model_terms)
    LEFT JOIN numbers USING ({key}, feature)
    LEFT JOIN texts USING ({key}, feature)
    GROUP BY {key}
), scored AS (
    SELECT derived.*, (z > 0)::INT AS survived_predicted, 1 / (1 + exp(-z)) AS survival_probability
    FROM derived JOIN log_odds USING ({key})
)"""


SCORE_NEW_PASSENGERS = f"""
WITH {features("derived", "new_passengers", "new_passengers")}, {scored(ID)}
SELECT passenger_id, age, fare, survived_predicted, survival_probability FROM scored
"""

EXPLORATION_REPORT = f"""
WITH charted AS (
    SELECT *, 'all' AS overall, sibsp + parch + 1 AS family_size, sex || '_' || pclass AS sex_pclass
    FROM passengers
)
SELECT
    feature AS chart,
    value AS cohort,
    count(*) FILTER (survived = 0) AS died,
    count(*) FILTER (survived = 1) AS survivors,
    100 * survivors / (died + survivors) AS survival_pct,
    row_number() OVER (PARTITION BY feature ORDER BY survival_pct DESC, value)::INT AS pct_rank
FROM {unpivot_sql("charted", _CHARTS, "VARCHAR", LABEL)}
WHERE value IS NOT NULL
GROUP BY feature, value
"""

AGE_FARE_SURVIVAL_MATRIX = f"""
WITH {TITLED_CTE}, filled AS (
    SELECT survived, fare, coalesce(age, by_title) AS age
    FROM titled
    LEFT JOIN (SELECT title, median(age) AS by_title FROM titled GROUP BY title) USING (title)
), cells AS (
    FROM (VALUES (0, 25), (25, 50), (50, 100), (100, 250), (250, 600)) AS f(fare_low, fare_high),
         (VALUES (0, 10), (10, 20), (20, 30), (30, 40), (40, 50), (50, 60), (60, 80))
            AS a(age_low, age_high)
)
SELECT
    printf('(%d, %d]', fare_low, fare_high) AS fare_bin,
    printf('(%d, %d]', age_low, age_high) AS age_bin,
    count(survived) AS n,
    avg(survived) AS survival_rate
FROM cells
LEFT JOIN filled ON fare > fare_low AND fare <= fare_high AND age > age_low AND age <= age_high
GROUP BY fare_bin, age_bin
"""
