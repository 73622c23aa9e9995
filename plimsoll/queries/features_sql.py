"""DuckDB SQL for the feature queries."""

from plimsoll.queries.common_sql import (
    BOTH_TABLES_CTE,
    RAW_TITLE,
    TITLE,
    TITLED_CTE,
    features,
)
from plimsoll.schema import FEATURES, ID, LABEL, RAW_NUMERIC_COLUMNS


def _numeric_columns_sql(template: str) -> str:
    return ",\n    ".join(
        f"{template.format(x=name)} AS {name}" for name in RAW_NUMERIC_COLUMNS
    )


def _iqr_filter_cte(step: int, column: str) -> str:
    return f"""step_{step + 1} AS MATERIALIZED (
    SELECT kept.* FROM step_{step} AS kept, (
        SELECT quantile_cont({column}, 0.25) AS q1, quantile_cont({column}, 0.75) AS q3
        FROM step_{step})
    WHERE {column} BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
)"""


PREPROCESS_FEATURES = f"""
WITH {features("derived", "passengers", "passengers")}
SELECT passenger_id, {", ".join(FEATURES)} FROM derived
"""

FEATURES_FOR_NEW_ROWS = f"""
WITH {features("derived", "passengers", "new_passengers")}
SELECT passenger_id, {", ".join(FEATURES)} FROM derived
"""

PASSENGER_TITLES = (
    f"SELECT passenger_id, {RAW_TITLE} AS raw_title, {TITLE} AS title FROM passengers"
)

TICKET_DIGIT_CLASS = r"""
SELECT
    passenger_id,
    left(ticket, 1) AS ticket_first_char,
    regexp_replace(ticket_first_char, '\p{Nd}', 'N') AS ticket_class
FROM passengers
"""

IMPUTE_PORT_AND_FARE = f"""
WITH {features("derived", "passengers", "passengers")}
SELECT
    passenger_id,
    derived.embarked,
    derived.fare,
    (passengers.embarked IS NULL)::INT AS embarked_missing,
    (passengers.fare IS NULL)::INT AS fare_missing
FROM derived JOIN passengers USING (passenger_id)
"""

IMPUTE_AGE_BY_TITLE = f"""
WITH {TITLED_CTE}, medians AS (SELECT title, median(age) AS by_title FROM titled GROUP BY title)
SELECT passenger_id, title, (age IS NULL)::INT AS age_missing, coalesce(age, by_title) AS age
FROM titled LEFT JOIN medians USING (title)
"""

IMPUTE_AGE_TIERED = f"""
WITH {TITLED_CTE},
narrow AS (SELECT title, pclass, median(age) AS first_choice FROM titled GROUP BY title, pclass),
broad AS (SELECT title, median(age) AS second_choice FROM titled GROUP BY title)
SELECT
    passenger_id,
    coalesce(age, first_choice, second_choice) AS age,
    CASE WHEN titled.age IS NOT NULL THEN 'given' WHEN first_choice IS NOT NULL THEN 'title_class'
         WHEN second_choice IS NOT NULL THEN 'title' ELSE 'none' END AS filled_from
FROM titled LEFT JOIN narrow USING (title, pclass) LEFT JOIN broad USING (title)
"""

IMPUTE_FARE_TIERED = """
WITH narrow AS (
    SELECT pclass, embarked, median(fare) AS first_choice FROM passengers GROUP BY pclass, embarked
), broad AS (SELECT pclass, median(fare) AS second_choice FROM passengers GROUP BY pclass)
SELECT
    passenger_id,
    coalesce(fare, first_choice, second_choice) AS fare,
    CASE WHEN passengers.fare IS NOT NULL THEN 'given'
         WHEN first_choice IS NOT NULL THEN 'class_port'
         WHEN second_choice IS NOT NULL THEN 'class' ELSE 'none' END AS filled_from
FROM passengers LEFT JOIN narrow USING (pclass, embarked) LEFT JOIN broad USING (pclass)
"""

IMPUTE_FITTED_TIERS = f"""
WITH {TITLED_CTE}
SELECT
    passenger_id,
    coalesce(age, by_title_class, by_title) AS age,
    CASE WHEN given.age IS NOT NULL THEN 'given' WHEN by_title_class IS NOT NULL THEN 'title_class'
         WHEN by_title IS NOT NULL THEN 'title' ELSE 'none' END AS age_filled_from,
    coalesce(fare, by_class_port, by_class) AS fare,
    CASE WHEN given.fare IS NOT NULL THEN 'given' WHEN by_class_port IS NOT NULL THEN 'class_port'
         WHEN by_class IS NOT NULL THEN 'class' ELSE 'none' END AS fare_filled_from
FROM (SELECT *, {TITLE} AS title FROM new_passengers) AS given
LEFT JOIN (SELECT title, pclass, median(age) AS by_title_class FROM titled GROUP BY ALL) USING (title, pclass)
LEFT JOIN (SELECT title, median(age) AS by_title FROM titled GROUP BY ALL) USING (title)
LEFT JOIN (SELECT pclass, embarked, median(fare) AS by_class_port FROM titled GROUP BY ALL)
    USING (pclass, embarked)
LEFT JOIN (SELECT pclass, median(fare) AS by_class FROM titled GROUP BY ALL) USING (pclass)
"""

IMPUTE_FITTED_MEDIAN = f"""
SELECT passenger_id, {_numeric_columns_sql("coalesce({x}, (SELECT median({x}) FROM passengers))")}
FROM new_passengers
"""

IMPUTE_FITTED_MEAN = f"""
SELECT passenger_id, {_numeric_columns_sql("coalesce({x}, (SELECT avg({x}) FROM passengers))")}
FROM new_passengers
"""

IQR_FILTER = f"""
WITH step_0 AS (FROM passengers),
{", ".join(_iqr_filter_cte(step, name) for step, name in enumerate((ID, LABEL, *RAW_NUMERIC_COLUMNS)))}
FROM step_7
"""

BIN_EQUAL_WIDTH = f"""
WITH {features("derived", "passengers", "passengers")}, spans AS (
    SELECT 'age' AS feature, min(age) AS low, max(age) AS high, 5 AS bands FROM derived
    UNION ALL
    SELECT 'fare', min(fare), max(fare), 4 FROM derived
), bands AS (
    SELECT
        feature,
        band::INT AS band,
        if(band = 1, low - 0.001 * (high - low), low + (high - low) * (band - 1) / bands) AS above,
        if(band = bands, high, low + (high - low) * band / bands) AS up_to
    FROM spans, range(1, bands + 1) AS numbers(band)
)
SELECT
    passenger_id,
    a.band AS age_band, a.above AS age_low, a.up_to AS age_high,
    f.band AS fare_band, f.above AS fare_low, f.up_to AS fare_high
FROM derived
LEFT JOIN bands AS a ON a.feature = 'age' AND age > a.above AND age <= a.up_to
LEFT JOIN bands AS f ON f.feature = 'fare' AND fare > f.above AND fare <= f.up_to
"""

FARE_QUARTILE_GROUPS = f"""
WITH {BOTH_TABLES_CTE}, {features("derived", "passengers", "both_tables")}, limits AS (
    SELECT quantile_cont(fare, [0, 0.25, 0.5, 0.75, 1]) AS edges
    FROM derived WHERE source_table = 'passengers'
), names AS (
    SELECT fare_group, edges[place] AS low_edge, edges[place + 1] AS high_edge
    FROM limits, (VALUES (1, 'Very_Low'), (2, 'Low'), (3, 'Medium'), (4, 'High'))
        AS listed(place, fare_group)
)
SELECT
    fare_group, low_edge, high_edge,
    count(*) FILTER (source_table = 'passengers') AS train_n,
    count(*) FILTER (source_table = 'new_passengers') AS new_n
FROM names LEFT JOIN derived USING (fare_group)
WHERE low_edge IS NOT NULL
GROUP BY fare_group, low_edge, high_edge
"""

STANDARD_SCALE = f"""
WITH means AS (SELECT {_numeric_columns_sql("avg({x})")} FROM passengers),
deviations AS (SELECT {_numeric_columns_sql("coalesce(nullif(stddev_pop({x}), 0), 1)")} FROM passengers)
SELECT passenger_id, {_numeric_columns_sql("(given.{x} - means.{x}) / deviations.{x}")}
FROM new_passengers AS given, means, deviations
"""

ROBUST_SCALE = f"""
WITH {BOTH_TABLES_CTE}, q AS (
    SELECT source_table, {_numeric_columns_sql("quantile_cont({x}, [0.25, 0.5, 0.75])")}
    FROM both_tables GROUP BY source_table
)
SELECT
    source_table,
    passenger_id,
    {_numeric_columns_sql("(given.{x} - q.{x}[2]) / coalesce(nullif(q.{x}[3] - q.{x}[1], 0), 1)")}
FROM both_tables AS given JOIN q USING (source_table)
"""
