"""DuckDB SQL for the profiling queries."""

from plimsoll.queries.common_sql import BOTH_TABLES_CTE, features, unpivot_sql
from plimsoll.queries.profiles import DERIVED_CATEGORIES
from plimsoll.schema import ID, LABEL, PASSENGER_COLUMNS, RAW_NUMERIC_COLUMNS

_COLUMN_TYPE_SQL = """CASE
        WHEN feature IN ('age', 'fare') THEN 'float'
        WHEN feature IN ('passenger_id', 'survived', 'pclass', 'sibsp', 'parch') THEN 'integer'
        ELSE 'text' END"""

TABLE_PROFILE = f"""
WITH {BOTH_TABLES_CTE}
SELECT
    source_table,
    feature AS column_name,
    row_number() OVER (PARTITION BY source_table ORDER BY feature_no)::INT AS column_no,
    {_COLUMN_TYPE_SQL} AS kind,
    count(*) AS n_rows,
    count(*) - count(value) AS n_missing
FROM {unpivot_sql("both_tables", PASSENGER_COLUMNS, "VARCHAR", "source_table")}
WHERE source_table = 'passengers' OR feature != 'survived'
GROUP BY source_table, feature, feature_no
"""

MISSING_VALUE_PROFILE = f"""
WITH {features("derived", "passengers", "passengers")}
SELECT
    feature AS column_name,
    feature_no AS column_no,
    {_COLUMN_TYPE_SQL} AS kind,
    count(*) AS n_rows,
    count(*) - count(given.value) AS missing_before,
    count(*) - count(filled.value) AS missing_after
FROM {unpivot_sql("passengers", PASSENGER_COLUMNS, "VARCHAR", ID)} AS given
JOIN {unpivot_sql("derived", PASSENGER_COLUMNS, "VARCHAR", ID)} AS filled
    USING (passenger_id, feature_no, feature)
GROUP BY feature, feature_no
"""

SURVIVAL_PIVOT_SEX_CLASS = """
SELECT
    sex,
    100 * avg(survived) FILTER (pclass = 1) AS class_1_pct,
    100 * avg(survived) FILTER (pclass = 2) AS class_2_pct,
    100 * avg(survived) FILTER (pclass = 3) AS class_3_pct
FROM passengers
WHERE sex IS NOT NULL AND pclass IN (1, 2, 3)
GROUP BY sex
"""

SURVIVAL_BY_DERIVED_FEATURE = f"""
WITH {features("derived", "passengers", "passengers")}
SELECT
    feature,
    value AS category,
    count(*) AS n,
    sum(survived)::BIGINT AS survivors,
    survivors / n AS survival_rate,
    row_number() OVER (PARTITION BY feature ORDER BY survival_rate DESC, value)::INT AS rate_rank
FROM {unpivot_sql("derived", DERIVED_CATEGORIES, "VARCHAR", LABEL)}
WHERE value IS NOT NULL
GROUP BY feature, value
"""

CORRELATION_MATRIX = f"""
WITH numbers AS {unpivot_sql("passengers", (ID, LABEL, *RAW_NUMERIC_COLUMNS), "DOUBLE", ID)}
SELECT
    a.feature AS column_a,
    b.feature AS column_b,
    count(a.value + b.value) AS n,
    nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS r
FROM numbers AS a
JOIN numbers AS b ON a.passenger_id = b.passenger_id AND a.feature_no > b.feature_no
GROUP BY a.feature, b.feature
"""

AGE_DENSITY_BY_OUTCOME = """
WITH spans AS (
    SELECT survived, stddev_samp(age) * pow(count(age), -0.2) AS b, min(age) AS low, max(age) AS high
    FROM passengers GROUP BY survived HAVING min(age) < max(age)
), grid AS (
    SELECT survived, b, point_no, low - 3 * b + (high - low + 6 * b) * point_no / 199 AS x
    FROM spans, range(200) AS points(point_no)
)
SELECT
    survived,
    point_no::INT AS point_no,
    x AS age,
    avg(exp(-pow((x - passengers.age) / b, 2) / 2) / (b * sqrt(2 * pi()))) AS density
FROM grid JOIN passengers USING (survived)
GROUP BY survived, point_no, x
"""

FARE_BOX_STATS = """
WITH boxes AS (
    SELECT
        survived,
        quantile_cont(fare, 0.25) AS q1,
        quantile_cont(fare, 0.5) AS q2,
        quantile_cont(fare, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS low,
        q3 + 1.5 * (q3 - q1) AS high
    FROM passengers GROUP BY survived
)
SELECT
    survived, count(*) AS n, q1, q2, q3,
    least(q1, min(fare) FILTER (fare >= low)) AS whisker_low,
    greatest(q3, max(fare) FILTER (fare <= high)) AS whisker_high,
    count(*) FILTER (fare < low) AS outliers_low,
    count(*) FILTER (fare > high) AS outliers_high
FROM passengers JOIN boxes USING (survived)
WHERE fare IS NOT NULL
GROUP BY survived, q1, q2, q3
"""
