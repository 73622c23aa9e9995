"""DuckDB SQL for the encoding queries."""

from plimsoll.queries.common_sql import BOTH_TABLES_CTE, TITLE, features, unpivot_sql
from plimsoll.schema import CATEGORICAL_INPUTS, ID, NUMERIC_INPUTS, RAW_NUMERIC_COLUMNS

_ROW_KEYS = "source_table, passenger_id"

# Defines the `inputs` CTE: all model inputs, including zeros, for every row of both tables.
MODEL_INPUTS_CTES = f"""{BOTH_TABLES_CTE}, {features("derived", "passengers", "both_tables")},
categories AS {unpivot_sql("derived", CATEGORICAL_INPUTS, "VARCHAR", _ROW_KEYS)},
numbers AS {unpivot_sql("derived", NUMERIC_INPUTS, "DOUBLE", _ROW_KEYS)},
levels AS (
    SELECT feature, value AS level, row_number() OVER (
        ORDER BY feature_no, if(feature = 'family_size', try_cast(value AS INT), 0) NULLS LAST,
                 value NULLS LAST) - 1 AS slot_no
    FROM categories WHERE source_table = 'passengers' GROUP BY feature_no, feature, value
), medians AS (
    SELECT feature, coalesce(median(value), 0) AS fill
    FROM numbers WHERE source_table = 'passengers' GROUP BY feature
), inputs AS (
    SELECT
        {_ROW_KEYS},
        slot_no::INT AS slot_no,
        'cat__' || feature || '_' || coalesce(level, 'nan') AS input_name,
        (value IS NOT DISTINCT FROM level)::DOUBLE AS input_value
    FROM categories JOIN levels USING (feature)
    UNION ALL
    SELECT
        {_ROW_KEYS},
        ((SELECT count(*) FROM levels) + feature_no - 1)::INT,
        'num__' || feature,
        coalesce(value, fill)
    FROM numbers JOIN medians USING (feature)
)"""

FAMILY_SURVIVAL_ENCODE = f"""
WITH {BOTH_TABLES_CTE}, families AS (
    SELECT fare, parch, sibsp, count(*) AS n, avg(survived) AS rate
    FROM passengers GROUP BY fare, parch, sibsp
)
SELECT {_ROW_KEYS}, coalesce(n, 0) AS family_rows, if(n >= 2, rate, 0.5) AS family_survival
FROM both_tables LEFT JOIN families USING (fare, parch, sibsp)
"""

ONE_HOT_ENCODE = f"""
WITH {BOTH_TABLES_CTE},
texts AS {unpivot_sql("both_tables", ("sex", "embarked", "cabin"), "VARCHAR", _ROW_KEYS)},
levels AS (
    SELECT feature, value, row_number() OVER (ORDER BY feature_no, value NULLS LAST) - 1 AS slot_no
    FROM texts WHERE source_table = 'passengers' GROUP BY feature_no, feature, value
)
SELECT passenger_id, texts.feature, texts.value AS category, slot_no::INT AS slot_no
FROM texts
JOIN levels ON texts.feature = levels.feature AND texts.value IS NOT DISTINCT FROM levels.value
WHERE source_table = 'new_passengers'
"""

DUMMIES_DROP_FIRST = f"""
WITH texts AS {unpivot_sql("passengers", ("sex", "embarked"), "VARCHAR", ID)}, levels AS (
    SELECT feature, value AS level FROM texts WHERE value IS NOT NULL GROUP BY feature, value
    QUALIFY row_number() OVER (PARTITION BY feature ORDER BY value) > 1
)
SELECT passenger_id, feature AS column_name, value AS cell_value
FROM {unpivot_sql("passengers", RAW_NUMERIC_COLUMNS, "DOUBLE", ID)}
UNION ALL
SELECT passenger_id, feature || '_' || level, if(value = level, 1, 0)
FROM texts JOIN levels USING (feature)
"""

ALIGN_FEATURES = f"""
WITH {BOTH_TABLES_CTE}, titled AS (SELECT *, {TITLE} AS title FROM both_tables),
texts AS {unpivot_sql("titled", ("sex", "embarked", "title"), "VARCHAR", _ROW_KEYS)},
levels AS (
    SELECT feature_no, feature, value AS level, bool_and(source_table = 'passengers') AS was_added
    FROM texts WHERE value IS NOT NULL
    GROUP BY feature_no, feature, value HAVING bool_or(source_table = 'passengers')
    QUALIFY row_number() OVER (PARTITION BY feature ORDER BY value) > 1
), numbered AS (
    SELECT *, (5 + row_number() OVER (ORDER BY feature_no, level))::INT AS column_no FROM levels
)
SELECT
    passenger_id, feature_no AS column_no, feature AS column_name, value AS cell_value,
    false AS was_added
FROM {unpivot_sql("new_passengers", RAW_NUMERIC_COLUMNS, "DOUBLE", ID)}
UNION ALL
SELECT passenger_id, column_no, feature || '_' || level, if(value = level, 1, 0), was_added
FROM texts JOIN numbered USING (feature)
WHERE source_table = 'new_passengers'
"""

ASSEMBLE_FEATURES = f"""
WITH {MODEL_INPUTS_CTES}
SELECT passenger_id, slot_no, input_name, input_value
FROM inputs WHERE source_table = 'new_passengers' AND input_value != 0
"""
