"""DuckDB SQL for the drift queries."""

from plimsoll.queries.common_sql import BOTH_TABLES_CTE, features, unpivot_sql
from plimsoll.queries.encoding_sql import MODEL_INPUTS_CTES
from plimsoll.schema import NUMERIC_FEATURES, RAW_NUMERIC_COLUMNS, TEXT_FEATURES

_SOURCE = "source_table"


def _value_counts_sql(relation: str) -> str:
    return f"""(
    SELECT
        feature,
        value,
        count(*) FILTER (source_table = 'passengers') AS train_n,
        count(*) FILTER (source_table = 'new_passengers') AS new_n
    FROM {relation} WHERE value IS NOT NULL GROUP BY feature, value
)"""


def _ks_tests_sql(relation: str) -> str:
    return f"""(
    WITH gaps AS (
        SELECT feature, train_n, new_n, abs(
            sum(train_n) OVER so_far / nullif(sum(train_n) OVER whole, 0)
            - sum(new_n) OVER so_far / nullif(sum(new_n) OVER whole, 0)) AS gap
        FROM {_value_counts_sql(relation)}
        WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY value)
    ), distances AS (
        SELECT feature, sum(train_n)::BIGINT AS n, sum(new_n)::BIGINT AS m, max(gap) AS statistic,
               statistic * sqrt(n * m / (n + m)) AS scaled
        FROM gaps GROUP BY feature
    ), tails AS (
        SELECT distances.*, 2 * sum(pow(-1, j - 1) * exp(-2 * j * j * scaled * scaled)) AS tail
        FROM distances, range(1, 101) AS terms(j) GROUP BY ALL
    )
    SELECT feature, n AS train_n, m AS new_n, statistic,
           CASE WHEN scaled < 0.2 THEN 1 WHEN tail < 1e-12 THEN 0 ELSE tail END AS p_value
    FROM tails
)"""


def chi_square_tests(counts: str, keys: str) -> str:
    """Build a subquery that runs a chi-square test on aligned counts, grouped by ``keys``.

    Large p-values use the series expansion of the lower incomplete gamma function. Small
    p-values are computed by integrating the upper tail with Simpson's rule.
    """
    return f"""(
    WITH cells AS (
        SELECT *, train_n * sum(new_n) OVER whole / nullif(sum(train_n) OVER whole, 0) AS expected
        FROM {counts} WINDOW whole AS (PARTITION BY {keys})
    ), sums AS (
        SELECT
            {keys},
            sum(new_n)::BIGINT AS n,
            count(*) AS n_categories,
            count(*) FILTER (train_n = 0) AS n_unseen,
            CASE WHEN n = 0 OR sum(train_n) = 0 THEN NULL WHEN n_unseen > 0 THEN 'Infinity'::DOUBLE
                 ELSE sum(pow(new_n - expected, 2) / nullif(expected, 0)) END AS statistic,
            (n_categories - 1) / 2 AS a,
            statistic / 2 AS h
        FROM cells GROUP BY {keys}
    ), tails AS (
        SELECT *, CASE
            WHEN h IS NULL THEN NULL
            WHEN isinf(h) THEN 0
            WHEN a = 0 OR h = 0 THEN 1
            WHEN h < a + 3 THEN 1 - list_sum(list_transform(
                range(2000), lambda k: exp((a + k) * ln(h) - h - lgamma(a + k + 1))))
            ELSE list_sum(list_transform(range(100001), lambda k:
                if(k = 0, 1, 2 + 2 * (k % 2))
                * exp((a - 1) * ln(h + k / 500) - h - k / 500 - lgamma(a)))) / 1500
        END AS tail
        FROM sums
    )
    SELECT {keys}, n, n_categories, n_unseen, statistic, if(tail < 1e-12, 0, tail) AS p_value
    FROM tails
)"""


CATEGORY_COUNTS_ALIGNED = f"""
WITH {BOTH_TABLES_CTE},
texts AS {unpivot_sql("both_tables", ("sex", "embarked", "cabin", "ticket"), "VARCHAR", _SOURCE)}
SELECT feature, value AS category, train_n, new_n FROM {_value_counts_sql("texts")}
"""

DRIFT_KS = f"""
WITH {BOTH_TABLES_CTE}, numbers AS {unpivot_sql("both_tables", RAW_NUMERIC_COLUMNS, "DOUBLE", _SOURCE)}
FROM {_ks_tests_sql("numbers")}
"""

DRIFT_CHI2 = f"""
WITH {BOTH_TABLES_CTE}, decked AS (SELECT *, left(cabin, 1) AS deck FROM both_tables),
texts AS {unpivot_sql("decked", ("pclass", "sex", "embarked", "deck"), "VARCHAR", _SOURCE)}
SELECT * EXCLUDE (n) FROM {chi_square_tests(_value_counts_sql("texts"), "feature")}
"""

DRIFT_REPORT = f"""
WITH {BOTH_TABLES_CTE}, {features("derived", "passengers", "both_tables")},
numbers AS {unpivot_sql("derived", NUMERIC_FEATURES, "DOUBLE", _SOURCE)},
texts AS {unpivot_sql("derived", TEXT_FEATURES, "VARCHAR", _SOURCE)}
SELECT feature, 'continuous' AS kind, statistic, p_value
FROM {_ks_tests_sql("numbers")} WHERE p_value < 0.05
UNION ALL
SELECT feature, 'categorical', statistic, p_value
FROM {chi_square_tests(_value_counts_sql("texts"), "feature")} WHERE p_value < 0.05
"""

DRIFT_ENCODED_FEATURES = f"""
WITH {MODEL_INPUTS_CTES},
slots AS (SELECT source_table, slot_no AS feature, input_value AS value FROM inputs)
SELECT slot_no, input_name, statistic, p_value, p_value < 0.05 AS drifted
FROM {_ks_tests_sql("slots")}
JOIN (SELECT DISTINCT slot_no, input_name FROM inputs) ON slot_no = feature
"""
