"""DuckDB SQL fragments shared by several queries, mostly common table expressions (CTEs)."""

RAW_TITLE = r"nullif(regexp_extract(full_name, ' ([A-Za-z]+)\.', 1), '')"

TITLE = f"""CASE
    WHEN {RAW_TITLE} IN ('Mlle', 'Ms') THEN 'Miss'
    WHEN {RAW_TITLE} = 'Mme' THEN 'Mrs'
    WHEN {RAW_TITLE} IN ('Lady', 'Countess', 'Capt', 'Col', 'Don', 'Dr', 'Major', 'Rev', 'Sir',
                         'Jonkheer', 'Dona') THEN 'Rare'
    ELSE {RAW_TITLE}
END"""

TITLED_CTE = f"titled AS (SELECT *, {TITLE} AS title FROM passengers)"

BOTH_TABLES_CTE = """both_tables AS (
    SELECT 'passengers' AS source_table, * FROM passengers
    UNION ALL BY NAME
    SELECT 'new_passengers' AS source_table, * FROM new_passengers
)"""

MESSAGES_CTE = """messages AS (
    SELECT DISTINCT *, make_timestamp(epoch_us(sent_at))::DATE AS sent_day FROM booking_feed
)"""


def features(cte_name: str, train_table: str, input_table: str) -> str:
    """Build a CTE that imputes nulls and derives features for ``input_table``, fitted on ``train_table``."""
    return f"""{cte_name} AS (
    WITH ages AS (
        SELECT {TITLE} AS title, quantile_cont(age, 0.5) AS median_age
        FROM {train_table} GROUP BY 1
    ), fills AS (
        SELECT
            (SELECT quantile_cont(fare, 0.5) FROM {train_table}) AS median_fare,
            (SELECT embarked FROM {train_table} WHERE embarked IS NOT NULL
             GROUP BY 1 ORDER BY count(*) DESC, embarked LIMIT 1) AS port
    ), edges AS (
        SELECT quantile_cont(coalesce(fare, median_fare), [0.25, 0.5, 0.75]) AS quartiles
        FROM {train_table}, fills
    ), filled AS (
        SELECT given.* REPLACE (
            coalesce(age, median_age) AS age,
            coalesce(fare, median_fare) AS fare,
            coalesce(embarked, port) AS embarked)
        FROM (SELECT *, {TITLE} AS title FROM {input_table}) AS given
        LEFT JOIN ages ON given.title = ages.title, fills
    )
    SELECT
        filled.*,
        sibsp + parch + 1 AS family_size,
        if(family_size = 1, 1, 0) AS is_alone,
        CASE WHEN age <= 0 THEN NULL WHEN age <= 12 THEN 'Child' WHEN age <= 18 THEN 'Teen'
             WHEN age <= 35 THEN 'Adult' WHEN age <= 60 THEN 'Middle' WHEN age <= 100 THEN 'Senior'
        END AS age_group,
        CASE WHEN fare <= quartiles[1] THEN 'Very_Low' WHEN fare <= quartiles[2] THEN 'Low'
             WHEN fare <= quartiles[3] THEN 'Medium' WHEN fare > quartiles[3] THEN 'High'
        END AS fare_group,
        coalesce(left(cabin, 1), 'U') AS cabin_letter,
        left(ticket, 1) AS ticket_first_char,
        coalesce(age_group, 'nan') || '_' || sex AS age_sex,
        length(full_name)::INT AS name_length,
        pclass || '_' || sex AS class_sex,
        0.5::DOUBLE AS family_survival,
        fare / nullif(family_size, 0) AS fare_per_person,
        age * pclass AS age_class
    FROM filled, edges
)"""


def unpivot_sql(
    table: str, columns: tuple[str, ...], value_type: str, id_cols_sql: str
) -> str:
    """Build a subquery that unpivots ``columns`` into rows of ``feature_no``, ``feature`` and ``value``."""
    selects = (
        f"SELECT {id_cols_sql}, {i} AS feature_no, '{name}' AS feature, {name}::{value_type} AS value "
        f"FROM {table}"
        for i, name in enumerate(columns, start=1)
    )
    return f"({' UNION ALL '.join(selects)})"
