"""DuckDB SQL for the ingestion queries."""

from plimsoll.schema import PASSENGER_COLUMNS

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_INTEGER_PATTERN = " *[+-]?[0-9]+ *"
_NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
_COLUMNS = ", ".join(PASSENGER_COLUMNS)


def _parse_integer_sql(field: str, sql_type: str = "INT") -> str:
    return f"if(regexp_full_match({field}, '{_INTEGER_PATTERN}'), try_cast(trim({field}) AS {sql_type}), NULL)"


def _parse_double_sql(field: str) -> str:
    cast_expr = f"try_cast(trim({field}) AS DOUBLE)"
    return f"if(regexp_full_match({field}, '{_NUMBER_PATTERN}') AND isfinite({cast_expr}), {cast_expr}, NULL)"


# Defines the CTEs `split`, `checked` (lines with status) and `winners` (latest valid line per passenger).
PARSED_LINES_CTES = f"""split AS (
    SELECT line_id, file_name, if(
        regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN}){{11}}'),
        list_transform(
            list_transform(
                regexp_extract_all(line_text || ',', '{_FIELD_PATTERN},', 1),
                lambda text: if(starts_with(text, '"'), replace(text[2:-2], '""', '"'), text)),
            lambda text: if(
                text IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None'), NULL, text)),
        NULL) AS f
    FROM manifest_lines WHERE line_no != 1 AND line_text != ''
), typed AS (
    SELECT
        line_id, f,
        {_parse_integer_sql("f[1]", "BIGINT")} AS passenger_id,
        {_parse_integer_sql("f[2]")} AS survived,
        {_parse_integer_sql("f[3]")} AS pclass,
        f[4] AS full_name,
        f[5] AS sex,
        {_parse_double_sql("f[6]")} AS age,
        {_parse_integer_sql("f[7]")} AS sibsp,
        {_parse_integer_sql("f[8]")} AS parch,
        f[9] AS ticket,
        {_parse_double_sql("f[10]")} AS fare,
        f[11] AS cabin,
        f[12] AS embarked
    FROM split
), checked AS (
    SELECT *, CASE
        WHEN f IS NULL THEN 'malformed'
        WHEN list_count([f[1], f[2], f[3], f[6], f[7], f[8], f[10]])
            > list_count([passenger_id, survived, pclass, age, sibsp, parch, fare]) THEN 'bad_number'
        WHEN passenger_id IS NULL THEN 'no_id'
        WHEN survived IN (0, 1) THEN 'ok'
        ELSE 'bad_label' END AS status
    FROM typed
), winners AS (
    FROM checked WHERE status = 'ok' QUALIFY line_id = max(line_id) OVER (PARTITION BY passenger_id)
)"""

INGEST_MANIFESTS = f"""
WITH {PARSED_LINES_CTES}
SELECT line_id, status, {_COLUMNS} FROM checked WHERE status = 'ok'
UNION ALL BY NAME
SELECT line_id, status FROM checked WHERE status != 'ok'
"""

MERGE_MANIFESTS = f"""
WITH {PARSED_LINES_CTES}
SELECT {_COLUMNS}, line_id AS source_line_id FROM winners
UNION ALL
SELECT {_COLUMNS}, NULL FROM passengers ANTI JOIN winners USING (passenger_id)
"""

MANIFEST_TYPE_PROFILE = f"""
WITH {PARSED_LINES_CTES}, fields AS (
    SELECT file_name, column_no::INT AS column_no, f[column_no] AS field
    FROM split, range(1, 13) AS numbers(column_no) WHERE f IS NOT NULL
)
SELECT
    file_name,
    column_no,
    {list(PASSENGER_COLUMNS)}[column_no] AS column_name,
    count(*) AS n_rows,
    count(*) - count(field) AS n_missing,
    CASE WHEN count({_parse_integer_sql("field", "BIGINT")}) = n_rows THEN 'integer'
         WHEN bool_and(field IS NULL OR regexp_full_match(field, '{_NUMBER_PATTERN}')) THEN 'float'
         ELSE 'text' END AS inferred_type
FROM fields GROUP BY file_name, column_no
"""

EXPORT_PASSENGERS_CSV = """
SELECT * REPLACE (
    nullif(full_name, '') AS full_name,
    nullif(sex, '') AS sex,
    nullif(ticket, '') AS ticket,
    nullif(cabin, '') AS cabin,
    nullif(embarked, '') AS embarked)
FROM passengers
"""
