"""Line-level parsing and validation of raw CSV manifests, for batch or streaming input.

Spark's CSV reader tolerates unescaped quotes and loosely formatted numbers. This module applies
stricter validation and records a reason for each rejected line.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    expr,
    get,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    replace,
    transform,
    when,
)

from plimsoll.schema import ID, LABEL, PASSENGER_COLUMNS, PASSENGER_TYPES
from plimsoll.sources.csv_files import NULL_WORDS, NUMBER, WHOLE_NUMBER, narrowest_type

STATUS_OK = "ok"
LINE_COLUMNS = ("line_id", "file_name", "line_no", "line_text")

# A field is either fully quoted, with inner quotes doubled, or contains no quotes or commas. Possessive
# quantifiers keep matching linear and avoid a stack overflow on long lines.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_RECORD_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(PASSENGER_COLUMNS) - 1}}}\z"
)


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each data line, adding a ``status`` and the twelve typed passenger columns.

    The status is the first match among ``malformed``, ``bad_number``, ``no_id``, ``bad_label``
    and ``ok``. The passenger columns are null unless the status is ``ok``.
    """
    field_exprs = {
        name: f"fields[{index}]" for index, name in enumerate(PASSENGER_COLUMNS)
    }
    typed_columns_sql = ", ".join(
        f"{_value_sql(field_exprs[name], dtype)} AS {name}"
        for name, dtype in PASSENGER_TYPES.items()
    )
    invalid_number_sql = " OR ".join(
        f"({field_exprs[name]} IS NOT NULL AND {name} IS NULL)"
        for name, dtype in PASSENGER_TYPES.items()
        if dtype != "string"
    )
    status = (
        when(col("fields").isNull(), "malformed")
        .when(expr(invalid_number_sql), "bad_number")
        .when(col(ID).isNull(), "no_id")
        .when(col(LABEL).isin(0, 1), STATUS_OK)
        .otherwise("bad_label")
    )
    # The inline generator blocks predicate pushdown, so filtering on status does not parse lines twice.
    typed_df = _with_fields(lines_df).selectExpr(
        "*", f"inline(array(struct({typed_columns_sql})))"
    )
    return typed_df.withColumn("status", status).selectExpr(
        *lines_df.columns,
        "status",
        *(
            f"if(status = '{STATUS_OK}', {name}, NULL) AS {name}"
            for name in PASSENGER_COLUMNS
        ),
    )


def accepted_records(parsed_df: DataFrame) -> DataFrame:
    """Return the valid records with their source ``line_id``."""
    return parsed_df.filter(col("status") == STATUS_OK).select(
        "line_id", *PASSENGER_COLUMNS
    )


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, with the rejection reason in ``status``."""
    return parsed_df.filter(col("status") != STATUS_OK).select(*LINE_COLUMNS, "status")


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Return the row count, null count and narrowest compatible type per file and column.

    Malformed lines are skipped. A missing value widens an ``integer`` column to ``float``.
    """
    fields_df = _with_fields(lines_df).select(
        "file_name", posexplode_outer("fields").alias("pos", "field")
    )
    return (
        fields_df.filter(col("pos").isNotNull())
        .groupBy("file_name", "pos")
        .agg(
            count("*").alias("n_rows"),
            count_if(col("field").isNull()).alias("n_missing"),
            narrowest_type(col("field")).alias("inferred_type"),
        )
        .select(
            "file_name",
            (col("pos") + 1).alias("column_no"),
            get(lit(list(PASSENGER_COLUMNS)), "pos").alias("column_name"),
            "n_rows",
            "n_missing",
            "inferred_type",
        )
    )


def _with_fields(lines_df: DataFrame) -> DataFrame:
    """Drop headers and empty lines, and add an array of unquoted ``fields`` (null if malformed)."""
    line_text = col("line_text")
    raw_fields = regexp_extract_all(
        concat(line_text, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )

    def unquote(field):
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).otherwise(field)

    def nullify_missing(field):
        return when(~field.isin(*NULL_WORDS), field)

    fields = transform(transform(raw_fields, unquote), nullify_missing)
    records_df = lines_df.filter((col("line_no") != 1) & (line_text != ""))
    return records_df.withColumn(
        "fields", when(line_text.rlike(_RECORD_PATTERN), fields)
    )


def _value_sql(field: str, dtype: str) -> str:
    """Build a SQL expression that casts ``field`` to ``dtype``, returning null for invalid numbers."""
    if dtype == "string":
        return field
    cast_sql = f"try_cast(trim({field}) AS {dtype})"
    if dtype == "double":
        return f"if({field} RLIKE r'{NUMBER}' AND abs({cast_sql}) < double('inf'), {cast_sql}, NULL)"
    return f"if({field} RLIKE r'{WHOLE_NUMBER}', {cast_sql}, NULL)"
