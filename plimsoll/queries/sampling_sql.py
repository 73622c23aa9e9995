"""DuckDB SQL for the only sampling query that needs no randomness or tie-breaking."""

CLASS_BALANCE_WEIGHTS = """
SELECT
    passenger_id,
    survived,
    count(*) OVER (PARTITION BY survived) AS class_rows,
    count(*) OVER () / (count(DISTINCT survived) OVER () * class_rows) AS balanced_weight,
    if(survived = 1, (count(*) OVER () - class_rows) / class_rows, 1) AS positive_weight
FROM passengers
"""
