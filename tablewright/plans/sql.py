"""DuckDB reference queries for the raw text table profiles."""

from tablewright.plans.sql_terms import cells, infer_column_types_sql, present

_RAW_CELLS = {
    "health_survey": cells("health_survey", "line_no", "id"),
    "complaints": cells("complaints", "line_no"),
}

INFER_COLUMN_TYPES = " UNION ALL ".join(
    f"(WITH {infer_column_types_sql(source)} SELECT '{table}' AS table_name, * FROM kinds)"
    for table, source in _RAW_CELLS.items()
)

MISSING_VALUE_PROFILE = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name, count(*) AS n_rows, n_rows - count({present("cell")}) AS n_missing,
           n_missing / n_rows AS missing_rate
    FROM {source} GROUP BY column_name""" for table, source in _RAW_CELLS.items())
