"""DuckDB SQL equivalents of the complaints queries."""

from tablewright.plans.sql_terms import (
    cells,
    cleaning_steps_sql,
    date,
    number,
    present,
    top_values_sql,
    trim_sql,
    yes_no,
)

_CELLS_SUBQUERY = f"""(SELECT line_no, column_name, {present("cell")} AS text FROM {cells("complaints", "line_no")})"""

COMPLAINTS_STAGING = (
    f"""SELECT line_no, {present("COLUMNS(* EXCLUDE (line_no))")} FROM complaints"""
)

COMPLAINTS_DIMENSIONS = f"""
SELECT column_name AS dimension, row_number() OVER (PARTITION BY column_name ORDER BY min(line_no)) AS id, text AS name
FROM {_CELLS_SUBQUERY} WHERE text IS NOT NULL AND column_name IN ('product_name', 'submitted_via', 'company', 'zip_code')
GROUP BY column_name, text"""

_KEYED_CTE = f"""
WITH dimensions AS ({COMPLAINTS_DIMENSIONS}),
keyed AS (
    SELECT s.*, p.id AS product_id, c.id AS channel_id FROM ({COMPLAINTS_STAGING}) s
    LEFT JOIN dimensions p ON p.dimension = 'product_name' AND p.name = product_name
    LEFT JOIN dimensions c ON c.dimension = 'submitted_via' AND c.name = submitted_via
)"""

COMPLAINTS_FACT = f"{_KEYED_CTE} SELECT line_no, complaint_id, product_id, channel_id, date_received FROM keyed"

COMPLAINTS_WAREHOUSE_LOAD = f"""{_KEYED_CTE}
SELECT product_id, product_name AS product, channel_id, submitted_via AS channel, count(*) AS complaints_count
FROM keyed WHERE product_id IS NOT NULL AND channel_id IS NOT NULL GROUP BY ALL"""

COMPLAINTS_UPSERT = f"""{_KEYED_CTE}
SELECT complaint_id, line_no, product_id, channel_id, date_received FROM keyed WHERE complaint_id IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY complaint_id)"""

COMPLAINTS_KEY_VIOLATIONS = f"""
SELECT min(line_no) AS first_line, complaint_id, if(complaint_id IS NULL, 'missing', 'repeated') AS problem,
       count(*) AS n_rows, max(line_no) AS last_line
FROM ({COMPLAINTS_STAGING}) GROUP BY complaint_id HAVING n_rows > 1 OR complaint_id IS NULL"""

COMPLAINTS_ROW_IDS = """
SELECT line_no, row_number() OVER (ORDER BY line_no) AS row_id, row_id::VARCHAR AS complaint_id FROM complaints"""

COMPLAINTS_CLEAN = f"""{cleaning_steps_sql("complaints", "complaint_id")} FROM capped"""

COMPLAINTS_MONTHLY_TREND = f"""
SELECT date_trunc('month', {date("date_received", "month-first")})::DATE AS month_start,
       lower({trim_sql("product_name")}) AS product, count(*) AS n_complaints,
       avg(({yes_no("consumer_disputed")})::INT) AS dispute_rate,
       median({number("relief_amount", decimal_comma=True)}) AS median_relief
FROM (
    FROM ({COMPLAINTS_STAGING}) QUALIFY complaint_id IS NULL OR line_no = min(line_no) OVER (PARTITION BY complaint_id)
)
WHERE month_start IS NOT NULL AND product IS NOT NULL GROUP BY 1, 2"""


def _build_date_parse_sql(name: str) -> str:
    date_exprs = [
        date(name, date_format)
        for date_format in ("year-first", "day-first", "month-first")
    ]
    when_clauses = " ".join(
        f"WHEN 5 * count({expr}) OVER () >= 4 * count(*) OVER () THEN {expr}"
        for expr in date_exprs
    )
    return f"CASE {when_clauses} END AS {name}"


PARSE_DATE_COLUMNS = f"""
SELECT line_no, {", ".join(map(_build_date_parse_sql, ["date_received", "date_sent", "date_closed"]))}
FROM complaints"""

DESCRIBE_CATEGORICAL = top_values_sql(_CELLS_SUBQUERY)

ENCODE_CATEGORIES = f"""
WITH coded AS (
    SELECT line_no, column_name, code::INT AS code,
           coalesce(repeat('0', code - 1) || '1' || repeat('0', levels - code), repeat('0', levels)) AS flags
    FROM (
        SELECT *, count(DISTINCT text) OVER (PARTITION BY column_name) AS levels,
               if(text IS NULL, NULL, dense_rank() OVER (PARTITION BY column_name ORDER BY text NULLS LAST)) AS code
        FROM {_CELLS_SUBQUERY} WHERE column_name IN ('product_name', 'submitted_via')
    )
)
SELECT line_no, p.code AS product_code, c.code AS channel_code, p.flags AS product_flags, c.flags AS channel_flags
FROM coded p JOIN coded c USING (line_no) WHERE p.column_name = 'product_name' AND c.column_name = 'submitted_via'"""
