"""Shared SQL fragments for the DuckDB reference queries.

Each package's ``sql`` module defines its expected results in plain single-node SQL, which the tests compare the Spark
jobs against. That SQL deliberately defines its own constants so that it remains an independent check.
"""

from __future__ import annotations

from collections.abc import Sequence

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"
_NULL_MARKERS = "'', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None'"
_DATE_FORMATS = {
    "year-first": (r"\d{4}-\d{1,2}-\d{1,2}", "%Y-%m-%d"),
    "day-first": (r"\d{1,2}/\d{1,2}/\d{4}", "%d/%m/%Y"),
    "month-first": (r"\d{1,2}/\d{1,2}/\d{4}", "%m/%d/%Y"),
}


def trim_sql(cell: str) -> str:
    return f"regexp_replace({cell}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def present(cell: str) -> str:
    return f"CASE WHEN {cell} NOT IN ({_NULL_MARKERS}) THEN {cell} END"


def normalize_exploration_nulls_sql(cell: str) -> str:
    return f"CASE WHEN {trim_sql(cell)} NOT IN ({_NULL_MARKERS}, '.') THEN {cell} END"


def number(cell: str, decimal_comma: bool = False) -> str:
    trimmed = trim_sql(f"replace({cell}, ',', '.')" if decimal_comma else cell)
    is_numeric = (
        rf"regexp_full_match({trimmed}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    )
    return f"CASE WHEN {is_numeric} AND isfinite(TRY_CAST({trimmed} AS DOUBLE)) THEN TRY_CAST({trimmed} AS DOUBLE) END"


def yes_no(cell: str) -> str:
    return (
        f"CASE WHEN lower({cell}) IN ('yes', 'y', 'true', 'si', 'sí', '1') THEN true"
        f" WHEN lower({cell}) IN ('no', 'n', 'false', '0') THEN false END"
    )


def date(cell: str, layout: str) -> str:
    regex, date_format = _DATE_FORMATS[layout]
    is_well_formed = (
        f"regexp_full_match({cell}, '{regex}') AND NOT contains({cell}, '0000')"
    )
    return f"CASE WHEN {is_well_formed} THEN try_strptime({cell}, '{date_format}')::DATE END"


def normalize_category_sql(cell: str) -> str:
    normalized = f"lower({trim_sql(cell)})"
    return (
        f"CASE WHEN {normalized} IN ('m', 'masculino') THEN 'male'"
        f" WHEN {normalized} IN ('f', 'femenino') THEN 'female' ELSE {normalized} END"
    )


def format_amount_sql(decimal_expr: str) -> str:
    return rf"regexp_replace(rtrim(({decimal_expr})::VARCHAR, '0'), '^(-?)0(\.\d)', '\1\2')"


def cells(table: str, *id_cols: str) -> str:
    """Build a subquery that unpivots all columns except ``id_cols`` into ``column_name`` and ``cell``."""
    value_cols = f"COLUMNS(* EXCLUDE ({', '.join(id_cols)}))"
    return (
        f"(FROM {table} UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({value_cols})))"
    )


def average_rank_sql(value: str, partition_by: str) -> str:
    tie_count = f"count(*) OVER (PARTITION BY {partition_by}, {value})"
    return f"rank() OVER (PARTITION BY {partition_by} ORDER BY {value}) + ({tie_count} - 1) / 2"


def pearson_sql(x: str, y: str) -> str:
    r = f"corr({x}, {y})"
    return f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN if(abs({r}) < 1e-9, 0, {r}) END"


def box_stats_sql(source: str, group_cols: Sequence[str]) -> str:
    """Build a query for per-group box plot statistics of column ``x`` in ``source``."""
    keys = ", ".join(group_cols)
    return f"""
    SELECT {keys}, count(*) AS n, q1, median, q3,
           min(x) FILTER (NOT outside) AS whisker_low, max(x) FILTER (NOT outside) AS whisker_high,
           count(*) FILTER (outside) AS n_outliers
    FROM (
        SELECT *, x < q1 - 1.5 * (q3 - q1) - 1e-9 OR x > q3 + 1.5 * (q3 - q1) + 1e-9 AS outside
        FROM {source} JOIN (
            SELECT {keys}, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
            FROM {source} GROUP BY ALL
        ) USING ({keys})
        WHERE x IS NOT NULL
    ) GROUP BY ALL"""


def top_values_sql(source: str) -> str:
    """Build a query for the counts and five most frequent values of ``text`` per ``column_name`` in ``source``."""
    return f"""
    SELECT column_name, coalesce(sum(copies) FILTER (text IS NOT NULL), 0)::BIGINT AS n, count(text) AS n_distinct,
           arg_min(text, place) AS top_value, max(copies) FILTER (text IS NOT NULL) AS top_count,
           string_agg(coalesce(text, 'nan') || ' (' || copies || ')', '; ' ORDER BY place) FILTER (place <= 5)
               AS top_five
    FROM (
        SELECT column_name, text, count(*) AS copies,
               row_number() OVER (PARTITION BY column_name ORDER BY copies DESC, text NULLS LAST) AS place
        FROM {source} GROUP BY 1, 2
    ) GROUP BY 1"""


def infer_column_types_sql(source: str) -> str:
    """Build the CTEs ``readings`` (parsed values) and ``kinds`` (inferred types) over ``source``, a ``cells`` subquery."""
    date_exprs = ", ".join(
        f'{date("cell", layout)} AS "{layout}"' for layout in _DATE_FORMATS
    )
    layout_branches = " ".join(
        f"""WHEN 5 * count("{layout}") >= 4 * count(*)
            THEN if(year(min("{layout}")) >= 1900 AND year(max("{layout}")) <= 2100, '{layout}', NULL)"""
        for layout in _DATE_FORMATS
    )
    return f"""
    readings AS (
        SELECT *, {present("cell")} AS text, {yes_no("cell")} AS flag, {number("cell", True)} AS x, {date_exprs}
        FROM {source}
    ),
    kinds AS (
        SELECT column_name, n_present, n_numbers,
               CASE WHEN n_flags = n_present THEN 'boolean' WHEN layout IS NOT NULL THEN 'date'
                    WHEN n_numbers >= 5 AND 5 * n_numbers >= 4 * n_rows THEN 'number' ELSE 'text' END AS kind,
               layout AS date_layout, n_strict = n_present AS strictly_numeric
        FROM (
            SELECT column_name, count(*) AS n_rows, count(text) AS n_present, count(flag) AS n_flags,
                   count(x) AS n_numbers, count({number("cell")}) AS n_strict, CASE {layout_branches} END AS layout
            FROM readings GROUP BY column_name
        )
    )"""


def cleaning_steps_sql(table: str, key_col: str) -> str:
    """Build the generic cleaning pipeline for ``table`` as one long-format CTE per step, ending with ``capped``."""
    date_branches = " ".join(
        f"""WHEN '{layout}' THEN "{layout}" """ for layout in _DATE_FORMATS
    )
    return f"""
    WITH {infer_column_types_sql(cells(table, "line_no", key_col))},
    typed AS (
        SELECT line_no, {key_col} AS row_key, column_name, kind,
               if(kind = 'number', x, NULL) AS number_value,
               CASE kind WHEN 'text' THEN text WHEN 'boolean' THEN flag::VARCHAR
                         WHEN 'date' THEN (CASE date_layout {date_branches} END)::VARCHAR END AS text_value
        FROM readings JOIN kinds USING (column_name)
    ),
    tokens AS (
        SELECT * REPLACE (if(text_value IN ('na', 'none', 'missing', 'desconocido'), NULL, text_value) AS text_value)
        FROM typed
    ),
    sparse AS (
        FROM tokens WINDOW same AS (PARTITION BY column_name)
        QUALIFY 2 * (count(number_value) OVER same + count(text_value) OVER same) >= count(*) OVER same
    ),
    imputed AS (
        SELECT * REPLACE (coalesce(number_value, median(number_value) OVER (PARTITION BY column_name)) AS number_value)
        FROM sparse
    ),
    deduplicated AS (
        FROM imputed WHERE line_no IN (
            SELECT min(line_no) FROM (
                SELECT line_no, row_key, list((number_value, text_value) ORDER BY column_name) AS content
                FROM imputed GROUP BY ALL
            ) GROUP BY row_key, content
        )
    ),
    categories AS (SELECT * REPLACE ({normalize_category_sql("text_value")} AS text_value) FROM deduplicated),
    capped AS (
        SELECT line_no, column_name, kind,
               if(n >= 5 AND q3 > q1, least(greatest(number_value, q1 - 1.5 * (q3 - q1)), q3 + 1.5 * (q3 - q1)),
                  number_value) AS number_value,
               text_value
        FROM categories JOIN (
            SELECT column_name, count(*) AS n,
                   quantile_cont(number_value, 0.25) AS q1, quantile_cont(number_value, 0.75) AS q3
            FROM categories GROUP BY ALL
        ) USING (column_name)
    )"""
