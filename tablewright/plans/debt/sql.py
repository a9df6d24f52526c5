"""DuckDB reference queries for the collections reports."""

from tablewright.plans.debt.tables import FOREIGN_KEYS, SCHEMAS
from tablewright.plans.sql_terms import (
    format_amount_sql,
    box_stats_sql,
    average_rank_sql,
    pearson_sql,
)

CASE_FACTS = """
WITH entries AS (
    SELECT b.*, e.id IS NOT NULL AS known, e.clase_es,
           coalesce(e.nombre_es = 'Cerrado. OBLIGACION CANCELADA en su TOTALIDAD.', false) AS pays,
           coalesce(e.clase_es IN ('PROMESA ROTA', 'PROCESO JUDICIAL'), false) AS defaults
    FROM bitacora b LEFT JOIN estados e ON e.id = b.estado
),
facts AS (
    SELECT p.*, coalesce(fecradicac, fechainic) AS start_date, paid_date, (paid_date - start_date)::INT AS days,
           coalesce(n_entries, 0) AS n_entries, coalesce(paid, false) AS paid, coalesce(failed, false) AS in_default
    FROM procesos p LEFT JOIN (
        SELECT proceso AS id, count(*) AS n_entries, bool_or(pays) AS paid, bool_or(defaults) AS failed,
               min(fecha) FILTER (pays) AS paid_date
        FROM entries GROUP BY ALL
    ) USING (id)
),
parties AS (
    SELECT d.id AS party, d.nombre AS party_name, c.id AS country_id, c.nombre_es AS country
    FROM datosloc d JOIN zonas z ON z.id = d.zona JOIN catalogos c ON c.id = z.pais
),
located AS (FROM facts JOIN parties ON party = deudorpos),
received AS (SELECT facts.*, e.id AS agency_id, notas_conf AS agency FROM facts JOIN empresas e ON e.id = receptor)"""

DEFAULTS_BY_COUNTRY = f"""{CASE_FACTS}
SELECT row_number() OVER (ORDER BY n_debtors DESC, total_amount DESC NULLS FIRST, country NULLS LAST)::INT AS seq, *
FROM (
    SELECT country, count(DISTINCT deudorpos) AS n_debtors, sum(monto) AS total_amount
    FROM located JOIN componentes ON proceso = located.id WHERE in_default GROUP BY ALL
)"""

CLOSING_DELAY_BY_COUNTRY = f"""{CASE_FACTS}
SELECT row_number() OVER (ORDER BY mean_days DESC, country NULLS LAST)::INT AS seq, *
FROM (SELECT country, sum(days) / count(*) AS mean_days FROM located WHERE days IS NOT NULL GROUP BY ALL)"""

TOP_COMPONENTS_BY_COUNTRY = f"""{CASE_FACTS}
SELECT row_number() OVER (ORDER BY country, component_type NULLS LAST)::INT AS seq, *
FROM (
    SELECT country, t.nombre_es AS component_type, count(*) AS n_components
    FROM located JOIN componentes ON proceso = located.id JOIN catalogos t ON t.id = tipo
    WHERE country IS NOT NULL GROUP BY 1, 2
    QUALIFY n_components = max(n_components) OVER (PARTITION BY country)
)"""

COUNTRY_REPORTS = f"""
SELECT 'defaults' AS report, seq, country, NULL AS component_type, n_debtors AS n, total_amount, NULL AS mean_days
FROM ({DEFAULTS_BY_COUNTRY})
UNION ALL SELECT 'delays', seq, country, NULL, NULL, NULL, mean_days FROM ({CLOSING_DELAY_BY_COUNTRY})
UNION ALL SELECT 'components', seq, country, coalesce(component_type, ''), n_components, NULL, NULL
FROM ({TOP_COMPONENTS_BY_COUNTRY})"""

DEFAULTS_BY_CURRENCY = f"""{CASE_FACTS}
SELECT country, divisa AS currency_id, c.nombre_es AS currency, coalesce(sum(monto), 0) AS total_amount,
       coalesce(sum(monto) FILTER (in_default), 0) AS default_amount,
       count(DISTINCT deudorpos) FILTER (in_default) AS n_default_debtors
FROM located JOIN componentes ON proceso = located.id JOIN catalogos c ON c.id = divisa GROUP BY ALL"""

COUNTRY_DEBT_FLOWS = f"""{CASE_FACTS}
SELECT creditor.country_id AS creditor_country_id, located.country_id AS debtor_country_id, count(*) AS n_cases,
       count(DISTINCT acreedor) AS n_creditors, count(DISTINCT deudorpos) AS n_debtors,
       count(*) FILTER (paid) AS n_paid, count(*) FILTER (in_default) AS n_default, n_paid / n_cases AS paid_rate
FROM located JOIN parties creditor ON creditor.party = acreedor GROUP BY 1, 2"""

_AGENCY_TIMES = f"""{CASE_FACTS}
SELECT *, row_number() OVER (ORDER BY mean_days, n_cases DESC, agency_id)::INT AS seq
FROM (
    SELECT agency_id, agency, sum(days) AS total_days, sum(days) / count(*) AS mean_days, count(*) AS n_cases
    FROM received WHERE days IS NOT NULL GROUP BY ALL
)"""
_TOP_AGENCIES = f"""{CASE_FACTS}
SELECT *, row_number() OVER (ORDER BY n_cases DESC, agency NULLS LAST, agency_id)::INT AS seq
FROM (SELECT agency_id, agency, count(*) AS n_cases FROM received WHERE {{counted}} GROUP BY ALL) QUALIFY seq <= 10"""

AGENCY_CLOSING_TIME = f"SELECT * EXCLUDE (total_days) FROM ({_AGENCY_TIMES})"
TOP_AGENCIES_PAID = _TOP_AGENCIES.format(counted="paid")
TOP_AGENCIES_UNPAID = _TOP_AGENCIES.format(counted="cerrado AND NOT paid")

_ROUNDED_DAYS = "(sign(total_days) * ((200 * abs(total_days) + n_cases) // (2 * n_cases)))::BIGINT * 0.01"
AGENCY_REPORT = f"""
SELECT section, coalesce(seq, 1) AS seq,
       coalesce(head || coalesce(agency, '(sin nombre)') || tail, '(sin datos)') AS entry
FROM (VALUES (1), (2), (3)) sections(section) LEFT JOIN (
    SELECT 1 AS section, seq, '' AS head, agency,
           ': ' || {format_amount_sql(_ROUNDED_DAYS)} || ' días (procesos ' || n_cases || ')' AS tail
    FROM ({_AGENCY_TIMES})
    UNION ALL SELECT 2, seq, seq || ') ', agency, ': ' || n_cases || ' procesos' FROM ({TOP_AGENCIES_PAID})
    UNION ALL SELECT 3, seq, seq || ') ', agency, ': ' || n_cases || ' procesos' FROM ({TOP_AGENCIES_UNPAID})
) USING (section)"""

AGENCY_CLOSING_SPREAD = f"""{CASE_FACTS}, spans AS (SELECT agency_id, days::DOUBLE AS x FROM received)
{box_stats_sql("spans", ["agency_id"])}"""

_LEDGER = f"""{CASE_FACTS},
listed AS (
    SELECT r.id AS case_id, creditor.party_name AS creditor_name, creditor.country AS creditor_country,
           debtor.party_name AS debtor_name, debtor.country AS debtor_country, sender.notas_conf AS sender_agency,
           r.agency AS receiver_agency, monto,
           row_number() OVER (PARTITION BY r.id ORDER BY fecha NULLS LAST, tipo, c.id) AS line,
           concat(t.nombre_es, ', [', {format_amount_sql("monto")}, ', ', d.nombre_es, '], ', strftime(fecha, '%d-%m-%Y'))
               AS component
    FROM received r
    JOIN parties creditor ON creditor.party = acreedor JOIN parties debtor ON debtor.party = deudorpos
    JOIN empresas sender ON sender.id = remitente
    JOIN componentes c ON proceso = r.id JOIN catalogos t ON t.id = tipo JOIN catalogos d ON d.id = divisa
)"""
CASE_LEDGER = f"""{_LEDGER}
SELECT * EXCLUDE (monto, line, component), sum(monto) AS total_amount,
       list(component ORDER BY line) AS components
FROM listed GROUP BY ALL"""
CASE_LEDGER_PAGES = f"""{_LEDGER}
SELECT * EXCLUDE (monto, line, component), list(component ORDER BY line) AS components
FROM (SELECT *, ceil(line / 100)::INT AS page, sum(monto) OVER (PARTITION BY case_id) AS total_amount FROM listed)
GROUP BY ALL"""

_CLAIMS = "(SELECT proceso AS id, count(*) AS n, sum(monto) AS total_amount FROM componentes GROUP BY ALL)"
CASE_FEATURES = f"""{CASE_FACTS}
SELECT id AS case_id, n_entries, coalesce(n, 0) AS n_components, total_amount, start_date, paid_date,
       days AS days_to_paid, in_default, if(paid, 'paid', if(cerrado, 'closed_unpaid', 'open')) AS outcome
FROM facts LEFT JOIN {_CLAIMS} USING (id)"""

WAREHOUSE_CASE_OUTCOMES = f"""
SELECT outcome, in_default, count(*) AS n_cases, sum(n_entries)::BIGINT AS n_entries,
       sum(n_components)::BIGINT AS n_components, sum(total_amount) AS total_amount, avg(days_to_paid) AS mean_days
FROM ({CASE_FEATURES}) GROUP BY ALL"""

CASE_FEATURE_SUMMARY = f"""
SELECT column_name, count(x) AS n, 100 * (count(*) - n) / count(*) AS missing_pct, avg(x) AS mean,
       stddev_samp(x) AS std, min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
       quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM (
    SELECT unnest(['n_entries', 'n_components', 'total_amount', 'days_to_paid']) AS column_name,
           unnest([n_entries, n_components, total_amount::DOUBLE, days_to_paid]) AS x
    FROM ({CASE_FEATURES})
) GROUP BY 1"""

CLOSED_UNPAID_CASES = f"""{CASE_FACTS}
SELECT id AS case_id, receptor AS agency_id, start_date, coalesce(n, 0) AS n_components, total_amount
FROM facts LEFT JOIN {_CLAIMS} USING (id) WHERE cerrado AND NOT paid"""

AMOUNT_AVERAGE_RANK = f"""
SELECT id, monto, if(monto IS NULL, NULL, {average_rank_sql("monto", "monto IS NULL")}) AS average_rank FROM componentes"""

AMOUNT_OUTLIER_CAPS = """
SELECT id, c.divisa, monto,
       if(monto IS NULL OR n < 5 OR q[2] = q[3], monto::DOUBLE,
          least(greatest(monto::DOUBLE, q[2] - 1.5 * (q[3] - q[2])), q[3] + 1.5 * (q[3] - q[2]))) AS capped,
       if(monto IS NULL, NULL, least(greatest(monto::DOUBLE, q[1]), q[4])) AS winsorized
FROM componentes c JOIN (
    SELECT divisa, count(monto) AS n, quantile_cont(monto::DOUBLE, [0.01, 0.25, 0.75, 0.99]) AS q
    FROM componentes GROUP BY ALL
) g ON g.divisa IS NOT DISTINCT FROM c.divisa"""

AMOUNT_DELAY_CORRELATION = f"""{CASE_FACTS},
points AS (
    SELECT proceso, divisa, days, sum(monto) AS amount FROM facts JOIN componentes ON proceso = facts.id
    WHERE days IS NOT NULL AND divisa IS NOT NULL AND monto IS NOT NULL GROUP BY ALL
)
SELECT divisa, count(*) AS n, {pearson_sql("amount", "days")} AS pearson_r, {pearson_sql("a", "b")} AS spearman_rho
FROM (SELECT *, {average_rank_sql("amount", "divisa")} AS a, {average_rank_sql("days", "divisa")} AS b FROM points) GROUP BY ALL"""

# Amounts are scaled to integer millionths, and ``q1`` and ``q3`` are four times the quartiles, to keep arithmetic exact.
OUTLIER_TRIM_UNTIL_STABLE = """
WITH RECURSIVE trims(divisa, trim_no, kept) AS (
    SELECT divisa, 0, list((monto::DECIMAL(38,6) * 1000000)::HUGEINT ORDER BY monto) FROM componentes
    WHERE divisa IS NOT NULL AND monto IS NOT NULL GROUP BY divisa
    UNION ALL
    SELECT divisa, trim_no + 1, fewer FROM (
        SELECT *, len(kept) - 1 AS m,
               (4 - m % 4) * kept[m // 4 + 1] + m % 4 * kept[(m + 3) // 4 + 1] AS q1,
               (4 - 3 * m % 4) * kept[3 * m // 4 + 1] + 3 * m % 4 * kept[(3 * m + 3) // 4 + 1] AS q3
        FROM trims
    ), LATERAL (SELECT list_filter(kept, lambda x: 8 * x BETWEEN 5 * q1 - 3 * q3 AND 5 * q3 - 3 * q1) AS fewer)
    WHERE len(fewer) < len(kept)
)
SELECT divisa, max(len(kept)) AS n, min(len(kept)) AS n_kept, max(trim_no) AS n_rounds,
       (max(kept[1])::DECIMAL(20,0) * 0.000001)::DECIMAL(20,6) AS min_kept,
       (min(kept[-1])::DECIMAL(20,0) * 0.000001)::DECIMAL(20,6) AS max_kept
FROM trims GROUP BY divisa"""

COMPONENTS_SORTED_EXPORT = """
SELECT c.id, nombre_es AS currency, monto, fecha,
       row_number() OVER (ORDER BY nombre_es NULLS LAST, monto DESC NULLS FIRST, fecha NULLS LAST, c.id) AS seq
FROM componentes c LEFT JOIN catalogos d ON d.id = divisa"""

COLLECTIONS_LOAD = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows, count(*) - count({column}) AS n_null,
           count(DISTINCT {column}) AS n_distinct FROM {table}"""
    for table, schema in SCHEMAS.items()
    for column in (field.split()[0] for field in schema.split(", "))
)

COLLECTIONS_REFERENCE_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows, count(*) - count({column}) AS n_null,
           count({column}) FILTER (target.id IS NULL) AS n_dangling,
           count(DISTINCT {column}) FILTER (target.id IS NULL) AS n_dangling_ids
    FROM {table} LEFT JOIN {referenced_table} target ON target.id = {column}"""
    for table, column, referenced_table in FOREIGN_KEYS
)

DATABASE_ROUND_TRIP = "SELECT id, proceso, tipo, divisa, monto, fecha FROM componentes"

AGENCY_RECOVERY_CURVES = f"""{CASE_FACTS},
spans AS (
    SELECT agency_id, paid, (if(paid, paid_date, (SELECT max(fecha) FROM bitacora)) - start_date)::INT AS span
    FROM received
),
steps AS (
    SELECT agency_id, days, count(*) AS n_at_risk, count(*) FILTER (paid AND span = days) AS n_paid
    FROM (SELECT DISTINCT agency_id, span AS days FROM spans WHERE paid) JOIN spans USING (agency_id)
    WHERE span >= days GROUP BY ALL
)
SELECT *, 1 - product(1 - n_paid / n_at_risk) OVER (PARTITION BY agency_id ORDER BY days) AS paid_share FROM steps"""

STATUS_TRANSITIONS = """
WITH moves AS (
    SELECT proceso, estado AS from_status, lead(estado) OVER log AS to_status, lead(fecha) OVER log - fecha AS days
    FROM (
        SELECT DISTINCT * FROM bitacora
        WHERE proceso IS NOT NULL AND fecha IS NOT NULL AND estado IN (SELECT id FROM estados)
    ) WINDOW log AS (PARTITION BY proceso ORDER BY fecha, estado)
)
SELECT from_status, to_status, count(*) AS n_moves, count(DISTINCT proceso) AS n_cases,
       count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share,
       avg(days) AS mean_days, quantile_cont(days, 0.5) AS median_days
FROM moves WHERE to_status IS NOT NULL GROUP BY 1, 2"""
