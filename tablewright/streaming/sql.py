"""DuckDB reference queries for the expected output of each stream after all input has been processed."""

from tablewright.plans.complaints.sql import COMPLAINTS_WAREHOUSE_LOAD
from tablewright.plans.debt.sql import AGENCY_CLOSING_TIME, CASE_FACTS
from tablewright.plans.sql_terms import cells, number, present
from tablewright.plans.survey.sql import parse_answers_sql

STREAM_COMPLAINT_COUNTS = (
    f"SELECT product, channel, complaints_count FROM ({COMPLAINTS_WAREHOUSE_LOAD})"
)

STREAM_SURVEY_DEDUP = f"""
SELECT line_no, surveyyr, id, gender, age, sleephrsnight, daysmenthlthbad, count(*) OVER respondent AS n_seen
FROM {parse_answers_sql("surveyyr gender", "age sleephrsnight daysmenthlthbad")}
WINDOW respondent AS (PARTITION BY surveyyr, id) QUALIFY line_no = min(line_no) OVER respondent"""

STREAM_SURVEY_PROFILE = f"""
SELECT column_name, count(*) AS n_rows, count(*) - count({present("cell")}) AS n_missing, count(x) AS n_numbers,
       avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value, max(x) AS max_value
FROM (SELECT *, {number("cell")} AS x FROM {cells("health_survey", "line_no", "id")}) GROUP BY 1"""

STREAM_CASE_STATUS = f"""{CASE_FACTS}
SELECT proceso AS case_id, count(*) AS n_entries, bool_or(pays) AS ever_paid, bool_or(defaults) AS in_default,
       min(fecha) FILTER (pays) AS paid_date, max(fecha) AS last_date,
       first(estado ORDER BY fecha DESC, estado DESC) FILTER (fecha IS NOT NULL) AS last_status
FROM entries WHERE known AND proceso IS NOT NULL GROUP BY 1"""

STREAM_AGENCY_CLOSING_TIME = (
    f"SELECT agency_id, n_cases, mean_days FROM ({AGENCY_CLOSING_TIME})"
)

STREAM_STATUS_MONTHLY = f"""{CASE_FACTS}
SELECT date_trunc('month', fecha)::DATE AS month_start, clase_es AS status_class, count(*) AS n_entries,
       count(DISTINCT proceso) AS n_cases
FROM entries WHERE fecha IS NOT NULL AND clase_es IS NOT NULL GROUP BY 1, 2"""
