"""DuckDB reference queries for the health survey results."""

from tablewright.plans.sql_terms import (
    box_stats_sql,
    normalize_category_sql,
    cells,
    cleaning_steps_sql,
    normalize_exploration_nulls_sql,
    number,
    pearson_sql,
    present,
    top_values_sql,
    trim_sql,
    yes_no,
)


def parse_answers_sql(texts: str = "", numbers: str = "", flags: str = "") -> str:
    """Build a subquery of ``line_no``, ``id`` and parsed answers. Each argument lists space-separated column names."""
    parsers = [(texts, present), (numbers, number), (flags, yes_no)]
    select_list = ", ".join(
        f"{parse(name)} AS {name}" for names, parse in parsers for name in names.split()
    )
    return f"(SELECT line_no, id, {select_list} FROM health_survey)"


def _standardize_sql(name: str, stddev_func: str, fallback: str) -> str:
    has_variance = f"min({name}) OVER () < max({name}) OVER ()"
    return f"if({has_variance}, ({name} - avg({name}) OVER ()) / {stddev_func}({name}) OVER (), {fallback}) AS {name}_z"


def _minmax_scale_sql(name: str) -> str:
    low = f"min({name}) OVER ()"
    high = f"max({name}) OVER ()"
    return f"if({low} < {high}, ({name} - {low}) / ({high} - {low}), {name}) AS {name}_minmax"


def _winsorize_sql(name: str) -> str:
    low, high = (
        f"quantile_cont({name}, {quantile}) OVER ()" for quantile in (0.01, 0.99)
    )
    return f"if({name} IS NULL, NULL, least(greatest({name}, {low}), {high})) AS {name}"


_CELLS = cells("health_survey", "line_no", "id")
_ANSWERS = f"""(
    SELECT line_no, id, {present("surveyyr")} AS surveyyr, column_name, {present("cell")} AS cell
    FROM {cells("health_survey", "line_no", "id", "surveyyr")}
)"""

_CLEANING = cleaning_steps_sql("health_survey", "id")
_STAGES = (
    "read",
    "typed",
    "tokens",
    "sparse",
    "imputed",
    "deduplicated",
    "categories",
    "capped",
)
_STAGE_SIZES = " UNION ALL ".join(f"""
    SELECT {stage_no} AS stage_no, '{stage}' AS stage, count(DISTINCT line_no) AS n_rows,
           list(DISTINCT column_name) AS kept, count(*) - count(number_value) - count(text_value) AS n_null_cells
    FROM "{stage}" """ for stage_no, stage in enumerate(_STAGES, 1))

SURVEY_CLEAN = f"{_CLEANING} FROM capped"

SURVEY_CLEAN_AUDIT = f"""{_CLEANING},
"read" AS (SELECT line_no, column_name, NULL AS number_value, text AS text_value FROM readings),
sizes AS ({_STAGE_SIZES})
SELECT s.stage_no, s.stage, s.n_rows, len(s.kept)::INT AS n_columns, s.n_null_cells,
       b.n_rows - s.n_rows AS rows_removed,
       coalesce(array_to_string(list_sort(list_filter(b.kept, lambda c: c NOT IN s.kept)), ','), '') AS dropped_columns
FROM sizes s JOIN sizes b ON b.stage_no = greatest(s.stage_no - 1, 1)"""

_MODE = "(SELECT {0} FROM answers WHERE {0} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"
_FILL_VALUES = {
    name: f"(SELECT median({name}) FROM answers)"
    for name in ("bmi", "totchol", "testosterone")
}
_FILL_VALUES |= {name: _MODE.format(name) for name in ("education", "maritalstatus")}
IMPUTE_MEDIAN_MODE = f"""
WITH answers AS {parse_answers_sql("education maritalstatus", "bmi totchol testosterone")}
SELECT line_no, {", ".join(f"coalesce(a.{name}, {fill}) AS {name}" for name, fill in _FILL_VALUES.items())},
       {" + ".join(f"(a.{name} IS NULL AND {fill} IS NOT NULL)::INT" for name, fill in _FILL_VALUES.items())} AS n_filled
FROM answers a"""

COLUMN_CARDINALITY = f"""
SELECT surveyyr, column_name, count(*) AS n_rows, count(DISTINCT cell) AS n_distinct,
       n_distinct + bool_or(cell IS NULL)::INT AS n_distinct_with_null, n_distinct <= 1 AS is_constant,
       20 * n_distinct < n_rows AS is_category
FROM {_ANSWERS} GROUP BY 1, 2"""

SURVEY_DUPLICATE_CONFLICTS = f"""
WITH answers AS (SELECT *, min(line_no) OVER (PARTITION BY surveyyr, id) AS first_line FROM {_ANSWERS})
SELECT first_line, surveyyr, id, count(*) AS n_rows, count(DISTINCT content) AS n_versions,
       coalesce(any_value(names), '') AS conflicting_columns
FROM (SELECT line_no, first_line, surveyyr, id, list(cell ORDER BY column_name) AS content FROM answers GROUP BY ALL)
LEFT JOIN (
    SELECT first_line, string_agg(column_name, ',' ORDER BY column_name) AS names
    FROM (SELECT first_line, column_name FROM answers GROUP BY ALL HAVING count(DISTINCT [cell]) > 1) GROUP BY ALL
) USING (first_line)
GROUP BY ALL HAVING n_rows > 1"""

_EXPLORED = f"""
WITH explored AS (SELECT line_no, column_name, {normalize_exploration_nulls_sql("cell")} AS text, {number("cell")} AS x FROM {_CELLS}),
kinds AS (
    SELECT column_name, if(count(x) = count(text), 'numeric', 'categorical') AS kind FROM explored GROUP BY column_name
),
known AS (SELECT * REPLACE (if(kind = 'numeric', x, NULL) AS x) FROM explored JOIN kinds USING (column_name))"""

SURVEY_EXPLORE = f"""{_EXPLORED}
SELECT column_name, kind, count(text) AS n, 100 * (count(*) - n) / count(*) AS missing_pct,
       if(kind = 'numeric', count(DISTINCT x), count(DISTINCT text)) AS n_distinct, avg(x) AS mean,
       stddev_samp(x) AS std, min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
       quantile_cont(x, 0.75) AS q3, max(x) AS max_value, q3 - q1 AS iqr
FROM known GROUP BY 1, 2"""

SURVEY_SHAPE = f"""{_EXPLORED}
SELECT "columns", max(n) AS n_rows, count(*)::INT AS n_columns,
       count(*) FILTER (kind = 'numeric')::INT AS n_numeric_columns,
       n_columns - n_numeric_columns AS n_other_columns, sum(n - n_present)::BIGINT AS n_null_cells
FROM (
    SELECT kind, count(*) AS n, count(text) AS n_present,
           unnest(if(2 * count(text) >= count(*), ['all', 'dense'], ['all'])) AS "columns"
    FROM known GROUP BY column_name, kind
) GROUP BY 1"""

DATA_DICTIONARY = f"""{_EXPLORED}
SELECT column_name, kind, n_rows, n_missing,
       ((whole + (2 * rest > n_rows OR (2 * rest = n_rows AND whole % 2 = 1))::INT) * 0.01)::DECIMAL(5,2)
           AS missing_pct,
       CASE column_name WHEN 'age' THEN 'Age in years' WHEN 'bmi' THEN 'Body mass index' ELSE 'See the codebook' END
           AS description,
       row_number() OVER (ORDER BY n_missing DESC, column_name)::INT AS seq
FROM (
    SELECT column_name, kind, count(*) AS n_rows, count(*) - count(text) AS n_missing,
           10000 * n_missing // n_rows AS whole, 10000 * n_missing % n_rows AS rest
    FROM known GROUP BY 1, 2
)"""

CENTRAL_TENDENCY = f"""{_EXPLORED}
SELECT column_name, avg(x) AS mean, median(x) AS median, first(x ORDER BY copies DESC, x) AS mode_value,
       max(copies) AS mode_count, min(x) AS min_value, max(x) AS max_value, max(x) - min(x) AS value_range
FROM (SELECT *, count(*) OVER (PARTITION BY column_name, x) AS copies FROM known WHERE x IS NOT NULL) GROUP BY 1"""

SURVEY_TOP_VALUES = (
    f"""{_EXPLORED} {top_values_sql("(FROM known WHERE kind = 'categorical')")}"""
)

TUKEY_OUTLIERS = f"""{_EXPLORED}
SELECT column_name, count(x) AS n, round(low, 9) AS fence_low, round(high, 9) AS fence_high,
       count(*) FILTER (x < low - 1e-9) AS n_below, count(*) FILTER (x > high + 1e-9) AS n_above
FROM known JOIN (
    SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM known WHERE kind = 'numeric' GROUP BY 1
) USING (column_name) GROUP BY ALL"""

CORRELATION_MATRIX = f"""{_EXPLORED},
varied AS (FROM known WHERE column_name IN (SELECT column_name FROM known GROUP BY 1 HAVING count(DISTINCT x) > 2))
SELECT var1, var2, count(x) AS n, {pearson_sql("x", "y")} AS r
FROM (
    SELECT a.column_name AS var1, b.column_name AS var2, a.x + 0 * b.x AS x, b.x + 0 * a.x AS y
    FROM varied a JOIN varied b USING (line_no)
) GROUP BY ALL"""

TOP_CORRELATIONS = f"""
SELECT row_number() OVER (ORDER BY round(abs(r), 9) DESC, var1, var2)::INT AS seq, *
FROM ({CORRELATION_MATRIX}) WHERE var1 < var2 AND r IS NOT NULL QUALIFY seq <= 15"""

_MEASURES = f"""
WITH measures AS (
    SELECT line_no, column_name AS variable, {number("cell")} AS x FROM {_CELLS}
    WHERE column_name IN ('bmi', 'height', 'pulse', 'bpsysave', 'bpdiaave', 'totchol') AND x IS NOT NULL
)"""

SURVEY_DISPERSION = f"""{_MEASURES}
SELECT variable, count(*) AS n, avg(x) AS mean, median(x) AS median, stddev_samp(x) AS std, min(x) AS min_value,
       max(x) AS max_value, quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr, max(x) - min(x) AS value_range
FROM measures GROUP BY 1"""

_BINS = """,
edges AS (
    SELECT variable, max(x) - min(x) AS span, quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr, count(*) AS m,
           ({count})::INT AS bins, if(span > 0, min(x), min(x) - 0.5) AS low, if(span > 0, span, 1) / bins AS width
    FROM measures GROUP BY 1
),
binned AS (
    SELECT measures.*, least(floor((x - low) / width + 1e-9) + 1, bins) AS bin_no
    FROM measures JOIN edges USING (variable)
),
grid AS (
    SELECT variable, bin_no::INT AS bin_no, low + (bin_no - 1) * width AS bin_low, low + bin_no * width AS bin_high
    FROM (SELECT *, unnest(generate_series(1, bins)) AS bin_no FROM edges)
)"""
_AUTO_BIN_WIDTH = (
    "least(span / (log2(m) + 1), if(iqr > 0, 2 * iqr / m ** (1 / 3), NULL))"
)

HISTOGRAM_AUTO_BINS = f"""{_MEASURES}{_BINS.format(count=f"if(span > 0, ceil(span / {_AUTO_BIN_WIDTH} - 1e-9), 1)")}
SELECT grid.*, count(x) AS n FROM grid LEFT JOIN binned USING (variable, bin_no) GROUP BY ALL"""

HISTOGRAM_BY_DIABETES = f"""
WITH measures AS (
    SELECT column_name AS variable, {yes_no("diabetes")} AS ill, {number("cell")} AS x
    FROM {cells("health_survey", "line_no", "id", "diabetes")}
    WHERE column_name IN ('age', 'bmi', 'physactivedays', 'hhincomemid', 'sleephrsnight', 'alcoholyear')
      AND x IS NOT NULL AND ill IS NOT NULL
){_BINS.format(count=30)}
SELECT variable, ill AS diabetes, g.bin_no, bin_low, bin_high, count(x) AS n
FROM (SELECT *, unnest([false, true]) AS ill FROM grid) g LEFT JOIN binned USING (variable, ill, bin_no) GROUP BY ALL"""

DENSITY_CURVES = f"""{_MEASURES},
grid AS (
    SELECT variable, h, point_no::INT AS point_no, low + (point_no - 1) * (high - low) / 199 AS place
    FROM (
        SELECT variable, min(x) AS low, max(x) AS high, stddev_samp(x) * pow(count(*), -0.2) AS h,
               unnest(generate_series(1, 200)) AS point_no
        FROM measures GROUP BY 1 HAVING low < high
    )
)
SELECT variable, point_no, place AS x, if(height < 1e-12, 0, height) AS density FROM (
    SELECT variable, point_no, place, avg(exp(-pow((place - x) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS height
    FROM grid JOIN measures USING (variable) GROUP BY ALL
)"""

BOX_STATS = f"""{_MEASURES},
grouped AS (
    SELECT variable, x, unnest(['all', 'gender', 'agedecade']) AS split_by,
           unnest(['all', gender, agedecade]) AS group_name
    FROM measures JOIN {parse_answers_sql("gender agedecade")} USING (line_no)
) {box_stats_sql("grouped", ["variable", "split_by", "group_name"])}"""

SCATTER_POINTS = f"""
SELECT gender, sleephrsnight, daysmenthlthbad, count(*) AS n, n / sum(n) OVER (PARTITION BY gender) AS share
FROM {parse_answers_sql("gender", "sleephrsnight daysmenthlthbad")}
WHERE gender IS NOT NULL AND sleephrsnight + daysmenthlthbad IS NOT NULL GROUP BY 1, 2, 3"""

_DEDUPLICATE_RESPONDENTS = (
    "QUALIFY line_no = min(line_no) OVER (PARTITION BY surveyyr, id)"
)

BEHAVIOR_COHORT = f"""
WITH plausible AS (
    SELECT line_no, surveyyr, id, gender, age, true AS sexever,
           if(sexage BETWEEN 8 AND 60 AND (age IS NULL OR sexage <= age), sexage, NULL) AS sexage,
           if(sexnumpartnlife >= 0, sexnumpartnlife, NULL) AS sexnumpartnlife,
           if(sexnumpartyear >= 0, sexnumpartyear, NULL) AS sexnumpartyear
    FROM (FROM {parse_answers_sql("surveyyr gender sexever", "age sexage sexnumpartnlife sexnumpartyear")} {_DEDUPLICATE_RESPONDENTS}) r
    WHERE lower({trim_sql("r.sexever")}) IN ('yes', 'y')
)
SELECT *, ln(1 + sexnumpartnlife) AS sexnumpartnlife_log1p, ln(1 + sexnumpartyear) AS sexnumpartyear_log1p,
       {_standardize_sql("sexage", "stddev_pop", "sexage")}
FROM (
    SELECT * REPLACE ({_winsorize_sql("sexnumpartnlife")}, {_winsorize_sql("sexnumpartyear")}) FROM plausible
    WHERE sexage IS NOT NULL AND coalesce(sexnumpartnlife, sexnumpartyear) IS NOT NULL
)"""

BEHAVIOR_BY_AGE_BIN = f"""
WITH binned AS (
    SELECT unnest(['sexage', 'sexnumpartnlife', 'sexnumpartyear']) AS variable,
           unnest([sexage, sexnumpartnlife, sexnumpartyear]) AS x, '[' || low || ', ' || high || ')' AS age_bin
    FROM ({BEHAVIOR_COHORT})
    JOIN (VALUES (10, 20), (20, 30), (30, 40), (40, 50), (50, 60), (60, 80)) bins(low, high)
      ON age >= low AND age < high
) {box_stats_sql("binned", ["variable", "age_bin"])}"""

_SLEEP = f"""
WITH respondents AS (
    SELECT line_no, surveyyr, id, gender, age,
           if(sleephrsnight > 0 AND sleephrsnight <= 24, sleephrsnight, NULL) AS sleephrsnight,
           if(daysmenthlthbad BETWEEN 0 AND 30, daysmenthlthbad, NULL) AS daysmenthlthbad
    FROM {parse_answers_sql("surveyyr gender", "age sleephrsnight daysmenthlthbad")} {_DEDUPLICATE_RESPONDENTS}
),
cohort AS (
    FROM (SELECT * REPLACE ({_winsorize_sql("sleephrsnight")}) FROM respondents)
    WHERE sleephrsnight IS NOT NULL AND daysmenthlthbad IS NOT NULL
)"""

SLEEP_COHORT = f"""{_SLEEP}
SELECT *, {_standardize_sql("sleephrsnight", "stddev_pop", "sleephrsnight")}, {_minmax_scale_sql("sleephrsnight")},
       {_standardize_sql("daysmenthlthbad", "stddev_pop", "daysmenthlthbad")}, {_minmax_scale_sql("daysmenthlthbad")}
FROM cohort"""

SLEEP_CLEANING_REPORT = f"""{_SLEEP},
long AS (SELECT unnest(['hours', 'days']) AS variable, unnest([sleephrsnight, daysmenthlthbad]) AS x FROM cohort),
boxes AS ({box_stats_sql("long", ["variable"])})
SELECT (SELECT count(*) FROM health_survey) AS rows_initial,
       (SELECT count(*) FROM health_survey) - (SELECT count(*) FROM respondents) AS removed_duplicates,
       (SELECT count(*) FROM respondents) - count(*) AS removed_incomplete, count(*) AS rows_final,
       count(*) - count(gender) AS missing_gender, count(*) - count(age) AS missing_age,
       coalesce((SELECT n_outliers FROM boxes WHERE variable = 'hours'), 0) AS hours_outliers,
       coalesce((SELECT n_outliers FROM boxes WHERE variable = 'days'), 0) AS days_outliers
FROM cohort"""

SLEEP_FEATURES = f"""
SELECT line_no, surveyyr, id, gender,
       if(gender IS NULL, NULL, dense_rank() OVER (ORDER BY gender NULLS LAST))::INT AS gender_num, age, sleephrsnight,
       sleephrsnight_z, greatest(7 - sleephrsnight, 0) AS sleep_deficit, greatest(sleephrsnight - 9, 0) AS sleep_excess,
       sleep_deficit * age AS sleep_deficit_x_age,
       ['muy_bajo', 'adecuado_bajo', 'adecuado_alto', 'alto'][sleep_cat_num] AS sleep_cat,
       sleep_cat_num, daysmenthlthbad
FROM (
    SELECT *, 1 + (sleephrsnight > 5)::INT + (sleephrsnight > 7)::INT + (sleephrsnight > 9)::INT AS sleep_cat_num
    FROM ({SLEEP_COHORT})
)"""

_RISK_FACTORS = "age bmi physactivedays hhincomemid sleephrsnight"
DIABETES_FEATURES = f"""
WITH complete AS (
    SELECT * REPLACE ({normalize_category_sql("gender")} AS gender), bmi / nullif(age, 0) AS bmi_ageratio,
           min(alcoholyear) OVER () AS low, max(alcoholyear) OVER () - low AS span
    FROM {parse_answers_sql("gender", f"{_RISK_FACTORS} alcoholyear", "diabetes smokenow")} WHERE COLUMNS(* EXCLUDE (id)) IS NOT NULL
)
SELECT line_no, diabetes, gender,
       {", ".join(_standardize_sql(name, "stddev_samp", "NULL") for name in [*_RISK_FACTORS.split(), "bmi_ageratio"])}, alcoholyear,
       CASE WHEN span = 0 THEN 'medio' WHEN alcoholyear <= low + span / 3 THEN 'bajo'
            WHEN alcoholyear <= low + 2 * span / 3 THEN 'medio' ELSE 'alto' END AS alcohol_cat,
       gender = 'female' AS gender_female, gender = 'male' AS gender_male, alcohol_cat = 'bajo' AS alcohol_cat_bajo,
       alcohol_cat = 'medio' AS alcohol_cat_medio, alcohol_cat = 'alto' AS alcohol_cat_alto,
       NOT smokenow AS smokenow_no, smokenow AS smokenow_yes
FROM complete"""

SCALER_FIT_APPLY = f"""
WITH measures AS (
    SELECT line_no, surveyyr, column_name AS variable, {number("cell")} AS x FROM {_ANSWERS}
    WHERE column_name IN ('age', 'bmi', 'hhincomemid')
)
SELECT line_no, variable, (x - mean) / std AS z, coalesce((x - low) / (high - low), x) AS minmax,
       round(z * std + mean, 6) AS restored
FROM measures LEFT JOIN (
    SELECT variable, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS low, max(x) AS high FROM measures
    WHERE surveyyr = (SELECT min(surveyyr) FROM measures) GROUP BY 1 HAVING low < high
) USING (variable) WHERE x IS NOT NULL"""

LINEAR_REGRESSION_FIT = f"""
WITH used AS (
    SELECT surveyyr, age AS a, bmi AS b, bpsysave AS y FROM {parse_answers_sql("surveyyr", "age bmi bpsysave")}
    WHERE surveyyr IS NOT NULL AND age + bmi + bpsysave IS NOT NULL
),
lines AS (
    SELECT surveyyr,
           if(1 - pow({pearson_sql("a", "b")}, 2) > 1e-11, var_pop(a) * var_pop(b) - pow(covar_pop(a, b), 2), NULL)
               AS determinant,
           (covar_pop(a, y) * var_pop(b) - covar_pop(b, y) * covar_pop(a, b)) / determinant AS coef_age,
           (covar_pop(b, y) * var_pop(a) - covar_pop(a, y) * covar_pop(a, b)) / determinant AS coef_bmi,
           avg(y) - coef_age * avg(a) - coef_bmi * avg(b) AS intercept
    FROM used GROUP BY 1
)
SELECT surveyyr, count(*) AS n, intercept, coef_age, coef_bmi,
       sqrt(avg(pow(y - intercept - coef_age * a - coef_bmi * b, 2))) AS rmse,
       if(min(y) < max(y), 1 - rmse * rmse / var_pop(y), NULL) AS r2
FROM used JOIN lines USING (surveyyr) GROUP BY surveyyr, intercept, coef_age, coef_bmi"""

REGRESSION_METRICS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS predictor, count(*) AS n, sqrt(avg(pow(bpsysave - {name}, 2))) AS rmse,
           avg(abs(bpsysave - {name})) AS mae,
           if(min(bpsysave) < max(bpsysave), 1 - rmse * rmse / var_pop(bpsysave), NULL) AS r2
    FROM {parse_answers_sql(numbers=f"bpsysave {name}")} WHERE bpsysave - {name} IS NOT NULL"""
    for name in ("bpsys1", "bpsys2", "bpsys3")
)

_LABELLED = f"""
WITH pairs AS (
    SELECT depressed AS actual, littleinterest AS predicted FROM {parse_answers_sql("depressed littleinterest")}
    WHERE depressed IS NOT NULL AND littleinterest IS NOT NULL
),
seen AS (SELECT actual AS label FROM pairs UNION SELECT predicted FROM pairs)"""

CONFUSION_MATRIX = f"""{_LABELLED}
SELECT grid.*, count(pairs.actual) AS n
FROM (SELECT label AS actual, unnest((SELECT list(label) FROM seen)) AS predicted FROM seen) grid
LEFT JOIN pairs USING (actual, predicted) GROUP BY ALL"""

CLASSIFICATION_REPORT = f"""{_LABELLED},
scores AS (
    SELECT label, count(*) FILTER (actual = predicted) AS hits, count(*) FILTER (actual = label) AS support,
           if(hits = 0, 0, hits / count(*) FILTER (predicted = label)) AS p, if(hits = 0, 0, hits / support) AS r,
           if(hits = 0, 0, 2 * p * r / (p + r)) AS f
    FROM seen JOIN pairs ON label IN (actual, predicted) GROUP BY label
)
SELECT 'class' AS row_kind, label, p AS "precision", r AS recall, f AS f1, support FROM scores
UNION ALL SELECT 'macro', '', avg(p), avg(r), avg(f), sum(support)::BIGINT AS n FROM scores HAVING n > 0
UNION ALL SELECT 'weighted', '', weighted_avg(p, support), weighted_avg(r, support), weighted_avg(f, support),
                 sum(support)::BIGINT AS n FROM scores HAVING n > 0
UNION ALL SELECT 'accuracy', '', sum(hits) / sum(support) AS share, share, share, sum(support)::BIGINT AS n
FROM scores HAVING n > 0"""
