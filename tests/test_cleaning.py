"""Tests for column handling, type inference, data repairs and the generic cleaner. The dirty values are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import col, concat, lit, md5

from tablewright.operators import cleaning, columns, inference
from tablewright.operators.headers import normalize_headers
from tablewright.plans.cleaner import (
    CleaningRules,
    clean_csv,
    clean_table,
    type_and_deduplicate,
)
from tablewright.plans.complaints.analysis import (
    DATE_COLUMNS,
    guess_free_form_dates,
    hand_typed_dates,
    parse_date_columns,
    standardize_headers,
)
from tablewright.plans.complaints.source import read_complaint_columns
from tablewright.workspace import stash
from tests.support import (
    assert_same_rows,
    file_traffic,
    read_raw_table,
    read_report,
    shuffle_traffic,
    values,
)


def test_column_names_are_normalized_and_unique(frame):
    df = frame("a int, b int, c int", (1, 2, 3)).toDF("Rate %", "rate (%)", "Rate")
    assert columns.standardize_names(df).columns == ["rate_pct", "rate_pct_2", "rate"]
    assert columns.sql_safe_names(df).columns == ["rate", "rate_2", "rate_3"]


def test_headers_stored_as_rows_are_normalized_like_column_names(frame):
    headers = ["a", "A_2", "a.", "A", "a 2", "--", "?", "-"]
    result_df = normalize_headers(
        frame("column_no int, header string", *enumerate(headers, 1))
    ).orderBy("column_no")
    assert values(result_df, "standard_name") == [
        "a",
        "a_2",
        "a_3",
        "a_4",
        "a_2_2",
        "",
        "?",
        "_2",
    ]
    assert values(result_df, "safe_name") == [
        "a",
        "a_2",
        "a_3",
        "a_4",
        "a_2_2",
        "col",
        "col_2",
        "col_3",
    ]


def test_issue_names_are_standardized_like_wide_table_columns(spark, rough_dir):
    issues = list(read_raw_table(rough_dir, "complaints").issue.dropna().unique())
    wide_df = spark.range(1).selectExpr(*["1"] * len(issues)).toDF(*issues)
    names = (
        columns.standardize_names(wide_df).columns,
        columns.sql_safe_names(wide_df).columns,
    )
    assert_same_rows(
        standardize_headers(spark, rough_dir),
        zip(range(1, len(issues) + 1), issues, *names),
    )


def test_selects_columns_by_name_and_type(frame):
    df = frame("a int, b boolean, c string", (1, True, "x")).toDF(" a ", "b", "c")
    assert columns.select_rename(df, {"c": "z", "gone": "y", "a": "x"}).columns == [
        "z",
        "x",
    ]
    assert columns.select_rename(df, drop=["b"]).columns == ["a", "c"]
    assert columns.select_by_type(df).columns == [" a "]
    assert columns.select_by_type(df, numeric=False).columns == ["b", "c"]


def test_require_columns_reports_all_missing_columns_in_one_error(frame):
    df = frame("product_name string")
    assert columns.require_columns(df, ("product", "product_name")) == ["product_name"]
    with pytest.raises(columns.MissingColumnsError, match="a or b, c"):
        columns.require_columns(df, ("a", "b"), "product_name", "c")


def test_incomplete_rows_are_dropped(frame):
    df = frame("a int, b int, c int", (1, None, 3), (None, 2, 3), (1, None, None))
    assert_same_rows(
        columns.drop_incomplete(df, all_of=["a"], any_of=["b", "c"]), [(1, None, 3)]
    )


def _make_string_df(frame, data):
    return frame(", ".join(f"{name} string" for name in data), *zip(*data.values()))


def test_infers_first_matching_type(frame):
    data = {
        "eight": ["1,5"] * 8 + ["x", "y"],
        "seven": ["2"] * 7 + ["NA"] * 3,
        "bits": ["0", "1"] * 5,
        "blank": [None] * 10,
        "ambiguous": ["03/04/2020"] * 10,
        "american": ["03/04/2020"] * 7 + ["12/31/2020"] * 3,
        "ancient": ["2020-01-01"] * 9 + ["1899-12-31"],
        "mixed": ["2020-01-02", "3 May 2021"] * 5,
    }
    df = _make_string_df(frame, data)

    def get_inferred_types(**options):
        inferred = inference.infer_types(df, df.columns, **options).collect()
        return {row.column_name: row.date_layout or row.kind for row in inferred}

    default_types = dict(
        zip(
            data,
            [
                "number",
                "text",
                "boolean",
                "boolean",
                "day-first",
                "month-first",
                "text",
                "text",
            ],
        )
    )
    assert get_inferred_types() == default_types
    assert get_inferred_types(
        count_missing=False, mixed_dates=True
    ) == default_types | {"seven": "number", "mixed": "mixed"}
    assert get_inferred_types(min_numbers=9)["eight"] == "text"


def test_type_inference_classifies_long_values_correctly(frame):
    padded = ["1" * 30, " " * 40 + "2", "3e+0000000001", "4", "5"]
    df = _make_string_df(
        frame,
        {
            "a": padded,
            "b": [*padded[:4], "1234567890,5"],
            "c": ["desconocido", "x" * 99, *"123"],
        },
    )
    result_df = inference.infer_types(df, df.columns, tokens=["desconocido"])
    expected = [("number", True, 5, 0), ("number", False, 5, 0), ("text", False, 3, 1)]
    assert_same_rows(
        result_df.select("kind", "strictly_numeric", "n_numbers", "n_tokens"), expected
    )


def test_strict_inference_requires_all_non_null_values_to_be_numeric(frame):
    df = _make_string_df(frame, {"a": ["1", None], "b": ["1", "1,5"]})
    assert_same_rows(
        inference.infer_numeric_strict(df, ["a", "b"]), [(1.0, "1"), (None, "1,5")]
    )


def test_column_without_dominant_date_format_parses_to_null(frame):
    df = _make_string_df(
        frame,
        {"a": ["1/2/2020"] * 4 + ["2020-02-01"], "b": ["1/2/2020"] * 3 + [None] * 2},
    )
    assert_same_rows(
        inference.parse_dates(df, ["a", "b"]),
        [(date(2020, 2, 1), None)] * 4 + [(None, None)],
    )


def test_ambiguous_dates_use_dominant_day_month_order_of_column(frame, at_any_size):
    df = _make_string_df(
        frame,
        {
            "n": ["1", "2", "3"],
            "a": ["3/4/2020", "31.1.2020", "soon"],
            "b": ["3/4/2020"] * 3,
        },
    )
    result_df = inference.guess_dates(df, ["a", "b"], keep=["n"]).filter(
        "column_name = 'a' OR n = '1'"
    )
    expected = [
        ("a", date(2020, 4, 3), "day-first", True),
        ("a", date(2020, 1, 31), "day-first", False),
        ("a", None, None, False),
        ("b", date(2020, 3, 4), "month-first", True),
    ]
    assert_same_rows(
        result_df.select("column_name", "date", "form", "ambiguous"), expected
    )


def test_guessed_dates_are_a_strict_superset_of_parsed_dates(spark, larger_data_dir):
    parsed_rows = parse_date_columns(spark, larger_data_dir).collect()
    parsed_dates = {
        (row.line_no, name): day
        for row in parsed_rows
        for name, day in list(row.asDict().items())[1:]
        if day
    }
    raw_df = read_complaint_columns(spark, larger_data_dir, *DATE_COLUMNS)
    guessed_rows = inference.guess_dates(raw_df, DATE_COLUMNS, ["line_no"]).collect()
    guessed_dates = {(row.line_no, row.column_name): row.date for row in guessed_rows}
    assert len(guessed_dates) == 3 * len(parsed_rows)
    assert (
        parsed_dates.items()
        < {key: day for key, day in guessed_dates.items() if day}.items()
    )


def test_recover_dates_uses_only_dominant_format_and_rejects_column_with_out_of_range_date(
    frame,
):
    mostly_day_first = ["13/1/2020"] * 4 + ["2020-1-13"]
    mixed = ["13/1/2020", "2020-1-13", "13 Jan 2020", "20200113", "NA"]
    rows = zip(
        range(5),
        mostly_day_first,
        mixed,
        [*mixed[:4], "1899-12-31"],
        [*mixed[:3], None, "word"],
    )
    df = frame("line int, ruled string, mixed string, early string, few string", *rows)
    result_df = inference.recover_dates(df, df.columns[1:], ["line"]).filter(
        "date IS NOT NULL"
    )
    expected = [("ruled", "day-first", True, 4), ("mixed", "guessed", True, 4)]
    expected += [("early", "guessed", False, 5), ("few", "guessed", False, 3)]
    assert_same_rows(
        result_df.groupBy("column_name", "layout", "is_date_column").count(), expected
    )


def test_free_form_date_columns_fall_back_to_guessing(spark, data_dir):
    expected_df = hand_typed_dates(spark, data_dir).selectExpr(
        "line_no", "column_name", "'guessed'", "date"
    )
    assert_same_rows(
        guess_free_form_dates(spark, data_dir).drop("is_date_column"),
        expected_df.collect(),
    )


def test_inference_imputation_and_audit_take_two_scans_without_reading_result(
    spark, tmp_path
):
    exprs = (
        "concat('t', sha2(string(id), 256)) AS t",
        "IF(id = 7, NULL, concat(id % 5, '.0000000001')) AS x",
    )
    raw_df = spark.range(0, 200_000, 1, 8).selectExpr("id AS line_no", *exprs)
    raw_df.write.parquet(str(tmp_path / "raw"))
    with file_traffic(spark) as metrics:
        table = type_and_deduplicate(spark.read.parquet(str(tmp_path / "raw")), keys=[])
    assert (
        1.8
        < metrics["read"]
        / sum(file.stat().st_size for file in (tmp_path / "raw").glob("part-*"))
        < 2.2
    )
    assert table.stages[5] == ("deduplicated", 200_000, {"t": 0, "x": 0})
    assert values(table.rows.filter("line_no = 7")) == [2.0000000001]


def test_exactly_half_null_column_is_not_sparse(frame):
    df = frame("half int, most int", (1, None), (None, None))
    assert cleaning.drop_sparse_columns(df).columns == ["half"]


def test_imputes_medians_and_computes_modes(frame):
    df = frame(
        "a int, b int, c string",
        (1, None, "z"),
        (2, None, "y"),
        (None, None, None),
        (None, None, None),
    )
    assert values(cleaning.impute_median(df, ["a", "b"]), "a") == [1, 2, 1.5, 1.5]
    assert cleaning.compute_modes(df, ["c"]) == {"c": "y"}


def test_deduplication_treats_nulls_as_equal(frame):
    df = frame(
        "line int, k int, v string",
        (3, None, "a"),
        (1, None, None),
        (2, None, None),
        (4, 1, "b"),
    )
    assert sorted(values(cleaning.dedup_rows(df, "line"), "line")) == [1, 3, 4]
    assert_same_rows(
        cleaning.dedup_by_key(df, ["k"], "line", count_as="n"),
        [(1, None, None, 3), (4, 1, "b", 1)],
    )
    assert_same_rows(
        cleaning.dedup_by_key(df, ["k"], "line", keep="last"),
        [(3, None, "a"), (4, 1, "b")],
    )


@pytest.mark.parametrize("width", [1, 30])
def test_categories_are_normalized_identically_in_narrow_and_wide_tables(frame, width):
    df = _make_string_df(
        frame, {f"c{i}": [" M\t", "Femenino", "Other", "NA"] for i in range(width)}
    )
    normalized_df = cleaning.normalize_categories(cleaning.normalize_nulls(df))
    assert normalized_df.columns == df.columns
    assert values(normalized_df) == ["male", "female", "other", None]


def test_clean_csv_end_to_end(spark, tmp_path):
    lines = [
        "ID,Body Fat (%),Sex,Seen,OK,Notes",
        '1,"1,0",M,1/2/2020,yes,',
        "2,2,missing,2/2/2020,no,",
    ]
    lines += [
        "3,3,Missing,13/2/2020,,x",
        "3,3,Missing,13/2/2020,,y",
        "4,NA,f,4/2/2020,Y,",
        "5,100,F,,N,",
    ]
    (tmp_path / "raw.csv").write_text("\n".join(lines))
    for _ in range(2):
        table = clean_csv(
            spark, str(tmp_path / "raw.csv"), str(tmp_path / "out"), keys=["id"]
        )
    assert table.rows.columns == ["line_no", "id", "body_fat_pct", "sex", "seen", "ok"]
    expected = [
        (1, "1", 1.0, "male", date(2020, 2, 1), True),
        (2, "2", 2.0, None, date(2020, 2, 2), False),
        (3, "3", 3.0, "missing", date(2020, 2, 13), None),
        (5, "4", 3.0, "female", date(2020, 2, 4), True),
        (6, "5", 4.5, "female", None, False),
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "out/clean.parquet")), expected)
    assert len(read_report(tmp_path / "out/clean.csv")) == 5
    audit_df = read_report(tmp_path / "out/audit.csv").set_index("stage")
    assert (
        audit_df.dropped_columns["sparse"],
        audit_df.rows_removed["deduplicated"],
    ) == ("notes", 1)
    assert list(audit_df.n_null_cells) == [8, 8, 9, 5, 4, 3, 3, 3]


def test_clean_table_parses_mixed_date_formats(frame):
    df = frame("line_no bigint, seen string", (1, "2020-01-02"), (2, "3 May 2021"))
    table = clean_table(df, rules=CleaningRules(mixed_dates=True))
    assert_same_rows(table.rows, [(1, date(2020, 1, 2)), (2, date(2021, 5, 3))])


def test_conflict_detection_handles_null_keys_duplicate_rows_and_concatenation_collisions(
    frame, at_any_size
):
    df = frame(
        "line long, id long, a string, b string",
        *[(1, None, "x", "NA"), (2, None, "x", "y"), (3, None, "x", None)],
        *[(4, 1, "a , b", "c"), (5, 1, "a", "b , c")],
        *[(6, 2, "x", None), (7, 2, None, "x")],
        *[(8, 3, "", "null"), (9, 3, None, "N/A")],
        *[(10, 4, "x", "y"), (10, 4, "x", "y"), (11, 4, "x ", "y")],
        *[(12, 5, ",", "x"), (13, 5, ",,", "x")],
        (14, 6, "x", "y"),
    )
    expected = [
        (1, None, 3, 2, "b"),
        (4, 1, 2, 2, "a,b"),
        (6, 2, 2, 2, "a,b"),
        (8, 3, 2, 1, ""),
    ]
    expected += [(10, 4, 3, 2, "a"), (12, 5, 2, 2, "a")]
    assert_same_rows(
        cleaning.find_duplicate_conflicts(df, ["id"], ["a", "b"], "line"), expected
    )
    assert_same_rows(
        cleaning.find_duplicate_conflicts(df.limit(0), ["id"], ["a", "b"], "line"), []
    )


def test_conflict_detection_does_not_shuffle_full_rows(spark, at_any_size):
    names = [f"c{n}" for n in range(20)]
    value_cols = [md5(concat("id", lit(name))).alias(name) for name in names]
    df = stash(
        spark.range(10_000).select(
            col("id").alias("line"), (col("id") % 9_990).alias("key"), *value_cols
        )
    )
    with shuffle_traffic(spark) as metrics:
        conflicts = cleaning.find_duplicate_conflicts(
            df, ["key"], names, "line"
        ).collect()
    assert_same_rows(
        conflicts, [(n, n, 2, 2, ",".join(sorted(names))) for n in range(10)]
    )
    assert metrics["written"] < 10_000 * len(names) * 32 / 4
