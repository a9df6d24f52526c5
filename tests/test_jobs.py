"""End-to-end tests that run the CLI jobs and check their output files and tables."""

import json
import shutil
from pathlib import Path
from xml.etree import ElementTree

import numpy as np
import pandas as pd
import pytest

from tablewright.cli import main
from tablewright.operators.columns import MissingColumnsError
from tablewright.plans.complaints.analysis import hand_typed_dates
from tablewright.plans.complaints.incremental import IncrementalStarSchema
from tablewright.plans.debt import agencies, cases, sql
from tablewright.plans.debt.tables import SCHEMAS, DebtTables
from tablewright.plans.survey import diabetes
from tablewright.plans.survey import sql as survey_sql
from tablewright.plans.survey.figures import study_figures
from tablewright.streaming.books import get_conversion_status
from tablewright.streaming.complaints import get_counts_table
from tablewright.workspace import settings, stash
from tests.support import (
    assert_same_rows,
    assert_same_table,
    read_part_files,
    read_report,
    run_duckdb_query,
)


@pytest.fixture
def run(spark, tmp_path):
    """Run a job and return its output directory, which is named after the job."""

    def run_job(job, source, *options):
        assert main([job, str(source), str(tmp_path / job), *options]) == 0
        return tmp_path / job

    return run_job


@pytest.fixture
def survey_csv(data_dir, tmp_path):
    """Write the survey as a single CSV in its published format: capitalized headers and no line numbers."""
    survey_pdf = (
        pd.read_parquet(f"{data_dir}/health_survey.parquet")
        .sort_values("line_no")
        .drop(columns="line_no")
    )
    survey_pdf.rename(columns=str.title).to_csv(tmp_path / "survey.csv", index=False)
    return tmp_path / "survey.csv"


def _count_report_rows(folder):
    return {path.stem: len(read_report(path)) for path in folder.glob("*.csv")}


def test_missing_input_fails_without_writing_output(spark, tmp_path, capsys):
    for job in ("clean", "sleep-cohort", "convert-books"):
        assert main([job, str(tmp_path / "absent"), str(tmp_path / "out")]) == 1
        assert "absent" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_exploration_tables(run, survey_csv):
    output = run("explore", survey_csv)
    row_counts = _count_report_rows(output)
    assert (
        row_counts.items()
        >= {
            "summary": 74,
            "dictionary": 74,
            "dispersion": 6,
            "top_correlations": 15,
        }.items()
    )
    assert (
        min(
            row_counts[name]
            for name in ("top_values", "histograms", "boxes", "correlation_matrix")
        )
        > 20
    )
    assert list(read_report(output / "shape.csv").iloc[0, :2]) == [400, 74]


def test_figure_tables_from_arbitrary_csv(run, tmp_path):
    (tmp_path / "in.csv").write_text(
        "id,kind,body.fat,pulse rate\n1,a,1,60\n2,a,2,70\n3,b,4,80\n4,,4,80\n"
    )
    row_counts = _count_report_rows(
        run("figures", tmp_path / "in.csv", "--by", "kind", "--bins", "3")
    )
    assert row_counts == {
        "histograms": 6,
        "densities": 400,
        "boxes": 4,
        "correlation_matrix": 2,
        "scatter_pulse_rate": 3,
    }


def test_behavior_study_pipeline(run, survey_csv):
    cohort_dir = run("behavior-cohort", survey_csv)
    assert list(read_report(cohort_dir / "constant_columns.csv").column_name) == [
        "sexever"
    ]
    assert _count_report_rows(cohort_dir)["correlation_tests"] == 2
    analysis_dir = run("behavior-models", cohort_dir / "cohort.csv")
    assert sorted(read_report(analysis_dir / "model_scores.csv").dropna().model) == [
        "linear",
        "tree",
    ]
    assert read_report(analysis_dir / "correlation_matrix.csv").shape == (4, 5)
    assert all(
        _count_report_rows(analysis_dir)[name]
        for name in ("histograms", "boxes_by_gender", "boxes_by_age")
    )


def test_sleep_study_pipeline(run, survey_csv):
    cohort_dir = run("sleep-cohort", survey_csv)
    cohort_csv = cohort_dir / "cohort.csv"
    cohort_size = _count_report_rows(cohort_dir)["cohort"]
    report = (cohort_dir / "report.txt").read_text(encoding="utf-8")
    assert (
        "Rows read: 400\n" in report
        and f"Rows in the cohort: {cohort_size}\n" in report
        and "Spearman ρ: " in report
    )
    assert _count_report_rows(run("sleep-features", cohort_csv)) == {
        "features": cohort_size
    }
    row_counts = _count_report_rows(run("sleep-model", cohort_csv))
    assert (
        row_counts.items()
        >= {"histogram": 24, "correlation_tests": 3, "model_scores": 1}.items()
    )
    assert (
        0 < row_counts["actual_against_predicted"] < cohort_size / 2
        and row_counts["actual_range"] == 1
    )
    assert (
        _count_report_rows(run("sleep-burden", cohort_csv)).items()
        >= {"confusion_matrix": 4, "class_scores": 5}.items()
    )
    assert _count_report_rows(run("sleep-segments", cohort_csv))["segments"] == 4


def test_sleep_cohort_requires_only_two_measure_columns(run, tmp_path):
    (tmp_path / "few.csv").write_text(
        "SleepHrsNight,DaysMentHlthBad\n7,1\n7,1\n0,1\n7,31\n"
    )
    cohort = read_report(run("sleep-cohort", tmp_path / "few.csv") / "cohort.csv")
    assert sorted(cohort.line_no) == [1, 2] and list(cohort.sleephrsnight_z) == [7, 7]


def test_diabetes_study_pipeline(run, survey_csv):
    features_dir = run("diabetes-features", survey_csv)
    assert len(pd.read_parquet(features_dir / "scaling.parquet")) == 7
    row_counts = _count_report_rows(
        run("diabetes-model", features_dir / "features.csv", "--balance")
    )
    assert (
        row_counts.items()
        >= {
            "correlation_matrix": 7,
            "histograms": 7 * 2 * 30,
            "confusion_matrix": 4,
        }.items()
    )
    model_dir = run("train-screening", survey_csv)
    scores = read_report(
        run("score-screening", survey_csv, "--model", str(model_dir)) / "scores.csv"
    )
    assert len(scores) > 300 and scores.probability.between(0, 1).all()


def test_write_view_keeps_blank_gender_as_empty_string(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        ",".join(diabetes.INPUT_COLUMNS) + "\nyes, ,0,20,1,100,7,5,no\n"
    )
    (row,) = diabetes.write_view(
        spark, str(tmp_path / "in.csv"), str(tmp_path / "out")
    ).collect()
    assert (row.gender, row.age_z, row.bmi_ageratio_z, row.alcohol_cat) == (
        "",
        None,
        None,
        "medio",
    )


def test_country_reports(run, rough_dir):
    run("country-reports", rough_dir)
    output = run("country-reports", rough_dir)
    defaults = json.loads(
        (output / "defaults_by_country.json").read_text(encoding="utf-8")
    )
    expected = sorted(run_duckdb_query(sql.DEFAULTS_BY_COUNTRY, rough_dir)[1])
    assert [tuple(record.values()) for record in defaults] == [
        (country, n, None if total is None else str(total))
        for _, country, n, total in expected
    ]
    root = ElementTree.parse(output / "top_components_by_country.xml").getroot()
    actual = [
        (p.get("nombre"), c.get("nombre"), int(c.get("frecuencia")))
        for p in root.iter("pais")
        for c in p
    ]
    expected = sorted(run_duckdb_query(sql.TOP_COMPONENTS_BY_COUNTRY, rough_dir)[1])
    assert root.tag == "componentes_por_pais"
    assert actual == [
        (country, component_type or "", n) for _, country, component_type, n in expected
    ]


def test_agency_report(run, rough_dir):
    output = run("agency-report", rough_dir)
    entries = sorted(run_duckdb_query(sql.AGENCY_REPORT, rough_dir)[1])
    sections = [
        "\n".join(
            [
                heading,
                *(entry for section, _, entry in entries if section == section_no),
            ]
        )
        for section_no, heading in enumerate(agencies.HEADINGS, 1)
    ]
    assert (output / "agency_report.txt").read_bytes().decode() == "\n\n".join(
        sections
    ) + "\n"
    json_report = json.loads(
        (output / "agency_report.json").read_text(encoding="utf-8")
    )
    top_paid = sorted(
        run_duckdb_query(sql.TOP_AGENCIES_PAID, rough_dir)[1], key=lambda row: row[-1]
    )
    assert list(json_report) == ["closing_time", "top_paid", "top_unpaid"]
    assert [tuple(record.values()) for record in json_report["top_paid"]] == [
        row[:-1] for row in top_paid
    ]


def test_empty_report_sections_show_placeholder(frame, tmp_path):
    entries = agencies.write_agency_report(
        DebtTables(lambda name: frame(SCHEMAS[name])), str(tmp_path)
    )
    assert_same_rows(entries, [(section, 1, "(sin datos)") for section in (1, 2, 3)])
    assert list(json.loads((tmp_path / "agency_report.json").read_text()).values()) == [
        [],
        [],
        [],
    ]


def test_ledger_is_sorted_by_case_id(spark, run, rough_dir):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        parts = read_part_files(
            run("case-ledger", rough_dir, "--layout", "indented") / "ledger.json"
        )
    actual = [
        (record["case_id"], record["components"])
        for part in parts
        for record in json.loads(part)
    ]
    assert len(parts) > 1 and actual == sorted(
        (row[0], row[-1]) for row in run_duckdb_query(sql.CASE_LEDGER, rough_dir)[1]
    )


def test_merged_pages_match_full_ledger(spark, rough_dir):
    pages_df = stash(
        cases.build_ledger_pages(DebtTables.in_folder(spark, rough_dir), page_size=3)
    )
    assert pages_df.selectExpr("max(size(components))").collect() == [(3,)]
    assert_same_table(
        cases.merge_ledger_pages(pages_df).toArrow(),
        run_duckdb_query(sql.CASE_LEDGER, rough_dir),
    )


def test_load_complaints_generates_ids_when_column_is_missing(spark, run, tmp_path):
    (tmp_path / "in.csv").write_text(
        'Product,Submitted via,Note\nb,web,"two\nlines"\na,NA,\nb,web,\n'
    )
    for _ in range(2):
        run("load-complaints", tmp_path / "in.csv", "--schema", "keyless")
    assert_same_rows(
        spark.table("keyless.fact_complaint"),
        [(1, "1", 1, 1), (2, "2", 2, None), (3, "3", 1, 1)],
    )
    assert_same_rows(spark.table("keyless.dim_product"), [(1, "b"), (2, "a")])
    assert_same_rows(spark.table("keyless.dim_channel"), [(1, "web")])
    assert_same_rows(
        spark.table("keyless.agg_complaints_by_product_channel"),
        [(1, "b", 1, "web", 2)],
    )
    assert spark.table("keyless.stg_consumer_complaints").columns == [
        "line_no",
        "product",
        "submitted_via",
        "note",
    ]


def test_streaming_and_merge_jobs_run_from_cli(spark, run, data_dir, tmp_path):
    landing_dir = tmp_path / "inbox"
    log_dir = tmp_path / "log"
    for folder, text in {
        landing_dir: "product_name,submitted_via\na,web\n",
        log_dir: "proceso,estado,fecha\n",
    }.items():
        folder.mkdir()
        (folder / "1.csv").write_text(text)
    output = run(
        "stream-complaints",
        landing_dir,
        "--format=csv",
        "--columns=product_name string, submitted_via string",
    )
    assert_same_rows(get_counts_table(spark, str(output)).read(), [("a", "web", 1)])
    assert (
        run("stream-cases", log_dir, "--format=csv", "--tables", data_dir) / "cases"
    ).is_dir()

    for batch_id, records in enumerate(["8,b,web,\n7,b,web,\n", "7,a,web,\n"]):
        (tmp_path / "in.csv").write_text(
            "Complaint ID,Product,Submitted via,Date received\n" + records
        )
        output = run("merge-complaints", tmp_path / "in.csv", "--number", str(batch_id))
    fact_df = IncrementalStarSchema(spark, str(output)).fact.read()
    assert_same_rows(fact_df.select("complaint_id", "product_id"), [("8", 1), ("7", 2)])


def test_catalog_files_are_converted_as_they_arrive(spark, run, tmp_path):
    (tmp_path / "inbox").mkdir()
    # Synthetic catalogs, one of them deliberately truncated.
    for name, body in {"a.xml": "<book/>", "b.xml": "<book"}.items():
        (tmp_path / "inbox" / name).write_text(body)
        output = run("stream-books", tmp_path / "inbox")
    status_df = get_conversion_status(spark, str(output), id_type="string")
    assert_same_rows(
        status_df.drop("file_id"), [("converted", 1, 1), ("rejected", 0, 0)]
    )


def test_missing_dimension_columns_fail_without_writing_output(spark, tmp_path, capsys):
    (tmp_path / "in.csv").write_text("Issue\nx\n")
    assert (
        main(
            [
                "load-complaints",
                str(tmp_path / "in.csv"),
                str(tmp_path / "out"),
                "--schema",
                "unloaded",
            ]
        )
        == 1
    )
    assert "product or product_name, submitted_via" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_detects_document_encoding(run, tmp_path):
    catalog = '<?xml version="1.0" encoding="ISO-8859-1"?><book id="1"><title>Ñu</title></book>'
    (tmp_path / "a.xml").write_bytes(catalog.encode("latin-1"))
    (tmp_path / "a.json").write_bytes('[{"name": "Ñu"}]'.encode("utf-8-sig"))
    assert list(
        read_report(run("convert-books", tmp_path / "a.xml") / "books.csv")["Título"]
    ) == ["Ñu"]
    assert list(
        read_report(run("convert-users", tmp_path / "a.json") / "users.csv")["name"]
    ) == ["Ñu"]


def test_study_figures_match_reference_cohorts(spark, rough_dir):
    actual = (
        study_figures(spark, rough_dir)
        .toPandas()
        .sort_values("point_no")
        .set_index("figure")
    )
    figures_by_query = {
        survey_sql.BEHAVIOR_COHORT: [
            ("sexage", "sexnumpartnlife", "gender"),
            ("sexage", "sexnumpartyear", "gender"),
        ],
        survey_sql.SLEEP_COHORT: [("sleephrsnight", "daysmenthlthbad", "gender")],
        survey_sql.DIABETES_FEATURES: [("age_z", "physactivedays_z", "diabetes")],
    }
    for query, figures in figures_by_query.items():
        columns, rows = run_duckdb_query(query, rough_dir)
        cohort = pd.DataFrame(rows, columns=columns)
        for x, y, group_col in figures:
            points = cohort.groupby([group_col, x, y]).size().reset_index()
            points.insert(1, "point_no", points.groupby(group_col).cumcount() + 1)
            points[group_col] = points[group_col].map(
                lambda group: group if isinstance(group, str) else json.dumps(group)
            )
            assert_same_rows(
                actual.loc[f"{x}_vs_{y}"].itertuples(index=False),
                points.itertuples(index=False),
            )
        for variable in actual.index.unique().intersection(columns):
            samples = cohort[variable].dropna().to_numpy()
            curve = actual.loc[variable]
            grid = np.linspace(samples.min(), samples.max(), 200)
            bandwidth = samples.std(ddof=1) * len(samples) ** -0.2
            density = (
                np.exp(-(((grid[:, None] - samples) / bandwidth) ** 2) / 2).mean(axis=1)
                / bandwidth
                / np.sqrt(2 * np.pi)
            )
            assert np.allclose([curve.x, curve.y], [grid, density]) and set(
                curve.n
            ) == {len(samples)}
    assert actual.index.nunique() == 8


def test_cleaning_rules_are_configurable_from_cli(run, tmp_path):
    (tmp_path / "in.csv").write_text(
        'day,note\n2020-03-14,-\n"March 15, 2020",-\n16.3.2020,-\n17-Mar-20,x\n'
    )
    output = run(
        "clean",
        tmp_path / "in.csv",
        "--mixed-dates",
        "--null-token=-",
        "--max-null-share",
        "0.8",
    )
    cleaned = read_report(output / "clean.csv").sort_values("line_no")
    assert (
        list(cleaned.day) == [f"2020-03-{day}" for day in range(14, 18)]
        and cleaned.note.count() == 1
    )


def test_most_free_text_dates_parse_and_match_pandas(spark, data_dir):
    dates_pdf = (
        hand_typed_dates(spark, data_dir)
        .where("column_name = 'date_incident' AND text IS NOT NULL")
        .toPandas()
    )
    assert dates_pdf.date.count() > 0.85 * len(dates_pdf)
    for row in dates_pdf.dropna(subset="date").itertuples():
        if (
            any(letter in row.text for letter in "JFMASOND")
            and str(row.date.year) in row.text
        ):
            assert pd.Timestamp(row.text.strip()).date() == row.date
