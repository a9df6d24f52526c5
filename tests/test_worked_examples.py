"""Tests for reports on small synthetic datasets with hand-calculated expected results."""

import json
import math
from datetime import date
from decimal import Decimal

import pytest

from tablewright.operators.reshape import create_literal_df
from tablewright.plans.complaints.analysis import compute_monthly_trend
from tablewright.plans.debt import agencies, cases, countries, progress
from tablewright.plans.debt.facts import store_component_facts
from tablewright.plans.debt.tables import PAID_STATUS, SCHEMAS, DebtTables
from tablewright.plans.survey import behavior, quality
from tablewright.sources.json_files import LAYOUTS, read_json
from tablewright.sources.tables import Warehouse
from tests.support import assert_same_rows, read_part_files

PAID, SUED, OPEN = 1, 2, 3
FEE, LOAN, PESO, EURO = 20, 21, 30, 31


def day(day_of_month):
    return date(2020, 1, day_of_month)


ROWS = {
    "catalogos": [
        (10, "paises", "Chile"),
        (11, "paises", "Perú"),
        (FEE, "tiposcomp", "Fee"),
        (LOAN, "tiposcomp", "Loan"),
        (PESO, "divisas", "Peso"),
        (EURO, "divisas", "Euro"),
    ],
    "zonas": [(1, 10), (2, 11)],
    "datosloc": [(1, "Ana", 1), (2, "Bo", 2), (3, "Cy", 2)],
    "empresas": [(1, "North"), (2, "South")],
    "estados": [
        (PAID, PAID_STATUS, "CERRADO"),
        (SUED, "Sued", "PROCESO JUDICIAL"),
        (OPEN, "Open", None),
    ],
    "procesos": [
        (1, 1, 2, 2, 1, day(2), day(1), True),
        (2, 1, 3, 2, 1, None, day(1), True),
        (3, 2, 1, 1, 2, None, day(1), False),
        (4, 2, 99, 1, 1, day(1), None, None),
    ],
    "componentes": [
        (1, 1, LOAN, PESO, Decimal("100"), day(5)),
        (2, 1, FEE, EURO, Decimal("0.5"), day(3)),
        (3, 2, LOAN, PESO, Decimal("40"), None),
        (4, 3, FEE, PESO, Decimal("7"), day(1)),
        (5, 3, LOAN, 99, None, day(1)),
    ],
    "bitacora": [
        (1, SUED, day(4)),
        (1, SUED, day(4)),
        (1, PAID, day(12)),
        (1, PAID, day(20)),
        (2, OPEN, day(2)),
        (2, SUED, day(31)),
        (3, PAID, day(5)),
        (4, SUED, day(1)),
        (4, PAID, day(21)),
    ],
}

EXPECTED = {
    countries.defaults_by_country: [(1, "Perú", 2, Decimal("140.5"))],
    countries.closing_delay_by_country: [(1, "Perú", 10.0), (2, "Chile", 4.0)],
    countries.top_components_by_country: [
        (1, "Chile", "Fee", 1),
        (2, "Chile", "Loan", 1),
        (3, "Perú", "Loan", 2),
    ],
    agencies.agency_closing_time: [(2, "South", 4.0, 1, 1), (1, "North", 15.0, 2, 2)],
    agencies.top_agencies_paid: [(1, "North", 2, 1), (2, "South", 1, 2)],
    agencies.top_agencies_unpaid: [(1, "North", 1, 1)],
    progress.agency_recovery_curves: [
        (1, 10, 3, 1, 1 / 3),
        (1, 20, 2, 1, 2 / 3),
        (2, 4, 1, 1, 1.0),
    ],
    progress.status_transitions: [
        (SUED, PAID, 2, 2, 1.0, 14.0, 14.0),
        (PAID, PAID, 1, 1, 1.0, 8.0, 8.0),
        (OPEN, SUED, 1, 1, 1.0, 29.0, 29.0),
    ],
    cases.case_ledger: [
        (1, "Ana", "Chile", "Bo", "Perú", "South", "North", Decimal("100.5"))
        + (["Fee, [.5, Euro], 03-01-2020", "Loan, [100., Peso], 05-01-2020"],),
        (
            2,
            "Ana",
            "Chile",
            "Cy",
            "Perú",
            "South",
            "North",
            Decimal("40"),
            ["Loan, [40., Peso], "],
        ),
        (
            3,
            "Bo",
            "Perú",
            "Ana",
            "Chile",
            "North",
            "South",
            Decimal("7"),
            ["Fee, [7., Peso], 01-01-2020"],
        ),
    ],
}


@pytest.fixture(scope="module")
def debt_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("debt")
    for name, rows in ROWS.items():
        create_literal_df(spark, rows, SCHEMAS[name]).coalesce(2).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_debt_reports(spark, debt_dir, as_if_large, query):
    assert_same_rows(query(spark, debt_dir), EXPECTED[query])


def test_component_facts_handle_overlapping_ids_across_lookup_tables(
    spark, frame, debt_dir
):
    lookup_schema = "id bigint, nombre_es string"
    source = DebtTables.in_folder(spark, debt_dir)
    lookup_rows = {"lands": (10, "Chile"), "kinds": (FEE, "Fee"), "coins": (FEE, "Yen")}
    lookup_dfs = {name: frame(lookup_schema, row) for name, row in lookup_rows.items()}
    name_tables = {"country": "lands", "type": "kinds", "currency": "coins"}
    tables = DebtTables(
        lambda name: lookup_dfs[name] if name in lookup_dfs else source.read(name),
        name_tables=name_tables,
    )
    facts_df = (
        store_component_facts(tables, Warehouse.scratch(spark, "facts"))
        .drop("monto", "fecha")
        .filter("id > 3")
    )
    expected = [
        (4, 3, None, "Chile", FEE, "Fee", PESO, None),
        (5, 3, None, "Chile", LOAN, None, 99, None),
    ]
    assert_same_rows(facts_df, expected)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_ledger_writes_multi_page_case_as_one_nine_field_record(
    spark, debt_dir, tmp_path, layout
):
    source = DebtTables.in_folder(spark, debt_dir)
    page_size = cases.PAGE_SIZE if layout == "compact" else 1
    extra_df = spark.range(10, page_size + 10).selectExpr(
        "id", "1L", f"{FEE}L", f"{PESO}L", "1.000000", "date(NULL)"
    )
    tables = DebtTables(
        lambda name: (
            source.read(name).union(extra_df)
            if name == "componentes"
            else source.read(name)
        )
    )
    cases.write_ledger(tables, str(tmp_path), layout, page_size)
    text = "".join(read_part_files(tmp_path / "ledger.json"))
    records = (
        list(map(json.loads, text.splitlines()))
        if layout == "lines"
        else json.loads(text)
    )
    assert [
        (len(record), record["total_amount"], len(record["components"]))
        for record in records
    ] == [
        (9, f"{100 + page_size}.500000", page_size + 2),
        (9, "40.000000", 1),
        (9, "7.000000", 1),
    ]
    assert read_json(
        spark, str(tmp_path / "ledger.json"), "case_id long", layout
    ).collect() == [(1,), (2,), (3,)]


def test_builds_behavior_cohort(frame):
    string_columns = (
        "surveyyr gender age sexever sexage sexnumpartnlife sexnumpartyear".split()
    )
    survey_df = frame(
        ", ".join(
            [
                "line_no bigint",
                "id bigint",
                *[f"{name} string" for name in string_columns],
            ]
        ),
        (1, 1, "a", "f", "30", " Yes", "16", "0", "-1"),
        (2, 1, "a", "f", "30", "yes", "25", "5", "5"),
        (3, 2, "a", "m", "40", "y", "20", "100", "2"),
        (4, 3, "a", "m", "19", "yes", "20", "1", "1"),
        (5, 4, "a", "m", "40", "no", "20", "1", "1"),
        (6, 5, "a", "m", "40", "yes", "20", "NA", None),
    )
    expected = [
        (1, "a", 1, "f", 30.0, True, 16.0, 1.0, None, math.log(2), None, -1.0),
        (3, "a", 2, "m", 40.0, True, 20.0, 99.0, 2.0, math.log(100), math.log(3), 1.0),
    ]
    assert_same_rows(behavior.build_cohort(survey_df), expected)


def test_computes_monthly_trend(frame):
    string_columns = "complaint_id product_name date_received consumer_disputed relief_amount".split()
    complaints_df = frame(
        ", ".join(["line_no bigint", *[f"{name} string" for name in string_columns]]),
        (1, "7", "Loan ", "1/31/2020", "Yes", "1,5"),
        (2, "7", "Card", "2/1/2020", "No", "900"),
        (3, None, "LOAN", "1/2/2020", "No", "2.5"),
        (4, "NA", "loan", "1/2/2020", None, "junk"),
        (5, "8", "loan", "31/1/2020", "No", "1"),
    )
    assert_same_rows(
        compute_monthly_trend(complaints_df), [(day(1), "loan", 3, 0.5, 2.0)]
    )


def test_finds_survey_duplicate_conflicts(spark, frame, tmp_path):
    survey_df = frame(
        "line_no bigint, surveyyr string, id bigint, age string, bmi string",
        (1, "a", 1, "30", "NA"),
        (2, "a", 1, "31", None),
        (3, "b", 1, "30", "20"),
        (4, "a", 2, "50", "25"),
        (5, "a", 2, "50", "25"),
    )
    survey_df.write.parquet(str(tmp_path / "health_survey.parquet"))
    conflicts_df = quality.survey_duplicate_conflicts(spark, str(tmp_path))
    assert_same_rows(conflicts_df, [(1, "a", 1, 2, 2, "age"), (4, "a", 2, 2, 1, "")])
