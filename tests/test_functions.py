"""Tests for column expressions and scalar helpers."""

import math
import random
from datetime import date
from decimal import Decimal, localcontext
from xml.etree import ElementTree

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tablewright.functions import cells, dates, numeric, text
from tablewright.functions.constants import map_values
from tablewright.functions.markup import xml_name, escape_xml_text
from tablewright.functions.names import (
    column,
    deduplicate_names,
    safe_name,
    standard_name,
)
from tablewright.functions.significance import two_sided_p_value
from tests.support import plain_number, values


@pytest.fixture
def check(frame):
    """Return a helper that asserts an expression maps each key of ``cases`` to its value."""

    def assert_cases(data_type, expression, cases):
        actual = values(frame(f"x {data_type}", *cases).select(expression(col("x"))))
        assert dict(zip(cases, actual)) == cases

    return assert_cases


@pytest.mark.parametrize(
    ("header", "standard", "safe"),
    [
        ("Body Fat (%)", "body_fat_pct", "body_fat"),
        ("Año/Mes", "año_mes", "año_mes"),
        ("???", "???", "col"),
        ("--", "", "col"),
        (" Account #:\n_id_ ", "account_num__id_", "account_id"),
        ("SleepHrsNight", "sleephrsnight", "sleephrsnight"),
    ],
)
def test_normalizes_column_names(header, standard, safe):
    assert (standard_name(header), safe_name(header)) == (standard, safe)


@given(st.lists(st.sampled_from(["a", "a_2", "a_3", "a_2_2", "b", ""])))
def test_duplicate_name_gets_lowest_unused_suffix(names):
    expected = []
    for name in names:
        candidates = [
            name,
            *(f"{name}_{suffix}" for suffix in range(2, len(names) + 2)),
        ]
        expected.append(
            next(candidate for candidate in candidates if candidate not in expected)
        )
    assert deduplicate_names(names) == expected


def test_name_deduplication_is_case_insensitive():
    assert deduplicate_names(["Loan", "loan"]) == ["Loan", "loan_2"]


def test_column_escapes_special_characters_in_name(frame):
    assert values(frame("x int", 1).toDF("a.b `c`").select(column("a.b `c`"))) == [1]


def test_missing_value_markers_require_exact_match(check):
    check(
        "string",
        cells.present,
        {"NA": None, "": None, None: None, "na": "na", " NA": " NA", ".": "."},
    )
    exploration_cases = {" NA": None, " . ": None, "\xa0": None, " x": " x"}
    check(
        "string",
        lambda x: cells.present(x, cells.EXPLORATION_MARKERS, trimmed=True),
        exploration_cases,
    )


def test_parses_numbers(check):
    valid_cases = {
        "7": 7.0,
        "-7.": -7.0,
        ".5": 0.5,
        "1e+05": 1e5,
        "\xa0 +3\t\n": 3.0,
        "1.7e308": 1.7e308,
        "1e-999": 0.0,
    }
    invalid_inputs = [
        "1,5",
        "7d",
        "inf",
        "NaN",
        "0x1F",
        ".",
        "",
        "1e999",
        "9" * 400,
        "٣",
        "1 2",
        "1e",
        None,
    ]
    check("string", cells.to_number, valid_cases | dict.fromkeys(invalid_inputs))
    decimal_comma_cases = {"1,234": 1.234, " -,5": -0.5, "1,2.3": None, "2.5": 2.5}
    check(
        "string", lambda x: cells.to_number(x, decimal_comma=True), decimal_comma_cases
    )


def test_number_parsing_matches_reference_on_random_strings(check):
    rng = random.Random(1)
    inputs = {
        "".join(rng.choices("0123456789+-.eE ,\n\xa0\x1fd", k=rng.randint(1, 6)))
        for _ in range(5000)
    }
    check("string", cells.to_number, {value: plain_number(value) for value in inputs})


def test_parses_booleans(check):
    cases = {
        "YES": True,
        "SÍ": True,
        "1": True,
        "n": False,
        "False": False,
        " yes": None,
        "2": None,
        None: None,
    }
    check("string", cells.to_boolean, cases)


def test_parses_dates_with_explicit_format(check):
    invalid_cases = dict.fromkeys(
        [
            "2019-13-01",
            "2019-02-29",
            "2020-03-14 00:00",
            "2020-03-14\n",
            "0000-01-01",
            "51624",
        ]
    )
    check(
        "string",
        lambda x: dates.to_date(x, "year-first"),
        {"2020-2-29": date(2020, 2, 29), **invalid_cases},
    )
    check(
        "string",
        lambda x: dates.to_date(x, "day-first"),
        {"03/4/2020": date(2020, 4, 3), "1/1/20": None},
    )
    check(
        "string",
        lambda x: dates.to_date(x, "month-first"),
        {"03/4/2020": date(2020, 3, 4), "14/3/2020": None},
    )


def test_parses_dates_with_inferred_format(check):
    variants = [
        "2020-03-04",
        "2020/3/4 10:30",
        "2020-03-04T23:59:59.5Z",
        "3.4.2020",
        "3-4-20",
        "20200304",
    ]
    variants += ["2020 mar 4"]
    variants += [
        "March 4th, 2020",
        "Wed, 4 Mar 2020 08:00:00 +0100",
        " 4 de marzo de 2020 ",
        "04-MAR-20",
    ]
    edge_cases = {
        "14/3/99": date(1999, 3, 14),
        "pending": None,
        "00/00/0000": None,
        "30 feb 2020": None,
        "43831": None,
    }
    check(
        "string",
        dates.guess_date,
        dict.fromkeys(variants, date(2020, 3, 4)) | edge_cases | {None: None},
    )


def test_format_amount_strips_insignificant_zeros_and_keeps_decimal_point(check):
    cases = {
        "40": "40.",
        "3.25": "3.25",
        "-0.5": "-.5",
        "0": "0.",
        "100.10": "100.1",
        "0.000001": ".000001",
    }
    check(
        "decimal(20,6)",
        lambda x: text.format_amount(x, 6),
        {Decimal(raw): output for raw, output in cases.items()},
    )
    rounding_cases = {
        Decimal("0.125"): ".13",
        Decimal("-0.125"): "-.13",
        Decimal("-0.004"): "0.",
        None: None,
    }
    check("decimal(20,6)", lambda x: text.format_amount(x, 2), rounding_cases)


def test_text_helpers(check):
    check("string", text.clean_text, {"\t Ñu\xa0\n": "ñu", None: None})
    check(
        "string",
        lambda x: text.format_text("[%s] 100%", x),
        {"a": "[a] 100%", None: "[] 100%"},
    )
    check(
        "string", lambda x: text.indicator(x, "male"), {"MALE": 1, "male ": 0, None: 0}
    )
    check(
        "string",
        lambda x: map_values(x, {"a": "b"}, "other"),
        {"a": "b", "c": "other", None: "other"},
    )
    check("date", text.format_day, {date(2020, 3, 4): "04-03-2020"})


def test_numeric_functions_propagate_nulls(check):
    check(
        "double",
        lambda x: numeric.clip(x, 1, 2),
        {0.0: 1.0, 1.5: 1.5, 3.0: 2.0, None: None},
    )
    check("double", lambda x: numeric.deficit(x, 7), {5.0: 2.0, 8.0: 0.0, None: None})
    check("double", lambda x: numeric.excess(x, 9), {10.0: 1.0, 8.0: 0.0, None: None})
    check(
        "double",
        lambda x: numeric.null_outside_range(x, 0, 24, "right"),
        {0.0: None, 24.0: 24.0, 25.0: None},
    )
    check("double", lambda x: numeric.null_when(x, x > lit(None)), {20.0: 20.0})


def test_binning(check):
    labels = ["a", "b", "c", "d"]
    expected_codes = {5.0: 1, 7.0: 2, 9.0: 3, 9.5: 4, None: None}
    edges = [-math.inf, 5, 7, 9, math.inf]
    check(
        "double",
        lambda x: numeric.level_code(numeric.bin_by_edges(x, edges, labels), labels),
        expected_codes,
    )
    left_closed_cases = {10.0: "[10, 60)", 60.0: "[60, 80)", 80.0: None, 9.0: None}
    check(
        "double",
        lambda x: numeric.bin_by_edges(x, [10, 60, 80], right=False),
        left_closed_cases,
    )
    equal_width_cases = {0.0: "a", 3.0: "a", 6.0: "b", 9.0: "c", 10.0: None}
    check(
        "double",
        lambda x: numeric.bin_equal_width(x, 0.0, 9.0, labels[:3]),
        equal_width_cases,
    )
    check(
        "double", lambda x: numeric.bin_equal_width(x, 4.0, 4.0, labels[:3]), {4.0: "b"}
    )


@pytest.mark.parametrize("r", [1e-6, 0.1, -0.5, 0.9, 0.999999])
def test_p_values_match_closed_forms(r):
    assert two_sided_p_value(r, 3) == pytest.approx(
        2 / math.pi * math.acos(abs(r)), rel=1e-9
    )
    assert two_sided_p_value(r, 4) == pytest.approx(1 - abs(r), rel=1e-9)


@pytest.mark.parametrize("n", [12, 500, 4486])
@pytest.mark.parametrize("r", ["0.004", "0.026", "0.05", "0.15"])
def test_p_values_match_finite_series_for_even_sample_sizes(r, n):
    with localcontext(prec=80):
        term = total = Decimal(r)
        for k in range(1, (n - 2) // 2):
            term *= (1 - Decimal(r) ** 2) * (2 * k - 1) / (2 * k)
            total += term
        assert two_sided_p_value(float(r), n) == pytest.approx(
            float(1 - total), rel=1e-9, abs=0
        )


def test_p_values_for_extreme_inputs():
    assert (
        two_sided_p_value(1.0, 10),
        two_sided_p_value(0.0, 10),
        two_sided_p_value(0.9, 10_000),
    ) == (0.0, 1.0, 0.0)
    assert two_sided_p_value(0.002, 2_000_001) == pytest.approx(
        two_sided_p_value(0.002, 2_000_002), rel=1e-5
    )
    assert two_sided_p_value(1.959964e-6, 10**12) == pytest.approx(0.05, rel=1e-6)


@given(
    st.text(),
    st.text(
        st.characters(
            exclude_categories=["Cs", "Cc", "Cn"], include_characters="\r\n\t"
        )
    ),
)
def test_xml_text_round_trips_for_any_key(key, content):
    tag = xml_name(key)
    assert (
        ElementTree.fromstring(f"<{tag}>{escape_xml_text(content)}</{tag}>").text or ""
    ) == content


def test_xml_name_escapes_only_invalid_names():
    assert list(map(xml_name, ["año", "имя", "a b", "1st", ""])) == [
        "año",
        "имя",
        "a_x0020_b",
        "_x0031_st",
        "_",
    ]
