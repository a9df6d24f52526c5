"""Tests for distribution drift between survey cycles. All surveys and codebooks are synthetic."""

import numpy as np
import pytest

from tablewright.cli import main
from tablewright.operators.drift import compare_groups
from tests.support import assert_same_rows, read_report


def test_distances_match_reference_on_high_cardinality_data(frame, at_any_size):
    rng = np.random.default_rng(1)
    samples = {
        "a": rng.normal(size=900).round(2),
        "b": rng.normal(0.3, 2, 700),
        "c": np.array([9.0]),
    }
    labels = {
        cycle: rng.choice([*"xyzX ", cycle], len(sample))
        for cycle, sample in samples.items()
    }
    rows = [
        (cycle, str(x), f"{label}!")
        for cycle in samples
        for x, label in zip(samples[cycle], labels[cycle])
    ]
    expected = []
    for cycle, sample in samples.items():
        ks_statistic = max(
            abs(np.mean(sample <= x) - np.mean(samples["a"] <= x))
            for x in [*sample, *samples["a"]]
        )
        freq_diffs = [
            abs(np.mean(labels[cycle] == label) - np.mean(labels["a"] == label))
            for label in "xyzX abc"
        ]
        expected.append((cycle, "x", "numeric", len(sample), 0, float(ks_statistic)))
        expected.append(
            (cycle, "word", "categorical", len(sample), 0, float(sum(freq_diffs) / 2))
        )
    survey_df = frame("cycle string, x string, word string", *rows)
    assert_same_rows(compare_groups(survey_df, ["x", "word"], "cycle"), expected)


def test_column_types_are_inferred_globally_and_equal_distributions_have_zero_distance(
    frame,
):
    cycle1_rows = [
        ("1", "1,5", "1", None),
        ("1", " 2", "2", " . "),
        ("1", "2", "2", "NA"),
    ]
    cycle2_rows = [
        ("2", "1.50", "1", "7"),
        ("2", "2e0", "2", "7"),
        ("2", "2", "2", "7"),
    ] * 3
    extra_rows = [(cycle, "word", "word", None) for cycle in (None, None, "2")] + [
        (None, None, "w", None)
    ]
    df = frame(
        "cycle string, fifth string, more string, late string",
        *cycle1_rows,
        *cycle2_rows,
        *extra_rows,
    )
    actual = {
        row[:2]: row[2:]
        for row in compare_groups(df, df.columns[1:], "cycle").collect()
    }
    assert actual["2", "fifth"] == ("numeric", 10, 1, 0.0) and actual["1", "more"] == (
        "categorical",
        3,
        0,
        0.0,
    )
    assert actual["2", "more"] == ("categorical", 10, 0, pytest.approx(0.1))
    assert (actual["1", "late"], actual["2", "late"]) == (
        ("numeric", 3, 3, None),
        ("numeric", 10, 1, None),
    )
    assert (
        len(actual) == 6
        and compare_groups(df.limit(0), ["late"], "cycle").collect() == []
    )


def test_report_uses_codebook_descriptions(spark, tmp_path, capsys):
    (tmp_path / "survey.csv").write_bytes(
        "SurveyYr,ID,Age,Town\r1,1,20,Añón\r2,2,30,Añón\rNA,3,,x\r".encode("latin-1")
    )
    (tmp_path / "book.csv").write_bytes(
        'name,text\nAge,Other case\nage,\nage,"Years, ½ up"\nage,Later\n'.encode()
    )
    args = [
        "compare-cycles",
        f"{tmp_path}/survey.csv",
        f"{tmp_path}/out",
        "--encoding",
        "latin-1",
        "--codebook",
    ]
    assert (
        main([*args, str(tmp_path / "absent.csv")]) == 1
        and "absent.csv" in capsys.readouterr().err
    )
    assert [main([*args, str(tmp_path / "book.csv")]) for _ in range(2)] == [0, 0]
    report = read_report(tmp_path / "out" / "cycles.csv")[
        ["column_name", "surveyyr", "description", "distance"]
    ]
    assert report.values.tolist() == [
        ["age", 1, "Years, ½ up", 0],
        ["age", 2, "Years, ½ up", 1],
        ["town", 1, "See the codebook", 0],
        ["town", 2, "See the codebook", 0],
    ]
