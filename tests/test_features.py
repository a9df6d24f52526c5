"""Tests for feature scaling, categorical encoding, sampling and evaluation metrics."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import col, collect_list, sort_array

from tablewright.operators import encoding, metrics, sampling
from tablewright.operators.scaling import Scaler
from tablewright.plans.survey.diabetes import oversample_classes
from tablewright.plans.survey.evaluation import holdout_split
from tablewright.plans.survey.exploration import survey_sample
from tablewright.plans.survey.source import read_survey_table
from tests.support import assert_same_rows, plain_flag, read_raw_table, values


def test_scaler_uses_saved_statistics(spark, frame, tmp_path):
    df = frame(
        "x int, flat int, empty double", (1, 5, None), (3, 5, None), (None, 5, None)
    )
    Scaler.fit(df, df.columns).save(spark, str(tmp_path / "scaling"))
    scaler = Scaler.load(spark, str(tmp_path / "scaling"))

    def scale_column(name):
        standardized = scaler.standardize(name)
        return df.select(
            scaler.zscore(name),
            standardized,
            scaler.minmax(name),
            scaler.restore(name, standardized),
        )

    assert_same_rows(
        scale_column("x"),
        [(-1.0, -(0.5**0.5), 0.0, 1.0), (1.0, 0.5**0.5, 1.0, 3.0), (None,) * 4],
    )
    assert_same_rows(scale_column("flat"), [(5.0, None, 5.0, None)] * 3)
    assert_same_rows(scale_column("empty"), [(None,) * 4] * 3)


def test_ordinal_encoding_orders_by_code_point(frame, at_any_size):
    encoded_df = encoding.ordinal_encode(
        frame("x string", "b", "B", None, "b", "😀", "ｚ"), "x", "code"
    )
    assert_same_rows(
        encoded_df, [("B", 1), ("b", 2), ("b", 2), ("ｚ", 3), ("😀", 4), (None, None)]
    )


def test_one_hot_encoding_adds_one_indicator_per_level(frame):
    df = frame("x string", "a.b", "A.b", None)
    encoded_df, indicator_columns = encoding.one_hot_encode(df, {"x": ["A.b", "a.b"]})
    assert indicator_columns == {"x": ["x_A.b", "x_a.b_2"]}
    assert_same_rows(
        encoded_df, [("a.b", False, True), ("A.b", True, False), (None, False, False)]
    )


def test_ordinal_codes_and_indicator_flags_support_high_cardinality(spark):
    df = spark.range(10_001).selectExpr("format_string('%05d', id) AS x")
    encoded_df = encoding.ordinal_encode(
        df, "x", "code", encoding.find_levels(df, ["x"])
    ).where("x = '09999'")
    assert encoded_df.select(
        "code", encoding.indicator_flags(col("code"), 10_001)
    ).first() == (10_000, "0" * 9_999 + "10")


def test_write_one_hot_writes_column_blocks_that_join_on_key(spark, frame, tmp_path):
    df = frame("line int, x string", (1, "a"), (2, "A"), (3, "b.c"), (4, None))
    paths = encoding.write_one_hot(
        df, encoding.find_levels(df, ["x"]), "line", str(tmp_path), block_size=2
    )
    first_df, second_df = map(spark.read.parquet, paths)
    assert (first_df.columns, second_df.columns) == (
        ["line", "x", "x_1_A", "x_2_a"],
        ["line", "x_3_b.c"],
    )
    expected = [(line, x, x == "A", x == "a", x == "b.c") for line, x in df.collect()]
    assert_same_rows(first_df.join(second_df, "line"), expected)


def test_high_cardinality_one_hot_scans_once_and_rerun_removes_stale_blocks(
    spark, tmp_path
):
    category_exprs = (
        "nullif(format_string('%05d', id), '10001') AS x",
        "string(id % 2) AS y",
    )
    df = spark.range(0, 10_002, 1, 3).selectExpr("id", *category_exprs)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    levels_df = encoding.find_levels(df, ["x", "y"])
    paths = encoding.write_one_hot(
        df.mapInArrow(count_rows, df.schema), levels_df, "id", str(tmp_path)
    )
    assert len(paths) == 21 and rows_read.value == 10_002
    ids_by_indicator = {}
    for block in map(pq.read_table, paths):
        indicator_columns = [
            name for name in block.column_names if name not in df.columns
        ]
        assert len(block) == 10_002
        ids_by_indicator |= {
            name: sorted(block["id"].filter(block[name]).to_pylist())
            for name in indicator_columns
        }
    ids_by_parity = {f"y_{n + 1}_{n}": list(range(n, 10_002, 2)) for n in range(2)}
    assert (
        ids_by_indicator
        == {f"x_{n + 1}_{n:05}": [n] for n in range(10_001)} | ids_by_parity
    )

    encoding.write_one_hot(
        df, levels_df.where("column_name = 'y'"), "id", str(tmp_path)
    )
    assert [Path(path).exists() for path in paths[:2]] == [True, False]


def test_oversampling_supports_many_classes(spark):
    df = spark.range(3_002).selectExpr("id", "least(id, 2999) AS label")
    slots_df = (
        sampling.oversample(df, "label", "id")
        .groupBy("label")
        .agg(sort_array(collect_list("slot")))
    )
    assert values(slots_df) == [[1, 2, 3]] * 3_000


def test_surrogate_keys_follow_first_occurrence_and_remain_stable(frame, at_any_size):
    initial_df = frame("line int, x string", (4, "b"), (2, "a"), (3, None), (1, "b"))
    dim_df = encoding.build_dimensions(initial_df, ["x"], "line")
    assert_same_rows(dim_df, [("x", 1, "b"), ("x", 2, "a")])
    incoming_df = frame("line int, x string", (5, "a"), (6, "c"), (7, None))
    assert_same_rows(
        encoding.build_dimensions(incoming_df, ["x"], "line", dim_df), [("x", 3, "c")]
    )
    assert_same_rows(
        encoding.lookup_surrogate_keys(incoming_df, dim_df, {"x": "x_id"}),
        [(5, 2), (6, None), (7, None)],
    )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(1000)
    sampled_rows = sampling.sample_rows(df, 5, "id").collect()
    assert sampled_rows == sampling.sample_rows(df.repartition(7), 5, "id").collect()
    assert sampled_rows != sampling.sample_rows(df, 5, "id", seed=1).collect()
    assert values(sampling.sample_rows(spark.range(3), 5, "id")) == [1, 2, 3]


def test_survey_sample_returns_five_source_rows(spark, rough_dir):
    sample_df = survey_sample(spark, rough_dir)
    rows = set(sample_df.drop("draw_no").collect())
    assert len(rows) == 5 and rows < set(
        read_survey_table(spark, rough_dir).select(sample_df.columns[1:]).collect()
    )


def test_holdout_split_groups_by_respondent_and_matches_test_fraction(
    spark, larger_data_dir
):
    flags = (
        holdout_split(spark, larger_data_dir)
        .toPandas()
        .drop(columns="line_no")
        .drop_duplicates()
    )
    assert flags.id.is_unique
    for percent in (20, 25, 30):
        fraction, n = percent / 100, len(flags)
        assert (
            abs(flags[f"test_{percent}"].sum() - n * fraction)
            <= 4 * (n * fraction * (1 - fraction)) ** 0.5 + 1
        )


def test_null_key_gets_non_null_holdout_flag(frame):
    assert values(
        frame("k int", None).select(sampling.is_held_out("k", 0.5).isNull())
    ) == [False]


def test_oversampling_is_uniform_and_deterministic(spark, at_any_size):
    df = spark.range(3006).selectExpr(
        "id", "CASE WHEN id < 5 THEN 'rare' WHEN id > 5 THEN 'common' END AS label"
    )
    balanced_rows = sorted(sampling.oversample(df, "label", "id").collect())
    assert balanced_rows == sorted(
        sampling.oversample(df.repartition(3), "label", "id").collect()
    )
    resample_counts = Counter(row.id for row in balanced_rows if row.is_redraw)
    assert (
        sorted(resample_counts) == [0, 1, 2, 3, 4] and resample_counts.total() == 2995
    )
    assert all(500 < count < 700 for count in resample_counts.values())


def test_oversampling_balances_diabetes_classes(spark, rough_dir):
    labels = (
        read_raw_table(rough_dir, "health_survey").diabetes.map(plain_flag).dropna()
    )
    balanced_pdf = oversample_classes(spark, rough_dir).toPandas().sort_values("slot")
    assert set(balanced_pdf.diabetes) == {False, True}
    for label, class_pdf in balanced_pdf.groupby("diabetes"):
        source_lines = sorted(labels.index[labels == label])
        assert list(class_pdf.slot) == list(range(1, labels.value_counts().max() + 1))
        assert list(class_pdf.is_redraw) == list(class_pdf.slot > len(source_lines))
        assert (
            sorted(class_pdf.line_no[~class_pdf.is_redraw])
            == source_lines
            == sorted(set(class_pdf.line_no))
        )


def test_confusion_matrix_is_square(frame, at_any_size):
    df = frame("truth string, guess string", ("a", "b"), ("a", "b"), ("a", None))
    expected = [("a", "a", 0), ("a", "b", 2), ("b", "a", 0), ("b", "b", 0)]
    assert_same_rows(metrics.confusion_matrix(df, "truth", "guess"), expected)
    assert_same_rows(
        metrics.confusion_matrix(df, "truth", "guess", labels=["a", "b"]), expected
    )


def test_metrics_handle_empty_input_and_zero_variance(frame):
    assert metrics.classification_report(
        frame("truth string, guess string"), "truth", "guess"
    ).isEmpty()
    df = frame("y double, p double, q double", (2.0, 1.0, None), (2.0, 5.0, None))
    expected = [("p", 2, 5**0.5, 2.0, None), ("q", 0, None, None, None)]
    assert_same_rows(metrics.regression_metrics(df, "y", ["p", "q"]), expected)
