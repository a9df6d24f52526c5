"""Validate fitted models against exact NumPy reference solutions and by their accuracy on held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import count

from tablewright.functions.significance import two_sided_p_value
from tablewright.operators import clustering, linear_models, trees
from tablewright.plans.survey import behavior, diabetes, sleep, sleep_models, sql
from tablewright.workspace import write_with_metrics, stash
from tests.support import (
    assert_same_rows,
    plain_flag,
    plain_number,
    read_raw_table,
    run_duckdb_query,
    values,
)


def _query_to_pandas(query, folder):
    columns, rows = run_duckdb_query(query, folder)
    return pd.DataFrame(rows, columns=columns).set_index("line_no").sort_index()


def _to_pandas_by_line(df):
    return df.toPandas().set_index("line_no").sort_index()


def _build_design_matrix(features):
    return np.column_stack([np.ones(len(features)), features.to_numpy(float)])


def _predict_least_squares(pdf, features):
    train = pdf[~pdf.is_test]
    return (
        _build_design_matrix(pdf[features])
        @ np.linalg.lstsq(_build_design_matrix(train[features]), train.actual)[0]
    )


def _predict_probability(features, weights):
    return 1 / (1 + np.exp(-_build_design_matrix(features) @ weights))


def _fit_logistic_regression(features, labels):
    design_matrix = _build_design_matrix(features)
    weights = np.zeros(features.shape[1] + 1)
    penalty = np.diag([0.0] + [1.0] * features.shape[1])
    for _ in range(50):
        probs = _predict_probability(features, weights)
        gradient = (
            design_matrix.T @ (probs - labels.to_numpy(float)) + penalty @ weights
        )
        weights -= np.linalg.solve(
            (design_matrix.T * probs * (1 - probs)) @ design_matrix + penalty, gradient
        )
    return weights


def _squared_error(target):
    return ((target - target.mean()) ** 2).sum()


def _greedy_tree_error(features, target, depth):
    splits = [
        feature <= threshold
        for feature in features.T
        for threshold in np.unique(feature)[:-1]
    ]
    if not depth or not splits:
        return _squared_error(target)
    left_mask = min(
        splits,
        key=lambda mask: _squared_error(target[mask]) + _squared_error(target[~mask]),
    )
    return sum(
        _greedy_tree_error(features[mask], target[mask], depth - 1)
        for mask in (left_mask, ~left_mask)
    )


def _roc_auc(score, label):
    positives = label.sum()
    return (
        (score.rank()[label].sum() - positives * (positives + 1) / 2)
        / positives
        / (~label).sum()
    )


def _assert_test_fraction(pdf, fraction):
    assert (
        abs(pdf.is_test.mean() - fraction)
        <= 4 * (fraction * (1 - fraction) / len(pdf)) ** 0.5
    )


def test_collinear_features_predict_but_have_no_unique_coefficients(frame):
    df = frame(
        "g int, a int, b int, y double", *[(1, x, 2 * x, 3.0 * x + 1) for x in range(5)]
    )
    model = linear_models.fit_linear(df, ["a", "b", "g"], "y")
    assert values(df.select(model.score())) == pytest.approx(values(df))
    assert_same_rows(
        linear_models.fit_linear_per_group(df, ["a", "b"], "y", ["g"]),
        [(1, 5, *[None] * 5)],
    )
    assert_same_rows(
        linear_models.fit_linear_per_group(df, ["a"], "y", ["g"]),
        [(1, 5, 1.0, 3.0, 0.0, 1.0)],
    )


def _reference_tree_predictions(train_points, targets, query_points, depth):
    """Return predictions for ``query_points`` from a greedy regression tree that evaluates every threshold."""
    candidates = []
    for feature_idx, column in enumerate(train_points.T if depth else ()):
        for threshold in np.convolve(np.unique(column), [0.5, 0.5])[1:-1]:
            error = sum(
                len(subset) * subset.var()
                for subset in (
                    targets[column < threshold],
                    targets[column >= threshold],
                )
            )
            candidates.append((error, feature_idx, threshold))
    if not candidates:
        return np.full(len(query_points), targets.mean())
    _, feature_idx, threshold = min(candidates)
    left_mask = train_points[:, feature_idx] < threshold
    child_predictions = [
        _reference_tree_predictions(
            train_points[mask], targets[mask], query_points, depth - 1
        )
        for mask in (left_mask, ~left_mask)
    ]
    return np.where(query_points[:, feature_idx] < threshold, *child_predictions)


def test_tree_matches_exact_greedy_reference_on_high_cardinality_features(
    frame, at_any_size
):
    rng = np.random.default_rng(5)
    points = np.column_stack([rng.normal(size=(3_000, 2)), rng.integers(2, size=3_000)])
    targets = (
        np.sin(2 * points[:, 0]) + points[:, 1] * points[:, 2] + rng.normal(size=3_000)
    )
    rows = np.column_stack([np.arange(3_000), points, targets]).tolist()
    df = frame(
        "line double, `a.b` double, n double, point double, y double", *map(tuple, rows)
    )
    tree = trees.fit_tree(df.where("line < 2000"), ["a.b", "n", "point"], "y")
    expected = _reference_tree_predictions(points[:2_000], targets[:2_000], points, 4)
    assert values(tree.predict(df, "predicted")) == pytest.approx(expected)


def test_forest_predicts_after_write_with_observed_metrics(frame):
    df, _ = write_with_metrics(
        frame("x double, label boolean", *[(1.0, True), (9.0, False)] * 9),
        stash,
        n=count("*"),
    )
    assert values(
        trees.fit_forest(df, ["x"], "label").predict(df, "chance").orderBy("x")
    )[::9] == [1, 0]


def test_single_class_or_empty_training_data_yields_nulls(frame):
    df = frame("x double, label boolean", (1.0, True), (2.0, True))
    for fit in (linear_models.fit_logistic, linear_models.fit_svm):
        assert values(df.select(fit(df, ["x"], "label").probability())) == [None, None]
    assert values(trees.fit_forest(df, ["x"], "label").predict(df, "score")) == [
        None,
        None,
    ]
    assert values(trees.fit_tree(df.limit(0), ["x"], "x").predict(df, "score")) == [
        None,
        None,
    ]
    assert linear_models.fit_linear(df.limit(0), ["x"], "x").intercept is None


@pytest.mark.parametrize(
    ("query", "cohort"),
    [
        (behavior.behavior_correlation_tests, sql.BEHAVIOR_COHORT),
        (sleep.sleep_correlation_tests, sql.SLEEP_COHORT),
    ],
    ids=["behavior", "sleep"],
)
def test_cohort_correlations(spark, rough_dir, query, cohort):
    cohort_pdf = _query_to_pandas(cohort, rough_dir)
    actual = query(spark, rough_dir).collect()
    expected = []
    for x, y, *_ in actual:
        pair = cohort_pdf[[x, y]].dropna().round(9)
        r = pair.corr()[x][y]
        rho = pair.corr("spearman")[x][y]
        expected.append(
            (
                x,
                y,
                len(pair),
                r,
                two_sided_p_value(r, len(pair)),
                rho,
                two_sided_p_value(rho, len(pair)),
            )
        )
    assert len(actual) >= 2
    assert_same_rows(actual, expected)


def test_behavior_models(spark, larger_data_dir):
    results = _to_pandas_by_line(behavior.behavior_models(spark, larger_data_dir))
    features = ["sexage", "age", "male"]
    cohort_pdf = _query_to_pandas(sql.BEHAVIOR_COHORT, larger_data_dir).dropna(
        subset=["sexnumpartyear", "age", "gender"]
    )
    assert list(results.index) == list(cohort_pdf.index)
    assert list(results.male) == list(cohort_pdf.gender.str.lower() == "male")
    _assert_test_fraction(results, 0.25)
    assert results.linear_prediction.to_numpy() == pytest.approx(
        _predict_least_squares(results, features)
    )

    train = results[~results.is_test]
    leaf_means = train.groupby("tree_prediction").actual.mean()
    assert results.tree_prediction.nunique() <= 16 and list(
        leaf_means.index
    ) == pytest.approx(list(leaf_means))
    reference_error = _greedy_tree_error(
        train[features].to_numpy(), train.actual.to_numpy(), 4
    )
    assert ((train.actual - train.tree_prediction) ** 2).sum() == pytest.approx(
        reference_error, rel=0.01
    )


def test_sleep_model(spark, rough_dir):
    results = _to_pandas_by_line(sleep_models.sleep_model(spark, rough_dir))
    cohort_pdf = _query_to_pandas(sql.SLEEP_FEATURES, rough_dir).dropna(
        subset=["age", "gender"]
    )
    assert dict(results.gender_num) == dict(cohort_pdf.gender_num)
    _assert_test_fraction(results, 0.2)
    assert results.prediction.to_numpy() == pytest.approx(
        _predict_least_squares(results, ["sleephrsnight", "age", "gender_num"])
    )


def test_burden_classifier_meets_constant_and_sleep_hours_baselines(
    spark, larger_data_dir
):
    cohort_pdf = _query_to_pandas(sql.SLEEP_COHORT, larger_data_dir).dropna(
        subset=["age", "gender"]
    )
    results = _to_pandas_by_line(
        sleep_models.sleep_burden_classifier(spark, larger_data_dir)
    )
    assert dict(results.high_burden) == dict(cohort_pdf.daysmenthlthbad >= 14)
    train = results[~results.is_test].join(cohort_pdf)
    label = train.high_burden
    base_rate = train.high_burden.mean()
    log_likelihoods = [
        np.log(np.where(label, prob, 1 - prob)).sum()
        for prob in (train.probability, base_rate)
    ]
    assert log_likelihoods[0] >= log_likelihoods[1]
    assert (
        _roc_auc(train.probability, label)
        >= _roc_auc(-train.sleephrsnight, label) - 0.03
    )


def _squared_distances(points, centroids):
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def test_kmeans_segments_converge_near_best_random_restart(spark, larger_data_dir):
    results = _to_pandas_by_line(sleep_models.sleep_segments(spark, larger_data_dir))
    points = results.drop(columns="segment").to_numpy()
    distances = _squared_distances(points, results.groupby("segment").mean().to_numpy())
    assert set(results.segment) == {1, 2, 3, 4}
    assert (distances.argmin(axis=1) + 1 == results.segment).mean() >= 0.99

    rng, costs = np.random.default_rng(0), []
    for _ in range(30):
        centroids = rng.choice(np.unique(points, axis=0), 4, replace=False)
        for _ in range(40):
            centroids = (
                pd.DataFrame(points)
                .groupby(_squared_distances(points, centroids).argmin(axis=1))
                .mean()
                .to_numpy()
            )
        costs.append(_squared_distances(points, centroids).min(axis=1).sum())
    assert distances.min(axis=1).sum() <= 1.1 * min(costs)


def test_centroids_are_independent_of_partitioning(spark, frame):
    df = spark.range(500).selectExpr("sin(id) AS x", "cos(3 * id) AS y")
    assert clustering.fit_centroids(df, ["x", "y"], 3) == clustering.fit_centroids(
        df.repartition(5), ["x", "y"], 3
    )
    assert clustering.fit_centroids(frame("x double", 2.0, 1.0, 1.0), ["x"], 4) == [
        [1.0],
        [2.0],
    ]


def test_diabetes_model_matches_l2_regularized_reference(spark, larger_data_dir):
    results = _to_pandas_by_line(diabetes.diabetes_model(spark, larger_data_dir))
    features = _query_to_pandas(sql.DIABETES_FEATURES, larger_data_dir)[
        list(diabetes.FEATURES)
    ].dropna()
    assert features.shape == (len(results), 13)
    _assert_test_fraction(results, 0.3)
    weights = _fit_logistic_regression(
        features[~results.is_test], results.actual[~results.is_test]
    )
    assert results.probability.to_numpy() == pytest.approx(
        _predict_probability(features, weights), abs=1e-3
    )
    assert list(results.predicted) == list(results.probability > 0.5)


def test_each_model_auc_is_comparable_to_age_baseline(spark, larger_data_dir):
    age = _query_to_pandas(sql.DIABETES_FEATURES, larger_data_dir).age_z
    scores = _to_pandas_by_line(
        diabetes.diabetes_model_comparison(spark, larger_data_dir)
    ).join(age)
    assert dict(scores.model.value_counts()) == dict.fromkeys(
        ["logistic", "forest", "svm"], scores.index.nunique()
    )
    assert (scores.groupby("line_no").is_test.nunique() == 1).all()
    for _, results in scores.groupby("model"):
        train = results[~results.is_test]
        test = results[results.is_test]
        assert (
            _roc_auc(train.score, train.actual)
            >= _roc_auc(train.age_z, train.actual) - 0.05
        )
        assert _roc_auc(test.score, test.actual) > 0.6
        assert (
            results.score[results.predicted].min()
            > results.score[~results.predicted].max()
        )


@pytest.fixture
def screening_rows(rough_dir):
    survey = read_raw_table(rough_dir, "health_survey")
    features = survey[["age", "bmi", "hhincomemid"]].map(plain_number).dropna()
    return (
        features,
        survey.diabetes.map(plain_flag)[features.index],
        survey.surveyyr[features.index],
    )


def test_logistic_coefficients_match_exact_reference(spark, rough_dir, screening_rows):
    features, labels, _ = screening_rows
    weights = _fit_logistic_regression(features[labels.notna()], labels.dropna())
    expected = [
        (term, weight, int(labels.count()))
        for term, weight in zip(["intercept", *features], weights)
    ]
    assert_same_rows(diabetes.logistic_regression_fit(spark, rough_dir), expected)


def test_scores_later_cycles_with_model_trained_on_first_cycle(
    spark, rough_dir, screening_rows
):
    features, labels, cycles = screening_rows
    is_first_cycle = cycles == cycles.dropna().min()
    train_mask = is_first_cycle & labels.notna()
    score_mask = ~is_first_cycle & cycles.notna()
    scaled = (features - features[train_mask].mean()) / features[train_mask].std()
    probs = _predict_probability(
        scaled[score_mask],
        _fit_logistic_regression(scaled[train_mask], labels[train_mask]),
    )
    expected = zip(cycles[score_mask].index, cycles[score_mask], probs)
    assert_same_rows(diabetes.diabetes_score_new_cycle(spark, rough_dir), expected)
