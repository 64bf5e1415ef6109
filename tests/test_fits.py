"""Tests for the model-fitting queries against a dense-matrix reference implementation."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import explode, lit

from leadloom.config import Sampling
from leadloom.operators.sampling import (
    compute_sampling_rates,
    with_copy_counts,
    with_folds,
)
from leadloom.queries import fits, scores
from leadloom.queries.visitors import labeled_points
from leadloom.training.studies import PENALTIES
from tests import brute_force
from tests.brute_force import Point, DenseProblem, filter_points_for_model, used
from tests.helpers import assert_rows_equal


def build_training_problem(sample, n_features):
    return DenseProblem(
        [Point("", "", r.label, r.features, r.train_copies) for r in sample], n_features
    )


@pytest.mark.parametrize("folder", ["odd", "medium"], indirect=True)
def test_national_fit(spark, folder):
    weights, n_steps = brute_force.national(folder).fit()
    assert_rows_equal(
        fits.fit_national(spark, folder), ((*pair, n_steps) for pair in used(weights))
    )


@pytest.mark.parametrize("folder", ["odd", "small"], indirect=True)
def test_metro_fits(spark, folder):
    points, expected = brute_force.points(folder), []
    for metro_id in brute_force.load_listed_metros(folder):
        weights, n_steps = DenseProblem(
            filter_points_for_model(points, metro_id), brute_force.width(folder)
        ).fit()
        expected += [(metro_id, *pair, n_steps) for pair in used(weights)]
    assert_rows_equal(fits.fit_metros(spark, folder), expected)


def test_training_curve(spark, odd):
    problem = brute_force.national(odd)
    weight_history = problem.path()
    update_norms = [
        None,
        *np.linalg.norm(np.diff(weight_history, axis=0), axis=1).tolist(),
    ]
    expected = [
        (
            step,
            problem.loss(weights),
            problem.objective(weights),
            len(used(weights)),
            update_norms[step],
        )
        for step, weights in enumerate(weight_history)
    ]
    assert_rows_equal(fits.training_curve(spark, odd), expected)


@pytest.mark.parametrize("folder", ["odd", "small"], indirect=True)
def test_regularization_path(spark, folder):
    problem = brute_force.national(folder)
    expected = []
    for penalty in PENALTIES:
        weights, n_steps = problem.fit(penalty=penalty)
        abs_weights = {column: abs(weight) for column, weight in used(weights)}
        l1_norm = float(sum(abs_weights.values()))
        expected.append(
            (penalty, n_steps, list(abs_weights), l1_norm, problem.loss(weights))
        )
    assert_rows_equal(fits.penalty_path(spark, folder), expected)


@pytest.mark.parametrize("folder", ["odd", "small", "medium"], indirect=True)
def test_fit_to_optimum_satisfies_kkt_conditions(spark, folder):
    rows = sorted(fits.fit_to_optimum(spark, folder).collect())
    assert [row.column_no for row in rows] == list(
        range(1, brute_force.width(folder) + 1)
    )
    problem = brute_force.national(folder)
    weights = np.array([row.weight for row in rows])
    gradient = problem.gradient(weights)
    assert np.abs(gradient + 0.005 * np.sign(weights))[weights != 0].max() <= 0.0002
    assert np.abs(gradient)[weights == 0].max() <= 0.0052
    assert not weights[~problem.matrix.any(axis=0)].any()
    assert [*{row.objective for row in rows}] == [
        pytest.approx(problem.objective(weights))
    ]


def test_cross_validation(spark, odd):
    fold_by_tag = {
        r.user_tag: r.fold
        for r in with_folds(labeled_points(spark, odd), 5, 1).collect()
    }
    points = brute_force.points(odd)
    n_features = brute_force.width(odd)
    losses, fold_sizes = {}, {}
    for fold in range(1, 6):
        held_out = [point for point in points if fold_by_tag[point.user_tag] == fold]
        train_problem = DenseProblem(
            [point for point in points if point not in held_out], n_features
        )
        fold_sizes[fold] = len(held_out)
        for penalty in PENALTIES:
            losses[penalty, fold] = DenseProblem(held_out, n_features).loss(
                train_problem.fit(penalty=penalty)[0]
            )
    best_penalty = min(
        PENALTIES, key=lambda penalty: sum(losses[penalty, fold] for fold in fold_sizes)
    )
    expected = [
        (p, fold, fold_sizes[fold], loss, p == best_penalty)
        for (p, fold), loss in losses.items()
    ]
    assert_rows_equal(fits.cross_validate_penalty(spark, odd), expected)


def test_coefficient_stability_aggregates_twenty_resampled_fits(spark, odd):
    points_df = labeled_points(spark, odd)
    n_features = brute_force.width(odd)
    runs = [str(run) for run in range(20)]
    replicated_df = points_df.withColumn("run", explode(lit(runs)))
    sample = with_copy_counts(
        replicated_df, compute_sampling_rates(points_df), Sampling(), "run"
    ).collect()
    weights = np.array(
        [
            build_training_problem(
                [row for row in sample if row.run == run], n_features
            ).fit()[0]
            for run in runs
        ]
    )
    assert len(np.unique(weights, axis=0)) == 20
    feature_counts = brute_force.national(odd).matrix.sum(axis=0)
    expected = [
        (
            index + 1,
            int(feature_counts[index]),
            int(sum(w > 0)),
            int(sum(w < 0)),
            w.mean(),
            w.std(ddof=1),
        )
        for index, w in enumerate(weights.T)
        if feature_counts[index]
    ]
    assert_rows_equal(fits.coefficient_stability(spark, odd), expected)


def test_mean_resampled_weights_approximate_class_weighted_fit(spark, medium):
    weights, _ = brute_force.national(medium).fit()
    for row in fits.coefficient_stability(spark, medium).collect():
        assert abs(row.mean_weight - weights[row.column_no - 1]) <= 0.06
        assert (row.sd_weight > 0) == (row.n_positive + row.n_negative > 0)


def test_split_leakage(spark, odd):
    points_df = labeled_points(spark, odd)
    expected = []
    for name, by_visitor in (("copy", False), ("visitor", True)):
        sampling = Sampling(split_by_visitor=by_visitor)
        sample = with_copy_counts(
            points_df, compute_sampling_rates(points_df), sampling
        ).collect()
        problem = build_training_problem(sample, brute_force.width(odd))
        is_correct = (problem.matrix @ problem.fit()[0] > 0) == problem.labels
        train_copies, test_copies = np.array(
            [(row.train_copies, row.test_copies) for row in sample]
        ).T
        counts = [
            int(copies.sum())
            for copies in (train_copies, test_copies, test_copies[train_copies > 0])
        ]
        expected.append((name, *counts, np.average(is_correct, weights=test_copies)))
    assert_rows_equal(fits.split_leakage(spark, odd), expected)
    assert expected[0][3] > 0 == expected[1][3]


@pytest.mark.parametrize("folder", ["odd", "small"], indirect=True)
def test_walk_forward(spark, folder):
    rows = brute_force.table(folder, "impressions")
    n_features = brute_force.width(folder)
    days = sorted({row["log_day"] for row in rows})
    week = timedelta(days=7)
    expected = []
    for day in (day for day in days if day >= days[0] + week):
        train = brute_force.points(
            folder, (r for r in rows if day - week <= r["log_day"] < day)
        )
        test = brute_force.points(
            folder, (row for row in rows if row["log_day"] == day)
        )
        weights, n_steps = (
            DenseProblem(train, n_features).fit()
            if train
            else (np.zeros(n_features), 0)
        )
        test_problem = DenseProblem(test, n_features)
        auc = brute_force.auc(test_problem.labels, test_problem.matrix @ weights)
        expected.append(
            (day, len(train), len(test), n_steps, test_problem.loss(weights), auc)
        )
    assert_rows_equal(fits.walk_forward_eval(spark, folder), expected)


@pytest.mark.parametrize("folder", ["odd", "medium"], indirect=True)
def test_recalibration_maximises_likelihood(spark, folder):
    score_rows = sorted(scores.user_scores(spark, folder).collect())
    rows = sorted(scores.score_recalibration(spark, folder).collect())
    assert [row[:2] for row in rows] == [row[:2] for row in score_rows]
    ((slope, intercept),) = {(row.slope, row.intercept) for row in rows}
    labels, margins = np.array([(row.label, row.margin) for row in score_rows]).T
    probabilities = np.array([row.probability for row in rows])
    assert probabilities == pytest.approx(
        1 / (1 + np.exp(-slope * margins - intercept))
    )
    residuals = probabilities - labels
    assert [residuals.sum(), residuals @ margins] == pytest.approx([0, 0], abs=1e-8)
