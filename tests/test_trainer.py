"""Check the trainer against a dense-matrix reference and Spark MLlib's gradient descent."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.mllib.classification import LogisticRegressionWithSGD
from pyspark.mllib.regression import LabeledPoint

from leadloom.config import Descent
from leadloom.training import optimum
from leadloom.training.descent import block_sums, run_gradient_descent, pack_examples
from leadloom.training.optimum import fit_optimum
from leadloom.training.recalibration import fit_platt_scaling
from leadloom.training.trainer import TASK_SIZE, fit_models
from tests.brute_force import Point, DenseProblem
from tests.helpers import assert_rows_equal, configured

WIDTH = 8
EXAMPLES_SCHEMA = (
    "user_tag STRING, model_id STRING, label INT, features ARRAY<INT>, weight DOUBLE"
)


def generate_points(model_id, count, seed):
    rng = np.random.default_rng(seed)
    points = []
    for _ in range(count):
        features = np.flatnonzero(rng.random(WIDTH - 1) < 0.3).tolist()
        label = int(rng.random() < (0.8 if 2 in features else 0.3))
        points.append(Point("v", model_id, label, features, float(rng.integers(1, 4))))
    return points


@pytest.mark.parametrize("task_size", [TASK_SIZE, 150], ids=["within tasks", "spread"])
def test_models_match_dense_reference_and_stop_independently(spark, task_size):
    points_by_model = {
        str(seed): generate_points(str(seed), 60, seed) for seed in range(5)
    }
    points_by_model["one class"] = [Point("v", "one class", 0, [1, 3], 0.5)] * 60
    points_by_model["no features"] = [Point("v", "no features", 1, [], 1.0)] * 160
    zero_weight_points = [Point("v", "weightless", 1, [1], 0.0)]
    examples = spark.createDataFrame(
        sum(points_by_model.values(), zero_weight_points), EXAMPLES_SCHEMA
    )
    initial_models = spark.createDataFrame(
        [("1", [None, -0.5]), ("2", [0.2] * 20), ("unused", [1.0])],
        "model_id STRING, weights ARRAY<DOUBLE>",
    )
    initial_weights = {
        "1": np.array([0, -0.5, 0, 0, 0, 0, 0, 0]),
        "2": np.full(WIDTH, 0.2),
    }

    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}):
        fits = fit_models(
            examples, WIDTH, Descent(), initial_models, [0.005, 0.08], task_size
        )

    expected = []
    for model_id, points in points_by_model.items():
        for penalty in (0.005, 0.08):
            problem = DenseProblem(points, WIDTH)
            weights, n_steps = problem.fit(
                penalty=penalty, start=initial_weights.get(model_id)
            )
            expected.append((model_id, penalty, n_steps, *weights.tolist()))
    assert_rows_equal(((*row[:3], *row.weights) for row in fits.collect()), expected)
    assert len({row[2] for row in expected}) > 2


@pytest.mark.filterwarnings("ignore::FutureWarning")
@pytest.mark.parametrize(("max_steps", "tolerance"), [(20, 0.001), (100, 0.02)])
def test_weighted_fit_matches_mllib_on_replicated_rows(spark, max_steps, tolerance):
    points = generate_points("0", 200, seed=9)
    replicated_points = [
        LabeledPoint(point.label, row)
        for point, row in zip(points, DenseProblem(points, WIDTH).matrix)
        for _ in range(int(point.weight))
    ]
    expected = LogisticRegressionWithSGD.train(
        spark.sparkContext.parallelize(replicated_points, 2),
        max_steps,
        regParam=0.005,
        regType="l1",
        convergenceTol=tolerance,
    )
    config = Descent(max_steps=max_steps, tolerance=tolerance)
    fit = fit_models(
        spark.createDataFrame(points, EXAMPLES_SCHEMA), WIDTH, config
    ).first()
    assert 2 < fit.n_steps <= 20
    assert fit.weights == pytest.approx(expected.weights.toArray(), abs=1e-12)


def test_spark_job_count_is_independent_of_model_count(spark):
    def count_jobs(n_models):
        points = [
            p for seed in range(n_models) for p in generate_points(str(seed), 20, seed)
        ]
        spark.sparkContext.setJobGroup(f"fit {n_models}", "count the jobs")
        fit_models(spark.createDataFrame(points, EXAMPLES_SCHEMA), WIDTH)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"fit {n_models}")
        )

    assert 0 < count_jobs(60) == count_jobs(6) < 10


def test_samples_share_packed_examples_and_converged_fits_are_skipped():
    points = generate_points("0", 60, seed=1)
    rows = [{**point._asdict(), "weight": [point.weight, 0, 0.5]} for point in points]
    block = pack_examples(pa.Table.from_pylist(rows), np.zeros(60, int), WIDTH)
    active_counts = []
    assert len(block.cell) == sum(len(point.features) for point in points)

    def compute_sums(weights, active_mask):
        active_counts.append(active_mask.sum())
        return block_sums(block, weights, active_mask)

    fits = run_gradient_descent(
        compute_sums, {"0": np.zeros(WIDTH)}, [0.005, 0.9], 3, Descent()
    )
    assert [fit["sample_no"] for fit in fits] == [0, 2, 0, 2]
    assert (
        sum(active_counts[1:]) == sum(fit["n_steps"] for fit in fits)
        and fits[-1]["n_steps"] == 2
    )
    unweighted_problem = DenseProblem(
        [point._replace(weight=1) for point in points], WIDTH
    )
    assert fits[1]["weights"] == pytest.approx(unweighted_problem.fit()[0])


def test_fit_optimum_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(optimum, "_MAX_ITERATIONS", 1)
    with pytest.raises(ArithmeticError, match="did not converge"):
        fit_optimum(
            spark.createDataFrame(generate_points("0", 60, seed=1), EXAMPLES_SCHEMA),
            WIDTH,
        )


def test_rejects_out_of_range_feature_index(spark):
    examples = spark.createDataFrame(
        [Point("v", "0", 1, [WIDTH], 1.0)], EXAMPLES_SCHEMA
    )
    with pytest.raises(Exception, match="features must lie from 0 to 7"):
        fit_models(examples, WIDTH)


@pytest.mark.parametrize(
    "labels", [(1, 1, 1, 1, 0, 0), (0, 0)], ids=["both", "one class"]
)
def test_fit_optimum_uses_constant_feature(spark, labels):
    points = [
        Point("v", "0", label, [0, 1 + i % 2], 2.0) for i, label in enumerate(labels)
    ]
    fit = fit_optimum(spark.createDataFrame(points, EXAMPLES_SCHEMA), WIDTH).first()
    weights = np.array(fit.weights)
    gradient = DenseProblem(points, WIDTH).gradient(weights)
    assert weights[0] != 0
    assert np.abs(gradient + 0.005 * np.sign(weights))[weights != 0].max() < 2e-4
    assert np.abs(gradient).max() < 0.0052


@pytest.mark.parametrize(
    "scores",
    [
        [],
        [(0, 0.1), (0, 0.2)],
        [(0, 0.0), (1, 0.0)],
        [(0, -1.0), (0, 0.5), (1, 0.5), (1, 2.0)],
        [(1, -1.0), (0, 0.5)],
    ],
    ids=["empty", "one class", "one margin", "touching", "reversed"],
)
def test_platt_scaling_returns_none_without_unique_finite_mle(spark, scores):
    assert (
        fit_platt_scaling(spark.createDataFrame(scores, "label INT, margin DOUBLE"))
        is None
    )


def test_platt_scaling_converges_on_nearly_separable_classes_with_outliers(spark):
    scores = (
        [(0, -0.1)] * 900
        + [(1, 0.1)] * 9
        + [(0, 0.001), (1, -0.001), (0, -500.0), (1, 60.0)]
    )
    slope, intercept = fit_platt_scaling(
        spark.createDataFrame(scores, "label INT, margin DOUBLE")
    )
    labels, margins = np.array(scores).T
    residuals = (1 + np.tanh((slope * margins + intercept) / 2)) / 2 - labels
    assert [residuals.sum(), residuals @ margins] == pytest.approx([0, 0], abs=1e-8)
