"""End-to-end tests for training and scoring jobs, including interruptions and reruns."""

import json
import math
from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from leadloom.config import Descent, LogOptions, Settings
from leadloom.operators.sampling import compute_sampling_rates, with_copy_counts
from leadloom.plans.predict import (
    backfill_scores,
    predict_from_json,
    predict_from_logs,
    train_and_score_newest_day,
)
from leadloom.plans.retrain import promote_better_models
from leadloom.plans.train import train_from_logs, train_in_stages
from leadloom.queries import releases
from leadloom.queries.scores import PREDICT_BACKFILL_SQL
from leadloom.queries.shared_sql import LOG_ROWS
from leadloom.queries.visitors import labeled_points
from leadloom.sources.logs import LogError
from leadloom.sources.releases import Release
from leadloom.sources.scratch import scratch_path
from leadloom.sources.tables import DailyTable, SnapshotTable
from leadloom.sources.warehouse import Warehouse
from tests import brute_force, odd_tables
from tests.brute_force import DenseProblem, filter_points_for_model, used
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    read_file_contents,
    run_sql,
    stopped_before,
    write_files,
)

FEW_STEPS_SETTINGS = Settings(descent=Descent(max_steps=5))
POINTS_SCHEMA = (
    "user_tag STRING, metro_id STRING, label INT, features ARRAY<INT>, weight DOUBLE"
)


@pytest.fixture(scope="module")
def files(tmp_path_factory):
    folder = tmp_path_factory.mktemp("files")
    logs = write_files(folder / "logs", odd_tables.make_log_files())
    return logs, write_files(folder / "master", {"master.csv": odd_tables.MASTER_LINES})


@pytest.fixture(scope="module")
def log_rows(odd):
    return run_sql(odd, f"WITH {LOG_ROWS} SELECT * FROM log_rows")


@pytest.fixture(scope="module")
def trained(spark, odd, files, tmp_path_factory):
    prefix = str(tmp_path_factory.mktemp("release"))
    report_df = train_from_logs(
        spark, *files, Warehouse(spark, odd).major_metros, prefix
    )
    return Release(spark, prefix), {row.model_id: row for row in report_df.collect()}


def expected_scores(points, models):
    for point in points:
        model_id = point.metro_id if point.metro_id in models else "0"
        margin = sum(models[model_id][feature] for feature in point.features)
        yield *point[:3], len(point.features), model_id, 1 / (1 + math.exp(-margin))


def expected_report(spark, points, n_features, model_ids):
    """Yield each model's counts, accuracy and weights from a dense fit on the resampled points."""
    points_df = spark.createDataFrame(points, POINTS_SCHEMA)
    sample = with_copy_counts(points_df, compute_sampling_rates(points_df))
    sample = sample.withColumn("weight", sample.train_copies).collect()
    for model_id in sorted(model_ids):
        model_points, weights, accuracy = (
            filter_points_for_model(sample, model_id),
            None,
            None,
        )
        labels = np.array([p.label for p in model_points])
        test_copies = np.array([p.test_copies for p in model_points])
        if n_train := sum(point.train_copies for point in model_points):
            problem = DenseProblem(model_points, n_features)
            weights = problem.fit()[0].tolist()
            is_correct = (problem.matrix @ weights > 0) == labels
            accuracy = (
                is_correct @ test_copies / test_copies.sum()
                if test_copies.any()
                else None
            )
        yield model_id, len(
            model_points
        ), labels.sum(), n_train, test_copies.sum(), accuracy, weights


def assert_report_matches(report, expected):
    approx_rows = [
        (*row[:5], *(pytest.approx(v, abs=1e-12) for v in row[5:])) for row in expected
    ]
    assert sorted(report) == approx_rows


def test_training_fits_and_evaluates_each_model_on_its_sample(
    spark, odd, log_rows, trained
):
    _, report = trained
    assert report["507"] == ("507", 0, 0, 0, 0, None, None)
    points = brute_force.points(odd, log_rows)
    model_ids = {"0", "502", "503", "505", "507"}
    expected = expected_report(spark, points, brute_force.width(odd), model_ids)
    assert_report_matches(report.values(), expected)


def test_metro_job_fits_models_from_archive(spark, odd):
    points = brute_force.points(odd)
    model_ids = brute_force.load_listed_metros(odd)
    expected = expected_report(spark, points, brute_force.width(odd), model_ids)
    assert_report_matches(releases.train_metros_job(spark, odd).collect(), expected)


def test_national_job_ranks_features_from_archive(spark, odd):
    (report,) = expected_report(
        spark, brute_force.points(odd), brute_force.width(odd), {"0"}
    )
    *_, n_test, accuracy, weights = report
    entries = Warehouse(spark, odd).master.collect()
    ranked = sorted((-weights[entry.column_no - 1], *entry) for entry in entries)
    expected = [
        (rank, *entry, -negated_weight, int(n_test), accuracy)
        for rank, (negated_weight, *entry) in enumerate(
            (row for row in ranked if row[0]), 1
        )
    ]
    assert_rows_equal(releases.train_national_job(spark, odd), expected)


def test_training_writes_all_release_artifacts(trained):
    release, report = trained
    fitted_weights = {
        model_id: row.weights for model_id, row in report.items() if row.weights
    }
    assert dict(release.models().collect()) == fitted_weights
    for model_id, weights in fitted_weights.items():
        with open(f"{release.json_folder}/{model_id}.json") as file:
            json_model_id, weights_by_segment = json.load(file)
        assert (json_model_id, weights_by_segment["101"]) == (int(model_id), weights[4])

    statuses = dict(
        release.report("metros").read().select("metro_name", "status").collect()
    )
    assert statuses.pop("Nowhere") == "not_in_log" and set(statuses.values()) == {
        "found"
    }
    top_feature_df = (
        release.report("top_variables").read().filter("place = 1 AND model_id = '0'")
    )
    assert top_feature_df.first().weight == max(fitted_weights["0"])
    assert release.report("accuracy").read().count() == len(report)
    assert not release.report("malformed_log_lines").read().isEmpty()
    assert not release.report("rejected_master_lines").read().isEmpty()


def test_training_rejects_existing_release_prefix(spark, odd, files, trained):
    with pytest.raises(FileExistsError):
        train_from_logs(
            spark, *files, Warehouse(spark, odd).major_metros, trained[0].prefix
        )


def test_scoring_routes_by_metro_and_rerun_overwrites_scores(
    spark, odd, files, log_rows, trained, tmp_path
):
    prefix = trained[0].prefix
    models = dict(trained[0].models().collect())
    points = brute_force.points(odd, log_rows)
    scores_df = predict_from_logs(spark, files[0], prefix, str(tmp_path))
    assert_rows_equal(scores_df, expected_scores(points, models))

    metros_df = spark.createDataFrame(
        [("Ashby",), ("Oak",), ("Nowhere",)], "metro_name STRING"
    )
    settings = Settings(drop_untagged=True)
    predict_from_logs(
        spark, files[0], prefix, str(tmp_path), files[1], metros_df, settings
    )
    tagged = [point for point in points if point.user_tag]
    expected = expected_scores(
        tagged, {model_id: models[model_id] for model_id in ("0", "502")}
    )
    assert_rows_equal(SnapshotTable(spark, f"{tmp_path}/scores").read(), expected)
    statuses_df = SnapshotTable(spark, f"{tmp_path}/reports/metros").read()
    assert dict(statuses_df.select("metro_name", "status").collect()) == {
        "Ashby": "found",
        "Oak": "no_model",
        "Nowhere": "not_in_log",
    }


def test_invalid_header_fails_scoring_before_writing_scores(spark, trained, tmp_path):
    logs = write_files(tmp_path / "logs", {"a.gz": ["Time^MetroId", "t^501"]})
    with pytest.raises(LogError, match="Metro,CustomTargeting,AudienceSegmentIds"):
        predict_from_logs(spark, logs, trained[0].prefix, str(tmp_path))
    assert not SnapshotTable(spark, f"{tmp_path}/scores").exists()


def test_release_imported_from_json_produces_same_scores(spark, trained, tmp_path):
    log_lines = [
        f"t^{metro}^Ash^jy={n}^{n},113" for metro in (502, 9) for n in range(101, 106)
    ]
    logs = write_files(tmp_path / "logs", {"a.gz": [odd_tables.HEADER, *log_lines]})
    actual_df = predict_from_json(
        spark, trained[0].json_folder, f"{tmp_path}/v1", logs, f"{tmp_path}/a"
    )
    assert_rows_equal(
        actual_df, predict_from_logs(spark, logs, trained[0].prefix, f"{tmp_path}/b")
    )


def test_training_interrupted_before_publish_resumes_under_same_prefix(
    spark, odd, files, tmp_path
):
    args = (
        spark,
        *files,
        Warehouse(spark, odd).major_metros,
        str(tmp_path),
        FEW_STEPS_SETTINGS,
    )
    scratch_dir = Path(urlparse(scratch_path(spark, "any")).path).parent
    scratch_paths_before = set(scratch_dir.iterdir())
    with stopped_before("_PUBLISHED"):
        train_from_logs(*args)
    report_df = (
        train_from_logs(*args)
        .filter("weights IS NOT NULL")
        .select("model_id", "weights")
    )
    assert set(scratch_dir.iterdir()) == scratch_paths_before
    assert_rows_equal(Release.in_service(spark, str(tmp_path)).models(), report_df)
    assert len(list(tmp_path.glob("json/*.json"))) == report_df.count()


def test_scored_day_is_excluded_from_training(spark, odd, files, log_rows, tmp_path):
    metros_df = Warehouse(spark, odd).major_metros
    scores_df = train_and_score_newest_day(
        spark, *files, metros_df, f"{tmp_path}/all", str(tmp_path), FEW_STEPS_SETTINGS
    )
    train_files = {
        name: lines
        for name, lines in odd_tables.make_log_files().items()
        if "0302" not in name
    }
    logs = write_files(tmp_path / "logs", train_files)
    train_from_logs(
        spark, logs, files[1], metros_df, f"{tmp_path}/earlier", FEW_STEPS_SETTINGS
    )
    models = dict(Release(spark, f"{tmp_path}/earlier").models().collect())
    latest_points = brute_force.points(
        odd, (row for row in log_rows if row["file_day"] == "20240302")
    )
    assert_rows_equal(scores_df, expected_scores(latest_points, models))


def test_per_file_headers_retain_files_with_different_schemas(
    spark, files, trained, tmp_path
):
    lenient_options = LogOptions(stop_on_bad_header=False)
    counts = [
        predict_from_logs(
            spark,
            files[0],
            trained[0].prefix,
            str(tmp_path),
            settings=Settings(logs=options),
        ).count()
        for options in (lenient_options, replace(lenient_options, own_headers=True))
    ]
    assert counts[0] < counts[1]


def test_sampled_national_model_is_comparable_to_class_weighted_fit(spark, medium):
    rows = sorted(releases.train_national_job(spark, medium).collect())
    assert [row.place for row in rows] == list(range(1, len(rows) + 1))
    assert rows == sorted(rows, key=lambda row: (-row.weight, *row[1:4]))
    weights = np.zeros(brute_force.width(medium))
    weights[[row.column_no - 1 for row in rows]] = [row.weight for row in rows]
    problem = brute_force.national(medium)
    assert problem.objective(weights) <= problem.objective(problem.fit()[0]) + 0.02
    weighted_accuracy = problem.shares @ (
        (problem.matrix @ weights > 0) == problem.labels
    )
    assert abs(rows[0].accuracy - weighted_accuracy) <= 3 / math.sqrt(rows[0].n_test)


def test_metro_job_handles_metros_without_training_samples(spark, small):
    rows = releases.train_metros_job(spark, small).collect()
    points = brute_force.points(small)
    assert {row.model_id for row in rows} == brute_force.load_listed_metros(small)
    assert {row.weights is None for row in rows} == {True, False}
    for row in rows:
        model_points = filter_points_for_model(points, row.model_id)
        assert (row.n_users, row.n_leads) == (
            len(model_points),
            sum(point.label for point in model_points),
        )
        assert (row.weights is None) == (row.n_train == 0)
        assert (row.accuracy is None) == (row.n_train == 0 or row.n_test == 0)
        observed_features = {
            feature for point in model_points for feature in point.features
        }
        assert set(np.flatnonzero(row.weights or [])) <= observed_features


def test_resumed_training_matches_uninterrupted_run(spark, odd):
    points, expected = brute_force.points(odd), []
    for model_id in {"0", *brute_force.load_listed_metros(odd)}:
        weights, n_steps = DenseProblem(
            filter_points_for_model(points, model_id), brute_force.width(odd)
        ).fit()
        expected.append(
            (model_id, n_steps, len(used(weights)), np.abs(weights).sum(), 1)
        )
    assert_rows_equal(releases.train_resume(spark, odd), expected)


def test_restart_fits_only_uncommitted_models(spark, odd, tmp_path):
    model_ids_df = spark.createDataFrame(
        [("0",), ("501",), ("502",)], "model_id STRING"
    )
    release = Release(spark, str(tmp_path))
    master_df = Warehouse(spark, odd).master
    args = (
        labeled_points(spark, odd),
        master_df,
        model_ids_df,
        release,
        FEW_STEPS_SETTINGS,
        3,
    )

    assert train_in_stages(*args, should_stop=lambda: True) == ["0"]
    with stopped_before("_COMPLETE"):
        train_in_stages(*args)
    assert not release.is_published()

    assert train_in_stages(*args) == ["501", "502"]
    assert sorted(row.model_id for row in release.models().collect()) == [
        "0",
        "501",
        "502",
    ]
    contents_before = read_file_contents(tmp_path)
    assert train_in_stages(*args) == []
    assert read_file_contents(tmp_path) == contents_before


@pytest.mark.parametrize("folder", ["odd", "small"], indirect=True)
def test_warm_start(spark, folder):
    points, expected = brute_force.points(folder), []
    for model_id, initial_weights in brute_force.load_saved_weights(folder).items():
        model_points = filter_points_for_model(points, model_id)
        weights, n_steps = (
            DenseProblem(model_points, len(initial_weights)).fit(start=initial_weights)
            if model_points
            else (initial_weights, 0)
        )
        expected += [(model_id, *pair, n_steps) for pair in used(weights)]
    assert_rows_equal(releases.warm_start_refit(spark, folder), expected)


def expected_promotions(folder):
    rows = brute_force.table(folder, "impressions")
    n_features = brute_force.width(folder)
    split_day = min(row["log_day"] for row in rows) + timedelta(days=7)
    train_points = brute_force.points(
        folder, (row for row in rows if row["log_day"] < split_day)
    )
    test_points = brute_force.points(
        folder, (row for row in rows if row["log_day"] >= split_day)
    )
    for model_id, champion in brute_force.load_saved_weights(folder).items():
        train = filter_points_for_model(train_points, model_id)
        test = filter_points_for_model(test_points, model_id)
        challenger = DenseProblem(train, n_features).fit()[0] if train else None
        old_loss = DenseProblem(test, n_features).loss(champion) if test else None
        new_loss = (
            DenseProblem(test, n_features).loss(challenger) if train and test else None
        )
        promoted = new_loss is not None and new_loss < old_loss - 0.001
        yield (
            model_id,
            len(train),
            len(test),
            old_loss,
            new_loss,
            promoted,
        ), challenger


def test_promotion_report(spark, small):
    expected = [row for row, _ in expected_promotions(small)]
    assert_rows_equal(releases.retrain_and_promote(spark, small), expected)


def test_new_release_replaces_models_only_with_promoted_challengers(
    spark, odd, tmp_path
):
    tables = Warehouse(spark, odd)
    release = Release(spark, str(tmp_path))
    report_df = promote_better_models(
        tables.impressions, tables.master, tables.saved_models, release
    )
    expected = list(expected_promotions(odd))
    assert_rows_equal(report_df, (row for row, _ in expected))
    promoted_models = {
        row[0]: pytest.approx(challenger) for row, challenger in expected if row[-1]
    }
    assert 0 < len(promoted_models) < len(expected)
    assert (
        dict(release.models().collect())
        == dict(odd_tables.SAVED_MODELS) | promoted_models
    )


def test_backfill_fills_missing_days_and_overwrites_only_requested_days(
    spark, odd, tmp_path
):
    tables = Warehouse(spark, odd)
    scores = DailyTable(spark, str(tmp_path))
    inputs = (tables.impressions, tables.master, tables.saved_models)
    days = sorted({row["log_day"] for row in brute_force.table(odd, "impressions")})

    assert (
        backfill_scores(*inputs, scores, days_per_write=2, should_stop=lambda: True)
        == days[:2]
    )
    assert backfill_scores(*inputs, scores) == days[2:]
    assert backfill_scores(*inputs, scores) == []
    assert_matches_sql(scores.read(), odd, PREDICT_BACKFILL_SQL)

    rows_before = scores.read().collect()
    empty_models_df = tables.saved_models.limit(0)
    backfill_scores(*inputs[:2], empty_models_df, scores, days[1], days[1], redo=True)
    expected = [
        (*row[:3], "0", row.n_features, 0.5) if row[0] == days[1] else row
        for row in rows_before
    ]
    assert_rows_equal(scores.read(), expected)
    assert spark.read.parquet(str(tmp_path)).count() == len(expected)
