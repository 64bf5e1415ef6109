"""Tests for releases built from JSON models or extended segment lists, and their exports."""

import json
import math

import numpy as np
import pytest

from leadloom.config import SegmentRules, Settings
from leadloom.plans.predict import (
    score_and_export,
    predict_from_json,
    predict_from_logs,
)
from leadloom.plans.publish import publish_models
from leadloom.plans.retrain import retrain_with_new_segments
from leadloom.sources.releases import Release
from leadloom.sources.tables import SnapshotTable
from leadloom.sources.warehouse import Warehouse
from tests import odd_tables
from tests.helpers import assert_rows_equal, read_file_contents, write_files
from tests.odd_tables import HEADER, LEAD


def sigmoid(margin: float) -> float:
    return 1 / (1 + math.exp(-margin))


def write_log_file(folder, *impressions: tuple[str, str, str]) -> str:
    lines = [
        f"t^{metro_id}^Ash^jy={tag}^{segments}"
        for tag, metro_id, segments in impressions
    ]
    return write_files(folder, {"hour.gz": [HEADER, *lines]})


def test_json_import_preserves_all_weights(spark, odd, tmp_path):
    weights = {
        "104": 2.0,
        "105": -1.0,
        "999": 1.5,
        "0104": 0.25,
        " 104": 0.125,
        "7": 9,
        LEAD: 9,
    }
    json_files = {
        "0.json": [json.dumps([0, weights])],
        "501.json": ["[501, {}]"],
        "empty file.json": [],
    }
    cases = {
        ("shared column", "9", "105"): ("0", -1.0),
        ("both of them", "9", "104|105|104"): ("0", 1.0),
        ("unlisted", "9", "999"): ("0", 1.5),
        ("exact text", "9", "0104, 104,00104"): ("0", 0.375),
        ("excluded", "9", f"7,{LEAD}"): ("0", 0),
        ("no keys", "501", "104"): ("501", 0),
    }
    json_dir = write_files(tmp_path / "json", json_files)
    logs = write_log_file(tmp_path / "logs", *cases)
    settings = Settings(SegmentRules(ignored_ids=(7,)))
    for _ in range(2):
        predict_from_json(
            spark, json_dir, f"{tmp_path}/v1", logs, str(tmp_path), None, settings
        )
    scores = spark.read.parquet(f"{tmp_path}/scores").select(
        "user_tag", "model_id", "score"
    )
    assert_rows_equal(
        scores, [(row[0], model_id, sigmoid(m)) for row, (model_id, m) in cases.items()]
    )
    assert json.loads((tmp_path / "v1/json/0.json").read_text()) == [0, weights]
    rejected = Release(spark, f"{tmp_path}/v1").report("rejected_files").read()
    assert rejected.collect() == [("empty file.json", "not_json", "")]

    before = read_file_contents(tmp_path / "v1")
    impressions = Warehouse(spark, odd).impressions
    retrained = retrain_with_new_segments(
        impressions.limit(0), f"{tmp_path}/v1", f"{tmp_path}/v2"
    )
    assert json.loads((tmp_path / "v2/json/0.json").read_text()) == [0, weights]
    assert (
        retrained.rules() == settings.segments
        and read_file_contents(tmp_path / "v1") == before
    )
    with pytest.raises(FileExistsError):
        predict_from_json(
            spark, retrained.json_folder, f"{tmp_path}/v1", logs, str(tmp_path)
        )


def test_reports_missing_national_model_and_moved_segments(
    spark, odd, tmp_path, caplog
):
    tables = Warehouse(spark, odd)
    metro_only = tables.model_set._replace(
        models=tables.saved_models.filter("model_id = '501'")
    )
    publish_models(Release(spark, f"{tmp_path}/v1"), metro_only)
    logs = write_log_file(tmp_path / "logs", ("a", "501", "103"), ("b", "9", "103"))
    master_dir = write_files(
        tmp_path / "list", {"new.csv": [*odd_tables.MASTER_LINES, "14,103,Moved"]}
    )
    scores = predict_from_logs(spark, logs, f"{tmp_path}/v1", str(tmp_path), master_dir)
    assert_rows_equal(
        scores.select("user_tag", "score"), [("a", sigmoid(0.25)), ("b", 0.5)]
    )
    assert "no national model" in caplog.text
    assert (
        SnapshotTable(spark, f"{tmp_path}/scores").notes()["has_national_model"]
        is False
    )
    assert_rows_equal(
        SnapshotTable(spark, f"{tmp_path}/reports/moved_segments").read(),
        [("103", 3, 14)],
    )


def test_export_overwrites_previous_output_with_plain_json_lines(spark, odd, tmp_path):
    publish_models(Release(spark, f"{tmp_path}/v1"), Warehouse(spark, odd).model_set)
    previous_logs = write_log_file(tmp_path / "mon", ("gone", "9", ""))
    score_and_export(spark, previous_logs, f"{tmp_path}/v1", f"{tmp_path}/out")

    tag = ' ü,"😀\\'
    logs = write_log_file(
        tmp_path / "tue", (tag, "501", "103"), ("", "8", "102"), ("", "9", "102")
    )
    metro_names = spark.createDataFrame([("Ash",)], "metro_name STRING")
    score_and_export(spark, logs, f"{tmp_path}/v1", f"{tmp_path}/out", metro_names)
    lines = "".join(
        file.read_text() for file in (tmp_path / "out/list").rglob("part-*")
    )
    exported_rows = [json.loads(line).values() for line in lines.splitlines()]
    assert_rows_equal(exported_rows, [(tag, sigmoid(0.25)), *[("", sigmoid(0.1))] * 2])
    assert {file.name for file in tmp_path.glob("out/models/*.json")} == {
        "0.json",
        "501.json",
    }


def test_export_and_publish_refuse_to_replace_unmanaged_directories(
    spark, odd, tmp_path
):
    model_set = Warehouse(spark, odd).model_set
    releases_folder = tmp_path / "models"
    publish_models(Release(spark, f"{releases_folder}/v1"), model_set)
    logs = write_log_file(tmp_path / "logs", ("a", "9", ""))
    before = read_file_contents(releases_folder)
    with pytest.raises(FileExistsError, match="in the way"):
        score_and_export(spark, logs, str(releases_folder), str(tmp_path))
    with pytest.raises(FileExistsError, match="in the way"):
        publish_models(Release(spark, str(tmp_path)), model_set)
    assert read_file_contents(releases_folder) == before
