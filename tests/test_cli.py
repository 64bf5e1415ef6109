"""Tests for the command-line interface."""

import pytest

from leadloom.cli import STATE_STORE, main
from leadloom.sources.releases import Release
from leadloom.sources.tables import AppendTable, DailyTable, SnapshotTable, Table
from tests import odd_tables
from tests.helpers import assert_rows_equal, configured, read_file_contents, write_files


@pytest.fixture
def logs(tmp_path):
    return write_files(tmp_path / "logs", odd_tables.make_log_files())


@pytest.fixture
def master(tmp_path):
    return write_files(tmp_path / "master", {"master.csv": odd_tables.MASTER_LINES})


def run(command: str) -> int:
    return main(command.split())


def test_train_then_predict(spark, logs, master, tmp_path, capsys):
    metros = write_files(tmp_path / "metros", {"metros.txt": ["Ash", ""]})
    train_cmd = f"train {logs} --master-list {master} --metros {metros} --prefix {tmp_path}/models/v1"
    assert (
        run(f"{train_cmd} --max-steps 2 --ignored-ids 101,102 --prefer-exact-names")
        == 0
    )
    assert "accuracy" in capsys.readouterr().out
    saved_models = Release(spark, f"{tmp_path}/models/v1").saved_so_far().collect()
    assert {(row.model_id, row.n_steps, row.weights[1]) for row in saved_models} == {
        ("0", 2, 0),
        ("501", 2, 0),
    }
    assert run(train_cmd) == 1

    scores = SnapshotTable(spark, f"{tmp_path}/out/scores")
    predict_cmd = f"predict {logs} --prefix {tmp_path}/models --output {tmp_path}/out"
    for option, model_ids in (("", {"0", "501"}), ("--national-only", {"0"})):
        assert run(f"{predict_cmd} {option}") == 0
        assert {row.model_id for row in scores.read().collect()} == model_ids


def test_errors_are_logged_and_exit_nonzero(spark, logs, tmp_path, caplog):
    assert run(f"ingest {logs} --output {tmp_path}/out --stop-on-malformed") == 1
    assert run(f"predict {logs} --prefix {tmp_path}/none --output {tmp_path}/out") == 1
    assert run(f"ingest {tmp_path}/none/* --output {tmp_path}/out") == 1
    for message in (
        "malformed_log_lines",
        "no published release",
        "Path does not exist",
    ):
        assert message in caplog.text
    with pytest.raises(SystemExit):
        run(
            f"train {logs} --master-list list.csv --prefix {tmp_path}/v1 --train-share 7"
        )


def test_features_and_imported_models(spark, odd, logs, master, tmp_path):
    assert (
        run(
            f"features {logs} --master-list {master} --output {tmp_path} --drop-untagged"
        )
        == 0
    )
    tags = {
        row.user_tag
        for row in SnapshotTable(spark, f"{tmp_path}/points").read().collect()
    }
    assert "proxy" in tags and "" not in tags

    files = write_files(tmp_path / "json", {"0.json": ['[0, {"102": 0.5, "900": 1}]']})
    assert run(f"import-json {files} --prefix {tmp_path}/v1") == 0
    assert Release(spark, f"{tmp_path}/v1").models().collect() == [("0", [0.5, 1])]
    assert (
        run(f"backfill --tables {odd} --models {tmp_path}/v1 --output {tmp_path}/daily")
        == 0
    )
    scores = {
        round(row.score, 4)
        for row in Table(spark, f"{tmp_path}/daily").read().collect()
    }
    assert scores == {0.5, 0.6225, 0.7311, 0.8176}


def test_scoring_uses_master_list_and_rules_from_release(spark, odd, tmp_path):
    rules_arg = "--ignored-ids 103"
    models_arg = f"--models {tmp_path}/v1"
    assert run(f"publish --tables {odd} --prefix {tmp_path}/v1 {rules_arg}") == 0
    assert run(f"backfill --tables {odd} --output {tmp_path}/before {rules_arg}") == 0
    remapped_lines = list(
        enumerate([*odd_tables.MASTER_LINES, "14,102,Listed again"], 1)
    )
    tables_arg = f"--tables {odd_tables.write(tmp_path, master_lines=remapped_lines)}"
    assert run(f"backfill {tables_arg} {models_arg} --output {tmp_path}/after") == 0
    assert_rows_equal(
        *(Table(spark, f"{tmp_path}/{name}").read() for name in ("after", "before"))
    )
    with pytest.raises(SystemExit):
        run(f"backfill {tables_arg} {models_arg} --output {tmp_path}/after {rules_arg}")

    assert (
        run(
            f"retrain warm {tables_arg} {models_arg} --prefix {tmp_path}/v2 --max-steps 0"
        )
        == 0
    )
    new_release = Release(spark, f"{tmp_path}/v2")
    weights = dict(new_release.models().collect())["0"]
    assert (weights[1], weights[13], new_release.rules().ignored_ids) == (
        0,
        0.1,
        (103,),
    )


def test_commands_write_to_requested_output_paths(spark, odd, logs, tmp_path):
    assert run(f"export-json --tables {odd} --output {tmp_path}/json") == 0
    assert run(f"extend-list --tables {odd} --output {tmp_path}/new.csv") == 0
    assert (tmp_path / "new.csv").read_text().endswith("17,175320100,\n")
    scoring_args = f"--prefix {tmp_path}/releases/v1 --output {tmp_path}/out"
    assert run(f"predict {logs} --json {tmp_path}/json {scoring_args}") == 0
    assert run(f"score-list {logs} {scoring_args} --national-only") == 0
    assert [file.name for file in tmp_path.glob("out/models/*.json")] == ["0.json"]
    n_scores = Table(spark, f"{tmp_path}/out/scores").read().count()
    assert spark.read.json(f"{tmp_path}/out/list").count() == n_scores

    first_day_rows = [
        row for row in odd_tables.impressions() if row[1] == odd_tables.FIRST_DAY
    ]
    tables = odd_tables.write(tmp_path, impressions=first_day_rows)
    assert run(f"store profiles --tables {tables} --output {tmp_path}/store") == 0
    rescore_cmd = (
        f"rescore --profiles {tmp_path}/store {scoring_args.replace('/v1', '')}"
    )
    assert run(rescore_cmd) == 0
    assert run(f"withdraw {tmp_path}/releases/v1") == 0
    assert run(rescore_cmd) == 1
    assert run(f"load {logs} --archive {tmp_path}/archive") == 0


def test_query_and_backfill_read_tables_directory(spark, odd, tmp_path, capsys):
    assert run(f"query class_balance --tables {odd}") == 0
    assert "lead_copies" in capsys.readouterr().out
    assert (
        run(f"backfill --tables {odd} --output {tmp_path} --last-day 2024-02-25") == 0
    )
    assert DailyTable(spark, str(tmp_path)).days() == [odd_tables.FIRST_DAY]


@pytest.mark.parametrize("store", ["profiles", "scores", "reach"])
def test_store_is_noop_when_up_to_date(spark, tmp_path, store):
    february_rows = [row for row in odd_tables.impressions() if row[1].month == 2]
    command = f"store {store} --tables {odd_tables.write(tmp_path, impressions=february_rows)}"
    assert run(f"{command} --output {tmp_path}/out") == 0
    contents_before = read_file_contents(tmp_path / "out")
    assert run(f"{command} --output {tmp_path}/out") == 0
    assert contents_before and read_file_contents(tmp_path / "out") == contents_before


@pytest.mark.parametrize("method", ["fresh", "warm", "promote"])
def test_retraining_publishes_a_release(spark, odd, tmp_path, method):
    assert (
        run(f"retrain {method} --tables {odd} --prefix {tmp_path} --max-steps 1") == 0
    )
    assert {"0", "501"} <= dict(Release(spark, str(tmp_path)).models().collect()).keys()
    assert (tmp_path / "json/501.json").exists() and (
        tmp_path / "master_list.csv"
    ).exists()
    assert not Release(spark, str(tmp_path)).report("top_variables").read().isEmpty()


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("logs", "rows"),
        ("profiles", "rows"),
        ("first-leads", "rows"),
        ("traffic", "hours"),
        ("scores", "rows"),
        ("model", "model"),
    ],
)
def test_streams_stop_when_caught_up(spark, odd, logs, tmp_path, job, table):
    source_path = logs if job == "logs" else f"{odd}/impressions.*"
    options = {
        "scores": f"--tables {odd}",
        "model": f"--tables {odd} --max-steps 2",
    }.get(job, "")
    with configured(spark, {STATE_STORE: None}):
        assert run(f"stream {job} {source_path} --output {tmp_path}/out {options}") == 0
        assert "RocksDB" in spark.conf.get(STATE_STORE)
    table_cls = AppendTable if job == "logs" else Table
    assert not table_cls(spark, f"{tmp_path}/out/{table}").read().isEmpty()
