"""Tests for output tables, releases and scratch storage across failures and reruns."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from leadloom.operators.joins import apply_bloom_filter
from leadloom.sources.releases import Release
from leadloom.sources.scratch import materialize, scratch_path, scratch_scope
from leadloom.sources.tables import AppendTable, DailyTable, SnapshotTable, UpsertTable
from leadloom.sources.warehouse import Warehouse
from tests import odd_tables
from tests.helpers import (
    assert_rows_equal,
    configured,
    read_file_contents,
    stopped_before,
)


def test_failed_write_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.replace(spark.range(2), stage="first")
    failing_df = spark.range(9).withColumn(
        "id", when(col("id") == 8, raise_error("stopped"))
    )
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(failing_df.select(col("id").cast("bigint")), stage="second")
    assert_rows_equal(table.read(), [(0,), (1,)])
    assert table.notes() == {"stage": "first"}

    assert_rows_equal(table.replace(spark.range(5, 6)), [(5,)])
    assert table.superseded() == [f"{tmp_path}/_superseded/version=1"]
    assert_rows_equal(spark.read.parquet(str(tmp_path)).select("id"), [(5,)])


def test_data_without_commit_marker_is_ignored(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    with stopped_before("_COMPLETE"):
        table.replace(spark.range(3))
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(7, 8))
    assert_rows_equal(spark.read.parquet(str(tmp_path)).select("id"), [(7,)])


def test_append_is_atomic_and_prunes_journal(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    with stopped_before("_COMPLETE"):
        table.append(spark.range(50, 60), batch=0)
    assert not table.exists()
    with stopped_before(".parquet", spared=1):
        table.append(spark.range(0, 3, numPartitions=3), batch=1)
    assert table.notes() == {"batch": 1}
    for row_id in range(3, 6):
        table.append(spark.range(row_id, row_id + 1))
    assert_rows_equal(table.read(), spark.range(6))
    assert_rows_equal(spark.read.parquet(str(tmp_path)), spark.range(6))
    assert len(list(tmp_path.glob("_journal/version=*"))) == 1


def test_partitioned_table_preserves_schema_even_when_empty(spark, tmp_path):
    df = spark.createDataFrame([("00000001", 1), (None, 2)], "file_day STRING, n INT")
    table = SnapshotTable(spark, str(tmp_path))
    assert_rows_equal(table.replace(df, ["file_day"]), df)
    empty_df = table.replace(df.limit(0), ["file_day"])
    assert empty_df.isEmpty() and empty_df.dtypes == df.dtypes


def test_replace_days_overwrites_only_specified_days(spark, tmp_path):
    days = [date(2024, 1, day) for day in (1, 2, 3)]
    schema = "log_day DATE, run INT"
    table = DailyTable(spark, str(tmp_path))
    table.replace_days(spark.createDataFrame([(day, 1) for day in days], schema), days)
    table.replace_days(spark.createDataFrame([(days[1], 2)], schema), days[1:])
    assert table.days() == days
    assert_rows_equal(table.read(), [(days[0], 1), (days[1], 2)])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)).select("log_day", "run"), table.read()
    )


def test_upsert_compaction_preserves_data(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["id"], max_changes=3, part=col("id") % 2)
    expected = {}
    for run in range(7):
        assert table.upsert(spark.range(run, run + 3).withColumn("run", lit(run))) == {
            0,
            1,
        }
        expected |= dict.fromkeys(range(run, run + 3), run)
        assert_rows_equal(table.read(), expected.items())
    assert_rows_equal(table.read(parts=[1], keys=spark.range(5)), [(1, 1), (3, 3)])
    for partition in 0, 1:
        assert (
            len({Path(file).parent for file in table.read([partition]).inputFiles()})
            <= 3
        )


def test_upsert_table_rejects_unpartitioned_data(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path)).replace(spark.range(1))
    with pytest.raises(ValueError, match="not divided"):
        UpsertTable(spark, str(tmp_path), ["id"]).read()


def test_upsert_table_read_applies_window_only_to_deltas(spark, tmp_path, plan_of):
    table = UpsertTable(spark, str(tmp_path), ["id"], part=lit(0))
    for df in (
        spark.range(1000),
        spark.range(3),
        spark.sql("SELECT CAST(NULL AS BIGINT) AS id"),
    ):
        table.upsert(df)
    before_window, _, under_window = plan_of(table.read()).partition("Window")
    assert "version=1" in before_window and "version=1" not in under_window
    assert "hashpartitioning" not in before_window
    assert table.read().count() == 1001


def test_base_is_bloom_filtered_before_shuffle_when_keys_are_not_broadcast(
    spark, tmp_path, plan_of
):
    table = UpsertTable(spark, str(tmp_path), ["id"])
    keys = spark.range(0, 50_000, 100)
    table.upsert(spark.range(50_000))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_rows_equal(table.read(keys=keys), keys)
        above_base_scan = plan_of(table.read(keys=keys)).partition("FileScan")[0]
        assert "sieve_bits" in above_base_scan.rpartition("Exchange")[2]
        assert (
            500 <= apply_bloom_filter(spark.range(50_000), keys, ["id"]).count() < 510
        )


def test_deltas_and_base_are_bloom_filtered_before_shuffle(spark, tmp_path, plan_of):
    table = UpsertTable(spark, str(tmp_path), ["id"], part=lit(0))
    null_key_df = spark.sql("SELECT CAST(NULL AS BIGINT) AS id")
    for run, df in enumerate(
        [spark.range(900).union(null_key_df), spark.range(600), null_key_df]
    ):
        table.upsert(df.withColumn("run", lit(run)))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matched_df = table.read(keys=spark.range(0, 1500, 400).union(null_key_df))
        above_scans = plan_of(matched_df).split("FileScan")[:-1]
        assert_rows_equal(matched_df, [(0, 1), (400, 1), (800, 0), (None, 2)])
    assert above_scans and all(
        "sieve_bits" in s.rpartition("Exchange")[2] for s in above_scans
    )


def test_release_is_visible_to_scoring_only_after_publish(spark, odd, tmp_path):
    tables = Warehouse(spark, odd)
    old = Release(spark, f"{tmp_path}/v9")
    new = Release(spark, f"{tmp_path}/v10")
    old.save(tables.saved_models)
    old.publish(tables.master)
    before = read_file_contents(tmp_path / "v9")

    new.save(tables.saved_models.limit(1))
    with pytest.raises(FileNotFoundError):
        new.models()
    assert Release.in_service(spark, str(tmp_path)).prefix == old.prefix
    new.publish(tables.master)
    assert Release.in_service(spark, str(tmp_path)).prefix == new.prefix
    new.withdraw()
    assert Release.in_service(spark, str(tmp_path)).prefix == old.prefix
    assert Release.in_service(spark, new.prefix).models().count() == 1

    with pytest.raises(FileExistsError):
        old.save(tables.saved_models)
    assert read_file_contents(tmp_path / "v9") == before
    assert_rows_equal(old.models(), odd_tables.SAVED_MODELS)
    assert_rows_equal(old.master_list(), tables.master)


def test_scratch_scope_drops_only_its_own_tables(spark):
    def input_files_exist(df):
        return all(Path(urlparse(file).path).exists() for file in df.inputFiles())

    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        assert materialize(outer_df) is outer_df
        scoped_df = materialize(outer_df.distinct())
        assert input_files_exist(scoped_df)
    assert input_files_exist(outer_df) and not input_files_exist(scoped_df)


def test_scratch_path_is_under_checkpoint_dir(spark):
    path = scratch_path(spark, "anything")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert path.startswith(checkpoint_dir)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_path(cluster_session, "anything")
