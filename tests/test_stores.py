"""Tests for the daily incremental stores across failures, replays and out-of-order days."""

import re
from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import coalesce, col, lit, raise_error, when

from leadloom.operators import profiles
from leadloom.operators.periods import log_days
from leadloom.plans.predict import daily_scores
from leadloom.plans.stores import ProfileStore, ScoreStore
from leadloom.queries.scores import SCORE_STORE_UPSERT_SQL
from leadloom.queries.visitors import PROFILE_STORE_MERGE_SQL
from leadloom.sources.scratch import materialize, materialize_by
from leadloom.sources.tables import DailyTable
from leadloom.sources.warehouse import SCHEMAS, Warehouse
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    configured,
    stopped_before,
)
from tests.odd_tables import LEAD

DAYS = [date(2024, 3, day) for day in range(1, 10)]


def with_failing_column(df, col_name):
    """Return the DataFrame with a column that fails the job when a task evaluates it."""
    error_expr = when(col("log_day").isNotNull(), raise_error("stopped"))
    return df.withColumn(col_name, coalesce(error_expr, col_name))


def test_profile_store_recovers_from_failure_with_out_of_order_days(
    spark, odd, tmp_path
):
    impressions = Warehouse(spark, odd).impressions
    days = log_days(impressions)
    store = ProfileStore(spark, str(tmp_path))
    store.merge_day(impressions, days[3])
    before = store.read().collect()
    with pytest.raises(PySparkException, match="stopped"):
        store.merge_day(with_failing_column(impressions, "metro_id"), days[0])
    assert_rows_equal(store.read(), before)

    restarted = ProfileStore(spark, str(tmp_path))
    assert restarted.catch_up(impressions) == days[:3] + days[4:]
    restarted.merge_day(impressions, days[1])
    assert_matches_sql(restarted.read(), odd, PROFILE_STORE_MERGE_SQL)


def test_merge_shuffles_stored_rows_once(spark, odd, tmp_path, plan_of, monkeypatch):
    store = ProfileStore(spark, str(tmp_path))
    plans = []
    upsert = store.table.upsert

    def explain_and_upsert(updates, **metadata):
        plans.append(plan_of(updates))
        return upsert(updates, **metadata)

    monkeypatch.setattr(store.table, "upsert", explain_and_upsert)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        store.catch_up(Warehouse(spark, odd).impressions)
        assert_matches_sql(store.read(), odd, PROFILE_STORE_MERGE_SQL)
    assert plans[-1].count("SortMergeJoin") == 1
    # Expect one shuffle to aggregate the day's profiles and one for the stored rows.
    assert plans[-1].partition(str(tmp_path))[0].count("Exchange") == 2


def test_profile_backfill_scans_archive_once_per_week(
    spark, tmp_path, plan_of, monkeypatch
):
    events = [(0, "501", "jy=a", "2,1")] * 2 + [(2, "501", "jy=a", f"2|{LEAD}")]
    events += [(0, None, None, None), (1, "", "jy=", ""), (1, "501", "jy=b", ",")]
    rows = [
        (1, DAYS[n], 0, None, metro, None, tag, ids) for n, metro, tag, ids in events
    ]
    archive = tmp_path / "impressions.parquet"
    spark.createDataFrame(rows, SCHEMAS["impressions"]).write.parquet(str(archive))
    store = ProfileStore(spark, f"{tmp_path}/store")
    plans = []
    upsert = store.table.upsert

    def corrupt_archive_and_upsert(updates, **metadata):
        for file in archive.glob("*.parquet"):
            # Corrupt the file on purpose so that a second scan of the archive would fail.
            file.write_bytes(b"unreadable")
        plans.append(plan_of(updates))
        return upsert(updates, **metadata)

    monkeypatch.setattr(store.table, "upsert", corrupt_archive_and_upsert)
    impressions = Warehouse(spark, str(tmp_path)).impressions
    assert store.catch_up(impressions.limit(0)) == [] and store.read().isEmpty()
    assert store.catch_up(impressions) == DAYS[:3]
    expected = [
        ("a", "501", ["1", LEAD, "2"], 1, DAYS[0], DAYS[2], 2, DAYS[2]),
        ("b", "501", [""], 0, DAYS[1], DAYS[1], 1, None),
        ("", "", [""], 0, DAYS[0], DAYS[1], 2, None),
    ]
    assert_rows_equal(store.read(), expected)
    for day, plan in zip(DAYS[:3], plans, strict=True):
        assert str(day) in plan.partition("PartitionFilters: [")[2].partition("]")[0]


def test_profile_backfill_scales_shuffle_partitions_by_day_count(
    spark, tmp_path, plan_of, monkeypatch
):
    events = [(day, ids) for day in DAYS[:2] for ids in (None, "1", "1")]
    rows = [(1, day, 0, None, None, None, None, ids) for day, ids in events]
    store = ProfileStore(spark, str(tmp_path))
    plans = []

    def explain_and_materialize(df, columns):
        plans.append(plan_of(df))
        return materialize_by(df, columns)

    monkeypatch.setattr(profiles, "materialize_by", explain_and_materialize)
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        store.catch_up(spark.createDataFrame(rows, SCHEMAS["impressions"]))
        plans.append(plan_of(store.read()))
    partition_counts = [
        set(re.findall(r"hashpartitioning\(.*, (\d+)\), ENSURE", plan))
        for plan in plans
    ]
    assert partition_counts == [{"6"}, {"3"}]
    assert_rows_equal(store.read(), [("", "", ["", "1"], 0, DAYS[0], DAYS[1], 2, None)])


def test_score_store_recovers_from_failure_with_out_of_order_days(spark, odd, tmp_path):
    tables = Warehouse(spark, odd)
    scores = materialize(
        daily_scores(tables.impressions, tables.master, tables.saved_models)
    )
    days = log_days(scores)
    store = ScoreStore(spark, str(tmp_path))
    store.upsert_day(scores, days[4])
    before = store.read().collect()
    with pytest.raises(PySparkException, match="stopped"):
        store.upsert_day(with_failing_column(scores, "score"), days[5])
    store.upsert_day(scores.withColumn("score", lit(0.0)), days[4])
    assert_rows_equal(store.read(), before)

    restarted = ScoreStore(spark, str(tmp_path))
    for index in (0, 5, 2, 3, 1):
        assert days[index] in restarted.missing(days)
        restarted.upsert_day(scores, days[index])
    assert_matches_sql(restarted.read(), odd, SCORE_STORE_UPSERT_SQL)


@pytest.fixture(scope="module")
def nine_days(spark, tmp_path_factory):
    """Build daily scores (day index / 10) with null keys, duplicate rows and an empty day."""
    days_by_profile = {
        ("often", "501"): [0, 1, 2, 6, 7, 8],
        ("gaps", "501"): [1, 3, 8],
        ("twice", "501"): [2, 2, 5, 5],
        ("", ""): [0],
        (None, "501"): [1, 2],
        ("nowhere", None): [6, 7, 8],
    }
    rows = [
        (DAYS[n], *profile, "0", n / 10)
        for profile, indices in days_by_profile.items()
        for n in indices
    ]
    rows += [(DAYS[n], "unscored", "9", None, None) for n in (3, 7)]
    schema = (
        "log_day DATE, user_tag STRING, metro_id STRING, model_id STRING, score DOUBLE"
    )
    table = DailyTable(spark, str(tmp_path_factory.mktemp("scores")))
    table.replace_days(spark.createDataFrame(rows, schema), DAYS)
    return table


LATEST_SCORES = [
    ("often", "501", DAYS[8], "0", 0.8, 0.7, DAYS[0]),
    ("gaps", "501", DAYS[8], "0", 0.8, 0.3, DAYS[1]),
    ("twice", "501", DAYS[5], "0", 0.5, 0.2, DAYS[2]),
    ("", "", DAYS[0], "0", 0.0, None, DAYS[0]),
    (None, "501", DAYS[2], "0", 0.2, None, DAYS[2]),
    ("nowhere", None, DAYS[8], "0", 0.8, None, DAYS[8]),
    ("unscored", "9", DAYS[7], None, None, None, DAYS[3]),
]


def test_score_backfill_reads_store_once_per_week(spark, nine_days, tmp_path):
    store = ScoreStore(spark, str(tmp_path))
    store.table = Mock(wraps=store.table, spark=spark)
    assert store.catch_up(nine_days) == DAYS
    assert_rows_equal(store.read(), LATEST_SCORES)
    assert store.table.upsert.call_count == len(DAYS)
    # The first week skips the read because the store does not exist yet.
    assert store.table.read_for_join.call_count == 1


def test_score_backfill_failure_preserves_committed_days(spark, nine_days, tmp_path):
    store = ScoreStore(spark, str(tmp_path))
    with stopped_before("version=3/_COMPLETE"):
        store.catch_up(nine_days)
    after_two_days = [
        ("often", "501", DAYS[1], "0", 0.1, 0.0, DAYS[0]),
        ("gaps", "501", DAYS[1], "0", 0.1, None, DAYS[1]),
        ("", "", DAYS[0], "0", 0.0, None, DAYS[0]),
        (None, "501", DAYS[1], "0", 0.1, None, DAYS[1]),
    ]
    assert_rows_equal(store.read(), after_two_days)

    restarted = ScoreStore(spark, str(tmp_path))
    restarted.upsert_day(nine_days.read(), DAYS[7])
    assert restarted.catch_up(nine_days) == DAYS[2:7] + DAYS[8:]
    restarted.upsert_day(nine_days.read().withColumn("score", lit(1.0)), DAYS[0])
    assert_rows_equal(restarted.read(), LATEST_SCORES)
