"""Tests for streaming jobs across restarts, late data and micro-batch replays."""

import os
from datetime import date, datetime, timedelta, timezone
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from leadloom.config import Descent, SegmentRules, Settings
from leadloom.operators.profiles import (
    PROFILE,
    explode_tokens,
    label_agg,
    segments_agg,
    with_profile_keys,
)
from leadloom.operators.scoring import score_points
from leadloom.queries.logs import LOG_ROWS_MIXED_LAYOUTS_SQL
from leadloom.sources.logs import parse_log_lines
from leadloom.sources.warehouse import SCHEMAS, Warehouse
from leadloom.streaming import views
from leadloom.streaming.ingest import LogIngest
from leadloom.streaming.refresh import ModelRefresh
from leadloom.streaming.runner import StreamingUpsertTable, read_impression_stream
from leadloom.streaming.traffic import HourlyTraffic
from tests import brute_force, odd_tables
from tests.brute_force import Point, DenseProblem
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    configured,
    stopped_before,
    write_files,
)
from tests.odd_tables import LEAD, OTHER_LEAD

NOON = datetime(2024, 3, 1, 12, tzinfo=timezone.utc)
LONG_AGO = NOON - timedelta(days=400)


def view(impression_id, event_time, tag, segments, metro_id="501"):
    return (
        impression_id,
        date(2024, 3, 1),
        12,
        event_time,
        metro_id,
        "Ash",
        f"jy={tag}",
        segments,
    )


def delete_last_commit(folder):
    """Simulate a crash between writing the last batch and committing it to the checkpoint."""
    commits = folder / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits.iterdir() if path.name.isdigit()
    )
    (commits / str(last_batch_id)).unlink()
    (commits / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that lands rows, runs a job and reruns it after a simulated crash."""

    def run(start_query, rows):
        landing = f"{tmp_path}/landing"
        df = spark.createDataFrame(rows, SCHEMAS["impressions"])
        df.coalesce(1).write.mode("append").parquet(landing)
        start_query(read_impression_stream(spark, landing)).awaitTermination()
        delete_last_commit(tmp_path)
        start_query(read_impression_stream(spark, landing)).awaitTermination()

    return run


def test_profile_state_accumulates_across_restarts(spark, tmp_path, deliver):
    table = StreamingUpsertTable(spark, str(tmp_path), PROFILE)

    def start_query(stream):
        return table.start(views.build_streaming_profiles(stream))

    deliver(start_query, [view(1, NOON, "a", "2,1"), view(2, None, "b", None, None)])
    empty_profile = ("b", "", [""], 0, None, None)
    assert_rows_equal(
        table.read(), [("a", "501", ["1", "2"], 0, NOON, NOON), empty_profile]
    )
    deliver(start_query, [view(3, LONG_AGO, "a", f"1|{LEAD}")])
    updated_profile = ("a", "501", ["1", LEAD, "2"], 1, LONG_AGO, NOON)
    assert_rows_equal(table.read(), [updated_profile, empty_profile])


def expected_streaming_profiles(impressions):
    """Compute the expected `build_streaming_profiles` output by exploding every impression."""
    time_aggs = F.min("event_time").alias("first_seen"), F.max("event_time").alias(
        "last_seen"
    )
    tokens = explode_tokens(with_profile_keys(impressions))
    return tokens.groupBy(*PROFILE).agg(
        segments_agg(), label_agg(SegmentRules()), *time_aggs
    )


def test_segment_lists_are_deduplicated_before_explode(spark, monkeypatch):
    monkeypatch.setattr(
        views, "explode_tokens", explode_spy := Mock(wraps=explode_tokens)
    )
    rows = [
        view(n, NOON + timedelta(seconds=n), "ab"[n % 2], "1,2,3") for n in range(100)
    ]
    views.build_streaming_profiles(
        spark.createDataFrame(rows, SCHEMAS["impressions"]).coalesce(1)
    )
    assert explode_spy.call_args.args[0].count() == 2


def test_segment_list_deduplication_preserves_profiles_and_state(
    spark, tmp_path, deliver
):
    table = StreamingUpsertTable(spark, str(tmp_path), PROFILE)
    first_batch = [view(1, NOON, "a", "2,1"), view(2, None, "b", None, None)]
    segment_lists = [None, "", ",", "1|2,3", f" 1|{LEAD}|"]
    second_batch = [
        view(3, time, "a", ids)
        for ids in segment_lists
        for time in (None, NOON, LONG_AGO)
    ]
    second_batch += [
        *first_batch,
        *first_batch,
        (4, date(2024, 3, 1), 12, None, None, None, None, None),
    ]
    deliver(
        lambda stream: table.start(expected_streaming_profiles(stream)), first_batch
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        for rows in second_batch, []:
            deliver(
                lambda stream: table.start(views.build_streaming_profiles(stream)), rows
            )
    all_impressions = spark.createDataFrame(
        first_batch + second_batch, SCHEMAS["impressions"]
    )
    assert_rows_equal(table.read(), expected_streaming_profiles(all_impressions))


def test_running_stream_processes_new_files(spark, tmp_path):
    landing = tmp_path / "landing"
    table = StreamingUpsertTable(spark, str(tmp_path), PROFILE)
    landing.mkdir()
    query = table.start(
        views.build_streaming_profiles(read_impression_stream(spark, str(landing))),
        "1 second",
    )
    try:
        for segment in ("1", "2"):
            df = spark.createDataFrame(
                [view(1, None, "a", segment)], SCHEMAS["impressions"]
            )
            df.write.parquet(f"{tmp_path}/{segment}")
            (tmp_path / segment).rename(landing / segment)
            # Wait twice: a file listing started before the rename may end the first wait early.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(table.read(), [("a", "501", ["1", "2"], 0, None, None)])


def test_streaming_scores_include_all_batches(spark, odd, tmp_path, deliver):
    tables = Warehouse(spark, odd)
    table = StreamingUpsertTable(spark, str(tmp_path), PROFILE)

    def start_query(stream):
        return table.start(
            views.build_streaming_scores(stream, tables.master, tables.saved_models)
        )

    deliver(start_query, [view(1, NOON, "a", "101,103")])
    assert table.read().first().score == pytest.approx(0.4378235)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deliver(
            start_query,
            [view(2, None, "a", "103,104,105"), view(3, None, "b", "", "9")],
        )
    assert_rows_equal(
        table.read(), [("a", "501", 0, "501", 3, 0.5), ("b", "9", 0, "0", 0, 0.5)]
    )


def test_earlier_event_replaces_recorded_first_lead(spark, tmp_path, deliver):
    table = StreamingUpsertTable(spark, str(tmp_path), ["user_tag"])

    def start_query(stream):
        return table.start(views.first_leads(stream))

    null_time_row = view(1, None, "a", LEAD, "1")
    empty_tag_row = view(3, NOON, "", LEAD)
    deliver(start_query, [null_time_row, view(2, NOON, "a", LEAD), empty_tag_row])
    assert_rows_equal(table.read(), [("a", NOON, int(LEAD), "501", 1)])
    deliver(start_query, [view(4, LONG_AGO, "a", f"{LEAD},{OTHER_LEAD}", "7")])
    assert_rows_equal(table.read(), [("a", LONG_AGO, int(OTHER_LEAD), "7", 2)])


@pytest.mark.parametrize(("close_after", "old_views"), [(None, 2), ("10 days", 1)])
def test_late_rows_update_hourly_window_unless_behind_watermark(
    spark, tmp_path, deliver, close_after, old_views
):
    job = HourlyTraffic(spark, str(tmp_path), close_after)
    end_of_hour = NOON + timedelta(seconds=3599.999)
    next_hour = NOON + timedelta(hours=1)
    boundary_id_rows = [
        view(row_id, NOON, "", ",")
        for row_id in (-(2**63), -1, 32767, 65535, 2**63 - 1)
    ]
    deliver(job.start, [*boundary_id_rows, view(7, LONG_AGO, "", "")])
    duplicate_id_rows = [
        view(-1, end_of_hour, "a", ""),
        view(65535, NOON, "", "1"),
        view(-1, None, "a", "1"),
    ]
    deliver(
        job.start,
        [*duplicate_id_rows, view(-1, next_hour, "a", "1"), view(8, LONG_AGO, "", "")],
    )
    assert_rows_equal(
        job.hours.read(),
        [
            (NOON, "501", 5, 1, 1),
            (next_hour, "501", 1, 1, 1),
            (LONG_AGO, "501", old_views, 0, 0),
        ],
    )


def test_traffic_batch_reads_only_affected_day_partitions(spark, tmp_path, deliver):
    job = HourlyTraffic(spark, str(tmp_path))
    deliver(job.start, [view(1, LONG_AGO, "a", "1")])
    for file in tmp_path.glob("blocks/*/*/*.parquet"):
        # Corrupt the file on purpose so that any batch reading this day's partition would fail.
        file.write_bytes(b"unreadable")
    deliver(job.start, [view(2, NOON, "a", "1")])
    assert_rows_equal(
        job.hours.read(), [(hour, "501", 1, 1, 1) for hour in (LONG_AGO, NOON)]
    )


def test_model_refresh_warm_starts_from_previous_version_once_per_batch(
    spark, odd, tmp_path, deliver
):
    job = ModelRefresh(spark, str(tmp_path), Settings(descent=Descent(max_steps=3)))
    master = Warehouse(spark, odd).master
    n_features = brute_force.width(odd)

    def start_query(stream):
        return job.start(stream, master)

    deliver(start_query, [view(1, NOON, "a", "102"), view(2, NOON, "b", "103")])
    first_weights = DenseProblem(
        [Point("a", "", 0, [1], 1), Point("b", "", 0, [2], 1)], n_features
    ).path()[3]
    assert job.model.read().collect() == [("0", pytest.approx(first_weights), 2, 0)]

    deliver(start_query, [view(3, NOON, "a", LEAD)])
    points = [Point("a", "", 1, [1], 1), Point("b", "", 0, [2], 0.5)]
    second_weights = DenseProblem(points, n_features).path(start=first_weights)[3]
    assert job.model.read().collect() == [("0", pytest.approx(second_weights), 2, 1)]
    margins = score_points(job.points.read(), job.model.read()).select(
        "user_tag", "margin"
    )
    assert_rows_equal(margins, [("a", second_weights[1]), ("b", second_weights[2])])


def test_ingests_each_file_exactly_once(spark, odd, tmp_path):
    job = LogIngest(spark, str(tmp_path))
    landing = tmp_path / "landing"
    files = list(odd_tables.make_log_files().items())
    write_files(landing, dict(files[2:]))
    job.start(str(landing), files_per_batch=3).awaitTermination()

    delete_last_commit(tmp_path)
    write_files(landing, dict(files[:2]))
    os.utime(landing / files[0][0], (LONG_AGO.timestamp(),) * 2)
    for failure_point in "rows/_journal/version=3/_COMPLETE", "rows/file_day=":
        with stopped_before(failure_point):
            job.start(str(landing)).awaitTermination()
    job.start(str(landing)).awaitTermination()

    assert_matches_sql(job.rows.read(), odd, LOG_ROWS_MIXED_LAYOUTS_SQL)
    batch_result = parse_log_lines(Warehouse(spark, odd).log_lines, own_headers=True)
    assert_rows_equal(job.malformed.read(), batch_result.malformed)


def test_ingest_preserves_relative_paths_of_files_with_same_name(spark, tmp_path):
    job = LogIngest(spark, str(tmp_path))
    landing = tmp_path / "landing"
    for collector in "c[0]", "c1":
        write_files(
            landing / collector,
            {"ads_20250101.gz": [odd_tables.HEADER, "t^1^Ash^jy=a^1"]},
        )
        job.start(str(landing)).awaitTermination()
    expected = [
        (f"{collector}/ads_20250101.gz", 2, "20250101") for collector in ("c[0]", "c1")
    ]
    assert_rows_equal(
        job.rows.read().select("file_name", "line_no", "file_day"), expected
    )
