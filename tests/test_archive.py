"""Tests for loading log files into the archive. All lines, valid or malformed, are synthetic."""

from datetime import date, datetime, timezone

import pytest

from leadloom.plans.archive import Archive
from leadloom.sources.warehouse import Warehouse
from tests.helpers import (
    assert_rows_equal,
    read_file_contents,
    stopped_before,
    write_files,
)

HEADER = (
    "Time^ImpressionId^MetroId^Metro^CustomTargeting^AudienceSegmentIds^Device^Device"
)
FIELDS = ("501", " Ash", "", "1,2")


def line(impression_id: object, time: str = "", *extra_fields: str) -> str:
    return "^".join([time, str(impression_id), *FIELDS, *extra_fields])


def test_load_casts_fields_and_records_rejection_reasons(spark, tmp_path):
    invalid_times = [
        "2025-02-30T07:00:00",
        "2025-05-19T24:00:00",
        "2025-05-19 07:00:00",
        "2025-5-9T7:0:0",
    ]
    files = {
        "ads_20250519_07.gz": [
            HEADER,
            *[line("007", "2025-05-12T07:03:09", "", "second")] * 2,
            *(line(8, time) for time in invalid_times),
            *(line(impression_id) for impression_id in ("", " 9", "-9", "1" * 19)),
            HEADER,
            "cut^1",
        ],
        "ads_20250230_07.gz": [HEADER, line(1)],
        "ads_20250519_24.gz": [HEADER, line(1)],
        "ads.gz": [HEADER, line(1)],
        "ads_20250520_23.gz": [
            "SlotþCreativeSizeþMetroIdþMetroþCustomTargetingþAudienceSegmentIdsþImpressionId",
            "þ".join(["s", "1x1", *FIELDS, "5"]),
        ],
    }
    archive = Archive(spark, f"{tmp_path}/impressions.parquet")
    archive.load(write_files(tmp_path / "20990101_01", files))
    event_time = datetime(2025, 5, 12, 7, 3, 9, tzinfo=timezone.utc)
    day_hour = (date(2025, 5, 19), 7)
    assert_rows_equal(
        archive.read(),
        [
            *[(7, *day_hour, event_time, *FIELDS, None, "")] * 2,
            *[(8, *day_hour, None, *FIELDS, None, None)] * 4,
            (5, date(2025, 5, 20), 23, None, *FIELDS, "1x1", None),
        ],
    )
    assert Warehouse(spark, str(tmp_path)).impressions.count() == 7
    assert_rows_equal(
        [
            (row[0].rpartition("/")[2], *row[1:3])
            for row in archive.rejected_lines().collect()
        ],
        [
            *(
                ("ads_20250519_07.gz", line_no, "bad_impression_id")
                for line_no in range(8, 12)
            ),
            ("ads_20250519_07.gz", 13, "too_short"),
            *((name, 2, "bad_day_or_hour") for name in list(files)[1:4]),
        ],
    )


def test_files_are_loaded_exactly_once_across_interruptions_and_reruns(spark, tmp_path):
    archive = Archive(spark, f"{tmp_path}/archive")
    logs = f"{tmp_path}/logs/*/*"
    write_files(tmp_path / "logs/c0", {"20250101_00.gz": [HEADER, line(1), "cut"]})
    assert len(archive.load(logs)) == 1
    first_partition = read_file_contents(tmp_path / "archive/log_day=2025-01-01")

    for collector in "c0", "c1":
        new_files = {
            f"2025010{day}_00.gz": [HEADER, line(day), "cut"] for day in (2, 3)
        }
        write_files(tmp_path / "logs" / collector, new_files)
    for failure_point, n_allowed in ("_COMPLETE", 0), ("archive/log_day=", 1):
        with stopped_before(failure_point, n_allowed):
            archive.load(logs)
    assert archive.load(logs) == archive.load(f"{tmp_path}/logs/c1") == []

    stored_df = spark.read.parquet(f"{tmp_path}/archive").select("impression_id")
    assert_rows_equal(stored_df, [(1,), (2,), (2,), (3,), (3,)])
    assert archive.rejected_lines().count() == 5
    assert (
        read_file_contents(tmp_path / "archive/log_day=2025-01-01") == first_partition
    )


def test_load_rejects_archive_not_partitioned_by_day(spark, odd, tmp_path):
    Warehouse(spark, odd).impressions.write.parquet(f"{tmp_path}/archive")
    with pytest.raises(FileExistsError, match="not divided"):
        Archive(spark, f"{tmp_path}/archive").load(f"{tmp_path}/logs")
