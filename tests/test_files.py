"""Tests for reading and writing raw logs, the master list and coefficient files."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import col, concat, lit

from leadloom.config import LogOptions
from leadloom.operators.quality import extend_master_list
from leadloom.plans.prepare import ingest_logs, store_features
from leadloom.plans.publish import import_coefficients
from leadloom.queries.logs import LOG_ROWS_MIXED_LAYOUTS_SQL, MALFORMED_LOG_LINES_SQL
from leadloom.queries.models import coefficient_file_audit
from leadloom.queries.shared_sql import LOG_ROWS
from leadloom.sources.coefficients import (
    validate_coefficient_files,
    write_coefficient_files,
)
from leadloom.sources.logs import LogError, read_log_files
from leadloom.sources.master_list import (
    ENTRY_COLUMNS,
    load_master_list,
    write_master_list,
)
from leadloom.sources.tables import SnapshotTable
from leadloom.sources.text_files import read_text, write_named_files
from leadloom.sources.warehouse import Warehouse
from tests import odd_tables
from tests.helpers import assert_matches_sql, assert_rows_equal, configured, write_files
from tests.odd_tables import HEADER


def test_logs_are_parsed_with_first_header(spark, odd, tmp_path):
    files = {"a_empty.gz": [], **odd_tables.make_log_files()}
    log = read_log_files(spark, write_files(tmp_path, files))
    assert_matches_sql(log.rows, odd, f"WITH {LOG_ROWS} SELECT * FROM log_rows")
    assert_matches_sql(log.malformed, odd, MALFORMED_LOG_LINES_SQL)
    assert log.lines.count() == sum(map(len, files.values()))


def test_logs_are_parsed_with_per_file_headers(spark, odd, tmp_path):
    log = read_log_files(
        spark, write_files(tmp_path, odd_tables.make_log_files()), own_headers=True
    )
    assert_matches_sql(log.rows, odd, LOG_ROWS_MIXED_LAYOUTS_SQL)
    assert dict(log.bad_headers.collect()) == {
        "ads_20240302_01.gz": "Metro,AudienceSegmentIds",
        "stub.gz": "MetroId,Metro,CustomTargeting,AudienceSegmentIds",
    }


@pytest.mark.parametrize("own_headers", [False, True])
def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, own_headers):
    lines = [HEADER, *(f"t^{line_no}^Ash^jy=v^101" for line_no in range(2, 600))]
    patterns = [
        write_files(tmp_path / day, {"hour.log": lines}) for day in ("mon", "tue")
    ]
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        assert read_text(spark, patterns).rdd.getNumPartitions() > 8
        rows_df = read_log_files(spark, patterns, own_headers).rows
        expected = [
            (f"{day}/hour.log", n, str(n))
            for day in ("mon", "tue")
            for n in range(2, 600)
        ]
        assert_rows_equal(rows_df.select("file_name", "line_no", "metro_id"), expected)


def test_same_name_files_stay_distinct_and_reruns_overwrite_parquet(spark, tmp_path):
    name = "ads_20250101_07.gz"
    log_line = "t^501^Ash^jy=a^101"
    write_files(
        tmp_path / "19990101",
        {name: [HEADER, log_line, log_line, "t^501^Ash^jy=b^102,103"]},
    )
    write_files(tmp_path / "c1", {name: [HEADER, "t^501^Ash^jy=a^", "cut"]})
    master = write_files(tmp_path / "list", {"master.csv": odd_tables.MASTER_LINES})
    for _ in range(2):
        ingest_logs(spark, f"{tmp_path}/*/*.gz", f"{tmp_path}/out")
        store_features(spark, f"{tmp_path}/*/*.gz", master, f"{tmp_path}/out")

    rows_df = spark.read.parquet(f"{tmp_path}/out/rows").select(
        "file_name", "line_no", "file_day"
    )
    line_keys = [
        *((f"19990101/{name}", line_no) for line_no in (2, 3, 4)),
        (f"c1/{name}", 2),
    ]
    assert_rows_equal(rows_df, [(*key, 20250101) for key in line_keys])
    points_df = spark.read.parquet(f"{tmp_path}/out/points")
    actual_df = points_df.select("user_tag", "features", "n_lines", "n_files")
    assert_rows_equal(actual_df, [("a", [4], 3, 2), ("b", [1, 2], 1, 1)])


def test_read_text_accepts_globs_and_comma_separated_paths(spark, tmp_path):
    write_files(tmp_path, {f"{name}.gz": [name] for name in "abcd"})
    lines_df = read_text(spark, f"{tmp_path}/{{a,b}}.gz,{tmp_path}/d.*")
    assert sorted(row.raw_line for row in lines_df.collect()) == ["a", "b", "d"]


@pytest.mark.parametrize(
    ("lines", "options", "table"),
    [
        (["Time^Metro", "t^Ash"], LogOptions(), "bad_headers"),
        ([HEADER, "t^501"], LogOptions(stop_on_malformed=True), "malformed_log_lines"),
    ],
)
def test_invalid_records_are_quarantined_before_raising(
    spark, tmp_path, lines, options, table
):
    log = read_log_files(spark, write_files(tmp_path / "logs", {"a.gz": lines}))
    with pytest.raises(LogError, match="a.gz"):
        log.set_aside(str(tmp_path), options)
    assert SnapshotTable(spark, f"{tmp_path}/{table}").read().count() == 1


def test_write_named_files_sorts_lines_and_never_overwrites(spark, tmp_path):
    lines_df = spark.range(3000).select(
        concat(lit("part= "), col("id") % 3).alias("file_name"),
        (-col("id")).alias("line_no"),
        col("id").cast("string").alias("raw_line"),
    )
    write_named_files(lines_df, str(tmp_path))
    with pytest.raises(FileExistsError):
        write_named_files(lines_df.limit(1), str(tmp_path))
    file_names = sorted(
        path.name for path in tmp_path.iterdir() if not path.name.startswith(".")
    )
    assert file_names == ["part= 0", "part= 1", "part= 2"]
    assert (tmp_path / "part= 0").read_text().split() == [
        str(n) for n in range(2997, -1, -3)
    ]


def test_load_master_list_parses_entries_and_records_rejected_lines(spark, tmp_path):
    path = write_files(tmp_path / "list", {"master.csv": odd_tables.MASTER_LINES})
    entries = [
        tuple(row) for row in load_master_list(spark, path, str(tmp_path)).collect()
    ]
    assert entries[:7] == [
        (1, 101, "Lofts"),
        (2, 102, "Décor"),
        (2, 102, "Zebra"),
        (3, 103, '"Farms'),
        (4, 104, ""),
        (4, 105, "Shares a column"),
        (5, 101, "Lofts again"),
    ]
    assert len(entries) == 13
    rejected_df = SnapshotTable(spark, f"{tmp_path}/rejected_master_lines").read()
    reasons = [
        (16, "retired"),
        (17, "retired"),
        *((n, "malformed") for n in range(18, 26)),
    ]
    assert_rows_equal(rejected_df.select("line_no", "reason"), reasons)


def test_extend_master_list_round_trips_and_is_idempotent(spark, odd, tmp_path):
    tables = Warehouse(spark, odd)
    extended_df = extend_master_list(tables.master, tables.impressions)
    write_master_list(extended_df, f"{tmp_path}/new.csv")
    lines = (tmp_path / "new.csv").read_text().splitlines()
    assert lines[:2] == odd_tables.MASTER_LINES[:2]
    assert lines[-4:] == ["14,900,", "15,901,", "16,17531650,", "17,175320100,"]
    loaded_df = load_master_list(spark, f"{tmp_path}/new.csv", str(tmp_path))
    assert_rows_equal(loaded_df, extended_df.select(*ENTRY_COLUMNS))
    assert extend_master_list(loaded_df, tables.impressions).filter("is_new").isEmpty()


def test_coefficient_files_are_plain_json_keyed_by_segment(spark, odd, tmp_path):
    weights = [9.0, 0.1 + 0.2, None, 5e-324, -1 / 3]
    models_df = spark.createDataFrame(
        [("501", weights), ("0501", [1.0])], "model_id STRING, weights ARRAY<DOUBLE>"
    )
    write_coefficient_files(models_df, Warehouse(spark, odd).master, str(tmp_path))
    (file,) = Path(tmp_path).glob("*.json")
    model_id, weights_by_segment = json.loads(file.read_text())
    assert (file.name, model_id, len(weights_by_segment)) == ("501.json", 501, 11)
    nonzero_weights = {
        key: weight for key, weight in weights_by_segment.items() if weight
    }
    assert nonzero_weights == {
        "101": -1 / 3,
        "102": 0.1 + 0.2,
        "104": 5e-324,
        "105": 5e-324,
    }


def test_invalid_and_superseded_coefficient_files_are_rejected(spark, odd, tmp_path):
    reasons = {
        "a_501.json": "superseded",
        **dict.fromkeys(["c_501.json", "empty.json", "trailing.json"], "not_json"),
        **dict.fromkeys(
            ["three.json", "quoted_id.json", "decimal_id.json"], "wrong_shape"
        ),
        "pairs.json": "wrong_shape",
        **dict.fromkeys(
            ["quoted.json", "null.json", "true.json"], "weight_not_a_number"
        ),
    }
    tables = Warehouse(spark, odd)
    import_coefficients(tables.coefficient_files, tables.master, str(tmp_path))
    rejected_df = SnapshotTable(spark, f"{tmp_path}/rejected_files").read()
    assert dict(rejected_df.select("file_name", "reason").collect()) == reasons

    valid = [
        ("a_0.json", "0", "accepted", 4, 4),
        ("a_501.json", "501", "superseded", 1, 1),
        ("b_501.json", "501", "accepted", 3, 2),
        ("a_502.json", "502", "accepted", 1, 0),
    ]
    invalid = [
        (name, None, reason, None, None)
        for name, reason in reasons.items()
        if reason != "superseded"
    ]
    assert_rows_equal(coefficient_file_audit(spark, odd), valid + invalid)


def test_json_is_parsed_strictly(spark):
    # Synthetic, deliberately malformed JSON.
    texts = [
        '[1, {"a": NaN}]',
        "[1, {'a': 1}]",
        '[01, {"a": 1}]',
        '[1, {"a": 1,}]',
        "[" * 100_000,
    ]
    files_df = spark.createDataFrame(
        list(zip("abcde", texts)), "file_name STRING, json_text STRING"
    )
    assert {row.status for row in validate_coefficient_files(files_df).collect()} == {
        "not_json"
    }
