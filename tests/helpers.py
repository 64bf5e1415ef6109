"""Test helpers for comparing results and writing job input files."""

import gzip
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from leadloom.sources.paths import StoragePath
from leadloom.sources.warehouse import SCHEMAS


def run_sql(folder: str, sql: str) -> list[dict]:
    """Run a DuckDB query against the input tables in `folder` and return its rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the query result."""
    expected = run_sql(folder, sql)
    if expected:
        assert df.columns == list(expected[0])
    assert_rows_equal(df, (row.values() for row in expected))


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows are equal, ignoring order and allowing for floating-point error."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(v, 1e-9, 1e-9) if isinstance(v, float) else v
                for v in expected_row
            ]
            assert actual_row == approx_row, f"{actual_row} instead of {expected_row}"


def write_files(folder: Path, files: dict[str, list[str]]) -> str:
    """Write lines to text files, compressing any named ``*.gz``, and return a glob for them."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        content = "".join(f"{line}\n" for line in lines).encode()
        (folder / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    return f"{folder}/*"


def read_file_contents(folder: Path) -> dict[Path, bytes]:
    """Snapshot every file under `folder` so a test can later verify that nothing changed."""
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


@contextmanager
def configured(spark: SparkSession, options: dict[str, str | None]) -> Iterator[None]:
    """Temporarily override Spark session options. A value of None unsets the option."""

    def apply_options(values: dict[str, str | None]) -> None:
        for key, value in values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

    original_options = {key: spark.conf.get(key, None) for key in options}
    apply_options(options)
    try:
        yield
    finally:
        apply_options(original_options)


@contextmanager
def stopped_before(name: str, spared: int = 0) -> Iterator[None]:
    """Inject a failure into moves whose target contains `name`, and assert that the block raises.

    The first `spared` matching moves are allowed to succeed.
    """
    original_move_to = StoragePath.move_to
    match_counter = count()

    def move_or_fail(source: StoragePath, target: StoragePath) -> None:
        if name in target.uri and next(match_counter) >= spared:
            raise OSError("stopped by the test")
        original_move_to(source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="by the test"
    ):
        patch.setattr(StoragePath, "move_to", move_or_fail)
        yield


def _sorted_rows(rows: DataFrame | Iterable) -> list[list]:
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    normalized = [
        [v.timestamp() if isinstance(v, datetime) else v for v in row] for row in rows
    ]

    def sort_key(row: list) -> tuple:
        floats = [value for value in row if isinstance(value, float)]
        return repr([value for value in row if not isinstance(value, float)]), floats

    return sorted(normalized, key=sort_key)
