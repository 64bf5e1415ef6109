"""Test the reports on a small synthetic dataset against manually calculated results.

The dataset has nine profiles, listed with their label, model and margin::

    a/501  1  501   2.0      b/501  0  501   2.0      c/501  0  501  -1.0
    a/502  0  0     1.0      b/502  0  0     2.0      d/502  1  0     0.0   excluded ids only
    e/''   0  0     0.0   no segments                 ''/502 0  0     0.0   unknown ids only
    f/777  0  777   0.0   a null weight

The two leads each have a sample weight of 0.5 * (9 // 2) = 2; all other profiles have 0.5.
"""

from datetime import date, datetime, timedelta, timezone
from math import exp, log

import pytest

from leadloom.cli import get_available_queries
from tests import odd_tables
from tests.helpers import assert_rows_equal
from tests.odd_tables import IGNORED, LEAD

FIRST = date(2024, 1, 1)
SECOND = date(2024, 1, 2)
EIGHTH = date(2024, 1, 8)


def s(margin: float) -> float:
    return 1 / (1 + exp(-margin))


def loss(margin: float, label: int) -> float:
    return log(1 + exp(margin)) - label * margin


def psi(*bin_groups: tuple[int, float, float]) -> float:
    """Compute the population stability index from ``(bin count, daily share, baseline share)``."""
    return sum(n * (p - q) * log(p / q) for n, p, q in bin_groups)


def view(impression_id, day, hour, offset_minutes, metro_id, metro, tag, segments):
    hour_start = datetime(day.year, day.month, day.day, hour, tzinfo=timezone.utc)
    event_time = (
        None
        if offset_minutes is None
        else hour_start + timedelta(minutes=offset_minutes)
    )
    return (
        impression_id,
        day,
        hour,
        event_time,
        metro_id,
        metro,
        tag and f"jy={tag}",
        segments,
    )


TABLES = {
    "impressions": [
        view(1, FIRST, 0, 0, "501", "Ash", "a", "101"),
        *[view(2, FIRST, 0, 5, "501", "ASH", "b", "101,101")] * 2,
        view(3, FIRST, 1, -1, "502", "Elm", "b", "101|102"),
        view(4, FIRST, 1, None, None, None, "e", None),
        view(5, SECOND, 3, 0, "502", "Elm", "d", f"{LEAD},{IGNORED}"),
        view(3, SECOND, 3, 0, "502", "Elm", None, " 0101,900,none,900"),
        view(6, SECOND, 3, 0, "501", "", "c", "103"),
        view(7, EIGHTH, 0, 0, "501", "Ash", "a", f"102,{LEAD}"),
        view(8, EIGHTH, 0, 0, "502", "Old Elm", "a", "101,900"),
        view(9, EIGHTH, 0, 0, "777", None, "f", "101"),
        view(10, EIGHTH, 0, 0, "502", "Elm", "b", ","),
    ],
    "master_lines": list(
        enumerate(
            [
                *("Column,Id,Name", "1,101,Lofts", "1,101,Attics", "2,102,Barns"),
                *(
                    "1,103,Moved",
                    "3,103,Farms",
                    "3,104,Twin",
                    f"5,{LEAD},Lead",
                    f"6,{IGNORED},",
                ),
            ]
        )
    ),
    "saved_models": [
        ("0", [1.0, 1.0, 0.5]),
        ("501", [2.0, 0.0, -1.0]),
        ("777", [None, 0.5]),
        ("888", [1.0]),
    ],
    "major_metros": [("Ash",), ("Elm",), ("Elm",), ("Old",)],
    "coefficient_files": [
        ("0.json", f'[0, {{"900": 1, "103": 2, "{LEAD}": 5}}]'),
        ("777.json", "[777, {}]"),
    ],
    "log_lines": [
        (file_name, line_number, line)
        for file_name, lines in {
            "a": [odd_tables.HEADER, "", "1^2", "^^^^^", "^^^^^^", odd_tables.HEADER],
            "b": [odd_tables.HEADER],
            "c": ["TimeþMetro", "1þ2", "1^2"],
            "d": ["Time", "1^2"],
        }.items()
        for line_number, line in enumerate(lines, 1)
    ],
}

# Gradients of the national model (total sample weight 7.5) and model 501 (total sample weight 3).
NATIONAL_GRADIENT_1 = (2 * (s(2) - 1) + 0.5 * s(2) + 1.5 * s(1)) / 7.5
NATIONAL_GRADIENT_2 = (2 * (s(2) - 1) + 0.5 * s(2)) / 7.5
METRO_1 = (2 * (s(2) - 1) + 0.5 * s(2)) / 3
METRO_2 = 2 * (s(2) - 1) / 3


@pytest.fixture(scope="module")
def tiny(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("tiny"), **TABLES)


def test_top_prospects_breaks_ties_by_tag(spark, tmp_path):
    tied_impressions = [
        view(n, FIRST, 0, 0, "502", "Elm", f"v{n}", "101") for n in range(10, 40)
    ]
    data_dir = odd_tables.write(tmp_path, **TABLES | {"impressions": tied_impressions})
    expected = [("502", rank, f"v{rank + 9}", "0", s(1)) for rank in range(1, 26)]
    assert_rows_equal(
        get_available_queries()["top_prospects"](spark, data_dir), expected
    )
