"""Small input tables with data quality issues. All tags, names and malformed files are synthetic."""

import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

LEAD = "17532010"
OTHER_LEAD = "17531770"
UNLISTED_LEAD = "17531650"
IGNORED = "17553490"
FIRST_DAY = date(2024, 2, 25)
HEADER = "Time^MetroId^Metro^CustomTargeting^AudienceSegmentIds^Device"

SCHEMAS = {
    "impressions": {
        "impression_id": pa.int64(),
        "log_day": pa.date32(),
        "log_hour": pa.int32(),
        "event_time": pa.timestamp("us", "UTC"),
        "metro_id": pa.string(),
        "metro": pa.string(),
        "custom_targeting": pa.string(),
        "audience_segment_ids": pa.string(),
    },
    "log_lines": {
        "file_name": pa.string(),
        "line_no": pa.int64(),
        "raw_line": pa.string(),
    },
    "master_lines": {"line_no": pa.int64(), "raw_line": pa.string()},
    "major_metros": {"metro_name": pa.string()},
    "saved_models": {"model_id": pa.string(), "weights": pa.list_(pa.float64())},
    "coefficient_files": {"file_name": pa.string(), "json_text": pa.string()},
}

MASTER_LINES = [
    "ColumnNo,SegmentId,SegmentName",
    "1,101,Lofts",
    "1,101,Lofts",
    "2,102,Décor",
    "2,102,Zebra",
    ' 003 , 0103 ,"Farms, large"',
    "4,104,",
    "4,105,Shares a column",
    "5,101,Lofts again",
    "7,6017690610,Beyond 32 bits",
    f"8,{LEAD},Enquiry",
    f"9,{IGNORED},Home values",
    f"10,{OTHER_LEAD},Other enquiry",
    "12,112,Never seen",
    "13,113,After the models were trained",
    "6,NULL,Retired",
    "6,xNULLx",
    "6,null,Lower case",
    "0,120,No column",
    "-1,121,Negative",
    "1234567890,122,Too long",
    "11,١٢,Other digits",
    "11,\t123,Tab",
    "11,124",
    "",
    "ColumnNo,SegmentId,SegmentName",
]

METRO_NAMES = ["Ash", "Ash", "St. Elm (North)", "Évry", "Nowhere", "Oak"]
METROS = [
    ("501", "Ash"),
    ("501", "ASH"),
    ("501", "Ash"),
    ("502", "Ashby"),
    ("503", "St. Elm (North)"),
    ("504", "Sto Elm North"),
    ("505", " Évry "),
    ("506", None),
    (" 0507", "Oak"),
    ("0501", "Ash"),
    ("0", ""),
    ("n/a", "Oak"),
    ("", "Ash"),
    (None, None),
]
EDGE_CASE_TARGETING = [
    None,
    "",
    "pos=top",
    "jy=",
    "JY=v1",
    "oldjy=v2;jy=v3",
    "ref=jy=v4",
    "jy=v5=x",
    "jy=V1",
    "jy=v1 ",
    'jy=ü,"😀\\',
    "jy=～",
    "kw=" + "é" * 5000 + ";jy=v6",
]
EDGE_CASE_SEGMENTS = [
    None,
    "",
    ",",
    "|",
    ",|",
    "none",
    "101,102|103",
    "0101| 102|103 ",
    "101,101,",
    "900,9000000000000000000,901",
    f"{IGNORED}",
    f"0{LEAD}, {LEAD},{LEAD}0",
    f"{LEAD}|{OTHER_LEAD}",
    f"{UNLISTED_LEAD}",
]
SAVED_MODELS = [
    ("0", [9.0, 0.1, 0.2, -0.3, 0.7, 4.0, 0.0, 5.0, 5.0]),
    ("501", [0.0, None, 0.25, 0.25, -0.5, 0.0, 0.25]),
    ("503", []),
    (
        "504",
        [0.0, -40.0, 40.0, 0.1, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.3, 0.0, 2.0, 2.0],
    ),
    ("777", [0.5, 1e-12]),
    ("n/a", [0.0, 0.1234567890123456]),
    ("", [0.0, 0.0, 1e-7]),
]
COEFFICIENT_FILES = [
    (
        "a_0.json",
        f'[0, {{"101": 1, "102": -2.5e-1, "900": 0.5, "{LEAD}": 3, "101": 0.75}}]',
    ),
    ("a_501.json", '[501, {"101": 9.0}]'),
    ("b_501.json", ' [501,\n {"0101": 0.5, "": 0.25, "103": 0.0}] '),
    ("c_501.json", '[501, {"101": 7.0'),
    ("a_502.json", '[502, {"104": null, "104": 0.0}]'),
    ("empty.json", ""),
    ("trailing.json", '[503, {"101": 1.0}] x'),
    ("three.json", '[503, {"101": 1.0}, 1]'),
    ("quoted_id.json", '["503", {"101": 1.0}]'),
    ("decimal_id.json", '[503.0, {"101": 1.0}]'),
    ("pairs.json", '[503, [["101", 1.0]]]'),
    ("quoted.json", '[503, {"101": "1.0"}]'),
    ("null.json", '[503, {"101": null}]'),
    ("true.json", '[503, {"101": true}]'),
]


def views(count: int, seed: int) -> list[tuple]:
    """Generate random ``(metro_id, metro, custom_targeting, audience_segment_ids)`` rows."""
    rng = random.Random(seed)
    rows = []
    for _ in range(count):
        visitor = rng.randrange(70)
        metro = METROS[visitor % 5] if rng.random() < 0.8 else rng.choice(METROS)
        targeting = f"pos=top;jy=v{visitor};pg=home"
        visitor_segments = random.Random(visitor).sample(
            ["101", "102", "103", "104", "105", "6017690610"], 3
        )
        segment_ids = rng.sample(visitor_segments, rng.randint(1, 3)) + ["113"] * (
            visitor % 9 == 0
        )
        if "102" in visitor_segments and rng.random() < 0.12:
            segment_ids.append(rng.choice([LEAD, OTHER_LEAD]))
        segments = rng.choice(",|").join(segment_ids)
        if rng.random() < 0.15:
            targeting = rng.choice(EDGE_CASE_TARGETING)
        if rng.random() < 0.2:
            segments = rng.choice(EDGE_CASE_SEGMENTS)
        if rng.random() < 1 / 3:
            metro, targeting = METROS[0], "jy=proxy"
        rows.append((*metro, targeting, segments))
    return rows


def impressions() -> list[tuple]:
    """Generate impressions with date gaps, late events, null times, duplicates and id collisions."""
    rng = random.Random(7)
    rows = []
    for index, view in enumerate(views(700, seed=1)):
        day = FIRST_DAY + timedelta(days=rng.choice([0, 1, 6, 7, 8, 20]))
        hour = rng.choice([0, 1, 23])
        hour_start = datetime(day.year, day.month, day.day, hour, tzinfo=timezone.utc)
        offset = rng.choice([0, 0, 1800, 3599.999999, -0.000001, -300_000, None])
        event_time = None if offset is None else hour_start + timedelta(seconds=offset)
        rows.append((index // 3, day, hour, event_time, *view))
    return rows + rows[::20]


def make_log_files() -> dict[str, list[str]]:
    """Return log lines keyed by file name. Most files share the same column layout."""

    def make_lines(count: int, seed: int, template: str) -> list[str]:
        return [
            template.format(*(field or "" for field in view))
            for view in views(count, seed)
        ]

    default_template = "t^{}^{}^{}^{}^phone"
    malformed_lines = [
        "",
        "collector restarted",
        "t^501^Ash^jy=cut",
        "t^501^Ash^jy=just^101",
        HEADER,
    ]
    return {
        "ads_20240301_00.gz": [
            HEADER,
            "t^502^Ashby^jy=v1^101^a^b",
            *make_lines(200, 2, default_template),
            *malformed_lines,
        ],
        "ads_20240301_01.gz": [
            "TimeþAudienceSegmentIdsþMetroþMetroþMetroIdþCustomTargeting",
            *make_lines(30, 3, "tþ{3}þ{1}þxþ{0}þ{2}"),
        ],
        "ads_20240302_00 +copy%.gz": [HEADER, *make_lines(100, 4, default_template)],
        "ads_20240302_01.gz": ["Time|MetroId|metro|CustomTargeting", "t|501|Ash|jy=v1"],
        "ads_20240303_00.gz": [HEADER],
        "ads_undated.gz": [HEADER, *make_lines(20, 5, default_template)],
        "stub.gz": ["Time", "Time", "", "t^501^Ash^jy=stub^102"],
    }


def write(output_dir: Path, **replaced: list[tuple]) -> str:
    """Write all tables to ``output_dir`` as Parquet and return its path.

    Keyword arguments override the default rows of the named tables.
    """
    tables = {
        "impressions": impressions(),
        "log_lines": [
            (name, line_no, line)
            for name, lines in make_log_files().items()
            for line_no, line in enumerate(lines, 1)
        ],
        "master_lines": list(enumerate(MASTER_LINES, 1)),
        "major_metros": [(name,) for name in METRO_NAMES],
        "saved_models": SAVED_MODELS,
        "coefficient_files": COEFFICIENT_FILES,
    }
    for name, rows in (tables | replaced).items():
        shuffled = random.Random(0).sample(rows, len(rows))
        records = [dict(zip(SCHEMAS[name], row)) for row in shuffled]
        table = pa.Table.from_pylist(records, pa.schema(SCHEMAS[name]))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
