"""Test WARC file reading and revisit resolution using synthetic records."""

import gzip
import random
from datetime import datetime, timedelta

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from leadloom.llm.revisits import canonical_url, resolve_revisits
from leadloom.llm.warc import parse_records, read_warc

PROFILE = "http://netpreserve.org/warc/1.1/revisit/"


def record(
    kind: str,
    name: str | None,
    site: str | None,
    minute: int | None,
    block: bytes,
    **extra_fields,
):
    date = (
        minute is not None
        and f"{(datetime(2024, 1, 1) + timedelta(minutes=minute)):%FT%T}Z"
    )
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": name,
        "WARC-Target-URI": site and f"http://{site}",
        "warc-date": date or "soon",
        "Content-Length": str(len(block)),
        **{
            f"WARC-{key.replace('_', '-')}": value
            for key, value in extra_fields.items()
        },
    }
    lines = [
        "WARC/1.1",
        *(f"{key}: {value}" for key, value in fields.items() if value),
        "",
        "",
    ]
    return "\r\n".join(lines).encode() + block


def response(
    name, site, minute, *headers, status=200, payload=b"page", **extra_fields
) -> bytes:
    http_head = "\r\n".join([f"HTTP/1.1 {status} Fine", *headers, "", ""]).encode()
    return record("response", name, site, minute, http_head + payload, **extra_fields)


def revisit(name, site, minute, *headers, **extra_fields) -> bytes:
    http_head = (
        "\r\n".join(["HTTP/1.1 304 Not Modified", *headers, "", ""]).encode()
        if headers
        else b""
    )
    profile = f"{PROFILE}server-not-modified"
    return record(
        "revisit", name, site, minute, http_head, Profile=profile, **extra_fields
    )


def resolve(spark, records: list[bytes | None]) -> dict:
    parsed = parse_records(
        spark.createDataFrame([(raw,) for raw in records], "record BINARY")
    )
    conflicting_columns = {
        name: lit(1) for name in ("part", "own", "original", "outcome", "is_response")
    }
    rows = resolve_revisits(parsed.withColumns(conflicting_columns)).collect()
    assert len({row.record_id for row in rows}) == len(rows)
    return {row.record_id: row for row in rows}


def test_warc_files_round_trip(spark, tmp_path):
    payloads = [bytes(range(256)) * 4000, b"", b"\xff\r\n\r\nWARC/1.1\r\n\r\n"]
    folded_header = "X-Note: one\r\n\ttwo: é "
    records = [
        response(str(n), "a.example", n, folded_header, payload=p)
        for n, p in enumerate(payloads)
    ]
    (tmp_path / "a b.warc").write_bytes(b"".join(raw + b"\r\n\r\n" for raw in records))
    (tmp_path / "c.warc.gz").write_bytes(
        b"".join(gzip.compress(raw + b"\r\n\r\n") for raw in records)
    )
    rows = sorted(
        parse_records(read_warc(spark, str(tmp_path))).collect(), key=lambda row: row[0]
    )
    assert [row.payload for row in rows] == [
        payload for payload in payloads for _ in range(2)
    ]
    assert {(row.status, *row.headers[0]) for row in rows} == {
        (200, "X-Note", "one two: é")
    }

    (tmp_path / "cut.warc").write_bytes(records[0][:-1])
    with pytest.raises(PythonException, match="ends within a record"):
        read_warc(spark, str(tmp_path / "cut.warc")).collect()


def test_canonicalizes_urls(spark):
    cases = {
        "HTTPS://me@WWW.Example.com.:443/a/./b/../%c3%a9/?z=1&utm_source=x&a=2#top": (
            "example.com/a/%C3%A9?a=2&z=1"
        ),
        "http://example.com": "example.com/",
        "http://example.com:443/../Case?": "example.com:443/Case",
        "dns:example.com": "dns:example.com",
        None: None,
    }
    urls = spark.createDataFrame([(url,) for url in cases], "url STRING")
    assert dict(urls.select("url", canonical_url(col("url"))).collect()) == cases


def test_outcomes_and_merged_headers(spark):
    original_headers = ['ETag: "1"', "Last-Modified: Monday", "Content-Length: 3"]
    original_headers += ["Vary: a", "vary: b", "X: 1"]
    revisit_headers = [
        'etag: "1"',
        "VARY: c",
        "Content-Length: 0",
        "Connection: close, x",
        "X: 2",
        "Age: 5",
    ]
    records = [
        *[
            response(
                "old",
                "a.example",
                10,
                *original_headers,
                payload=b"old",
                Payload_Digest="sha1:A",
            )
        ]
        * 2,
        response("error", "a.example", 12, status=500),
        response("cut", "a.example", 13, Truncated="length"),
        response("new-1", "a.example", 30, 'ETag: "9"'),
        response("new-2", "a.example/", 30, 'ETag: W/"2"'),
        response("bare", "b.example", 1),
        response("undated", "c.example", None),
        response("nowhere", None, 1),
        response(None, "c.example", 1),
        record(
            "revisit", "same bytes", "a.example", 20, b"", Profile=f"{PROFILE}identical"
        ),
        revisit(None, "a.example", 20),
        b"junk",
        None,
    ]
    cases = {
        ("strong", "WWW.a.example/#x", 20, *revisit_headers): ("resolved", "old"),
        ("weak", "a.example", 20, 'ETag: W/"1"'): ("resolved", "old"),
        ("by time", "a.example", 20, "Last-Modified: Monday"): ("resolved", "old"),
        ("other time", "a.example", 20, "Last-Modified: Friday"): ("mismatch", "old"),
        ("other tag", "a.example", 20, 'ETag: "2"', "Last-Modified: Monday"): (
            "mismatch",
            "old",
        ),
        ("silent", "a.example", 20): ("unconfirmed", "old"),
        ("same instant", "a.example", 30, 'ETag: "1"'): ("resolved", "old"),
        ("after a tie", "a.example", 31, 'ETag: W/"2"'): ("resolved", "new-2"),
        ("too strong", "a.example", 31, 'ETag: "2"'): ("mismatch", "new-2"),
        ("stale", "a.example", 31, 'ETag: "1"'): ("mismatch", "new-2"),
        ("both bare", "b.example", 2): ("resolved", "bare"),
        ("early", "a.example", 10, 'ETag: "1"'): ("no_original", None),
        ("unseen", "c.example", 5): ("no_original", None),
        ("no date", "a.example", None): ("no_original", None),
        ("no address", None, 5): ("no_original", None),
    }
    digest_revisits = [
        revisit(n, "a.example", 20, Payload_Digest=f"sha1:{n}") for n in "AB"
    ]
    actual = resolve(
        spark, [*records, *digest_revisits, *(revisit(*case) for case in [*cases] * 2)]
    )
    expected = {case[0]: result for case, result in cases.items()}
    expected |= {"A": ("resolved", "old"), "B": ("mismatch", "old")}
    assert {
        record_id: (row.outcome, row.original_id) for record_id, row in actual.items()
    } == expected
    assert [": ".join(header) for header in actual["strong"].headers] == [
        *("Last-Modified: Monday", "Content-Length: 3", "X: 1"),
        *('etag: "1"', "VARY: c", "Age: 5"),
    ]
    assert (actual["strong"].payload, actual["stale"].payload) == (b"old", None)


def test_resolves_url_spanning_multiple_range_partitions(spark):
    rng = random.Random(1)
    sites = ["hot.example"] * 12 + ["a.example", "z.example"]
    responses = [(f"f{n}", rng.choice(sites), rng.randrange(60)) for n in range(12)]
    revisits = [(f"c{n}", rng.choice(sites), rng.randrange(1000)) for n in range(400)]
    actual = resolve(
        spark,
        [
            *(response(*args) for args in responses),
            *(revisit(*args) for args in revisits),
        ],
    )
    for record_id, site, minute in revisits:
        earlier = [
            (resp_minute, resp_id)
            for resp_id, resp_site, resp_minute in responses
            if resp_site == site and resp_minute < minute
        ]
        assert actual[record_id].original_id == max(earlier, default=(0, None))[1]


def test_empty_input_returns_no_rows(spark):
    assert resolve(spark, []) == {}
