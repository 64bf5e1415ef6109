"""Test that winnowing matches a brute-force search for every benchmark n-gram."""

import re
from collections import defaultdict

import pytest

from leadloom.llm import decontamination, queries
from leadloom.llm.decontamination import drop_contaminated, find_contamination
from tests.helpers import configured
from tests.llm.corpora import (
    positions_to_spans,
    assert_matches_sql,
    collect_by_doc_id,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
    deduplicate_by_id,
)

SCHEMA = "item_id BIGINT, text STRING"
QUESTION = generate_text(50, 40).split()
BOILERPLATE = generate_text(51, 14)
BENCHMARK_ITEMS = [
    (2, " ".join(QUESTION)),
    (10, " ".join(QUESTION[:20])),
    (10, generate_text(1, 60)),
    (11, "Tick, TOCK!"),
    (11, "Tick, TOCK!"),
    (12, "one"),
    (None, generate_text(2, 9)),
    (13, None),
    (14, "?!"),
    (15, "sameheadXsametail"),
    *(
        (n, f"before{n % 5} {BOILERPLATE} after{n} {generate_text(n, 3)}")
        for n in range(20, 60)
    ),
]
ROWS = [
    *make_edge_case_rows(),
    *(
        (300 + n, f"{generate_text(n, 9)} {'-'.join(QUESTION[n : n + 13])} end")
        for n in range(28)
    ),
    (340, " ".join(QUESTION[3:15])),
    (341, " ".join([*QUESTION[:13], *["x"] * 247])),
    (342, " ".join([*QUESTION[:13], *["x"] * 248])),
    (343, "sameheadYsametail"),
    (344, f"other {BOILERPLATE} other"),
    *(
        (350 + n, " ".join(f"before1 {BOILERPLATE} after21 x".split()[n : n + 13]))
        for n in range(5)
    ),
]


def tokenize_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def search(text: str) -> tuple:
    ngram_index = defaultdict(set)
    for item_id, item_text in BENCHMARK_ITEMS:
        words = tokenize_words(item_text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            ngram_index[words[start : start + 13]].add(
                "" if item_id is None else str(item_id)
            )
    words = tokenize_words(text)
    hit_positions = set()
    item_ids = set()
    for size in set(map(len, ngram_index)):
        for start in range(len(words) - size + 1):
            if matched_ids := ngram_index.get(words[start : start + size]):
                hit_positions.update(range(start, start + size))
                item_ids |= matched_ids
    return (
        len(words),
        positions_to_spans(hit_positions),
        len(hit_positions),
        sorted(item_ids),
        20 * len(hit_positions) >= len(words) > 0,
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_matches_brute_force_on_edge_cases(spark, broadcast_limit):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        actual = collect_by_doc_id(
            find_contamination(
                create_corpus_df(spark, ROWS),
                spark.createDataFrame(BENCHMARK_ITEMS, SCHEMA),
            )
        )
    expected = {
        doc_id: search(text) for doc_id, text in deduplicate_by_id(ROWS).items()
    }
    assert {doc_id: row[1:] for doc_id, row in actual.items()} == expected
    assert [actual[n].contaminated for n in range(340, 344)] == [
        False,
        True,
        False,
        False,
    ]
    assert actual[341].item_ids == ["10", "2"]


def test_boilerplate_does_not_cause_join_fan_out(spark, monkeypatch):
    original_extend = decontamination._extend
    hit_counts = []

    def counting_extend(*args):
        hit_counts.append(original_extend(*args).count())
        return original_extend(*args)

    monkeypatch.setattr(decontamination, "_extend", counting_extend)
    phrase = generate_text(51, 13)
    benchmark = spark.createDataFrame(
        [(n, f"a{n} {phrase} z{n}") for n in range(200)], SCHEMA
    )
    result = find_contamination(
        create_corpus_df(spark, [(1, phrase)]), benchmark
    ).first()
    assert (result.n_hit, len(result.item_ids), hit_counts) == (13, 200, [1])


def test_empty_tables(spark):
    docs = create_corpus_df(spark, [(1, "one"), (2, None)])
    benchmark = spark.createDataFrame(BENCHMARK_ITEMS, SCHEMA)
    assert sorted(drop_contaminated(docs, benchmark.limit(0)).collect()) == sorted(
        docs.collect()
    )
    assert find_contamination(create_corpus_df(spark, []), benchmark).collect() == []


def test_report_matches_sql(spark, small):
    assert_matches_sql(
        queries.decontamination(spark, small), small, queries.DECONTAMINATION_SQL
    )
