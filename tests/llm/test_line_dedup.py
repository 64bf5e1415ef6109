"""Test line deduplication against a pure Python reference implementation."""

from collections import defaultdict

import pytest

from leadloom.llm import queries
from leadloom.llm.line_dedup import apply_bitmaps, decode_bitmap, build_keep_bitmaps
from leadloom.sources.scratch import materialize
from tests.helpers import configured
from tests.llm.corpora import (
    assert_matches_sql,
    collect_by_doc_id,
    create_corpus_df,
    make_edge_case_rows,
    deduplicate_by_id,
)

ROWS = [
    *make_edge_case_rows(),
    *((200 + n, f" Ten\t\nnine {n < 9}\nÉté\n\nown {n}\nTEN") for n in range(10)),
    (220, "été\n" * 40 + "\n".join(map(str, range(5000)))),
]


def expected_keep_flags(
    texts: dict[int, str], min_documents: int, keep_first: bool
) -> dict[int, list]:
    occurrences_by_line = defaultdict(list)
    flags = {doc_id: [True] * (text.count("\n") + 1) for doc_id, text in texts.items()}
    for doc_id, text in texts.items():
        for line_index, line in enumerate(text.encode().split(b"\n")):
            occurrences_by_line[line.strip().lower()].append((doc_id, line_index))
    for normalized_line, occurrences in occurrences_by_line.items():
        if normalized_line and len(dict(occurrences)) >= min_documents:
            for doc_id, line_index in occurrences[keep_first:]:
                flags[doc_id][line_index] = False
    return flags


@pytest.mark.parametrize(
    "min_documents, keep_first, batch_rows",
    [(10, False, 10_000), (10, False, 13), (1, True, 4)],
)
def test_bitmaps_and_texts_match_reference(
    spark, min_documents, keep_first, batch_rows
):
    docs = create_corpus_df(spark, ROWS)
    texts = deduplicate_by_id(ROWS)
    with configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        bitmaps = materialize(build_keep_bitmaps(docs, min_documents, keep_first))
    deduped = apply_bitmaps(docs, bitmaps)
    assert deduped.columns == docs.columns
    bitmaps_by_id = collect_by_doc_id(bitmaps)
    deduped = collect_by_doc_id(deduped)
    assert bitmaps_by_id.keys() == deduped.keys() == texts.keys()
    for doc_id, flags in expected_keep_flags(texts, min_documents, keep_first).items():
        row, lines = bitmaps_by_id[doc_id], texts[doc_id].split("\n")
        assert (row.n_lines, row.n_dropped) == (len(flags), flags.count(False))
        assert decode_bitmap(row.keep)[: row.n_lines].tolist() == flags
        expected_text = "\n".join(line for line, keep in zip(lines, flags) if keep)
        assert (deduped[doc_id].text or "", deduped[doc_id].keep) == (
            expected_text,
            "own keep",
        )
    assert deduped[0].text is None
    assert len(bitmaps_by_id[220].keep) < 30


def test_empty_corpus_returns_no_rows(spark):
    docs = create_corpus_df(spark, [])
    assert apply_bitmaps(docs, build_keep_bitmaps(docs)).collect() == []


def test_report_matches_sql(spark, medium):
    assert_matches_sql(
        queries.line_dedup(spark, medium), medium, queries.LINE_DEDUP_SQL
    )
