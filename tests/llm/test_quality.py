"""Test the quality rules against pure Python reference counts and the document labels."""

from collections import Counter

from leadloom.llm import queries
from leadloom.llm.quality import QualityRule, evaluate_quality, filter_by_quality
from tests.helpers import assert_rows_equal
from tests.llm.corpora import (
    collect_by_doc_id,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
    load_texts,
)

BASE_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def base_counts(text: str | None) -> tuple[int, ...]:
    data = (text or "").encode()
    words = tuple(word.decode() for word in data.split())
    lines = [line for line in data.split(b"\n") if line.strip()]
    trigram_counts = Counter(words[i : i + 3] for i in range(len(words) - 2))
    repeat_starts = [
        i for i in range(len(words) - 2) if trigram_counts[words[i : i + 3]] > 1
    ]
    return (
        len(words),
        sum(map(len, words)),
        sum(byte in b"#*$%&|<>" for byte in data),
        len(lines) - len(set(lines)),
        len({start + offset for start in repeat_starts for offset in range(3)}),
    )


def make_sentences(n_lines: int, template: str = "{}") -> str:
    return "\n".join(
        template.format(f"The {generate_text(seed, 9)}") for seed in range(n_lines)
    )


def test_counts_match_reference_on_edge_cases(spark):
    rows = [
        *make_edge_case_rows(),
        (20, "a b c"),
        (21, "a a a a"),
        (22, "x\n x\nx\r\nx\n\n \n<#>"),
    ]
    actual = evaluate_quality(create_corpus_df(spark, rows)).select(
        "doc_id", *BASE_COUNT_COLUMNS
    )
    assert_rows_equal(actual, [(doc_id, *base_counts(text)) for doc_id, text in rows])


def test_each_rule_detects_its_violation(spark):
    invalid_texts = {
        "length": make_sentences(4),
        "word_length": make_sentences(6, "{} " + "x" * 90),
        "symbols": make_sentences(6, "{} ##"),
        "stop_words": " ".join(f"item{number}" for number in range(60)),
        "repeated_words": " ".join([make_sentences(1)] * 6),
        "repeated_lines": "\n".join(
            f"{line}\nhome\nnext" for line in make_sentences(6).split("\n")
        ),
        "bullet_lines": make_sentences(6, " • {}"),
        "ellipsis_lines": make_sentences(6, "{}… "),
    }
    actual = collect_by_doc_id(
        evaluate_quality(
            create_corpus_df(
                spark, list(enumerate([make_sentences(5), *invalid_texts.values()]))
            )
        )
    )
    assert actual[0].kept and actual[0].n_words == 50
    assert [actual[n].failed_rules for n in range(1, len(actual))] == [
        [name] for name in invalid_texts
    ]


def test_thresholds_are_inclusive_and_zero_denominators_pass(spark):
    docs = create_corpus_df(
        spark, [(1, None), (2, "a# b"), (2, "a# b"), (None, "c"), (4, "a# b#")]
    )
    filtered = filter_by_quality(
        docs, [QualityRule("symbols", "n_symbols", per="n_words", most=0.5)]
    )
    assert filtered.columns == docs.columns
    assert_rows_equal(filtered, docs.filter("NOT doc_id <=> 4"))
    assert filter_by_quality(docs, []).count() == 5
    assert filter_by_quality(create_corpus_df(spark, [])).collect() == []


def test_report_is_single_projection_and_matches_labels(spark, medium):
    report = queries.quality_rules(spark, medium)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan for operator in ("Exchange", "Python", "Arrow", "Generate")
    )
    actual = collect_by_doc_id(report)
    texts = load_texts(medium)
    assert [actual[doc_id][1:6] for doc_id in sorted(actual)] == [
        *map(base_counts, texts.values())
    ]
    for label in queries.read_table(spark, medium, "labels").collect():
        row = actual[label.doc_id]
        assert row.kept == (label.quality == 1 and not row.base_failed)
