"""Test that each corpus pipeline stage correctly processes the previous stage's output."""

from pyspark.sql.functions import col, concat, length, lit, nullif

import corpus_pipeline
from leadloom.sources.scratch import materialize
from tests.llm.corpora import (
    collect_by_doc_id,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
    deduplicate_by_id,
)
from tests.llm.test_simhash import fingerprint, expected_component_labels

FOOTER = "Read the terms of use"


def make_article(seed: int, n_lines: int = 8) -> str:
    return "\n".join(
        f"The {generate_text(1000 * seed + line, 9)}" for line in range(n_lines)
    )


def write_tables(spark, data_dir, rows) -> str:
    extra_columns = {
        "source": concat(lit("site"), col("doc_id") % 3),
        "n_chars": length("text"),
    }
    create_corpus_df(spark, rows).withColumns(extra_columns).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark = spark.createDataFrame(
        [(1, make_article(99, 2))], "item_id BIGINT, text STRING"
    )
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_expected_content(spark, tmp_path):
    clean_texts = {n: make_article(n) for n in range(10)} | {
        10: make_article(200, 3000)
    }
    rows = [(n, f"{text}\n{FOOTER}") for n, text in clean_texts.items()]
    rows += [
        (20, None),
        (21, ""),
        (22, "buy### now$$$ " * 40),
        rows[1],
        (None, make_article(30)),
    ]
    rows += [
        (23, make_article(2).replace("The", "THE", 1)),
        (24, f"{make_article(31)}\n{make_article(99, 2)}"),
    ]
    data_dir = write_tables(spark, tmp_path, rows)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results, schema = {}, docs.schema
    for name, stage in corpus_pipeline.STAGES:
        assert docs.schema == schema
        results[name] = docs = materialize(stage(spark, docs, data_dir))

    ids_by_stage = {
        name: {row.doc_id for row in result.collect()}
        for name, result in results.items()
    }
    assert {
        name: doc_ids - clean_texts.keys() for name, doc_ids in ids_by_stage.items()
    } == {
        "quality_rules": {23, 24, None},
        "line_dedup": {23, 24},
        "near_dedup": {24},
        "decontamination": set(),
        "packing": set(),
    }
    assert ids_by_stage["packing"] == clean_texts.keys()
    decontaminated = {
        n: (row.text, row.n_chars)
        for n, row in collect_by_doc_id(results["decontamination"]).items()
    }
    assert decontaminated == {n: (text, len(text)) for n, text in clean_texts.items()}


def test_stages_handle_edge_cases_independently(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, make_edge_case_rows())
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs = docs.withColumn("source", nullif("source", lit("site0")))
    texts = deduplicate_by_id(make_edge_case_rows())
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    expected_ids = {
        "near_dedup": set(expected_component_labels(fingerprints, 4).values())
    }
    for name, stage in corpus_pipeline.STAGES[1:]:
        result = materialize(stage(spark, docs, data_dir))
        first_rows = result.filter("start = 0") if name == "packing" else result
        assert collect_by_doc_id(first_rows).keys() == expected_ids.get(
            name, texts.keys()
        )


def test_returns_no_sequences_when_all_documents_are_filtered_out(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [(1, None)])).collect()
        == []
    )
