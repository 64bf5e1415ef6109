"""Turn raw documents into packed training sequences using five `leadloom.llm` stages.

Each stage takes ``(spark, docs, sf_dir)``, where `sf_dir` is the input table directory, and all
but the last preserve the input columns. The first stage filters rows independently; from the
second on, rows with a null ``doc_id`` are dropped and the rest are deduplicated by ``doc_id``.
Null texts fail the quality rules, and empty input produces empty output.

Run it with ``spark-submit corpus_pipeline.py TABLES OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from leadloom.llm.decontamination import drop_contaminated
from leadloom.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from leadloom.llm.presets import pack_sequences
from leadloom.llm.quality import filter_by_quality
from leadloom.llm.queries import read_table
from leadloom.llm.simhash import drop_near_duplicates
from leadloom.session import build_session
from leadloom.sources.scratch import materialize, scratch_path, scratch_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return filter_by_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that appear in ten or more documents, and recompute ``n_chars`` if present."""
    deduped_df = apply_bitmaps(
        docs, materialize(build_keep_bitmaps(docs, min_documents=10))
    )
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the lowest ``doc_id`` in each SimHash cluster."""
    return drop_near_duplicates(docs, shingle=4, radius=4)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps the benchmark."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark, window=13, min_percent=5)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a training sequence."""
    return pack_sequences(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``; each reads the previous stage's Parquet output.

    Results are written to ``<output_dir>/<stage>``. The default is a scratch directory that is
    removed when the application ends.
    """
    docs = read_table(spark, sf_dir)
    output_dir = output_dir or scratch_path(spark, "pipeline")
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline on the directories given on the command line."""
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a text corpus."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the result of each stage")
    args = parser.parse_args()
    run(build_session(), args.tables, args.output)


if __name__ == "__main__":
    main()
