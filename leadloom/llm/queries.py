"""Report queries that each run one operator on a folder's corpus, with text replaced by hashes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, expr, lower, lpad, sha2, size

from leadloom.llm.corpus import normalize_documents, words
from leadloom.llm.decontamination import find_contamination
from leadloom.llm.licence_catalogue import load_bundled_licences
from leadloom.llm.licences import scan_licences
from leadloom.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from leadloom.llm.presets import pack_sequences, load_word_vocabulary
from leadloom.llm.quality import evaluate_quality
from leadloom.llm.simhash import find_near_duplicate_groups
from leadloom.llm.spans import total_length
from leadloom.llm.substring_dedup import remove_repeated_words
from leadloom.llm.suffix_dedup import remove_repeated_bytes
from leadloom.llm.token_files import read_token_files, write_token_files
from leadloom.sources.scratch import materialize, scratch_path


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read the table at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Report quality metrics and results; `base_failed` flags short or repetitive documents."""
    quality_df = evaluate_quality(read_table(spark, folder))
    base_failed = expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return quality_df.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (col("kept") & ~base_failed).alias("kept"),
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write token files and report each document's offset, token count and token id checksum."""
    path = scratch_path(spark, "tokens")
    write_token_files(read_table(spark, folder), path, load_word_vocabulary())
    tokens_df = read_token_files(spark, path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def suffix_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-document removals after keeping only the first copy of each 100-byte substring."""
    return remove_repeated_bytes(read_table(spark, folder), length=100).select(
        "doc_id",
        "n_bytes",
        total_length("removed").alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-document removals after dropping every copy of repeated 35-word sequences."""
    return remove_repeated_words(read_table(spark, folder), window=35).select(
        "doc_id",
        "n_words",
        total_length("removed").alias("n_removed"),
        sha2(array_join(words(col("text")), " "), 256).alias("kept_sha256"),
    )


SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 33)) AS place,
        unnest([array_to_string(words[i:i + 34], ' ') FOR i IN range(1, len(words) - 33)]) AS run
    FROM split
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 35)) AS place
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY run) > 1)
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's overlap with the benchmark and the items it matches."""
    docs_df = read_table(spark, folder)
    benchmark_df = read_table(spark, folder, "benchmark")
    return find_contamination(docs_df, benchmark_df, window=13, min_percent=5).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


DECONTAMINATION_SQL = r"""
WITH split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)
), sizes AS (
    SELECT list(DISTINCT least(len(words), 13)) AS sizes FROM split WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, n, unnest(range(1, len(words) - n + 2)) AS place,
        unnest([array_to_string(words[i:i + n - 1], ' ')
            FOR i IN range(1, len(words) - n + 2)]) AS run
    FROM (SELECT *, unnest((FROM sizes)) AS n FROM split)
    WHERE NOT is_item OR n = least(len(words), 13)
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (
        SELECT doc.id, coalesce(test.id::VARCHAR, '') AS item,
            unnest(range(doc.place, doc.place + doc.n)) AS word
        FROM windows doc JOIN windows test USING (run) WHERE test.is_item AND NOT doc.is_item)
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE NOT is_item
"""


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's full-text licence match, if any, and its line or paragraph notices."""
    scanned_df = scan_licences(read_table(spark, folder), load_bundled_licences(spark))
    return scanned_df.withColumn("notices", array_join("notices", ","))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(
        read_table(spark, folder), shingle=4, radius=4
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-document removals after dropping all lines found in at least ten documents."""
    corpus_df = normalize_documents(read_table(spark, folder))
    bitmaps_df = materialize(
        build_keep_bitmaps(corpus_df, min_documents=10, keep_first=False, min_length=1)
    )
    digests_df = apply_bitmaps(corpus_df, bitmaps_df).select(
        "doc_id", sha2("text", 256).alias("kept_sha256")
    )
    return bitmaps_df.drop("keep").join(digests_df, "doc_id")


LINE_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id
"""


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Report the training sequence and offset assigned to each piece of each document."""
    return pack_sequences(read_table(spark, folder))
