"""Test that salted joins match regular joins and distribute hot keys without relying on AQE."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from leadloom.llm import hot_keys, queries
from leadloom.llm.components import connected_components
from leadloom.llm.hot_keys import join_salted
from leadloom.llm.revisits import resolve_revisits
from leadloom.llm.simhash import find_near_duplicate_groups
from leadloom.llm.warc import parse_records
from tests.helpers import assert_rows_equal, configured
from tests.llm.corpora import create_corpus_df, generate_text
from tests.llm.test_revisits import response, revisit

FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "6",
}


@pytest.fixture(autouse=True)
def small_shares(monkeypatch):
    monkeypatch.setattr(hot_keys, "_LEAST_SHARE", 1)


def largest_task_share(df: DataFrame) -> float:
    partition_ids = [
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    ]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_distributes_hot_and_null_keys_across_partitions(spark, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    left = spark.range(900).selectExpr(key_expr, "id")
    right_rows = [
        (7, "hot"),
        (7, "again"),
        (10, "plain"),
        (-1, "unused"),
        (None, "null"),
    ]
    right = spark.createDataFrame(right_rows, "key BIGINT, name STRING")
    expected = left.join(right, "key", how)
    with configured(spark, FORCE_SHUFFLE_CONF):
        joined = join_salted(left, right, "key", ["id"], how)
        assert joined.columns == expected.columns
        assert_rows_equal(joined, expected)
        assert largest_task_share(joined) < 0.3


@pytest.mark.parametrize("claimed", [[], [(0, 50), (0, 9), (5, 70)]])
def test_inaccurate_key_counts_do_not_drop_rows(spark, claimed):
    left = spark.range(30).selectExpr("id % 2 AS key", "id")
    right = spark.range(2).toDF("key")
    counts = spark.createDataFrame(claimed, "key BIGINT, n BIGINT")
    with configured(spark, FORCE_SHUFFLE_CONF):
        assert_rows_equal(join_salted(left, right, "key", ["id"], counts=counts), left)


def test_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="repeated partners"):
        join_salted(spark.range(1), spark.range(1), "id", ["id"], "full")


def test_groups_duplicate_texts_without_skew(spark):
    docs = create_corpus_df(
        spark, [(n, generate_text(0 if n % 5 else n, 30)) for n in range(500)]
    )
    with configured(spark, FORCE_SHUFFLE_CONF):
        groups = find_near_duplicate_groups(docs)
        assert largest_task_share(groups) < 0.3
        assert_rows_equal(
            groups.drop("fingerprint"), [(n, 0 if n % 5 else n) for n in range(500)]
        )


def test_connected_components_handles_hub_with_median_id(spark):
    edges = [(max(n, 100), min(n, 100)) for n in range(200) if n != 100]
    with configured(spark, FORCE_SHUFFLE_CONF):
        components = connected_components(
            spark.createDataFrame(edges, "node BIGINT, other BIGINT")
        )
        assert_rows_equal(components, [(n, 0) for n in range(1, 200)])


@pytest.mark.parametrize(
    "site, payload", [("hot.example", b"page"), ("unseen.example", None)]
)
def test_resolves_revisits_of_hot_url_without_skew(spark, site, payload):
    # These records are synthetic.
    records = [
        response("full", "hot.example", 0),
        *(revisit(f"r{n}", site, 9) for n in range(300)),
    ]
    parsed = parse_records(
        spark.createDataFrame([(raw,) for raw in records], "record BINARY")
    )
    with configured(spark, FORCE_SHUFFLE_CONF):
        resolved = resolve_revisits(parsed)
        assert largest_task_share(resolved) < 0.3
        assert [row.payload for row in resolved.collect()] == [payload] * 300


@pytest.mark.parametrize(
    "report", [queries.suffix_dedup, queries.substring_dedup, queries.decontamination]
)
def test_salting_preserves_report_results(spark, small, report):
    expected = report(spark, small).collect()
    with configured(spark, FORCE_SHUFFLE_CONF):
        assert_rows_equal(report(spark, small), expected)
