"""Tests that sketch estimates match exact results within their stated error bounds."""

from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, concat, lit, when

from leadloom.operators import sketches
from leadloom.queries import estimates
from leadloom.queries.scores import user_scores
from leadloom.sources.warehouse import Warehouse
from tests import brute_force, odd_tables
from tests.brute_force import LEAD_TOKENS, parse_tag, parse_tokens
from tests.helpers import assert_rows_equal, configured


def iter_tagged_views(folder):
    for row in brute_force.table(folder, "impressions"):
        if tag := parse_tag(row["custom_targeting"]):
            yield tag, set(parse_tokens(row["audience_segment_ids"])), row


def assert_estimates_close(estimated: dict, exact: dict):
    assert estimated.keys() == exact.keys()
    approx_counts, exact_counts = np.array(
        [(estimated[key], exact[key]) for key in exact]
    ).T
    error = np.abs(approx_counts - exact_counts)
    assert ((approx_counts == 0) == (exact_counts == 0)).all()
    assert (error <= np.maximum(0.15 * exact_counts, 5)).all()
    assert (error <= np.maximum(0.05 * exact_counts, 2)).mean() >= 0.95


def assert_heavy_hitters(rows, counts: Counter):
    total = counts.total()
    reported = {row.user_tag: row for row in rows}
    assert {
        tag for tag, count in counts.items() if count >= 0.001 * total
    } <= reported.keys()
    for tag, row in reported.items():
        assert counts[tag] >= 0.0005 * total >= abs(row.est_rows - counts[tag])
        assert row.total_rows == total


@pytest.mark.parametrize("folder", ["odd", "medium"], indirect=True)
def test_segment_reach(spark, folder):
    visitors = defaultdict(set)
    for tag, tokens, _ in iter_tagged_views(folder):
        for token in tokens:
            visitors[token].add(tag)
    exact = {int(token): len(visitors[token]) for token in brute_force.columns(folder)}
    assert_estimates_close(
        dict(estimates.approx_segment_reach(spark, folder).collect()), exact
    )


def test_segment_reach_ignores_duplicates_and_row_order(spark, medium):
    tables = Warehouse(spark, medium)
    duplicated_df = tables.impressions.union(tables.impressions).repartition(5)
    expected = estimates.approx_segment_reach(spark, medium)
    assert_rows_equal(sketches.segment_reach(duplicated_df, tables.master), expected)


@pytest.mark.parametrize("folder", ["odd", "medium"], indirect=True)
def test_weekly_reach(spark, folder):
    days = {row["log_day"] for row in brute_force.table(folder, "impressions")}
    visitors = defaultdict(set)
    leads = defaultdict(set)
    for tag, tokens, row in iter_tagged_views(folder):
        for day in (day for day in days if 0 <= (day - row["log_day"]).days < 7):
            for key in ((day, "all", ""), (day, "metro", row["metro_id"] or "")):
                visitors[key].add(tag)
                if tokens & LEAD_TOKENS:
                    leads[key].add(tag)
    rows = estimates.approx_reach_rollup(spark, folder).collect()
    for column, tags in (("n_tags", visitors), ("n_lead_tags", leads)):
        exact = {key: len(tags[key]) for key in visitors}
        assert_estimates_close({row[:3]: row[column] for row in rows}, exact)


def test_weekly_national_reach_is_zero_without_tagged_views(spark, tmp_path):
    untagged = [
        (1, odd_tables.FIRST_DAY, 0, None, "501", "Ash", "pos=top", odd_tables.LEAD)
    ]
    reach_df = estimates.approx_reach_rollup(
        spark, odd_tables.write(tmp_path, impressions=untagged)
    )
    assert_rows_equal(reach_df, [(odd_tables.FIRST_DAY, "all", "", 0, 0)])


@pytest.mark.parametrize("folder", ["odd", "medium"], indirect=True)
def test_score_quantiles(spark, folder):
    scores = defaultdict(list)
    for row in user_scores(spark, folder).collect():
        scores[row.model_id].append(row.score)
    rows = sorted(estimates.approx_score_quantiles(spark, folder).collect())
    assert [row[:2] for row in rows] == sorted(
        product(scores, (10, 25, 50, 75, 90, 95, 99))
    )
    for model_id, pct, n_users, cutoff in rows:
        model_scores = np.array(scores[model_id])
        assert n_users == len(model_scores) and cutoff in model_scores
        assert (model_scores < cutoff).sum() <= (pct / 100 + 0.001) * n_users + 1
        assert (model_scores <= cutoff).sum() >= (pct / 100 - 0.001) * n_users - 1


@pytest.mark.parametrize("folder", ["odd", "medium"], indirect=True)
def test_heavy_hitters(spark, folder):
    tags = (
        parse_tag(row["custom_targeting"])
        for row in brute_force.table(folder, "impressions")
    )
    assert_heavy_hitters(
        estimates.approx_heavy_hitter_tags(spark, folder).collect(), Counter(tags)
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    periods = [3, 499, 661, 1201, 1409]
    tag = coalesce(
        *(when(col("id") % period == 0, -period) for period in periods), "id"
    )
    views_df = spark.range(400_000, numPartitions=9).select(
        tag.cast("string").alias("tag")
    )
    heavy_hitters_df = sketches.find_heavy_hitter_tags(
        views_df.withColumn("custom_targeting", concat(lit("jy="), "tag"))
    )
    assert_heavy_hitters(
        heavy_hitters_df.collect(), Counter(views_df.toArrow()["tag"].to_pylist())
    )


def test_heavy_hitters_handle_empty_partitions(spark, odd):
    impressions_df = Warehouse(spark, odd).impressions
    assert (
        sketches.find_heavy_hitter_tags(
            impressions_df.filter("log_hour > 23")
        ).collect()
        == []
    )
    expected = sketches.find_heavy_hitter_tags(impressions_df).collect()
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert_rows_equal(sketches.find_heavy_hitter_tags(impressions_df), expected)
