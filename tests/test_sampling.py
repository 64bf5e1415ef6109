"""Tests for the distribution and determinism of class balancing and train/test splits."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_distinct,
    expr,
    lit,
    rand,
    spark_partition_id,
)

from leadloom.config import Sampling
from leadloom.operators.sampling import (
    compute_sampling_rates,
    with_copy_counts,
    draw_sample,
    split_visitors,
)
from leadloom.queries import visitors
from tests import brute_force
from tests.helpers import assert_rows_equal


def profiles(spark, n_users, n_leads):
    return spark.range(n_users).select(
        concat(lit("v"), expr("id DIV 2")).alias("user_tag"),
        (col("id") % 2).cast("string").alias("metro_id"),
        (col("id") < n_leads).cast("int").alias("label"),
    )


def is_near_expected_count(count, expected):
    return abs(count - expected) <= 5 * math.sqrt(expected) + 5


def is_near_train_fraction(count, total):
    return abs(count - 0.8 * total) <= 2 * math.sqrt(total) + 2


@pytest.mark.parametrize(
    ("n_users", "n_leads", "sampling", "expected"),
    [
        (1500, 68, Sampling(), (11.0, 0.5)),
        (1500, 68, Sampling(exact_ratio=True), (750 / 68, 0.5)),
        (100, 10, Sampling(lead_share=0.25), (2.5, 0.75)),
        (150, 134, Sampling(), (0.5, 0.5)),
        (10, 0, Sampling(), (1.0, 1.0)),
        (0, 0, Sampling(), (1.0, 1.0)),
    ],
)
def test_compute_sampling_rates(spark, n_users, n_leads, sampling, expected):
    rates = compute_sampling_rates(profiles(spark, n_users, n_leads), sampling)
    assert (rates.lead, rates.other) == expected


@pytest.mark.parametrize("folder", ["odd", "medium"], indirect=True)
def test_sample_preserves_values_and_has_poisson_copy_counts(spark, folder):
    points = {point[:2]: point for point in brute_force.points(folder)}
    copies = defaultdict(list)
    for row in visitors.balanced_sample(spark, folder).collect():
        assert (row.label, row.features) == points[row[:2]][2:4]
        copies[row[:2]].append(row.copy_no)
    assert all(
        sorted(numbers) == list(range(1, len(numbers) + 1))
        for numbers in copies.values()
    )

    for label in (0, 1):
        class_points = [point for point in points.values() if point.label == label]
        mean = class_points[0].weight
        copy_counts = [len(copies[point[:2]]) for point in class_points]
        assert is_near_expected_count(sum(copy_counts), mean * len(class_points))
        for k in range(40):
            probability = math.exp(-mean) * mean**k / math.factorial(k)
            assert is_near_expected_count(
                copy_counts.count(k), probability * len(class_points)
            )


@pytest.mark.parametrize("folder", ["odd", "medium"], indirect=True)
def test_train_test_split_is_80_20(spark, folder):
    rows = visitors.train_test_split(spark, folder).collect()
    assert_rows_equal(
        (row[:4] for row in rows),
        visitors.balanced_sample(spark, folder).drop("features"),
    )
    splits_by_profile = defaultdict(set)
    for row in rows:
        splits_by_profile[row[:2]].add(row.side)
    assert all(
        row.on_both_sides == (len(splits_by_profile[row[:2]]) == 2) for row in rows
    )
    for subset in (
        [row for row in rows if row.label == 0],
        [row for row in rows if row.label == 1],
        [row for row in rows if row.label == 1 and row.copy_no == 1],
    ):
        assert is_near_train_fraction(
            sum(row.side == "train" for row in subset), len(subset)
        )


def test_sample_depends_on_seed_but_not_row_order(spark):
    points = profiles(spark, 500, 30)
    sample = sorted(draw_sample(points).collect())
    assert sample == sorted(
        draw_sample(points.orderBy(rand(3)).repartition(7)).collect()
    )
    assert sample != sorted(draw_sample(points, Sampling(seed=2)).collect())


def test_copy_counts_match_sampled_rows(spark):
    points = profiles(spark, 500, 30)
    sampled_counts = Counter(
        (row[:2], row.side) for row in draw_sample(points).collect()
    )
    for row in with_copy_counts(points, compute_sampling_rates(points)).collect():
        assert row.train_copies == sampled_counts[row[:2], "train"]
        assert row.test_copies == sampled_counts[row[:2], "test"]


def test_each_point_is_sampled_once_when_there_are_no_leads(spark):
    rows = draw_sample(profiles(spark, 400, 0)).collect()
    assert [row.copy_no for row in rows] == [1] * 400
    assert is_near_train_fraction(sum(row.side == "train" for row in rows), 400)


def test_oversampled_lead_is_distributed_across_partitions(spark):
    sample = draw_sample(profiles(spark, 200_000, 1)).withColumn(
        "task", spark_partition_id()
    )
    n_rows, n_distinct, max_copy_no, n_partitions = (
        sample.filter("label = 1")
        .agg(
            F.count("*"),
            count_distinct("copy_no"),
            F.max("copy_no"),
            count_distinct("task"),
        )
        .first()
    )
    assert n_rows == n_distinct == max_copy_no and is_near_expected_count(
        n_rows, 100_000
    )
    assert n_partitions > 1


def test_split_by_visitor_keeps_copies_in_same_split(spark):
    points = profiles(spark, 500, 30)
    sample = draw_sample(points, Sampling(split_by_visitor=True))
    split_by_tag = {row.user_tag: row.side for row in split_visitors(points).collect()}
    rows = sample.collect()
    assert all(
        row.side == split_by_tag[row.user_tag] and not row.on_both_sides for row in rows
    )
    assert len(rows) == draw_sample(points).count()


@pytest.mark.parametrize("folder", ["odd", "medium"], indirect=True)
def test_visitor_split_is_disjoint_and_independent_of_other_rows(spark, folder):
    split_df = visitors.user_level_split(spark, folder)
    rows = split_df.collect()
    assert_rows_equal(
        (row[:3] for row in rows), (point[:3] for point in brute_force.points(folder))
    )
    for subset in (rows, [row for row in rows if row.label]):
        assignments = {(row.user_tag, row.side) for row in subset}
        assert len(assignments) == len(dict(assignments))
        assert is_near_train_fraction(
            sum(split == "train" for _, split in assignments), len(assignments)
        )
    leads = split_df.filter("label = 1")
    assert_rows_equal(split_visitors(leads.drop("side")), leads)


def test_sampling_config_rejects_invalid_fractions():
    with pytest.raises(ValueError, match="lead_share"):
        Sampling(lead_share=1)
    with pytest.raises(ValueError, match="train_share"):
        Sampling(train_share=0)
