"""Visitor profiles and the training samples drawn from them."""

from pyspark.sql import DataFrame, SparkSession

from leadloom.operators.periods import log_days, trailing_points
from leadloom.operators.profiles import (
    PROFILE,
    build_points,
    collect_segments,
    label_profiles,
)
from leadloom.operators.sampling import (
    draw_sample,
    compute_class_balance,
    split_visitors,
)
from leadloom.plans.stores import ProfileStore
from leadloom.queries.shared_sql import (
    BALANCE,
    POINTS,
    POINTS_FROM_PROFILES,
    PROFILES,
    VIEWS,
    build_profiles_cte,
)
from leadloom.sources.master_list import width_column
from leadloom.sources.scratch import scratch_path
from leadloom.sources.warehouse import Warehouse


def user_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Return all audience segments observed for each visitor and metro."""
    return collect_segments(Warehouse(spark, folder).impressions)


USER_SEGMENTS_SQL = f"WITH {PROFILES} SELECT user_tag, metro_id, segments FROM profiles"


def labeled_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return each profile's lead label, sparse binary features and feature vector size."""
    tables = Warehouse(spark, folder)
    points = build_points(tables.impressions, tables.master)
    return points.withColumn("width", width_column(tables.master))


LABELED_POINTS_SQL = f"""
WITH {POINTS} SELECT user_tag, metro_id, label, features, (FROM model_width) AS width FROM points
"""


def rolling_week_points(spark: SparkSession, folder: str) -> DataFrame:
    """Build each day's labeled points over a trailing seven-day window, so old segments expire."""
    tables = Warehouse(spark, folder)
    daily_points = build_points(tables.impressions, tables.master, by=["log_day"])
    return trailing_points(daily_points, log_days(tables.impressions))


ROLLING_WEEK_POINTS_SQL = f"""
WITH {VIEWS},
windows AS (
    SELECT * FROM views JOIN (SELECT DISTINCT log_day AS as_of_day FROM impressions)
        ON log_day BETWEEN as_of_day - 6 AND as_of_day),
{build_profiles_cte("windows", "as_of_day")}, {POINTS_FROM_PROFILES}
SELECT as_of_day, user_tag, metro_id, label, features, count(*)::INT AS n_days
FROM points JOIN (SELECT DISTINCT as_of_day, user_tag, metro_id, log_day FROM windows)
    USING (as_of_day, user_tag, metro_id)
GROUP BY ALL
"""


def profile_store_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each day into an initially empty profile store and return its contents.

    The last day is merged twice to simulate a scheduler rerunning a successful job.
    """
    impressions = Warehouse(spark, folder).impressions
    store = ProfileStore(spark, scratch_path(spark, "profiles"))
    if days := store.catch_up(impressions):
        store.merge_day(impressions, days[-1])
    return store.read()


PROFILE_STORE_MERGE_SQL = f"""
WITH {PROFILES},
days AS (
    SELECT user_tag, metro_id, min(log_day) AS first_day, max(log_day) AS last_day,
        count(DISTINCT log_day)::INT AS n_days, min(log_day) FILTER (shows_lead) AS lead_day
    FROM views GROUP BY ALL)
SELECT * FROM profiles JOIN days USING (user_tag, metro_id)
"""


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the class balance and the sampling rates that make leads about half of the sample."""
    return compute_class_balance(label_profiles(Warehouse(spark, folder).impressions))


CLASS_BALANCE_SQL = f"""
WITH {PROFILES}, {BALANCE}
SELECT *, n_leads * lead_copies + (n_users - n_leads) * other_copies AS expected_size,
    n_leads * lead_copies / nullif(expected_size, 0) AS expected_lead_share
FROM balance
"""


def balanced_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Oversample leads and undersample non-leads for training, returning one row per copy."""
    tables = Warehouse(spark, folder)
    sample = draw_sample(build_points(tables.impressions, tables.master))
    return sample.select(*PROFILE, "copy_no", "label", "features")


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each sampled row to train or test, and flag profiles that appear in both splits."""
    sample = draw_sample(label_profiles(Warehouse(spark, folder).impressions))
    return sample.select(*PROFILE, "copy_no", "label", "side", "on_both_sides")


def user_level_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each visitor to a stable split, so that none appears in both train and test."""
    return split_visitors(label_profiles(Warehouse(spark, folder).impressions))
