"""Visitor scores from the deployed models, and the audiences and explanations derived from them."""

from pyspark.sql import DataFrame, SparkSession

from leadloom.operators import audiences, explanations
from leadloom.operators.profiles import PROFILE, build_points
from leadloom.operators.scoring import national_model, score_points
from leadloom.plans.predict import backfill_scores, daily_scores, export_scores
from leadloom.plans.stores import ScoreStore
from leadloom.queries.shared_sql import DAILY_SCORES, POINTS, SCORES, WEIGHT_SUM
from leadloom.sources.scratch import scratch_path
from leadloom.sources.tables import DailyTable
from leadloom.sources.warehouse import Warehouse
from leadloom.training.recalibration import recalibrate


def user_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each profile with its metro's model, falling back to the national model."""
    tables = Warehouse(spark, folder)
    scores = score_points(
        build_points(tables.impressions, tables.master), tables.saved_models
    )
    return scores.select(*PROFILE, "label", "model_id", "margin", "score")


USER_SCORES_SQL = f"""
WITH {SCORES} SELECT user_tag, metro_id, label, model_id, margin, score FROM scores
"""


def national_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Export user tags and their national model scores as text, and read them back."""
    tables = Warehouse(spark, folder)
    points = build_points(tables.impressions, tables.master)
    scores = score_points(points, national_model(tables.saved_models))
    return export_scores(scores, scratch_path(spark, "scores"))


NATIONAL_SCORES_SQL = f"""
WITH {POINTS}
SELECT user_tag, 1 / (1 + exp(-round({WEIGHT_SUM}, 9))) AS score
FROM points LEFT JOIN saved_models ON model_id = '0'
"""


def best_score_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Return each visitor's highest score across metros, for systems that target by tag only."""
    return audiences.get_best_profile_per_visitor(user_scores(spark, folder))


BEST_SCORE_PER_USER_SQL = f"""
WITH {SCORES}
SELECT user_tag, metro_id, model_id, score, count(*) OVER visitor AS n_metros,
    min(score) OVER visitor AS lowest_score, bool_or(label = 1) OVER visitor AS is_lead
FROM scores WHERE user_tag <> ''
WINDOW visitor AS (PARTITION BY user_tag)
QUALIFY row_number() OVER (PARTITION BY user_tag ORDER BY margin DESC, metro_id) = 1
"""


def top_prospects(spark: SparkSession, folder: str) -> DataFrame:
    """Build a campaign audience of each metro's 25 top-scoring visitors who are not yet leads."""
    return audiences.get_top_prospects(user_scores(spark, folder))


TOP_PROSPECTS_SQL = f"""
WITH {SCORES}
SELECT metro_id,
    (row_number() OVER (PARTITION BY metro_id ORDER BY margin DESC, user_tag))::INT AS place,
    user_tag, model_id, score
FROM scores
WHERE user_tag <> '' AND margin > 0
    AND user_tag NOT IN (SELECT user_tag FROM scores WHERE label = 1)
QUALIFY place <= 25
"""


def score_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three positively contributing segments for each profile scoring above 0.5."""
    tables = Warehouse(spark, folder)
    points = build_points(tables.impressions, tables.master)
    return explanations.top_contributing_features(
        points, tables.saved_models, tables.master
    )


SCORE_REASONS_SQL = f"""
WITH {SCORES},
weight_table AS (
    SELECT model_id, generate_subscripts(weights, 1) AS column_no, unnest(weights) AS weight
    FROM saved_models),
held AS (SELECT *, unnest(features) + 1 AS column_no FROM scores WHERE margin > 0),
names AS (SELECT column_no, min(segment_name) AS segment_name FROM master GROUP BY column_no)
SELECT user_tag, metro_id,
    (row_number() OVER (PARTITION BY user_tag, metro_id ORDER BY weight DESC, column_no))::INT
        AS place,
    column_no, segment_name, weight,
    weight / sum(weight) OVER (PARTITION BY user_tag, metro_id) AS share
FROM held JOIN weight_table USING (model_id, column_no) JOIN names USING (column_no)
WHERE weight > 0 QUALIFY place <= 3
"""


def neutral_score_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Break down 0.5 scores by cause: no segments, unknown or excluded segments, zero margin."""
    tables = Warehouse(spark, folder)
    return explanations.count_neutral_score_causes(
        tables.impressions, tables.master, tables.saved_models
    )


NEUTRAL_SCORE_CAUSES_SQL = f"""
WITH {SCORES},
causes AS (
    SELECT model_id, label,
        CASE WHEN segments = [''] THEN 'no_segments'
             WHEN NOT EXISTS (FROM unnest(segments) AS held(token) JOIN listed USING (token))
                 THEN 'unknown_only'
             WHEN features = [] THEN 'excluded_only'
             WHEN margin = 0 THEN 'zero_margin' ELSE 'scored' END AS cause
    FROM scores)
SELECT model_id, cause, count(*) AS n_users, count(*) FILTER (label = 1) AS n_leads,
    n_users / sum(n_users) OVER (PARTITION BY model_id) AS share
FROM causes GROUP BY model_id, cause
"""


def score_recalibration(spark: SparkSession, folder: str) -> DataFrame:
    """Recalibrate each profile's lead probability, which balanced training overestimates."""
    return recalibrate(user_scores(spark, folder))


def predict_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill scores into one partition per day of the archive, and read them back.

    Also tests recovery by stopping the run after its first write and resuming it.
    """
    tables = Warehouse(spark, folder)
    inputs = (tables.impressions, tables.master, tables.saved_models)
    scores_table = DailyTable(spark, scratch_path(spark, "daily-scores"))
    backfill_scores(*inputs, scores_table, should_stop=lambda: True)
    backfill_scores(*inputs, scores_table)
    return scores_table.read() if scores_table.exists() else daily_scores(*inputs)


PREDICT_BACKFILL_SQL = f"""
WITH {DAILY_SCORES}
SELECT log_day, user_tag, metro_id, model_id, len(features)::INT AS n_features, score FROM scores
"""


def score_store_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert daily scores into a store and return the latest score for each profile.

    The first day is replayed at the end as late-arriving data, which must be a no-op.
    """
    tables = Warehouse(spark, folder)
    scores_table = DailyTable(spark, scratch_path(spark, "daily-scores"))
    backfill_scores(
        tables.impressions, tables.master, tables.saved_models, scores_table
    )
    store = ScoreStore(spark, scratch_path(spark, "latest-scores"))
    if days := store.catch_up(scores_table):
        store.upsert_day(scores_table.read(), days[0])
    return store.read()


SCORE_STORE_UPSERT_SQL = f"""
WITH {DAILY_SCORES}
SELECT user_tag, metro_id, log_day AS score_day, model_id, score,
    lag(score) OVER history AS previous_score, min(log_day) OVER history AS first_day
FROM scores
WINDOW history AS (PARTITION BY user_tag, metro_id ORDER BY log_day)
QUALIFY lead(log_day) OVER history IS NULL
"""
