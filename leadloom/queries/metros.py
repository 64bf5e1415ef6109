"""Metro reports: major metro lookup, directory, training readiness and model routing."""

from pyspark.sql import DataFrame, SparkSession

from leadloom.operators import metros
from leadloom.operators.profiles import build_points
from leadloom.operators.sampling import compute_sampling_rates
from leadloom.queries.shared_sql import (
    BALANCE,
    LOG_ROWS,
    METRO_LOOKUP,
    POINTS,
    PROFILES,
    VIEWS,
)
from leadloom.sources.logs import parse_log_lines
from leadloom.sources.scratch import materialize
from leadloom.sources.warehouse import Warehouse


def metro_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve major metro ids by first match in the raw log, flagging missing or ambiguous ones."""
    tables = Warehouse(spark, folder)
    return metros.look_up_metros(
        parse_log_lines(tables.log_lines).rows, tables.major_metros
    )


METRO_LOOKUP_SQL = f"WITH {LOG_ROWS}, {METRO_LOOKUP} SELECT * FROM metro_lookup"


def metro_directory(spark: SparkSession, folder: str) -> DataFrame:
    """List each archived metro id with its most common name, traffic and major metro matches."""
    tables = Warehouse(spark, folder)
    return metros.build_metro_directory(tables.impressions, tables.major_metros)


METRO_DIRECTORY_SQL = f"""
WITH {VIEWS},
spellings AS (
    SELECT metro_id, coalesce(metro, '') AS spelling, count(*) AS n FROM views GROUP BY ALL),
names AS (
    SELECT metro_id, first(spelling ORDER BY n DESC, spelling) AS usual_name, count(*) AS n_names
    FROM spellings WHERE spelling <> '' GROUP BY metro_id),
listings AS (
    SELECT metro_id, list(DISTINCT metro_name ORDER BY metro_name) AS listed_as
    FROM spellings JOIN major_metros ON contains(spelling, metro_name) GROUP BY metro_id),
traffic AS (
    SELECT metro_id, count(*) AS n_rows, count(DISTINCT nullif(user_tag, '')) AS n_tags
    FROM views GROUP BY metro_id)
SELECT metro_id, usual_name, coalesce(n_names, 0) AS n_names, n_rows, n_tags,
    coalesce(listed_as, []) AS listed_as
FROM traffic LEFT JOIN names USING (metro_id) LEFT JOIN listings USING (metro_id)
"""


def metro_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Report training readiness per metro: visitors, leads, features and expected sample size."""
    tables = Warehouse(spark, folder)
    points = materialize(
        build_points(tables.impressions, tables.master).drop("user_tag")
    )
    return metros.training_readiness(
        points, compute_sampling_rates(points), tables.saved_models
    )


METRO_READINESS_SQL = f"""
WITH {POINTS}, {BALANCE}
SELECT metro_id, count(*) AS n_users, count(*) FILTER (label = 1) AS n_leads,
    count(*) FILTER (features = []) AS n_featureless,
    len(list_distinct(flatten(list(features)))) AS n_columns,
    sum(copies) AS expected_size, sum(copies * label) / sum(copies) AS expected_lead_share,
    metro_id <> '0' AND metro_id IN (SELECT model_id FROM saved_models) AS has_model
FROM points JOIN class_weights USING (label) GROUP BY metro_id
"""


def model_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the model serving each metro, flagging missing models and those no longer listed."""
    tables = Warehouse(spark, folder)
    return metros.routing_status(
        tables.impressions, tables.major_metros, tables.saved_models
    )


MODEL_ROUTING_SQL = f"""
WITH {PROFILES},
metros AS (
    SELECT metro_id, count(*) AS n_users,
        metro_id IN (SELECT metro_id FROM views JOIN major_metros ON contains(metro, metro_name)
                     WHERE regexp_full_match(metro_id, '[1-9][0-9]*')) AS is_listed,
        metro_id <> '0' AND metro_id IN (SELECT model_id FROM saved_models) AS has_model
    FROM profiles GROUP BY metro_id)
SELECT metro_id, n_users, if(has_model, metro_id, '0') AS model_id,
    if(has_model, if(is_listed, 'own', 'stale'), if(is_listed, 'missing', 'national')) AS status
FROM metros
"""
