"""Sketch-based estimates of audience sizes, score thresholds and heavy-hitter tags."""

from pyspark.sql import DataFrame, SparkSession

from leadloom.operators import sketches
from leadloom.plans.stores import ReachStore
from leadloom.queries.scores import user_scores
from leadloom.sources.scratch import scratch_path
from leadloom.sources.warehouse import Warehouse


def approx_segment_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct visitors per listed segment across all metros, to within a few percent."""
    tables = Warehouse(spark, folder)
    return sketches.segment_reach(tables.impressions, tables.master)


def approx_reach_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate weekly visitors and leads per metro and nationwide from stored daily sketches."""
    store = ReachStore(spark, scratch_path(spark, "reach"))
    store.catch_up(Warehouse(spark, folder).impressions)
    return store.read()


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each model's score thresholds for audiences such as the top 1, 5 or 10 percent."""
    return sketches.score_percentiles(user_scores(spark, folder))


def approx_heavy_hitter_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Find tags with at least 0.1% of all views, which indicates a proxy or placeholder."""
    return sketches.find_heavy_hitter_tags(Warehouse(spark, folder).impressions)
