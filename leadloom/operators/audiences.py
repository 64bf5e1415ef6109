"""Build campaign audiences from scored profiles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, desc, min_by, row_number, struct

from leadloom.operators.profiles import PROFILE
from leadloom.sources.scratch import materialize


def get_best_profile_per_visitor(scores: DataFrame) -> DataFrame:
    """Return each user tag's highest-scoring profile, with aggregates over all its profiles."""
    sort_key = struct(-col("margin"), "metro_id")
    return (
        scores.groupBy("user_tag")
        .agg(
            min_by(struct("metro_id", "model_id", "score"), sort_key).alias("best"),
            count("*").alias("n_metros"),
            F.min("score").alias("lowest_score"),
            bool_or(col("label") == 1).alias("is_lead"),
            # A filter on the grouping key would be pushed down to the scan, parsing each tag twice.
            bool_or(col("user_tag") != "").alias("tagged"),
        )
        .filter(col("tagged"))
        .select("user_tag", "best.*", "n_metros", "lowest_score", "is_lead")
    )


def get_top_prospects(scores: DataFrame, per_metro: int = 25) -> DataFrame:
    """Return each metro's top visitors scoring above 0.5, excluding leads from any metro."""
    scores = materialize(
        scores.select(*PROFILE, "label", "model_id", "margin", "score")
    )
    lead_tags = scores.filter(col("label") == 1).select("user_tag").distinct()
    # Spark also applies the rank limit before the shuffle, so large metros stay cheap.
    rank_window = Window.partitionBy("metro_id").orderBy(desc("margin"), "user_tag")
    return (
        scores.filter((col("user_tag") != "") & (col("margin") > 0))
        .join(lead_tags, "user_tag", "left_anti")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= per_metro)
        .select("metro_id", "place", "user_tag", "model_id", "score")
    )
