"""Score points with models stored as ``model_id, weights`` rows.

Models that are small enough are broadcast to avoid a shuffle. Larger ones use a salted join to
handle skew, because the national model alone serves a large share of the points.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_distinct, col, explode, lit, size

from leadloom.config import NATIONAL_MODEL_ID
from leadloom.functions.logistic import round_margin, sigmoid, weight_sum
from leadloom.operators.joins import join_lookup


def route_to_model(
    points: DataFrame, models: DataFrame, output_col: str = "model_id"
) -> DataFrame:
    """Add `output_col`: the ``metro_id`` if that metro has a model, else the national model id."""
    metro_models = models.select(
        col("model_id").alias("metro_id"), col("model_id").alias(output_col)
    )
    return join_lookup(points, metro_models, "metro_id").fillna(
        {output_col: NATIONAL_MODEL_ID}
    )


def with_weights(
    points: DataFrame, models: DataFrame, model_id: Column | None = None
) -> DataFrame:
    """Add the ``weights`` of each row's model (by default its ``model_id``); null if missing."""
    # A non-constant join key preserves the hash join when all rows use the same model.
    join_key = col("model_id") if model_id is None else explode(array(model_id))
    lookup = models.select(col("model_id").alias("weights_of"), "weights")
    return join_lookup(
        points.withColumn("weights_of", join_key), lookup, "weights_of"
    ).drop("weights_of")


def with_weight_sum(
    points: DataFrame,
    models: DataFrame,
    output_col: str,
    model_id: Column | None = None,
) -> DataFrame:
    """Add `output_col`: the sum of the model weights indexed by the row's ``features``."""
    weighted = with_weights(points, models, model_id)
    return weighted.withColumn(output_col, weight_sum("weights", "features")).drop(
        "weights"
    )


def score_points(points: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``model_id, margin, score`` using the metro's model, falling back to the national one."""
    return (
        with_weight_sum(route_to_model(points, models), models, "margin")
        .withColumn("margin", round_margin(col("margin")))
        .withColumn("score", sigmoid(col("margin")))
    )


def with_feature_count(points: DataFrame) -> DataFrame:
    """Add ``n_features``."""
    return points.withColumn("n_features", size("features"))


def national_model(models: DataFrame) -> DataFrame:
    """Return only the national model, whose scores are comparable across metros."""
    return models.filter(col("model_id") == NATIONAL_MODEL_ID)


def national_id(spark: SparkSession) -> DataFrame:
    """Return a single-row DataFrame with the national ``model_id``."""
    return spark.range(1, numPartitions=1).select(
        lit(NATIONAL_MODEL_ID).alias("model_id")
    )


def with_national_id(metros: DataFrame) -> DataFrame:
    """Return the distinct non-null ``metro_id`` values and the national id as ``model_id``."""
    return (
        national_id(metros.sparkSession)
        .union(metros.select("metro_id").dropna())
        .distinct()
    )


def assign_points_to_models(points: DataFrame, model_ids: DataFrame) -> DataFrame:
    """Return one row for each pair of a point and a ``model_id`` that is trained on it.

    The national model is trained on all points; a metro model only on that metro's points.
    """
    candidate_ids = array_distinct(array(lit(NATIONAL_MODEL_ID), "metro_id"))
    exploded_points = points.withColumn("model_id", explode(candidate_ids))
    return join_lookup(
        exploded_points, model_ids.select("model_id"), "model_id", "left_semi"
    )
