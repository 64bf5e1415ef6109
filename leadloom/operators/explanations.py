"""Model explainability: top-weighted variables and feature contributions to individual scores."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    bool_or,
    col,
    element_at,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from leadloom.config import ZERO_TOLERANCE, SegmentRules
from leadloom.functions.logistic import weight_at
from leadloom.operators.evaluation import class_counts
from leadloom.operators.profiles import PROFILE, points_from_tokens, profile_tokens
from leadloom.operators.scoring import score_points, with_weights
from leadloom.sources.master_list import ENTRY_COLUMNS


def explode_weights(models: DataFrame) -> DataFrame:
    """Explode ``weights`` into one ``column_no, weight`` row per element."""
    return (
        models.select("*", posexplode("weights").alias("feature", "weight"))
        .withColumn("column_no", col("feature") + 1)
        .drop("weights", "feature")
    )


def explode_nonzero_weights(models: DataFrame) -> DataFrame:
    """Apply `explode_weights` and drop weights with a magnitude below `ZERO_TOLERANCE`."""
    return explode_weights(models).filter(F.abs("weight") >= ZERO_TOLERANCE)


def with_sparsity(models: DataFrame) -> DataFrame:
    """Add ``columns_used``, ``n_nonzero`` and ``l1_norm`` for each model's nonzero weights."""
    column_nos = transform(
        "weights",
        lambda weight, feature: when(F.abs(weight) >= ZERO_TOLERANCE, feature + 1),
    )

    def add_abs_weight(acc: Column, column_no: Column) -> Column:
        return acc + F.abs(element_at("weights", column_no))

    return models.withColumn("columns_used", array_compact(column_nos)).withColumns(
        {
            "n_nonzero": size("columns_used"),
            "l1_norm": aggregate("columns_used", lit(0.0), add_abs_weight),
        }
    )


def rank_variables(
    models: DataFrame,
    master: DataFrame,
    limit: int | None = 15,
    decimals: int | None = None,
) -> DataFrame:
    """Rank each model's master list entries by descending signed weight, skipping zero weights.

    If `decimals` is set, rank by the rounded weights. Ties are broken by the entry columns.
    """
    weight = col("weight") if decimals is None else F.round("weight", decimals)
    rank_window = Window.partitionBy("model_id").orderBy(weight.desc(), *ENTRY_COLUMNS)
    ranked = (
        explode_weights(models.select("model_id", "weights"))
        .filter(col("weight") != 0)
        .join(master, "column_no")
        .select(
            "model_id",
            row_number().over(rank_window).alias("place"),
            *ENTRY_COLUMNS,
            "weight",
        )
    )
    return ranked if limit is None else ranked.filter(col("place") <= limit)


def top_contributing_features(
    points: DataFrame, models: DataFrame, master: DataFrame, limit: int = 3
) -> DataFrame:
    """Return the largest positive feature contributions for each profile scoring above 0.5."""
    contributions = transform(
        "features",
        lambda feature: struct(
            (-weight_at("weights", feature)).alias("drop"),
            (feature + 1).alias("column_no"),
        ),
    )
    positive_contributors = sort_array(F.filter(contributions, lambda x: x["drop"] < 0))
    total_drop = aggregate("raising", lit(0.0), lambda acc, x: acc + x["drop"])
    segment_names = master.groupBy("column_no").agg(
        F.min("segment_name").alias("segment_name")
    )
    return (
        with_weights(score_points(points, models).filter(col("margin") > 0), models)
        .select(*PROFILE, positive_contributors.alias("raising"))
        .select(
            *PROFILE,
            total_drop.alias("total_drop"),
            F.slice("raising", 1, limit).alias("top"),
        )
        .select(*PROFILE, "total_drop", posexplode("top").alias("index", "effect"))
        .select("*", "effect.*")
        .join(segment_names, "column_no")
        .select(
            *PROFILE,
            (col("index") + 1).alias("place"),
            "column_no",
            "segment_name",
            (-col("drop")).alias("weight"),
            (col("drop") / col("total_drop")).alias("share"),
        )
    )


def count_neutral_score_causes(
    impressions: DataFrame,
    master: DataFrame,
    models: DataFrame,
    rules: SegmentRules = SegmentRules(),
) -> DataFrame:
    """Count each model's profiles by the first matching cause of a score of exactly 0.5.

    All other profiles are counted under ``scored``.
    """
    flag_aggs = [
        bool_or(col("token") != "").alias("has_segments"),
        bool_or(col("segment_id").isNotNull()).alias("has_listed"),
    ]
    points = points_from_tokens(
        profile_tokens(impressions), master, rules, extra=flag_aggs
    )
    cause = (
        when(~col("has_segments"), "no_segments")
        .when(~col("has_listed"), "unknown_only")
        .when(size("features") == 0, "excluded_only")
        .when(col("margin") == 0, "zero_margin")
        .otherwise("scored")
    )
    users_per_model = F.sum("n_users").over(Window.partitionBy("model_id"))
    return (
        score_points(points, models)
        .groupBy("model_id", cause.alias("cause"))
        .agg(*class_counts())
        .withColumn("share", col("n_users") / users_per_model)
    )
