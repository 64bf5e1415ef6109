"""Match the manually maintained list of major metro names to the metro ids in the logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    length,
    lit,
    min_by,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from leadloom.config import NATIONAL_MODEL_ID
from leadloom.functions.fields import (
    is_canonical_positive_int,
    null_to_empty,
    parse_padded_int,
)
from leadloom.operators.profiles import PROFILE, with_profile_keys
from leadloom.operators.sampling import SamplingRates
from leadloom.operators.scoring import route_to_model
from leadloom.sources.scratch import materialize


def match_names(variants: DataFrame, names: DataFrame) -> DataFrame:
    """Join each row to every distinct ``metro_name`` that is a substring of its ``metro``.

    A name can only match where its prefix does. Joining name prefixes to the n-grams of ``metro``
    of the same length finds all matches without a cross join.
    """
    names = names.select("metro_name").distinct()
    prefix_len = names.agg(F.min(length("metro_name"))).first()[0] or 0
    starts = sequence(lit(1), greatest(length("metro") - prefix_len + 1, lit(1)))
    ngrams = transform(starts, lambda start: substring("metro", start, prefix_len))
    return (
        variants.withColumn("piece", explode(array_distinct(ngrams)))
        .join(
            names.withColumn("piece", substring("metro_name", 1, prefix_len)), "piece"
        )
        .filter(col("metro").contains(col("metro_name")))
        .drop("piece")
    )


def look_up_metros(
    log_rows: DataFrame, names: DataFrame, prefer_exact: bool = False
) -> DataFrame:
    """Resolve each name to the metro id of the first log row that contains it.

    Exact matches take priority if `prefer_exact` is set. Returns ``metro_name, metro_id,
    matched_metro, n_ids``. Unmatched names have a null id; ``n_ids`` > 1 marks an ambiguous name.
    """
    is_fallback = lit(prefer_exact) & (col("metro") != col("metro_name"))
    sort_key = struct(is_fallback, "first_seen")
    variants = (
        log_rows.groupBy("metro", "metro_id", "file_name")
        .agg(F.min("line_no").alias("line_no"))
        .groupBy("metro", parse_padded_int("metro_id", 9).alias("number"))
        .agg(F.min(struct("file_name", "line_no")).alias("first_seen"))
        .filter(col("number").isNotNull())
    )
    matches = (
        match_names(variants, names)
        .groupBy("metro_name")
        .agg(
            min_by("number", sort_key).cast("string").alias("metro_id"),
            min_by("metro", sort_key).alias("matched_metro"),
            count_distinct("number").alias("n_ids"),
        )
    )
    return (
        names.select("metro_name")
        .distinct()
        .join(matches, "metro_name", "left")
        .fillna(0)
    )


def listed_metros(impressions: DataFrame, names: DataFrame) -> DataFrame:
    """Return the distinct valid ``metro_id`` values that appear with a major metro name."""
    variants = impressions.select("metro_id", "metro").filter(
        is_canonical_positive_int("metro_id")
    )
    return materialize(
        match_names(variants.distinct(), names).select("metro_id").distinct()
    )


def build_metro_directory(impressions: DataFrame, names: DataFrame) -> DataFrame:
    """Return each ``metro_id`` with its most frequent name, traffic and matching listed names."""
    rows = with_profile_keys(impressions).withColumn("metro", null_to_empty("metro"))
    variants = materialize(
        rows.groupBy("metro_id", "metro").agg(count("*").alias("n_rows"))
    )
    has_name = col("metro") != ""
    sort_key = when(has_name, struct(-col("n_rows"), "metro"))
    traffic = variants.groupBy("metro_id").agg(
        min_by("metro", sort_key).alias("usual_name"),
        count_if(has_name).alias("n_names"),
        F.sum("n_rows").alias("n_rows"),
    )
    tag_counts = (
        rows.select(*PROFILE)
        .distinct()
        .groupBy("metro_id")
        .agg(count_if(col("user_tag") != "").alias("n_tags"))
    )
    matched_names = (
        match_names(variants, names)
        .groupBy("metro_id")
        .agg(sort_array(collect_set("metro_name")).alias("listed_as"))
    )
    return (
        traffic.join(tag_counts, "metro_id")
        .join(matched_names, "metro_id", "left")
        .withColumn("listed_as", coalesce("listed_as", array()))
    )


def routing_status(
    impressions: DataFrame, names: DataFrame, models: DataFrame
) -> DataFrame:
    """Report which model serves each metro and whether that matches the major metro list."""
    visitor_counts = (
        with_profile_keys(impressions)
        .select(*PROFILE)
        .distinct()
        .groupBy("metro_id")
        .agg(count("*").alias("n_users"))
    )
    major_metros = listed_metros(impressions, names).withColumn("listed", lit(True))
    has_model = col("model_id") != NATIONAL_MODEL_ID
    status = (
        when(has_model & col("listed"), "own")
        .when(has_model, "stale")
        .when(col("listed"), "missing")
        .otherwise("national")
    )
    return (
        route_to_model(visitor_counts, models)
        .join(major_metros, "metro_id", "left")
        .select("metro_id", "n_users", "model_id", status.alias("status"))
    )


def training_readiness(
    points: DataFrame, rates: SamplingRates, models: DataFrame
) -> DataFrame:
    """Summarize the training data available for a dedicated model in each metro."""
    is_lead = col("label") == 1
    metro_stats = points.groupBy("metro_id").agg(
        count("*").alias("n_users"),
        count_if(is_lead).alias("n_leads"),
        count_if(size("features") == 0).alias("n_featureless"),
        F.sum(rates.expected_copies).alias("expected_size"),
    )
    feature_counts = (
        points.select("metro_id", explode("features").alias("feature"))
        .groupBy("metro_id")
        .agg(count_distinct("feature").alias("n_columns"))
    )
    return route_to_model(
        metro_stats.join(feature_counts, "metro_id", "left"), models
    ).select(
        "metro_id",
        "n_users",
        "n_leads",
        "n_featureless",
        coalesce("n_columns", lit(0)).alias("n_columns"),
        "expected_size",
        (col("n_leads") * rates.lead / col("expected_size")).alias(
            "expected_lead_share"
        ),
        (col("model_id") != NATIONAL_MODEL_ID).alias("has_model"),
    )
