"""Per-segment statistics: lead lift and label leakage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    try_divide,
    when,
)

from leadloom.config import SegmentRules
from leadloom.operators.evaluation import class_counts
from leadloom.operators.joins import join_lookup
from leadloom.operators.profiles import (
    PROFILE,
    explode_tokens,
    points_from_tokens,
    profile_tokens,
    filter_tagged_rows,
)
from leadloom.operators.segments import resolve_segments, token_index
from leadloom.sources.scratch import materialize


def lead_lift(
    impressions: DataFrame, master: DataFrame, rules: SegmentRules = SegmentRules()
) -> DataFrame:
    """Compute each listed segment's tagged profile count, lead rate and lift over the overall rate."""
    tokens = profile_tokens(filter_tagged_rows(impressions))
    profile_segments = collect_set("segment_id").alias("held")
    # Also count each profile once under a null id, to get the overall rate in the same aggregation.
    segment_id = explode(array_append("held", lit(None).cast("bigint")))
    counts = materialize(
        points_from_tokens(tokens, master, rules, extra=[profile_segments])
        .select("label", segment_id.alias("segment_id"))
        .groupBy("segment_id")
        .agg(*class_counts(), avg("label").alias("lead_rate"))
    )
    overall_rate = (
        counts.filter(col("segment_id").isNull()).select("lead_rate").scalar()
    )
    return (
        resolve_segments(master, rules)
        .join(counts, "segment_id", "left")
        .fillna({"n_users": 0, "n_leads": 0})
        .select("segment_id", "segment_name", "role", "n_users", "n_leads", "lead_rate")
        .withColumn("lift", try_divide("lead_rate", overall_rate))
    )


def find_leakage_candidates(
    impressions: DataFrame, master: DataFrame, rules: SegmentRules = SegmentRules()
) -> DataFrame:
    """Count how often each feature segment of a lead is first seen before, at or after lead time."""
    segment_lists = (
        filter_tagged_rows(impressions.filter(col("event_time").isNotNull()))
        .groupBy(*PROFILE, "audience_segment_ids")
        .agg(F.min("event_time").alias("since"))
    )
    is_lead = col("token").isin(rules.lead_tokens)
    is_feature = col("feature").isNotNull()
    # Reduce each profile to at most one row per listed segment, regardless of its impression count.
    first_seen = (
        join_lookup(explode_tokens(segment_lists), token_index(master, rules), "token")
        .filter(is_lead | is_feature)
        .groupBy(*PROFILE, when(is_feature, col("segment_id")).alias("segment_id"))
        .agg(F.min("since").alias("since"))
    )
    segment_time = col("since")
    lead_time = col("lead_time")
    first_lead_time = F.min(when(col("segment_id").isNull(), segment_time))
    return (
        first_seen.withColumn(
            "lead_time", first_lead_time.over(Window.partitionBy(*PROFILE))
        )
        .filter(col("segment_id").isNotNull())
        .groupBy("segment_id")
        .agg(
            count_if(segment_time < lead_time).alias("n_before"),
            count_if(segment_time == lead_time).alias("n_same"),
            count_if(segment_time > lead_time).alias("n_after"),
            count_if(lead_time.isNull()).alias("n_others"),
            (count_if(segment_time >= lead_time) / count("*")).alias("leak_share"),
        )
        .filter(col("n_before") + col("n_same") + col("n_after") > 0)
    )
