"""Approximate aggregations with mergeable sketches, which avoid shuffling every visitor."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrays_zip,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from leadloom.config import SegmentRules
from leadloom.functions.fields import shows_lead, user_tag
from leadloom.operators.periods import DAYS_PER_WEEK, explode_trailing_windows
from leadloom.operators.profiles import explode_tokens, filter_tagged_rows
from leadloom.operators.segments import token_index

PERCENTILES = (10, 25, 50, 75, 90, 95, 99)

_REACH_RSD = 0.02
# 2**13 registers: at most 8 KB per stored sketch, and a standard error of about 1.2%.
_SKETCH_BITS = 13
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# A frequent-items sketch with m counters has a maximum error of 3.5 / m of the total row count.
_COUNTERS_PER_HEAVY_TAG = 16


def segment_reach(impressions: DataFrame, master: DataFrame) -> DataFrame:
    """Estimate the distinct visitor count of each master list segment, across all metros."""
    segments = token_index(master).select("token", "segment_id")
    # Hash the tag once per row, so that it is cheap to repeat when the tokens are exploded.
    visitor_hash = xxhash64("user_tag").alias("visitor")
    segment_lists = filter_tagged_rows(impressions).select(
        visitor_hash, "audience_segment_ids"
    )
    reach = (
        explode_tokens(segment_lists)
        .join(segments, "token")
        .groupBy("segment_id")
        .agg(approx_count_distinct("visitor", _REACH_RSD).alias("reach"))
    )
    return (
        segments.select("segment_id")
        .join(reach, "segment_id", "left")
        .fillna({"reach": 0})
    )


def daily_reach_sketches(
    impressions: DataFrame, rules: SegmentRules = SegmentRules()
) -> DataFrame:
    """Build the HyperLogLog sketches ``tags`` and ``lead_tags`` per ``log_day`` and ``metro_id``."""
    lead_tag = when(shows_lead("audience_segment_ids", rules), col("user_tag"))
    return (
        filter_tagged_rows(impressions)
        .select("log_day", "metro_id", "user_tag", lead_tag.alias("lead_tag"))
        .groupBy("log_day", "metro_id")
        .agg(
            hll_sketch_agg("user_tag", _SKETCH_BITS).alias("tags"),
            hll_sketch_agg("lead_tag", _SKETCH_BITS).alias("lead_tags"),
        )
    )


def trailing_reach(
    sketches: DataFrame, as_of_days: Sequence[date], n_days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Estimate distinct visitors and leads in trailing windows, per metro and nationwide."""
    union_aggs = [hll_union_agg(name).alias(name) for name in ("tags", "lead_tags")]
    # Ensure that every day has a nationwide sketch, which is empty if there were no visitors.
    days = explode(lit(list(as_of_days)).cast("array<date>")).alias("log_day")
    nationwide = (
        sketches.unionByName(
            sketches.sparkSession.range(1).select(days), allowMissingColumns=True
        )
        .groupBy("log_day", lit("").alias("metro_id"))
        .agg(*union_aggs)
    )
    scoped_sketches = sketches.withColumn("scope", lit("metro")).unionByName(
        nationwide.withColumn("scope", lit("all"))
    )
    return (
        explode_trailing_windows(scoped_sketches, as_of_days, n_days)
        .groupBy("as_of_day", "scope", "metro_id")
        .agg(
            hll_sketch_estimate(hll_union_agg("tags")).alias("n_tags"),
            hll_sketch_estimate(hll_union_agg("lead_tags")).alias("n_lead_tags"),
        )
    )


def score_percentiles(
    scores: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate score percentiles for each model."""
    cutoffs = percentile_approx(
        "score", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    pct_cutoffs = inline(arrays_zip(lit(list(percentiles)), "cutoffs")).alias(
        "pct", "cutoff"
    )
    return (
        scores.groupBy("model_id")
        .agg(count("*").alias("n_users"), cutoffs.alias("cutoffs"))
        .select("model_id", "n_users", pct_cutoffs)
        .select("model_id", "pct", "n_users", "cutoff")
    )


def find_heavy_hitter_tags(
    impressions: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Return all tags with at least `min_share` of the rows, and none with less than half of that.

    The count error is below a quarter of `min_share`, so a threshold of three quarters meets both
    guarantees. Per-task sketches are merged in two stages to reduce the load on the final task.
    """
    n_counters = lit(int(_COUNTERS_PER_HEAVY_TAG / min_share))
    merge_group = (
        spark_partition_id() % impressions.sparkSession.sparkContext.defaultParallelism
    )
    sketch = call_function("approx_top_k_accumulate", col("tag"), n_counters)
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), n_counters)
    top_tags = call_function(
        "approx_top_k_estimate", col("sketch"), lit(int(2 / min_share))
    )
    return (
        impressions.select(
            user_tag("custom_targeting").alias("tag"), merge_group.alias("branch")
        )
        .groupBy("branch")
        .agg(sketch.alias("sketch"), count("*").alias("n_rows"))
        # Group by a constant so that tasks without input emit no sketch; an empty sketch would fail.
        .groupBy(lit("everything"))
        .agg(merged_sketch.alias("sketch"), F.sum("n_rows").alias("total_rows"))
        .select(inline(top_tags).alias("user_tag", "est_rows"), "total_rows")
        .filter(col("est_rows") >= 0.75 * min_share * col("total_rows"))
    )
