"""Streaming aggregations over impressions, each written to a `runner.StreamingUpsertTable`.

All use only set, min and max aggregates, so duplicate and out-of-order rows do not affect the
result. There is no watermark, so late data is never dropped. Spark partially aggregates before the
shuffle to the state store, so a hot key such as a proxy contributes only one row per task.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, size, struct

from leadloom.config import SegmentRules
from leadloom.functions.fields import shows_lead
from leadloom.operators.profiles import (
    PROFILE,
    explode_tokens,
    label_agg,
    points_from_tokens,
    segments_agg,
    filter_tagged_rows,
    with_profile_keys,
)
from leadloom.operators.scoring import score_points, with_feature_count

_PROFILE_LIST = [*PROFILE, "audience_segment_ids"]


def build_streaming_profiles(
    impressions: DataFrame, rules: SegmentRules = SegmentRules()
) -> DataFrame:
    """Aggregate each profile's running ``segments``, ``label``, and first and last seen times."""
    return (
        explode_tokens(_preaggregate_segment_lists(with_profile_keys(impressions)))
        .groupBy(*PROFILE)
        .agg(
            segments_agg(),
            label_agg(rules),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def build_streaming_points(
    impressions: DataFrame, master: DataFrame, rules: SegmentRules = SegmentRules()
) -> DataFrame:
    """Aggregate each profile's running ``label`` and ``features``."""
    return points_from_tokens(
        explode_tokens(with_profile_keys(impressions)), master, rules
    )


def build_streaming_scores(
    impressions: DataFrame,
    master: DataFrame,
    models: DataFrame,
    rules: SegmentRules = SegmentRules(),
) -> DataFrame:
    """Score each profile using all of its impressions received so far."""
    scores = with_feature_count(
        score_points(build_streaming_points(impressions, master, rules), models)
    )
    return scores.select(*PROFILE, "label", "model_id", "n_features", "score")


def first_leads(
    impressions: DataFrame, rules: SegmentRules = SegmentRules()
) -> DataFrame:
    """Return the earliest lead event and the number of distinct lead segments per ``user_tag``."""
    lead_events = (
        explode_tokens(
            filter_tagged_rows(
                impressions.filter(shows_lead("audience_segment_ids", rules))
            )
        )
        .filter(col("token").isin(rules.lead_tokens))
        .withColumn("lead_id", col("token").try_cast("bigint"))
    )
    sort_key = struct(
        col("event_time").isNull().alias("untimed"),
        col("event_time").alias("lead_time"),
        "lead_id",
        "metro_id",
    )
    return (
        lead_events.groupBy("user_tag")
        .agg(
            F.min(sort_key).alias("first"),
            size(collect_set("lead_id")).alias("n_lead_kinds"),
        )
        .select(
            "user_tag",
            "first.lead_time",
            "first.lead_id",
            "first.metro_id",
            "n_lead_kinds",
        )
    )


def _preaggregate_segment_lists(impressions: DataFrame) -> DataFrame:
    """Partially aggregate ``first_seen`` and ``last_seen`` by profile and segment list.

    Collecting sets makes a task sort one row per token, so repeated segment lists are deduplicated
    before they are exploded. A streaming ``groupBy`` would keep every list in state. This works
    within each Arrow batch instead and needs no shuffle, but duplicates may remain across batches.
    """
    time_columns = (
        col("event_time").alias(name) for name in ("first_seen", "last_seen")
    )
    events = impressions.select(*_PROFILE_LIST, *time_columns)
    return events.mapInArrow(_merge_duplicate_lists, events.schema)


def _merge_duplicate_lists(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grouped = pa.Table.from_batches([batch]).group_by(
            _PROFILE_LIST, use_threads=False
        )
        merged = grouped.aggregate([("first_seen", "min"), ("last_seen", "max")])
        merged = merged.select([*_PROFILE_LIST, "first_seen_min", "last_seen_max"])
        yield from merged.rename_columns(batch.schema.names).to_batches()
