"""Aggregate log rows into visitor profiles and labeled points.

A *profile* is a ``(user_tag, metro_id)`` pair. A *point* is a profile with its ``label`` (1 for a
lead) and its ``features``, the sorted 0-based column indices of its observed segments.

A visitor's segment list repeats across impressions, so lists are deduplicated before they are
exploded. That first shuffle includes the list in its key, which spreads even a hot key such as a
proxy's tag across all tasks. Each task then emits one set per profile, bounded by the number of
segments.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    collect_set,
    explode,
    posexplode,
    size,
    sort_array,
    when,
)

from leadloom.config import SegmentRules
from leadloom.functions.fields import (
    null_to_empty,
    split_segment_list,
    shows_lead,
    user_tag,
)
from leadloom.operators.joins import join_lookup
from leadloom.operators.segments import token_index
from leadloom.sources.scratch import materialize, materialize_by

PROFILE = ("user_tag", "metro_id")


def with_profile_keys(rows: DataFrame) -> DataFrame:
    """Add the ``user_tag`` column if missing and replace null ``metro_id`` with an empty string."""
    if "user_tag" in rows.columns:
        return rows.withColumn("metro_id", null_to_empty("metro_id"))
    return rows.withColumns(
        {
            "user_tag": user_tag("custom_targeting"),
            "metro_id": null_to_empty("metro_id"),
        }
    )


def filter_tagged_rows(rows: DataFrame) -> DataFrame:
    """Apply `with_profile_keys` and drop rows with an empty ``user_tag``."""
    # A filter would be pushed below the projection, and every tag would be parsed twice.
    tag = explode(array_remove(array("user_tag"), ""))
    return with_profile_keys(rows).withColumn("user_tag", tag)


def explode_tokens(rows: DataFrame) -> DataFrame:
    """Explode ``audience_segment_ids`` into one row per ``token``."""
    token = explode(split_segment_list("audience_segment_ids"))
    return rows.withColumn("token", token).drop("audience_segment_ids")


def profile_tokens(
    rows: DataFrame, by: Sequence[str] = (), read_once: bool = False
) -> DataFrame:
    """Return at least one row per profile and ``token`` within each `by` group.

    With `read_once`, the distinct segment lists are materialized eagerly, so later actions do not
    rescan `rows`. A filter on `by` then reads only the matching lists.
    """
    segment_lists = (
        with_profile_keys(rows).select(*by, *PROFILE, "audience_segment_ids").distinct()
    )
    if read_once:
        segment_lists = (
            materialize_by(segment_lists, by) if by else materialize(segment_lists)
        )
    return explode_tokens(segment_lists)


def label_agg(rules: SegmentRules) -> Column:
    """Aggregate ``token`` into ``label``: 1 if any token marks a lead."""
    return F.max(col("token").isin(rules.lead_tokens).cast("int")).alias("label")


def segments_agg() -> Column:
    """Aggregate distinct ``token`` values into a sorted ``segments`` array."""
    return sort_array(collect_set("token")).alias("segments")


def features_agg() -> Column:
    """Aggregate distinct ``feature`` values into a sorted ``features`` array."""
    return sort_array(collect_set("feature")).alias("features")


def collect_segments(rows: DataFrame, read_once: bool = False) -> DataFrame:
    """Return each profile with all its observed ``segments``, even those not in the master list.

    `rows` can be log rows or the output of `profile_tokens`.
    """
    if "audience_segment_ids" in rows.columns or "token" not in rows.columns:
        rows = profile_tokens(rows, read_once=read_once)
    return rows.groupBy(*PROFILE).agg(segments_agg())


def label_profiles(rows: DataFrame, rules: SegmentRules = SegmentRules()) -> DataFrame:
    """Compute each profile's ``label``; much cheaper than `build_points` as it skips features."""
    is_lead = shows_lead("audience_segment_ids", rules).cast("int")
    return with_profile_keys(rows).groupBy(*PROFILE).agg(F.max(is_lead).alias("label"))


def build_points(
    rows: DataFrame,
    master: DataFrame,
    rules: SegmentRules = SegmentRules(),
    by: Sequence[str] = (),
) -> DataFrame:
    """Build labeled points from log rows, one per profile within each `by` group."""
    return points_from_tokens(profile_tokens(rows, by), master, rules, by)


def build_points_with_source_counts(
    rows: DataFrame, master: DataFrame, rules: SegmentRules = SegmentRules()
) -> DataFrame:
    """Build points like `build_points`, adding the source counts ``n_lines`` and ``n_files``."""
    counts = (
        with_profile_keys(rows)
        .groupBy(*PROFILE, "file_name", "audience_segment_ids")
        .count()
    )
    tokens = counts.select(
        *PROFILE,
        "file_name",
        "count",
        posexplode(split_segment_list("audience_segment_ids")).alias("place", "token"),
    )
    is_first_token = col("place") == 0
    source_count_aggs = [
        F.sum(when(is_first_token, col("count"))).alias("n_lines"),
        size(collect_set(when(is_first_token, col("file_name")))).alias("n_files"),
    ]
    points = points_from_tokens(tokens, master, rules, extra=source_count_aggs)
    return points.withColumn("n_files", col("n_files").cast("bigint"))


def points_from_tokens(
    tokens: DataFrame,
    master: DataFrame,
    rules: SegmentRules = SegmentRules(),
    by: Sequence[str] = (),
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Build labeled points from the output of `profile_tokens`.

    The `extra` aggregates can reference columns from both `tokens` and `token_index`.
    """
    return (
        join_lookup(tokens, token_index(master, rules), "token")
        .groupBy(*by, *PROFILE)
        .agg(label_agg(rules), features_agg(), *extra)
    )
