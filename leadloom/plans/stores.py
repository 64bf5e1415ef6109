"""Tables updated incrementally by day, to avoid reprocessing the archive.

A merge reads only the store and the rows for the days being merged, and ranks only those days'
profiles. Each day is written separately. Each store tracks its processed days, so `catch_up` can
resume after an interruption.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    array_union,
    arrays_overlap,
    coalesce,
    col,
    concat,
    get,
    last,
    least,
    lit,
    size,
    sort_array,
    struct,
    unix_date,
    when,
)

from leadloom.config import SegmentRules
from leadloom.operators.periods import DAYS_PER_WEEK, log_days
from leadloom.operators.profiles import PROFILE, collect_segments, profile_tokens
from leadloom.operators.sketches import daily_reach_sketches, trailing_reach
from leadloom.session import shuffles_widened
from leadloom.sources.scratch import materialize, materialize_by, scratch_scope
from leadloom.sources.tables import DailyTable, UpsertTable

_SCORE_ENTRY = ("log_day", "model_id", "score")


class _ProfileKeyedStore:
    """Base class for stores with one row per profile, updated by merging whole days."""

    schema: str

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = UpsertTable(spark, path, PROFILE)

    def missing(self, days: Iterable[date]) -> list[date]:
        """Return the given days that have not been merged yet."""
        merged_days = self._merged_days()
        return [day for day in days if day.isoformat() not in merged_days]

    def _merged_days(self) -> set[str]:
        return set(self.table.notes().get("days", []))

    def _stored(self, profiles: DataFrame | None = None, n_days: int = 1) -> DataFrame:
        if not self.table.exists():
            return self.table.spark.createDataFrame([], self.schema).limit(0)
        if profiles is None:
            return self.table.read()
        # If the batch spans as many days as the store, prefiltering reads more rows than it prunes.
        should_prefilter = n_days < len(self._merged_days())
        return self.table.read_for_join(profiles if should_prefilter else None)

    def _merge(
        self, days: Sequence[date], updates: DataFrame, columns: dict[str, Column]
    ) -> None:
        """Upsert `columns`, computed from each profile's ``new`` row and its ``old`` row, if any.

        Existing rows are read once, as they were before any of `days` is merged. The results are
        then upserted one ``log_day`` at a time.
        """
        existing = self._stored(updates, len(days))
        joined = updates.alias("new").join(existing.alias("old"), list(PROFILE), "left")
        exprs = (expr.alias(name) for name, expr in columns.items())
        merged = joined.select(*PROFILE, *exprs, "log_day")
        if len(days) > 1:
            merged = materialize_by(merged, ["log_day"])
        for day in days:
            changes = merged.filter(col("log_day") == day).drop("log_day")
            self.table.upsert(
                changes, days=sorted(self._merged_days() | {day.isoformat()})
            )


class ProfileStore(_ProfileKeyedStore):
    """Accumulated segments per profile. Daily merges are idempotent and order-independent."""

    schema = "user_tag STRING, metro_id STRING, segments ARRAY<STRING>, days ARRAY<DATE>, lead_day DATE"

    def catch_up(
        self, impressions: DataFrame, rules: SegmentRules = SegmentRules()
    ) -> list[date]:
        """Merge the missing days sequentially and return them.

        Each archive scan partitions up to a week of rows by day, so a merge reads only its own day.
        """
        days = self.missing(log_days(impressions))
        for week in _split_into_weeks(days):
            with scratch_scope(impressions.sparkSession):
                rows = impressions.filter(col("log_day").isin(week))
                # With shuffle partitions sized for one day, each task would hold a week of lists.
                with shuffles_widened(impressions.sparkSession, len(week)):
                    tokens = profile_tokens(rows, by=["log_day"], read_once=True)
                for day in week:
                    self.merge_day(tokens, day, rules)
        return days

    def merge_day(
        self, impressions: DataFrame, day: date, rules: SegmentRules = SegmentRules()
    ) -> None:
        """Merge the rows delivered on `day`. Accepts log rows or the output of `profile_tokens`."""
        is_lead = arrays_overlap("segments", lit(rules.lead_tokens))
        day_columns = {
            "log_day": lit(day),
            "days": lit([day]),
            "lead_day": when(is_lead, lit(day)),
        }
        columns = {
            "segments": _union_arrays("segments"),
            "days": _union_arrays("days"),
            "lead_day": least("old.lead_day", "new.lead_day"),
        }
        with scratch_scope(impressions.sparkSession):
            # Already partitioned by profile for the merge; materializing would lose that.
            updates = collect_segments(
                impressions.filter(col("log_day") == day), read_once=True
            )
            self._merge([day], updates.withColumns(day_columns), columns)

    def read(self) -> DataFrame:
        """Return each profile with its segments, label and a summary of its active days."""
        return self._stored().select(
            *PROFILE,
            "segments",
            col("lead_day").isNotNull().cast("int").alias("label"),
            array_min("days").alias("first_day"),
            array_max("days").alias("last_day"),
            size("days").alias("n_days"),
            "lead_day",
        )


class ScoreStore(_ProfileKeyedStore):
    """Latest daily score per profile. Replaying an old day never overwrites a newer score."""

    schema = (
        "user_tag STRING, metro_id STRING, first_day DATE,"
        " last_two ARRAY<STRUCT<log_day DATE, model_id STRING, score DOUBLE>>"
    )

    def catch_up(self, daily_scores: DailyTable) -> list[date]:
        """Upsert the missing days, oldest first, and return them.

        The store is read once per batch of up to seven days.
        """
        days = self.missing(daily_scores.days())
        scores = daily_scores.read() if days else None
        for week in _split_into_weeks(days):
            self._upsert(week, scores.filter(col("log_day").isin(week)))
        return days

    def upsert_day(self, daily_scores: DataFrame, day: date) -> None:
        """Upsert the scores whose ``log_day`` is `day`."""
        scores = daily_scores.filter(col("log_day") == day).select(
            *PROFILE, *_SCORE_ENTRY
        )
        with scratch_scope(scores.sparkSession):
            self._upsert([day], materialize(scores))

    def read(self) -> DataFrame:
        """Return each profile with its latest score, previous score and first scored day."""
        latest = get("last_two", 0)
        previous = get("last_two", 1)
        return self._stored().select(
            *PROFILE,
            latest.log_day.alias("score_day"),
            latest.model_id.alias("model_id"),
            latest.score.alias("score"),
            previous.score.alias("previous_score"),
            "first_day",
        )

    def _upsert(self, days: Sequence[date], scores: DataFrame) -> None:
        """Upsert materialized scores for ascending `days`, carrying earlier days into each row."""
        profile_window = Window.partitionBy(*PROFILE).orderBy(unix_date("log_day"))
        preceding_window = profile_window.rangeBetween(Window.unboundedPreceding, -1)
        # Null keys get no history, consistent with the join, where they match no stored row.
        has_key = col("user_tag").isNotNull() & col("metro_id").isNotNull()
        entry = struct(*_SCORE_ENTRY)
        updates = scores.withColumns(
            {
                "first_day": when(has_key, F.min("log_day").over(preceding_window)),
                "previous": when(has_key, last(entry).over(preceding_window)),
            }
        )
        existing = coalesce("old.last_two", array())
        added = (
            _entry_if_new_day(candidate, existing)
            for candidate in (entry, col("previous"))
        )
        columns = {
            "first_day": least("old.first_day", "new.first_day", "log_day"),
            "last_two": F.slice(sort_array(concat(existing, *added), asc=False), 1, 2),
        }
        with scratch_scope(scores.sparkSession):
            self._merge(days, updates, columns)


class ReachStore:
    """Sketches for estimating reach over any window, at a few kilobytes per day and metro."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = DailyTable(spark, path)

    def catch_up(
        self, impressions: DataFrame, rules: SegmentRules = SegmentRules()
    ) -> list[date]:
        """Write sketches for the missing days in a single pass and return those days."""
        days = sorted(set(log_days(impressions)) - set(self.table.days()))
        if days or not self.table.exists():
            rows = impressions.filter(col("log_day").isin(days))
            self.table.replace_days(daily_reach_sketches(rows, rules), days)
        return days

    def read(self, n_days: int = DAYS_PER_WEEK) -> DataFrame:
        """Estimate visitors and leads over a trailing `n_days` window for each stored day."""
        return trailing_reach(self.table.read(), self.table.days(), n_days)


def _split_into_weeks(days: list[date]) -> list[list[date]]:
    return [
        days[start : start + DAYS_PER_WEEK]
        for start in range(0, len(days), DAYS_PER_WEEK)
    ]


def _entry_if_new_day(entry: Column, existing: Column) -> Column:
    """Return ``[entry]``, or an empty array if it is null or its day is already in `existing`."""
    is_new = ~array_contains(existing.log_day, entry.log_day)
    return when(is_new, array(entry)).otherwise(array())


def _union_arrays(column_name: str) -> Column:
    old = col(f"old.{column_name}")
    new = col(f"new.{column_name}")
    return coalesce(sort_array(array_union(old, new)), new)
