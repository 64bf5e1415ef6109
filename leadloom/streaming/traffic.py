"""Streaming counts of distinct ad views per metro and event hour.

Deduplicating redelivered views requires keeping their ids in state. Ids are grouped into *blocks*
of consecutive values and stored as sets of small offsets. A block's size is bounded regardless of
hourly volume, duplicates are removed before the shuffle, and because blocks are disjoint, their
counts can be summed.

The state is compact only if each hour's ids are clustered. With sparse ids, such as hashes, it
grows to about one row per view and should be bounded with a watermark.

Both tables are partitioned by event day, and a micro-batch reads only the affected partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    floor,
    lit,
    pmod,
    size,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from leadloom.functions.fields import has_segments
from leadloom.operators.profiles import with_profile_keys
from leadloom.sources.tables import UpsertTable
from leadloom.streaming.runner import start_foreach_batch

_HOURLY_KEY = ["hour_start", "metro_id"]
_COUNT_COLUMNS = ["n_views", "n_tagged", "n_with_segments"]
_IDS_PER_BLOCK = 2**15
_SECONDS_PER_HOUR = 3600


class HourlyTraffic:
    """Maintains the ``hours`` table: counts of all views, tagged views and views with segments.

    By default, late rows update their hour however late they arrive. `close_after` ("10 days") sets
    a watermark delay: older hours are evicted from state and late rows for them are dropped.
    """

    def __init__(
        self, spark: SparkSession, folder: str, close_after: str | None = None
    ) -> None:
        self.folder = folder
        self.close_after = close_after
        day = floor(unix_seconds("hour_start") / (24 * _SECONDS_PER_HOUR))
        self.hours = UpsertTable(spark, f"{folder}/hours", _HOURLY_KEY, part=day)
        self._blocks = UpsertTable(
            spark, f"{folder}/blocks", [*_HOURLY_KEY, "block"], part=day
        )

    def start(
        self, impressions: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start updating the hourly counts from an impression stream."""
        return start_foreach_batch(
            self._block_counts(impressions), self._recount, self.folder, interval
        )

    def _block_counts(self, impressions: DataFrame) -> DataFrame:
        seconds = unix_seconds("event_time")
        hour_start = timestamp_seconds(seconds - pmod(seconds, lit(_SECONDS_PER_HOUR)))
        views = with_profile_keys(impressions).filter(col("event_time").isNotNull())
        views = views.withColumn("hour_start", hour_start)
        if self.close_after:
            views = views.withWatermark("hour_start", self.close_after)

        offset = pmod("impression_id", lit(_IDS_PER_BLOCK)).cast("smallint")
        # A redelivered row may differ from the original, so each count tracks its own set of ids.
        conditions = [
            lit(True),
            col("user_tag") != "",
            has_segments("audience_segment_ids"),
        ]
        counts = (
            size(collect_set(when(condition, offset))) for condition in conditions
        )
        return views.groupBy(
            *_HOURLY_KEY, (col("impression_id") - offset).alias("block")
        ).agg(*(count.alias(name) for count, name in zip(counts, _COUNT_COLUMNS)))

    def _recount(self, changed_blocks: DataFrame, _batch_id: int) -> None:
        blocks = self._blocks.read(parts=self._blocks.upsert(changed_blocks))
        sums = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        self.hours.upsert(blocks.groupBy(*_HOURLY_KEY).agg(*sums))
