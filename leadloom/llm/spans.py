"""Operations on zero-based, half-open ``(doc_id, start, stop)`` spans of bytes or words."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    lead,
    lit,
    sort_array,
    stack,
    struct,
)


def merge_spans(spans: DataFrame, *keys: str) -> DataFrame:
    """Merge overlapping or adjacent spans, returning ``(doc_id, spans)`` with the spans sorted.

    Spans are merged only if they match on `keys`, which are added as extra struct fields.
    """
    span_window = Window.partitionBy("doc_id", *keys).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = span_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        spans.select("doc_id", "start", "stop", *keys)
        .repartition("doc_id")
        .withColumn("after_gap", col("start") > prev_max_stop)
        .withColumn("island", count_if("after_gap").over(running_window))
        .groupBy("doc_id", *keys, "island")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("start", "stop", *keys))).alias("spans"))
    )


def subtract_spans(spans: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Subtract the spans in `excluded_df` from `spans`.

    Spans within each input must be disjoint, and every excluded span must lie within `spans`.
    """

    def to_boundaries(df: DataFrame, sign: int) -> DataFrame:
        boundaries = stack(lit(2), "start", lit(sign), "stop", lit(-sign))
        return df.select("doc_id", boundaries.alias("start", "step"))

    next_boundary = lead("start").over(Window.partitionBy("doc_id").orderBy("start"))
    return (
        to_boundaries(spans, 1)
        .union(to_boundaries(excluded_df, -1))
        .repartition("doc_id")
        .groupBy("doc_id", "start")
        .agg(F.sum("step").alias("step"))
        .filter("step <> 0")
        .withColumn("stop", next_boundary)
        .filter("step > 0")
        .drop("step")
    )


def null_to_empty_spans(spans: str) -> Column:
    """Replace a null array of spans with an empty array."""
    return coalesce(spans, array().cast("array<struct<start: int, stop: int>>"))


def total_length(spans: str) -> Column:
    """Return the number of units covered by an array of disjoint spans."""
    return aggregate(
        spans, lit(0).cast("bigint"), lambda acc, span: acc + span.stop - span.start
    )
