"""Compute global running totals without a single-partition sort."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, get, lit, spark_partition_id

from leadloom.sources.scratch import materialize


def with_running_totals(df: DataFrame, order: Column, *count_cols: str) -> DataFrame:
    """Add ``<name>_so_far`` (current row included) and ``<name>_total`` for each integer column.

    `order` must be unique per row. Rows are range-partitioned and summed within each partition, so
    only the partition totals are collected to the driver.
    """
    range_df = materialize(
        df.repartitionByRange(order).withColumn("part", spark_partition_id())
    )
    partition_sums = range_df.groupBy("part").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    sums_by_id = {row.part: row for row in partition_sums.collect()}
    partition_ids = range(max(sums_by_id, default=0) + 1)
    window = (
        Window.partitionBy("part")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    total_cols = {}
    for name in count_cols:
        subtotals = (
            sums_by_id[pid][name] if pid in sums_by_id else 0 for pid in partition_ids
        )
        prefix_sums = list(accumulate(subtotals, initial=0))
        offset = get(from_json(lit(repr(prefix_sums)), "array<bigint>"), "part")
        total_cols[f"{name}_so_far"] = offset + F.sum(name).over(window)
        total_cols[f"{name}_total"] = lit(prefix_sums[-1]).cast("bigint")
    return range_df.withColumns(total_cols).drop("part")
