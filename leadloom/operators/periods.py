"""Date operations on the archive's ``log_day``: distinct days, first week and trailing windows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    date_add,
    explode,
    flatten,
    lit,
    sort_array,
)

from leadloom.operators.profiles import PROFILE

DAYS_PER_WEEK = 7


def log_days(df: DataFrame) -> list[date]:
    """Return the distinct delivery dates in ascending order."""
    return sorted(row.log_day for row in df.select("log_day").distinct().collect())


def with_early_flag(impressions: DataFrame, n_days: int = DAYS_PER_WEEK) -> DataFrame:
    """Add an ``early`` flag for rows delivered within the archive's first `n_days` days."""
    first_day = lit(impressions.agg(F.min("log_day")).first()[0]).cast("date")
    return impressions.withColumn("early", col("log_day") < date_add(first_day, n_days))


def explode_trailing_windows(
    df: DataFrame, end_dates: Sequence[date], n_days: int
) -> DataFrame:
    """Repeat each row for every trailing window containing it; ``as_of_day`` is the window end."""
    lag = explode(lit(list(range(n_days))))
    return (
        df.withColumn("lag", lag)
        .withColumn("as_of_day", date_add("log_day", "lag"))
        .filter(col("as_of_day").isin(list(end_dates)))
        .drop("lag")
    )


def trailing_points(
    daily_points: DataFrame, end_dates: Sequence[date], n_days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Aggregate daily points over trailing windows of `n_days` days ending on `end_dates`."""
    # Repartition before exploding so each daily point is shuffled once, not once per window.
    windows = explode_trailing_windows(
        daily_points.repartition(*PROFILE), end_dates, n_days
    )
    features = sort_array(array_distinct(flatten(collect_list("features"))))
    return windows.groupBy("as_of_day", *PROFILE).agg(
        F.max("label").alias("label"),
        features.alias("features"),
        count("*").cast("int").alias("n_days"),
    )
