"""Salted joins for two corpus-scale tables, where one join key may hold a third of the rows.

Adaptive query execution handles such skew only in some plans, and only after the shuffle has been
written. This module finds hot keys by row count and salts them up front, in proportion to it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from leadloom.operators.joins import is_broadcastable
from leadloom.sources.scratch import materialize

# A hot key holds more than 1 / _SHARES of the rows, so there are fewer than _SHARES of them. This
# caps their broadcast (a hash and a salt count each) at about 16 MB for any corpus.
_SHARES = 1 << 18
_LEAST_SHARE = 500


def join_salted(
    rows: DataFrame,
    partners: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Compute ``rows.join(partners, key, how)``, salting hot keys to spread them across tasks.

    `how` is ``inner``, ``left``, ``semi`` or ``anti``. Rows with a hot key are salted by hashing
    the `spread_by` columns, which should distinguish them. Rows of `partners` are replicated once
    per salt, for hot keys only. A null key matches nothing, but is salted like any other.

    Materialized row counts per key can be passed as `counts`, with two columns: key and count.
    They only affect performance: incorrect or missing counts never change the result.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a {how} join would return the repeated partners")
    if is_broadcastable(partners):
        return rows.join(partners, key, how)
    hot_keys = _hot_keys(
        materialize(rows.groupBy(key).count()) if counts is None else counts
    )

    def add_salt_counts(df: DataFrame) -> DataFrame:
        return df.join(broadcast(hot_keys), xxhash64(key) == col("hot_hash"), "left")

    n_salts = coalesce("n_salts", lit(1))
    salted = add_salt_counts(rows).withColumn(
        "salt", pmod(xxhash64(*spread_by), n_salts)
    )
    replicated = add_salt_counts(partners).withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    )
    salted, replicated = (df.drop("hot_hash", "n_salts") for df in (salted, replicated))
    return salted.join(replicated, [key, "salt"], how).drop("salt")


def _hot_keys(counts: DataFrame) -> DataFrame:
    """Return ``(hot_hash, n_salts)`` for hot keys, with one row per hash even if keys collide."""
    counts = counts.toDF("key", "n_rows")
    total_rows = counts.agg(F.sum("n_rows")).first()[0] or 0
    rows_per_salt = max(-(-total_rows // _SHARES), _LEAST_SHARE)
    return materialize(
        counts.filter(col("n_rows") > rows_per_salt)
        .groupBy(xxhash64("key").alias("hot_hash"))
        .agg(ceil(F.max("n_rows") / rows_per_salt).alias("n_salts"))
    )
