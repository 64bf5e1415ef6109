"""Join a large table to a smaller one that may still be too large to broadcast."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)

_MAX_SALTS = 256
# Maximum 64-bit cells per Bloom filter (one per row), enough for about ten million keys.
_BLOOM_FILTER_CELLS = 1 << 20
_BITS_PER_KEY = 3


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join to a lookup table on `key`, using a broadcast or salted join to avoid skew.

    A lookup within Spark's broadcast threshold needs no shuffle. A larger one is replicated once
    per salt value, and input rows are salted by hash. This also works in streaming queries, where
    adaptive query execution cannot handle skew.
    """
    if is_broadcastable(lookup):
        return df.join(lookup, key, how)
    n_salts = min(
        4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MAX_SALTS
    )
    salt = pmod(F.hash(*df.columns, spark_partition_id()), lit(n_salts))
    salted_lookup = lookup.withColumn(
        "salt", explode(sequence(lit(0), lit(n_salts - 1)))
    )
    return (
        df.withColumn("salt", salt).join(salted_lookup, [key, "salt"], how).drop("salt")
    )


def apply_bloom_filter(
    df: DataFrame, keys: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Prefilter `df` with a Bloom filter of `keys`, keeping all matches and a few false positives.

    A few bits per hashed key keep most unmatched rows out of the subsequent join's shuffle. Rows
    with the same values in `key_cols` are either all kept or all dropped.
    """
    hashed = xxhash64(*key_cols)
    one = lit(1).cast("bigint")
    cell = shiftright(hashed, 6 * _BITS_PER_KEY).bitwiseAND(_BLOOM_FILTER_CELLS - 1)
    shifts = (
        shiftright(hashed, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    mask = reduce(
        Column.bitwiseOR, (call_function("shiftleft", one, shift) for shift in shifts)
    )
    bloom_filter = keys.groupBy(cell.alias("sieve_cell")).agg(
        bit_or(mask).alias("sieve_bits")
    )
    might_contain = (cell == col("sieve_cell")) & (
        mask.bitwiseAND(col("sieve_bits")) == mask
    )
    return df.join(broadcast(bloom_filter), might_contain, "semi")


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether `df` passes the planner's broadcast size check, not exposed by PySpark."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )
