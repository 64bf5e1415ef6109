"""Fit many models at once, with a Spark job count that is independent of the number of models.

The strategy depends on each model's data size. Large models, including any that holds most of the
examples, are *distributed*: their examples are evenly repartitioned and cached, and each step is
one job that aggregates the partial gradient sums before collecting them. Models that are small in
both absolute and relative terms are fitted in parallel, each entirely within one task. Both
strategies produce the same weights, up to floating-point summation order.
"""

import math
import operator
import pickle
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, lit

from leadloom.config import NATIONAL_MODEL_ID, Descent
from leadloom.sources.scratch import materialize
from leadloom.training.descent import (
    ExampleBlock,
    block_sums,
    run_gradient_descent,
    pack_examples,
)

_CURVE_POINT_TYPE = pa.struct(
    dict.fromkeys(["log_loss", "l1_norm", "n_nonzero", "change_norm"], pa.float64())
)
FIT_SCHEMA = pa.schema(
    {
        "model_id": pa.string(),
        "penalty": pa.float64(),
        "n_steps": pa.int32(),
        "weights": pa.list_(pa.float64()),
        "curve": pa.list_(_CURVE_POINT_TYPE),
        "sample_no": pa.int32(),
    }
)

TASK_SIZE = 2_000_000
"""Maximum data size (examples plus their features) of a model fitted in a single task."""

_MAX_TASK_SHARE = 0.25
# Size bounds for distributed tasks. Below the minimum, startup overhead exceeds run time; above
# the maximum, a single cached partition would exceed 250 MB.
_SPREAD_TASK_MIN = 250_000
_SPREAD_TASK_MAX = 50_000_000
_TREE_FAN_IN = 64
# Up to this total size, collecting the partial sums is cheaper than another aggregation stage.
_FETCHED_BYTES = 256 * 1024


class _ModelBatch(NamedTuple):
    """Models that are fitted together."""

    model_ids: list[str]
    size: int
    width: int
    penalties: list[float]
    n_samples: int
    descent: Descent


def fit_models(
    examples: DataFrame,
    width: int,
    descent: Descent = Descent(),
    starts: DataFrame | None = None,
    penalties: Sequence[float] | None = None,
    task_size: int = TASK_SIZE,
    n_samples: int | None = None,
) -> DataFrame:
    """Fit one model per ``model_id`` that has examples with positive weight.

    Args:
        examples: rows of ``model_id, label, weight, features``. They are read once, and duplicates
            are merged by summing their weights.
        width: the number of weights in a model.
        descent: the gradient descent configuration.
        starts: initial ``model_id, weights``, truncated or zero-padded to `width`. Models without
            initial weights start from zeros.
        penalties: L1 penalties to fit every model with, overriding ``descent.penalty``.
        task_size: see `TASK_SIZE`.
        n_samples: if set, ``weight`` is an array of this length, and every model is fitted once per
            element, indexed by a zero-based ``sample_no``. Features are still stored only once.

    Returns:
        A materialized DataFrame with `FIT_SCHEMA`. ``curve`` holds the metrics for the initial
        state and every step.
    """
    spark = examples.sparkSession
    penalties = list(penalties or [descent.penalty])
    fits = create_fits_df(spark, [])
    starts = (fits if starts is None else starts).select("model_id", "weights")
    examples = materialize(_merge_duplicate_examples(examples, n_samples))
    sizes = dict(
        examples.groupBy("model_id").agg(F.sum(F.size("features") + 1)).collect()
    )
    size_limit = min(task_size, _MAX_TASK_SHARE * sum(sizes.values()))
    small_ids = sorted(
        model_id for model_id, size in sizes.items() if size <= size_limit
    )
    large_ids = sorted(sizes.keys() - small_ids)

    for fit_fn, model_ids in (
        (_fit_within_tasks, small_ids),
        (_fit_distributed, large_ids),
    ):
        if model_ids:
            size = sum(sizes[model_id] for model_id in model_ids)
            batch = _ModelBatch(
                model_ids, size, width, penalties, n_samples or 1, descent
            )
            in_batch = col("model_id").isin(model_ids)
            fits = fits.unionByName(
                fit_fn(examples.filter(in_batch), starts.filter(in_batch), batch)
            )
    return materialize(fits)


def as_national(points: DataFrame) -> DataFrame:
    """Assign all points to the national model."""
    return points.withColumn("model_id", lit(NATIONAL_MODEL_ID))


def create_fits_df(spark: SparkSession, records: list[dict]) -> DataFrame:
    """Create a DataFrame with `FIT_SCHEMA` from fit records."""
    return spark.createDataFrame(pa.Table.from_pylist(records, FIT_SCHEMA))


def _merge_duplicate_examples(examples: DataFrame, n_samples: int | None) -> DataFrame:
    """Merge duplicates into a summed ``weight`` array and drop examples with no positive weight."""
    weights = (col("weight") if n_samples else array("weight")).cast("array<double>")
    sums = (F.sum(col("weight")[sample_no]) for sample_no in range(n_samples or 1))
    return (
        examples.withColumn("weight", weights)
        .groupBy("model_id", "label", "features")
        .agg(array(*sums).alias("weight"))
        .filter(array_max("weight") > 0)
    )


def _fit_within_tasks(
    examples: DataFrame, starts: DataFrame, batch: _ModelBatch
) -> DataFrame:
    def fit_group(
        key: tuple[pa.Scalar], group_examples: pa.Table, group_starts: pa.Table
    ) -> pa.Table:
        block = pack_examples(
            group_examples, np.zeros(group_examples.num_rows, np.int32), batch.width
        )
        initial_weights = _get_initial_weights(
            [key[0].as_py()], group_starts, batch.width
        )
        compute_sums = partial(block_sums, block)
        records = run_gradient_descent(
            compute_sums,
            initial_weights,
            batch.penalties,
            batch.n_samples,
            batch.descent,
        )
        return pa.Table.from_pylist(records, FIT_SCHEMA)

    spark = examples.sparkSession
    n_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(batch.size / TASK_SIZE)
    )
    grouped_examples, grouped_starts = (
        df.repartition(n_tasks, "model_id").groupBy("model_id")
        for df in (examples, starts)
    )
    return grouped_examples.cogroup(grouped_starts).applyInArrow(
        fit_group, create_fits_df(spark, []).schema
    )


def _fit_distributed(
    examples: DataFrame, starts: DataFrame, batch: _ModelBatch
) -> DataFrame:
    def pack_partition(
        record_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            model_indices = pc.index_in(
                record_batch["model_id"], pa.array(batch.model_ids)
            ).to_numpy()
            arrays = tuple(pack_examples(record_batch, model_indices, batch.width))
            yield pa.record_batch({"arrays": [pickle.dumps(arrays)]})

    n_tasks = _choose_num_tasks(
        batch, examples.sparkSession.sparkContext.defaultParallelism
    )
    # Only the weights change between steps. An RDD avoids replanning the same query every step and
    # allows tree aggregation. If an executor is lost, its blocks are recomputed from the lineage.
    blocks = (
        examples.repartition(n_tasks)
        .mapInArrow(pack_partition, "arrays BINARY")
        .rdd.map(lambda row: pickle.loads(row.arrays))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )

    def compute_sums(weights: np.ndarray, active: np.ndarray) -> np.ndarray:
        partial_sums = blocks.map(
            lambda arrays: block_sums(ExampleBlock(*arrays), weights, active)[active]
        )
        total = _tree_sum(partial_sums, weights[active].nbytes)
        sums = np.zeros((*active.shape, total.shape[-1]))
        sums[active] = total
        return sums

    initial_weights = _get_initial_weights(
        batch.model_ids, starts.toArrow(), batch.width
    )
    try:
        records = run_gradient_descent(
            compute_sums,
            initial_weights,
            batch.penalties,
            batch.n_samples,
            batch.descent,
        )
    finally:
        blocks.unpersist()
    return create_fits_df(examples.sparkSession, records)


def _tree_sum(partial_sums: RDD, n_bytes: int) -> np.ndarray:
    """Sum arrays of about `n_bytes` each using tree aggregation in a deterministic order.

    ``treeReduce`` would collect its entire last level, one array per task, at every step. This
    collects a single array, or as many as fit in `_FETCHED_BYTES`, regardless of the task count.
    """

    def sum_partition(partition_id: int, indexed_sums: Iterable[tuple]) -> list[tuple]:
        return [
            (
                partition_id,
                sum(
                    value
                    for _, value in sorted(indexed_sums, key=operator.itemgetter(0))
                ),
            )
        ]

    max_collected = min(max(_FETCHED_BYTES // max(n_bytes, 1), 1), _TREE_FAN_IN)
    sums = partial_sums.mapPartitionsWithIndex(
        lambda partition_id, arrays: [(partition_id, sum(arrays))]
    )
    while (n_partitions := sums.getNumPartitions()) > max_collected:
        sums = sums.repartition(
            math.ceil(n_partitions / _TREE_FAN_IN)
        ).mapPartitionsWithIndex(sum_partition)
    return sum(sums.values().collect())


def _choose_num_tasks(batch: _ModelBatch, n_cores: int) -> int:
    """Use one task per core, unless that would make the tasks too small or too large."""
    workload = batch.size * len(batch.penalties) * batch.n_samples
    max_useful_tasks = max(math.ceil(workload / _SPREAD_TASK_MIN), 2)
    return max(min(n_cores, max_useful_tasks), math.ceil(batch.size / _SPREAD_TASK_MAX))


def _get_initial_weights(
    model_ids: list[str], starts: pa.Table, width: int
) -> dict[str, np.ndarray]:
    weights = {model_id: np.zeros(width) for model_id in model_ids}
    for row in starts.to_pylist():
        initial_values = [weight or 0.0 for weight in row["weights"][:width]]
        weights[row["model_id"]][: len(initial_values)] = initial_values
    return weights
