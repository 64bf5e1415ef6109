"""NumPy routines for proximal gradient descent; `trainer` distributes them across the cluster.

An example has one weight per *sample* it belongs to. A *variant* is a (penalty, sample) pair.
Model weights are stored in arrays of shape (variant, model, column), so one pass over a single
copy of the examples covers every variant of every model.
"""

from collections.abc import Callable, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from leadloom.config import ZERO_TOLERANCE, Descent

# Indices of the total loss and total example weight, which follow a model's gradient sums.
_LOSS, _MASS = -2, -1


class ExampleBlock(NamedTuple):
    """A block of weighted examples stored as flat arrays."""

    model: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    """Example weights, with one row per sample."""
    n_features: np.ndarray
    cell: np.ndarray
    """Index into the flattened (model, column) weights for each feature, in example order."""


def pack_examples(
    examples: pa.Table | pa.RecordBatch, model_indices: np.ndarray, width: int
) -> ExampleBlock:
    """Pack ``label``, the list columns ``weight, features`` and model indices into flat arrays."""
    n_features = pc.list_value_length(examples["features"]).to_numpy()
    feature_indices = pc.list_flatten(examples["features"]).to_numpy()
    weight = (
        pc.list_flatten(examples["weight"])
        .to_numpy()
        .reshape(len(examples), -1)
        .T.copy()
    )
    if (
        len(feature_indices)
        and not 0 <= feature_indices.min() <= feature_indices.max() < width
    ):
        raise ValueError(f"features must lie from 0 to {width - 1}")
    return ExampleBlock(
        _downcast_integers(model_indices),
        _downcast_integers(examples["label"].to_numpy()),
        weight if (weight % 1).any() else _downcast_integers(weight.astype(np.int64)),
        _downcast_integers(n_features),
        _downcast_integers(
            np.repeat(model_indices.astype(np.int64) * width, n_features)
            + feature_indices
        ),
    )


def block_sums(
    block: ExampleBlock, weights: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """Compute a block's gradient, loss and example weight sums for the fits in the `wanted` mask.

    The sums are additive across blocks. Models and variants with no selected fit are skipped and
    left at zero.
    """
    n_variants, n_models, width = weights.shape
    sums = np.zeros((n_variants, n_models, width + 2))
    if not wanted.any(axis=0).all():
        block = _filter_block(block, wanted.any(axis=0)[block.model])
    n_examples = len(block.label)
    example_indices = np.repeat(np.arange(n_examples), block.n_features)
    weight_indices = block.cell.astype(np.intp)
    for variant in np.flatnonzero(wanted.any(axis=1)):
        example_weights = block.weight[variant % len(block.weight)]
        variant_sums = sums[variant]
        margin = np.bincount(
            example_indices, weights[variant].ravel()[weight_indices], n_examples
        )
        softplus = np.maximum(margin, 0) + np.log1p(np.exp(-np.abs(margin)))
        residual = example_weights * (np.exp(margin - softplus) - block.label)
        gradient = np.bincount(
            weight_indices, residual[example_indices], n_models * width
        )
        variant_sums[:, :_LOSS] = gradient.reshape(n_models, width)
        loss = example_weights * (softplus - block.label * margin)
        variant_sums[:, _LOSS] = np.bincount(block.model, loss, n_models)
        variant_sums[:, _MASS] = np.bincount(block.model, example_weights, n_models)
    return sums


def run_gradient_descent(
    compute_sums: Callable[[np.ndarray, np.ndarray], np.ndarray],
    initial_weights: dict[str, np.ndarray],
    penalties: Sequence[float],
    n_samples: int,
    descent: Descent,
) -> list[dict]:
    """Fit the models from their initial weights, checking convergence separately for each fit.

    `compute_sums` must return `block_sums` aggregated over all examples. The result has one
    `trainer.FIT_SCHEMA` record per model and variant with a positive total example weight.
    """
    variants = list(product(penalties, range(n_samples)))
    weights = np.stack([np.stack(list(initial_weights.values()))] * len(variants))
    penalty = np.repeat(penalties, n_samples).reshape(-1, 1, 1)
    sums = compute_sums(weights, np.ones(weights.shape[:2], bool))
    has_examples = sums[..., _MASS] > 0
    sums[~has_examples, _MASS] = 1
    active = has_examples.copy()
    n_steps = np.zeros(active.shape, int)
    history = [_compute_curve_metrics(weights, sums, np.zeros(active.shape))]

    for step in range(1, descent.max_steps + 1):
        learning_rate = descent.step_size / np.sqrt(step)
        updated = weights - learning_rate * sums[..., :_LOSS] / sums[..., _MASS, None]
        thresholded = updated - np.clip(
            updated, -learning_rate * penalty, learning_rate * penalty
        )
        change_norm = np.linalg.norm(thresholded - weights, axis=2)
        weights = np.where(active[..., None], thresholded, weights)
        n_steps += active
        sums = np.where(active[..., None], compute_sums(weights, active), sums)
        history.append(_compute_curve_metrics(weights, sums, change_norm))
        if step > 1:
            active &= change_norm >= descent.tolerance * np.maximum(
                np.linalg.norm(weights, axis=2), 1
            )
        if not active.any():
            break

    curves = np.stack(history, axis=2)
    return [
        {
            "model_id": model_id,
            "penalty": float(penalty_value),
            "n_steps": int(n_steps[v, m]),
            "weights": weights[v, m],
            "curve": list(map(tuple, curves[v, m, : n_steps[v, m] + 1].tolist())),
            "sample_no": sample_no,
        }
        for v, (penalty_value, sample_no) in enumerate(variants)
        for m, model_id in enumerate(initial_weights)
        if has_examples[v, m]
    ]


def _filter_block(block: ExampleBlock, mask: np.ndarray) -> ExampleBlock:
    example_arrays = (values[..., mask] for values in block[:-1])
    return ExampleBlock(*example_arrays, block.cell[np.repeat(mask, block.n_features)])


def _downcast_integers(values: np.ndarray) -> np.ndarray:
    """Downcast integers to the smallest dtype that fits, since every step rereads them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _compute_curve_metrics(
    weights: np.ndarray, sums: np.ndarray, change_norm: np.ndarray
) -> np.ndarray:
    """Return each fit's mean loss, L1 norm, nonzero weight count and change norm for one step."""
    abs_weights = np.abs(weights)
    loss = sums[..., _LOSS] / sums[..., _MASS]
    return np.stack(
        [
            loss,
            abs_weights.sum(axis=2),
            (abs_weights >= ZERO_TOLERANCE).sum(axis=2),
            change_norm,
        ],
        axis=2,
    )
