"""Multinomial logistic regression for a vocabulary too large to broadcast and collect in every iteration.

The objective matches MLlib's: mean loss plus an L2 penalty on the coefficients of the standardised features.
Examples are partitioned into blocks and coefficients into shards. In each iteration, the shards send every block
the coefficients it needs and receive its gradient. The driver collects dot products rather than vectors, which is
enough to express the next L-BFGS step as a linear combination of the sharded vectors (Chen, Wang and Zhou, 2014).

Each fold has its own model, trained on the other folds. Arrays are indexed by model, class and feature.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import count
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import unwrap_udt

from subtide.functions.skew import rows_per_task
from subtide.runtime import materialize, create_scratch_folder, ship_library
from subtide.sources import files

_FEATURES_PER_SHARD = 2**13
_LBFGS_HISTORY_SIZE = 8
# Number of iterations between shard checkpoints, which truncate the RDD lineage.
_CHECKPOINT_INTERVAL = 40


class _ExampleBlock:
    """A block of examples with binary features. Index 0 is the intercept, and index ``n + 1`` is feature ``n``."""

    def __init__(self, rows: list[Row], shards: int) -> None:
        keys, folds, labels, feature_indices = zip(*rows)
        self.keys = pa.array(keys)
        self.folds = np.array(folds)
        self.labels = np.array(labels)
        self.lengths = np.array([len(indices) + 1 for indices in feature_indices])
        flat_indices = np.fromiter(
            (index + 1 for indices in feature_indices for index in (-1, *indices)),
            np.int32,
        )
        self.inputs, local_indices = np.unique(flat_indices, return_inverse=True)
        self.places = local_indices.astype(np.int32)
        bounds = np.searchsorted(
            self.inputs, np.arange(shards + 1) * _FEATURES_PER_SHARD
        )
        self.parts = list(enumerate(map(slice, bounds, bounds[1:])))

    def uses(self, block_id: int, num_models: int) -> Iterator[tuple]:
        """Yield this block's feature indices and their training example counts per model, keyed by shard."""
        counts = np.array(
            [[self._by_input(self._trains(model))] for model in range(num_models)]
        )
        for shard_id, shard_slice in self.parts:
            yield shard_id, (
                block_id,
                self.inputs[shard_slice] % _FEATURES_PER_SHARD,
                counts[..., shard_slice],
            )

    def gradients(
        self, coefficients: np.ndarray, class_counts: np.ndarray
    ) -> Iterator[tuple]:
        """Yield the intercept and feature gradients, keyed by shard. Only shard 0 receives the losses."""
        losses = np.zeros(len(class_counts))
        gradient = np.zeros_like(coefficients)
        for model in np.flatnonzero(class_counts.any(axis=1)):
            classes, is_train = np.flatnonzero(class_counts[model]), self._trains(model)
            log_probs, is_label = (
                self._log_probabilities(coefficients[model, classes]),
                classes[:, None] == self.labels,
            )
            losses[model] = -log_probs[is_label & is_train].sum()
            gradient[model, classes] = [
                self._by_input(errors)
                for errors in (np.exp(log_probs) - is_label) * is_train
            ]
        for shard_id, shard_slice in self.parts:
            yield shard_id, (
                losses * (shard_id == 0),
                gradient[..., :1],
                gradient[..., shard_slice].astype(np.float32),
            )

    def predictions(
        self, coefficients: np.ndarray, class_counts: np.ndarray
    ) -> Iterator[tuple]:
        """Yield each example's key, predicted class and class probability, using the model for its fold."""
        for model, counts in enumerate(class_counts):
            classes = np.flatnonzero(counts)
            in_fold = self.folds == model
            keys = self.keys.filter(in_fold).to_pylist()
            if len(classes):
                log_probs = self._log_probabilities(coefficients[model, classes])[
                    :, in_fold
                ]
                yield from zip(
                    keys,
                    classes[log_probs.argmax(axis=0)].tolist(),
                    np.exp(log_probs.max(axis=0)).tolist(),
                )
            else:
                yield from ((key, None, None) for key in keys)

    def _trains(self, model: int) -> np.ndarray:
        return (self.folds != model) & (self.labels >= 0)

    def _log_probabilities(self, coefficients: np.ndarray) -> np.ndarray:
        offsets = np.cumsum(self.lengths) - self.lengths
        margins = np.array(
            [
                np.add.reduceat(class_coefs.take(self.places), offsets)
                for class_coefs in coefficients
            ]
        )
        margins -= margins.max(axis=0)
        return margins - np.log(np.exp(margins).sum(axis=0))

    def _by_input(self, row_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.places, np.repeat(row_values, self.lengths), len(self.inputs)
        )


class _ParameterShard(NamedTuple):
    """Optimizer state for a range of features, in standardised units. Centring is applied through the intercepts.

    ``basis`` holds the gradient at ``point``, followed by the L-BFGS history of (step, gradient change) pairs.
    ``objective`` is this shard's contribution to the objective after the latest step.
    """

    places: dict[int, np.ndarray]
    means: np.ndarray
    scales: np.ndarray
    penalties: np.ndarray
    point: np.ndarray
    basis: list[np.ndarray]
    objective: np.ndarray | None = None

    @classmethod
    def start(
        cls,
        shard_id: int,
        block_stats: list[tuple],
        train_counts: np.ndarray,
        num_classes: int,
        reg_param: float,
    ) -> _ParameterShard:
        """Initialise all coefficients to 0. Features with zero variance in a model get a scale of 0 and stay at 0."""
        counts = np.zeros(
            (
                len(train_counts),
                1,
                1 + max(indices.max(initial=0) for _, indices, _ in block_stats),
            )
        )
        for _, indices, block_counts in block_stats:
            counts[..., indices] += block_counts
        variances = (
            counts
            * (train_counts - counts)
            / (train_counts * (train_counts - 1)).clip(min=1)
        )
        scales = np.where(variances > 0, variances, np.inf) ** -0.5
        penalties = np.full(counts.shape[-1], reg_param)
        if shard_id == 0:
            counts[..., 0], scales[..., 0], penalties[0] = 0, 1, 0
        zeros = np.zeros((len(train_counts), num_classes, len(penalties)))
        return cls(
            {block_id: indices for block_id, indices, _ in block_stats},
            counts / train_counts,
            scales,
            penalties,
            zeros,
            [zeros] * 3,
        )

    def offers(
        self, shard_id: int, is_accepted: np.ndarray, weights: np.ndarray
    ) -> Iterator[tuple]:
        """Return each block's trial coefficients and the intercept offsets for mean centring, keyed by block."""
        coefficients = add(*self._next(is_accepted, weights)) * self.scales
        offsets = (coefficients * self.means).sum(axis=2)
        return (
            (block_id, (shard_id, offsets, coefficients[..., indices]))
            for block_id, indices in self.places.items()
        )

    def after(
        self,
        is_accepted: np.ndarray,
        weights: np.ndarray,
        block_gradients: Iterable[tuple],
        train_counts: np.ndarray,
    ) -> _ParameterShard:
        """Return the updated state after aggregating the blocks' losses and gradients at the trial point."""
        point, step = self._next(is_accepted, weights)
        trial_point = point + step
        losses = 0
        intercept_grad = 0
        feature_grad = np.zeros_like(point)
        for block_id, (block_losses, block_intercept_grad, gradient) in block_gradients:
            losses = losses + block_losses
            intercept_grad = intercept_grad + block_intercept_grad
            feature_grad[..., self.places[block_id]] += gradient
        gradient = self.basis[0] + is_accepted[:, None, None] * self.basis[-1]
        grad_delta = (
            (feature_grad - intercept_grad * self.means) * self.scales / train_counts
            + self.penalties * trial_point
            - gradient
        )
        history = [*self.basis[1:], step, grad_delta][-2 * _LBFGS_HISTORY_SIZE :]
        objective = (
            losses / train_counts.ravel()
            + (self.penalties * trial_point**2).sum(axis=(1, 2)) / 2
        )
        return self._replace(
            point=point, basis=[gradient, *history], objective=objective
        )

    def sums(self) -> np.ndarray:
        """Return one row per model: the objective, followed by all pairwise dot products of the basis vectors."""
        vectors = np.stack(
            [vector.reshape(len(vector), -1) for vector in self.basis], axis=1
        )
        return np.column_stack(
            [
                self.objective,
                [(model_basis @ model_basis.T).ravel() for model_basis in vectors],
            ]
        )

    def _next(
        self, is_accepted: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        step = sum(
            weight[:, None, None] * vector
            for weight, vector in zip(weights.T, self.basis)
        )
        return self.point + is_accepted[:, None, None] * self.basis[-2], step


def _lbfgs_direction(gradient: np.ndarray, products: np.ndarray) -> np.ndarray:
    """Compute the search direction by two-loop recursion. Like the gradient, it is expressed as basis weights."""
    history = [
        (s_idx, s_idx + 1)
        for s_idx in range(1, len(gradient), 2)
        if products[s_idx, s_idx + 1] > 0
    ]
    direction, alphas = -gradient, []
    for s_idx, y_idx in reversed(history):
        alphas.append(products[s_idx] @ direction / products[s_idx, y_idx])
        direction[y_idx] -= alphas[-1]
    for s_idx, y_idx in history[-1:]:
        direction *= products[s_idx, y_idx] / products[y_idx, y_idx]
    for (s_idx, y_idx), alpha in zip(history, reversed(alphas)):
        direction[s_idx] += alpha - products[y_idx] @ direction / products[s_idx, y_idx]
    return direction


def _join_messages(state_rdd: RDD, messages: RDD) -> RDD:
    """Join each block or shard with its list of messages by ID. Only the messages are shuffled."""

    def group_messages(items: Iterator[tuple]) -> Iterator[tuple]:
        for partition_id, state in items:
            yield partition_id, (state, [message for _, message in items])

    return state_rdd.union(
        messages.partitionBy(state_rdd.getNumPartitions())
    ).mapPartitions(group_messages, True)


def _with_coefficients(
    blocks: RDD, shards: RDD, is_accepted: np.ndarray, weights: np.ndarray
) -> RDD:
    def assemble_coefficients(messages: list[tuple]) -> np.ndarray:
        _, offsets, shard_coefs = zip(*sorted(messages))
        coefficients = np.dstack(shard_coefs)
        coefficients[..., 0] -= sum(offsets)
        return coefficients

    messages = shards.flatMap(
        lambda shard: shard[1].offers(shard[0], is_accepted, weights)
    )
    return _join_messages(blocks, messages).mapValues(
        lambda pair: (pair[0], assemble_coefficients(pair[1]))
    )


def _run_optimizer_step(
    blocks: RDD,
    shards: RDD,
    class_counts: np.ndarray,
    is_accepted: np.ndarray,
    weights: np.ndarray,
) -> RDD:
    def compute_gradients(record: tuple) -> Iterator[tuple]:
        block_id, (block, coefficients) = record
        return (
            (shard_id, (block_id, result))
            for shard_id, result in block.gradients(coefficients, class_counts)
        )

    joined = _join_messages(
        shards,
        _with_coefficients(blocks, shards, is_accepted, weights).flatMap(
            compute_gradients
        ),
    )
    return joined.mapValues(
        lambda pair: pair[0].after(
            is_accepted, weights, sorted(pair[1]), _training_counts(class_counts)
        )
    )


def _training_counts(class_counts: np.ndarray) -> np.ndarray:
    return class_counts.sum(axis=1, dtype=float).clip(min=1)[:, None, None]


def predict_by_joins(
    examples: DataFrame,
    key: str,
    num_features: int,
    class_counts: np.ndarray,
    reg_param: float,
    tolerance: float,
) -> DataFrame:
    """Return each example's ``key`` with its out-of-fold ``prediction`` and ``confidence``.

    Args:
        examples: Materialized rows with a ``fold``, a ``label`` (-1 if unknown) and sparse binary ``features``.
        key: The column used to partition rows into blocks. It is returned with each prediction.
        num_features: The size of the feature vectors.
        class_counts: The number of training examples (those in all other folds), indexed by fold and label.
        reg_param: MLlib's ``regParam``.
        tolerance: A model has converged when its gradient norm is at most this fraction of its objective.
    """
    spark = examples.sparkSession
    storage_level = StorageLevel.MEMORY_AND_DISK
    ship_library(spark)
    (num_models, num_classes), num_shards = (
        class_counts.shape,
        num_features // _FEATURES_PER_SHARD + 1,
    )
    num_blocks = max(
        1, math.ceil(examples.count() * num_models / rows_per_task(examples))
    )

    def build_block(block_id: int, rows: Iterator[Row]) -> list[tuple]:
        return (
            [(block_id, _ExampleBlock(block_rows, num_shards))]
            if (block_rows := list(rows))
            else []
        )

    def build_shard(shard_id: int, messages: Iterator[tuple]) -> list[tuple]:
        block_stats = [stats for _, stats in messages]
        return (
            [
                (
                    shard_id,
                    _ParameterShard.start(
                        shard_id,
                        block_stats,
                        _training_counts(class_counts),
                        num_classes,
                        reg_param,
                    ),
                )
            ]
            if block_stats
            else []
        )

    rows = examples.select(
        key, "fold", "label", unwrap_udt("features")["indices"]
    ).repartition(num_blocks, key)
    blocks = (
        rows.rdd.mapPartitionsWithIndex(build_block)
        .partitionBy(num_blocks)
        .persist(storage_level)
    )
    feature_stats = blocks.flatMap(
        lambda block: block[1].uses(block[0], num_models)
    ).partitionBy(num_shards)
    shards = feature_stats.mapPartitionsWithIndex(build_shard, True)

    is_accepted = np.zeros(num_models, bool)
    weights = np.zeros((num_models, 3))
    objective = np.full(num_models, np.inf)
    step_sizes = np.ones(num_models)
    try:
        for iteration in count(1):
            previous_shards, shards = shards, _run_optimizer_step(
                blocks, shards, class_counts, is_accepted, weights
            )
            if iteration % _CHECKPOINT_INTERVAL == 0:
                shards.saveAsPickleFile(
                    path := files.join(create_scratch_folder(spark, "shards"), "rows"),
                    1,
                )
                shards = spark.sparkContext.pickleFile(path).partitionBy(num_shards)
            sums = (
                shards.persist(storage_level)
                .map(lambda shard: shard[1].sums())
                .treeReduce(add)
            )
            previous_shards.unpersist()

            trial_objective, products = sums[:, 0], sums[:, 1:].reshape(
                num_models, -1, math.isqrt(sums.shape[1])
            )
            slope, curvature = products[:, 0, -2], products[:, -1, -2]
            # Also accept a step based on its slope: near the optimum, rounding error hides the change in the objective.
            is_accepted = (trial_objective <= objective + 1e-4 * slope) | (
                slope + curvature <= 0
            )
            objective, step_sizes = np.where(
                is_accepted, trial_objective, objective
            ), np.where(is_accepted, 1, step_sizes / 2)
            gradients = np.zeros(products.shape[:2])
            gradients[:, 0], gradients[:, -1] = 1, is_accepted
            is_active = (
                np.einsum("mi,mij,mj->m", gradients, products, gradients)
                > (tolerance * objective) ** 2
            )
            weights = (
                np.array(list(map(_lbfgs_direction, gradients, products)))
                * (step_sizes * is_active)[:, None]
            )
            if not is_active.any():
                break
        fitted = _with_coefficients(blocks, shards, is_accepted, weights).values()
        schema = (
            examples.select(key)
            .schema.add("prediction", "integer")
            .add("confidence", "double")
        )
        scored = spark.createDataFrame(
            fitted.flatMap(lambda pair: pair[0].predictions(pair[1], class_counts)),
            schema,
        )
        return materialize(scored, "predictions")
    finally:
        blocks.unpersist()
        shards.unpersist()
