"""Data-parallel neural network training.

In each epoch, every task updates the current weights on its own partition with Adam, and Spark averages the
results (federated averaging; McMahan et al., 2017). Only weights are shuffled, and all configurations in a
hyperparameter search share each pass over the data.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.models.features import (
    VALIDATION,
    VALIDATION_SHARE,
    build_training_table,
    ensure_nonempty_splits,
)
from tablewright.models.network import Adam, NetworkConfig, Network
from tablewright.operators.sampling import held_out
from tablewright.sources import filesystem
from tablewright.sources.tables import literal_table

INPUTS = "inputs"
# Each epoch is an expensive pass, so increase parallelism before increasing partition size.
MIN_TASK_ROWS = 5000
MAX_TASK_ROWS = 125_000
FEW_TASKS = 64
# Minimum relative drop in validation loss that counts as an improvement. Otherwise the learning rate decays.
MIN_IMPROVEMENT = 0.005
LEARNING_RATE_DECAY = 0.6
PATIENCE = 5
# Safety limit in case training never converges.
MAX_EPOCHS = 500
SCORING_BATCH_SIZE = 256
# Number of weights packed into each row for the shuffle and sum.
WEIGHTS_PER_CHUNK = 4096


@dataclass(frozen=True)
class TrainedNetwork:
    """A network with its best-epoch weights. Regression targets are scaled as ``(target - centre) / unit``."""

    network: Network
    weights: np.ndarray
    centre: float
    unit: float
    epochs: int = 0
    validation_loss: float = math.inf
    # Validation loss and mean absolute error (accuracy for classifiers) per epoch, starting at epoch 0.
    history: tuple[tuple[float, float], ...] = ()

    def epoch_report(self) -> list[dict]:
        """Return the validation metrics for each epoch, in the target's original units."""
        name = "accuracy" if self.network.classes else "mae"
        entries = enumerate(self.history)
        return [
            {"epoch": n, "loss": loss * self.unit**2, name: metric * self.unit}
            for n, (loss, metric) in entries
        ]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the network configuration and weights to a folder."""
        metadata = {**asdict(self.network), "centre": self.centre, "unit": self.unit}
        filesystem.write_text(spark, f"{folder}/network.json", json.dumps(metadata))
        filesystem.write_bytes(
            spark, f"{folder}/weights.bin", self.weights.astype("<f4").tobytes()
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TrainedNetwork:
        """Load a network written by :meth:`save`."""
        metadata = json.loads(filesystem.read_text(spark, f"{folder}/network.json"))
        weights = np.frombuffer(
            filesystem.read_bytes(spark, f"{folder}/weights.bin"), "<f4"
        )
        network = Network(
            NetworkConfig(**metadata["design"]),
            tuple(metadata["shape"]),
            metadata["classes"],
        )
        return cls(network, weights, metadata["centre"], metadata["unit"])

    def predict(self) -> Column:
        """Return a prediction column for ``inputs``: a regression value or an array of class probabilities."""

        def predict_batch(inputs: pa.Array) -> pa.Array:
            outputs = np.vstack(
                [
                    self.network.outputs(self.weights, x)
                    for x in _split_into_chunks(to_matrix(inputs))
                ]
            )
            return to_list_array(outputs.astype(float))

        predicted = F.arrow_udf(predict_batch, "array<double>")(INPUTS)
        return (
            predicted
            if self.network.classes
            else self.centre + self.unit * predicted[0]
        )


def select_best_network(trials: Sequence[TrainedNetwork]) -> TrainedNetwork:
    """Return the network with the lowest validation loss, taking the first on a tie."""
    return min(trials, key=lambda trial: trial.validation_loss)


def trial_table(spark: SparkSession, trials: Sequence[TrainedNetwork]) -> DataFrame:
    """Return each regression trial's configuration, epochs and validation ``rmse``, numbered from 0."""
    rows = [
        (
            index,
            json.dumps(asdict(trial.network.design)),
            trial.epochs,
            trial.unit * math.sqrt(trial.validation_loss),
        )
        for index, trial in enumerate(trials)
    ]
    return literal_table(
        spark, rows, "trial int, design string, epochs int, rmse double"
    )


def train_networks(
    train_df: DataFrame,
    key: Sequence[str],
    target: str,
    networks: Sequence[Network],
    seed: int,
    max_epochs: int = MAX_EPOCHS,
    patience: int = PATIENCE,
) -> list[TrainedNetwork]:
    """Train each network on ``inputs``, stopping early when validation loss plateaus for ``patience`` epochs.

    An epoch is one pass over the data. A fifth of the rows is held out for validation, split by the first key
    column so that variants of the same example stay in the same split.
    """
    mean, stddev = train_df.agg(F.avg(target), F.stddev_pop(target)).first()
    centre, scale = (0.0, 1.0) if networks[0].classes else (mean, stddev or 1.0)
    examples_df = train_df.select(
        *key,
        F.col(INPUTS).cast("array<float>"),
        ((F.col(target) - centre) / scale).cast("float").alias("target"),
        held_out(key[:1], VALIDATION_SHARE, f"{seed} validation").alias(VALIDATION),
    )
    df = ensure_nonempty_splits(
        build_training_table(examples_df, key, MIN_TASK_ROWS, MAX_TASK_ROWS, FEW_TASKS)
    ).drop(*key)

    best = [
        TrainedNetwork(network, network.initial_weights(seed), centre, scale)
        for network in networks
    ]
    active_states = {
        index: (trained.weights, 1.0) for index, trained in enumerate(best)
    }
    for epoch in range(max_epochs + 1):
        for index, (metrics, updated_weights) in _run_epoch(
            df, networks, active_states, [seed, epoch]
        ).items():
            trained, (weights, lr_scale) = best[index], active_states.pop(index)
            if metrics[0] < trained.validation_loss * (1 - MIN_IMPROVEMENT):
                trained = replace(
                    trained, weights=weights, epochs=epoch, validation_loss=metrics[0]
                )
            else:
                lr_scale *= LEARNING_RATE_DECAY
            best[index] = replace(trained, history=(*trained.history, metrics))
            if epoch - trained.epochs < patience:
                active_states[index] = updated_weights, lr_scale
        if not active_states:
            break
    return best


def _evaluate(
    network: Network, weights: np.ndarray, x: np.ndarray, y: np.ndarray
) -> np.ndarray:
    """Return the row count, total loss and total absolute error (correct prediction count for classifiers)."""
    outputs = network.outputs(weights, x)
    losses = network.losses_of(outputs, y)
    row_metrics = outputs.argmax(axis=1) == y if network.classes else np.sqrt(losses)
    return np.array([len(y), losses.sum(), row_metrics.sum()])


def _run_epoch(
    df: DataFrame,
    networks: Sequence[Network],
    states: Mapping[int, tuple[np.ndarray, float]],
    seed: Sequence[int],
) -> dict[int, tuple[tuple[float, float], np.ndarray]]:
    """Train for one epoch and return each network's validation metrics and updated weights.

    ``states`` maps a network's index to its starting weights and learning rate multiplier. The metrics are
    computed on the starting weights.
    """

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rngs = {
            i: np.random.default_rng([*seed, TaskContext.get().partitionId()])
            for i in states
        }
        optimizers = {i: Adam(networks[i], *state) for i, state in states.items()}
        metrics = {i: np.zeros(3) for i in states}
        n_train = 0
        for batch in batches:
            x, y = to_matrix(batch[INPUTS]), batch["target"].to_numpy()
            is_validation = batch[VALIDATION].to_numpy(zero_copy_only=False)
            val_idx, train_idx = np.flatnonzero(is_validation), np.flatnonzero(
                ~is_validation
            )
            n_train += len(train_idx)
            for i, optimizer in optimizers.items():
                metrics[i] += sum(
                    _evaluate(networks[i], states[i][0], x[idx], y[idx])
                    for idx in _split_into_chunks(val_idx)
                )
                for idx in _split_into_chunks(
                    rngs[i].permutation(train_idx), networks[i].design.batch_size
                ):
                    optimizer.step(x[idx], y[idx], rngs[i])
        for i, optimizer in optimizers.items():
            sums = np.r_[metrics[i], n_train, optimizer.weights.astype(float) * n_train]
            chunks = [
                chunk.tobytes() for chunk in _split_into_chunks(sums, WEIGHTS_PER_CHUNK)
            ]
            yield pa.record_batch(
                {
                    "network": [i] * len(chunks),
                    "piece": np.arange(len(chunks)),
                    "sums": chunks,
                }
            )

    def sum_chunks(chunks: pa.Table) -> pa.Table:
        total = sum(map(np.frombuffer, chunks["sums"].to_pylist()))
        return (
            chunks.drop_columns("sums")
            .slice(0, 1)
            .append_column("sums", [[total.tobytes()]])
        )

    sums_df = df.mapInArrow(
        train_partition, "network bigint, piece bigint, sums binary"
    )
    if df.rdd.getNumPartitions() > 1:
        sums_df = sums_df.groupBy("network", "piece").applyInArrow(
            sum_chunks, sums_df.schema
        )
    totals = sums_df.toArrow().sort_by("piece").to_pylist()
    results = {}
    for index in states:
        sums = np.frombuffer(
            b"".join(row["sums"] for row in totals if row["network"] == index)
        )
        (n_val, loss_sum, metric_sum, n_train), weighted_sum = (
            sums[:4].tolist(),
            sums[4:],
        )
        results[index] = (loss_sum / n_val, metric_sum / n_val), (
            weighted_sum / n_train
        ).astype("float32")
    return results


def to_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a float32 matrix with one row per list."""
    return (
        list_array.flatten().to_numpy().astype("float32").reshape(len(list_array), -1)
    )


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1], dtype="int32"), matrix.ravel()
    )


def _split_into_chunks(
    values: np.ndarray, size: int = SCORING_BATCH_SIZE
) -> list[np.ndarray]:
    return [values[start : start + size] for start in range(0, len(values), size)]
