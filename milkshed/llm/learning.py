"""Shared training utilities for small models: bounded stratified sampling and L-BFGS."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    create_map,
    length,
    lit,
    pmod,
    row_number,
    xxhash64,
)

SAMPLE_HASH_RANGE = 1 << 40
# A fit has converged once recent steps account for less than this fraction of the total loss drop.
TOLERANCE = 1e-4
LBFGS_HISTORY_SIZE = 10


@dataclass(frozen=True)
class SampleLimits:
    """Upper limits on the size of a training sample, split equally across labels."""

    rows: int = 8_000
    characters: int = 24_000_000


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits,
    transform: Callable[[str], Column] = col,
) -> tuple[pa.Array, np.ndarray]:
    """Return full texts and their labels, sampled deterministically by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``label`` columns. Rows with a null in either are excluded,
    duplicate rows are sampled once, and texts longer than half of their label's character budget
    are skipped. ``transform`` runs on the executors, and its result is collected instead of the text.
    """
    valid_labels = labels.select("doc_id", "label").dropna()
    label_counts = dict(valid_labels.groupBy("label").count().collect())
    if not label_counts:
        return pa.array([], pa.string()), np.array([])
    rows_per_label = max(limits.rows // len(label_counts), 1)
    chars_per_label = limits.characters // len(label_counts)
    sample_hash = pmod(xxhash64("doc_id"), lit(SAMPLE_HASH_RANGE))
    label_count = create_map(
        *(lit(item) for pair in label_counts.items() for item in pair)
    )[col("label")]
    label_window = Window.partitionBy("label").orderBy(sample_hash, "doc_id")
    # Downsample first, so the window processes only about twice as many rows as it keeps.
    downsampled = valid_labels.filter(
        sample_hash / SAMPLE_HASH_RANGE * label_count < 2 * rows_per_label
    ).distinct()
    sampled_labels = downsampled.withColumn(
        "turn", row_number().over(label_window)
    ).filter(col("turn") <= rows_per_label)

    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    texts = texts.join(broadcast(sampled_labels), "doc_id").filter(
        length("text") <= chars_per_label // 2
    )
    with_running_total = texts.distinct().withColumn(
        "filled", F.sum(length("text")).over(label_window)
    )
    columns = (
        "turn",
        "label",
        xxhash64("text").alias("tie"),
        transform("text").alias("text"),
    )
    sample = (
        with_running_total.filter(col("filled") <= chars_per_label)
        .select(*columns)
        .toArrow()
    )
    sample = sample.sort_by([(name, "ascending") for name in sample.column_names[:-1]])
    return sample["text"].combine_chunks(), sample["label"].to_numpy()


def sigmoid(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -x))


def log_softmax(x: np.ndarray) -> np.ndarray:
    shifted = x - x.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def fit_softmax(
    features: np.ndarray, targets: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit multinomial logistic regression weights. Each row of ``targets`` must sum to one."""

    def cross_entropy(weights):
        log_probs = log_softmax(features @ weights.astype(features.dtype))
        errors = (np.exp(log_probs) - targets).astype(features.dtype)
        loss = -np.sum(targets * log_probs, dtype=np.float64)
        return loss / len(features), features.T @ errors / len(features)

    return minimise(
        cross_entropy, np.zeros((features.shape[1], targets.shape[1])), penalty
    )


def minimise(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_weights: np.ndarray,
    penalty: float | np.ndarray,
) -> np.ndarray:
    """Minimise ``loss_fn``, which returns a loss and gradient, plus an L2 ``penalty`` with L-BFGS."""

    def regularised_loss(weights):
        loss, gradient = loss_fn(weights)
        return loss + np.sum(penalty * weights**2) / 2, gradient + penalty * weights

    weights, history = initial_weights, deque(maxlen=8)
    loss, gradient = regularised_loss(weights)
    initial_loss = loss
    recent_losses = deque([np.inf, loss], maxlen=LBFGS_HISTORY_SIZE + 1)
    while recent_losses[0] - loss > TOLERANCE * (initial_loss - loss):
        direction = _compute_descent_direction(gradient, history)
        for step_size in 0.5 ** np.arange(25):
            new_loss, new_gradient = regularised_loss(weights + step_size * direction)
            if new_loss < loss + 1e-4 * step_size * np.vdot(gradient, direction):
                break
        else:
            return weights
        step = step_size * direction
        grad_delta = new_gradient - gradient
        if np.vdot(step, grad_delta) > 1e-20:
            history.append((step, grad_delta))
        weights, loss, gradient = weights + step, new_loss, new_gradient
        recent_losses.append(loss)
    return weights


def _compute_descent_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion to recent steps and their gradient differences."""
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1e-12)
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(np.vdot(step, direction) / np.vdot(step, grad_delta))
        direction = direction - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction = direction * np.vdot(step, grad_delta) / np.vdot(grad_delta, grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction = (
            direction
            + (alpha - np.vdot(grad_delta, direction) / np.vdot(step, grad_delta))
            * step
        )
    return direction
