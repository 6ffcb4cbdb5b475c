"""Shared model training utilities: bounded sampling, sparse features and an optimiser."""

from collections import deque
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.llm.batches import (
    counts_to_offsets,
    run_starts,
    iter_text_slices,
    clean_text,
)
from paytally.llm.words import HASH_MULTIPLIER
from paytally.operators.rows import union_by_name
from paytally.sources.scratch import materialize


@dataclass(frozen=True)
class SampleLimits:
    """Maximum document count and text size of a training sample. Both limits are split evenly across labels."""

    rows: int = 4_000
    text_bytes: int = 14 * 2**20


@dataclass(frozen=True)
class TrainingSample:
    """Untruncated texts in pseudo-random order. ``weights`` average 1 and restore the original label distribution."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    num_classes: int,
    limits: SampleLimits,
) -> TrainingSample:
    """Take a stratified sample of labelled documents by id hash, so the result is independent of partitioning.

    Labels that are null, outside ``0 .. num_classes - 1`` or without a matching document are ignored.
    Duplicate document ids resolve to the maximum label and the minimum text. The sampled ids are
    broadcast, so only sampled texts are shuffled.
    """
    doc_labels = labels.select(
        "doc_id", F.col(label_col).try_cast("int").alias("label")
    )
    doc_labels = doc_labels.where(
        F.col("doc_id").isNotNull() & F.col("label").between(0, num_classes - 1)
    )
    doc_labels = (
        doc_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .withColumn("draw", F.xxhash64("doc_id"))
    )
    label_counts = dict(doc_labels.groupBy("label").count().collect())
    if not label_counts:
        return TrainingSample(pa.array([], pa.string()), np.empty(0, int), np.empty(0))
    sampled = union_by_name(
        doc_labels.where(f"label = {label}")
        .orderBy("draw")
        .limit(limits.rows // len(label_counts))
        for label in label_counts
    )
    texts = docs.join(F.broadcast(sampled), "doc_id").select(
        sampled.draw, sampled.label, clean_text().alias("text")
    )
    texts = texts.groupBy("draw", "label").agg(F.min("text").alias("text"))
    texts = materialize(texts.withColumn("bytes", F.octet_length("text")))
    bytes_per_label = limits.text_bytes // len(label_counts)
    eligible = texts.where(f"bytes <= {bytes_per_label // 4}")
    eligible = eligible.selectExpr(
        "draw", "sum(bytes) OVER (PARTITION BY label ORDER BY draw) AS so_far"
    )
    sample_table = (
        texts.join(
            F.broadcast(eligible.where(f"so_far <= {bytes_per_label}")), "draw", "semi"
        )
        .toArrow()
        .sort_by("draw")
    )
    sample_labels = sample_table["label"].to_numpy()
    weights = (
        np.array([label_counts[label] for label in sample_labels])
        / np.bincount(sample_labels)[sample_labels]
    )
    return TrainingSample(
        sample_table["text"].combine_chunks(),
        sample_labels,
        weights * len(sample_labels) / max(weights.sum(), 1),
    )


@contextmanager
def releasing_memory() -> Iterator[None]:
    """Release unused memory to the OS on exit. The allocators would otherwise hold it for the rest of the job."""
    try:
        yield
    finally:
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def count_terms(
    hashes: np.ndarray, row_indices: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash terms into ``2**bits`` buckets and return the row, bucket and count of each non-zero entry, sorted by row."""
    keys = np.sort(
        row_indices << bits
        | (hashes * HASH_MULTIPLIER >> np.uint64(64 - bits)).view(np.int64)
    )
    starts = run_starts(keys)
    unique_keys = keys[starts]
    return (
        unique_keys >> bits,
        unique_keys & (1 << bits) - 1,
        np.diff(starts, append=len(keys)),
    )


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format, with one row per text."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls, height: int, *entries: tuple[np.ndarray, np.ndarray, np.ndarray]
    ) -> "SparseRows":
        rows, columns, values = map(np.concatenate, zip(*entries))
        return cls(
            height,
            rows.astype(np.int32),
            columns.astype(np.int32),
            values.astype(np.float32),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, weights[self.columns] * self.values, self.height
        ).astype(float)


class DesignMatrix:
    """The feature matrix of a sample, stored in row blocks to limit temporary memory during multiplication."""

    def __init__(
        self,
        texts: pa.Array,
        extract_features: Callable[[pa.Array], SparseRows],
        width: int,
    ):
        self.parts = [extract_features(batch) for batch in iter_text_slices(texts)]
        self.width = width

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.concatenate([part.times(weights) for part in self.parts])

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the column sums, weighted by ``row_weights``."""
        sums = np.zeros(self.width)
        for part, row_offset in zip(
            self.parts, counts_to_offsets([part.height for part in self.parts])
        ):
            np.add.at(
                sums, part.columns, row_weights[row_offset:][part.rows] * part.values
            )
        return sums


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search. ``objective`` must return a loss and its gradient."""
    params, (loss, gradient) = initial_params, objective(initial_params)
    history = deque(maxlen=6)
    for _ in range(steps):
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            step, grad_delta = history[-1]
            direction = direction * (step @ grad_delta) / (grad_delta @ grad_delta)
        else:
            direction = direction / max(1.0, np.linalg.norm(gradient))
        for (step, grad_delta), alpha in zip(history, reversed(alphas)):
            direction = (
                direction
                + (alpha - grad_delta @ direction / (step @ grad_delta)) * step
            )
        for num_backtracks in range(30):
            step = direction / 2**num_backtracks
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
        if not loss - new_loss > 1e-7 * abs(loss):
            break
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params
