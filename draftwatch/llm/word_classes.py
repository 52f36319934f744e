"""Assign words to classes using distributed exchange clustering.

The objective is the likelihood of the class bigram model of Brown et al. (1992). Each word is
reassigned to the class with the largest likelihood gain (Kneser and Ney, 1993). Following Uszkoreit
and Brants (2008), each task evaluates its words against a snapshot of the class counts from the
start of the iteration. Only a subset of words is updated per iteration to limit conflicting moves.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, inline, lit, pmod, struct

from draftwatch.llm.tasks import map_slices
from draftwatch.session import materialize


def exchange_clustering(
    bigrams: DataFrame, vocab_size: int, num_classes: int, num_iterations: int
) -> tuple:
    """Cluster words and return their class assignments and the class bigram count matrix.

    ``bigrams`` has one ``count`` per (``left``, ``right``) pair of word IDs in ``[0, vocab_size)``.
    An iteration that lowers the likelihood is discarded, and later iterations update fewer words.
    """
    contexts = materialize(_build_word_contexts(bigrams, vocab_size))
    assignments = np.arange(vocab_size) % num_classes
    counts = _count_class_bigrams(contexts, assignments, num_classes)
    num_buckets = 2
    for iteration in range(num_iterations):
        active_contexts = contexts.filter(
            pmod(F.hash("word"), lit(num_buckets)) == iteration % num_buckets
        )
        new_assignments = _best_classes(active_contexts, assignments, counts)
        new_counts = _count_class_bigrams(contexts, new_assignments, num_classes)
        if log_likelihood(new_counts) >= log_likelihood(counts):
            assignments, counts = new_assignments, new_counts
        else:
            num_buckets *= 2
    return assignments, counts


def log_likelihood(counts: np.ndarray) -> float:
    """Compute the training log-likelihood, up to a constant independent of class assignments."""
    return (
        _xlogx(counts).sum() - _xlogx(counts.sum(0)).sum() - _xlogx(counts.sum(1)).sum()
    )


def best_class(
    counts: np.ndarray,
    current_class: int,
    right_counts: np.ndarray,
    left_counts: np.ndarray,
    self_count: float,
) -> int:
    """Return the maximum-likelihood class for a word, keeping ``current_class`` on a tie.

    ``right_counts`` and ``left_counts`` are per-class counts of the other words that follow and
    precede it. ``self_count`` is the number of times the word follows itself.
    """
    base_counts = counts.copy()
    base_counts[current_class] -= right_counts
    base_counts[:, current_class] -= left_counts
    base_counts[current_class, current_class] -= self_count

    def xlogx_delta(base: np.ndarray, increment: np.ndarray | float) -> np.ndarray:
        return _xlogx(base + increment) - _xlogx(base)

    diagonal = base_counts.diagonal()
    gain = (
        xlogx_delta(
            base_counts[:, right_counts > 0], right_counts[right_counts > 0]
        ).sum(axis=1)
        + xlogx_delta(base_counts[left_counts > 0].T, left_counts[left_counts > 0]).sum(
            axis=1
        )
        + xlogx_delta(diagonal + right_counts, left_counts + self_count)
        - xlogx_delta(diagonal, left_counts)
        - xlogx_delta(
            base_counts.sum(axis=1) + left_counts, right_counts.sum() + self_count
        )
        - xlogx_delta(
            base_counts.sum(axis=0) + right_counts, left_counts.sum() + self_count
        )
    )
    return (
        int(gain.argmax()) if gain.max() > gain[current_class] + 1e-6 else current_class
    )


def _build_word_contexts(bigrams: DataFrame, vocab_size: int) -> DataFrame:
    """Collect each word's neighbours into one row, with at most ``2 * vocab_size`` entries.

    Entries are packed as ``neighbour_id + vocab_size * count``; left neighbours use ``-count``.
    """
    left = col("left")
    right = col("right")
    count = col("count")
    context_pairs = array(
        struct(left.alias("word"), (right + vocab_size * count).alias("neighbour")),
        struct(right.alias("word"), (left - vocab_size * count).alias("neighbour")),
    )
    # Bigrams are unique, so map-side aggregation would not reduce the shuffle.
    neighbours = bigrams.select(inline(context_pairs)).repartition("word")
    return neighbours.groupBy("word").agg(collect_list("neighbour").alias("around"))


def _iter_context_class_counts(
    batch: pa.RecordBatch, assignments: np.ndarray, num_classes: int
) -> Iterator[np.ndarray]:
    """Yield the batch's word IDs, then their right, left and self counts (see ``best_class``)."""
    word_ids = batch["word"].to_numpy()
    row_indices = np.repeat(
        np.arange(len(word_ids)), batch["around"].value_lengths().to_numpy()
    )
    signed_counts, neighbour_ids = np.divmod(
        batch["around"].flatten().to_numpy(), len(assignments)
    )
    flat_indices = row_indices * num_classes + assignments[neighbour_ids]
    is_self = neighbour_ids == word_ids[row_indices]
    yield word_ids
    for side_counts in (signed_counts, -signed_counts):
        weights = np.where(is_self, 0, side_counts.clip(0))
        yield np.bincount(flat_indices, weights, len(word_ids) * num_classes).reshape(
            -1, num_classes
        )
    yield np.bincount(
        row_indices[is_self], signed_counts[is_self].clip(0), len(word_ids)
    )


def _count_class_bigrams(
    contexts: DataFrame, assignments: np.ndarray, num_classes: int
) -> np.ndarray:
    def aggregate_batch(batch: pa.RecordBatch) -> tuple:
        word_ids, right_counts, _, self_counts = _iter_context_class_counts(
            batch, assignments, num_classes
        )
        counts = np.diag(
            np.bincount(assignments[word_ids], self_counts, num_classes)
        ).astype(float)
        np.add.at(counts, assignments[word_ids], right_counts)
        nonzero_indices = np.flatnonzero(counts)
        return nonzero_indices, counts.take(nonzero_indices).astype(np.int64)

    partial_counts = map_slices(contexts, aggregate_batch, "cell long, count long")
    return sum_by_index(partial_counts, num_classes * num_classes).reshape(
        num_classes, num_classes
    )


def _best_classes(
    contexts: DataFrame, assignments: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    def assign_classes(batch: pa.RecordBatch) -> tuple:
        word_ids, *context_counts = _iter_context_class_counts(
            batch, assignments, len(counts)
        )
        rows = zip(assignments[word_ids], *context_counts, strict=True)
        return word_ids, [best_class(counts, *row) for row in rows]

    updates = map_slices(contexts, assign_classes, "word long, best long").toArrow()
    new_assignments = assignments.copy()
    new_assignments[updates["word"].to_numpy()] = updates["best"].to_numpy()
    return new_assignments


def sum_by_index(partial_counts: DataFrame, size: int) -> np.ndarray:
    """Sum ``(index, count)`` rows into a dense array. Indices must be less than ``size``."""
    sums = partial_counts.toDF("index", "count").groupBy("index").sum("count").toArrow()
    return np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), size).astype(float)


def _xlogx(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
