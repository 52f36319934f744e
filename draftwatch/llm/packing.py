"""Pack documents into as few training sequences as possible, splitting only oversized documents.

``tokenize_into_pieces`` encodes the texts, ``pack_pieces`` assigns each piece to a sequence, and
``assemble_sequences`` concatenates each sequence's token IDs. Bin packing uses only the lengths. It
runs best-fit decreasing followed by local search: pieces are moved, or swapped one-for-one or
two-for-one, between non-full sequences whenever that increases the sum of squared loads. This
shifts tokens toward fuller sequences until the lightly loaded ones are empty.
"""

import math
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from draftwatch.llm.corpus import doc_id, unique_column_name, text_or_empty
from draftwatch.llm.encoding import Tokenizer
from draftwatch.llm.tasks import (
    map_groups,
    map_slices,
    lengths_to_offsets,
    concat_ranges,
)
from draftwatch.session import materialize

MAX_SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 1
# Target number of pieces per packing pool. A pool wastes about half a sequence in several thousand.
POOL_SIZE = 16_000

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Encode each text, append ``eos_token_id``, and split into pieces every ``capacity`` tokens.

    Each row has the zero-based ``piece`` index, its ``start`` token offset in the document, its
    ``length`` and its ``ids`` as little-endian uint32 values. A null or empty text produces one
    piece containing only ``eos_token_id``. Duplicate rows produce duplicate pieces.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize_batch(batch: pa.RecordBatch) -> tuple:
        token_ids, offsets = broadcast_tokenizer.value.encode(batch["text"])
        token_ids = np.insert(token_ids, offsets[1:], eos_token_id).astype(
            "<u4", copy=False
        )
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
        piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        piece_lengths = np.minimum(
            capacity, doc_lengths[doc_idx] - piece_idx * capacity
        )
        byte_offsets = (lengths_to_offsets(piece_lengths) * token_ids.itemsize).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
        piece_bytes = pa.Array.from_buffers(pa.binary(), len(piece_idx), buffers)
        return (
            batch["doc_id"].take(doc_idx),
            piece_idx,
            piece_idx * capacity,
            piece_lengths,
            piece_bytes,
        )

    return map_slices(
        docs.select(doc_id(), text_or_empty()), tokenize_batch, PIECE_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH, pool_size: int = POOL_SIZE
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, placing pieces contiguously from 0.

    ``pieces`` requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other
    length raises an error. Other columns are preserved but never sent to Python workers. Pieces are
    randomly distributed into pools of about ``pool_size``, so that duplicate rows or IDs cannot
    cause skew.
    """
    pieces = pieces.drop("sequence_id", "offset")
    row_id_col = unique_column_name(pieces, "row")
    with_row_ids = materialize(
        pieces.withColumn(row_id_col, monotonically_increasing_id())
    )
    n_pools = max(1, math.ceil(with_row_ids.count() / pool_size))

    def pack_pool(pool: pa.Table) -> tuple:
        tie_breakers = [(name, "ascending") for name in ("doc_id", "piece", "row")]
        pool = pool.sort_by([("length", "descending"), *tie_breakers])
        lengths = pool["length"].fill_null(0).to_numpy()
        if lengths.min() < 1 or lengths.max() > capacity:
            raise ValueError(f"every piece needs a length from 1 to {capacity}")
        bins = improve_packing_by_swaps(
            lengths, pack_best_fit(lengths, capacity), capacity
        )
        return (
            pool["row"],
            bins * n_pools + pool["pool"][0].as_py(),
            _offsets_in_bins(lengths, bins),
        )

    pooled = with_row_ids.select(
        pmod(xxhash64(row_id_col), lit(n_pools)).alias("pool"),
        col(row_id_col).alias("row"),
        "doc_id",
        "piece",
        col("length").cast("long"),
    )
    assignments = map_groups(
        pooled,
        "pool",
        n_pools,
        pack_pool,
        f"{row_id_col} long, sequence_id long, offset long",
    )
    return with_row_ids.join(assignments, row_id_col).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            "length",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
        )
    )


def pack_best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each item, in input order, to the bin with the least free space that fits it."""
    bins = np.empty(len(lengths), np.int64)
    open_bins: list[tuple[int, int]] = []
    n_bins = 0
    for item, length in enumerate(lengths.tolist()):
        best_fit_idx = bisect_left(open_bins, (length, 0))
        if best_fit_idx < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_idx)
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        bins[item] = bin_id
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return bins


def improve_packing_by_swaps(
    lengths: np.ndarray, bins: np.ndarray, capacity: int
) -> np.ndarray:
    """Improve a packing by local search.

    Stops when no swap increases the sum of squared loads or the bin count reaches its lower bound.
    """
    bins = bins.copy()
    loads = np.bincount(bins, lengths).astype(np.int64)
    min_bins = max(
        -(-lengths.sum() // capacity), np.count_nonzero(2 * lengths > capacity)
    )
    improved = True
    while improved:
        improved = False
        for source_bin in np.argsort(loads, kind="stable"):
            while (
                0 < loads[source_bin] < capacity and np.count_nonzero(loads) > min_bins
            ):
                if not (
                    swap := _find_best_swap(source_bin, lengths, bins, loads, capacity)
                ):
                    break
                target_bin, outgoing, incoming = swap
                bins[outgoing], bins[incoming] = target_bin, source_bin
                delta = lengths[outgoing].sum() - lengths[incoming].sum()
                loads[source_bin] -= delta
                loads[target_bin] += delta
                improved = True
    return bins


def _find_best_swap(
    source_bin: int,
    lengths: np.ndarray,
    bins: np.ndarray,
    loads: np.ndarray,
    capacity: int,
) -> tuple[int, list[int], list[int]] | None:
    """Find the best swap of up to two items in ``source_bin`` for at most one item in another bin.

    Returns the target bin, the outgoing items and the incoming items, or None if no swap has a
    positive gain. The gain is convex in the net length transferred, so for each incoming item only
    the largest and smallest feasible outgoing totals need to be checked.
    """
    source_items = np.flatnonzero(bins == source_bin)
    outgoing_lengths, outgoing_items = _swap_candidates(source_items, lengths)
    is_target = (loads > 0) & (loads < capacity)
    is_target[source_bin] = False
    target_items = np.flatnonzero(is_target[bins])
    if not len(target_items):
        return None
    target_bins = np.concatenate([bins[target_items], np.flatnonzero(is_target)])
    incoming_lengths = np.pad(
        lengths[target_items], (0, len(target_bins) - len(target_items))
    )
    target_free = capacity - loads[target_bins]
    source_free = capacity - loads[source_bin]

    cumulative_counts = np.cumsum(np.bincount(outgoing_lengths, minlength=capacity + 1))
    largest_idx = cumulative_counts[incoming_lengths + target_free] - 1
    smallest_idx = cumulative_counts[np.maximum(incoming_lengths - source_free - 1, 0)]
    candidate_idx = np.clip([largest_idx, smallest_idx], 0, len(outgoing_lengths) - 1)
    delta = outgoing_lengths[candidate_idx] - incoming_lengths
    fits = (delta <= target_free) & (-delta <= source_free)
    gain = delta * (delta + source_free - target_free) * fits
    bound, best = np.unravel_index(gain.argmax(), gain.shape)
    if gain[bound, best] <= 0:
        return None
    return (
        target_bins[best],
        outgoing_items[candidate_idx[bound, best]],
        target_items[best : best + 1].tolist(),
    )


def _swap_candidates(
    items: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, list[list[int]]]:
    """Return the sorted distinct total lengths of zero to two items, and a subset for each total."""
    item_by_length: dict[int, int] = {}
    items_by_total: dict[int, list[int]] = {0: []}
    for item, length in zip(items.tolist(), lengths[items].tolist(), strict=True):
        for other_length, other_item in item_by_length.items():
            items_by_total.setdefault(length + other_length, [item, other_item])
        item_by_length[length], items_by_total[length] = item, [item]
    sorted_totals = sorted(items_by_total)
    return np.array(sorted_totals), [items_by_total[total] for total in sorted_totals]


def _offsets_in_bins(lengths: np.ndarray, bins: np.ndarray) -> np.ndarray:
    order = np.argsort(bins, kind="stable")
    global_offsets = lengths_to_offsets(lengths[order])[:-1]
    offsets = np.empty_like(global_offsets)
    offsets[order] = (
        global_offsets - global_offsets[np.searchsorted(bins[order], bins[order])]
    )
    return offsets
