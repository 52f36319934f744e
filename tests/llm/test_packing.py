import math
import random
import zlib
from collections import defaultdict
from itertools import combinations, permutations

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from draftwatch.llm import queries
from draftwatch.llm.encoding import Tokenizer
from draftwatch.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    tokenize_into_pieces,
    pack_pieces,
    improve_packing_by_swaps,
)
from tests.llm.support import (
    make_corpus,
    edge_case_rows,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import assert_rows, make_df, sample_vault_path

TOKENIZER = Tokenizer.from_file(queries.PACKING_TOKENIZER)


def reference_pieces(rows, capacity):
    reference_tokenizer = tokenizers.Tokenizer.from_buffer(TOKENIZER.content)
    for doc_id, text in rows:
        ids = [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, piece, start, len(chunk), np.array(chunk, "<u4").tobytes()


def get_sequence_lengths(packed_rows, capacity):
    """Return each sequence's length, asserting that its pieces are contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


def lengths_table(spark, rows):
    return make_df(spark, rows, doc_id="bigint", piece="int", length="bigint")


def test_query_packs_all_tokens_with_near_optimal_sequence_count(spark):
    packed = queries.packed_sequences(spark, sample_vault_path("sf0.001"))
    pieces = reference_pieces(read_sample_rows("documents", "doc_id", "text"), 4096)
    expected = [(*piece, zlib.crc32(ids)) for *piece, ids in pieces]
    assert_rows(packed.drop("sequence_id", "offset"), expected)
    sequence_lengths = get_sequence_lengths(packed.collect(), 4096)
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths.values()) / 4096) + 1


def test_edge_case_rows_round_trip_through_assembled_sequences(spark):
    pieces = tokenize_into_pieces(
        with_clashing_columns(make_corpus(spark, edge_case_rows())),
        TOKENIZER,
        capacity=64,
    )
    packed = pack_pieces(with_clashing_columns(pieces), capacity=64, pool_size=300)
    assert packed.columns == [
        *with_clashing_columns(pieces).columns,
        "sequence_id",
        "offset",
    ]
    assert_rows(packed.select(pieces.columns), reference_pieces(edge_case_rows(), 64))
    sequence_lengths = get_sequence_lengths(packed.collect(), 64)
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    assert {
        sequence_id: len(row.ids) // 4 for sequence_id, row in sequences.items()
    } == sequence_lengths
    for piece in packed.collect():
        sequence = sequences[piece.sequence_id]
        assert (
            sequence.ids[4 * piece.offset : 4 * (piece.offset + piece.length)]
            == piece.ids
        )
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_swaps_use_fewer_bins_than_best_fit():
    lengths = np.repeat([51, 27, 26, 23], [6, 6, 6, 12])
    initial_bins = pack_best_fit(lengths, 100)
    assert len(set(initial_bins)) == 11
    assert len(set(improve_packing_by_swaps(lengths, initial_bins, 100))) < 11


def test_swaps_reduce_excess_bins_on_triplet_instances():
    rng = random.Random(1)
    pairs = [(rng.randint(380, 490), rng.randint(250, 255)) for _ in range(100)]
    lengths = np.sort(
        [length for pair in pairs for length in (*pair, 1000 - sum(pair))]
    )[::-1]
    initial_bins = pack_best_fit(lengths, 1000)
    excess_bins = len(set(initial_bins)) - len(pairs)
    assert (
        len(set(improve_packing_by_swaps(lengths, initial_bins, 1000))) - len(pairs)
        < excess_bins / 3
    )


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=14))
def test_swap_search_stops_at_lower_bound_or_local_optimum(sizes):
    lengths = np.array(sizes)
    bins = improve_packing_by_swaps(lengths, np.arange(len(sizes)), 20)
    bin_contents = [lengths[bins == bin_id].tolist() for bin_id in set(bins)]
    assert all(sum(items) <= 20 for items in bin_contents)
    if len(bin_contents) == max(
        math.ceil(sum(sizes) / 20), sum(size > 10 for size in sizes)
    ):
        return
    for source, target in permutations(bin_contents, 2):
        for outgoing in [*source, *map(sum, combinations(source, 2))]:
            for delta in (outgoing - incoming for incoming in [0, *target]):
                new_loads = sum(source) - delta, sum(target) + delta
                is_improvement = (
                    new_loads[0] ** 2 + new_loads[1] ** 2
                    > sum(source) ** 2 + sum(target) ** 2
                )
                assert not (is_improvement and max(new_loads) <= 20)


def test_rows_with_duplicate_ids_are_distributed_across_all_pools(spark):
    packed = pack_pieces(
        lengths_table(spark, [(7, 0, 5)] * 800), capacity=10, pool_size=100
    )
    assert {
        sequence_id % 8 for sequence_id in get_sequence_lengths(packed.collect(), 10)
    } == set(range(8))


@pytest.mark.parametrize("length", [None, 11])
def test_rejects_null_or_oversized_piece_length(spark, length):
    with pytest.raises(PythonException, match="from 1 to 10"):
        pack_pieces(lengths_table(spark, [(1, 0, length)]), capacity=10).collect()


def test_empty_table_yields_empty_packing_plan(spark):
    assert queries.packing_plan(make_corpus(spark, [])).collect() == []
