import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotwise.llm import queries
from lotwise.llm.tokens import packing
from lotwise.llm.tokens.bins import best_fit_decreasing, bin_count_lower_bound
from lotwise.plans.tables import read
from lotwise.runtime.literals import create_literal_df
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    documents,
    encode_with_reference_tokenizer,
    build_edge_case_rows,
    generate_text,
    deduplicate_texts_by_id,
)


def compute_min_bin_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    updated_loads = {
        (*loads[:i], loads[i] + first, *loads[i + 1 :]) for i in range(len(loads))
    }
    feasible_loads = {
        tuple(sorted(candidate))
        for candidate in (*updated_loads, (*loads, first))
        if max(candidate) <= capacity
    }
    return min(
        compute_min_bin_count(rest, capacity, candidate) for candidate in feasible_loads
    )


def compute_expected_chunks(rows, capacity):
    for doc_id, text in deduplicate_texts_by_id(rows).items():
        ids = np.array(
            [*encode_with_reference_tokenizer(queries.BYTE_TOKENIZER, text), 2], "<u4"
        )
        for chunk_index, end in enumerate(range(len(ids), 0, -capacity)[::-1]):
            start = max(end - capacity, 0)
            yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()


def validate_and_count_sequences(rows, capacity):
    """Validate offsets and each partition's reported count and bound; return the sequence count."""
    sequence_lengths = defaultdict(int)
    sequences_by_partition = defaultdict(set)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id] <= capacity - row.length
        sequence_lengths[row.sequence_id] += row.length
        sequences_by_partition[row.part, row.part_sequences, row.part_bound].add(
            row.sequence_id
        )
    assert all(
        bound <= reported_count == len(sequence_ids)
        for (_, reported_count, bound), sequence_ids in sequences_by_partition.items()
    )
    return len(sequence_lengths)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 12), max_size=7), st.sampled_from([12, 13]))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(lengths, capacity):
    items = np.array(lengths, np.int64)
    loads = np.bincount(best_fit_decreasing(items, capacity), items)
    assert all(loads <= capacity)
    optimum = compute_min_bin_count(lengths, capacity)
    assert (
        sum(lengths) / capacity
        <= bin_count_lower_bound(items, capacity)
        <= optimum
        <= len(loads)
    )


def test_best_fit_assigns_item_to_fullest_feasible_bin():
    assert list(best_fit_decreasing(np.array([2, 12, 9, 9]), 20)) == [1, 0, 1, 1]


@pytest.mark.parametrize(
    ("lengths", "bound"), [([34] * 10, 5), ([60] * 3 + [45] * 4, 5)]
)
def test_lower_bound_is_tighter_than_volume_bound(lengths, bound):
    assert bin_count_lower_bound(np.array(lengths), 100) == bound


def test_chunks_and_packs_edge_case_documents_without_token_loss(spark, tokenizer):
    rows = [
        *[(doc_id, generate_text(doc_id, doc_id)) for doc_id in range(60)],
        *build_edge_case_rows(3_000),
    ]
    rows += [(100 + n, " a" * n) for n in (62, 63, 64, 127)]
    chunks_df = packing.split_into_pieces(
        documents(spark, rows, "piece", "length"), tokenizer, 2, 64
    )
    packed_df = packing.pack_pieces(
        chunks_df.selectExpr("*", "'x' AS offset", "'mine' AS bin"), 64
    )

    assert_same_rows(
        packed_df.where("bin = 'mine'").select(chunks_df.columns),
        compute_expected_chunks(rows, 64),
    )
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    assert validate_and_count_sequences(packed_rows := packed_df.collect(), 64) == len(
        sequences
    )
    for row in packed_rows:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset : 4 * (row.offset + row.length)] == row.ids
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id


def test_exchanges_reduce_sequence_count_regardless_of_input_partitioning(spark):
    lengths = np.random.default_rng(0).integers(15, 55, 800).tolist()
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    chunks_df = create_literal_df(spark, rows, "doc_id long, piece int, length long")
    without_exchanges = packing.pack_pieces(
        chunks_df, 100, part_size=120, max_exchanges=0
    ).collect()
    with_exchanges = packing.pack_pieces(chunks_df, 100, part_size=120).collect()
    assert_same_rows([row[:3] for row in with_exchanges], rows)
    assert validate_and_count_sequences(
        with_exchanges, 100
    ) < validate_and_count_sequences(without_exchanges, 100)
    assert_same_rows(
        packing.pack_pieces(chunks_df.repartition(5), 100, part_size=120),
        with_exchanges,
    )


def test_packed_pieces_query_is_close_to_lower_bound(spark, small_data):
    rows = read(spark, small_data, "documents").select("doc_id", "text").collect()
    packed_rows = queries.packed_pieces(spark, small_data).collect()
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in compute_expected_chunks(rows, 1024)
    ]
    assert_same_rows([row[:5] for row in packed_rows], expected)
    assert (
        validate_and_count_sequences(packed_rows, 1024)
        <= 1.02 * packed_rows[0].part_bound
    )
