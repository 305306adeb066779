"""Pack documents into training sequences, splitting only those that exceed the sequence length."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    shiftleft,
    sort_array,
    struct,
    xxhash64,
)

from lotwise.llm.support.arrays import (
    to_binary_array,
    expand,
    sizes_to_offsets,
    run_start_mask,
    find_runs,
)
from lotwise.llm.support.kernels import Columns, map_partitions, slice_tables
from lotwise.llm.support.tables import (
    select_texts_with_id,
    deduplicate_by_key,
    settle,
    workspace,
)
from lotwise.llm.tokens.bins import best_fit_decreasing, bin_count_lower_bound
from lotwise.llm.tokens.bpe import BATCH_BYTES, Tokenizer

_PLACEMENT_SCHEMA = (
    "doc_id long, piece int, length long, part int, bin int, offset long,"
    " part_sequences int, part_bound int"
)


def split_into_pieces(
    documents: DataFrame, tokenizer: Tokenizer, end_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into pieces of at most ``capacity`` tokens.

    Only longer documents are split, and only the first piece may be short. The output columns are
    ``doc_id``, a zero-based ``piece``, its ``start`` in the document, its ``length``, and ``ids`` as
    little-endian uint32. Null or empty text yields only ``end_id``. Only ``doc_id`` and ``text`` are
    read. Rows with a null id are dropped, and the rest are deduplicated by id, keeping the
    lexicographically greatest text. Task memory is proportional to the longest text.
    """
    documents = select_texts_with_id(documents)
    # Check the ids first to avoid shuffling the text when there are no duplicates.
    if not documents.groupBy("doc_id").count().where("count > 1").isEmpty():
        documents = deduplicate_by_key(documents)
    kernel = partial(
        _tokenize_and_split, tokenizer=tokenizer, end_id=end_id, capacity=capacity
    )
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_partitions(documents, kernel, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 1024,
    part_size: int = 2**17,
    max_exchanges: int = 4,
) -> DataFrame:
    """Assign each piece to a sequence, adding or replacing its ``sequence_id`` and ``offset``.

    Pieces must be unique by ``doc_id`` and ``piece``, with a ``length`` from 1 to ``capacity``. They
    are hashed into partitions of about ``part_size`` rows, each packed by best-fit decreasing with
    ties broken by id. A partition whose sequence count equals its lower bound is optimal and final.
    The others are paired up to repack the pieces of their underfilled sequences, for up to
    ``max_exchanges`` rounds. The result does not depend on the input partitioning.

    Each row also gets an optimality certificate: its partition (``part``) and that partition's
    sequence count (``part_sequences``) and lower bound (``part_bound``). Empty input gives empty
    output.
    """
    output_cols = "sequence_id", "offset", "part", "part_sequences", "part_bound"
    pieces = settle(pieces.drop(*output_cols))
    n_partitions = pieces.count() // part_size + 1
    partition_id = pmod(xxhash64("doc_id", "piece"), lit(n_partitions)).cast("int")
    keyed_df = pieces.select("doc_id", "piece", "length", partition_id.alias("part"))

    with workspace(pieces.sparkSession) as materialize:
        kernel = partial(_pack_partition, capacity=capacity)
        placements = map_partitions(
            keyed_df.repartitionById(n_partitions, "part"), kernel, _PLACEMENT_SCHEMA
        )
        for step in range(min((n_partitions - 1).bit_length(), max_exchanges)):
            placements = materialize(placements)
            above_bound_df = placements.where("part_sequences > part_bound")
            if above_bound_df.isEmpty():
                break
            paired_df = above_bound_df.repartitionById(
                n_partitions, col("part").bitwiseAND(~(1 << step))
            )
            repacked_df = map_partitions(
                paired_df,
                partial(_repack_partition_pair, capacity=capacity),
                _PLACEMENT_SCHEMA,
            )
            placements = placements.where("part_sequences = part_bound").unionByName(
                repacked_df
            )
        sequence_id = shiftleft(col("part").cast("long"), 32) + col("bin")
        placements = placements.withColumn("sequence_id", sequence_id).select(
            "doc_id", "piece", *output_cols
        )
        return pieces.join(settle(placements), ["doc_id", "piece"])


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    members = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "members"
    )
    grouped_df = packed_df.groupBy("sequence_id").agg(members)
    return grouped_df.select(
        "sequence_id",
        aggregate("members.ids", lit(b""), lambda acc, x: concat(acc, x)).alias("ids"),
        col("members.doc_id").alias("doc_ids"),
        col("members.offset").alias("offsets"),
    )


def _tokenize_and_split(
    tables: Iterator[pa.Table], tokenizer: Tokenizer, end_id: int, capacity: int
) -> Iterator[Columns]:
    for table in slice_tables(tables, "text", BATCH_BYTES):
        offsets, ids = tokenizer.encode_with_end(table["text"], end_id)
        n_extra_pieces, remainder = np.divmod(np.diff(offsets) - 1, capacity)
        row_index, piece_index = expand(n_extra_pieces + 1)
        end = remainder[row_index] + 1 + piece_index * capacity
        start = np.maximum(end - capacity, 0)
        yield {
            "doc_id": table["doc_id"].take(row_index),
            "piece": piece_index,
            "start": start,
            "length": end - start,
            "ids": to_binary_array(4 * sizes_to_offsets(end - start), ids),
        }


def _pack_partition(tables: Iterator[pa.Table], capacity: int) -> Iterator[Columns]:
    if tables := list(tables):
        pieces = _concat_and_sort_by_id(tables)
        bins = best_fit_decreasing(_get_piece_lengths(pieces, capacity), capacity)
        yield _build_placements(pieces, pieces["part"][0].as_py(), bins, capacity)


def _repack_partition_pair(
    tables: Iterator[pa.Table], capacity: int
) -> Iterator[Columns]:
    """Repack two partitions. The first gets the fullest bins, to co-locate free space next round."""
    if not (tables := list(tables)):
        return
    pieces = _concat_and_sort_by_id(tables)
    lengths = _get_piece_lengths(pieces, capacity)
    partition_id = pieces["part"].to_numpy().astype(np.int64)
    _, bins = np.unique(
        partition_id << 32 | pieces["bin"].to_numpy(), return_inverse=True
    )
    in_underfilled_bin = np.bincount(bins, lengths)[bins] < capacity
    repacked_bins = best_fit_decreasing(lengths[in_underfilled_bin], capacity)
    if repacked_bins.max() + 1 < len(np.unique(bins[in_underfilled_bin])):
        bins[in_underfilled_bin] = repacked_bins + bins.max() + 1

    partitions = np.unique(partition_id)
    fullest_first = np.argsort(-np.bincount(bins, lengths), kind="stable")
    bin_to_partition = np.empty(len(fullest_first), np.int64)
    piece_offsets = sizes_to_offsets(np.bincount(bins)[fullest_first])[:-1]
    bin_to_partition[fullest_first] = piece_offsets * len(partitions) // len(pieces)
    for index, partition_id in enumerate(partitions):
        if (in_partition := bin_to_partition[bins] == index).any():
            yield _build_placements(
                pieces.filter(in_partition), partition_id, bins[in_partition], capacity
            )


def _concat_and_sort_by_id(tables: list[pa.Table]) -> pa.Table:
    return pa.concat_tables(tables).sort_by(
        [("doc_id", "ascending"), ("piece", "ascending")]
    )


def _get_piece_lengths(pieces: pa.Table, capacity: int) -> np.ndarray:
    lengths = pieces["length"].fill_null(0).to_numpy()
    if lengths.min() < 1 or lengths.max() > capacity:
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")
    return lengths


def _build_placements(
    pieces: pa.Table, partition_id: int, bins: np.ndarray, capacity: int
) -> Columns:
    order = np.argsort(bins, kind="stable")
    pieces = pieces.take(order)
    lengths = pieces["length"].to_numpy()
    bin_starts, piece_counts = find_runs(run_start_mask(bins[order]))
    token_offsets = sizes_to_offsets(lengths)
    return {
        "doc_id": pieces["doc_id"],
        "piece": pieces["piece"],
        "length": lengths,
        "part": np.full(len(pieces), partition_id),
        "bin": expand(piece_counts)[0],
        "offset": token_offsets[:-1]
        - np.repeat(token_offsets[bin_starts], piece_counts),
        "part_sequences": np.full(len(pieces), len(bin_starts)),
        "part_bound": np.full(len(pieces), bin_count_lower_bound(lengths, capacity)),
    }
