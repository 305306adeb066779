"""Compressed, random-access storage for the token ids of a corpus, in document order.

A store is a directory with two Parquet tables. ``shards`` has one row per contiguous range of whole
documents: their ``doc_ids``, their token ``offsets``, and a Re-Pair grammar of the token ids stored
as ``first_rule``, ``rules``, expansion ``lengths`` and ``symbols``. The last three are byte-plane
encoded: a header byte with the integer width, then the least significant byte of every value, then
the next byte, and so on. ``part_offset`` is the shard's token offset within its ``part``, which is
one file. ``parts`` holds the global start and end offsets of each file. It is written last, so its
presence marks the store as complete.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lotwise.llm.support.arrays import to_binary_array, run_start_mask, find_runs
from lotwise.llm.support.kernels import Columns, map_partitions, slice_tables
from lotwise.llm.support.tables import select_texts_with_id, deduplicate_by_key
from lotwise.llm.tokens.bpe import BATCH_BYTES, Tokenizer
from lotwise.llm.tokens.grammar import Grammar
from lotwise.runtime.literals import create_literal_df

_SHARD_SCHEMA = (
    "part int, part_offset long, n_tokens long, first_doc_id long, last_doc_id long,"
    " doc_ids array<long>, offsets array<long>,"
    " first_rule long, rules binary, lengths binary, symbols binary"
)
_PARTITION_SCHEMA = "part int, part_start long, part_end long"
# Rows are large, so row groups are kept small enough for a reader to skip most of them.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class TokenStore:
    """Parquet token store. Reads return ``ids`` as a binary column of little-endian uint32."""

    spark: SparkSession
    path: str

    def write(
        self,
        documents: DataFrame,
        tokenizer: Tokenizer,
        end_id: int,
        shard_tokens: int = 2**18,
    ) -> "TokenStore":
        """Tokenize each full text, append ``end_id``, and write in ascending ``doc_id`` order.

        A null or empty text produces only ``end_id``. A text longer than ``shard_tokens`` produces
        an oversized shard, and task memory grows in proportion. Only ``doc_id`` and ``text`` are
        read. Rows with a null id are dropped, and the rest are deduplicated by id, keeping the
        maximum text. Empty input produces an empty store. An existing store is never overwritten.
        """
        deduplicated = deduplicate_by_key(
            select_texts_with_id(documents).repartitionByRange("doc_id")
        )
        kernel = partial(
            _compress_shards,
            tokenizer=tokenizer,
            end_id=end_id,
            shard_tokens=shard_tokens,
        )
        shards = map_partitions(
            deduplicated.sortWithinPartitions("doc_id"), kernel, _SHARD_SCHEMA
        )
        shards.write.options(**_WRITE_OPTIONS).parquet(f"{self.path}/shards")

        # Collects only one row per task that wrote a file.
        part_sizes = sorted(
            self._stored_shards().groupBy("part").sum("n_tokens").collect()
        )
        end_offsets = accumulate(size for _, size in part_sizes)
        parts = [
            (part, end - size, end)
            for (part, size), end in zip(part_sizes, end_offsets)
        ]
        part_index = create_literal_df(self.spark, parts, _PARTITION_SCHEMA)
        part_index.coalesce(1).write.parquet(f"{self.path}/parts")
        return self

    def documents(
        self, first_id: int = -(2**63), last_id: int = 2**63 - 1
    ) -> DataFrame:
        """Read ``doc_id``, global ``start``, ``n_tokens`` and ``ids`` for an inclusive id range."""
        overlaps = (col("last_doc_id") >= first_id) & (col("first_doc_id") <= last_id)
        kernel = partial(_read_documents, first_id=first_id, last_id=last_id)
        schema = "doc_id long, start long, n_tokens long, ids binary"
        return map_partitions(self._shards().where(overlaps), kernel, schema)

    def tokens(self, start: int, end: int) -> DataFrame:
        """Read the token range ``[start, end)``, as one row of ``start`` and ``ids`` per shard."""
        overlaps = (col("start") + col("n_tokens") > start) & (col("start") < end)
        parts = self._parts().where(
            (col("part_end") > start) & (col("part_start") < end)
        )
        part_filter = col("part").between(
            *parts.agg(F.min("part"), F.max("part")).first()
        )
        shards = self._shards().where(part_filter & overlaps & lit(start < end))
        kernel = partial(_read_tokens, start=start, end=end)
        return map_partitions(shards, kernel, "start long, ids binary")

    def _stored_shards(self) -> DataFrame:
        return self.spark.read.schema(_SHARD_SCHEMA).parquet(f"{self.path}/shards")

    def _parts(self) -> DataFrame:
        return self.spark.read.schema(_PARTITION_SCHEMA).parquet(f"{self.path}/parts")

    def _shards(self) -> DataFrame:
        shards = self._stored_shards().join(self._parts(), "part")
        return shards.withColumn("start", col("part_start") + col("part_offset"))


def _compress_shards(
    tables: Iterator[pa.Table], tokenizer: Tokenizer, end_id: int, shard_tokens: int
) -> Iterator[Columns]:
    tokens_written = 0
    for table in slice_tables(tables, "text", BATCH_BYTES):
        offsets, ids = tokenizer.encode_with_end(table["text"], end_id)
        for start_row, n_docs in zip(
            *find_runs(run_start_mask(offsets[:-1] // shard_tokens))
        ):
            doc_ids = table["doc_id"].slice(start_row, n_docs).to_numpy()
            doc_offsets = offsets[start_row : start_row + n_docs + 1]
            grammar = Grammar.of(ids[doc_offsets[0] : doc_offsets[-1]])
            shard = {
                "part": TaskContext.get().partitionId(),
                "part_offset": tokens_written + doc_offsets[0],
                "n_tokens": doc_offsets[-1] - doc_offsets[0],
                "first_doc_id": doc_ids[0],
                "last_doc_id": doc_ids[-1],
                "doc_ids": doc_ids,
                "offsets": doc_offsets - doc_offsets[0],
                "first_rule": grammar.first_rule,
                "rules": _encode_byte_planes(grammar.rules),
                "lengths": _encode_byte_planes(grammar.lengths),
                "symbols": _encode_byte_planes(grammar.symbols),
            }
            yield {name: [value] for name, value in shard.items()}
        tokens_written += len(ids)


def _deserialize_grammars(tables: Iterator[pa.Table]) -> Iterator[tuple[dict, Grammar]]:
    for table in slice_tables(tables, "symbols"):
        for shard in table.to_pylist():
            rules, *rest = (
                _decode_byte_planes(shard[name])
                for name in ("rules", "lengths", "symbols")
            )
            yield shard, Grammar(shard["first_rule"], rules.reshape(-1, 2), *rest)


def _read_documents(
    tables: Iterator[pa.Table], first_id: int, last_id: int
) -> Iterator[Columns]:
    for shard, grammar in _deserialize_grammars(tables):
        doc_ids = np.array(shard["doc_ids"])
        start_idx = doc_ids.searchsorted(first_id)
        end_idx = doc_ids.searchsorted(last_id, "right")
        if start_idx < end_idx:
            offsets = np.array(shard["offsets"][start_idx : end_idx + 1])
            ids = grammar.expand(offsets[0], offsets[-1])
            yield {
                "doc_id": doc_ids[start_idx:end_idx],
                "start": shard["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(4 * (offsets - offsets[0]), ids),
            }


def _read_tokens(tables: Iterator[pa.Table], start: int, end: int) -> Iterator[Columns]:
    for shard, grammar in _deserialize_grammars(tables):
        start_idx = max(start - shard["start"], 0)
        end_idx = min(end - shard["start"], shard["n_tokens"])
        yield {
            "start": [shard["start"] + start_idx],
            "ids": [grammar.expand(start_idx, end_idx).tobytes()],
        }


def _encode_byte_planes(values: np.ndarray) -> bytes:
    width = max(-(-int(values.max(initial=0)).bit_length() // 8), 1)
    value_bytes = values.astype("<u8").reshape(-1, 1).view(np.uint8)
    return bytes([width]) + value_bytes[:, :width].T.tobytes()


def _decode_byte_planes(encoded: bytes) -> np.ndarray:
    planes = np.frombuffer(encoded, np.uint8)[1:].reshape(encoded[0], -1)
    return sum(
        plane.astype(np.int64) << 8 * byte_idx for byte_idx, plane in enumerate(planes)
    )
