"""BPE encoding and decoding of documents, with token ids matching the ``tokenizers`` library."""

import os
from dataclasses import dataclass
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lotwise.llm.support.arrays import to_list_array
from lotwise.llm.support.kernels import Columns, add_columns, slice_tables
from lotwise.llm.support.tables import text_column
from lotwise.llm.tokens.codec import Codec
from lotwise.runtime import files
from lotwise.runtime.limits import max_broadcast_bytes

# Bytes of text per pair index. Larger batches deduplicate more words but use more memory.
BATCH_BYTES = 12 * 2**20

_codec = lru_cache(2)(Codec)


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE tokenizer definition broadcast to all executors."""

    content: Broadcast

    @classmethod
    def load(
        cls, spark: SparkSession, filename: str, folder: str | None = None
    ) -> "Tokenizer":
        """Load a ``tokenizers`` JSON file from a local folder or a Hadoop URI.

        ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable. Supports byte-level models
        that keep a word's leading space, and those that add an end-of-word suffix to lowercase words.
        """
        path = f"{folder or os.environ['TOKENIZER_DIR']}/{filename}"
        content = (
            files.read_text(spark, path)
            if ":/" in path
            else Path(path).read_text("utf-8")
        )
        if len(content) > max(max_broadcast_bytes(spark), BATCH_BYTES):
            raise ValueError(f"{path} is too large to be copied to every executor")
        _codec(
            content
        )  # Reject an unsupported file on the driver rather than in a task.
        return cls(spark.sparkContext.broadcast(content))

    @property
    def codec(self) -> Codec:
        return _codec(self.content.value)

    def encode_with_end(
        self, texts: pa.ChunkedArray, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts, appending ``end_id`` to each. Return offsets and little-endian uint32 ids."""
        offsets, ids = self.codec.encode(texts)
        return offsets + np.arange(len(offsets)), np.insert(
            ids.astype("<u4"), offsets[1:], end_id
        )


def encode(
    documents: DataFrame, tokenizer: Tokenizer, decoded: bool = False
) -> DataFrame:
    """Tokenize ``text`` into ``ids`` without truncation, optionally adding the ``decoded`` text.

    No special tokens are added, but any that appear in the text map to their ids. Null text is
    treated as empty. Existing output columns are replaced. Rows are processed independently, so
    duplicates are preserved and empty input gives empty output. No shuffle is required. Task memory
    is proportional to the longest text.
    """
    schema = "ids array<int>" + ", decoded string" * decoded
    kernel = partial(_encode_batch, tokenizer=tokenizer, decoded=decoded)
    return add_columns(documents, kernel, schema, BATCH_BYTES, text=text_column())


def decode(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``ids`` to text, adding or replacing the ``decoded`` column.

    Null and unknown ids are skipped, and a null array decodes to an empty string. Invalid UTF-8 is
    replaced with U+FFFD. If the tokenizer has no decoder, tokens are joined with spaces.
    """
    kernel = partial(_decode_batch, tokenizer=tokenizer)
    return add_columns(
        documents, kernel, "decoded string", ids=col("ids").cast("array<int>")
    )


def _encode_batch(table: pa.Table, tokenizer: Tokenizer, decoded: bool) -> Columns:
    encoded = pa.table({"ids": to_list_array(*tokenizer.codec.encode(table["text"]))})
    if not decoded:
        return encoded
    texts = [
        _decode_batch(batch, tokenizer)["decoded"]
        for batch in slice_tables([encoded], "ids")
    ]
    return encoded.append_column("decoded", pa.chunked_array(texts))


def _decode_batch(table: pa.Table, tokenizer: Tokenizer) -> Columns:
    return {"decoded": pa.array(tokenizer.codec.decode(table["ids"]), pa.string())}
