"""Encode and decode batches of texts within a partition using a byte-level BPE vocabulary."""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotwise.llm.support.arrays import to_binary_array, gather, to_list_array, sizes_to_offsets, flatten_list_array
from lotwise.llm.support.kernels import slice_tables
from lotwise.llm.support.texts import Texts
from lotwise.llm.tokens.chunk_cache import CACHE_MISS, ChunkCache
from lotwise.llm.tokens.pair_index import GAP, Merges, PairIndex
from lotwise.llm.tokens.splitting import CHAR_TO_BYTE, PreTokenizer

# Bytes of text per batch of chunk lookups and id gathering, sized to fit in the CPU cache.
_PIECE_BYTES = 2**17


class Codec:
    """The vocabulary, merges and pre-tokenization rules of a ``tokenizers`` JSON file."""

    def __init__(self, content: str):
        definition = json.loads(content)
        model, decoder = definition["model"], (definition["decoder"] or {}).get("type")
        unsupported_options = "dropout", "continuing_subword_prefix", "ignore_merges"
        if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
            raise ValueError("Only plain byte-level BPE models are supported")
        if decoder not in (None, "ByteLevel"):
            raise ValueError(f"The decoder {decoder} is not supported")
        self._splitter = PreTokenizer(definition)

        vocab, word_suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        alphabet = sorted(CHAR_TO_BYTE, key=CHAR_TO_BYTE.get)
        self._inner_ids = np.array([vocab[char] for char in alphabet])
        self._final_ids = np.array([vocab[char + word_suffix] for char in alphabet])
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        merge_table = [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        self._merges = Merges(np.array(merge_table, np.int64).reshape(-1, 3))

        vocab = vocab | self._splitter.added
        token_bytes = [None] * (max(vocab.values()) + 1)
        for token, token_id in vocab.items():
            is_byte_level = decoder and CHAR_TO_BYTE.keys() >= set(token)
            token_bytes[token_id] = bytes(map(CHAR_TO_BYTE.get, token)) if is_byte_level else token.encode()
        self._spellings = pa.array([*token_bytes, None], pa.large_binary())
        self._separator = pa.scalar(b"" if decoder else b" ", pa.large_binary())
        self._cache = ChunkCache()

    def encode(self, texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts and return the per-text offsets and the concatenated token ids."""
        self._cache.make_room()
        lookups, cache_misses = [], [pa.array([], pa.large_binary())]
        for table in slice_tables([pa.table({"text": texts})], "text", _PIECE_BYTES):
            batch = Texts.of(table["text"])
            chunk_offsets = self._splitter.chunk_offsets(batch)
            entries = self._cache.find(Texts(batch.data, chunk_offsets))
            lookups.append((np.searchsorted(chunk_offsets, batch.offsets), entries))
            cache_misses.append(to_binary_array(chunk_offsets, batch.data).take(np.flatnonzero(entries == CACHE_MISS)))

        sizes, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
        for (first_chunks, entries), new_entries in zip(lookups, self._learn(cache_misses)[1:]):
            entries[entries == CACHE_MISS] = new_entries
            offsets, batch_ids = self._cache.spell(entries)
            sizes.append(np.diff(offsets[first_chunks]))
            ids.append(batch_ids)
        return sizes_to_offsets(np.concatenate(sizes)), np.concatenate(ids)

    def decode(self, id_lists: pa.Array | pa.ChunkedArray) -> list[str]:
        """Decode each list of token ids to text, skipping null and unknown ids."""
        offsets, ids = flatten_list_array(id_lists)
        unknown_id = len(self._spellings) - 1
        ids = np.minimum(ids.fill_null(unknown_id).to_numpy().astype(np.uint32), unknown_id)
        tokens = self._spellings.take(ids)
        if tokens.null_count:
            offsets = sizes_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[offsets]
            tokens = tokens.drop_null()
        joined = pc.binary_join(to_list_array(offsets, tokens), self._separator)
        return [text.decode(errors="replace") for text in joined.to_pylist()]

    def _learn(self, cache_misses: list[pa.Array]) -> list[np.ndarray]:
        """Encode and cache all distinct chunks in one batch, and return each array's entries."""
        chunks = pa.concat_arrays(cache_misses).dictionary_encode()
        encoded = self._encode_chunks(chunks.dictionary.cast(pa.large_string()))
        entries = self._cache.add(Texts.of(chunks.dictionary), *encoded)
        return np.split(entries[chunks.indices.to_numpy()], np.cumsum(list(map(len, cache_misses))))[:-1]

    def _encode_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        is_plain, words = self._splitter.plain_words(chunks)
        words = Texts.of(words)
        ends = words.offsets[1:]
        symbols = self._inner_ids[words.codes]
        symbols[ends - 1] = self._final_ids[words.codes[ends - 1]]
        fallback_symbols = [self._symbols_of(chunk) for chunk in chunks.filter(~is_plain).to_pylist()]
        symbols = np.concatenate([np.insert(symbols, ends, GAP), *fallback_symbols])
        sizes = np.append(np.diff(words.offsets) + 1, np.fromiter(map(len, fallback_symbols), np.int64))

        starts, ids = PairIndex(symbols, self._merges).merge_all()
        offsets = np.searchsorted(starts, sizes_to_offsets(sizes))
        inverse_order = np.where(is_plain, np.cumsum(is_plain), len(words) + np.cumsum(~is_plain)) - 1
        return gather(offsets, ids, inverse_order)

    def _symbols_of(self, chunk: str) -> np.ndarray:
        symbols = []
        for word in self._splitter.words_of(chunk):
            if isinstance(word, int):
                symbols += word, GAP
            else:
                symbols += *map(self._inner_ids.item, word[:-1]), self._final_ids[word[-1]], GAP
        return np.array(symbols, np.int64)
