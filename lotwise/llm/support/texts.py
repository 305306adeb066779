"""Word splitting and hashing for batches of texts stored in a contiguous byte buffer."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from lotwise.llm.support.arrays import to_binary_array, expand, sizes_to_offsets

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_PADDING = bytes(16)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def is_white_space(codes: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (codes == 0x20) | (codes - np.uint8(0x09) <= 4)


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts followed by zero padding. Text ``i`` starts at ``offsets[i]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build a batch from a string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(_PADDING, np.zeros(1, np.int64))
        column = column.fill_null(b"") if column.null_count else column
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data_view = memoryview(data or b"")[offsets[0] : offsets[-1]]
        return cls(b"".join([data_view, _PADDING]), offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def codes(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8, self.offsets[-1])

    @property
    def octets(self) -> np.ndarray:
        """A view of the little-endian uint64 that starts at each byte offset."""
        return np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

    def octets_at(self, starts: np.ndarray) -> np.ndarray:
        """Return ``octets[starts]`` using two aligned reads, faster than one unaligned read."""
        aligned = np.frombuffer(self.data, "<u8", len(self.data) // 8)
        index = starts >> 3
        shift = ((starts & 7) << 3).view(np.uint64)
        return aligned.take(index) >> shift | aligned[1:].take(index) << 64 - shift

    def lower(self) -> "Texts":
        """Return a copy with only the ASCII letters A-Z lowercased."""
        return Texts(self.data.lower(), self.offsets)

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        data = self.data
        return [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.LargeBinaryArray:
        """Return the texts with the given byte ranges removed. Ranges must be sorted and disjoint."""
        segments = self.cut(np.append(0, ends), np.append(starts, self.offsets[-1]))
        removed_before = sizes_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return to_binary_array(self.offsets - removed_before, b"".join(segments))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a position-independent 64-bit content hash of each byte range."""
        lengths = ends - starts
        hashes = mix64(
            self.read(starts, lengths) + lengths.astype(np.uint64) * GOLDEN_RATIO_64
        )
        long_ranges = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_ranges] - 1) // 8
        range_index, block_index = expand(n_extra_blocks)
        range_index = long_ranges[range_index]
        pos = starts[range_index] + 8 * (block_index + 1)
        block_hashes = mix64(
            self.read(pos, ends[range_index] - pos)
            - block_index.astype(np.uint64) * GOLDEN_RATIO_64
        )
        hashes[long_ranges] += np.add.reduceat(
            block_hashes, sizes_to_offsets(n_extra_blocks)[:-1]
        )
        return hashes

    def read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to the first eight bytes of each range as a little-endian uint64."""
        return self.octets_at(starts) & _LOW_BYTE_MASKS.take(lengths, mode="clip")


@dataclass(frozen=True)
class Words:
    """Byte ranges of the words in a batch. ``offsets[i]`` indexes the first word of text ``i``."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, word_mask: np.ndarray | None = None) -> "Words":
        """Split texts into maximal runs of ``word_mask`` bytes (default: all but ASCII whitespace)."""
        if word_mask is None:
            word_mask = ~is_white_space(texts.codes)
        continues_word = np.zeros(len(word_mask) + 1, bool)
        continues_word[1:-1] = word_mask[:-1] & word_mask[1:]
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        return cls(texts, starts, ends, np.searchsorted(starts, texts.offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.texts.hashes(self.starts, self.ends)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, word offset in that text and hash of each ``size``-word shingle."""
        text_index, start = expand(np.maximum(self.counts - size + 1, 0))
        n_windows = max(len(self.hashes) - size + 1, 0)
        rolling_hashes = self.hashes[:n_windows].copy()
        for shift in range(1, size):
            rolling_hashes *= GOLDEN_RATIO_64
            rolling_hashes += self.hashes[shift : shift + n_windows]
        return (
            text_index,
            start,
            mix64(rolling_hashes[self.offsets[text_index] + start]),
        )

    def cut(
        self, text_index: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> list[bytes]:
        """Return the raw bytes of words ``start`` to ``end`` (exclusive) for each ``text_index``."""
        first_word = self.offsets[text_index]
        return self.texts.cut(
            self.starts[first_word + start], self.ends[first_word + end - 1]
        )
