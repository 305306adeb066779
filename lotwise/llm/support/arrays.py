"""NumPy helpers for grouped data and ragged arrays."""

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous group, followed by the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    offsets[1:] = sizes
    return offsets.cumsum(out=offsets)


def expand(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and position within its group."""
    group_idx = np.repeat(np.arange(len(sizes)), sizes)
    return group_idx, np.arange(len(group_idx)) - sizes_to_offsets(sizes)[group_idx]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def find_runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a mask of run starts."""
    starts = np.flatnonzero(is_run_start)
    return starts, np.concatenate([starts[1:], [len(is_run_start)]]) - starts


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Compute a stable argsort of non-negative integers, several times faster than NumPy's."""
    return sort_pairs(keys, np.arange(len(keys)))[1]


def sort_pairs(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative integer pairs in ascending order, bit-packing them into int64 if they fit."""
    value_bits = int(values.max(initial=0)).bit_length()
    if int(keys.max(initial=0)).bit_length() + value_bits > 63:
        order = np.lexsort((values, keys))
        return keys[order], values[order]
    packed = keys.astype(np.int64, copy=False) << value_bits
    packed |= values
    packed.sort()
    return packed >> value_bits, packed & ((1 << value_bits) - 1)


def gather(
    offsets: np.ndarray, values: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the selected ``groups`` and return their new offsets and values."""
    starts = offsets.take(groups)
    return gather_ranges(values, starts, offsets[1:].take(groups) - starts)


def gather_ranges(
    values: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    output_offsets = sizes_to_offsets(sizes)
    source_idx = np.repeat(starts - output_offsets[:-1], sizes)
    source_idx += np.arange(len(source_idx))
    return output_offsets, values.take(source_idx)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, pa.Array]:
    """Return the offsets and flattened values of a list column, treating null lists as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return (
        sizes_to_offsets(column.value_lengths().fill_null(0).to_numpy()),
        column.flatten(),
    )


def to_binary_array(
    offsets: np.ndarray, data: bytes | np.ndarray
) -> pa.LargeBinaryArray:
    """Wrap consecutive byte ranges of ``data`` in a binary array without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
