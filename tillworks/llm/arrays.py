"""Numpy helpers for the work inside a task, which takes many short sequences at a time."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A task works through its rows in blocks, so its memory follows this size or the longest text.
BLOCK_BYTES = 1 << 20
ROW_OVERHEAD_BYTES = 256
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the finalizer of SplitMix64."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, followed by the end of the last."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def owners(counts: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``range(start, start + count)`` for every pair, one after the other."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each position differs from the one before it in any of the columns."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings or binaries in a row, and their offsets. Null is empty."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``bytes_of``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """The values cut into one list per row."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """One struct per position of the fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_block_slices(*columns: pa.Array) -> Iterator[slice]:
    """Cut rows of texts or lists into blocks. A row larger than a block is one by itself."""
    sizes = np.full(len(columns[0]), ROW_OVERHEAD_BYTES)
    for column in columns:
        measure = (
            pc.list_value_length
            if pa.types.is_nested(column.type)
            else pc.binary_length
        )
        sizes += measure(column).fill_null(0).to_numpy()
    before, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        fitting = int(np.searchsorted(before, before[start] + BLOCK_BYTES, "right")) - 1
        end = max(fitting, start + 1)
        yield slice(start, end)
        start = end


def iter_text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of a task, in blocks by the size of their ``text``."""
    for batch in batches:
        for block in iter_block_slices(batch["text"]):
            yield batch[block]
