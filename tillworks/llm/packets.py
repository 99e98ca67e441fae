"""Pack billions of small numeric records into a few large rows for efficient shuffling.

Spark's per-row overhead far exceeds the cost of a small numeric record. Each task therefore
partitions its records into one binary ``packet`` per ``shard``, and Spark groups the packets.
"""

import numpy as np
import pyarrow as pa

from tillworks.llm.arrays import to_binary_array, to_byte_buffer, run_start_mask

PACKET_SCHEMA = "shard int, packet binary"


def argsort_by_shard(shards: np.ndarray) -> np.ndarray:
    """Return stable sort indices by shard, downcasting so that NumPy can use radix sort."""
    return np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )


def pack(
    shards: np.ndarray,
    record_dtype: np.dtype,
    *columns: np.ndarray,
    per_row: int | None = None
) -> pa.RecordBatch:
    """Serialize columns into one row per shard, or into rows of up to ``per_row`` records."""
    order = argsort_by_shard(shards)
    records = np.empty(len(order), record_dtype)
    shards = shards[order].astype(np.int32)
    for name, column in zip(record_dtype.names, columns, strict=True):
        records[name] = column.take(order, axis=0)
    starts = np.flatnonzero(run_start_mask(shards))
    if per_row:
        starts = np.union1d(starts, np.arange(0, len(order), per_row))
    packets = to_binary_array(
        records.view(np.uint8), np.append(starts, len(order)) * record_dtype.itemsize
    )
    return pa.record_batch([shards[starts], packets], ["shard", "packet"])


def unpack(
    rows: pa.RecordBatch | pa.Table, record_dtype: np.dtype, packet_col: str = "packet"
) -> list[np.ndarray]:
    """Deserialize all packets into one array per record field."""
    buffers = [to_byte_buffer(chunk)[0] for chunk in pa.table(rows)[packet_col].chunks]
    records = np.concatenate([np.zeros(0, np.uint8), *buffers]).view(record_dtype)
    return [records[name].copy() for name in record_dtype.names]
