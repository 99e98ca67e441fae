"""Compact serialization of text positions, each a symbol and its preceding context words.

A word is shuffled once for every position whose context includes it. To reduce shuffle size,
frequent words are dictionary-encoded as 2-byte codes, and only the rest are sent as 8-byte hashes.
Unpacking restores every hash.
"""

import numpy as np
import pyarrow as pa

from tillworks.llm.arrays import to_binary_array, to_byte_buffer
from tillworks.llm.branches import NO_WORD
from tillworks.llm.packets import PACKET_SCHEMA, pack, argsort_by_shard, unpack

POSITIONS_SCHEMA = f"{PACKET_SCHEMA}, uncoded binary"
UNCODED, ABSENT = 0, 1
MAX_CODEBOOK_WORDS = (1 << 16) - 2
SLOT_BITS = 20
HASH_DTYPE = np.dtype([("word", "<i8")])


class Codebook:
    """Dictionary encoding for up to ``MAX_CODEBOOK_WORDS`` words, given in ascending frequency."""

    def __init__(self, words: np.ndarray):
        self.words = np.append([NO_WORD, NO_WORD], words)
        # When words collide in a slot, only one of them gets a code.
        self.slots = np.full(1 << SLOT_BITS, UNCODED, np.uint16)
        self.slots[words >> (64 - SLOT_BITS)] = np.arange(ABSENT + 1, len(self.words))

    def codes_of(self, words: np.ndarray) -> np.ndarray:
        codes = self.slots[words >> (64 - SLOT_BITS)]
        return codes * (self.words.take(codes) == words)

    def shortened(self, words: np.ndarray) -> np.ndarray:
        """Replace word hashes with their codes where available, as codes compress better."""
        codes = self.codes_of(words)
        return np.where(codes == UNCODED, words, codes)


def position_dtype(num_nodes: int, max_depth: int, *id_fields: str) -> np.dtype:
    """Return the record dtype: symbol and context codes, a hot node index, and any id fields."""
    codes_field = ("codes", "<u2", (max(max_depth, 1) + 1,))
    node_field = ("node", np.min_scalar_type(num_nodes))
    return np.dtype([codes_field, node_field, *((name, "<i8") for name in id_fields)])


def pack_positions(
    shards: np.ndarray,
    record_dtype: np.dtype,
    codebook: Codebook,
    symbols: np.ndarray,
    spans: list[np.ndarray],
    *columns: np.ndarray,
    per_row: int | None = None,
) -> pa.RecordBatch:
    """Serialize positions into ``POSITIONS_SCHEMA`` rows.

    ``spans`` holds each position's index and the numbers of context words to skip and to include.
    """
    order = argsort_by_shard(shards)
    width = record_dtype["codes"].shape[0]
    positions, skip_counts, context_lengths = (column[order] for column in spans)
    symbol_indices = np.empty((len(order), width), np.int64)
    symbol_indices[:, 0], context_ends = positions, positions - skip_counts
    for level in range(1, width):
        symbol_indices[:, level] = np.where(
            level <= context_lengths, context_ends - level, len(symbols)
        )
    codes = np.append(codebook.codes_of(symbols), np.uint16(ABSENT)).take(
        symbol_indices
    )
    batch = pack(
        shards[order],
        record_dtype,
        codes,
        *(values[order] for values in columns),
        per_row=per_row,
    )
    uncoded_indices = np.flatnonzero(codes == UNCODED)
    offsets = np.searchsorted(
        uncoded_indices,
        to_byte_buffer(batch["packet"])[1] // record_dtype.itemsize * width,
    )
    hashes = symbols[symbol_indices.take(uncoded_indices)].view(np.uint8)
    return batch.append_column(
        "uncoded", to_binary_array(hashes, offsets * HASH_DTYPE.itemsize)
    )


def unpack_positions(
    rows: pa.Table, record_dtype: np.dtype, codebook: Codebook
) -> list[np.ndarray]:
    """Return the hot nodes, context words (one row each, nearest first), symbols, and any ids."""
    codes, nodes, *ids = unpack(rows, record_dtype)
    words = codebook.words[codes]
    words.put(np.flatnonzero(codes == UNCODED), unpack(rows, HASH_DTYPE, "uncoded")[0])
    return [nodes.astype(np.int64), words[:, 1:], words[:, 0].copy(), *ids]
