"""SentencePiece encoding and decoding under the unigram model (Kudo, 2018).

Text is segmented into the pieces with the highest total log score, using a Viterbi search over the
matches of a double-array trie. Out-of-vocabulary characters fall back to byte pieces. Text is not
normalised, so encoding and decoding round-trip exactly.
"""

import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from tillworks.llm.arrays import (
    to_binary_array,
    iter_block_slices,
    to_byte_buffer,
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    to_struct_array,
)
from tillworks.llm.frames import apply_in_blocks, sanitize_text, with_computed_fields
from tillworks.llm.trie import DoubleArrayTrie
from tillworks.llm.words import SPACE

# SentencePiece format constants: the whitespace marker, the decoded text for unknown ids, the
# unknown-character penalty relative to the lowest piece score, piece types and the BPE model type.
SPACE_MARKER = "▁"
UNKNOWN_TEXT = " ⁇ "
FALLBACK_PENALTY = 10.0
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
BPE_MODEL = 2

INVALID_UTF8_BYTE = 0xFF


class Piece(NamedTuple):
    text: str
    score: float
    kind: int = NORMAL


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message."""
    stream = iter(message)

    def read_varint(byte: int) -> int:
        return byte if byte < 0x80 else byte & 0x7F | read_varint(next(stream)) << 7

    for byte in stream:
        field_number, wire_type = divmod(read_varint(byte), 8)
        value = {1: 8, 5: 4}.get(wire_type) or read_varint(next(stream))
        yield field_number, (
            bytes(next(stream) for _ in range(value)) if wire_type else value
        )


def read_pieces(model_file: str) -> list[Piece]:
    """Read the vocabulary from a SentencePiece ``.model`` file, ordered by id.

    BPE scores are merge ranks, not log probabilities. Since they order the pieces by frequency,
    they are converted using Zipf's law: the piece at rank r scores -log(r * H).
    """
    pieces, is_bpe = [], False
    for field_number, payload in _fields(Path(model_file).read_bytes()):
        if field_number == 1:
            fields = dict(_fields(payload))
            (score,) = struct.unpack("<f", fields.get(2, bytes(4)))
            pieces.append(Piece(fields[1].decode(), score, fields.get(3, NORMAL)))
        elif field_number == 2:
            is_bpe = dict(_fields(payload)).get(3) == BPE_MODEL
    if not is_bpe:
        return pieces
    order = np.lexsort(
        ([-piece.score for piece in pieces], [p.kind != NORMAL for p in pieces])
    )
    ranks = np.argsort(order) + 1
    scores = -np.log(ranks * (1 / ranks).sum())
    return [
        piece._replace(score=float(score))
        for piece, score in zip(pieces, scores, strict=True)
    ]


def _decode_piece(piece: Piece) -> bytes:
    if piece.kind == BYTE:
        return bytes([int(piece.text[1:-1], 16)])
    text = {UNKNOWN: UNKNOWN_TEXT, CONTROL: ""}.get(piece.kind, piece.text)
    return text.replace(SPACE_MARKER, " ").encode()


@dataclass(frozen=True)
class UnigramTokenizer:
    """Column functions to encode text and decode token ids. Create with ``UnigramTokenizer.of``."""

    trie: DoubleArrayTrie
    scores: np.ndarray
    byte_ids: np.ndarray
    joined: (
        np.ndarray
    )  # for each pair of bytes, whether a piece or a character may span it
    surfaces: pa.Array

    @classmethod
    def of(cls, pieces: Sequence[Piece]) -> "UnigramTokenizer":
        """Build a tokenizer from a vocabulary, which must include all 256 byte pieces.

        The trie stores whitespace markers as spaces. A literal marker in the input therefore
        matches no piece, falls back to its bytes and is not decoded as a space.
        """
        surfaces = [_decode_piece(piece) for piece in pieces]
        kinds = np.array([piece.kind for piece in pieces])
        scores = np.array([piece.score for piece in pieces], float)
        byte_ids = np.array(
            sorted(np.flatnonzero(kinds == BYTE), key=surfaces.__getitem__)
        )
        if len(byte_ids) != 256:
            raise ValueError(
                "byte fallback needs a vocabulary with all 256 byte pieces"
            )
        text_ids = np.flatnonzero((kinds == NORMAL) | (kinds == USER_DEFINED))
        # Apply the fallback penalty once per character, on its leading byte.
        scores[byte_ids] = scores[text_ids].min(initial=0) - FALLBACK_PENALTY
        scores[byte_ids[0x80:0xC0]] = 0
        surface_to_id = {surfaces[piece_id]: piece_id for piece_id in text_ids}
        can_span = np.zeros((256, 256), bool)
        can_span[:, 0x80:0xC0] = True
        for pair in {pair for surface in surface_to_id for pair in pairwise(surface)}:
            can_span[pair] = True
        trie = DoubleArrayTrie.of(surface_to_id)
        return cls(
            trie,
            scores,
            byte_ids.astype(np.int32),
            can_span.ravel(),
            pa.array(surfaces),
        )

    def encode(self, text_col: str) -> Column:
        """Encode text as token ids, adding a leading marker. Null or empty text yields no ids."""
        return apply_in_blocks(self.encode_block, "array<int>", sanitize_text(text_col))

    def decode(self, ids_col: str) -> Column:
        """Decode token ids to text, removing the leading marker. Null decodes to an empty string.

        Control ids are dropped, null or out-of-vocabulary ids become ``UNKNOWN_TEXT``, and byte
        pieces that form invalid UTF-8 become U+FFFD.
        """
        return make_valid_utf8(
            apply_in_blocks(self.decode_block, "binary", col(ids_col)).cast("string")
        )

    def encode_verified(self, docs_df: DataFrame) -> DataFrame:
        """Add ``token_ids`` and a ``round_trip`` flag for whether they decode back to ``text``.

        Rows are encoded independently without a shuffle, so duplicate rows and null ids are kept.
        Existing result columns are overwritten, and empty input gives empty output.
        """

        def encode_and_verify(texts: pa.Array) -> pa.Array:
            ids = self.encode_block(texts)
            return to_struct_array(
                token_ids=ids, round_trip=pc.equal(self.decode_block(ids), texts)
            )

        schema = "token_ids array<int>, round_trip boolean"
        return with_computed_fields(
            docs_df, encode_and_verify, schema, sanitize_text("text")
        )

    def encode_block(self, texts: pa.Array) -> pa.Array:
        """Split texts at boundaries no piece can span, then encode each distinct segment once."""
        data, offsets = to_byte_buffer(texts)
        has_text = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][has_text], SPACE)
        offsets = offsets + counts_to_offsets(has_text)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joined[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = to_binary_array(data, boundaries).dictionary_encode()
        unique_segments = segments.dictionary
        paths = [
            self._best_paths(unique_segments[block])
            for block in iter_block_slices(unique_segments)
        ]
        paths = (
            pa.chunked_array(paths, pa.list_(pa.int32()))
            .combine_chunks()
            .take(segments.indices)
        )
        return to_list_array(
            paths.values, paths.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        )

    def _lattice(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and id of every matching piece and fallback byte."""
        char_starts = np.flatnonzero((data & 0xC0) != 0x80).astype(np.int32)
        has_piece, edges = data == INVALID_UTF8_BYTE, []
        char_widths = np.zeros(len(data), np.int32)
        char_widths[char_starts] = np.diff(char_starts, append=len(data))
        for starts, length, ids in self.trie.prefixes(data, char_starts):
            edges.append((starts, starts + length, ids))
            has_piece[starts[char_widths[starts] == length]] = True
        unknown_starts = char_starts[~has_piece[char_starts]]
        starts = concat_ranges(unknown_starts, char_widths[unknown_starts]).astype(
            np.int32
        )
        edges.append((starts, starts + 1, self.byte_ids[data[starts]]))
        return tuple(map(np.concatenate, zip(*edges, strict=True)))

    def _best_paths(self, segments: pa.Array) -> pa.Array:
        """Run Viterbi on all segments at once; pass n extends the paths ending at byte offset n."""
        data, offsets = to_byte_buffer(segments)
        data = np.insert(data, offsets[1:], INVALID_UTF8_BYTE)
        offsets = offsets + np.arange(len(offsets))
        lengths = np.diff(offsets)
        depths = concat_ranges(0, lengths).astype(np.min_scalar_type(lengths.max()))
        starts, ends, ids = self._lattice(data)
        edge_depths = depths[starts]
        depth_order = np.argsort(edge_depths, kind="stable")

        best_scores = np.where(depths == 0, 0.0, -np.inf)
        backpointers = np.zeros(len(data), np.int64)
        for low, high in pairwise(counts_to_offsets(np.bincount(edge_depths)).tolist()):
            edges = depth_order[low:high]
            edge_ends = ends[edges]
            path_scores = best_scores[starts[edges]] + self.scores[ids[edges]]
            improved = np.flatnonzero(path_scores > best_scores[edge_ends])
            improved_ends = edge_ends[improved]
            best_scores[improved_ends], backpointers[improved_ends] = (
                path_scores[improved],
                edges[improved],
            )

        token_ids = np.full(len(data), -1, np.int32)
        positions = offsets[1:] - 1
        while len(positions):
            edges = backpointers[positions]
            positions = starts[edges]
            token_ids[positions] = ids[edges]
            positions = positions[depths[positions] > 0]
        token_starts = np.flatnonzero(token_ids >= 0)
        return to_list_array(
            token_ids[token_starts], np.searchsorted(token_starts, offsets)
        )

    def decode_block(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to UTF-8 bytes."""
        surfaces = pa.concat_arrays([self.surfaces, pa.array([UNKNOWN_TEXT.encode()])])
        clipped_ids = np.minimum(
            ids.flatten().fill_null(-1).to_numpy().astype(np.uint64), len(self.surfaces)
        )
        data, offsets = to_byte_buffer(surfaces.take(clipped_ids))
        offsets = offsets[
            counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        text_starts = offsets[:-1][np.diff(offsets) > 0]
        markers = text_starts[data[text_starts] == SPACE]
        return to_binary_array(
            np.delete(data, markers), offsets - np.searchsorted(markers, offsets)
        )
