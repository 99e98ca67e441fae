"""Document fingerprints based on closed syncmers (Edgar, "Syncmers are more sensitive...", 2021).

A k-mer of code points is an anchor if its smallest s-mer is its first or last. Selection depends
only on the k-mer, so a passage has the same anchors regardless of its position or surrounding
edits. Anchors are at most k - s apart, so they cover the whole text, and texts that share
2k - s - 1 consecutive code points share an anchor.
"""

import base64
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillworks.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    to_list_array,
    mix,
    counts_to_offsets,
    run_start_mask,
    to_struct_array,
)
from tillworks.llm.frames import apply_in_blocks, sanitize_text

# Each anchor is stored as a one-byte delta from the previous position and a five-byte hash, which
# encodes to eight base64 characters.
ANCHOR_BYTES = 6
MATCH_SCHEMA = (
    "likeness double, shared array<struct<start: int, other_start: int, length: int>>"
)


@dataclass(frozen=True)
class SyncmerSettings:
    """The k-mer and s-mer lengths. Anchor density is about 2 / (k - s + 1)."""

    k: int = 32
    s: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k <= self.s + 255:
            raise ValueError("s must be positive, and k from 1 to 255 greater")

    def fingerprint(self, text_col: str) -> Column:
        """Return a string column that encodes each text's anchors and their positions.

        The first and last k-mers are always included so that both ends of the text are covered. A
        text shorter than k is a single anchor. Null or empty text has an empty fingerprint.
        """
        return apply_in_blocks(self._fingerprints, "string", sanitize_text(text_col))

    def match(self, fingerprint_col: str, other_col: str) -> Column:
        """Compare two fingerprint columns and return a struct of ``likeness`` and ``shared``.

        ``likeness`` is the multiset Jaccard similarity of the anchors: 1 for identical texts, even
        empty ones. ``shared`` lists the spans where anchors align at a constant offset, in 0-based
        code points; a text shorter than k counts as length k. Null is an empty fingerprint.
        """
        return apply_in_blocks(
            self._matches, MATCH_SCHEMA, col(fingerprint_col), col(other_col)
        )

    def inner_hashes(self, code_points: np.ndarray) -> np.ndarray:
        """Return the 32-bit hash of the s-mer at each position. It also defines the s-mer order."""
        count = len(code_points) - self.s + 1
        hashes = np.zeros(count, np.uint32)
        for offset in range(self.s):
            hashes += code_points[offset : offset + count]
            hashes *= np.uint32(GOLDEN_RATIO_64 >> 32)
        return hashes

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        # Pad short texts to one k-mer with a lone surrogate, which cannot occur in valid text.
        padded = [text and text.ljust(self.k, "\ud800") for text in texts.to_pylist()]
        offsets = counts_to_offsets(np.array([len(text) for text in padded]))
        encoded = "".join([*padded, " " * self.k]).encode("utf-32-le", "surrogatepass")
        smer_hashes = self.inner_hashes(np.frombuffer(encoded, np.uint32))

        max_offset = self.k - self.s
        minima = _sliding_minimum(smer_hashes, max_offset + 1)
        is_anchor = (minima == smer_hashes[:-max_offset]) | (
            minima == smer_hashes[max_offset:]
        )
        has_text = np.diff(offsets) > 0
        is_anchor[offsets[:-1][has_text]] = is_anchor[
            offsets[1:][has_text] - self.k
        ] = True
        is_anchor[offsets[1:][has_text, None] - np.arange(1, self.k)] = False
        positions = np.flatnonzero(is_anchor[: offsets[-1]])

        hashes = np.zeros(len(positions), np.uint64)
        for smer_offset in (*range(0, max_offset, self.s), max_offset):
            hashes = mix(hashes + smer_hashes[positions + smer_offset])
        anchor_offsets = np.searchsorted(positions, offsets)
        deltas = np.diff(positions, prepend=0)
        deltas[anchor_offsets[:-1][has_text]] = 0
        packed = (hashes << 8 | deltas.astype(np.uint64)).astype("<u8")
        encoded = base64.b64encode(
            packed.view("V8").astype(f"V{ANCHOR_BYTES}").tobytes()
        )
        return to_binary_array(encoded, anchor_offsets * (ANCHOR_BYTES * 4 // 3)).cast(
            pa.string()
        )

    def _matches(
        self, fingerprints: pa.Array, other_fingerprints: pa.Array
    ) -> pa.Array:
        pairs = zip(
            fingerprints.to_pylist(), other_fingerprints.to_pylist(), strict=True
        )
        similarities, shared_spans = zip(
            *[self._align(*pair) for pair in pairs], strict=True
        )
        start, other_start, length = np.concatenate(shared_spans, axis=1).astype(
            np.int32
        )
        spans = to_struct_array(start=start, other_start=other_start, length=length)
        offsets = counts_to_offsets(
            np.array([pair_spans.shape[1] for pair_spans in shared_spans])
        )
        return to_struct_array(
            likeness=np.array(similarities), shared=to_list_array(spans, offsets)
        )

    def _align(
        self, fingerprint: str | None, other: str | None
    ) -> tuple[float, np.ndarray]:
        """Pair each anchor's n-th occurrence in both texts; return the similarity and shared spans."""
        (hashes, positions), (other_hashes, other_positions) = _sort_by_hash(
            fingerprint
        ), _sort_by_hash(other)
        occurrence = np.arange(len(hashes)) - hashes.searchsorted(hashes)
        match_indices = other_hashes.searchsorted(hashes) + occurrence
        is_matched = match_indices < other_hashes.searchsorted(hashes, "right")
        starts = positions[is_matched]
        union_size = len(hashes) + len(other_hashes) - len(starts)

        shifts = other_positions[match_indices[is_matched]] - starts
        order = np.lexsort((starts, shifts))
        starts, shifts = starts[order], shifts[order]
        is_span_start = run_start_mask(shifts)
        is_span_start[1:] |= starts[1:] - starts[:-1] > self.k
        first = starts[is_span_start]
        last = starts[np.roll(is_span_start, -1)]
        spans = np.array([first, first + shifts[is_span_start], last - first + self.k])
        return len(starts) / union_size if union_size else 1.0, spans


def fingerprint_documents(
    docs: DataFrame, settings: SyncmerSettings = SyncmerSettings()
) -> DataFrame:
    """Add a ``fingerprint`` column computed from the full ``text``.

    Identical texts get identical fingerprints. Rows are processed independently without a shuffle,
    so duplicate rows and null ids are preserved. Null text is treated as empty, an existing
    ``fingerprint`` column is replaced, and empty input produces empty output.
    """
    return docs.withColumn("fingerprint", settings.fingerprint("text"))


def anchors(fingerprint: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Decode a fingerprint into anchor hashes and positions, ordered by position."""
    decoded = np.frombuffer(base64.b64decode(fingerprint or "") + bytes(8), np.uint8)
    count = (len(decoded) - 8) // ANCHOR_BYTES
    packed = (
        np.ndarray(count, "<i8", decoded, strides=(ANCHOR_BYTES,))
        & (1 << 8 * ANCHOR_BYTES) - 1
    )
    return packed >> 8, (packed & 0xFF).cumsum()


def _sort_by_hash(fingerprint: str | None) -> tuple[np.ndarray, np.ndarray]:
    hashes, positions = anchors(fingerprint)
    order = hashes.argsort(kind="stable")
    return hashes[order], positions[order]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values, by repeated doubling."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
