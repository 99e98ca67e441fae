"""Vectorized tokenization of a block of texts into words identified by 64-bit hashes."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillworks.llm.arrays import (
    GOLDEN_RATIO_64,
    to_byte_buffer,
    mix,
    counts_to_offsets,
    concat_ranges,
)

SPACE = ord(" ")
WHITE_SPACE = b" \t\n\v\f\r"
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Latin-1, general and CJK punctuation in UTF-8: lead byte, min and max second byte, length.
_WIDE_PUNCTUATION = (
    (0xC2, 0x80, 0xBF, 2),
    (0xE2, 0x80, 0x81, 3),
    (0xE3, 0x80, 0x80, 3),
)


def _build_translation_table(separators: bytes) -> bytes:
    upper = string.ascii_uppercase.encode()
    lower = string.ascii_lowercase.encode()
    return bytes.maketrans(upper + separators, lower + b" " * len(separators))


_WHITE_SPACE_TRANSLATION = _build_translation_table(WHITE_SPACE)
_PUNCTUATION_TRANSLATION = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


class TokenizedTexts(NamedTuple):
    """A block of tokenized texts. Positions are byte offsets, with a newline before each text."""

    raw: np.ndarray
    folded: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: (
        np.ndarray
    )  # index of each text's first word, followed by the total word count

    def hashes(self) -> np.ndarray:
        return hash_spans(self.folded, self.starts, self.ends - self.starts)

    def text_of(self, word_idx: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, word_idx, "right") - 1

    def spans(self, first_words: np.ndarray, last_words: np.ndarray) -> np.ndarray:
        """Return the start and end of each word range as code point offsets within its text."""
        continuation_bytes = np.flatnonzero((self.raw & 0xC0) == 0x80)
        positions = np.array(
            [
                self.text_starts[self.text_of(first_words)],
                self.starts[first_words],
                self.ends[last_words],
            ]
        )
        positions -= np.searchsorted(continuation_bytes, positions)
        return (positions[1:] - positions[0]).astype(np.int32)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash variable-length spans in 8-byte chunks. ``data`` must end with 8 bytes of padding."""
    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.astype(np.uint64) * GOLDEN_RATIO_64
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, n_tail_chunks)
    offsets = 8 * concat_ranges(1, n_tail_chunks)
    tail_hashes = mix(
        chunks[starts[span_idx] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - offsets, 8)]
    )
    tail_hashes = mix(tail_hashes + offsets.astype(np.uint64) * GOLDEN_RATIO_64)
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, counts_to_offsets(n_tail_chunks)[:-1]
    )
    return hashes


def _build_text_buffers(
    texts: pa.Array, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = to_byte_buffer(texts)
    raw = np.insert(data, np.append(offsets, [len(data)] * 8), ord("\n"))
    folded = np.frombuffer(bytearray(raw).translate(translation_table), np.uint8)
    return raw, folded, offsets + np.arange(1, len(offsets) + 1)


def _find_words(
    raw: np.ndarray, folded: np.ndarray, text_starts: np.ndarray
) -> TokenizedTexts:
    in_word = folded != SPACE
    starts, ends = (
        (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
    )
    return TokenizedTexts(
        raw, folded, text_starts, starts, ends, np.searchsorted(starts, text_starts)
    )


def tokenize_on_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, lowercasing ASCII letters only."""
    return _find_words(*_build_text_buffers(texts, _WHITE_SPACE_TRANSLATION))


def tokenize_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on whitespace and punctuation, with Unicode-aware lowercasing."""
    raw, folded, text_starts = _build_text_buffers(
        pc.utf8_lower(texts), _PUNCTUATION_TRANSLATION
    )
    for lead_byte, min_second, max_second, length in _WIDE_PUNCTUATION:
        matches = np.flatnonzero(raw == lead_byte)
        matches = matches[
            (raw[matches + 1] >= min_second) & (raw[matches + 1] <= max_second)
        ]
        folded[matches[:, None] + np.arange(length)] = SPACE
    return _find_words(raw, folded, text_starts)


def shingles(words: TokenizedTexts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``size``-word shingles in order, and each text's offset into them.

    A text with fewer than ``size`` words yields a single shingle, and one with no words yields none.
    """
    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(word_counts - size + 1, word_counts > 0)
    # Zero-pad each text so that a short text's shingle does not extend into the next text.
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], size), 0)
    hashes = np.zeros(max(len(padded) - size + 1, 0), np.uint64)
    for position in range(size):
        hashes = mix(hashes + padded[position : position + len(hashes)])
    padded_starts = words.offsets[:-1] + size * np.arange(len(word_counts))
    return hashes[concat_ranges(padded_starts, shingle_counts)], counts_to_offsets(
        shingle_counts
    )
