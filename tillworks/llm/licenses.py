"""License scanning: MinHash LSH finds candidate templates, and a containment check verifies them.

Templates are grouped by length, and each group scans the text with its own sliding window width,
so that a notice fills a known fraction of at least one window. This gives a lower bound on their
Jaccard similarity. The number of bands is derived from that bound and the accepted false negative
rate.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tillworks.llm.arrays import (
    GOLDEN_RATIO_64,
    mix,
    counts_to_offsets,
    owners,
    concat_ranges,
)
from tillworks.llm.frames import sanitize_text, with_computed_fields
from tillworks.llm.license_notices import NOTICES
from tillworks.llm.minhash import compute_band_keys
from tillworks.llm.words import tokenize_words, shingles

SHINGLE_WORDS = 3
BAND_ROWS = 2
SHINGLE_BATCH_SIZE = 1 << 15
RESULT_SCHEMA = (
    "licenses array<string>, "
    "matches array<struct<license: string, containment: double, start: int, end: int>>"
)
_MATCH_FIELDS = {
    "license": pa.string(),
    "containment": pa.float64(),
    "start": pa.int32(),
    "end": pa.int32(),
}
_RESULT_TYPE = pa.struct(
    {"licenses": pa.list_(pa.string()), "matches": pa.list_(pa.struct(_MATCH_FIELDS))}
)


class NoticeTemplate(NamedTuple):
    license: str
    shingles: np.ndarray  # distinct and sorted
    length: int  # total number of shingles, including duplicates

    @property
    def stride(self) -> int:
        """The smallest power of two that is at least half the length. Windows span four strides."""
        return 1 << max((self.length - 1).bit_length() - 1, 0)


class LicenseMatch(NamedTuple):
    containment: float
    shared: int
    license: str
    first_word: int
    last_word: int


def _window_band_keys(windows: np.ndarray, num_bands: int) -> np.ndarray:
    """Return the LSH band keys of the MinHash signature for each row of shingles."""
    multipliers = (
        mix(np.arange(1, num_bands * BAND_ROWS + 1, dtype=np.uint64) * GOLDEN_RATIO_64)
        | 1
    )
    columns = np.ascontiguousarray(windows.T)
    minima = [(columns * multiplier).min(axis=0) for multiplier in multipliers]
    return compute_band_keys(np.array(minima).T, BAND_ROWS)


@dataclass(frozen=True)
class BandIndex:
    """An LSH index of templates with the same stride. Any three-stride span fits in some window."""

    templates: list[NoticeTemplate]
    stride: int
    bands: int
    least_similarity: float
    buckets: pd.Series  # template ids by band key

    @classmethod
    def of(
        cls, templates: list[NoticeTemplate], min_containment: float, miss_chance: float
    ) -> "BandIndex":
        stride = templates[0].stride
        min_size = min(len(template.shingles) for template in templates)
        min_similarity = (
            min_containment * min_size / (4 * stride + (1 - min_containment) * min_size)
        )
        num_bands = math.ceil(
            math.log(miss_chance) / math.log1p(-(min_similarity**BAND_ROWS))
        )
        keys = [
            _window_band_keys(template.shingles[None], num_bands)[0]
            for template in templates
        ]
        template_ids = pd.Series(
            owners(np.full(len(keys), num_bands)), np.concatenate(keys)
        )
        return cls(
            templates,
            stride,
            num_bands,
            min_similarity,
            template_ids.groupby(level=0).agg(list),
        )

    def retrieve(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, NoticeTemplate]]:
        """Yield (text index, shingle positions, template) for each window-template collision."""
        counts = -(-np.diff(offsets) // self.stride)
        width = 4 * self.stride
        text_indices = owners(counts)
        starts = offsets[text_indices] + self.stride * concat_ranges(0, counts)
        ends = np.minimum(starts + width, offsets[text_indices + 1])
        # Skip signatures for windows that contain no template shingles, since they cannot collide.
        template_shingles = np.concatenate(
            [template.shingles for template in self.templates]
        )
        cumulative_hits = counts_to_offsets(pd.Index(hashes).isin(template_shingles))
        windows = np.flatnonzero(cumulative_hits[ends] > cumulative_hits[starts])
        for batch in np.array_split(
            windows, len(windows) * width // SHINGLE_BATCH_SIZE + 1
        ):
            positions = np.minimum(
                starts[batch, None] + np.arange(width), ends[batch, None] - 1
            )
            keys = _window_band_keys(hashes[positions], self.bands)
            buckets = self.buckets.index.get_indexer(keys.ravel()).reshape(keys.shape)
            bucket_templates = self.buckets.to_numpy()
            for window, window_positions, window_buckets in zip(
                batch, positions, buckets, strict=True
            ):
                for template_id in set().union(
                    *bucket_templates[window_buckets[window_buckets >= 0]]
                ):
                    yield text_indices[window], window_positions, self.templates[
                        template_id
                    ]


@dataclass(frozen=True)
class LicenseScanner:
    """Finds license notices in texts. Create an instance with ``LicenseScanner.of``."""

    indexes: list[BandIndex]
    containment: float

    @classmethod
    def of(
        cls,
        notices: Sequence[tuple[str, str]] = NOTICES,
        min_containment: float = 0.8,
        miss_chance: float = 1e-3,
    ) -> "LicenseScanner":
        """Index (license, notice text) pairs. Each notice needs at least ``SHINGLE_WORDS`` words.

        A span of up to 1.5 times a notice's length that contains at least the ``min_containment``
        fraction of its shingles is missed with probability at most ``miss_chance``. The index is
        sent to every task, so its size must not depend on the corpus.
        """
        words = tokenize_words(
            pa.array([notice_text for _, notice_text in notices], pa.string())
        )
        if (
            np.diff(words.offsets) < SHINGLE_WORDS
        ).any() or not 0 < min_containment <= 1:
            raise ValueError(
                f"notices need {SHINGLE_WORDS} words, and containment is a share"
            )
        hashes, offsets = shingles(words, SHINGLE_WORDS)
        templates = [
            NoticeTemplate(license_id, np.unique(hashes[start:end]), end - start)
            for (license_id, _), (start, end) in zip(
                notices, pairwise(offsets.tolist()), strict=True
            )
        ]
        groups = groupby(sorted(templates, key=lambda t: t.stride), lambda t: t.stride)
        indexes = [
            BandIndex.of(list(group), min_containment, miss_chance)
            for _, group in groups
        ]
        return cls(indexes, min_containment)

    def scan_block(self, texts: pa.Array) -> pa.Array:
        words = tokenize_words(texts)
        hashes, offsets = shingles(words, SHINGLE_WORDS)
        verified = set()
        for index in self.indexes:
            for text_index, positions, template in index.retrieve(hashes, offsets):
                shingle_ids = template.shingles.searchsorted(hashes[positions]) % len(
                    template.shingles
                )
                is_shared = template.shingles[shingle_ids] == hashes[positions]
                first_positions = dict(
                    zip(
                        shingle_ids[is_shared][::-1],
                        positions[is_shared][::-1],
                        strict=True,
                    )
                )
                containment = len(first_positions) / len(template.shingles)
                if containment >= self.containment:
                    word_indices = (
                        np.array([*first_positions.values()])
                        + words.offsets[text_index]
                        - offsets[text_index]
                    )
                    span = (
                        int(word_indices.min()),
                        int(word_indices.max()) + SHINGLE_WORDS - 1,
                    )
                    verified.add(
                        LicenseMatch(
                            containment, len(word_indices), template.license, *span
                        )
                    )

        best_matches = _remove_overlaps(verified, len(words.starts))
        first, last = (
            np.array([match[-2:] for match in best_matches], np.int64).reshape(-1, 2).T
        )
        matches_by_text = [[] for _ in range(len(texts))]
        for match, text_index, *span in zip(
            best_matches, words.text_of(first), *words.spans(first, last), strict=True
        ):
            matches_by_text[text_index].append(
                (match.license, match.containment, *span)
            )
        return pa.array(
            [
                (sorted({match[0] for match in matches}), matches)
                for matches in matches_by_text
            ],
            _RESULT_TYPE,
        )


def _remove_overlaps(matches: set[LicenseMatch], word_count: int) -> list[LicenseMatch]:
    """Greedily select non-overlapping matches and return them ordered by position.

    Prefers higher containment, then more shared shingles, then a shorter span.
    """

    def sort_key(match: LicenseMatch) -> tuple:
        return (
            -match.containment,
            -match.shared,
            match.last_word - match.first_word,
            match,
        )

    is_covered = np.zeros(word_count, bool)
    selected = []
    for match in sorted(matches, key=sort_key):
        span_covered = is_covered[match.first_word : match.last_word + 1]
        if not span_covered.any():
            span_covered[:] = True
            selected.append(match)
    return sorted(selected, key=lambda match: match.first_word)


def scan_licenses(docs: DataFrame, scanner: LicenseScanner | None = None) -> DataFrame:
    """Scan the full ``text`` for notices and add the distinct ``licenses`` and their ``matches``.

    Each match has the fraction of the notice's shingles that were found and its span in code points
    (0-based, end exclusive). Case, punctuation and line breaks are ignored. When notices overlap,
    such as those for two versions of a license, the one with the highest containment is kept.

    Rows are scanned independently without a shuffle, so duplicate rows and null ids are preserved.
    Null or empty text produces empty lists. Existing columns with the output names are replaced.
    """
    return with_computed_fields(
        docs,
        (scanner or LicenseScanner.of()).scan_block,
        RESULT_SCHEMA,
        sanitize_text("text"),
    )
