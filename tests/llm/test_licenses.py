import random

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    collect_column,
    documents,
    generate_long_text,
    generate_words,
    generate_text,
)
from tillworks.llm.license_notices import NOTICES
from tillworks.llm.licenses import BAND_ROWS, LicenseScanner, scan_licenses


def test_detects_license_of_each_notice_at_any_offset(spark):
    texts = [
        f"{generate_text(n, n)}. {notice} {generate_text(40, -n)}"
        for n, (_, notice) in enumerate(NOTICES)
    ]
    assert collect_column(scan_licenses(documents(spark, texts)), "licenses") == [
        [license_id] for license_id, _ in NOTICES
    ]


def test_matches_ignore_formatting_and_use_code_point_offsets(spark):
    notice = "UNDER the Apache\n * License, Version 2.0"
    text = (
        f"東京🙂 /* Licensed {notice} */ {generate_text(99)} © All rights reserved. "
        f"{generate_text(99)} All rights reserved"
    )
    (row,) = collect_sorted_by_id(scan_licenses(documents(spark, [text])))
    assert row["licenses"] == ["Apache-2.0", "LicenseRef-All-Rights-Reserved"]
    matched_texts = [text[match["start"] : match["end"]] for match in row["matches"]]
    assert matched_texts == [notice, "All rights reserved", "All rights reserved"]


def test_ignores_texts_without_notices_and_scans_long_text_fully(spark):
    unlicensed_texts = [
        *EDGE_CASE_TEXTS,
        generate_text(5000),
        "They studied under the MIT professor.",
        "All rights",
        "reserved",
    ]
    docs = documents(
        spark,
        [*unlicensed_texts, f"{generate_long_text()} Released under the MIT License."],
    )
    assert collect_column(scan_licenses(docs), "licenses") == [[]] * len(
        unlicensed_texts
    ) + [["MIT"]]


def test_corrupted_notices_match_iff_containment_meets_threshold():
    def build_shingles(words: list[str]) -> set:
        return set(zip(words, words[1:], words[2:]))

    # The notices are synthetic and intentionally corrupted.
    rng = random.Random(0)
    notices = [generate_words(size, size) for size in (12, 35, 70, 131, 600)]
    scanner = LicenseScanner.of(
        [(str(len(words)), " ".join(words)) for words in notices]
    )
    texts, expected = [], []
    for i in range(200):
        notice = rng.choice(notices)
        corrupted = [word if rng.random() > 0.07 else "smudge" for word in notice]
        texts.append(
            f"{generate_text(rng.randrange(300), 1000 + i)} {' '.join(corrupted)} {generate_text(300, 2000)}"
        )
        containment = len(build_shingles(notice) & build_shingles(corrupted)) / len(
            build_shingles(notice)
        )
        expected.append([(str(len(notice)), containment)] if containment >= 0.8 else [])
    actual = scanner.scan_block(pa.array(texts)).field("matches").to_pylist()
    assert [
        [(m["license"], m["containment"]) for m in matches] for matches in actual
    ] == expected
    assert 50 < sum(map(bool, expected)) < 150


def test_lsh_bands_bound_false_negative_rate():
    for index in LicenseScanner.of(miss_chance=1e-5).indexes:
        assert (1 - index.least_similarity**BAND_ROWS) ** index.bands <= 1e-5
    with pytest.raises(ValueError):
        LicenseScanner.of([("Short", "two words")])
