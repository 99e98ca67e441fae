import base64
import gzip
import hashlib
import json
import zlib
from datetime import datetime
from pathlib import Path

import pytest

from tests.llm.corpora import collect_sorted_by_id, generate_long_text, generate_text
from tests.support import create_df
from tillworks.llm.warc import read_archive, write_archive

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURE_TIME = datetime(2025, 1, 2, 12)
# A third of the pages share the same URL, and another third share the same payload.
CRAWL = [
    (
        n,
        f"http://example.org/{n * 37 % 90 if n % 3 else 'hot'}",
        generate_text(60, n if n % 3 != 1 else 1),
    )
    for n in range(90)
]


def contents(folder: Path) -> dict[str, bytes]:
    return {file.name: file.read_bytes() for file in sorted(folder.glob("[!.]*"))}


def write(pages_df, folder: Path) -> dict:
    return write_archive(pages_df, str(folder), CAPTURE_TIME, shards=5, file_bytes=4000)


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("warc") / "a 100% crawl"
    write(create_df(spark, CRAWL, PAGES_SCHEMA), folder)
    return folder


def test_pages_round_trip_and_duplicates_refer_to_max_page_id(spark, archive):
    pages = collect_sorted_by_id(read_archive(spark, str(archive)), "page_id")
    for (page_id, url, html), page in zip(CRAWL, pages, strict=True):
        is_revisit = page_id % 3 == 1 and page_id != 88
        assert (page["url"], page["payload_bytes"]) == (url, len(html))
        assert (
            base64.b32decode(page["payload_digest"])
            == hashlib.sha1(html.encode()).digest()
        )
        expected = (
            ("revisit", 88, None) if is_revisit else ("response", None, html.encode())
        )
        assert (page["record_type"], page["refers_to"], page["payload"]) == expected


def test_files_are_sorted_by_url_size_limited_and_evenly_sharded(spark, archive):
    files = [
        content
        for name, content in contents(archive).items()
        if name.endswith(".warc.gz")
    ]
    assert len(files) > 10 and max(map(len, files)) <= 4000
    assert all(
        b"WARC-Type: warcinfo" in zlib.decompressobj(31).decompress(file)
        for file in files
    )
    lines = gzip.decompress(b"".join(files)).decode().split("\r\n")
    urls = [line.split()[1] for line in lines if line.startswith("WARC-Target-URI")]
    assert urls == sorted(url for _, url, _ in CRAWL)
    record_counts = [
        shard["records"]
        for shard in json.loads(contents(archive)["manifest.json"])["shards"]
    ]
    assert record_counts == [18] * 5


def test_interrupted_write_is_not_published_and_retry_is_byte_identical(
    spark, archive, tmp_path, stopped_before_publishing
):
    reordered_df = create_df(spark, CRAWL[::-1], PAGES_SCHEMA).repartition(7)
    with stopped_before_publishing():
        write(reordered_df, tmp_path)
    assert "manifest.json" not in contents(tmp_path)
    write(reordered_df, tmp_path)
    assert contents(tmp_path) == contents(archive)
    assert not list(tmp_path.glob(".*.pending"))
    with pytest.raises(FileExistsError):
        write(reordered_df, tmp_path)


def test_read_fails_when_file_does_not_match_manifest(spark, archive, tmp_path):
    files = contents(archive)
    first, second = [name for name in files if name.endswith(".gz")][:2]
    # Deliberately corrupt one file: its records are valid but do not match the manifest.
    for name, content in (files | {first: files[second]}).items():
        (tmp_path / name).write_bytes(content)
    with pytest.raises(Exception, match="does not match its manifest"):
        read_archive(spark, str(tmp_path)).count()


def test_edge_case_pages_round_trip_and_respect_min_revisit_bytes(spark, target):
    header_like_text = "é\r\n\r\nWARC/1.1\r\nContent-Length: 9"
    long_text = generate_long_text()
    rows = [
        (-1, None, None),
        (2, "", ""),
        (3, "a b\r\nX: y", header_like_text),
        (4, "u", long_text),
        (5, "u", long_text),
    ]
    write_archive(
        create_df(spark, rows, PAGES_SCHEMA), target, CAPTURE_TIME, min_revisit_bytes=1
    )
    pages = collect_sorted_by_id(read_archive(spark, target), "page_id")
    assert [(page["url"], page["payload"], page["refers_to"]) for page in pages] == [
        (None, b"", None),
        (None, b"", None),
        ("a%20b%0D%0AX:%20y", header_like_text.encode(), None),
        ("u", None, 5),
        ("u", long_text.encode(), None),
    ]
