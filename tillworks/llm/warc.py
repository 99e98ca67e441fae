"""A deterministic, sharded WARC writer and the matching reader.

Pages are range-partitioned by URL into shards. A task writes a shard's files under temporary names,
renames each to a name containing its checksum, and then commits the shard's manifest the same way.
The archive manifest is written last. Readers only follow manifests, so they never see a partial
file. Output depends only on the pages and settings, so retried or speculative tasks produce
identical names and bytes.
"""

import gzip
import hashlib
import io
import json
import uuid
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.llm.arrays import BLOCK_BYTES, ROW_OVERHEAD_BYTES, iter_block_slices
from tillworks.llm.frames import (
    hash_to_unit_interval,
    deduplicate_by_id,
    get_task_filesystem,
    sanitize_text,
)
from tillworks.llm.warc_records import (
    PAGE_SCHEMA,
    CorruptArchiveError,
    build_warcinfo_record,
    build_page_record,
    read_page,
    read_records,
)
from tillworks.operators.joins import lookup_join
from tillworks.session import task_count
from tillworks.sources.files import Location
from tillworks.sources.scratch import materialize

FILE_BYTES = 10**9
MANIFEST = "manifest.json"
SAMPLES_PER_SHARD = 32


def write_archive(
    pages: DataFrame,
    directory: str,
    captured_at: datetime,
    shards: int | None = None,
    file_bytes: int = FILE_BYTES,
    min_revisit_bytes: int = 0,
) -> dict:
    """Write a WARC record for each of ``pages`` (page_id, url, html) and return the manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is a
    response and the others are revisits of it. A file rolls over before its compressed size would
    exceed ``file_bytes``, but always holds at least one page. ``shards`` defaults to the session's
    task count; set it explicitly for byte-identical output on any cluster. A naive ``captured_at``
    is treated as UTC. Raises ``FileExistsError`` if ``directory`` already holds an archive; a
    failed run is safe to retry.

    Null html is written as an empty payload, and a null or empty URL is read back as null. Spaces
    and control characters in URLs are percent-encoded. Rows with a null id are dropped, rows are
    deduplicated by id (see ``deduplicate_by_id``), other columns are ignored, and empty input
    produces an empty archive.
    """
    spark = pages.sparkSession
    archive = Location(spark, directory)
    shards = shards or task_count(spark)
    if (archive / MANIFEST).exists():
        raise FileExistsError(f"{archive} already holds an archive")
    captured_at_utc = captured_at.astimezone(UTC) if captured_at.tzinfo else captured_at
    uri = archive.uri
    date = f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(_iter_rows(batches), itemgetter("shard")):
            summary = _write_shard(
                uri, f"shard-{shard:06}", _iter_records(rows, date), date, file_bytes
            )
            yield pa.RecordBatch.from_pylist([summary])

    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select(col("page_id").cast("long"), sanitize_text("url"), payload)
    pages = deduplicate_by_id(
        pages.toDF("page_id", "url", "payload"), "page_id", "payload"
    )
    digests = pages.select(
        "page_id", "url", length("payload"), unhex(sha2("payload", 256))
    )
    digests = materialize(digests.toDF("page_id", "url", "size", "digest"), "digests")
    # Each revisit marker row sorts directly before its page, which avoids a join with the payloads.
    rows = pages.unionByName(
        _find_revisits(digests, min_revisit_bytes), allowMissingColumns=True
    )
    summary_df = (
        rows.withColumn("shard", _assign_range_shard(digests, shards))
        .repartitionById(shards, "shard")
        .sortWithinPartitions("url", "page_id", isnull("original"))
        .mapInArrow(
            write_partition, "manifest string, files long, records long, bytes long"
        )
    )
    summaries = sorted(
        (row.asDict() for row in summary_df.collect()), key=itemgetter("manifest")
    )
    manifest = {"captured_at": date, "shards": summaries}
    (archive / MANIFEST).create_text(json.dumps(manifest, indent=1))
    return manifest


def _find_revisits(digests: DataFrame, min_bytes: int) -> DataFrame:
    """Return the pages with a duplicate payload, each with the ``original`` page that stores it."""
    eligible = digests.where(col("size") >= min_bytes)
    groups = eligible.groupBy("digest").agg(F.max(struct("page_id", "url")), count("*"))
    originals = groups.toDF("digest", "original", "copies").where(col("copies") > 1)
    duplicates = lookup_join(eligible, originals, ["digest"], "inner")
    is_revisit = col("page_id") != col("original.page_id")
    return duplicates.where(is_revisit).select("page_id", "url", "original")


def _assign_range_shard(digests: DataFrame, shards: int) -> Column:
    """Range-partition by (url, page_id) into shards of roughly equal byte size.

    Spark's own range bounds vary between runs, so these come from a deterministic, hash-based
    sample weighted by page size. Including the id in the key lets a hot URL span several shards.
    """
    sample_size = SAMPLES_PER_SHARD * shards
    weight = col("size") + ROW_OVERHEAD_BYTES
    priority = hash_to_unit_interval("page_id") / weight
    # Pre-filter to about twice the sample size so that each task contributes few rows to the top-k.
    candidates = digests.where(
        priority * digests.agg(F.sum(weight)).first()[0] <= 2 * sample_size
    )
    sample = (
        candidates.orderBy(priority, "page_id")
        .select("url", "page_id")
        .take(sample_size)
    )
    sample = sorted(map(tuple, sample))
    bounds = [
        sample[len(sample) * shard // shards] for shard in range(1, shards) if sample
    ]

    def get_shard_ids(urls: pa.Array, page_ids: pa.Array) -> pa.Array:
        keys = zip(urls.to_pylist(), page_ids.to_pylist(), strict=True)
        return pa.array([bisect_right(bounds, key) for key in keys], pa.int32())

    return arrow_udf(get_shard_ids, "int")("url", "page_id")


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for block in iter_block_slices(batch["payload"]):
            yield from batch[block].to_pylist()


def _iter_records(rows: Iterable[dict], date: str) -> Iterator[bytes]:
    original = None
    for row in rows:
        if row["original"] is None:
            yield build_page_record(
                row["page_id"], row["url"], row["payload"], date, original
            )
        original = row["original"]


class _PendingFile:
    """A file written under a hidden temporary name, unique to this attempt, until committed."""

    def __init__(self, directory: str, label: str, start: bytes):
        self.files, self.folder = get_task_filesystem(directory)
        self.files.create_dir(self.folder)
        self.label, self.path = (
            label,
            f"{self.folder}/.{label}.{uuid.uuid4().hex}.pending",
        )
        self.stream = self.files.open_output_stream(self.path, None, BLOCK_BYTES)
        self.checksum = hashlib.sha256(start)
        self.size = len(start)
        self.records = 0
        self.stream.write(start)

    def add(self, record: bytes) -> None:
        self.stream.write(record)
        self.checksum.update(record)
        self.size, self.records = self.size + len(record), self.records + 1

    def commit(self, extension: str) -> dict:
        self.stream.close()
        checksum = self.checksum.hexdigest()
        name = f"{self.label}-{checksum[:16]}.{extension}"
        if self.files.get_file_info(f"{self.folder}/{name}").type == FileType.NotFound:
            self.files.move(self.path, f"{self.folder}/{name}")
        else:
            self.files.delete_file(self.path)
        return {
            "name": name,
            "records": self.records,
            "bytes": self.size,
            "sha256": checksum,
        }


def _write_shard(
    directory: str, shard: str, records: Iterable[bytes], date: str, max_file_bytes: int
) -> dict:
    files, current_file = [], None
    for record in records:
        if current_file and current_file.size + len(record) > max_file_bytes:
            files.append(current_file.commit("warc.gz"))
            current_file = None
        if not current_file:
            label = f"{shard}-{len(files):05}"
            current_file = _PendingFile(
                directory, label, build_warcinfo_record(label, date)
            )
        current_file.add(record)
    files.append(current_file.commit("warc.gz"))
    manifest = _PendingFile(
        directory, shard, json.dumps(files, indent=1).encode()
    ).commit("json")
    totals = {
        field: sum(file[field] for file in files) for field in ("records", "bytes")
    }
    return {"manifest": manifest["name"], "files": len(files), **totals}


def read_archive(
    spark: SparkSession, directory: str, payloads: bool = True
) -> DataFrame:
    """Read every page of a committed archive with its source ``file``, using one task per shard.

    A revisit has a null ``payload`` but keeps the payload's size and digest, and ``refers_to`` is
    the original page's id. If ``payloads`` is false, payloads are verified but not returned to
    Spark. A checksum mismatch in any file or record fails the read.
    """
    archive = Location(spark, directory)
    manifests = [
        shard["manifest"]
        for shard in json.loads((archive / MANIFEST).read_text())["shards"]
    ]
    fields = StructType.fromDDL(f"{PAGE_SCHEMA}, file string")
    schema = StructType(
        [field for field in fields if payloads or field.name != "payload"]
    )
    uri = archive.uri
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages, buffered_bytes = [], 0
        for shard_idx in (idx for batch in batches for idx in batch["id"].to_pylist()):
            for page in _read_shard(uri, manifests[shard_idx]):
                pages.append(page)
                buffered_bytes += page["payload_bytes"] + ROW_OVERHEAD_BYTES
                if buffered_bytes > BLOCK_BYTES:
                    yield pa.RecordBatch.from_pylist(pages, arrow_schema)
                    pages, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(pages, arrow_schema)

    return spark.range(len(manifests), numPartitions=max(len(manifests), 1)).mapInArrow(
        read_partition, schema
    )


class _ChecksummedReader:
    def __init__(self, stream: pa.NativeFile):
        self.stream = stream
        self.checksum = hashlib.sha256()

    def read(self, size: int) -> bytes:
        content = self.stream.read(size)
        self.checksum.update(content)
        return content


def _read_shard(uri: str, manifest: str) -> Iterator[dict]:
    fs, directory = get_task_filesystem(uri)
    with fs.open_input_stream(f"{directory}/{manifest}") as stream:
        files = json.load(stream)
    for file in files:
        with fs.open_input_stream(
            f"{directory}/{file['name']}", None, BLOCK_BYTES
        ) as stream:
            compressed = _ChecksummedReader(stream)
            decompressed = io.BufferedReader(
                gzip.GzipFile(fileobj=compressed), BLOCK_BYTES
            )
            for headers, block in read_records(decompressed):
                if headers["WARC-Type"] != "warcinfo":
                    yield read_page(headers, block) | {"file": file["name"]}
        if compressed.checksum.hexdigest() != file["sha256"]:
            raise CorruptArchiveError(f"{file['name']} does not match its manifest")
