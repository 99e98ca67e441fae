"""Exact deduplication by Grace hashing.

Records are partitioned by content hash, first by Spark's shuffle and then recursively into spill
files within each task until a bucket fits the memory budget. An open-addressing hash table then
groups each bucket. Hashes only identify candidates: equality is checked on the full content.
"""

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, lower, when

from tillworks.llm.arrays import to_binary_array, to_byte_buffer, mix, iter_text_blocks
from tillworks.llm.frames import deduplicate_by_id, get_task_filesystem
from tillworks.llm.words import SPACE
from tillworks.operators.joins import lookup_join
from tillworks.session import task_count
from tillworks.sources.scratch import materialize, new_scratch_path

BUCKET_BYTES = 64 << 20
SPILL_FILES = 16
# Each record represents group_size documents with the same content; doc_id is their smallest id.
RECORD_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "digest": pa.binary(),
        "group_size": pa.int64(),
        "content": pa.binary(),
    }
)


def find_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Group documents whose ``text`` is identical after collapsing whitespace runs to one space.

    Returns one row per document with its ``doc_id``, the smallest id in its group as ``keep_id``,
    the ``group_size``, a ``kept`` flag, and the ``text_sha256`` of the normalized text. Each task
    holds about ``bucket_bytes`` of text at a time. Duplicates are combined before the shuffle, so a
    group of any size reaches its bucket as only a few records.

    Null text is treated as empty. Rows with a null id are dropped, rows that share an id are
    deduplicated (see ``deduplicate_by_id``), and other columns are ignored. Empty input produces
    empty output.
    """
    spark = docs.sparkSession
    spill_folder = new_scratch_path(spark, "spill")

    def combine_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield a member row (without content) per document, plus pre-aggregated group records.

        Groups with duplicates stay buffered while memory allows, so a task emits a hot key once.
        """
        records = map(_build_records, iter_text_blocks(batches))
        buffered = []
        while new_blocks := _take_batches(records, bucket_bytes // 8):
            for block in new_blocks:
                member_columns = [
                    block["doc_id"],
                    block["digest"],
                    *[pa.nulls(len(block))] * 2,
                ]
                yield pa.record_batch(member_columns, schema=RECORD_SCHEMA)
            groups = _merge_duplicates(buffered + new_blocks)
            has_duplicates = groups["group_size"].to_numpy() > 1
            buffered = [groups.filter(has_duplicates)]
            yield groups.filter(~has_duplicates)
            if buffered[0].nbytes > bucket_bytes // 8:
                yield buffered.pop()
        yield from buffered

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pass member rows through and yield one row per group of duplicates."""
        with GraceHashTable(bucket_bytes, spill_folder) as table:
            for batch in batches:
                yield batch.drop_columns("content").filter(batch["content"].is_null())
                table.add(batch.drop_null())
            for groups in table.groups():
                yield groups.drop_columns("content").filter(
                    groups["group_size"].to_numpy() > 1
                )

    base_schema = "doc_id long, digest binary, group_size long"
    is_member = isnull("group_size")
    texts = deduplicate_by_id(docs.select(col("doc_id").cast("long"), "text"))
    # Salt member rows with their doc_id so that a large group is spread across all tasks.
    buckets = texts.mapInArrow(
        combine_partition, f"{base_schema}, content binary"
    ).repartition(task_count(spark), "digest", when(is_member, col("doc_id")))
    reduced = materialize(buckets.mapInArrow(reduce_partition, base_schema), "groups")
    members = reduced.where(is_member).drop("group_size")
    duplicate_groups = reduced.where(~is_member).withColumnRenamed("doc_id", "keep_id")
    keep_id = coalesce("keep_id", "doc_id")
    return lookup_join(
        members, duplicate_groups, ["digest"], key_count=duplicate_groups.count()
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def _build_records(block: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = to_byte_buffer(block["text"])
    is_space = (data == SPACE) | ((data >= 0x09) & (data <= 0x0D))
    is_repeated_space = np.zeros(len(data) + 1, bool)
    is_repeated_space[1:-1] = is_space[1:] & is_space[:-1]
    is_repeated_space[offsets] = False
    drop_positions = np.flatnonzero(is_repeated_space)
    data = np.delete(np.maximum(data, is_space.view(np.uint8) * SPACE), drop_positions)
    contents = to_binary_array(data, offsets - np.searchsorted(drop_positions, offsets))
    digests = [hashlib.sha256(content).digest() for content in contents.to_pylist()]
    group_sizes = np.ones(len(block), np.int64)
    return pa.record_batch(
        [block["doc_id"], digests, group_sizes, contents], schema=RECORD_SCHEMA
    )


def _hash_content(records: pa.RecordBatch, seed: int) -> np.ndarray:
    """Hash each record's content digest. Different seeds give independent hashes."""
    hashes = np.full(len(records), seed, np.uint64)
    for digest_word in (
        to_byte_buffer(records["digest"])[0].view(np.uint64).reshape(-1, 4).T
    ):
        hashes = mix(hashes + digest_word)
    return hashes


def _take_batches(
    batches: Iterator[pa.RecordBatch], byte_budget: int
) -> list[pa.RecordBatch]:
    """Return the next batches, up to and including the one that exceeds ``byte_budget`` in total."""
    taken = []
    for batch in batches:
        taken.append(batch)
        if (byte_budget := byte_budget - batch.nbytes) < 0:
            break
    return taken


def _merge_duplicates(bucket: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Merge records with identical content, using linear probing at a load factor below 0.5."""
    records = pa.concat_batches(bucket)
    contents = records["content"]
    hashes = _hash_content(records, 0).tolist()
    slots = [None] * (2 * len(records) + 1)
    group_rows = np.empty(len(records), np.int64)
    for row, row_hash in enumerate(hashes):
        slot = row_hash % len(slots)
        while (existing_row := slots[slot]) is not None:
            if (
                hashes[existing_row] == row_hash
                and contents[existing_row] == contents[row]
            ):
                break
            slot = (slot + 1) % len(slots)
        else:
            slots[slot] = row
        group_rows[row] = slots[slot]

    ids = records["doc_id"].to_numpy().copy()
    sizes = np.zeros(len(records), np.int64)
    np.minimum.at(ids, group_rows, records["doc_id"].to_numpy())
    np.add.at(sizes, group_rows, records["group_size"].to_numpy())
    return pa.record_batch(
        [ids, records["digest"], sizes, contents], schema=RECORD_SCHEMA
    ).filter(sizes > 0)


class GraceHashTable(ExitStack):
    """Groups any number of records in bounded memory. Deletes its spill files on context exit."""

    def __init__(self, bucket_bytes: int, spill_folder: str, depth: int = 1):
        super().__init__()
        self.bucket_bytes = bucket_bytes
        self.spill_folder = spill_folder
        self.depth = depth
        self._held, self._unmerged_bytes = [], 0
        self._writers, self._readers = [], []

    def add(self, records: pa.RecordBatch) -> None:
        if self._writers:
            self._spill(records)
            return
        self._held.append(records)
        self._unmerged_bytes += records.nbytes
        if 2 * self._unmerged_bytes > self.bucket_bytes:
            # Merge before spilling so the recursion terminates even when one key dominates.
            self._held, self._unmerged_bytes = [_merge_duplicates(self._held)], 0
            if self._held[0].nbytes > self.bucket_bytes and len(self._held[0]) > 1:
                self._open_spill_files()
                self._spill(self._held.pop())

    def groups(self) -> Iterator[pa.RecordBatch]:
        """Yield batches containing one merged record per distinct content value."""
        if self._held:
            yield _merge_duplicates(self._held)
        for writer, sink in self._writers:
            writer.close()
            sink.close()
        for open_file in self._readers:
            child_table = GraceHashTable(
                self.bucket_bytes, self.spill_folder, self.depth + 1
            )
            with child_table, open_file() as spill_file:
                for records in pa.ipc.open_stream(spill_file):
                    child_table.add(records)
                yield from child_table.groups()

    def _open_spill_files(self) -> None:
        # Use a unique folder so that a retried task never sees files from an earlier attempt.
        filesystem, folder = get_task_filesystem(
            f"{self.spill_folder}/{uuid.uuid4().hex}"
        )
        filesystem.create_dir(folder)
        self.callback(filesystem.delete_dir, folder)
        for partition_id in range(SPILL_FILES):
            path = f"{folder}/{partition_id}.arrow.zst"
            sink = self.enter_context(filesystem.open_output_stream(path))
            self._writers.append((pa.ipc.new_stream(sink, RECORD_SCHEMA), sink))
            self._readers.append(partial(filesystem.open_input_stream, path))

    def _spill(self, records: pa.RecordBatch) -> None:
        partition_ids = _hash_content(records, self.depth) % SPILL_FILES
        for partition_id in np.unique(partition_ids):
            self._writers[partition_id][0].write_batch(
                records.filter(partition_ids == partition_id)
            )
