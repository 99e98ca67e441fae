"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillworks.llm.arrays import BLOCK_BYTES, iter_block_slices
from tillworks.operators.joins import lookup_join
from tillworks.session import apply_runtime_settings
from tillworks.sources.scratch import materialize

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def prepare_session(spark: SparkSession) -> None:
    """Apply the library's runtime settings and default to small Arrow batches.

    Batches are kept small because their buffers are never released.
    """
    apply_runtime_settings(spark)
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, 4 * BLOCK_BYTES)


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    prepare_session(spark)
    return spark.read.parquet(f"{source}/{name}.parquet")


def sanitize_text(column: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def hash_to_unit_interval(column: str) -> Column:
    """Hash the column's value to a deterministic pseudorandom number between 0 and 1."""
    return xxhash64(column) / 2.0**64 + 0.5


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Return one row per id, for operators whose output references documents by id.

    Rows with a null id are dropped. Among rows that share an id, the one with the greatest
    ``content`` value is kept. Only the ids are shuffled unless there are duplicates.
    """
    prepare_session(df.sparkSession)
    df = df.where(col(key).isNotNull())
    if df.groupBy(key).count().where(col("count") > 1).isEmpty():
        return df
    sort_key = struct(content, xxhash64(to_json(struct("*"))))
    return (
        df.groupBy(key).agg(max_by(struct("*"), sort_key).alias("row")).select("row.*")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def apply_in_blocks(
    func: Callable[..., pa.Array], result_type: str, *inputs: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF to blocks of the inputs, regardless of Spark's batch size."""

    def process_batch(*columns: pa.Array) -> pa.Array:
        blocks = iter_block_slices(*columns)
        return pa.concat_arrays(
            [func(*[column[block] for column in columns]) for block in blocks]
        )

    return arrow_udf(process_batch, result_type)(*inputs)


def with_computed_fields(
    df: DataFrame, func: Callable, schema: str, *inputs: Column
) -> DataFrame:
    """Add each struct field returned by ``func`` as a column, replacing any of the same name."""
    prepare_session(df.sparkSession)
    result = apply_in_blocks(func, schema, *inputs)
    return df.withColumns(
        {name: result[name] for name in StructType.fromDDL(schema).names}
    )


def get_task_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a shared folder's Hadoop URI to an Arrow filesystem and path for use in tasks.

    Hadoop URIs are not percent-encoded.
    """
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, '/:@')}"
    )


def filter_by_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Deduplicate documents by id and drop those that ``decisions`` (doc_id, kept) rejects."""
    dropped_ids = materialize(decisions.where(~col("kept")).select("doc_id"), "dropped")
    remaining = lookup_join(
        deduplicate_by_id(docs),
        dropped_ids,
        ["doc_id"],
        "left_anti",
        dropped_ids.count(),
    )
    return remaining.select(
        *["`{}`".format(name.replace("`", "``")) for name in docs.columns]
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query created and run in this block as soon as it ends."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_and_release(df: DataFrame, label: str) -> DataFrame:
    """Like ``materialize``, but delete shuffle files without waiting for garbage collection."""
    with releasing_shuffles(df.sparkSession):
        return materialize(df.select("*"), label)
