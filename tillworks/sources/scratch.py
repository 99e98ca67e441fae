"""Intermediate tables, written to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from tillworks.sources.files import TemporaryFolder, unique_name

_scope_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave it unset; it then uses the temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"


@lru_cache(maxsize=8)
def _get_session_dir(spark: SparkSession) -> str:
    return TemporaryFolder(spark, get_shared_dir(spark), "tillworks").uri


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is cleaned up when the application or ``scratch_scope`` ends."""
    return f"{_scope_dir.get() or _get_session_dir(spark)}/{unique_name(label)}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this block's intermediate tables on exit. Intended for long-lived sessions."""
    temp_dir = TemporaryFolder(spark, _get_session_dir(spark), "scope")
    token = _scope_dir.set(temp_dir.uri)
    try:
        yield
    finally:
        _scope_dir.reset(token)
        temp_dir.remove()


def materialize(
    df: DataFrame, label: str, reader: SparkSession | None = None
) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, using the ``reader`` session if given.

    Besides truncating lineage, this gives the optimizer accurate size statistics, so later joins
    broadcast the table only when it really is small.
    """
    spark = reader or df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def rolling_table(
    spark: SparkSession, label: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a variant of ``materialize`` for loops.

    Each table it writes is deleted by the next call or when the block exits.
    """
    temp_dirs = []

    def materialize_next(df: DataFrame) -> DataFrame:
        temp_dirs.append(TemporaryFolder(spark, _get_session_dir(spark), label))
        df.write.parquet(f"{temp_dirs[-1]}/rows")
        if len(temp_dirs) > 1:
            temp_dirs.pop(0).remove()
        return spark.read.schema(df.schema).parquet(f"{temp_dirs[-1]}/rows")

    try:
        yield materialize_next
    finally:
        for temp_dir in temp_dirs:
            temp_dir.remove()
