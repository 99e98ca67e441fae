"""A consistent snapshot of the shop's tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property, partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, least
from pyspark.sql.types import StructType

from tillworks.session import apply_runtime_settings, run_concurrently
from tillworks.sources.codes import LookupCodes
from tillworks.sources.files import decoded_path
from tillworks.sources.schemas import SCHEMAS, SchemaError, validate_schema
from tillworks.sources.store import DraftRelease, Store, Table


class Shop:
    """A snapshot of the tables in a directory, read with their declared schemas.

    The directory contains either plain ``<table>.parquet`` files or published releases. The release
    is pinned at construction, so later commits do not affect a long-running report. ``version``
    defaults to the latest release; the plain files are version 0.
    """

    def __init__(self, spark: SparkSession, path: str, version: int | None = None):
        apply_runtime_settings(spark)
        self.spark = spark
        store = Store(spark, path)
        self.release = store.current() if version is None else store.release(version)
        self.folder = self.release.folder
        self._opened: dict[str, DataFrame] = {}

    def __contains__(self, name: str) -> bool:
        return name in self.release

    def __getitem__(self, name: str) -> DataFrame:
        """Return a table. Its files are listed once, so those added later are not visible."""
        if name not in self._opened:
            self._opened[name] = self.release[name]
        return self._opened[name]

    @cached_property
    def codes(self) -> LookupCodes:
        return LookupCodes.read(self["lookup_codes"])

    def requests(self, request_type: str) -> DataFrame:
        """Return the service requests of the given type, including duplicates."""
        return self["service_requests"].where(col("request_type") == request_type)

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with its physical schema, including undeclared columns."""
        table = self.release.tables[name]
        if self.release.version:
            return self[name]
        return table._replace(schema=file_schema(self.spark, name, table)).read(
            self.spark
        )

    def files(self, *names: str) -> DataFrame:
        """Return the path, length and modification time of each file in the given tables."""
        parts = [part for name in names for part in self.release.tables[name].parts]
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        return reader.load(parts).drop("content")

    def require(self, *names: str, each_file: bool = False) -> None:
        """Raise ``SchemaError`` unless the files of these tables have the declared columns.

        Spark reads missing columns as null, so jobs validate before publishing. Parquet footers
        reveal type mismatches in any file and columns missing from all files. Detecting a column
        missing from only some files requires a scan; set ``each_file`` to run it on external data.
        """
        run_concurrently(
            self.spark, *(partial(self._require, name, each_file) for name in names)
        )

    @contextmanager
    def revise(self, target: str | None) -> Iterator[DraftRelease]:
        """Yield a draft based on this snapshot and publish it to ``target`` on success.

        Unchanged tables are referenced, not copied. ``target`` may be this snapshot's directory, in
        which case the commit fails if another release was published since the snapshot was opened.
        """
        store = Store(self.spark, target)
        in_place = store.folder.uri == self.folder.uri
        with store.publish(after=self.release if in_place else None) as draft:
            draft.tables.update(self.release.tables)
            yield draft

    def _require(self, name: str, each_file: bool) -> None:
        if name not in self:
            raise SchemaError(f"{self.folder} has no table {name}")
        actual_schema = file_schema(self.spark, name, self.release.tables[name])
        validate_schema(name, actual_schema, SCHEMAS[name])
        df = self[name]
        if each_file and len(df.inputFiles()) > 1:
            min_non_null_count = least(*map(count, df.columns)).alias("fewest_values")
            file_stats = df.groupBy("_metadata.file_path").agg(min_non_null_count)
            for path, _ in file_stats.where(
                col("fewest_values") == 0
            ).toLocalIterator():
                file_df = self.spark.read.parquet(decoded_path(path))
                validate_schema(path, file_df.schema, SCHEMAS[name])


def file_schema(spark: SparkSession, name: str, table: Table) -> StructType:
    """Return the merged schema from a table's Parquet footers, whose column types must agree."""
    if not table.parts:
        return table.schema
    try:
        return spark.read.option("mergeSchema", True).parquet(*table.parts).schema
    except (Py4JJavaError, PySparkException) as error:
        raise SchemaError(
            f"{name}: its files are unreadable or disagree on a type"
        ) from error
