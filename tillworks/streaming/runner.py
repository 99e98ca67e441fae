"""Read a feed as a stream and commit each micro-batch exactly once."""

from collections.abc import Callable
from dataclasses import dataclass
from posixpath import basename, dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from tillworks.operators.joins import union_all
from tillworks.session import task_count
from tillworks.sources.files import Location
from tillworks.sources.scratch import materialize, scratch_scope
from tillworks.sources.shop import Shop
from tillworks.sources.store import DraftRelease, Release, Store, Table

CHECKPOINT_DIR = "checkpoint"
LAST_BATCH_KEY = "last_batch"
SOURCE_VERSION_KEY = "source_version"
NO_BATCH_ID = -1
BATCH_BYTES_PER_TASK = 128 * 2**20

BatchHandler = Callable[[DraftRelease, DataFrame], None]


@dataclass(frozen=True)
class Pace:
    """Trigger settings. By default, a stream processes all available data and then stops.

    A backlog is split into micro-batches sized to keep every task busy, so an interruption loses at
    most one batch of work. Set ``every``, e.g. '1 minute', to poll for new files until interrupted.
    """

    files_per_batch: int | None = None
    every: str | None = None


AVAILABLE_NOW = Pace()


class StreamRunner:
    """Streams the feeds in ``source``, storing output tables and the checkpoint in ``target``.

    ``shop`` is pinned to the source release on which the stream first started. A later release may
    already include the feed's changes, which a resumed stream would then apply twice.
    """

    def __init__(
        self, spark: SparkSession, source: str, target: str | None, trigger: Pace
    ):
        self._spark, self._pace = spark, trigger
        self._store = Store(spark, target)
        self._newest, self._checkpoint = (
            self._store.current(),
            self._store.folder / CHECKPOINT_DIR,
        )
        if LAST_BATCH_KEY in self._newest.notes and not self._checkpoint.exists():
            raise FileNotFoundError(
                f"{self._checkpoint} is missing; start over in a new target"
            )
        self.shop = Shop(spark, source, self._newest.notes.get(SOURCE_VERSION_KEY))
        if self.shop.folder.uri == self._store.folder.uri:
            raise ValueError("a stream needs a target of its own")

    def feed(self, name: str) -> DataFrame:
        """Read a table as a file stream with its declared schema."""
        table = self.shop.release.tables[name]
        rate_limit = {
            "maxBytesPerTrigger": task_count(self._spark) * BATCH_BYTES_PER_TASK
        }
        if self._pace.files_per_batch:
            rate_limit = {"maxFilesPerTrigger": self._pace.files_per_batch}
        reader = self._spark.readStream.schema(table.schema).options(**rate_limit)
        streams = (reader.parquet(self._stream_path(part)) for part in table.parts)
        return union_all(map(table.own_rows, streams))

    def follow(self, stream: DataFrame, handler: BatchHandler) -> Release:
        """Run a stream in update mode, publishing one release per micro-batch via ``handler``.

        The batch id is committed with the tables, so a batch that Spark replays after a restart is
        detected and skipped.
        """

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self._spark):
                # Consume replayed batches too, since that commits the streaming state. Read back
                # through the job's session because the stream's has adaptive execution disabled.
                materialized_df = materialize(batch_df, "batch", reader=self._spark)
                if batch_id > self._newest.notes.get(LAST_BATCH_KEY, NO_BATCH_ID):
                    self._publish(handler, materialized_df, batch_id)

        interval = self._pace.every
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            stream.writeStream.outputMode("update")
            .foreachBatch(commit_batch)
            .trigger(**trigger)
        )
        query = writer.start(checkpointLocation=self._checkpoint.uri)
        try:
            query.awaitTermination()
        finally:
            query.stop()

        if not self._newest.version:
            self._publish(handler, Table(stream.schema).read(self._spark), NO_BATCH_ID)
        return self._store.current()

    def _stream_path(self, part: str) -> str:
        """Convert a single file's path to a glob, as the file source needs a directory or glob."""
        if Location(self._spark, part).is_folder():
            return part
        return dirname(part) + "/{" + basename(part) + "}"

    def _publish(
        self, handler: BatchHandler, batch_df: DataFrame, batch_id: int
    ) -> None:
        with self._store.publish(after=self._newest) as release:
            handler(release, batch_df)
            release.notes |= {
                LAST_BATCH_KEY: batch_id,
                SOURCE_VERSION_KEY: self.shop.release.version,
            }
        self._newest = release


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row only in its first micro-batch, however late its duplicates arrive.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a heavily
    repeated row does not cause skew. ``current_timestamp`` is fixed per batch, even on replay.
    """
    grouped = stream.withColumn("arrival", current_timestamp()).groupBy(*stream.columns)
    flagged_df = grouped.agg((F.min("arrival") == F.max("arrival")).alias("is_new"))
    return flagged_df.where("is_new").drop("is_new")
