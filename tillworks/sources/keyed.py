"""Merge-on-read tables that support upserts without rewriting the whole table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import IntegralType

from tillworks.sources.files import Location
from tillworks.sources.pruning import pruned
from tillworks.sources.scratch import materialize
from tillworks.sources.store import Transform, DraftRelease, Release

VERSION = "row_version"
REMOVED = "row_removed"
MAX_PARTS = 32


def append(
    draft: DraftRelease,
    name: str,
    rows: DataFrame,
    compact: Transform = lambda rows: rows,
) -> DataFrame:
    """Append a small batch to a table and return the written rows.

    Once the table reaches ``MAX_PARTS`` parts, the newer ones are first compacted with ``compact``.
    Old parts larger than all later parts combined are skipped to limit write amplification.
    """
    if name in draft and len(parts := draft.tables[name].parts) >= MAX_PARTS:
        sizes = [Location(draft.folder.spark, part).size() for part in parts]
        start = 0
        while start < MAX_PARTS // 2 and sizes[start] > sum(sizes[start + 1 :]):
            start += 1
        draft.rewrite(name, parts[start:], compact)
    return draft.write(name, rows, append=True)


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key. Upserts append changed rows; reads use the latest version."""

    name: str
    key: Sequence[str]

    def read(self, release: Release, among: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to ``among`` on shared key columns."""
        df = release[self.name]
        if among is not None:
            join_keys = [column for column in self.key if column in among.columns]
            if isinstance(df.schema[join_keys[0]].dataType, IntegralType):
                df = pruned(df, among, join_keys[0])
            df = df.join(among.select(*join_keys), join_keys, "left_semi").select(
                *df.columns
            )
        if len(release.tables[self.name].parts) > 1:
            df = self._newest(df)
        return df.where(~col(REMOVED)).drop(VERSION, REMOVED)

    def upsert(
        self, draft: DraftRelease, rows: DataFrame, withdrawn: DataFrame | None = None
    ) -> DataFrame:
        """Upsert ``rows``, delete the keys in ``withdrawn`` and return the upserted rows.

        ``rows`` and ``withdrawn`` must not share any keys.
        """
        changes = rows.withColumn(REMOVED, lit(False))
        if withdrawn is not None and self.name in draft:
            changes = changes.unionByName(withdrawn.withColumn(REMOVED, lit(True)))
        versioned_df = changes.withColumn(VERSION, lit(draft.version))
        written_df = append(draft, self.name, versioned_df, self._newest)
        return written_df.where(~col(REMOVED)).drop(VERSION, REMOVED)

    def accumulate(
        self, draft: DraftRelease, rows: DataFrame, **agg_funcs: Callable[[str], Column]
    ) -> None:
        """Merge ``rows`` into the stored aggregates. Columns not in ``agg_funcs`` are summed."""
        types = {
            field.name: field.dataType
            for field in rows.schema
            if field.name not in self.key
        }
        if self.name in draft:
            rows = materialize(rows, self.name)
            rows = rows.unionByName(self.read(draft, among=rows))
        aggs = [
            agg_funcs.get(name, F.sum)(name).cast(types[name]).alias(name)
            for name in types
        ]
        self.upsert(draft, rows.groupBy(*self.key).agg(*aggs))

    def _newest(self, rows: DataFrame) -> DataFrame:
        """Return the latest version of each key.

        Tombstones are retained because an older part may still contain the deleted rows.
        """
        value_cols = [column for column in rows.columns if column not in self.key]
        latest_df = rows.groupBy(*self.key).agg(
            max_by(struct(*value_cols), VERSION).alias("newest")
        )
        return latest_df.select(*self.key, "newest.*").select(*rows.columns)
