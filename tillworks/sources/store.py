"""Atomic commits across multiple Parquet tables.

A job writes its tables to new directories under ``parts/`` and then commits one versioned manifest
to ``releases/``. Readers use the latest manifest, so they see all of a job's changes or none and
never block. Nothing is overwritten or deleted: a failed job leaves only unreferenced directories
and is safe to rerun.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from posixpath import dirname
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from tillworks.session import run_concurrently
from tillworks.sources.files import (
    Location,
    decoded_path,
    source_file_path,
    unique_name,
)
from tillworks.sources.pruning import pruned_join
from tillworks.sources.schemas import APPEND_ONLY_TABLES, SCHEMAS
from tillworks.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

PARTS_DIR = "parts"
RELEASES_DIR = "releases"
_MANIFEST_NAME_PATTERN = re.compile(r"(\d+)\.json")

Transform = Callable[[DataFrame], DataFrame]


class ConcurrentWriteError(RuntimeError):
    """Another job published a release after this one had read its input."""


class Table(NamedTuple):
    """A table made of the Parquet directories or files in ``parts``, minus ``replaced`` files."""

    schema: StructType
    parts: tuple[str, ...] = ()
    replaced: tuple[str, ...] = ()

    def read(self, spark: SparkSession) -> DataFrame:
        return self.own_rows(spark.read.schema(self.schema).parquet(*self.parts))

    def own_rows(self, df: DataFrame) -> DataFrame:
        """Filter out rows from replaced files and select only the declared columns.

        Extra partition columns would make duplicate rows look distinct.
        """
        if self.replaced:
            df = df.where(~source_file_path().isin(*self.replaced))
        return df.select(*self.schema.names)

    def separate_files(self, spark: SparkSession) -> list[str]:
        """List the table's active files, or return an empty list if it is partitioned.

        Partition values are stored in directory names, so those files cannot be read on their own.
        """
        files = sorted(
            {*map(decoded_path, self.read(spark).inputFiles())} - {*self.replaced}
        )
        parts = set(self.parts)
        return files if all(parts & {file, dirname(file)} for file in files) else []

    def with_parts(self, parts: Iterable[str]) -> Table:
        """Return a copy with the given parts, dropping ``replaced`` entries outside them."""
        parts = tuple(parts)
        return Table(
            self.schema, parts, tuple(f for f in self.replaced if dirname(f) in parts)
        )

    def read_unshared(self, spark: SparkSession, other: Table) -> DataFrame:
        """Read the files that are not shared with another version of this table."""
        files = set(self.separate_files(spark))
        if shared := files.intersection(other.separate_files(spark)):
            return Table(self.schema, tuple(sorted(files - shared))).read(spark)
        return self.read(spark)


@dataclass
class Release:
    """A snapshot of a store. ``notes`` holds lightweight metadata committed with the tables."""

    folder: Location
    version: int = 0
    tables: dict[str, Table] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.tables:
            raise KeyError(f"{self.folder} has no table {name}")
        return self.tables[name].read(self.folder.spark)

    def read_all(self) -> dict[str, DataFrame]:
        return {name: self[name] for name in sorted(self.tables)}


class DraftRelease(Release):
    """An uncommitted release. Its tables can be read back as soon as they are written."""

    def write(self, name: str, df: DataFrame, append: bool = False) -> DataFrame:
        """Overwrite or append to a table, and return the written rows read back from storage."""
        part = self._new_part(name)
        df.write.parquet(part)
        return self._add(name, Table(df.schema, (part,)), append)

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several independent tables concurrently."""
        writes = (partial(self.write, name, df) for name, df in tables.items())
        run_concurrently(self.folder.spark, *writes)

    def rewrite(self, name: str, parts: Sequence[str], transform: Transform) -> None:
        """Rewrite the given parts with ``transform``, keeping references to the other parts."""
        table, replaced = self.tables[name], set(parts)
        if not replaced <= set(table.parts):
            raise ValueError(f"only parts of {name} can be rewritten")
        self.tables[name] = table.with_parts(
            part for part in table.parts if part not in replaced
        )
        self._write_changed(name, table.with_parts(parts), transform)

    def amend(
        self, name: str, keys_df: DataFrame, column: str, transform: Transform
    ) -> None:
        """Update or delete rows by rewriting only the files that contain an id in ``keys_df``.

        ``transform`` must leave all other rows unchanged.
        """
        table = self.tables[name]
        files = table.separate_files(self.folder.spark)
        if not files or files == [table.parts[0]]:
            self.rewrite(name, table.parts, transform)
            return
        ids_with_paths = self[name].select(column, "_metadata.file_path")
        matched_df = pruned_join(ids_with_paths, keys_df, column, "left_semi").select(
            "file_path"
        )
        affected = tuple(
            sorted(decoded_path(uri) for (uri,) in matched_df.distinct().collect())
        )
        in_use = {
            path for file in {*files} - {*affected} for path in (file, dirname(file))
        }
        if name in APPEND_ONLY_TABLES:
            # Keep the directory even if all its files are replaced, since more may arrive.
            in_use |= {*table.parts} - {*affected}
        updated_table = table._replace(replaced=table.replaced + affected)
        self.tables[name] = updated_table.with_parts(
            part for part in table.parts if part in in_use
        )
        self._write_changed(name, Table(table.schema, affected), transform)

    def _write_changed(self, name: str, source: Table, transform: Transform) -> None:
        if source.parts:
            df = source.read(self.folder.spark)
            self.write(name, transform(df).select(*df.columns), append=True)

    def write_split(
        self,
        validated_df: DataFrame,
        accepted: str,
        rejected: str,
        order: Sequence[str] = (),
    ) -> None:
        """Write rows with no ``reason`` to ``accepted`` and others to ``rejected`` in one pass."""
        part = self._new_part(accepted)
        outcome = when(col("reason").isNull(), "accepted").otherwise("rejected")
        labeled_df = validated_df.withColumn("side", outcome).sortWithinPartitions(
            "side", *order
        )
        labeled_df.write.partitionBy("side").parquet(part)
        written = Location(self.folder.spark, part).names()
        for name, subdir, schema in (
            (accepted, "side=accepted", validated_df.drop("reason").schema),
            (rejected, "side=rejected", validated_df.schema),
        ):
            self.tables[name] = Table(
                schema, (f"{part}/{subdir}",) if subdir in written else ()
            )

    def _new_part(self, name: str) -> str:
        return f"{self.folder}/{PARTS_DIR}/{unique_name(name)}"

    def _add(self, name: str, written: Table, append: bool) -> DataFrame:
        existing = (
            self.tables[name] if append and name in self else Table(written.schema)
        )
        self.tables[name] = Table(
            written.schema, existing.parts + written.parts, existing.replaced
        )
        return written.read(self.folder.spark)


class Store:
    """A directory of releases. Without a path, it is temporary and ends with the application."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.folder = Location(spark, path or new_scratch_path(spark, "trial"))

    def versions(self) -> list[int]:
        matches = map(
            _MANIFEST_NAME_PATTERN.fullmatch, (self.folder / RELEASES_DIR).names()
        )
        return sorted(int(match[1]) for match in matches if match)

    def current(self) -> Release:
        return self.release(max(self.versions(), default=0))

    def release(self, version: int) -> Release:
        """Load a release by version. Version 0 consists of the plain ``<table>.parquet`` files."""
        if not version:
            return Release(self.folder, tables=self._plain_tables())
        manifest = json.loads(self._manifest(version).read_text())
        tables = {
            name: Table(
                StructType.fromJson(table["schema"]),
                tuple(map(self._resolve, table["parts"])),
                tuple(map(self._resolve, table.get("replaced", ()))),
            )
            for name, table in manifest["tables"].items()
        }
        return Release(self.folder, version, tables, manifest["notes"])

    @contextmanager
    def publish(
        self, after: Release | None = None, fresh: bool = False
    ) -> Iterator[DraftRelease]:
        """Yield a draft of the release that follows ``after`` and commit it if the block succeeds.

        ``after`` defaults to the current release. The draft inherits its tables and notes unless
        ``fresh`` is set.
        """
        previous = after or self.current()
        draft = DraftRelease(self.folder, previous.version + 1)
        if not fresh:
            draft.tables.update(previous.tables)
            draft.notes.update(previous.notes)
        yield draft
        self._commit(draft)
        changed = [
            name
            for name in draft.tables
            if draft.tables[name] != previous.tables.get(name)
        ]
        log.info(
            "Published version %d of %s: %s",
            draft.version,
            self.folder,
            sorted(changed),
        )

    def stale_parts(self, keep: int = 1) -> list[str]:
        """List the paths not referenced by the last ``keep`` releases, for a retention job.

        Call this only while no job is writing to the store: uncommitted parts are listed too.
        """
        if keep < 1:
            raise ValueError("the current release is always kept")
        releases = map(self.release, self.versions()[-keep:])
        tables = [table for release in releases for table in release.tables.values()]
        # Map each referenced part to the files replaced in every table that references it.
        used: dict[str, set[str]] = {}
        for table in tables:
            for part in table.parts:
                replaced = set(table.with_parts([part]).replaced)
                used[part] = used.get(part, replaced) & replaced
        ancestor_dirs = {
            part[: slash.start()] for part in used for slash in re.finditer("/", part)
        }

        def find_unused(parent: Location) -> Iterator[str]:
            for name in parent.names():
                path = f"{parent}/{name}"
                if used.get(path):
                    yield from sorted(
                        used[path] & {f"{path}/{f}" for f in (parent / name).names()}
                    )
                elif path not in used and not name.startswith("_"):
                    yield from (
                        find_unused(parent / name) if path in ancestor_dirs else [path]
                    )

        return list(find_unused(self.folder / PARTS_DIR))

    def _plain_tables(self) -> dict[str, Table]:
        entries = self.folder.names()
        return {
            name: Table(schema, (f"{self.folder}/{name}.parquet",))
            for name, schema in SCHEMAS.items()
            if f"{name}.parquet" in entries
        }

    def _commit(self, draft: DraftRelease) -> None:
        # Use relative paths for the store's own parts so that the directory can be moved.
        tables = {
            name: {
                "schema": table.schema.jsonValue(),
                "parts": [self._relative(part) for part in table.parts],
                "replaced": [self._relative(file) for file in table.replaced],
            }
            for name, table in sorted(draft.tables.items())
        }
        manifest = json.dumps({"tables": tables, "notes": draft.notes}, indent=1)
        try:
            self._manifest(draft.version).create_text(manifest)
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"another job published version {draft.version} of {self.folder}; run again"
            ) from error

    def _manifest(self, version: int) -> Location:
        return self.folder / f"{RELEASES_DIR}/{version:010d}.json"

    def _relative(self, part: str) -> str:
        is_internal = part.startswith(f"{self.folder}/{PARTS_DIR}/")
        return part.removeprefix(f"{self.folder}/") if is_internal else part

    def _resolve(self, part: str) -> str:
        return f"{self.folder}/{part}" if part.startswith(f"{PARTS_DIR}/") else part
