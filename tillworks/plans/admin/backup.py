"""Create, verify and restore full and differential backups.

A backup is a release whose manifest also records each table's row count and checksum. The manifest
is written last, so an interrupted backup is never visible.
"""

from collections.abc import Mapping
from datetime import datetime
from functools import partial
from typing import Any

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillworks.operators.diff import apply_diff, table_diff
from tillworks.operators.fingerprints import fingerprints
from tillworks.operators.joins import union_all
from tillworks.operators.profile import exact_profile
from tillworks.session import run_concurrently
from tillworks.sources.schemas import (
    LEGACY_EXPORT_TABLES,
    AUTH_AND_MODERATION_TABLES,
    UNIQUE_KEYS,
    SchemaError,
)
from tillworks.sources.shop import Shop, file_schema
from tillworks.sources.store import PARTS_DIR, RELEASES_DIR, Release, Store

STORED_TABLES = (
    "lookup_codes",
    "customers",
    "suppliers",
    "products",
    "inventory",
    "customer_orders",
    "order_items",
)
# These are stored alongside the database but belong to other systems, and some contain passwords.
EXCLUDED_TABLES = (
    "status_changes",
    "service_requests",
    *LEGACY_EXPORT_TABLES,
    *AUTH_AND_MODERATION_TABLES,
)
CONTENTS = "contents"
DIFFERENTIAL = "differential"
TAKEN_AT = "taken_at"


class BackupError(RuntimeError):
    """Raised when a backup is incomplete or does not match its manifest."""


def _fingerprint_tables(tables: Mapping[str, DataFrame]) -> dict[str, dict[str, Any]]:
    return {
        name: fingerprint._asdict()
        for name, fingerprint in fingerprints(tables).items()
    }


def _verify_fingerprints(
    tables: Mapping[str, DataFrame], expected: Mapping[str, Any]
) -> None:
    actual = _fingerprint_tables(tables)
    mismatched = sorted(
        name for name in {*actual, *expected} if actual.get(name) != expected.get(name)
    )
    if mismatched:
        raise BackupError(f"row count or checksum differs for {', '.join(mismatched)}")


def _rebuild_from_differential(
    full: Release, differential: Release
) -> dict[str, DataFrame]:
    """Apply a differential to its full backup and verify the result against its fingerprints."""
    tables = differential.read_all()
    metadata = differential.notes[DIFFERENTIAL]
    if metadata.get("full_contents", full.notes[CONTENTS]) != full.notes[CONTENTS]:
        raise BackupError(
            f"{differential.folder} was not taken from the backup in {full.folder}"
        )
    for name, key in metadata["keys"].items():
        tables[name] = apply_diff(full[name], tables[name], key)
    _verify_fingerprints(tables, metadata[CONTENTS])
    return tables


def write_backup(store: Store, tables: Mapping[str, DataFrame]) -> Release:
    """Copy tables into a store and publish them after verifying the copy against the source."""
    with store.publish(fresh=True) as backup:
        write_task = partial(backup.write_all, tables)
        fingerprint_task = partial(_fingerprint_tables, tables)
        _, backup.notes[CONTENTS] = run_concurrently(
            store.folder.spark, write_task, fingerprint_task
        )
        _verify_fingerprints(backup.read_all(), backup.notes[CONTENTS])
    return backup


def write_differential(
    store: Store,
    full: Release,
    tables: Mapping[str, DataFrame],
    taken_at: datetime | None = None,
) -> Release:
    """Back up only the rows in which ``tables`` differ from a full backup.

    The manifest references the full backup, and is published after verifying that the two backups
    reproduce ``tables``. A table is copied in full if it has no unique key, is missing from the
    full backup or has a different schema there. ``taken_at`` is the time up to which the status
    log has been applied to the tables.
    """
    if CONTENTS not in full.notes or DIFFERENTIAL in full.notes:
        raise BackupError(f"{full.folder} holds no complete full backup")
    keys = {
        name: list(UNIQUE_KEYS[name])
        for name, df in tables.items()
        if name in UNIQUE_KEYS and name in full and full[name].dtypes == df.dtypes
    }
    changes = {
        name: table_diff(full[name], tables[name], key) for name, key in keys.items()
    }
    metadata = {
        "full_backup": full.folder.uri,
        "full_version": full.version,
        "full_contents": full.notes[CONTENTS],
        TAKEN_AT: taken_at and taken_at.isoformat(),
        "keys": keys,
        CONTENTS: _fingerprint_tables(tables),
    }
    with store.publish(fresh=True) as backup:
        backup.write_all({**tables, **changes})
        backup.notes = {
            DIFFERENTIAL: metadata,
            CONTENTS: _fingerprint_tables(backup.read_all()),
        }
        _rebuild_from_differential(full, backup)
    return backup


def verify(backup: Release) -> None:
    """Raise ``BackupError`` unless the files match the manifest's schemas, counts and checksums."""
    if CONTENTS not in backup.notes:
        raise BackupError(f"{backup.folder} holds no complete backup")
    spark = backup.folder.spark
    try:
        schema_tasks = [
            partial(file_schema, spark, *table) for table in backup.tables.items()
        ]
        for name, schema in zip(
            backup.tables, run_concurrently(spark, *schema_tasks), strict=True
        ):
            if schema.simpleString() != backup.tables[name].schema.simpleString():
                raise BackupError(f"the schema of {name} differs from the manifest")
        _verify_fingerprints(backup.read_all(), backup.notes[CONTENTS])
    except (Py4JJavaError, PySparkException, SchemaError) as error:
        raise BackupError(f"a file in {backup.folder} is missing or damaged") from error


def read_verified(backup: Release, full: Release | None = None) -> dict[str, DataFrame]:
    """Verify a full or differential backup and return the complete tables.

    A differential is applied to ``full``, which defaults to the backup its manifest references.
    """
    verify(backup)
    if metadata := backup.notes.get(DIFFERENTIAL):
        if full is None:
            full = Store(backup.folder.spark, metadata["full_backup"]).release(
                metadata["full_version"]
            )
        verify(full)
        return _rebuild_from_differential(full, backup)
    return backup.read_all()


def require_replaceable(target: Store, replace: bool) -> Release:
    """Return the target's current release, or raise if it is in use and ``replace`` is not set.

    Files left by an interrupted restore can always be replaced.
    """
    current = target.current()
    if not replace and (
        current.version or set(target.folder.names()) - {PARTS_DIR, RELEASES_DIR}
    ):
        raise FileExistsError(
            f"{target.folder} is in use; set replace to restore over it"
        )
    return current


def restore(backup: Release, target: Store, replace: bool = False) -> Release:
    """Verify a backup, copy its tables to ``target``, verify the copy and publish only that."""
    current = require_replaceable(target, replace)
    tables = read_verified(backup)
    with target.publish(after=current, fresh=True) as restored:
        restored.write_all(tables)
        _verify_fingerprints(
            restored.read_all(), backup.notes.get(DIFFERENTIAL, backup.notes)[CONTENTS]
        )
    return restored


def _database_tables(shop: Shop) -> dict[str, DataFrame]:
    if missing := [name for name in STORED_TABLES if name not in shop]:
        raise SchemaError(f"{shop.folder} lacks the tables {', '.join(missing)}")
    names = [name for name in shop.release.tables if name not in EXCLUDED_TABLES]
    tables = run_concurrently(
        shop.spark, *[partial(shop.as_stored, name) for name in names]
    )
    return dict(zip(names, tables, strict=True))


def _manifest(backup: Release) -> DataFrame:
    entries = [
        {
            "table_name": name,
            "row_count": fingerprint["row_count"],
            "column_names": ",".join(backup.tables[name].schema.names),
            "checksum": fingerprint["checksum"],
        }
        for name, fingerprint in backup.notes[CONTENTS].items()
    ]
    return backup.folder.spark.createDataFrame(pa.Table.from_pylist(entries))


def backup_database(
    spark: SparkSession, source: str, backup: str | None = None
) -> DataFrame:
    """Write a full backup of the database, exactly as stored, to the ``backup`` folder.

    Excludes the status and request logs, legacy exports, and authentication and moderation tables.
    Returns the manifest: each table's row count, columns and checksum.
    """
    return _manifest(
        write_backup(Store(spark, backup), _database_tables(Shop(spark, source)))
    )


def backup_changes(
    spark: SparkSession,
    source: str,
    full_backup: str,
    backup: str | None = None,
    taken_at: datetime | None = None,
) -> DataFrame:
    """Write only the rows changed since a full backup to the ``backup`` folder.

    Restoring that folder rebuilds the database from both backups. To use it with
    ``recover_from_backups``, set ``taken_at`` to the time up to which the status log has been
    applied. Returns the manifest of the differential.
    """
    full = Store(spark, full_backup).current()
    tables = _database_tables(Shop(spark, source))
    return _manifest(write_differential(Store(spark, backup), full, tables, taken_at))


def verify_backup(spark: SparkSession, backup: str) -> DataFrame:
    """Check that the latest backup in a folder can be restored, without writing anything.

    Fails if any file in the backup, or in the full backup it depends on, is missing or has changed.
    Returns the manifest.
    """
    latest = Store(spark, backup).current()
    read_verified(latest)
    return _manifest(latest)


def restore_backup(
    spark: SparkSession,
    backup: str,
    target: str | None = None,
    replace: bool = False,
    profile: bool = False,
) -> DataFrame:
    """Verify the latest backup in a folder, restore it to ``target`` and verify the copy.

    An invalid backup leaves the target untouched, and a target in use requires ``replace``. Returns
    the backup's manifest, or with ``profile`` the row, null and distinct counts of every column.
    """
    latest = Store(spark, backup).current()
    restored = restore(latest, Store(spark, target), replace)
    if not profile:
        return _manifest(latest)
    return union_all(
        exact_profile(df).select(lit(name).alias("table_name"), "*")
        for name, df in restored.read_all().items()
    )


def restore_database(
    spark: SparkSession,
    source: str,
    backup: str | None = None,
    target: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Run a recovery drill: back up the database, then restore it to a standby location.

    Only a dry run (no ``target``) overwrites without ``replace``. Returns the row, null and
    distinct counts of every restored column.
    """
    backup_uri = Store(spark, backup).folder.uri
    backup_database(spark, source, backup_uri)
    return restore_backup(
        spark, backup_uri, target, replace or target is None, profile=True
    )
