"""Role-based extracts that contain only the data each role needs.

A policy maps each role to its tables, and each table to its ``columns`` and, optionally, a scope
name in ``rows`` and a SQL condition in ``where``. Anything not listed is excluded. The job only
builds the extracts; storage permissions must restrict each role to its own folder.
"""

import re
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import Any, NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillworks.operators.joins import union_all
from tillworks.operators.profile import exact_profile
from tillworks.session import run_concurrently
from tillworks.sources.codes import PENDING
from tillworks.sources.files import Location
from tillworks.sources.schemas import get_id_column
from tillworks.sources.shop import Shop
from tillworks.sources.store import PARTS_DIR, Release, Store

Policy = Mapping[str, Mapping[str, Mapping[str, Any]]]

DEFAULT_POLICY: Policy = {
    "analyst": {
        "customers": {
            "columns": ["customer_id", "date_of_birth"],
            "rows": "active_customers",
        },
        "customer_orders": {
            "columns": ["order_id", "customer_id", "order_ts"],
            "rows": "active_customers",
        },
    },
    "warehouse": {
        "inventory": {"columns": ["product_id", "stock_qty"]},
        "order_items": {
            "columns": ["order_id", "line_no", "product_id", "quantity"],
            "rows": "pending_orders",
        },
    },
    "support": {
        "customers": {"columns": ["customer_id", "full_name", "email", "is_active"]}
    },
}
ROLE_NAME = re.compile(r"[A-Za-z][A-Za-z0-9_-]*")
ROLE = "role"
EDITION_NAME = re.compile(r"edition-(\d+)")


class RowScope(NamedTuple):
    """A row-level filter on ``table`` that also restricts the tables referencing it."""

    table: str
    condition: Callable[[Shop], Column]


SCOPES = {
    "active_customers": RowScope("customers", lambda shop: col("is_active")),
    "pending_orders": RowScope(
        "customer_orders", lambda shop: shop.codes.is_named("status_id", PENDING)
    ),
}


class PolicyError(ValueError):
    """A policy is invalid or references something that does not exist."""


class RevokedDataError(RuntimeError):
    """The ``folders`` of earlier editions still contain data that their role may no longer access."""

    def __init__(self, edition: Location, folders: list[str]):
        super().__init__(
            f"{edition} is published, but purge the withdrawn {', '.join(folders)}"
        )
        self.folders = folders


def _apply_grant(shop: Shop, table: str, grant: Mapping[str, Any]) -> DataFrame:
    if table not in shop:
        raise PolicyError(f"unknown table {table}")
    df, columns = shop[table], grant.get("columns")
    if not columns or set(grant) - {"columns", "rows", "where"}:
        raise PolicyError(
            f"the grant on {table} must have columns, and may have rows and where"
        )
    if unknown_columns := set(columns) - set(df.columns):
        raise PolicyError(
            f"unknown columns in {table}: {', '.join(sorted(unknown_columns))}"
        )
    if "rows" in grant:
        scope = SCOPES.get(grant["rows"])
        if scope is None or get_id_column(scope.table) not in df.columns:
            raise PolicyError(f"no scope {grant['rows']} applies to {table}")
        allowed = shop[scope.table].where(scope.condition(shop))
        if table == scope.table:
            df = allowed
        else:
            df = df.join(allowed, get_id_column(scope.table), "left_semi")
    try:
        return df.where(grant.get("where", "true")).select(*columns)
    except AnalysisException as error:
        raise PolicyError(
            f"the condition on {table} is unsound: {error.getMessage()}"
        ) from error


def build_role_extracts(shop: Shop, policy: Policy) -> dict[str, dict[str, DataFrame]]:
    """Build each role's extracts. Raises ``PolicyError`` if any part of the policy is invalid."""
    if not any(policy.values()):
        raise PolicyError("the policy grants nothing")
    if invalid_roles := [role for role in policy if not ROLE_NAME.fullmatch(role)]:
        raise PolicyError(f"roles cannot name folders: {', '.join(invalid_roles)}")
    return {
        role: {
            table: _apply_grant(shop, table, grant) for table, grant in grants.items()
        }
        for role, grants in policy.items()
    }


def _publish(edition: Location, role: str, tables: Mapping[str, DataFrame]) -> Release:
    with Store(edition.spark, f"{edition}/{role}").publish(fresh=True) as release:
        release.write_all(tables)
        release.notes[ROLE] = role
    return release


def _is_granted(part_dir: Location, granted: DataFrame | None) -> bool:
    """Check that an extract has only granted columns and rows. Partial writes fail as unverifiable."""
    if granted is None or "_SUCCESS" not in part_dir.names():
        return False
    extract = part_dir.spark.read.parquet(part_dir.uri)
    if not set(extract.columns) <= set(granted.columns):
        return False
    return extract.subtract(granted.select(*extract.columns)).isEmpty()


def _find_revoked_folders(
    edition: Location, extracts: Mapping[str, Mapping[str, DataFrame]]
) -> Iterator[str]:
    """Yield the role folders of an earlier edition that contain data not in ``extracts``."""
    for role in edition.names():
        parts_dir = edition / role / PARTS_DIR
        tables = extracts.get(role, {})
        for name in parts_dir.names():
            if not _is_granted(parts_dir / name, tables.get(name.rpartition("-")[0])):
                yield f"{edition}/{role}"
                break


def publish_role_extracts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish each role's extracts to a new ``<target>/edition-<n>/<role>`` and profile them.

    That folder contains only what the current policy grants. The job never deletes output from
    earlier runs. Instead, after publishing the new edition, it raises ``RevokedDataError`` if an
    earlier edition still contains a table, column or row that is no longer granted to its role.
    """
    extracts = build_role_extracts(Shop(spark, source), policy)
    root = Store(spark, target).folder
    edition_matches = list(filter(None, map(EDITION_NAME.fullmatch, root.names())))
    edition = (
        root
        / f"edition-{max((int(match[1]) for match in edition_matches), default=0) + 1}"
    )
    releases = run_concurrently(
        spark, *[partial(_publish, edition, *item) for item in extracts.items()]
    )
    if folders := [
        folder
        for match in edition_matches
        for folder in _find_revoked_folders(root / match[0], extracts)
    ]:
        raise RevokedDataError(edition, folders)
    return union_all(
        exact_profile(df).select(
            lit(release.notes[ROLE]).alias("role_name"),
            lit(table).alias("table_name"),
            "column_name",
            "row_count",
            "distinct_values",
        )
        for release in releases
        for table, df in release.read_all().items()
    )
