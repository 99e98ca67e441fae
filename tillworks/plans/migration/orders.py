"""Parse, normalize and reconcile the denormalized legacy order extract."""

from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, to_json

from tillworks.functions.dates import timestamp_literal
from tillworks.functions.money import coalesce_to_zero
from tillworks.functions.parsing import parse_price, parse_quantity, parse_timestamp
from tillworks.operators.constraints import (
    any_null,
    first_true,
    split,
    with_rejection_reason,
)
from tillworks.operators.joins import union_all
from tillworks.session import run_concurrently
from tillworks.sources.pruning import pruned_join
from tillworks.sources.scratch import materialize
from tillworks.sources.shop import Shop
from tillworks.sources.store import DraftRelease, Store

EXTRACT = "legacy_order_lines"
CONFLICTS = "conflicts"
LINE_KEY = ["order_id", "line_no"]


class Entity(NamedTuple):
    """An entity in the extract: its key and the attributes functionally dependent on that key."""

    name: str
    key: tuple[str, ...]
    attributes: tuple[str, ...]

    def address(self) -> list[Column]:
        """Return the key in a schema common to all entities; ``line_no`` is 0 except for lines."""
        return [
            lit(self.name).alias("entity"),
            col(self.key[0]).alias("entity_id"),
            (col("line_no") if "line_no" in self.key else lit(0)).alias("line_no"),
        ]


ENTITIES = (
    Entity("customer", ("customer_id",), ("customer_name", "customer_email")),
    Entity("supplier", ("supplier_id",), ("supplier_name",)),
    Entity(
        "product", ("product_id",), ("product_name", "category_name", "supplier_id")
    ),
    Entity(
        "order",
        ("order_id",),
        ("customer_id", "order_time", "status_name", "method_name"),
    ),
    Entity(
        "line", ("order_id", "line_no"), ("product_id", "quantity_text", "price_text")
    ),
)
LOOKUP_COLUMNS = ("category_name", "status_name", "method_name")


def parse_legacy_columns() -> dict[str, Column]:
    """Map target column names to expressions that parse the extract's text; null if invalid."""
    return {
        "order_ts": parse_timestamp("order_time"),
        "quantity": parse_quantity("quantity_text"),
        "unit_price": parse_price("price_text"),
    }


def stage_legacy_order_lines(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Parse the text extract into typed order lines and quarantine invalid rows.

    Publishes ``staged_order_lines`` and ``quarantined_order_lines``, which keeps the raw text and
    rejection reason. Returns each distinct row's parsed values and outcome.
    """
    shop = Shop(spark, source)
    shop.require(EXTRACT, each_file=True)
    key_columns = [*LINE_KEY, "customer_id", "product_id"]
    parsed_columns = parse_legacy_columns()
    rejection_rules = {
        "missing_key": any_null(key_columns),
        "bad_time": col("order_ts").isNull(),
        "bad_quantity": col("quantity").isNull(),
        "bad_price": col("unit_price").isNull(),
    }
    validated = materialize(
        with_rejection_reason(
            shop[EXTRACT].distinct().withColumns(parsed_columns), rejection_rules
        ),
        "parsed_lines",
    )
    staged, rejected = split(validated)
    with Store(spark, target).publish() as release:
        release.write_all(
            {
                "staged_order_lines": staged.drop(
                    "order_time", "quantity_text", "price_text"
                ),
                "quarantined_order_lines": rejected.drop(*parsed_columns),
            }
        )
    return validated.select(
        *key_columns,
        *parsed_columns,
        coalesce("reason", lit("staged")).alias("outcome"),
    )


def _attribute_versions(extract: DataFrame, entity: Entity) -> DataFrame:
    """Return each key's distinct attribute combinations with their ``source_rows`` counts."""
    keyed_rows = extract.dropna(subset=list(entity.key))
    return keyed_rows.groupBy(*entity.key, *entity.attributes).agg(
        count("*").alias("source_rows")
    )


def _write_entity_table(
    release: DraftRelease, extract: DataFrame, entity: Entity
) -> DataFrame:
    """Write an entity's table without conflicting keys, and return all keys with their counts."""
    key_stats = (
        _attribute_versions(extract, entity)
        .groupBy(*entity.key)
        .agg(
            F.sum("source_rows").alias("source_rows"),
            count("*").alias("versions"),
            F.min(struct(*entity.attributes)).alias("attributes"),
        )
    )
    key_stats = materialize(key_stats, f"{entity.name}_keys")
    consistent_rows = key_stats.where(col("versions") == 1)
    release.write(
        f"normalized_{entity.name}", consistent_rows.select(*entity.key, "attributes.*")
    )
    return key_stats


def _find_conflicts(
    extract: DataFrame, entity: Entity, key_stats: DataFrame
) -> DataFrame:
    conflicting_rows = extract.join(
        key_stats.where(col("versions") > 1), list(entity.key), "left_semi"
    )
    attributes = to_json(struct(*entity.attributes), {"ignoreNullFields": "false"})
    versions = _attribute_versions(conflicting_rows, entity)
    return versions.select(
        *entity.address(), attributes.alias("attributes"), "source_rows"
    )


def normalize_legacy_orders(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Split the denormalized extract into third-normal-form tables, excluding conflicting keys.

    Publishes ``normalized_<entity>`` tables, a table per lookup column, and ``conflicts`` with
    every version of each conflicting key. Attributes are compared exactly, without parsing. Returns
    each key's outcome; a conflict excludes only that key, not the rows that reference it.
    """
    shop = Shop(spark, source)
    shop.require(EXTRACT, each_file=True)
    extract = shop[EXTRACT]
    lookups = {
        f"{name}s": extract.select(name).dropna().distinct() for name in LOOKUP_COLUMNS
    }
    with Store(spark, target).publish() as release:
        write_tasks = [
            partial(_write_entity_table, release, extract, entity)
            for entity in ENTITIES
        ]
        key_stats = dict(
            zip(ENTITIES, run_concurrently(spark, *write_tasks), strict=True)
        )
        conflicts = union_all(
            _find_conflicts(extract, entity, key_stats[entity]) for entity in ENTITIES
        )
        release.write_all({**lookups, CONFLICTS: conflicts})

    outcome = first_true({"written": col("versions") == 1}, otherwise="conflict")
    return union_all(
        key_stats[entity].select(
            *entity.address(), "source_rows", "versions", outcome.alias("outcome")
        )
        for entity in ENTITIES
    )


def reconcile_legacy_orders(
    spark: SparkSession, source: str, migration_day: date = date(2023, 5, 1)
) -> DataFrame:
    """Reconcile the extract against the stored lines of orders placed before the migration.

    Lines are compared by product and quantity. A line is 'ambiguous' if the extract has conflicting
    rows for it.
    """
    shop = Shop(spark, source)
    line_values = struct("product_id", "quantity")
    legacy_lines = (
        shop[EXTRACT]
        .dropna(subset=LINE_KEY)
        .withColumn("quantity", parse_quantity("quantity_text"))
        .groupBy(*LINE_KEY)
        .agg(
            count("*").alias("legacy_rows"),
            F.min(line_values).alias("lowest"),
            F.max(line_values).alias("highest"),
        )
    )
    migrated_orders = shop["customer_orders"].where(
        col("order_ts") < timestamp_literal(migration_day)
    )
    stored_lines = pruned_join(
        shop["order_items"], migrated_orders, "order_id", "left_semi"
    )
    outcome_rules = {
        "only_stored": col("legacy_rows").isNull(),
        "only_legacy": col("product_id").isNull(),
        "ambiguous": col("lowest") != col("highest"),
        "same": col("lowest") == line_values,
    }
    return legacy_lines.join(stored_lines, LINE_KEY, "full").select(
        *LINE_KEY,
        *coalesce_to_zero("legacy_rows"),
        col("quantity").alias("stored_quantity"),
        first_true(outcome_rules, otherwise="differs").alias("outcome"),
    )
