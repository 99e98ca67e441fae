"""Load the database from raw files, enforcing all of its constraints."""

from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, lit, when, xxhash64

from tillworks.functions.money import line_total, sum_amounts
from tillworks.operators.constraints import (
    any_null,
    any_true,
    with_orphan_flag,
    with_rejection_reason,
)
from tillworks.operators.dealing import Partitioner
from tillworks.operators.joins import union_all
from tillworks.rules.catalogue import has_valid_price
from tillworks.rules.lines import line_partitioner
from tillworks.rules.reviews import (
    REVIEWS,
    delivered_purchases,
    has_valid_rating,
    with_eligibility,
)
from tillworks.session import run_concurrently
from tillworks.sources.codes import LookupCodes
from tillworks.sources.schemas import (
    LEGACY_EXPORT_TABLES,
    FEED_TABLES,
    FOREIGN_KEYS,
    AUTH_AND_MODERATION_TABLES,
    REQUIRED_COLUMNS,
    UNIQUE_KEYS,
    get_id_column,
)
from tillworks.sources.scratch import materialize
from tillworks.sources.shop import Shop
from tillworks.sources.store import DraftRelease, Store

LOOKUP = "lookup_codes"
SUBMISSIONS = "review_submissions"
# Raw tables grouped into load stages. Each stage depends only on earlier stages.
LOAD_STAGES = (
    (LOOKUP, "customers", "suppliers"),
    ("products", "customer_orders"),
    ("inventory", "order_items"),
    (SUBMISSIONS,),
)
REQUIRED = {**REQUIRED_COLUMNS, SUBMISSIONS: ("rating",)}
CHECKS = {"products": has_valid_price, SUBMISSIONS: has_valid_rating}
NO_PARENT = "no_parent"


def _loaded_name(table: str) -> str:
    return REVIEWS if table == SUBMISSIONS else table


def _quarantine_name(table: str) -> str:
    return f"quarantined_{table}"


def _with_reference_flags(
    raw: Shop, database: DraftRelease, table: str, partitioner: Partitioner
) -> DataFrame:
    """Check a raw table against the loaded tables, adding ``is_orphan`` and, for reviews, ``is_eligible``."""
    df = raw[table]
    if table == SUBMISSIONS:
        orders = database["customer_orders"]
        lines = database["order_items"]
        purchases = delivered_purchases(orders, line_partitioner(lines), raw.codes)
        df = with_eligibility(df.distinct(), purchases)
    parent_keys = {
        column: database[parent].select(get_id_column(parent))
        for column, parent in FOREIGN_KEYS.get(table, ())
        if parent != LOOKUP
    }
    return with_orphan_flag(df, parent_keys, "is_orphan", partitioner)


def with_null_key_salt(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Add the salt column ``scatter`` so that null keys do not all land in one partition."""
    return df.withColumn("scatter", when(any_null(key_columns), xxhash64(*df.columns)))


def constraint_violations(table: str, codes: LookupCodes) -> dict[str, Column]:
    """Map each rejection reason to its condition. Requires the reference flags and ``scatter``."""
    key_columns = UNIQUE_KEYS[_loaded_name(table)]
    foreign_keys = dict(FOREIGN_KEYS.get(table, ()))
    unknown_codes = [
        ~codes.is_known(column)
        for column in foreign_keys
        if foreign_keys[column] == LOOKUP
    ]
    return {
        "missing_value": any_null(
            [*key_columns, *REQUIRED.get(table, ()), *foreign_keys]
        ),
        "check_failed": ~CHECKS[table]() if table in CHECKS else lit(False),
        NO_PARENT: any_true([col("is_orphan"), *unknown_codes]),
        "not_eligible": ~col("is_eligible") if table == SUBMISSIONS else lit(False),
        "duplicate_key": count("*").over(Window.partitionBy(*key_columns, "scatter"))
        > 1,
    }


def _load_table(raw: Shop, database: DraftRelease, table: str) -> None:
    """Validate a table against its loaded parents, then write the valid and quarantined rows."""
    key_columns = UNIQUE_KEYS[_loaded_name(table)]
    partitioner = Partitioner.of(raw[table])
    # A single shuffle deduplicates rows, detects duplicate keys and range-partitions the output,
    # which lets later jobs prune files by key.
    salted = with_null_key_salt(
        _with_reference_flags(raw, database, table, partitioner), key_columns
    )
    deduplicated = partitioner.in_ranges(salted, *key_columns, "scatter").distinct()
    validated = with_rejection_reason(
        deduplicated, constraint_violations(table, raw.codes)
    )
    validated = validated.select(*raw[table].columns, "reason")
    database.write_split(
        validated, _loaded_name(table), _quarantine_name(table), order=key_columns
    )
    if table == LOOKUP:
        database.write_all(_codes_by_kind(database[LOOKUP]))


def _codes_by_kind(codes: DataFrame) -> dict[str, DataFrame]:
    return {
        f"codes_{kind}": codes.where(col("code_kind") == kind).drop("code_kind")
        for (kind,) in codes.select("code_kind").distinct().collect()
    }


def load_shop_database(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Create the shop database from raw files, enforcing constraints and quarantining invalid rows.

    A row is quarantined with the first reason that applies: 'missing_value', 'check_failed' (price
    or rating), 'no_parent' (checked against loaded rows, so rejections cascade), 'not_eligible' (a
    review without a delivery) or 'duplicate_key' (a different row has the same key). Exact
    duplicates count once. The seven entity tables, ``lookup_codes``, one ``codes_<kind>`` table per
    code kind and the ``quarantined_<table>`` tables are published atomically, each sorted by key.
    The feeds and exports in ``source`` are linked, so every other job can run on the new database.
    Returns the row count per raw table and outcome.
    """
    raw = Shop(spark, source)
    tables = [table for stage in LOAD_STAGES for table in stage]
    raw.require(*tables, each_file=True)
    with Store(spark, target).publish(fresh=True) as database:
        for stage in LOAD_STAGES:
            run_concurrently(
                spark, *[partial(_load_table, raw, database, table) for table in stage]
            )
        for name in raw.release.tables.keys() & {
            *FEED_TABLES,
            *LEGACY_EXPORT_TABLES,
            *AUTH_AND_MODERATION_TABLES,
        }:
            database.tables[name] = raw.release.tables[name]

    outcomes = union_all(
        df.select(lit(table).alias("table_name"), outcome.alias("outcome"))
        for table in tables
        for df, outcome in (
            (database[_loaded_name(table)], lit("loaded")),
            (database[_quarantine_name(table)], col("reason")),
        )
    )
    return outcomes.groupBy("table_name", "outcome").agg(count("*").alias("row_count"))


def _blocked_totals() -> dict[str, Column]:
    return {
        "blocked_lines": F.sum("blocked_lines"),
        "blocked_value": sum_amounts(col("blocked_value")),
    }


def _unloaded_parents(
    database: Shop, orphans: DataFrame, foreign_key: str, parent: str
) -> DataFrame:
    """Aggregate orphan totals by unloaded parent, adding the parent's ``reason`` and foreign keys."""
    key = get_id_column(parent)
    parent_foreign_keys = dict(FOREIGN_KEYS.get(parent, ()))
    loaded = database[parent].select(key)
    rejected = database[_quarantine_name(parent)]
    row_count = union_all(df.select() for df in (orphans, loaded, rejected)).count()
    partitioner = Partitioner.of(orphans, rows=row_count)
    first_values = {name: first(name) for name in ("reason", *parent_foreign_keys)}
    return (
        partitioner.aggregate(orphans, [foreign_key], **_blocked_totals())
        .withColumnRenamed(foreign_key, key)
        .join(partitioner.deal(loaded, key), key, "left_anti")
        .join(
            Partitioner.of(rejected, rows=row_count).aggregate(
                rejected, [key], **first_values
            ),
            key,
            "left",
        )
        .fillna({"reason": "absent"})
    )


def _trace_root_causes(
    database: Shop, table: str, orphans: DataFrame
) -> Iterator[DataFrame]:
    """Attribute orphan totals to unloaded parents, recursing when those parents are also orphans."""
    for column, parent in FOREIGN_KEYS.get(table, ()):
        # Materialize each step; otherwise a single task of the union would run every step's joins.
        unloaded = materialize(
            _unloaded_parents(database, orphans, column, parent), "unloaded"
        )
        root_causes = unloaded.where(col("reason") != NO_PARENT)
        row_id = col(get_id_column(parent))
        yield root_causes.withColumns({"table_name": lit(parent), "row_id": row_id})
        yield from _trace_root_causes(
            database, parent, unloaded.where(col("reason") == NO_PARENT)
        )


def quarantine_root_causes(spark: SparkSession, source: str) -> DataFrame:
    """Trace cascading order line rejections back to the rows that need fixing.

    For example, a customer without a birth date blocks all of their orders. Each such row, or
    'absent' ID, is listed with the count and value of the lines it blocks; a line with two causes
    counts under both. ``source`` is a loaded database, or raw files to load as a dry run.
    """
    database = Shop(spark, source)
    if _quarantine_name("order_items") not in database:
        dry_run_uri = Store(spark).folder.uri
        load_shop_database(spark, source, dry_run_uri)
        database = Shop(spark, dry_run_uri)
    lines = database[_quarantine_name("order_items")].where(col("reason") == NO_PARENT)
    lines = lines.withColumns({"blocked_lines": lit(1), "blocked_value": line_total()})
    causes = union_all(_trace_root_causes(database, "order_items", lines))
    totals = [total.alias(name) for name, total in _blocked_totals().items()]
    group_keys = ["table_name", "row_id", "reason"]
    return (
        Partitioner.of(causes)
        .deal(causes, *group_keys)
        .groupBy(group_keys)
        .agg(*totals)
    )
