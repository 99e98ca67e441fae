"""Import orders that exist only in the legacy extract into the database."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from tillworks.functions.money import line_total
from tillworks.operators.constraints import any_null, first_true, with_orphan_flag
from tillworks.operators.joins import union_all
from tillworks.plans.migration.orders import EXTRACT, LINE_KEY, parse_legacy_columns
from tillworks.plans.orders.deletion import ORDER_TABLES
from tillworks.session import run_concurrently
from tillworks.sources.keyed import append
from tillworks.sources.pruning import pruned
from tillworks.sources.schemas import SCHEMAS
from tillworks.sources.scratch import materialize
from tillworks.sources.shop import Shop

REJECTED_LINES = "refused_legacy_order_lines"
IMPORTED = "imported"
ALREADY_STORED = "already_stored"
HEADER_COLUMNS = ("customer_id", "order_ts", "status_id", "payment_method_id")
LINE_COLUMNS = ("product_id", "quantity", "unit_price")


def _parse_lines(raw_lines: DataFrame, shop: Shop) -> DataFrame:
    """Return one typed row per line, flagging unparseable, orphaned or conflicting raw rows."""
    code_columns = {
        "status_id": shop.codes.id_of("status_name"),
        "payment_method_id": shop.codes.id_of("method_name"),
    }
    parent_keys = {
        "customer_id": shop["customers"].select("customer_id"),
        "product_id": shop["products"].select("product_id"),
    }
    values = struct(*HEADER_COLUMNS, *LINE_COLUMNS)
    parsed = (
        raw_lines.withColumns(parse_legacy_columns() | code_columns)
        .select(*LINE_KEY, *HEADER_COLUMNS, *LINE_COLUMNS)
        .distinct()
    )
    return (
        with_orphan_flag(parsed, parent_keys, "is_orphan")
        .groupBy(*LINE_KEY)
        .agg(
            F.min(values).alias("line"),
            F.max(any_null(["line_no", *parse_legacy_columns()])).alias("unreadable"),
            F.max(col("is_orphan") | any_null([*parent_keys, *code_columns])).alias(
                "no_parent"
            ),
            (count("*") > 1).alias("conflict"),
        )
        .select(*LINE_KEY, "line.*", "unreadable", "no_parent", "conflict")
    )


def _aggregate_orders(lines: DataFrame) -> DataFrame:
    header = struct(*HEADER_COLUMNS)
    rejection_rules = {
        "unreadable": F.max("unreadable"),
        "no_parent": F.max("no_parent"),
        "conflict": F.max("conflict") | (F.min(header) != F.max(header)),
    }
    orders = lines.groupBy("order_id").agg(
        F.min(header).alias("head"),
        first_true(rejection_rules, otherwise=IMPORTED).alias("outcome"),
        count("*").alias("lines"),
        F.sum(line_total()).alias("value"),
    )
    return orders.select("order_id", "head.*", "outcome", "lines", "value")


def migrate_legacy_orders(
    spark: SparkSession,
    source: str,
    extract: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Import orders that exist only in the legacy extract; each order is all-or-nothing.

    Reads the extract from the ``extract`` directory, defaulting to ``source``. An order is skipped
    with the first reason that applies: 'already_stored' if an existing order or line has its id,
    'unreadable' if parsing fails, 'no_parent' for an unknown customer, product, status or payment
    method, or 'conflict' if its rows are inconsistent. Raw rows for the last three reasons, and
    rows without an order id, are written to ``refused_legacy_order_lines``. Orders and lines are
    appended in one release and inventory is unchanged, so reruns add no duplicates. Returns each
    order's outcome.
    """
    shop = Shop(spark, source)
    legacy = Shop(spark, extract or source)
    shop.require(*ORDER_TABLES)
    legacy.require(EXTRACT, each_file=True)
    raw_lines = legacy[EXTRACT]
    legacy_ids = materialize(
        raw_lines.select("order_id").dropna().distinct(), "legacy_ids"
    )
    existing_ids = union_all(
        pruned(shop[name], legacy_ids, "order_id").select("order_id")
        for name in ORDER_TABLES
    )
    new_ids = materialize(
        legacy_ids.join(existing_ids.distinct(), "order_id", "left_anti"), "new_ids"
    )
    lines = materialize(
        _parse_lines(raw_lines.join(new_ids, "order_id", "left_semi"), shop),
        "new_lines",
    )
    orders = materialize(_aggregate_orders(lines), "new_orders")

    is_imported = col("outcome") == IMPORTED
    imported = orders.where(is_imported)
    inserts = {
        "customer_orders": imported,
        "order_items": lines.join(imported, "order_id", "left_semi"),
    }
    rejections = orders.where(~is_imported).select(
        "order_id", col("outcome").alias("reason")
    )
    missing_id_lines = raw_lines.where(col("order_id").isNull()).withColumn(
        "reason", lit("missing_order_id")
    )
    with shop.revise(target) as release:
        run_concurrently(
            spark,
            partial(
                release.write,
                REJECTED_LINES,
                raw_lines.join(rejections, "order_id").unionByName(missing_id_lines),
            ),
            *[
                partial(
                    append, release, name, inserts[name].select(*SCHEMAS[name].names)
                )
                for name in inserts
            ],
        )
    return legacy_ids.join(orders, "order_id", "left").select(
        "order_id",
        coalesce("outcome", lit(ALREADY_STORED)).alias("outcome"),
        when(is_imported, col("lines")).otherwise(0).alias("lines_added"),
        when(is_imported, col("value"))
        .otherwise(0)
        .cast("decimal(38,2)")
        .alias("value_added"),
    )
