"""Unique key and referential integrity checks."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillworks.operators.constraints import find_missing_parents, repeated_keys
from tillworks.operators.joins import union_all
from tillworks.session import run_concurrently
from tillworks.sources.schemas import FOREIGN_KEYS, get_id_column
from tillworks.sources.shop import Shop

MONITORED_KEYS = {
    "status_changes": ("change_id",),
    "review_submissions": ("customer_id", "product_id"),
    "legacy_customers": ("customer_id",),
    "order_items": ("order_id", "product_id"),
    "legacy_order_lines": ("order_id", "line_no"),
}


def check_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find orphaned foreign key values across the whole schema.

    Null keys pass. Parent tables are used as stored, so violations do not cascade. Child rows are
    counted per key value before the join to the parent table.
    """
    shop = Shop(spark, source)
    return union_all(
        find_missing_parents(
            shop[table], column, shop[parent].select(get_id_column(parent))
        ).select(lit(table).alias("table_name"), lit(column).alias("column_name"), "*")
        for table, foreign_keys in FOREIGN_KEYS.items()
        for column, parent in foreign_keys
    )


def check_unique_keys(
    spark: SparkSession, source: str, keys: Mapping[str, Sequence[str]] = MONITORED_KEYS
) -> DataFrame:
    """Find duplicate keys, distinguishing exact duplicates from conflicting rows.

    A key consists of one or two integer columns; ``key_2`` is 0 for single-column keys.
    ``distinct_rows`` is 1 when all rows for a key are identical.
    """
    if any(len(key) not in (1, 2) for key in keys.values()):
        raise ValueError("a key has one or two columns")
    shop = Shop(spark, source)
    checks = [partial(repeated_keys, shop[table], key) for table, key in keys.items()]
    return union_all(
        duplicates.select(
            lit(table).alias("table_name"),
            col(key[0]).cast("bigint").alias("key_1"),
            (col(key[1]) if len(key) == 2 else lit(0)).cast("bigint").alias("key_2"),
            "row_count",
            "distinct_rows",
        )
        for (table, key), duplicates in zip(
            keys.items(), run_concurrently(spark, *checks), strict=True
        )
    )
