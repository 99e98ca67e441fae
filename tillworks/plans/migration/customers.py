"""Consolidate legacy customer records and upsert them into customer accounts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    max_by,
    struct,
    when,
)

from tillworks.defaults import BUSINESS_DAY
from tillworks.functions.text import is_blank
from tillworks.operators.constraints import any_true, first_true
from tillworks.sources.scratch import materialize
from tillworks.sources.shop import Shop
from tillworks.sources.store import Store

DETAIL_COLUMNS = ("full_name", "email", "phone", "date_of_birth")
SECRET_COLUMNS = ("plain_password", "salt")
# Sort key from oldest to newest record; null timestamps sort as oldest.
RECENCY_COLUMNS = ("updated_ts", "record_id")


def consolidate_customers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    trusted_systems: Sequence[str] = ("webshop", "store", "phone_desk"),
) -> DataFrame:
    """Merge legacy customer records into one record per customer.

    Each attribute comes from the latest record with a value in the highest-priority system that has
    one; blank strings count as missing. Publishes ``consolidated_customers`` and, for records
    without a customer id, ``unassigned_records``. Passwords are never read.
    """
    records = Shop(spark, source)["legacy_customers"].drop(*SECRET_COLUMNS)
    source_priority = array_position(
        lit(list(reversed(trusted_systems))), col("source_system")
    )

    def select_preferred_value(name: str) -> Column:
        has_value = ~is_blank(col(name).cast("string"))
        return max_by(
            name, when(has_value, struct(source_priority, *RECENCY_COLUMNS))
        ).alias(name)

    has_customer_id = col("customer_id").isNotNull()
    by_customer = records.where(has_customer_id).distinct().groupBy("customer_id")
    merged = by_customer.agg(
        *map(select_preferred_value, DETAIL_COLUMNS),
        count("*").alias("record_count"),
        count_distinct("source_system").alias("source_count"),
    )
    unassigned = records.where(~has_customer_id).distinct()
    with Store(spark, target).publish() as release:
        release.write_all(
            {"consolidated_customers": merged, "unassigned_records": unassigned}
        )
    return release["consolidated_customers"]


def upsert_legacy_customers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    day: date = BUSINESS_DAY,
) -> DataFrame:
    """Upsert each legacy customer's latest record into ``customers``.

    Fills nulls in existing accounts and never overwrites a value. New customers are inserted as
    inactive accounts registered on ``day``. Returns every customer with the ``action`` taken.
    """
    shop = Shop(spark, source)
    shop.require("customers")
    customers = shop["customers"]
    records = shop["legacy_customers"].dropna(subset="customer_id")
    latest_records = records.groupBy("customer_id").agg(
        max_by(struct(*DETAIL_COLUMNS), struct(*RECENCY_COLUMNS)).alias("legacy")
    )
    fill_conditions = [
        col(name).isNull() & col("legacy")[name].isNotNull() for name in DETAIL_COLUMNS
    ]
    action_rules = {
        "inserted": col("is_active").isNull(),
        "updated": any_true(fill_conditions),
    }
    merged = customers.join(latest_records, "customer_id", "full").withColumns(
        {
            **{name: coalesce(name, f"legacy.{name}") for name in DETAIL_COLUMNS},
            "registered_on": coalesce("registered_on", lit(day)),
            "is_active": coalesce("is_active", lit(False)),
            "action": first_true(action_rules, otherwise="unchanged"),
        }
    )
    merged = materialize(merged.drop("legacy"), "merged_customers")
    with shop.revise(target) as release:
        release.write("customers", merged.select(*customers.columns))
    return merged.select(
        "customer_id", *DETAIL_COLUMNS, "registered_on", "is_active", "action"
    )
