"""Account deactivation, closed account reporting, PII erasure and duplicate account detection."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from tillworks.defaults import BUSINESS_DAY
from tillworks.functions.dates import cast_to_date
from tillworks.functions.money import cast_to_total, coalesce_to_zero, sum_amounts
from tillworks.functions.text import folded
from tillworks.operators.constraints import first_true
from tillworks.operators.joins import lookup_join
from tillworks.plans.migration.orders import CONFLICTS
from tillworks.rules.accounts import (
    DEACTIVATE_CUSTOMER,
    close_accounts,
    erase_details,
    has_pii_columns,
    rejected_closures,
)
from tillworks.rules.sales import with_totals
from tillworks.session import run_concurrently
from tillworks.sources.scratch import materialize
from tillworks.sources.shop import Shop
from tillworks.sources.store import DraftRelease


def write_closures(release: DraftRelease, requests: DataFrame, day: date) -> DataFrame:
    """Write closures and rejected requests to a draft release; return all customers and outcomes."""
    customers = release["customers"]
    requested_ids = requests.select("customer_id").distinct()
    apply_closures = partial(close_accounts, requests=requests, day=day)
    run_concurrently(
        requests.sparkSession,
        partial(
            release.amend, "customers", requested_ids, "customer_id", apply_closures
        ),
        partial(
            release.write,
            "refused_deactivations",
            rejected_closures(customers, requests),
        ),
    )
    return apply_closures(customers)


def deactivate_customers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    day: date = BUSINESS_DAY,
) -> DataFrame:
    """Soft-delete the requested accounts as of ``day``, keeping their rows, orders and reviews.

    Already closed accounts keep their original deactivation date. Publishes ``customers`` and
    ``refused_deactivations``, and returns every customer's state and outcome.
    """
    shop = Shop(spark, source)
    shop.require("customers")
    with shop.revise(target) as release:
        updated_customers = write_closures(
            release, shop.requests(DEACTIVATE_CUSTOMER), day
        )
    return updated_customers.select(
        "customer_id", "is_active", "deactivated_on", "outcome"
    )


def deactivated_account_records(spark: SparkSession, source: str) -> DataFrame:
    """Summarise each closed account, including open orders and orders placed after deactivation.

    ``orders_after`` is null if the deactivation date is unknown.
    """
    shop = Shop(spark, source)
    accounts = (
        shop["customers"]
        .where(~col("is_active"))
        .select("customer_id", "deactivated_on")
    )
    orders = shop["customer_orders"].join(accounts, "customer_id")
    order_stats = (
        with_totals(orders, shop["order_items"])
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_count"),
            F.max("order_ts").alias("last_order_ts"),
            sum_amounts(col("order_total")).alias("ordered_value"),
            count_if(~shop.codes.is_closed()).alias("open_orders"),
            count_if(cast_to_date("order_ts") > col("deactivated_on")).alias(
                "orders_after"
            ),
        )
    )
    reviews = shop["review_submissions"].select("customer_id", "review_id").distinct()
    review_counts = reviews.groupBy("customer_id").agg(count("*").alias("review_count"))
    records = accounts.join(order_stats, "customer_id", "left").join(
        review_counts, "customer_id", "left"
    )
    has_deactivation_date = col("deactivated_on").isNotNull()
    return records.select(
        *accounts.columns,
        *coalesce_to_zero("order_count"),
        "last_order_ts",
        cast_to_total("ordered_value").alias("ordered_value"),
        *coalesce_to_zero("open_orders"),
        when(has_deactivation_date, zeroifnull("orders_after")).alias("orders_after"),
        *coalesce_to_zero("review_count"),
    )


def _write_erasures(release: DraftRelease, due: DataFrame) -> None:
    """Erase the ``due`` accounts' PII from all tables, including export, login and quarantine tables."""
    erasure_tasks = [
        partial(
            release.amend, name, due, "customer_id", partial(erase_details, due=due)
        )
        for name, table in release.tables.items()
        if has_pii_columns(table.schema.names)
    ]
    run_concurrently(due.sparkSession, *erasure_tasks)
    if CONFLICTS in release:
        erased_keys = due.select(
            lit("customer").alias("entity"), col("customer_id").alias("entity_id")
        )
        release.write(
            CONFLICTS,
            release[CONFLICTS].join(erased_keys, erased_keys.columns, "left_anti"),
        )


def erase_closed_accounts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    day: date = BUSINESS_DAY,
    retention_days: int = 365,
) -> DataFrame:
    """Erase PII for closed accounts past the retention period, keeping rows, orders and reviews.

    An account is skipped with the first reason that applies: 'no_closing_date', 'retained' (closed
    less than ``retention_days`` before ``day``) or 'open_orders'. Names, contact details and
    passwords are erased from every row with the account's id, in all tables of the release. They
    remain in source files, earlier releases and backups until those are purged. Returns each
    account's outcome.
    """
    shop = Shop(spark, source)
    shop.require("customers")
    closed_accounts = (
        shop["customers"]
        .where(~col("is_active"))
        .select("customer_id", "deactivated_on")
    )
    open_orders = shop["customer_orders"].where(~shop.codes.is_closed())
    skip_reasons = {
        "no_closing_date": col("deactivated_on").isNull(),
        "retained": col("deactivated_on") > day - timedelta(days=retention_days),
        "open_orders": col("count").isNotNull(),
    }
    outcomes = closed_accounts.join(
        open_orders.groupBy("customer_id").count(), "customer_id", "left"
    )
    outcomes = outcomes.select(
        *closed_accounts.columns, first_true(skip_reasons, "erased").alias("outcome")
    )
    outcomes = materialize(outcomes, "closed_accounts")
    accounts_to_erase = outcomes.where(col("outcome") == "erased")
    with shop.revise(target) as release:
        _write_erasures(release, accounts_to_erase)
    return outcomes


def shared_email_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Find accounts with duplicate emails and choose which to keep, before enforcing uniqueness.

    Emails are trimmed and compared case-insensitively. The surviving account is chosen by active
    status first, then earliest registration date, then lowest id.
    """
    accounts = Shop(spark, source)["customers"].withColumn("email", folded("email"))
    priority_key = struct(~col("is_active"), "registered_on", "customer_id")
    email_groups = accounts.groupBy("email").agg(
        count("*").alias("account_count"),
        min_by("customer_id", priority_key).alias("keep_customer_id"),
    )
    duplicates = lookup_join(
        accounts, email_groups.where(col("account_count") > 1), ["email"], "inner"
    )
    return duplicates.select(
        "customer_id", "email", "account_count", "keep_customer_id"
    )
