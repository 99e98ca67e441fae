"""Apply all pending changes as a single new version of the database."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from tillworks.defaults import BUSINESS_DAY
from tillworks.operators.diff import table_diff
from tillworks.operators.fingerprints import fingerprints
from tillworks.operators.joins import union_all
from tillworks.plans.customers.accounts import write_closures
from tillworks.plans.orders.deletion import write_deletions
from tillworks.plans.reviews.admission import write_reviews
from tillworks.plans.stock.restock import write_status_changes
from tillworks.plans.suppliers.updates import write_supplier_updates
from tillworks.rules.accounts import DEACTIVATE_CUSTOMER
from tillworks.rules.orders import DELETE_ORDER
from tillworks.rules.reviews import delivered_lines, validate_submissions
from tillworks.rules.statuses import effective_changes
from tillworks.rules.suppliers import UPDATE_SUPPLIER
from tillworks.session import run_concurrently
from tillworks.sources.schemas import FEED_TABLES, SCHEMAS, UNIQUE_KEYS
from tillworks.sources.scratch import materialize
from tillworks.sources.shop import Shop
from tillworks.sources.store import DraftRelease, Store, Table

TABLES = (
    "lookup_codes",
    "customers",
    "suppliers",
    "inventory",
    "customer_orders",
    "order_items",
)
SUMMARY = "release_summary"
APPLIED_INPUT = "applied_input"


def _input_checksums(shop: Shop, pending: Shop, store: Store) -> list[str]:
    """Return checksums identifying a run's input. For in-place updates, the store identifies the tables."""
    files = {"feeds": pending.files(*FEED_TABLES)}
    if store.folder.uri != shop.folder.uri:
        files["tables"] = shop.files(*TABLES)
    return [fingerprint.checksum for fingerprint in fingerprints(files).values()]


def _write_changes(release: DraftRelease, shop: Shop, pending: Shop, day: date) -> None:
    changes = effective_changes(
        pending["status_changes"], shop["customer_orders"], shop.codes
    )
    changes = materialize(changes, "changes")
    write_status_changes(release, shop, changes)
    deliveries = delivered_lines(
        release["customer_orders"], shop["order_items"], shop.codes
    )

    def ingest_reviews() -> DataFrame:
        validated = validate_submissions(pending["review_submissions"], deliveries)
        return write_reviews(release, materialize(validated, "submissions"))

    deletions, deactivations, patches = map(
        pending.requests, (DELETE_ORDER, DEACTIVATE_CUSTOMER, UPDATE_SUPPLIER)
    )
    accepted_reviews, *_ = run_concurrently(
        shop.spark,
        ingest_reviews,
        partial(write_deletions, release, deletions, shop.codes),
        partial(write_closures, release, deactivations, day),
        partial(write_supplier_updates, release, shop["suppliers"], patches),
    )
    release.write(SUMMARY, _build_summary(release, shop, changes, accepted_reviews))


def _build_summary(
    release: DraftRelease, shop: Shop, changes: DataFrame, accepted_reviews: DataFrame
) -> DataFrame:
    def count_rows(df: DataFrame) -> Column:
        return df.agg(count("*")).scalar()

    metrics = {
        "newly_delivered": count_rows(
            changes.where(shop.codes.is_delivered("new_status_id"))
        ),
        "newly_cancelled": count_rows(
            changes.where(shop.codes.is_cancelled("new_status_id"))
        ),
        "reviews_admitted": count_rows(accepted_reviews),
        "orders_left": count_rows(release["customer_orders"]),
        "lines_left": count_rows(release["order_items"]),
        "stock_total": release["inventory"]
        .agg(zeroifnull(F.sum("stock_qty")))
        .scalar(),
        "active_customers": count_rows(release["customers"].where("is_active")),
        "suppliers_changed": count_rows(
            release["suppliers"].subtract(shop["suppliers"])
        ),
    }
    return shop.spark.range(1, numPartitions=1).withColumns(metrics).drop("id")


def apply_pending_changes(
    spark: SparkSession,
    source: str,
    feeds: str | None = None,
    target: str | None = None,
    day: date = BUSINESS_DAY,
) -> DataFrame:
    """Apply all pending status changes, reviews, deletions, deactivations and supplier updates.

    Feeds are read from ``feeds``, which defaults to ``source``. Status changes are applied first so
    that reviews and deletions see new deliveries; reviews are validated before orders are deleted.
    All changed tables and rejected rows are published as one version. The job is always safe to
    rerun: an interrupted run publishes nothing, and if the same input produced the latest version,
    that version's summary is returned.
    """
    shop = Shop(spark, source)
    pending = Shop(spark, feeds or source)
    store = Store(spark, target)
    shop.require(*TABLES)
    pending.require(*FEED_TABLES)
    idempotency_key = [day.isoformat(), *_input_checksums(shop, pending, store)]
    published = store.current()
    # The note includes its version because later releases inherit it even if their tables differ.
    if published.notes.get(APPLIED_INPUT) == [published.version, *idempotency_key]:
        return published[SUMMARY]
    with shop.revise(store.folder.uri) as release:
        _write_changes(release, shop, pending, day)
        release.notes[APPLIED_INPUT] = [release.version, *idempotency_key]
    return release[SUMMARY]


def preview_pending_changes(
    spark: SparkSession, source: str, feeds: str | None = None, day: date = BUSINESS_DAY
) -> DataFrame:
    """Count the rows that the pending changes would insert, update and delete in each table.

    This is a dry run: the release is built in a temporary store, and the files it replaces are
    compared with the new ones. The source database is not modified.
    """
    before = Shop(spark, source).release
    dry_run_store = Store(spark)
    apply_pending_changes(spark, source, feeds, dry_run_store.folder.uri, day)
    after = dry_run_store.current()
    changes = []
    for name, key_columns in UNIQUE_KEYS.items():
        old, new = (
            release.tables.get(name, Table(SCHEMAS[name]))
            for release in (before, after)
        )
        if old != new:
            replaced = old.read_unshared(spark, new)
            written = new.read_unshared(spark, old)
            differences = table_diff(replaced, written, key_columns)
            changes.append(
                differences.select(lit(name).alias("table_name"), "change_kind")
            )
    grouped = union_all(changes).groupBy("table_name", "change_kind")
    return grouped.agg(count("*").alias("row_count"))
