"""Test jobs that modify the database: published output, interruption safety and idempotency."""

import logging
import os
from datetime import date
from decimal import Decimal
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    CANCELLED,
    CARD,
    DELIVERED,
    HOME,
    PENDING,
    SHIPPED,
    add_file,
    at,
    make_status_change,
    read_published_rows,
    request,
    collect_sorted_rows,
    get_sample_folder,
)
from tillworks import Shop, Store
from tillworks.plans.admin.backup import backup_database
from tillworks.plans.admin.load import load_shop_database, quarantine_root_causes
from tillworks.plans.admin.recovery import restore_to_point_in_time
from tillworks.plans.admin.release import apply_pending_changes, preview_pending_changes
from tillworks.plans.customers.accounts import (
    deactivate_customers,
    erase_closed_accounts,
)
from tillworks.plans.integrity.values import (
    check_product_prices,
    check_required_columns,
    check_review_ratings,
)
from tillworks.plans.migration.orders import normalize_legacy_orders
from tillworks.plans.orders.deletion import delete_delivered_orders
from tillworks.plans.orders.duplicates import cancel_duplicate_orders, duplicate_orders
from tillworks.plans.orders.summary import refresh_order_summary
from tillworks.plans.reviews.admission import admit_reviews
from tillworks.plans.stock.restock import cancel_restock
from tillworks.plans.suppliers.updates import update_suppliers

PLACED = at("2024-12-01")
BORN = date(1980, 1, 1)
TWO = Decimal(2)


@pytest.fixture
def source(shop_with) -> str:
    # All customer and supplier details are synthetic test data.
    return shop_with(
        customers=[
            (1, "Ann", "ann@shop.example", None, BORN, "GB", BORN, True, None),
            (2, "Bo", "bo@shop.example", None, BORN, "NL", BORN, False, None),
            (3, None, None, None, None, None, BORN, True, None),
        ],
        suppliers=[(1, "Old", "old@firm.example", "GB")],
        products=[(10, "lamp", HOME, 1, TWO), (11, "free lamp", HOME, 1, Decimal(0))],
        inventory=[(10, 10)],
        customer_orders=[
            (1, 1, PLACED, PENDING, CARD),
            (2, 1, PLACED, DELIVERED, CARD),
            (3, 2, PLACED, SHIPPED, CARD),
            (4, 3, PLACED, PENDING, CARD),
        ],
        order_items=[
            (1, 1, 10, 2, TWO),
            (1, 2, 10, 3, TWO),
            (1, 3, 11, 1, TWO),
            (2, 1, 10, 7, TWO),
            (3, 1, 10, 1, TWO),
            (9, 1, 10, 1, TWO),
        ],
        status_changes=[
            make_status_change(1, 1, CANCELLED, "2024-12-02"),
            make_status_change(1, 1, CANCELLED, "2024-12-02"),
            make_status_change(2, 1, CANCELLED, "2024-12-03"),
            make_status_change(3, 2, CANCELLED, "2024-12-02"),
            make_status_change(4, 3, CANCELLED, "2024-12-09"),
            make_status_change(5, 3, DELIVERED, "2024-12-08", received="2025-02-02"),
        ],
        review_submissions=[
            (1, 1, 10, 5, "good\nlamp", PLACED),
            (1, 1, 10, 5, "good\nlamp", PLACED),
            (2, 2, 10, 4, None, PLACED),
            (3, 1, 10, 6, None, PLACED),
        ],
        service_requests=[
            request(1, "delete_order", order_id=2),
            request(2, "delete_order", order_id=3),
            request(3, "delete_order", order_id=9),
            request(4, "delete_order"),
            request(5, "deactivate_customer", customer_id=1),
            request(6, "deactivate_customer", customer_id=2),
            request(7, "deactivate_customer"),
            request(
                8, "update_supplier", supplier_id=1, patch={"supplier_name": " New "}
            ),
            request(
                9,
                "update_supplier",
                supplier_id=1,
                patch={"supplier_name": " ", "country": "X"},
            ),
            request(
                10, "update_supplier", supplier_id=2, patch={"supplier_name": "Other"}
            ),
        ],
    )


def test_cancellation_restocks_exactly_once_across_interruptions_and_reruns(
    spark, source, stopped_before_publishing
):
    with stopped_before_publishing():
        cancel_restock(spark, source, source)
    assert read_published_rows(spark, source, "inventory") == [(10, 10)]
    assert (1, PENDING) in read_published_rows(
        spark, source, "customer_orders", "order_id", "status_id"
    )

    for _ in range(2):
        cancel_restock(spark, source, source)
        assert read_published_rows(spark, source, "inventory") == [(10, 15), (11, 1)]
        statuses = dict(
            read_published_rows(
                spark, source, "customer_orders", "order_id", "status_id"
            )
        )
        assert statuses == {1: CANCELLED, 2: DELIVERED, 3: DELIVERED, 4: PENDING}


def test_only_delivered_orders_are_deleted(spark, source, target):
    delete_delivered_orders(spark, source, target)
    assert read_published_rows(spark, target, "customer_orders", "order_id") == [
        (1,),
        (3,),
        (4,),
    ]
    assert set(read_published_rows(spark, target, "order_items", "order_id")) == {
        (1,),
        (3,),
        (9,),
    }
    rejected = dict(
        read_published_rows(spark, target, "refused_deletions", "request_id", "reason")
    )
    assert rejected == {2: "not_delivered", 3: "not_found", 4: "not_found"}
    assert read_published_rows(spark, target, "inventory") == [(10, 10)]


def test_supplier_updates_are_idempotent(spark, source, target):
    for folder in (source, target):
        update_suppliers(spark, folder, target)
        assert read_published_rows(spark, target, "suppliers") == [
            (1, " New ", "old@firm.example", "GB")
        ]
    rejected = read_published_rows(
        spark, target, "rejected_supplier_updates", "request_id", "reason"
    )
    assert rejected == [(9, "blank_name"), (10, "not_found")]


def test_deactivation_preserves_first_closing_date_and_customer_details(
    spark, source, target
):
    deactivate_customers(spark, source, target, day=date(2025, 1, 1))
    deactivate_customers(spark, target, target, day=date(2025, 6, 1))
    ann, *others = read_published_rows(spark, source, "customers")
    assert read_published_rows(spark, target, "customers") == [
        (*ann[:-2], False, date(2025, 1, 1)),
        *others,
    ]
    rejected = read_published_rows(
        spark, target, "refused_deactivations", "request_id", "reason"
    )
    assert rejected == [(7, "not_found")]
    orders = read_published_rows(spark, source, "customer_orders")
    assert read_published_rows(spark, target, "customer_orders") == orders


def test_erases_only_closed_accounts_past_retention_without_open_orders(
    spark, shop_with
):
    def make_account(
        customer_id: int, is_active: bool, closed_on: date | None
    ) -> tuple:
        # These personal details are synthetic test data.
        details = ("Ann", "ann@shop.example", "+999 1", date(1980, 6, 5), "GB")
        return (customer_id, *details, BORN, is_active, closed_on)

    expired_date = date(2024, 2, 29)
    recent_date = date(2024, 3, 1)
    retained = [
        make_account(2, False, recent_date),
        make_account(3, False, expired_date),
        make_account(4, False, None),
    ]
    retained.append(make_account(5, True, expired_date))
    orders = [(1, 1, PLACED, DELIVERED, CARD), (2, 3, PLACED, SHIPPED, CARD)]
    folder = shop_with(
        customers=[make_account(1, False, expired_date), *retained],
        customer_orders=orders,
    )
    for _ in range(2):
        outcomes = [
            row[2]
            for row in collect_sorted_rows(erase_closed_accounts(spark, folder, folder))
        ]
        assert outcomes == ["erased", "retained", "open_orders", "no_closing_date"]
        erased = (1, "", "", "", date(1980, 1, 1), "GB", BORN, False, expired_date)
        assert read_published_rows(spark, folder, "customers") == [erased, *retained]
    assert read_published_rows(spark, folder, "customer_orders") == orders


@pytest.mark.parametrize(("max_gap", "found"), [(0, [(3, 2)]), (600, [(2, 1), (3, 2)])])
def test_duplicate_detection_applies_max_gap_with_microsecond_precision(
    spark, shop_with, max_gap, found
):
    times = ["10:09:59", "10:19:59", "10:19:59", "10:29:59.000001"]
    orders = [
        (n, 1, at(f"2025-01-01T{time}"), PENDING) for n, time in enumerate(times, 1)
    ]
    source = shop_with(
        customer_orders=orders, order_items=[(n, 1, 10, 2) for n in range(1, 5)]
    )
    duplicates_df = duplicate_orders(spark, source, max_gap)
    assert (
        collect_sorted_rows(duplicates_df.select("order_id", "previous_order_id"))
        == found
    )


def test_duplicate_order_is_cancelled_and_restocked_once(spark, shop_with):
    orders = {1: (1, PENDING), 2: (1, PENDING), 3: (2, CANCELLED), 4: (2, PENDING)}
    orders |= {5: (3, PENDING), 6: (3, PENDING)}
    folder = shop_with(
        inventory=[(10, 0)],
        customer_orders=[
            (order_id, customer_id, PLACED, status)
            for order_id, (customer_id, status) in orders.items()
        ],
        order_items=[(order_id, 1, 10, 2) for order_id in orders],
        status_changes=[make_status_change(1, 6, SHIPPED, "2024-12-02")],
    )
    assert collect_sorted_rows(cancel_duplicate_orders(spark, folder, folder)) == [
        (2, 1, "cancelled", 2),
        (4, 3, "replacement", 0),
        (6, 5, "not_pending", 0),
    ]
    cancel_duplicate_orders(spark, folder, folder)
    assert read_published_rows(spark, folder, "inventory") == [(10, 2)]
    assert (2, CANCELLED) in read_published_rows(
        spark, folder, "customer_orders", "order_id", "status_id"
    )


def test_review_is_appended_only_once(spark, source, target):
    admit_reviews(spark, source, target)
    assert read_published_rows(spark, target, "reviews") == [
        (1, 1, 10, 5, "good\nlamp", PLACED)
    ]
    rejected = read_published_rows(
        spark, target, "rejected_reviews", "review_id", "reason"
    )
    assert rejected == [
        (1, "duplicate_id"),
        (2, "not_eligible"),
        (3, "rating_out_of_range"),
    ]

    add_file(source, "review_submissions", [(4, 1, 10, 1, None, PLACED)])
    admit_reviews(spark, source, target)
    assert read_published_rows(spark, target, "reviews", "review_id") == [(1,), (4,)]


@pytest.mark.parametrize("in_place", [True, False])
def test_pending_changes_publish_one_version_across_reruns(
    spark, source, target, stopped_before_publishing, in_place
):
    target = source if in_place else target
    with stopped_before_publishing():
        apply_pending_changes(spark, source, target=target)
    assert Store(spark, target).versions() == []

    for _ in range(2):
        summary_df = apply_pending_changes(spark, source, target=target)
        assert collect_sorted_rows(summary_df) == [(1, 1, 2, 2, 4, 16, 1, 1)]
        assert Store(spark, target).versions() == [1]
    assert read_published_rows(spark, target, "reviews", "review_id") == [(1,), (2,)]
    assert read_published_rows(spark, target, "refused_deletions", "request_id") == [
        (3,),
        (4,),
    ]


@pytest.mark.parametrize("untouched_file", [False, True])
def test_preview_counts_changes_without_applying_them(spark, source, untouched_file):
    if untouched_file:
        add_file(source, "customer_orders", [(50, 1, PLACED, PENDING, CARD)])
    assert collect_sorted_rows(preview_pending_changes(spark, source)) == [
        ("customer_orders", "delete", 2),
        ("customer_orders", "update", 1),
        ("customers", "update", 1),
        ("inventory", "insert", 1),
        ("inventory", "update", 1),
        ("order_items", "delete", 2),
        ("reviews", "insert", 2),
        ("suppliers", "update", 1),
    ]
    assert Store(spark, source).versions() == []


def test_new_feed_data_publishes_new_version_without_reapplying_changes(spark, source):
    apply_pending_changes(spark, source, target=source)
    add_file(
        source, "status_changes", [make_status_change(6, 4, DELIVERED, "2025-01-01")]
    )
    summary_df = apply_pending_changes(spark, source, target=source)
    assert collect_sorted_rows(summary_df) == [(1, 0, 0, 2, 4, 16, 1, 0)]
    assert read_published_rows(spark, source, "reviews", "review_id") == [(1,), (2,)]


def test_recovery_replays_log_in_arrival_order(spark, source, target):
    restore_to_point_in_time(spark, source, target=target, stop_time=at("2025-03-01"))
    assert read_published_rows(spark, target, "inventory") == [(10, 16), (11, 1)]
    assert (3, CANCELLED) in read_published_rows(
        spark, target, "customer_orders", "order_id", "status_id"
    )
    with pytest.raises(ValueError, match="new location"):
        restore_to_point_in_time(spark, source, target=source)
    assert read_published_rows(spark, source, "inventory") == [(10, 10)]


def test_summary_processes_each_batch_once_and_applies_late_arriving_changes(
    spark, source, target
):
    def refresh() -> list[tuple]:
        return [
            row[1:]
            for row in collect_sorted_rows(refresh_order_summary(spark, source, target))
        ]

    assert (
        refresh()
        == refresh()
        == [(PENDING, 1, 0), (DELIVERED, 2, 16), (CANCELLED, 1, 12)]
    )
    store = Store(spark, target)
    assert store.versions() == [1, 2, 3, 4]
    assert (PLACED.date(), CANCELLED, 2, 14) in collect_sorted_rows(
        store.release(2)["order_summary"]
    )

    add_file(
        source, "status_changes", [make_status_change(6, 4, SHIPPED, "2025-02-10")]
    )
    assert refresh() == [(SHIPPED, 1, 0), (DELIVERED, 2, 16), (CANCELLED, 1, 12)]
    assert store.versions() == [1, 2, 3, 4, 5]


def test_load_cascades_rejections_and_can_be_rerun(
    spark, source, target, stopped_before_publishing
):
    with stopped_before_publishing():
        load_shop_database(spark, source, target)
    load_shop_database(spark, source, target)
    order_items = read_published_rows(
        spark, target, "order_items", "order_id", "line_no"
    )
    assert order_items == [(1, 1), (1, 2), (2, 1), (3, 1)]
    orders = read_published_rows(
        spark, target, "quarantined_customer_orders", "order_id", "reason"
    )
    assert orders == [(4, "no_parent")]
    products = read_published_rows(
        spark, target, "quarantined_products", "product_id", "reason"
    )
    assert products == [(11, "check_failed")]
    assert read_published_rows(spark, target, "quarantined_suppliers") == []
    assert read_published_rows(spark, target, "reviews") == [
        (1, 1, 10, 5, "good\nlamp", PLACED)
    ]
    assert read_published_rows(spark, target, "codes_payment_method", "code_name") == [
        ("Card",),
        ("Wallet",),
    ]
    assert collect_sorted_rows(quarantine_root_causes(spark, target)) == [
        ("customer_orders", 9, "absent", 1, TWO),
        ("products", 11, "check_failed", 1, TWO),
    ]


def test_loaded_database_reads_new_feed_data_and_is_fully_backed_up(
    spark, source, target
):
    load_shop_database(spark, source, target)
    add_file(
        source, "status_changes", [make_status_change(6, 3, CANCELLED, "2024-12-02")]
    )
    cancel_restock(spark, target, target)
    assert read_published_rows(spark, target, "inventory") == [(10, 16)]

    backed_up_tables = {
        row.table_name for row in backup_database(spark, target).collect()
    }
    assert {"reviews", "codes_order_status", "quarantined_suppliers"} < backed_up_tables
    assert "legacy_customers" not in backed_up_tables


def test_conflicting_rows_with_duplicate_key_are_all_quarantined(
    spark, shop_with, target
):
    suppliers = [(1, "Copy"), (1, "Copy"), (2, "This"), (2, "That"), (None, "Keyless")]
    source = shop_with(suppliers=suppliers, products=[(10, "lamp", HOME, 2, TWO)])
    load_shop_database(spark, source, target)
    assert read_published_rows(spark, target, "suppliers", "supplier_id") == [(1,)]
    quarantined = read_published_rows(
        spark, target, "quarantined_suppliers", "supplier_id", "reason"
    )
    assert quarantined == [
        (2, "duplicate_key"),
        (2, "duplicate_key"),
        (None, "missing_value"),
    ]
    assert read_published_rows(spark, target, "quarantined_products", "reason") == [
        ("no_parent",)
    ]


def test_loaded_files_are_range_partitioned_by_key(spark, configure, target):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    load_shop_database(spark, get_sample_folder("sf0.001"), target)
    grouped_by_file = Shop(spark, target)["order_items"].groupBy("_metadata.file_path")
    key_ranges = collect_sorted_rows(
        grouped_by_file.agg(F.min("order_id"), F.max("order_id")).drop("file_path")
    )
    assert len(key_ranges) > 1
    assert all(previous[1] <= current[0] for previous, current in pairwise(key_ranges))


@pytest.mark.parametrize(
    ("check", "table"),
    [
        (check_product_prices, "products"),
        (check_review_ratings, "review_submissions"),
        (check_required_columns, "customers"),
    ],
)
def test_check_writes_accepted_and_rejected_rows_with_all_columns(
    spark, source, target, check, table
):
    check(spark, source, target)
    validated_shop = Shop(spark, target)
    rejected_df = validated_shop[f"rejected_{table}"]
    assert rejected_df.count() == 1
    accepted_df = validated_shop[
        f"accepted_{table}" if check is check_review_ratings else table
    ]
    assert collect_sorted_rows(
        accepted_df.union(rejected_df.drop("reason"))
    ) == read_published_rows(spark, source, table)


def test_check_without_target_writes_both_outputs_as_dry_run(spark, source, caplog):
    caplog.set_level(logging.INFO, "tillworks")
    check_product_prices(spark, source)
    assert "Published version 1" in caplog.text and "'rejected_products'" in caplog.text


def test_review_arriving_after_in_place_check_is_accepted(spark, source):
    check_review_ratings(spark, source, source)
    add_file(source, "review_submissions", [(9, 1, 10, 4, None, PLACED)])
    admit_reviews(spark, source, source)
    assert read_published_rows(spark, source, "reviews", "review_id") == [(1,), (9,)]


def test_pending_changes_are_reapplied_after_another_job_resets_target(
    spark, source, target
):
    apply_pending_changes(spark, source, target=target)
    update_suppliers(spark, source, target)
    summary = apply_pending_changes(spark, source, target=target).first()
    assert (
        summary.orders_left
        == len(read_published_rows(spark, target, "customer_orders"))
        == 2
    )
    assert read_published_rows(spark, target, "inventory") == [(10, 15), (11, 1)]


def test_erasure_removes_pii_from_all_tables_and_keeps_feeds_live(spark, shop_with):
    # These customers and passwords are synthetic test data.
    markers = {1: "erased", 2: "kept"}
    folder = shop_with(
        customers=[
            (n, marker, marker, marker, BORN, "GB", BORN, n == 2, BORN)
            for n, marker in markers.items()
        ],
        legacy_customers=[
            (n, "store", n, marker, marker, marker, BORN, marker, marker)
            for n, marker in markers.items()
        ],
        legacy_order_lines=[
            {"customer_id": n, "customer_name": marker, "customer_email": email}
            for n, marker in markers.items()
            for email in (marker, None)
        ],
        account_credentials=[(n, marker, marker, 1) for n, marker in markers.items()],
        login_attempts=[(n, n, PLACED, marker) for n, marker in markers.items()],
    )
    normalize_legacy_orders(spark, folder, folder)
    erase_closed_accounts(spark, folder, folder)
    table_contents = {
        name: str(collect_sorted_rows(df))
        for name, df in Store(spark, folder).current().read_all().items()
    }
    assert not [name for name in table_contents if "erased" in table_contents[name]]
    assert len([name for name in table_contents if "kept" in table_contents[name]]) == 6
    add_file(folder, "login_attempts", [(3, 2, PLACED, "later")])
    assert read_published_rows(spark, folder, "login_attempts", "attempt_id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_summary_does_not_reread_processed_files(spark, source, target):
    refresh_order_summary(spark, source, target)
    # Deliberately corrupt the file while preserving its size and modification time.
    processed_file = Path(source, "status_changes.parquet/part-0.parquet")
    original_stat = processed_file.stat()
    processed_file.write_bytes(bytes(original_stat.st_size))
    os.utime(processed_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    add_file(
        source, "status_changes", [make_status_change(6, 4, SHIPPED, "2025-02-10")]
    )
    assert (PLACED.date(), SHIPPED, 1, 0) in collect_sorted_rows(
        refresh_order_summary(spark, source, target)
    )
