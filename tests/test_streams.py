"""Tests that streaming results are independent of arrival order, batching and restarts."""

import random
from pathlib import Path

import pytest
from tests.support import (
    CANCELLED,
    LOOKUP_CODES,
    DELIVERED,
    PENDING,
    SHIPPED,
    add_file,
    at,
    make_status_change,
    create_df,
    read_published_rows,
    request,
    collect_sorted_rows,
)
from tillworks import Store
from tillworks.plans.reviews.admission import admit_reviews
from tillworks.plans.stock.restock import cancel_restock
from tillworks.sources.schemas import SCHEMAS
from tillworks.streaming.reviews import stream_admit_reviews
from tillworks.streaming.runner import LAST_BATCH_KEY, Pace
from tillworks.streaming.sales import stream_daily_category_sales
from tillworks.streaming.searches import stream_search_sessions
from tillworks.streaming.statuses import (
    get_current_stock,
    stream_cancel_restock,
    stream_cancellation_windows,
    stream_order_status,
    stream_unshipped_orders,
)
from tillworks.streaming.suppliers import REJECTED_UPDATES, stream_update_suppliers

FEEDS_BY_STREAM = {
    stream_cancel_restock: ["status_changes"],
    stream_order_status: ["status_changes"],
    stream_cancellation_windows: ["status_changes"],
    stream_unshipped_orders: ["status_changes", "customer_orders"],
    stream_admit_reviews: ["review_submissions"],
    stream_update_suppliers: ["service_requests"],
    stream_search_sessions: ["service_requests"],
    stream_daily_category_sales: ["customer_orders"],
}


def test_late_arriving_earlier_delivery_reverts_restock(spark, shop_with, target):
    source = shop_with(
        inventory=[(10, 5)],
        customer_orders=[(1, 1, at("2025-01-01"), PENDING)],
        order_items=[(1, 1, 10, 2), (1, 2, 10, 1), (1, 3, 11, 4)],
        status_changes=[make_status_change(2, 1, CANCELLED, "2025-01-03")],
    )
    stream_cancel_restock(spark, source, target)
    add_file(
        source, "status_changes", [make_status_change(3, 1, DELIVERED, "2025-01-02")]
    )
    assert collect_sorted_rows(stream_cancel_restock(spark, source, target)) == [
        (10, 0, 0, 5)
    ]
    assert collect_sorted_rows(get_current_stock(Store(spark, target).release(1))) == [
        (10, 1, 3, 8),
        (11, 1, 4, 4),
    ]


def test_resumed_stream_does_not_restock_twice_after_new_source_release(
    spark, shop_with, target
):
    source = shop_with(
        inventory=[(10, 5)],
        customer_orders=[
            (order_id, 1, at("2025-01-01"), PENDING) for order_id in (1, 2)
        ],
        order_items=[(1, 1, 10, 2), (2, 1, 10, 1)],
        status_changes=[make_status_change(1, 1, CANCELLED, "2025-01-03")],
    )
    stream_cancel_restock(spark, source, target)
    cancel_restock(spark, source, source)
    add_file(
        source, "status_changes", [make_status_change(2, 2, CANCELLED, "2025-01-04")]
    )
    assert collect_sorted_rows(stream_cancel_restock(spark, source, target)) == [
        (10, 2, 3, 8)
    ]


def test_late_arriving_on_time_shipment_clears_unshipped_flag(spark, shop_with, target):
    source = shop_with(customer_orders=[(1, None, at("2025-01-01"), PENDING)])
    assert collect_sorted_rows(stream_unshipped_orders(spark, source, target)) == [
        (1, None, at("2025-01-03"), None)
    ]
    add_file(
        source, "status_changes", [make_status_change(1, 1, SHIPPED, "2025-01-03")]
    )
    assert collect_sorted_rows(stream_unshipped_orders(spark, source, target)) == []


def test_late_arriving_search_merges_two_sessions(spark, shop_with, target):
    def make_search(request_id: int, time: str, term: str) -> dict:
        return request(
            request_id, "search", f"2025-01-01T{time}", customer_id=1, search_term=term
        )

    source = shop_with(
        service_requests=[
            make_search(1, "10:00", "lamp"),
            make_search(2, "11:00", " LAMP"),
        ]
    )
    assert stream_search_sessions(spark, source, target).count() == 2
    add_file(
        source,
        "service_requests",
        [make_search(3, "10:30", ""), make_search(1, "10:00", "lamp")],
    )
    sessions_df = stream_search_sessions(spark, source, target)
    assert collect_sorted_rows(sessions_df) == [
        (1, at("2025-01-01T10:00"), at("2025-01-01T11:00"), 3, 1)
    ]


def test_deduplicates_across_batches(spark, shop_with, tmp_path):
    reviews = [
        (1, 1, 10, 5, "fine", at("2025-01-02")),
        (2, 2, 10, 5, None, at("2025-01-02")),
    ]
    requests = [request(1, "update_supplier", supplier_id=7)]
    source = shop_with(
        customer_orders=[(1, 1, at("2025-01-01"), DELIVERED)],
        order_items=[(1, 1, 10, 1)],
        review_submissions=reviews,
        service_requests=requests,
    )
    add_file(source, "review_submissions", reviews)
    add_file(source, "service_requests", requests)
    reviews_dir = str(tmp_path / "reviews")
    suppliers_dir = str(tmp_path / "suppliers")

    stream_admit_reviews(spark, source, reviews_dir, Pace(files_per_batch=1))
    assert Store(spark, reviews_dir).versions() == [1, 2]
    assert read_published_rows(spark, reviews_dir, "reviews") == reviews[:1]
    assert read_published_rows(spark, reviews_dir, "rejected_reviews") == [
        (*reviews[1], "not_eligible")
    ]

    assert (
        stream_update_suppliers(
            spark, source, suppliers_dir, Pace(files_per_batch=1)
        ).count()
        == 0
    )
    rejected_df = REJECTED_UPDATES.read(Store(spark, suppliers_dir).current())
    assert collect_sorted_rows(rejected_df.select("request_id", "reason")) == [
        (1, "not_found")
    ]


@pytest.mark.parametrize("job", [admit_reviews, stream_admit_reviews])
def test_deduplicates_across_partition_directories(spark, tmp_path, target, job):
    review = (1, 1, 10, 5, "fine", at("2025-01-02"))
    add_file(tmp_path, "lookup_codes", LOOKUP_CODES)
    add_file(tmp_path, "customer_orders", [(1, 1, at("2025-01-01"), DELIVERED)])
    add_file(tmp_path, "order_items", [(1, 1, 10, 1)])
    submissions_df = create_df(spark, [review], SCHEMAS["review_submissions"].toDDL())
    for day in ("2025-01-02", "2025-01-03"):
        submissions_df.write.parquet(
            f"{tmp_path}/review_submissions.parquet/arrived_on={day}"
        )
    job(spark, str(tmp_path), target)
    assert read_published_rows(spark, target, "reviews") == [review]


def test_empty_feed_returns_stored_state(spark, tmp_path, target):
    add_file(tmp_path, "suppliers", [(1, "Firm")])
    Path(tmp_path, "service_requests.parquet").mkdir()
    assert collect_sorted_rows(
        stream_update_suppliers(spark, str(tmp_path), target)
    ) == [(1, "Firm", None, None, None)]


def test_rejects_target_with_missing_checkpoint(spark, shop_with, target):
    with Store(spark, target).publish() as release:
        release.notes[LAST_BATCH_KEY] = 3
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        stream_order_status(spark, shop_with(), target)


def test_rejects_target_equal_to_source(spark, shop_with):
    source = shop_with()
    with pytest.raises(ValueError, match="target of its own"):
        stream_order_status(spark, source, source)
