"""Small test cases with hand-computed results, covering ties, nulls and boundary values."""

import math
from datetime import date
from decimal import Decimal

import pytest

from tests.support import (
    CANCELLED,
    DELIVERED,
    ELECTRONICS,
    HOME,
    PENDING,
    PREMIUM,
    SHIPPED,
    at,
    make_status_change,
    request,
    collect_sorted_rows,
)
from tillworks.jobs import discover_jobs

JOBS = discover_jobs()
DAY = at("2025-02-01")


@pytest.fixture
def run(spark, shop_with):
    """Return a helper that runs a job on the given tables and collects its sorted rows."""
    return lambda name, **tables: collect_sorted_rows(
        JOBS[name](spark, shop_with(**tables))
    )


def test_delivered_electronics_order_is_counted_once(run):
    assert run(
        "delivered_electronics_orders",
        products=[(1, None, ELECTRONICS), (2, None, HOME)],
        customer_orders=[
            (1, None, DAY, DELIVERED),
            (2, 1, DAY, SHIPPED),
            (3, 1, DAY, DELIVERED),
        ],
        order_items=[
            (1, 1, 1, 0),
            (1, 2, 1, -1),
            (2, 1, 1, 1),
            (3, 1, 2, 1),
            (3, 2, 9, 1),
            (9, 1, 1, 1),
        ],
    ) == [(1,)]


def test_order_totals_include_negative_lines_and_skip_null_prices(run):
    lines = [
        (1, 1, 1, 3, Decimal("0.10")),
        (1, 2, 1, -1, Decimal("2.01")),
        (1, 3, 1, 5),
        (2, 1, 1, 1),
    ]
    assert run(
        "order_totals",
        customer_orders=[(n, None, DAY, CANCELLED) for n in (1, 2, 3)],
        order_items=[*lines, (9, 1, 1, 1, Decimal(1))],
    ) == [(1, 3, 1, Decimal("-1.71")), (2, 1, 1, 0), (3, 0, 0, 0)]


def test_review_eligibility_requires_delivery_to_author(run):
    orders = [
        (1, 1, DELIVERED),
        (2, 1, DELIVERED),
        (3, 2, SHIPPED),
        (4, None, DELIVERED),
    ]
    reviews = [(1, 1, 7), (1, 1, 7), (2, 2, 7), (3, None, 7), (4, 1, None)]
    assert run(
        "review_eligibility",
        customer_orders=[
            (order, customer, DAY, status) for order, customer, status in orders
        ],
        order_items=[(order, 1, 7, 0) for order, *_ in orders],
        review_submissions=[
            (*review, None, None, at("2020-01-01")) for review in reviews
        ],
    ) == [(*review, review[0] == 1) for review in reviews]


def test_orders_as_of_uses_first_terminal_status_or_else_latest_up_to_cutoff(run):
    assert run(
        "orders_as_of",
        customer_orders=[
            (n, 1, DAY, DELIVERED if n == 4 else PENDING) for n in (1, 2, 3, 4)
        ],
        status_changes=[
            make_status_change(2, 1, DELIVERED, "2025-01-02"),
            make_status_change(1, 1, CANCELLED, "2025-01-02", received="2025-02-20"),
            make_status_change(3, 1, SHIPPED, "2025-01-03"),
            make_status_change(5, 2, SHIPPED, "2025-01-14"),
            make_status_change(4, 2, 99, "2025-01-15"),
            make_status_change(6, 3, DELIVERED, "2025-01-15T00:00:00.000001"),
            make_status_change(7, 4, CANCELLED, "2025-01-02"),
        ],
    ) == [
        (1, PENDING, CANCELLED, 1),
        (2, PENDING, 99, 4),
        (3, PENDING, PENDING, None),
        (4, DELIVERED, DELIVERED, None),
    ]


def test_sql_report_counts_each_line_and_review_once(run):
    assert run(
        "sql_objects_report",
        customers=[
            (1, None, None, None, date(1984, 2, 29)),
            (2, None, None, None, date(2025, 3, 1)),
        ],
        customer_orders=[
            (1, 1, DAY, DELIVERED),
            (2, 1, DAY, CANCELLED),
            (3, 1, DAY, PENDING),
        ],
        order_items=[
            (1, 1, 7, 2, Decimal("1.25")),
            (1, 2, 7, 1),
            (2, 1, 8, 1, Decimal(4)),
        ],
        review_submissions=[
            (*review, 9, None, DAY)
            for review in [(1, 1, 7), (1, 1, 7), (2, 1, 7), (3, 1, 8)]
        ],
    ) == [(1, 40, 3, Decimal("6.50"), 2), (2, None, 0, 0, 0)]


def test_older_premium_buyers_require_min_age_41_and_non_cancelled_order(run):
    birth_dates = {
        1: date(1984, 2, 28),
        2: date(1984, 2, 29),
        3: date(1950, 1, 1),
        4: None,
    }
    assert run(
        "older_premium_buyers",
        customers=[
            (n, None, None, None, birth_date) for n, birth_date in birth_dates.items()
        ],
        products=[(7, None, PREMIUM)],
        customer_orders=[(n, n, DAY, CANCELLED if n == 3 else 99) for n in birth_dates],
        order_items=[(n, line, 7, 1) for n in birth_dates for line in (1, 2)],
    ) == [(1, None, 41)]


def test_supplier_version_is_created_only_when_a_value_changes(run):
    patches = [
        {"country": "GB"},
        {"country": "NL"},
        {"supplier_name": "", "country": "X"},
        None,
        {"supplier_name": "B"},
    ]
    requests = [
        request(n, "update_supplier", supplier_id=1, patch=patch)
        for n, patch in enumerate(patches, 1)
    ]
    suppliers = [(1, "A", None, "GB")]
    assert run(
        "supplier_versions", suppliers=suppliers, service_requests=requests * 2
    ) == [
        (1, 0, "A", None, "GB", None, 2),
        (1, 1, "A", None, "NL", 2, 5),
        (1, 2, "B", None, "NL", 5, None),
    ]


def test_latest_pending_lines_are_backordered_after_cancellation_restock(run):
    assert run(
        "backordered_lines",
        inventory=[(7, -5)],
        customer_orders=[
            (n, 1, DAY, SHIPPED if n == 4 else PENDING) for n in (1, 2, 3, 4, 5)
        ],
        order_items=[
            (1, 1, 7, 3),
            (2, 1, 7, 3),
            (3, 1, 7, 3),
            (4, 1, 7, 3),
            (5, 1, 7, 1),
        ],
        status_changes=[make_status_change(1, 5, CANCELLED, "2025-02-02")],
    ) == [(2, 1, 7, 3, 1), (3, 1, 7, 3, 3)]


def test_reorders_cover_four_weeks_of_demand_minus_stock_and_pending_returns(run):
    assert run(
        "supplier_reorders",
        suppliers=[(1, "A")],
        products=[(7, None, None, 1), (8, None, None, 1), (9,)],
        inventory=[(7, 4), (8, 10)],
        customer_orders=[
            (1, 1, DAY, SHIPPED),
            (2, 1, at("2025-01-31T23:59:59"), PENDING),
        ],
        order_items=[(1, 1, 7, 10), (1, 2, 8, 10), (1, 3, 9, 2), (2, 1, 7, 1)],
        status_changes=[make_status_change(1, 2, CANCELLED, "2025-02-02")],
    ) == [(1, "A", None, 1, 5), (None, None, None, 1, 2)]


def test_review_bursts_sharing_an_account_merge_into_one_ring(run):
    customer_products = [
        (customer, product)
        for product, reviewers in {7: (1, 2, 3), 8: (3, 4, 5), 9: (5, 6)}.items()
        for customer in reviewers
    ]
    # The review text is synthetic test data.
    reviews = [
        (n, *pair, 5, "The best thing that I have ever bought here", DAY)
        for n, pair in enumerate(customer_products)
    ]
    assert run("review_rings", review_submissions=reviews) == [
        (n, 1 + (n == 3), 1, 5) for n in range(1, 6)
    ]


@pytest.mark.parametrize("other_terms", [0, 50])
def test_search_converts_within_one_day_regardless_of_other_searches(run, other_terms):
    searches = [
        (1, " LAMP", "2025-01-31"),
        (1, "lamp", "2025-01-30T23:59:59"),
        (2, "lamp", "2025-01-31"),
    ]
    searches += [(1, f"lamp {n}", "2025-01-31") for n in range(other_terms)]
    result = run(
        "search_conversion",
        products=[(7, "Desk Lamps")],
        customer_orders=[(5, 1, DAY, PENDING), (4, 1, DAY, PENDING)],
        order_items=[(4, 1, 7, 1), (5, 1, 7, 1)],
        service_requests=[
            request(n, "search", time, customer_id=customer, search_term=term)
            for n, (customer, term, time) in enumerate(searches)
        ],
    )
    assert [row[3:] for row in result] == [
        (4, 86_400),
        *[(None, None)] * (len(searches) - 1),
    ]


def test_elasticity_uses_within_product_price_changes(run):
    # Mean-centred logs, in units of ln 2: prices are (-1, 1) twice, quantities (1, -1), (2, -2).
    sales = [
        (1, 4, 1),
        (1, 1, 4),
        (2, 16, 100),
        (2, 1, 400),
        (2, 0, 5),
        (3, 9, 7),
        (3, 1, 7),
        (4, 1, 1),
        (4, 2, 2),
    ]
    assert run(
        "price_elasticity",
        products=[(n, None, HOME) for n in (1, 2, 3)],
        customer_orders=[(1, 1, DAY, PENDING)],
        order_items=[
            (1, n, product, units, Decimal(price))
            for n, (product, units, price) in enumerate(sales)
        ],
    ) == [
        pytest.approx(("Home", 2, 4, -1.5, math.sqrt(1 / 4))),
        ("Unknown", 1, 2, pytest.approx(1), None),
    ]
