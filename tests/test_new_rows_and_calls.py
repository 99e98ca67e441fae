"""Tests for batch ingestion, legacy imports, procedure calls and logins. All data is synthetic."""

import hashlib
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.awkward_shop import LEGACY_ROWS
from tests.support import (
    CANCELLED,
    CARD,
    DELIVERED,
    HOME,
    PENDING,
    add_file,
    at,
    read_published_rows,
    request,
    collect_sorted_rows,
)
from tillworks.plans.admin.batches import ingest_batch
from tillworks.plans.admin.procedures import (
    call_procedures,
    delete_order,
    update_supplier,
)
from tillworks.plans.customers.logins import verify_logins
from tillworks.plans.migration.imports import migrate_legacy_orders

NOW, TWO = at("2025-01-10"), Decimal(2)


@pytest.fixture
def database(shop_with) -> str:
    return shop_with(
        customers=[(1,)],
        suppliers=[(1, "Old", None, "GB")],
        products=[(1, None, None, None, Decimal(0))],
        customer_orders=[(1, 1, NOW, DELIVERED, CARD), (2, 1, NOW, PENDING, CARD)],
        order_items=[(1, 1, 1, 1, TWO), (1, 2, 1, 1, TWO)],
    )


def test_batch_ingestion_enforces_constraints_and_is_idempotent(
    spark, database, target, stopped_before_publishing
):
    add_file(
        target,
        "products",
        [(2, "", CARD, 1, TWO), (3, "free", HOME, 1, -TWO), (4, "x", HOME, 9, TWO)],
    )
    add_file(
        target,
        "customer_orders",
        [(2, None, NOW, 1), *[(3, 1, NOW, PENDING, CARD)] * 2, (4, 1, NOW, PENDING)],
    )
    lines = [
        (1, 2, 9),
        (1, 3, 1),
        (3, 1, 2),
        (3, 2, 3),
        (3, 3, 1),
        (3, 3, 2),
        (4, 1, 1),
    ]
    add_file(target, "order_items", [(*line, 1, TWO) for line in lines])
    with stopped_before_publishing():
        ingest_batch(spark, database, target, database)
    outcomes = collect_sorted_rows(ingest_batch(spark, database, target, database))
    assert outcomes == [
        ("customer_orders", 2, 0, "already_stored"),
        ("customer_orders", 3, 0, "admitted"),
        ("customer_orders", 4, 0, "missing_value"),
        ("order_items", 1, 2, "already_stored"),
        ("order_items", 1, 3, "admitted"),
        ("order_items", 3, 1, "admitted"),
        ("order_items", 3, 2, "no_parent"),
        *[("order_items", 3, 3, "duplicate_key")] * 2,
        ("order_items", 4, 1, "no_parent"),
        ("products", 2, 0, "admitted"),
        ("products", 3, 0, "check_failed"),
        ("products", 4, 0, "no_parent"),
    ]
    expected_on_rerun = [
        (*key, outcome.replace("admitted", "already_stored"))
        for *key, outcome in outcomes
    ]
    assert (
        collect_sorted_rows(ingest_batch(spark, database, target, database))
        == expected_on_rerun
    )
    stored = read_published_rows(
        spark, database, "order_items", "order_id", "line_no", "product_id"
    )
    assert stored == [(1, 1, 1), (1, 2, 1), (1, 3, 1), (3, 1, 2)]
    quarantined = read_published_rows(
        spark, database, "quarantined_products", "product_id", "reason"
    )
    assert quarantined == [(3, "check_failed"), (4, "no_parent")]


def test_legacy_import_is_atomic_per_order_and_idempotent(spark, database):
    add_file(database, "legacy_order_lines", LEGACY_ROWS)
    reasons = ["unreadable"] * 2 + ["no_parent"] * 2 + ["conflict"] * 2
    rejected = [
        (order_id, reason, 0, 0) for order_id, reason in enumerate(reasons, 901)
    ]
    for valid_order_result in (
        (900, "imported", 2, 2000),
        (900, "already_stored", 0, 0),
    ):
        assert collect_sorted_rows(
            migrate_legacy_orders(spark, database, target=database)
        ) == [valid_order_result, *rejected]
    assert read_published_rows(spark, database, "customer_orders")[2:] == [
        (900, 1, at("2023-03-01T10"), CANCELLED, CARD)
    ]
    assert read_published_rows(spark, database, "order_items")[2:] == [
        (900, 1, 1, 2, 1000.5),
        (900, 2, 1, -1, 1),
    ]
    quarantined = read_published_rows(
        spark, database, "refused_legacy_order_lines", "price_text", "reason"
    )
    assert len(quarantined) == 14 and {
        ("1,23", "unreadable"),
        (None, "missing_order_id"),
    } < {*quarantined}


@pytest.mark.parametrize("cut", [0, 4])
def test_procedure_calls_apply_in_order_regardless_of_batch_boundary(
    spark, database, target, cut
):
    def make_update_request(
        request_id: int, supplier_id: int | None = 1, **patch: str
    ) -> dict:
        return request(
            request_id, "update_supplier", supplier_id=supplier_id, patch=patch or None
        )

    cases = [
        (make_update_request(1, country="GB"), "unchanged", 0),
        (make_update_request(2, supplier_name=" New"), "updated", 1),
        (request(3, "delete_order", order_id=1), "deleted", 3),
        (make_update_request(4, supplier_name=" ", country="NL"), "blank_name", 0),
        (make_update_request(5, supplier_name=" New"), "unchanged", 0),
        (request(6, "delete_order", order_id=1), "not_found", 0),
        (request(7, "delete_order", order_id=2), "not_delivered", 0),
        (make_update_request(8, contact_email=""), "updated", 1),
        (make_update_request(9), "unchanged", 0),
        (make_update_request(10, None, country="NL"), "not_found", 0),
    ]
    for batch in (cases[:cut], cases):
        add_file(target, "service_requests", [call for call, *_ in reversed(batch)] * 2)
        responses = collect_sorted_rows(
            call_procedures(spark, database, target, database)
        )
        assert [response[3:] for response in responses] == [case[1:] for case in batch]
    assert read_published_rows(spark, database, "suppliers") == [(1, " New", "", "GB")]
    assert read_published_rows(spark, database, "customer_orders", "order_id") == [(2,)]
    assert read_published_rows(spark, database, "order_items") == []


def test_procedures_can_be_called_directly(spark, database):
    result_df = update_supplier(spark, database, 1, country="NL", target=database)
    assert collect_sorted_rows(result_df) == [("update_supplier", 1, "updated", 1)]
    assert read_published_rows(spark, database, "suppliers") == [(1, "Old", None, "NL")]
    for outcome in (("deleted", 3), ("not_found", 0)):
        assert collect_sorted_rows(delete_order(spark, database, 1, database)) == [
            ("delete_order", 1, *outcome)
        ]


def test_logins_are_verified_and_weak_hashes_upgraded_once(spark, shop_with):
    def hash_password(password: str, iterations: int) -> str:
        return hashlib.pbkdf2_hmac(
            "sha256", password.encode(), b"salt", iterations
        ).hex()

    plain_password = " made-up é"
    before_closure_ts = at("2025-01-09T23:59:59")
    account_states = [
        (1, True, NOW.date()),
        (2, False, NOW.date()),
        (3, False, None),
        *[(n, True, None) for n in (4, 5, 6)],
    ]
    other_credentials = [
        (2, hash_password("", 9), "salt", 9),
        (4, hash_password(plain_password, 1), "", 1),
        (5, "00", "salt", 0),
    ]
    attempts = [
        (1, NOW, plain_password, "accepted"),
        (1, before_closure_ts, plain_password, "accepted"),
        (1, before_closure_ts, plain_password, "accepted"),
        (1, at("2024-01-01"), plain_password.strip(), "wrong_password"),
        (2, before_closure_ts, "", "accepted"),
        (2, before_closure_ts, None, "wrong_password"),
        (2, NOW, "", "closed"),
        (3, before_closure_ts, plain_password, "closed"),
        *[(n, NOW, plain_password, "no_credential") for n in (4, 5, 6)],
        *[(n, NOW, plain_password, "unknown_customer") for n in (7, None)],
    ]
    folder = shop_with(
        customers=[
            (n, *[None] * 5, date(2020, 1, 1), *state) for n, *state in account_states
        ],
        account_credentials=[
            (1, hash_password(plain_password, 2), "salt", 2),
            *other_credentials,
        ],
        login_attempts=[(n, *attempt[:3]) for n, attempt in enumerate(attempts)] * 2,
    )
    for new_hashes in ({1: hash_password(plain_password, 9)}, {}):
        expected = [
            (n, attempt[0], attempt[3], new_hashes.get(n))
            for n, attempt in enumerate(attempts)
        ]
        assert (
            collect_sorted_rows(verify_logins(spark, folder, folder, min_iterations=9))
            == expected
        )
        assert read_published_rows(spark, folder, "account_credentials") == [
            (1, hash_password(plain_password, 9), "salt", 9),
            *other_credentials,
        ]
    output_files = Path(folder, "parts").rglob("*.parquet")
    assert not [
        file for file in output_files if "plain_password" in pq.read_schema(file).names
    ]
