"""Tests for migration job outputs. All personal data and passwords are synthetic."""

import hashlib
import json
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import at, read_published_rows, collect_sorted_rows
from tillworks.plans.migration.credentials import (
    hash_credentials,
    weak_legacy_passwords,
)
from tillworks.plans.migration.customers import (
    consolidate_customers,
    upsert_legacy_customers,
)
from tillworks.plans.migration.orders import (
    normalize_legacy_orders,
    stage_legacy_order_lines,
)

PASSWORD = "test-only-Pä55"
JOIN_DATE = date(2020, 1, 1)


def line(
    order_id: int | None, line_no: int, customer_name: str | None, quantity: str
) -> tuple:
    order_fields = (
        order_id,
        line_no,
        "01/03/2023 10:00",
        "Shipped",
        None,
        1,
        customer_name,
        None,
    )
    return (*order_fields, 10, "lamp", "Home", 5, "Firm", quantity, "1,200.5")


@pytest.fixture
def source(shop_with) -> str:
    ann = (1, "webshop", 1, "Ann L.", "ann@shop.example", None, None, PASSWORD, "0a")
    return shop_with(
        customers=[(1, "", None, None, None, "GB", JOIN_DATE, True)],
        legacy_customers=[
            ann,
            ann,
            (2, "webshop", None, "Nobody", None, None, None, PASSWORD, "0b"),
            (3, "store", 2, "Bo", None, None, None, "", "0c"),
            (4, "store", 2, "Bo", None, None, None, PASSWORD, ""),
            (5, "store", 2, "Bo Ek", None, None, None, None, None),
        ],
        legacy_order_lines=[
            line(1, 1, "Ann", " 2"),
            line(1, 1, "Ann", " 2"),
            line(1, 2, None, "two"),
            line(None, 1, "Ann", "1"),
        ],
    )


def test_credentials_are_salted_pbkdf2_hashes(spark, source, target):
    def hash_password(password: str, salt: bytes) -> str:
        return hashlib.pbkdf2_hmac("sha256", password.encode(), salt, 1000).hex()

    assert collect_sorted_rows(hash_credentials(spark, source, target)) == [
        (1, 1, hash_password(PASSWORD, b"0a"), "hashed"),
        (2, None, hash_password(PASSWORD, b"0b"), "hashed"),
        (3, 2, hash_password("", b"0c"), "hashed"),
        (4, 2, None, "no_salt"),
        (5, 2, None, "no_password"),
    ]
    stored = read_published_rows(
        spark, target, "credentials", "record_id", "salt", "iterations"
    )
    assert stored[0] == (1, "0a", 1000)


@pytest.mark.parametrize(
    "job", [hash_credentials, consolidate_customers, upsert_legacy_customers]
)
def test_outputs_and_checkpoints_contain_no_plaintext_passwords(
    spark, source, target, job
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.rglob("part-*.parquet"))
    job(spark, source, target).collect()
    new_files = {
        *Path(target).rglob("part-*.parquet"),
        *checkpoint_dir.rglob("part-*.parquet"),
    } - existing_files
    assert new_files
    assert not any(
        PASSWORD in str(pq.read_table(file).to_pylist()) for file in new_files
    )


def test_records_without_customer_id_are_published_as_unassigned(spark, source, target):
    consolidate_customers(spark, source, target)
    unassigned = read_published_rows(
        spark, target, "unassigned_records", "record_id", "full_name"
    )
    assert unassigned == [(2, "Nobody")]


def test_publishing_to_source_folder_keeps_existing_tables_readable(spark, source):
    consolidate_customers(spark, source, source)
    assert read_published_rows(spark, source, "customers", "customer_id") == [(1,)]
    assert read_published_rows(
        spark, source, "consolidated_customers", "customer_id"
    ) == [(1,), (2,)]


def test_legacy_customer_upsert_is_idempotent(spark, source, target):
    upsert_legacy_customers(spark, source, target, day=date(2025, 1, 1))
    rerun_df = upsert_legacy_customers(spark, target, target, day=date(2025, 2, 2))
    assert {row.action for row in rerun_df.collect()} == {"unchanged"}
    assert read_published_rows(spark, target, "customers") == [
        (1, "", "ann@shop.example", None, None, "GB", JOIN_DATE, True, None),
        (2, "Bo Ek", None, None, None, None, date(2025, 1, 1), False, None),
    ]


def test_staging_rerun_creates_no_duplicates(spark, source, target):
    for _ in range(2):
        stage_legacy_order_lines(spark, source, target)
    staged = read_published_rows(
        spark, target, "staged_order_lines", "order_ts", "quantity", "unit_price"
    )
    assert staged == [(at("2023-03-01T10:00"), 2, Decimal("1200.50"))]
    quarantined = read_published_rows(
        spark, target, "quarantined_order_lines", "quantity_text", "reason"
    )
    assert quarantined == [("1", "missing_key"), ("two", "bad_quantity")]


def test_normalization_excludes_only_conflicting_keys(spark, source, target):
    normalize_legacy_orders(spark, source, target)
    assert read_published_rows(spark, target, "normalized_customer") == []
    assert read_published_rows(spark, target, "normalized_order") == [
        (1, 1, "01/03/2023 10:00", "Shipped", None)
    ]
    assert read_published_rows(spark, target, "normalized_product") == [
        (10, "lamp", "Home", 5)
    ]
    assert read_published_rows(spark, target, "status_names") == [("Shipped",)]
    assert read_published_rows(spark, target, "method_names") == []
    conflicts = read_published_rows(
        spark, target, "conflicts", "source_rows", "attributes"
    )
    assert [
        (row_count, json.loads(attrs)["customer_name"])
        for row_count, attrs in conflicts
    ] == [
        (1, None),
        (3, "Ann"),
    ]


def test_flags_short_name_based_and_common_passwords_as_weak(spark, shop_with):
    customer_passwords = [
        (1, "seven77"),
        (2, "my-MARTA-test"),
        (3, "my-ek-test-only"),
        *[(customer_id, PASSWORD) for customer_id in (4, 5, 6, None)],
        *[(7, "test-only-reused")] * 3,
        (8, None),
    ]
    records = [
        (record_id, "webshop", customer_id, "Marta Ek", None, None, None, password)
        for record_id, (customer_id, password) in enumerate(customer_passwords)
    ]
    actual = collect_sorted_rows(
        weak_legacy_passwords(spark, shop_with(legacy_customers=records * 2))
    )
    expected_common = [(customer_id, "common") for customer_id in (4, 5, 6, None)]
    assert [row[1:] for row in actual] == [
        (1, "too_short"),
        (2, "own_name"),
        *expected_common,
    ]
