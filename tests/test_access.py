"""Tests for role extracts, SQL objects and the CLI. All personal data is synthetic."""

import inspect
import json
import shutil
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    DELIVERED,
    PENDING,
    PREMIUM,
    at,
    read_published_rows,
    collect_sorted_rows,
)
from tillworks import Shop, cli
from tillworks.functions.dates import age_years
from tillworks.jobs import discover_jobs
from tillworks.plans.admin.roles import (
    PolicyError,
    RevokedDataError,
    publish_role_extracts,
)
from tillworks.plans.admin.sql_objects import publish_sql_objects
from tillworks.plans.catalogue.search import search_products
from tillworks.plans.orders.history import customer_day_products, order_history

BIRTH_DATE = date(1970, 1, 1)


@pytest.fixture
def source(shop_with) -> str:
    return shop_with(
        customers=[
            (
                1,
                "Ann",
                "ann@shop.example",
                "+999 1",
                BIRTH_DATE,
                "GB",
                BIRTH_DATE,
                True,
            ),
            (2, "Bo", "bo@shop.example", "+999 2", BIRTH_DATE, "NL", BIRTH_DATE, False),
        ],
        products=[(10, "50% off", PREMIUM), (11, "500 Pack"), (12, None)],
        customer_orders=[
            (1, 1, at("2025-01-01"), DELIVERED),
            (2, 2, at("2025-01-01"), PENDING),
        ],
        order_items=[
            (1, 1, 10, 2, Decimal("1.25")),
            (1, 2, 10, 1, None),
            (2, 1, 11, 1, None),
        ],
    )


def test_role_extracts_contain_only_granted_tables_columns_and_rows(
    spark, source, target
):
    publish_role_extracts(spark, source, target)
    assert read_published_rows(spark, f"{target}/edition-1/analyst", "customers") == [
        (1, BIRTH_DATE)
    ]
    assert read_published_rows(
        spark, f"{target}/edition-1/warehouse", "order_items"
    ) == [(2, 1, 11, 1)]
    assert "customers" not in Shop(spark, f"{target}/edition-1/warehouse")


def test_where_clause_narrows_row_scope_without_exposing_filter_columns(
    spark, source, target
):
    grant = {"columns": ["full_name"], "where": "country = 'NL'"}
    scoped_grant = grant | {"rows": "active_customers"}
    policy = {"all": {"customers": grant}, "open": {"customers": scoped_grant}}
    publish_role_extracts(spark, source, target, policy)
    assert read_published_rows(spark, f"{target}/edition-1/all", "customers") == [
        ("Bo",)
    ]
    assert read_published_rows(spark, f"{target}/edition-1/open", "customers") == []


def test_republish_fails_until_revoked_data_is_purged(spark, source, target):
    name_grants = {"customers": {"columns": ["customer_id", "full_name"]}}
    publish_role_extracts(
        spark,
        source,
        target,
        dict.fromkeys(("same", "columns", "rows", "gone"), name_grants),
    )
    restricted_policy = {
        "same": name_grants,
        "columns": {"customers": {"columns": ["customer_id"]}},
        "rows": {"customers": name_grants["customers"] | {"rows": "active_customers"}},
    }
    with pytest.raises(RevokedDataError) as exc_info:
        publish_role_extracts(spark, source, target, restricted_policy)
    revoked_folders = [
        f"{target}/edition-1/{role}" for role in ("columns", "gone", "rows")
    ]
    assert exc_info.value.folders == [f"file:{folder}" for folder in revoked_folders]
    files = Path(target, "edition-2/columns").rglob("*.parquet")
    assert {name for file in files for name in pq.read_schema(file).names} == {
        "customer_id"
    }
    assert read_published_rows(spark, f"{target}/edition-2/rows", "customers") == [
        (1, "Ann")
    ]

    for folder in revoked_folders:
        shutil.rmtree(folder)
    assert publish_role_extracts(spark, source, target, restricted_policy).count() == 5


@pytest.mark.parametrize(
    "policy",
    [
        {"clerk": {"salaries": {"columns": ["amount"]}}},
        {"clerk": {"customers": {"columns": ["password"]}}},
        {"clerk": {"customers": {"columns": ["*"]}}},
        {"clerk": {"customers": {"columns": ["email"], "row": "active_customers"}}},
        {
            "clerk": {
                "inventory": {"columns": ["stock_qty"], "rows": "active_customers"}
            }
        },
        {"clerk": {"customers": {"columns": ["email"], "where": "salary > 0"}}},
        {"clerk": {"customers": {"columns": ["email"], "where": "country ="}}},
        {"../clerk": {"customers": {"columns": ["email"]}}},
    ],
)
def test_invalid_policy_is_rejected_before_any_write(spark, source, target, policy):
    with pytest.raises(PolicyError):
        publish_role_extracts(
            spark,
            source,
            target,
            {"good": {"inventory": {"columns": ["stock_qty"]}}, **policy},
        )
    assert not Path(target).exists()


def test_sql_functions_are_callable_after_publishing_twice(spark, source):
    for _ in range(2):
        publish_sql_objects(Shop(spark, source), "demo_")
    query = """SELECT order_id, demo_order_total(order_id),
        demo_is_eligible_review(customer_id, 10), demo_is_eligible_review(NULL, 10)
        FROM demo_customer_orders"""
    assert collect_sorted_rows(spark.sql(query)) == [
        (1, Decimal("2.50"), True, False),
        (2, 0, False, False),
    ]
    assert collect_sorted_rows(
        spark.sql("SELECT * FROM demo_order_line_totals(1)")
    ) == [
        (1, Decimal("2.50")),
        (2, None),
    ]
    matches_df = spark.sql("SELECT * FROM demo_search_products('0% O')")
    assert collect_sorted_rows(matches_df) == [(10, "50% off", "Premium", None)]
    assert spark.table("demo_order_history").count() == 3
    assert not spark.catalog.tableExists("demo_legacy_customers")


@pytest.mark.parametrize("day", [date(2024, 2, 29), date(2025, 2, 28)])
def test_sql_age_years_matches_python(spark, source, day):
    publish_sql_objects(Shop(spark, source), "demo_")
    birth_dates_df = spark.sql(
        "SELECT explode(sequence(DATE '2020-01-01', DATE '2025-12-31')) AS born"
    )
    sql_df = birth_dates_df.selectExpr("born", f"demo_age_years(born, DATE '{day}')")
    assert collect_sorted_rows(sql_df) == collect_sorted_rows(
        birth_dates_df.select("born", age_years("born", day))
    )


def test_customer_day_products_filters_by_customer_and_calendar_day(spark, shop_with):
    timestamps = [
        "2025-01-01T23:59:59.999999",
        "2025-01-02",
        "2025-01-02T23:59:59.999999",
        "2025-01-03",
    ]
    orders = [(order_id, 1, at(ts), PENDING) for order_id, ts in enumerate(timestamps)]
    source = shop_with(
        suppliers=[(5, "Firm")],
        products=[(10, "lamp", None, 5)],
        customer_orders=[*orders, (4, 2, at("2025-01-02"), PENDING)],
        order_items=[(order_id, 1, 10, 1) for order_id in range(5)],
    )
    result_df = customer_day_products(
        spark, source, customer_id=1, day=date(2025, 1, 2)
    )
    assert collect_sorted_rows(result_df.select("order_id", "supplier_name")) == [
        (1, "Firm"),
        (2, "Firm"),
    ]

    publish_sql_objects(Shop(spark, source), "demo_")
    sql_df = spark.sql("SELECT * FROM demo_customer_day_products(1, DATE '2025-01-02')")
    assert collect_sorted_rows(sql_df) == collect_sorted_rows(
        result_df.select(*sql_df.columns)
    )


def test_order_history_registers_named_view(spark, source):
    order_history(spark, source, view="demo_history")
    assert collect_sorted_rows(
        spark.sql("SELECT DISTINCT full_name FROM demo_history")
    ) == [("Ann",), ("Bo",)]


@pytest.mark.parametrize(
    ("term", "found"),
    [
        ("50%", [10]),
        ("5_0", []),
        ("pACK", [11]),
        (" pack ", []),
        ("", [10, 11]),
        (None, []),
    ],
)
def test_search_terms_are_literal(spark, source, term, found):
    assert [
        row[0] for row in collect_sorted_rows(search_products(spark, source, term))
    ] == found


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        (
            ["older_premium_buyers", "--day", "2020-06-01", "--older-than", "49"],
            [(1, "Ann", 50)],
        ),
        (["older_premium_buyers", "--category", "Home"], []),
        (
            ["check_unique_keys", "--keys", '{"order_items": ["product_id"]}'],
            [("order_items", 10, 0, 2, 2)],
        ),
        (["stream_order_status", "--files-per-batch", "1"], []),
    ],
)
def test_cli_passes_parameters_and_writes_result(
    spark, source, target, monkeypatch, arguments, expected
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main([*arguments, source, "--output", target])
    assert collect_sorted_rows(spark.read.parquet(target)) == expected


def test_expect_empty_fails_on_violations_and_still_writes_output(
    spark, source, target, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(["check_foreign_keys", source, "--expect-empty"])
    csv_args = ["--format", "csv", "--output", target]
    with pytest.raises(SystemExit, match="check_unique_keys found rows"):
        cli.main(["check_unique_keys", source, "--expect-empty", *csv_args])
    violations_df = spark.read.csv(target, header=True).select(
        "table_name", "row_count"
    )
    assert collect_sorted_rows(violations_df) == [("order_items", "2")]


def test_cli_parses_json_lists_and_mappings():
    parser = cli.build_parser()
    for name, job in discover_jobs().items():
        _, *parameters = inspect.signature(job).parameters.values()
        folders = ["folder" for param in parameters if param.default is param.empty]
        for param in parameters:
            if isinstance(param.default, tuple | dict):
                default_json = json.dumps(param.default, default=str)
                option = "--" + param.name.replace("_", "-")
                parsed = getattr(
                    parser.parse_args([name, *folders, option, default_json]),
                    param.name,
                )
                assert list(parsed) == list(param.default), name


def test_publishing_job_requires_day_argument(capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["deactivate_customers", "folder"])
    assert "required: --day" in capsys.readouterr().err


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for name in discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--output" in capsys.readouterr().out
