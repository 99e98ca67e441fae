"""Test helpers for writing small shop datasets and comparing results with DuckDB."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from itertools import pairwise
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks import Shop
from tillworks.jobs import Job
from tillworks.plain_sql import load_plain_sql
from tillworks.sources.schemas import SCHEMAS

PENDING = 1
SHIPPED = 2
DELIVERED = 3
CANCELLED = 4
CARD, WALLET = 11, 12
PREMIUM, ELECTRONICS, HOME = 21, 22, 23
LOOKUP_CODES = [
    (PENDING, "order_status", "Pending"),
    (SHIPPED, "order_status", "Shipped"),
    (DELIVERED, "order_status", "Delivered"),
    (CANCELLED, "order_status", "Cancelled"),
    (CARD, "payment_method", "Card"),
    (WALLET, "payment_method", "Wallet"),
    (PREMIUM, "product_category", "Premium"),
    (ELECTRONICS, "product_category", "Electronics"),
    (HOME, "product_category", "Home"),
]
RAW_TABLES = [name for name in SCHEMAS if name != "reviews"]
SALES_SQL = """(SELECT * FROM order_items JOIN customer_orders USING (order_id)
    WHERE status_id NOT IN (SELECT code_id FROM lookup_codes WHERE code_name = 'Cancelled'))"""
MAX_CONCURRENT_JOBS = 4

at = datetime.fromisoformat


def get_sample_folder(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def add_file(folder: Path | str, table: str, rows: list) -> None:
    """Append a Parquet file to a table. Rows are dicts or tuples; missing columns are null."""
    schema = to_arrow_schema(SCHEMAS[table])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    table_folder = Path(folder) / f"{table}.parquet"
    table_folder.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_folder.iterdir()))
    pq.write_table(
        pa.Table.from_pylist(records, schema),
        table_folder / f"part-{part_number}.parquet",
    )


def write_shop(folder: Path | str, files: int = 1, **tables: list) -> str:
    """Write a shop dataset. Omitted tables are empty, except for the default lookup codes."""
    for name in RAW_TABLES:
        rows = tables.get(name, LOOKUP_CODES if name == "lookup_codes" else [])
        for start, end in pairwise(len(rows) * i // files for i in range(files + 1)):
            add_file(folder, name, rows[start:end])
    return str(folder)


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run DuckDB SQL over a folder of raw Parquet tables."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(statement))


@contextmanager
def started(
    fixture: pytest.FixtureRequest,
    jobs: Mapping[str, Job],
    spark: SparkSession,
    folder: str,
) -> Iterator[dict[str, Future[pa.Table]]]:
    """Submit jobs to a thread pool and yield their futures, keyed by job name.

    A job runs only if it is the ``name`` parameter of a selected test that uses the fixture.
    """

    def run_job(name: str) -> pa.Table:
        return jobs[name](spark, folder).toArrow()

    tests = [
        test
        for test in fixture.session.items
        if fixture.fixturename in test.fixturenames
    ]
    job_names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    try:
        yield {name: pool.submit(run_job, name) for name in job_names}
    finally:
        pool.shutdown(cancel_futures=True)


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as sorted tuples, comparing floats last so rounding errors don't affect order."""
    rows = zip(
        *[column.to_pylist() for column in _as_arrow(result).columns], strict=True
    )

    def row_sort_key(row: tuple) -> list:
        floats_last = sorted(row, key=lambda value: isinstance(value, float))
        return [_sort_key(value) for value in floats_last]

    return sorted(rows, key=row_sort_key)


def _sort_key(value: object) -> tuple:
    return (0, value, "") if isinstance(value, int | float) else (1, 0, str(value))


def query_rows(folder: str, statement: str) -> list[tuple]:
    return collect_sorted_rows(run_sql(folder, statement))


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_matches_sql(result: DataFrame | pa.Table, job: Job, folder: str) -> int:
    """Assert that a job's output schema and rows match its reference SQL; return the row count."""
    actual = _as_arrow(result)
    expected = run_sql(folder, load_plain_sql(job))
    assert actual.column_names == expected.column_names
    for actual_item, expected_item in zip(actual.schema, expected.schema, strict=True):
        assert (
            actual_item.type == expected_item.type
            or actual_item.type.value_type == expected_item.type.value_type
        ), actual_item.name
    assert actual.num_rows == expected.num_rows
    for actual_item, expected_item in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=True
    ):
        assert all(
            map(_is_close, actual_item, expected_item)
        ), f"{actual_item} should be {expected_item}"
    return actual.num_rows


def create_df(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame from row tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def request(
    req_id: int, req_type: str, timestamp: str = "2025-01-01", **fields: object
) -> dict:
    return {
        "request_id": req_id,
        "request_type": req_type,
        "requested_ts": at(timestamp),
        **fields,
    }


def make_status_change(
    change_id: int,
    order_id: int,
    status_id: int,
    event_time: str,
    received: str | None = None,
) -> tuple:
    return (change_id, order_id, status_id, at(event_time), at(received or event_time))


def read_published_rows(
    spark: SparkSession, folder: str, table: str, *columns: str
) -> list[tuple]:
    """Return the sorted rows of a table in the folder's current release."""
    return collect_sorted_rows(Shop(spark, folder)[table].select(*(columns or "*")))
