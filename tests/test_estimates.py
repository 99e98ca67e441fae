"""Test that estimates stay within their error bounds on edge-case data and the largest sample dataset."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tests.awkward_shop import generate_edge_case_tables
from tests.support import (
    SALES_SQL,
    query_rows,
    collect_sorted_rows,
    run_sql,
    get_sample_folder,
    write_shop,
)
from tillworks.plans.migration.profiling import profile_legacy_columns
from tillworks.plans.sales.estimates import (
    approx_distinct_buyers,
    approx_order_value_quantiles,
)


@pytest.fixture(scope="module", params=["awkward", "sf0.1"])
def source(request, tmp_path_factory) -> str:
    if request.param == "awkward":
        return write_shop(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=6)
        )
    return get_sample_folder(request.param)


def about(count: int):
    return pytest.approx(count, abs=max(2, 0.05 * count))


def test_distinct_buyers(spark, source):
    exact_rows = query_rows(
        source,
        f"""WITH bought AS (
            SELECT code_name, date_trunc('month', order_ts) AS month, customer_id, count(*) AS lines
            FROM {SALES_SQL} JOIN products USING (product_id) JOIN lookup_codes ON code_id = category_id
            WHERE customer_id IS NOT NULL
            GROUP BY ALL
        )
        SELECT m.code_name, strftime(m.month, '%Y-%m'),
            (sum(lines) FILTER (b.month = m.month))::BIGINT,
            count(DISTINCT customer_id) FILTER (b.month = m.month),
            count(DISTINCT customer_id) FILTER (b.month >= m.month - INTERVAL 2 MONTH),
            count(DISTINCT customer_id)
        FROM (SELECT DISTINCT code_name, month FROM bought) m
        JOIN bought b ON b.code_name = m.code_name AND b.month <= m.month
        GROUP BY m.code_name, m.month""",
    )
    expected = [(*row[:3], *map(about, row[3:])) for row in exact_rows]
    assert collect_sorted_rows(approx_distinct_buyers(spark, source)) == expected


def test_order_value_quantiles(spark, source):
    totals = defaultdict(list)
    order_totals_sql = f"""SELECT strftime(order_ts, '%Y-%m'), coalesce(sum(quantity * unit_price), 0)
        FROM {SALES_SQL} GROUP BY order_id, order_ts"""
    for month, total in sorted(
        query_rows(source, order_totals_sql), key=lambda row: row[1]
    ):
        totals[month].append(total)
        totals["All"].append(total)
    actual = collect_sorted_rows(approx_order_value_quantiles(spark, source))
    assert [row[:2] for row in actual] == [
        (m, p) for m in sorted(totals) for p in (25, 50, 75, 90, 99)
    ]
    for month, percentile, count, total in actual:
        lower_rank = bisect_left(totals[month], total)
        upper_rank = bisect_right(totals[month], total)
        assert count == len(totals[month]) and lower_rank < upper_rank
        assert lower_rank <= (percentile + 0.5) / 100 * count
        assert upper_rank >= (percentile - 0.5) / 100 * count


def test_column_profiles(spark, source):
    expected = []
    for table in ("legacy_customers", "legacy_order_lines"):
        arrow_table = run_sql(source, f"SELECT * FROM {table}")
        for column in sorted(arrow_table.column_names):
            values = arrow_table[column].drop_null().to_pylist()
            string_stats = (None, None)
            if arrow_table[column].type == "string":
                string_stats = (
                    sum(not value.strip(" ") for value in values),
                    max(map(len, values), default=None),
                )
            expected.append(
                (
                    table,
                    column,
                    arrow_table.num_rows,
                    arrow_table[column].null_count,
                    *string_stats,
                    about(len(set(values))),
                )
            )
    assert collect_sorted_rows(profile_legacy_columns(spark, source)) == expected
