"""Cross-column and cross-table consistency checks on individually valid values."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, when

from tillworks.functions.dates import cast_to_date
from tillworks.operators.joins import union_all
from tillworks.plans.integrity.values import row_identifier_columns
from tillworks.rules.sales import with_totals
from tillworks.sources.shop import Shop


def _build_findings(
    table: str, df: DataFrame, checks: Mapping[str, Column]
) -> DataFrame:
    finding = explode(
        array(*[when(is_violated, name) for name, is_violated in checks.items()])
    )
    return df.select(*row_identifier_columns(table), finding.alias("finding")).dropna(
        subset="finding"
    )


def check_consistency(spark: SparkSession, source: str) -> DataFrame:
    """Find stored rows that are internally inconsistent or conflict with related rows.

    These rows pass the constraints and are loaded, but need review. Each violated rule produces one
    ``finding`` per row; comparisons with null do not count as violations.
    """
    shop = Shop(spark, source)
    is_active = col("is_active")
    deactivated_on = col("deactivated_on")
    order_date = cast_to_date("order_ts")
    account_checks = {
        "born_after_registering": col("date_of_birth") > col("registered_on"),
        "closed_before_registering": deactivated_on < col("registered_on"),
        "closed_without_date": ~is_active & deactivated_on.isNull(),
        "active_with_closing_date": is_active & deactivated_on.isNotNull(),
    }
    order_checks = {
        "no_lines": col("line_count") == 0,
        "placed_before_registering": order_date < col("registered_on"),
        "placed_after_closing": ~is_active & (order_date > deactivated_on),
    }
    line_checks = {
        "quantity_not_positive": col("quantity") <= 0,
        "charged_above_list_price": col("unit_price") > col("price"),
    }
    orders = with_totals(shop["customer_orders"], shop["order_items"])
    orders = orders.join(shop["customers"], "customer_id", "left")
    lines = shop["order_items"].join(shop["products"], "product_id", "left")
    return union_all(
        [
            _build_findings("customers", shop["customers"], account_checks),
            _build_findings(
                "inventory", shop["inventory"], {"oversold": col("stock_qty") < 0}
            ),
            _build_findings("customer_orders", orders, order_checks),
            _build_findings("order_items", lines, line_checks),
        ]
    )
