"""Expose the shop's tables and business rules as SQL views and functions."""

import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks.defaults import BUSINESS_DAY
from tillworks.plans.orders.history import history_rows
from tillworks.rules.reviews import PURCHASE_KEY, stored_deliveries
from tillworks.rules.sales import with_totals
from tillworks.sources.shop import Shop

# Legacy exports are excluded because one of them contains passwords.
PUBLISHED_TABLES = (
    "lookup_codes",
    "customers",
    "suppliers",
    "products",
    "inventory",
    "customer_orders",
    "order_items",
    "reviews",
    "review_submissions",
)

FUNCTIONS = (
    """age_years(born DATE, on_day DATE) RETURNS INT
    RETURN CASE WHEN born <= on_day THEN year(on_day) - year(born)
        - int(month(born) * 100 + day(born) > month(on_day) * 100 + day(on_day)) END""",
    """order_total(of_order BIGINT) RETURNS DECIMAL(18, 2)
    RETURN SELECT max(order_total) FROM {prefix}order_totals WHERE order_id = of_order""",
    """order_line_totals(of_order BIGINT) RETURNS TABLE (line_no INT, line_total DECIMAL(18, 2))
    RETURN SELECT line_no, quantity * unit_price
    FROM {prefix}order_items WHERE order_id = of_order""",
    """is_eligible_review(of_customer BIGINT, of_product BIGINT) RETURNS BOOLEAN
    RETURN EXISTS (
        SELECT 1 FROM {prefix}delivered_purchases
        WHERE customer_id = of_customer AND product_id = of_product)""",
    """search_products(term STRING) RETURNS TABLE
    RETURN SELECT product_id, product_name, code_name AS category_name, price
    FROM {prefix}products LEFT JOIN {prefix}lookup_codes ON code_id = category_id
    WHERE contains(lower(product_name), lower(term))""",
    """customer_day_products(of_customer BIGINT, on_day DATE) RETURNS TABLE
    RETURN SELECT order_id, line_no, product_id, product_name, quantity, supplier_id, supplier_name
    FROM {prefix}customer_orders
    JOIN {prefix}order_items USING (order_id)
    JOIN {prefix}products USING (product_id)
    JOIN {prefix}suppliers USING (supplier_id)
    WHERE customer_id = of_customer AND date(order_ts) = on_day""",
)

CUSTOMER_REPORT = """
WITH ordering AS (
    SELECT customer_id, count(*) AS order_count, sum(order_total) AS ordered_value
    FROM {prefix}order_totals
    GROUP BY customer_id
), reviewed AS (
    SELECT customer_id, product_id, count(DISTINCT review_id) AS reviews
    FROM {prefix}review_submissions
    GROUP BY customer_id, product_id
), checked AS (
    SELECT *, {prefix}is_eligible_review(customer_id, product_id) AS is_eligible FROM reviewed
), reviewing AS (
    SELECT customer_id, sum(reviews) FILTER (WHERE is_eligible) AS eligible_reviews
    FROM checked
    GROUP BY customer_id
)
SELECT
    customer_id,
    {prefix}age_years(date_of_birth, :day) AS age,
    coalesce(order_count, 0) AS order_count,
    CAST(coalesce(ordered_value, 0) AS DECIMAL(18, 2)) AS ordered_value,
    coalesce(eligible_reviews, 0) AS eligible_reviews
FROM {prefix}customers
LEFT JOIN ordering USING (customer_id)
LEFT JOIN reviewing USING (customer_id)
"""


def publish_sql_objects(shop: Shop, prefix: str = "shop_") -> None:
    """Create or replace the shop's temporary views and functions for use in ``spark.sql``.

    Views: the tables, ``order_history``, ``order_totals`` and ``delivered_purchases``. Functions:
    ``age_years``, ``order_total`` and ``is_eligible_review``. Table functions: ``search_products``,
    ``order_line_totals`` and ``customer_day_products``. All functions are SQL UDFs, which Spark
    inlines and rewrites as joins.
    """
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", prefix):
        raise ValueError("the prefix must be the start of a plain SQL name")
    orders = shop["customer_orders"].select("order_id", "customer_id")
    views = {
        **{name: shop[name] for name in PUBLISHED_TABLES if name in shop},
        "order_history": history_rows(shop),
        "order_totals": with_totals(orders, shop["order_items"]),
        "delivered_purchases": stored_deliveries(shop).select(*PURCHASE_KEY).distinct(),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(prefix + name)
    for template in FUNCTIONS:
        definition = template.format(prefix=prefix)
        shop.spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {prefix}{definition}")


def sql_objects_report(
    spark: SparkSession, source: str, prefix: str = "shop_", day: date = BUSINESS_DAY
) -> DataFrame:
    """Register the SQL objects and use them to report each customer's age, orders and reviews."""
    publish_sql_objects(Shop(spark, source), prefix)
    return spark.sql(CUSTOMER_REPORT.format(prefix=prefix), args={"day": day})
