"""Streaming aggregation of daily sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillworks.functions.dates import cast_to_date
from tillworks.functions.money import sum_amounts
from tillworks.operators.dealing import DEFAULT_PARTITIONER, rows_per_task
from tillworks.rules.lines import line_partitioner
from tillworks.rules.sales import totals_by_order_and_category
from tillworks.sources.keyed import KeyedTable
from tillworks.sources.pruning import pruned
from tillworks.sources.store import DraftRelease
from tillworks.streaming.runner import AVAILABLE_NOW, StreamRunner, Pace

DAILY_SALES = KeyedTable("daily_category_sales", ["order_day", "category_name"])
# Batches up to this fraction of a task's rows use default partitioning, so Spark can broadcast
# their orders.
SMALL_BATCH_RATIO = 0.1


def stream_daily_category_sales(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain order counts, units and revenue per day and category in ``daily_category_sales``.

    Each order arrives once, so batch totals are additive. Late orders count toward their order
    date, and cancelled orders are excluded.
    """
    runner = StreamRunner(spark, source, target, pace)
    shop = runner.shop

    def process_batch(release: DraftRelease, orders: DataFrame) -> None:
        lines = pruned(shop["order_items"], orders, "order_id")
        is_small_batch = orders.count() <= SMALL_BATCH_RATIO * rows_per_task(spark)
        partitioner = DEFAULT_PARTITIONER if is_small_batch else line_partitioner(lines)
        sold_lines = partitioner.join(lines, orders, "order_id")
        order_totals = totals_by_order_and_category(
            sold_lines, shop, partitioner, "order_ts"
        )
        order_totals = order_totals.withColumn("order_day", cast_to_date("order_ts"))
        sales = order_totals.groupBy(*DAILY_SALES.key).agg(
            count("*").alias("order_count"),
            F.sum("units").alias("units"),
            sum_amounts(col("revenue")).alias("revenue"),
        )
        DAILY_SALES.accumulate(release, sales)

    orders = runner.feed("customer_orders").where(~shop.codes.is_cancelled())
    return DAILY_SALES.read(
        runner.follow(orders.select("order_id", "order_ts"), process_batch)
    )
