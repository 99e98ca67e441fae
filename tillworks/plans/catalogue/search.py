"""Product name search and search log analytics.

Terms are matched as literal substrings after lower-casing both term and name. Matching is
accent-sensitive and does not support wildcards.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    contains,
    count,
    explode,
    length,
    lit,
    lower,
    sequence,
    struct,
    when,
    zeroifnull,
)

from tillworks.functions.dates import cast_to_date, seconds_between
from tillworks.functions.text import distinct_words, folded
from tillworks.operators.asof import asof_join
from tillworks.operators.joins import salted_join, union_all
from tillworks.operators.spelling import suggest_spellings
from tillworks.operators.substring import substring_join
from tillworks.rules.catalogue import has_valid_price
from tillworks.sources.scratch import materialize
from tillworks.sources.shop import Shop

# Maximum terms per customer and day to match against each purchase directly, without an index.
FEW_TERMS = 32
CUSTOMER_DAY_KEY = ["customer_id", "day"]


def _normalize_searches(shop: Shop, *columns: str) -> DataFrame:
    """Return deduplicated searches with a trimmed, lower-cased ``term``, dropping empty terms."""
    searches = shop.requests("search").withColumn("term", folded("search_term"))
    return (
        searches.dropna(subset="term").select("request_id", *columns, "term").distinct()
    )


def search_products(
    spark: SparkSession, source: str, term: str | None = "WIDGET"
) -> DataFrame:
    """Find products whose name contains ``term``, ignoring case.

    The term is not trimmed. An empty term matches every non-null name; a null term matches nothing.
    """
    shop = Shop(spark, source)
    is_match = contains(lower("product_name"), lower(lit(term).cast("string")))
    category_name = shop.codes.name_of("category_id").alias("category_name")
    matched_products = shop["products"].where(is_match)
    return matched_products.select("product_id", "product_name", category_name, "price")


def search_demand(spark: SparkSession, source: str) -> DataFrame:
    """Count searches and matching products for each logged term, including terms with no results.

    ``cheapest_product_id`` is the match with the lowest positive price, with ties broken by lowest id.
    """
    shop = Shop(spark, source)
    terms = (
        _normalize_searches(shop).groupBy("term").agg(count("*").alias("search_count"))
    )
    terms = materialize(terms, "terms")
    price_sort_key = when(has_valid_price(), struct("price", "product_id"))
    # Pre-aggregate by name so that each distinct name is matched only once.
    names = (
        shop["products"]
        .groupBy(lower("product_name").alias("text"))
        .agg(count("*").alias("products"), F.min(price_sort_key).alias("cheapest"))
    )
    matches = (
        substring_join(terms, materialize(names, "names"))
        .groupBy("term")
        .agg(F.sum("products").alias("products"), F.min("cheapest").alias("cheapest"))
    )
    return terms.join(matches, "term", "left").select(
        "term",
        "search_count",
        zeroifnull("products").alias("match_count"),
        col("cheapest.product_id").alias("cheapest_product_id"),
    )


def _first_orders(orders: DataFrame, *group_columns: str) -> DataFrame:
    """Break timestamp ties by keeping the lowest order id per customer and ``group_columns``."""
    return orders.groupBy("customer_id", *group_columns, "order_ts").agg(
        F.min("order_id").alias("order_id")
    )


def _matching_purchases(daily_terms: DataFrame, shop: Shop) -> DataFrame:
    """Return purchases for the customers and days in ``daily_terms``, once per matching ``term``."""
    customer_days = daily_terms.groupBy(*CUSTOMER_DAY_KEY).agg(
        (count("*") > FEW_TERMS).alias("is_busy")
    )
    customer_days = materialize(customer_days, "watched_days")
    orders = (
        shop["customer_orders"]
        .withColumn("day", cast_to_date("order_ts"))
        .join(customer_days, CUSTOMER_DAY_KEY)
    )
    lines = salted_join(
        shop["order_items"].select("order_id", "line_no", "product_id"),
        orders,
        "order_id",
    )
    lines_with_names = lines.join(
        shop["products"].withColumn("text", lower("product_name")), "product_id"
    )
    purchases = materialize(
        _first_orders(lines_with_names, "day", "is_busy", "text"), "bought"
    )

    direct_terms = daily_terms.join(
        customer_days.where("is_busy"), CUSTOMER_DAY_KEY, "left_anti"
    )
    candidates = purchases.where(~col("is_busy")).join(direct_terms, CUSTOMER_DAY_KEY)
    matches = [candidates.where(contains("text", "term"))]
    if not purchases.where("is_busy").isEmpty():
        indexed_terms = daily_terms.join(
            customer_days.where("is_busy"), CUSTOMER_DAY_KEY, "left_semi"
        )
        matches.append(
            substring_join(indexed_terms, purchases.where("is_busy"), CUSTOMER_DAY_KEY)
        )
    return union_all(matches)


def search_conversion(
    spark: SparkSession, source: str, within_hours: int = 24
) -> DataFrame:
    """Link each search to the customer's first order of a matching product within ``within_hours``.

    A purchase is compared only with that customer's terms whose conversion window overlaps the
    purchase date, using an index when there are many. A forward as-of join then selects the next
    matching order for each search.
    """
    shop = Shop(spark, source)
    join_keys = ["customer_id", "term"]
    searches = _normalize_searches(shop, "customer_id", "requested_ts").dropna(
        subset="customer_id"
    )
    searches = materialize(searches, "searches")
    window_end = col("requested_ts") + lit(timedelta(hours=within_hours))
    window_days = explode(
        sequence(cast_to_date("requested_ts"), window_end.cast("date"))
    )
    daily_terms = materialize(
        searches.select(*join_keys, window_days.alias("day")).distinct(), "watched"
    )
    matching_orders = materialize(
        _first_orders(_matching_purchases(daily_terms, shop), "term"), "answers"
    )
    joined = asof_join(
        searches,
        matching_orders,
        join_keys,
        "requested_ts",
        "order_ts",
        "order_id",
        forward=True,
    )
    is_in_window = col("order_ts") <= window_end
    seconds_to_order = seconds_between("requested_ts", "order_ts").cast("double")
    return joined.select(
        "request_id",
        *join_keys,
        when(is_in_window, col("order_id")).alias("order_id"),
        when(is_in_window, seconds_to_order).alias("seconds_to_order"),
    )


def typo_tolerant_search(
    spark: SparkSession, source: str, min_length: int = 4
) -> DataFrame:
    """Suggest a spelling correction for each search word that appears in no product name.

    Candidates are catalogue words at edit distance 1. The one used by the most products is chosen.
    """
    shop = Shop(spark, source)

    def count_words(df: DataFrame, text_column: str, count_column: str) -> DataFrame:
        words = df.select(explode(distinct_words(text_column)).alias("word"))
        return words.groupBy("word").agg(count("*").alias(count_column))

    vocabulary = materialize(
        count_words(shop["products"], "product_name", "weight"), "vocabulary"
    )
    search_words = count_words(_normalize_searches(shop), "term", "search_count")
    unknown_words = search_words.where(length("word") >= min_length).join(
        vocabulary, "word", "left_anti"
    )
    unknown_words = materialize(unknown_words, "unknown_words")
    suggestions = unknown_words.join(
        suggest_spellings(unknown_words, vocabulary), "word", "left"
    )
    return suggestions.withColumnRenamed("weight", "product_count")
