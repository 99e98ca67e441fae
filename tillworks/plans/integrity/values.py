"""Row-level value validation.

Each check publishes accepted rows under the table's name and rejected rows, with their ``reason``,
as ``rejected_<table>``. Feed tables keep receiving rows, so they are left unchanged and their
accepted rows are published as ``accepted_<table>``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tillworks.operators.constraints import (
    ValidationResult,
    count_true,
    missing_value_checks,
    split,
    with_rejection_reason,
)
from tillworks.operators.joins import union_all
from tillworks.rules.catalogue import has_valid_price
from tillworks.rules.reviews import has_valid_rating
from tillworks.sources.schemas import (
    FEED_TABLES,
    REQUIRED_COLUMNS,
    SCHEMAS,
    get_id_column,
)
from tillworks.sources.shop import Shop


def split_by_price(products: DataFrame) -> ValidationResult:
    """Reject non-positive prices. Null prices pass, as in a SQL CHECK constraint."""
    return split(
        with_rejection_reason(products, {"price_not_positive": ~has_valid_price()})
    )


def split_by_rating(reviews: DataFrame) -> ValidationResult:
    """Reject out-of-range ratings. Null ratings pass, as in a SQL CHECK constraint."""
    return split(
        with_rejection_reason(reviews, {"rating_out_of_range": ~has_valid_rating()})
    )


def split_by_required(df: DataFrame, columns: Sequence[str]) -> ValidationResult:
    """Reject rows with a null in ``columns``, reporting the first null column. Blank strings pass."""
    return split(with_rejection_reason(df, missing_value_checks(columns)))


def row_identifier_columns(table: str) -> list[Column]:
    """Return ``table_name``, ``row_id`` and ``line_no`` (0 for tables without line numbers)."""
    line_no = col("line_no") if "line_no" in SCHEMAS[table].names else lit(0)
    row_id = col(get_id_column(table))
    return [
        lit(table).alias("table_name"),
        row_id.alias("row_id"),
        line_no.alias("line_no"),
    ]


def _publish_splits(
    shop: Shop, target: str | None, splits: Mapping[str, ValidationResult]
) -> None:
    accepted = {
        f"accepted_{name}" if name in FEED_TABLES else name: result.accepted
        for name, result in splits.items()
    }
    rejected = {f"rejected_{name}": result.rejected for name, result in splits.items()}
    with shop.revise(target) as release:
        release.write_all(accepted | rejected)


def check_product_prices(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Check that each product's price is positive, and return every product's outcome."""
    shop = Shop(spark, source)
    result = split_by_price(shop["products"])
    _publish_splits(shop, target, {"products": result})
    outcome = coalesce("reason", lit("accepted")).alias("outcome")
    return union_all(result).select("product_id", "price", outcome)


def check_review_ratings(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Check that each submitted rating is from 1 to 5, and return the rejected rows."""
    shop = Shop(spark, source)
    result = split_by_rating(shop["review_submissions"])
    _publish_splits(shop, target, {"review_submissions": result})
    return result.rejected.select("review_id", "product_id", "rating", "reason")


def check_required_columns(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    required: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS,
) -> DataFrame:
    """Find rows with nulls in required columns, reporting the first null column and the null count.

    ``line_no`` identifies the line within an order, and is 0 for tables without line numbers.
    """
    shop = Shop(spark, source)
    splits = {
        name: split_by_required(shop[name], columns)
        for name, columns in required.items()
    }
    _publish_splits(shop, target, splits)
    return union_all(
        rejected.select(
            *row_identifier_columns(name),
            "reason",
            count_true(list(missing_value_checks(required[name]).values())).alias(
                "missing_count"
            ),
        )
        for name, (_, rejected) in splits.items()
    )
