"""Column expressions for exact monetary amounts and their ratios."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

TOTAL_TYPE = "decimal(18,2)"
CENT = Decimal("0.01")


def line_total() -> Column:
    """Return quantity times unit price for an order line, or null if it has no price."""
    return col("quantity") * col("unit_price")


def cast_to_total(amount: Column | str) -> Column:
    """Cast an amount to ``TOTAL_TYPE``, treating null as 0."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def _to_cents(amount: Column) -> Column:
    # Integer cents represent every ``TOTAL_TYPE`` value exactly, and Spark sums them much faster
    # than high-precision decimals.
    return (amount * 100).cast("bigint")


def sum_amounts(amount: Column) -> Column:
    """Sum the amounts in a group, returning 0 if all are null."""
    return cast_to_total(F.sum(_to_cents(amount)) * CENT)


def sum_line_totals() -> Column:
    """Sum ``line_total`` over a group of order lines, returning 0 if none has a price."""
    return cast_to_total(F.sum(col("quantity") * _to_cents(col("unit_price"))) * CENT)


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide as doubles to avoid decimal rounding, returning null if ``denominator`` is 0."""
    return try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def coalesce_to_zero(*columns: str) -> list[Column]:
    """Replace nulls, such as counts missing after an outer join, with 0, keeping column names."""
    return [coalesce(column, lit(0)).alias(column) for column in columns]
