"""Validation rules for catalogue products."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def has_valid_price() -> Column:
    """Check whether the list price is positive. Evaluates to null for a null price."""
    return col("price") > 0
