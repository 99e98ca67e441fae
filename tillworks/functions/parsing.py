"""Strict parsers for the legacy system's text fields. Malformed values become null."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, translate, trim, when

# Accepted formats for each field, after trimming spaces.
ISO_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
DAY_FIRST_TIMESTAMP_PATTERN = r"(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d)"
QUANTITY_PATTERN = r"-?\d{1,9}"
PRICE_PATTERN = r"-?(\d{1,9}|\d{1,3}(,\d{3}){1,2})(\.\d{1,2})?"


def _match_or_null(text: Column | str, pattern: str) -> Column:
    trimmed = trim(text)
    return when(trimmed.rlike(rf"\A{pattern}\z"), trimmed)


def parse_timestamp(column: str) -> Column:
    """Parse a valid timestamp in ``yyyy-MM-dd HH:mm:ss`` or ``dd/MM/yyyy HH:mm`` format."""
    iso = regexp_replace(
        trim(column), rf"\A{DAY_FIRST_TIMESTAMP_PATTERN}\z", "$3-$2-$1 $4:00"
    )
    return _match_or_null(iso, ISO_TIMESTAMP_PATTERN).try_cast("timestamp_ntz")


def parse_quantity(column: str) -> Column:
    """Parse an integer of up to nine digits."""
    return _match_or_null(column, QUANTITY_PATTERN).cast("int")


def parse_price(column: str) -> Column:
    """Parse an amount with up to two decimal places and either all or no thousands separators."""
    return translate(_match_or_null(column, PRICE_PATTERN), ",", "").cast(
        "decimal(12,2)"
    )
