"""Hash functions for passwords, text, rows and tables."""

import hashlib

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pandas_udf,
    sha2,
    substring,
    to_json,
    unhex,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StructType


def pbkdf2_sha256(password: Column, salt: Column, iterations: Column | int) -> Column:
    """Compute PBKDF2-HMAC-SHA256 (RFC 8018) of UTF-8 text as 64 hex digits.

    Returns null if the password or salt is null.
    """

    @pandas_udf("string")
    def derive_key(
        passwords: pd.Series, salts: pd.Series, counts: pd.Series
    ) -> pd.Series:
        keys = [
            (
                None
                if None in pair
                else hashlib.pbkdf2_hmac("sha256", *pair, int(count)).hex()
            )
            for *pair, count in zip(passwords, salts, counts, strict=True)
        ]
        return pd.Series(keys, dtype=object)

    return derive_key(password.cast("binary"), salt.cast("binary"), lit(iterations))


def text_key(text: Column) -> Column:
    """Return a 128-bit hash to use as a shuffle and join key in place of arbitrarily long text."""
    return substring(unhex(sha2(text, 256)), 1, 16)


def row_hash(schema: StructType) -> Column:
    """Return a 64-bit hash of the whole row.

    Spark's hash skips nulls, so swapping a value with an adjacent null would not change it. Null
    flags prevent this collision for columns, and JSON serialisation prevents it for nested values.
    """
    nested_types = (ArrayType, MapType, StructType)
    values = [
        (
            to_json(field.name)
            if isinstance(field.dataType, nested_types)
            else col(field.name)
        )
        for field in schema
    ]
    return xxhash64(*[value.isNull() for value in values], *values)


def table_checksum(schema: StructType) -> Column:
    """Aggregate all rows into an order-independent checksum.

    Row hashes are summed, so duplicate rows do not cancel out.
    """
    return coalesce(F.sum(row_hash(schema).cast("decimal(28,0)")), lit(0)).cast(
        "string"
    )
