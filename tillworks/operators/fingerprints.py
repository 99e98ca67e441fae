"""Fingerprints for checking table equality without a row-by-row comparison."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tillworks.functions.hashing import table_checksum
from tillworks.operators.joins import union_all


class Fingerprint(NamedTuple):
    row_count: int
    checksum: str


def fingerprints(tables: Mapping[str, DataFrame]) -> dict[str, Fingerprint]:
    """Compute each table's row count and order-independent checksum with one scan per table."""
    stats = union_all(
        df.agg(lit(name), count("*"), table_checksum(df.schema)).toDF(
            "name", *Fingerprint._fields
        )
        for name, df in tables.items()
    )
    by_name = {name: Fingerprint(*values) for name, *values in stats.collect()}
    return {name: by_name[name] for name in tables}
