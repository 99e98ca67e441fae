"""Lookup codes for order statuses, payment methods and product categories."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, map_from_arrays, try_element_at

PENDING = "Pending"
SHIPPED = "Shipped"
DELIVERED = "Delivered"
CANCELLED = "Cancelled"
UNKNOWN = "Unknown"


class LookupCodes:
    """Column expressions built from the lookup table.

    The table is a fixed enumeration. Resolving names to literal IDs avoids a join on every use
    and lets status and category predicates be pushed down to the Parquet scan.
    """

    def __init__(self, names: Mapping[int, str]):
        self.names = dict(sorted(names.items()))

    @classmethod
    def read(cls, lookup_codes: DataFrame) -> LookupCodes:
        return cls(dict(lookup_codes.select("code_id", "code_name").collect()))

    def ids(self, *names: str) -> list[int]:
        """Return the codes matching ``names`` in ascending order. Codes may share a name."""
        return [code for code, name in self.names.items() if name in names]

    def is_known(self, column: str) -> Column:
        """Check whether ``column`` holds any known code. Evaluates to null for null input."""
        return col(column).isin(list(self.names))

    def is_named(self, column: str, *names: str) -> Column:
        return col(column).isin(self.ids(*names))

    def is_delivered(self, column: str = "status_id") -> Column:
        return self.is_named(column, DELIVERED)

    def is_cancelled(self, column: str = "status_id") -> Column:
        return self.is_named(column, CANCELLED)

    def is_closed(self, column: str = "status_id") -> Column:
        """Check whether the status is terminal. All others, including unknown ones, are open."""
        return self.is_named(column, DELIVERED, CANCELLED)

    def name_of(self, column: str, default: str | None = None) -> Column:
        """Map the code in ``column`` to its name, or ``default`` if the code is null or unknown."""
        name_map = map_from_arrays(
            lit(list(self.names)).cast("array<bigint>"),
            lit(list(self.names.values())).cast("array<string>"),
        )
        return coalesce(try_element_at(name_map, col(column)), lit(default))

    def id_of(self, column: str) -> Column:
        """Map the name in ``column`` to its lowest code, or null if there is no match."""
        min_code_by_name = {name: code for code, name in reversed(self.names.items())}
        code_map = map_from_arrays(
            lit(list(min_code_by_name)).cast("array<string>"),
            lit(list(min_code_by_name.values())).cast("array<bigint>"),
        )
        return try_element_at(code_map, col(column))
