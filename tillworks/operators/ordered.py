"""Skew-resistant window functions for running totals and previous or next values per key.

A standard window sorts all rows of a key in one task. This module first range-partitions hot keys
into consecutive slices. The window is evaluated per slice, then combined with a carry-over from
the other slices, computed from a summary with one row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillworks.operators.joins import find_hot_keys
from tillworks.session import task_count
from tillworks.sources.scratch import materialize

_SLICE = "order_slice"
_UNSLICED = -1
_WHOLE_TABLE = "whole_table"


@dataclass(frozen=True)
class WindowAggregate:
    """Defines how to aggregate a value and combine it with the carry-over from other slices."""

    value: Column
    fold: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    by_position: bool = False


def total(value: Column) -> WindowAggregate:
    """Build a running sum that is 0 when there are no values."""
    return WindowAggregate(
        value, F.sum, lambda slice_sum, carry: zeroifnull(slice_sum) + zeroifnull(carry)
    )


def least(value: Column) -> WindowAggregate:
    """Build a running minimum."""
    return WindowAggregate(value, F.min, F.least)


def nearest_non_null(value: Column) -> WindowAggregate:
    """Build an aggregate for the non-null value nearest to the current row in sort order."""
    return WindowAggregate(
        value, partial(last, ignorenulls=True), coalesce, by_position=True
    )


@dataclass(frozen=True)
class OrderedRows:
    """Rows in ascending ``order`` within each key. Create with ``OrderedRows.of``."""

    table: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        sized_by: DataFrame | None = None,
    ) -> OrderedRows:
        """Detect and range-partition hot keys. With no keys, treat the whole table as one hot key.

        ``order_by`` should be unique within a key. ``rows`` is read more than once, so materialize
        it first if it is expensive to compute, or pass a cheaper table with at least as many rows
        per key as ``sized_by``.
        """
        if not keys:
            with_constant_key = rows.withColumn(_WHOLE_TABLE, lit(0))
            return cls(
                _range_partition(with_constant_key, order_by),
                (_WHOLE_TABLE,),
                tuple(order_by),
            )
        hot_hashes = find_hot_keys(
            rows if sized_by is None else sized_by, xxhash64(*keys)
        )
        if hot_hashes:
            is_hot = xxhash64(*keys).isin(hot_hashes)
            unsliced = rows.where(~is_hot).withColumn(_SLICE, lit(_UNSLICED))
            rows = unsliced.unionByName(
                _range_partition(rows.where(is_hot), [*keys, *order_by])
            )
        return cls(rows, tuple(keys), tuple(order_by))

    @property
    def rows(self) -> DataFrame:
        return self.table.drop(_SLICE, _WHOLE_TABLE)

    def where(self, condition: Column) -> OrderedRows:
        return replace(self, table=self.table.where(condition))

    def before(self, **aggregates: WindowAggregate) -> OrderedRows:
        """Add a column per aggregate, computed over the key's preceding rows."""
        return self._scan(aggregates, backwards=False, with_own_row=False)

    def through(self, **aggregates: WindowAggregate) -> OrderedRows:
        """Add a column per aggregate, computed over the key's preceding and current rows."""
        return self._scan(aggregates, backwards=False, with_own_row=True)

    def after(self, **aggregates: WindowAggregate) -> OrderedRows:
        """Add a column per aggregate, computed over the key's following rows."""
        return self._scan(aggregates, backwards=True, with_own_row=False)

    def _scan(
        self,
        aggregates: dict[str, WindowAggregate],
        backwards: bool,
        with_own_row: bool,
    ) -> OrderedRows:
        rows, partition_keys = self.table, list(self.keys)
        carry = {name: lit(None) for name in aggregates}
        if _SLICE in rows.columns:
            partition_keys.append(_SLICE)
            carry = {name: col("carried")[name] for name in aggregates}
            # Safe to broadcast: at most one row per hot key plus one per slice (2x the task count).
            summary = broadcast(self._carried(aggregates, backwards))
            rows = rows.join(
                summary, struct(*partition_keys) == col("carried_to"), "left"
            )
        window = (
            Window.partitionBy(*partition_keys)
            .orderBy(*map(desc if backwards else asc, self.order))
            .rowsBetween(Window.unboundedPreceding, 0 if with_own_row else -1)
        )
        results = [
            agg.combine(agg.fold(agg.value).over(window), carry[name]).alias(name)
            for name, agg in aggregates.items()
        ]
        return replace(self, table=rows.select(*self.table.columns, *results))

    def _carried(
        self, aggregates: dict[str, WindowAggregate], backwards: bool
    ) -> DataFrame:
        """Compute each hot-key slice's carry-over from the slices that precede it in scan order."""

        def aggregate_slice(agg: WindowAggregate) -> Column:
            if not agg.by_position:
                return agg.fold(agg.value)
            position = when(agg.value.isNotNull(), struct(*self.order))
            return (min_by if backwards else max_by)(agg.value, position)

        per_slice = (
            self.table.where(col(_SLICE) != _UNSLICED)
            .groupBy(*self.keys, _SLICE)
            .agg(
                *[aggregate_slice(agg).alias(name) for name, agg in aggregates.items()]
            )
        )
        preceding_slices = (
            Window.partitionBy(*self.keys)
            .orderBy(desc(_SLICE) if backwards else asc(_SLICE))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_columns = [
            aggregates[name].fold(col(name)).over(preceding_slices).alias(name)
            for name in aggregates
        ]
        return per_slice.select(
            struct(*self.keys, _SLICE).alias("carried_to"),
            struct(*carry_columns).alias("carried"),
        )


def _range_partition(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    # Range boundaries are sampled, so materialize the slices to keep them consistent across reads.
    partitioned = rows.repartitionByRange(task_count(rows.sparkSession), *columns)
    return materialize(partitioned.withColumn(_SLICE, spark_partition_id()), "slices")
