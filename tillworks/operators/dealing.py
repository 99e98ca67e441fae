"""Joins and aggregations whose partition size stays bounded as a table grows.

Spark starts with a fixed number of shuffle partitions and coalesces them by compressed size. A
narrow row compresses to a few bytes but takes hundreds in a task's sort buffers and hash tables,
so this module sizes partitions by row count instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession

from tillworks.operators.joins import find_hot_keys, salt_join_inputs, with_salt
from tillworks.session import task_count

ROWS_PER_TASK = "spark.tillworks.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000


def rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK, str(DEFAULT_ROWS_PER_TASK)))


@dataclass(frozen=True)
class Partitioner:
    """Splits data derived from ``table`` into ``tasks`` partitions. Create with ``Partitioner.of``.

    Spark does not split skewed partitions when the partition count is explicit, so hot keys are
    salted using the ``identity`` columns, which uniquely identify the table's rows. If ``tasks`` is
    unset, partitioning is left to Spark.
    """

    table: DataFrame | None = None
    identity: Sequence[str] = ()
    tasks: int | None = None
    _hot: dict[str, list] = field(default_factory=dict)

    @classmethod
    def of(
        cls, table: DataFrame, identity: Sequence[str] = (), rows: int | None = None
    ) -> Partitioner:
        """Size partitions from a stored table's row count, or from the expected count ``rows``."""
        spark = table.sparkSession
        required_tasks = -(
            -(table.count() if rows is None else rows) // rows_per_task(spark)
        )
        return cls(
            table,
            identity,
            max(required_tasks, task_count(spark)) if required_tasks > 1 else None,
        )

    def hot(self, key: str) -> list:
        """Return the cached result of ``find_hot_keys`` for one of the table's columns."""
        if key not in self._hot:
            self._hot[key] = find_hot_keys(self.table, key, self.tasks)
        return self._hot[key]

    def deal(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Hash-partition by ``keys`` if ``tasks`` is set. Assumes a bounded row count per key."""
        return rows.repartition(self.tasks, *keys) if self.tasks else rows

    def in_ranges(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Range-partition by ``keys``."""
        if not self.tasks:
            return rows.repartitionByRange(*keys)
        return rows.repartitionByRange(self.tasks, *keys)

    def join(
        self,
        rows: DataFrame,
        lookup_df: DataFrame,
        key: str,
        how: str = "inner",
        many_nulls: bool = False,
    ) -> DataFrame:
        """Run an inner or left join on one of the table's columns, salting hot keys as needed.

        Set ``many_nulls`` if an earlier outer join may have added null keys absent from ``table``.
        """
        keys = [key]
        if self.tasks and ((hot_keys := self.hot(key)) or many_nulls):
            rows, lookup_df = salt_join_inputs(
                rows, lookup_df, key, hot_keys, self.tasks, self._told_by(rows)
            )
            keys.append("salt")
        return (
            self.deal(rows, *keys)
            .join(self.deal(lookup_df, *keys), keys, how)
            .drop(*keys[1:])
        )

    def aggregate(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        extra_keys: Sequence[str] = (),
        **aggregates: Column,
    ) -> DataFrame:
        """Aggregate by ``keys`` and ``extra_keys``, partitioning by ``keys`` only.

        One of ``keys`` must be a column of ``table``. Its hot values are salted and pre-aggregated,
        so each aggregate must read the column it is named after and be valid when reapplied to its
        own partial results.
        """
        agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]

        def aggregate_by(rows: DataFrame, *keys: str) -> DataFrame:
            partitioned = self.deal(rows, *keys)
            columns = [*keys, *extra_keys]
            return (
                partitioned.groupBy(columns).agg(*agg_exprs)
                if agg_exprs
                else partitioned.select(columns).distinct()
            )

        if self.tasks:
            key = next(key for key in keys if key in self.table.columns)
            if hot_keys := self.hot(key):
                salted = with_salt(rows, key, hot_keys, self.tasks, self._told_by(rows))
                rows = aggregate_by(salted, *keys, "salt")
        return aggregate_by(rows, *keys)

    def _told_by(self, rows: DataFrame) -> Sequence[str]:
        return self.identity if {*self.identity} <= {*rows.columns} else ()


DEFAULT_PARTITIONER = Partitioner()
