"""Exact percentiles of groups that are too large to sort in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillworks.operators.ordered import OrderedRows, total
from tillworks.sources.scratch import materialize


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute exact nearest-rank percentiles per group, ignoring null values.

    Each result is the smallest value with at least the given percent of values at or below it.
    ``percentiles`` maps each output column to its percent. ``value_count`` and ``value_sum`` are
    also returned, so a mean needs no second pass.
    """
    value_counts = materialize(
        df.dropna(subset=value_col).groupBy(*keys, value_col).count(), "value_counts"
    )
    count = col("count")
    cumulative = (
        OrderedRows.of(value_counts, keys, [value_col])
        .through(up_to=total(count))
        .after(above=total(count))
    )
    group_size = col("up_to") + col("above")
    return cumulative.rows.groupBy(*keys).agg(
        F.sum(count).alias("value_count"),
        F.sum(count * col(value_col)).alias("value_sum"),
        *[
            F.min(
                when(col("up_to") * 100 >= group_size * percent, col(value_col))
            ).alias(name)
            for name, percent in percentiles.items()
        ],
    )
