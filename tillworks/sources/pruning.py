"""Range-based data skipping for looking up a small set of ids in a large table.

Ids are mostly sequential, so the orders of one month or one batch of changes fall into a few
ranges. Unlike a join, a range filter is pushed down to the Parquet scan: row groups outside the
ranges are skipped, and no row outside them is shuffled. Scattered ids only widen the ranges, so
correctness does not depend on the id distribution.
"""

from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, col, floor, lit

from tillworks.operators.joins import lookup_join
from tillworks.sources.scratch import materialize

MAX_RANGES = 16
# Ids are bucketed on a log scale. This resolution covers all bigints in under 18,000 buckets.
BUCKETS_PER_UNIT = 200


def compute_id_ranges(df: DataFrame, column: str) -> list[tuple[int, int]]:
    """Return up to ``MAX_RANGES`` inclusive ranges covering all ids, split at the widest gaps."""
    bucket = floor(asinh(column) * BUCKETS_PER_UNIT)
    bucket_stats = (
        df.dropna(subset=column).groupBy(bucket).agg(F.min(column), F.max(column))
    )
    bounds = sorted((min_id, max_id) for _, min_id, max_id in bucket_stats.collect())
    if not bounds:
        return []
    splits_by_gap = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )
    split_points = [0, *sorted(splits_by_gap[: MAX_RANGES - 1]), len(bounds)]
    return [
        (bounds[start][0], max(max_id for _, max_id in bounds[start:end]))
        for start, end in pairwise(split_points)
    ]


def pruned(df: DataFrame, keys_df: DataFrame, column: str) -> DataFrame:
    """Filter ``df`` to the id ranges of ``keys_df``. Other ids within those ranges are kept too.

    ``keys_df`` is evaluated eagerly, so it should be a stored or materialized table.
    """
    predicates = [
        col(column).between(*bounds) for bounds in compute_id_ranges(keys_df, column)
    ]
    return df.where(reduce(or_, predicates, lit(False)))


def pruned_join(
    df: DataFrame, keys_df: DataFrame, column: str, how: str = "inner"
) -> DataFrame:
    """Prune ``df`` to the id ranges of ``keys_df``, then apply an inner or semi join."""
    return pruned(df, keys_df, column).join(keys_df, column, how)


def stored_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the distinct keys in ``keys_df`` that also exist in ``df``.

    The first column of ``keys_df`` must be an id. A small key set is broadcast to avoid shuffling
    ``df``.
    """
    pruned_df = pruned(df, keys_df, keys_df.columns[0]).select(*keys_df.columns)
    matched_df = lookup_join(
        pruned_df, keys_df.distinct(), keys_df.columns, "left_semi", keys_df.count()
    )
    return materialize(matched_df.distinct(), "stored_keys")
