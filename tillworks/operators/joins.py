"""Join strategies for skewed data, where Spark would otherwise send a hot key to a single task."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillworks.session import task_count
from tillworks.sources.scratch import materialize

HOT_KEY_ROWS = "spark.tillworks.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
MAX_BROADCAST_ROWS = 1_000_000
TILE_ROWS = 256
COPIES_PER_CHUNK = 10_000


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all tasks, by key or round-robin, before a step with high fan-out.

    Spark sizes partitions by input bytes, which yields far too few tasks for such a step.
    """
    return df.repartition(task_count(df.sparkSession), *keys)


def find_hot_keys(
    df: DataFrame, key: Column | str, num_tasks: int | None = None
) -> list:
    """Return the most frequent key values above the row threshold, at most one per task.

    Any value dropped by that cap has no more rows than an average task.
    """
    spark = df.sparkSession
    threshold = int(spark.conf.get(HOT_KEY_ROWS, str(DEFAULT_HOT_KEY_ROWS)))
    hot_key_counts = df.groupBy(key).count().where(col("count") > threshold)
    return [
        value
        for value, _ in hot_key_counts.orderBy(desc("count")).take(
            num_tasks or task_count(spark)
        )
    ]


def with_salt(
    df: DataFrame, key: str, hot_keys: list, num_salts: int, hash_columns: Sequence[str]
) -> DataFrame:
    """Add a ``salt`` that spreads hot and null keys by ``hash_columns`` (all columns if empty)."""
    salt = pmod(F.hash(*(hash_columns or df.columns)), lit(num_salts))
    needs_salt = col(key).isin(hot_keys) | col(key).isNull()
    return df.withColumn("salt", when(needs_salt, salt).otherwise(0))


def salt_join_inputs(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot_keys: list,
    num_salts: int | None = None,
    hash_columns: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Add ``salt`` to both inputs as an extra join key that spreads ``hot_keys`` across partitions.

    Adaptive query execution (AQE) detects skew by compressed size only, and cannot split the output
    of a single map task.
    """
    num_salts = num_salts or task_count(df.sparkSession)
    is_hot = col(key).isin(hot_keys)
    all_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    return with_salt(df, key, hot_keys, num_salts, hash_columns), lookup_df.withColumn(
        "salt", all_salts
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run an inner, left or semi join, detecting and salting any hot keys first."""
    hot_keys = find_hot_keys(df, key)
    if not hot_keys:
        return df.join(lookup_df, key, how)
    df, lookup_df = salt_join_inputs(df, lookup_df, key, hot_keys)
    return df.join(lookup_df, [key, "salt"], how).drop("salt")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    key_count: int | None = None,
) -> DataFrame:
    """Join ``df`` to a derived lookup table that has one row per key.

    AQE splits a skewed join only if both sides come directly from a shuffle. The result of an
    aggregation or join on the same key does not, so an extra shuffle is forced on the lookup table.
    A narrow lookup table whose ``key_count`` is known and small is broadcast instead.
    """
    if key_count is not None and key_count <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), list(keys), how)
    # greatest(k, k) equals k, but hides the existing partitioning from Spark.
    unpartitioned = lookup_df.withColumns({key: greatest(key, key) for key in keys})
    return df.join(unpartitioned, list(keys), how)


def with_match_flag(
    df: DataFrame, other: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean column indicating whether ``other`` has a row with the same non-null keys.

    Both sides may contain any number of duplicate keys. Keys are deduplicated before matching, and
    only those present on both sides are joined back to ``df``.
    """
    distinct_keys = df.select(*keys).distinct()
    matched_keys = (
        other.select(*keys).distinct().join(distinct_keys, list(keys), "left_semi")
    )
    flagged = lookup_join(df, matched_keys.withColumn(flag_column, lit(True)), keys)
    return flagged.select(*df.columns, col(flag_column).isNotNull().alias(flag_column))


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    size_column: str,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Run an inner join where the output for a single key is too large for one task.

    Both sides must have ``size_column``, the number of ``right`` rows for the key. Those rows are
    hashed into tiles of about ``tile_rows`` rows, and each tile is joined independently.
    """
    num_tiles = ceil(col(size_column) / tile_rows)
    replicated_left = left.withColumn("tile", explode(sequence(lit(0), num_tiles - 1)))
    tiled_right = right.withColumn(
        "tile", pmod(xxhash64(*right.columns), num_tiles)
    ).drop(size_column)
    return replicated_left.join(
        repartition_for_fanout(tiled_right, key, "tile").hint("merge"), [key, "tile"]
    ).drop("tile")


def many_to_many_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run an inner join, tiling keys that have many ``right`` rows. ``right`` is read twice."""
    key_counts = right.groupBy(key).agg(count("*").alias("crowd"))
    hot_keys = materialize(key_counts.where(col("crowd") > TILE_ROWS), "crowded_keys")
    if not (num_hot_keys := hot_keys.count()):
        return left.join(right, key)
    sides_with_counts = [
        lookup_join(side, hot_keys, [key], key_count=num_hot_keys)
        for side in (left, right)
    ]
    return tiled_join(
        *[side.fillna({"crowd": 1}) for side in sides_with_counts], key, "crowd"
    ).drop("crowd")


def repeat_rows(df: DataFrame, times: Column, index_column: str) -> DataFrame:
    """Repeat each row ``times`` times, numbering the copies from 1 in ``index_column``.

    Copies are generated in chunks, so a row repeated millions of times is spread across tasks.
    """
    chunk_starts = sequence(lit(1), times, lit(COPIES_PER_CHUNK))
    chunks = df.where(times > 0).withColumn("chunk", explode(chunk_starts))
    copy_indices = sequence("chunk", least(col("chunk") + COPIES_PER_CHUNK - 1, times))
    return (
        repartition_for_fanout(chunks)
        .withColumn(index_column, explode(copy_indices))
        .drop("chunk")
    )
