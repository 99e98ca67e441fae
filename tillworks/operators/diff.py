"""Compute and apply diffs between two snapshots of a table with a unique key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, shiftright, struct, when

from tillworks.functions.hashing import row_hash
from tillworks.operators.constraints import any_null, first_true
from tillworks.operators.sieve import BloomFilter, bloom_anti_join


def _find_changed_groups(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return values of the first key column whose rows have a changed checksum or a null key."""
    digest = row_hash(old_df.schema)
    # Sum the high and low 32 bits separately to avoid overflow.
    halves = {"high": shiftright(digest, 32), "low": digest.bitwiseAND(2**32 - 1)}
    old_hashes, new_hashes = (
        df.select(*keys, *[(sign * half).alias(name) for name, half in halves.items()])
        for df, sign in ((old_df, -1), (new_df, 1))
    )
    differs = (F.sum("high") != 0) | (F.sum("low") != 0) | bool_or(any_null(keys))
    return (
        old_hashes.union(new_hashes)
        .groupBy(keys[0])
        .agg(differs.alias("differs"))
        .where("differs")
    )


def table_diff(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each changed key with its ``change_kind`` and full ``old_row`` and ``new_row``.

    For a composite key, such as that of order lines, group checksums are compared first to avoid
    shuffling the rows of unchanged groups.
    """
    if len(keys) > 1:
        bloom_filter = BloomFilter.of(
            _find_changed_groups(old_df, new_df, keys), keys[:1]
        )
        old_df, new_df = bloom_filter.passed(old_df), bloom_filter.passed(new_df)
    # Build the row structs after the join, so it shuffles flat columns and each key only once.
    value_columns = [column for column in old_df.columns if column not in keys]
    sides, row_structs = [], []
    for name, df in {"old_row": old_df, "new_row": new_df}.items():
        aliases = {column: f"{name}_{column}" for column in value_columns}
        sides.append(
            df.select(*keys, *value_columns, lit(True)).toDF(
                *keys, *aliases.values(), name
            )
        )
        fields = [
            col(aliases.get(column, column)).alias(column) for column in old_df.columns
        ]
        row_structs.append(when(col(name), struct(*fields)).alias(name))
    joined = sides[0].join(sides[1], list(keys), "full").select(*keys, *row_structs)
    old, new = col("old_row"), col("new_row")
    change_kind = first_true(
        {"insert": old.isNull(), "delete": new.isNull()}, otherwise="update"
    )
    return joined.where(~old.eqNullSafe(new)).select(
        *keys, change_kind.alias("change_kind"), old, new
    )


def apply_diff(old_df: DataFrame, diff: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Reconstruct the new snapshot by applying a ``table_diff`` result to the old one."""
    unchanged = bloom_anti_join(old_df, diff, keys)
    return unchanged.unionByName(
        diff.where(col("new_row").isNotNull()).select("new_row.*")
    )
