"""Data quality constraints that quarantine invalid rows instead of failing the job."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tillworks.operators.dealing import DEFAULT_PARTITIONER, Partitioner
from tillworks.sources.scratch import materialize


class ValidationResult(NamedTuple):
    """Each input row is either accepted or rejected. Rejected rows add a ``reason`` column."""

    accepted: DataFrame
    rejected: DataFrame


def first_true(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first true condition, or ``otherwise`` if there is none."""
    names = [when(condition, name) for name, condition in conditions.items()]
    return coalesce(*names, lit(otherwise).cast("string"))


def with_rejection_reason(
    rows: DataFrame, violations: Mapping[str, Column]
) -> DataFrame:
    """Add a ``reason`` column naming each row's first violation, or null if it has none.

    As with a CHECK constraint in SQL, a condition that evaluates to null does not reject the row.
    """
    return rows.withColumn("reason", first_true(violations))


def split(validated_df: DataFrame) -> ValidationResult:
    """Split rows into accepted and rejected based on their ``reason`` column."""
    is_valid = col("reason").isNull()
    return ValidationResult(
        validated_df.where(is_valid).drop("reason"), validated_df.where(~is_valid)
    )


def missing_value_checks(columns: Sequence[str]) -> dict[str, Column]:
    """Build a ``missing_<column>`` null check for each required column."""
    return {f"missing_{column}": col(column).isNull() for column in columns}


def count_true(conditions: Sequence[Column]) -> Column:
    return sum((when(condition, 1).otherwise(0) for condition in conditions), lit(0))


def any_true(conditions: Sequence[Column]) -> Column:
    return count_true(conditions) > 0


def any_null(columns: Iterable[str]) -> Column:
    return any_true([col(column).isNull() for column in columns])


def with_orphan_flag(
    child: DataFrame,
    parents: Mapping[str, DataFrame],
    flag_col: str,
    partitioner: Partitioner = DEFAULT_PARTITIONER,
) -> DataFrame:
    """Add a column flagging rows in which any non-null foreign key has no matching parent.

    ``parents`` maps each foreign key column to a one-column table of the parent's unique keys.
    """
    joined, orphan_conditions = child, []
    for column, parent_keys in parents.items():
        found_col = f"{column}_found"
        parent_lookup = parent_keys.toDF(column).withColumn(found_col, lit(True))
        joined = partitioner.join(joined, parent_lookup, column, "left")
        orphan_conditions.append(col(column).isNotNull() & col(found_col).isNull())
    return joined.select(*child.columns, any_true(orphan_conditions).alias(flag_col))


def find_missing_parents(
    child: DataFrame, foreign_key: str, parent_keys: DataFrame
) -> DataFrame:
    """Return each foreign key value that has no parent (``missing_id``) with its ``row_count``."""
    grouped = child.dropna(subset=foreign_key).groupBy(
        col(foreign_key).alias("missing_id")
    )
    key_counts = grouped.agg(count("*").alias("row_count"))
    return key_counts.join(parent_keys.toDF("missing_id"), "missing_id", "left_anti")


def repeated_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the duplicate non-null keys with their ``row_count`` and ``distinct_rows``.

    Keys are counted first, so full rows are only compared for the few duplicate keys.
    """
    key_counts = rows.dropna(subset=list(key)).groupBy(*key).count()
    duplicate_keys = materialize(key_counts.where(col("count") > 1), "repeated_keys")
    row_counts = (
        rows.join(duplicate_keys, list(key), "left_semi").groupBy(*rows.columns).count()
    )
    return row_counts.groupBy(*key).agg(
        F.sum("count").alias("row_count"), count("*").alias("distinct_rows")
    )
