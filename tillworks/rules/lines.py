"""Partitioning for order lines, the largest table, which determines a job's parallelism."""

from pyspark.sql import DataFrame

from tillworks.operators.dealing import Partitioner
from tillworks.sources.schemas import UNIQUE_KEYS


def line_partitioner(lines: DataFrame) -> Partitioner:
    """Return the partitioner for stored order lines and DataFrames derived from them."""
    return Partitioner.of(lines, UNIQUE_KEYS["order_items"])
