"""Profile legacy exports before migration."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillworks.operators.joins import union_all
from tillworks.operators.profile import functional_dependencies, approx_profile
from tillworks.sources.shop import Shop


def profile_legacy_columns(
    spark: SparkSession,
    source: str,
    tables: Sequence[str] = ("legacy_customers", "legacy_order_lines"),
) -> DataFrame:
    """Profile each export column: nulls, blanks, maximum length and approximate distinct count.

    The result contains no source values, so it is safe to share even if an export has passwords.
    """
    shop = Shop(spark, source)
    return union_all(
        approx_profile(shop[name]).select(lit(name).alias("table_name"), "*")
        for name in tables
    )


def discover_dependencies(
    spark: SparkSession, source: str, table: str = "legacy_order_lines"
) -> DataFrame:
    """Measure functional dependencies between the extract's columns to guide normalization.

    Rows are deduplicated first. A dependency holds if and only if it has no violating values.
    """
    return functional_dependencies(Shop(spark, source)[table].distinct())
