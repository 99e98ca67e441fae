"""Column profiling and functional dependency checks for any table."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    size,
    sort_array,
    stack,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructField

from tillworks.functions.hashing import text_key
from tillworks.functions.money import coalesce_to_zero
from tillworks.functions.text import is_blank
from tillworks.operators.dealing import Partitioner
from tillworks.operators.itemsets import explode_pairs
from tillworks.operators.joins import lookup_join, repartition_for_fanout, union_all
from tillworks.sources.scratch import materialize

# 2**14 HyperLogLog registers give distinct counts with a standard error below 1 percent.
SKETCH_BITS = 14
DIGEST_BYTES = 16
# A value in more rows than this is common. Its code is offset by COMMON so that it sorts last.
COMMON_ROWS = 10_000
COMMON = 1 << 62


def _bytes_or_digest(text: Column) -> Column:
    """Return a short string's bytes or a long string's digest; the two never share a length."""
    is_short = octet_length(text) < DIGEST_BYTES
    return when(is_short, text.cast("binary")).otherwise(text_key(text))


def _explode_column_names(rows: DataFrame, position: str, name: str) -> Column:
    return posexplode(lit(rows.columns)).alias(position, name)


def exact_profile(rows: DataFrame) -> DataFrame:
    """Return exact ``row_count``, ``null_count`` and ``distinct_values`` per ``column_name``."""
    cells_by_type = defaultdict(list)
    for position, field in enumerate(rows.schema):
        value = (
            _bytes_or_digest(rows[field.name])
            if field.dataType == StringType()
            else rows[field.name]
        )
        cell = struct(lit(position).alias("position"), value.alias("value"))
        cells_by_type[field.dataType].append(cell)
    value_counts = union_all(
        rows.select(inline(array(*cells)))
        .groupBy("position", "value")
        .count()
        .select("position", "count", isnull("value").alias("is_null"))
        for cells in cells_by_type.values()
    )
    column_stats = value_counts.groupBy("position").agg(
        F.sum("count").alias("row_count"),
        F.sum(when(col("is_null"), col("count"))).alias("null_count"),
        count_if(~col("is_null")).alias("distinct_values"),
    )
    one_row = rows.sparkSession.range(1, numPartitions=1)
    columns = one_row.select(_explode_column_names(rows, "position", "column_name"))
    return columns.join(column_stats, "position", "left").select(
        "column_name", *coalesce_to_zero("row_count", "null_count", "distinct_values")
    )


def approx_profile(rows: DataFrame) -> DataFrame:
    """Profile every column in a single scan.

    Null counts, blank counts and maximum lengths are exact; distinct counts are approximate.
    """

    def build_column_stats(field: StructField) -> Column:
        value = col(field.name)
        is_string = isinstance(field.dataType, StringType)
        blank_count = count_if(is_blank(value)) if is_string else lit(None)
        max_length = F.max(length(value)) if is_string else lit(None)
        # Hash the values first: the HLL sketch supports few types and ignores empty strings.
        sketch = hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), SKETCH_BITS)
        return struct(
            lit(field.name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(value.isNull()).alias("null_count"),
            blank_count.cast("bigint").alias("blank_count"),
            max_length.cast("int").alias("max_length"),
            hll_sketch_estimate(sketch).alias("distinct_values"),
        )

    return rows.agg(array(*map(build_column_stats, rows.schema)).alias("all")).select(
        inline("all")
    )


def _repeated_pairs(encoded: DataFrame, dealer: Partitioner) -> DataFrame:
    """Return the code pairs found in more than one row of sorted ``items``, with their ``count``.

    Each code is partitioned along with the codes that follow it, and pairs are generated after
    that shuffle, so the many pairs that occur once are never shuffled. Common values would skew
    the partitions, so pairs of two common values are aggregated before the shuffle instead.
    """
    exploded = encoded.select("items", posexplode("items").alias("position", "item_a"))
    later_items = F.slice("items", col("position") + 2, size("items")).alias("later")
    rare = dealer.deal(
        exploded.where(col("item_a") < COMMON).select("item_a", later_items), "item_a"
    )
    common = encoded.select(
        F.filter("items", lambda code: code >= COMMON).alias("items")
    )
    return union_all(
        pairs.groupBy("item_a", "item_b").count().where(col("count") > 1)
        for pairs in (
            rare.withColumn("item_b", explode("later")),
            explode_pairs(common),
        )
    )


def functional_dependencies(rows: DataFrame) -> DataFrame:
    """Count violations of ``determinant`` -> ``dependent`` for each pair of columns.

    ``violating_values`` counts the determinant values that map to multiple dependent values, and
    ``rows_to_remove`` is the minimum number of rows to delete for the dependency to hold. Null
    determinants are ignored; a null dependent counts as a value.

    Values are encoded as integers. Only repeated values are paired, and only repeated pairs are
    kept: for a value with no such pair, each dependent value occurs exactly once.
    """
    value_keys = array(
        *[_bytes_or_digest(col(column).cast("string")) for column in rows.columns]
    )
    indexed = rows.select(
        monotonically_increasing_id().alias("row"), value_keys.alias("texts")
    )
    indexed = materialize(indexed, "rows")
    num_columns = len(rows.columns)
    partitioner = Partitioner.of(indexed, rows=indexed.count() * num_columns)

    def column_index(code_col: str) -> Column:
        return (col(code_col) % COMMON % num_columns).cast("int")

    cells = indexed.select("row", posexplode("texts").alias("first", "text"))
    cells = cells.select("row", struct("first", "text").alias("cell"))
    values = cells.groupBy("cell").agg(
        F.min("row").alias("code"), count("*").alias("rows")
    )
    common_offset = when(col("rows") > COMMON_ROWS, COMMON).otherwise(0)
    code = col("code") * num_columns + col("cell.first") + common_offset
    values = materialize(values.withColumn("code", code), "values")
    repeated = values.where(col("rows") > 1)
    determinants = values.where(col("cell.text").isNotNull()).select(
        "cell.first", "code", "rows"
    )

    encoded = lookup_join(cells, repeated, ["cell"], "inner").select("row", "code")
    encoded = (
        partitioner.deal(encoded, "row")
        if partitioner.tasks
        else repartition_for_fanout(encoded, "row")
    )
    encoded = encoded.groupBy("row").agg(
        sort_array(collect_list("code")).alias("items")
    )
    both_directions = stack(
        lit(2), "item_a", column_index("item_b"), "item_b", column_index("item_a")
    )
    directed_pairs = _repeated_pairs(encoded, partitioner).select(
        both_directions, "count"
    )
    grouped_pairs = directed_pairs.toDF("code", "second", "count").groupBy(
        "code", "second"
    )
    pair_stats = (
        grouped_pairs.agg(F.max("count").alias("count"))
        .join(determinants.where(col("rows") > 1), "code")
        .groupBy("first", "second")
        .agg(
            count_if(col("count") == col("rows")).alias("unanimous"),
            F.sum(col("count") - 1).alias("repeats_kept"),
        )
    )
    determinant_stats = determinants.groupBy("first").agg(
        count("*").alias("determinant_values"),
        count_if(col("rows") > 1).alias("repeated"),
        F.sum(col("rows") - 1).alias("repeats"),
    )
    column_pairs = (
        rows.sparkSession.range(1, numPartitions=1)
        .select(_explode_column_names(rows, "first", "determinant"))
        .select("*", _explode_column_names(rows, "second", "dependent"))
        .where(col("first") != col("second"))
    )
    pairs_with_stats = column_pairs.join(determinant_stats, "first", "left")
    return pairs_with_stats.join(pair_stats, ["first", "second"], "left").select(
        "determinant",
        "dependent",
        *coalesce_to_zero("determinant_values"),
        (zeroifnull("repeated") - zeroifnull("unanimous")).alias("violating_values"),
        (zeroifnull("repeats") - zeroifnull("repeats_kept")).alias("rows_to_remove"),
    )
