"""Exact frequent itemset mining for baskets of any size."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_union,
    col,
    collect_list,
    collect_set,
    count_distinct,
    desc,
    explode,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    when,
    zeroifnull,
)

from tillworks.operators.joins import (
    lookup_join,
    repartition_for_fanout,
    tiled_join,
    union_all,
)
from tillworks.sources.scratch import materialize

MAX_SMALL_BASKET_SIZE = 256
PAIR_COLUMNS = ["item_a", "item_b"]


@dataclass(frozen=True)
class Baskets:
    """Materialized baskets, split by size. Create with ``Baskets.of``.

    ``small`` has one row per distinct sorted set of ``items``, with its count in ``baskets``, so
    duplicate baskets add no cost. Baskets too large for a single row are stored in ``large``, with
    one row per ``basket`` and ``item`` plus the basket's ``size``.
    """

    small: DataFrame
    large: DataFrame | None

    @classmethod
    def of(
        cls,
        lines: DataFrame,
        small_basket: int = MAX_SMALL_BASKET_SIZE,
        sized_by: DataFrame | None = None,
    ) -> Baskets:
        """Build baskets from rows of ``basket`` and ``item`` ids, which may contain duplicates.

        ``sized_by`` is an optional, cheaper table for estimating basket sizes. It must have at
        least as many rows per basket.
        """
        line_counts = (
            (lines if sized_by is None else sized_by).groupBy("basket").count()
        )
        oversized = materialize(
            line_counts.where(col("count") > small_basket), "long_baskets"
        )
        large = None
        if not oversized.isEmpty():
            large_lines = lines.join(oversized, "basket", "left_semi").distinct()
            sizes = large_lines.groupBy("basket").agg(F.count("*").alias("size"))
            large = materialize(
                lookup_join(large_lines, sizes, ["basket"], "inner"), "large_baskets"
            )
            lines = lines.join(oversized, "basket", "left_anti")
        itemsets = lines.groupBy("basket").agg(
            sort_array(collect_set("item")).alias("items")
        )
        return cls(
            materialize(_count_baskets(itemsets, "items"), "small_baskets"), large
        )

    def count(self) -> Column:
        """Return the number of baskets as a scalar subquery."""
        small_count = self.small.agg(zeroifnull(F.sum("baskets"))).scalar()
        if self.large is None:
            return small_count
        return small_count + self.large.agg(count_distinct("basket")).scalar()

    def item_counts(self) -> DataFrame:
        """Return each ``item`` with the number of ``baskets`` that contain it."""
        partial_counts = [self.small.select(explode("items").alias("item"), "baskets")]
        if self.large is not None:
            partial_counts.append(self.large.select("item", lit(1).alias("baskets")))
        return _sum_basket_counts(union_all(partial_counts), "item")


def _count_baskets(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias("baskets"))


def _sum_basket_counts(counts: DataFrame, *keys: Column | str) -> DataFrame:
    return counts.groupBy(*keys).agg(F.sum("baskets").alias("baskets"))


def explode_pairs(df: DataFrame) -> DataFrame:
    """Explode each sorted ``items`` array into one row per pair. Array length must be bounded."""
    exploded = df.select("*", posexplode("items").alias("position", "item_a"))
    following_items = F.slice("items", col("position") + 2, size("items"))
    return exploded.withColumn("item_b", explode(following_items))


def frequent_pairs(baskets: Baskets, min_support: int) -> DataFrame:
    """Return pairs ``item_a`` < ``item_b`` whose ``baskets`` count is at least ``min_support``.

    A small basket produces a bounded number of pairs per item, which are pre-aggregated before the
    shuffle. Large baskets are handled by ``_add_large_baskets``.
    """
    if min_support < 1:
        raise ValueError("a pair must be required to share at least one basket")
    counts = _sum_basket_counts(explode_pairs(baskets.small), *PAIR_COLUMNS)
    if baskets.large is not None:
        counts = _add_large_baskets(counts, baskets.large, min_support)
    return counts.where(col("baskets") >= min_support)


def _add_large_baskets(
    counts: DataFrame, large: DataFrame, min_support: int
) -> DataFrame:
    """Add large-basket counts for all candidate pairs without exploding the largest baskets.

    Candidate generation skips each item's ``min_support - 1`` largest baskets. A frequent pair
    occurs in more baskets than that, so it is still found in the smallest of them. The skipped
    baskets are then probed for the candidate pairs only.
    """
    largest_first = Window.partitionBy("item").orderBy(desc("size"), desc("basket"))
    ranked = large.withColumn("place", row_number().over(largest_first))
    skipped = materialize(ranked.where(col("place") < min_support), "sat_out")

    remaining = large.join(skipped, ["basket", "item"], "left_anti")
    sides = [remaining.withColumnRenamed("item", name) for name in PAIR_COLUMNS]
    large_pairs = tiled_join(*sides, "basket", "size").where(
        col("item_a") < col("item_b")
    )
    candidates = materialize(
        _sum_basket_counts(
            counts.unionByName(_count_baskets(large_pairs, *PAIR_COLUMNS)),
            *PAIR_COLUMNS,
        ),
        "pairs_met",
    )

    skipped_by_item = skipped.groupBy("item").agg(collect_list("basket"))
    probes = candidates
    for item in PAIR_COLUMNS:
        probes = lookup_join(
            probes, skipped_by_item.toDF(item, f"{item}_skipped"), [item], "inner"
        )
    uncounted_baskets = array_union("item_a_skipped", "item_b_skipped")
    probes = probes.where(col("baskets") + size(uncounted_baskets) >= min_support)
    probes = probes.select(*PAIR_COLUMNS, explode(uncounted_baskets).alias("basket"))
    for item in PAIR_COLUMNS:
        probes = probes.join(
            large.withColumnRenamed("item", item), ["basket", item], "left_semi"
        )
    return _sum_basket_counts(
        candidates.unionByName(_count_baskets(probes, *PAIR_COLUMNS)), *PAIR_COLUMNS
    )


def frequent_itemsets(baskets: Baskets, min_support: int, max_size: int) -> DataFrame:
    """Return sorted sets of 2 to ``max_size`` ``items`` in at least ``min_support`` ``baskets``.

    Itemsets grow one item at a time. A basket is projected onto each ``prefix`` it contains,
    keeping only the items that extend the prefix to a frequent itemset; any two of those form a
    candidate of the next size. A prefix starts with the item that occurs in the fewest frequent
    pairs, so it has at most sqrt(2 * number of frequent pairs) extensions, regardless of basket
    size or item popularity.
    """
    if max_size < 2:
        raise ValueError("a set has at least two items")
    frequent = _orient_pairs_by_degree(
        materialize(frequent_pairs(baskets, min_support), "pairs")
    )
    levels = [frequent]
    empty_prefix = array().cast(baskets.small.schema["items"].dataType)
    projections = _project(baskets.small.withColumn("prefix", empty_prefix), frequent)
    if baskets.large is not None:
        projections = projections.unionByName(_project_large(baskets.large, frequent))
    for _ in range(3, max_size + 1):
        projections = materialize(
            repartition_for_fanout(_sum_basket_counts(projections, "prefix", "items")),
            "projections",
        )
        extended_prefix = array_append("prefix", col("item_a")).alias("prefix")
        counts = _sum_basket_counts(
            explode_pairs(projections), extended_prefix, col("item_b").alias("item")
        )
        frequent = materialize(
            counts.where(col("baskets") >= min_support), "frequent_sets"
        )
        if frequent.isEmpty():
            break
        levels.append(frequent)
        projections = _project(projections, frequent)
    items = sort_array(array_append("prefix", col("item")))
    return union_all(levels).select(items.alias("items"), "baskets")


def _orient_pairs_by_degree(pairs: DataFrame) -> DataFrame:
    """Split each pair into ``prefix`` and ``item``, using the item in fewer pairs as the prefix."""
    degrees = (
        pairs.select(explode(array(*PAIR_COLUMNS)).alias("item"))
        .groupBy("item")
        .count()
    )
    for item in PAIR_COLUMNS:
        pairs = lookup_join(
            pairs, degrees.toDF(item, f"{item}_partners"), [item], "inner"
        )
    a_first = col("item_a_partners") <= col("item_b_partners")
    ordered = when(a_first, array(*PAIR_COLUMNS)).otherwise(
        array(*reversed(PAIR_COLUMNS))
    )
    oriented = pairs.select(
        array(ordered[0]).alias("prefix"), ordered[1].alias("item"), "baskets"
    )
    return materialize(oriented, "frequent_sets")


def _project(df: DataFrame, frequent: DataFrame) -> DataFrame:
    """Extend each row's prefix by each of its ``items``, keeping only the frequent extensions."""
    extensions = frequent.groupBy("prefix").agg(
        collect_list("item").alias("extensions")
    )
    extended = df.where(size("items") > 2).withColumn("item", explode("items"))
    extended = extended.withColumn("prefix", array_append("prefix", col("item")))
    projections = lookup_join(extended, extensions, ["prefix"], "inner").select(
        "prefix",
        sort_array(array_intersect("items", "extensions")).alias("items"),
        "baskets",
    )
    return projections.where(size("items") > 1)


def _project_large(large: DataFrame, pairs: DataFrame) -> DataFrame:
    """Build the initial projections of large baskets by probing them for the frequent pairs."""
    prefixes = large.select("basket", array("item").alias("prefix"))
    matched = prefixes.join(pairs, "prefix").join(
        large, ["basket", "item"], "left_semi"
    )
    items = sort_array(collect_list("item")).alias("items")
    return (
        matched.groupBy("basket", "prefix")
        .agg(items, lit(1).alias("baskets"))
        .drop("basket")
    )
