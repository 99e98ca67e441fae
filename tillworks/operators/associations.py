"""Pairwise association rule mining that down-weights large baskets."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, least, lit

from tillworks.operators.graph import symmetrize_edges
from tillworks.operators.itemsets import PAIR_COLUMNS, Baskets, explode_pairs
from tillworks.operators.joins import lookup_join, tiled_join, union_all
from tillworks.operators.ordered import OrderedRows, total
from tillworks.sources.scratch import materialize


class RuleThresholds(NamedTuple):
    """Minimum thresholds for a rule. Baskets weigh 1 up to ``usual_size`` items, and less above."""

    baskets: int  # minimum number of baskets containing both items
    evidence: float  # minimum weighted support: the total weight of those baskets
    confidence: (
        float  # minimum ratio of that weight to the antecedent's weighted support
    )
    usual_size: int

    def weight(self, size: Column) -> Column:
        """Return the basket weight as a decimal, so that sums do not depend on row order."""
        return least(self.usual_size / size, lit(1)).cast("decimal(8,7)")


def _sum_support(df: DataFrame, *keys: str) -> DataFrame:
    return (
        df.groupBy(*keys).sum("baskets", "evidence").toDF(*keys, "baskets", "evidence")
    )


def association_rules(baskets: Baskets, thresholds: RuleThresholds) -> DataFrame:
    """Return every ``src`` -> ``dst`` rule that meets the thresholds, with no per-item limit.

    Each rule includes its weighted support (``evidence``) and its antecedent's (``src_weight``).
    """
    small_baskets = baskets.small.withColumn(
        "evidence", col("baskets") * thresholds.weight(F.size("items"))
    )
    item_dfs = [small_baskets.select(explode("items").alias("src"), "evidence")]
    if baskets.large is not None:
        support_cols = {"baskets": lit(1), "evidence": thresholds.weight(col("size"))}
        item_dfs.append(
            baskets.large.withColumnRenamed("item", "src").withColumns(support_cols)
        )
    item_weights = (
        union_all(item_dfs).groupBy("src").agg(F.sum("evidence").alias("src_weight"))
    )
    min_support = greatest(
        col("src_weight") * thresholds.confidence, lit(thresholds.evidence)
    )
    item_weights = materialize(
        item_weights.withColumn("needed", min_support), "item_weights"
    )

    pairs = symmetrize_edges(
        _sum_support(explode_pairs(small_baskets), *PAIR_COLUMNS).toDF(
            "src", "dst", "baskets", "evidence"
        )
    )
    if baskets.large is not None:
        pairs = _add_large_baskets(pairs, item_dfs[-1], item_weights)
    return lookup_join(
        pairs.where(col("baskets") >= thresholds.baskets), item_weights, ["src"]
    ).where(col("evidence") >= col("needed"))


def _add_large_baskets(
    pairs: DataFrame, large_baskets: DataFrame, item_weights: DataFrame
) -> DataFrame:
    """Add large-basket support to candidate pairs without self-joining low-weight baskets.

    Each item defers its lowest-weight baskets, up to half of its required support. A qualifying
    rule must get the other half from the remaining baskets, so the deferred baskets are only probed
    for pairs that reach that half.
    """
    by_weight = OrderedRows.of(large_baskets, ["src"], ["evidence", "basket"])
    occurrences = by_weight.through(so_far=total(col("evidence"))).rows.join(
        item_weights, "src"
    )
    is_deferred = (2 * col("so_far") < col("needed")).alias("sits_out")
    occurrences = materialize(
        occurrences.select(*large_baskets.columns, is_deferred), "large_baskets"
    )
    basket_items = large_baskets.select("basket", "size", col("src").alias("dst"))
    large_pairs = tiled_join(
        occurrences.where(~col("sits_out")), basket_items, "basket", "size"
    )
    partial_support = _sum_support(
        union_all([pairs, large_pairs.where(col("src") != col("dst"))]), "src", "dst"
    )
    candidates = partial_support.join(item_weights, "src").where(
        2 * col("evidence") >= col("needed")
    )
    candidates = materialize(
        candidates.select(*partial_support.columns), "hopeful_links"
    )
    probes = candidates.select("src", "dst").join(occurrences.where("sits_out"), "src")
    deferred_matches = probes.join(basket_items, ["basket", "dst"], "left_semi")
    return _sum_support(union_all([candidates, deferred_matches]), "src", "dst")
