"""An exact self-join on the Jaccard similarity of word sets."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_remove,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillworks.operators.joins import lookup_join, many_to_many_join
from tillworks.sources.scratch import materialize


def find_similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Return all pairs ``set_a`` < ``set_b`` whose ``similarity`` is at least the threshold.

    ``sets`` must have a ``set_id`` and sorted, distinct ``words``, with no duplicate sets. It is
    read several times. Candidates are joined on blocking keys that every similar pair must share.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the similarity threshold must be above 0 and at most 1")
    min_jaccard = Fraction(threshold).limit_denominator(1_000_000)
    with_size = sets.select(
        "set_id", "words", size("words").cast("bigint").alias("size")
    )
    candidates = _deletion_candidates(with_size, min_jaccard)
    if min_jaccard < 1:
        candidates = candidates.unionByName(
            _prefix_filter_candidates(with_size, min_jaccard)
        )
    pairs = candidates.select(
        least("larger", "smaller").alias("set_a"),
        greatest("larger", "smaller").alias("set_b"),
    )
    words = sets.select("set_id", "words")
    pairs_with_words = (
        pairs.distinct()
        .join(words.toDF("set_a", "words_a"), "set_a")
        .join(words.toDF("set_b", "words_b"), "set_b")
    )
    overlap = size(array_intersect("words_a", "words_b")).cast("bigint")
    union_size = size("words_a") + size("words_b") - overlap
    similar = pairs_with_words.where(
        overlap * min_jaccard.denominator >= union_size * min_jaccard.numerator
    )
    return similar.select("set_a", "set_b", (overlap / union_size).alias("similarity"))


def _max_unshared_words(min_overlap: Fraction) -> Column:
    """Return how many of a set's words may be unshared, given its minimum overlap ratio."""
    unshared_ratio = 1 - min_overlap
    return call_function(
        "div", col("size") * unshared_ratio.numerator, lit(unshared_ratio.denominator)
    )


def _min_overlap_of_smaller(min_jaccard: Fraction) -> Fraction:
    """Return the minimum fraction of the smaller set that a similar larger set must contain."""
    return 2 * min_jaccard / (1 + min_jaccard)


def _join_with_size_filter(
    larger: DataFrame, smaller: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Join (set, size, key) rows on key, keeping pairs whose sizes can meet the threshold.

    Sets of equal size are paired in one direction only.
    """
    sides = [
        df.toDF(side, f"{side}_size", "key")
        for side, df in {"larger": larger, "smaller": smaller}.items()
    ]
    is_ordered = struct("smaller_size", "smaller") < struct("larger_size", "larger")
    size_filter = (
        col("smaller_size") * min_jaccard.denominator
        >= col("larger_size") * min_jaccard.numerator
    )
    return (
        many_to_many_join(*sides, "key")
        .where(is_ordered & size_filter)
        .select("larger", "smaller")
    )


def _deletion_candidates(sets: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Find pairs whose larger set allows only one unshared word, by joining on the remaining words.

    Every candidate is a true match, even when all its words are common.
    """
    deletion_hashes = transform(
        "words", lambda word: xxhash64(array_remove("words", word))
    )
    small_sets = sets.where(_max_unshared_words(min_jaccard) <= 1)
    larger = small_sets.where(_max_unshared_words(min_jaccard) == 1).select(
        "set_id", "size", explode(deletion_hashes)
    )
    full_hash = array(xxhash64("words"))
    allows_deletion = _max_unshared_words(_min_overlap_of_smaller(min_jaccard)) >= 1
    keys = when(allows_deletion, concat(full_hash, deletion_hashes)).otherwise(
        full_hash
    )
    return _join_with_size_filter(
        larger, small_sets.select("set_id", "size", explode(keys)), min_jaccard
    )


def _prefix_filter_candidates(sets: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Find pairs whose larger set allows several unshared words, by joining on their rarest words.

    A similar pair must share one of those words. This is the prefix filter of Xiao et al.,
    "Efficient similarity joins for near duplicate detection" (2008).
    """
    min_size = math.ceil(min_jaccard * math.ceil(2 / (1 - min_jaccard)))
    words = sets.where(col("size") >= min_size).select(
        "set_id", "size", explode("words").alias("word")
    )
    by_frequency = sort_array(collect_list(struct("count", "word")))["word"]
    with_counts = lookup_join(words, words.groupBy("word").count(), ["word"], "inner")
    ranked = materialize(
        with_counts.groupBy("set_id", "size").agg(by_frequency.alias("words")), "ranked"
    )

    def explode_prefixes(min_overlap: Fraction, df: DataFrame) -> DataFrame:
        prefix = F.slice("words", 1, (_max_unshared_words(min_overlap) + 1).cast("int"))
        return df.select("set_id", "size", explode(prefix))

    larger = explode_prefixes(
        min_jaccard, ranked.where(_max_unshared_words(min_jaccard) > 1)
    )
    return _join_with_size_filter(
        larger,
        explode_prefixes(_min_overlap_of_smaller(min_jaccard), ranked),
        min_jaccard,
    )
