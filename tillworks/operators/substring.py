"""Substring matching that uses an n-gram index to avoid a cross join of terms and texts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    contains,
    explode,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    substring,
    when,
    zeroifnull,
)

from tillworks.operators.joins import lookup_join, repartition_for_fanout
from tillworks.sources.scratch import materialize

NGRAM_WIDTHS = (1, 2, 4, 8)


def _explode_ngrams(df: DataFrame, text_col: str, width: Column) -> DataFrame:
    """Return one row per n-gram of the given width, with its ``gram`` and ``position``."""
    with_width = df.withColumn("width", width).where(length(text_col) >= col("width"))
    positions = sequence(lit(1), length(text_col) - col("width") + 1)
    exploded = with_width.withColumn("position", explode(positions))
    return exploded.withColumn(
        "gram", substring(text_col, col("position"), col("width"))
    )


def substring_join(
    terms: DataFrame, texts: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Join each row of ``texts`` to every ``term`` that its ``text`` contains, matching ``keys``.

    Terms must be distinct and non-empty, and are read more than once. Each term is equi-joined on
    its n-gram that is rarest in the texts, so it is compared only with likely matches. Texts are
    split into n-grams once, and only the n-grams found in terms are kept, along with a text ID.
    """
    terms = terms.select(*keys, "term")
    join_keys = [*keys, "gram"]
    max_width = greatest(
        *[when(length("term") >= width, width) for width in NGRAM_WIDTHS]
    )
    term_ngrams = _explode_ngrams(terms, "term", max_width)
    distinct_ngrams = materialize(
        term_ngrams.select(*join_keys).distinct(), "term_grams"
    )
    counts_by_width = dict(distinct_ngrams.groupBy(length("gram")).count().collect())

    texts_with_id = materialize(
        texts.withColumn("text_id", monotonically_increasing_id()), "texts"
    )
    widths = explode(lit(sorted(counts_by_width)).cast("array<int>"))
    text_ngrams = _explode_ngrams(
        repartition_for_fanout(texts_with_id.select(*keys, "text_id", "text")),
        "text",
        widths,
    )
    hits = lookup_join(
        text_ngrams,
        distinct_ngrams,
        join_keys,
        "left_semi",
        sum(counts_by_width.values()),
    )
    hits = materialize(hits.select(*join_keys, "text_id"), "text_grams")

    rarest_ngram = F.min(struct(zeroifnull("count").alias("count"), "gram"))
    anchors = (
        lookup_join(term_ngrams, hits.groupBy(*join_keys).count(), join_keys)
        .groupBy(*terms.columns)
        .agg(rarest_ngram.alias("anchor"))
        .where(col("anchor.count") > 0)
        .select(*terms.columns, "anchor.gram")
    )
    candidates = hits.join(materialize(anchors, "anchors"), join_keys).select(
        "text_id", "term"
    )
    matches = (
        candidates.distinct()
        .join(texts_with_id, "text_id")
        .where(contains("text", "term"))
    )
    return matches.select("term", *texts.columns)
