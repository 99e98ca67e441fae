"""Fuzzy word matching at edit distance 1: one inserted, deleted or substituted code point."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    left,
    lit,
    sequence,
    struct,
    substring,
    zeroifnull,
)

from tillworks.functions.hashing import text_key
from tillworks.operators.joins import repartition_for_fanout


def with_edit_patterns(df: DataFrame, column: str) -> DataFrame:
    """Explode each row into one row per edit ``pattern`` of its text.

    A pattern is the text with a wildcard inserted or substituted for one code point. Two different
    strings share a pattern if and only if their edit distance is 1. The wildcard is encoded by its
    position, so no character is reserved for it.
    """
    text, length = col(column), F.length(column)
    edits = (
        df.withColumn("gap_at", explode(sequence(lit(0), length)))
        .withColumn("skipped", explode(lit([0, 1])))
        .where(col("gap_at") + col("skipped") <= length)
    )
    suffix = substring(text, col("gap_at") + col("skipped") + 1, length)
    pattern = concat(
        col("gap_at").cast("string"), lit(":"), left(text, "gap_at"), suffix
    )
    return edits.select(*df.columns, text_key(pattern).alias("pattern"))


def suggest_spellings(words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return the ``suggestion`` at edit distance 1 with the highest ``weight`` for each ``word``.

    ``vocabulary`` has the columns ``word`` and ``weight`` and must contain none of ``words``. Ties
    go to the first suggestion in code point order; words with no suggestion are dropped. The
    vocabulary is reduced to its best word per pattern first, so common patterns cause no join
    fan-out.
    """

    def explode_patterns(df: DataFrame, other: DataFrame) -> DataFrame:
        # Pattern generation is quadratic in word length, so skip words too long to match.
        max_length = other.agg(zeroifnull(F.max(F.length("word")))).first()[0]
        return with_edit_patterns(
            repartition_for_fanout(df.where(F.length("word") <= max_length + 1)), "word"
        )

    rank = struct((-col("weight")).alias("lightness"), col("word").alias("suggestion"))
    best_per_pattern = (
        explode_patterns(vocabulary, words)
        .groupBy("pattern")
        .agg(F.min(rank).alias("rank"))
    )
    matches = explode_patterns(words.select("word"), vocabulary).join(
        best_per_pattern, "pattern"
    )
    best_per_word = matches.groupBy("word").agg(F.min("rank").alias("rank"))
    return best_per_word.select(
        "word", "rank.suggestion", (-col("rank.lightness")).alias("weight")
    )
