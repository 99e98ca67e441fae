"""Probabilistic record linkage between legacy records and known customers.

Blocking keys are built from a record's match fields, individually and in pairs. Known customers
who share a key become candidates, unless the key is common enough to be a placeholder. This avoids
a cross join. A logistic regression then scores each candidate from per-field comparisons.
"""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    bitwise_not,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    lit,
    max_by,
    pmod,
    posexplode_outer,
    size,
    sort_array,
    struct,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from tillworks.functions.dates import timestamp_literal
from tillworks.functions.text import extract_digits, folded, tokens
from tillworks.operators.constraints import any_null
from tillworks.operators.joins import lookup_join
from tillworks.operators.learning import fit_logistic_regression
from tillworks.plans.migration.customers import DETAIL_COLUMNS
from tillworks.session import run_concurrently
from tillworks.sources.scratch import materialize
from tillworks.sources.shop import Shop

# Fields compared between records. "name" ignores token order; "word" is a single name token.
MATCH_FIELDS = ("email", "phone", "name", "born", "word")
BLOCKING_RULES = (
    ("email",),
    ("phone",),
    ("name",),
    ("email", "phone"),
    ("email", "born"),
    ("phone", "born"),
    ("name", "born"),
    ("email", "word"),
    ("phone", "word"),
    ("born", "word"),
)


def _blocking_key(traits: tuple[str, ...]) -> Column:
    # Records have one row per name token here, so emit keys without "word" on the first row only.
    should_emit = lit("word" in traits) | (zeroifnull("word_no") == 0)
    key_hash = xxhash64(lit(" ".join(traits)), *traits)
    return struct(
        when(should_emit & ~any_null(traits), key_hash).alias("clue"),
        lit(traits[0] if len(traits) == 1 else None).cast("string").alias("trait"),
        lit(traits in BLOCKING_RULES).alias("points"),
    )


def _explode_blocking_keys(records: DataFrame) -> DataFrame:
    """Return one row per record and key (``clue``), with ``trait`` set for single-field keys."""
    name_tokens = sort_array(array_distinct(tokens(upper("full_name"))))
    match_columns = {
        "email": folded("email"),
        "phone": extract_digits("phone"),
        "name": when(size("words") > 0, xxhash64("words")),
        "born": col("date_of_birth"),
    }
    field_groups = dict.fromkeys(
        [*[(field,) for field in MATCH_FIELDS], *BLOCKING_RULES]
    )
    blocking_keys = (
        records.withColumn("words", name_tokens)
        .withColumns(match_columns)
        .select("*", posexplode_outer("words").alias("word_no", "word"))
        .select(
            "record_id",
            "customer_id",
            "is_known",
            inline(array(*map(_blocking_key, field_groups))),
        )
    )
    return materialize(blocking_keys.dropna(subset="clue"), "clues")


def _compare_candidates(
    sought: DataFrame, known: DataFrame, max_sharers: int
) -> DataFrame:
    """Pair each record in ``sought`` with its candidate customers and score each match field.

    A field's score is 1 divided by the number of customers with the matching value, 0 if there is
    no match, or null if the record lacks the field. ``on_file`` lists the fields populated for the
    ``candidate``.
    """
    customer_keys = known.select(
        col("customer_id").alias("candidate"), "clue", "trait"
    ).distinct()
    customer_keys = materialize(customer_keys, "owned_clues")
    block_sizes = customer_keys.groupBy("clue").agg(count("*").alias("owners"))
    sought = materialize(lookup_join(sought, block_sizes, ["clue"]), "sought_clues")
    selective_keys = sought.where(col("points") & (col("owners") <= max_sharers))
    candidates = (
        selective_keys.join(customer_keys, "clue")
        .select("record_id", "candidate")
        .distinct()
    )

    single_field_keys = customer_keys.dropna(subset="trait")
    populated_fields = single_field_keys.groupBy("candidate").agg(
        collect_set("trait").alias("on_file")
    )
    match_flags = single_field_keys.select(
        "candidate", "clue", lit(True).alias("shared")
    )
    field_score = when(col("shared"), 1 / col("owners")).otherwise(0.0)
    comparisons = (
        candidates.join(sought.dropna(subset="trait"), "record_id")
        .join(match_flags, ["candidate", "clue"], "left")
        .groupBy("record_id", "customer_id", "candidate")
        .agg(
            *[
                F.max(when(col("trait") == field, field_score)).alias(field)
                for field in MATCH_FIELDS
            ]
        )
    )
    return lookup_join(comparisons, populated_fields, ["candidate"], "inner")


def _build_features(field: str) -> list[Column]:
    """Return a field's features: match, inverse frequency, and mismatch when both have a value."""
    inverse_frequency = zeroifnull(field)
    return [
        inverse_frequency > 0,
        inverse_frequency,
        col(field).eqNullSafe(0.0) & array_contains("on_file", field),
    ]


def match_legacy_customers(
    spark: SparkSession,
    source: str,
    day: date = date(2022, 10, 1),
    min_probability: float = 0.5,
    max_sharers: int = 20,
    sample_every: int = 4,
) -> DataFrame:
    """Match legacy records to known customers, tolerating misspellings and outdated details.

    Known records have a customer id and were last updated before ``day``. About one in
    ``sample_every`` is matched against the rest to train the model. Each record outside the known
    set is then assigned its most probable customer, or null if no candidate reaches
    ``min_probability`` or there is a tie. Keys shared by more than ``max_sharers`` customers are
    treated as placeholders: they still count in scoring but generate no candidates. A record's
    original customer id is returned for evaluation only.
    """
    is_known = col("customer_id").isNotNull() & (
        col("updated_ts") < timestamp_literal(day)
    )
    records = (
        Shop(spark, source)["legacy_customers"]
        .withColumn("is_known", coalesce(is_known, lit(False)))
        .select("record_id", "customer_id", "is_known", *DETAIL_COLUMNS)
        .distinct()
    )
    blocking_keys = _explode_blocking_keys(records)
    known_keys = blocking_keys.where("is_known")
    unknown_keys = blocking_keys.where(~col("is_known"))
    is_sampled = pmod(xxhash64("record_id"), lit(sample_every)) == 0
    training_pairs, candidate_pairs = run_concurrently(
        spark,
        partial(
            _compare_candidates,
            known_keys.where(is_sampled),
            known_keys.where(~is_sampled),
            max_sharers,
        ),
        partial(_compare_candidates, unknown_keys, known_keys, max_sharers),
    )
    features = [feature for field in MATCH_FIELDS for feature in _build_features(field)]
    probability = fit_logistic_regression(
        training_pairs, col("candidate") == col("customer_id"), features
    )

    score = struct(probability, sum(map(zeroifnull, MATCH_FIELDS)))
    candidate = col("candidate")
    min_best_id, max_best_id = (
        max_by(candidate, struct(score, tiebreaker))
        for tiebreaker in (bitwise_not(candidate), candidate)
    )
    matches = (
        candidate_pairs.where(probability >= min_probability)
        .groupBy("record_id")
        .agg(when(min_best_id == max_best_id, min_best_id).alias("matched_customer_id"))
    )
    unknown_records = records.where(~col("is_known")).select("record_id", "customer_id")
    return unknown_records.join(matches, "record_id", "left")
