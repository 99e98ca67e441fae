"""Migrate legacy plaintext passwords without storing them again."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    exists,
    length,
    lit,
    lower,
    nullif,
)

from tillworks.functions.hashing import pbkdf2_sha256, text_key
from tillworks.functions.text import distinct_words
from tillworks.operators.constraints import first_true
from tillworks.operators.joins import lookup_join, repartition_for_fanout
from tillworks.plans.migration.customers import SECRET_COLUMNS
from tillworks.sources.shop import Shop
from tillworks.sources.store import Store

# Shorter name tokens match passwords by chance, causing false positives.
MIN_NAME_WORD_LENGTH = 4


def hash_credentials(
    spark: SparkSession, source: str, target: str | None = None, iterations: int = 1000
) -> DataFrame:
    """Replace legacy plaintext passwords with salted PBKDF2 hashes.

    Publishes ``credentials`` with the hash, salt and iteration count. Plaintext is never written to
    a table, including intermediate ones. Salts come from the source records, so task retries
    produce the same hashes. In production, use several hundred thousand ``iterations`` and set
    ``spark.io.encryption.enabled``, since plaintext passwords pass through shuffle files.
    """
    if iterations < 1:
        raise ValueError("hashing takes at least one iteration")
    records = Shop(spark, source)["legacy_customers"].select(
        "record_id", "customer_id", *SECRET_COLUMNS
    )
    password = col("plain_password")
    salt = nullif(col("salt"), lit(""))
    rejection_rules = {"no_password": password.isNull(), "no_salt": salt.isNull()}
    credentials = repartition_for_fanout(records.distinct()).select(
        "record_id",
        "customer_id",
        pbkdf2_sha256(password, salt, iterations).alias("password_hash"),
        "salt",
        lit(iterations).alias("iterations"),
        first_true(rejection_rules, otherwise="hashed").alias("outcome"),
    )
    with Store(spark, target).publish() as release:
        release.write("credentials", credentials)
    return release["credentials"].drop("salt", "iterations")


def weak_legacy_passwords(
    spark: SparkSession, source: str, min_length: int = 8, min_sharers: int = 3
) -> DataFrame:
    """List records with weak passwords that need a reset; this cannot be checked after hashing.

    ``weakness`` is the first rule that matches: 'too_short', 'own_name' if the password contains a
    word from the record's name, or 'common' if at least ``min_sharers`` customers use it. Passwords
    are shuffled only as digests, nothing is written, and the result does not reveal which customers
    have the same password.
    """
    password = col("plain_password")
    contains_own_name = exists(
        distinct_words("full_name"),
        lambda word: (length(word) >= MIN_NAME_WORD_LENGTH)
        & lower(password).contains(word),
    )
    weakness_rules = {
        "too_short": length(password) < min_length,
        "own_name": contains_own_name,
    }
    records = Shop(spark, source)["legacy_customers"].where(password.isNotNull())
    validated = records.select(
        "record_id",
        "customer_id",
        text_key(password).alias("digest"),
        first_true(weakness_rules).alias("own_fault"),
    ).distinct()
    customer_counts = validated.groupBy("digest").agg(
        count_distinct("customer_id").alias("sharers")
    )
    common_digests = customer_counts.where(col("sharers") >= min_sharers).withColumn(
        "fault", lit("common")
    )
    weakness = coalesce("own_fault", "fault").alias("weakness")
    classified = lookup_join(validated, common_digests, ["digest"]).select(
        "record_id", "customer_id", weakness
    )
    return classified.dropna(subset="weakness")
