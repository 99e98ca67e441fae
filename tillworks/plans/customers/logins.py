"""Verification of login attempts against stored password hashes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from tillworks.functions.dates import cast_to_date
from tillworks.functions.hashing import pbkdf2_sha256
from tillworks.operators.constraints import first_true, with_rejection_reason
from tillworks.operators.joins import lookup_join, repartition_for_fanout
from tillworks.sources.scratch import materialize
from tillworks.sources.shop import Shop

CREDENTIALS = "account_credentials"
PASSWORD_ATTEMPT_KEY = ["customer_id", "plain_password"]


def _validate_attempts(shop: Shop) -> DataFrame:
    """Deduplicate attempts, join credentials and add any ``reason`` to reject before hashing."""
    accounts = shop["customers"].select("customer_id", "is_active", "deactivated_on")
    accounts = accounts.join(shop[CREDENTIALS], "customer_id", "left")
    attempt_date = cast_to_date("attempted_ts")
    has_valid_credential = (
        col("password_hash").isNotNull() & (col("salt") != "") & (col("iterations") > 0)
    )
    rejection_rules = {
        "unknown_customer": col("is_active").isNull(),
        "closed": ~col("is_active")
        & (coalesce("deactivated_on", attempt_date) <= attempt_date),
        "no_credential": ~has_valid_credential.eqNullSafe(True),
    }
    return with_rejection_reason(
        lookup_join(shop["login_attempts"].distinct(), accounts, ["customer_id"]),
        rejection_rules,
    )


def _verify_passwords(attempts: DataFrame, min_iterations: int) -> DataFrame:
    """Verify each distinct account and password pair once, and compute upgrades for weak hashes."""
    password = col("plain_password")
    salt = col("salt")
    candidates = attempts.where(col("reason").isNull() & password.isNotNull())
    candidates = repartition_for_fanout(
        candidates.select(
            *PASSWORD_ATTEMPT_KEY, "password_hash", "salt", "iterations"
        ).distinct()
    )
    hash_matches = pbkdf2_sha256(password, salt, col("iterations")) == col(
        "password_hash"
    )
    password_to_rehash = when(
        col("is_right") & (col("iterations") < min_iterations), password
    )
    upgraded_hash = pbkdf2_sha256(password_to_rehash, salt, min_iterations).alias(
        "stronger_hash"
    )
    return candidates.withColumn("is_right", hash_matches).select(
        *PASSWORD_ATTEMPT_KEY, "is_right", upgraded_hash
    )


def verify_logins(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    min_iterations: int = 1000,
) -> DataFrame:
    """Verify all login attempts against the stored password hashes, and upgrade weak hashes.

    The outcome is 'unknown_customer', 'closed' (as of the attempt date), 'no_credential',
    'accepted' or 'wrong_password'. Rehashing requires the correct password, so an account below
    ``min_iterations`` gets a ``new_hash`` from its earliest accepted attempt, with the same salt.
    Publishes ``account_credentials``. Plaintext is never written to output or intermediate tables,
    but does pass through shuffle files, so set ``spark.io.encryption.enabled``.
    """
    if min_iterations < 1:
        raise ValueError("hashing takes at least one iteration")
    shop = Shop(spark, source)
    shop.require(CREDENTIALS)
    attempts = _validate_attempts(shop)
    outcome = coalesce(
        "reason", first_true({"accepted": col("is_right")}, "wrong_password")
    )
    checked_attempts = lookup_join(
        attempts, _verify_passwords(attempts, min_iterations), PASSWORD_ATTEMPT_KEY
    ).select(
        "attempt_id",
        "customer_id",
        "attempted_ts",
        "stronger_hash",
        outcome.alias("outcome"),
    )
    checked_attempts = materialize(checked_attempts, "checked_attempts")
    earliest_attempt = F.min(
        struct("attempted_ts", "attempt_id", col("stronger_hash").alias("new_hash"))
    )
    rehashed = (
        checked_attempts.where(
            (col("outcome") == "accepted") & col("stronger_hash").isNotNull()
        )
        .groupBy("customer_id")
        .agg(earliest_attempt.alias("earliest"))
        .select("customer_id", "earliest.attempt_id", "earliest.new_hash")
    )
    rehashed = materialize(rehashed, "rehashed")

    def upgrade_hashes(credentials: DataFrame) -> DataFrame:
        iterations = when(col("new_hash").isNull(), col("iterations")).otherwise(
            min_iterations
        )
        updates = {
            "password_hash": coalesce("new_hash", "password_hash"),
            "iterations": iterations,
        }
        return credentials.join(rehashed, "customer_id", "left").withColumns(updates)

    with shop.revise(target) as release:
        release.amend(CREDENTIALS, rehashed, "customer_id", upgrade_hashes)
    outcomes = checked_attempts.select("attempt_id", "customer_id", "outcome")
    return outcomes.join(rehashed.drop("customer_id"), "attempt_id", "left")
