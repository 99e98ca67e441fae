"""Account closure is a soft delete that retains the customer's row, orders and reviews."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, trunc, when

from tillworks.operators.constraints import first_true

DEACTIVATE_CUSTOMER = "deactivate_customer"
# Columns, in any table, that hold identifying contact details or login credentials.
CONTACT_COLUMNS = ("full_name", "email", "phone", "customer_name", "customer_email")
CREDENTIAL_COLUMNS = ("plain_password", "password_hash", "salt")


def close_accounts(customers: DataFrame, requests: DataFrame, day: date) -> DataFrame:
    """Deactivate the requested accounts and return all customers with an ``outcome``.

    Accounts that are already inactive keep their deactivation date.
    """
    requested = requests.select("customer_id", lit(True).alias("requested")).distinct()
    should_close = col("requested").isNotNull() & col("is_active")
    outcomes = {"not_requested": col("requested").isNull(), "deactivated": should_close}
    updates = {
        "is_active": col("is_active") & ~should_close,
        "deactivated_on": when(should_close, lit(day)).otherwise(col("deactivated_on")),
        "outcome": first_true(outcomes, otherwise="already_inactive"),
    }
    return (
        customers.join(requested, "customer_id", "left")
        .withColumns(updates)
        .drop("requested")
    )


def rejected_closures(customers: DataFrame, requests: DataFrame) -> DataFrame:
    """Return distinct requests for null or unknown customers, with ``reason`` 'not_found'."""
    unmatched = requests.distinct().join(customers, "customer_id", "left_anti")
    return unmatched.select(*requests.columns, lit("not_found").alias("reason"))


def has_pii_columns(columns: Sequence[str]) -> bool:
    """Check whether the columns include ``customer_id`` and at least one PII column."""
    return "customer_id" in columns and bool(
        {*CONTACT_COLUMNS, *CREDENTIAL_COLUMNS, "date_of_birth"} & {*columns}
    )


def erase_details(rows: DataFrame, due: DataFrame) -> DataFrame:
    """Redact PII for the accounts in ``due``.

    Credentials are set to null and birth dates are truncated to the year. Contact details become
    empty strings, since nulls would violate the required-column constraint and a later merge
    would repopulate them.
    """
    replacements = dict.fromkeys(CONTACT_COLUMNS, lit("")) | dict.fromkeys(
        CREDENTIAL_COLUMNS, lit(None)
    )
    replacements["date_of_birth"] = trunc("date_of_birth", "year")
    redacted_cols = {
        name: when(col("is_due"), replacements[name]).otherwise(col(name))
        for name in replacements.keys() & rows.columns
    }
    due_flags = due.select("customer_id", lit(True).alias("is_due"))
    return (
        rows.join(due_flags, "customer_id", "left")
        .withColumns(redacted_cols)
        .drop("is_due")
    )
