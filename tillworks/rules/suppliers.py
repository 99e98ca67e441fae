"""Partial updates to suppliers.

A patch never inserts a supplier or changes a key, and a null field leaves the value unchanged. Each
field takes its value from the accepted request with the highest ``request_id`` that sets it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from tillworks.functions.text import is_blank
from tillworks.operators.constraints import with_orphan_flag, with_rejection_reason

UPDATE_SUPPLIER = "update_supplier"
FIELDS = ("supplier_name", "contact_email", "country")


def validate_updates(requests: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Deduplicate requests and add any rejection ``reason``, which applies to the whole request."""
    parents = {"supplier_id": suppliers.select("supplier_id")}
    flagged = with_orphan_flag(requests.distinct(), parents, "unknown")
    rejection_rules = {
        "not_found": col("supplier_id").isNull() | col("unknown"),
        "blank_name": is_blank("patch.supplier_name"),
    }
    return with_rejection_reason(flagged, rejection_rules).drop("unknown")


def _setting(field: str) -> Column:
    value = col("patch")[field]
    return when(value.isNotNull(), struct("request_id", value.alias("value")))


def latest_field_values(accepted: DataFrame) -> DataFrame:
    """Return each supplier's latest ``<field>_setting`` per field and its ``last_request_id``.

    Every aggregate is a max, so results from separate batches can be merged with another max.
    """
    return accepted.groupBy("supplier_id").agg(
        *[F.max(_setting(field)).alias(f"{field}_setting") for field in FIELDS],
        F.max("request_id").alias("last_request_id"),
    )


def apply_patches(suppliers: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return all suppliers with the accepted updates applied."""
    joined = suppliers.join(latest_field_values(accepted), "supplier_id", "left")
    updates = {field: coalesce(f"{field}_setting.value", field) for field in FIELDS}
    return joined.withColumns(updates).select(*suppliers.columns)
