"""Order deletion rules: only delivered orders may be deleted."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tillworks.operators.constraints import with_rejection_reason
from tillworks.sources.codes import LookupCodes

DELETE_ORDER = "delete_order"
DELETED = "deleted"


def validate_deletions(
    requests: DataFrame, orders: DataFrame, codes: LookupCodes
) -> DataFrame:
    """Deduplicate deletion requests and add a rejection ``reason`` (null if valid)."""
    statuses = orders.select("order_id", "status_id")
    rejection_rules = {
        "not_found": col("status_id").isNull(),
        "not_delivered": ~codes.is_delivered(),
    }
    validated = with_rejection_reason(
        requests.distinct().join(statuses, "order_id", "left"), rejection_rules
    )
    return validated.select(*requests.columns, "reason")


def order_outcomes(validated: DataFrame) -> DataFrame:
    """Return one ``outcome`` per requested order: 'deleted' or the rejection reason."""
    outcome = coalesce("reason", lit(DELETED)).alias("outcome")
    return validated.dropna(subset="order_id").select("order_id", outcome).distinct()
