"""Apply supplier update requests and build supplier version history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, count, count_if, lit

from tillworks.functions.money import coalesce_to_zero
from tillworks.operators.constraints import split
from tillworks.operators.joins import union_all
from tillworks.operators.ordered import OrderedRows, nearest_non_null, total
from tillworks.rules.suppliers import (
    FIELDS,
    UPDATE_SUPPLIER,
    apply_patches,
    validate_updates,
)
from tillworks.sources.scratch import materialize
from tillworks.sources.shop import Shop
from tillworks.sources.store import DraftRelease


def write_supplier_updates(
    release: DraftRelease, suppliers: DataFrame, requests: DataFrame
) -> DataFrame:
    """Write the updated suppliers and rejected requests, and return the validation results."""
    validated = materialize(validate_updates(requests, suppliers), "patches")
    accepted, rejected = split(validated)
    release.write_all(
        {
            "suppliers": apply_patches(suppliers, accepted),
            "rejected_supplier_updates": rejected,
        }
    )
    return validated


def update_suppliers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply partial updates to supplier details, rejecting unknown suppliers and blank names.

    Publishes ``suppliers`` and ``rejected_supplier_updates``. Returns every supplier after the
    update, with its accepted and rejected request counts.
    """
    shop = Shop(spark, source)
    shop.require("suppliers")
    suppliers = shop["suppliers"]
    with shop.revise(target) as release:
        validated = write_supplier_updates(
            release, suppliers, shop.requests(UPDATE_SUPPLIER)
        )

    counts = validated.groupBy("supplier_id").agg(
        count_if(col("reason").isNull()).alias("accepted_count"),
        count("reason").alias("rejected_count"),
    )
    report = release["suppliers"].join(counts, "supplier_id", "left")
    return report.select(
        *suppliers.columns, *coalesce_to_zero("accepted_count", "rejected_count")
    )


def supplier_versions(spark: SparkSession, source: str) -> DataFrame:
    """Build the version history (SCD Type 2) of each supplier, starting from the stored row.

    An accepted request creates a version only if it changes a value. ``from_request_id`` and
    ``to_request_id`` identify the requests that created this version and the next.
    """
    shop = Shop(spark, source)
    suppliers = shop["suppliers"]
    requests = shop.requests(UPDATE_SUPPLIER)
    patches = split(validate_updates(requests, suppliers)).accepted
    # The stored row has a null request_id, so it sorts first.
    change_log = union_all(
        [suppliers, patches.select("supplier_id", "request_id", "patch.*")]
    )
    old_cols = [f"old_{field}" for field in FIELDS]
    new_cols = [coalesce(field, f"old_{field}").alias(field) for field in FIELDS]
    versions = (
        OrderedRows.of(change_log, ["supplier_id"], ["request_id"], sized_by=requests)
        .before(**{f"old_{field}": nearest_non_null(col(field)) for field in FIELDS})
        .where(col("request_id").isNull() | (array(*new_cols) != array(*old_cols)))
        .before(version_no=total(lit(1)))
        .after(to_request_id=nearest_non_null(col("request_id")))
    )
    return versions.rows.select(
        "supplier_id",
        col("version_no").cast("int"),
        *new_cols,
        col("request_id").alias("from_request_id"),
        "to_request_id",
    )
