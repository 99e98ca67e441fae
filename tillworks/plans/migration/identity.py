"""Identity resolution for legacy customer records that share contact details."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, posexplode

from tillworks.functions.text import extract_digits, folded
from tillworks.operators.graph import connected_components
from tillworks.operators.joins import lookup_join
from tillworks.sources.scratch import materialize
from tillworks.sources.shop import Shop


def customer_identity_clusters(
    spark: SparkSession, source: str, max_records_per_contact: int = 15
) -> DataFrame:
    """Cluster customer records that are transitively linked by a shared email or phone number.

    Emails are compared trimmed and case-insensitively, phone numbers by their digits. Values found
    in more than ``max_records_per_contact`` records are treated as placeholders and ignored. The
    cluster id is the lowest record id in the cluster.
    """
    legacy_customers = Shop(spark, source)["legacy_customers"]
    contacts = array(folded("email"), extract_digits("phone")).alias("contacts")
    records = materialize(
        legacy_customers.select("record_id", contacts).distinct(), "contacts"
    )
    contact_key = ["kind", "value"]
    record_contacts = records.select(
        "record_id", posexplode("contacts").alias(*contact_key)
    ).dropna()
    shared_contacts = (
        record_contacts.groupBy(*contact_key)
        .agg(count("*").alias("holders"), F.min("record_id").alias("first_holder"))
        .where(col("holders").between(2, max_records_per_contact))
    )
    # Link each record to the contact's lowest record id to avoid generating all pairwise edges.
    edges = lookup_join(record_contacts, shared_contacts, contact_key, "inner").select(
        "record_id", "first_holder"
    )
    nodes = records.select(col("record_id").alias("node"))
    return connected_components(nodes, edges.toDF("src", "dst")).select(
        col("node").alias("record_id"),
        col("group_id").alias("cluster_id"),
        col("group_size").alias("cluster_size"),
    )
