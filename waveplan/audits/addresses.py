"""Audits for email addresses that cause cloud synchronisation or mailbox migration to fail."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, explode

from waveplan.functions.text import extract_address_domain, key, extract_smtp_address
from waveplan.operators.frames import skew_join
from waveplan.operators.mailboxes import ONPREM_ORG, onprem_mailboxes
from waveplan.operators.waves import first_waves
from waveplan.sources.exports import Source, read_table, read_tables


def proxy_address_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return SMTP addresses shared by multiple directory objects, with one row per address and object."""
    object_addresses = (
        read_table(spark, source, "directory_users")
        .select("object_guid", explode("proxy_addresses").alias("entry"))
        .groupBy(
            extract_smtp_address("entry").alias("address"),
            key("object_guid").alias("object_guid"),
        )
        .agg(bool_or(col("entry").startswith("SMTP:")).alias("is_primary"))
        .filter("address <> ''")
    )
    conflicts = (
        object_addresses.groupBy("address")
        .agg(count("is_primary").alias("holder_count"))
        .filter("holder_count > 1")
    )
    return skew_join(object_addresses, conflicts, "address")


def unaccepted_address_domains(
    spark: SparkSession, source: Source, organization: str = ONPREM_ORG
) -> DataFrame:
    """Return addresses of unmigrated mailboxes whose domain does not exactly match an accepted cloud domain."""
    recipients, domains, plan = read_tables(
        spark, source, "recipients", "cloud_domains", "wave_members"
    )
    addresses = (
        onprem_mailboxes(recipients, organization)
        .select("guid", explode("email_addresses").alias("entry"))
        .select("guid", extract_smtp_address("entry").alias("address"))
        .filter("address IS NOT NULL")
        .withColumn("domain_name", extract_address_domain(col("address")))
    )
    accepted_domains = domains.select(key("domain_name").alias("domain_name"))
    unaccepted = skew_join(
        addresses, accepted_domains, "domain_name", "left_anti"
    ).distinct()
    return skew_join(unaccepted, first_waves(plan), "guid", "left").select(
        "guid", "address", "domain_name", "wave"
    )
