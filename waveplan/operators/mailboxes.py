"""Identify mailboxes pending migration and look up their owners and sizes.

Tables keyed by `guid` hold the user's GUID in that column, lowercased and trimmed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from waveplan.functions.sizes import byte_count
from waveplan.functions.text import empty_to_null, key
from waveplan.operators.frames import skew_join

ONPREM_ORG = "EMD"
CLOUD_ORG = "OL"


def filter_by_organization(df: DataFrame, organization: str) -> DataFrame:
    """Filter recipients or mailboxes to a single organization."""
    return df.filter(key("organization") == key(lit(organization)))


def is_migrated() -> Column:
    """Return a predicate for on-premises recipients whose mailbox is already in the cloud."""
    return key("recipient_type_details").startswith("remote")


def onprem_mailboxes(
    recipients: DataFrame, organization: str = ONPREM_ORG
) -> DataFrame:
    """Return mailbox recipients pending migration, keyed by `guid`. Duplicates are kept."""
    is_mailbox = key("recipient_type").contains("mailbox")
    return (
        filter_by_organization(recipients, organization)
        .filter(is_mailbox & ~is_migrated())
        .withColumn("guid", key("guid"))
    )


def onprem_guids(recipients: DataFrame, organization: str = ONPREM_ORG) -> DataFrame:
    """Return the distinct `guid` values of mailboxes pending migration."""
    return onprem_mailboxes(recipients, organization).select("guid").distinct()


def cloud_recipients(recipients: DataFrame, organization: str = CLOUD_ORG) -> DataFrame:
    """Return the type details and primary SMTP address of all cloud recipients, regardless of type."""
    return filter_by_organization(recipients, organization).select(
        empty_to_null("recipient_type_details").alias("eol_recipient_type"),
        empty_to_null("primary_smtp_address").alias("eol_primary_smtp"),
    )


def keyed_users(users: DataFrame, *attributes: str | Column) -> DataFrame:
    """Select the given master user attributes, keyed by `guid`."""
    return users.select(key("object_guid").alias("guid"), *attributes)


def join_mailbox_users(
    mailboxes: DataFrame, users: DataFrame, *attributes: str | Column
) -> DataFrame:
    """Join owner attributes to mailboxes, dropping mailboxes with no matching master user."""
    return skew_join(mailboxes, keyed_users(users, *attributes), "guid")


def join_cloud_twin(mailboxes: DataFrame, cloud: DataFrame) -> DataFrame:
    """Left join mailboxes to all `cloud_recipients` with the same primary SMTP address."""
    return _left_join_on_text(
        mailboxes, "primary_smtp_address", cloud, "eol_primary_smtp"
    )


def join_mailbox_stats(users: DataFrame, stats: DataFrame) -> DataFrame:
    """Left join users to all statistics rows for their primary mailbox."""
    return _left_join_on_text(users, "ms_exch_mailbox_guid", stats, "mailbox_guid")


def aggregate_mailbox_usage(stats: DataFrame, **extra_metrics: Column) -> DataFrame:
    """Aggregate raw statistics to the maximum of each usage metric per connected `mailbox_guid`.

    `extra_metrics` adds aggregate expressions. Spark prunes any that are unused.
    """
    metrics = {
        "size_bytes": F.max(byte_count("total_item_size")),
        "deleted_bytes": F.max(byte_count("total_deleted_item_size")),
        "item_count": F.max("item_count"),
        "deleted_item_count": F.max("deleted_item_count"),
    }
    connected = stats.filter("disconnect_reason IS NULL")
    return connected.groupBy(key("mailbox_guid").alias("mailbox_guid")).agg(
        *(metric.alias(name) for name, metric in (metrics | extra_metrics).items())
    )


def _left_join_on_text(
    left: DataFrame, left_on: str, right: DataFrame, right_on: str
) -> DataFrame:
    keyed_left = left.withColumn("_match", key(left_on))
    return skew_join(
        keyed_left, right.withColumn("_match", key(right_on)), "_match", "left"
    ).drop("_match")
