"""Storage reports on mailbox size, activity, ownership and quota usage."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    row_number,
    try_divide,
)

from waveplan.functions.sizes import byte_count
from waveplan.functions.text import key
from waveplan.operators.frames import skew_join
from waveplan.operators.grants import delegation_pairs, join_endpoint
from waveplan.operators.mailboxes import (
    ONPREM_ORG,
    filter_by_organization,
    keyed_users,
    aggregate_mailbox_usage,
)
from waveplan.operators.normalize import drop_soft_deleted, filter_mounted_stats
from waveplan.sources.exports import Source, read_tables

DORMANT_SINCE = datetime(2025, 4, 1)


def largest_mailboxes_per_database(
    spark: SparkSession, source: Source, top: int = 10
) -> DataFrame:
    """Return the `top` largest mailboxes or archives per mounted database, with their share of its total size.

    Filtering on the rank directly after the window lets Spark push down the limit, so each task keeps only
    `top` rows per database before the shuffle.
    """
    stats, databases = read_tables(spark, source, "mailbox_stats", "mailbox_databases")
    sizes = (
        filter_mounted_stats(drop_soft_deleted(stats), databases)
        .groupBy(
            key("database_name").alias("database_name"),
            key("mailbox_guid").alias("mailbox_guid"),
        )
        .agg(F.max(byte_count("total_item_size")).alias("size_bytes"))
        .filter("size_bytes IS NOT NULL")
    )
    totals = sizes.groupBy("database_name").agg(
        F.sum(col("size_bytes").cast("decimal(28,0)")).alias("total")
    )
    rank_window = Window.partitionBy("database_name").orderBy(
        desc("size_bytes"), "mailbox_guid"
    )
    largest = sizes.withColumn("size_rank", row_number().over(rank_window)).filter(
        col("size_rank") <= top
    )
    return largest.join(totals, "database_name").selectExpr(
        "database_name",
        "size_rank",
        "mailbox_guid",
        "size_bytes",
        "try_divide(size_bytes, double(total)) AS database_share",
    )


def dormant_mailboxes(
    spark: SparkSession, source: Source, since: datetime | str = DORMANT_SINCE
) -> DataFrame:
    """Return mailboxes with no logon on or after `since`, with a count of their enabled delegates.

    These mailboxes may not need to be migrated.
    """
    users, stats, permissions = read_tables(
        spark, source, "master_users", "mailbox_stats", "mailbox_permissions"
    )
    owners = keyed_users(
        users,
        "object_guid",
        "last_logon_date",
        key("ms_exch_mailbox_guid").alias("mailbox_guid"),
    )
    last_activity = greatest("last_logon_time", "last_logon_date")
    dormant = (
        skew_join(
            owners,
            aggregate_mailbox_usage(stats, last_logon_time=F.max("last_logon_time")),
            "mailbox_guid",
        )
        .filter(
            last_activity.isNull()
            | (last_activity < lit(str(since)).cast("timestamp_ntz"))
        )
        .select(
            "guid", "object_guid", last_activity.alias("last_activity"), "size_bytes"
        )
    )
    pairs = delegation_pairs(
        permissions.filter(key("trustee_recipient_type").contains("mailbox"))
    )
    active_pairs = join_endpoint(
        pairs, keyed_users(users.filter("enabled")), "trustee", "left_semi"
    )
    delegate_counts = active_pairs.groupBy(col("target").alias("guid")).agg(
        count("*").alias("active_delegates")
    )
    return (
        dormant.join(delegate_counts, "guid", "left")
        .drop("guid")
        .fillna(0, ["active_delegates"])
    )


def ownerless_mailboxes(spark: SparkSession, source: Source) -> DataFrame:
    """Return connected mailboxes and archives that are not referenced by any master user.

    These are missing from the planning reports, so they are not migrated in any wave.
    """
    stats, users = read_tables(spark, source, "mailbox_stats", "master_users")
    referenced_guid = explode(
        array(key("ms_exch_mailbox_guid"), key("ms_exch_archive_guid"))
    )
    owned_guids = users.select(referenced_guid.alias("mailbox_guid")).distinct()
    ownerless_usage = aggregate_mailbox_usage(
        skew_join(
            stats.withColumn("mailbox_guid", key("mailbox_guid")),
            owned_guids,
            "mailbox_guid",
            "left_anti",
        ),
        display_name=F.min("display_name"),
        is_archive=count_if("is_archive_mailbox") > 0,
        last_logon_time=F.max("last_logon_time"),
    )
    return ownerless_usage.select(
        "mailbox_guid", "display_name", "is_archive", "size_bytes", "last_logon_time"
    )


def recoverable_quota_usage(
    spark: SparkSession, source: Source, organization: str = ONPREM_ORG
) -> DataFrame:
    """Compare each mailbox's deleted item size with its recoverable items quota.

    Mailboxes on litigation hold are flagged because their deleted items cannot be purged.
    """
    mailboxes, stats = read_tables(spark, source, "mailboxes", "mailbox_stats")
    settings = filter_by_organization(mailboxes, organization).select(
        key("guid").alias("guid"),
        key("exchange_guid").alias("mailbox_guid"),
        byte_count("recoverable_items_quota").alias("quota_bytes"),
        col("litigation_hold_enabled").eqNullSafe(True).alias("on_hold"),
    )
    quota_bytes = F.min("quota_bytes")
    deleted_bytes = F.max("deleted_bytes")
    return (
        skew_join(settings, aggregate_mailbox_usage(stats), "mailbox_guid", "left")
        .groupBy("guid")
        .agg(
            quota_bytes.alias("quota_bytes"),
            deleted_bytes.alias("deleted_bytes"),
            try_divide(deleted_bytes, quota_bytes).alias("used_share"),
            bool_or("on_hold").alias("on_hold"),
        )
    )
