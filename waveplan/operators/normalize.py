"""Normalize each raw export to the columns of its staging table.

Every normalizer flattens arrays and converts falsy values to null. Casting to the declared types is left
to `waveplan.operators.constraints.screen`, which flags invalid values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, lower

from waveplan.functions.text import key
from waveplan.operators import columns
from waveplan.operators.frames import skew_join, union_all
from waveplan.operators.mailboxes import CLOUD_ORG, ONPREM_ORG

DIRECTORY_ORG = "corp"

# The `sam_account_type` of user accounts, as opposed to groups, computers and contacts.
USER_ACCOUNT_TYPE = 805306368


def filter_user_accounts(directory: DataFrame) -> DataFrame:
    """Filter directory objects to user accounts, including disabled ones."""
    return directory.filter(col("sam_account_type") == USER_ACCOUNT_TYPE)


def other_objects(directory: DataFrame) -> DataFrame:
    """Return directory objects excluded from staging: groups, computers, contacts and unknown types."""
    return directory.filter(~col("sam_account_type").eqNullSafe(USER_ACCOUNT_TYPE))


def drop_soft_deleted(stats: DataFrame) -> DataFrame:
    """Drop soft-deleted copies left by mailbox moves. Connected mailboxes (null `disconnect_reason`) are kept."""
    return stats.filter(~_is_soft_deleted())


def filter_mounted_stats(stats: DataFrame, databases: DataFrame) -> DataFrame:
    """Filter statistics to databases that are known to be mounted."""
    return _join_databases(stats, _get_mounted_databases(databases), "left_semi")


def unstaged_stats(stats: DataFrame, databases: DataFrame) -> DataFrame:
    """Return statistics excluded from staging because the mailbox is soft-deleted or not in a mounted database."""
    joined = _join_databases(
        stats, _get_mounted_databases(databases).distinct(), "left"
    )
    return joined.filter(_is_soft_deleted() | isnull("mounted")).drop("mounted")


def union_active_deleted(active: DataFrame, deleted: DataFrame) -> DataFrame:
    """Union separately exported active and deleted cloud accounts, keeping duplicates."""
    return union_all(
        [
            active.withColumn("listing", lit("active")),
            deleted.withColumn("listing", lit("deleted")),
        ]
    )


def tag_initial_domain(cloud_users: DataFrame, domains: DataFrame) -> DataFrame:
    """Tag accounts with the tenant's initial domain, using the minimum if several are flagged and null if none is."""
    return columns.tag_source(
        cloud_users, domains.filter("is_initial").agg(F.min("domain_name")).scalar()
    )


def normalize_cloud_users(cloud_users: DataFrame, domains: DataFrame) -> DataFrame:
    """Normalize active and deleted cloud accounts, formatting licenses and service plans as strings."""
    return (
        cloud_users.drop("listing")
        .transform(columns.canonicalize_guids, ["object_id"])
        .transform(columns.derive_service_status)
        .transform(columns.derive_license_skus)
        .transform(tag_initial_domain, domains)
        .transform(_normalize_for_storage)
    )


def normalize_directory_users(
    directory: DataFrame,
    organization: str = DIRECTORY_ORG,
    attributes: Sequence[str] | None = None,
) -> DataFrame:
    """Normalize user accounts, formatting GUIDs as strings and deriving the expected cloud immutable ID.

    If `attributes` is given, only those columns (case-insensitive) and the GUID are populated; the rest are null.
    """
    accounts = filter_user_accounts(directory).drop("sam_account_type")
    if attributes is not None:
        accounts = columns.select_attributes(accounts, ["object_guid", *attributes]).to(
            accounts.schema
        )
    return (
        accounts.withColumn("object_guid", lower("object_guid"))
        .transform(
            columns.canonicalize_guids,
            ["ms_ds_consistency_guid", "ms_exch_mailbox_guid", "ms_exch_archive_guid"],
        )
        .transform(columns.tag_source, organization)
        .transform(columns.derive_immutable_ids)
        .transform(_normalize_for_storage)
    )


def normalize_recipients(
    recipients: DataFrame, cloud_org: str = CLOUD_ORG
) -> DataFrame:
    """Normalize recipients from all organizations."""
    return (
        recipients.transform(
            columns.canonicalize_guids, ["guid", "archive_guid", "exchange_guid"]
        )
        .transform(columns.derive_exchange_guid, cloud_org)
        .withColumnRenamed("organization", "source_organization")
        .transform(_normalize_for_storage)
    )


def normalize_mailboxes(mailboxes: DataFrame) -> DataFrame:
    """Normalize mailbox settings from all organizations."""
    guid_cols = ["guid", "archive_guid", "exchange_guid", "disabled_archive_guid"]
    return (
        mailboxes.transform(columns.canonicalize_guids, guid_cols)
        .withColumnRenamed("organization", "source_organization")
        .transform(_normalize_for_storage)
    )


def normalize_mailbox_stats(
    stats: DataFrame, databases: DataFrame, organization: str = ONPREM_ORG
) -> DataFrame:
    """Normalize statistics from mounted databases, dropping soft-deleted copies and deriving sizes in bytes and GB."""
    return (
        filter_mounted_stats(drop_soft_deleted(stats), databases)
        .transform(columns.canonicalize_guids, ["mailbox_guid", "object_identity"])
        .transform(columns.tag_source, organization)
        .transform(columns.derive_size_bytes)
        .transform(columns.derive_size_gb)
        .transform(columns.nullify_falsy)
    )


def _is_soft_deleted() -> Column:
    return key("disconnect_reason").eqNullSafe("softdeleted")


def _get_mounted_databases(databases: DataFrame) -> DataFrame:
    return databases.filter("mounted").select(
        key("database_name").alias("_database"), "mounted"
    )


def _join_databases(stats: DataFrame, mounted: DataFrame, how: str) -> DataFrame:
    return skew_join(
        stats.withColumn("_database", key("database_name")), mounted, "_database", how
    ).drop("_database")


def _normalize_for_storage(rows: DataFrame) -> DataFrame:
    return columns.nullify_falsy(columns.flatten_multivalued(rows))
