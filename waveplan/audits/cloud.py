"""Audits that check whether the cloud tenant is ready to receive each mailbox."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    explode_outer,
    lit,
    size,
    struct,
)

from waveplan.functions.guids import cloud_anchor
from waveplan.functions.licenses import is_working_mail_plan, flatten_service_plans
from waveplan.functions.text import empty_to_null, key, key_or_null
from waveplan.operators.frames import skew_join
from waveplan.operators.mailboxes import (
    CLOUD_ORG,
    ONPREM_ORG,
    filter_by_organization,
    keyed_users,
    onprem_mailboxes,
)
from waveplan.operators.normalize import filter_user_accounts
from waveplan.operators.waves import first_waves
from waveplan.sources.exports import Source, read_table, read_tables


def cloud_identity_match(spark: SparkSession, source: Source) -> DataFrame:
    """Match directory accounts to active cloud accounts by anchor, falling back to UPN for unlinked cloud accounts."""
    directory, cloud_users = read_tables(
        spark, source, "directory_users", "cloud_users"
    )
    active_users = _filter_active_users(cloud_users).withColumn(
        "anchor", empty_to_null("immutable_id")
    )

    def aggregate_matches(
        candidates: DataFrame, join_key: Column, kind: str
    ) -> DataFrame:
        deduplicated = (
            candidates.select(join_key.alias(kind), key("object_id").alias("object_id"))
            .dropna()
            .distinct()
        )
        match_summary = struct(
            lit(kind).alias("match_kind"),
            count("*").alias("match_count"),
            F.min("object_id").alias("cloud_object_id"),
        )
        return deduplicated.groupBy(kind).agg(match_summary.alias(f"by_{kind}"))

    accounts = filter_user_accounts(directory).select(
        key("object_guid").alias("object_guid"),
        cloud_anchor(key("object_guid")).alias("anchor"),
        key_or_null("user_principal_name").alias("name"),
    )
    by_anchor = aggregate_matches(active_users, col("anchor"), "anchor")
    by_name = aggregate_matches(
        active_users.filter("anchor IS NULL"),
        key_or_null("user_principal_name"),
        "name",
    )
    return (
        skew_join(
            skew_join(accounts, by_anchor, "anchor", "left"), by_name, "name", "left"
        )
        .withColumn("best", coalesce("by_anchor", "by_name"))
        .select("object_guid", "best.*")
        .fillna({"match_kind": "none", "match_count": 0})
    )


def cloud_twin_audit(
    spark: SparkSession,
    source: Source,
    onprem_org: str = ONPREM_ORG,
    cloud_org: str = CLOUD_ORG,
) -> DataFrame:
    """Check that each mailbox has one cloud recipient matching its address and mailbox GUID, and no cloud mailbox."""
    recipients = read_table(spark, source, "recipients")
    address_col = "primary_smtp_address"
    identity_cols = [
        key_or_null(name).alias(name) for name in ("guid", address_col, "exchange_guid")
    ]
    cloud_recipients = (
        filter_by_organization(recipients, cloud_org)
        .select(
            *identity_cols,
            key("recipient_type").contains("mailbox").alias("is_mailbox"),
        )
        .dropna(subset=address_col)
    )
    by_address = cloud_recipients.groupBy(address_col).agg(
        count_distinct("guid").alias("twin_count"),
        bool_or("is_mailbox").alias("has_mailbox"),
    )
    exchange_guids = cloud_recipients.select(
        address_col, "exchange_guid", lit(True).alias("has_guid")
    ).distinct()

    mailboxes = (
        onprem_mailboxes(recipients, onprem_org).select(*identity_cols).distinct()
    )
    joined = skew_join(
        skew_join(mailboxes, by_address, address_col, "left"),
        exchange_guids,
        [address_col, "exchange_guid"],
        "left",
    )
    return joined.selectExpr(
        "guid",
        address_col,
        "exchange_guid",
        "coalesce(twin_count, 0) AS twin_count",
        """CASE WHEN twin_count IS NULL THEN 'missing'
                WHEN twin_count > 1 THEN 'ambiguous'
                WHEN has_mailbox THEN 'double_mailbox'
                WHEN has_guid THEN 'ready'
                ELSE 'guid_mismatch' END AS status""",
    )


def wave_license_readiness(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether each planned user has an active cloud account with a provisioned mail licence."""
    plan, users, cloud_users = read_tables(
        spark, source, "wave_members", "master_users", "cloud_users"
    )
    upn_key = key_or_null("user_principal_name").alias("name")
    license_counts = (
        _filter_active_users(cloud_users)
        .groupBy(upn_key)
        .agg(
            count_if(
                exists(flatten_service_plans(col("licenses")), is_working_mail_plan)
            ).alias("with_mail"),
            count_if(size(array_compact("licenses")) > 0).alias("with_license"),
        )
    )
    planned_users = keyed_users(users, "object_guid", upn_key).join(
        first_waves(plan), "guid"
    )
    return skew_join(planned_users, license_counts, "name", "left").selectExpr(
        "object_guid",
        "wave",
        """CASE WHEN with_mail IS NULL THEN 'no_account'
                WHEN with_mail > 0 THEN 'ready'
                WHEN with_license > 0 THEN 'no_mail_plan'
                ELSE 'unlicensed' END AS readiness""",
    )


def license_service_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Count active and deleted cloud accounts per licence, service plan and provisioning status."""
    license_assignments = (
        read_table(spark, source, "cloud_users")
        .select("object_id", "listing", explode("licenses").alias("license"))
        .filter("license IS NOT NULL")
        .withColumn("plan", explode_outer(array_compact("license.service_status")))
        .select(
            key("license.account_sku_id").alias("account_sku_id"),
            key("plan.service_plan.service_name").alias("service_name"),
            key("plan.provisioning_status").alias("provisioning_status"),
            key("listing").alias("listing"),
            key("object_id"),
        )
        .distinct()
    )
    return license_assignments.groupBy(
        "account_sku_id", "service_name", "provisioning_status"
    ).agg(
        *(
            count_if(col("listing") == listing).alias(f"{listing}_users")
            for listing in ("active", "deleted")
        )
    )


def _filter_active_users(cloud_users: DataFrame) -> DataFrame:
    return cloud_users.filter(key("listing") == "active")
