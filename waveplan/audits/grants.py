"""Audits for grants that are excluded from reports, stale, or missing from the permission scan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from waveplan.functions.text import DELIMITER, key
from waveplan.graph.lineage import nested_group_members
from waveplan.operators.frames import skew_join
from waveplan.operators.grants import (
    EXCLUDED_NAME,
    delegation_edges,
    delegation_pairs,
    eligibility_rules,
)
from waveplan.operators.mailboxes import ONPREM_ORG, filter_by_organization
from waveplan.sources.exports import Source, read_table, read_tables
from waveplan.sources.scratch import materialize, tidy


def eligibility_funnel(
    spark: SparkSession, source: Source, excluded_name: str = EXCLUDED_NAME
) -> DataFrame:
    """Count grants by eligibility for the two top-N reports, attributing exclusions to the first failed rule."""
    failures = [
        when(
            ~rule.passes.eqNullSafe(True),
            struct(
                lit(rule.outcome).alias("outcome"),
                concat(*rule.columns).isNull().alias("has_null"),
            ),
        )
        for rule in eligibility_rules(excluded_name)
    ]
    outcome = coalesce(
        *failures,
        struct(lit("eligible").alias("outcome"), lit(False).alias("has_null"))
    )
    classified = read_table(spark, source, "mailbox_permissions").select(
        "target_object_guid", outcome.alias("verdict")
    )
    return classified.groupBy("verdict.outcome").agg(
        count("*").alias("grant_count"),
        count_if("verdict.has_null").alias("null_count"),
        count_distinct(key("target_object_guid")).alias("target_count"),
    )


def stale_grants(spark: SparkSession, source: Source) -> DataFrame:
    """Return unresolved, deleted and disabled trustees whose grants should be removed before migration."""
    permissions, directory = read_tables(
        spark, source, "mailbox_permissions", "directory_users"
    )
    grants = permissions.select(
        key(coalesce("trustee_object_guid", "trustee_identity")).alias("trustee"),
        col("trustee_object_guid").isNotNull().alias("is_resolved"),
        key("target_object_guid").alias("target"),
        key("permission_type").alias("permission_type"),
    ).filter("permission_type <> 'none'")
    is_disabled = expr("bool_or(enabled <=> false) AS is_disabled")
    statuses = directory.groupBy(key("object_guid").alias("trustee")).agg(is_disabled)
    reason = expr("""CASE WHEN NOT is_resolved THEN 'unresolved'
                WHEN is_disabled IS NULL THEN 'deleted'
                WHEN is_disabled THEN 'disabled' END""")
    stale = (
        skew_join(grants, statuses, "trustee", "left")
        .withColumn("reason", reason)
        .filter("reason IS NOT NULL")
    )
    return stale.groupBy("reason", "trustee").agg(
        count("*").alias("grant_count"),
        count_distinct("target").alias("target_count"),
        array_join(sort_array(collect_set("permission_type")), DELIMITER).alias(
            "permission_types"
        ),
    )


def send_on_behalf_reconciliation(
    spark: SparkSession, source: Source, organization: str = ONPREM_ORG
) -> DataFrame:
    """Return send-on-behalf delegations found in the mailbox settings or the permission scan, but not both."""
    mailboxes, directory, permissions = read_tables(
        spark, source, "mailboxes", "directory_users", "mailbox_permissions"
    )
    settings = filter_by_organization(mailboxes, organization).select(
        key("guid").alias("target"), "grant_send_on_behalf_to"
    )
    delegate_names = settings.select(
        "target", explode("grant_send_on_behalf_to").alias("name")
    )
    trustee_lookup = directory.select(
        key("canonical_name").alias("name"), key("object_guid").alias("trustee")
    )
    configured = skew_join(
        delegate_names.withColumn("name", key("name")).distinct(),
        trustee_lookup,
        "name",
    )

    direct = delegation_edges(
        permissions.filter(key("assignment_type") == "direct"), ["SendOnBehalf"]
    )
    scanned = skew_join(
        direct.select("target", "trustee"),
        settings.select("target").distinct(),
        "target",
        "left_semi",
    )

    combined = configured.selectExpr("target", "trustee", "true AS is_listed").union(
        scanned.selectExpr("target", "trustee", "false")
    )
    pairs = combined.groupBy("target", "trustee").agg(
        expr(
            "CASE WHEN every(is_listed) THEN 'mailbox' WHEN NOT any(is_listed) THEN 'scan' END AS found_in"
        )
    )
    return pairs.filter("found_in IS NOT NULL").toDF(
        "target_object_guid", "trustee_object_guid", "found_in"
    )


@tidy
def group_grant_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count the direct and nested member accounts of each group delegation, and how many the scan missed.

    Reports only include delegations that the scan lists per account, so a missed delegation may be split
    across waves undetected. The mailbox owner needs no delegation and is excluded from the counts.

    Members are counted once per group, regardless of how many mailboxes it can access. Per-mailbox deductions
    are computed from the pairs present in the scan, which avoids a cross product of accounts and mailboxes.
    """
    pairs = materialize(
        delegation_pairs(
            read_table(spark, source, "mailbox_permissions"), self_grants=True
        )
    )
    members = nested_group_members(spark, source).filter("is_account")
    accounts = materialize(
        members.select(
            key("group_guid").alias("group_guid"),
            key("member_guid").alias("trustee"),
            "depth",
        )
    )
    group_sizes = accounts.groupBy("group_guid").agg(
        count("*").alias("accounts"), expr("count_if(depth > 1) AS nested")
    )
    group_grants = skew_join(
        pairs.selectExpr("trustee AS group_guid", "target"), group_sizes, "group_guid"
    )

    owners = group_grants.selectExpr("group_guid", "target", "target AS trustee")
    delegates = skew_join(
        pairs.filter("trustee <> target").drop("grant_count"),
        owners.drop("trustee"),
        "target",
    )
    covered_accounts = skew_join(
        owners.unionByName(delegates), accounts, ["group_guid", "trustee"]
    )
    covered_counts = covered_accounts.groupBy("group_guid", "target").agg(
        count("*").alias("covered"),
        expr("count_if(trustee = target) AS owners"),
        expr("count_if(trustee = target AND depth > 1) AS nested_owners"),
    )
    counts = group_grants.join(covered_counts, ["group_guid", "target"], "left").fillna(
        0
    )
    return counts.filter("accounts > owners").selectExpr(
        "group_guid",
        "target AS target_object_guid",
        "accounts - owners AS account_count",
        "nested - nested_owners AS nested_count",
        "accounts - covered AS missed_count",
    )
