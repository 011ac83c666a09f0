"""Migration progress reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    count_if,
    grouping,
    lit,
    try_divide,
    when,
)

from waveplan.functions.text import key, key_or_null
from waveplan.graph.hierarchy import descendant_totals
from waveplan.operators.frames import skew_join
from waveplan.operators.mailboxes import ONPREM_ORG, filter_by_organization, is_migrated
from waveplan.sources.exports import Source, read_table


def migration_progress(
    spark: SparkSession, source: Source, organization: str = ONPREM_ORG
) -> DataFrame:
    """Return the share of migrated mailboxes per department, per company and in total."""
    recipients = filter_by_organization(
        read_table(spark, source, "recipients"), organization
    )
    department_mailboxes = (
        recipients.filter(key("recipient_type_details").contains("mailbox"))
        .groupBy(
            *(
                key_or_null(name).alias(name)
                for name in ("guid", "company", "department")
            )
        )
        .agg(bool_or(is_migrated()).alias("moved"))
    )
    # A mailbox may be listed under two departments. It counts as migrated in both if either row is migrated.
    migrated = (
        department_mailboxes.filter("moved")
        .select("guid", col("guid").alias("moved_guid"))
        .distinct()
    )
    mailboxes = skew_join(department_mailboxes, migrated, "guid", "left")
    counts = [
        count_distinct("guid").alias("mailbox_count"),
        count_distinct("moved_guid").alias("moved_count"),
    ]

    level = (
        when(grouping("department") == 0, "department")
        .otherwise("company")
        .alias("level")
    )
    grouped = mailboxes.groupingSets(
        [["company", "department"], ["company"]], "company", "department"
    )
    # Aggregate the grand total separately because a rollup returns no rows for empty input.
    total = mailboxes.agg(lit("total").alias("level"), *counts)
    return (
        grouped.agg(level, *counts)
        .unionByName(total, allowMissingColumns=True)
        .select("level", "company", "department", "mailbox_count", "moved_count")
        .withColumn("moved_share", try_divide("moved_count", "mailbox_count"))
    )


def manager_rollup(
    spark: SparkSession, source: Source, organization: str = ONPREM_ORG
) -> DataFrame:
    """Count each manager's direct and indirect reports, and how many of them have been migrated."""
    hierarchy = (
        filter_by_organization(read_table(spark, source, "recipients"), organization)
        .groupBy(key_or_null("object_identity").alias("node"))
        .agg(
            F.min(key_or_null("manager")).alias("manager"),
            count_if(is_migrated()).alias("moved_rows"),
        )
        .filter("node IS NOT NULL")
        .selectExpr(
            "node", "nullif(manager, node) AS parent", "least(moved_rows, 1) AS weight"
        )
    )
    return descendant_totals(hierarchy).selectExpr(
        "node AS object_identity",
        "children AS direct_reports",
        "descendants AS all_reports",
        "weight AS moved_reports",
        "int(height) AS levels",
    )
