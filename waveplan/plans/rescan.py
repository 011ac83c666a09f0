"""Merge a rescan of a subset of mailboxes into the stored permissions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from waveplan.functions.text import key
from waveplan.operators.frames import without_keys
from waveplan.plans import feeds
from waveplan.plans.staging import load_feed
from waveplan.schemas import PERMISSIONS
from waveplan.sources.deliveries import read_validated_table
from waveplan.sources.exports import Source
from waveplan.sources.loads import load_initial, load_replace
from waveplan.sources.warehouse import Target, TableVersion, Warehouse, open_warehouse

GRANT_TABLE = "mailbox_permissions"


def merge_rescan(existing_grants: DataFrame, rescan: DataFrame) -> DataFrame:
    """Replace all grants of rescanned mailboxes, keeping the existing grants of other mailboxes."""
    join_key = key("target_object_guid").alias("target")
    retained_grants = without_keys(
        existing_grants.select("*", join_key),
        rescan.select(join_key).distinct(),
        "target",
    )
    return retained_grants.drop("target").unionByName(rescan)


def summarize_rescan_changes(
    existing_grants: DataFrame, rescan: DataFrame
) -> DataFrame:
    """Count each mailbox's rows before and after `merge_rescan`, and its distinct permissions granted and revoked."""
    permission_keys = [
        key(name).alias(name)
        for name in ("target_object_guid", "trustee_identity", "permission_type")
    ]
    tagged_grants = existing_grants.select(
        *permission_keys, lit(1).alias("before"), lit(0).alias("after")
    ).union(rescan.select(*permission_keys, lit(0), lit(1)))
    permission_counts = tagged_grants.groupBy(
        "target_object_guid", "trustee_identity", "permission_type"
    ).agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    mailbox_totals = permission_counts.groupBy("target_object_guid").agg(
        F.sum("before").alias("rows_before"),
        F.sum("after").alias("rescan_rows"),
        expr("count_if(before = 0) AS granted"),
        expr("count_if(after = 0) AS unseen"),
    )
    return mailbox_totals.selectExpr(
        "target_object_guid",
        "rescan_rows > 0 AS rescanned",
        "rows_before",
        "IF(rescan_rows > 0, rescan_rows, rows_before) AS rows_after",
        "granted",
        "IF(rescan_rows > 0, unseen, 0) AS revoked",
    )


def seed_grants(warehouse: Warehouse, source: Source) -> TableVersion:
    """Seed the grants table from the source's full permission scan, unless it is already loaded."""
    return load_initial(
        warehouse,
        GRANT_TABLE,
        PERMISSIONS,
        lambda: read_validated_table(warehouse.spark, source, GRANT_TABLE),
    )


def permission_rescan_merge(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Replace the grants of the mailboxes in the incoming permission files and return a change summary.

    The first merge uses the source's full scan as its baseline; later merges use the previous merge's output table.
    """
    warehouse = open_warehouse(spark, target)
    version = warehouse.find(GRANT_TABLE)
    existing_grants = (
        warehouse.read(version)
        if version and version.was_loaded
        else read_validated_table(spark, source, GRANT_TABLE)
    )
    staged_version = load_feed(warehouse, source, feeds.PERMISSIONS)
    rescan = warehouse.read(staged_version)
    load_replace(
        warehouse,
        GRANT_TABLE,
        merge_rescan(existing_grants, rescan),
        notes={"rescan": staged_version.number},
    )
    return summarize_rescan_changes(existing_grants, rescan)
