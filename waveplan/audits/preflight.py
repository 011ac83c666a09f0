"""Pre-migration go/no-go report that aggregates the other audits per mailbox."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, expr, lit, when

from waveplan.audits.addresses import (
    proxy_address_conflicts,
    unaccepted_address_domains,
)
from waveplan.audits.cloud import (
    cloud_identity_match,
    cloud_twin_audit,
    wave_license_readiness,
)
from waveplan.functions.text import DELIMITER, empty_to_null, key
from waveplan.operators.frames import union_all
from waveplan.operators.grants import (
    delegation_edges,
    join_both_endpoints,
    undirected_links,
)
from waveplan.operators.mailboxes import CLOUD_ORG, ONPREM_ORG, filter_by_organization
from waveplan.operators.waves import keyed_plan
from waveplan.sources.exports import Source, read_table, read_tables
from waveplan.sources.loads import load_replace
from waveplan.sources.scratch import Stored
from waveplan.sources.warehouse import Target, open_warehouse

PREFLIGHT_TABLE = "wave_preflight"

# Maps each blocker, in output order, to a SQL predicate over the columns of `_aggregate_findings`.
_BLOCKER_CONDITIONS = {
    "address": "shares_address",
    "domain": "has_unaccepted_domain",
    "identity": "NOT has_one_cloud_account",
    "license": "lacks_license AND is_user_mailbox",
    "plan": "wave IS NULL OR wave <> last_wave",
    "twin": "has_unfit_twin",
}


def wave_preflight(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    onprem_org: str = ONPREM_ORG,
    cloud_org: str = CLOUD_ORG,
) -> DataFrame:
    """Store and return each unmigrated mailbox with its blockers and the number of blocked peers in its wave.

    A mailbox that is ready but has `blocked_peers` would lose those delegations if migrated without its peers.
    """
    blockers = concat_ws(
        DELIMITER,
        *(
            when(expr(condition), name)
            for name, condition in _BLOCKER_CONDITIONS.items()
        )
    )
    findings = _aggregate_findings(spark, source, onprem_org, cloud_org).filter(
        "is_to_move"
    )
    mailboxes = Stored(
        findings.select("guid", "wave", empty_to_null(blockers).alias("blockers"))
    )

    edges = undirected_links(
        delegation_edges(read_table(spark, source, "mailbox_permissions"))
    )
    planned = mailboxes.rows.dropna(subset="wave").selectExpr(
        "guid", "wave", "blockers IS NOT NULL AS is_blocked"
    )
    blocked_peer_counts = (
        join_both_endpoints(edges.toDF("trustee", "target"), planned)
        .filter("target_is_blocked AND trustee_wave = target_wave")
        .groupBy(col("trustee").alias("guid"))
        .count()
    )
    report = mailboxes.rows.join(blocked_peer_counts, "guid", "left").selectExpr(
        "guid",
        "wave",
        "blockers IS NULL AS ready",
        "blockers",
        "coalesce(count, 0) AS blocked_peers",
    )
    warehouse = open_warehouse(spark, target)
    version = load_replace(warehouse, PREFLIGHT_TABLE, report)
    mailboxes.discard()
    return warehouse.read(version)


def _aggregate_findings(
    spark: SparkSession, source: Source, onprem_org: str, cloud_org: str
) -> DataFrame:
    """Return audit flags and the first and last wave per `guid`, using one aggregation instead of eight joins."""
    recipients, plan = read_tables(spark, source, "recipients", "wave_members")
    user_mailboxes = filter_by_organization(recipients, onprem_org).filter(
        key("recipient_type_details") == "usermailbox"
    )
    guids_by_finding = {
        "shares_address": proxy_address_conflicts(spark, source).select("object_guid"),
        "has_unaccepted_domain": unaccepted_address_domains(
            spark, source, onprem_org
        ).select("guid"),
        "has_one_cloud_account": cloud_identity_match(spark, source)
        .filter("match_count = 1")
        .select("object_guid"),
        "lacks_license": wave_license_readiness(spark, source)
        .filter("readiness <> 'ready'")
        .select(key("object_guid")),
        "is_user_mailbox": user_mailboxes.select(key("guid")),
    }
    cloud_audit = cloud_twin_audit(spark, source, onprem_org, cloud_org)
    cloud_audit = cloud_audit.selectExpr(
        "guid", "true AS is_to_move", "status <> 'ready' AS has_unfit_twin"
    )
    flagged_dfs = (
        df.toDF("guid").withColumn(finding, lit(True))
        for finding, df in guids_by_finding.items()
    )
    flag_aggs = (
        (count_if(finding) > 0).alias(finding)
        for finding in [*guids_by_finding, *cloud_audit.columns[1:]]
    )
    combined = union_all([cloud_audit, keyed_plan(plan), *flagged_dfs])
    return combined.groupBy("guid").agg(
        F.min("wave").alias("wave"), F.max("wave").alias("last_wave"), *flag_aggs
    )
