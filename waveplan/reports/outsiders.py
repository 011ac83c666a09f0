"""Reports on outsiders: mailbox users outside a wave who share a delegation with one of its members."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lit

from waveplan.operators.frames import count_by_normalized_text, skew_join
from waveplan.operators.grants import (
    delegation_edges,
    delegation_pairs,
    join_endpoint,
    union_directions,
)
from waveplan.operators.mailboxes import (
    ONPREM_ORG,
    join_mailbox_users,
    keyed_users,
    onprem_guids,
    onprem_mailboxes,
)
from waveplan.operators.peers import count_connections
from waveplan.operators.waves import (
    DEFAULT_WAVE,
    WaveNumber,
    count_assignments,
    wave_members,
    wave_sets,
)
from waveplan.reports.inputs import read_recipients
from waveplan.reports.layout import (
    IDENTITY_COLUMNS,
    OWNER_COLUMNS,
    mailbox_identity,
    order_by_count,
)
from waveplan.sources.exports import Source, read_tables

_INPUT_TABLES = ("mailbox_permissions", "wave_members", "master_users")


def wave_outsiders(
    spark: SparkSession,
    source: Source,
    wave: WaveNumber = DEFAULT_WAVE,
    organization: str = ONPREM_ORG,
) -> DataFrame:
    """Return a wave's outsiders, most connected first. The `connection_type` and `wave` columns describe the outsider.

    An outsider's duplicate recipient and plan rows multiply `connection_count`. Duplicates are pre-aggregated
    and their counts multiplied to avoid join fan-out.
    """
    permissions, plan, users = read_tables(spark, source, *_INPUT_TABLES)
    recipients = read_recipients(spark, source)
    connections = count_connections(
        delegation_edges(permissions), wave_members(plan, wave)
    )
    identities = mailbox_identity(onprem_mailboxes(recipients, organization))
    mailboxes = count_by_normalized_text(
        identities, identities.columns, lit(1), "recipient_rows"
    )
    outsiders = skew_join(
        mailboxes, connections.join(count_assignments(plan), "guid", "left"), "guid"
    )
    report = join_mailbox_users(outsiders, users, *OWNER_COLUMNS).selectExpr(
        *IDENTITY_COLUMNS,
        "role AS connection_type",
        "grants * recipient_rows * coalesce(row_count, 1) AS connection_count",
        "wave",
    )
    return order_by_count(report, "connection_count", "object_guid", "connection_type")


def wave_outsiders_all_waves(
    spark: SparkSession, source: Source, organization: str = ONPREM_ORG
) -> DataFrame:
    """Return every wave's outsiders in one pass, with counts of the grants and distinct members linking them to it."""
    permissions, plan, users = read_tables(spark, source, *_INPUT_TABLES)
    recipients = read_recipients(spark, source)
    waves = wave_sets(plan)
    connections = (
        join_endpoint(
            union_directions(delegation_pairs(permissions), "grant_count"),
            waves,
            "peer",
        )
        .withColumn("wave", explode("peer_waves"))
        .groupBy("guid", "role", "wave")
        .agg(
            F.sum("grant_count").alias("connection_count"),
            count("*").alias("member_count"),
        )
    )
    mailbox_owners = onprem_guids(recipients, organization).join(
        keyed_users(users), "guid", "left_semi"
    )
    return (
        connections.join(mailbox_owners.join(waves, "guid", "left"), "guid")
        .filter("waves IS NULL OR NOT array_contains(waves, wave)")
        .selectExpr(
            "wave",
            "guid AS object_guid",
            "role AS connection_type",
            "connection_count",
            "member_count",
            "array_min(waves) AS outsider_wave",
        )
    )
