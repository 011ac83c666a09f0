"""The migration candidate list, plus detail and summary reports on cross-wave peers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from waveplan.functions.guids import pack_guid, unpack_guid
from waveplan.operators import mailboxes as mailbox
from waveplan.operators.grants import delegation_pairs
from waveplan.operators.mailboxes import CLOUD_ORG, ONPREM_ORG
from waveplan.operators.peers import (
    join_peer_summary,
    count_peers,
    build_peer_lists,
    find_cross_wave_peers,
    planned_users,
)
from waveplan.operators.waves import join_waves, keyed_plan
from waveplan.plans.parallel import run_together
from waveplan.reports.inputs import read_recipients, read_staged_stats
from waveplan.reports.layout import (
    IDENTITY_COLUMNS,
    OWNER_COLUMNS,
    mailbox_identity,
    order_by_wave,
)
from waveplan.sources.exports import Source, read_tables
from waveplan.sources.loads import load_replace
from waveplan.sources.scratch import Stored
from waveplan.sources.warehouse import Target, Warehouse, open_warehouse

CANDIDATE_TABLE = "candidate_list"

_SIZE_COLUMNS = (
    "item_count",
    "total_item_size_in_gb",
    "deleted_item_count",
    "total_deleted_item_size_in_gb",
)
_DETAIL_COLUMNS = (
    *IDENTITY_COLUMNS,
    "eol_recipient_type",
    "eol_primary_smtp",
    *_SIZE_COLUMNS,
)
_PEER_COLUMNS = ("trustee_and_wave", "trustee_count", "target_and_wave", "target_count")


def build_candidate_list(
    spark: SparkSession,
    source: Source,
    onprem_org: str = ONPREM_ORG,
    cloud_org: str = CLOUD_ORG,
    escape: bool = True,
) -> DataFrame:
    """Build the rows of `candidate_list` without sorting or storing them."""
    return _join_details_and_peers(
        _build_candidate_details(spark, source, onprem_org, cloud_org),
        _build_candidate_peer_lists(spark, source, onprem_org, escape),
    )


def read_candidate_list(warehouse: Warehouse) -> DataFrame:
    """Read the stored candidate list in wave order without recomputing it."""
    return order_by_wave(warehouse.read(CANDIDATE_TABLE))


def candidate_list(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    onprem_org: str = ONPREM_ORG,
    cloud_org: str = CLOUD_ORG,
    escape: bool = True,
) -> DataFrame:
    """Store and return every unmigrated mailbox with its owner, cloud recipient, size, wave and cross-wave peers.

    `trustee_*` describes the users who can access the mailbox, and `target_*` the mailboxes its owner can access.
    Duplicate cloud recipients, statistics and assignments each produce a row so that they stay visible. The peer
    lists are XML-escaped unless `escape` is False.
    """
    warehouse = open_warehouse(spark, target)
    # The two queries are independent, so one can execute while the other is still being planned.
    details, peer_lists = run_together(
        spark,
        [
            lambda: Stored(
                _build_candidate_details(spark, source, onprem_org, cloud_org)
            ),
            lambda: Stored(
                _build_candidate_peer_lists(spark, source, onprem_org, escape)
            ),
        ],
    )
    load_replace(
        warehouse,
        CANDIDATE_TABLE,
        _join_details_and_peers(details.rows, peer_lists.rows),
    )
    details.discard()
    peer_lists.discard()
    return read_candidate_list(warehouse)


def cross_wave_peers(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user's delegation pairs in which the peer is unassigned or in another wave."""
    permissions, users, plan = read_tables(
        spark, source, "mailbox_permissions", "master_users", "wave_members"
    )
    pairs = delegation_pairs(permissions, self_grants=True)
    return find_cross_wave_peers(
        pairs, planned_users(users, plan), "grant_count"
    ).withColumnRenamed("guid", "object_guid")


def candidate_peer_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return cross-wave trustee and target counts, without peer lists, for all users including service accounts."""
    permissions, users, plan = read_tables(
        spark, source, "mailbox_permissions", "master_users", "wave_members"
    )
    pairs = delegation_pairs(permissions, self_grants=True)
    peer_counts = count_peers(find_cross_wave_peers(pairs, planned_users(users, plan)))
    user_waves = mailbox.keyed_users(users, "object_guid").join(
        keyed_plan(plan).distinct(), "guid", "left"
    )
    return join_peer_summary(user_waves, peer_counts).select(
        "object_guid", "wave", "trustee_count", "target_count"
    )


def _select_candidates(recipients: DataFrame, onprem_org: str) -> DataFrame:
    return mailbox_identity(mailbox.onprem_mailboxes(recipients, onprem_org)).filter(
        "op_recipient_type <> ''"
    )


def _build_candidate_details(
    spark: SparkSession, source: Source, onprem_org: str, cloud_org: str
) -> DataFrame:
    """Join each candidate to its matching cloud recipient, wave, owner and size statistics."""
    users, plan = read_tables(spark, source, "master_users", "wave_members")
    recipients = read_recipients(spark, source)
    staged_stats = read_staged_stats(spark, source)
    return (
        _select_candidates(recipients, onprem_org)
        .transform(
            mailbox.join_cloud_twin, mailbox.cloud_recipients(recipients, cloud_org)
        )
        .transform(join_waves, plan)
        .transform(
            mailbox.join_mailbox_users, users, *OWNER_COLUMNS, "ms_exch_mailbox_guid"
        )
        .transform(
            mailbox.join_mailbox_stats,
            staged_stats.select("mailbox_guid", *_SIZE_COLUMNS),
        )
        .select("guid", *_DETAIL_COLUMNS, "wave")
    )


def _build_candidate_peer_lists(
    spark: SparkSession, source: Source, onprem_org: str, escape: bool
) -> DataFrame:
    """Build peer lists for candidates only. This skips service accounts, which have the most peers but no mailbox."""
    users, permissions, plan = read_tables(
        spark, source, "master_users", "mailbox_permissions", "wave_members"
    )
    candidate_guids = (
        _select_candidates(read_recipients(spark, source), onprem_org)
        .select("guid")
        .distinct()
    )
    user_waves = planned_users(users, plan, candidate_guids).withColumn(
        "guid", pack_guid(col("guid"))
    )
    peers = find_cross_wave_peers(
        delegation_pairs(permissions, self_grants=True, packed=True), user_waves
    )
    return build_peer_lists(peers, escape).withColumn("guid", unpack_guid(col("guid")))


def _join_details_and_peers(details: DataFrame, peer_lists: DataFrame) -> DataFrame:
    return join_peer_summary(details, peer_lists).select(
        *_DETAIL_COLUMNS, *_PEER_COLUMNS, "wave"
    )
