"""Reports on cross-wave delegations and the plan changes that would reduce them."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, when

from waveplan.functions.text import key
from waveplan.operators.grants import (
    delegation_edges,
    delegation_pairs,
    mailbox_links,
    join_both_endpoints,
    join_endpoint,
)
from waveplan.operators.waves import (
    get_valid_edits,
    count_assignments,
    first_waves,
    replay_edits,
)
from waveplan.sources.exports import Source, read_tables


def wave_crossing_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Count grants, pairs and distinct users by trustee wave and target wave. A null wave means unassigned."""
    permissions, plan = read_tables(
        spark, source, "mailbox_permissions", "wave_members"
    )
    pairs = join_both_endpoints(
        delegation_pairs(permissions), first_waves(plan), "left"
    )
    return pairs.groupBy("trustee_wave", "target_wave").agg(
        F.sum("grant_count").alias("grant_count"),
        count("*").alias("pair_count"),
        count_distinct("trustee").alias("trustee_count"),
        count_distinct("target").alias("target_count"),
    )


def wave_outage_timeline(spark: SparkSession, source: Source) -> DataFrame:
    """Count the delegation pairs that each wave breaks and restores, and the running total still broken after it.

    A pair breaks when its first endpoint migrates and is restored when the second does. A pair with an unassigned
    endpoint is never restored. Use `broken_after` to plan help desk staffing.
    """
    permissions, plan = read_tables(
        spark, source, "mailbox_permissions", "wave_members"
    )
    waves = first_waves(plan)
    split_pairs = join_both_endpoints(
        delegation_pairs(permissions), waves, "left"
    ).filter("NOT trustee_wave <=> target_wave")
    events = split_pairs.selectExpr("""stack(2, least(trustee_wave, target_wave), 1, 0,
                    IF(trustee_wave <> target_wave, greatest(trustee_wave, target_wave), NULL), 0, 1
           ) AS (wave, broken, mended)""")
    totals = (
        events.filter("wave IS NOT NULL")
        .union(waves.selectExpr("wave", "0", "0"))
        .groupBy("wave")
        .agg(F.sum("broken").alias("broken"), F.sum("mended").alias("mended"))
    )
    # An unpartitioned window is safe here: one row per wave means at most 1999 rows.
    return totals.withColumn(
        "broken_after",
        F.sum(col("broken") - col("mended")).over(Window.orderBy("wave")),
    )


def wave_move_suggestions(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest a move for each mailbox with more linked mailboxes in another wave, assuming no other reassignments."""
    permissions, plan = read_tables(
        spark, source, "mailbox_permissions", "wave_members"
    )
    waves = first_waves(plan)
    peer_counts = (
        join_endpoint(mailbox_links(permissions), waves, "peer", "left")
        .groupBy("guid", "peer_wave")
        .agg(count("*").alias("peers"))
        .join(waves, "guid", "left")
    )
    mailboxes = peer_counts.groupBy("guid", "wave").agg(
        expr(
            "min(struct(-peers AS fewest, peer_wave, peers)) FILTER (WHERE peer_wave IS NOT NULL) AS best"
        ),
        expr("sum(IF(peer_wave = wave, peers, 0)) AS peers_in_current"),
        F.sum("peers").alias("peer_count"),
    )
    return mailboxes.filter("best.peers > peers_in_current").selectExpr(
        "guid AS object_guid",
        "wave AS current_wave",
        "best.peer_wave AS suggested_wave",
        "peers_in_current",
        "best.peers AS peers_in_suggested",
        "peer_count",
    )


def wave_edit_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Count the delegation pairs that the pending edits would split or reunite, grouped by target wave."""
    permissions, plan, edits = read_tables(
        spark, source, "mailbox_permissions", "wave_members", "wave_edits"
    )
    edited_plan = replay_edits(count_assignments(plan), get_valid_edits(edits))
    waves_after = edited_plan.groupBy("guid").agg(F.min("wave").alias("after"))
    # Edits never remove users from the plan, so a left join from the edited plan retains every user.
    waves = waves_after.join(
        first_waves(plan).withColumnRenamed("wave", "before"), "guid", "left"
    )

    def classify_pair(phase: str) -> Column:
        same_wave = col(f"trustee_{phase}") == col(f"target_{phase}")
        return (
            when(same_wave, "together")
            .when(~same_wave, "split")
            .otherwise("unassigned")
            .alias(f"state_{phase}")
        )

    pairs = join_both_endpoints(delegation_pairs(permissions), waves, "left")
    return pairs.groupBy(
        col("target_after").alias("target_wave"),
        classify_pair("before"),
        classify_pair("after"),
    ).agg(
        count("*").alias("pair_count"), count_distinct("target").alias("target_count")
    )


def group_grant_wave_spread(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the users and waves spanned by each group that grants access. Top-N reports exclude these grants."""
    permissions, plan = read_tables(
        spark, source, "mailbox_permissions", "wave_members"
    )
    group_grants = delegation_edges(permissions).filter(
        "trustee_group_object_guid IS NOT NULL"
    )
    pairs = group_grants.select(
        key("trustee_group_object_guid").alias("group_guid"), "trustee", "target"
    ).distinct()
    endpoints = join_both_endpoints(pairs, first_waves(plan), "left").selectExpr(
        "group_guid",
        """stack(2, true, trustee, trustee_wave, trustee_wave <> target_wave, false, target, target_wave, false)
           AS (is_member, guid, wave, is_split)""",
    )
    group_users = endpoints.groupBy("group_guid", "is_member", "guid", "wave").agg(
        count_if("is_split").alias("split_pairs")
    )
    return group_users.groupBy("group_guid").agg(
        expr("count_if(is_member) AS member_count"),
        expr("count_if(NOT is_member) AS target_count"),
        count_distinct("wave").alias("wave_count"),
        F.min("wave").alias("first_wave"),
        F.max("wave").alias("last_wave"),
        F.sum("split_pairs").alias("split_pairs"),
    )
