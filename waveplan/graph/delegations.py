"""Multi-hop analysis of the delegation graph: connected components, communities, reachability and PageRank."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from waveplan.graph.components import connected_components
from waveplan.graph.propagation import page_rank, propagate_labels
from waveplan.graph.similarity import similar_sets
from waveplan.graph.traversal import spread
from waveplan.operators.frames import skew_join, with_group_size
from waveplan.operators.grants import delegation_pairs, mailbox_links, join_endpoint
from waveplan.operators.waves import DEFAULT_WAVE, WaveNumber, first_waves, wave_members
from waveplan.sources.exports import Source, read_table, read_tables
from waveplan.sources.scratch import materialize, tidy


def delegation_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Find the clusters of mailboxes that must migrate together to preserve all delegations."""
    links = mailbox_links(read_table(spark, source, "mailbox_permissions"))
    return connected_components(links).withColumnRenamed("guid", "object_guid")


@tidy
def delegation_communities(
    spark: SparkSession, source: Source, iterations: int = 10
) -> DataFrame:
    """Detect communities within clusters by label propagation and count each mailbox's links to other communities."""
    links = materialize(mailbox_links(read_table(spark, source, "mailbox_permissions")))
    labels = materialize(propagate_labels(links, iterations))
    link_counts = (
        join_endpoint(links, labels, "peer")
        .groupBy("guid", "peer_label")
        .agg(count("*").alias("links"))
    )
    return (
        link_counts.join(with_group_size(labels, "label", "community_size"), "guid")
        .groupBy(
            col("guid").alias("object_guid"),
            col("label").alias("community_id"),
            "community_size",
        )
        .agg(expr("sum(IF(peer_label = label, 0, links)) AS outside_links"))
    )


def delegation_rank(
    spark: SparkSession, source: Source, iterations: int = 20
) -> DataFrame:
    """Rank mailboxes by how much others depend on them, using PageRank over trustee-to-target delegations."""
    pairs = delegation_pairs(read_table(spark, source, "mailbox_permissions"))
    ranks = page_rank(
        pairs.selectExpr("trustee AS sender", "target AS receiver"), iterations
    )
    return ranks.withColumnRenamed("guid", "object_guid")


def wave_closure(
    spark: SparkSession, source: Source, wave: WaveNumber = DEFAULT_WAVE
) -> DataFrame:
    """Return every mailbox reachable from a wave's members, with its hop count and predecessor."""
    permissions, plan = read_tables(
        spark, source, "mailbox_permissions", "wave_members"
    )

    def select_min_peer(messages: DataFrame) -> DataFrame:
        return messages.groupBy("guid").agg(F.min("peer").alias("via_guid"))

    reachable = spread(
        mailbox_links(permissions), wave_members(plan, wave), select_min_peer
    )
    return reachable.join(first_waves(plan), "guid", "left").selectExpr(
        "guid AS object_guid", "hops", "via_guid", "wave"
    )


def spread_waves_to_unassigned(spark: SparkSession, source: Source) -> DataFrame:
    """Propose a wave for each unassigned mailbox by majority vote of its nearest assigned peers, one hop at a time."""
    permissions, plan = read_tables(
        spark, source, "mailbox_permissions", "wave_members"
    )
    assigned = first_waves(plan)
    # Most mailboxes already have a wave, so the anti join prunes most links before the traversal.
    links = materialize(
        skew_join(mailbox_links(permissions), assigned, "guid", "left_anti")
    )

    def select_majority_wave(messages: DataFrame) -> DataFrame:
        vote_counts = messages.groupBy("guid", col("peer_wave").alias("wave")).agg(
            count("*").alias("votes")
        )
        top_waves = vote_counts.groupBy("guid").agg(
            expr("min(struct(-votes, wave, votes)) AS best")
        )
        return top_waves.select("guid", "best.wave", "best.votes")

    unassigned = links.select("guid").distinct()
    return unassigned.join(
        spread(links, assigned, select_majority_wave), "guid", "left"
    ).selectExpr(
        "guid AS object_guid", "wave AS proposed_wave", "hops AS round_no", "votes"
    )


def approx_similar_mailboxes(
    spark: SparkSession, source: Source, threshold: float = 0.8, min_trustees: int = 10
) -> DataFrame:
    """Find pairs of widely shared mailboxes that have similar trustee sets and therefore belong in the same wave."""
    pairs = delegation_pairs(
        read_table(spark, source, "mailbox_permissions"), self_grants=True
    )
    similar_pairs = similar_sets(
        pairs.selectExpr("target AS owner", "trustee AS member"),
        threshold,
        min_trustees,
    )
    return similar_pairs.toDF("guid_a", "guid_b", "shared_trustees", "similarity")
