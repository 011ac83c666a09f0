"""Resolve grant lineage, nested group membership and mail forwarding chains."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, explode

from waveplan.functions.text import key, key_or_null
from waveplan.graph.chains import find_chain_ends
from waveplan.graph.closure import transitive_closure
from waveplan.operators.frames import skew_join
from waveplan.operators.mailboxes import ONPREM_ORG, filter_by_organization
from waveplan.operators.normalize import USER_ACCOUNT_TYPE
from waveplan.operators.waves import first_waves
from waveplan.sources.exports import Source, read_table, read_tables
from waveplan.sources.scratch import materialize


def grant_lineage(spark: SparkSession, source: Source) -> DataFrame:
    """Trace each grant to its root and classify it as `rooted`, `orphaned` (an ancestor is missing) or `cyclic`."""
    grants = materialize(
        read_table(spark, source, "mailbox_permissions")
        .groupBy(col("permission_identity").alias("node"))
        .agg(F.min("parent_permission_identity").alias("parent"))
    )
    root_grants = grants.filter("parent IS NULL").selectExpr(
        "node", "node AS end", "0L AS steps", "'rooted' AS status"
    )
    derived_grants = skew_join(
        find_chain_ends(grants), root_grants.select("end", "status"), "end", "left"
    )
    return root_grants.unionByName(derived_grants).selectExpr(
        "node AS permission_identity",
        "`end` AS root_identity",
        "int(steps) AS depth",
        "coalesce(status, IF(steps IS NULL, 'cyclic', 'orphaned')) AS status",
    )


def forwarding_chains(
    spark: SparkSession, source: Source, organization: str = ONPREM_ORG
) -> DataFrame:
    """Resolve each forwarding mailbox to its final destination, with the waves of both, and flag forwarding loops."""
    mailboxes, plan = read_tables(spark, source, "mailboxes", "wave_members")
    forwarding_settings = filter_by_organization(mailboxes, organization).select(
        key("guid").alias("guid"),
        key_or_null("object_identity").alias("node"),
        key_or_null("forwarding_address").alias("parent"),
    )
    identities = materialize(
        skew_join(
            forwarding_settings.filter("node IS NOT NULL"),
            first_waves(plan),
            "guid",
            "left",
        )
        .groupBy("node")
        .agg(F.min("parent").alias("parent"), F.min("wave").alias("wave"))
    )
    chains = identities.join(find_chain_ends(identities), "node")
    return skew_join(
        chains,
        identities.selectExpr("node AS end", "wave AS final_wave"),
        "end",
        "left",
    ).selectExpr(
        "node AS object_identity",
        "wave",
        "`end` AS final_identity",
        "int(steps) AS hops",
        "final_wave",
        "steps IS NULL AS loops",
    )


def nested_group_members(spark: SparkSession, source: Source) -> DataFrame:
    """Return the direct and indirect members of every group, with the length of the shortest membership path.

    The transitive closure covers only group-to-group edges. The much larger set of direct members is joined to it once.
    """
    directory = read_table(spark, source, "directory_users")
    memberships = directory.select(
        col("object_guid").alias("member_guid"),
        col("sam_account_type").eqNullSafe(USER_ACCOUNT_TYPE).alias("is_account"),
        explode("member_of").alias("name"),
    )
    group_lookup = directory.select(
        key("distinguished_name").alias("name"), col("object_guid").alias("group_guid")
    )
    direct = materialize(
        skew_join(
            memberships.withColumn("name", key("name")), group_lookup, "name"
        ).drop("name")
    )

    groups = direct.selectExpr("group_guid AS lower").distinct()
    group_edges = direct.selectExpr("member_guid AS lower", "group_guid AS upper").join(
        groups, "lower", "left_semi"
    )
    indirect = skew_join(
        direct.withColumnRenamed("group_guid", "lower"),
        transitive_closure(group_edges),
        "lower",
    )
    return (
        direct.selectExpr("group_guid", "member_guid", "is_account", "1 AS depth")
        .union(indirect.selectExpr("upper", "member_guid", "is_account", "depth + 1"))
        .filter("group_guid <> member_guid")
        .groupBy("group_guid", "member_guid")
        .agg(F.min("depth").alias("depth"), bool_or("is_account").alias("is_account"))
    )
