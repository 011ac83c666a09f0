"""Generate migration wave plans from the delegation graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_set,
    desc,
    get,
    least,
    lit,
    sort_array,
    when,
    zeroifnull,
)

from waveplan import schemas
from waveplan.functions.text import key
from waveplan.graph.components import connected_components
from waveplan.graph.rebalancing import (
    coarsen,
    join_endpoints,
    aggregate_links,
    rebalance,
)
from waveplan.operators.frames import skew_join
from waveplan.operators.grants import delegation_pairs, mailbox_links, union_directions
from waveplan.operators.mailboxes import keyed_users, aggregate_mailbox_usage
from waveplan.operators.ordering import with_row_number
from waveplan.operators.waves import first_waves, wave_literal
from waveplan.sources.exports import Source, read_table, read_tables
from waveplan.sources.loads import load_replace
from waveplan.sources.scratch import Stored, materialize, tidy
from waveplan.sources.warehouse import Target, open_warehouse

PROPOSAL_TABLE = "proposed_wave_members"


@tidy
def plan_waves_by_cluster(
    spark: SparkSession, source: Source, target: Target = None, waves: int = 9
) -> DataFrame:
    """Build a new plan that keeps each cluster in a single wave, and write it with the `wave_members` schema.

    A cluster larger than the mean wave size gets a dedicated wave. The rest are assigned by descending size, in snake
    order across the remaining waves, whose sizes then differ by at most the size of the largest such cluster.
    """
    if not 1 <= waves <= 9:
        raise ValueError("a plan has room for 1 to 9 whole-numbered waves")
    members = connected_components(
        mailbox_links(read_table(spark, source, "mailbox_permissions"))
    )
    clusters = Stored(
        members.filter("guid = cluster_id").drop("guid"),
        total=zeroifnull(F.sum("cluster_size")),
    )
    dedicated_wave_count = clusters.rows.filter(
        col("cluster_size") * waves > clusters.metrics["total"]
    ).count()

    shared_wave_count = waves - dedicated_wave_count
    snake_index = (col("rank") - dedicated_wave_count - 1) % (2 * shared_wave_count)
    shared_wave = (
        dedicated_wave_count
        + 1
        + least(snake_index, 2 * shared_wave_count - 1 - snake_index)
    )
    wave = (
        when(col("rank") <= dedicated_wave_count, col("rank"))
        .otherwise(shared_wave)
        .cast(schemas.WAVE)
    )
    ranked_clusters = with_row_number(
        clusters.rows, "rank", [desc("cluster_size"), "cluster_id"]
    )
    plan = skew_join(
        members, ranked_clusters.select("cluster_id", wave.alias("wave")), "cluster_id"
    )
    return _write_proposal(
        spark,
        target,
        plan.selectExpr("guid AS object_guid", "cluster_id", "cluster_size", "wave"),
    )


@tidy
def plan_waves_min_crossing(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    tolerance: float = 0.1,
    levels: int = 4,
    passes: int = 4,
    group_users: int = 2000,
) -> DataFrame:
    """Rebalance user counts and data volumes across waves while minimizing split delegations.

    Starting from the current plan, single users and clusters at `levels` coarsening levels are moved by gain, in up to
    `passes` passes with about `group_users` users per task. Wave loads end within `tolerance` of the mean wherever
    mailbox sizes allow. A plan that is already balanced stays balanced and never ends with more split delegations.

    Returns each planned user's `current_wave`, new `wave` and `size_bytes`, and their number of split delegations
    before and after rebalancing. The plan is also written with the `wave_members` schema.
    """
    permissions, plan, users, stats = read_tables(
        spark,
        source,
        "mailbox_permissions",
        "wave_members",
        "master_users",
        "mailbox_stats",
    )
    planned_users = Stored(
        _assign_surrogate_keys(_add_mailbox_sizes(plan, users, stats)),
        waves=sort_array(collect_set("current_wave")),
    )
    pairs = join_endpoints(
        delegation_pairs(permissions),
        planned_users.rows.selectExpr("object_guid AS guid", "guid AS number"),
    )
    links = materialize(aggregate_links(pairs.withColumn("pairs", lit(1)), "number"))
    assignments = planned_users.rows.withColumn("wave", col("current_wave"))
    if (wave_count := len(planned_users.metrics["waves"])) > 1:
        waves = array(*map(wave_literal, planned_users.metrics["waves"]))
        with_wave_index = planned_users.rows.withColumn(
            "home", array_position(waves, col("current_wave")).cast("int") - 1
        )
        members = coarsen(
            with_wave_index.filter("object_guid IS NOT NULL"),
            links,
            levels,
            bundle_users=group_users // 4,
        )
        assignments = rebalance(
            members, links, wave_count, tolerance, passes, group_users
        )
        new_waves = assignments.select("guid", get(waves, "wave").alias("wave"))
        assignments = materialize(
            planned_users.rows.join(new_waves.hint("merge"), "guid")
        )

    links_with_waves = join_endpoints(
        links, assignments.select("guid", "current_wave", "wave")
    )
    splits = union_directions(
        links_with_waves,
        "IF(trustee_current_wave <> target_current_wave, pairs, 0) AS split_before",
        "IF(trustee_wave <> target_wave, pairs, 0) AS split_after",
    )
    split_counts = splits.groupBy("guid").agg(
        *(F.sum(name).alias(name) for name in ("split_before", "split_after"))
    )
    proposal = assignments.join(split_counts.hint("merge"), "guid", "left").fillna(
        0, ["split_before", "split_after"]
    )
    columns = (
        "object_guid",
        "current_wave",
        "wave",
        "size_bytes",
        "split_before",
        "split_after",
    )
    return _write_proposal(spark, target, proposal.selectExpr(*columns))


def _add_mailbox_sizes(
    plan: DataFrame, users: DataFrame, stats: DataFrame
) -> DataFrame:
    owners = keyed_users(users, key("ms_exch_mailbox_guid").alias("mailbox_guid"))
    mailboxes = skew_join(owners, aggregate_mailbox_usage(stats), "mailbox_guid")
    sizes = mailboxes.groupBy("guid").agg(F.max("size_bytes").alias("size"))
    plan_with_sizes = first_waves(plan).join(sizes, "guid", "left")
    return plan_with_sizes.selectExpr(
        "guid", "wave AS current_wave", "coalesce(size, 0) AS size_bytes"
    )


def _assign_surrogate_keys(users: DataFrame) -> DataFrame:
    """Keep each GUID as `object_guid` and use its row number as a much smaller key with the same sort order."""
    return with_row_number(
        users.withColumnRenamed("guid", "object_guid"), "guid", ["object_guid"]
    )


def _write_proposal(spark: SparkSession, target: Target, plan: DataFrame) -> DataFrame:
    plan = materialize(plan)
    warehouse = open_warehouse(spark, target)
    warehouse.create(PROPOSAL_TABLE, schemas.WAVE_MEMBERS)
    load_replace(warehouse, PROPOSAL_TABLE, plan.select(*schemas.WAVE_MEMBERS.names))
    return plan
