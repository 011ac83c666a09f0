"""Balanced graph partitioning by iterative refinement of the current plan.

The delegation graph is first coarsened into nested clusters. Each pass then partitions the users into groups of
bounded size, keeping clusters together, and every group moves its own clusters and users by gain (`moves`) within its
quota of each wave's capacity. The remaining capacity goes to the best moves proposed by any group. Each new plan is
evaluated globally and accepted only if it is better. Only two totals per wave are collected to the driver.

Every pass reshuffles the graph, so it is kept compact: a user's `guid` is numeric here, two users share one undirected
link, and links within a group reach their task without a join.
"""

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, PandasCogroupedOps, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    concat,
    count,
    desc,
    expr,
    from_json,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from waveplan.graph.moves import PlanBalance, RebalanceGroup
from waveplan.operators.frames import skew_join, union_all
from waveplan.operators.grants import join_both_endpoints, union_directions
from waveplan.sources.scratch import materialize


def join_endpoints(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Apply `join_both_endpoints` without broadcasting. Numbers compress so well that millions of rows look small."""
    return join_both_endpoints(links, nodes.hint("merge"))


def aggregate_links(joined_links: DataFrame, by: str) -> DataFrame:
    """Sum `pairs` per unordered pair of distinct `by` values from `join_endpoints`, with the smaller as `trustee`."""
    trustee_key = col(f"trustee_{by}")
    target_key = col(f"target_{by}")
    keys = (
        least(trustee_key, target_key).alias("trustee"),
        greatest(trustee_key, target_key).alias("target"),
    )
    return (
        joined_links.where(trustee_key != target_key)
        .groupBy(*keys)
        .agg(F.sum("pairs").alias("pairs"))
    )


def coarsen(
    users: DataFrame, links: DataFrame, levels: int, bundle_users: int
) -> DataFrame:
    """Return each user's nested `clusters`, singleton first, and the largest within `bundle_users` as `bundle`.

    At each level, every cluster merges with its most strongly connected neighbor. Users keep `home` and `size_bytes`.
    Pseudo-random choices are derived from `object_guid`, so they do not depend on the numeric IDs.
    """
    guid_lookup = users.select("guid", "object_guid")
    hierarchy = users.selectExpr(
        "guid", "home", "size_bytes", "guid AS cluster", "array(guid) AS clusters"
    )
    for level in range(levels):
        leaders = materialize(_find_closest_leaders(links, guid_lookup))
        if level + 1 < levels:
            links = materialize(
                aggregate_links(join_endpoints(links, leaders), "leader")
            )
        hierarchy = skew_join(
            hierarchy,
            leaders.toDF("cluster", "leader").hint("merge"),
            "cluster",
            "left",
        )
        hierarchy = hierarchy.withColumn("cluster", coalesce("leader", "cluster")).drop(
            "leader"
        )
        hierarchy = hierarchy.withColumn(
            "clusters", concat("clusters", array("cluster"))
        )

    hierarchy = materialize(hierarchy.drop("cluster"))
    memberships = hierarchy.select(
        "guid", posexplode("clusters").alias("level", "leader")
    )
    small_clusters = (
        memberships.groupBy("level", "leader")
        .count()
        .where(col("count") <= max(bundle_users, 1))
    )
    bundles = small_clusters.join(
        guid_lookup.toDF("leader", "name").hint("merge"), "leader"
    )
    bundles = bundles.select(
        "level", "leader", xxhash64("level", "name").alias("bundle")
    )
    eligible = skew_join(memberships, bundles.hint("merge"), ["level", "leader"])
    return hierarchy.join(
        eligible.groupBy("guid")
        .agg(max_by("bundle", "level").alias("bundle"))
        .hint("merge"),
        "guid",
    )


def rebalance(
    users: DataFrame,
    links: DataFrame,
    waves: int,
    tolerance: float,
    passes: int,
    group_users: int,
) -> DataFrame:
    """Assign each user from `coarsen` an improved zero-based `wave`, starting from their `home`.

    A plan that starts within the tolerance stays within it, and its number of split `pairs` never increases.
    """
    plan = materialize(users.withColumn("wave", col("home")))
    links = materialize(join_endpoints(links, plan.select("guid", "bundle")))
    balance, cost = _evaluate_plan(plan, links, waves, tolerance)
    groups = -(-int(balance.totals[:, 0].sum()) // group_users)
    steps = (
        (_move_with_group_quotas, _move_with_shared_capacity)
        if groups > 1
        else (_move_with_group_quotas,)
    )
    for seed in range(passes):
        previous_cost = cost
        for step in steps:
            proposal = materialize(step(plan, links, balance, groups, seed))
            new_balance, new_cost = _evaluate_plan(proposal, links, waves, tolerance)
            if new_cost < cost:
                plan = proposal
                balance = new_balance
                cost = new_cost
        if cost == previous_cost:
            break
    return plan


def _find_closest_leaders(links: DataFrame, guid_lookup: DataFrame) -> DataFrame:
    """Find the `leader` of each `guid` by following closest-neighbor pointers for four hops.

    A link's weight is normalized by the weighted degrees of its endpoints, so other neighbors are preferred to hubs.
    Pointer chains end in a two-node cycle, in which the smaller node is the leader.
    """
    degrees = (
        union_directions(links, "pairs")
        .groupBy("guid")
        .agg(F.sum("pairs").cast("double").alias("total"))
    )
    nodes = materialize(
        degrees.join(
            guid_lookup.selectExpr("guid", "xxhash64(object_guid) AS draw").hint(
                "merge"
            ),
            "guid",
        )
    )
    scored = union_directions(
        join_endpoints(links, nodes),
        "pairs / sqrt(trustee_total * target_total) AS closeness",
        "trustee_draw ^ target_draw AS draw",
    )
    one_hop = materialize(
        scored.groupBy("guid").agg(
            expr("max(struct(closeness, draw, peer)).peer AS first")
        )
    )
    two_hops = skew_join(
        one_hop, one_hop.toDF("first", "second").hint("merge"), "first"
    ).select("guid", "first", "second")
    four_hops = skew_join(
        two_hops, two_hops.toDF("second", "third", "fourth").hint("merge"), "second"
    )
    return four_hops.select("guid", least("third", "fourth").alias("leader"))


def _evaluate_plan(
    plan: DataFrame, links: DataFrame, waves: int, tolerance: float
) -> tuple[PlanBalance, tuple]:
    totals = np.zeros((waves, 2))
    for wave, *amounts in (
        plan.groupBy("wave")
        .agg(count("*"), expr("sum(size_bytes::decimal(28,0))"))
        .collect()
    ):
        totals[wave] = amounts
    joined_links = join_endpoints(links, plan.select("guid", "wave"))
    num_pairs, num_splits = joined_links.selectExpr(
        "sum(pairs)", "sum(IF(trustee_wave <> target_wave, pairs, 0))"
    ).first()
    balance = PlanBalance(totals, num_pairs or 0, tolerance)
    return balance, balance.badness(balance.deviations(), num_splits or 0)


def _move_with_group_quotas(
    plan: DataFrame, links: DataFrame, balance: PlanBalance, groups: int, seed: int
) -> DataFrame:
    """Return the plan after each group applies the moves that fit its capacity quota."""

    def rebalance_group(users: pa.Table, group_links: pa.Table) -> pa.Table:
        return RebalanceGroup(
            users.drop_columns("lot"), group_links, balance, groups
        ).improved()

    return _cogroup_users_and_links(plan, links, groups, seed).applyInArrow(
        rebalance_group, plan.schema
    )


def _move_with_shared_capacity(
    plan: DataFrame, links: DataFrame, balance: PlanBalance, groups: int, seed: int
) -> DataFrame:
    """Let each group propose moves against the full remaining capacity, then apply those that fit globally."""

    def propose_moves(users: pa.Table, group_links: pa.Table) -> pa.Table:
        return RebalanceGroup(users, group_links, balance, groups=1).proposals()

    columns = (
        "guid",
        "size_bytes",
        "wave",
        "wave AS new_wave",
        "guid AS move",
        "double(NULL) AS gain",
    )
    proposals = materialize(
        _cogroup_users_and_links(plan, links, groups, seed).applyInArrow(
            propose_moves, plan.selectExpr(*columns).schema
        )
    )
    accepted = proposals.join(
        _accept_moves_within_capacity(proposals, balance).hint("merge"),
        "move",
        "left_semi",
    ).select("guid", "new_wave")
    with_moves = plan.join(accepted.hint("merge"), "guid", "left")
    return with_moves.withColumn("wave", coalesce("new_wave", "wave")).select(
        plan.columns
    )


def _accept_moves_within_capacity(
    proposals: DataFrame, balance: PlanBalance
) -> DataFrame:
    """Return each `move` that fits the capacity of all its waves, using running sums in descending order of gain.

    Capacity freed by accepted moves, or reserved by rejected ones, is reallocated until no pending move fits.
    """
    deltas = proposals.selectExpr(
        "move", "gain", "size_bytes", "stack(2, wave, -1, new_wave, 1) AS (wave, sign)"
    )
    pending = deltas.groupBy("move", "gain", "wave").agg(
        F.sum("sign").alias("heads"),
        expr("sum(sign * size_bytes::decimal(28,0)) AS bytes"),
    )
    demands = [
        greatest(sign * col(load), lit(0))
        for sign in (1, -1)
        for load in ("heads", "bytes")
    ]
    running_window = (
        Window.partitionBy("wave")
        .orderBy(desc("gain"), "move")
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def fits_capacity(amounts: list[Column]) -> Column:
        within_capacity = array(
            *(amount <= col("room")[i] for i, amount in enumerate(amounts))
        )
        return F.min(array_min(within_capacity)).over(Window.partitionBy("move"))

    accepted = []
    while True:
        capacity = from_json(lit(str(balance.room().tolist())), "array<array<double>>")[
            col("wave")
        ]
        checked = pending.withColumn("room", capacity).withColumn(
            "fits", fits_capacity(demands)
        )
        with_sums = checked.withColumn(
            "sums",
            array(*(F.sum(when(col("fits"), c)).over(running_window) for c in demands)),
        )
        fits_cumulatively = col("fits") & fits_capacity(
            [col("sums")[i] for i in range(len(demands))]
        )
        evaluated = materialize(
            with_sums.withColumn("fits", fits_cumulatively).drop("room", "sums")
        )
        accepted.append(evaluated.where("fits"))
        changes = (
            accepted[-1].groupBy("wave").agg(F.sum("heads"), F.sum("bytes")).collect()
        )
        if not changes:
            return union_all(accepted).select("move")
        totals = balance.totals.copy()
        for wave, *amounts in changes:
            totals[wave] += np.array(amounts, float)
        pending = evaluated.where("NOT fits")
        balance = replace(balance, totals=totals)


def _cogroup_users_and_links(
    plan: DataFrame, links: DataFrame, groups: int, seed: int
) -> PandasCogroupedOps:
    """Cogroup users and links by group. Cross-group links are summed per wave, bounding their count even for hubs."""

    def assign_group(bundle_column: str) -> Column:
        return pmod(xxhash64(lit(seed), bundle_column), lit(groups))

    assigned = links.withColumns(
        {
            "trustee_lot": assign_group("trustee_bundle"),
            "target_lot": assign_group("target_bundle"),
        }
    )
    internal = assigned.where("trustee_lot = target_lot")
    internal = internal.selectExpr(
        "trustee_lot AS lot", "trustee AS guid", "target AS peer", "pairs"
    )
    cross_group = union_directions(
        join_endpoints(
            assigned.where("trustee_lot <> target_lot"), plan.select("guid", "wave")
        ),
        "*",
    ).selectExpr(
        "IF(role = 'Target', target_lot, trustee_lot) AS lot",
        "guid",
        "IF(role = 'Target', trustee_wave, target_wave) AS peer_wave",
        "pairs",
    )
    external = cross_group.groupBy("lot", "guid", "peer_wave").agg(
        F.sum("pairs").alias("pairs")
    )
    return (
        plan.withColumn("lot", assign_group("bundle"))
        .groupBy("lot")
        .cogroup(union_all([internal, external]).groupBy("lot"))
    )
