"""Aggregate over the descendants of each node in a hierarchy that may contain cycles.

Listing every ancestor of every node is quadratic in a deep hierarchy. Instead, pointer doubling propagates each node's
totals to the ancestor 1, 2, 4, ... levels up, which takes one row per node and about log(depth) iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr

from waveplan.operators.frames import skew_join
from waveplan.operators.ordering import assign_range_ids, with_preceding_aggregates
from waveplan.sources.scratch import Stored, materialize, tidy


@tidy
def descendant_totals(nodes: DataFrame) -> DataFrame:
    """Return each non-leaf node's `children` and `descendants` counts, total descendant `weight` and `height`.

    `nodes` has a unique `node`, its `parent` (a different ID or null) and its own `weight`. In a cycle,
    each node counts exactly once as a descendant of every other node.
    """
    nodes = materialize(
        nodes.selectExpr(
            "node", "parent", "1L AS size", "bigint(weight) AS weight", "0L AS height"
        )
    )
    totals, has_cycles = _compute_subtree_totals(nodes)
    if has_cycles:
        totals = totals.filter("NOT on_circle").unionByName(
            _compute_cycle_totals(nodes, totals), allowMissingColumns=True
        )
    child_counts = nodes.groupBy(col("parent").alias("node")).agg(
        count("*").alias("children")
    )
    return (
        totals.join(child_counts, "node")
        .join(nodes.selectExpr("node", "weight AS own_weight"), "node")
        .selectExpr(
            "node",
            "children",
            "size - 1 AS descendants",
            "weight - own_weight AS weight",
            "height",
        )
    )


def _merge_totals(subtotals: DataFrame) -> DataFrame:
    return subtotals.groupBy("node").agg(
        *map(expr, ("sum(size) size", "sum(weight) weight", "max(height) height"))
    )


def _compute_subtree_totals(nodes: DataFrame) -> tuple[DataFrame, bool]:
    """Return each node's inclusive subtree totals (invalid where `on_circle` is set) and whether there are cycles.

    The set of nodes receiving totals shrinks each iteration, until it is empty or holds exactly the nodes on cycles.
    """
    state = nodes
    checkpoint = None
    stride = 1
    prev_receiver_count = None
    while True:
        messages = state.filter("parent IS NOT NULL").selectExpr(
            "parent AS node", "size", "weight", f"height + {stride} AS height"
        )
        incoming_totals = _merge_totals(messages).toDF(
            "node", "more_size", "more_weight", "more_height"
        )
        joined = skew_join(
            state,
            state.selectExpr("node AS parent", "parent AS next_parent"),
            "parent",
            "left",
        )
        next_state = joined.join(incoming_totals, "node", "left").selectExpr(
            "node",
            "next_parent AS parent",
            "size + coalesce(more_size, 0) AS size",
            "weight + coalesce(more_weight, 0) AS weight",
            "greatest(height, more_height) AS height",
            "more_size IS NOT NULL AS on_circle",
        )
        checkpoint = Stored(
            next_state,
            replaces=checkpoint,
            receivers=count_if("on_circle"),
            pointers=count("parent"),
        )
        if (
            not checkpoint.metrics["pointers"]
            or checkpoint.metrics["receivers"] == prev_receiver_count
        ):
            return checkpoint.rows, checkpoint.metrics["pointers"] > 0
        state = checkpoint.rows
        stride = stride * 2
        prev_receiver_count = checkpoint.metrics["receivers"]


def _compute_cycle_totals(nodes: DataFrame, totals: DataFrame) -> DataFrame:
    """Compute totals for nodes on cycles, covering the whole cycle and all subtrees attached to it."""
    cycle_nodes = materialize(
        nodes.join(totals.filter("on_circle"), "node", "left_semi")
    )
    subtrees = (
        totals.filter("NOT on_circle")
        .drop("parent")
        .join(nodes.select("node", "parent"), "node")
    )
    subtotals = _merge_totals(
        cycle_nodes.drop("parent").union(
            subtrees.selectExpr("parent", "size", "weight", "height + 1")
        )
    )

    # `depth` is the distance from the deepest node in this node's attached subtrees to the cycle's minimum node.
    positions = (
        _compute_cycle_positions(cycle_nodes)
        .join(subtotals, "node")
        .withColumn("depth", expr("height + distance"))
    )
    with_range_ids = assign_range_ids(positions, ["distance"], ["circle"])
    cycle_totals = with_range_ids.groupBy("circle").agg(
        *map(
            expr,
            (
                "count(*) length",
                "sum(size) size",
                "sum(weight) weight",
                "max(depth) deepest",
            ),
        )
    )
    # A path that enters the cycle between a node and the minimum node must wrap around to reach that node.
    with_running_max = with_preceding_aggregates(
        with_range_ids,
        ["distance"],
        ["circle"],
        maxima={"deepest_behind": col("depth")},
    )
    return skew_join(
        with_running_max.drop("size", "weight"), cycle_totals, "circle"
    ).selectExpr(
        "node",
        "size",
        "weight",
        "greatest(deepest, deepest_behind + length) - distance AS height",
    )


def _compute_cycle_positions(cycle_nodes: DataFrame) -> DataFrame:
    """Label each node with its cycle's minimum node as `circle`, and its `distance` in hops to that node."""
    state = cycle_nodes.selectExpr("node", "parent", "node AS circle", "0L AS distance")
    checkpoint = None
    stride = 1
    while checkpoint is None or checkpoint.metrics["improved"]:
        parent_state = state.selectExpr(
            "node AS parent",
            "parent AS next_parent",
            "circle AS lowest_ahead",
            "distance AS distance_ahead",
        )
        next_state = state.join(parent_state, "parent").selectExpr(
            "node",
            "next_parent AS parent",
            "least(circle, lowest_ahead) AS circle",
            f"IF(lowest_ahead < circle, distance_ahead + {stride}, distance) AS distance",
            "lowest_ahead < circle AS improved",
        )
        checkpoint = Stored(
            next_state, replaces=checkpoint, improved=count_if("improved")
        )
        state, stride = checkpoint.rows, stride * 2
    return state.select("node", "circle", "distance")
