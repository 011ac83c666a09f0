"""Iterative message-passing graph algorithms: PageRank and label propagation."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, monotonically_increasing_id

from waveplan.graph.adjacency import Adjacency
from waveplan.operators.frames import skew_join
from waveplan.operators.grants import join_endpoint
from waveplan.sources.scratch import Stored, materialize, tidy

# Checkpoint interval, which bounds the number of iterations recomputed after an executor is lost.
_ITERATIONS_PER_STEP = 5

# Node ID of the virtual pool node used by PageRank.
_POOL = -1


def iterate(
    edges: DataFrame,
    state: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    iterations: int,
) -> DataFrame:
    """Repeatedly join each `node`'s state to its outgoing edges on `sender`, and `aggregate` into the next state.

    The edges are partitioned once, so an iteration shuffles only the partial aggregates.
    """
    checkpoint = None
    with Adjacency(edges, near="sender", far="receiver") as adjacency:
        for remaining in reversed(range(iterations)):
            state = aggregate(adjacency.join(state.withColumnRenamed("node", "sender")))
            if remaining % _ITERATIONS_PER_STEP == 0:
                checkpoint = Stored(state, replaces=checkpoint)
                state = checkpoint.rows
    return state


@tidy
def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute `in_degree`, `out_degree` and PageRank `score` for each `guid` in distinct `sender`-`receiver` edges.

    Teleport mass and the scores of dangling nodes are distributed uniformly. A virtual pool node holds the
    per-node share, sends it to all nodes and accumulates flows into dangling nodes within the same iteration.
    Each iteration is therefore a single weighted sum, with no global aggregation in between.
    """
    edges = materialize(edges)
    endpoints = edges.selectExpr("stack(2, sender, 1, receiver, 0) AS (guid, sends)")
    degrees = endpoints.groupBy("guid").agg(
        expr("sum(1 - sends) AS in_degree"), F.sum("sends").alias("out_degree")
    )
    stored = Stored(
        _assign_node_ids(degrees),
        count=count("*"),
        dead_ends=expr("count_if(out_degree = 0)"),
    )
    nodes = stored.rows
    num_nodes = max(stored.metrics["count"], 1)

    transitions = (
        join_endpoint(join_endpoint(edges, nodes, "sender"), nodes, "receiver")
        .selectExpr(
            "sender_node",
            "receiver_node",
            f"{damping}D / sender_out_degree",
            "receiver_out_degree = 0",
        )
        .union(nodes.selectExpr(str(_POOL), "node", "1D", "out_degree = 0"))
        .toDF("sender", "receiver", "weight", "is_dead_end")
    )
    # Keep the pool's self-loop even if there are no dangling nodes, so that the pool stays in the state.
    with_pool = transitions.selectExpr(
        "sender",
        f"stack(2, receiver, weight, {_POOL}L, IF(is_dead_end, weight * {damping / num_nodes}D, 0D)) AS (receiver, weight)",
    ).filter(f"weight > 0 OR sender = {_POOL}")
    teleport = (1 - damping) / num_nodes

    def aggregate_scores(messages: DataFrame) -> DataFrame:
        scores = messages.groupBy(col("receiver").alias("node")).agg(
            expr("sum(weight * score) AS score")
        )
        return scores.selectExpr(
            "node", f"score + IF(node = {_POOL}, {teleport}D, 0) AS score"
        )

    initial_pool_score = teleport + damping * stored.metrics["dead_ends"] / num_nodes**2
    pool = edges.sparkSession.range(1, numPartitions=1).select(
        lit(_POOL), lit(initial_pool_score)
    )
    initial_state = nodes.select("node", lit(1 / num_nodes).alias("score")).union(pool)
    weights = with_pool.groupBy("sender", "receiver").agg(
        F.sum("weight").alias("weight")
    )
    return nodes.join(
        iterate(weights, initial_state, aggregate_scores, iterations), "node"
    ).drop("node")


def propagate_labels(links: DataFrame, iterations: int = 10) -> DataFrame:
    """Assign each `guid` a `label` by synchronous label propagation over materialized, symmetric `guid`-`peer` links.

    A node starts with its own GUID and adopts the most frequent label among itself and its neighbors, the smallest
    on ties. Votes are aggregated per label before the top one is selected, so high-degree nodes do not cause skew.
    """

    def aggregate_votes(messages: DataFrame) -> DataFrame:
        votes = messages.groupBy(col("receiver").alias("node"), "choice").count()
        return votes.groupBy("node").agg(
            expr("min(struct(-count, choice)).choice AS choice")
        )

    nodes = materialize(_assign_node_ids(links.select("guid").distinct()))
    initial_state = nodes.selectExpr("node", "node AS choice")
    edges = join_endpoint(skew_join(links, nodes, "guid"), nodes, "peer").select(
        "node", "peer_node"
    )
    labels = iterate(
        edges.union(initial_state).toDF("sender", "receiver"),
        initial_state,
        aggregate_votes,
        iterations,
    )
    return skew_join(
        nodes.join(labels, "node"), nodes.toDF("label", "choice"), "choice"
    ).select("guid", "label")


def _assign_node_ids(nodes: DataFrame) -> DataFrame:
    """Add a numeric `node` ID that sorts like the GUID at a fifth of its size. It is stable only once materialized."""
    return nodes.orderBy("guid").withColumn("node", monotonically_increasing_id())
