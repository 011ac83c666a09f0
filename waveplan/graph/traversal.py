"""Multi-source breadth-first search."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from waveplan.graph.adjacency import Adjacency
from waveplan.operators.frames import skew_join
from waveplan.sources.scratch import Stored, materialize, read_materialized_parts, tidy


@tidy
def spread(
    links: DataFrame, seeds: DataFrame, settle: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return each non-seed `guid` reachable from distinct `seeds` over symmetric `guid`-`peer` links, with its `hops`.

    At each hop, `settle` receives the links whose `peer` is in the frontier, with that peer's columns prefixed
    `peer_`, and aggregates them to one row per `guid`. A link leads at most one layer back, so only the last
    two layers have to be excluded as visited, regardless of search depth.

    A hop shuffles only the frontier and its incident links, never all links. Whenever half of the remaining nodes
    have been visited, the links into them are pruned.
    """
    frontiers, layers = [materialize(seeds)], []
    adjacency, pruned_layers = _build_unvisited_adjacency(links, frontiers[0]), 0
    try:
        while not layers or layers[-1].metrics["reached"]:
            if (
                2 * sum(layer.metrics["reached"] for layer in layers[pruned_layers:])
                > adjacency.far_nodes
            ):
                with adjacency as previous:
                    adjacency = _build_unvisited_adjacency(
                        previous.edges, read_materialized_parts(layers[pruned_layers:])
                    )
                pruned_layers = len(layers)
            peers = frontiers[-1].toDF(
                *(
                    "peer" if name == "guid" else f"peer_{name}"
                    for name in frontiers[-1].columns
                )
            )
            visited = frontiers[0].select("guid").union(frontiers[-1].select("guid"))
            next_frontier = settle(adjacency.join(peers)).join(
                visited, "guid", "left_anti"
            )
            layers.append(
                Stored(
                    next_frontier.withColumn("hops", lit(len(layers) + 1)),
                    reached=count("*"),
                )
            )
            frontiers = [frontiers[-1], layers[-1].rows]
    finally:
        adjacency.close()
    return read_materialized_parts(layers)


def _build_unvisited_adjacency(links: DataFrame, visited: DataFrame) -> Adjacency:
    return Adjacency(
        skew_join(links, visited.select("guid"), "guid", "left_anti"),
        near="peer",
        far="guid",
    )
