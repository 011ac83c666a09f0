"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, least

from waveplan.operators.frames import skew_join
from waveplan.operators.grants import undirected_links
from waveplan.sources.scratch import Stored, materialize, tidy

_MAX_EXTRA_HOPS = 3


@tidy
def connected_components(links: DataFrame) -> DataFrame:
    """Label each `guid` in symmetric `guid`-`peer` links with its `cluster_id` (the minimum GUID) and `cluster_size`.

    At each level, nodes merge into a nearby leader chosen by a seeded hash. The graph shrinks by a constant factor
    regardless of its shape, so a chain of n links takes about log n levels, and a hub costs one aggregation.
    """
    edges = Stored(links, links=count("*"))
    levels: list[DataFrame] = []
    while edges.metrics["links"] or not levels:
        leaders = materialize(_choose_leaders(edges.rows, level=len(levels)))
        levels.append(leaders)
        edges = Stored(
            _contract_edges(edges.rows, leaders), replaces=edges, links=count("*")
        )
    edges.discard()

    # Propagate labels from the smallest level back to the largest, so the full node set is joined only once.
    labels = levels.pop()
    for level in reversed(levels):
        joined = skew_join(level, labels.toDF("leader", "top"), "leader", "left")
        labels = joined.select("guid", coalesce("top", "leader").alias("leader"))
    labels = materialize(labels)
    clusters = labels.groupBy("leader").agg(
        F.min("guid").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return skew_join(labels, clusters, "leader").drop("leader")


def _choose_leaders(edges: DataFrame, level: int) -> DataFrame:
    """Map each node to the node with the lowest hash within a few hops. Later, smaller levels can afford more hops."""

    def select_by_min_hash(candidates: DataFrame, *columns: str) -> DataFrame:
        hashed_nodes = (
            expr(f"struct(xxhash64({level}, {name}) AS draw, {name} AS node)")
            for name in columns
        )
        return candidates.groupBy("guid").agg(
            F.min(least(*hashed_nodes))["node"].alias("leader")
        )

    leaders = select_by_min_hash(edges, "guid", "peer")
    for _ in range(min(level + 1, _MAX_EXTRA_HOPS)):
        leaders = select_by_min_hash(
            skew_join(edges, leaders.toDF("peer", "leader"), "peer"), "guid", "leader"
        )
    return leaders


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    with_leader = skew_join(edges.filter("guid < peer"), leaders, "guid")
    with_both_leaders = skew_join(
        with_leader, leaders.toDF("peer", "peer_leader"), "peer"
    )
    return undirected_links(with_both_leaders, "leader", "peer_leader")
