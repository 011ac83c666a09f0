"""Pre-partitioned edge table for repeated joins without reshuffling the edges."""

from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, broadcast, ceil, count, expr

from waveplan.sources.scratch import Stored

# Nodes with a degree above this threshold are hubs. Their edges are salted across partitions to reduce skew.
EDGES_PER_SHARD = 50_000

# Upper bound on the hub count. For graphs large enough to exceed it, the shard size is increased instead.
_MAX_HUBS = 100_000


class Adjacency:
    """Cached edges, partitioned and sorted by the join key `near`. Hub edges are salted by a hash of `far`.

    The edges are also materialized to scratch storage, so recovering from executor loss only costs one partition's
    shuffle. Use as a context manager or call `close` when done.
    """

    def __init__(self, edges: DataFrame, near: str, far: str):
        self._near = near
        self._stored = Stored(
            edges, count=count("*"), far_nodes=approx_count_distinct(far)
        )
        self.edges, self.far_nodes = (
            self._stored.rows,
            self._stored.metrics["far_nodes"],
        )
        self._hubs = self._find_hubs()
        self._keys = [near, "shard"] if self._hubs else [near]
        salted_edges = self._salted(self.edges, f"pmod(hash({far}), shards)")
        self._cached = (
            salted_edges.repartition(*self._keys)
            .sortWithinPartitions(*self._keys)
            .persist()
        )
        self._cached.count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error) -> None:
        self.close()

    def join(self, nodes: DataFrame) -> DataFrame:
        """Inner join the edges with `nodes` on the `near` column. Only `nodes` is shuffled."""
        salted_nodes = self._salted(nodes, "explode(sequence(0, shards - 1))")
        return self._cached.join(salted_nodes.hint("merge"), self._keys)

    def close(self) -> None:
        """Unpersist the cache and delete the materialized edges."""
        self._cached.unpersist()
        self._stored.discard()

    def _find_hubs(self) -> DataFrame | None:
        edge_count = self._stored.metrics["count"]
        shard_size = max(EDGES_PER_SHARD, edge_count // _MAX_HUBS)
        if edge_count <= shard_size:
            return None
        shard_counts = self.edges.groupBy(self._near).agg(
            ceil(count("*") / shard_size).cast("int").alias("shards")
        )
        hubs = Stored(shard_counts.filter("shards > 1"), count=count("*"))
        return hubs.rows if hubs.metrics["count"] else None

    def _salted(self, df: DataFrame, shard: str) -> DataFrame:
        if not self._hubs:
            return df
        with_shard_counts = df.join(broadcast(self._hubs), self._near, "left").fillna(
            1, ["shards"]
        )
        return with_shard_counts.withColumn("shard", expr(shard)).drop("shards")
