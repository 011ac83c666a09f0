"""Transitive closure of a directed graph, with shortest-path distances."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from waveplan.operators.frames import skew_join
from waveplan.sources.scratch import Stored


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return each pair of distinct nodes with a path from `lower` to `upper`, and the shortest path length as `depth`.

    Each iteration extends the shortest paths of the current maximum depth with all known paths, doubling the depth
    covered. The graph may contain cycles.
    """
    paths = edges.selectExpr("lower", "upper", "1 AS depth")
    checkpoint = None
    depth = 1
    while True:
        shortest_paths = (
            paths.filter("lower <> upper")
            .groupBy("lower", "upper")
            .agg(F.min("depth").alias("depth"))
        )
        checkpoint = Stored(shortest_paths, replaces=checkpoint, deepest=F.max("depth"))
        if checkpoint.metrics["deepest"] != depth:
            return checkpoint.rows
        frontier = checkpoint.rows.filter(col("depth") == depth).selectExpr(
            "lower", "upper AS middle"
        )
        extended = skew_join(
            frontier, checkpoint.rows.withColumnRenamed("lower", "middle"), "middle"
        )
        paths = checkpoint.rows.union(
            extended.select("lower", "upper", col("depth") + depth)
        )
        depth = depth * 2
