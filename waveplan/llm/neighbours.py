"""Approximate maximum inner product search using stable random projections (Sun et al., "SRS", PVLDB 2014).

An extra coordinate maps all vectors onto the unit sphere, where a larger inner product means a smaller distance. A
Gaussian projection to m dimensions then multiplies each squared distance by a chi-square variable with m degrees of
freedom. A kd-tree yields the projected neighbours in batches, and each candidate is verified against the original
vectors. The search stops once any better vector would already have been yielded with the requested confidence.

Spark hash-partitions the vectors into shards and the queries into blocks. Each (shard, block) pair is searched
independently, and only the per-shard top k for each query is shuffled. Every block replicates all vectors and their
indexes, so blocks default to the same size as shards, unless that would leave cores idle.
"""

from collections.abc import Iterator
from itertools import count
from math import exp, lgamma, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, explode, lit, pmod, row_number, sequence
from pyspark.sql.pandas.types import from_arrow_schema

_LEAF_SIZE = 32

# Leaves and candidates are processed in batches whose size grows with the number already processed.
_FIRST_LEAVES, _LEAF_GROWTH = 16, 6
_FIRST_CANDIDATES, _MOST_CANDIDATES = 128, 1024

# Tolerance added to squared distances so that float32 rounding cannot prune an equally good vector.
_EPSILON = 1e-4

_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "query": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    confidence: float = 0.97,
    projections: int = 12,
    shard_vectors: int = 16384,
    block_queries: int = 16384,
    seed: int = 0,
) -> DataFrame:
    """Find each query's approximate top `k` vectors by inner product. Both inputs need `vec_id` and `embedding`.

    Returns `query_id`, `rank`, `vec_id` and the exact `score`, with ties broken by ascending id. Each true neighbour
    is found with probability at least `confidence`. A query never matches its own id or a vector of another dimension.
    Rows with a null id are ignored, as are embeddings that are null, all zero or contain a null or non-finite value.
    Duplicate vectors are separate candidates, while queries are deduplicated. `block_queries` never affects the result.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries).distinct()
    num_shards = max(-(-vectors.count() // shard_vectors), 1)
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        -(-queries.count() // block_queries), -(-parallelism // num_shards)
    )
    critical_ratio = chi_square_quantile(confidence, projections)

    def search_shard(group: pa.Table) -> pa.Table:
        block = group.filter(pc.field("asks"))
        shard = group.filter(~pc.field("asks")).sort_by("content")
        if not (len(block) and len(shard)):
            return _RESULT_SCHEMA.empty_table()
        index = ProjectedIndex(
            shard["vec_id"].to_numpy(), _to_embedding_matrix(shard), projections, seed
        )
        query_rows = zip(
            _to_embedding_matrix(block), block["vec_id"].to_pylist(), strict=True
        )
        ids, scores, _ = zip(
            *(
                index.search(query, query_id, k, critical_ratio)
                for query, query_id in query_rows
            ),
            strict=True,
        )
        query_keys = block.select(["vec_id", "content"]).take(
            np.repeat(np.arange(len(block)), list(map(len, ids)))
        )
        return pa.table(
            [*query_keys.columns, np.concatenate(ids), np.concatenate(scores)],
            schema=_RESULT_SCHEMA,
        )

    query_side = queries.withColumns(
        {
            "asks": lit(True),
            "shard": _explode_buckets(num_shards),
            "block": _hash_bucket(num_blocks),
        }
    )
    index_side = vectors.withColumns(
        {
            "asks": lit(False),
            "shard": _hash_bucket(num_shards),
            "block": _explode_buckets(num_blocks),
        }
    )
    groups = query_side.unionByName(index_side).groupBy("dimensions", "shard", "block")
    candidates = groups.applyInArrow(search_shard, from_arrow_schema(_RESULT_SCHEMA))
    rank = row_number().over(
        Window.partitionBy("query_id", "query").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


class KdTree:
    """A kd-tree that splits at the median of the widest axis and stores a bounding box for each leaf."""

    def __init__(self, points: np.ndarray):
        stack, leaves = [np.arange(len(points))], []
        while stack:
            indices = stack.pop()
            if len(indices) <= _LEAF_SIZE:
                leaves.append(indices)
                continue
            mid = len(indices) // 2
            axis = np.ptp(points[indices], axis=0).argmax()
            stack += np.split(
                indices[np.argpartition(points[indices, axis], mid)], [mid]
            )

        # Store the leaves as rows of one array. Short leaves are padded with duplicates, masked by an infinite norm.
        sizes = np.array([len(indices) for indices in leaves])
        self._members = np.stack(
            [np.resize(indices, sizes.max()) for indices in leaves]
        ).astype(np.int32)
        self._points = points[self._members]
        self._norms = np.where(
            np.arange(sizes.max()) < sizes[:, None],
            _squared_norms(points)[self._members],
            np.inf,
        )
        self._lows, self._highs = self._points.min(axis=1), self._points.max(axis=1)

    def nearest_first(
        self, point: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of point indices and their squared distances, nearest first, visiting leaves lazily.

        A point is yielded only once no unvisited leaf can contain a closer one.
        """
        lower_bounds = _squared_norms(
            np.minimum(np.maximum(point, self._lows), self._highs) - point
        )
        leaf_order = np.argsort(lower_bounds)
        num_visited = 0
        num_yielded = 0
        pending = np.empty(0, np.int32)
        distances = np.empty(0, lower_bounds.dtype)
        while num_visited < len(leaf_order):
            leaves = leaf_order[
                num_visited : max(_LEAF_GROWTH * num_visited, _FIRST_LEAVES)
            ]
            num_visited += len(leaves)
            cross_terms = self._points.take(leaves, axis=0).reshape(-1, len(point)) @ (
                2 * point
            )
            distances = np.append(
                distances,
                self._norms.take(leaves, axis=0).ravel() - cross_terms + point @ point,
            )
            sort_order = np.argsort(distances)
            pending = np.append(pending, self._members.take(leaves, axis=0))[sort_order]
            distances = distances[sort_order]
            num_ready = np.searchsorted(
                distances,
                (
                    lower_bounds[leaf_order[num_visited]]
                    if num_visited < len(leaf_order)
                    else np.float32("inf")
                ),
            )
            while batch_size := min(
                num_ready, max(num_yielded, _FIRST_CANDIDATES), _MOST_CANDIDATES
            ):
                yield pending[:batch_size], distances[:batch_size]
                pending = pending[batch_size:]
                distances = distances[batch_size:]
                num_ready = num_ready - batch_size
                num_yielded = num_yielded + batch_size


class ProjectedIndex:
    """A search index for one shard's vectors, backed by a kd-tree over their random projections."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, projections: int, seed: int
    ):
        scaled = _scale_to_unit_ball(vectors)
        augmented = np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - _squared_norms(scaled), 0))]
        )
        self._ids = ids
        self._vectors = vectors
        self._in_ball = scaled.astype(np.float32)
        self._projection = np.random.default_rng(seed).standard_normal(
            (augmented.shape[1], projections)
        )
        self._tree = KdTree((augmented @ self._projection).astype(np.float32))

    def search(
        self, query: np.ndarray, query_id: int, k: int, critical_ratio: float
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top `k` ids, their scores and the number of vectors verified before the chi-square early stop.

        Candidates are prefiltered on their unprojected distance in float32. Only those close enough are scored exactly.
        """
        unit_query = _scale_to_unit_ball(query[None])[0]
        unit_query_f32 = unit_query.astype(np.float32)
        projected_query = (unit_query @ self._projection[:-1]).astype(np.float32)
        best_indices = np.empty(0, np.int64)
        scores = np.empty(0)
        num_verified = 0
        kth_distance = np.inf
        for indices, projected_distances in self._tree.nearest_first(projected_query):
            if projected_distances[0] > critical_ratio * kth_distance:
                break
            num_verified += len(indices)
            candidates = indices[
                2 - 2 * (self._in_ball.take(indices, axis=0) @ unit_query_f32)
                <= kth_distance
            ]
            if len(candidates := candidates[self._ids[candidates] != query_id]):
                best_indices = np.append(best_indices, candidates)
                scores = np.append(
                    scores, (self._vectors[candidates] * query).sum(axis=1)
                )
                top_k = np.lexsort((self._ids[best_indices], -scores))[:k]
                best_indices = best_indices[top_k]
                scores = scores[top_k]
                if len(best_indices) == k:
                    kth_distance = (
                        2
                        - 2 * (self._in_ball[best_indices[-1]] @ unit_query_f32)
                        + _EPSILON
                    )
        return self._ids[best_indices], scores, num_verified


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the inverse CDF of the chi-square distribution with `dof` degrees of freedom by bisection."""
    if not 0 < probability < 1:
        raise ValueError("the confidence must lie strictly between 0 and 1")
    low, high = 0.0, 4.0 * dof + 100
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if _chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the power series of the incomplete gamma function."""
    half_value, total = value / 2, 0.0
    for power in count(dof / 2):
        term = exp(power * log(half_value) - half_value - lgamma(power + 1))
        total += term
        if power > half_value and term < 1e-17:
            return total


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Keep rows with an id and a finite, non-zero embedding, and add `dimensions` and a `content` hash.

    Spark orders NaN above infinity, so the comparison with infinity also rejects NaN.
    """
    return (
        df.selectExpr("bigint(vec_id) AS vec_id", "embedding")
        .dropna(subset="vec_id")
        .where(
            "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x <> 0)"
        )
        .selectExpr(
            "*",
            "size(embedding) AS dimensions",
            "xxhash64(vec_id, embedding) AS content",
        )
    )


def _hash_bucket(num_buckets: int) -> Column:
    return pmod("content", lit(num_buckets))


def _explode_buckets(num_buckets: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(num_buckets - 1)))


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _scale_to_unit_ball(vectors: np.ndarray) -> np.ndarray:
    """Scale all vectors uniformly so the largest norm is 1. Prescaling avoids overflow and underflow when squaring."""
    scaled = vectors / np.abs(vectors).max()
    return scaled / np.sqrt(_squared_norms(scaled).max())
