"""Exact Hamming distance self-join using the generalised pigeonhole principle (Qin et al., ICDE 2018).

The 64 bits are split into m partitions, each with a threshold of -1 (not probed) or higher. If the thresholds sum
to d - m + 1, two fingerprints within distance d are within the threshold in at least one partition. Thresholds are
allocated per fingerprint to probe sparse partitions with a larger radius and skip dense ones. The cost estimates
used for this allocation affect only performance, never the result.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    posexplode_outer,
    xxhash64,
)

from waveplan.operators.frames import skew_join

FINGERPRINT_BITS = 64

# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 32
_HISTOGRAM_BITS = 11
_POSTING_BLOCK_SIZE = 256


@dataclass(frozen=True)
class CandidateModel:
    """Estimates, per bit partition, how many of `count` fingerprints are near a given fingerprint.

    Each partition is divided into bit groups (`strips`) that are assumed independent. `shares[partition][strip]` holds,
    for each strip value and Hamming distance, the exact fraction of all fingerprints at that distance.
    """

    count: int
    max_distance: int
    strips: list[list[np.ndarray]]
    shares: list[list[np.ndarray]]

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return expected candidate count plus probe cost, indexed by fingerprint, partition and threshold + 1."""
        num_distances = self.max_distance + 1
        bits = unpack_bits(fingerprints)
        costs = np.zeros((len(fingerprints), len(self.strips), num_distances + 1))
        for partition, (strips, shares) in enumerate(
            zip(self.strips, self.shares, strict=True)
        ):
            distance_probs = np.tile(np.eye(1, num_distances), (len(fingerprints), 1))
            for strip, share in zip(strips, shares, strict=True):
                strip_probs = share[_extract_strip_values(bits, strip)]
                convolved = [
                    (distance_probs[:, : d + 1] * strip_probs[:, d::-1]).sum(axis=1)
                    for d in range(num_distances)
                ]
                distance_probs = np.stack(convolved, axis=1)
            probe_counts = np.array(
                [
                    comb(sum(map(len, strips)), distance)
                    for distance in range(num_distances)
                ]
            )
            costs[:, partition, 1:] = np.cumsum(
                self.count * distance_probs + _PROBE_COST * probe_counts, axis=1
            )
        return costs


def find_spanning_links(
    fingerprints_df: DataFrame, num_fingerprints: int, max_distance: int
) -> DataFrame:
    """Return bidirectional edges with the same connected components as all pairs within `max_distance`.

    The input must hold `num_fingerprints` distinct `fingerprint` values. All matching pairs are found and verified,
    but each task emits only a spanning forest of them.
    """
    partitions = group_correlated_bits(
        fingerprints_df,
        num_fingerprints,
        _choose_partition_count(num_fingerprints, max_distance),
    )
    model = _fit_model(fingerprints_df, num_fingerprints, partitions, max_distance)
    candidates_df = _probe_index(
        _generate_probes(fingerprints_df, partitions, model),
        _build_index_entries(fingerprints_df, partitions),
    )
    neighbours_expr = f"filter(others, other -> other < fingerprint AND bit_count(other ^ fingerprint) <= {max_distance})"
    verified_df = candidates_df.selectExpr(
        "fingerprint", f"{neighbours_expr} AS near"
    ).filter("size(near) > 0")
    return verified_df.mapInArrow(
        _build_spanning_forests, "fingerprint long, other long"
    )


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit integer into a row of 64 bits, least significant bit first."""
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(
        -1, FINGERPRINT_BITS
    )


def group_correlated_bits(
    fingerprints_df: DataFrame, num_fingerprints: int, num_partitions: int
) -> list[list[int]]:
    """Build equal-width bit partitions by greedily adding the bit most correlated with those already selected.

    This concentrates data skew in a few partitions, which threshold allocation can then avoid.
    """

    def count_cooccurrences(fingerprints: np.ndarray) -> np.ndarray:
        bits = unpack_bits(fingerprints).astype(np.float64)
        return (bits.T @ bits).ravel().astype(np.int64)

    joint_probs = _aggregate_counts(
        fingerprints_df, count_cooccurrences, FINGERPRINT_BITS * FINGERPRINT_BITS
    ).reshape(FINGERPRINT_BITS, FINGERPRINT_BITS) / max(num_fingerprints, 1)
    affinity = np.abs(
        joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    )
    np.fill_diagonal(affinity, 0)
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for width in map(len, np.array_split(range(FINGERPRINT_BITS), num_partitions)):
        group = [
            unassigned.pop(
                int(affinity[np.ix_(unassigned, unassigned)].max(axis=1).argmax())
            )
        ]
        while len(group) < width:
            group.append(
                unassigned.pop(
                    int(affinity[np.ix_(unassigned, group)].sum(axis=1).argmax())
                )
            )
        groups.append(group)
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find each fingerprint's minimum-cost thresholds from `CandidateModel.costs` using dynamic programming.

    A threshold t uses t + 1 units of a budget of max_distance + 1, which must be fully allocated.
    """
    num_fingerprints, num_partitions, num_options = costs.shape
    min_costs = costs[:, 0]
    choices = [np.tile(np.arange(num_options), (num_fingerprints, 1))]
    for partition in range(1, num_partitions):
        totals = [
            costs[:, partition, : budget + 1] + min_costs[:, budget::-1]
            for budget in range(num_options)
        ]
        choices.append(np.stack([total.argmin(axis=1) for total in totals], axis=1))
        min_costs = np.stack([total.min(axis=1) for total in totals], axis=1)

    thresholds = np.empty((num_fingerprints, num_partitions), np.int32)
    remaining_budget = np.full(num_fingerprints, num_options - 1)
    for partition in reversed(range(num_partitions)):
        allocated = choices[partition][np.arange(num_fingerprints), remaining_budget]
        thresholds[:, partition] = allocated - 1
        remaining_budget -= allocated
    return thresholds


def _choose_partition_count(num_fingerprints: int, max_distance: int) -> int:
    """Return the minimum-cost partition count for uniform fingerprints. Larger datasets need wider partitions."""

    def estimate_cost(num_partitions: int) -> float:
        width = FINGERPRINT_BITS // num_partitions
        budgets = map(len, np.array_split(range(max_distance + 1), num_partitions))
        return sum(
            comb(width, num_flips) for budget in budgets for num_flips in range(budget)
        ) * (_PROBE_COST + num_fingerprints / 2**width)

    return min(range(2, max(max_distance, 2) + 1), key=estimate_cost)


def _extract_strip_values(bits: np.ndarray, strip: np.ndarray) -> np.ndarray:
    return bits[:, strip] @ (1 << np.arange(len(strip)))


def _generate_flip_masks(bits: list[int] | range, num_flips: int) -> np.ndarray:
    """Return all 64-bit masks with exactly `num_flips` of the positions in `bits` set."""
    masks = [
        sum(1 << bit for bit in chosen) for chosen in combinations(bits, num_flips)
    ]
    return np.array(masks, np.uint64).view(np.int64)


def _aggregate_counts(
    fingerprints_df: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Apply `count_fn` to each batch of fingerprints and sum the resulting count vectors of length `size`."""

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (count_fn(batch["fingerprint"].to_numpy()) for batch in batches),
            np.zeros(size, np.int64),
        )
        yield pa.record_batch(
            {"index": np.flatnonzero(counts), "count": counts[counts != 0]}
        )

    sums = (
        fingerprints_df.mapInArrow(compute_partial_counts, "index long, count long")
        .groupBy("index")
        .sum("count")
        .toArrow()
    )
    return np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), size)


def _fit_model(
    fingerprints_df: DataFrame,
    num_fingerprints: int,
    partitions: list[list[int]],
    max_distance: int,
) -> CandidateModel:
    strips = [
        np.array_split(bits, -(-len(bits) // _HISTOGRAM_BITS)) for bits in partitions
    ]
    all_strips = [strip for group in strips for strip in group]
    num_bins = 1 << _HISTOGRAM_BITS

    def count_strip_values(fingerprints: np.ndarray) -> np.ndarray:
        bits = unpack_bits(fingerprints)
        return np.concatenate(
            [
                np.bincount(_extract_strip_values(bits, strip), minlength=num_bins)
                for strip in all_strips
            ]
        )

    histograms = iter(
        _aggregate_counts(
            fingerprints_df, count_strip_values, len(all_strips) * num_bins
        ).reshape(-1, num_bins)
        / max(num_fingerprints, 1)
    )
    bins_by_distance = [
        np.arange(num_bins)[:, None]
        ^ _generate_flip_masks(range(_HISTOGRAM_BITS), num_flips)
        for num_flips in range(max_distance + 1)
    ]

    def sum_by_distance(histogram: np.ndarray) -> np.ndarray:
        return np.stack(
            [histogram[bins].sum(axis=1) for bins in bins_by_distance], axis=1
        )

    shares = [[sum_by_distance(next(histograms)) for _ in group] for group in strips]
    return CandidateModel(num_fingerprints, max_distance, strips, shares)


def _build_index_entries(
    fingerprints_df: DataFrame, partitions: list[list[int]]
) -> DataFrame:
    """Build one inverted index entry per fingerprint and partition, keyed by a hash of the masked bits (`cell`)."""
    masks = array(
        *(
            lit(int(_generate_flip_masks(bits, len(bits))[0])).cast("long")
            for bits in partitions
        )
    )
    with_masks_df = fingerprints_df.select("fingerprint", explode(masks).alias("mask"))
    return with_masks_df.selectExpr(
        "fingerprint", "xxhash64(mask, fingerprint & mask) AS cell"
    )


def _probe_index(probes_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Join each probe to the posting lists (`others`) of its cell.

    Hot cells are salted with a block number that is part of the join key, and probes are replicated to every block.
    This keeps the work per shuffled row roughly equal and spreads a hot cell's comparisons across tasks.
    """
    block_counts_df = entries_df.groupBy("cell").agg(
        ceil(F.count("*") / _POSTING_BLOCK_SIZE).alias("blocks")
    )
    salted_entries_df = skew_join(entries_df, block_counts_df, "cell").withColumn(
        "block", pmod(xxhash64("fingerprint"), "blocks")
    )
    postings_df = salted_entries_df.groupBy("cell", "block").agg(
        collect_list("fingerprint").alias("others")
    )
    replicated_probes_df = skew_join(probes_df, block_counts_df, "cell").withColumn(
        "block", expr("explode(sequence(0L, blocks - 1))")
    )
    return skew_join(replicated_probes_df, postings_df, ["cell", "block"])


def _generate_probes(
    fingerprints_df: DataFrame, partitions: list[list[int]], model: CandidateModel
) -> DataFrame:
    """Generate a probe for every `cell` within a fingerprint's threshold for that partition."""

    @arrow_udf("array<int>")
    def thresholds_udf(fingerprints: pa.Array) -> pa.Array:
        thresholds = allocate_thresholds(model.costs(fingerprints.to_numpy()))
        return pa.FixedSizeListArray.from_arrays(
            thresholds.ravel(), len(partitions)
        ).cast(pa.list_(pa.int32()))

    # The size of this broadcast table depends only on the maximum distance and the partition widths.
    flip_masks = pa.Table.from_pylist(
        [
            {
                "partition": partition,
                "flips": num_flips,
                "mask": _generate_flip_masks(bits, len(bits))[0],
                "masks": _generate_flip_masks(bits, num_flips),
            }
            for partition, bits in enumerate(partitions)
            for num_flips in range(model.max_distance + 1)
        ]
    )
    return (
        fingerprints_df.select(
            "fingerprint",
            posexplode_outer(thresholds_udf("fingerprint")).alias(
                "partition", "threshold"
            ),
        )
        .join(
            broadcast(fingerprints_df.sparkSession.createDataFrame(flip_masks)),
            "partition",
        )
        .filter("flips <= threshold")
        .select("fingerprint", "mask", explode("masks").alias("flip"))
        .selectExpr(
            "fingerprint", "xxhash64(mask, (fingerprint ^ flip) & mask) AS cell"
        )
    )


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce each batch of verified pairs to one star graph per connected component using union-find."""
    for batch in batches:
        neighbours = batch["near"]
        sources = np.repeat(
            batch["fingerprint"].to_numpy(), neighbours.value_lengths().to_numpy()
        )
        nodes, edges = np.unique(
            np.concatenate([sources, neighbours.flatten().to_numpy()]),
            return_inverse=True,
        )
        edges = edges.reshape(2, -1)
        roots = np.arange(len(nodes))
        while edges.size:
            np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
            while (roots[roots] != roots).any():
                roots = roots[roots]
            edges = roots[edges]
            edges = edges[:, edges[0] != edges[1]]
        is_leaf = roots != np.arange(len(nodes))
        leaves = nodes[is_leaf]
        centres = nodes[roots[is_leaf]]
        yield pa.record_batch(
            {
                "fingerprint": np.append(leaves, centres),
                "other": np.append(centres, leaves),
            }
        )
