"""A set similarity join by prefix filtering (Xiao, Wang, Lin and Yu, WWW 2008).

With each set's members sorted by ascending frequency, two similar sets must share a member of their prefixes. Only
prefixes are joined, so a member that is in all sets, such as a service account, generates no candidate pairs. The
filters are exact: there are no false negatives.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from waveplan.operators.frames import block_join, skew_join, with_group_size
from waveplan.operators.ordering import with_row_number
from waveplan.sources.scratch import materialize, tidy


@tidy
def similar_sets(memberships: DataFrame, threshold: float, min_size: int) -> DataFrame:
    """Return pairs `owner_a` < `owner_b` with Jaccard `similarity` of at least `threshold`, and their `shared` count.

    `memberships` must have distinct `owner`-`member` rows. Identical sets are deduplicated into one `shape` and
    compared only once.
    """
    ratio = Fraction(str(threshold))
    memberships = materialize(memberships)
    signatures = materialize(_compute_set_signatures(memberships, min_size))
    distinct_sets = signatures.filter("owner = shape").drop("owner")
    members = skew_join(
        memberships.withColumnRenamed("owner", "shape"), distinct_sets, "shape"
    )

    candidates = _generate_candidate_pairs(members, ratio)
    left_members = skew_join(
        candidates, memberships.toDF("shape_a", "member"), "shape_a"
    )
    shared_members = skew_join(
        left_members,
        memberships.toDF("shape_b", "member"),
        ["shape_b", "member"],
        "left_semi",
    )
    overlaps = shared_members.groupBy("shape_a", "shape_b", "sizes").agg(
        count("*").alias("shared")
    )
    similar = overlaps.filter(
        f"shared * {ratio.denominator} >= (sizes - shared) * {ratio.numerator}"
    )

    matches = similar.union(
        distinct_sets.selectExpr("shape", "shape", "2 * size", "size")
    )
    matches = materialize(
        matches.select(struct("*").alias("match"), "shape_a", "shape_b")
    )

    def get_owners(side: str) -> DataFrame:
        return skew_join(
            signatures, matches.selectExpr("match", f"shape_{side} AS shape"), "shape"
        ).selectExpr("match", f"owner AS {side}")

    pairs = block_join(get_owners("a"), get_owners("b"), "match").select(
        "a", "b", "match.*"
    )
    return pairs.filter("shape_a <> shape_b OR a < b").selectExpr(
        "least(a, b) AS owner_a",
        "greatest(a, b) AS owner_b",
        "shared",
        "shared / (sizes - shared) AS similarity",
    )


def _compute_set_signatures(memberships: DataFrame, min_size: int) -> DataFrame:
    """Return each `owner` with its set `size`, `parity` bitmap and `shape` (the smallest owner of an identical set)."""
    sets = (
        memberships.groupBy("owner")
        .agg(
            count("*").alias("size"),
            expr("bit_xor(shiftleft(1L, hash(member))) AS parity"),
            expr("bit_xor(xxhash64(1, member)) AS first_print"),
            expr("bit_xor(xxhash64(2, member)) AS second_print"),
        )
        .filter(col("size") >= min_size)
    )
    fingerprint = ["size", "parity", "first_print", "second_print"]
    representatives = sets.groupBy(*fingerprint).agg(F.min("owner").alias("shape"))
    return skew_join(sets, representatives, fingerprint).select(
        "owner", "shape", "size", "parity"
    )


def _generate_candidate_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs of distinct sets that may meet the threshold, with the sum of their sizes as `sizes`."""
    p, q = threshold.numerator, threshold.denominator
    ranked = with_row_number(
        with_group_size(members, "member", "holders"),
        "rank",
        ["holders", "member"],
        ["shape"],
    )
    # The overlap of two sets is limited to their rarest shared member and the members ranked after it.
    prefixes = ranked.withColumn("rest", expr("size - rank + 1")).filter(
        f"rest * {q} >= size * {p}"
    )
    prefixes = materialize(prefixes.select("member", "shape", "size", "parity", "rest"))

    smaller, larger = (
        prefixes.toDF("member", *(f"{name}_{side}" for name in prefixes.columns[1:]))
        for side in "ab"
    )
    return (
        block_join(
            smaller.filter(f"rest_a * {p + q} >= size_a * {2 * p}"), larger, "member"
        )
        .withColumn("sizes", col("size_a") + col("size_b"))
        .filter("size_a < size_b OR size_a = size_b AND shape_a < shape_b")
        .filter(f"least(rest_a, rest_b) * {p + q} >= sizes * {p}")
        # Each differing parity bit implies at least one member in the symmetric difference.
        .filter(f"bit_count(parity_a ^ parity_b) * {p + q} <= sizes * {q - p}")
        .select("shape_a", "shape_b", "sizes")
        .distinct()
    )
