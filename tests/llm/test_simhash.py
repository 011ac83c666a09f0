import random
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.comparison import assert_same_rows, to_tuples
from tests.llm.corpora import create_corpus_df, make_edge_case_rows, generate_text
from waveplan.llm.pigeonhole import (
    allocate_thresholds,
    group_correlated_bits,
    find_spanning_links,
)
from waveplan.llm.simhash import drop_near_duplicates, find_near_copies

ROWS = [
    *(
        (
            doc_id,
            f"{generate_text(doc_id % 4, 500)} {generate_text(doc_id, doc_id // 4)}",
        )
        for doc_id in range(60)
    ),
    *[(60, "Two words"), (61, "two\n WORDS"), (62, "É b c d"), (63, "é b c d")],
    *make_edge_case_rows(),
]


def compute_reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_components(nodes: set[int], edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def find_all_near_pairs(
    fingerprints: set[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    ]


def create_fingerprints_df(spark, fingerprints: set[int]):
    return spark.createDataFrame(
        pa.table(
            {"fingerprint": np.array(list(fingerprints), np.uint64).view(np.int64)}
        )
    )


@pytest.fixture(scope="module")
def expected() -> list[tuple]:
    doc_fingerprints = [
        (doc_id, compute_reference_fingerprint(text)) for doc_id, text in ROWS
    ]
    fingerprints = {fp for _, fp in doc_fingerprints}
    components = find_components(fingerprints, find_all_near_pairs(fingerprints, 3))
    docs_with_id = [
        (doc_id, fp) for doc_id, fp in doc_fingerprints if doc_id is not None
    ]
    return [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in docs_with_id
                    if other_fp in components[fp]
                ),
                default=None,
            ),
        )
        for doc_id, fp in doc_fingerprints
    ]


def test_fingerprints_and_components_match_brute_force(spark, expected):
    actual = to_tuples(
        find_near_copies(create_corpus_df(spark, ROWS)).select(
            "doc_id", "fingerprint", "component_id"
        )
    )
    assert_same_rows(
        [(doc_id, fp % 2**64, component_id) for doc_id, fp, component_id in actual],
        expected,
    )
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 10


def test_drop_near_duplicates_keeps_one_row_per_component(spark, expected):
    docs_df = create_corpus_df(spark, ROWS)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    reused_id_row = (9006,)
    assert_same_rows(
        deduped_df.select("doc_id"), [*{(row[2],) for row in expected}, reused_id_row]
    )


@pytest.mark.parametrize("distance", [1, 3, 5])
def test_spanning_links_connect_chains_and_dense_clusters_without_emitting_all_pairs(
    spark, distance
):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(150):
        fp = rng.getrandbits(64)
        for _ in range(4):
            fp ^= sum(
                1 << bit for bit in rng.sample(range(64), distance + rng.randint(0, 1))
            )
            fingerprints.add(fp)
    fingerprints |= {0xABCDEF << 40 | low_bits for low_bits in range(1024)}
    all_pairs = find_all_near_pairs(fingerprints, distance)
    edges_df = find_spanning_links(
        create_fingerprints_df(spark, fingerprints), len(fingerprints), distance
    )
    edges = [(src % 2**64, dst % 2**64) for src, dst in to_tuples(edges_df)]
    assert find_components(fingerprints, edges) == find_components(
        fingerprints, all_pairs
    )
    assert distance == 1 or len(edges) < len(all_pairs) / 5


def test_correlated_bits_share_a_partition(spark):
    rng = random.Random(1)
    correlated_bits = range(0, 64, 5)
    mask = sum(1 << bit for bit in correlated_bits)
    fingerprints = {
        rng.getrandbits(64) & ~mask | mask * rng.getrandbits(1) for _ in range(500)
    }
    partitions = group_correlated_bits(
        create_fingerprints_df(spark, fingerprints), len(fingerprints), 3
    )
    assert sorted(sum(partitions, [])) == list(range(64))
    assert set(correlated_bits) <= set(partitions[0])


def test_allocate_thresholds_minimizes_cost_with_full_recall():
    costs = np.random.default_rng(1).exponential(size=(200, 3, 5)).cumsum(axis=2)
    valid_choices = [
        choice for choice in product(range(-1, 4), repeat=3) if sum(choice) == 1
    ]
    for row_costs, thresholds in zip(costs, allocate_thresholds(costs), strict=True):
        assert tuple(thresholds) == min(
            valid_choices,
            key=lambda choice: row_costs[range(3), np.add(choice, 1)].sum(),
        )
