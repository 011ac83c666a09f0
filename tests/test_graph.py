"""Test the graph algorithms against brute-force results on chains, cycles, stars and random graphs."""

import itertools
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import grant, member, tables
from tests.comparison import assert_same_rows, fetch_sql_rows, to_tuples
from waveplan.graph import adjacency, propagation, rebalancing
from waveplan.graph.chains import find_chain_ends
from waveplan.graph.closure import transitive_closure
from waveplan.graph.components import connected_components
from waveplan.graph.delegations import spread_waves_to_unassigned, wave_closure
from waveplan.graph.hierarchy import descendant_totals
from waveplan.graph.planning import (
    PROPOSAL_TABLE,
    plan_waves_by_cluster,
    plan_waves_min_crossing,
)
from waveplan.graph.similarity import similar_sets
from waveplan.sources.files import list_names
from waveplan.sources.scratch import materialize, new_scratch_path
from waveplan.sql_fragments import DELEGATIONS_CTE, FIRST_WAVES_CTE


def table(spark, columns: str, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(columns.split(), row, strict=True)) for row in rows]
        )
    )


def make_parent_pointers() -> dict[int, int | None]:
    """Build a node-to-parent map: a long chain, a long cycle, a star, and random links with cycles and missing parents."""
    rng = random.Random(5)
    parents = {node: node + 1 for node in range(70)} | {
        node: 100 + (node - 93) % 37 for node in range(100, 137)
    }
    parents |= {
        node: rng.randrange(100, node) for node in range(137, 200)
    } | dict.fromkeys(range(200, 260), 3)
    for start in range(300, 600, 15):
        parents |= {
            node: rng.choice([None, *range(start, start + 15), 999])
            for node in range(start, start + 15)
        }
    return parents


def find_ancestors(parents: dict, node) -> tuple[list, bool]:
    """Return a node's ancestors, nearest first, and whether the traversal reached a cycle."""
    path = [node]
    while (parent := parents.get(path[-1])) is not None and parent not in path:
        path.append(parent)
    return path[1:], parent is not None


def make_sparse_graph() -> dict[str, set[str]]:
    """Build adjacency sets for a chain, a star, an isolated pair and a sparse random graph."""
    rng = random.Random(2)
    edges = (
        [(n, n + 1) for n in range(9)] + [(20, n) for n in range(21, 40)] + [(44, 45)]
    )
    edges += [rng.sample(range(50, 120), 2) for _ in range(75)]
    peers = defaultdict(set)
    for a, b in edges:
        peers[f"g{a}"].add(f"g{b}")
        peers[f"g{b}"].add(f"g{a}")
    return dict(peers)


def create_graph_source(spark, peers: dict, wave_members: list[dict]):
    grants = [grant(a.upper() + " ", b) for a in peers for b in peers[a] if a < b] * 2
    ignored_grants = [
        grant("g1", "g1"),
        grant(None, "g1"),
        grant("g1", "g20", permission_type="SendAs"),
    ]
    ignored_grants += [
        grant("service", name, trustee_recipient_type="MailUser") for name in peers
    ]
    return tables(
        spark, mailbox_permissions=grants + ignored_grants, wave_members=wave_members
    )


def test_chain_ends_match_sequential_traversal(spark):
    parents = make_parent_pointers()
    traversals = {
        node: find_ancestors(parents, node)
        for node, parent in parents.items()
        if parent is not None
    }
    expected = [
        (node, None, None) if has_cycle else (node, path[-1], len(path))
        for node, (path, has_cycle) in traversals.items()
    ]
    assert_same_rows(
        find_chain_ends(table(spark, "node parent", parents.items())), expected
    )


def test_descendants_are_counted_once_even_in_cycles(spark):
    parents = {
        node: None if parent == node else parent
        for node, parent in make_parent_pointers().items()
    }
    descendant_depths = defaultdict(dict)
    for node in parents:
        for depth, ancestor in enumerate(find_ancestors(parents, node)[0], start=1):
            descendant_depths[ancestor][node] = depth
    expected = [
        (
            node,
            list(depths.values()).count(1),
            len(depths),
            sum(descendant % 3 for descendant in depths),
            max(depths.values()),
        )
        for node, depths in descendant_depths.items()
        if node in parents
    ]
    nodes_df = table(
        spark,
        "node parent weight",
        [(node, parent, node % 3) for node, parent in parents.items()],
    )
    assert_same_rows(descendant_totals(nodes_df), expected)


def test_transitive_closure_returns_shortest_distances(spark):
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(20)] + [
        (rng.randrange(15, 45), rng.randrange(15, 45)) for _ in range(45)
    ]
    distances = np.full((45, 45), np.inf)
    distances[tuple(zip(*edges, strict=True))] = 1
    for intermediate in range(45):
        distances = np.minimum(
            distances, distances[:, [intermediate]] + distances[intermediate]
        )
    expected = [
        (a, b, int(depth))
        for (a, b), depth in np.ndenumerate(distances)
        if a != b and depth < np.inf
    ]
    assert_same_rows(transitive_closure(table(spark, "lower upper", edges)), expected)


def test_connected_components_of_long_chain_star_and_pairs(spark):
    edges = (
        [(n, n + 1) for n in range(400)]
        + [(999, n) for n in range(500, 700)]
        + [(800, 801), (803, 802)]
    )
    components = [range(401), [*range(500, 700), 999], (800, 801), (802, 803)]
    edges_df = table(spark, "guid peer", edges + [edge[::-1] for edge in edges])
    assert_same_rows(
        connected_components(edges_df),
        [(n, min(nodes), len(nodes)) for nodes in components for n in nodes],
    )


def test_sharding_high_degree_nodes_preserves_page_rank_and_labels(spark, monkeypatch):
    monkeypatch.setattr(adjacency, "EDGES_PER_SHARD", 3)
    peers = make_sparse_graph()
    targets = {a: [b for b in peers[a] if a < b] for a in peers}
    scores, labels = dict.fromkeys(peers, 1 / len(peers)), {
        node: node for node in peers
    }
    for _ in range(3):
        base_score = (
            0.15 + 0.85 * sum(scores[a] for a in peers if not targets[a])
        ) / len(peers)
        scores = {
            b: base_score
            + 0.85 * sum(scores[a] / len(targets[a]) for a in peers[b] if a < b)
            for b in peers
        }
        votes = {
            node: sorted(labels[voter] for voter in [node, *peers[node]])
            for node in peers
        }
        labels = {
            node: max(node_votes, key=node_votes.count)
            for node, node_votes in votes.items()
        }

    ranks_df = propagation.page_rank(
        table(spark, "sender receiver", [(a, b) for a in peers for b in targets[a]]), 3
    )
    assert_same_rows(ranks_df.select("guid", "score"), scores.items())
    edges_df = table(spark, "guid peer", [(a, b) for a in peers for b in peers[a]])
    assert_same_rows(propagation.propagate_labels(edges_df, 3), labels.items())


@pytest.mark.parametrize("threshold", ["0.8", "0.5"])
def test_similar_sets_finds_all_pairs_meeting_jaccard_threshold(spark, threshold):
    rng = random.Random(4)
    base_sets = [
        set(rng.sample(range(120), size)) for size in (3, 8, 9, 12, 20, 45, 90)
    ]
    sets = [
        rng.choice(base_sets) ^ set(rng.sample(range(120), rng.choice([0, 0, 1, 2, 5])))
        | {-1}
        for _ in range(150)
    ]
    expected = [
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in itertools.combinations(enumerate(sets), 2)
        if min(len(a), len(b)) >= 5
        and Fraction(len(a & b), len(a | b)) >= Fraction(threshold)
    ]
    memberships_df = table(
        spark,
        "owner member",
        [(i, item) for i, items in enumerate(sets) for item in items],
    )
    assert_same_rows(
        similar_sets(memberships_df, float(threshold), min_size=5), expected
    )


def test_wave_closure_matches_breadth_first_search(spark):
    peers = make_sparse_graph()
    members = {"g3", "g21", "g22", "g50", "g60", "g70", "unlinked"}
    source = create_graph_source(
        spark,
        peers,
        [*(member(name, 4) for name in members), member("G20", 4.5), member("g20", 7)],
    )
    expected, visited, frontier = [], set(members), members
    for hops in range(1, len(peers)):
        next_frontier = {
            node for node in peers if node not in visited and peers[node] & frontier
        }
        expected += [
            (node, hops, min(peers[node] & frontier), {"g20": Fraction(9, 2)}.get(node))
            for node in next_frontier
        ]
        visited, frontier = visited | next_frontier, next_frontier
    assert_same_rows(wave_closure(spark, source), expected)
    assert wave_closure(spark, source, wave=5).count() == 0


def test_wave_closure_traverses_long_chain_and_leaves_no_unused_scratch_data(spark):
    peers = {f"g{node:02}": {f"g{node + 1:02}"} for node in range(30)}
    scratch_dir = new_scratch_path(spark, "any").rpartition("/")[0]
    existing_names = list_names(spark, scratch_dir)
    closure_df = wave_closure(
        spark, create_graph_source(spark, peers, [member("g00", 4)])
    )
    assert_same_rows(
        closure_df,
        [(f"g{hops:02}", hops, f"g{hops - 1:02}", None) for hops in range(1, 31)],
    )
    assert set(list_names(spark, scratch_dir)) - set(existing_names) == {
        uri.split("/")[-2] for uri in closure_df.inputFiles()
    }


def test_waves_propagate_by_majority_vote_one_hop_at_a_time(spark):
    peers = make_sparse_graph()
    waves = {"g0": 3, "g8": 2, "g21": 5, "g22": 5, "g23": 1} | {
        f"g{n}": n % 4 + 1 for n in range(50, 120, 7)
    }
    source = create_graph_source(
        spark, peers, [*itertools.starmap(member, waves.items()), member("g0", 9)]
    )
    expected = {node: (None, None, None) for node in peers if node not in waves}
    for step in range(1, len(peers)):
        votes = {
            node: sorted(map(waves.get, peers[node] & waves.keys()))
            for node in peers.keys() - waves.keys()
        }
        new_assignments = {
            node: max(node_votes, key=node_votes.count)
            for node, node_votes in votes.items()
            if node_votes
        }
        expected |= {
            node: (wave, step, votes[node].count(wave))
            for node, wave in new_assignments.items()
        }
        waves |= new_assignments
    assert (None, None, None) in expected.values()
    assert_same_rows(
        spread_waves_to_unassigned(spark, source),
        [(node, *assignment) for node, assignment in expected.items()],
    )


def test_cluster_plan_isolates_large_clusters_and_balances_remaining_waves(
    spark, warehouse
):
    sizes = [90, 40, 20, 17, 9, 9, 8, 5, 5, 4, *[3] * 11, *[2] * 15]
    grants = [
        grant(f"c{i}.0", f"c{i}.{n}")
        for i, size in enumerate(sizes)
        for n in range(1, size)
    ]
    plan_df = plan_waves_by_cluster(
        spark, tables(spark, mailbox_permissions=grants), warehouse
    )
    cluster_counts = Counter(row[1:] for row in to_tuples(plan_df))
    assert sorted(
        (cluster_id, size, count)
        for (cluster_id, size, _), count in cluster_counts.items()
    ) == sorted((f"c{i}.0", size, size) for i, size in enumerate(sizes))
    wave_sizes = Counter(wave for _, _, wave in cluster_counts.elements())
    shared_wave_sizes = [wave_sizes[wave] for wave in range(3, 10)]
    assert (wave_sizes[1], wave_sizes[2], sum(shared_wave_sizes)) == (
        90,
        40,
        sum(sizes[2:]),
    )
    assert max(shared_wave_sizes) - min(shared_wave_sizes) <= 20
    assert_same_rows(
        warehouse.read(PROPOSAL_TABLE), plan_df.select("object_guid", "wave")
    )


def run_rebalance(
    spark, waves: dict[str, int], pairs: list[tuple], **options
) -> tuple[dict, int]:
    """Rebalance the waves, assert their sizes are balanced, and return the new assignments and cross-wave pair count."""
    wave_members = list(itertools.starmap(member, waves.items()))
    grants = list(itertools.starmap(grant, pairs))
    source = tables(
        spark,
        wave_members=wave_members,
        mailbox_permissions=grants,
        master_users=[],
        mailbox_stats=[],
    )
    proposed = dict(
        to_tuples(
            plan_waves_min_crossing(spark, source, **options).select(
                "object_guid", "wave"
            )
        )
    )
    mean_size = len(waves) / len(set(waves.values()))
    assert all(
        abs(wave_size - mean_size) <= 0.1 * mean_size
        for wave_size in Counter(proposed.values()).values()
    )
    return proposed, sum(
        proposed[trustee] != proposed[target] for trustee, target in pairs
    )


@pytest.mark.parametrize(("group_users", "moves"), [(2000, 8), (100, 8)])
def test_hub_with_grants_on_all_users_does_not_degrade_plan(spark, group_users, moves):
    """The hub's wave has capacity for four more pairs, although a fifth of that capacity would not fit even one."""
    waves = {f"u{i}": i // 2 % 4 + 1 for i in range(400)}
    pairs = [(f"u{i}", f"u{i + 1}") for i in range(0, 400, 2)] + [
        ("hub", name) for name in waves
    ]
    proposed, split_count = run_rebalance(
        spark, waves | {"hub": 1}, pairs, group_users=group_users
    )
    assert (
        split_count,
        sum(proposed[name] != wave for name, wave in waves.items()),
    ) == (300 - moves, moves)


def test_rebalancing_consolidates_teams_split_across_waves(spark):
    waves = {f"{team}.{i}": (team + i) % 4 + 1 for team in range(80) for i in range(6)}
    pairs = [
        (f"{team}.{a}", f"{team}.{b}")
        for team in range(80)
        for a, b in itertools.combinations(range(6), 2)
    ]
    assert run_rebalance(spark, waves, pairs, group_users=160)[1] == 0


def test_rebalancing_materializes_no_string_columns_and_counts_mutual_delegations_twice(
    spark, monkeypatch
):
    schemas = []

    def materialize_spy(df):
        schemas.append(df.schema.simpleString())
        return materialize(df)

    monkeypatch.setattr(rebalancing, "materialize", materialize_spy)
    wave_members = [member("a", 1), member("b", 2)]
    grants = [
        grant("a", "b"),
        grant("a", "b"),
        grant("B", "a"),
        grant("a", "unplanned"),
    ]
    source = tables(
        spark,
        wave_members=wave_members,
        mailbox_permissions=grants,
        master_users=[],
        mailbox_stats=[],
    )
    plan_df = plan_waves_min_crossing(spark, source, levels=1, passes=1)
    assert_same_rows(
        plan_df.select("object_guid", "split_before", "split_after"),
        [("a", 2, 2), ("b", 2, 2)],
    )
    assert schemas
    assert not any("string" in schema for schema in schemas)


def test_rebalancing_balances_waves_and_reduces_cross_wave_delegations(spark, sample):
    current = dict(fetch_sql_rows(f"WITH {FIRST_WAVES_CTE} FROM first_waves", sample))
    pairs = fetch_sql_rows(
        f"WITH {DELEGATIONS_CTE} SELECT DISTINCT trustee, target FROM delegations",
        sample,
    )
    rows = plan_waves_min_crossing(spark, sample).collect()
    proposed = {row.object_guid: row.wave for row in rows}
    assert (len(rows), proposed.keys(), set(proposed.values())) == (
        len(current),
        current.keys(),
        set(current.values()),
    )

    for get_weight in (lambda row: 1, lambda row: row.size_bytes):
        totals = np.array(
            [
                sum(get_weight(row) for row in rows if row.wave == wave)
                for wave in set(current.values())
            ]
        )
        assert np.abs(totals / totals.mean() - 1).max() < 0.11
    assigned_pairs = [(a, b) for a, b in pairs if a in current and b in current]
    splits_before, splits_after = (
        sum(plan[a] != plan[b] for a, b in assigned_pairs)
        for plan in (current, proposed)
    )
    assert (2 * splits_before, 2 * splits_after) == (
        sum(row.split_before for row in rows),
        sum(row.split_after for row in rows),
    )
    assert splits_after < 0.6 * splits_before


@pytest.mark.parametrize(
    "job",
    [
        plan_waves_by_cluster,
        plan_waves_min_crossing,
        wave_closure,
        spread_waves_to_unassigned,
    ],
)
def test_empty_graph_returns_no_rows(spark, empty, job):
    assert job(spark, empty).count() == 0


def test_rebalancing_handles_dirty_data(spark, messy):
    plan_df = plan_waves_min_crossing(spark, messy)
    expected = fetch_sql_rows(f"WITH {FIRST_WAVES_CTE} FROM first_waves", messy)
    assert_same_rows(plan_df.select("object_guid", "current_wave"), expected)
    assert plan_df.filter("wave IS NULL").count() == 0
