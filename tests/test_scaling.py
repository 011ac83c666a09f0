"""Tests for query plan scalability: skew handling, column pruning and avoiding Cartesian products."""

import inspect
import re
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    octet_length,
    spark_partition_id,
    zeroifnull,
)

from tests.builders import make_guid
from tests.comparison import assert_same_rows, to_tuples
from waveplan.catalog import JOBS_BY_TOPIC
from waveplan.functions.guids import pack_guid, unpack_guid
from waveplan.graph.adjacency import Adjacency
from waveplan.graph.similarity import similar_sets
from waveplan.operators import frames
from waveplan.operators.frames import skew_join, with_group_size
from waveplan.operators.ordering import (
    RANGE_ID_COLUMN,
    with_row_number,
    assign_range_ids,
    with_preceding_aggregates,
)
from waveplan.operators.waves import filter_edges_in_wave
from waveplan.plans.rescan import merge_rescan
from waveplan.reports.candidates import build_candidate_list, candidate_list
from waveplan.reports.history import wave_assignment_history
from waveplan.reports.progress import manager_rollup
from waveplan.reports.storage import largest_mailboxes_per_database
from waveplan.reports.top import top_targets
from waveplan.reports.transfers import wave_transfer_batches
from waveplan.sources.loads import load_append
from waveplan.sources.scratch import Stored
from waveplan.streaming.lookup import cluster_by_bucket, prefilter_by_batch_keys

NUM_ROWS = 60_000

READ_ONLY_JOBS = [
    job
    for job in JOBS_BY_TOPIC["Reports"] + JOBS_BY_TOPIC["Audits"]
    if "target" not in inspect.signature(job).parameters
]


@pytest.fixture(scope="module")
def skewed(cluster) -> DataFrame:
    """Return a DataFrame where a third of the rows share one key and a few have a null key."""
    return cluster.range(NUM_ROWS, numPartitions=16).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 'hub' WHEN id % 100 > 0 THEN string(id % 5000) END AS key",
        "md5(string(id)) AS text",
    )


def get_largest_task_share(df: DataFrame) -> float:
    partition_sizes = (
        df.groupBy(spark_partition_id())
        .agg(F.count("*").alias("rows"), F.max(F.hash(*df.columns)))
        .collect()
    )
    return max(size.rows for size in partition_sizes) / NUM_ROWS


def get_physical_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_output_and_shuffle_rows(df: DataFrame) -> tuple[int, float]:
    output_count = len(df.collect())
    return output_count, sum(
        map(
            float,
            re.findall(
                r"ShuffleQueryStage.*rowCount=([\d.E+]+)", get_physical_plan(df)
            ),
        )
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_when_joining_aggregate(skewed, how):
    totals = (
        skewed.groupBy("key")
        .count()
        .where("key <> 'hub'" if how == "left_anti" else "true")
    )
    assert get_largest_task_share(skewed.join(totals, "key", how)) >= 1 / 3
    assert get_largest_task_share(skew_join(skewed, totals, "key", how)) < 0.06
    assert_same_rows(
        skew_join(skewed, totals, "key", how), skewed.join(totals, "key", how)
    )


def test_similar_sets_distributes_identical_set_pairs_across_partitions(shuffling):
    memberships = shuffling.range(3000 * 10).selectExpr(
        "id DIV 10 AS owner", "id % 10 AS member"
    )
    pairs = similar_sets(memberships, threshold=0.8, min_size=10)
    partition_sizes = [
        count for _, count in pairs.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3000 * 2999 // 2
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_candidate_list_plan_limits_scans_and_exchanges(shuffling, sample):
    plan = (
        build_candidate_list(shuffling, sample)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    scans = Counter(re.findall(r"/(\w+)\.parquet", plan))
    assert scans["mailbox_permissions"] == scans["mailbox_stats"] == 1
    assert scans.total() <= 13
    assert plan.count("Exchange") <= 27


def test_adjacency_join_shuffles_frontier_but_not_edges(shuffling):
    edges = shuffling.range(1000).selectExpr("id AS peer", "id + 1 AS guid")
    with Adjacency(edges, near="peer", far="guid") as adjacency:
        neighbors = adjacency.join(shuffling.range(3).toDF("peer"))
        plan = neighbors._jdf.queryExecution().executedPlan().toString()
        assert plan.count("ENSURE_REQUIREMENTS") == 1
        assert_same_rows(neighbors, [(0, 1), (1, 2), (2, 3)])


def test_batch_key_prefilter_does_not_shuffle_lookup_table(shuffling):
    table = Stored(
        cluster_by_bucket(
            shuffling.range(NUM_ROWS).selectExpr("string(id) AS guid"), "guid"
        )
    ).rows
    filtered = prefilter_by_batch_keys(
        table, shuffling.range(5, 8).selectExpr("string(id) AS guid"), "guid"
    )
    assert "PushedFilters: [In(bucket" in get_physical_plan(filtered)
    assert "hashpartitioning(guid" not in get_physical_plan(filtered)
    assert {("5",), ("6",), ("7",)} <= set(to_tuples(filtered))
    assert filtered.count() < 6
    assert prefilter_by_batch_keys(table, table.limit(0), "guid").isEmpty()


def test_rescan_does_not_shuffle_grants_of_other_mailboxes(shuffling):
    stored = shuffling.range(5000).selectExpr(
        "id", "string(id % 1000) AS target_object_guid"
    )
    output_count, shuffled_count = count_output_and_shuffle_rows(
        merge_rescan(stored, stored.where("id < 10"))
    )
    assert output_count == 5000 - 50 + 10
    assert 0 < shuffled_count < 200


def test_wave_filter_does_not_shuffle_all_edges(shuffling):
    edges = shuffling.range(5000).selectExpr("id", "string(id % 1000) AS peer")
    members = shuffling.range(10).selectExpr("string(id) AS guid")
    output_count, shuffled_count = count_output_and_shuffle_rows(
        filter_edges_in_wave(edges, members, "peer")
    )
    assert output_count == 50
    assert 0 < shuffled_count < 200


@pytest.mark.parametrize(
    ("join", "how"), [("with_keys", "left_semi"), ("without_keys", "left_anti")]
)
def test_key_filters_handle_hash_collisions(spark, monkeypatch, join, how):
    monkeypatch.setattr(frames, "KEY_SLOTS", 8)
    df = spark.range(200).selectExpr(
        "string(nullif(id % 50, 0)) AS key", "id % 100 AS value"
    )
    keys = df.where("value % 50 < 4").select("key")
    assert_same_rows(getattr(frames, join)(df, keys, "key"), df.join(keys, "key", how))


def test_pack_guid_uses_16_bytes_for_canonical_guids_and_round_trips_any_string(spark):
    texts = [
        make_guid(1),
        make_guid(1).upper(),
        make_guid(1) + "\n",
        make_guid(1).replace("-", ""),
        "sixteen letters.",
        "é📦",
        "",
        None,
    ]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    packed = pack_guid(col("text"))
    assert_same_rows(
        df.select("text", unpack_guid(packed), octet_length(packed).eqNullSafe(16)),
        [(text, text, text == make_guid(1)) for text in texts],
    )


def test_with_group_size_avoids_partition_skew(skewed):
    assert get_largest_task_share(with_group_size(skewed, "key", "size")) < 0.06


def test_preceding_aggregates_match_window_and_split_hot_key(skewed):
    partitioned = assign_range_ids(skewed, [desc("text")], ["key"])
    assert (
        max(size for _, size in partitioned.groupBy(RANGE_ID_COLUMN).count().collect())
        < 0.06 * NUM_ROWS
    )
    actual = with_preceding_aggregates(
        partitioned,
        [desc("text")],
        ["key"],
        sums={"sum": col("id")},
        maxima={"max": col("id")},
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy(desc("text"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = skewed.select(
        "*",
        zeroifnull(F.sum("id").over(preceding_window)),
        F.max("id").over(preceding_window),
    )
    assert_same_rows(actual.drop(RANGE_ID_COLUMN), expected)


def test_global_row_numbers_are_contiguous(skewed):
    assert (
        with_row_number(skewed, "number", ["id"]).where("number = id + 1").count()
        == NUM_ROWS
    )


@pytest.mark.parametrize(
    "job",
    [candidate_list, wave_assignment_history, wave_transfer_batches, manager_rollup],
)
def test_results_do_not_depend_on_partitioning(spark, cluster, messy, job):
    assert_same_rows(job(cluster, messy), job(spark, messy))


@pytest.mark.parametrize("job", READ_ONLY_JOBS)
def test_plans_avoid_cartesian_products_nested_loop_joins_and_python_udfs(
    cluster, messy, job
):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas|InArrow",
        get_physical_plan(job(cluster, messy)),
    )


def test_scans_prune_unused_columns(spark, sample):
    plan = get_physical_plan(top_targets(spark, sample))
    assert "ReadSchema: struct<object_guid:string,enabled:boolean>" in plan
    assert "IsNotNull(enabled)" in plan


def test_largest_mailboxes_applies_window_limit_before_shuffle(cluster, sample):
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_physical_plan(largest_mailboxes_per_database(cluster, sample)),
    )


def test_task_retries_do_not_affect_results_or_metrics(spark, warehouse):
    def fail_on_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index and TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("executor lost")
            yield batch

    flaky = spark.range(NUM_ROWS, numPartitions=2).mapInArrow(
        fail_on_first_attempt, "id long"
    )
    stored = Stored(flaky, rows_seen=F.count("*"))
    assert (stored.metrics["rows_seen"], stored.rows.count()) == (NUM_ROWS, NUM_ROWS)
    assert warehouse.read(load_append(warehouse, "numbers", flaky)).count() == NUM_ROWS
    assert (
        with_row_number(flaky, "number", ["id"]).where("number = id + 1").count()
        == NUM_ROWS
    )
