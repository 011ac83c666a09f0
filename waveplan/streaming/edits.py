"""Streaming jobs for planners' wave edits, which may be duplicated or arrive days late."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, zeroifnull

from waveplan.functions.text import key
from waveplan.operators.waves import (
    get_valid_edits,
    count_assignments,
    edit_rejection_reason,
    replay_edits,
)
from waveplan.sources.exports import read_table, stream_table
from waveplan.sources.loads import load_batch, load_initial, load_replace, load_upsert
from waveplan.sources.warehouse import Target, open_warehouse
from waveplan.streaming.lookup import (
    BUCKET_COLUMN,
    cluster_by_bucket,
    prefilter_by_batch_keys,
)
from waveplan.streaming.runner import Sink, deduplicate_stream, run_stream

INITIAL_PLAN = "plan_before_edits"
CURRENT_PLAN = "current_plan"
ACCEPTED_EDITS = "accepted_edits"
SKIPPED_EDITS = "skipped_edits"
DAILY_EDIT_ACTIVITY = "edit_activity"


def stream_wave_edits(
    spark: SparkSession,
    source: str,
    target: Target = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the current plan by applying all edits received so far in event-time order.

    A late-arriving edit can change the effect of subsequent ones, so accepted edits are persisted and each batch
    replays the affected users' edit history against the initial plan. Rejected edits are stored with a reason.
    """
    edits = deduplicate_stream(
        stream_table(spark, source, "wave_edits", files_per_batch)
    )
    warehouse = open_warehouse(spark, target)
    assignments = cluster_by_bucket(
        count_assignments(read_table(spark, source, "wave_members")), "guid"
    )
    initial_plan = warehouse.read(
        load_initial(warehouse, INITIAL_PLAN, assignments.schema, lambda: assignments)
    )
    load_initial(
        warehouse,
        CURRENT_PLAN,
        initial_plan.drop(BUCKET_COLUMN).schema,
        lambda: initial_plan.drop(BUCKET_COLUMN),
        key=["guid"],
    )

    def get_skipped_edits(batch_df: DataFrame) -> DataFrame:
        return batch_df.withColumn("reason", edit_rejection_reason()).filter(
            "reason IS NOT NULL"
        )

    def get_accepted_edits(batch_df: DataFrame) -> DataFrame:
        return cluster_by_bucket(get_valid_edits(batch_df), "guid")

    def replay_edits_for_batch(batch_df: DataFrame) -> DataFrame:
        affected_users = batch_df.select(key("object_guid").alias("guid"))
        return replay_edits(
            prefilter_by_batch_keys(initial_plan, affected_users, "guid"),
            prefilter_by_batch_keys(
                warehouse.read(ACCEPTED_EDITS), affected_users, "guid"
            ),
        )

    warehouse.create(SKIPPED_EDITS, get_skipped_edits(edits).schema)
    warehouse.create(ACCEPTED_EDITS, get_accepted_edits(edits).schema)
    sinks = [
        Sink(SKIPPED_EDITS, load_batch, get_skipped_edits),
        Sink(
            ACCEPTED_EDITS,
            partial(load_batch, sorted_by=BUCKET_COLUMN),
            get_accepted_edits,
        ),
        Sink(CURRENT_PLAN, load_upsert, replay_edits_for_batch),
    ]
    run_stream(edits, warehouse, "wave_edits", sinks, interval)
    return warehouse.read(CURRENT_PLAN).withColumnRenamed("guid", "object_guid")


def stream_edit_activity(
    spark: SparkSession,
    source: str,
    target: Target = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain edit counts per wave and day. Late-arriving edits count toward the day they were made."""
    edits = deduplicate_stream(
        stream_table(spark, source, "wave_edits", files_per_batch).drop(
            "object_guid", "planner"
        )
    )
    count_conditions = {
        "edit_count": lit(True),
        "add_count": key("edit_kind") == "add",
        "set_count": key("edit_kind") == "set",
        "late_count": expr("received_at > edited_at + INTERVAL 1 HOUR"),
    }
    increments = edits.select(
        col("edited_at").cast("date").alias("edit_day"),
        "wave",
        *(
            zeroifnull(condition.cast("long")).alias(name)
            for name, condition in count_conditions.items()
        ),
        col("edited_at").alias("last_edited_at"),
    )
    warehouse = open_warehouse(spark, target)

    def merge_daily_totals(batch_df: DataFrame) -> DataFrame:
        grouped = batch_df.unionByName(warehouse.read(DAILY_EDIT_ACTIVITY)).groupBy(
            "edit_day", "wave"
        )
        return grouped.agg(
            *(F.sum(name).alias(name) for name in count_conditions),
            F.max("last_edited_at").alias("last_edited_at"),
        )

    warehouse.create(DAILY_EDIT_ACTIVITY, increments.schema)
    run_stream(
        increments,
        warehouse,
        "edit_activity",
        [Sink(DAILY_EDIT_ACTIVITY, load_replace, merge_daily_totals)],
        interval,
    )
    return warehouse.read(DAILY_EDIT_ACTIVITY)
