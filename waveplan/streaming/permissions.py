"""Streaming jobs for the permission scan, which takes days and delivers some mailboxes twice."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from waveplan.functions.text import key
from waveplan.operators.grants import (
    delegation_edges,
    eligible_permissions,
    filter_enabled_endpoints,
    join_both_endpoints,
)
from waveplan.operators.waves import first_waves
from waveplan.reports.top import MIN_GRANTS
from waveplan.sources.exports import read_table, stream_table
from waveplan.sources.loads import load_batch, load_upsert
from waveplan.sources.warehouse import Target, open_warehouse
from waveplan.streaming.runner import Sink, deduplicate_stream, run_stream

DISTINCT_GRANTS = "distinct_grants"
CURRENT_TOP_TRUSTEES = "current_top_trustees"
CROSS_WAVE_ALERTS = "cross_wave_alerts"


def stream_permission_ingest(
    spark: SparkSession,
    source: str,
    target: Target = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a deduplicated table of grants with an occurrence count for each."""
    key_columns = [
        "target_object_guid",
        "trustee_identity",
        "permission_type",
        "assignment_type",
    ]
    grants = (
        stream_table(spark, source, "mailbox_permissions", files_per_batch)
        .groupBy(*(key(name).alias(name) for name in key_columns))
        .agg(
            F.min(key("trustee_object_guid")).alias("trustee_object_guid"),
            F.min("permission_identity").alias("first_permission_identity"),
            count("*").alias("times_seen"),
        )
    )
    warehouse = open_warehouse(spark, target)
    warehouse.create(DISTINCT_GRANTS, grants.schema, key=key_columns)
    run_stream(
        grants,
        warehouse,
        "permission_ingest",
        [Sink(DISTINCT_GRANTS, load_upsert)],
        interval,
    )
    return warehouse.read(DISTINCT_GRANTS)


def stream_top_trustees(
    spark: SparkSession,
    source: str,
    target: Target = None,
    min_count: int = MIN_GRANTS,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a table of enabled users with at least `min_count` eligible grants, updated after every batch."""
    users = read_table(spark, source, "master_users")
    grant_counts = (
        eligible_permissions(
            stream_table(spark, source, "mailbox_permissions", files_per_batch)
        )
        .groupBy(key("trustee_object_guid").alias("trustee_object_guid"))
        .agg(count("*").alias("target_count"))
        .filter(col("target_count") >= min_count)
    )

    def join_enabled_users(trustees: DataFrame) -> DataFrame:
        return filter_enabled_endpoints(
            trustees, users, "trustee", "user_principal_name"
        ).selectExpr(
            "trustee_object_guid",
            "trustee_user_principal_name AS user_principal_name",
            "target_count",
        )

    warehouse = open_warehouse(spark, target)
    warehouse.create(
        CURRENT_TOP_TRUSTEES,
        join_enabled_users(grant_counts).schema,
        key=["trustee_object_guid"],
    )
    run_stream(
        grant_counts,
        warehouse,
        "top_trustees",
        [Sink(CURRENT_TOP_TRUSTEES, load_upsert, join_enabled_users)],
        interval,
    )
    return warehouse.read(CURRENT_TOP_TRUSTEES)


def stream_cross_wave_alerts(
    spark: SparkSession,
    source: str,
    target: Target = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append one alert for each newly seen delegation whose trustee and target are in different waves."""
    waves = first_waves(read_table(spark, source, "wave_members"))
    edges = delegation_edges(
        stream_table(spark, source, "mailbox_permissions", files_per_batch)
    )
    new_delegations = deduplicate_stream(
        edges.select(
            "trustee", "target", key("permission_type").alias("permission_type")
        )
    )

    def build_alerts(delegations: DataFrame) -> DataFrame:
        cross_wave_delegations = join_both_endpoints(delegations, waves).filter(
            "trustee_wave <> target_wave"
        )
        return cross_wave_delegations.selectExpr(
            "trustee AS trustee_object_guid",
            "target AS target_object_guid",
            "permission_type",
            "trustee_wave",
            "target_wave",
            "IF(trustee_wave < target_wave, 'trustee', 'target') AS moves_first",
        )

    warehouse = open_warehouse(spark, target)
    warehouse.create(CROSS_WAVE_ALERTS, build_alerts(new_delegations).schema)
    run_stream(
        new_delegations,
        warehouse,
        "cross_wave_alerts",
        [Sink(CROSS_WAVE_ALERTS, load_batch, build_alerts)],
        interval,
    )
    return warehouse.read(CROSS_WAVE_ALERTS)
