"""Streaming upsert of directory records that keeps the main user attributes current between full syncs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from waveplan.functions.text import key
from waveplan.operators.columns import nullify_falsy
from waveplan.operators.normalize import filter_user_accounts
from waveplan.sources.exports import read_table, stream_table
from waveplan.sources.loads import load_initial, load_upsert
from waveplan.sources.warehouse import Target, open_warehouse
from waveplan.streaming.lookup import cluster_by_bucket, prefilter_by_batch_keys
from waveplan.streaming.runner import Sink, run_stream

INITIAL_USERS = "users_before_stream"
CURRENT_USERS = "current_users"

_USER_ATTRIBUTES = (
    "user_principal_name",
    "distinguished_name",
    "department",
    "enabled",
    "when_changed",
)


def stream_directory_upsert(
    spark: SparkSession,
    source: str,
    target: Target = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert incoming accounts into a copy of `master_users`, keeping the latest record for each user.

    Rows are never deleted. `outcome` describes each row relative to the last full sync: `inserted`, `updated`,
    `untouched`, or `stale` if only older records have arrived.
    """
    guid = key("object_guid").alias("object_guid")
    attributes = struct(*_USER_ATTRIBUTES)
    warehouse = open_warehouse(spark, target)
    master_users = cluster_by_bucket(
        read_table(spark, source, "master_users").select(
            guid, attributes.alias("synced")
        ),
        "object_guid",
    )
    initial_users = warehouse.read(
        load_initial(
            warehouse, INITIAL_USERS, master_users.schema, lambda: master_users
        )
    )
    accounts = filter_user_accounts(
        stream_table(spark, source, "directory_users", files_per_batch)
    )
    latest_records = (
        nullify_falsy(accounts.select("object_guid", *_USER_ATTRIBUTES))
        .groupBy(guid)
        .agg(
            F.max(struct("when_changed", attributes.alias("record")))["record"].alias(
                "record"
            )
        )
    )

    def merge_with_initial_users(batch_df: DataFrame) -> DataFrame:
        outcome = expr("""CASE WHEN synced IS NULL THEN 'inserted'
                    WHEN synced.when_changed IS NULL OR record.when_changed >= synced.when_changed THEN 'updated'
                    ELSE 'stale' END""")
        return (
            batch_df.join(
                prefilter_by_batch_keys(initial_users, batch_df, "object_guid"),
                "object_guid",
                "left",
            )
            .withColumn("outcome", outcome)
            .withColumn("kept", expr("IF(outcome = 'stale', synced, record)"))
            .select("object_guid", "outcome", "kept.*")
        )

    untouched_users = initial_users.select(
        "object_guid", lit("untouched").alias("outcome"), "synced.*"
    )
    load_initial(
        warehouse,
        CURRENT_USERS,
        untouched_users.schema,
        lambda: untouched_users,
        key=["object_guid"],
    )
    run_stream(
        latest_records,
        warehouse,
        "directory_upsert",
        [Sink(CURRENT_USERS, load_upsert, merge_with_initial_users)],
        interval,
    )
    return warehouse.read(CURRENT_USERS)
