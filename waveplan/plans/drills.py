"""Recovery drills: inject a failure between a job's write and publish, restart it, and report what readers saw.

Run them to validate new storage before using it for the migration database. Each drill uses an isolated warehouse
under `spark.checkpoint.dir`.
"""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from waveplan.operators.frames import count_rows, union_all
from waveplan.plans import feeds
from waveplan.plans.staging import MASTER_TABLE, run_staging
from waveplan.plans.user_sync import (
    CHANGE_LOG_TABLE,
    read_staged_snapshot,
    sync_directory,
    sync_snapshot,
)
from waveplan.sources.exports import Source
from waveplan.sources.scratch import new_scratch_path
from waveplan.sources.warehouse import TableVersion, Warehouse


class InjectedFailure(RuntimeError):
    """Raised by a recovery drill to simulate a job failure."""


class FaultInjectingWarehouse(Warehouse):
    """Warehouse that fails on publishing `table` with the key `note` in its notes, after the rows are written."""

    def __init__(self, spark: SparkSession, location: str, table: str, note: str):
        super().__init__(spark, location)
        self._table, self._note = table, note

    def publish(
        self, previous: TableVersion, notes: dict | None = None, **changes
    ) -> TableVersion:
        if previous.table == self._table and self._note in (notes or {}):
            raise InjectedFailure(f"stopped by a drill before publishing {self._table}")
        return super().publish(previous, notes, **changes)


def refresh_staging_restart(spark: SparkSession, source: Source) -> DataFrame:
    """Fail a staging run during its fourth load, restart it, and return per-feed row counts after each run."""
    location = new_scratch_path(spark, "drill")
    with suppress(InjectedFailure):
        run_staging(
            FaultInjectingWarehouse(spark, location, feeds.MAILBOXES.table, "run_no"),
            source,
            in_parallel=False,
        )
    warehouse = Warehouse(spark, location)
    snapshots = {
        feed.name: {"rows_after_stop": warehouse.read(feed.table)}
        for feed in feeds.ALL_FEEDS
    }

    run_staging(warehouse, source)
    run_no_exprs = []
    for feed in feeds.ALL_FEEDS:
        version = warehouse.current(feed.table)
        snapshots[feed.name]["rows_after_restart"] = warehouse.read(version)
        run_no_exprs.append(when(col("feed") == feed.name, version.notes["run_no"]))
    loaded_in_run = coalesce(*run_no_exprs).alias("loaded_in_run")
    return count_rows("feed", snapshots).select(
        "feed", loaded_in_run, "rows_after_stop", "rows_after_restart"
    )


def sync_users_restart(spark: SparkSession, source: Source) -> DataFrame:
    """Fail a sync between publishing the change log and the master table, restart it, then sync again.

    Returns the change counts and master table counts for both completed syncs.
    """
    location = new_scratch_path(spark, "drill")
    with suppress(InjectedFailure):
        sync_directory(
            FaultInjectingWarehouse(spark, location, MASTER_TABLE, "sync_no"), source
        )
    warehouse = Warehouse(spark, location)
    sync_directory(warehouse, source)
    master_versions = [warehouse.current(MASTER_TABLE)]
    sync_snapshot(warehouse, read_staged_snapshot(warehouse))
    master_versions.append(warehouse.current(MASTER_TABLE))

    actions = {"inserted": "INSERT", "updated": "UPDATE", "deleted": "DELETE"}
    changes_by_sync = warehouse.read(CHANGE_LOG_TABLE).groupBy("sync_no")
    change_counts = changes_by_sync.agg(
        *(
            count_if(col("merge_action") == action).alias(name)
            for name, action in actions.items()
        )
    )
    master_counts = union_all(
        warehouse.read(version).agg(
            lit(version.notes["sync_no"]).alias("sync_no"),
            count("*").alias("master_rows"),
            count_distinct("id").alias("distinct_ids"),
        )
        for version in master_versions
    )
    return change_counts.join(master_counts, "sync_no", "right").fillna(0)
