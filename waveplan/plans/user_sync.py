"""Synchronize the master user table with the directory.

A sync has two steps: append every change to the change log, then rebuild the master table from that log
alone. Both tables record their last sync number. If the log is ahead of the master table, a sync was
interrupted between the steps and can be completed by replaying the log.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import IntegerType, StructType

from waveplan import schemas
from waveplan.operators.constraints import screen, filter_valid_rows
from waveplan.operators.merge import (
    KeyCheck,
    apply_changes,
    assign_ids,
    diff_attributes,
    check_keys,
    compute_sync_changes,
)
from waveplan.operators.normalize import DIRECTORY_ORG
from waveplan.plans import feeds, overviews
from waveplan.plans.parallel import run_together
from waveplan.plans.staging import MASTER_TABLE, load_feed
from waveplan.sources.deliveries import read_validated_table
from waveplan.sources.exports import Source, read_table
from waveplan.sources.loads import SecondPass, load_initial, load_replace, load_screened
from waveplan.sources.scratch import materialize_wide
from waveplan.sources.warehouse import Target, TableVersion, Warehouse, open_warehouse

log = logging.getLogger(__name__)

CHANGE_LOG_TABLE = "user_changes"


class InvalidSnapshotError(ValueError):
    """Raised before any write when an entire snapshot is rejected. `check` holds the validation counts."""

    def __init__(self, check: KeyCheck):
        super().__init__(
            f"refusing a snapshot of {check.snapshot_rows} rows "
            f"with {check.null_keys} null and {check.surplus_keys} repeated keys"
        )
        self.check = check


def log_changes(
    warehouse: Warehouse,
    snapshot: DataFrame,
    allow_empty: bool = False,
    fingerprint: str | None = None,
) -> TableVersion:
    """Validate a snapshot and log its changes to the master table. Rows exceeding column widths are quarantined.

    An empty snapshot would delete every user, so it requires `allow_empty`. The log records the `fingerprint`
    of the export that the snapshot came from.
    """
    master = warehouse.current(MASTER_TABLE)
    users = warehouse.read(master)
    key_check, last_id = run_together(
        warehouse.spark,
        [partial(check_keys, snapshot), partial(_get_max_issued_id, master, users)],
    )
    if (
        key_check.null_keys
        or key_check.surplus_keys
        or not (key_check.snapshot_rows or allow_empty)
    ):
        raise InvalidSnapshotError(key_check)

    sync_no = master.notes.get("sync_no", 0) + 1
    changes = compute_sync_changes(users, screen(snapshot, master.schema)).withColumn(
        "sync_no", lit(sync_no)
    )
    id_assignment = SecondPass(
        col("merge_action") == "INSERT", partial(assign_ids, last_id=last_id)
    )
    change_log = warehouse.create(CHANGE_LOG_TABLE, _build_change_log_schema(master))
    metadata = {"sync_no": sync_no, "last_id_before": last_id, "input": fingerprint}
    return load_screened(
        warehouse,
        change_log,
        changes,
        keep=change_log.folders,
        notes=metadata,
        second_pass=id_assignment,
    )


def read_latest_changes(warehouse: Warehouse) -> DataFrame:
    """Return the change log rows for the most recently logged sync."""
    return warehouse.accepted(CHANGE_LOG_TABLE)


def apply_pending_sync(warehouse: Warehouse) -> bool:
    """Commit a logged but unapplied sync to the master table. Return whether a sync was pending."""
    change_log = warehouse.find(CHANGE_LOG_TABLE)
    logged_sync_no = change_log.notes.get("sync_no", 0) if change_log else 0
    if not logged_sync_no or logged_sync_no == warehouse.current(
        MASTER_TABLE
    ).notes.get("sync_no"):
        return False
    changes = read_latest_changes(warehouse)
    last_id = (
        change_log.notes["last_id_before"]
        + changes.filter("merge_action = 'INSERT'").count()
    )
    users = apply_changes(changes, warehouse.quarantine(CHANGE_LOG_TABLE))
    load_replace(
        warehouse,
        MASTER_TABLE,
        users,
        notes={"sync_no": logged_sync_no, "last_id": last_id},
    )
    return True


def sync_snapshot(
    warehouse: Warehouse,
    snapshot: DataFrame,
    allow_empty: bool = False,
    fingerprint: str | None = None,
) -> None:
    """Sync the master table to a snapshot that has the same columns except `id`."""
    apply_pending_sync(warehouse)
    log_changes(warehouse, snapshot, allow_empty, fingerprint)
    apply_pending_sync(warehouse)


def read_staged_snapshot(
    warehouse: Warehouse, table: str = feeds.DIRECTORY_USERS.table
) -> DataFrame:
    """Read the staged accounts, including quarantined ones, which still exist and must not be deleted."""
    return warehouse.read(table).unionByName(
        warehouse.quarantine(table), allowMissingColumns=True
    )


def seed_master(warehouse: Warehouse, source: Source) -> TableVersion:
    """Seed the master table from the source's `master_users`, unless it has already been loaded."""
    return load_initial(
        warehouse,
        MASTER_TABLE,
        schemas.MASTER_USERS,
        lambda: read_validated_table(warehouse.spark, source, "master_users"),
    )


def try_sync(
    warehouse: Warehouse,
    snapshot: DataFrame,
    strict: bool,
    fingerprint: str | None = None,
) -> bool:
    """Run `sync_snapshot`. On an invalid snapshot, log the error and return False, or re-raise if `strict`."""
    try:
        sync_snapshot(warehouse, snapshot, fingerprint=fingerprint)
    except InvalidSnapshotError as error:
        log.error("%s; the master is unchanged", error)
        if strict:
            raise
        return False
    return True


def sync_directory(
    warehouse: Warehouse,
    source: Source,
    strict: bool = True,
    organization: str = DIRECTORY_ORG,
) -> bool:
    """Stage the directory export and sync the master table to it with `try_sync`.

    An interrupted sync is completed first. If it came from the same export, no further sync is needed.
    """
    feed = feeds.DIRECTORY_USERS.configured(organization=organization)
    fingerprint = feed.fingerprint(warehouse.spark, source)
    if (
        apply_pending_sync(warehouse)
        and warehouse.current(CHANGE_LOG_TABLE).notes.get("input") == fingerprint
    ):
        return True
    load_tasks = [
        partial(seed_master, warehouse, source),
        partial(load_feed, warehouse, source, feed),
    ]
    run_together(warehouse.spark, load_tasks)
    return try_sync(warehouse, read_staged_snapshot(warehouse), strict, fingerprint)


def sync_users(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    strict: bool = False,
    organization: str = DIRECTORY_ORG,
) -> DataFrame:
    """Update matched users, insert new users with new IDs, delete missing users and return the master table.

    A snapshot that is empty or has null or duplicate keys changes nothing. With `strict`, it also raises an error.
    """
    warehouse = open_warehouse(spark, target)
    sync_directory(warehouse, source, strict, organization)
    return warehouse.read(MASTER_TABLE).selectExpr(*overviews.MASTER_USERS)


def sync_user_changes(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    strict: bool = False,
    organization: str = DIRECTORY_ORG,
) -> DataFrame:
    """Sync like `sync_users`, but return the change log: each key's merge action and main old and new values."""
    warehouse = open_warehouse(spark, target)
    if sync_directory(warehouse, source, strict, organization):
        changes = read_latest_changes(warehouse)
    else:
        changes = warehouse.scan(
            _build_change_log_schema(warehouse.current(MASTER_TABLE)), []
        )
    output_columns = (
        "user_principal_name",
        "department",
        "city",
        "enabled",
        "when_changed",
    )
    return changes.selectExpr(
        "object_guid",
        "merge_action",
        "old.id AS old_id",
        *(
            f"{image}.{name} AS {image}_{name}"
            for image in ("old", "new")
            for name in output_columns
        ),
    )


def user_attribute_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Preview which attribute values a sync would change, since the change log marks every match as an update."""
    snapshot = filter_valid_rows(
        feeds.DIRECTORY_USERS.rows(spark, source), schemas.MASTER_USERS
    )
    key_dependent_columns = ("object_guid", "id", "expected_immutable_id")
    attributes = [
        name for name in schemas.MASTER_USERS.names if name not in key_dependent_columns
    ]
    return materialize_wide(
        diff_attributes(read_table(spark, source, "master_users"), snapshot, attributes)
    )


def _build_change_log_schema(master: TableVersion) -> StructType:
    return schemas.table(
        schemas.columns(IntegerType(), "sync_no"),
        schemas.columns(schemas.TEXT, "object_guid merge_action"),
        schemas.columns(master.schema.toNullable(), "old new"),
    )


def _get_max_issued_id(master: TableVersion, users: DataFrame) -> int:
    """Return the highest ID ever issued. Prefer the table metadata, since a sync may have deleted that user."""
    if "last_id" in master.notes:
        return master.notes["last_id"]
    return users.agg(F.max("id")).first()[0] or 0
