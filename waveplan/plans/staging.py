"""Load raw exports and input files into the staging tables."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from waveplan import schemas
from waveplan.functions.text import key
from waveplan.operators.constraints import screen
from waveplan.operators.frames import count_rows, skew_join
from waveplan.operators.mailboxes import CLOUD_ORG, ONPREM_ORG
from waveplan.operators.normalize import DIRECTORY_ORG
from waveplan.plans import feeds, overviews
from waveplan.plans.feeds import Feed
from waveplan.plans.parallel import run_together
from waveplan.sources.exports import Source
from waveplan.sources.loads import load_screened, require_columns, write_rows
from waveplan.sources.warehouse import Target, TableVersion, Warehouse, open_warehouse

log = logging.getLogger(__name__)

MASTER_TABLE = "master_users"
WAVE_TABLE = "wave_members"

# Tables created in every migration database. The batches table (a proposed plan) is created on its first load.
DATABASE_TABLES = {
    MASTER_TABLE: schemas.MASTER_USERS,
    WAVE_TABLE: schemas.WAVE_MEMBERS,
} | {feed.table: feed.schema for feed in feeds.ALL_FEEDS if feed is not feeds.BATCHES}

_LOAD_LOG = "_load_log"
_STAGING_RUNS = "_staging_runs"


def initialize_database(
    spark: SparkSession, target: Target, database: str | None = None
) -> Warehouse:
    """Create any missing tables. If `database` is set, also register the tables in the Spark catalog."""
    warehouse = open_warehouse(spark, target)
    for table, schema in DATABASE_TABLES.items():
        warehouse.create(table, schema)
    if database:
        warehouse.register(database)
    return warehouse


def load_feed(warehouse: Warehouse, source: Source, feed: Feed) -> TableVersion:
    """Read, normalize and validate a feed, then overwrite its table. Invalid rows are quarantined."""
    return _load_feed_inputs(
        warehouse, feed, _read_feed_inputs(warehouse, source, feed)
    )


def load_feeds(warehouse: Warehouse, source: Source, chosen: Sequence[Feed]) -> None:
    """Load several feeds in parallel. Nothing is loaded if any feed's column names have drifted."""
    load_tasks = [
        partial(
            _load_feed_inputs,
            warehouse,
            feed,
            _read_feed_inputs(warehouse, source, feed),
        )
        for feed in chosen
    ]
    run_together(warehouse.spark, load_tasks)


def read_load_log(warehouse: Warehouse) -> DataFrame:
    """Return every feed load attempt and its outcome."""
    schema = "feed string, event string, error string, at timestamp"
    return warehouse.spark.read.json(warehouse.path(f"{_LOAD_LOG}/*/*.json"), schema)


def run_staging(
    warehouse: Warehouse,
    source: Source,
    chosen: Sequence[Feed] = feeds.ALL_FEEDS,
    in_parallel: bool = True,
    resume: bool = True,
) -> dict[str, list[DataFrame]]:
    """Load the chosen feeds and return their inputs. Nothing is loaded if any feed's column names have drifted.

    If the last run was interrupted, `resume` skips the feeds it already loaded from identical input. Each table
    commits the refresh number, run number and input fingerprint atomically with its rows, so a load is either
    committed and recorded as complete, or not visible at all.
    """
    spark = warehouse.spark
    fingerprints = run_together(
        spark, [partial(feed.fingerprint, spark, source) for feed in chosen]
    )
    feed_inputs = run_together(
        spark, [partial(_read_feed_inputs, warehouse, source, feed) for feed in chosen]
    )
    initialize_database(spark, warehouse)
    table_metadata = [
        warehouse.create(feed.table, feed.schema).notes for feed in chosen
    ]

    run_journal = warehouse.journal(_STAGING_RUNS)
    last_run = run_journal.latest()[1] or {"refresh_no": 0, "finished": True}
    if last_run["finished"] or not resume:
        run = {"refresh_no": last_run["refresh_no"] + 1, "run_no": 1}
    else:
        run = {"refresh_no": last_run["refresh_no"], "run_no": last_run["run_no"] + 1}

    run_journal.append(run | {"finished": False})
    load_tasks = [
        partial(
            _load_feed_inputs, warehouse, feed, inputs, run | {"input": fingerprint}
        )
        for feed, inputs, fingerprint, notes in zip(
            chosen, feed_inputs, fingerprints, table_metadata, strict=True
        )
        if (notes.get("refresh_no"), notes.get("input"))
        != (run["refresh_no"], fingerprint)
    ]
    if in_parallel:
        run_together(spark, load_tasks)
    else:
        for task in load_tasks:
            task()
    run_journal.append(run | {"finished": True})
    return {feed.name: inputs for feed, inputs in zip(chosen, feed_inputs, strict=True)}


def refresh_staging(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    resume: bool = True,
    directory_org: str = DIRECTORY_ORG,
    onprem_org: str = ONPREM_ORG,
    cloud_org: str = CLOUD_ORG,
) -> DataFrame:
    """Load all seven feeds and return the read, skipped, quarantined and loaded row counts for reconciliation.

    When resuming an interrupted run, a completed feed is reloaded only if its export changed. The four counts are
    computed independently, so lost rows show up as a mismatch. `rows_loaded` is the table's row count after the
    load. For recipients, this includes previously loaded organizations that are absent from the current input.
    """
    warehouse = open_warehouse(spark, target)
    configured_feeds = feeds.configure_for_organizations(
        feeds.ALL_FEEDS, directory_org, onprem_org, cloud_org
    )
    inputs = run_staging(warehouse, source, configured_feeds, resume=resume)
    stages = {
        feed.name: {
            "rows_read": inputs[feed.name][0],
            "rows_skipped": (
                feed.skipped(*inputs[feed.name]) if feed.skipped else spark.range(0)
            ),
            "rows_quarantined": warehouse.quarantine(feed.table),
            "rows_loaded": warehouse.read(feed.table),
        }
        for feed in configured_feeds
    }
    return count_rows("feed", stages)


def stage_directory_users(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    organization: str = DIRECTORY_ORG,
    attributes: Sequence[str] | None = None,
) -> DataFrame:
    """Stage directory accounts with string GUIDs, flattened arrays and their expected cloud immutable ID.

    If `attributes` is given, all other columns are left null.
    """
    feed = feeds.DIRECTORY_USERS.configured(
        organization=organization, attributes=attributes
    )
    return _stage_feed(spark, source, target, feed).selectExpr(
        *overviews.DIRECTORY_USERS
    )


def stage_cloud_users(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Stage active and deleted cloud accounts, flattening their licenses and adding the tenant to each row."""
    return _stage_feed(spark, source, target, feeds.CLOUD_USERS)


def stage_recipients(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    cloud_org: str = CLOUD_ORG,
) -> DataFrame:
    """Stage mail recipients as string columns for the organizations in the input."""
    feed = feeds.RECIPIENTS.configured(cloud_org=cloud_org)
    return _stage_feed(spark, source, target, feed).selectExpr(*overviews.RECIPIENTS)


def stage_mailboxes(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    keep_other_organizations: bool = False,
) -> DataFrame:
    """Stage mailbox settings as strings, overwriting the whole table or only the organizations in the input."""
    feed = replace(feeds.MAILBOXES, by_organization=keep_other_organizations)
    return _stage_feed(spark, source, target, feed).selectExpr(*overviews.MAILBOXES)


def stage_mailbox_stats(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    organization: str = ONPREM_ORG,
) -> DataFrame:
    """Stage mailbox statistics for mounted databases, parsing size strings into bytes and gigabytes."""
    return _stage_feed(
        spark, source, target, feeds.MAILBOX_STATS.configured(organization=organization)
    )


def load_permission_csv(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Load the permission CSV files. Invalid lines are quarantined with their file, line number and reason."""
    return _stage_feed(spark, source, target, feeds.PERMISSIONS)


def load_batch_csv(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Load a proposed wave plan from the batch CSV files. Invalid lines are quarantined."""
    return _stage_feed(spark, source, target, feeds.BATCHES)


def _stage_feed(
    spark: SparkSession, source: Source, target: Target, feed: Feed
) -> DataFrame:
    warehouse = open_warehouse(spark, target)
    return warehouse.read(load_feed(warehouse, source, feed))


def _read_feed_inputs(
    warehouse: Warehouse, source: Source, feed: Feed
) -> list[DataFrame]:
    try:
        return feed.inputs(warehouse.spark, source)
    except Exception as error:
        _log_load_event(warehouse, feed, "refused", error)
        raise


def _load_feed_inputs(
    warehouse: Warehouse, feed: Feed, inputs: list[DataFrame], notes: dict | None = None
) -> TableVersion:
    """Load a feed's inputs. A standalone load clears the input fingerprint so a resumed run won't skip the feed."""
    _log_load_event(warehouse, feed, "attempted")
    try:
        version = warehouse.create(feed.table, feed.schema)
        df = feed.normalize(*inputs, **feed.options)
        require_columns(
            feed.table,
            version.schema.names,
            [name for name in df.columns if name not in feed.evidence],
        )
        retained_folders = (
            _preserve_other_organizations(warehouse, version, df)
            if feed.by_organization
            else []
        )
        version = load_screened(
            warehouse,
            version,
            screen(df, version.schema),
            retained_folders,
            notes or {"input": None},
        )
    except Exception as error:
        _log_load_event(warehouse, feed, "failed", error)
        raise
    _log_load_event(warehouse, feed, "succeeded")
    return version


def _log_load_event(
    warehouse: Warehouse, feed: Feed, event: str, error: Exception | None = None
) -> None:
    error_message = None if error is None else f"{event}: {error}"
    log.log(
        logging.ERROR if error_message else logging.INFO,
        "load of %s %s",
        feed.name,
        error_message or event,
    )
    entry = {
        "feed": feed.name,
        "event": event,
        "error": error_message,
        "at": datetime.now(UTC).isoformat(),
    }
    warehouse.journal(f"{_LOAD_LOG}/{feed.name}").append(entry)


def _preserve_other_organizations(
    warehouse: Warehouse, version: TableVersion, incoming: DataFrame
) -> list[str]:
    """Copy the existing rows of organizations absent from `incoming` and return the folders to retain."""
    if not version.folders:
        return []
    join_key = coalesce(key("source_organization"), lit("")).alias("_organization")
    existing = warehouse.read(version).select("*", join_key)
    retained = skew_join(
        existing, incoming.select(join_key).distinct(), "_organization", "left_anti"
    )
    return [write_rows(warehouse, version, retained.drop("_organization"))]
