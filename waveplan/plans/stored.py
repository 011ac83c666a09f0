"""Expose the warehouse tables written by loads, syncs and edits as report inputs."""

from pyspark.sql import DataFrame

from waveplan.plans import feeds
from waveplan.plans.rescan import GRANT_TABLE, merge_rescan
from waveplan.plans.staging import MASTER_TABLE, WAVE_TABLE
from waveplan.sources.deliveries import read_validated_table
from waveplan.sources.exports import Source, list_available_tables
from waveplan.sources.warehouse import TableNotFoundError, Warehouse

_REPORT_INPUTS = (
    MASTER_TABLE,
    WAVE_TABLE,
    GRANT_TABLE,
    feeds.PERMISSIONS.table,
    feeds.RECIPIENTS.table,
    feeds.MAILBOX_STATS.table,
)


def read_stored_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the warehouse's current report input tables as a source, omitting tables that were never loaded."""
    versions = filter(None, map(warehouse.find, _REPORT_INPUTS))
    return {
        version.table: warehouse.read(version)
        for version in versions
        if version.was_loaded
    }


def with_stored_tables(warehouse: Warehouse, source: Source) -> Source:
    """Combine the source with the tables from `read_stored_tables`, which take precedence.

    Permission files that are loaded but not yet merged replace the grants of the mailboxes they cover.
    """
    stored_tables = read_stored_tables(warehouse)
    if not stored_tables:
        raise TableNotFoundError(
            f"{warehouse.location} holds no table that reports read"
        )
    export_names = (
        name
        for name in list_available_tables(warehouse.spark, source)
        if name not in stored_tables
    )
    tables = {
        name: read_validated_table(warehouse.spark, source, name)
        for name in export_names
    } | stored_tables

    rescan = tables.pop(feeds.PERMISSIONS.table, None)
    grant_version = warehouse.find(GRANT_TABLE)
    if rescan is None or (
        grant_version
        and grant_version.notes.get("rescan")
        == warehouse.current(feeds.PERMISSIONS.table).number
    ):
        return tables
    return tables | {
        GRANT_TABLE: (
            merge_rescan(tables[GRANT_TABLE], rescan)
            if GRANT_TABLE in tables
            else rescan
        )
    }
