"""Bulk loads into warehouse tables. Columns are matched by name and validated before anything is written."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructField, StructType

from waveplan.operators.constraints import REASON_COLUMN
from waveplan.session import WIDE_TABLE_SETTINGS, default_settings
from waveplan.sources.files import exists
from waveplan.sources.warehouse import TableVersion, Warehouse

log = logging.getLogger(__name__)

# Tiered compaction: once an incrementally loaded table has this many folders at one level, they are merged into one
# at the next. The folder count and the rewrites per row therefore grow logarithmically with the number of batches.
FOLDERS_PER_MERGE = 8


class ColumnMismatch(ValueError):
    """Raised when the input's column names do not match the table's.

    `differences` holds `(name, side)` for each name found only in the `table` or only in the `input`.
    """

    def __init__(self, table: str, differences: list[tuple[str, str]]):
        details = ", ".join(
            f"{name} (only in the {side})" for name, side in differences
        )
        super().__init__(f"the columns do not match those of {table}: {details}")
        self.differences = differences


class SecondPass(NamedTuple):
    """A transform for the few accepted rows matching `needed`. It runs after the write to avoid rereading the input."""

    needed: Column
    finish: Callable[[DataFrame], DataFrame]


def require_columns(
    table: str, expected: Sequence[str], actual: Sequence[str], partial: bool = False
) -> None:
    """Validate that column names match (case-sensitive, any order, no duplicates). `partial` allows missing columns."""
    differences = (
        [] if partial else [(name, "table") for name in expected if name not in actual]
    )
    differences += [
        (name, "input")
        for i, name in enumerate(actual)
        if name not in expected or name in actual[:i]
    ]
    if differences:
        raise ColumnMismatch(table, differences)


def write_rows(
    warehouse: Warehouse,
    version: TableVersion,
    rows: DataFrame,
    partial: bool = False,
    partition_by: str | None = None,
) -> str:
    """Conform rows to the table's schema and write them to a new, unpublished folder."""
    require_columns(version.table, version.schema.names, rows.columns, partial)
    # Spark fills a missing column with nulls only if it is nullable, so required columns cannot be omitted.
    write_schema = StructType(
        [
            StructField(f.name, f.dataType, f.nullable or f.name in rows.columns)
            for f in version.schema
        ]
    )
    folder = warehouse.new_data_folder(version.table)
    rows.to(write_schema).write.parquet(
        warehouse.path(folder),
        partitionBy=partition_by,
        compression=_get_compression_codec(warehouse),
    )
    return folder


def load_replace(
    warehouse: Warehouse,
    table: str,
    rows: DataFrame,
    notes: dict | None = None,
    partial: bool = False,
) -> TableVersion:
    """Overwrite a table, creating it with the schema of `rows` if it does not exist."""
    version = warehouse.find(table) or TableVersion(table, 0, rows.schema)
    return warehouse.publish(
        version, notes, folders=[write_rows(warehouse, version, rows, partial)]
    )


def load_partitioned(
    warehouse: Warehouse, table: str, rows: DataFrame, partition_column: str
) -> TableVersion:
    """Overwrite a table, partitioning the data by `partition_column`."""
    version = warehouse.find(table) or TableVersion(table, 0, rows.schema)
    return warehouse.publish(
        version,
        folders=[write_rows(warehouse, version, rows, partition_by=partition_column)],
    )


def load_append(
    warehouse: Warehouse,
    table: str,
    rows: DataFrame,
    notes: dict | None = None,
    partial: bool = False,
) -> TableVersion:
    """Append rows without rewriting existing data. A missing table is created with the schema of `rows`."""
    version = warehouse.find(table) or TableVersion(table, 0, rows.schema)
    folder = write_rows(warehouse, version, rows, partial)
    return warehouse.publish(version, notes, folders=[*version.folders, folder])


def load_batch(
    warehouse: Warehouse,
    table: str,
    rows: DataFrame,
    notes: dict | None = None,
    sorted_by: str | None = None,
) -> TableVersion:
    """Append one of many batches, periodically compacting the newest folders into optionally sorted files."""
    version = warehouse.current(table)
    folders = [*version.folders, write_rows(warehouse, version, rows)]
    batch_count = writes_at_level = version.notes.get("batches", 0) + 1
    while writes_at_level % FOLDERS_PER_MERGE == 0:
        recent_df = warehouse.read(
            replace(version, folders=folders[-FOLDERS_PER_MERGE:])
        )
        compacted_df = (
            recent_df.sortWithinPartitions(sorted_by) if sorted_by else recent_df
        )
        folders[-FOLDERS_PER_MERGE:] = [write_rows(warehouse, version, compacted_df)]
        writes_at_level //= FOLDERS_PER_MERGE
    return warehouse.publish(
        version, (notes or {}) | {"batches": batch_count}, folders=folders
    )


def load_upsert(
    warehouse: Warehouse, table: str, rows: DataFrame, notes: dict | None = None
) -> TableVersion:
    """Upsert `rows` on the table's key, writing only the changes (merge-on-read)."""
    if not warehouse.current(table).key:
        raise ValueError(f"{table} has no key to upsert on")
    return load_batch(warehouse, table, rows, notes)


def load_initial(
    warehouse: Warehouse,
    table: str,
    schema: StructType,
    read_source: Callable[[], DataFrame],
    key: list[str] | None = None,
) -> TableVersion:
    """Run a table's initial load. If it has already been loaded, skip it without reading the source."""
    version = warehouse.create(table, schema, key)
    return (
        version if version.was_loaded else load_replace(warehouse, table, read_source())
    )


def load_screened(
    warehouse: Warehouse,
    version: TableVersion,
    screened: DataFrame,
    keep: Sequence[str] = (),
    notes: dict | None = None,
    second_pass: SecondPass | None = None,
) -> TableVersion:
    """Publish rows with a null `reason` to the table and quarantine the rest, in a single pass.

    Columns outside the table's schema, such as a line's origin, are stored for quarantined rows only. `keep`
    lists additional folders to include in the new version.
    """
    is_accepted = col(REASON_COLUMN).isNull()
    quarantine_columns = [
        name for name in screened.columns if name not in version.schema.names
    ]
    status = is_accepted.cast("string")
    if second_pass:
        status = when(is_accepted & second_pass.needed, "later").otherwise(status)
    labeled_df = screened.withColumns(
        {name: when(~is_accepted, col(name)) for name in quarantine_columns}
        | {"accepted": status}
    )
    folder = warehouse.new_data_folder(version.table)
    with default_settings(warehouse.spark, WIDE_TABLE_SETTINGS):
        labeled_df.write.partitionBy("accepted").parquet(
            warehouse.path(folder), compression=_get_compression_codec(warehouse)
        )

    def find_partition(value: str) -> list[str]:
        partition_folder = f"{folder}/accepted={value}"
        return (
            [partition_folder]
            if exists(warehouse.spark, warehouse.path(partition_folder))
            else []
        )

    accepted = find_partition("true")
    quarantine = find_partition("false")
    if second_pass and (deferred := find_partition("later")):
        accepted.append(
            write_rows(
                warehouse,
                version,
                second_pass.finish(warehouse.scan(version.schema, deferred)),
            )
        )
    if quarantine:
        log.warning(
            "rows that do not fit %s are quarantined in %s",
            version.table,
            warehouse.path(quarantine[0]),
        )
    return warehouse.publish(
        version,
        notes,
        folders=[*keep, *accepted],
        accepted=accepted,
        quarantine=quarantine,
        quarantine_schema=screened.schema,
    )


def _get_compression_codec(warehouse: Warehouse) -> str:
    """Return the configured codec, or zstd. Spark's default cannot compress GUIDs, which make up much of the data."""
    return (
        warehouse.spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"
    )
