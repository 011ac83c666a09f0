"""The migration database: versioned Parquet tables with atomic commits.

Overwriting a Parquet table in place truncates it first, and cannot be done while reading it. Data is therefore
always written to a new folder, then committed with a small journal entry that lists the table's folders.
Until that entry exists, readers see the previous version. This module never deletes anything.

    <location>/<table>/data/<id>/part-*.parquet
    <location>/<table>/versions/<number>.json

Each table supports one writer at a time.
"""

import dataclasses
import uuid
from os import PathLike

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, inline, lit, rank
from pyspark.sql.types import StructType

from waveplan.functions.conversions import literal, quoted
from waveplan.operators.frames import union_all
from waveplan.sources.files import Journal, list_names
from waveplan.sources.scratch import new_scratch_path


class TableNotFoundError(LookupError):
    """Raised when a table does not exist in the warehouse."""


@dataclasses.dataclass(frozen=True)
class TableVersion:
    """A published snapshot of a table.

    `accepted` and `quarantine` list the folders of rows accepted and rejected by the last validated load.
    `notes` holds job metadata committed with the data, such as the highest id issued. A table with a
    `key` supports upserts: for each key, rows in the latest folder containing it supersede earlier ones.
    """

    table: str
    number: int
    schema: StructType
    key: list[str] = dataclasses.field(default_factory=list)
    folders: list[str] = dataclasses.field(default_factory=list)
    accepted: list[str] = dataclasses.field(default_factory=list)
    quarantine_schema: StructType = dataclasses.field(default_factory=StructType)
    quarantine: list[str] = dataclasses.field(default_factory=list)
    notes: dict = dataclasses.field(default_factory=dict)

    @property
    def was_loaded(self) -> bool:
        """Whether the table has been loaded since it was created, even if the load was empty."""
        return self.number > 1 or bool(self.folders)


_SCHEMA_FIELDS = ("schema", "quarantine_schema")


class Warehouse:
    """Access to the tables under one location. Instances are stateless: every call reads from storage."""

    def __init__(self, spark: SparkSession, location: str | PathLike):
        self.spark = spark
        self.location = str(location).rstrip("/")

    def path(self, folder: str) -> str:
        """Return the full path of a folder given relative to the warehouse location."""
        return f"{self.location}/{folder}"

    def journal(self, folder: str) -> Journal:
        """Return the journal stored in `folder` under the warehouse location."""
        return Journal(self.spark, self.path(folder))

    def new_data_folder(self, table: str) -> str:
        """Return a unique data folder for `table`, which is invisible to readers until published."""
        return f"{table}/data/{uuid.uuid4().hex}"

    def tables(self) -> list[str]:
        """Return the names of all tables."""
        return [
            name for name in list_names(self.spark, self.location) if self.find(name)
        ]

    def find(self, table: str) -> TableVersion | None:
        """Return the current version of a table, or None if it does not exist."""
        _, entry = self.journal(f"{table}/versions").latest()
        if entry is None:
            return None
        return TableVersion(
            **entry
            | {name: StructType.fromJson(entry[name]) for name in _SCHEMA_FIELDS}
        )

    def current(self, table: str) -> TableVersion:
        """Return the current version of a table, raising `TableNotFoundError` if it does not exist."""
        version = self.find(table)
        if version is None:
            raise TableNotFoundError(f"no table {table} in {self.location}")
        return version

    def create(
        self, table: str, schema: StructType, key: list[str] | None = None
    ) -> TableVersion:
        """Create an empty table unless it exists, and return its current version."""
        return self.find(table) or self.publish(
            TableVersion(table, 0, schema, key or [])
        )

    def publish(
        self, previous: TableVersion, notes: dict | None = None, **changes
    ) -> TableVersion:
        """Commit the version after `previous`. Raises `ConcurrentWriteError` if another job committed it first."""
        version = dataclasses.replace(
            previous,
            number=previous.number + 1,
            notes=previous.notes | (notes or {}),
            **changes,
        )
        entry = vars(version) | {
            name: getattr(version, name).jsonValue() for name in _SCHEMA_FIELDS
        }
        self.journal(f"{version.table}/versions").write(version.number, entry)
        return version

    def scan(self, schema: StructType, folders: list[str]) -> DataFrame:
        """Read the given folders, whether or not they are published."""
        if not folders:
            return self.spark.range(0).select(
                inline(lit(None).cast(f"array<struct<{_schema_to_ddl(schema)}>>"))
            )
        return self.spark.read.schema(schema).parquet(*map(self.path, folders))

    def read(self, table: str | TableVersion) -> DataFrame:
        """Read a snapshot of a table. Later loads do not affect the returned DataFrame."""
        version = table if isinstance(table, TableVersion) else self.current(table)
        if not version.key or len(version.folders) < 2:
            return self.scan(version.schema, version.folders)
        combined_df = union_all(
            self.scan(version.schema, [folder]).withColumn("_layer", lit(position))
            for position, folder in enumerate(version.folders)
        )
        newest_first = Window.partitionBy(*version.key).orderBy(desc("_layer"))
        return (
            combined_df.withColumn("_layer", rank().over(newest_first))
            .filter("_layer = 1")
            .drop("_layer")
        )

    def accepted(self, table: str) -> DataFrame:
        """Return the rows added by the table's last validated load, excluding rows retained from earlier loads."""
        version = self.current(table)
        return self.scan(version.schema, version.accepted)

    def quarantine(self, table: str) -> DataFrame:
        """Return the rows quarantined by the table's last validated load, each with its `reason`."""
        version = self.current(table)
        return self.scan(version.quarantine_schema, version.quarantine)

    def superseded_folders(self, table: str) -> list[str]:
        """Return data paths not referenced by the current version. They are safe to delete while no job is running."""
        version = self.current(table)
        referenced = {
            folder.split("/")[2]
            for folder in version.folders + version.accepted + version.quarantine
        }
        data_path = self.path(f"{table}/data")
        return [
            f"{data_path}/{name}"
            for name in list_names(self.spark, data_path)
            if name not in referenced
        ]

    def register(self, database: str) -> None:
        """Create a catalog database if it is missing, with a view on the current version of each table."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {literal(self.path('_catalog'))}"
        )
        for table in self.tables():
            query = self._view_query(self.current(table))
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {quoted(database)}.{quoted(table)} AS {query}"
            )

    def _view_query(self, version: TableVersion) -> str:
        if not version.folders:
            return f"SELECT inline(CAST(NULL AS array<struct<{_schema_to_ddl(version.schema)}>>))"
        columns_sql = ", ".join(map(quoted, version.schema.names))
        casts_sql = ", ".join(
            f"{quoted(f.name)}::{f.dataType.simpleString()} AS {quoted(f.name)}"
            for f in version.schema
        )
        union_sql = " UNION ALL ".join(
            f"SELECT {casts_sql}, {position} AS _layer FROM parquet.{quoted(self.path(folder))}"
            for position, folder in enumerate(version.folders)
        )
        if not version.key:
            return f"SELECT {columns_sql} FROM ({union_sql})"
        rank_sql = f"rank() OVER (PARTITION BY {', '.join(map(quoted, version.key))} ORDER BY _layer DESC)"
        return f"SELECT {columns_sql} FROM (SELECT *, {rank_sql} AS _rank FROM ({union_sql})) WHERE _rank = 1"


# Where a job stores its tables. None selects a new folder under `spark.checkpoint.dir`, for trial runs.
Target = Warehouse | str | PathLike | None


def open_warehouse(spark: SparkSession, target: Target) -> Warehouse:
    """Resolve a job's `target` argument to a `Warehouse`."""
    if isinstance(target, Warehouse):
        return target
    return Warehouse(spark, target or new_scratch_path(spark, "warehouse"))


def _schema_to_ddl(schema: StructType) -> str:
    return ", ".join(
        f"{quoted(field.name)}: {field.dataType.simpleString()}" for field in schema
    )
