"""Readers for the exported snapshots used as job inputs."""

from collections.abc import Mapping
from os import PathLike
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from waveplan.operators.normalize import union_active_deleted
from waveplan.schemas import SOURCE_TABLES, select_fields
from waveplan.sources.files import exists
from waveplan.sources.lines import read_lines

# Supported export formats and their reader options, in lookup order.
FORMATS = {
    "parquet": {"mergeSchema": True},
    "orc": {"mergeSchema": True},
    "json": {},
    "csv": {"header": True, "escape": '"', "enforceSchema": False, "inferSchema": True},
}

# Streams process a backlog in micro-batches of this size, so that a failure does not lose all progress.
BYTES_PER_BATCH = 256 * 2**30

# A folder that holds each table as `<name>.<format>` (one file or a folder of files), or DataFrames keyed by name.
Source = str | PathLike | Mapping[str, DataFrame]


class Export(NamedTuple):
    """An exported table or one of its listings. `path` and `file_format` are None for DataFrame sources."""

    rows: DataFrame
    schema: StructType
    path: str | None = None
    file_format: str | None = None


def ingest_records(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    schema: StructType | None = None,
) -> DataFrame:
    """Read an export in one of the `FORMATS` as a typed DataFrame, failing on a corrupt record or header.

    If no schema is given, it is inferred from all files and rows, so that types never depend on
    record order.
    """
    reader = spark.read.format(file_format).options(
        mode="FAILFAST", **FORMATS[file_format]
    )
    return reader.load(path, schema=schema)


def read_table(
    spark: SparkSession, source: Source, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read a source table with the given or declared schema. Columns missing from the files are null."""
    exports = find_exports(spark, source, name, schema)
    if not exports:
        raise LookupError(f"the source has no table {name}")
    return (
        exports[0].rows
        if len(exports) == 1
        else union_active_deleted(*(export.rows for export in exports))
    )


def read_tables(spark: SparkSession, source: Source, *names: str) -> list[DataFrame]:
    """Read several source tables, in the requested order."""
    return [read_table(spark, source, name) for name in names]


def find_feed_folder(spark: SparkSession, source: Source, feed: str) -> str | None:
    """Return the path of the feed's `extracts/<feed>` folder, or None if the source has none."""
    if isinstance(source, Mapping) or not exists(spark, f"{source}/extracts/{feed}"):
        return None
    return f"{source}/extracts/{feed}"


def read_feed_lines(spark: SparkSession, source: Source, feed: str) -> DataFrame:
    """Read a feed's raw lines from its folder, falling back to its rows in `extract_lines`."""
    if folder := find_feed_folder(spark, source, feed):
        return read_lines(spark, folder, feed)
    return read_table(spark, source, "extract_lines").filter(col("feed") == feed)


def list_available_tables(spark: SparkSession, source: Source) -> list[str]:
    """Return the names of all tables present in the source."""
    return [name for name in SOURCE_TABLES if find_exports(spark, source, name)]


def stream_table(
    spark: SparkSession,
    folder: str | PathLike,
    name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a source table as a stream of existing and newly arriving Parquet files."""
    if isinstance(folder, Mapping):
        raise TypeError("a stream needs a folder in which files can arrive")
    reader = spark.readStream.schema(SOURCE_TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    # A file stream rejects a single-file path, but accepts a glob that matches only that path.
    return reader.parquet(f"{folder}/{name}[.]parquet")


def find_exports(
    spark: SparkSession, source: Source, name: str, schema: StructType | None = None
) -> list[Export]:
    """Return a table's single export, the active and deleted cloud listings, or an empty list if it is missing."""

    def find_export(stem: str, export_schema: StructType) -> list[Export]:
        if isinstance(source, Mapping):
            return [Export(source[stem], export_schema)] if stem in source else []
        for file_format in FORMATS:
            if exists(spark, path := f"{source}/{stem}.{file_format}"):
                return [
                    Export(
                        ingest_records(spark, path, file_format, export_schema),
                        export_schema,
                        path,
                        file_format,
                    )
                ]
        return []

    schema = schema or SOURCE_TABLES[name]
    if (exports := find_export(name, schema)) or name != "cloud_users":
        return exports
    listing_schema = select_fields(
        schema, [column for column in schema.names if column != "listing"]
    )
    listings = find_export("active_cloud_users", listing_schema) + find_export(
        "deleted_cloud_users", listing_schema
    )
    return listings if len(listings) == 2 else []
