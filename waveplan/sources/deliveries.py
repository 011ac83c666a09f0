"""Column name validation and fingerprinting for source files.

When reading with an explicit schema, Spark fills missing columns with nulls, so a sync would clear them in every row
of the master table. Loads therefore read through this module, which first validates each file's column names.
"""

import hashlib
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    json_object_keys,
    lit,
    sort_array,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from waveplan.sources.exports import (
    Export,
    Source,
    find_feed_folder,
    find_exports,
    read_feed_lines,
    read_table,
)
from waveplan.sources.files import get_file_status
from waveplan.sources.lines import HEADER_COLUMN
from waveplan.sources.loads import require_columns

_MAX_CONCURRENT_FILES = 32


def read_validated_table(
    spark: SparkSession, source: Source, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table, raising `ColumnMismatch` unless every file has exactly the declared columns, in any order.

    JSON omits null fields, so only unexpected columns can be detected in that format.
    """
    for export in find_exports(spark, source, name, schema):
        for file_columns in _read_file_column_names(spark, export):
            require_columns(
                name,
                export.schema.names,
                file_columns,
                partial=export.file_format == "json",
            )
    return read_table(spark, source, name, schema)


def read_validated_lines(
    spark: SparkSession, source: Source, feed: str, expected_columns: Sequence[str]
) -> DataFrame:
    """Read a feed's lines, raising `ColumnMismatch` if a CSV header does not match `expected_columns`."""
    if not find_feed_folder(spark, source, feed):
        return read_validated_table(spark, source, "extract_lines").filter(
            col("feed") == feed
        )
    lines = read_feed_lines(spark, source, feed)
    mismatched_df = lines.filter(
        (col("line_no") == 1)
        & (sort_array(HEADER_COLUMN) != lit(sorted(expected_columns)))
    )
    for (header,) in mismatched_df.orderBy("file_name").select(HEADER_COLUMN).take(1):
        require_columns(feed, expected_columns, header)
    return lines


def fingerprint(
    spark: SparkSession, source: Source, tables: Sequence[str], feed: str | None = None
) -> str:
    """Hash `tables` and `feed` for change detection. Files are identified by path, size and modification time."""
    folder = feed and find_feed_folder(spark, source, feed)
    fingerprints = _get_file_fingerprints(spark.read.text(folder)) if folder else []
    for name in [*tables, "extract_lines"] if feed and not folder else tables:
        for export in find_exports(spark, source, name):
            fingerprints += (
                _get_file_fingerprints(export.rows)
                if export.file_format
                else [_compute_content_fingerprint(export.rows)]
            )
    return hashlib.sha256(repr(fingerprints).encode()).hexdigest()


def _read_file_column_names(spark: SparkSession, export: Export) -> list[list[str]]:
    """Return the column names of each distinct file schema. For JSON, return at most one unexpected name."""
    if not export.file_format:
        return [export.rows.columns]
    if export.file_format == "json":
        keys_df = spark.read.text(export.path).select(
            explode(json_object_keys("value")).alias("name")
        )
        return [
            [
                name
                for (name,) in keys_df.filter(
                    ~col("name").isin(export.schema.names)
                ).take(1)
            ]
        ]
    if export.file_format == "csv":
        # This reads only one file's header. Spark's strict reader later rejects any header that differs.
        column_names = spark.read.csv(export.path, header=True).columns
        return [column_names] if column_names else []
    with ThreadPoolExecutor(_MAX_CONCURRENT_FILES) as pool:
        schemas = dict(
            pool.map(
                partial(_read_footer_schema, spark, export.file_format),
                export.rows.inputFiles(),
            )
        )
    if export.file_format == "orc":
        return [list(schema.getFieldNames()) for schema in schemas.values()]
    return [
        list(map(schema.getFieldName, range(schema.getFieldCount())))
        for schema in schemas.values()
    ]


def _read_footer_schema(spark: SparkSession, file_format: str, uri: str) -> tuple:
    """Return the schema from a Parquet or ORC file footer, as a string and as the format's native object."""
    apache = spark._jvm.org.apache
    hadoop_conf = spark._jsc.hadoopConfiguration()
    path = get_file_status(spark, uri).getPath()
    if file_format == "orc":
        with closing(
            apache.orc.OrcFile.createReader(
                path, apache.orc.OrcFile.readerOptions(hadoop_conf)
            )
        ) as reader:
            schema = reader.getSchema()
    else:
        schema = (
            apache.parquet.hadoop.ParquetFileReader.readFooter(hadoop_conf, path)
            .getFileMetaData()
            .getSchema()
        )
    return schema.toString(), schema


def _get_file_fingerprints(df: DataFrame) -> list[tuple]:
    def fingerprint_file(uri: str) -> tuple:
        status = get_file_status(df.sparkSession, uri)
        return uri, status.getLen(), status.getModificationTime()

    with ThreadPoolExecutor(_MAX_CONCURRENT_FILES) as pool:
        return sorted(pool.map(fingerprint_file, df.inputFiles()))


def _compute_content_fingerprint(df: DataFrame) -> tuple:
    row_hash = xxhash64(to_json(struct("*")))
    return tuple(df.agg(count("*"), F.sum(row_hash.cast("decimal(38,0)"))).first())
