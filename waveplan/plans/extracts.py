"""Jobs that ingest semi-structured user records and extract selected directory attributes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, array_join, col, size, when

from waveplan import schemas
from waveplan.functions.conversions import fails_to_convert
from waveplan.functions.text import DELIMITER
from waveplan.operators.columns import (
    conform_types,
    get_string_array_columns,
    select_attributes,
    serialize_arrays_xml,
)
from waveplan.operators.normalize import filter_user_accounts
from waveplan.sources.exports import Source, read_feed_lines, read_table
from waveplan.sources.lines import parse_json_lines
from waveplan.sources.loads import load_replace
from waveplan.sources.warehouse import Target, open_warehouse

RECORD_TABLE = "staged_user_records"

# A typical admin-maintained attribute list, with duplicates, mixed case and attributes missing from the source.
CONTACT_ATTRIBUTES = (
    "Object_GUID",
    "MAIL",
    "mail",
    "Department",
    "enabled",
    "pager",
    "When_Changed",
    "notes",
)
PRIVATE_ATTRIBUTES = ("NOTES",)


def read_user_records(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the JSON lines of the `users` feed and flag corrupt records."""
    return parse_json_lines(
        read_feed_lines(spark, source, "users"), schemas.USER_RECORD
    )


def ingest_json_records(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Load JSON user records into a typed table. Corrupt lines are also stored, along with their raw text."""
    addresses = array_compact("proxy_addresses")
    records = read_user_records(spark, source).withColumns(
        {
            "proxy_addresses": when(
                size(addresses) > 0, array_join(addresses, DELIMITER)
            ),
            "line_text": when(col("is_corrupt"), col("line_text")),
        }
    )
    warehouse = open_warehouse(spark, target)
    return warehouse.read(load_replace(warehouse, RECORD_TABLE, records)).drop(
        "file_name", "line_no", "line_text"
    )


def conform_text_types(spark: SparkSession, source: Source) -> DataFrame:
    """Cast boolean and date strings to the master schema's types and flag values that fail to parse."""
    target_schema = schemas.select_fields(
        schemas.MASTER_USERS, ["enabled", "last_logon_date"]
    )
    error_flags = (
        f"{fails_to_convert(field.name, schemas.TEXT, field.dataType)} AS bad_{field.name}"
        for field in target_schema
    )
    records = read_user_records(spark, source).filter("NOT is_corrupt")
    return conform_types(
        records.selectExpr("line_id", *target_schema.names, *error_flags), target_schema
    )


def select_attribute_set(
    spark: SparkSession,
    source: Source,
    attributes: Sequence[str] = CONTACT_ATTRIBUTES,
    exclude: Sequence[str] = PRIVATE_ATTRIBUTES,
) -> DataFrame:
    """Select the configured attributes from directory user accounts, leaving values unchanged."""
    return select_attributes(
        filter_user_accounts(read_table(spark, source, "directory_users")),
        attributes,
        exclude,
    )


def serialize_lists_xml(spark: SparkSession, source: Source) -> DataFrame:
    """Serialize each directory object's non-empty string arrays as XML, which preserves elements containing `|`."""
    directory = read_table(spark, source, "directory_users")
    arrays = directory.unpivot(
        "object_guid", get_string_array_columns(directory), "attribute", "xml_text"
    )
    arrays_with_counts = arrays.select(
        "object_guid",
        "attribute",
        size(array_compact("xml_text")).alias("element_count"),
        "xml_text",
    )
    return serialize_arrays_xml(arrays_with_counts.filter("element_count > 0"))
