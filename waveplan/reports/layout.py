"""Columns and row orders that several reports share."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, col, desc

from waveplan.functions.text import empty_to_null

OWNER_COLUMNS = (
    "user_principal_name",
    "object_guid",
    "employee_number",
    "enabled",
    "distinguished_name",
    "department",
    "company",
    "city",
    "notes",
)

# How a report introduces a mailbox and its owner.
IDENTITY_COLUMNS = ("primary_smtp_address", *OWNER_COLUMNS, "op_recipient_type")


def mailbox_identity(mailboxes: DataFrame) -> DataFrame:
    """The `guid` and the two identity columns that come from the recipient."""
    return mailboxes.select(
        "guid",
        empty_to_null("primary_smtp_address").alias("primary_smtp_address"),
        col("recipient_type_details").alias("op_recipient_type"),
    )


def order_by_wave(report: DataFrame) -> DataFrame:
    """Unassigned users first, then wave by wave. The GUID lets the sort split a big wave."""
    return report.orderBy(asc_nulls_first("wave"), "object_guid")


def order_by_count(report: DataFrame, count: str, *tie_breaks: str) -> DataFrame:
    """The highest count first."""
    return report.orderBy(desc(count), *tie_breaks)
