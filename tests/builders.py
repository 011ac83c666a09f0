"""Helpers for building small source tables from dictionaries. Omitted columns default to null."""

from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from waveplan.schemas import SOURCE_TABLES

USER_ACCOUNT_TYPE = 805306368


def build_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from `rows` using the declared schema of source table `name`."""
    schema = pa.schema(
        pa.field(field.name, field.type)
        for field in to_arrow_schema(SOURCE_TABLES[name])
    )
    assert all(set(row) <= set(schema.names) for row in rows)
    return pa.Table.from_pylist(rows, schema)


def create_source_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame for source table `name`."""
    return spark.createDataFrame(
        build_arrow_table(name, rows), SOURCE_TABLES[name].toNullable()
    )


def tables(spark: SparkSession, **rows_by_table: list[dict]) -> dict[str, DataFrame]:
    """Create source DataFrames keyed by table name."""
    return {
        name: create_source_df(spark, name, rows)
        for name, rows in rows_by_table.items()
    }


def write_tables(output_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write all source tables as Parquet and return the directory path. Omitted tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name in SOURCE_TABLES:
        pq.write_table(
            build_arrow_table(name, rows_by_table.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def make_guid(number: int) -> str:
    """Return a well-formed GUID whose first digit varies with `number`."""
    return f"{number % 16:x}bcdef00-0000-4000-8000-{number:012x}"


def grant(trustee: str | None, target: str, **columns) -> dict:
    """Build an eligible FullAccess grant between two mailboxes. `columns` overrides the defaults."""
    row = {
        "permission_identity": 1,
        "assignment_type": "Direct",
        "permission_type": "FullAccess",
        "source_exchange_organization": "EMD",
        "trustee_identity": f"CORP\\{trustee}",
    }
    for role, name in (("trustee", trustee), ("target", target)):
        row |= {
            f"{role}_object_guid": name,
            f"{role}_distinguished_name": f"CN={name}",
            f"{role}_primary_smtp_address": f"{name}@mail.example",
            f"{role}_recipient_type": "UserMailbox",
            f"{role}_recipient_type_details": "UserMailbox",
        }
    return row | columns


def user(name: str, **columns) -> dict:
    """Build an enabled master user row with the principal name `<name>@x`."""
    row = {
        "object_guid": name,
        "id": 1,
        "source_organization": "corp",
        "user_principal_name": f"{name}@x",
    }
    return row | {"enabled": True} | columns


def account(name: str | None, **columns) -> dict:
    """Build an enabled directory account row with the principal name `<name>@x`."""
    row = {
        "object_guid": name,
        "sam_account_type": USER_ACCOUNT_TYPE,
        "user_principal_name": f"{name}@x",
        "enabled": True,
    }
    return row | columns


def recipient(name: str, **columns) -> dict:
    """Build an on-premises user mailbox row for `recipients` or `mailboxes`."""
    row = {
        "guid": name,
        "organization": "EMD",
        "primary_smtp_address": f"{name}@mail.example",
    }
    return (
        row
        | {"recipient_type": "UserMailbox", "recipient_type_details": "UserMailbox"}
        | columns
    )


def member(name: str, wave: float | str) -> dict:
    """Build a wave plan row."""
    return {"object_guid": name, "wave": Decimal(str(wave))}


def size_text(size: int) -> str:
    """Format a byte count as an Exchange size string."""
    return f"{size / 2**30:.3f} GB ({size:,} bytes)"


def make_feed_lines(feed: str, lines: list[str], first_id: int = 1) -> list[dict]:
    """Build one row per line of a feed file."""
    return [
        {
            "line_id": first_id + index,
            "feed": feed,
            "file_name": f"{feed}.txt",
            "line_no": index + 1,
            "line_text": line,
        }
        for index, line in enumerate(lines)
    ]
