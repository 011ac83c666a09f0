"""Compare a full directory snapshot with the master user table."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from waveplan.functions.conversions import format_as_text, literal, quoted
from waveplan.functions.text import key
from waveplan.operators.constraints import REASON_COLUMN
from waveplan.operators.ordering import with_row_number


class KeyCheck(NamedTuple):
    """Counts of a snapshot's rows, null GUIDs and duplicate GUIDs (excluding first occurrences)."""

    snapshot_rows: int
    null_keys: int
    surplus_keys: int


def check_keys(snapshot: DataFrame) -> KeyCheck:
    """Count the null and duplicate keys that would make a merge ambiguous, reading only the key column."""
    counts = snapshot.select(key("object_guid").alias("guid")).selectExpr(
        "count(*)", "count(*) - count(guid)", "count(guid) - count(DISTINCT guid)"
    )
    return KeyCheck(*counts.first())


def assign_ids(inserts: DataFrame, last_id: int) -> DataFrame:
    """Assign consecutive `new.id` values to materialized inserts in GUID order, starting after `last_id`."""
    row_numbers = with_row_number(
        inserts.select("object_guid"), "number", order=["object_guid"]
    )
    new_with_id = col("new").withField("id", col("number") + last_id)
    return (
        inserts.join(row_numbers, "object_guid")
        .withColumn("new", new_with_id)
        .drop("number")
    )


def compute_sync_changes(master: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return one change per GUID on either side: `object_guid`, `merge_action`, `old`, `new` and `REASON_COLUMN`.

    `snapshot` must have passed `check_keys` and been validated against the master schema. A matched row keeps its
    original GUID string and id; all other values are overwritten, even by nulls. It is an `UPDATE` even if nothing
    differs. Changes with a rejection reason must not be applied. An `INSERT` has no id until `assign_ids` runs.
    """

    def build_row_images(df: DataFrame, alias: str, *extra_cols: str) -> DataFrame:
        fields = [column for column in df.columns if column != REASON_COLUMN]
        row_image = expr(f"struct({', '.join(map(quoted, fields))})")
        return df.select(
            key("object_guid").alias("guid"), row_image.alias(alias), *extra_cols
        )

    joined = build_row_images(snapshot, "offered", REASON_COLUMN).join(
        build_row_images(master, "old"), "guid", "full"
    )
    preserved_fields = {
        "object_guid": "coalesce(old.object_guid, offered.object_guid)",
        "id": "old.id",
    }
    new_fields = ", ".join(
        f"{preserved_fields.get(name, f'offered.{quoted(name)}')} AS {quoted(name)}"
        for name in master.columns
    )
    return joined.selectExpr(
        "guid AS object_guid",
        "CASE WHEN old IS NULL THEN 'INSERT' WHEN offered IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS merge_action",
        "old",
        f"CASE WHEN offered IS NOT NULL THEN struct({new_fields}) END AS new",
        REASON_COLUMN,
    )


def apply_changes(accepted: DataFrame, rejected: DataFrame) -> DataFrame:
    """Build the synced master table. The changes cover every user, so the old master is not read again."""
    return (
        accepted.filter("new IS NOT NULL")
        .select("new.*")
        .unionByName(rejected.filter("old IS NOT NULL").select("old.*"))
    )


def diff_attributes(
    master: DataFrame, snapshot: DataFrame, attributes: list[str]
) -> DataFrame:
    """Return a row per matched user and `attribute` whose `old_value` and `new_value` differ as strings."""

    def stringify_attributes(df: DataFrame, alias: str) -> DataFrame:
        values = ", ".join(
            format_as_text(quoted(column), df.schema[column].dataType)
            for column in attributes
        )
        return df.select(
            key("object_guid").alias("guid"),
            "object_guid",
            expr(f"array({values})").alias(alias),
        )

    # Force a sort-merge join: Spark estimates arrays at one element and would broadcast all users and attributes.
    old = stringify_attributes(master, "old").hint("merge")
    new = stringify_attributes(snapshot, "new").drop("object_guid")
    changed = old.join(new, "guid").filter("old <> new")
    names = ", ".join(map(literal, attributes))
    return changed.selectExpr(
        "object_guid",
        f"inline(arrays_zip(array({names}), old, new)) AS (attribute, old_value, new_value)",
    ).filter("NOT old_value <=> new_value")
