"""Data quality checks for incoming data and consistency checks for the wave plan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, split

from waveplan import schemas
from waveplan.operators.constraints import (
    REASON_COLUMN,
    count_violations,
    screen,
    filter_valid_rows,
)
from waveplan.operators.frames import union_all
from waveplan.operators.mailboxes import ONPREM_ORG, keyed_users, onprem_guids
from waveplan.operators.normalize import filter_user_accounts
from waveplan.operators.profile import max_lengths
from waveplan.operators.waves import count_assignments, first_waves
from waveplan.plans import feeds
from waveplan.sources.exports import Source, read_feed_lines, read_table, read_tables
from waveplan.sources.lines import parse_json_lines
from waveplan.sources.scratch import materialize_wide

RAW_EXPORTS = (
    "directory_users",
    "cloud_users",
    "recipients",
    "mailboxes",
    "mailbox_stats",
)


def profile_max_lengths(
    spark: SparkSession, source: Source, tables: Sequence[str] = RAW_EXPORTS
) -> DataFrame:
    """Return the maximum length of each exported attribute, for sizing the target columns."""
    profiles = union_all(
        max_lengths(read_table(spark, source, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in tables
    )
    return materialize_wide(profiles).orderBy("table_name", "attribute")


def check_constraints(spark: SparkSession, source: Source) -> DataFrame:
    """Count constraint violations in incoming data before it is loaded.

    Accounts and JSON user records are validated against the master user schema, and wave edits against the plan schema.
    """
    directory, edits = read_tables(spark, source, "directory_users", "wave_edits")
    lines = read_feed_lines(spark, source, "users")
    string_cols = [
        field.name for field in directory.schema if field.dataType == schemas.TEXT
    ]
    records = parse_json_lines(
        lines, schemas.select_fields(schemas.USER_RECORD, ["object_guid"])
    )
    checks = {
        "accounts": count_violations(
            filter_user_accounts(directory).selectExpr(*string_cols),
            schemas.MASTER_USERS,
        ),
        "extract": count_violations(
            records.filter("NOT is_corrupt"), schemas.MASTER_USERS
        ).filter("rule <> 'width'"),
        "wave_edits": count_violations(
            edits.select("wave"), schemas.WAVE_MEMBERS
        ).filter("rule = 'range'"),
    }
    labelled_counts = (
        counts.select(lit(name).alias("source"), "*") for name, counts in checks.items()
    )
    return materialize_wide(union_all(labelled_counts))


def wave_membership_conflicts(
    spark: SparkSession, source: Source, organization: str = ONPREM_ORG
) -> DataFrame:
    """Return planned users who are duplicated, unknown or have no mailbox to migrate. These entries distort reports."""
    plan, users, recipients = read_tables(
        spark, source, "wave_members", "master_users", "recipients"
    )
    assignment_stats = (
        count_assignments(plan)
        .groupBy("guid")
        .agg(
            F.sum("row_count").alias("row_count"),
            count("*").alias("wave_count"),
            F.min("wave").alias("first_wave"),
            F.max("wave").alias("last_wave"),
        )
    )
    return (
        assignment_stats.join(
            keyed_users(users).distinct().withColumn("unknown_user", lit(False)),
            "guid",
            "left",
        )
        .join(
            onprem_guids(recipients, organization).withColumn(
                "nothing_to_move", lit(False)
            ),
            "guid",
            "left",
        )
        .fillna(True, ["unknown_user", "nothing_to_move"])
        .filter("row_count > 1 OR unknown_user OR nothing_to_move")
        .withColumnRenamed("guid", "object_guid")
    )


def quarantine_preview(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows a staging run would quarantine, by feed, column and rule, without loading any data."""
    reason_counts = union_all(
        screen(feed.rows(spark, source), feed.schema)
        .groupBy(REASON_COLUMN)
        .agg(lit(feed.name).alias("feed"), count("*"))
        for feed in feeds.ALL_FEEDS
    )
    violations = reason_counts.toDF(REASON_COLUMN, "feed", "rows").selectExpr(
        "*", f"explode(split({REASON_COLUMN}, '; ')) AS breach"
    )
    parts = split("breach", ": ")
    by_rule = violations.groupBy(
        "feed", parts[0].alias("column_name"), parts[1].alias("rule")
    )
    return materialize_wide(by_rule.agg(F.sum("rows").alias("row_count")))


def batch_plan_differences(spark: SparkSession, source: Source) -> DataFrame:
    """Compare incoming batch files with the plan and return the users who would be `added`, `dropped` or `moved`."""
    proposed = first_waves(
        filter_valid_rows(feeds.BATCHES.rows(spark, source), schemas.BATCHES)
    ).toDF("guid", "proposed_wave")
    current = first_waves(read_table(spark, source, "wave_members")).toDF(
        "guid", "current_wave"
    )
    return (
        current.join(proposed, "guid", "full")
        .filter("NOT current_wave <=> proposed_wave")
        .selectExpr(
            "guid AS object_guid",
            "current_wave",
            "proposed_wave",
            """CASE WHEN current_wave IS NULL THEN 'added'
                    WHEN proposed_wave IS NULL THEN 'dropped'
                    ELSE 'moved' END AS change""",
        )
    )
