"""Read recipients and mailbox statistics for the main reports from staging tables, falling back to exports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from waveplan.operators.constraints import filter_valid_rows
from waveplan.operators.normalize import normalize_mailbox_stats
from waveplan.plans.feeds import MAILBOX_STATS, RECIPIENTS
from waveplan.sources.exports import Source, read_table, read_tables


def read_recipients(spark: SparkSession, source: Source) -> DataFrame:
    """Read the recipients of all organizations. Only string columns match between staged and exported data."""
    if isinstance(source, Mapping) and RECIPIENTS.table in source:
        return source[RECIPIENTS.table].withColumnRenamed(
            "source_organization", "organization"
        )
    return read_table(spark, source, "recipients")


def read_staged_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Read the staged mailbox statistics, or derive them by normalizing and validating the exports."""
    if isinstance(source, Mapping) and MAILBOX_STATS.table in source:
        return source[MAILBOX_STATS.table]
    stats = normalize_mailbox_stats(
        *read_tables(spark, source, "mailbox_stats", "mailbox_databases")
    )
    return filter_valid_rows(stats, MAILBOX_STATS.schema)
