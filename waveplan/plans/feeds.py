"""Source, normalizer and target table definitions for the seven staging feeds."""

from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from waveplan import schemas
from waveplan.operators import normalize
from waveplan.sources.deliveries import (
    fingerprint,
    read_validated_table,
    read_validated_lines,
)
from waveplan.sources.exports import Source
from waveplan.sources.lines import (
    LINE_QUARANTINE_COLUMNS,
    is_data_line,
    parse_csv_lines,
)


@dataclass(frozen=True)
class Feed:
    """Configuration for loading one staging table.

    `normalize` takes the feed's DataFrame, followed by its `lookups` tables and `options`. The optional `skipped`
    takes the same tables and returns the intentionally excluded rows. `evidence` lists the columns outside the table
    schema that `normalize` returns for quarantined rows. If `by_organization` is set, the feed may arrive one
    organization at a time, and a load overwrites only the organizations present in its input.
    """

    name: str
    table: str
    schema: StructType
    normalize: Callable[..., DataFrame]
    skipped: Callable[..., DataFrame] | None = None
    options: dict = field(default_factory=dict)
    lookups: tuple[str, ...] = ()
    evidence: tuple[str, ...] = ()
    by_organization: bool = False

    def configured(self, **options) -> "Feed":
        """Return a copy of this feed with `options` merged into its normalizer options."""
        return replace(self, options=self.options | options)

    def inputs(self, spark: SparkSession, source: Source) -> list[DataFrame]:
        """Read the feed's source table and lookups, or its raw lines, validating all column names."""
        if self.name in schemas.SOURCE_TABLES:
            return [
                read_validated_table(spark, source, name)
                for name in (self.name, *self.lookups)
            ]
        return [read_validated_lines(spark, source, self.name, self.schema.names)]

    def rows(self, spark: SparkSession, source: Source) -> DataFrame:
        """Return the normalized rows, excluding intentionally skipped ones."""
        return self.normalize(*self.inputs(spark, source), **self.options)

    def fingerprint(self, spark: SparkSession, source: Source) -> str:
        """Return a fingerprint that matches across loads only if their input and options are identical."""
        if self.name in schemas.SOURCE_TABLES:
            return f"{fingerprint(spark, source, (self.name, *self.lookups))} {self.options}"
        return fingerprint(spark, source, (), feed=self.name)


def _get_non_data_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(~is_data_line().eqNullSafe(True))


def _build_csv_feed(name: str, schema: StructType) -> Feed:
    return Feed(
        name,
        name,
        schema,
        parse_csv_lines,
        _get_non_data_lines,
        {"schema": schema},
        evidence=LINE_QUARANTINE_COLUMNS,
    )


CLOUD_USERS = Feed(
    "cloud_users",
    "staged_cloud_users",
    schemas.STAGED_CLOUD_USERS,
    normalize.normalize_cloud_users,
    lookups=("cloud_domains",),
)
DIRECTORY_USERS = Feed(
    "directory_users",
    "staged_directory_users",
    schemas.STAGED_DIRECTORY_USERS,
    normalize.normalize_directory_users,
    normalize.other_objects,
)
RECIPIENTS = Feed(
    "recipients",
    "staged_recipients",
    schemas.STAGED_RECIPIENTS,
    normalize.normalize_recipients,
    by_organization=True,
)
MAILBOXES = Feed(
    "mailboxes",
    "staged_mailboxes",
    schemas.STAGED_MAILBOXES,
    normalize.normalize_mailboxes,
)
MAILBOX_STATS = Feed(
    "mailbox_stats",
    "staged_mailbox_stats",
    schemas.STAGED_MAILBOX_STATS,
    normalize.normalize_mailbox_stats,
    normalize.unstaged_stats,
    lookups=("mailbox_databases",),
)
PERMISSIONS = _build_csv_feed("permissions", schemas.PERMISSIONS)
BATCHES = _build_csv_feed("batches", schemas.BATCHES)

ALL_FEEDS = (
    CLOUD_USERS,
    DIRECTORY_USERS,
    RECIPIENTS,
    MAILBOXES,
    MAILBOX_STATS,
    PERMISSIONS,
    BATCHES,
)


def configure_for_organizations(
    chosen: tuple[Feed, ...], directory_org: str, onprem_org: str, cloud_org: str
) -> list[Feed]:
    """Return the given feeds configured with the directory, on-premises and cloud organization names."""
    options = {
        DIRECTORY_USERS.name: {"organization": directory_org},
        RECIPIENTS.name: {"cloud_org": cloud_org},
        MAILBOX_STATS.name: {"organization": onprem_org},
    }
    return [feed.configured(**options.get(feed.name, {})) for feed in chosen]
