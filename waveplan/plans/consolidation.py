"""Consolidate the directories of multiple organizations into one master user table.

A sync deletes every user missing from its snapshot, so all directories are staged first and then synced together.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from waveplan import schemas
from waveplan.functions.guids import canonical_guid
from waveplan.functions.text import key
from waveplan.operators import columns
from waveplan.operators.constraints import REASON_COLUMN, screen
from waveplan.operators.frames import skew_join, union_all
from waveplan.operators.normalize import normalize_directory_users
from waveplan.plans.parallel import run_together
from waveplan.plans.staging import MASTER_TABLE
from waveplan.plans.user_sync import seed_master, read_staged_snapshot, try_sync
from waveplan.sources.deliveries import read_validated_table
from waveplan.sources.exports import Source, read_feed_lines
from waveplan.sources.lines import parse_json_lines
from waveplan.sources.loads import load_screened
from waveplan.sources.warehouse import Target, open_warehouse

DIRECTORIES_TABLE = "staged_directories"

_RECORD_FEED = "extracts/"
DEFAULT_DIRECTORIES = {"hq": "directory_users", "annex": f"{_RECORD_FEED}users"}

OUTPUT_ATTRIBUTES = (
    "id",
    "source_organization",
    "expected_immutable_id",
    "user_principal_name",
    "enabled",
    "last_logon_date",
    "employee_number",
    "department",
    "city",
    "proxy_addresses",
)


def consolidate_directories(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    directories: Mapping[str, str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Sync the master table from multiple organizations, deleting only users missing from all of them.

    `directories` maps each organization to the name of its directory export in the source, or to `extracts/<feed>`
    for JSON user records. GUIDs are deduplicated by organization order, then line order, keeping the first. Later
    duplicates, corrupt lines and malformed GUIDs are excluded from the snapshot. Users with a value that fails casting
    or violates a constraint are left unchanged. In both cases the rows are quarantined with a rejection reason.
    See `sync_users` for `strict`.
    """
    warehouse = open_warehouse(spark, target)
    accounts = union_all(
        _read_accounts(spark, source, organization, dataset_name).withColumn(
            "precedence", lit(precedence)
        )
        for precedence, (organization, dataset_name) in enumerate(
            (directories or DEFAULT_DIRECTORIES).items()
        )
    )
    table = warehouse.create(DIRECTORIES_TABLE, schemas.STAGED_DIRECTORY_USERS)
    load_staging = partial(
        load_screened, warehouse, table, _flag_invalid_and_duplicate_rows(accounts)
    )
    run_together(spark, [load_staging, partial(seed_master, warehouse, source)])
    snapshot = read_staged_snapshot(warehouse, DIRECTORIES_TABLE).filter(
        "set_aside IS NOT TRUE"
    )
    try_sync(warehouse, snapshot.select(*table.schema.names, REASON_COLUMN), strict)
    return warehouse.read(MASTER_TABLE).select(
        key("object_guid").alias("object_guid"), *OUTPUT_ATTRIBUTES
    )


def _read_accounts(
    spark: SparkSession, source: Source, organization: str, dataset_name: str
) -> DataFrame:
    """Read and validate one organization's accounts. `line_id` and `flaw` are populated only for JSON feeds."""
    if not dataset_name.startswith(_RECORD_FEED):
        export = read_validated_table(
            spark, source, dataset_name, schemas.DIRECTORY_USERS
        )
        accounts = screen(
            normalize_directory_users(export, organization),
            schemas.STAGED_DIRECTORY_USERS,
        )
        return accounts.selectExpr(
            "*", "bigint(NULL) AS line_id", "string(NULL) AS flaw"
        )

    lines = read_feed_lines(spark, source, dataset_name.removeprefix(_RECORD_FEED))
    is_malformed_guid = canonical_guid(col("object_guid")).isNull()
    parse_error = when(col("is_corrupt"), "line: corrupt").when(
        is_malformed_guid, "object_guid: malformed"
    )
    return (
        parse_json_lines(lines, schemas.USER_RECORD)
        .withColumns({"flaw": parse_error, "object_guid": key("object_guid")})
        .drop("is_corrupt")
        .transform(
            screen,
            schemas.select_fields(schemas.MASTER_USERS, ["enabled", "last_logon_date"]),
        )
        .transform(columns.tag_source, organization)
        .transform(columns.derive_immutable_ids)
        .transform(columns.flatten_multivalued)
        .transform(columns.nullify_falsy, schemas.USER_RECORD.names)
        .transform(screen, schemas.STAGED_DIRECTORY_USERS)
    )


def _flag_invalid_and_duplicate_rows(accounts: DataFrame) -> DataFrame:
    """Flag malformed rows and all but the first record per GUID as `set_aside`, recording the rejection reason."""
    accounts = accounts.withColumns(
        {"guid": key("object_guid"), "claim": struct("precedence", "line_id")}
    )
    first_occurrences = accounts.groupBy("guid").agg(
        F.min("claim").alias("first_claim")
    )
    rejection_reason = coalesce(
        "flaw", when(expr("claim > first_claim"), "object_guid: already supplied")
    )
    return (
        skew_join(accounts, first_occurrences, "guid", "left")
        .withColumns(
            {
                "set_aside": rejection_reason.isNotNull(),
                REASON_COLUMN: coalesce(rejection_reason, REASON_COLUMN),
            }
        )
        .drop("guid", "claim", "first_claim", "precedence", "flaw")
    )
