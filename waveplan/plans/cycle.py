"""End-to-end jobs that build the four main reports from warehouse tables and publish them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, lit, zeroifnull

from waveplan.functions.text import key
from waveplan.operators.frames import union_all
from waveplan.operators.mailboxes import CLOUD_ORG, ONPREM_ORG
from waveplan.operators.normalize import DIRECTORY_ORG
from waveplan.operators.waves import DEFAULT_WAVE, WaveNumber, parse_wave_number
from waveplan.plans import feeds
from waveplan.plans.parallel import run_together
from waveplan.plans.rescan import GRANT_TABLE, permission_rescan_merge, seed_grants
from waveplan.plans.staging import initialize_database, load_feeds
from waveplan.plans.stored import read_stored_tables
from waveplan.plans.user_sync import seed_master, read_staged_snapshot, sync_snapshot
from waveplan.plans.wave_plan import add_wave_members, seed_plan, set_wave
from waveplan.reports.candidates import CANDIDATE_TABLE, build_candidate_list
from waveplan.reports.outsiders import wave_outsiders
from waveplan.reports.top import top_targets, top_trustees
from waveplan.sources.deliveries import read_validated_table
from waveplan.sources.exports import Source
from waveplan.sources.loads import write_rows
from waveplan.sources.warehouse import Target, Warehouse, open_warehouse

# Report name -> (user ID column, SQL expression for a row's connection count).
_REPORT_METRICS = {
    CANDIDATE_TABLE: ("object_guid", "trustee_count + target_count"),
    "wave_outsiders": ("object_guid", "connection_count"),
    "top_targets": ("target_object_guid", "trustee_count"),
    "top_trustees": ("trustee_object_guid", "target_count"),
}


def planning_cycle(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    wave: WaveNumber = DEFAULT_WAVE,
    directory_org: str = DIRECTORY_ORG,
    onprem_org: str = ONPREM_ORG,
    cloud_org: str = CLOUD_ORG,
) -> DataFrame:
    """Stage the exports, sync the users, apply the wave edits and publish the four main reports.

    Each step reads the tables written by earlier steps, and a failure aborts the cycle before any report is published.
    Grants come from the source's full permission scan. Returns row, user and connection counts for each report.
    """
    wave = parse_wave_number(wave)
    grants = read_validated_table(spark, source, GRANT_TABLE)
    warehouse = initialize_database(spark, open_warehouse(spark, target))
    required_feeds = (feeds.DIRECTORY_USERS, feeds.RECIPIENTS, feeds.MAILBOX_STATS)
    stage_feeds = partial(
        load_feeds,
        chosen=feeds.configure_for_organizations(
            required_feeds, directory_org, onprem_org, cloud_org
        ),
    )
    run_together(
        spark,
        [
            partial(step, warehouse, source)
            for step in (stage_feeds, seed_master, seed_plan)
        ],
    )
    sync_snapshot(warehouse, read_staged_snapshot(warehouse))
    add_wave_members(spark, source, warehouse)
    set_wave(spark, source, warehouse, wave)

    tables = read_stored_tables(warehouse) | {GRANT_TABLE: grants}
    _publish_reports(
        warehouse, _build_main_reports(spark, tables, wave, onprem_org, cloud_org)
    )
    return union_all(
        warehouse.read(report).agg(
            lit(report).alias("report"),
            count("*").alias("row_count"),
            count_distinct(key(user_col)).alias("user_count"),
            zeroifnull(F.sum(expr(connections_expr))).alias("connection_total"),
        )
        for report, (user_col, connections_expr) in _REPORT_METRICS.items()
    )


def rescan_report_changes(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    wave: WaveNumber = DEFAULT_WAVE,
    onprem_org: str = ONPREM_ORG,
    cloud_org: str = CLOUD_ORG,
) -> DataFrame:
    """Merge the incoming permission files, republish the four main reports and compare per-user metrics.

    Returns row and connection counts before and after the merge for every user in either version of each report.
    """
    wave = parse_wave_number(wave)
    warehouse = open_warehouse(spark, target)
    required_feeds = feeds.configure_for_organizations(
        (feeds.RECIPIENTS, feeds.MAILBOX_STATS), DIRECTORY_ORG, onprem_org, cloud_org
    )
    steps = (
        partial(load_feeds, chosen=required_feeds),
        seed_master,
        seed_plan,
        seed_grants,
    )
    run_together(spark, [partial(step, warehouse, source) for step in steps])

    # These DataFrames stay pinned to the pre-merge table versions, and Spark prunes the columns that are not compared.
    reports_before = _build_main_reports(
        spark, read_stored_tables(warehouse), wave, onprem_org, cloud_org
    )
    permission_rescan_merge(spark, source, warehouse)
    _publish_reports(
        warehouse,
        _build_main_reports(
            spark, read_stored_tables(warehouse), wave, onprem_org, cloud_org
        ),
    )

    metrics = union_all(
        df.select(lit(report), key(user_col), lit(run), expr(connections_expr)).toDF(
            "report", "object_guid", "run", "n"
        )
        for report, (user_col, connections_expr) in _REPORT_METRICS.items()
        for run, df in (
            ("before", reports_before[report]),
            ("after", warehouse.read(report)),
        )
    )
    return metrics.groupBy("report", "object_guid").agg(
        *(
            expr(f"count_if(run = '{run}') AS rows_{run}")
            for run in ("before", "after")
        ),
        *(
            expr(f"sum(IF(run = '{run}', n, 0)) AS connections_{run}")
            for run in ("before", "after")
        ),
    )


def _build_main_reports(
    spark: SparkSession,
    tables: Source,
    wave: WaveNumber,
    onprem_org: str,
    cloud_org: str,
) -> dict[str, DataFrame]:
    return {
        CANDIDATE_TABLE: build_candidate_list(spark, tables, onprem_org, cloud_org),
        "wave_outsiders": wave_outsiders(spark, tables, wave, onprem_org),
        "top_targets": top_targets(spark, tables),
        "top_trustees": top_trustees(spark, tables),
    }


def _publish_reports(warehouse: Warehouse, reports: dict[str, DataFrame]) -> None:
    """Write the reports in parallel and publish them only after all writes succeed."""
    versions = [warehouse.create(name, df.schema) for name, df in reports.items()]
    write_tasks = [
        partial(write_rows, warehouse, version, reports[version.table])
        for version in versions
    ]
    for version, folder in zip(
        versions, run_together(warehouse.spark, write_tasks), strict=True
    ):
        warehouse.publish(version, folders=[folder])
