"""Tests that streaming output is independent of arrival order, micro-batch boundaries and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import account, build_arrow_table, grant, user
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    fetch_sql_rows,
    to_tuples,
)
from tests.messy import generate_dirty_tables
from waveplan.plans.drills import InjectedFailure
from waveplan.schemas import SOURCE_TABLES
from waveplan.sources.warehouse import Warehouse
from waveplan.sql_fragments import text_key
from waveplan.streaming import directory, edits, permissions, sql

# Maps each job to its streaming source table, the last table it writes, and the SQL for that table's expected rows.
STREAMS = {
    edits.stream_wave_edits: ("wave_edits", edits.CURRENT_PLAN, sql.CURRENT_PLAN),
    edits.stream_edit_activity: (
        "wave_edits",
        edits.DAILY_EDIT_ACTIVITY,
        sql.DAILY_EDIT_ACTIVITY,
    ),
    permissions.stream_permission_ingest: (
        "mailbox_permissions",
        permissions.DISTINCT_GRANTS,
        sql.DISTINCT_GRANTS,
    ),
    permissions.stream_top_trustees: (
        "mailbox_permissions",
        permissions.CURRENT_TOP_TRUSTEES,
        sql.CURRENT_TOP_TRUSTEES,
    ),
    permissions.stream_cross_wave_alerts: (
        "mailbox_permissions",
        permissions.CROSS_WAVE_ALERTS,
        sql.CROSS_WAVE_ALERTS,
    ),
    directory.stream_directory_upsert: (
        "directory_users",
        directory.CURRENT_USERS,
        sql.CURRENT_USERS,
    ),
}


class CrashingWarehouse(Warehouse):
    """Warehouse that fails just before or just after the given micro-batch is published to `table`."""

    def __init__(
        self, spark, location, table: str, batch_id: int, after_publishing: bool
    ):
        super().__init__(spark, location)
        self.table = table
        self.batch = batch_id
        self.after_publishing = after_publishing

    def publish(self, previous, notes=None, **changes):
        if previous.table != self.table or self.batch not in (notes or {}).values():
            return super().publish(previous, notes, **changes)
        if self.after_publishing:
            super().publish(previous, notes, **changes)
        raise InjectedFailure("crashed on purpose")


def write_static_tables(
    source_dir: Path, streaming_table: str, rows_by_table: dict
) -> Path:
    """Write all source tables except `streaming_table`, and return the stream's input directory."""
    for name in SOURCE_TABLES.keys() - {streaming_table}:
        pq.write_table(
            build_arrow_table(name, rows_by_table.get(name, [])),
            source_dir / f"{name}.parquet",
        )
    stream_dir = source_dir / f"{streaming_table}.parquet"
    stream_dir.mkdir()
    return stream_dir


@pytest.fixture(scope="module")
def interrupted_runs(spark, tmp_path_factory):
    """Run each stream on three files of shuffled rows, failing before and after a publish. The last file arrives late."""

    def run_with_failures(job, source_dir: Path):
        streaming_table, output_table, _ = STREAMS[job]
        rows_by_table = generate_dirty_tables(seed=2)
        stream_dir = write_static_tables(source_dir, streaming_table, rows_by_table)
        warehouse_dir = source_dir / "warehouse"
        shuffled = random.Random(0).sample(
            rows_by_table[streaming_table], len(rows_by_table[streaming_table])
        )
        parts = [
            build_arrow_table(streaming_table, shuffled[index::3]) for index in range(3)
        ]
        for index in (0, 1):
            pq.write_table(parts[index], stream_dir / f"{index}.parquet")
        for batch_id, after_publishing in ((0, True), (1, False)):
            crashing_warehouse = CrashingWarehouse(
                spark, warehouse_dir, output_table, batch_id, after_publishing
            )
            with pytest.raises(StreamingQueryException, match="crashed on purpose"):
                job(spark, str(source_dir), crashing_warehouse, files_per_batch=1)
        pq.write_table(parts[2], stream_dir / "2.parquet")
        return job(spark, str(source_dir), warehouse_dir, files_per_batch=1), source_dir

    with ThreadPoolExecutor(len(STREAMS)) as pool:
        return {
            job: pool.submit(run_with_failures, job, tmp_path_factory.mktemp("stream"))
            for job in STREAMS
        }


@pytest.mark.parametrize("job", STREAMS)
def test_streams_process_records_exactly_once(interrupted_runs, job):
    result, source_dir = interrupted_runs[job].result()
    assert_matches_sql(result, STREAMS[job][2], source_dir)


def test_skipped_edits_are_stored_once_with_reason(spark, interrupted_runs):
    _, source_dir = interrupted_runs[edits.stream_wave_edits].result()
    query = f"""SELECT DISTINCT edit_id, IF({text_key("edit_kind")} = 'drop', 'edit_kind: unknown', 'wave: range')
                  FROM wave_edits WHERE {text_key("edit_kind")} = 'drop' OR wave > 9.99"""
    skipped_edits = Warehouse(spark, source_dir / "warehouse").read(edits.SKIPPED_EDITS)
    assert_same_rows(
        skipped_edits.select("edit_id", "reason"), fetch_sql_rows(query, source_dir)
    )


def test_late_record_does_not_overwrite_newer_record(spark, warehouse, tmp_path):
    stream_dir = write_static_tables(
        tmp_path,
        "directory_users",
        {"master_users": [user("a", when_changed=datetime(2025, 1, 1))]},
    )
    for month in (3, 2):
        record = account(
            "A", department=f"month {month}", when_changed=datetime(2025, month, 1)
        )
        pq.write_table(
            build_arrow_table("directory_users", [record]),
            stream_dir / f"{month}.parquet",
        )
        users = directory.stream_directory_upsert(spark, str(tmp_path), warehouse)
        assert to_tuples(users.select("object_guid", "outcome", "department")) == [
            ("a", "updated", "month 3")
        ]


def test_stream_with_trigger_interval_processes_new_files_until_stopped(
    spark, tmp_path
):
    session = spark.newSession()
    stream_dir = write_static_tables(tmp_path, "mailbox_permissions", {})
    pq.write_table(
        build_arrow_table("mailbox_permissions", [grant("a", "b")] * 2),
        tmp_path / "delivery",
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            permissions.stream_permission_ingest,
            session,
            str(tmp_path),
            interval="1 second",
        )
        while not (session.streams.active or future.done()):
            time.sleep(0.1)
        for query in session.streams.active:
            try:
                query.processAllAvailable()
                (tmp_path / "delivery").rename(stream_dir / "late.parquet")
                query.processAllAvailable()
            finally:
                query.stop()
    assert to_tuples(future.result().select("target_object_guid", "times_seen")) == [
        ("b", 2)
    ]
