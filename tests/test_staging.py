"""Tests for staging loads: quarantine, overwrites, logging and restarts."""

from collections import Counter
from decimal import Decimal

import pytest

from tests.builders import (
    account,
    make_guid,
    make_feed_lines,
    recipient,
    tables,
    write_tables,
)
from tests.comparison import assert_same_rows, to_tuples
from waveplan import schemas
from waveplan.audits.quality import quarantine_preview
from waveplan.plans import feeds, staging
from waveplan.plans.drills import InjectedFailure, FaultInjectingWarehouse
from waveplan.plans.extracts import RECORD_TABLE, ingest_json_records
from waveplan.plans.rescan import GRANT_TABLE, permission_rescan_merge
from waveplan.sources.loads import ColumnMismatch


def test_initialize_database_creates_empty_tables_with_all_columns(spark, warehouse):
    staging.initialize_database(spark, warehouse)
    assert {
        table: len(warehouse.read(table).columns) for table in warehouse.tables()
    } == {
        "master_users": 76,
        "wave_members": 2,
        "permissions": 17,
        "staged_directory_users": 75,
        "staged_cloud_users": 48,
        "staged_recipients": 102,
        "staged_mailboxes": 167,
        "staged_mailbox_stats": 29,
    }
    assert warehouse.read("master_users").count() == 0


def test_staging_quarantines_oversized_values_with_reasons_and_is_idempotent(
    spark, warehouse
):
    valid = account("a", company="📦" * 32, city="c" * 128)
    oversized = account("b", company="📦" * 32 + "x", city="c" * 129)
    source = tables(
        spark, directory_users=[valid, oversized, account("group", sam_account_type=1)]
    )
    for _ in range(2):
        assert to_tuples(
            staging.stage_directory_users(spark, source, warehouse).select(
                "object_guid"
            )
        ) == [("a",)]
        quarantine = warehouse.quarantine(feeds.DIRECTORY_USERS.table)
        assert to_tuples(quarantine.select("city", "reason")) == [
            (oversized["city"], "company: width; city: width")
        ]


def test_mailbox_staging_enforces_column_widths(spark, warehouse):
    widths = {
        "organization": 36,
        "mail_alias": 64,
        "department": 64,
        "object_name": 255,
        "sam_account_name": 256,
    }
    widths |= {"mail_tip": 1024}
    rows = [
        recipient(make_guid(extra), **{name: "x" * (widths[name] + extra)})
        for name in widths
        for extra in (0, 1)
    ]
    rows.append(
        recipient(make_guid(0), legacy_exchange_dn="x" * 5000, languages=["x" * 5000])
    )
    staged = staging.stage_mailboxes(spark, tables(spark, mailboxes=rows), warehouse)
    assert to_tuples(staged.select("guid")) == [(make_guid(0),)] * 7


def test_invalid_lines_are_quarantined_with_file_name_and_line_number(spark, warehouse):
    # These malformed lines are synthetic test data.
    source = tables(
        spark,
        extract_lines=make_feed_lines(
            "batches", ["wave,object_guid", "2.125,a", "", "10,b", "1,", '1,"c']
        ),
    )
    assert to_tuples(staging.load_batch_csv(spark, source, warehouse)) == [
        (Decimal("2.13"), "a")
    ]
    assert_same_rows(
        warehouse.quarantine("batches").select(
            "file_name", "line_no", "line_text", "reason"
        ),
        [
            ("batches.txt", 4, "10,b", "wave: type"),
            ("batches.txt", 5, "1,", "object_guid: not_null"),
            ("batches.txt", 6, '1,"c', "line: quoting"),
        ],
    )


def test_corrupt_json_lines_preserve_raw_text(spark, warehouse):
    # The truncated record is synthetic test data.
    ingest_json_records(
        spark,
        tables(
            spark,
            extract_lines=make_feed_lines("users", ['{"city": "a"}', '{"city": "a']),
        ),
        warehouse,
    )
    assert_same_rows(
        warehouse.read(RECORD_TABLE).select("city", "line_text"),
        [("a", None), (None, '{"city": "a')],
    )


def test_loading_one_organization_preserves_others(spark, warehouse):
    first = [recipient(make_guid(1)), recipient(make_guid(2), organization="OL")]
    staging.stage_recipients(spark, tables(spark, recipients=first), warehouse)
    second = [recipient(make_guid(3), organization="ol ")]
    staged = staging.stage_recipients(
        spark, tables(spark, recipients=second), warehouse
    )
    assert_same_rows(
        staged.select("guid", "source_organization"),
        [(make_guid(1), "EMD"), (make_guid(3), "ol ")],
    )
    assert to_tuples(warehouse.accepted(feeds.RECIPIENTS.table).select("guid")) == [
        (make_guid(3),)
    ]


def test_mailbox_staging_overwrites_table_unless_keeping_other_organizations(
    spark, warehouse
):
    def stage_and_list_organizations(*organizations: str, **options) -> list[str]:
        source = tables(
            spark,
            mailboxes=[
                recipient(make_guid(1), organization=name) for name in organizations
            ],
        )
        rows = staging.stage_mailboxes(spark, source, warehouse, **options).collect()
        return sorted(row.source_organization for row in rows)

    assert (
        stage_and_list_organizations("EMD", "OL")
        == stage_and_list_organizations("OL", keep_other_organizations=True)
        == ["EMD", "OL"]
    )
    assert stage_and_list_organizations("OL") == ["OL"]


def test_schema_mismatch_leaves_table_unchanged_and_logs_failure(
    spark, warehouse, empty
):
    before = warehouse.create(
        "batches", schemas.select_fields(schemas.BATCHES, ["wave"])
    )
    with pytest.raises(ColumnMismatch):
        staging.load_batch_csv(spark, empty, warehouse)
    assert warehouse.current("batches") == before
    log = staging.read_load_log(warehouse).orderBy("at").collect()
    assert [(entry.feed, entry.event) for entry in log] == [
        ("batches", "attempted"),
        ("batches", "failed"),
    ]
    assert "object_guid (only in the input)" in log[1].error


def test_restart_skips_completed_feeds_and_next_refresh_reloads_all(
    spark, warehouse, tmp_path
):
    batches = make_feed_lines("batches", ["wave,object_guid", "1,a"])
    source = write_tables(
        tmp_path / "source", directory_users=[account("a")], extract_lines=batches
    )
    selected_feeds = (feeds.DIRECTORY_USERS, feeds.BATCHES)

    def count_attempts_by_feed() -> dict:
        return dict(
            to_tuples(
                staging.read_load_log(warehouse)
                .filter("event = 'attempted'")
                .groupBy("feed")
                .count()
            )
        )

    with pytest.raises(InjectedFailure):
        staging.run_staging(
            FaultInjectingWarehouse(spark, warehouse.location, "batches", "run_no"),
            source,
            selected_feeds,
        )
    assert warehouse.read("batches").count() == 0
    staging.run_staging(warehouse, source, selected_feeds)
    assert count_attempts_by_feed() == {"directory_users": 1, "batches": 2}
    staging.run_staging(warehouse, source, selected_feeds)
    assert count_attempts_by_feed() == {"directory_users": 2, "batches": 3}
    assert [warehouse.read(feed.table).count() for feed in selected_feeds] == [1, 1]


def test_interrupted_run_is_abandoned_when_exports_change_or_resume_is_disabled(
    spark, warehouse
):
    def stage_feeds(target, guid: str, **options) -> None:
        source = tables(
            spark,
            extract_lines=make_feed_lines("batches", ["wave,object_guid", f"1,{guid}"]),
        )
        staging.run_staging(
            target, source, (feeds.BATCHES, feeds.PERMISSIONS), **options
        )

    for guid in ("old", "new"):
        with pytest.raises(InjectedFailure):
            stage_feeds(
                FaultInjectingWarehouse(
                    spark, warehouse.location, "permissions", "run_no"
                ),
                guid,
            )
        assert to_tuples(warehouse.read("batches")) == [(1, guid)]
    stage_feeds(warehouse, "new", resume=False)
    assert warehouse.current("batches").notes["refresh_no"] == 2


def test_restart_with_new_export_matches_clean_run(spark, warehouse, tmp_path):
    source = write_tables(tmp_path / "source", directory_users=[account("old")])
    with pytest.raises(InjectedFailure):
        staging.refresh_staging(
            spark,
            source,
            FaultInjectingWarehouse(spark, warehouse.location, "batches", "run_no"),
        )
    new_accounts = [
        *map(account, "abcde"),
        account("wide", city="x" * 129),
        account("group", sam_account_type=None),
    ]
    write_tables(tmp_path / "source", directory_users=new_accounts)
    counts = staging.refresh_staging(spark, source, warehouse)
    assert to_tuples(counts.filter("rows_read > 0")) == [
        ("directory_users", 7, 1, 1, 5)
    ]


def test_rescan_merge_matches_report_and_is_idempotent(spark, warehouse, messy):
    report = permission_rescan_merge(spark, messy, warehouse)
    merged = warehouse.read(GRANT_TABLE)
    stored_counts = (
        merged.selectExpr("lower(rtrim(target_object_guid)) AS target")
        .groupBy("target")
        .count()
    )
    assert_same_rows(stored_counts, report.select("target_object_guid", "rows_after"))
    rerun_report = permission_rescan_merge(spark, messy, warehouse)
    assert (
        rerun_report.filter(
            "granted + revoked > 0 OR rows_before <> rows_after"
        ).count()
        == 0
    )
    assert_same_rows(warehouse.read(GRANT_TABLE), merged)


def test_quarantine_preview_matches_actual_violation_counts(spark, warehouse, messy):
    staging.run_staging(warehouse, messy)
    violation_counts = Counter(
        (feed.name, *violation.split(": "))
        for feed in feeds.ALL_FEEDS
        for (reason,) in to_tuples(warehouse.quarantine(feed.table).select("reason"))
        for violation in reason.split("; ")
    )
    assert len({feed for feed, _, _ in violation_counts}) > 4
    assert_same_rows(
        quarantine_preview(spark, messy),
        [(*violation, count) for violation, count in violation_counts.items()],
    )
