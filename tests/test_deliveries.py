"""Test that loads use each input file's actual column names and that loaded data reaches downstream reports."""

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    account,
    build_arrow_table,
    create_source_df,
    grant,
    member,
    user,
    write_tables,
)
from tests.comparison import assert_same_rows, to_tuples
from waveplan import schemas
from waveplan.cli import main
from waveplan.plans.rescan import permission_rescan_merge
from waveplan.plans.staging import (
    MASTER_TABLE,
    load_batch_csv,
    load_permission_csv,
    read_load_log,
    refresh_staging,
)
from waveplan.plans.user_sync import sync_users
from waveplan.sources.deliveries import read_validated_table
from waveplan.sources.loads import ColumnMismatch


def write_feed_files(source_dir, feed: str, **files: str) -> None:
    feed_dir = source_dir / "extracts" / feed
    feed_dir.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (feed_dir / f"{name}.csv").write_text(text)


def test_renamed_source_column_is_rejected_before_any_table_changes(
    spark, warehouse, tmp_path
):
    source = write_tables(tmp_path / "source", master_users=[user("a")])
    renamed_table = build_arrow_table("directory_users", [account("a")]).rename_columns(
        {"enabled": "is_enabled"}
    )
    pq.write_table(renamed_table, f"{source}/directory_users.parquet")
    with pytest.raises(ColumnMismatch) as exc_info:
        refresh_staging(spark, source, warehouse)
    assert exc_info.value.differences == [("enabled", "table"), ("is_enabled", "input")]
    assert warehouse.tables() == []
    assert to_tuples(read_load_log(warehouse).select("feed", "event")) == [
        ("directory_users", "refused")
    ]
    with pytest.raises(ColumnMismatch):
        sync_users(spark, source, warehouse)
    assert to_tuples(warehouse.read(MASTER_TABLE).select("enabled")) == [(True,)]


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_detects_schema_drift_in_one_of_several_files(spark, tmp_path, file_format):
    members_df = create_source_df(spark, "wave_members", [member("a", 1)])
    export_dir = str(tmp_path / "new export")
    members_df.select("wave", "object_guid").write.save(
        f"{export_dir}/wave_members.{file_format}", file_format
    )
    assert to_tuples(read_validated_table(spark, export_dir, "wave_members")) == [
        ("a", 1)
    ]
    drifted_df = (
        members_df.withColumnRenamed("wave", "Wave")
        if file_format == "json"
        else members_df.drop("wave")
    )
    drifted_df.write.save(
        f"{export_dir}/wave_members.{file_format}", file_format, mode="append"
    )
    with pytest.raises(ColumnMismatch, match="(?i)wave"):
        read_validated_table(spark, export_dir, "wave_members")


def test_each_csv_file_is_parsed_using_its_own_header(spark, warehouse, tmp_path):
    write_feed_files(
        tmp_path,
        "batches",
        usual="wave,object_guid\n1,2\n",
        swapped='"object_guid",wave\n3,4\n',
        empty="",
    )
    assert_same_rows(load_batch_csv(spark, tmp_path, warehouse), [(1, "2"), (4, "3")])
    for header in ("Wave,object_guid", "wave,object_guid,wave", "5,no header"):
        write_feed_files(tmp_path, "batches", drifted=header)
        with pytest.raises(ColumnMismatch):
            load_batch_csv(spark, tmp_path, warehouse)
    assert warehouse.read("batches").count() == 2


def test_report_on_stored_tables_reflects_permission_load_and_rescan_merge(
    spark, warehouse, tmp_path
):
    permissions = [grant("t", "a"), grant("t", "b")] * 10
    source = write_tables(
        tmp_path / "source",
        master_users=[user("a"), user("b")],
        mailbox_permissions=permissions,
    )
    line = ",".join(
        str(grant("t", "b").get(name, "")) for name in schemas.PERMISSIONS.names
    )
    for job, num_grants in ((load_permission_csv, 11), (permission_rescan_merge, 12)):
        write_feed_files(
            tmp_path / "source",
            "permissions",
            b=",".join(schemas.PERMISSIONS.names) + f"\n{line}" * num_grants,
        )
        job(spark, source, warehouse)
        report_path = str(tmp_path / job.__name__)
        main(
            [
                "top_targets",
                source,
                "--stored",
                warehouse.location,
                "--output",
                report_path,
            ]
        )
        counts_df = spark.read.parquet(report_path).select(
            "target_object_guid", "trustee_count"
        )
        assert_same_rows(counts_df, [("a", 10), ("b", num_grants)])
