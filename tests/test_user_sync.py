"""Tests for the user sync, wave edits and the planning cycle that runs them."""

import json
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import (
    account,
    create_source_df,
    grant,
    make_guid,
    make_feed_lines,
    member,
    recipient,
    tables,
    user,
    write_tables,
)
from tests.comparison import assert_same_rows, to_tuples
from waveplan import schemas
from waveplan.cli import main
from waveplan.operators.merge import diff_attributes
from waveplan.plans import user_sync
from waveplan.plans.consolidation import DIRECTORIES_TABLE, consolidate_directories
from waveplan.plans.cycle import planning_cycle
from waveplan.plans.drills import InjectedFailure, FaultInjectingWarehouse
from waveplan.plans.staging import MASTER_TABLE, WAVE_TABLE, initialize_database
from waveplan.plans.stored import with_stored_tables
from waveplan.plans.wave_plan import add_wave_members, set_wave
from waveplan.reports.candidates import CANDIDATE_TABLE
from waveplan.sources.loads import load_initial
from waveplan.sources.warehouse import TableNotFoundError, Warehouse, open_warehouse

NARROW_MASTER_SCHEMA = schemas.select_fields(
    schemas.MASTER_USERS, ["object_guid", "id", "city"]
)


def seed_master_table(warehouse: Warehouse, **ids: int) -> Warehouse:
    df = create_source_df(
        warehouse.spark,
        "master_users",
        [user(name, id=user_id) for name, user_id in ids.items()],
    )
    load_initial(
        warehouse,
        MASTER_TABLE,
        NARROW_MASTER_SCHEMA,
        lambda: df.select(*NARROW_MASTER_SCHEMA.names),
    )
    return warehouse


def create_snapshot_df(spark, names):
    return create_source_df(
        spark, "directory_users", [account(name) for name in names]
    ).select("object_guid", "city")


def read_stored_ids(warehouse: Warehouse) -> dict:
    return dict(to_tuples(warehouse.read(MASTER_TABLE).select("object_guid", "id")))


def test_sync_upserts_deletes_and_leaves_quarantined_users_unchanged(spark, warehouse):
    master = [
        user("stays", id=1, city="old", department="old"),
        user("too wide for the master", id=2, city="old"),
        user("too wide for staging", id=3, city="old"),
        user("leaves", id=9, source_organization="annex"),
    ]
    directory = [
        account("STAYS ", city="new", enabled=False),
        account("too wide for the master", city="x" * 65),
        account("too wide for staging", city="x" * 129),
        account("a wide joiner", city="x" * 65),
        account("joins"),
    ]
    result = user_sync.sync_users(
        spark, tables(spark, master_users=master, directory_users=directory), warehouse
    )
    assert_same_rows(
        result.select("object_guid", "id", "city", "department", "enabled"),
        [
            ("stays", 1, "new", None, None),
            ("too wide for the master", 2, "old", None, True),
            ("too wide for staging", 3, "old", None, True),
            ("joins", 10, None, None, True),
        ],
    )
    changes = warehouse.read(user_sync.CHANGE_LOG_TABLE)
    assert_same_rows(
        changes.select("object_guid", "merge_action", "old.id", "new.id").toDF(*"abcd"),
        [
            ("stays", "UPDATE", 1, 1),
            ("leaves", "DELETE", 9, None),
            ("joins", "INSERT", None, 10),
        ],
    )
    assert (
        len(changes.select("old.*").columns)
        == len(warehouse.read(MASTER_TABLE).columns)
        == 76
    )
    assert (
        to_tuples(warehouse.quarantine(user_sync.CHANGE_LOG_TABLE).select("reason"))
        == [("city: width",)] * 3
    )


@settings(max_examples=3)
@given(st.lists(st.sets(st.sampled_from("abcdef")), min_size=3, max_size=3))
def test_surrogate_keys_are_contiguous_stable_and_never_reused(spark, snapshots):
    expected, last_id = {"a": 2, "b": 7}, 7
    warehouse = seed_master_table(open_warehouse(spark, None), **expected)
    for names in snapshots:
        user_sync.sync_snapshot(
            warehouse, create_snapshot_df(spark, names), allow_empty=True
        )
        new_ids = {
            name: user_id
            for user_id, name in enumerate(
                sorted(names - expected.keys()), start=last_id + 1
            )
        }
        expected, last_id = {
            name: expected[name] for name in names & expected.keys()
        } | new_ids, last_id + len(new_ids)
        assert read_stored_ids(warehouse) == expected


@pytest.mark.parametrize(
    ("names", "counts"),
    [([], (0, 0, 0)), (["b", None], (2, 1, 0)), (["b", "B ", "b"], (3, 0, 2))],
)
def test_invalid_snapshot_is_rejected_without_partial_writes(
    spark, warehouse, names, counts
):
    before = seed_master_table(warehouse, a=1).current(MASTER_TABLE)
    with pytest.raises(user_sync.InvalidSnapshotError) as exc_info:
        user_sync.sync_snapshot(warehouse, create_snapshot_df(spark, names))
    assert exc_info.value.check == counts
    assert (
        warehouse.current(MASTER_TABLE),
        warehouse.find(user_sync.CHANGE_LOG_TABLE),
    ) == (before, None)


def test_empty_snapshot_preserves_master_and_raises_only_in_strict_mode(
    spark, warehouse
):
    source = tables(spark, master_users=[user("a")], directory_users=[])
    assert to_tuples(
        user_sync.sync_users(spark, source, warehouse).select("object_guid")
    ) == [("a",)]
    with pytest.raises(user_sync.InvalidSnapshotError):
        user_sync.sync_users(spark, source, warehouse, strict=True)


def test_interrupted_sync_is_replayed_once_from_change_log(spark, warehouse):
    user_sync.log_changes(
        seed_master_table(warehouse, a=1), create_snapshot_df(spark, "b")
    )
    assert read_stored_ids(warehouse) == {"a": 1}
    restarted = Warehouse(spark, warehouse.location)
    assert [
        user_sync.apply_pending_sync(restarted),
        user_sync.apply_pending_sync(restarted),
    ] == [True, False]
    assert read_stored_ids(restarted) == {"b": 2}
    assert restarted.read(user_sync.CHANGE_LOG_TABLE).count() == 2


def test_restarted_sync_also_applies_new_export(spark, warehouse, tmp_path):
    source = write_tables(
        tmp_path / "source", master_users=[user("z")], directory_users=[account("a")]
    )
    with pytest.raises(InjectedFailure):
        user_sync.sync_users(
            spark,
            source,
            FaultInjectingWarehouse(spark, warehouse.location, MASTER_TABLE, "sync_no"),
        )
    write_tables(tmp_path / "source", directory_users=[account("b"), account("c")])
    assert_same_rows(
        user_sync.sync_users(spark, source, warehouse).select("object_guid", "id"),
        [("b", 3), ("c", 4)],
    )


def test_cli_fails_on_invalid_snapshot(spark, empty):
    with pytest.raises(user_sync.InvalidSnapshotError):
        main(["sync_users", empty])


def test_preview_reports_only_changed_attributes(spark):
    before = [
        user(
            "A", city="Oslo", department="x", when_changed=datetime(2025, 1, 2, 3, 4, 5)
        ),
        user("b"),
        user("c"),
    ]
    after = [
        account("a", city="oslo", department="x", enabled=False),
        account("b"),
        account("c", city="x" * 65),
    ]
    source = tables(spark, master_users=before, directory_users=[*after, account("d")])
    assert_same_rows(
        user_sync.user_attribute_changes(spark, source),
        [
            ("A", "city", "Oslo", "oslo"),
            ("A", "enabled", "True", None),
            ("A", "user_principal_name", "A@x", "a@x"),
        ]
        + [("A", "when_changed", "2025-01-02T03:04:05", None)],
    )


def test_diff_attributes_does_not_use_broadcast_join(spark):
    before, after = (
        create_source_df(spark, "master_users", [user("a", city=city), user("b")])
        for city in ("Oslo", "Bergen")
    )
    changes = diff_attributes(before, after, ["city", "notes"])
    assert changes.collect() == [("a", "city", "Oslo", "Bergen")]
    assert "Broadcast" not in changes._jdf.queryExecution().executedPlan().toString()


def test_consolidation_does_not_delete_users_of_other_organizations(spark, warehouse):
    records = [
        {"object_guid": make_guid(1), "city": "claimed by the head office"},
        {
            "object_guid": make_guid(2).upper(),
            "city": "new",
            "enabled": 1,
            "last_logon_date": "3/7/2025 12:05:09 AM",
        },
        {"object_guid": make_guid(2), "city": "second claim"},
        {"object_guid": make_guid(3), "city": "new", "enabled": "maybe"},
        {"object_guid": make_guid(5), "city": "", "enabled": False},
        {"object_guid": f"{make_guid(4)} "},
    ]
    source = tables(
        spark,
        master_users=[
            user(make_guid(user_id), id=user_id, city="old") for user_id in range(1, 5)
        ],
        directory_users=[account(make_guid(1), city="new")],
        # The truncated line is synthetic test data.
        extract_lines=make_feed_lines("users", [*map(json.dumps, records), "{"]),
    )
    columns = (
        "object_guid",
        "id",
        "source_organization",
        "city",
        "enabled",
        "last_logon_date",
    )
    for _ in range(2):
        assert_same_rows(
            consolidate_directories(spark, source, warehouse).select(*columns),
            [
                (make_guid(1), 1, "hq", "new", True, None),
                (make_guid(2), 2, "annex", "new", True, datetime(2025, 3, 7, 0, 5, 9)),
                (make_guid(3), 3, "corp", "old", True, None),
                (make_guid(5), 5, "annex", None, None, None),
            ],
        )
    assert dict(
        to_tuples(warehouse.quarantine(DIRECTORIES_TABLE).select("line_no", "reason"))
    ) == {
        1: "object_guid: already supplied",
        3: "object_guid: already supplied",
        4: "enabled: type",
        6: "object_guid: malformed",
        7: "line: corrupt",
    }


def test_set_wave_updates_all_rows_of_existing_members_only(spark, warehouse):
    source = tables(
        spark, wave_members=[member("A", 1), member("a", 2), member("b", 1)]
    )
    for _ in range(2):
        plan = set_wave(
            spark, source, warehouse, wave=4.5, guids=["a ", "a", "unknown"]
        )
        assert_same_rows(
            plan, [("A", Decimal("4.50")), ("a", Decimal("4.50")), ("b", 1)]
        )


@pytest.mark.parametrize("wave", [10, -10, "4.125", "soon", float("nan")])
def test_set_wave_rejects_invalid_wave(spark, warehouse, empty, wave):
    with pytest.raises(ValueError, match="two decimals"):
        set_wave(spark, empty, warehouse, wave)
    assert warehouse.tables() == []


def test_add_wave_members_appends_valid_rows_and_quarantines_invalid_rows(
    spark, warehouse
):
    assignments = spark.sql(
        "SELECT * FROM VALUES ('a', 1.00), ('b', 10.00) AS t(object_guid, wave)"
    )
    plan = add_wave_members(
        spark, tables(spark, wave_members=[member("a", 1)]), warehouse, assignments
    )
    assert to_tuples(plan) == [("a", 1)] * 2
    rejected = warehouse.quarantine(WAVE_TABLE).select(
        "object_guid", "requested_wave", "reason"
    )
    assert to_tuples(rejected) == [("b", 10, "wave: range")]


def test_add_wave_members_parses_waves_like_set_wave_and_ignores_trailing_spaces_in_guid_width(
    spark, warehouse, empty
):
    plan = add_wave_members(
        spark, empty, warehouse, {"a": -1, "b" * 36 + "  ": "1.2", "c" * 35 + "📦": 1}
    )
    assert_same_rows(plan, [("a", -1), ("b" * 36 + "  ", Decimal("1.20"))])
    assert to_tuples(warehouse.quarantine(WAVE_TABLE).select("reason")) == [
        ("object_guid: width",)
    ]
    with pytest.raises(ValueError, match="two decimals"):
        add_wave_members(spark, empty, warehouse, {"a": 1.234})


def test_edits_are_applied_once_across_reruns(spark, warehouse):
    first, second = (
        member(name, 1) | {"edit_id": edit_id, "edit_kind": "add"}
        for edit_id, name in enumerate("ab")
    )
    add_wave_members(
        spark, tables(spark, wave_members=[], wave_edits=[first, first]), warehouse
    )
    set_wave(spark, {}, warehouse, wave=2, guids=["a"])
    add_wave_members(spark, {}, warehouse, {"c": 3.5})
    plan = add_wave_members(spark, tables(spark, wave_edits=[first, second]), warehouse)
    assert_same_rows(plan, [("a", 2), ("b", 1), ("c", Decimal("3.50"))])


def test_reports_can_read_stored_plan_instead_of_export(spark, warehouse, tmp_path):
    source = write_tables(
        tmp_path / "source", wave_members=[member("a", 1)], master_users=[user("a")]
    )
    with pytest.raises(TableNotFoundError):
        with_stored_tables(initialize_database(spark, warehouse), source)
    set_wave(spark, source, warehouse, wave=2, guids=["a"])
    current = with_stored_tables(warehouse, source)
    assert (to_tuples(current["wave_members"]), current["master_users"].count()) == (
        [("a", 2)],
        1,
    )


def test_planning_cycle_writes_no_report_after_failed_step(spark, warehouse, tmp_path):
    with pytest.raises(user_sync.InvalidSnapshotError):
        planning_cycle(
            spark,
            write_tables(tmp_path / "source", master_users=[user("a")]),
            warehouse,
        )
    assert warehouse.find(CANDIDATE_TABLE) is None
    assert warehouse.read(MASTER_TABLE).count() == 1


def test_planning_cycle_supports_custom_organization_names(spark, warehouse, tmp_path):
    cloud_recipient = recipient(
        make_guid(9),
        organization="Sky",
        primary_smtp_address=f"{make_guid(1)}@mail.example",
    )
    source = write_tables(
        tmp_path / "source",
        directory_users=[account(make_guid(1)), account(make_guid(2))],
        recipients=[
            recipient(make_guid(1), organization="Ground"),
            recipient(make_guid(2)),
            cloud_recipient,
        ],
        wave_members=[member(make_guid(2), 4)],
        mailbox_permissions=[grant(make_guid(1), make_guid(2))],
    )
    totals = planning_cycle(
        spark,
        source,
        warehouse,
        directory_org="main",
        onprem_org="Ground",
        cloud_org="Sky",
    )
    assert_same_rows(
        totals.filter("row_count > 0"),
        [("candidate_list", 1, 1, 0), ("wave_outsiders", 1, 1, 1)],
    )
    assert to_tuples(warehouse.read(CANDIDATE_TABLE).select("eol_primary_smtp")) == [
        (cloud_recipient["primary_smtp_address"],)
    ]
    assert (
        to_tuples(warehouse.read(MASTER_TABLE).select("source_organization"))
        == [("main",)] * 2
    )
