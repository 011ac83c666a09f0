"""Test the planning and storage reports against hand-calculated results."""

from datetime import datetime

import pytest

from tests.builders import grant, member, recipient, size_text, tables, user
from tests.comparison import assert_same_rows
from waveplan.reports import (
    candidates,
    crossings,
    history,
    outsiders,
    progress,
    storage,
    transfers,
)

GB = 2**30


def date_in_may(day: int) -> datetime:
    return datetime(2025, 5, day)


def edit(
    edit_id: int,
    kind: str,
    name: str,
    wave: float,
    day: int,
    planner: str | None = None,
) -> dict:
    return member(name, wave) | {
        "edit_id": edit_id,
        "edit_kind": kind,
        "edited_at": date_in_may(day),
        "planner": planner,
    }


def make_mailbox_stats(guid: str, size_bytes: int | None, **overrides) -> dict:
    return {
        "mailbox_guid": guid,
        "total_item_size": "Unlimited" if size_bytes is None else size_text(size_bytes),
    } | overrides


@pytest.fixture(scope="module")
def team(spark):
    """Build source tables with a and b in wave 1, c in waves 2 and 3, and d and n unassigned; n has no principal name."""
    return tables(
        spark,
        master_users=[
            user("A"),
            user("b"),
            user("c"),
            user("d"),
            user("n", user_principal_name=None),
        ],
        recipients=[
            *map(recipient, "abcc"),
            recipient("d", recipient_type_details="RemoteUserMailbox"),
        ],
        wave_members=[
            member("a", 1),
            member("A ", 1),
            member("b", 1),
            member("c", 2),
            member("c", 3),
        ],
        mailbox_permissions=[
            grant("b", "a", trustee_group_object_guid="G"),
            grant("c", "a", trustee_group_object_guid="g"),
            grant(
                "C", "a", trustee_group_object_guid="g", permission_type="SendOnBehalf"
            ),
            grant("c", "b"),
            grant("d", "a"),
            grant("d", "d", trustee_group_object_guid="h"),
            grant("n", "b", trustee_recipient_type="MailUser"),
            grant("a", "c", permission_type="SendAs"),
            grant(None, "a"),
        ],
        wave_edits=[
            edit(1, "set", "c", 1, day=3),
            edit(2, "set", "d", 1, day=1),
            edit(3, "add", "d", 5, day=2),
            edit(4, "set", "b", 10, day=2),
        ],
    )


def test_cross_wave_peers(spark, team):
    assert_same_rows(
        candidates.cross_wave_peers(spark, team),
        [
            *(("a", 1, "Trustee", "c", "c@x", wave, 2) for wave in (2, 3)),
            *(("b", 1, "Trustee", "c", "c@x", wave, 1) for wave in (2, 3)),
            *(("c", wave, "Target", "a", "A@x", 1, 2) for wave in (2, 3)),
            *(("c", wave, "Target", "b", "b@x", 1, 1) for wave in (2, 3)),
            ("a", 1, "Trustee", "d", "d@x", None, 1),
            ("d", None, "Trustee", "d", "d@x", None, 1),
            ("d", None, "Target", "d", "d@x", None, 1),
        ],
    )


def test_candidate_peer_counts(spark, team):
    expected = [
        ("A", 1, 2, 0),
        ("b", 1, 1, 0),
        ("c", 2, 0, 2),
        ("c", 3, 0, 2),
        ("d", None, 1, 1),
        ("n", None, 0, 0),
    ]
    assert_same_rows(candidates.candidate_peer_counts(spark, team), expected)


def test_outsiders_for_all_waves_require_onprem_mailbox(spark, team):
    user_c_targets = [
        (wave, name, "Target", grant_count, 1, 1)
        for wave in (2, 3)
        for name, grant_count in (("a", 2), ("b", 1))
    ]
    assert_same_rows(
        outsiders.wave_outsiders_all_waves(spark, team),
        [(1, "c", "Trustee", 3, 2, 2), *user_c_targets],
    )


def test_crossing_matrix_uses_lowest_wave_per_user(spark, team):
    expected = [(1, 1, 1, 1, 1, 1), (2, 1, 3, 2, 1, 2), (None, 1, 2, 2, 2, 2)]
    assert_same_rows(crossings.wave_crossing_matrix(spark, team), expected)


def test_outage_persists_for_pairs_with_unassigned_user(spark, team):
    assert_same_rows(
        crossings.wave_outage_timeline(spark, team), [(1, 4, 0, 4), (2, 0, 2, 2)]
    )


def test_move_suggestions_require_strictly_more_peers(spark, team):
    assert_same_rows(
        crossings.wave_move_suggestions(spark, team),
        [("c", 2, 1, 0, 2, 2), ("d", None, 1, 0, 1, 1)],
    )


def test_edit_impact_ignores_set_before_add_and_out_of_range_wave(spark, team):
    assert_same_rows(
        crossings.wave_edit_impact(spark, team),
        [
            (1, "together", "together", 1, 1),
            (1, "split", "together", 2, 2),
            (1, "unassigned", "split", 1, 1),
            (1, "unassigned", "unassigned", 1, 1),
        ],
    )


def test_group_grant_wave_spread(spark, team):
    expected = [("g", 2, 1, 2, 1, 2, 1), ("h", 1, 1, 0, None, None, 0)]
    assert_same_rows(crossings.group_grant_wave_spread(spark, team), expected)


def test_history_merges_consecutive_equal_assignments_and_keeps_zero_length_intervals(
    spark,
):
    edits = [
        edit(5, "set", "a", 1, 9),
        edit(1, "add", "A", 1, 1, "Kim"),
        edit(2, "SET", "a", 1, 2, "Lee"),
    ]
    edits += [
        *[edit(4, "set", "a", 2, 9, "Lee")] * 2,
        edit(6, "drop", "a", 3, 10),
        edit(7, "set", "a", 10, 11),
    ]
    assert_same_rows(
        history.wave_assignment_history(spark, tables(spark, wave_edits=edits)),
        [
            ("a", 1, 1, date_in_may(1), date_in_may(9), "Kim", 2),
            ("a", 2, 2, date_in_may(9), date_in_may(9), "Lee", 1),
            ("a", 3, 1, date_in_may(9), None, None, 1),
        ],
    )


@pytest.fixture(scope="module")
def sized(spark):
    """Build source tables with a, b and c in wave 1, d (unparseable size) in wave 2, e unassigned and f migrated."""
    return tables(
        spark,
        master_users=[user(name, ms_exch_mailbox_guid=f"M{name}") for name in "abcdef"],
        recipients=[
            *map(recipient, "aabcde"),
            recipient("f", recipient_type_details="RemoteUserMailbox"),
        ],
        wave_members=[
            *(member(name, 1) for name in "abcf"),
            member("a", 2),
            member("d", 2),
        ],
        mailbox_stats=[
            make_mailbox_stats("ma", 1100 * GB, item_count=5),
            make_mailbox_stats("ma", 7, item_count=9),
            make_mailbox_stats("mb", 2000 * GB, disconnect_reason="Disabled"),
            *(make_mailbox_stats(mailbox, 10) for mailbox in ("mb", "mc", "me", "mf")),
            make_mailbox_stats("md", None, item_count=3),
        ],
    )


def test_wave_size_running_total_includes_unassigned_last(spark, sized):
    first_wave_bytes = 1100 * GB + 20
    expected = [
        (1, 3, 0, 9, first_wave_bytes, 1100 * GB, first_wave_bytes),
        (2, 1, 1, 3, 0, None, first_wave_bytes),
        (None, 1, 0, 0, 10, 10, first_wave_bytes + 10),
    ]
    assert_same_rows(transfers.wave_size_summary(spark, sized), expected)
    assert transfers.wave_size_summary(spark, sized, organization="other").isEmpty()


def test_batch_numbers_skip_after_oversized_mailbox(spark, sized):
    assert_same_rows(
        transfers.wave_transfer_batches(spark, sized),
        [
            ("a", 1, 1100 * GB, 1, 0, 1),
            ("b", 1, 10, 2, 1100 * GB, 3),
            ("c", 1, 10, 3, 1100 * GB + 10, 3),
        ]
        + [("d", 2, 0, 1, 0, 1)],
    )


def test_progress_includes_subtotals_and_null_groups(spark):
    rows = [recipient(name, company="Acme ", department="IT") for name in "aab"]
    rows += [
        recipient(
            "B",
            company="acme",
            department="",
            recipient_type_details="RemoteUserMailbox",
        ),
        recipient("c"),
    ]
    rows += [
        recipient("d", organization="OL"),
        recipient("e", recipient_type_details="MailContact"),
    ]
    assert_same_rows(
        progress.migration_progress(spark, tables(spark, recipients=rows)),
        [
            ("department", "acme", "it", 2, 1, 0.5),
            ("department", "acme", None, 1, 1, 1.0),
            ("department", None, None, 1, 0, 0.0),
            ("company", "acme", None, 2, 1, 0.5),
            ("company", None, None, 1, 0, 0.0),
            ("total", None, None, 3, 1, 1 / 3),
        ],
    )


def test_largest_mailboxes_report_share_of_total_database_size(spark):
    rows = [
        make_mailbox_stats(name, size, database_name="DB1")
        for name, size in (("b", 40), ("a", 40), ("A", 5), ("c", 20))
    ]
    rows += [
        make_mailbox_stats(
            "gone", 99, database_name="db1", disconnect_reason="SoftDeleted"
        )
    ]
    rows += [make_mailbox_stats("d", None, database_name="db1")]
    rows += [
        make_mailbox_stats("e", 0, database_name="db2"),
        make_mailbox_stats("f", 9, database_name="down"),
    ]
    databases = [
        {"database_name": name, "mounted": name != "down"}
        for name in ("db1", "DB2", "down")
    ]
    source = tables(spark, mailbox_stats=rows, mailbox_databases=databases)
    assert_same_rows(
        storage.largest_mailboxes_per_database(spark, source, top=2),
        [("db1", 1, "a", 40, 0.4), ("db1", 2, "b", 40, 0.4), ("db2", 1, "e", 0, None)],
    )


def test_dormant_mailboxes_report_enabled_delegate_count(spark):
    march = datetime(2025, 3, 31, 23, 59)
    april = datetime(2025, 4, 1)
    users = [
        user(name, ms_exch_mailbox_guid=name)
        for name in ("old", "never", "used", "unlisted")
    ]
    users += [
        user("signed in", ms_exch_mailbox_guid="old", last_logon_date=april),
        user("off", enabled=False),
    ]
    rows = [
        make_mailbox_stats("old", 7, last_logon_time=march),
        make_mailbox_stats("never", None),
        make_mailbox_stats("used", 1, last_logon_time=april),
    ]
    grants = [grant(name, "old") for name in ("used", "USED", "off", "old", "stranger")]
    source = tables(
        spark, master_users=users, mailbox_stats=rows, mailbox_permissions=grants
    )
    assert_same_rows(
        storage.dormant_mailboxes(spark, source),
        [("old", march, 7, 1), ("never", None, None, 0)],
    )


def test_only_connected_unreferenced_mailboxes_are_ownerless(spark):
    rows = [
        make_mailbox_stats("own", 1),
        make_mailbox_stats("ARCHIVE", 2),
        make_mailbox_stats("left", 3, disconnect_reason="Disabled"),
    ]
    rows += [
        make_mailbox_stats("Lost", 4, display_name="Old room", is_archive_mailbox=True)
    ]
    rows += [make_mailbox_stats("lost", 5, last_logon_time=date_in_may(1))]
    users = [user("a", ms_exch_mailbox_guid="own", ms_exch_archive_guid="archive")]
    ownerless_df = storage.ownerless_mailboxes(
        spark, tables(spark, master_users=users, mailbox_stats=rows)
    )
    assert_same_rows(ownerless_df, [("lost", "Old room", True, 5, date_in_may(1))])


def test_recoverable_quota_usage_uses_smallest_quota(spark):
    mailboxes = [
        recipient(
            "a",
            exchange_guid="M",
            recoverable_items_quota=size_text(100),
            litigation_hold_enabled=True,
        ),
        recipient("A", exchange_guid="m", recoverable_items_quota=size_text(40)),
        recipient("b", exchange_guid="m", recoverable_items_quota="Unlimited"),
        recipient("c", recoverable_items_quota=size_text(0)),
        recipient("d", organization="OL"),
    ]
    source = tables(
        spark,
        mailboxes=mailboxes,
        mailbox_stats=[
            make_mailbox_stats("m", 1, total_deleted_item_size=size_text(50))
        ],
    )
    expected = [
        ("a", 40, 50, 1.25, True),
        ("b", None, 50, None, False),
        ("c", 0, None, None, False),
    ]
    assert_same_rows(storage.recoverable_quota_usage(spark, source), expected)
