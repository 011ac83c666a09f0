"""Test the main reports against a small hand-calculated dataset, and test pilot sampling."""

import math
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql.functions import expr, lit

from tests.builders import grant, member, recipient, tables, user
from tests.comparison import assert_same_rows, fetch_sql_rows, to_tuples
from waveplan.cli import main
from waveplan.reports.candidates import candidate_list, read_candidate_list
from waveplan.reports.outsiders import wave_outsiders
from waveplan.reports.top import top_targets, top_trustees
from waveplan.reports.transfers import (
    TRANSFER_TABLE,
    pilot_sample,
    wave_transfer_batches,
)
from waveplan.sources.files import list_names
from waveplan.sql_fragments import FIRST_WAVES_CTE, ONPREM_CTE, text_key

PEER_COLUMNS = (
    "object_guid",
    "trustee_count",
    "trustee_and_wave",
    "target_count",
    "target_and_wave",
)


@pytest.fixture(scope="module")
def office(spark):
    """Build source tables with a and b in wave 1, c and f in wave 2, and d and e unassigned.

    User f has already migrated, and d counts as disabled.
    """
    return tables(
        spark,
        master_users=[
            user("a"),
            user("b"),
            user("c", enabled=False),
            user("d", enabled=None),
            user("e"),
            user("f"),
        ],
        recipients=[
            *map(recipient, "abcde"),
            recipient("f", recipient_type_details="RemoteUserMailbox"),
        ],
        wave_members=[member("a", 1), member("b", 1), member("c", 2), member("f", 2)],
        mailbox_permissions=[
            grant("b", "a"),
            grant("c", "a"),
            grant("c", "a", permission_type="SendOnBehalf"),
            grant("d", "a"),
            grant("e", "a", permission_type="SendAs"),
            grant(None, "a"),
            grant("a", "d"),
            grant("e", "d", permission_type="SendOnBehalf"),
            grant("f", "a", trustee_recipient_type_details="RemoteUserMailbox"),
            grant("a", "c", assignment_type="GroupMembership"),
            grant("d", "d"),
        ],
        mailbox_stats=[],
        mailbox_databases=[],
    )


def test_candidate_list_is_persisted_and_ordered_by_wave_with_peers(
    spark, office, warehouse
):
    expected = [
        ("d", 2, " d@x | e@x ", 1, " d@x "),
        ("e", 0, None, 1, " d@x "),
        ("a", 3, " c@x 2.00| d@x | f@x 2.00", 2, " c@x 2.00| d@x "),
        ("b", 0, None, 0, None),
        ("c", 1, " a@x 1.00", 1, " a@x 1.00"),
    ]
    assert (
        to_tuples(candidate_list(spark, office, warehouse).select(*PEER_COLUMNS))
        == expected
    )
    assert to_tuples(read_candidate_list(warehouse).select(*PEER_COLUMNS)) == expected


@pytest.mark.parametrize(
    ("escape", "name"), [(True, "P&amp;L&lt;&gt;"), (False, "P&L<>")]
)
def test_peers_are_deduplicated_by_name_and_listed_once_per_wave(spark, escape, name):
    source = tables(
        spark,
        master_users=[
            user("a"),
            user("b", user_principal_name="p&l<>"),
            user("c", user_principal_name="P&L<>"),
        ],
        recipients=[
            recipient("a", guid="A ", organization="HQ"),
            recipient("x", organization="sky", primary_smtp_address="A@mail.example"),
        ],
        wave_members=[
            member("a", 1),
            member("b", 2),
            member("c", 2),
            member("C", 3),
            member("c", 1),
        ],
        mailbox_permissions=[grant("b", "a"), grant("c", "A")],
        mailbox_stats=[],
        mailbox_databases=[],
    )
    report_df = candidate_list(
        spark, source, onprem_org="hq", cloud_org="SKY", escape=escape
    )
    assert to_tuples(report_df.select("eol_primary_smtp", *PEER_COLUMNS[:3])) == [
        ("A@mail.example", "a", 1, f" {name} 2.00| {name} 3.00")
    ]


def test_outsiders_are_listed_per_role_by_descending_connection_count(spark, office):
    outsiders_df = wave_outsiders(spark, office, wave=1)
    assert to_tuples(
        outsiders_df.select(
            "object_guid", "connection_type", "connection_count", "wave"
        )
    ) == [
        ("c", "Trustee", 2, 2),
        ("c", "Target", 1, 2),
        ("d", "Target", 1, None),
        ("d", "Trustee", 1, None),
    ]


def test_fractional_wave_is_not_rounded_to_integer(spark, office):
    assert wave_outsiders(spark, office, wave=Decimal("1.25")).count() == 0


def test_top_reports_count_eligible_grants_and_exclude_disabled_users(spark, office):
    assert to_tuples(
        top_targets(spark, office, min_count=1).select(
            "target_object_guid", "trustee_count"
        )
    ) == [("a", 4)]
    trustees_df = top_trustees(spark, office, min_count=1).select(
        "trustee_object_guid", "target_count"
    )
    assert to_tuples(trustees_df) == [("c", 2), ("a", 1), ("b", 1), ("e", 1)]


def test_top_targets_require_at_least_ten_grants_by_default(spark):
    grants = [grant("t", "nine"), grant("t", "ten")] * 9
    grants += [grant("t", "TEN", target_object_guid="TEN "), grant("requests", "nine")]
    source = tables(
        spark, master_users=[user("nine"), user("ten")], mailbox_permissions=grants
    )
    assert to_tuples(
        top_targets(spark, source).select("target_object_guid", "trustee_count")
    ) == [("TEN ", 10)]
    assert top_targets(spark, source, excluded_name="Mover").count() == 2


def test_transfer_batches_are_partitioned_by_wave(spark, office, warehouse):
    wave_transfer_batches(spark, office, warehouse)
    names = list_names(
        spark, warehouse.path(warehouse.current(TRANSFER_TABLE).folders[0])
    )
    assert [name for name in names if name.startswith("wave")] == [
        "wave=1.00",
        "wave=2.00",
    ]


@pytest.mark.parametrize("name", ["sample", "messy", "empty"])
def test_pilot_sample_selects_two_percent_of_each_stratum(spark, request, name):
    folder = request.getfixturevalue(name)
    query = f"""WITH {ONPREM_CTE}, {FIRST_WAVES_CTE} SELECT guid, wave, min({text_key("recipient_type_details")})
                    FROM onprem LEFT JOIN first_waves USING (guid) GROUP BY ALL"""
    stratum_by_guid = {row[0]: row[1:] for row in fetch_sql_rows(query, folder)}
    sampled_rows = to_tuples(pilot_sample(spark, folder))
    stratum_sizes = Counter(stratum_by_guid.values())
    expected = [
        (*stratum, i + 1, size)
        for stratum, size in stratum_sizes.items()
        for i in range(math.ceil(size / 50))
    ]
    assert_same_rows([row[:4] for row in sampled_rows], expected)
    assert all(stratum_by_guid[row[4]] == row[:2] for row in sampled_rows)
    assert len({row[4] for row in sampled_rows}) == len(sampled_rows)


def test_pilot_sample_selects_lowest_hashes_regardless_of_row_order(spark):
    literal_columns = {name: lit(value) for name, value in recipient("any").items()}
    recipients_df = spark.range(5500, 0, -1).withColumns(
        literal_columns | {"guid": expr("string(id % 5000)")}
    )
    source = tables(spark, wave_members=[]) | {"recipients": recipients_df}
    hashes_df = (
        source["recipients"]
        .selectExpr("guid", "xxhash64(7, guid) AS ticket")
        .distinct()
    )
    expected = to_tuples(hashes_df.orderBy("ticket").limit(100).select("guid"))
    assert (
        to_tuples(
            pilot_sample(spark, source, seed=7).orderBy("pick_no").select("object_guid")
        )
        == expected
    )
    assert (
        len(
            set(to_tuples(pilot_sample(spark, source, seed=8).select("object_guid")))
            & set(expected)
        )
        < 15
    )
