"""Tests for the audit jobs against hand-computed expected results."""

from tests.builders import (
    account,
    grant,
    make_feed_lines,
    member,
    recipient,
    tables,
    user,
)
from tests.comparison import assert_same_rows
from waveplan.audits import addresses, cloud, grants, preflight, quality

ANCHORED = "00112233-4455-6677-8899-aabbccddeeff"
ANCHOR = "MyIRAFVEd2aImaq7zN3u/w=="


def cloud_user(object_id: str, name: str, **overrides) -> dict:
    return {
        "object_id": object_id,
        "listing": "active",
        "user_principal_name": f"{name}@x",
    } | overrides


def make_license(sku: str, **plans: str) -> dict:
    statuses = [
        {"service_plan": {"service_name": name}, "provisioning_status": plans[name]}
        for name in plans
    ]
    return {"account_sku_id": sku, "service_status": statuses or None}


def test_identity_match_prefers_anchor_and_falls_back_to_name_for_unlinked_accounts(
    spark,
):
    accounts = [
        account(ANCHORED, user_principal_name="b@x"),
        *map(account, "bcd"),
        account("g", sam_account_type=1),
    ]
    cloud_users = [
        cloud_user("Z", "z", immutable_id=ANCHOR),
        cloud_user("y", "c", immutable_id=ANCHOR.lower()),
    ]
    cloud_users += [
        cloud_user("2", "B"),
        cloud_user("2", "b"),
        cloud_user("1", "b", immutable_id=""),
    ]
    cloud_users += [cloud_user("3", "d", listing="deleted")]
    assert_same_rows(
        cloud.cloud_identity_match(
            spark, tables(spark, directory_users=accounts, cloud_users=cloud_users)
        ),
        [
            (ANCHORED, "anchor", 1, "z"),
            ("b", "name", 2, "1"),
            ("c", "none", 0, None),
            ("d", "none", 0, None),
        ],
    )


def test_cloud_twin_audit_reports_each_status(spark):
    def make_cloud_recipient(name: str, **overrides) -> dict:
        return (
            recipient(
                name,
                organization="OL",
                recipient_type="MailUser",
                exchange_guid=name.upper(),
            )
            | overrides
        )

    cloud_rows = [
        make_cloud_recipient("a"),
        make_cloud_recipient("a"),
        make_cloud_recipient("b"),
        make_cloud_recipient("b", guid="other"),
        make_cloud_recipient("c", recipient_type="UserMailbox"),
    ]
    rows = [
        *(recipient(name, exchange_guid=name) for name in "aabcde"),
        *cloud_rows,
        make_cloud_recipient("d", exchange_guid=None),
    ]
    assert_same_rows(
        cloud.cloud_twin_audit(spark, tables(spark, recipients=rows)).select(
            "guid", "twin_count", "status"
        ),
        [
            ("a", 1, "ready"),
            ("b", 2, "ambiguous"),
            ("c", 1, "double_mailbox"),
            ("d", 1, "guid_mismatch"),
        ]
        + [("e", 0, "missing")],
    )


def test_license_readiness_reports_each_status(spark):
    cloud_users = [
        cloud_user("1", "a"),
        cloud_user("2", "A", licenses=[make_license("E3", mail_plus="success")]),
        cloud_user(
            "3",
            "b",
            licenses=[make_license("E3", MAIL_PLUS="Pending", MAILROOM="Success")],
        ),
        cloud_user("4", "c", licenses=[None], is_licensed=True),
        cloud_user(
            "5",
            "d",
            licenses=[make_license("E3", MAIL_PLUS="Success")],
            listing="deleted",
        ),
    ]
    members = [member("a", 1), *(member(name, 2) for name in "abcdz")]
    source = tables(
        spark,
        wave_members=members,
        master_users=list(map(user, "abcde")),
        cloud_users=cloud_users,
    )
    expected = [
        ("a", 1, "ready"),
        ("b", 2, "no_mail_plan"),
        ("c", 2, "unlicensed"),
        ("d", 2, "no_account"),
    ]
    assert_same_rows(cloud.wave_license_readiness(spark, source), expected)


def test_license_usage_counts_each_account_once(spark):
    mail_license = make_license("E3", MAIL="Success")
    cloud_users = [
        cloud_user(
            object_id,
            "a",
            licenses=[mail_license, mail_license, make_license("Bare"), None],
        )
        for object_id in ("x", "X")
    ]
    cloud_users += [
        cloud_user("y", "b", licenses=[mail_license], listing="deleted"),
        cloud_user("z", "c"),
    ]
    usage_df = cloud.license_service_usage(
        spark, tables(spark, cloud_users=cloud_users)
    )
    assert_same_rows(
        usage_df, [("e3", "mail", "success", 1, 1), ("bare", None, None, 1, 0)]
    )


def test_only_smtp_addresses_with_multiple_owners_conflict(spark):
    objects = [
        account(
            "a",
            proxy_addresses=[
                "SMTP:Shared@x",
                "smtp:shared@x",
                "smtp:a@x",
                "SMTP:a@x",
                "sip:s@x",
                "smtp:",
            ],
        ),
        account(
            "G",
            proxy_addresses=["Smtp:shared@x ", "sip:s@x", "smtp:", None],
            sam_account_type=1,
        ),
    ]
    conflicts_df = addresses.proxy_address_conflicts(
        spark, tables(spark, directory_users=objects)
    )
    assert_same_rows(
        conflicts_df, [("shared@x", "a", True, 2), ("shared@x", "g", False, 2)]
    )


def test_subdomains_and_missing_domains_are_not_accepted(spark):
    emails = [
        "SMTP:a@OK.example",
        "smtp:a@sub.ok.example",
        "smtp:x@y@ok.example",
        "sip:a@other",
        None,
    ]
    rows = [
        *[recipient("a", email_addresses=emails)] * 2,
        recipient("b", email_addresses=["smtp:Bare"]),
    ]
    rows += [
        recipient(
            "c",
            email_addresses=["smtp:c@other"],
            recipient_type_details="RemoteUserMailbox",
        )
    ]
    accepted_domains = [{"domain_name": "Ok.Example"}]
    source = tables(
        spark,
        recipients=rows,
        cloud_domains=accepted_domains,
        wave_members=[member("a", 2)],
    )
    expected = [
        ("a", "a@sub.ok.example", "sub.ok.example", 2),
        ("b", "bare", None, None),
    ]
    assert_same_rows(addresses.unaccepted_address_domains(spark, source), expected)


def test_eligibility_funnel_counts_each_grant_under_first_failed_rule(spark):
    permissions = [
        *(grant("a", target) for target in "bBc"),
        grant("requests", "b", permission_type="SendAs"),
        grant("a", "b", trustee_distinguished_name=None),
        grant("a", "b", permission_type="SendAs", assignment_type="GroupMembership"),
        grant("a", "b", assignment_type="GroupMembership"),
        grant("a", "b", trustee_recipient_type="MailGroup"),
        grant("a", "b", target_recipient_type_details="RemoteUserMailbox"),
    ]
    single_grant_rows = [
        (rule, 1, 0, 1)
        for rule in (
            "permission_type",
            "assignment_type",
            "group_trustee",
            "already_moved",
        )
    ]
    funnel_df = grants.eligibility_funnel(
        spark, tables(spark, mailbox_permissions=permissions)
    )
    assert_same_rows(
        funnel_df,
        [("eligible", 3, 0, 2), ("excluded_name", 2, 1, 1), *single_grant_rows],
    )


def test_stale_grants_by_reason(spark):
    permissions = [
        grant(name, "a") for name in (None, "gone", "off", "OFF", "unsure", "on")
    ]
    permissions += [
        grant("off", "b", permission_type="SendAs"),
        grant("gone", "b", permission_type="None"),
    ]
    accounts = [
        account("off", enabled=False),
        account("unsure", enabled=None),
        account("on"),
    ]
    assert_same_rows(
        grants.stale_grants(
            spark,
            tables(spark, mailbox_permissions=permissions, directory_users=accounts),
        ),
        [
            ("unresolved", "corp\\none", 1, 1, "fullaccess"),
            ("deleted", "gone", 1, 1, "fullaccess"),
            ("disabled", "off", 3, 2, "fullaccess|sendas"),
        ],
    )


def test_send_on_behalf_reconciliation_reports_unmatched_delegates(spark):
    permissions = [
        grant(*pair, permission_type="SendOnBehalf")
        for pair in (("b", "a"), ("d", "a"), ("d", "elsewhere"))
    ]
    permissions += [
        grant("c", "a"),
        grant(
            "c", "a", permission_type="SendOnBehalf", assignment_type="GroupMembership"
        ),
    ]
    source = tables(
        spark,
        mailboxes=[
            recipient(
                "A", grant_send_on_behalf_to=["corp/B", "corp/c", "corp/nobody", None]
            )
        ],
        directory_users=[
            account(name, canonical_name=f"corp/{name}") for name in "bcd"
        ],
        mailbox_permissions=permissions,
    )
    assert_same_rows(
        grants.send_on_behalf_reconciliation(spark, source),
        [("a", "c", "mailbox"), ("a", "d", "scan")],
    )


def test_group_grant_coverage_includes_nested_members_and_excludes_owner(spark):
    def make_group(name: str, **overrides) -> dict:
        return account(
            name, sam_account_type=1, distinguished_name=f"CN={name}", **overrides
        )

    objects = [
        make_group("all"),
        make_group("team", member_of=["CN=all"]),
        make_group("solo"),
        account("d", member_of=["CN=solo"]),
    ]
    objects += [
        account("a", member_of=["cn=all"]),
        *(account(name, member_of=["CN=team"]) for name in "bc"),
    ]
    pairs = [
        ("all", "b"),
        ("a", "b"),
        ("b", "b"),
        ("d", "b"),
        ("all", "x"),
        ("team", "x"),
        ("c", "x"),
        ("solo", "d"),
    ]
    source = tables(
        spark,
        directory_users=objects,
        mailbox_permissions=[grant(*pair) for pair in pairs * 2],
    )
    expected = [("all", "b", 2, 1, 1), ("all", "x", 3, 2, 2), ("team", "x", 2, 0, 1)]
    assert_same_rows(grants.group_grant_coverage(spark, source), expected)


def test_wave_membership_conflicts_flag_duplicate_unknown_and_migrated_members(spark):
    members = [
        member("A", 1),
        member("a", 1),
        member("a", 3),
        *(member(name, 2) for name in ("fine", "moved", "ghost")),
    ]
    rows = [
        *map(recipient, ("a", "fine", "ghost")),
        recipient("moved", recipient_type_details="RemoteUserMailbox"),
    ]
    source = tables(
        spark,
        wave_members=members,
        master_users=list(map(user, ("a", "fine", "moved"))),
        recipients=rows,
    )
    assert_same_rows(
        quality.wave_membership_conflicts(spark, source),
        [
            ("a", 3, 2, 1, 3, False, False),
            ("moved", 1, 1, 2, 2, False, True),
            ("ghost", 1, 1, 2, 2, True, False),
        ],
    )


def test_batch_plan_differences_report_moved_added_and_dropped_members(spark):
    members = [
        member("same", 1),
        member("same", 5),
        member("shifted", 1),
        member("left out", 2),
    ]
    batch_lines = make_feed_lines(
        "batches", ["wave,object_guid", "1,SAME", "3,shifted", "4,new", "10,left out"]
    )
    assert_same_rows(
        quality.batch_plan_differences(
            spark, tables(spark, wave_members=members, extract_lines=batch_lines)
        ),
        [
            ("shifted", 1, 3, "moved"),
            ("new", None, 4, "added"),
            ("left out", 2, None, "dropped"),
        ],
    )


def test_preflight_lists_all_blockers_and_counts_blocked_peers_in_same_wave(
    spark, warehouse
):
    rows = [
        recipient("ok", exchange_guid="m"),
        recipient("bad", email_addresses=["smtp:bad@other"]),
        recipient("late"),
    ]
    rows += [recipient("room", exchange_guid="m", recipient_type_details="RoomMailbox")]
    rows += [
        row | {"organization": "OL", "recipient_type": "MailUser"}
        for row in rows
        if "exchange_guid" in row
    ]
    conflicting_accounts = [
        account(name, proxy_addresses=["smtp:shared@x"]) for name in ("bad", "other")
    ]
    source = tables(
        spark,
        recipients=rows,
        directory_users=[account("ok"), account("room"), *conflicting_accounts],
        master_users=list(map(user, ("ok", "room", "bad"))),
        cloud_users=[
            cloud_user("1", "ok", licenses=[make_license("E3", MAIL_PLUS="Success")]),
            cloud_user("2", "room"),
        ],
        cloud_domains=[],
        wave_members=[
            *(member(name, 1) for name in ("ok", "ok", "room", "bad")),
            member("bad", 2),
        ],
        mailbox_permissions=[
            grant("ok", "bad"),
            grant("bad", "ok"),
            grant("bad", "bad"),
            grant("late", "room"),
        ],
    )
    expected = [
        ("ok", 1, True, None, 1),
        ("room", 1, True, None, 0),
        ("bad", 1, False, "address|domain|identity|license|plan|twin", 0),
        ("late", None, False, "identity|plan|twin", 0),
    ]
    assert_same_rows(preflight.wave_preflight(spark, source, warehouse), expected)
    assert_same_rows(warehouse.read(preflight.PREFLIGHT_TABLE), expected)
