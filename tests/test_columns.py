"""Tests for column functions and DataFrame-level projections."""

import uuid
from base64 import b64encode
from datetime import datetime
from decimal import Decimal
from xml.etree import ElementTree

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.builders import account, create_source_df, recipient, size_text, tables
from tests.comparison import assert_same_rows, fetch_sql_rows, to_tuples
from waveplan import schemas
from waveplan.functions.guids import canonical_guid, cloud_anchor, guid_from_bytes
from waveplan.functions.sizes import byte_count
from waveplan.operators import columns, normalize
from waveplan.operators.constraints import count_violations, screen
from waveplan.plans.extracts import serialize_lists_xml

GUID = "00112233-4455-6677-8899-aabbccddeeff"


def evaluate(spark, column_fn, values):
    df = spark.createDataFrame(pa.table({"value": values}))
    return [result for (result,) in to_tuples(df.select(column_fn(col("value"))))]


def convert_values(spark, data_type, raw_values):
    schema = schemas.table(schemas.columns(data_type, "value"))
    return to_tuples(
        screen(spark.createDataFrame(pa.table({"value": raw_values})), schema)
    )


@given(st.lists(st.uuids(), min_size=20, max_size=50))
def test_guid_conversions_match_standard_library(spark, guids):
    assert evaluate(spark, guid_from_bytes, [guid.bytes_le for guid in guids]) == list(
        map(str, guids)
    )
    anchors = [b64encode(guid.bytes_le).decode() for guid in guids]
    assert (
        evaluate(spark, cloud_anchor, [str(guid).upper() for guid in guids]) == anchors
    )


def test_malformed_guids_become_null(spark):
    raw_guids = [
        GUID.upper(),
        GUID + " ",
        GUID + "\n",
        GUID[1:],
        f"{{{GUID}}}",
        GUID.replace("a", "g"),
        "",
        None,
    ]
    assert evaluate(spark, canonical_guid, raw_guids) == [GUID] + [None] * 7
    assert (
        evaluate(spark, cloud_anchor, raw_guids)
        == ["MyIRAFVEd2aImaq7zN3u/w=="] + [None] * 7
    )
    assert (
        evaluate(spark, guid_from_bytes, [bytes(15), bytes(17), b"", None])
        == [None] * 4
    )


def test_byte_count_extracts_first_parseable_value(spark):
    cases = {
        "1.5 GB (1,610,612,736 bytes)": 1610612736,
        "0 B (0 bytes)": 0,
        "(1.024 bytes) (7 bytes) (8 bytes)": 7,
        "(9,223,372,036,854,775,808 bytes)": None,
        "Unlimited": None,
        None: None,
    }
    assert evaluate(spark, byte_count, list(cases)) == list(cases.values())


def test_gb_conversion_uses_single_precision_and_rounds_twice(spark):
    gb_by_bytes = {
        67108864: "0.06",
        1078681037: "1.01",
        34568582800: "32.19",
        2000000: "0.00",
        500000: None,
        2**44: None,
    }
    stats_df = create_source_df(
        spark,
        "mailbox_stats",
        [{"database_name": "db", "total_item_size": size_text(n)} for n in gb_by_bytes],
    )
    databases_df = create_source_df(
        spark, "mailbox_databases", [{"database_name": "DB ", "mounted": True}]
    )
    result_df = screen(
        normalize.normalize_mailbox_stats(stats_df, databases_df),
        schemas.STAGED_MAILBOX_STATS,
    )
    assert_same_rows(
        result_df.select("total_item_size_in_bytes", "total_item_size_in_gb", "reason"),
        [
            (
                n,
                gb and Decimal(gb),
                "total_item_size_in_gb: range" if n == 2**44 else None,
            )
            for n, gb in gb_by_bytes.items()
        ],
    )


def test_nullify_falsy_nulls_falsy_values_and_preserves_non_empty_strings(spark):
    falsy_exprs = "'' a, 0 b, 0.0D c, false d, array_remove(array(1), 1) e"
    df = spark.sql(f"SELECT {falsy_exprs}, '0' f, 'False' g, ' ' h, true i, -1 `j.k`")
    assert to_tuples(columns.nullify_falsy(df)) == [
        (None, None, None, None, None, "0", "False", " ", True, -1)
    ]


def test_boolean_and_timestamp_parsing_is_locale_independent(spark):
    type_error = (None, "value: type")
    boolean_cases = {
        " TRUE ": (True, None),
        "0": (False, None),
        " ": (None, None),
        None: (None, None),
        "yes": type_error,
    }
    assert convert_values(spark, schemas.FLAG, list(boolean_cases)) == list(
        boolean_cases.values()
    )
    timestamp_cases = {
        "3/7/2025 12:05:09 AM": (datetime(2025, 3, 7, 0, 5, 9), None),
        "03/07/2025 12:05:09 PM": (datetime(2025, 3, 7, 12, 5, 9), None),
        "2025-03-09T02:30:00": (datetime(2025, 3, 9, 2, 30), None),
        "": (None, None),
    } | dict.fromkeys(
        [
            "2/29/2025 1:00:00 AM",
            "1/1/2025 0:10:00 AM",
            "2025-01-01T23:59:60",
            "2025-01-01",
            "now",
        ],
        type_error,
    )
    assert convert_values(spark, schemas.TIME, list(timestamp_cases)) == list(
        timestamp_cases.values()
    )


def test_select_attributes_ignores_case_and_duplicates_and_null_fills_missing_columns(
    spark,
):
    df = spark.sql("SELECT 1 AS mail, 2 AS `mS-DS.Guid`, 3 AS notes")
    selected_df = columns.select_attributes(
        df, ["ms-ds.guid", "Pager", "MAIL", "mail", "pager", "notes"], ["NOTES"]
    )
    assert selected_df.dtypes == [
        ("mS-DS.Guid", "int"),
        ("Pager", "string"),
        ("mail", "int"),
    ]
    assert to_tuples(selected_df) == [(2, None, 1)]


def test_normalize_directory_users_accepts_custom_attributes_and_organization(spark):
    row = account(GUID, mail="m", ms_exch_mailbox_guid=uuid.UUID(GUID).bytes_le)
    directory_df = create_source_df(spark, "directory_users", [row])
    staged_df = normalize.normalize_directory_users(
        directory_df, "annex", attributes=["MAIL", "pager"]
    )
    assert set(staged_df.columns) == set(schemas.STAGED_DIRECTORY_USERS.names)
    selected_df = staged_df.select(
        "object_guid",
        "mail",
        "ms_exch_mailbox_guid",
        "user_principal_name",
        "source_organization",
    )
    assert to_tuples(selected_df) == [(GUID, "m", None, None, "annex")]


def test_unions_active_and_deleted_cloud_users_and_flattens_licenses(spark):
    plans = [
        {"service_plan": {"service_name": "MAIL"}, "provisioning_status": "Success"},
        None,
        {},
    ]
    licenses = [
        {"account_sku_id": "e1", "service_status": plans},
        None,
        {"account_sku_id": "e3"},
        {"service_status": plans[:1]},
    ]
    active_df = create_source_df(
        spark, "cloud_users", [{"object_id": GUID, "licenses": licenses}]
    ).drop("soft_deletion_timestamp")
    all_users_df = normalize.union_active_deleted(
        active_df, create_source_df(spark, "cloud_users", [{"object_id": GUID}] * 2)
    )
    staged_df = normalize.normalize_cloud_users(
        all_users_df,
        create_source_df(spark, "cloud_domains", [{"domain_name": "a.example"}]),
    )
    assert_same_rows(
        staged_df.select("licenses", "service_status", "source_organization"),
        [
            ("e1|e3", "MAIL=Success|=|MAIL=Success", None),
            (None, None, None),
            (None, None, None),
        ],
    )


def test_only_cloud_recipients_keep_their_mailbox_guid(spark):
    rows = [
        recipient(GUID, organization=org, exchange_guid=GUID) for org in ("OL", "sky ")
    ]
    recipients_df = create_source_df(spark, "recipients", rows)
    staged_df = normalize.normalize_recipients(recipients_df, cloud_org="SKY")
    assert to_tuples(staged_df.select("source_organization", "exchange_guid")) == [
        ("OL", None),
        ("sky ", GUID),
    ]


@given(
    st.lists(
        st.lists(st.none() | st.text() | st.text("|&<>\r\n\t ]\x00￾")),
        min_size=20,
        max_size=40,
    )
)
def test_xml_serialization_round_trips_list_elements(spark, lists):
    def strip_invalid_xml_chars(text: str) -> str:
        return "".join(c for c in text if c in "\t\n\r" or (c >= " " and c not in "￾￿"))

    source = tables(
        spark,
        directory_users=[
            account(str(i), member_of=elements) for i, elements in enumerate(lists)
        ],
    )
    expected = {
        str(i): [strip_invalid_xml_chars(e) for e in elements if e is not None]
        for i, elements in enumerate(lists)
    }
    parsed = {}
    for guid, attribute, count, xml_text in to_tuples(
        serialize_lists_xml(spark, source)
    ):
        root = ElementTree.fromstring(xml_text)
        assert (attribute, root.tag, [child.tag for child in root]) == (
            "member_of",
            "Objects",
            ["Object"] * count,
        )
        parsed[guid] = [child.text or "" for child in root]
    assert parsed == {guid: elements for guid, elements in expected.items() if elements}


def test_xml_covers_all_list_attributes(spark, messy):
    list_columns = ", ".join(
        field.name
        for field in schemas.DIRECTORY_USERS
        if field.dataType == schemas.LIST
    )
    counts_sql = f"""SELECT object_guid, attribute, list_count(elements) AS n
                 FROM (UNPIVOT directory_users ON {list_columns} INTO NAME attribute VALUE elements) WHERE n > 0"""
    assert_same_rows(
        serialize_lists_xml(spark, messy).drop("xml_text"),
        fetch_sql_rows(counts_sql, messy),
    )


def test_violations_are_counted_for_every_declared_constraint(spark):
    df = spark.sql(
        "VALUES ('A', 1L, '😀'), ('a ', 1L, '😀a'), (NULL, 2L, 'abc') AS t(object_guid, id, c)"
    )
    assert_same_rows(
        count_violations(df, schemas.MASTER_USERS),
        [
            ("object_guid", "not_null", 1),
            ("object_guid", "unique", 1),
            ("object_guid", "width", 0),
            ("id", "not_null", 0),
            ("id", "unique", 1),
            ("c", "width", 2),
        ],
    )
