"""Tests for reading source files and loading warehouse and database tables."""

import json
from decimal import Decimal
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lower, rtrim, struct, to_json

from tests.builders import create_source_df, make_feed_lines, tables
from tests.comparison import assert_same_rows, to_tuples
from waveplan import schemas
from waveplan.plans.staging import load_batch_csv
from waveplan.session import default_settings
from waveplan.sources import loads, scratch
from waveplan.sources.exports import ingest_records, read_table
from waveplan.sources.files import ConcurrentWriteError, exists
from waveplan.sources.lines import parse_csv_lines, parse_json_lines, read_lines
from waveplan.sources.warehouse import TableNotFoundError, Warehouse

TWO_COLUMN_SCHEMA = schemas.table(
    schemas.columns(schemas.TEXT, "a", required=True),
    schemas.columns(schemas.TEXT, "b"),
)
TASK_FAILURE_ERRORS = (Py4JJavaError, PySparkException)


def pairs(spark, *rows):
    return spark.sql(f"SELECT * FROM VALUES {', '.join(map(str, rows))} AS t(a, b)")


@pytest.mark.parametrize("name", schemas.SOURCE_TABLES)
def test_declared_schemas_match_exports(spark, sample, name):
    declared_types = {
        field.name: field.dataType.simpleString()
        for field in schemas.SOURCE_TABLES[name]
    }
    assert (
        dict(ingest_records(spark, f"{sample}/{name}.parquet").dtypes) == declared_types
    )


def test_schema_inference_does_not_depend_on_first_record(spark, tmp_path):
    (tmp_path / "records.json").write_text(
        '{"n": null}\n{"n": 5, "flag": false, "tags": ["x"]}\n'
    )
    records = ingest_records(spark, str(tmp_path), "json")
    assert records.dtypes == [
        ("flag", "boolean"),
        ("n", "bigint"),
        ("tags", "array<string>"),
    ]


@given(
    st.lists(
        st.tuples(*[st.text(',"\\ a#\r😀') | st.text()] * 2, st.booleans()),
        min_size=30,
        max_size=60,
    )
)
def test_csv_fields_round_trip(spark, records):
    def format_csv_field(text: str, always_quote: bool) -> str:
        return (
            '"' + text.replace('"', '""') + '"'
            if always_quote or "," in text or text[:1] == '"'
            else text
        )

    csv_lines = [
        f"{format_csv_field(a, quote)},{format_csv_field(b, quote)}"
        for a, b, quote in records
    ]
    parsed = parse_csv_lines(
        create_source_df(
            spark, "extract_lines", make_feed_lines("feed", ["a,b", *csv_lines])
        ),
        TWO_COLUMN_SCHEMA,
    )
    assert to_tuples(parsed.select("a", "b", "reason")) == [
        (a or None, b or None, None) for a, b, _ in records
    ]


def test_malformed_csv_lines_are_flagged_with_reason(spark):
    # These malformed lines are synthetic test data.
    reasons = {
        'x,"open': "line: quoting",
        '"x"y,z': "line: quoting",
        'x,"a""': "line: quoting",
    }
    reasons |= {
        "x": "line: field_count",
        "x,y,": "line: field_count",
        ",": None,
        'x,"' + '""' * 50_000 + '"': None,
    }
    parsed = parse_csv_lines(
        create_source_df(
            spark, "extract_lines", make_feed_lines("feed", ["a,b", "", *reasons])
        ),
        TWO_COLUMN_SCHEMA,
    )
    assert dict(to_tuples(parsed.select("line_text", "reason"))) == reasons


def test_json_line_must_be_single_valid_object(spark):
    # These malformed lines are synthetic test data.
    corrupt = ["{'city': 'a'}", '{"city": NaN}', '{"city": 01}']
    corrupt += ["[{}]", "{}]", "{}}", '{},"z":1', "{},{}", '""', "null"]
    valid = [
        "{}",
        ' {"unread": 1, "record": 2} ',
        '{"proxy_addresses": {"a": 1}, "city": "x"}',
    ]
    parsed = parse_json_lines(
        create_source_df(
            spark, "extract_lines", make_feed_lines("users", corrupt + valid)
        ),
        schemas.USER_RECORD,
    )
    assert dict(to_tuples(parsed.select("line_text", "is_corrupt"))) == {
        text: text in corrupt for text in corrupt + valid
    }


def test_json_fields_preserve_original_text(spark):
    record = {
        "enabled": True,
        "employee_number": 17,
        "city": "é\n",
        "City": "no",
        "proxy_addresses": '["lone"]',
    }
    parsed = parse_json_lines(
        create_source_df(
            spark, "extract_lines", make_feed_lines("users", [json.dumps(record)])
        ),
        schemas.USER_RECORD,
    )
    assert to_tuples(parsed.select(*schemas.USER_RECORD.names)) == [
        (None, None, "true", None, "17", "é\n", ['["lone"]'])
    ]


@pytest.mark.parametrize(
    "value",
    ["10000000.5", "1.50", "12345678901234567890.5", "-1E+2", '{"a":[1.0,"2 \\"3"]}'],
)
def test_json_numbers_preserve_precision_and_format(spark, value):
    record = f'{{"city": "4.50 \\"5", "employee_number": {value}, "proxy_addresses": [{value}, null]}}'
    parsed = parse_json_lines(
        create_source_df(spark, "extract_lines", make_feed_lines("users", [record])),
        schemas.USER_RECORD,
    )
    assert to_tuples(parsed.select("city", "employee_number", "proxy_addresses")) == [
        ('4.50 "5', value, [value, None])
    ]


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).write_text(
            "".join(f"{name}{line_no}\n" for line_no in range(1, 301))
        )
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        rows = read_lines(spark, str(tmp_path), "batches").collect()
    assert sorted(row.line_id for row in rows) == list(range(1, 601))
    assert all(
        row.line_text == f"{Path(row.file_name).name}{row.line_no}" for row in rows
    )


def test_csv_exports_are_read_strictly(spark, tmp_path):
    (tmp_path / "wave_members.csv").write_text('object_guid,wave\n"a,""b",4.5\n')
    assert to_tuples(read_table(spark, tmp_path, "wave_members")) == [
        ('a,"b', Decimal("4.50"))
    ]
    (tmp_path / "wave_members.csv").write_text("wave,object_guid\n1,2\n")
    with pytest.raises(TASK_FAILURE_ERRORS):
        read_table(spark, tmp_path, "wave_members").collect()
    with pytest.raises(LookupError, match="recipients"):
        read_table(spark, tmp_path, "recipients")


def test_reads_cloud_listings_from_separate_exports_in_mixed_formats(
    spark, messy, tmp_path
):
    accounts = read_table(spark, messy, "cloud_users").withColumn(
        "listing", lower(rtrim("listing"))
    )
    for listing, file_format in (("active", "json"), ("deleted", "orc")):
        listing_accounts = accounts.filter(col("listing") == listing).drop("listing")
        listing_accounts.write.save(
            str(tmp_path / f"{listing}_cloud_users.{file_format}"), file_format
        )
    row_json = to_json(struct(*accounts.columns))
    assert_same_rows(
        read_table(spark, tmp_path, "cloud_users").select(row_json),
        accounts.select(row_json),
    )


def test_loads_feed_directly_from_raw_files(spark, tmp_path, warehouse):
    feed_dir = tmp_path / "extracts" / "batches"
    feed_dir.mkdir(parents=True)
    (feed_dir / "plan.csv").write_text(
        "wave,object_guid\r\n1,a\r\nlater,b\r\n", encoding="utf-8-sig"
    )
    assert to_tuples(load_batch_csv(spark, tmp_path, warehouse)) == [(1, "a")]
    assert to_tuples(
        warehouse.quarantine("batches").select("line_no", "line_text")
    ) == [(3, "later,b")]


def test_loads_match_columns_by_name(spark, warehouse):
    warehouse.create("t", TWO_COLUMN_SCHEMA)
    assert warehouse.read("t").dtypes == [("a", "string"), ("b", "string")]
    loads.load_append(warehouse, "t", pairs(spark, ("1", "2")))
    warehouse.create("t", TWO_COLUMN_SCHEMA)
    loads.load_append(warehouse, "t", pairs(spark, ("3", "4")).select("b", "a"))
    loads.load_append(
        warehouse, "t", pairs(spark, ("5", "6")).select("a"), partial=True
    )
    assert_same_rows(
        Warehouse(spark, warehouse.location).read("t"),
        [("1", "2"), ("3", "4"), ("5", None)],
    )
    with pytest.raises(AnalysisException):
        loads.load_append(
            warehouse, "t", pairs(spark, ("7", "8")).select("b"), partial=True
        )
    with pytest.raises(TableNotFoundError):
        warehouse.read("other")


def test_rejected_or_failed_load_leaves_table_unchanged(spark, warehouse):
    loads.load_replace(warehouse, "t", pairs(spark, ("1", "2")))
    with pytest.raises(loads.ColumnMismatch) as exc_info:
        loads.load_replace(warehouse, "t", pairs(spark, ("3", "4")).toDF("a", "B"))
    assert exc_info.value.differences == [("b", "table"), ("B", "input")]
    failing = spark.range(100).select(
        expr("string(id) AS a"), expr("IF(id < 99, '', raise_error('lost')) AS b")
    )
    with pytest.raises(TASK_FAILURE_ERRORS):
        loads.load_replace(warehouse, "t", failing)
    assert to_tuples(warehouse.read("t")) == [("1", "2")]


def test_overwriting_table_from_itself_preserves_snapshot_isolation(spark, warehouse):
    first_version = loads.load_replace(warehouse, "t", pairs(spark, ("1", "2")))
    before = warehouse.read("t")
    loads.load_replace(warehouse, "t", before.toDF("b", "a"))
    assert (to_tuples(before), to_tuples(warehouse.read("t"))) == (
        [("1", "2")],
        [("2", "1")],
    )
    assert warehouse.superseded_folders("t") == [
        warehouse.path(first_version.folders[0])
    ]
    with pytest.raises(ConcurrentWriteError):
        warehouse.publish(first_version, folders=[])


def test_upsert_replaces_all_rows_per_key_and_compacts_only_recent_folders(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(loads, "FOLDERS_PER_MERGE", 2)
    (base_dir,) = loads.load_initial(
        warehouse,
        "t",
        TWO_COLUMN_SCHEMA,
        lambda: pairs(spark, ("0", "x"), ("3", "w")),
        key=["a"],
    ).folders
    loads.load_upsert(warehouse, "t", pairs(spark, ("1", "x"), ("1", "y"), ("2", "x")))
    loads.load_upsert(warehouse, "t", pairs(spark, ("1", "z")))
    assert_same_rows(
        warehouse.read("t"), [("0", "x"), ("1", "z"), ("2", "x"), ("3", "w")]
    )
    assert len(loads.load_upsert(warehouse, "t", pairs(spark, ("3", "x"))).folders) == 3
    assert loads.load_upsert(warehouse, "t", pairs(spark, ("2", "y"))).folders[:-1] == [
        base_dir
    ]
    assert_same_rows(
        warehouse.read("t"), [("0", "x"), ("1", "z"), ("2", "y"), ("3", "x")]
    )


def test_registered_tables_can_be_queried_in_sql(spark, warehouse):
    warehouse.create("unused", TWO_COLUMN_SCHEMA)
    warehouse.create("keyed", TWO_COLUMN_SCHEMA, key=["a"])
    for value in "xy":
        loads.load_append(warehouse, "plain", pairs(spark, ("1", value)))
        loads.load_upsert(warehouse, "keyed", pairs(spark, ("1", value)))
    warehouse.register("migration")
    for table in ("unused", "keyed", "plain"):
        assert_same_rows(spark.table(f"migration.{table}"), warehouse.read(table))


def test_intermediate_results_use_checkpoint_dir_and_are_deleted_when_replaced(spark):
    first = scratch.Stored(spark.range(5), total=F.sum("id"))
    second = scratch.Stored(first.rows.filter("id > 2"), replaces=first)
    assert first.metrics == {"total": 10}
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first.folder.startswith(checkpoint_dir)
    assert not exists(spark, first.folder)
    assert_same_rows(second.rows, [(3,), (4,)])


def test_default_settings_revert_on_exit_and_never_override_session_config(spark):
    config_key = "spark.sql.codegen.maxFields"
    with default_settings(
        spark, {config_key: "7", "spark.sql.shuffle.partitions": "3"}
    ):
        with default_settings(spark, {config_key: "7"}):
            assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get(config_key) == "7"
    assert spark.conf.get(config_key, None) is None
