"""DuckDB reference queries for the results of the jobs that write tables. See `waveplan.sql_fragments`."""

from pyspark.sql.types import StructType

from waveplan import schemas
from waveplan.plans import overviews
from waveplan.plans.consolidation import OUTPUT_ATTRIBUTES
from waveplan.reports import sql as reports
from waveplan.sql_fragments import (
    IS_ACCOUNT,
    JSON_RECORDS_CTE,
    STAGED_STATS_CTE,
    fits_widths,
    text_key,
    select_list,
    staged_value,
    normalize_guid,
    utf16_length,
)


def _get_column_widths(schema: StructType) -> dict[str, int]:
    return {
        field.name: field.metadata["width"]
        for field in schema
        if "width" in field.metadata
    }


def _swap_guid_bytes(hex_expr: str) -> str:
    byte_exprs = (
        f"substr({hex_expr}, {2 * byte_index + 1}, 2)"
        for byte_index in (3, 2, 1, 0, 5, 4, 7, 6)
    )
    return f"({' || '.join(byte_exprs)} || substr({hex_expr}, 17))"


def _immutable_id_sql() -> str:
    hex_expr = f"replace({normalize_guid('object_guid')}, '-', '')"
    return f"to_base64(unhex({_swap_guid_bytes(hex_expr)}))"


def _build_accounts_cte() -> str:
    column_exprs = {
        field.name: staged_value(field, (schemas.TIME,))
        for field in schemas.DIRECTORY_USERS
    }
    for field in schemas.DIRECTORY_USERS:
        if field.dataType == schemas.BYTES:
            hex_expr = _swap_guid_bytes(f"lower(hex({field.name}))")
            guid_expr = rf"regexp_replace({hex_expr}, '(.{{8}})(....)(....)(....)', '\1-\2-\3-\4-')"
            column_exprs[field.name] = (
                f"CASE WHEN octet_length({field.name}) = 16 THEN {guid_expr} END"
            )
    column_exprs |= {
        "object_guid": "nullif(lower(object_guid), '')",
        "source_organization": "'corp'",
        "expected_immutable_id": _immutable_id_sql(),
    }
    del column_exprs["sam_account_type"]
    return f"accounts AS (SELECT {select_list(column_exprs)} FROM directory_users WHERE {IS_ACCOUNT})"


def _build_staging_query(
    source_table: str, schema: StructType, **derived_columns: str
) -> str:
    column_exprs = {
        field.name: staged_value(field) for field in schemas.SOURCE_TABLES[source_table]
    } | derived_columns
    subquery = f"(SELECT {select_list(column_exprs)} FROM {source_table})"
    return f"SELECT {', '.join(schema.names)} FROM {subquery} WHERE {fits_widths(_get_column_widths(schema))}"


def _build_csv_query(feed: str, column_names: list[str]) -> str:
    field_pattern = '"(?:[^"]|"")*"|[^,"][^,]*|'
    unquote_expr = (
        """nullif(IF(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')"""
    )
    return f"""(
    SELECT {select_list({name: f"fields[{i}]" for i, name in enumerate(column_names, start=1)})}
    FROM (SELECT [{unquote_expr} FOR f IN regexp_extract_all(',' || line_text, ',({field_pattern})', 1)] AS fields
          FROM extract_lines
          WHERE feed = '{feed}' AND line_no <> 1
            AND regexp_full_match(',' || line_text, '(,({field_pattern})){{{len(column_names)}}}'))
)"""


_ACCOUNTS_CTE = _build_accounts_cte()

_DIRECTORY_USERS_ALL_COLUMNS = f"WITH {_ACCOUNTS_CTE} FROM accounts WHERE {fits_widths({'city': 128, 'company': 64})}"

STAGED_DIRECTORY_USERS = f"SELECT {', '.join(overviews.DIRECTORY_USERS)} FROM ({_DIRECTORY_USERS_ALL_COLUMNS})"

STAGED_CLOUD_USERS = _build_staging_query(
    "cloud_users",
    schemas.STAGED_CLOUD_USERS,
    object_id=normalize_guid("object_id"),
    licenses="nullif(list_aggregate([l.account_sku_id FOR l IN licenses], 'string_agg', '|'), '')",
    service_status="""list_aggregate([concat(p.service_plan.service_name, '=', p.provisioning_status)
        FOR p IN flatten([l.service_status FOR l IN licenses]) IF p IS NOT NULL], 'string_agg', '|')""",
    source_organization="(SELECT nullif(min(domain_name), '') FROM cloud_domains WHERE is_initial)",
)

_RECIPIENTS_ALL_COLUMNS = _build_staging_query(
    "recipients",
    schemas.STAGED_RECIPIENTS,
    guid=normalize_guid("guid"),
    archive_guid=normalize_guid("archive_guid"),
    exchange_guid=f"CASE WHEN {text_key('organization')} = 'ol' THEN {normalize_guid('exchange_guid')} END",
    source_organization="nullif(organization, '')",
)

STAGED_RECIPIENTS = (
    f"SELECT {', '.join(overviews.RECIPIENTS)} FROM ({_RECIPIENTS_ALL_COLUMNS})"
)

_MAILBOXES_ALL_COLUMNS = _build_staging_query(
    "mailboxes",
    schemas.STAGED_MAILBOXES,
    source_organization="nullif(organization, '')",
    **{
        name: normalize_guid(name)
        for name in ("guid", "archive_guid", "exchange_guid", "disabled_archive_guid")
    },
)

STAGED_MAILBOXES = (
    f"SELECT {', '.join(overviews.MAILBOXES)} FROM ({_MAILBOXES_ALL_COLUMNS})"
)

STAGED_MAILBOX_STATS = f"WITH {STAGED_STATS_CTE} SELECT * FROM staged_stats"

_PERMISSION_ID_COLUMNS = ("permission_identity", "parent_permission_identity")

LOADED_PERMISSIONS = f"""
SELECT * REPLACE ({select_list({name: f"try_cast({name} AS BIGINT)" for name in _PERMISSION_ID_COLUMNS})})
FROM {_build_csv_query("permissions", schemas.PERMISSIONS.names)}
WHERE {" AND ".join(f"{field.name} IS NOT NULL" for field in schemas.PERMISSIONS if not field.nullable)}
  AND list_bool_and([regexp_full_match(n, '[+-]?[0-9]+') AND try_cast(n AS BIGINT) IS NOT NULL
                     FOR n IN [{", ".join(_PERMISSION_ID_COLUMNS)}] IF n IS NOT NULL])
  AND {fits_widths(_get_column_widths(schemas.PERMISSIONS))}
"""

LOADED_BATCHES = rf"""
SELECT try_cast(rounded AS DECIMAL(3, 2)) AS wave, object_guid
FROM (SELECT *, round(try_cast(wave AS DECIMAL(38, 20)), 2) AS rounded
      FROM {_build_csv_query("batches", ["wave", "object_guid"])}) b
WHERE regexp_full_match(b.wave, '[0-9]+(\.[0-9]+)?') AND rounded <= 9.99
  AND object_guid IS NOT NULL AND {fits_widths({"object_guid": 36})}
"""

# Feed name -> (FROM clause for input rows, predicate for non-skipped rows, query for loaded rows).
_FEEDS = {
    "cloud_users": ("cloud_users", "true", STAGED_CLOUD_USERS),
    "directory_users": ("directory_users", IS_ACCOUNT, STAGED_DIRECTORY_USERS),
    "recipients": ("recipients", "true", STAGED_RECIPIENTS),
    "mailboxes": ("mailboxes", "true", STAGED_MAILBOXES),
    "mailbox_stats": (
        "mailbox_stats",
        f"""{text_key("database_name")} IN (SELECT {text_key("database_name")} FROM mailbox_databases WHERE mounted)
            AND {text_key("disconnect_reason")} IS DISTINCT FROM 'softdeleted'""",
        STAGED_MAILBOX_STATS,
    ),
    "permissions": (
        "extract_lines WHERE feed = 'permissions'",
        "line_no <> 1 AND line_text <> ''",
        LOADED_PERMISSIONS,
    ),
    "batches": (
        "extract_lines WHERE feed = 'batches'",
        "line_no <> 1 AND line_text <> ''",
        LOADED_BATCHES,
    ),
}

STAGING_COUNTS = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, rows_read, rows_read - taken AS rows_skipped, taken - loaded AS rows_quarantined,
               loaded AS rows_loaded
        FROM (SELECT count(*) AS rows_read, count(*) FILTER ({include_predicate}) AS taken,
                     (SELECT count(*) FROM ({loaded_query})) AS loaded FROM {from_clause})"""
    for feed, (from_clause, include_predicate, loaded_query) in _FEEDS.items()
)

STAGING_RESTART_COUNTS = f"""
SELECT feed, IF(feed IN ('cloud_users', 'directory_users', 'recipients'), 1, 2) AS loaded_in_run,
       IF(loaded_in_run = 1, rows_loaded, 0) AS rows_after_stop, rows_loaded AS rows_after_restart
FROM ({STAGING_COUNTS})
"""

_SNAPSHOT_CTES = f"""{_ACCOUNTS_CTE}, offered AS (
    SELECT * REPLACE (enabled = 'True' AS enabled), {text_key("object_guid")} AS guid,
           {fits_widths(_get_column_widths(schemas.MASTER_USERS))} AS is_valid
    FROM accounts
), known AS (SELECT *, {text_key("object_guid")} AS guid FROM master_users)"""

_MERGE_QUERY = """
SELECT o.* REPLACE (m.object_guid AS object_guid), m.id FROM offered o JOIN known m USING (guid) WHERE is_valid
UNION ALL BY NAME
SELECT *, (SELECT coalesce(max(id), 0) FROM known) + row_number() OVER (ORDER BY guid) AS id
FROM offered ANTI JOIN known USING (guid) WHERE is_valid
UNION ALL BY NAME
SELECT * FROM known WHERE guid IN (SELECT guid FROM offered WHERE NOT is_valid)
"""

_NEW_MASTER = f"WITH {_SNAPSHOT_CTES} {_MERGE_QUERY}"

SYNCED_USERS = f"SELECT {', '.join(overviews.MASTER_USERS)} FROM ({_NEW_MASTER})"

_CHANGE_LOG_COLUMNS = (
    "user_principal_name",
    "department",
    "city",
    "enabled",
    "when_changed",
)

USER_CHANGES = f"""
WITH {_SNAPSHOT_CTES}
SELECT guid AS object_guid,
       CASE WHEN m.id IS NULL THEN 'INSERT' WHEN is_valid THEN 'UPDATE' ELSE 'DELETE' END AS merge_action,
       {select_list({f"old_{name}": f"m.{name}" for name in ("id", *_CHANGE_LOG_COLUMNS)})},
       {select_list({f"new_{name}": f"o.{name}" for name in _CHANGE_LOG_COLUMNS})}
FROM offered o FULL JOIN known m USING (guid) WHERE is_valid IS NOT FALSE
"""

SYNC_RESTART_COUNTS = f"""
WITH first_sync AS (
    SELECT count(*) FILTER (merge_action = 'INSERT') AS inserted, count(*) FILTER (merge_action = 'UPDATE') AS updated,
           count(*) FILTER (merge_action = 'DELETE') AS deleted,
           (SELECT count(*) FROM master_users) + inserted - deleted AS master_rows
    FROM ({USER_CHANGES})
)
SELECT 1 AS sync_no, *, master_rows AS distinct_ids FROM first_sync
UNION ALL SELECT 2, 0, inserted + updated, 0, master_rows, master_rows FROM first_sync
"""


def _cast_to_text(table_alias: str, name: str) -> str:
    casts_by_type = {
        schemas.FLAG: f"CASE WHEN {table_alias}.{name} THEN 'True' WHEN NOT {table_alias}.{name} THEN 'False' END",
        schemas.TIME: f"strftime({table_alias}.{name}, '%Y-%m-%dT%H:%M:%S')",
    }
    return casts_by_type.get(
        schemas.MASTER_USERS[name].dataType, f"{table_alias}.{name}"
    )


_COMPARED_COLUMNS = [
    name
    for name in schemas.MASTER_USERS.names
    if name not in ("object_guid", "id", "expected_immutable_id")
]

USER_ATTRIBUTE_CHANGES = f"""
WITH {_SNAPSHOT_CTES}
FROM (SELECT m.object_guid, unnest({_COMPARED_COLUMNS}) AS attribute,
             unnest([{", ".join(_cast_to_text("m", name) for name in _COMPARED_COLUMNS)}]) AS old_value,
             unnest([{", ".join(_cast_to_text("o", name) for name in _COMPARED_COLUMNS)}]) AS new_value
      FROM offered o JOIN known m USING (guid) WHERE is_valid)
WHERE old_value IS DISTINCT FROM new_value
"""

PLAN_WITH_ADDED_MEMBERS = f"""
SELECT object_guid, wave FROM wave_members
UNION ALL
SELECT any_value(object_guid), any_value(wave)::DECIMAL(3, 2) FROM wave_edits
WHERE {text_key("edit_kind")} = 'add' AND wave BETWEEN -9.99 AND 9.99 AND {fits_widths({"rtrim(object_guid, ' ')": 36})}
GROUP BY edit_id
"""


def _build_set_wave_query(plan_relation: str) -> str:
    edited_guids_query = f"SELECT {text_key('object_guid')} FROM wave_edits WHERE {text_key('edit_kind')} = 'set' AND wave = 4"
    return f"SELECT object_guid, IF({text_key('object_guid')} IN ({edited_guids_query}), 4.00, wave) AS wave FROM {plan_relation}"


PLAN_WITH_WAVE_SET = _build_set_wave_query("wave_members")


def _build_report_totals_query(
    report: str, query: str, user_col: str, connections_expr: str
) -> str:
    return f"""SELECT '{report}' AS report, count(*) AS row_count, count(DISTINCT {text_key(user_col)}) AS user_count,
                      coalesce(sum({connections_expr}), 0)::BIGINT AS connection_total FROM ({query})"""


# The inner CTEs shadow three source tables with the versions produced by the planning cycle.
PLANNING_CYCLE_TOTALS = f"""
WITH new_master AS MATERIALIZED ({_NEW_MASTER}), new_recipients AS MATERIALIZED ({STAGED_RECIPIENTS}),
     new_plan AS MATERIALIZED ({_build_set_wave_query(f"({PLAN_WITH_ADDED_MEMBERS})")})
FROM (
    WITH master_users AS (SELECT * EXCLUDE (guid) FROM new_master), wave_members AS (FROM new_plan),
         recipients AS (SELECT *, source_organization AS organization FROM new_recipients)
    {_build_report_totals_query("candidate_list", reports.CANDIDATE_LIST, "object_guid", "trustee_count + target_count")}
    UNION ALL {_build_report_totals_query("wave_outsiders", reports.WAVE_OUTSIDERS, "object_guid", "connection_count")}
    UNION ALL {_build_report_totals_query("top_targets", reports.TOP_TARGETS, "target_object_guid", "trustee_count")}
    UNION ALL {_build_report_totals_query("top_trustees", reports.TOP_TRUSTEES, "trustee_object_guid", "target_count")}
)
"""

RESCAN_DIFFERENCES = f"""
WITH old_rows AS (
    SELECT {text_key("target_object_guid")} AS target, [{text_key("trustee_identity")}, {text_key("permission_type")}] AS access
    FROM mailbox_permissions
), rescan AS (
    SELECT {text_key("target_object_guid")} AS target, [{text_key("trustee_identity")}, {text_key("permission_type")}] AS access
    FROM ({LOADED_PERMISSIONS})
), new_rows AS (FROM rescan UNION ALL FROM old_rows ANTI JOIN rescan USING (target))
SELECT target AS target_object_guid, target IN (SELECT target FROM rescan) AS rescanned,
       (SELECT count(*) FROM old_rows WHERE target = t.target) AS rows_before, rows_after,
       (SELECT count(*) FROM (FROM new_rows EXCEPT FROM old_rows) WHERE target = t.target) AS granted,
       (SELECT count(*) FROM (FROM old_rows EXCEPT FROM new_rows) WHERE target = t.target) AS revoked
FROM (SELECT target, count(*) AS rows_after FROM new_rows GROUP BY 1) t
"""

_JSON_FIELDS = (
    "object_guid",
    "user_principal_name",
    "enabled",
    "last_logon_date",
    "employee_number",
    "city",
)

JSON_USER_RECORDS = f"""
WITH {JSON_RECORDS_CTE}
SELECT line_id, record IS NULL AS is_corrupt, {select_list({name: f"record ->> '{name}'" for name in _JSON_FIELDS})},
       IF(json_type(record, 'proxy_addresses') = 'ARRAY',
          list_aggregate(record ->> '$.proxy_addresses[*]', 'string_agg', '|'),
          record ->> 'proxy_addresses') AS proxy_addresses
FROM json_records
"""

CONFORMED_TEXT_TYPES = f"""
WITH {JSON_RECORDS_CTE}, texts AS (
    SELECT line_id, nullif(lower(trim(record ->> 'enabled', ' ')), '') AS flag,
           nullif(trim(record ->> 'last_logon_date', ' '), '') AS moment
    FROM json_records WHERE record IS NOT NULL
)
SELECT line_id, CASE WHEN flag IN ('true', '1') THEN true WHEN flag IN ('false', '0') THEN false END AS enabled,
       try_strptime(moment, ['%Y-%m-%dT%H:%M:%S', '%-m/%-d/%Y %-I:%M:%S %p']) AS last_logon_date,
       flag IS NOT NULL AND enabled IS NULL AS bad_enabled,
       moment IS NOT NULL AND last_logon_date IS NULL AS bad_last_logon_date
FROM texts
"""

CONTACT_ATTRIBUTE_SET = f"""
SELECT object_guid, mail, department, enabled, NULL::VARCHAR AS pager, when_changed
FROM directory_users WHERE {IS_ACCOUNT}
"""

RELATIONAL_USERS = """
SELECT object_guid, id, user_principal_name, display_name, enabled, when_changed, notes FROM master_users
"""


def _build_column_counts_query(feed: str, query: str, schema: StructType) -> str:
    def aggregate_columns(agg_template: str) -> str:
        return (
            f"unnest([{', '.join(agg_template.format(name) for name in schema.names)}])"
        )

    length_exprs = (
        (
            f"coalesce(sum({utf16_length(f.name)}), 0)"
            if f.dataType == schemas.TEXT
            else "NULL"
        )
        for f in schema
    )
    return f"""SELECT '{feed}' AS feed, unnest({schema.names}) AS column_name, count(*) AS row_count,
                      {aggregate_columns("count({})")} AS filled_count, {aggregate_columns("count(DISTINCT {})")} AS distinct_count,
                      unnest([{", ".join(length_exprs)}])::BIGINT AS text_units FROM ({query})"""


PUBLISHED_COLUMN_COUNTS = " UNION ALL ".join(
    [
        _build_column_counts_query(
            "cloud_users", STAGED_CLOUD_USERS, schemas.STAGED_CLOUD_USERS
        ),
        _build_column_counts_query(
            "directory_users",
            _DIRECTORY_USERS_ALL_COLUMNS,
            schemas.STAGED_DIRECTORY_USERS,
        ),
        _build_column_counts_query(
            "recipients", _RECIPIENTS_ALL_COLUMNS, schemas.STAGED_RECIPIENTS
        ),
        _build_column_counts_query(
            "mailboxes", _MAILBOXES_ALL_COLUMNS, schemas.STAGED_MAILBOXES
        ),
        _build_column_counts_query(
            "mailbox_stats", STAGED_MAILBOX_STATS, schemas.STAGED_MAILBOX_STATS
        ),
        _build_column_counts_query(
            "permissions", LOADED_PERMISSIONS, schemas.PERMISSIONS
        ),
        _build_column_counts_query("batches", LOADED_BATCHES, schemas.BATCHES),
    ]
)

_ANNEX_TEXT_COLUMNS = (
    "user_principal_name",
    "employee_number",
    "city",
    "proxy_addresses",
)

CONSOLIDATED_USERS = f"""
WITH {_ACCOUNTS_CTE}, records AS ({JSON_USER_RECORDS}), annex AS (
    SELECT lower(object_guid) AS object_guid, 'annex' AS source_organization,
           {_immutable_id_sql()} AS expected_immutable_id, nullif(typed.enabled, false) AS enabled, typed.last_logon_date,
           {select_list({name: f"nullif({name}, '')" for name in _ANNEX_TEXT_COLUMNS})},
           bad_enabled OR bad_last_logon_date AS is_bad
    FROM records r JOIN ({CONFORMED_TEXT_TYPES}) typed USING (line_id)
    WHERE {normalize_guid("object_guid")} IS NOT NULL
      AND NOT EXISTS (FROM accounts a WHERE {text_key("a.object_guid")} = lower(r.object_guid))
      AND NOT EXISTS (FROM records e WHERE {text_key("e.object_guid")} = lower(r.object_guid) AND e.line_id < r.line_id)
), offered AS (
    SELECT *, {text_key("object_guid")} AS guid, {fits_widths(_get_column_widths(schemas.MASTER_USERS))} AND is_bad IS NOT TRUE AS is_valid
    FROM (SELECT * REPLACE (enabled = 'True' AS enabled, 'hq' AS source_organization) FROM accounts
          UNION ALL BY NAME FROM annex)
), known AS (SELECT *, {text_key("object_guid")} AS guid FROM master_users)
SELECT guid AS object_guid, {", ".join(OUTPUT_ATTRIBUTES)} FROM ({_MERGE_QUERY})
"""

_REPORT_ROWS = f"""
SELECT 'candidate_list' AS report, object_guid, trustee_count + target_count AS n FROM ({reports.CANDIDATE_LIST})
UNION ALL SELECT 'wave_outsiders', object_guid, connection_count FROM ({reports.WAVE_OUTSIDERS})
UNION ALL SELECT 'top_targets', target_object_guid, trustee_count FROM ({reports.TOP_TARGETS})
UNION ALL SELECT 'top_trustees', trustee_object_guid, target_count FROM ({reports.TOP_TRUSTEES})
"""

REPORT_CHANGES_BY_RESCAN = f"""
WITH staged AS MATERIALIZED (SELECT *, source_organization AS organization FROM ({STAGED_RECIPIENTS})),
     rescan AS MATERIALIZED ({LOADED_PERMISSIONS}),
     merged AS MATERIALIZED (
         FROM rescan UNION ALL BY NAME FROM mailbox_permissions
         WHERE {text_key("target_object_guid")} NOT IN (SELECT {text_key("target_object_guid")} FROM rescan)
     )
SELECT report, {text_key("object_guid")} AS object_guid,
       count(*) FILTER (NOT is_after) AS rows_before, count(*) FILTER (is_after) AS rows_after,
       sum(IF(is_after, 0, n))::BIGINT AS connections_before, sum(IF(is_after, n, 0))::BIGINT AS connections_after
FROM (
    SELECT *, false AS is_after FROM (WITH recipients AS (FROM staged) {_REPORT_ROWS})
    UNION ALL
    SELECT *, true FROM (WITH recipients AS (FROM staged), mailbox_permissions AS (FROM merged) {_REPORT_ROWS})
) GROUP BY 1, 2
"""
