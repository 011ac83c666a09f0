"""Shared fragments for the DuckDB reference queries in each package's `sql` module.

The reference queries define each job's expected output, favoring clarity over performance. Tests compare
job results against them. They read the source tables through views of the same names.
"""

from collections.abc import Mapping

from pyspark.sql.types import StructField

from waveplan import schemas

IS_ACCOUNT = "sam_account_type = 805306368"


def text_key(expr: str) -> str:
    """Return SQL that normalizes a string key by lowercasing it and trimming trailing spaces."""
    return f"lower(rtrim({expr}, ' '))"


def text_key_or_null(expr: str) -> str:
    """Return SQL that applies `text_key` and converts an empty result to null."""
    return f"nullif({text_key(expr)}, '')"


def utf16_length(expr: str) -> str:
    """Return SQL for a string's length in UTF-16 code units."""
    return rf"length(regexp_replace({expr}, '[\x{{10000}}-\x{{10FFFF}}]', '..', 'g'))"


def fits_widths(max_lengths: Mapping[str, int]) -> str:
    """Return a SQL predicate checking that no column exceeds its maximum length."""
    conditions = ", ".join(
        f"coalesce({utf16_length(name)}, 0) <= {limit}"
        for name, limit in max_lengths.items()
    )
    return f"list_bool_and([{conditions}])"


def extract_byte_count(size_text: str) -> str:
    """Return SQL that extracts N from a size string containing `(N bytes)`."""
    return rf"try_cast(replace(regexp_extract({size_text}, '\(([0-9,]+) bytes\)', 1), ',', '') AS BIGINT)"


def normalize_guid(expr: str) -> str:
    """Return SQL that lowercases a well-formed GUID and yields null otherwise."""
    pattern = "[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN lower({expr}) END"


def staged_value(field: StructField, keep_types: tuple = ()) -> str:
    """Return SQL for a staged column: falsy values become null, and types not in `keep_types` become strings."""
    name, data_type = field.name, field.dataType
    typed_exprs = {
        schemas.NUMBER: f"nullif({name}, 0)",
        schemas.FLAG: f"nullif({name}, false)",
        schemas.TIME: name,
    }
    string_exprs = {
        schemas.TEXT: f"nullif({name}, '')",
        schemas.LIST: f"nullif(list_aggregate({name}, 'string_agg', '|'), '')",
        schemas.NUMBER: f"nullif({name}, 0)::VARCHAR",
        schemas.FLAG: f"CASE WHEN {name} THEN 'True' END",
        schemas.TIME: f"strftime({name}, '%Y-%m-%dT%H:%M:%S')",
    }
    return (
        typed_exprs[data_type]
        if data_type in keep_types
        else string_exprs.get(data_type, name)
    )


def select_list(expressions: Mapping[str, str]) -> str:
    """Build a SELECT list from a mapping of aliases to expressions."""
    return ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )


def _build_staged_stats_cte() -> str:
    keep_types = (schemas.NUMBER, schemas.FLAG, schemas.TIME)
    size_columns = ("total_item_size", "total_deleted_item_size")
    expressions = {
        field.name: staged_value(field, keep_types) for field in schemas.MAILBOX_STATS
    }
    expressions |= {
        name: normalize_guid(name) for name in ("mailbox_guid", "object_identity")
    } | {"source_organization": "'EMD'"}
    expressions |= {
        f"{name}_in_bytes": f"nullif({extract_byte_count(name)}, 0)"
        for name in size_columns
    }
    for name in size_columns:
        gb_thousandths = f"round_even({extract_byte_count(name)}::FLOAT::DOUBLE * 1000 / 1073741824, 0)::BIGINT"
        expressions[f"{name}_in_gb"] = f"(nullif({gb_thousandths}, 0) + 5) // 10 * 0.01"
    max_lengths = {
        field.name: 256
        for field in schemas.MAILBOX_STATS
        if field.dataType == schemas.TEXT
    }
    max_lengths |= dict.fromkeys(
        ("mapi_identity", "mailbox_table_identifier", "disconnect_reason"), 36
    )
    return f"""staged_stats AS (
    SELECT * REPLACE ({select_list({f"{name}_in_gb": f"{name}_in_gb::DECIMAL(6, 2)" for name in size_columns})})
    FROM (SELECT {select_list(expressions)} FROM mailbox_stats s
          WHERE {text_key("s.database_name")} IN (SELECT {text_key("database_name")} FROM mailbox_databases WHERE mounted)
            AND {text_key("s.disconnect_reason")} IS DISTINCT FROM 'softdeleted')
    WHERE {fits_widths(max_lengths)} AND greatest(total_item_size_in_gb, total_deleted_item_size_in_gb, 0) <= 9999.99
)"""


STAGED_STATS_CTE = _build_staged_stats_cte()

USERS_CTE = f"users AS (SELECT {text_key('object_guid')} AS guid, * FROM master_users)"

PLAN_CTE = f"plan AS (SELECT {text_key('object_guid')} AS guid, wave FROM wave_members)"

FIRST_WAVES_CTE = f"first_waves AS (SELECT {text_key('object_guid')} AS guid, min(wave) AS wave FROM wave_members GROUP BY 1)"

ONPREM_CTE = f"""onprem AS (
    SELECT * REPLACE ({text_key("guid")} AS guid) FROM recipients
    WHERE {text_key("organization")} = 'emd' AND recipient_type ILIKE '%mailbox%'
      AND recipient_type_details NOT ILIKE 'remote%'
)"""

DELEGATIONS_CTE = f"""delegations AS (
    SELECT {text_key("trustee_object_guid")} AS trustee, {text_key("target_object_guid")} AS target, * FROM mailbox_permissions
    WHERE {text_key("permission_type")} IN ('fullaccess', 'sendonbehalf') AND trustee_object_guid IS NOT NULL
)"""

LINKS_CTES = f"""{DELEGATIONS_CTE}, one_way AS (
    SELECT trustee, target FROM delegations
    WHERE trustee <> target AND trustee_recipient_type ILIKE '%mailbox%' AND target_recipient_type ILIKE '%mailbox%'
), links AS (SELECT trustee AS guid, target AS peer FROM one_way UNION SELECT target, trustee FROM one_way)"""

ELIGIBLE_GRANTS_CTE = f"""eligible AS (
    SELECT * FROM mailbox_permissions
    WHERE NOT contains(lower(target_distinguished_name || ' ' || trustee_distinguished_name), 'quest')
      AND {text_key("permission_type")} IN ('sendonbehalf', 'fullaccess', 'none')
      AND {text_key("assignment_type")} IN ('direct', 'none')
      AND NOT ends_with({text_key("trustee_recipient_type")}, 'group')
      AND 'remoteusermailbox' NOT IN ({text_key("target_recipient_type_details")}, {text_key("trustee_recipient_type_details")})
)"""

USAGE_CTE = f"""usage AS (
    SELECT {text_key("mailbox_guid")} AS mailbox_guid, max({extract_byte_count("total_item_size")}) AS size_bytes,
           max({extract_byte_count("total_deleted_item_size")}) AS deleted_bytes, max(item_count) AS item_count,
           max(last_logon_time) AS last_logon_time
    FROM mailbox_stats WHERE disconnect_reason IS NULL GROUP BY 1
)"""

EDITS_CTE = f"""edits AS (
    SELECT DISTINCT edit_id, {text_key("edit_kind")} AS kind, {text_key("object_guid")} AS guid,
           try_cast(wave AS DECIMAL(3, 2)) AS wave, edited_at, planner
    FROM wave_edits e WHERE kind IN ('set', 'add') AND e.wave BETWEEN -9.99 AND 9.99
)"""

# Each row takes the wave of the latest subsequent `set` edit, if there is one.
EDITED_PLAN_CTE = f"""{PLAN_CTE}, {EDITS_CTE}, edited_plan AS (
    SELECT guid, coalesce((SELECT s.wave FROM edits s
                           WHERE s.guid = r.guid AND s.kind = 'set'
                             AND (r.edit_id IS NULL OR (s.edited_at, s.edit_id) > (r.edited_at, r.edit_id))
                           ORDER BY s.edited_at DESC, s.edit_id DESC LIMIT 1), wave) AS wave
    FROM (FROM plan UNION ALL BY NAME FROM edits WHERE kind = 'add') r
)"""

JSON_RECORDS_CTE = """json_records AS (
    SELECT line_id, CASE WHEN json_valid(line_text) AND starts_with(ltrim(line_text), '{') THEN line_text END AS record
    FROM extract_lines WHERE feed = 'users' AND line_text <> ''
)"""
