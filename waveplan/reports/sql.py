"""DuckDB reference queries that define the expected output of the reports. See `waveplan.sql_fragments`."""

from waveplan.sql_fragments import (
    DELEGATIONS_CTE,
    EDITED_PLAN_CTE,
    EDITS_CTE,
    ELIGIBLE_GRANTS_CTE,
    FIRST_WAVES_CTE,
    LINKS_CTES,
    ONPREM_CTE,
    PLAN_CTE,
    STAGED_STATS_CTE,
    USAGE_CTE,
    USERS_CTE,
    extract_byte_count,
    text_key,
    text_key_or_null,
)

_OWNER_COLUMNS = """u.user_principal_name, u.object_guid, u.employee_number, u.enabled, u.distinguished_name, u.department,
       u.company, u.city, u.notes"""

_BIDIRECTIONAL_EDGES_CTES = f"""{DELEGATIONS_CTE}, ends AS (
    SELECT target AS guid, 'Target' AS own_role, trustee AS peer, 'Trustee' AS peer_role FROM delegations
    UNION ALL SELECT trustee, 'Trustee', target, 'Target' FROM delegations
)"""

_PEERS_CTES = f"""{USERS_CTE}, {PLAN_CTE}, {_BIDIRECTIONAL_EDGES_CTES}, peers AS (
    SELECT u.guid, w.wave, peer_role, peer, p.user_principal_name AS peer_name, pw.wave AS peer_wave
    FROM ends JOIN users u USING (guid) JOIN users p ON p.guid = peer
    LEFT JOIN (SELECT DISTINCT * FROM plan) w ON w.guid = u.guid
    LEFT JOIN (SELECT DISTINCT * FROM plan) pw ON pw.guid = peer
    WHERE p.user_principal_name IS NOT NULL AND (pw.wave IS NULL OR pw.wave <> w.wave)
)"""


def _peers_from_clause(role: str) -> str:
    return f"FROM peers x WHERE x.guid = u.guid AND x.wave IS NOT DISTINCT FROM w.wave AND peer_role = '{role}'"


def _peer_count_sql(role: str) -> str:
    return f"(SELECT count(DISTINCT {text_key('peer_name')}) {_peers_from_clause(role)}) AS {role.lower()}_count"


def _peer_list_sql(role: str) -> str:
    label = "concat('| ', peer_name, ' ', peer_wave)"
    joined_labels = "substr(string_agg(spelling, '' ORDER BY spelling), 2)"
    return f"""(SELECT replace(replace(replace({joined_labels}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')
        FROM (SELECT min({label}) AS spelling {_peers_from_clause(role)} GROUP BY {text_key(label)})) AS {role.lower()}_and_wave"""


CANDIDATE_LIST = f"""
WITH {ONPREM_CTE}, {STAGED_STATS_CTE}, {_PEERS_CTES}
SELECT nullif(m.primary_smtp_address, '') AS primary_smtp_address, {_OWNER_COLUMNS},
       m.recipient_type_details AS op_recipient_type, nullif(twin.recipient_type_details, '') AS eol_recipient_type,
       twin.primary_smtp_address AS eol_primary_smtp, item_count, total_item_size_in_gb, deleted_item_count,
       total_deleted_item_size_in_gb, {_peer_list_sql("Trustee")}, {_peer_count_sql("Trustee")}, {_peer_list_sql("Target")},
       {_peer_count_sql("Target")}, w.wave
FROM onprem m JOIN users u USING (guid)
LEFT JOIN (FROM recipients WHERE {text_key("organization")} = 'ol') twin
       ON {text_key("nullif(twin.primary_smtp_address, '')")} = {text_key("nullif(m.primary_smtp_address, '')")}
LEFT JOIN staged_stats ON mailbox_guid = {text_key("ms_exch_mailbox_guid")}
LEFT JOIN plan w ON w.guid = u.guid
WHERE m.recipient_type_details <> ''
"""

CROSS_WAVE_PEERS = f"""
WITH {_PEERS_CTES}
SELECT guid AS object_guid, wave, peer_role, peer AS peer_guid, peer_name, peer_wave, count(*) AS grant_count
FROM peers GROUP BY ALL
"""

CANDIDATE_PEER_COUNTS = f"""
WITH {_PEERS_CTES}
SELECT object_guid, w.wave, {_peer_count_sql("Trustee")}, {_peer_count_sql("Target")}
FROM users u LEFT JOIN (SELECT DISTINCT * FROM plan) w USING (guid)
"""

WAVE_OUTSIDERS = f"""
WITH {USERS_CTE}, {PLAN_CTE}, {ONPREM_CTE}, {_BIDIRECTIONAL_EDGES_CTES}, members AS (SELECT guid FROM plan WHERE wave = 4)
SELECT min(nullif(primary_smtp_address, '')) AS primary_smtp_address, {_OWNER_COLUMNS},
       min(recipient_type_details) AS op_recipient_type, own_role AS connection_type, count(*) AS connection_count, wave
FROM ends JOIN users u USING (guid) JOIN onprem m USING (guid) LEFT JOIN plan USING (guid)
WHERE peer IN (FROM members) AND guid NOT IN (FROM members)
GROUP BY {_OWNER_COLUMNS}, own_role, wave, {text_key("nullif(m.primary_smtp_address, '')")}, {text_key("recipient_type_details")}
"""

WAVE_OUTSIDERS_ALL_WAVES = f"""
WITH {USERS_CTE}, {PLAN_CTE}, {FIRST_WAVES_CTE}, {ONPREM_CTE}, {_BIDIRECTIONAL_EDGES_CTES}
SELECT w.wave, e.guid AS object_guid, own_role AS connection_type, count(*) AS connection_count,
       count(DISTINCT peer) AS member_count, own.wave AS outsider_wave
FROM ends e JOIN (SELECT DISTINCT * FROM plan) w ON w.guid = peer LEFT JOIN first_waves own ON own.guid = e.guid
WHERE NOT EXISTS (FROM plan WHERE plan.guid = e.guid AND plan.wave = w.wave)
  AND e.guid IN (SELECT guid FROM users) AND e.guid IN (SELECT guid FROM onprem)
GROUP BY ALL
"""


def _build_top_endpoints_query(role: str) -> str:
    suffixes = (
        "distinguished_name",
        "object_guid",
        "primary_smtp_address",
        "recipient_type",
        "recipient_type_details",
    )
    text_cols = [f"{role}_{suffix}" for suffix in suffixes]
    return f"""(
    WITH {USERS_CTE}, {ELIGIBLE_GRANTS_CTE}
    SELECT count(e.trustee_object_guid) AS grants, {", ".join(f"min({col}) AS {col}" for col in text_cols)}, enabled
    FROM eligible e JOIN users ON guid = {text_key(f"e.{role}_object_guid")} WHERE enabled IS NOT NULL
    GROUP BY enabled, {", ".join(text_key(f"e.{col}") for col in text_cols)} HAVING grants >= 10
)"""


TOP_TARGETS = f"SELECT * RENAME (grants AS trustee_count, enabled AS target_enabled) FROM {_build_top_endpoints_query('target')}"

TOP_TRUSTEES = f"""
SELECT grants AS target_count, trustee_distinguished_name, trustee_object_guid, trustee_primary_smtp_address,
       enabled AS trustee_enabled, trustee_recipient_type, trustee_recipient_type_details
FROM {_build_top_endpoints_query("trustee")}
"""

_WAVE_PAIRS_CTES = f"""{DELEGATIONS_CTE}, {FIRST_WAVES_CTE}, placed AS (
    SELECT d.*, a.wave AS trustee_wave, b.wave AS target_wave
    FROM delegations d LEFT JOIN first_waves a ON a.guid = trustee LEFT JOIN first_waves b ON b.guid = target
)"""

WAVE_CROSSING_MATRIX = f"""
WITH {_WAVE_PAIRS_CTES}
SELECT trustee_wave, target_wave, count(*) AS grant_count, count(DISTINCT (trustee, target)) AS pair_count,
       count(DISTINCT trustee) AS trustee_count, count(DISTINCT target) AS target_count
FROM placed WHERE trustee <> target GROUP BY ALL
"""

WAVE_OUTAGE_TIMELINE = f"""
WITH {_WAVE_PAIRS_CTES}, pairs AS (
    SELECT DISTINCT trustee, target, coalesce(trustee_wave, 10) AS a, coalesce(target_wave, 10) AS b FROM placed
)
SELECT wave, (SELECT count(*) FROM pairs WHERE a <> b AND least(a, b) = wave) AS broken,
       (SELECT count(*) FROM pairs WHERE a <> b AND greatest(a, b) = wave) AS mended,
       (SELECT count(*) FROM pairs WHERE (a <= wave) <> (b <= wave)) AS broken_after
FROM (SELECT DISTINCT wave FROM first_waves)
"""

GROUP_GRANT_WAVE_SPREAD = f"""
WITH {_WAVE_PAIRS_CTES}
SELECT {text_key("trustee_group_object_guid")} AS group_guid, count(DISTINCT trustee) AS member_count,
       count(DISTINCT target) AS target_count,
       list_unique(list(trustee_wave) || list(target_wave))::BIGINT AS wave_count,
       min(least(trustee_wave, target_wave)) AS first_wave, max(greatest(trustee_wave, target_wave)) AS last_wave,
       count(DISTINCT (trustee, target)) FILTER (trustee_wave <> target_wave) AS split_pairs
FROM placed WHERE trustee_group_object_guid IS NOT NULL GROUP BY 1
"""

WAVE_MOVE_SUGGESTIONS = f"""
WITH {LINKS_CTES}, {FIRST_WAVES_CTE}, tallies AS (
    SELECT l.guid, own.wave AS current_wave, p.wave, count(*) AS peers
    FROM links l LEFT JOIN first_waves own USING (guid) LEFT JOIN first_waves p ON p.guid = peer GROUP BY ALL
)
SELECT guid AS object_guid, current_wave,
       first(wave ORDER BY peers DESC, wave) FILTER (wave IS NOT NULL) AS suggested_wave,
       coalesce(max(peers) FILTER (wave = current_wave), 0) AS peers_in_current,
       max(peers) FILTER (wave IS NOT NULL) AS peers_in_suggested, sum(peers)::BIGINT AS peer_count
FROM tallies GROUP BY guid, current_wave HAVING peers_in_suggested > peers_in_current
"""


def _pair_state_sql(trustee_wave: str, target_wave: str) -> str:
    return f"CASE {trustee_wave} = {target_wave} WHEN true THEN 'together' WHEN false THEN 'split' ELSE 'unassigned' END"


WAVE_EDIT_IMPACT = f"""
WITH {DELEGATIONS_CTE}, {FIRST_WAVES_CTE}, {EDITED_PLAN_CTE}, later AS (SELECT guid, min(wave) AS wave FROM edited_plan GROUP BY 1)
SELECT d.wave AS target_wave, {_pair_state_sql("a.wave", "b.wave")} AS state_before, {_pair_state_sql("c.wave", "d.wave")} AS state_after,
       count(*) AS pair_count, count(DISTINCT target) AS target_count
FROM (SELECT DISTINCT trustee, target FROM delegations WHERE trustee <> target)
LEFT JOIN first_waves a ON a.guid = trustee LEFT JOIN first_waves b ON b.guid = target
LEFT JOIN later c ON c.guid = trustee LEFT JOIN later d ON d.guid = target
GROUP BY ALL
"""

WAVE_ASSIGNMENT_HISTORY = f"""
WITH {EDITS_CTE}, flagged AS (
    SELECT *, wave IS DISTINCT FROM lag(wave) OVER (PARTITION BY guid ORDER BY edited_at, edit_id) AS opens FROM edits
), periods AS (
    SELECT guid, version_no, wave, min(edited_at) AS valid_from, first(planner ORDER BY edited_at, edit_id) AS planner,
           count(*) AS edit_count
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY guid ORDER BY edited_at, edit_id)::INT AS version_no
          FROM flagged)
    GROUP BY ALL
)
SELECT guid AS object_guid, version_no, wave, valid_from,
       lead(valid_from) OVER (PARTITION BY guid ORDER BY version_no) AS valid_to, planner, edit_count
FROM periods
"""

_MAILBOXES_TO_MOVE_CTES = f"""{USERS_CTE}, {ONPREM_CTE}, {FIRST_WAVES_CTE}, {USAGE_CTE}, to_move AS (
    SELECT object_guid, wave, size_bytes, item_count
    FROM users LEFT JOIN first_waves USING (guid) LEFT JOIN usage ON mailbox_guid = {text_key("ms_exch_mailbox_guid")}
    WHERE guid IN (SELECT guid FROM onprem)
)"""

WAVE_SIZE_SUMMARY = f"""
WITH {_MAILBOXES_TO_MOVE_CTES}
SELECT wave, count(*) AS mailbox_count, count(*) - count(size_bytes) AS unsized_count,
       coalesce(sum(item_count), 0)::BIGINT AS total_items, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
       max(size_bytes) AS largest_bytes, sum(total_bytes) OVER (ORDER BY wave NULLS LAST)::BIGINT AS cumulative_bytes
FROM to_move GROUP BY wave
"""

WAVE_TRANSFER_BATCHES = f"""
WITH {_MAILBOXES_TO_MOVE_CTES}
SELECT *, row_number() OVER queue AS move_order, (sum(size_bytes) OVER queue - size_bytes)::BIGINT AS bytes_before,
       1 + bytes_before // (500 * 1073741824::BIGINT) AS batch_no
FROM (SELECT object_guid, wave, coalesce(size_bytes, 0) AS size_bytes FROM to_move WHERE wave IS NOT NULL)
WINDOW queue AS (PARTITION BY wave ORDER BY size_bytes DESC, object_guid)
"""

MIGRATION_PROGRESS = f"""
WITH mailboxes_here AS (
    SELECT {text_key_or_null("guid")} AS guid, {text_key_or_null("company")} AS company, {text_key_or_null("department")} AS department,
           bool_or(recipient_type_details ILIKE 'remote%') OVER (PARTITION BY {text_key("guid")}) AS moved
    FROM recipients WHERE {text_key("organization")} = 'emd' AND recipient_type_details ILIKE '%mailbox%'
)
SELECT CASE grouping(company, department) WHEN 0 THEN 'department' WHEN 1 THEN 'company' ELSE 'total' END AS level,
       company, department, count(DISTINCT guid) AS mailbox_count, count(DISTINCT guid) FILTER (moved) AS moved_count,
       moved_count / nullif(mailbox_count, 0) AS moved_share
FROM mailboxes_here GROUP BY ROLLUP (company, department)
"""

MANAGER_ROLLUP = f"""
WITH RECURSIVE people AS (
    SELECT {text_key_or_null("object_identity")} AS person, min({text_key_or_null("manager")}) AS boss,
           bool_or(recipient_type_details ILIKE 'remote%') AS moved
    FROM recipients WHERE {text_key("organization")} = 'emd' GROUP BY 1 HAVING person IS NOT NULL
), walk AS (
    SELECT person, boss, moved, [person] AS path FROM people
    UNION ALL
    SELECT p.person, p.boss, w.moved, list_append(path, p.person)
    FROM walk w JOIN people p ON p.person = w.boss WHERE NOT list_contains(path, p.person)
)
SELECT person AS object_identity, count(*) FILTER (len(path) = 2) AS direct_reports, count(*) AS all_reports,
       count(*) FILTER (moved) AS moved_reports, max(len(path) - 1)::INT AS levels
FROM walk WHERE len(path) > 1 GROUP BY 1
"""

LARGEST_MAILBOXES_PER_DATABASE = f"""
WITH sizes AS (
    SELECT {text_key("database_name")} AS database_name, {text_key("mailbox_guid")} AS mailbox_guid,
           max({extract_byte_count("total_item_size")}) AS size_bytes
    FROM mailbox_stats WHERE {text_key("disconnect_reason")} IS DISTINCT FROM 'softdeleted' GROUP BY 1, 2
)
SELECT database_name,
       row_number() OVER (PARTITION BY database_name ORDER BY size_bytes DESC, mailbox_guid)::INT AS size_rank,
       mailbox_guid, size_bytes,
       size_bytes / nullif(sum(size_bytes) OVER (PARTITION BY database_name), 0) AS database_share
FROM sizes
WHERE size_bytes IS NOT NULL AND database_name IN (SELECT {text_key("database_name")} FROM mailbox_databases WHERE mounted)
QUALIFY size_rank <= 10
"""

DORMANT_MAILBOXES = f"""
WITH {USERS_CTE}, {USAGE_CTE}, {DELEGATIONS_CTE}
SELECT object_guid, greatest(last_logon_time, last_logon_date) AS last_activity, size_bytes,
       (SELECT count(DISTINCT trustee) FROM delegations
        WHERE target = u.guid AND trustee <> target AND trustee_recipient_type ILIKE '%mailbox%'
          AND trustee IN (SELECT guid FROM users WHERE enabled)) AS active_delegates
FROM users u JOIN usage ON mailbox_guid = {text_key("ms_exch_mailbox_guid")}
WHERE last_activity IS NULL OR last_activity < TIMESTAMP '2025-04-01'
"""

OWNERLESS_MAILBOXES = f"""
SELECT {text_key("mailbox_guid")} AS mailbox_guid, min(display_name) AS display_name,
       bool_or(is_archive_mailbox IS TRUE) AS is_archive, max({extract_byte_count("total_item_size")}) AS size_bytes,
       max(last_logon_time) AS last_logon_time
FROM mailbox_stats s
WHERE disconnect_reason IS NULL
  AND NOT EXISTS (FROM master_users WHERE {text_key("ms_exch_mailbox_guid")} = {text_key("s.mailbox_guid")})
  AND NOT EXISTS (FROM master_users WHERE {text_key("ms_exch_archive_guid")} = {text_key("s.mailbox_guid")})
GROUP BY 1
"""

RECOVERABLE_QUOTA_USAGE = f"""
WITH {USAGE_CTE}
SELECT * EXCLUDE (on_hold), deleted_bytes / nullif(quota_bytes, 0) AS used_share, on_hold
FROM (SELECT {text_key("guid")} AS guid, min({extract_byte_count("recoverable_items_quota")}) AS quota_bytes,
             max(deleted_bytes) AS deleted_bytes, bool_or(litigation_hold_enabled IS TRUE) AS on_hold
      FROM mailboxes LEFT JOIN usage ON mailbox_guid = {text_key("exchange_guid")}
      WHERE {text_key("organization")} = 'emd' GROUP BY 1)
"""
