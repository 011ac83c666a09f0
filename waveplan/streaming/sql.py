"""DuckDB reference queries for the streaming tables after all input is processed. See `waveplan.sql_fragments`."""

from waveplan.sql_fragments import (
    DELEGATIONS_CTE,
    EDITED_PLAN_CTE,
    ELIGIBLE_GRANTS_CTE,
    FIRST_WAVES_CTE,
    IS_ACCOUNT,
    USERS_CTE,
    text_key,
)

DISTINCT_GRANTS = f"""
SELECT {text_key("target_object_guid")} AS target_object_guid, {text_key("trustee_identity")} AS trustee_identity,
       {text_key("permission_type")} AS permission_type, {text_key("assignment_type")} AS assignment_type,
       min({text_key("trustee_object_guid")}) AS trustee_object_guid, min(permission_identity) AS first_permission_identity,
       count(*) AS times_seen
FROM mailbox_permissions GROUP BY 1, 2, 3, 4
"""

CURRENT_TOP_TRUSTEES = f"""
WITH {ELIGIBLE_GRANTS_CTE}, {USERS_CTE}
SELECT guid AS trustee_object_guid, user_principal_name, count(*) AS target_count
FROM eligible e JOIN users ON guid = {text_key("e.trustee_object_guid")}
WHERE enabled IS NOT NULL GROUP BY ALL HAVING target_count >= 10
"""

CROSS_WAVE_ALERTS = f"""
WITH {DELEGATIONS_CTE}, {FIRST_WAVES_CTE}
SELECT DISTINCT trustee AS trustee_object_guid, target AS target_object_guid, {text_key("permission_type")} AS permission_type,
       a.wave AS trustee_wave, b.wave AS target_wave, IF(a.wave < b.wave, 'trustee', 'target') AS moves_first
FROM delegations JOIN first_waves a ON a.guid = trustee JOIN first_waves b ON b.guid = target WHERE a.wave <> b.wave
"""

CURRENT_PLAN = f"""
WITH {EDITED_PLAN_CTE}
SELECT guid AS object_guid, wave, count(*) AS row_count FROM edited_plan GROUP BY ALL
"""

DAILY_EDIT_ACTIVITY = f"""
SELECT edited_at::DATE AS edit_day, wave, count(*) AS edit_count,
       count(*) FILTER ({text_key("edit_kind")} = 'add') AS add_count, count(*) FILTER ({text_key("edit_kind")} = 'set') AS set_count,
       count(*) FILTER (received_at > edited_at + INTERVAL 1 HOUR) AS late_count, max(edited_at) AS last_edited_at
FROM (SELECT DISTINCT ON (edit_id) * FROM wave_edits) GROUP BY ALL
"""

CURRENT_USERS = f"""
WITH {USERS_CTE}, records AS (
    SELECT {text_key("object_guid")} AS guid, nullif(user_principal_name, '') AS user_principal_name,
           nullif(distinguished_name, '') AS distinguished_name, nullif(department, '') AS department,
           nullif(enabled, false) AS enabled, when_changed
    FROM directory_users WHERE {IS_ACCOUNT}
), outcomes AS (
    SELECT guid, CASE WHEN u.guid IS NULL THEN 'inserted' WHEN r.guid IS NULL THEN 'untouched'
                      WHEN u.when_changed > coalesce(r.when_changed, '-infinity') THEN 'stale'
                      ELSE 'updated' END AS outcome
    FROM users u FULL JOIN records r USING (guid)
)
SELECT guid AS object_guid, outcome, user_principal_name, distinguished_name, department, enabled, when_changed
FROM (FROM outcomes JOIN records USING (guid) WHERE outcome IN ('inserted', 'updated')
      UNION ALL BY NAME FROM outcomes JOIN users USING (guid) WHERE outcome IN ('untouched', 'stale'))
"""
