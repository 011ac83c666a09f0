"""DuckDB reference queries that define the expected audit results. See `waveplan.sql_fragments`."""

from pyspark.sql.types import ArrayType, StructField

from waveplan import schemas
from waveplan.audits.quality import RAW_EXPORTS
from waveplan.graph.sql import NESTED_GROUP_MEMBERS
from waveplan.plans.sql import LOADED_BATCHES
from waveplan.sql_fragments import (
    DELEGATIONS_CTE,
    FIRST_WAVES_CTE,
    IS_ACCOUNT,
    JSON_RECORDS_CTE,
    ONPREM_CTE,
    PLAN_CTE,
    USERS_CTE,
    text_key,
    text_key_or_null,
    normalize_guid,
    utf16_length,
)


def _build_max_length_sql(field: StructField) -> str:
    name = field.name
    length_exprs = {
        schemas.TEXT: utf16_length(name),
        schemas.BYTES: f"octet_length({name})",
        schemas.LIST: f"list_sum([{utf16_length('e')} FOR e IN {name}])",
    }
    default_expr = (
        f"list_count({name})"
        if isinstance(field.dataType, ArrayType)
        else f"({name} IS NOT NULL)::INT"
    )
    return f"coalesce(max({length_exprs.get(field.dataType, default_expr)}), 0)::BIGINT"


MAX_LENGTHS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, unnest({schemas.SOURCE_TABLES[table].names}) AS attribute,
               unnest([{", ".join(map(_build_max_length_sql, schemas.SOURCE_TABLES[table]))}]) AS max_length FROM {table}"""
    for table in RAW_EXPORTS
)

_COLUMN_WIDTHS = {
    field.name: schemas.MASTER_USERS[field.name].metadata["width"]
    for field in schemas.DIRECTORY_USERS
    if field.dataType == schemas.TEXT
    and "width" in schemas.MASTER_USERS[field.name].metadata
}

_KEY_RULES = f"""'object_guid' AS column_name, unnest(['not_null', 'unique']) AS rule,
       unnest([count(*) - count(object_guid), count(object_guid) - count(DISTINCT {text_key("object_guid")})]) AS violations"""

CONSTRAINT_VIOLATIONS = f"""
WITH {JSON_RECORDS_CTE}, accounts AS (FROM directory_users WHERE {IS_ACCOUNT})
SELECT 'accounts' AS source, {_KEY_RULES} FROM accounts
UNION ALL
SELECT 'extract', {_KEY_RULES}
FROM (SELECT record ->> 'object_guid' AS object_guid FROM json_records WHERE record IS NOT NULL)
UNION ALL
SELECT 'accounts', unnest({list(_COLUMN_WIDTHS)}), 'width',
       unnest([{", ".join(f"count(*) FILTER ({utf16_length(name)} > {width})" for name, width in _COLUMN_WIDTHS.items())}])
FROM accounts
UNION ALL
SELECT 'wave_edits', 'wave', 'range', count(*) FILTER (wave NOT BETWEEN -9.99 AND 9.99) FROM wave_edits
"""

WAVE_MEMBERSHIP_CONFLICTS = f"""
WITH {PLAN_CTE}, {USERS_CTE}, {ONPREM_CTE}
FROM (SELECT guid AS object_guid, count(*) AS row_count, count(DISTINCT wave) AS wave_count, min(wave) AS first_wave,
             max(wave) AS last_wave, guid NOT IN (SELECT guid FROM users) AS unknown_user,
             guid NOT IN (SELECT guid FROM onprem) AS nothing_to_move
      FROM plan GROUP BY guid)
WHERE row_count > 1 OR unknown_user OR nothing_to_move
"""

BATCH_PLAN_DIFFERENCES = f"""
WITH {FIRST_WAVES_CTE},
proposed AS (SELECT {text_key("object_guid")} AS guid, min(wave) AS wave FROM ({LOADED_BATCHES}) GROUP BY 1)
SELECT guid AS object_guid, c.wave AS current_wave, p.wave AS proposed_wave,
       CASE WHEN c.wave <> p.wave THEN 'moved' WHEN p.wave IS NULL THEN 'dropped' ELSE 'added' END AS change
FROM first_waves c FULL JOIN proposed p USING (guid) WHERE c.wave IS DISTINCT FROM p.wave
"""

_ACTIVE_USERS_CTE = (
    f"active AS (FROM cloud_users WHERE {text_key('listing')} = 'active')"
)

CLOUD_IDENTITY_MATCHES = rf"""
WITH {_ACTIVE_USERS_CTE}, accounts AS (
    SELECT {text_key("object_guid")} AS guid, {text_key_or_null("user_principal_name")} AS principal,
           to_base64(unhex(replace(regexp_replace({normalize_guid("guid")}, '(..)(..)(..)(..)-(..)(..)-(..)(..)',
                                                  '\4\3\2\1\6\5\8\7'), '-', ''))) AS anchor
    FROM directory_users WHERE {IS_ACCOUNT}
), by_anchor AS (
    SELECT guid, 'anchor' AS kind, object_id FROM accounts JOIN active ON immutable_id = anchor
), by_name AS (
    SELECT guid, 'name', object_id FROM accounts JOIN active ON {text_key("user_principal_name")} = principal
    WHERE coalesce(immutable_id, '') = '' AND guid NOT IN (SELECT guid FROM by_anchor)
)
SELECT guid AS object_guid, coalesce(kind, 'none') AS match_kind, count(DISTINCT {text_key("object_id")}) AS match_count,
       min({text_key("object_id")}) AS cloud_object_id
FROM accounts LEFT JOIN (FROM by_anchor UNION ALL FROM by_name) USING (guid) GROUP BY ALL
"""

_IDENTITY_COLUMNS = ", ".join(
    f"{text_key_or_null(name)} AS {name}"
    for name in ("guid", "primary_smtp_address", "exchange_guid")
)

CLOUD_TWIN_AUDIT = f"""
WITH {ONPREM_CTE}
SELECT m.guid, m.primary_smtp_address, m.exchange_guid, count(DISTINCT twin.guid) AS twin_count,
       CASE WHEN count(twin.primary_smtp_address) = 0 THEN 'missing'
            WHEN twin_count > 1 THEN 'ambiguous'
            WHEN bool_or(recipient_type ILIKE '%mailbox%') THEN 'double_mailbox'
            WHEN bool_or(twin.exchange_guid = m.exchange_guid) IS NOT TRUE THEN 'guid_mismatch'
            ELSE 'ready' END AS status
FROM (SELECT DISTINCT {_IDENTITY_COLUMNS} FROM onprem) m
LEFT JOIN (SELECT {_IDENTITY_COLUMNS}, recipient_type FROM recipients WHERE {text_key("organization")} = 'ol') twin
       ON twin.primary_smtp_address = m.primary_smtp_address
GROUP BY 1, 2, 3
"""

WAVE_LICENSE_READINESS = f"""
WITH {USERS_CTE}, {FIRST_WAVES_CTE}, {_ACTIVE_USERS_CTE}, accounts AS (
    SELECT {text_key_or_null("user_principal_name")} AS principal, licenses FROM active
), held AS (SELECT principal, unnest(licenses) AS license FROM accounts),
plans AS (SELECT principal, unnest(license.service_status) AS p FROM held)
SELECT object_guid, wave,
       CASE WHEN principal IN (SELECT principal FROM plans
                               WHERE starts_with(lower(p.service_plan.service_name), 'mail_')
                                 AND {text_key("p.provisioning_status")} = 'success') THEN 'ready'
            WHEN principal IN (SELECT principal FROM held WHERE license IS NOT NULL) THEN 'no_mail_plan'
            WHEN principal IN (SELECT principal FROM accounts) THEN 'unlicensed'
            ELSE 'no_account' END AS readiness
FROM (SELECT *, {text_key("user_principal_name")} AS principal FROM users) JOIN first_waves USING (guid)
"""

LICENSE_SERVICE_USAGE = f"""
WITH held AS (SELECT object_id, listing, unnest(licenses) AS license FROM cloud_users), plans AS (
    SELECT * FROM (SELECT *, unnest(license.service_status) AS p FROM held) WHERE p IS NOT NULL
    UNION ALL SELECT *, NULL FROM held WHERE license IS NOT NULL AND coalesce(list_count(license.service_status), 0) = 0
)
SELECT {text_key("license.account_sku_id")} AS account_sku_id, {text_key("p.service_plan.service_name")} AS service_name,
       {text_key("p.provisioning_status")} AS provisioning_status,
       count(DISTINCT {text_key("object_id")}) FILTER ({text_key("listing")} = 'active') AS active_users,
       count(DISTINCT {text_key("object_id")}) FILTER ({text_key("listing")} = 'deleted') AS deleted_users
FROM plans GROUP BY ALL
"""

PROXY_ADDRESS_CONFLICTS = f"""
SELECT {text_key("substr(entry, 6)")} AS address, guid AS object_guid, bool_or(entry LIKE 'SMTP:%') AS is_primary,
       count(*) OVER (PARTITION BY address) AS holder_count
FROM (SELECT {text_key("object_guid")} AS guid, unnest(proxy_addresses) AS entry FROM directory_users)
WHERE entry ILIKE 'smtp:%' AND address <> '' GROUP BY address, guid QUALIFY holder_count >= 2
"""

UNACCEPTED_ADDRESS_DOMAINS = f"""
WITH {ONPREM_CTE}, {FIRST_WAVES_CTE}
SELECT DISTINCT guid, {text_key("substr(entry, 6)")} AS address,
       CASE WHEN contains(address, '@') THEN string_split(address, '@')[-1] END AS domain_name, wave
FROM (SELECT guid, unnest(email_addresses) AS entry FROM onprem) LEFT JOIN first_waves USING (guid)
WHERE entry ILIKE 'smtp:%' AND (domain_name IN (SELECT {text_key("d.domain_name")} FROM cloud_domains d)) IS NOT TRUE
"""

ELIGIBILITY_FUNNEL = f"""
WITH texts AS (
    SELECT lower(target_distinguished_name || ' ' || trustee_distinguished_name) AS both_names,
           {text_key("permission_type")} AS access, {text_key("assignment_type")} AS assigned, {text_key("trustee_recipient_type")} AS kind,
           '<' || {text_key("target_recipient_type_details")} || '><'
               || {text_key("trustee_recipient_type_details")} || '>' AS details,
           {text_key("target_object_guid")} AS target
    FROM mailbox_permissions
), judged AS (
    SELECT target,
           CASE WHEN both_names IS NULL OR contains(both_names, 'quest') THEN ['excluded_name', both_names]
                WHEN access IS NULL OR access NOT IN ('sendonbehalf', 'fullaccess', 'none')
                     THEN ['permission_type', access]
                WHEN assigned IS NULL OR assigned NOT IN ('direct', 'none') THEN ['assignment_type', assigned]
                WHEN kind IS NULL OR ends_with(kind, 'group') THEN ['group_trustee', kind]
                WHEN details IS NULL OR contains(details, '<remoteusermailbox>') THEN ['already_moved', details]
                ELSE ['eligible', ''] END AS verdict
    FROM texts
)
SELECT verdict[1] AS outcome, count(*) AS grant_count, count(*) - count(verdict[2]) AS null_count,
       count(DISTINCT target) AS target_count
FROM judged GROUP BY 1
"""

STALE_GRANTS = f"""
WITH grants AS (
    SELECT {text_key("trustee_object_guid")} AS guid, {text_key("trustee_identity")} AS logon, {text_key("permission_type")} AS access,
           {text_key("target_object_guid")} AS target
    FROM mailbox_permissions WHERE access <> 'none'
), judged AS (
    SELECT *, CASE WHEN guid IS NULL THEN 'unresolved'
                   WHEN guid NOT IN (SELECT {text_key("object_guid")} FROM directory_users) THEN 'deleted'
                   WHEN guid IN (SELECT {text_key("object_guid")} FROM directory_users WHERE NOT enabled) THEN 'disabled'
              END AS reason
    FROM grants
)
SELECT reason, coalesce(guid, logon) AS trustee, count(*) AS grant_count, count(DISTINCT target) AS target_count,
       string_agg(DISTINCT access, '|' ORDER BY access) AS permission_types
FROM judged WHERE reason IS NOT NULL GROUP BY ALL
"""

SEND_ON_BEHALF_DIFFERENCES = f"""
WITH settings AS (
    SELECT {text_key("guid")} AS target, grant_send_on_behalf_to FROM mailboxes WHERE {text_key("organization")} = 'emd'
), listed AS (
    SELECT target AS target_object_guid, {text_key("object_guid")} AS trustee_object_guid
    FROM (SELECT target, unnest(grant_send_on_behalf_to) AS delegate FROM settings)
    JOIN directory_users ON {text_key("canonical_name")} = {text_key("delegate")}
), scanned AS (
    SELECT {text_key("target_object_guid")}, {text_key("trustee_object_guid")} FROM mailbox_permissions
    WHERE {text_key("permission_type")} = 'sendonbehalf' AND {text_key("assignment_type")} = 'direct'
      AND trustee_object_guid IS NOT NULL AND {text_key("target_object_guid")} IN (SELECT target FROM settings)
)
SELECT *, 'mailbox' AS found_in FROM (FROM listed EXCEPT FROM scanned)
UNION ALL SELECT *, 'scan' FROM (FROM scanned EXCEPT FROM listed)
"""

GROUP_GRANT_COVERAGE = f"""
WITH {DELEGATIONS_CTE}, pairs AS (SELECT DISTINCT trustee, target FROM delegations)
SELECT group_guid, g.target AS target_object_guid, count(*) AS account_count,
       count(*) FILTER (depth > 1) AS nested_count, count(*) - count(own.target) AS missed_count
FROM ({NESTED_GROUP_MEMBERS}) JOIN pairs g ON g.trustee = group_guid
LEFT JOIN pairs own ON own.trustee = member_guid AND own.target = g.target
WHERE is_account AND member_guid <> g.target GROUP BY ALL
"""

WAVE_PREFLIGHT = f"""
WITH {PLAN_CTE}, {DELEGATIONS_CTE}, audited AS MATERIALIZED ({CLOUD_TWIN_AUDIT}), judged AS MATERIALIZED (
    SELECT guid, (SELECT min(wave) FROM plan WHERE plan.guid = m.guid) AS wave, nullif(concat_ws('|',
        IF(guid IN (SELECT object_guid FROM ({PROXY_ADDRESS_CONFLICTS})), 'address', NULL),
        IF(guid IN (SELECT guid FROM ({UNACCEPTED_ADDRESS_DOMAINS})), 'domain', NULL),
        IF(guid IN (SELECT object_guid FROM ({CLOUD_IDENTITY_MATCHES}) WHERE match_count = 1), NULL, 'identity'),
        IF(guid IN (SELECT {text_key("object_guid")} FROM ({WAVE_LICENSE_READINESS}) WHERE readiness <> 'ready')
           AND guid IN (SELECT {text_key("guid")} FROM recipients
                        WHERE {text_key("organization")} = 'emd' AND {text_key("recipient_type_details")} = 'usermailbox'),
           'license', NULL),
        IF((SELECT count(DISTINCT wave) FROM plan WHERE plan.guid = m.guid) = 1, NULL, 'plan'),
        IF(guid IN (SELECT guid FROM audited WHERE status <> 'ready'), 'twin', NULL)), '') AS blockers
    FROM (SELECT DISTINCT guid FROM audited) m
), links AS (SELECT trustee AS guid, target AS peer FROM delegations UNION SELECT target, trustee FROM delegations)
SELECT guid, wave, blockers IS NULL AS ready, blockers,
       (SELECT count(*) FROM links JOIN judged p ON p.guid = links.peer
        WHERE links.guid = j.guid AND p.guid <> j.guid AND p.wave = j.wave AND p.blockers IS NOT NULL) AS blocked_peers
FROM judged j
"""
