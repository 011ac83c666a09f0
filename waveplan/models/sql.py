"""DuckDB SQL reference implementation of the count-based model. See `waveplan.sql_fragments`."""

from waveplan.sql_fragments import text_key, text_key_or_null

UNUSUAL_GRANTS = f"""
WITH people AS (
    SELECT {text_key("object_guid")} AS guid,
           [{text_key_or_null("department")}, {text_key_or_null("company")}, {text_key_or_null("city")}] AS traits
    FROM master_users
), pairs AS (
    SELECT {text_key("trustee_object_guid")} AS trustee, {text_key("target_object_guid")} AS target,
           IF(trustee IS NULL, {text_key("trustee_identity")}, NULL) AS unresolved_identity,
           a.traits AS own, b.traits AS owners, count(*) AS grant_count,
           bool_or(ends_with({text_key("trustee_recipient_type")}, 'group')) AS is_group
    FROM mailbox_permissions
    LEFT JOIN people a ON a.guid = {text_key("trustee_object_guid")} LEFT JOIN people b ON b.guid = {text_key("target_object_guid")}
    WHERE {text_key("permission_type")} <> 'none' GROUP BY ALL
), sightings AS (
    SELECT trustee, target, trait, own[trait] AS own_value, owners[trait] AS owner_value
    FROM pairs, range(1, 4) AS traits(trait) WHERE own_value IS NOT NULL AND trustee <> target
), chances AS (
    SELECT trustee, target,
           (count(DISTINCT trustee) OVER (PARTITION BY trait, owner_value, own_value) - 1 + 0.1)
               / count(DISTINCT trustee) OVER (PARTITION BY trait, owner_value) AS habit,
           (count(*) OVER (PARTITION BY target, trait, own_value) - 1 + 2 * habit)
               / (count(*) OVER (PARTITION BY target, trait) - 1 + 2) AS chance
    FROM sightings
)
SELECT trustee AS trustee_object_guid, unresolved_identity, target AS target_object_guid,
       own[1] AS trustee_department, owners[1] AS target_department, grant_count,
       IF(trustee IS NULL, NULL, count(DISTINCT owners[1]) OVER (PARTITION BY trustee)) AS trustee_departments,
       bits AS surprise, bits + log2(greatest(trustee_departments, 1)) AS priority, bits >= 8 AS is_unusual,
       CASE WHEN trustee IS NULL THEN 'unresolved_trustee' WHEN trustee = target THEN 'own_mailbox'
            WHEN own IS NULL THEN IF(is_group, 'group_trustee', 'unknown_trustee')
            WHEN bits IS NULL THEN 'no_traits' END AS unscored_reason
FROM pairs
LEFT JOIN (SELECT trustee, target, avg(-log2(chance)) AS bits FROM chances GROUP BY ALL) USING (trustee, target)
"""
