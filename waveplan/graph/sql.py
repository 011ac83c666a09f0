"""DuckDB reference queries for the graph jobs. See `waveplan.sql_fragments`."""

from waveplan.sql_fragments import (
    DELEGATIONS_CTE,
    FIRST_WAVES_CTE,
    IS_ACCOUNT,
    LINKS_CTES,
    PLAN_CTE,
    text_key,
    text_key_or_null,
)

DELEGATION_CLUSTERS = f"""
WITH RECURSIVE {LINKS_CTES}, reach AS (
    SELECT guid, guid AS origin FROM links GROUP BY guid HAVING guid < min(peer)
    UNION SELECT peer, origin FROM reach JOIN links USING (guid) WHERE origin < peer
)
SELECT guid AS object_guid, min(origin) AS cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM reach GROUP BY guid
"""


def _build_label_propagation_cte(step: int) -> str:
    return f"""labels_{step} AS MATERIALIZED (
    SELECT v.guid, tag FROM voters v JOIN labels_{step - 1} p ON p.guid = voter GROUP BY v.guid, tag
    QUALIFY row_number() OVER (PARTITION BY v.guid ORDER BY count(*) DESC, tag) = 1
)"""


DELEGATION_COMMUNITIES = f"""
WITH {LINKS_CTES}, voters AS (SELECT guid, peer AS voter FROM links UNION SELECT guid, guid FROM links),
labels_0 AS (SELECT DISTINCT guid, guid AS tag FROM links), {", ".join(map(_build_label_propagation_cte, range(1, 11)))}
SELECT own.guid AS object_guid, own.tag AS community_id, count(*) OVER (PARTITION BY own.tag) AS community_size,
       count(*) FILTER (p.tag <> own.tag) AS outside_links
FROM labels_10 own JOIN links USING (guid) JOIN labels_10 p ON p.guid = peer GROUP BY own.guid, own.tag
"""


def _build_pagerank_cte(step: int) -> str:
    previous_cte = f"scores_{step - 1}"
    return f"""scores_{step} AS MATERIALIZED (
    SELECT s.* REPLACE (
        0.15 / n + 0.85 * (coalesce(inflow, 0) + sum(IF(out_degree = 0, score, 0)) OVER () / n) AS score)
    FROM {previous_cte} s
    LEFT JOIN (SELECT target AS guid, sum(score / out_degree) AS inflow
               FROM edges JOIN {previous_cte} p ON p.guid = trustee GROUP BY 1) USING (guid)
)"""


DELEGATION_RANK = f"""
WITH {DELEGATIONS_CTE}, edges AS (SELECT DISTINCT trustee, target FROM delegations WHERE trustee <> target), scores_0 AS (
    SELECT guid, count(*) FILTER (NOT sends) AS in_degree, count(*) FILTER (sends) AS out_degree,
           count(*) OVER () AS n, 1 / count(*) OVER () AS score
    FROM (SELECT trustee AS guid, true AS sends FROM edges UNION ALL SELECT target, false FROM edges) GROUP BY guid
), {", ".join(map(_build_pagerank_cte, range(1, 21)))}
SELECT guid AS object_guid, in_degree, out_degree, score FROM scores_20
"""

WAVE_CLOSURE = f"""
WITH RECURSIVE {LINKS_CTES}, {PLAN_CTE}, {FIRST_WAVES_CTE}, reached(guid, hops, via_guid) USING KEY (guid) AS (
    SELECT DISTINCT guid, 0, NULL::VARCHAR FROM plan WHERE wave = 4
    UNION ALL
    SELECT l.guid, min(hops) + 1, min(peer) FROM links l JOIN reached r ON r.guid = peer
    WHERE l.guid NOT IN (SELECT guid FROM recurring.reached) GROUP BY l.guid
)
SELECT guid AS object_guid, hops, via_guid, wave FROM reached LEFT JOIN first_waves USING (guid) WHERE hops > 0
"""

WAVES_FOR_UNASSIGNED = f"""
WITH RECURSIVE {LINKS_CTES}, {FIRST_WAVES_CTE}, held(guid, wave, hops, votes) USING KEY (guid) AS (
    SELECT guid, wave, 0, 0::BIGINT FROM first_waves
    UNION ALL
    SELECT l.guid, wave, hops + 1, count(*) FROM links l JOIN held h ON h.guid = peer
    WHERE l.guid NOT IN (SELECT guid FROM recurring.held) GROUP BY l.guid, wave, hops
    QUALIFY row_number() OVER (PARTITION BY l.guid ORDER BY count(*) DESC, wave) = 1
)
SELECT guid AS object_guid, wave AS proposed_wave, hops AS round_no, votes
FROM (SELECT guid FROM links EXCEPT SELECT guid FROM first_waves) LEFT JOIN held USING (guid)
"""

SIMILAR_MAILBOXES = f"""
WITH {DELEGATIONS_CTE}, sets AS (
    SELECT target, trustee, count(*) OVER (PARTITION BY target) AS members
    FROM (SELECT DISTINCT target, trustee FROM delegations) QUALIFY members >= 10
)
SELECT a.target AS guid_a, b.target AS guid_b, count(*) AS shared_trustees,
       shared_trustees / (a.members + b.members - shared_trustees) AS similarity
FROM sets a JOIN sets b ON a.trustee = b.trustee AND a.target < b.target
GROUP BY a.target, b.target, a.members, b.members HAVING 9 * shared_trustees >= 4 * (a.members + b.members)
"""

# Recursively traverses the `pointers` table; `ends` holds the acyclic chains.
_CHAINS_CTE = """walk AS (
    SELECT node, node AS here, [node] AS path FROM pointers
    UNION ALL
    SELECT w.node, parent, list_append(path, parent) FROM walk w JOIN pointers p ON p.node = here
    WHERE NOT list_contains(path, parent)
), ends AS (
    SELECT node, here AS last_node, (len(path) - 1)::INT AS steps FROM walk
    WHERE here NOT IN (SELECT node FROM pointers WHERE parent IS NOT NULL)
)"""

GRANT_LINEAGE = f"""
WITH RECURSIVE pointers AS (
    SELECT permission_identity AS node, min(parent_permission_identity) AS parent FROM mailbox_permissions GROUP BY 1
), {_CHAINS_CTE}
SELECT node AS permission_identity, last_node AS root_identity, steps AS depth,
       CASE WHEN steps IS NULL THEN 'cyclic' WHEN last_node IN (SELECT node FROM pointers) THEN 'rooted'
            ELSE 'orphaned' END AS status
FROM pointers LEFT JOIN ends USING (node)
"""

FORWARDING_CHAINS = f"""
WITH RECURSIVE {FIRST_WAVES_CTE}, pointers AS (
    SELECT {text_key_or_null("object_identity")} AS node, min({text_key_or_null("forwarding_address")}) AS parent, min(wave) AS wave
    FROM mailboxes m LEFT JOIN first_waves w ON w.guid = {text_key("m.guid")}
    WHERE {text_key("organization")} = 'emd' GROUP BY 1 HAVING node IS NOT NULL
), {_CHAINS_CTE}
SELECT p.node AS object_identity, p.wave, last_node AS final_identity, steps AS hops, f.wave AS final_wave,
       steps IS NULL AS loops
FROM pointers p LEFT JOIN ends USING (node) LEFT JOIN pointers f ON f.node = last_node WHERE p.parent IS NOT NULL
"""

NESTED_GROUP_MEMBERS = f"""
WITH RECURSIVE direct AS (
    SELECT DISTINCT g.object_guid AS group_guid, m.object_guid AS member_guid, is_account
    FROM (SELECT object_guid, ({IS_ACCOUNT}) IS TRUE AS is_account, unnest(member_of) AS named FROM directory_users) m
    JOIN directory_users g ON {text_key("distinguished_name")} = {text_key("named")}
), walk AS (
    SELECT *, [member_guid, group_guid] AS path FROM direct WHERE member_guid <> group_guid
    UNION ALL
    SELECT d.group_guid, w.member_guid, w.is_account, list_append(path, d.group_guid)
    FROM walk w JOIN direct d ON d.member_guid = w.group_guid WHERE NOT list_contains(path, d.group_guid)
)
SELECT group_guid, member_guid, min(len(path) - 1)::INT AS depth, is_account FROM walk GROUP BY ALL
"""
