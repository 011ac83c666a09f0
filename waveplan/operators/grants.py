"""Model the permission scan as a graph in which each edge grants a `trustee` access to a `target` mailbox.

Edges hold both GUIDs, lowercased and trimmed, in columns named after their roles. The data is skewed: one
service account may be the trustee of a third of all grants. Edges are therefore aggregated before joining
where possible, and joined with `skew_join` otherwise.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from waveplan.functions.guids import pack_guid
from waveplan.functions.text import key
from waveplan.operators.frames import count_by_normalized_text, skew_join

# Permission types that break while only one of the two mailboxes has been migrated.
DELEGATION_TYPES = ("FullAccess", "SendOnBehalf")

# Migration tools create objects with this in their distinguished name, and grant them access to everything.
EXCLUDED_NAME = "quest"

# Columns that describe a grant endpoint. Each is prefixed with the endpoint's role.
ENDPOINT_TEXT_COLUMNS = (
    "distinguished_name",
    "object_guid",
    "primary_smtp_address",
    "recipient_type",
    "recipient_type_details",
)


class EligibilityRule(NamedTuple):
    """A predicate a grant must satisfy to count in the top reports. A null in any of `columns` fails the rule."""

    outcome: str
    columns: tuple[str, ...]
    passes: Column


def eligibility_rules(excluded_name: str = EXCLUDED_NAME) -> list[EligibilityRule]:
    """Return the eligibility rules in reporting order. `none` is a literal string in the scan."""

    def build_rule(outcome, columns, predicate) -> EligibilityRule:
        return EligibilityRule(
            outcome,
            columns,
            reduce(lambda a, b: a & b, (predicate(key(name)) for name in columns)),
        )

    return [
        build_rule(
            "excluded_name",
            ("target_distinguished_name", "trustee_distinguished_name"),
            lambda col: ~col.contains(excluded_name.lower()),
        ),
        build_rule(
            "permission_type",
            ("permission_type",),
            lambda col: col.isin("sendonbehalf", "fullaccess", "none"),
        ),
        build_rule(
            "assignment_type",
            ("assignment_type",),
            lambda col: col.isin("direct", "none"),
        ),
        build_rule(
            "group_trustee",
            ("trustee_recipient_type",),
            lambda col: ~col.endswith("group"),
        ),
        build_rule(
            "already_moved",
            ("target_recipient_type_details", "trustee_recipient_type_details"),
            lambda col: col != "remoteusermailbox",
        ),
    ]


def eligible_permissions(
    permissions: DataFrame, excluded_name: str = EXCLUDED_NAME
) -> DataFrame:
    """Filter to direct delegations between non-excluded objects that are both still on premises."""
    return reduce(
        lambda df, rule: df.filter(rule.passes),
        eligibility_rules(excluded_name),
        permissions,
    )


def degree_over_threshold(
    permissions: DataFrame, role: str, count_col: str, min_count: int
) -> DataFrame:
    """Count grants with a non-null trustee per `role` endpoint, keeping counts of at least `min_count`."""
    endpoint_cols = [f"{role}_{column}" for column in ENDPOINT_TEXT_COLUMNS]
    return count_by_normalized_text(
        permissions, endpoint_cols, F.col("trustee_object_guid"), count_col
    ).filter(F.col(count_col) >= min_count)


def join_endpoint(
    edges: DataFrame, vertices: DataFrame, role: str, how: str = "inner"
) -> DataFrame:
    """Join a table keyed by `guid` to one endpoint of each edge, prefixing its columns with the role."""
    prefixed_cols = [
        role if name == "guid" else f"{role}_{name}" for name in vertices.columns
    ]
    return skew_join(edges, vertices.toDF(*prefixed_cols), role, how)


def join_both_endpoints(
    edges: DataFrame, vertices: DataFrame, how: str = "inner"
) -> DataFrame:
    """Apply `join_endpoint` to both the target and the trustee."""
    return join_endpoint(
        join_endpoint(edges, vertices, "target", how), vertices, "trustee", how
    )


def filter_enabled_endpoints(
    df: DataFrame, users: DataFrame, role: str, *attributes: str
) -> DataFrame:
    """Keep rows whose `role` endpoint is an enabled master user, adding `enabled` and `attributes`.

    Loads store false as null, so null means disabled. A false value written any other way passes the filter.
    """
    accounts = users.filter("enabled IS NOT NULL").select(
        key("object_guid").alias("guid"), "enabled", *attributes
    )
    return join_endpoint(
        df.withColumn(role, key(f"{role}_object_guid")), accounts, role
    ).drop(role)


def delegation_edges(
    permissions: DataFrame, types: Sequence[str] = DELEGATION_TYPES
) -> DataFrame:
    """Return grants of the given types with non-null `trustee` and `target` keys, regardless of assignment type."""
    is_delegation = key("permission_type").isin([name.lower() for name in types])
    resolved = permissions.filter(
        "trustee_object_guid IS NOT NULL AND target_object_guid IS NOT NULL"
    )
    return resolved.filter(is_delegation).withColumns(
        {"trustee": key("trustee_object_guid"), "target": key("target_object_guid")}
    )


def delegation_pairs(
    permissions: DataFrame, self_grants: bool = False, packed: bool = False
) -> DataFrame:
    """Aggregate delegations into distinct (`trustee`, `target`) pairs with their `grant_count`.

    If `packed` is true, both GUIDs use the compact `pack_guid` encoding.
    """
    edges = delegation_edges(permissions)
    if not self_grants:
        edges = edges.filter("trustee <> target")
    if packed:
        edges = edges.withColumns(
            {role: pack_guid(F.col(role)) for role in ("trustee", "target")}
        )
    return edges.groupBy("trustee", "target").agg(count("*").alias("grant_count"))


def union_directions(edges: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Emit each edge in both directions in a single scan, as `guid`, its `role` and the opposite endpoint `peer`."""
    return edges.selectExpr(
        "stack(2, target, 'Target', trustee, trustee, 'Trustee', target) AS (guid, role, peer)",
        *passthrough_cols,
    )


def undirected_links(
    edges: DataFrame, src_col: str = "trustee", dst_col: str = "target"
) -> DataFrame:
    """Return distinct (`guid`, `peer`) edges in both directions. Only one direction is shuffled."""
    endpoints = f"{src_col}, {dst_col}"
    pairs = edges.filter(f"{src_col} <> {dst_col}").selectExpr(
        f"least({endpoints}) AS low", f"greatest({endpoints}) AS high"
    )
    return pairs.distinct().selectExpr("stack(2, low, high, high, low) AS (guid, peer)")


def mailbox_links(permissions: DataFrame) -> DataFrame:
    """Return the `undirected_links` between mailboxes that depend on each other.

    Trustees without a mailbox, such as service accounts, are never migrated and so create no dependencies.
    """
    edges = delegation_edges(permissions).filter(
        key("trustee_recipient_type").contains("mailbox")
        & key("target_recipient_type").contains("mailbox")
    )
    return undirected_links(edges)
