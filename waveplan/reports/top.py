"""Reports on the mailboxes and users with the most grants, which are the main constraints on the wave plan."""

from pyspark.sql import DataFrame, SparkSession

from waveplan.operators.grants import (
    EXCLUDED_NAME,
    degree_over_threshold,
    eligible_permissions,
    filter_enabled_endpoints,
)
from waveplan.reports.layout import order_by_count
from waveplan.sources.exports import Source, read_tables

MIN_GRANTS = 10


def top_targets(
    spark: SparkSession,
    source: Source,
    min_count: int = MIN_GRANTS,
    excluded_name: str = EXCLUDED_NAME,
) -> DataFrame:
    """Return mailboxes that are the target of at least `min_count` eligible grants.

    Multiple grants to the same trustee are counted separately.
    """
    return _get_top_endpoints(
        spark, source, "target", "trustee_count", min_count, excluded_name
    ).select(
        "trustee_count",
        "target_distinguished_name",
        "target_object_guid",
        "target_primary_smtp_address",
        "target_recipient_type",
        "target_recipient_type_details",
        "target_enabled",
    )


def top_trustees(
    spark: SparkSession,
    source: Source,
    min_count: int = MIN_GRANTS,
    excluded_name: str = EXCLUDED_NAME,
) -> DataFrame:
    """Return users who hold at least `min_count` eligible grants.

    Multiple grants on the same mailbox are counted separately.
    """
    return _get_top_endpoints(
        spark, source, "trustee", "target_count", min_count, excluded_name
    ).select(
        "target_count",
        "trustee_distinguished_name",
        "trustee_object_guid",
        "trustee_primary_smtp_address",
        "trustee_enabled",
        "trustee_recipient_type",
        "trustee_recipient_type_details",
    )


def _get_top_endpoints(
    spark: SparkSession,
    source: Source,
    role: str,
    count_col: str,
    min_count: int,
    excluded_name: str,
) -> DataFrame:
    """Return the `role` endpoints with at least `min_count` eligible grants, ordered by grant count.

    Grants are aggregated before the join to the user table to avoid skew from high-degree endpoints.
    """
    permissions, users = read_tables(
        spark, source, "mailbox_permissions", "master_users"
    )
    top_endpoints = degree_over_threshold(
        eligible_permissions(permissions, excluded_name), role, count_col, min_count
    )
    return order_by_count(
        filter_enabled_endpoints(top_endpoints, users, role),
        count_col,
        f"{role}_object_guid",
    )
