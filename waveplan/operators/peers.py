"""Find and summarize cross-wave peers: users who share a delegation but do not migrate in the same wave."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode_outer,
    lit,
    posexplode,
    size,
    sort_array,
    spark_partition_id,
    substr,
    transform,
    when,
)

from waveplan.functions.text import empty_to_null, escape_xml, key
from waveplan.operators.frames import skew_join
from waveplan.operators.grants import join_both_endpoints, union_directions
from waveplan.operators.mailboxes import keyed_users
from waveplan.operators.waves import (
    filter_edges_in_wave,
    filter_edges_outside_wave,
    wave_sets,
)

ROLES = ("Trustee", "Target")


def planned_users(
    users: DataFrame, plan: DataFrame, subjects: DataFrame | None = None
) -> DataFrame:
    """Return each master user's `guid`, principal `name` and `waves` (null if unassigned).

    Any user can be a peer. To find peers only for certain users, pass their distinct `guid`s as `subjects`.
    """
    user_waves = keyed_users(users, col("user_principal_name").alias("name")).join(
        wave_sets(plan), "guid", "left"
    )
    if subjects is None:
        return user_waves.withColumn("is_subject", lit(True))
    return user_waves.join(subjects.withColumn("is_subject", lit(True)), "guid", "left")


def find_cross_wave_peers(
    edges: DataFrame, user_waves: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Expand edges between `planned_users` in both directions and compare each user wave with each peer wave.

    Keeps peers with a non-null name that are unassigned or in a different wave. Unassigned users have no wave
    to compare, so their assigned peers are omitted. Returns `guid`, `wave`, `peer_role`, `peer_guid`,
    `peer_name`, `peer_wave` and the `passthrough_cols` of the edges.
    """
    bidirectional_edges = join_both_endpoints(edges, user_waves).selectExpr(
        """stack(2,
                 target, target_is_subject, target_waves, 'Trustee', trustee, trustee_name, trustee_waves,
                 trustee, trustee_is_subject, trustee_waves, 'Target', target, target_name, target_waves
           ) AS (guid, is_subject, waves, peer_role, peer_guid, peer_name, peer_waves)""",
        *passthrough_cols,
    )
    return (
        bidirectional_edges.filter("is_subject AND peer_name IS NOT NULL")
        .withColumn("wave", explode_outer("waves"))
        .withColumn("peer_wave", explode_outer("peer_waves"))
        .filter("peer_wave IS NULL OR peer_wave <> wave")
        .select(
            "guid",
            "wave",
            "peer_role",
            "peer_guid",
            "peer_name",
            "peer_wave",
            *passthrough_cols,
        )
    )


def count_peers(peers: DataFrame) -> DataFrame:
    """Count distinct `find_cross_wave_peers` names per `guid` and `wave`, as `trustee_count` and `target_count`."""
    names = peers.select("guid", "wave", "peer_role", key("peer_name")).distinct()
    return names.groupBy("guid", "wave").agg(
        *(
            count_if(col("peer_role") == role).alias(f"{role.lower()}_count")
            for role in ROLES
        )
    )


def build_peer_lists(peers: DataFrame, escape: bool = True) -> DataFrame:
    """Return the `count_peers` columns plus `trustee_and_wave` and `target_and_wave`, such as ` c@x 2.00| d@x `.

    Each list is a single string, so it must fit in one task. All earlier steps are distributed: labels are
    deduplicated per name, and range partitioning splits long lists into even chunks regardless of name distribution.
    Each chunk is sorted and concatenated within its partition, so the final step only combines the chunks in order.
    """
    label = concat_ws(
        "", lit("| "), "peer_name", lit(" "), col("peer_wave").cast("string")
    )
    labels_by_name = peers.groupBy("guid", "wave", "peer_role", key("peer_name")).agg(
        sort_array(collect_set(label)).alias("spellings")
    )
    labels = labels_by_name.select(
        "guid",
        "wave",
        "peer_role",
        posexplode(_deduplicate_texts(col("spellings"))).alias("nth_of_name", "label"),
    )
    partitioned = labels.repartitionByRange(
        "guid", "wave", "peer_role", "label"
    ).withColumn("range", spark_partition_id())
    chunks = partitioned.groupBy("guid", "wave", "peer_role", "range").agg(
        array_join(sort_array(collect_list("label")), "").alias("piece"),
        count_if(col("nth_of_name") == 0).alias("names"),
    )

    agg_exprs = []
    for role in ROLES:
        has_role = col("peer_role") == role
        concatenated = array_join(
            sort_array(collect_list(when(has_role, col("piece")))), ""
        )
        text = empty_to_null(substr(concatenated, lit(2)))
        agg_exprs.append(
            (escape_xml(text) if escape else text).alias(f"{role.lower()}_and_wave")
        )
        agg_exprs.append(
            F.sum(when(has_role, col("names")).otherwise(0)).alias(
                f"{role.lower()}_count"
            )
        )
    return chunks.groupBy("guid", "wave").agg(*agg_exprs)


def join_peer_summary(df: DataFrame, summary: DataFrame) -> DataFrame:
    """Left join `count_peers` or `build_peer_lists` output on user and wave (null-safe). Missing counts become 0."""
    wave_key = coalesce(col("wave").cast("string"), lit("")).alias("_wave")
    keyed_summary = summary.select("*", wave_key).drop("wave")
    joined = skew_join(
        df.select("*", wave_key), keyed_summary, ["guid", "_wave"], "left"
    )
    return joined.drop("_wave").fillna(0, ["trustee_count", "target_count"])


def count_connections(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Count the `grants` shared with `wave_members` for each non-member `guid` and `role`."""
    edges_to_members = filter_edges_in_wave(union_directions(edges), members, "peer")
    counts = edges_to_members.groupBy("guid", "role").agg(count("*").alias("grants"))
    return filter_edges_outside_wave(counts, members, "guid")


def _deduplicate_texts(texts: Column) -> Column:
    """Deduplicate a sorted string array, ignoring case and trailing spaces and keeping the first occurrence."""
    keys = transform(texts, lambda text: key(text))
    deduplicated = F.filter(
        texts, lambda text, index: array_position(keys, key(text)) == index + 1
    )
    return when(size(texts) == 1, texts).otherwise(deduplicated)
