"""Anomaly detection for grants that deviate from the company's usual mailbox sharing patterns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    expr,
    isnull,
    lit,
    log2,
    struct,
    when,
)

from waveplan.functions.text import key, key_or_null
from waveplan.operators.frames import skew_join, union_all
from waveplan.operators.grants import join_both_endpoints
from waveplan.operators.mailboxes import keyed_users
from waveplan.sources.exports import Source, read_tables
from waveplan.sources.scratch import materialize

PROFILE_ATTRIBUTES = ("department", "company", "city")

# Weight of the prior from similar mailboxes, as an equivalent number of the mailbox's own trustees.
PRIOR_WEIGHT = 2

# Additive smoothing pseudocount, which gives unseen combinations a nonzero probability.
UNSEEN_VALUE_SMOOTHING = 0.1


def unusual_grants(
    spark: SparkSession, source: Source, min_surprise: float = 8.0
) -> DataFrame:
    """Compute an anomaly score for each (trustee, mailbox) pair and flag the outliers.

    For department, company and city, the model estimates the probability that a trustee of the mailbox has this
    trustee's value. Estimates are leave-one-out: they use the mailbox's other trustees, smoothed towards a prior from
    trustees of mailboxes with the same owner value. `surprise` is the mean surprisal in bits, so 8 means about 1 in
    256. Broad access never lowers the score: `priority`, the sort key for review, adds one bit for each doubling of
    `trustee_departments`, the number of departments the trustee has access to.

    Returns one row per pair. Pairs that cannot be scored, e.g. for groups or departed users, have an `unscored_reason`
    and a null `is_unusual`. Unresolved trustees have no GUID and are identified by `unresolved_identity`.
    """
    permissions_df, users_df = read_tables(
        spark, source, "mailbox_permissions", "master_users"
    )
    unresolved_identity = when(
        isnull("trustee_object_guid"), key("trustee_identity")
    ).alias("unresolved_identity")
    is_group = bool_or(key("trustee_recipient_type").endswith("group")).alias(
        "is_group"
    )
    pairs_df = (
        permissions_df.filter(key("permission_type") != "none")
        .groupBy(
            key("trustee_object_guid").alias("trustee"),
            unresolved_identity,
            key("target_object_guid").alias("target"),
        )
        .agg(count("*").alias("grant_count"), is_group)
    )
    user_attrs_df = keyed_users(
        users_df,
        lit(True).alias("known"),
        *(key_or_null(attr).alias(attr) for attr in PROFILE_ATTRIBUTES),
    )
    trustee_attr_cols = [f"trustee_{attr}" for attr in PROFILE_ATTRIBUTES]
    unscored_reason = expr(
        f"""CASE WHEN trustee IS NULL THEN 'unresolved_trustee'
                 WHEN trustee = target THEN 'own_mailbox'
                 WHEN trustee_known IS NULL THEN IF(is_group, 'group_trustee', 'unknown_trustee')
                 WHEN coalesce({", ".join(trustee_attr_cols)}) IS NULL THEN 'no_traits' END"""
    )
    pairs_df = materialize(
        join_both_endpoints(pairs_df, user_attrs_df, "left").withColumn(
            "unscored_reason", unscored_reason
        )
    )

    # Trustees with identical attributes get the same score on a mailbox, so score each profile only once.
    scorable_df = pairs_df.filter("unscored_reason IS NULL").withColumn(
        "profile", struct(*trustee_attr_cols)
    )
    profiles_df = _unpivot_attributes(
        scorable_df.groupBy(
            "target", "profile", *(f"target_{attr}" for attr in PROFILE_ATTRIBUTES)
        ).count()
    )
    scores_df = (
        skew_join(
            profiles_df,
            _estimate_probabilities(profiles_df, _unpivot_attributes(scorable_df)),
            ["target", "trait", "value"],
        )
        .groupBy("target", "profile")
        .agg(avg(-log2("chance")).alias("surprise"))
    )
    all_pairs_df = union_all(
        [
            skew_join(scorable_df, scores_df, ["target", "profile"]),
            pairs_df.dropna(subset="unscored_reason"),
        ]
    )
    department_counts_df = pairs_df.groupBy("trustee").agg(
        count_distinct("target_department").alias("trustee_departments")
    )
    return skew_join(all_pairs_df, department_counts_df, "trustee", "left").selectExpr(
        "trustee AS trustee_object_guid",
        "unresolved_identity",
        "target AS target_object_guid",
        "trustee_department",
        "target_department",
        "grant_count",
        "trustee_departments",
        "surprise",
        "surprise + log2(greatest(trustee_departments, 1)) AS priority",
        f"surprise >= {min_surprise} AS is_unusual",
        "unscored_reason",
    )


def _unpivot_attributes(df: DataFrame) -> DataFrame:
    """Unpivot to one row per non-null trustee attribute (`trait`), with its `value` and the mailbox's `owner_value`."""
    stack_args = ", ".join(
        f"'{attr}', profile.trustee_{attr}, coalesce(target_{attr}, '')"
        for attr in PROFILE_ATTRIBUTES
    )
    return df.selectExpr(
        "*",
        f"stack({len(PROFILE_ATTRIBUTES)}, {stack_args}) AS (trait, value, owner_value)",
    ).dropna(subset="value")


def _estimate_probabilities(profiles_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """Estimate the leave-one-out probability (`chance`) of each `value` observed among a `target`'s trustees."""
    mailbox_counts_df = _count_leave_one_out(
        profiles_df, ["target", "trait", "owner_value"], "alike_here", "others_here"
    )
    trustees_df = (
        pairs_df.select("trait", "owner_value", "value", "trustee")
        .distinct()
        .withColumn("count", lit(1))
    )
    prior_counts_df = _count_leave_one_out(
        trustees_df, ["trait", "owner_value"], "alike", "others"
    )
    prior = (col("alike") + UNSEEN_VALUE_SMOOTHING) / (col("others") + 1)
    probability = (col("alike_here") + PRIOR_WEIGHT * prior) / (
        col("others_here") + PRIOR_WEIGHT
    )
    joined_df = skew_join(
        mailbox_counts_df, prior_counts_df, ["trait", "owner_value", "value"]
    )
    return joined_df.select("target", "trait", "value", probability.alias("chance"))


def _count_leave_one_out(
    df: DataFrame, group_cols: list[str], value_count_col: str, total_count_col: str
) -> DataFrame:
    """Sum `count` per group and `value`, and per group overall, excluding the trustee being scored from both."""
    counts_df = df.groupBy(*group_cols, "value").agg(
        (F.sum("count") - 1).alias(value_count_col)
    )
    totals_df = counts_df.groupBy(*group_cols).agg(
        (F.sum(col(value_count_col) + 1) - 1).alias(total_count_col)
    )
    return skew_join(counts_df, totals_df, group_cols)
