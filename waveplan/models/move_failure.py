"""Mailbox move failure prediction, trained on completed trial moves."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    col,
    count_if,
    exp,
    expr,
    isnull,
    lit,
    when,
)

from waveplan.functions.sizes import GIGABYTE
from waveplan.functions.text import key
from waveplan.models.training import (
    fit_linear,
    indicator,
    is_holdout,
    log_scale,
    publish_scores,
)
from waveplan.operators.frames import skew_join
from waveplan.operators.mailboxes import (
    ONPREM_ORG,
    filter_by_organization,
    aggregate_mailbox_usage,
)
from waveplan.sources.exports import Source, read_tables
from waveplan.sources.scratch import Stored
from waveplan.sources.warehouse import Target

RISK_TABLE = "move_failure_risk"


def predict_move_failure(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    organization: str = ONPREM_ORG,
) -> DataFrame:
    """Score each mailbox's failure risk using logistic regression on its holds, archive, addresses and size.

    Falls back to the smoothed overall failure rate when there is too little labeled data. The holdout
    ROC AUC is stored with the scores.
    """
    mailboxes_df, stats_df = read_tables(spark, source, "mailboxes", "mailbox_stats")
    features = _build_features()
    settings_df = filter_by_organization(mailboxes_df, organization).withColumn(
        "mailbox_guid", key("exchange_guid")
    )
    usage_df = aggregate_mailbox_usage(
        stats_df, is_quarantined=bool_or("is_quarantined")
    )
    status = key("mailbox_move_status")
    features_df = (
        skew_join(settings_df, usage_df, "mailbox_guid", "left")
        .groupBy(key("guid").alias("guid"))
        .agg(
            bool_or(when(status.isin("failed", "synced"), status == "failed")).alias(
                "failed"
            ),
            *(F.max(feature).alias(name) for name, feature in features.items()),
        )
        .withColumn("held_out", is_holdout("guid"))
    )
    is_training_row = expr("failed IS NOT NULL AND NOT held_out")
    dataset = Stored(
        features_df,
        base_rate=(count_if(is_training_row & col("failed")) + 1)
        / (count_if(is_training_row) + 2),
        failed=expr("count_if(held_out AND failed)"),
        synced=expr("count_if(held_out AND NOT failed)"),
    )

    train_df = dataset.rows.filter(is_training_row).withColumn(
        "label", indicator(col("failed"))
    )
    log_odds = fit_linear(
        train_df,
        list(features),
        GeneralizedLinearRegression(family="binomial", regParam=1e-3),
    )
    risk = (
        lit(dataset.metrics["base_rate"])
        if log_odds is None
        else 1 / (1 + exp(-log_odds))
    )
    scores_df = dataset.rows.select(
        "guid", "failed", "held_out", risk.alias("failure_risk")
    )

    metrics = {name: dataset.metrics[name] for name in ("failed", "synced")}
    metrics["area_under_roc"] = (
        _compute_roc_auc(scores_df) if all(metrics.values()) else None
    )
    return publish_scores(target, RISK_TABLE, scores_df, metrics)


def _build_features() -> dict:
    """Build the feature columns. Columns that describe the move itself are excluded to avoid label leakage."""
    flags = {
        "on_hold": col("litigation_hold_enabled"),
        "retention_hold": col("retention_hold_enabled"),
        "has_archive": key("archive_status") == "active",
        "shared": col("is_shared"),
        "resource": col("is_resource"),
        "linked": col("is_linked"),
        "voice_mail": col("um_enabled"),
        "forwards": col("forwarding_address") != "",
        "quarantined": col("is_quarantined"),
        "unsized": isnull("size_bytes"),
        "uncounted": isnull("item_count"),
    }
    # These units keep small mailboxes near zero after log scaling, so risk only grows for large ones.
    numeric_features = {
        "gigabytes": col("size_bytes") / GIGABYTE,
        "deleted_gigabytes": col("deleted_bytes") / GIGABYTE,
        "items": col("item_count") / 10_000,
        "addresses": array_size("email_addresses"),
    }
    return {name: indicator(flag) for name, flag in flags.items()} | {
        name: log_scale(feature) for name, feature in numeric_features.items()
    }


def _compute_roc_auc(scores_df: DataFrame) -> float:
    holdout_df = scores_df.filter("held_out AND failed IS NOT NULL").withColumn(
        "label", indicator(col("failed"))
    )
    return BinaryClassificationEvaluator(rawPredictionCol="failure_risk").evaluate(
        holdout_df
    )
