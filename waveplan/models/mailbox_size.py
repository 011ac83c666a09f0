"""Mailbox size estimation, including for mailboxes whose size string cannot be parsed."""

import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    exp,
    expr,
    isnull,
    least,
    lit,
    log,
    when,
)

from waveplan.models.training import (
    fit_linear,
    indicator,
    is_holdout,
    log_scale,
    publish_scores,
)
from waveplan.operators.mailboxes import aggregate_mailbox_usage
from waveplan.sources.exports import Source, read_table
from waveplan.sources.scratch import Stored
from waveplan.sources.warehouse import Target

ESTIMATE_TABLE = "mailbox_size_estimates"

_MAX_LOG_SIZE = math.log(2**63)


def estimate_mailbox_size(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Estimate each connected mailbox's size from its item counts using log-log regression.

    Mailboxes with no items get an estimate of zero. The fraction of holdout mailboxes estimated within a factor
    of two is stored with the estimates.
    """
    usage_df = aggregate_mailbox_usage(
        read_table(spark, source, "mailbox_stats"),
        associated_item_count=F.max("associated_item_count"),
        is_archive=bool_or("is_archive_mailbox"),
    )
    features = _build_features()
    is_training_row = expr("size_bytes > 0 AND NOT held_out")
    dataset = Stored(
        usage_df.withColumns(features | {"held_out": is_holdout("mailbox_guid")}),
        typical=F.round(avg(when(is_training_row, log("size_bytes"))), 8),
    )

    train_df = dataset.rows.filter(is_training_row).withColumn(
        "label", log("size_bytes")
    )
    log_size = fit_linear(
        train_df, list(features), LinearRegression(solver="normal", regParam=1e-4)
    )
    if log_size is None:
        log_size = lit(dataset.metrics["typical"] or 0.0)
    estimate = when(col("item_count") == 0, 0.0).otherwise(
        exp(least(log_size, lit(_MAX_LOG_SIZE)))
    )
    estimates_df = dataset.rows.select(
        "mailbox_guid", "size_bytes", "held_out", estimate.alias("estimated_bytes")
    )

    metrics_df = estimates_df.filter("held_out AND size_bytes > 0").selectExpr(
        "count(*) AS mailboxes",
        "avg(int(estimated_bytes / size_bytes BETWEEN 0.5 AND 2)) AS within_factor_two",
    )
    return publish_scores(
        target, ESTIMATE_TABLE, estimates_df, metrics_df.first().asDict()
    )


def _build_features() -> dict:
    """Build the feature columns. Item count dominates, so other metrics get interaction terms for when it is null."""
    item_count_missing = indicator(isnull("item_count"))
    features = {
        "log_items": log_scale("item_count"),
        "uncounted": item_count_missing,
        "archive": indicator(col("is_archive")),
    }
    for name in ("deleted_item_count", "deleted_bytes", "associated_item_count"):
        features[f"log_{name}"] = log_scale(name)
        features[f"no_{name}"] = 1 - indicator(col(name) > 0)
        features[f"log_{name}_if_uncounted"] = (
            features[f"log_{name}"] * item_count_missing
        )
        features[f"no_{name}_if_uncounted"] = (
            features[f"no_{name}"] * item_count_missing
        )
    return features
