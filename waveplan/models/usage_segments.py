"""Mailbox segmentation by usage, so that each wave can mix light and heavy users."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    lit,
    log1p,
    stddev_pop,
)

from waveplan.operators.mailboxes import aggregate_mailbox_usage
from waveplan.sources.exports import Source, read_table
from waveplan.sources.scratch import Stored

_USAGE_METRICS = ("size_bytes", "item_count", "deleted_item_count")


def mailbox_usage_segments(
    spark: SparkSession, source: Source, segments: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster mailboxes with k-means on log-scaled, standardized size, item count and deleted item count.

    Segments are numbered from 1 by ascending mean size. Mailboxes with a null or negative metric are excluded.
    """
    usage_df = aggregate_mailbox_usage(
        read_table(spark, source, "mailbox_stats")
    ).select("mailbox_guid", *_USAGE_METRICS)
    valid_usage = Stored(
        usage_df.filter(" AND ".join(f"{name} >= 0" for name in _USAGE_METRICS)),
        **{f"mean_{name}": avg(log1p(name)) for name in _USAGE_METRICS},
        **{f"deviation_{name}": stddev_pop(log1p(name)) for name in _USAGE_METRICS},
    )
    stats = valid_usage.metrics
    scaled_features = [
        (log1p(name) - stats[f"mean_{name}"]) / stats[f"deviation_{name}"]
        for name in _USAGE_METRICS
        if stats[f"deviation_{name}"]
    ]
    if not scaled_features:
        return valid_usage.rows.withColumn("segment", lit(1))

    features_df = valid_usage.rows.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    clustered_df = (
        KMeans(k=segments, seed=seed, maxIter=50, tol=1e-3)
        .fit(features_df)
        .transform(features_df)
    )
    sorted_clusters = sorted(
        clustered_df.groupBy("prediction").agg(avg("size_bytes")).collect(),
        key=lambda row: row[::-1],
    )
    segment = array_position(
        lit([row["prediction"] for row in sorted_clusters]), col("prediction")
    ).cast("int")
    return clustered_df.select(*valid_usage.rows.columns, segment.alias("segment"))
