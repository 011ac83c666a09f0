"""Fast approximate reports. Each task shuffles fixed-size sketches instead of its rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from waveplan.functions.sizes import byte_count
from waveplan.functions.text import key
from waveplan.operators.grants import delegation_edges, join_endpoint
from waveplan.operators.waves import first_waves
from waveplan.sources.exports import Source, read_table, read_tables

# 2**15 HyperLogLog registers give a standard error of 0.6 percent.
_REGISTER_BITS = 15

# A percentile's relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000

# A frequent-items sketch that tracks k items has an error below 3 N / k. Tracking this many items per
# potential heavy hitter keeps the error under a quarter of the threshold.
_TRACKED_PER_HEAVY_TRUSTEE = 12

# Pre-aggregate the per-task sketches into this many groups so that no single task has to merge them all.
_MERGE_GROUPS = 64


def approx_wave_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct trustees with access to each wave's mailboxes, per wave and cumulatively."""
    permissions, plan = read_tables(
        spark, source, "mailbox_permissions", "wave_members"
    )
    grants = join_endpoint(
        delegation_edges(permissions).select("trustee", "target"),
        first_waves(plan),
        "target",
    )
    wave_sketches = grants.groupBy(col("target_wave").alias("wave")).agg(
        count("*").alias("grant_count"),
        hll_sketch_agg(xxhash64("trustee"), _REGISTER_BITS).alias("sketch"),
    )
    # An unpartitioned window is safe here: one row per wave means at most 1999 rows.
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("wave"))
    return wave_sketches.select(
        "wave",
        "grant_count",
        hll_sketch_estimate("sketch").alias("trustees"),
        hll_sketch_estimate(cumulative_sketch).alias("cumulative_trustees"),
    )


def approx_size_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate p50, p90 and p99 mailbox sizes per database and overall, to plan transfer times."""
    sizes = (
        read_table(spark, source, "mailbox_stats")
        .filter("disconnect_reason IS NULL")
        .select(
            key("database_name").alias("database_name"),
            byte_count("total_item_size").alias("size_bytes"),
        )
        .filter("size_bytes IS NOT NULL")
    )
    percentiles = percentile_approx(
        "size_bytes", [0.5, 0.9, 0.99], _PERCENTILE_ACCURACY
    )
    summary = sizes.rollup("database_name").agg(
        (grouping("database_name") == 1).alias("is_total"),
        count("*").alias("row_count"),
        *(
            percentiles[i].alias(f"p{percent}_bytes")
            for i, percent in enumerate((50, 90, 99))
        ),
        F.max("size_bytes").alias("max_bytes"),
    )
    return summary.select(
        "is_total",
        "database_name",
        "row_count",
        "p50_bytes",
        "p90_bytes",
        "p99_bytes",
        "max_bytes",
    )


def approx_heavy_trustees(
    spark: SparkSession, source: Source, one_in: int = 1000
) -> DataFrame:
    """Find trustees holding at least 1 / `one_in` of all grants, such as service accounts, in a single scan.

    There are no false negatives, and no trustee with less than half that share is returned.
    """
    max_items_tracked = one_in * _TRACKED_PER_HEAVY_TRUSTEE
    grants = read_table(spark, source, "mailbox_permissions").filter(
        "trustee_object_guid IS NOT NULL"
    )
    sketches = (
        grants.withColumns(
            {
                "trustee": key("trustee_object_guid"),
                "group": spark_partition_id() % _MERGE_GROUPS,
            }
        )
        .groupBy("group")
        .agg(
            expr(f"approx_top_k_accumulate(trustee, {max_items_tracked}) AS sketch"),
            count("*").alias("grants"),
        )
    )
    # Group by a constant so that empty input yields no rows; Spark cannot combine sketches from an empty scan.
    merged_sketch = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("grants").alias("total_grants"),
    )
    top_trustees = merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {2 * one_in})) AS (trustee_object_guid, estimated_grants)",
        "total_grants",
    )
    # The sketch never underestimates the true count.
    return top_trustees.filter(col("estimated_grants") * one_in >= col("total_grants"))
