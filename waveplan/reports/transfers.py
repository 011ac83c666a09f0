"""Transfer volumes, batches and pilot samples for each migration wave."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    expr,
    isnull,
    lit,
    row_number,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)

from waveplan.functions.sizes import GIGABYTE
from waveplan.functions.text import key
from waveplan.operators.frames import skew_join
from waveplan.operators.mailboxes import (
    ONPREM_ORG,
    keyed_users,
    aggregate_mailbox_usage,
    onprem_guids,
    onprem_mailboxes,
)
from waveplan.operators.ordering import with_row_number
from waveplan.operators.waves import first_waves
from waveplan.sources.exports import Source, read_tables
from waveplan.sources.loads import load_partitioned
from waveplan.sources.warehouse import Target, open_warehouse

TRANSFER_TABLE = "transfer_lists"

# Pilot sampling splits the 64-bit hashes into 2**12 equal-width buckets, which are ranked separately.
_TICKET_RANGE_BITS = 12


def mailboxes_to_move(
    spark: SparkSession, source: Source, organization: str
) -> DataFrame:
    """Return master users with an on-premises mailbox, with `wave`, `size_bytes` and `item_count` where known."""
    users, recipients, stats, plan = read_tables(
        spark, source, "master_users", "recipients", "mailbox_stats", "wave_members"
    )
    owners = (
        keyed_users(
            users, "object_guid", key("ms_exch_mailbox_guid").alias("mailbox_guid")
        )
        .join(onprem_guids(recipients, organization), "guid", "left_semi")
        .join(first_waves(plan), "guid", "left")
    )
    owners_with_usage = skew_join(
        owners, aggregate_mailbox_usage(stats), "mailbox_guid", "left"
    )
    return owners_with_usage.select("object_guid", "wave", "size_bytes", "item_count")


def wave_size_summary(
    spark: SparkSession, source: Source, organization: str = ONPREM_ORG
) -> DataFrame:
    """Return mailbox, item and byte totals per wave, with a running total of bytes.

    Unassigned mailboxes come last in the running total.
    """
    totals = (
        mailboxes_to_move(spark, source, organization)
        .groupBy("wave")
        .agg(
            count("*").alias("mailbox_count"),
            count_if(isnull("size_bytes")).alias("unsized_count"),
            F.sum(zeroifnull("item_count")).alias("total_items"),
            F.sum(zeroifnull("size_bytes")).alias("total_bytes"),
            F.max("size_bytes").alias("largest_bytes"),
        )
    )
    # An unpartitioned window is safe here: there is one row per wave, so at most 2000 rows.
    cumulative_window = Window.orderBy(asc_nulls_last("wave"))
    return totals.withColumn(
        "cumulative_bytes", F.sum("total_bytes").over(cumulative_window)
    )


def wave_transfer_batches(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    batch_gb: int = 500,
    organization: str = ONPREM_ORG,
) -> DataFrame:
    """Split each wave into batches of about `batch_gb` GB, largest mailboxes first.

    The result is written to the warehouse, partitioned by wave.
    """
    assigned = mailboxes_to_move(spark, source, organization).filter("wave IS NOT NULL")
    ranked = with_row_number(
        assigned.select(
            "object_guid", "wave", zeroifnull("size_bytes").alias("size_bytes")
        ),
        "move_order",
        order=[desc("size_bytes"), "object_guid"],
        group=["wave"],
        sums={"bytes_before": col("size_bytes")},
    )
    batches = ranked.withColumn(
        "batch_no", expr(f"bytes_before DIV {int(batch_gb * GIGABYTE)} + 1")
    )
    warehouse = open_warehouse(spark, target)
    return warehouse.read(
        load_partitioned(warehouse, TRANSFER_TABLE, batches, "wave")
    ).select(*batches.columns)


def pilot_sample(
    spark: SparkSession,
    source: Source,
    percent: int = 2,
    seed: int = 0,
    organization: str = ONPREM_ORG,
) -> DataFrame:
    """Return a stratified sample for the pilot migration: `percent` of each wave and mailbox type, rounded up.

    The mailboxes with the lowest seeded GUID hashes are selected, so the sample does not depend on row order.
    Row counts per hash bucket identify the buckets that contain sampled rows, and only those are sorted.
    """
    recipients, plan = read_tables(spark, source, "recipients", "wave_members")
    hashed_mailboxes = (
        onprem_mailboxes(recipients, organization)
        .groupBy("guid")
        .agg(F.min(key("recipient_type_details")).alias("recipient_type_details"))
        .join(first_waves(plan), "guid", "left")
        .select(
            "guid",
            struct("wave", "recipient_type_details").alias("stratum"),
            xxhash64(lit(seed), "guid").alias("ticket"),
        )
        .withColumn("ticket_range", shiftright("ticket", 64 - _TICKET_RANGE_BITS))
    )
    stratum_window = Window.partitionBy("stratum")
    selected_buckets = (
        hashed_mailboxes.groupBy("stratum", "ticket_range")
        .count()
        .withColumn("stratum_size", F.sum("count").over(stratum_window))
        .withColumn(
            "ahead",
            F.sum("count").over(stratum_window.orderBy("ticket_range")) - col("count"),
        )
        .withColumn("quota", expr(f"ceil(stratum_size * {percent}BD / 100)"))
        .filter("ahead < quota")
    )
    bucket_window = Window.partitionBy("stratum", "ticket_range").orderBy(
        "ticket", "guid"
    )
    return (
        hashed_mailboxes.join(selected_buckets, ["stratum", "ticket_range"])
        .withColumn("pick_no", col("ahead") + row_number().over(bucket_window))
        .filter("pick_no <= quota")
        .select(
            "stratum.*", "pick_no", "stratum_size", col("guid").alias("object_guid")
        )
    )
