"""Row numbers and running totals over groups of any size.

A window sorts each group in a single task, and one wave or high-volume user may account for a third of all
rows. To handle this skew, rows are range-partitioned and windows run within each range. Each range's results
are then offset by the totals of the preceding ranges.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from waveplan.sources.scratch import materialize

RANGE_ID_COLUMN = "_slice"

SortKeys = Sequence[Column | str]


def assign_range_ids(
    df: DataFrame, order: SortKeys, group: Sequence[str] = ()
) -> DataFrame:
    """Range-partition by `group` and `order`, adding a `RANGE_ID_COLUMN` that is non-decreasing in that order.

    Range boundaries are sampled, so the result is materialized to keep them stable across reads.
    """
    return materialize(
        df.repartitionByRange(*group, *order).withColumn(
            RANGE_ID_COLUMN, spark_partition_id()
        )
    )


def with_preceding_aggregates(
    partitioned: DataFrame,
    order: SortKeys,
    group: Sequence[str] = (),
    sums: dict[str, Column] | None = None,
    maxima: dict[str, Column] | None = None,
) -> DataFrame:
    """Add running sums (initially 0) and maxima (initially null) over the preceding rows in each group.

    `partitioned` must come from `assign_range_ids` with the same `order` and `group`.
    """
    sums, maxima = sums or {}, maxima or {}
    values = sums | maxima
    agg_funcs = dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)
    # Struct equality treats null fields as equal, which makes the join on the group key null-safe.
    df = partitioned.withColumn("_group", struct(*group) if group else lit(0))

    preceding_ranges = (
        Window.partitionBy("_group")
        .orderBy(RANGE_ID_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        df.groupBy("_group", RANGE_ID_COLUMN)
        .agg(
            *(
                agg_func(values[name]).alias(name)
                for name, agg_func in agg_funcs.items()
            )
        )
        .select(
            "_group",
            RANGE_ID_COLUMN,
            count("*").over(preceding_ranges).alias("_earlier_slices"),
            *(
                agg_func(name).over(preceding_ranges).alias(f"_carried_{name}")
                for name, agg_func in agg_funcs.items()
            ),
        )
        .filter("_earlier_slices > 0")
    )
    # Only a range's first group can start in an earlier range, so `offsets` has at most one row per range.
    joined = df.join(broadcast(offsets), ["_group", RANGE_ID_COLUMN], "left")

    preceding_rows = (
        Window.partitionBy(*group, RANGE_ID_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_sums = {
        name: zeroifnull(F.sum(value).over(preceding_rows))
        + zeroifnull(f"_carried_{name}")
        for name, value in sums.items()
    }
    running_maxima = {
        name: greatest(F.max(value).over(preceding_rows), f"_carried_{name}")
        for name, value in maxima.items()
    }
    return joined.select(
        *partitioned.columns,
        *(value.alias(name) for name, value in (running_sums | running_maxima).items()),
    )


def with_row_number(
    df: DataFrame,
    name: str,
    order: SortKeys,
    group: Sequence[str] = (),
    sums: dict[str, Column] | None = None,
) -> DataFrame:
    """Add consecutive 1-based row numbers within each group, optionally with `sums` over the preceding rows."""
    partitioned = assign_range_ids(df, order, group)
    numbered = with_preceding_aggregates(
        partitioned, order, group, sums={name: lit(1)} | (sums or {})
    )
    return numbered.withColumn(name, col(name) + 1).drop(RANGE_ID_COLUMN)
