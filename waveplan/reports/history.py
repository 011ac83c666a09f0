"""History of the wave assignments requested by planners."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from waveplan.operators.ordering import assign_range_ids, with_preceding_aggregates
from waveplan.operators.waves import get_valid_edits
from waveplan.sources.exports import Source, read_table


def wave_assignment_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user's requested waves as contiguous validity periods (SCD Type 2).

    Consecutive edits to the same wave form one period. A runaway script can skew most of the edits onto one
    user, so no window is partitioned by user alone.
    """
    order_by = ["edited_at", "edit_id"]
    partition_by = ["guid"]
    edits = assign_range_ids(
        get_valid_edits(read_table(spark, source, "wave_edits")).drop("edit_kind"),
        order_by,
        partition_by,
    )
    with_previous = with_preceding_aggregates(
        edits, order_by, partition_by, maxima={"previous": struct(*order_by, "wave")}
    )
    flagged_edits = with_previous.withColumn(
        "opens", expr("int(NOT wave <=> previous.wave)")
    ).drop("previous")
    numbered_edits = with_preceding_aggregates(
        flagged_edits, order_by, partition_by, sums={"earlier_periods": col("opens")}
    )

    # Map each edit to its own period. An edit that starts a period also supplies the previous period's `valid_to`.
    edit_periods = numbered_edits.selectExpr(
        "*",
        "earlier_periods + opens AS own_period",
        "explode(sequence(greatest(earlier_periods, 1), earlier_periods + opens)) AS period",
    )
    periods = edit_periods.groupBy("guid", "period").agg(
        expr(
            "min(struct(edited_at, edit_id, wave, planner)) FILTER (WHERE period = own_period) AS first_edit"
        ),
        expr("min(edited_at) FILTER (WHERE period < own_period) AS valid_to"),
        expr("count_if(period = own_period) AS edit_count"),
    )
    return periods.selectExpr(
        "guid AS object_guid",
        "int(period) AS version_no",
        "first_edit.wave",
        "first_edit.edited_at AS valid_from",
        "valid_to",
        "first_edit.planner",
        "edit_count",
    )
