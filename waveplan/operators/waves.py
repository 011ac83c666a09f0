"""Query and update the wave plan, a manually maintained table with zero or more rows per user."""

from decimal import Decimal, InvalidOperation

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, lit, struct, when

from waveplan.functions.text import key
from waveplan.operators.frames import skew_join, with_keys
from waveplan.schemas import WAVE

MAX_WAVE = Decimal("9.99")

# Default wave for single-wave jobs.
DEFAULT_WAVE = Decimal("4.00")

WaveNumber = Decimal | int | float | str


def parse_wave_number(wave: WaveNumber) -> Decimal:
    """Parse a wave number, raising `ValueError` instead of rounding if the plan cannot represent it exactly."""
    try:
        number = Decimal(str(wave))
        is_valid = abs(number) <= MAX_WAVE and number == number.quantize(MAX_WAVE)
    except InvalidOperation:
        is_valid = False
    if not is_valid:
        raise ValueError(
            f"a wave has two decimals and lies within -{MAX_WAVE} to {MAX_WAVE}, unlike {wave!r}"
        )
    return number


def wave_literal(wave: WaveNumber) -> Column:
    """Return the result of `parse_wave_number` as a literal column."""
    return lit(parse_wave_number(wave)).cast(WAVE)


def keyed_plan(plan: DataFrame) -> DataFrame:
    """Return every assignment as `guid` and `wave`."""
    return plan.select(key("object_guid").alias("guid"), "wave")


def first_waves(plan: DataFrame) -> DataFrame:
    """Return the earliest `wave` per planned `guid`, which is when the user actually migrates."""
    return keyed_plan(plan).groupBy("guid").agg(F.min("wave").alias("wave"))


def wave_sets(plan: DataFrame) -> DataFrame:
    """Collect the distinct `waves` per planned `guid`. The set is bounded by the wave type's 1999 values."""
    return keyed_plan(plan).groupBy("guid").agg(collect_set("wave").alias("waves"))


def count_assignments(plan: DataFrame) -> DataFrame:
    """Count plan rows per `guid` and `wave`, as `row_count`."""
    return keyed_plan(plan).groupBy("guid", "wave").agg(count("*").alias("row_count"))


def wave_members(plan: DataFrame, wave: WaveNumber) -> DataFrame:
    """Return the distinct `guid` values assigned to this exact wave."""
    return (
        keyed_plan(plan)
        .filter(col("wave") == wave_literal(wave))
        .select("guid")
        .distinct()
    )


def join_waves(keyed: DataFrame, plan: DataFrame) -> DataFrame:
    """Left join the plan on `guid`, producing one row per assignment. Unassigned users get a null `wave`."""
    return skew_join(keyed, keyed_plan(plan), "guid", "left")


def filter_edges_in_wave(
    edges: DataFrame, members: DataFrame, endpoint_col: str
) -> DataFrame:
    """Keep edges whose `endpoint_col` is in `wave_members`."""
    return with_keys(edges, members.toDF(endpoint_col), endpoint_col)


def filter_edges_outside_wave(
    edges: DataFrame, members: DataFrame, endpoint_col: str
) -> DataFrame:
    """Keep edges whose `endpoint_col` is non-null and not in `wave_members`."""
    return skew_join(
        edges.filter(col(endpoint_col).isNotNull()),
        members.toDF(endpoint_col),
        endpoint_col,
        "left_anti",
    )


def move_to_wave(plan: DataFrame, users: DataFrame, wave: WaveNumber) -> DataFrame:
    """Reassign all plan rows for the given `object_guid`s to `wave`. Users missing from the plan are not inserted."""
    updates = (
        users.select(key("object_guid").alias("guid"))
        .distinct()
        .withColumn("new_wave", wave_literal(wave))
    )
    joined = skew_join(
        plan.withColumn("guid", key("object_guid")), updates, "guid", "left"
    )
    return joined.select("object_guid", coalesce("new_wave", "wave").alias("wave"))


def edit_rejection_reason() -> Column:
    """Return the rejection reason for a planner's edit, or null if the edit is valid."""
    is_known_kind = coalesce(key("edit_kind").isin("set", "add"), lit(False))
    return when(~is_known_kind, "edit_kind: unknown").when(
        col("wave").try_cast(WAVE).isNull(), "wave: range"
    )


def get_valid_edits(edits: DataFrame) -> DataFrame:
    """Return valid edits, deduplicated and keyed by `guid`. Redelivered edits are identical in all columns."""
    return (
        edits.filter(edit_rejection_reason().isNull())
        .select(
            key("object_guid").alias("guid"),
            "edit_id",
            key("edit_kind").alias("edit_kind"),
            col("wave").try_cast(WAVE).alias("wave"),
            "edited_at",
            "planner",
        )
        .distinct()
    )


def replay_edits(assignments: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply `get_valid_edits` output to `count_assignments` output, ordered by `edited_at` and `edit_id`.

    `add` appends a row, and `set` reassigns all of the user's existing rows. Only the latest `set` per user
    therefore matters: earlier rows take its wave, and later rows keep the wave they were added with.
    This needs a single aggregation instead of processing each user's edits sequentially.
    """
    edit_order = struct("edited_at", "edit_id")
    latest_set_edits = (
        edits.filter("edit_kind = 'set'")
        .groupBy("guid")
        .agg(F.max(struct(edit_order.alias("moment"), "wave")).alias("last_set"))
    )
    added = edits.filter("edit_kind = 'add'").select(
        "guid", "wave", lit(1).alias("row_count"), edit_order.alias("added")
    )
    joined = skew_join(
        assignments.unionByName(added, allowMissingColumns=True),
        latest_set_edits,
        "guid",
        "left",
    )
    keeps_wave = col("last_set").isNull() | (col("added") > col("last_set.moment"))
    wave = when(keeps_wave, col("wave")).otherwise(col("last_set.wave"))
    return joined.groupBy("guid", wave.alias("wave")).agg(
        F.sum("row_count").alias("row_count")
    )
