"""Edit the stored wave plan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from waveplan import schemas
from waveplan.functions.conversions import exceeds_width
from waveplan.functions.text import key
from waveplan.operators.constraints import REASON_COLUMN, screen
from waveplan.operators.waves import (
    DEFAULT_WAVE,
    WaveNumber,
    move_to_wave,
    wave_literal,
    parse_wave_number,
)
from waveplan.plans.staging import WAVE_TABLE
from waveplan.sources.deliveries import read_validated_table
from waveplan.sources.exports import Source, read_table
from waveplan.sources.loads import load_initial, load_replace, load_screened
from waveplan.sources.warehouse import Target, TableVersion, Warehouse, open_warehouse

_PROCESSED_EDITS = "_taken_edits"

# GUIDs are stored exactly as entered, including trailing spaces, which do not count toward the width limit.
_ASSIGNMENT_SCHEMA = schemas.table(
    schemas.columns(schemas.TEXT, "object_guid", required=True),
    [schemas.WAVE_MEMBERS["wave"]],
)


def seed_plan(warehouse: Warehouse, source: Source) -> TableVersion:
    """Seed the wave plan from the source's `wave_members`, unless the warehouse already has a plan."""
    return load_initial(
        warehouse,
        WAVE_TABLE,
        schemas.WAVE_MEMBERS,
        lambda: read_validated_table(warehouse.spark, source, "wave_members"),
    )


def set_wave(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    wave: WaveNumber = DEFAULT_WAVE,
    guids: DataFrame | list[str] | None = None,
) -> DataFrame:
    """Move all assignments of the given users to `wave` and return the stored plan.

    `guids` is a list or a DataFrame with an `object_guid` column. It defaults to the users in the planners'
    `set` edits for that wave. Users without an existing assignment are not added.
    """
    new_wave = wave_literal(wave)
    if guids is None:
        guids = _read_edits(spark, source, "set").filter(col("wave") == new_wave)
    elif not isinstance(guids, DataFrame):
        guids = spark.createDataFrame([(guid,) for guid in guids], "object_guid string")
    warehouse = open_warehouse(spark, target)
    plan = warehouse.read(seed_plan(warehouse, source))
    return warehouse.read(
        load_replace(warehouse, WAVE_TABLE, move_to_wave(plan, guids, wave))
    )


def add_wave_members(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    assignments: DataFrame | dict[str, WaveNumber] | None = None,
) -> DataFrame:
    """Append assignments to the stored plan and return it. Rows whose wave or GUID fails validation are quarantined.

    `assignments` is a DataFrame of `object_guid` and `wave`, or a dict of GUIDs to wave numbers that `set_wave`
    accepts. There is no check that a user exists or is unassigned. The default is the planners' `add` edits, which
    are marked as processed in the same commit that appends them, so a rerun applies only new edits.
    """
    warehouse = open_warehouse(spark, target)
    plan, metadata = seed_plan(warehouse, source), {}
    if assignments is None:
        edits = (
            _read_edits(spark, source, "add")
            .select("edit_id", "object_guid", "wave")
            .distinct()
        )
        processed_folders = plan.notes.get("taken_edits", [])
        new_folder = warehouse.new_data_folder(_PROCESSED_EDITS)
        edits.join(
            warehouse.scan(edits.schema, processed_folders), "edit_id", "left_anti"
        ).write.parquet(warehouse.path(new_folder))
        assignments, metadata = warehouse.scan(edits.schema, [new_folder]), {
            "taken_edits": [*processed_folders, new_folder]
        }
    elif not isinstance(assignments, DataFrame):
        assignment_rows = [
            (guid, parse_wave_number(wave)) for guid, wave in assignments.items()
        ]
        assignments = spark.createDataFrame(
            assignment_rows, _ASSIGNMENT_SCHEMA.toNullable()
        )
    width_violation = when(
        expr(exceeds_width("rtrim(object_guid)", schemas.GUID_WIDTH)),
        "object_guid: width",
    )
    validated = screen(
        assignments.withColumns(
            {"requested_wave": col("wave"), REASON_COLUMN: width_violation}
        ),
        _ASSIGNMENT_SCHEMA,
    )
    return warehouse.read(
        load_screened(warehouse, plan, validated, keep=plan.folders, notes=metadata)
    )


def _read_edits(spark: SparkSession, source: Source, edit_kind: str) -> DataFrame:
    return read_table(spark, source, "wave_edits").filter(key("edit_kind") == edit_kind)
