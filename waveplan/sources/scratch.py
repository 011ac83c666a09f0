"""Materialization of intermediate results in the cluster's shared checkpoint folder.

A materialized result survives executor loss and truncates the lineage of an iterative job. Unlike
`DataFrame.checkpoint`, it also gives the next step accurate size statistics: Spark broadcasts it only
while it is small, and size estimates do not compound across iterations.
"""

import re
import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from waveplan.session import WIDE_TABLE_SETTINGS, default_settings
from waveplan.sources.files import resolve_path

# Materializations created so far by the innermost `@tidy` function running in this thread.
_scoped_materializations: ContextVar[list["Stored"]] = ContextVar("own_steps")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path below `spark.checkpoint.dir`. Only a single-process session may leave that unset."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="waveplan-"))
        root = context.getCheckpointDir()
    return f"{root.rstrip('/')}/waveplan-{context.applicationId}/{prefix}-{uuid.uuid4().hex}"


def write_with_metrics(df: DataFrame, folder: str, metrics: dict[str, Column]) -> dict:
    """Write `df` to a new Parquet folder and compute aggregate metrics in the same pass."""
    if not metrics:
        df.write.parquet(folder)
        return {}
    observation = Observation()
    df.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    ).write.parquet(folder)
    return observation.get


class Stored:
    """A DataFrame materialized in its own scratch folder, with the requested `metrics`.

    The previous iteration, if passed as `replaces`, is deleted after the write. The data is read back by the
    session that wrote it, unless another is passed as `read_with`.
    """

    def __init__(
        self,
        df: DataFrame,
        replaces: "Stored | None" = None,
        read_with: SparkSession | None = None,
        **metrics: Column,
    ):
        self._spark = read_with or df.sparkSession
        self.folder = new_scratch_path(self._spark, "step")
        self.metrics = write_with_metrics(df, self.folder, metrics)
        self.rows = self._spark.read.schema(df.schema).parquet(self.folder)
        _scoped_materializations.get([]).append(self)
        if replaces:
            replaces.discard()

    def discard(self) -> None:
        """Delete the scratch folder. Call this only when `rows` will not be read again."""
        file_system, path = resolve_path(self._spark, self.folder)
        file_system.delete(path, True)


def tidy(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to clean up the materializations it creates, except those that its result scans."""

    @wraps(compute)
    def wrapper(*args, **kwargs) -> DataFrame:
        materializations: list[Stored] = []
        token = _scoped_materializations.set(materializations)
        try:
            result = compute(*args, **kwargs)
        finally:
            _scoped_materializations.reset(token)
        scanned_folders = {uri.split("/")[-2] for uri in result.inputFiles()}
        for materialization in materializations:
            if materialization.folder.split("/")[-1] in scanned_folders:
                _scoped_materializations.get([]).append(materialization)
            else:
                materialization.discard()
        return result

    return wrapper


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage and return a DataFrame that reads it back, avoiding recomputation."""
    return Stored(df).rows


def materialize_wide(df: DataFrame) -> DataFrame:
    """Materialize a small result computed over every column of a wide table, using `WIDE_TABLE_SETTINGS`."""
    with default_settings(df.sparkSession, WIDE_TABLE_SETTINGS):
        return materialize(df)


def read_materialized_parts(parts: list[Stored]) -> DataFrame:
    """Read several materializations with the same schema in a single scan."""
    first_df = parts[0].rows
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(part.folder for part in parts)
    )
