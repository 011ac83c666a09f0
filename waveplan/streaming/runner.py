"""Run streaming queries that write each micro-batch to warehouse tables exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from waveplan.session import default_settings
from waveplan.sources.scratch import Stored
from waveplan.sources.warehouse import TableVersion, Warehouse

# State holds a key for every grant or edit ever seen, so keep it on disk. Session settings take precedence.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Sink:
    """A stream's output table. `load` (e.g. `load_upsert`) writes each batch after the optional `rows` transform."""

    table: str
    load: Callable[..., TableVersion]
    rows: Callable[[DataFrame], DataFrame] | None = None


def run_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    sinks: Sequence[Sink],
    interval: str | None = None,
) -> None:
    """Write each micro-batch of changed rows to the sinks in order, until all available files are processed.

    With an `interval` such as `"5 minutes"`, poll for new files until the query is stopped. Writes are
    idempotent: each table commits the batch ID atomically with the rows, and the batch is skipped if Spark
    replays it after a failure.
    """
    batch_id_key = f"{stream_name}_batch"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        pending_sinks = [
            sink
            for sink in sinks
            if warehouse.current(sink.table).notes.get(batch_id_key, -1) < batch_id
        ]
        if len(pending_sinks) == 1 and pending_sinks[0].rows is None:
            pending_sinks[0].load(
                warehouse,
                pending_sinks[0].table,
                batch_df,
                notes={batch_id_key: batch_id},
            )
            return
        # Materializing the batch updates the state exactly once, regardless of the number of sinks, and lets their
        # joins use adaptive query execution, which is disabled in stateful queries.
        materialized_batch = Stored(batch_df, read_with=warehouse.spark)
        for sink in pending_sinks:
            output_df = (
                sink.rows(materialized_batch.rows)
                if sink.rows
                else materialized_batch.rows
            )
            sink.load(warehouse, sink.table, output_df, notes={batch_id_key: batch_id})
        materialized_batch.discard()

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", warehouse.path(f"_streams/{stream_name}"))
        .trigger(**{"processingTime": interval} if interval else {"availableNow": True})
    )
    with default_settings(warehouse.spark, _STATE_STORE_CONFIG):
        query = writer.start()
    query.awaitTermination()


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch in which it first arrives.

    `dropDuplicates` shuffles every duplicate of a row to one task, whereas partial aggregation combines them before
    the shuffle. A row is new if all its occurrences so far have the same batch timestamp.
    """
    timestamped_df = stream_df.withColumn("_batch_time", current_timestamp())
    flagged_df = timestamped_df.groupBy(*stream_df.columns).agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    )
    return flagged_df.filter("_is_new").drop("_is_new")
