"""Helpers for reading feeds as streams and processing their micro-batches exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from tillhouse.schemas import Schema, to_ddl
from tillhouse.session import configure_session, preferring
from tillhouse.sources.storage import Location
from tillhouse.sources.warehouse import Warehouse

# A backlog is processed in micro-batches of this size.
MAX_BATCH_BYTES = 8 * 1024**3

# Late rows must not be dropped, so state never expires. RocksDB keeps it on disk, off the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class LostCheckpointError(RuntimeError):
    """Raised when tables contain batches from a stream whose checkpoint is missing or replaced."""


def read_feed_stream(
    spark: SparkSession,
    source_dir: str,
    schema: Schema,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read the Parquet files under a directory as a stream. Files must be immutable."""
    reader = configure_session(spark).readStream.schema(to_ddl(schema))
    reader.options(recursiveFileLookup="true", maxBytesPerTrigger=max_batch_bytes)
    return reader.parquet(source_dir)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    `dropDuplicates` would send all duplicates of a row to one task; partial aggregation combines
    them before the shuffle. In a stream, `current_timestamp()` is the batch timestamp, so an
    updated row is new if and only if all of its duplicates have the same batch timestamp.
    """
    timestamped = stream.withColumn("_batch", current_timestamp())
    is_new = (F.min("_batch") == F.max("_batch")).alias("_is_new")
    return (
        timestamped.groupBy(*stream.columns)
        .agg(is_new)
        .filter("_is_new")
        .drop("_is_new")
    )


def start_job(
    stream: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    process_batch: Callable[[DataFrame, str], object],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Call `process_batch(batch_df, batch_id)` per micro-batch, resuming from the job's checkpoint.

    With a `trigger_interval` such as "5 minutes" the job keeps running; without one it processes
    all available data and stops. On restart Spark replays the uncommitted batch with the same ID,
    and table writes are idempotent per batch ID. A new checkpoint would reuse those IDs for
    different rows, so it is rejected with `LostCheckpointError`.
    """
    spark = warehouse.spark
    checkpoint = warehouse.path(f"streams/{job_name}/checkpoint")
    checkpoint_metadata = Location(spark, f"{checkpoint}/metadata")
    saved_metadata = Location(spark, warehouse.path(f"state/streams/{job_name}.json"))
    if saved_metadata.read_json() not in (None, checkpoint_metadata.read_json()):
        raise LostCheckpointError(
            f"Restore {checkpoint}, or stream into a new warehouse."
        )
    staging_table = warehouse.table(f"streams/{job_name}/batch", dict(stream.dtypes))

    def stage_and_process(batch_df: DataFrame, epoch_id: int) -> None:
        if not saved_metadata.exists():
            saved_metadata.create_json(checkpoint_metadata.read_json())
        # Materialize the batch so the stateful plan runs once, however often it is read. Reading
        # it back in the main session also provides size statistics and skew join handling.
        staging_table.replace(batch_df)
        process_batch(staging_table.read(), f"{job_name}-{epoch_id:06d}")

    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(stage_and_process)
        .trigger(**trigger)
    )
    with preferring(spark, STATE_SETTINGS):
        return writer.start(checkpointLocation=checkpoint)
