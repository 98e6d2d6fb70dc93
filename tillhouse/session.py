"""Spark session configuration and shared storage for intermediate and scratch tables."""

import os
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.storage import Location

# Required for correct results, so these are always applied.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Accept JSON objects with duplicate keys; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Performance tuning only, so existing cluster settings take precedence.
PREFERRED_SETTINGS = {
    # Split skewed join partitions aggressively, even at the cost of an extra shuffle. Sizes are
    # measured after compression, which understates partitions with many duplicates.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # A task may sort or group its whole input split, which takes about 10x its on-disk size.
    "spark.sql.files.maxPartitionBytes": "32m",
    # Scaled down with the split size so each task still reads the same number of small files.
    "spark.sql.files.openCostInBytes": "1m",
    # Shuffle data expands just as much when grouped, so limit the size of coalesced partitions.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Unlike the default INT96, this encoding has statistics for timestamp predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The JVM does not JIT-compile larger methods, so whole-stage codegen is slower past this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A Python worker needs many times its Arrow batch size in memory, outside the JVM heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

# Shuffle files are not reused once a table is materialized, so clean them up to free disk space.
MATERIALIZE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Static settings that must be set before the session starts.
STARTUP_SETTINGS = {
    # Capturing the Python call site of every column expression doubles plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Merges and iterative jobs reuse more distinct stages than fit in the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_materialized_locations: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()


def create_session(app_name: str = "tillhouse") -> SparkSession:
    """Create a session for a standalone run; master and resources come from `spark-submit`."""
    builder = SparkSession.builder.appName(app_name).config(map=STARTUP_SETTINGS)
    return configure_session(builder.getOrCreate())


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to a running session and return it."""
    defaults = _filter_unset_settings(
        spark, PREFERRED_SETTINGS | _get_parallelism_settings(spark)
    )
    for name, value in (REQUIRED_SETTINGS | defaults).items():
        spark.conf.set(name, value)
    if _is_local_mode(spark):
        _add_package_to_pythonpath(spark)
    return spark


def set_active_session(spark: SparkSession) -> None:
    """Set the calling thread's active session. New threads must call this before caching.

    Otherwise Spark registers the cached plan under its default settings. JSON parsing depends
    on those settings, so the session's queries would never hit the cache for parsed data.
    """
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `settings`, skipping any that are already set on the session."""
    applied_settings = _filter_unset_settings(spark, settings)
    for name, value in applied_settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in applied_settings:
            spark.conf.unset(name)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not _is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillhouse-")
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def get_scratch_dir(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/tillhouse-{uuid.uuid4().hex}"


def create_temp_dir(spark: SparkSession) -> str:
    """Create a temporary directory in shared storage that is deleted on application exit."""
    path = get_scratch_dir(spark)
    location = Location(spark, path)
    location.create_folder()
    location.remove_at_exit()
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Truncate the lineage of `df` by writing it to shared storage, which survives executor loss.

    Unlike a checkpoint, the written table has accurate size statistics. Spark uses these to pick
    join strategies, and in a loop a checkpoint's estimates compound until planning takes longer
    than execution. The output is deleted by `release_materialized` or on application exit.
    """
    spark = df.sparkSession
    path = get_scratch_dir(spark)
    with preferring(spark, MATERIALIZE_SETTINGS):
        df.write.parquet(path, compression="zstd")
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_locations[materialized_df] = Location(spark, path)
    _materialized_locations[materialized_df].remove_at_exit()
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from `materialize`. They must not be read afterwards."""
    for df in dfs:
        _materialized_locations.pop(df).remove()


@contextmanager
def working_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a scratch path in shared storage and delete it when the context exits."""
    path = get_scratch_dir(spark)
    try:
        yield path
    finally:
        Location(spark, path).remove()


def _add_package_to_pythonpath(spark: SparkSession) -> None:
    """Let local Python workers import this package even if it is not installed."""
    environment = spark.sparkContext.environment
    root = str(Path(__file__).parents[1])
    paths = [*filter(None, environment.get("PYTHONPATH", "").split(os.pathsep)), root]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(paths))


def _get_parallelism_settings(spark: SparkSession) -> dict[str, str]:
    """Scale parallelism with core count. Clusters get a minimum, as they may still scale up."""
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = num_cores if _is_local_mode(spark) else max(200, 4 * num_cores)
    settings = {
        "spark.sql.shuffle.partitions": str(num_tasks),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks),
    }
    if _is_local_mode(spark):
        # Listing a few hundred local directories on the driver is faster than launching a job.
        settings["spark.sql.sources.parallelPartitionDiscovery.threshold"] = "1024"
    elif spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        # Start high: AQE can coalesce an aggregation's partitions but cannot split them.
        settings["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = str(
            16 * num_tasks
        )
    return settings


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def _filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    return {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }
