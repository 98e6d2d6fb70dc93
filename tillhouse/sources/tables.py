"""Single-writer tables stored as plain Parquet directories that any tool can read.

Incremental writes take a `batch` ID that makes them idempotent: each batch takes effect once,
no matter how often it is retried.
"""

import re
from collections.abc import Callable, Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_prepend,
    avg,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from tillhouse.operators.joins import (
    bloom_filter_by_keys,
    hint_shuffle_join,
    split_by_keys,
    union_all,
)
from tillhouse.schemas import Schema, conform_to_schema, to_ddl, quoted
from tillhouse.session import preferring
from tillhouse.sources.days import (
    Day,
    to_partition_day,
    collect_days_json,
    parse_days_json,
    get_distinct_days,
    is_on_days,
)
from tillhouse.sources.storage import Location

T = TypeVar("T")

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# Writing many small partitions is bound by file count, not data size, so keep all cores busy.
WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}

# IDs are random strings, which zstd halves in size and Spark's default codec does not compress.
COMPRESSION = "zstd"

# Below this row count a shuffle is cheap, and it spreads the file writes across all cores.
MIN_GROUPED_ROWS = 500_000

# Files averaging at least this many rows are not worth compacting with a shuffle.
MIN_ROWS_PER_FILE = 25_000

# Daily partition directories created by this process. No other directories are ever deleted.
_own_folders: set[str] = set()


class InterruptedBatchError(RuntimeError):
    """A batch was interrupted and must be reapplied before any other write."""


@dataclass(frozen=True)
class Table:
    """An unpartitioned table with an explicit schema. Reads as empty until first written."""

    spark: SparkSession
    path: str
    schema: Schema

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2].removesuffix(".parquet")

    def exists(self) -> bool:
        return Location(self.spark, self.path).exists()

    def read(self) -> DataFrame:
        return self._scan({}).select(*map(quoted, self.schema))

    def replace(self, df: DataFrame) -> None:
        writer = conform_to_schema(df, self.schema).write.option(
            SUCCESS_MARKER_KEY, "true"
        )
        writer.parquet(self.path, mode="overwrite", compression=COMPRESSION)

    def _scan(self, partition_schema: Schema) -> DataFrame:
        schema = self.schema | partition_schema
        if not self.exists():
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(to_ddl(schema)).parquet(self.path)


@dataclass(frozen=True)
class PartitionedTable(Table):
    """A table whose partitions can be overwritten with data derived from the table itself.

    New data is staged next to the table and recorded in a pending manifest before any partition
    is modified. A run interrupted after that point resumes from the staged data.
    """

    def finish_interrupted(self) -> None:
        """Commit the pending batch left by an interrupted run, if any."""
        if pending_manifest := self._pending_note.read_json():
            self._complete(pending_manifest["batch"])

    def clear_staging(self) -> None:
        """Delete all staged data so that no row copies remain in the staging directory."""
        self._refuse_if_interrupted()
        for name in ("rows", "changes", "additions"):
            if Location(self.spark, self._staging(name)).exists():
                self._write_nothing(self._staging(name))

    @property
    def _pending_note(self) -> Location:
        return Location(self.spark, self._staging("pending.json"))

    def _applied_note(self, batch: str) -> Location:
        return Location(
            self.spark, self._staging(f"applied-{_validate_batch_id(batch)}.json")
        )

    def _staging(self, name: str) -> str:
        return f"{self.path}.staging/{name}"

    def _is_new(self, batch: str) -> bool:
        if self._applied_note(batch).exists():
            return False
        self._refuse_if_interrupted(except_for=batch)
        return not self._pending_note.exists()

    def _refuse_if_interrupted(self, except_for: str | None = None) -> None:
        pending_manifest = self._pending_note.read_json()
        if pending_manifest and pending_manifest["batch"] != except_for:
            raise InterruptedBatchError(
                f"Apply batch {pending_manifest['batch']} to {self.path} first."
            )

    def _complete(self, batch: str) -> dict:
        """Commit the pending batch unless it is already applied, and return its manifest."""
        commit_marker = self._applied_note(batch)
        manifest = commit_marker.read_json() or self._pending_note.read_json()
        if not commit_marker.exists():
            self._apply(manifest)
            self._pending_note.rename_to(commit_marker)
        return manifest

    def _apply(self, note: dict) -> None:
        raise NotImplementedError

    def _overwrite_folders(
        self,
        df: DataFrame,
        partition_cols: Sequence[str],
        existing_dirs: Collection[str],
        clustered_df: DataFrame | None = None,
    ) -> None:
        """Overwrite the partitions that receive rows, and clear the rest of `existing_dirs`."""
        root = Location(self.spark, self.path)
        old_files = {
            partition_dir: root.first_entry_of(partition_dir)
            for partition_dir in existing_dirs
        }
        _write_partitions(df, partition_cols, self.path, "dynamic", clustered_df)
        for partition_dir, old_file in old_files.items():
            if old_file and old_file.exists():
                path = f"{self.path}/{partition_dir}"
                if path in _own_folders:
                    _own_folders.remove(path)
                    Location(self.spark, path).remove()
                else:
                    self._write_nothing(path)

    def _write_nothing(self, path: str) -> None:
        """Truncate `path` with an empty partitioned write, leaving no files for readers to list."""
        empty_df = create_empty_df(self.spark, {"part": "int", "value": "int"})
        writer = empty_df.write.options(
            partitionOverwriteMode="static", **{SUCCESS_MARKER_KEY: "false"}
        )
        writer.parquet(path, mode="overwrite", partitionBy="part")


@dataclass(frozen=True)
class AppendTable(PartitionedTable):
    """A table with one partition per batch. Appending a batch again overwrites its partition.

    `layout` defines sub-partitions within each batch, mapping each partition column name to the
    SQL expression that computes it. The resulting values must be safe to use as file names.
    """

    layout: dict[str, str] = field(default_factory=dict)

    def append(
        self, df: DataFrame, batch: str, skip_shuffle: bool | None = None
    ) -> None:
        """Append a batch. Pass the result of `takes_in_place` as `skip_shuffle` if already known."""
        self._refuse_if_interrupted()
        if not self.layout:
            Table(self.spark, self._batch_path(batch), self.schema).replace(df)
            return
        if skip_shuffle is None:
            skip_shuffle = self.takes_in_place(df)
        output_df = self._with_layout(df)
        clustered_df = None
        if skip_shuffle:
            output_df, clustered_df = output_df.limit(0), output_df
        _write_partitions(
            output_df,
            list(self.layout),
            self._batch_path(batch),
            "static",
            clustered_df,
        )

    def takes_in_place(self, df: DataFrame) -> bool:
        """Return whether `df` can be appended without a shuffle. Scans `df` if `layout` is set."""
        return not self.layout or can_skip_shuffle(
            self._with_layout(df), list(self.layout)
        )

    def has_batch(self, batch: str) -> bool:
        """Return whether the batch was fully written."""
        return Location(self.spark, f"{self._batch_path(batch)}/_SUCCESS").exists()

    def read_batch(self, batch: str) -> DataFrame:
        return Table(self.spark, self._batch_path(batch), self.schema).read()

    def read_other_batches(self, batch: str) -> DataFrame:
        return (
            self.read_with_partitions()
            .filter(col("batch") != batch)
            .drop(*self._partitions)
        )

    def read_with_partitions(self) -> DataFrame:
        return self._scan(self._partitions)

    def remove_rows(
        self, flag_rows: Callable[[DataFrame], DataFrame], batch: str
    ) -> None:
        """Delete the rows that `flag_rows` marks as `is_removed`, rewriting their partitions.

        The DataFrame passed to `flag_rows` includes the partition columns.
        """
        if self._is_new(batch):
            df = self.read_with_partitions()
            path_segments = [concat(lit(f"{name}="), name) for name in self._partitions]
            partition_path = concat_ws("/", *path_segments)
            affected_dirs_df = (
                flag_rows(df).filter("is_removed").select(partition_path).distinct()
            )
            affected_dirs = [name for (name,) in affected_dirs_df.collect()]
            if not affected_dirs:
                return
            retained_df = flag_rows(
                df.filter(partition_path.isin(affected_dirs))
            ).filter("is_removed IS NOT TRUE")
            self._staged_rows.replace(retained_df)
            self._pending_note.create_json({"batch": batch, "folders": affected_dirs})
        self._complete(batch)

    @property
    def _partitions(self) -> Schema:
        return dict.fromkeys(["batch", *self.layout], "string")

    @property
    def _staged_rows(self) -> Table:
        return Table(self.spark, self._staging("rows"), self.schema | self._partitions)

    def _apply(self, note: dict) -> None:
        existing_dirs = [
            name
            for name in note["folders"]
            if Location(self.spark, f"{self.path}/{name}").exists()
        ]
        self._overwrite_folders(
            self._staged_rows.read(), list(self._partitions), existing_dirs
        )

    def _with_layout(self, df: DataFrame) -> DataFrame:
        output_df = df.withColumns(
            {name: expr(sql_expr) for name, sql_expr in self.layout.items()}
        )
        return conform_to_schema(
            output_df, self.schema | dict.fromkeys(self.layout, "string")
        )

    def _batch_path(self, batch: str) -> str:
        return f"{self.path}/batch={_validate_batch_id(batch)}"


@dataclass(frozen=True)
class DailyTable(PartitionedTable):
    """A table partitioned by the UTC day of its `time` column."""

    time: str

    def days(self) -> set[Day]:
        """Return the days that have a partition directory, without reading any data files."""
        prefix = f"{self._day}="
        dir_names = Location(self.spark, self.path).names()
        values = [
            name.removeprefix(prefix) for name in dir_names if name.startswith(prefix)
        ]
        return {
            None if value == NULL_PARTITION else date.fromisoformat(value)
            for value in values
        }

    def read_with_day(self) -> DataFrame:
        """Read all rows with the partition column: the `time` column if it is a date, else `day`."""
        return self._scan({self._day: "date"}).select(
            *(self.schema | {self._day: "date"})
        )

    def read_days(self, days: Collection[Day]) -> DataFrame:
        """Read the partitions for `days` without listing the files of other partitions."""
        partition_paths = [
            f"{self.path}/{self._folder(day)}" for day in self.days() & set(days)
        ]
        if not partition_paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(to_ddl(self.schema)).option(
            "basePath", self.path
        )
        return reader.parquet(*sorted(partition_paths)).select(*self.schema)

    def read_since(self, start_date: date) -> DataFrame:
        return self.read_days([day for day in self.days() if day and day >= start_date])

    def locate(self, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the key and time of rows matching `lookup_df`, plus Bloom filter false positives."""
        return bloom_filter_by_keys(
            self.read().select(*keys, self.time), lookup_df, keys
        )

    def read_keys_of(
        self,
        lookup_df: DataFrame,
        keys: Sequence[str],
        located_df: DataFrame | None = None,
    ) -> DataFrame:
        """Read the rows whose key is in `lookup_df`. Intended for keys that span few partitions.

        The table's keys are scanned, but not shuffled, to find the partitions to read. To skip
        that scan, pass `located_df`, a `locate` result that covers at least these keys.
        """
        candidates_df = (
            self.locate(lookup_df, keys) if located_df is None else located_df
        )
        # Use an inner join because Spark would push a semi-join below the Bloom filter.
        key_hashes_df = lookup_df.select(xxhash64(*keys).alias("key_hash")).distinct()
        matched_df = candidates_df.join(
            hint_shuffle_join(key_hashes_df), xxhash64(*keys) == col("key_hash")
        )
        return split_by_keys(
            self.read_days(get_distinct_days(matched_df, self.time)), lookup_df, keys
        )[0]

    def replace(self, df: DataFrame, clustered_df: DataFrame | None = None) -> None:
        """Overwrite the table. Existing rows stay readable until all new rows are written.

        `clustered_df` holds additional rows, already clustered by day, that skip the shuffle.
        """
        self._refuse_if_interrupted()
        self._overwrite(df, self.days(), clustered_df)

    def replace_days(self, df: DataFrame, days: Collection[Day]) -> None:
        """Overwrite the partitions for `days` with their rows from `df`, leaving others untouched.

        `df` must not be derived from this table; use `revise_days` for that.
        """
        self._refuse_if_interrupted()
        self._overwrite_days(df, days)

    def revise_days(
        self,
        df: DataFrame,
        days: Collection[Day],
        batch: str,
        new_df: DataFrame | None = None,
    ) -> set[Day]:
        """Like `replace_days`, but `df` may be derived from this table.

        Rows in `new_df` may fall on any day; those outside `days` are appended as new files.
        Returns the days changed by the batch, including when the batch is retried.
        """
        if self._is_new(batch):
            if new_df is None:
                new_df = create_empty_df(self.spark, self.schema)
                new_row_days = set()
            else:
                new_df, new_row_days = self._stage_changes(new_df, self.schema)
            self._begin(batch, df, set(days), new_df, new_row_days)
        return self._changed_days(self._complete(batch))

    def merge(
        self,
        changes_df: DataFrame,
        keys: Sequence[str],
        batch: str,
        clustered_df: DataFrame | None = None,
    ) -> set[Day]:
        """Upsert `changes_df` by key and return the changed days, as `revise_days` does.

        A row whose optional `deleted` column is true is a tombstone that only deletes its key from
        its partition. A partition is rewritten only if an existing row is updated or deleted;
        otherwise the inserts are appended as new files.

        `clustered_df` holds additional rows, already clustered by day, that skip the shuffle.
        Their keys must not appear in the table or in `changes_df`.
        """
        if self._is_new(batch):
            if "deleted" not in changes_df.columns:
                changes_df = changes_df.withColumn("deleted", lit(False))
            changes_df, days = self._stage_changes(
                changes_df, self.schema | {"deleted": "boolean"}
            )
            upserts_df = changes_df.filter(~col("deleted")).drop("deleted")

            rewritten_days = set()
            if days & self.days():
                matched_df, _ = split_by_keys(self.read_days(days), changes_df, keys)
                rewritten_days = get_distinct_days(matched_df, self.time)
            _, unchanged_df = split_by_keys(
                self.read_days(rewritten_days), changes_df, keys
            )
            self._begin(
                batch, unchanged_df, rewritten_days, upserts_df, days, clustered_df
            )
        return self._changed_days(self._complete(batch))

    @property
    def _day(self) -> str:
        return self.time if self.schema[self.time] == "date" else "day"

    def _with_day(self, df: DataFrame) -> DataFrame:
        df = conform_to_schema(df, self.schema)
        return (
            df
            if self._day == self.time
            else df.withColumn(self._day, to_partition_day(self.time))
        )

    def _staged(self, name: str, schema: Schema) -> Table:
        return Table(self.spark, self._staging(name), schema)

    def _stage_changes(
        self, changes_df: DataFrame, schema: Schema
    ) -> tuple[DataFrame, set[Day]]:
        """Stage the changes so they are computed once, and return the staged rows and their days."""
        staging_table = self._staged("changes", schema)
        observation = Observation()
        staging_table.replace(
            changes_df.observe(observation, collect_days_json(self.time))
        )
        return staging_table.read(), parse_days_json(observation.get["days"])

    def _folder(self, day: Day) -> str:
        return f"{self._day}={day or NULL_PARTITION}"

    def _overwrite_days(self, df: DataFrame, days: Collection[Day]) -> None:
        if days:
            self._overwrite(df.filter(is_on_days(self.time, days)), days)

    def _overwrite(
        self,
        df: DataFrame,
        days: Collection[Day],
        clustered_df: DataFrame | None = None,
    ) -> None:
        existing_days = self.days()
        existing_dirs = [self._folder(day) for day in existing_days & set(days)]
        clustered_df = None if clustered_df is None else self._with_day(clustered_df)
        self._overwrite_folders(
            self._with_day(df), [self._day], existing_dirs, clustered_df
        )
        self._claim_folders(besides=existing_days)

    def _claim_folders(self, besides: set[Day]) -> None:
        _own_folders.update(
            f"{self.path}/{self._folder(day)}" for day in self.days() - besides
        )

    def _begin(
        self,
        batch: str,
        kept: DataFrame,
        rewritten: set[Day],
        new_df: DataFrame,
        days: set[Day],
        clustered_df: DataFrame | None = None,
    ) -> None:
        """Stage the `kept` rows of the `rewritten` days and all new rows; mark the batch pending.

        `days` are the days in `new_df`; those in `clustered_df` are discovered after staging.
        """
        is_rewritten = is_on_days(self.time, rewritten)
        appended_days = days - rewritten
        new_dfs = (
            [new_df]
            if clustered_df is None
            else [new_df, conform_to_schema(clustered_df, self.schema)]
        )
        if rewritten:
            inserts_df = union_all(*new_dfs).filter(is_rewritten)
            self._staged("rows", self.schema).replace(union_all(kept, inserts_df))
        if appended_days or clustered_df is not None:
            additions_table = DailyTable(
                self.spark, self._staging("additions"), self.schema, self.time
            )
            unclustered_df, *clustered_dfs = (
                self._with_day(df.filter(~is_rewritten)) for df in new_dfs
            )
            _write_partitions(
                unclustered_df,
                [self._day],
                additions_table.path,
                "static",
                *clustered_dfs,
            )
            appended_days |= additions_table.days()
        days_by_action = {"rewritten": rewritten, "extended": appended_days}
        serialized_days = {
            action: [day and day.isoformat() for day in days]
            for action, days in days_by_action.items()
        }
        self._pending_note.create_json({"batch": batch} | serialized_days)

    def _apply(self, note: dict) -> None:
        rewritten_days = self._changed_days(note | {"extended": []})
        if rewritten_days:
            self._rewrite_from_staging(rewritten_days)
        if note["extended"]:
            existing_days = self.days()
            additions_dir = Location(self.spark, self._staging("additions"))
            additions_dir.move_partitions_to(Location(self.spark, self.path))
            self._claim_folders(besides=existing_days)

    def _rewrite_from_staging(self, days: set[Day]) -> None:
        """Rewrite `days` from staging. Rows are mostly clustered by day, so often need no shuffle."""
        staged_df = self._staged("rows", self.schema).read()
        df = staged_df.filter(is_on_days(self.time, days))
        if staged_df.count() >= MIN_GROUPED_ROWS and can_skip_shuffle(
            self._with_day(df), [self._day]
        ):
            self._overwrite(df.limit(0), days, df)
        else:
            self._overwrite(df, days)

    @staticmethod
    def _changed_days(note: dict) -> set[Day]:
        return {
            day and date.fromisoformat(day)
            for day in note["rewritten"] + note["extended"]
        }


def write_concurrently(spark: SparkSession, *writes: Callable[[], T]) -> list[T]:
    """Run writes to different tables concurrently so small writes do not leave executors idle.

    Waits for all writes to finish, then raises the first failure, if any.
    """
    with preferring(spark, WRITE_SETTINGS), ThreadPoolExecutor(len(writes)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
    return [future.result() for future in futures]


def add_partition_tombstones(
    changes_df: DataFrame, time_col: str, previous_days: Column
) -> DataFrame:
    """Add a tombstone for each other daily partition that may hold an earlier version of a row."""
    stale_days = array_except(previous_days, array(to_partition_day(time_col)))
    tombstones = transform(
        stale_days,
        lambda day: _partition_change_struct(day.cast("timestamp"), deleted=True),
    )
    partition_changes = array_prepend(
        tombstones, _partition_change_struct(col(time_col), deleted=False)
    )
    return (
        changes_df.select("*", inline(partition_changes))
        .withColumn(time_col, col("_at"))
        .drop("_at")
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    null_exprs = (
        f"CAST(NULL AS {data_type}) AS {quoted(name)}"
        for name, data_type in schema.items()
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def can_skip_shuffle(df: DataFrame, partition_cols: Sequence[str]) -> bool:
    """Return whether `df` is large and would produce few or large files without a shuffle.

    Spark bin-packs input files into tasks by size, so a task reading a large feed covers several
    unrelated partitions even if each file holds only one.
    """
    tasks_df = df.select(spark_partition_id().alias("task"), *partition_cols)
    rows_per_file_df = tasks_df.groupBy("task", *partition_cols).count()
    baseline_file_count = count_distinct("task") + count_distinct(
        struct(*partition_cols)
    )
    has_few_files = count("*") <= 2 * baseline_file_count
    has_large_files = avg("count") >= MIN_ROWS_PER_FILE
    can_skip = (F.sum("count") >= MIN_GROUPED_ROWS) & (has_few_files | has_large_files)
    return bool(rows_per_file_df.agg(can_skip).first()[0])


def _write_partitions(
    df: DataFrame,
    partition_cols: Sequence[str],
    path: str,
    mode: str,
    clustered_df: DataFrame | None = None,
) -> None:
    """Overwrite all of `path` ('static') or only the partitions that receive rows ('dynamic')."""
    # Rebalancing writes one file per small partition and splits large partitions across tasks.
    df = df.hint("rebalance", *partition_cols)
    writer = (df if clustered_df is None else df.union(clustered_df)).write
    writer.options(partitionOverwriteMode=mode, **{SUCCESS_MARKER_KEY: "true"})
    with preferring(df.sparkSession, WRITE_SETTINGS):
        writer.parquet(
            path, mode="overwrite", partitionBy=partition_cols, compression=COMPRESSION
        )


def _partition_change_struct(time_col: Column, deleted: bool) -> Column:
    return struct(time_col.alias("_at"), lit(deleted).alias("deleted"))


def _validate_batch_id(batch: str) -> str:
    if not re.fullmatch(r"[\w.-]+", batch):
        raise ValueError(
            f"A batch name may hold letters, digits, '_', '.' and '-', not {batch!r}."
        )
    return batch
