"""Tests for stored tables: partition isolation, idempotent batches and failure recovery."""

import shutil
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, count, count_distinct, raise_error

from tests.building import parse_ts, list_data_files, day, make_df
from tests.comparison import assert_rows_equal
from tests.workload import workload
from tillhouse.sources import tables
from tillhouse.sources.storage import Location
from tillhouse.sources.tables import DailyTable, InterruptedBatchError

SCHEMA = {"id": "string", "ts": "timestamp", "n": "bigint"}
ROWS = [
    ("a", parse_ts("03-01 10:00"), 1),
    (None, parse_ts("03-02 10:00"), 2),
    ("c", None, 3),
]


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.daily_table("things", SCHEMA, "ts")
    table.replace(make_df(spark, SCHEMA, ROWS))
    return table


def test_table_is_stored_as_parquet_partitioned_by_day(spark, table):
    stored_df = spark.read.parquet(table.path).select("n", "day")
    assert_rows_equal(stored_df, [(1, day("03-01")), (2, day("03-02")), (3, None)])
    assert_rows_equal(table.read_days([day("03-02"), None, day("07-07")]), ROWS[1:])
    assert_rows_equal(table.read_days([None]), ROWS[2:])


def test_replace_overwrites_all_existing_rows(spark, table):
    table.replace(make_df(spark, SCHEMA, ROWS[:1]))
    assert_rows_equal(table.read(), ROWS[:1])


def test_failed_replace_preserves_existing_rows(spark, table):
    failing_df = (
        make_df(spark, SCHEMA, ROWS)
        .repartition(2)
        .withColumn("n", raise_error("broken"))
    )
    with pytest.raises(PySparkException, match="broken"):
        table.replace(failing_df)
    assert_rows_equal(table.read(), ROWS)


def test_replace_days_overwrites_or_clears_only_target_partitions(spark, table):
    untouched_files = {name for name in list_data_files(table) if "03-02" not in name}
    new_rows = [
        ("x", parse_ts("03-03 00:00"), 9),
        ("ignored", parse_ts("03-01 00:00"), 9),
    ]
    table.replace_days(make_df(spark, SCHEMA, new_rows), [day("03-02"), day("03-03")])
    assert_rows_equal(table.read(), [ROWS[0], ROWS[2], new_rows[0]])
    assert untouched_files <= list_data_files(table)


def test_merge_upserts_and_deletes_by_nullable_key(spark, table):
    changes = [(None, parse_ts("03-02 11:00"), 5, False), ("c", None, None, True)]
    affected_days = table.merge(
        make_df(spark, SCHEMA | {"deleted": "boolean"}, changes), ["id"], "first"
    )
    assert affected_days == {day("03-02"), None}
    assert_rows_equal(table.read(), [ROWS[0], changes[0][:3]])


def test_merge_supports_min_and_max_date_partitions(spark, table):
    for n in (7, 8):
        boundary_df = make_df(
            spark, SCHEMA, [("first", datetime.min, n), ("last", datetime.max, n)]
        )
        assert table.merge(boundary_df, ["id"], f"batch-{n}") == {date.min, date.max}
    assert_rows_equal(
        table.read_days([date.min, date.max]).drop("ts"), [("first", 8), ("last", 8)]
    )


def test_emptied_partition_is_removed(table):
    table.replace_days(table.read_days([]), [day("03-02")])
    assert table.days() == {day("03-01"), None}


def test_emptied_partition_from_previous_run_leaves_empty_directory(table, monkeypatch):
    monkeypatch.setattr(tables, "_own_folders", set())
    table.replace_days(table.read_days([]), [day("03-02")])
    assert not list(Path(table.path, "day=2024-03-02").iterdir())
    assert_rows_equal(table.read(), [ROWS[0], ROWS[2]])
    assert_rows_equal(table.read_days([day("03-02")]), [])


def test_insert_only_merge_preserves_files_and_recovers_from_interruption(
    spark, table, monkeypatch
):
    files_before = list_data_files(table)
    original_move = Location.move_partitions_to
    new_rows = [("x", parse_ts("03-01 11:00"), 8), ("y", parse_ts("03-09 11:00"), 9)]

    def move_then_fail(*args):
        original_move(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_partitions_to", move_then_fail)
        table.merge(make_df(spark, SCHEMA, new_rows), ["id"], "first")
    assert table.merge(make_df(spark, SCHEMA, new_rows), ["id"], "first") == {
        day("03-01"),
        day("03-09"),
    }
    assert files_before < list_data_files(table)
    assert_rows_equal(table.read(), ROWS + new_rows)


def increment_by_ten(table, batch_id):
    days = [day("03-01"), None]
    return table.revise_days(
        table.read_days(days).withColumn("n", col("n") + 10), days, batch_id
    )


def test_batch_replay_is_idempotent_and_returns_affected_days(table):
    affected_days = increment_by_ten(table, "first")
    files = list_data_files(table)
    assert (
        increment_by_ten(table, "first") == affected_days
        and list_data_files(table) == files
    )
    assert_rows_equal(table.read().select("n"), [(11,), (2,), (13,)])


def test_interrupted_batch_is_recovered_from_staging(spark, table, monkeypatch):
    def delete_partition_then_fail(self, df, days):
        shutil.rmtree(Path(self.path) / "day=2024-03-01")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DailyTable, "_overwrite", delete_partition_then_fail)
        increment_by_ten(table, "first")
    with pytest.raises(InterruptedBatchError):
        increment_by_ten(table, "second")
    with pytest.raises(InterruptedBatchError):
        table.replace(make_df(spark, SCHEMA, ROWS))

    increment_by_ten(table, "first")
    assert_rows_equal(table.read().select("n"), [(11,), (2,), (13,)])


def test_append_overwrites_batch_with_same_id(spark, warehouse):
    log_table = warehouse.append_table("log", SCHEMA)
    for batch_id, row in zip(["first", "second", "second"], ROWS, strict=True):
        log_table.append(make_df(spark, SCHEMA, [row]), batch_id)
    assert_rows_equal(log_table.read(), [ROWS[0], ROWS[2]])
    assert_rows_equal(log_table.read_other_batches("second"), ROWS[:1])


def test_append_rejects_path_traversal_in_batch_name(spark, warehouse):
    with pytest.raises(ValueError, match="batch name"):
        warehouse.append_table("log", SCHEMA).append(
            make_df(spark, SCHEMA, ROWS), "x/../.."
        )


def make_large_df(spark, day_number="0", tasks=4):
    ts_expr = f"timestampadd(DAY, int({day_number}), TIMESTAMP '2024-03-01') AS ts"
    return spark.range(0, 8000, numPartitions=tasks).selectExpr(
        "string(id) AS id", ts_expr, "id AS n"
    )


def test_merge_finds_changed_keys_without_shuffling_partition(spark, table, override):
    override({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table.replace(make_large_df(spark))
    with workload(spark) as metrics:
        table.merge(
            make_df(spark, SCHEMA, [("7", parse_ts("03-01 00:00"), -1)]),
            ["id"],
            "first",
        )
    assert metrics.shuffled_rows < 8100
    assert sorted(row.n for row in table.read().collect()) == [
        -1,
        *range(7),
        *range(8, 8000),
    ]


@pytest.mark.parametrize(
    "day_number, is_shuffled", [("id div 1000", False), ("id % 8", True)]
)
def test_append_shuffles_only_when_input_is_not_clustered_by_day(
    spark, tmp_path, monkeypatch, day_number, is_shuffled
):
    monkeypatch.setattr(tables, "MIN_GROUPED_ROWS", 1)
    log_table = tables.AppendTable(
        spark, str(tmp_path / "log"), SCHEMA, {"day": "string(date(ts))"}
    )
    with workload(spark) as metrics:
        log_table.append(make_large_df(spark, day_number, tasks=8), "first")
    assert (metrics.shuffled_rows >= 8000) == is_shuffled
    assert (
        len(list_data_files(log_table)) == 8
        and log_table.read().distinct().count() == 8000
    )


def test_large_partition_is_rewritten_without_shuffle(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "MIN_GROUPED_ROWS", 1)
    table.replace(make_large_df(spark))
    with workload(spark) as metrics:
        table.merge(
            make_df(spark, SCHEMA, [("7", parse_ts("03-01 00:00"), -1)]),
            ["id"],
            "first",
        )
    assert metrics.shuffled_rows < 100
    assert sorted(row.n for row in table.read().collect()) == [
        -1,
        *range(7),
        *range(8, 8000),
    ]


def test_revise_days_overwrites_or_clears_only_target_partitions(
    spark, table, monkeypatch
):
    monkeypatch.setattr(tables, "MIN_GROUPED_ROWS", 1)
    new_rows = [("x", None, 9), ("ignored", parse_ts("03-01 00:00"), 9)]
    table.revise_days(make_df(spark, SCHEMA, new_rows), [day("03-02"), None], "first")
    assert_rows_equal(table.read(), [ROWS[0], new_rows[0]])


def test_append_skips_shuffle_when_each_task_writes_several_large_partitions(
    spark, tmp_path
):
    log_table = tables.AppendTable(
        spark, str(tmp_path / "log"), SCHEMA, {"day": "string(date(ts))"}
    )
    ts_expr = "timestampadd(DAY, int(id div 30000 % 5), TIMESTAMP '2024-03-01') AS ts"
    df = spark.range(0, 750_000, numPartitions=5).selectExpr(
        "string(id) AS id", ts_expr, "id AS n"
    )
    with workload(spark) as metrics:
        log_table.append(df, "first")
    assert metrics.shuffled_rows < 1000
    daily_counts = (
        log_table.read_with_partitions()
        .groupBy("day")
        .agg(count("*"), count_distinct("n"))
    )
    assert_rows_equal(
        daily_counts, [(f"2024-03-0{i}", 150_000, 150_000) for i in range(1, 6)]
    )
