"""Physical plan checks for scalability problems that results on small inputs would not reveal."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from tillhouse.ingest.loader import OPDB_FORMAT, BronzeLoader
from tillhouse.ingest.validation import offending_lines
from tillhouse.models.sales import daily_sales
from tillhouse.operators.dedup import find_duplicate_key_hashes
from tillhouse.operators.joins import (
    bloom_filter_by_keys,
    lookup_join,
    filter_by_key_ranges,
)
from tillhouse.reports import jobs as reports
from tillhouse.session import materialize, release_materialized, get_shared_dir
from tillhouse.sources import feeds
from tillhouse.sources.feeds import FeedReader


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_lookup_join_splits_skewed_key_when_joined_to_own_aggregate(spark, override):
    override(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_key = when(col("id") % 50 == 0, col("id")).otherwise(0)
    df = spark.range(0, 30_000, numPartitions=8).withColumn("key", skewed_key)
    counts = df.groupBy("key").count()
    assert "skew=true" not in get_final_plan(df.join(counts, "key", "left"))
    assert "skew=true" in get_final_plan(lookup_join(df, counts, ["key"]))


def test_daily_sales_scales_linearly_with_many_headers_and_items_per_order(
    spark, empty_dir
):
    duplicate_ids = spark.range(300_000).selectExpr("1L AS order_id")
    headers = duplicate_ids.selectExpr(
        "*", "TIMESTAMP '2024-03-01' AS order_ts", "'USD' AS currency"
    )
    items = duplicate_ids.selectExpr(
        "*", "'A' AS sku", "1L AS quantity", "1.00 AS unit_price"
    )
    [sales] = daily_sales(headers, items, FeedReader(spark, empty_dir).rates).collect()
    assert sales.line_count == sales.gmv_usd == 300_000**2


def test_rates_are_broadcast_only_below_size_threshold(
    spark, awkward_dir, override, monkeypatch
):
    override({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert "BroadcastHashJoin" in get_final_plan(
        reports.net_daily_revenue(spark, awkward_dir)
    )
    monkeypatch.setattr(feeds, "MAX_BROADCAST_RATE_BYTES", 1)
    assert "Broadcast" not in get_final_plan(
        reports.net_daily_revenue(spark, awkward_dir)
    )


def test_trailing_window_and_record_kind_filters_are_pushed_down(
    spark, awkward_dir, override
):
    override({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(reports.top_categories_by_gmv(spark, awkward_dir))
    assert re.search(
        r"EqualTo\(source_table,orders\).*GreaterThanOrEqual\(order_timestamp", plan
    )


@pytest.mark.parametrize("report", [reports.web_sessions, reports.last_touch_revenue])
def test_events_are_scanned_once_and_never_windowed_by_customer_alone(
    spark, awkward_dir, report
):
    plan = get_final_plan(report(spark, awkward_dir))
    assert plan.count("FileScan parquet [event_id") == 1
    assert not re.search(r"windowspecdefinition\(customer_id#\d+, (ts|_at)#", plan)


def test_record_kind_filter_prunes_bronze_partitions(
    spark, awkward_dir, warehouse, override
):
    override({"spark.sql.maxMetadataStringLength": "1000"})
    history = FeedReader(spark, awkward_dir)
    BronzeLoader(warehouse, OPDB_FORMAT, "unused").adopt(history)
    plan = get_final_plan(feeds.select_records(warehouse.bronze.opdb, "orders"))
    assert re.search(r"PartitionFilters: [^\]]*record_kind#\d+ = orders", plan)
    assert history.opdb.exceptAll(warehouse.bronze.opdb).isEmpty()


def test_funnel_reads_only_id_and_timestamp_of_older_events(spark, small_dir, override):
    override({"spark.sql.maxMetadataStringLength": "1000"})
    scans = re.findall(
        "FileScan .*", get_final_plan(reports.conversion_funnel(spark, small_dir))
    )
    history_scans = [scan for scan in scans if "GreaterThanOrEqual(ts" not in scan]
    assert [scan.rpartition(" ")[2] for scan in history_scans] == [
        "struct<event_id:string,ts:timestamp>"
    ]


def test_ordered_funnel_uses_windows_over_time_slots_only(spark, awkward_dir):
    plan = get_final_plan(reports.ordered_funnel(spark, awkward_dir))
    assert set(re.findall(r"windowspecdefinition\(customer_id#\d+, (\w+)", plan)) == {
        "slot"
    }


@pytest.mark.parametrize("step, spare", [(1, 0), (10**9, 1000)])
def test_key_range_filter_adds_only_a_narrow_range_for_an_outlier_id(
    spark, step, spare
):
    stored_df = spark.range(0, 100_000 * step, step)
    batch_df = stored_df.filter((col("id") >= 95_000 * step) | (col("id") == 7 * step))
    filtered_df = filter_by_key_ranges(stored_df, batch_df, "id")
    assert (
        batch_df.exceptAll(filtered_df).isEmpty()
        and filtered_df.count() <= 5001 + spare
    )


def test_bloom_filter_prunes_stored_keys_before_shuffle(spark, override):
    override({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    stored_df = spark.range(100_000).selectExpr("nullif(string(id), '0') AS key")
    batch_df = stored_df.filter("key IS NULL OR key LIKE '%77'")
    candidates_df = bloom_filter_by_keys(stored_df, batch_df, ["key"], words=512)
    assert batch_df.exceptAll(candidates_df).isEmpty() and candidates_df.count() < 1500
    assert get_final_plan(candidates_df).count("Exchange hashpartitioning") == 1


def test_release_materialized_deletes_files(spark):
    df = materialize(spark.range(3))
    files = [Path(path.removeprefix("file://")) for path in df.inputFiles()]
    assert all(file.exists() for file in files)
    release_materialized(df)
    assert not any(file.exists() for file in files)


def test_top_products_applies_group_limit_before_shuffle(spark, awkward_dir):
    plan = get_final_plan(reports.top_products_per_category(spark, awkward_dir))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_each_json_line_is_parsed_once(spark, awkward_dir):
    inboxes = [
        FeedReader(spark, awkward_dir).inbox(feed) for feed in ("opdb", "web_events")
    ]
    assert get_final_plan(offending_lines(*inboxes)).count("parseJson") == len(inboxes)


def test_shared_dir_requires_checkpoint_dir_on_a_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_input_split_size_does_not_grow_with_feed_size(spark, tmp_path, override):
    override({"spark.sql.files.minPartitionNum": "1"})
    events = spark.range(0, 48_000, numPartitions=4)
    events = events.selectExpr("repeat(md5(string(id)), 32) AS event_id")
    events.write.parquet(str(tmp_path / "web_events.parquet"), compression="none")
    partition_ids = FeedReader(spark, str(tmp_path)).web_events.select(
        spark_partition_id().alias("task")
    )
    assert (
        partition_ids.groupBy("task").count().agg(F.max("count")).first()[0] <= 24_000
    )


def test_key_hashes_per_task_do_not_grow_with_feed_size(spark, override):
    override(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        }
    )
    events = spark.range(0, 4_000_000, numPartitions=4).selectExpr(
        "id % 2000000 AS event_id"
    )
    partition_ids = find_duplicate_key_hashes(events, ["event_id"]).select(
        spark_partition_id().alias("task")
    )
    hash_counts = [
        count for _, count in partition_ids.groupBy("task").count().collect()
    ]
    assert sum(hash_counts) == 2_000_000 and max(hash_counts) <= 1_000_000
