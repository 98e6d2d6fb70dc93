"""Tests for auditing, reporting on and repairing an existing warehouse."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.building import (
    parse_ts,
    make_customer_change,
    list_data_files,
    day,
    event,
    make_df,
    header,
    item,
    make_fx_rate,
    make_snapshot,
    write_feeds,
)
from tests.comparison import assert_rows_equal
from tillhouse.ingest.loader import get_bronze_tables
from tillhouse.plans import jobs
from tillhouse.plans.build import build_warehouse
from tillhouse.quality.jobs import audit_warehouse
from tillhouse.reports.jobs import report_warehouse
from tillhouse.session import materialize
from tillhouse.sources.tables import AppendTable, DailyTable

HISTORY_FEEDS = {
    "web_events": [
        event("quiet", "page_view", "03-01 09:00", "03-01"),
        event("shared", "purchase", "03-04 09:00", "03-04"),
        event("shared", "purchase", "03-02 21:00", "03-06", customer="GONE"),
    ],
    "opdb_feed": [
        make_customer_change("C1", "active", "FR", "03-01 00:00"),
        make_customer_change("GONE", "active", "DE", "03-02 00:00"),
        header(1, "C1", "03-04 10:00", "paid", "EUR", "10"),
        header(1, "GONE", "03-02 10:00", "paid", "USD", "5", file_day="03-06"),
        header(2, "GONE", "03-02 11:00", "paid", "USD", "7"),
        item(1, "A", 1, "10"),
        item(2, "A", 1, "7"),
    ],
    "catalog_snapshots": [
        make_snapshot("A", "toys", "1", "03-02"),
        make_snapshot("A", "home", "1", "03-06"),
    ],
    "fx_rates": [make_fx_rate("03-04", "2")],
}


@pytest.fixture
def built(spark, tmp_path, warehouse):
    history_dir = write_feeds(tmp_path / "history", **HISTORY_FEEDS)
    build_warehouse(
        spark, str(tmp_path / "landing"), warehouse.root, history_dir=history_dir
    )
    return warehouse


def list_first_day_files(warehouse):
    file_names = (
        name for table in warehouse.core_models for name in list_data_files(table)
    )
    return {name for name in file_names if "03-01" in name}


def run_with_interrupted_write(monkeypatch, table_class, job, *job_args):
    original_apply = table_class._apply

    def apply_then_fail(*args):
        original_apply(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(table_class, "_apply", apply_then_fail)
        job(*job_args)


def test_audit_and_report_read_stored_tables(spark, built):
    report = report_warehouse(
        spark, built.root, parse_ts("03-16 00:00"), revenue_days=12
    )
    assert_rows_equal(
        report.dropna(subset=["usd"]).select("name", "rank", "usd"), [("toys", 1, 20)]
    )
    assert_rows_equal(
        report.dropna(subset=["n"]).select("name", "n"), [("purchase", 1)]
    )
    input_files = [path for path in report.inputFiles() if "/fact_web_events/" in path]
    assert input_files and not any("03-01" in path for path in input_files)

    fact = built.fact_web_events
    mart = built.gold_daily_late_impact
    fact.replace(materialize(fact.read().union(fact.read())))
    mart.replace_days(mart.read_days([]), [day("03-01")])
    failed_checks = audit_warehouse(spark, built.root, day("03-02")).filter(
        "failures > 0"
    )
    expected = [
        ("fact_orders_pk_unique", 1, 3),
        ("fact_web_events_pk_unique", 2, 4),
        ("gold_daily_late_impact_in_sync", 1, 1),
    ]
    assert_rows_equal(failed_checks, expected)


def test_audit_raises_for_missing_warehouse_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        audit_warehouse(spark, str(tmp_path / "nothing"))


def test_backfill_writes_only_its_date_range(spark, built):
    files_before = list_first_day_files(built)
    bronze_events = get_bronze_tables(built)["web_events"]
    missed_events = [
        event("shared", "purchase", "03-01 05:00"),
        event("new", "page_view", "03-04 12:00"),
    ]
    bronze_events.append(make_df(spark, bronze_events.schema, missed_events), "missed")
    report = jobs.backfill_warehouse(spark, built.root, day("03-02"), day("03-04"))
    mart_report = report.filter("name = 'gold_daily_metrics'").drop("name")
    expected = [(1, 1, 1, False, None), (2, 1, 0, True, None), (4, 0, 1, True, 20)]
    assert_rows_equal(
        mart_report, [(day(f"03-0{day_num}"), *stats) for day_num, *stats in expected]
    )
    assert list_first_day_files(built) == files_before


def test_retraction_restores_rows_superseded_by_the_delivery(spark, built, monkeypatch):
    files_before = list_first_day_files(built)
    job_args = (spark, built.root, day("03-06"))
    run_with_interrupted_write(
        monkeypatch, DailyTable, jobs.retract_delivery, *job_args
    )
    jobs.retract_delivery(*job_args)

    assert_rows_equal(
        built.fact_web_events.read_since(day("03-02")).select("ts"),
        [(parse_ts("03-04 09:00"),)],
    )
    assert_rows_equal(
        built.dim_product.read().select("category", "is_current"), [("toys", True)]
    )
    mart = built.gold_daily_metrics.read().select("date", "gmv_usd")
    assert_rows_equal(mart, [(day("03-01"), None), (day("03-04"), 20)])
    assert get_bronze_tables(built)["web_events_base"].read().count() == 2
    assert list_first_day_files(built) == files_before
    assert jobs.retract_delivery(*job_args).isEmpty()


def test_erasure_removes_customer_from_all_files(spark, built, monkeypatch):
    files_before = list_first_day_files(built)
    job_args = (spark, built.root, "GONE")
    run_with_interrupted_write(monkeypatch, AppendTable, jobs.erase_customer, *job_args)
    jobs.erase_customer(*job_args)

    files = [path for path in Path(built.root).rglob("*.parquet") if path.is_file()]
    assert not [
        path for path in files if "GONE" in str(pq.ParquetFile(path).read().to_pylist())
    ]
    assert_rows_equal(built.bronze.opdb.filter("sku = 'A'").select("order_id"), [(1,)])
    events = built.fact_web_events_v2.read().select("event_id", "customer_id")
    assert_rows_equal(events, [("quiet", "C1"), ("shared", "C1")])
    assert list_first_day_files(built) == files_before
