"""Tests for end-to-end warehouse builds, write-audit-publish of orders, and the CLI."""

import json
from datetime import UTC, datetime, timedelta

import pytest

from tests.building import (
    parse_ts,
    list_data_files,
    day,
    write_text_file,
    to_epoch_seconds,
    header,
    make_fx_rate,
    write_feeds,
)
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tillhouse import cli
from tillhouse.ingest.loader import BronzeLoader
from tillhouse.plans.build import build_warehouse
from tillhouse.plans.jobs import publish_checked_orders, query_warehouse
from tillhouse.plans.publication import OrderPublisher
from tillhouse.plans.update import update_warehouse
from tillhouse.sources.tables import DailyTable
from tillhouse.sources.warehouse import Warehouse


def read_as_strings(table):
    return table.read().selectExpr(*(f"string({name})" for name in table.schema))


def test_build_recovers_from_interruption_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "landing"
    order = {
        "table": "orders",
        "order_id": 1,
        "order_timestamp": to_epoch_seconds(parse_ts("05-01 09:00")),
    }
    order |= {"status": "paid", "currency": "EUR", "total_amount": 10}
    page_view = {"event_id": "e1", "ts": "2024-05-01T08:00:00Z", "event": "page_view"}
    write_text_file(landing_dir / "opdb" / "opdb_2024-05-01.jsonl", [json.dumps(order)])
    write_text_file(
        landing_dir / "web_events" / "events_2024-05-01.jsonl",
        [json.dumps(page_view)] * 2,
    )
    write_text_file(
        landing_dir / "fx" / "rates.csv", ["date,eur_usd", "2024-05-01,1.2"]
    )
    history_dir = write_feeds(
        tmp_path / "history", fx_rates=[make_fx_rate("05-01", "1.1")]
    )
    build_args = (
        spark,
        str(landing_dir),
        str(tmp_path / "warehouse"),
        parse_ts("05-08 00:00"),
        history_dir,
    )

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BronzeLoader, "record", raise_interrupted)
        build_warehouse(*build_args)

    # The date has two FX rates, so the join duplicates its order and the primary key check flags it.
    expected = [
        ("table", "dim_customer", 0, 0, None),
        ("table", "dim_product", 0, 0, None),
        ("table", "fact_orders", 2, 1, 23),
        ("table", "fact_web_events", 1, 1, None),
        ("table", "fact_web_events_v2", 1, 1, None),
        ("table", "gold_daily_metrics", 1, 1, 23),
        ("table", "gold_daily_late_impact", 1, 1, None),
        ("check", "fact_orders_pk_unique", 1, None, None),
        ("check", "fact_web_events_pk_unique", 0, None, None),
        ("check", "orders_not_null", 0, None, None),
        ("check", "events_not_null", 0, None, None),
        ("check", "gold_freshness", 1, None, None),
    ]
    for _ in range(2):
        assert_rows_equal(build_warehouse(*build_args), expected)


def test_incremental_update_matches_full_build_and_skips_unaffected_partitions(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing"
    updated, rebuilt = (
        Warehouse(spark, str(tmp_path / name)) for name in ("updated", "rebuilt")
    )

    def write_batch(batch_number, opdb_records, events):
        write_text_file(
            landing_dir / "opdb" / f"{batch_number}.jsonl",
            list(map(json.dumps, opdb_records)),
        )
        write_text_file(
            landing_dir / "web_events" / f"{batch_number}.jsonl",
            list(map(json.dumps, events)),
        )

    def make_event(event_id, month_day):
        return {
            "event_id": event_id,
            "ts": f"2024-{month_day}T08:00:00Z",
            "load_day": "2024-05-07",
        }

    order = {"table": "orders", "status": "paid", "currency": "EUR", "total_amount": 10}
    orders = [
        order
        | {"order_id": n, "order_timestamp": to_epoch_seconds(parse_ts(f"05-0{n}"))}
        for n in (1, 2, 3)
    ]
    customer = {
        "table": "customers",
        "customer_id": "C1",
        "op_ts": "2024-05-02T00:00:00Z",
    }
    write_batch(
        1,
        [*orders, customer],
        [make_event("stays", "05-01"), make_event("moves", "05-05")],
    )
    build_warehouse(spark, str(landing_dir), updated.root)
    first_day_files = {
        name for name in list_data_files(updated.fact_orders) if "05-01" in name
    }

    late_records = [
        {"table": "order_items", "order_id": 2},
        customer | {"op_ts": "2024-05-04T00:00:00Z"},
    ]
    write_batch(2, late_records, [make_event("moves", "05-03")])
    write_text_file(landing_dir / "fx" / "2.csv", ["date,eur_usd", "2024-05-03,1.2"])
    write_text_file(
        landing_dir / "catalog" / "2.csv", ["header", "A,lamp,home,1,true,2024-05-03"]
    )
    update_warehouse(spark, str(landing_dir), updated.root)
    build_warehouse(spark, str(landing_dir), rebuilt.root)

    assert first_day_files and first_day_files <= list_data_files(updated.fact_orders)
    for name, table in vars(updated).items():
        if isinstance(table, DailyTable):
            assert_rows_equal(
                read_as_strings(table),
                collect_sorted_rows(read_as_strings(getattr(rebuilt, name))),
            )
    query = "SELECT total_amount_usd FROM fact_orders WHERE day = '2024-05-03'"
    assert_rows_equal(query_warehouse(spark, updated.root, query), [(12,)])


def test_staged_orders_are_not_visible_until_published(spark, tmp_path, warehouse):
    orders = [
        header(order_id, "C1", "03-01 10:00", "paid", "USD", "5")
        for order_id in (1, 2, 2)
    ]
    publish_checked_orders(
        spark, write_feeds(tmp_path, opdb_feed=orders), warehouse.root
    )
    publisher = OrderPublisher(warehouse)
    publisher.stage(publisher.held_back.read().limit(1))
    assert_rows_equal(publisher.published.read().select("order_id"), [(1,)])
    publisher.publish()
    assert_rows_equal(publisher.published.read().select("order_id"), [(2,)])
    assert_rows_equal(publisher.tally(), [(day("03-01"), "published", 1, 5)])


def test_cli_parses_job_parameters_as_typed_options():
    parse_args = cli.build_parser().parse_args
    funnel_args = parse_args(
        ["conversion_funnel", "feeds", "--as-of", "2024-03-05", "--days", "3"]
    )
    assert (funnel_args.data_dir, funnel_args.as_of, funnel_args.days) == (
        "feeds",
        parse_ts("03-05 00:00"),
        3,
    )
    backfill_args = parse_args(
        ["backfill_warehouse", "warehouse", "2024-03-01", "2024-03-02"]
    )
    assert (backfill_args.first, backfill_args.last) == (day("03-01"), day("03-02"))
    sweep_args = parse_args(
        ["late_threshold_sweep", "feeds", "--thresholds-h", "1", "2"]
    )
    assert sweep_args.thresholds_h == [1, 2]
    as_of_now_args = parse_args(["conversion_funnel", "feeds", "--as-of", "now"])
    assert datetime.now(UTC) - as_of_now_args.as_of < timedelta(minutes=1)


def test_cli_runs_job_and_writes_output(spark, tmp_path):
    write_text_file(tmp_path / "fx" / "rates.csv", ["date,eur_usd", "2024-05-01,2"])
    warehouse_dir = str(tmp_path / "warehouse")
    output_dir = str(tmp_path / "result")
    cli.main(
        [
            "load_files",
            "fx",
            str(tmp_path),
            warehouse_dir,
            "--if-empty",
            "--output",
            output_dir,
        ]
    )
    assert_rows_equal(spark.read.parquet(output_dir), [(day("05-01"), 2, "file")])
