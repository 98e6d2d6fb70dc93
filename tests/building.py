"""Helpers for building test input. Timestamps are UTC, and dates without a year are in 2024."""

import uuid
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse import schemas
from tillhouse.ingest.records import CATALOG_PARQUET_SCHEMA

FEED_SCHEMAS = {
    "web_events": schemas.WEB_EVENTS,
    "opdb_feed": schemas.OPDB_FEED,
    "catalog_snapshots": schemas.CATALOG_SNAPSHOTS,
    "fx_rates": schemas.FX_RATES,
    "inbox_web_events": schemas.INBOX_LINES,
    "inbox_opdb": schemas.INBOX_LINES,
    "inbox_catalog_csv": schemas.INBOX_LINES,
    "inbox_catalog_parquet": {"file_name": "string"} | CATALOG_PARQUET_SCHEMA,
    "inbox_fx": schemas.INBOX_LINES,
}
ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    schemas.MONEY_TYPE: pa.decimal128(18, 2),
    schemas.RATE_TYPE: pa.decimal128(12, 6),
}


def parse_ts(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(f"2024-{text}")


def day(text: str | None) -> date | None:
    return text and date.fromisoformat(f"2024-{text}")


def to_epoch_seconds(ts: datetime) -> int:
    return int((ts - datetime(1970, 1, 1)).total_seconds())


def event(
    event_id, event_type, ts, load_day=None, customer="C1", sku="A", device="mobile"
) -> dict:
    values = (event_id, parse_ts(ts), customer, event_type, sku, device, day(load_day))
    return dict(zip(schemas.WEB_EVENTS, values, strict=True))


def make_customer_change(customer, status, country, op_ts) -> dict:
    fields = {
        "customer_id": customer,
        "status": status,
        "country": country,
        "op_ts": parse_ts(op_ts),
    }
    return {"source_table": "customers", "file_day": day("03-01")} | fields


def header(order_id, customer, ts, status, currency, total, file_day="03-01") -> dict:
    values = (
        order_id,
        customer,
        ts and to_epoch_seconds(parse_ts(ts)),
        status,
        currency,
        Decimal(total),
    )
    fields = dict(zip(schemas.ORDER_FIELDS, values, strict=True))
    return {"source_table": "orders", "file_day": day(file_day)} | fields


def item(order_id, sku, quantity=1, price="1") -> dict:
    fields = dict(
        zip(schemas.ITEM_FIELDS, (order_id, sku, quantity, Decimal(price)), strict=True)
    )
    return {"source_table": "order_items", "file_day": day("03-01")} | fields


def make_snapshot(
    sku, category, cost, snapshot_date, active=True, title="thing"
) -> dict:
    values = (sku, title, category, Decimal(cost), active, day(snapshot_date))
    return dict(zip(schemas.CATALOG_SNAPSHOTS, values, strict=True))


def make_fx_rate(rate_date, eur_usd) -> dict:
    return {"rate_date": day(rate_date), "eur_usd": Decimal(eur_usd)}


def make_inbox_lines(file_name: str, file_day: str, lines: list[str]) -> list[tuple]:
    return [
        (file_name, line_number, day(file_day), line)
        for line_number, line in enumerate(lines, start=1)
    ]


def make_arrow_table(schema: schemas.Schema, rows: list) -> pa.Table:
    """Build an Arrow table from tuples in schema order or dicts, where missing fields are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    fields = [(name, ARROW_TYPES[data_type]) for name, data_type in schema.items()]
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_df(spark, schema: schemas.Schema, rows: list):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_feeds(directory: Path, **rows_by_feed: list) -> str:
    """Write each feed as Parquet and return the directory path. Unspecified feeds are empty."""
    directory.mkdir(exist_ok=True)
    for name, schema in FEED_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_feed.get(name, [])),
            directory / f"{name}.parquet",
        )
    return str(directory)


def write_parquet_file(
    directory: Path, schema: schemas.Schema, rows: list, name: str | None = None
) -> None:
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(schema, rows),
        directory / (name or f"{uuid.uuid4().hex}.parquet"),
    )


def write_text_file(path: Path, lines: list[str], line_end: str = "\n") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_end for line in lines).encode())


def list_data_files(table) -> set[str]:
    """Return the relative paths of a table's data files. Rewritten partitions get new file names."""
    return {
        str(path.relative_to(table.path))
        for path in Path(table.path).rglob("*.parquet")
    }
