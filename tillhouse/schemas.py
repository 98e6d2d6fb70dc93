"""Schemas of the source feeds and the core warehouse tables."""

from pyspark.sql import DataFrame

Schema = dict[str, str]

MONEY_TYPE = "decimal(18,2)"
RATE_TYPE = "decimal(12,6)"
USD = "decimal(31,8)"
USD_TOTAL_TYPE = "decimal(38,8)"

CUSTOMER_FIELDS = {
    "customer_id": "string",
    "created_at": "timestamp",
    "status": "string",
    "country": "string",
    "op_ts": "timestamp",
}
ORDER_FIELDS = {
    "order_id": "bigint",
    "customer_id": "string",
    "order_timestamp": "bigint",
    "status": "string",
    "currency": "string",
    "total_amount": MONEY_TYPE,
}
ITEM_FIELDS = {
    "order_id": "bigint",
    "sku": "string",
    "quantity": "bigint",
    "unit_price": MONEY_TYPE,
}

# Record types in the operational feed, keyed by their `source_table` value.
FIELDS_BY_RECORD_TYPE = {
    "customers": CUSTOMER_FIELDS,
    "orders": ORDER_FIELDS,
    "order_items": ITEM_FIELDS,
}
RECORD_FIELDS = CUSTOMER_FIELDS | ORDER_FIELDS | ITEM_FIELDS

EVENT_FIELDS = {
    "event_id": "string",
    "ts": "timestamp",
    "customer_id": "string",
    "event": "string",
    "sku": "string",
    "device": "string",
}
PRODUCT_FIELDS = {
    "sku": "string",
    "title": "string",
    "category": "string",
    "unit_cost": MONEY_TYPE,
    "active_flag": "boolean",
}

OPDB_FEED = {"source_table": "string"} | RECORD_FIELDS | {"file_day": "date"}
WEB_EVENTS = EVENT_FIELDS | {"load_day": "date"}
CATALOG_SNAPSHOTS = PRODUCT_FIELDS | {"snapshot_date": "date"}
FX_RATES = {"rate_date": "date", "eur_usd": RATE_TYPE}

# The arrival date column of each bronze table.
ARRIVAL_DATE_COLUMNS = {
    "opdb_feed": "file_day",
    "web_events": "load_day",
    "web_events_base": "load_day",
    "catalog_snapshots": "snapshot_date",
}

# Raw text files stored as a table, one row per line.
INBOX_LINES = {
    "file_name": "string",
    "line_no": "bigint",
    "file_day": "date",
    "raw_line": "string",
}
QUARANTINE = {
    "file_name": "string",
    "file_day": "date",
    "raw_line": "string",
    "reason": "string",
}

DIM_CUSTOMER = {
    "customer_id": "string",
    "status": "string",
    "country": "string",
    "valid_from": "timestamp",
    "valid_to": "timestamp",
    "is_current": "boolean",
}
DIM_PRODUCT = PRODUCT_FIELDS | {
    "valid_from": "date",
    "valid_to": "date",
    "is_current": "boolean",
}
FACT_ORDERS = {
    "order_id": "bigint",
    "customer_id": "string",
    "order_ts": "timestamp",
    "status": "string",
    "item_count": "bigint",
    "currency": "string",
    "total_amount_source": MONEY_TYPE,
    "total_amount_usd": USD,
}
FACT_ORDER_LINES = {
    "order_id": "bigint",
    "order_ts": "timestamp",
    "customer_id": "string",
    "currency": "string",
    "sku": "string",
    "quantity": "bigint",
    "amount_usd": USD,
    "category": "string",
    "unit_cost": MONEY_TYPE,
    "active_flag": "boolean",
}
FACT_WEB_EVENTS = EVENT_FIELDS
FACT_WEB_EVENTS_V2 = EVENT_FIELDS | {"load_ts": "timestamp", "delay_h": "bigint"}

GOLD_DAILY_METRICS = {
    "date": "date",
    "orders": "bigint",
    "gmv_usd": USD_TOTAL_TYPE,
    "aov_usd": "double",
    "add_to_cart_rate": "double",
    "conversion_rate": "double",
}
GOLD_DAILY_LATE_IMPACT = {
    "date": "date",
    "events": "bigint",
    "late_events": "bigint",
    "purchases": "bigint",
    "late_purchases": "bigint",
    "share_late_events": "double",
    "share_late_purchases": "double",
}


def quoted(name: str) -> str:
    """Backtick-quote a column name for safe use in SQL and `select`."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns in order and cast them to the declared types."""
    casts = (
        f"CAST({quoted(name)} AS {data_type}) AS {quoted(name)}"
        for name, data_type in schema.items()
    )
    return df.selectExpr(*casts)
