"""DuckDB reference SQL for parsing, validation and schema inference, used to test the jobs."""

from tillhouse import schemas


def parse_date_sql(expr: str) -> str:
    return rf"if(regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d'), try_cast({expr} AS DATE), NULL)"


def parse_timestamp_sql(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)"
    utc_timestamp = f"make_timestamp(epoch_us(try_cast({expr} AS TIMESTAMPTZ)))"
    return f"if(regexp_full_match({expr}, '{pattern}'), {utc_timestamp}, NULL)"


def parse_decimal_sql(expr: str, data_type: str) -> str:
    return f"if(regexp_full_match({expr}, '[-+.eE0-9]+'), try_cast({expr} AS {data_type}), NULL)"


def _json_objects_sql(table: str) -> str:
    return f"""
    SELECT * REPLACE (if(json_type(doc) = 'OBJECT', doc, NULL) AS doc)
    FROM (SELECT *, try_cast(raw_line AS JSON) AS doc FROM {table} WHERE trim(raw_line, ' ') <> '')
    """


def _json_value_sql(name: str, data_type: str) -> str:
    expr = f"(doc ->> '{name}')"
    json_type = f"json_type(doc, '{name}')"
    string_conversions = {
        "string": expr,
        "date": parse_date_sql(expr),
        "timestamp": parse_timestamp_sql(expr),
    }
    if data_type in string_conversions:
        return f"if({json_type} = 'VARCHAR', {string_conversions[data_type]}, NULL)"
    allowed_types = (
        "'BIGINT', 'UBIGINT'"
        if data_type == "bigint"
        else "'BIGINT', 'UBIGINT', 'DOUBLE'"
    )
    return (
        f"if({json_type} IN ({allowed_types}), try_cast({expr} AS {data_type}), NULL)"
    )


def _json_records_sql(table: str, schema: schemas.Schema) -> str:
    select_list = ", ".join(
        f'{_json_value_sql(name, data_type)} AS "{name}"'
        for name, data_type in schema.items()
    )
    has_type_mismatch = " OR ".join(
        f"""("{name}" IS NULL AND (doc ->> '{name}') NOTNULL)""" for name in schema
    )
    return f"""
    SELECT *, CASE WHEN doc IS NULL THEN 'not_object' WHEN {has_type_mismatch} THEN 'bad_type' END AS defect
    FROM (SELECT *, {select_list} FROM ({_json_objects_sql(table)}))
    """


OPDB_RECORDS = _json_records_sql(
    "inbox_opdb", {"table": "string"} | schemas.RECORD_FIELDS
)
EVENT_RECORDS = _json_records_sql("inbox_web_events", schemas.WEB_EVENTS)

RATE_RECORDS = rf"""
SELECT file_day, file_name, line_no, {parse_date_sql("f[1]")} AS rate_date,
    {parse_decimal_sql("f[2]", schemas.RATE_TYPE)} AS eur_usd
FROM (
    SELECT *, [regexp_replace(x, '^"(.*)"$', '\1') FOR x IN string_split(raw_line, ',')] AS f
    FROM inbox_fx WHERE line_no > 1)
WHERE len(f) = 2 AND rate_date IS NOT NULL AND (f[2] = '' OR eur_usd IS NOT NULL)
"""

VALIDATE_FEED_RECORDS = f"""
FROM (
    SELECT 'opdb' AS feed, file_name, line_no, coalesce(defect, CASE "table"
        WHEN 'customers' THEN if(customer_id IS NULL OR op_ts IS NULL, 'missing_key', NULL)
        WHEN 'orders' THEN if(order_id IS NULL OR order_timestamp IS NULL, 'missing_key', NULL)
        WHEN 'order_items' THEN if(order_id IS NULL OR sku IS NULL, 'missing_key', NULL)
        ELSE 'unknown_kind' END) AS reason
    FROM ({OPDB_RECORDS})
    UNION ALL
    SELECT 'web_events', file_name, line_no, coalesce(defect, if(
        event IN ('page_view', 'add_to_cart', 'checkout_start', 'purchase'),
        if(event_id IS NULL OR ts IS NULL, 'missing_key', NULL), 'unknown_kind'))
    FROM ({EVENT_RECORDS}))
WHERE reason IS NOT NULL
"""

INFER_FEED_SCHEMAS = f"""
WITH docs AS (
    SELECT 'opdb' AS feed, file_day, doc FROM ({_json_objects_sql("inbox_opdb")})
    UNION ALL SELECT 'web_events', file_day, doc FROM ({_json_objects_sql("inbox_web_events")})),
entries AS (
    SELECT *, json_type(doc, '/' || field) AS kind, doc ->> ('/' || field) AS text
    FROM (SELECT *, unnest(json_keys(doc)) AS field FROM docs)),
fields AS (
    SELECT feed, file_day, field,
        CASE WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(kind <> 'VARCHAR' AND regexp_full_match(text, '-?[0-9]+')) THEN 'integer'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'float'
            WHEN count({parse_date_sql("text")}) = count(*) THEN 'date'
            WHEN count({parse_timestamp_sql("text")}) = count(*) THEN 'timestamp'
            WHEN bool_and(kind = 'OBJECT') THEN 'record'
            WHEN bool_and(kind = 'ARRAY') THEN 'array' ELSE 'string' END AS data_type,
        count(*) AS filled
    FROM entries WHERE kind <> 'NULL' GROUP BY feed, file_day, field)
SELECT *,
    EXISTS (FROM fields e WHERE e.feed = f.feed AND e.file_day < f.file_day) AND NOT EXISTS (
        FROM fields e WHERE e.feed = f.feed AND e.file_day < f.file_day AND e.field = f.field)
        AS is_new
FROM fields f
"""
