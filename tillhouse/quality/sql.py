"""DuckDB SQL reference implementations of the quality jobs, used to verify them in tests."""

from tillhouse.models.sql import SILVER_CTES

QUALITY_CHECKS = f"""
WITH {SILVER_CTES}
SELECT 'fact_orders_pk_unique' AS test, count(*) FILTER (n > 1) AS failures
FROM (SELECT count(*) AS n FROM headers GROUP BY order_id)
UNION ALL
SELECT 'fact_web_events_pk_unique', count(*) FILTER (n > 1)
FROM (SELECT count(*) AS n FROM tracked GROUP BY event_id)
UNION ALL
SELECT 'orders_not_null', count(*) FROM headers WHERE order_id IS NULL OR order_ts IS NULL
UNION ALL
SELECT 'events_not_null', count(*) FROM tracked WHERE event_id IS NULL OR ts IS NULL
UNION ALL
SELECT 'gold_freshness', count(DISTINCT date) FROM tracked WHERE date < '2024-04-29'
"""

DUPLICATE_KEY_REPORT = """
FROM (
    SELECT 'orders' AS feed, order_id::VARCHAR AS key_value, NULL::TIMESTAMP AS version_ts,
        count(*) AS copies,
        count(DISTINCT (customer_id, order_timestamp, status, currency, total_amount)) AS variants
    FROM opdb_feed WHERE source_table = 'orders' GROUP BY order_id
    UNION ALL
    SELECT 'customers', customer_id, make_timestamp(epoch_us(op_ts)), count(*),
        count(DISTINCT (status, country))
    FROM opdb_feed WHERE source_table = 'customers' AND op_ts IS NOT NULL
    GROUP BY customer_id, op_ts
    UNION ALL
    SELECT 'web_events', event_id, NULL, count(*),
        count(DISTINCT (ts, customer_id, event, sku, device))
    FROM web_events GROUP BY event_id
    UNION ALL
    SELECT 'catalog', sku, snapshot_date::TIMESTAMP, count(*),
        count(DISTINCT (title, category, unit_cost, active_flag))
    FROM catalog_snapshots WHERE snapshot_date IS NOT NULL GROUP BY sku, snapshot_date)
WHERE copies > 1 AND key_value IS NOT NULL
"""

ORPHAN_REFERENCES = f"""
WITH {SILVER_CTES},
accounts AS (FROM opdb_feed WHERE source_table = 'customers'),
dangling AS (
    SELECT 'item_order' AS relation, order_id::VARCHAR AS missing_value
    FROM items ANTI JOIN headers USING (order_id)
    UNION ALL SELECT 'order_item', order_id::VARCHAR FROM headers ANTI JOIN items USING (order_id)
    UNION ALL
    SELECT 'order_customer', customer_id FROM headers ANTI JOIN accounts USING (customer_id)
    UNION ALL
    SELECT 'event_customer', customer_id FROM copies ANTI JOIN accounts USING (customer_id)
    UNION ALL SELECT 'item_product', sku FROM items ANTI JOIN catalog_snapshots USING (sku)
    UNION ALL SELECT 'event_product', sku FROM copies ANTI JOIN catalog_snapshots USING (sku))
SELECT *, count(*) AS row_count FROM dangling WHERE missing_value IS NOT NULL GROUP BY ALL
"""

FEED_CALENDAR = """
WITH arrivals AS (
    SELECT feed, day, count(*) AS n FROM (
        SELECT 'opdb' AS feed, file_day AS day FROM opdb_feed
        UNION ALL SELECT 'web_events', load_day FROM web_events
        UNION ALL SELECT 'catalog', snapshot_date FROM catalog_snapshots
        UNION ALL SELECT 'fx', rate_date FROM fx_rates WHERE eur_usd IS NOT NULL)
    GROUP BY ALL),
grid AS (
    SELECT feed, DATE '2024-01-01' + i::INT AS date
    FROM unnest(['opdb', 'web_events', 'catalog', 'fx']) f(feed), range(122) r(i))
SELECT g.feed, date, coalesce(sum(n) FILTER (day = date), 0)::BIGINT AS row_count,
    max(day) AS last_day, (date - last_day)::INT AS age_days,
    coalesce(age_days > 2, true) AS is_stale
FROM grid g LEFT JOIN arrivals a ON a.feed = g.feed AND day <= date
GROUP BY g.feed, date
"""

_TEXT_COLUMNS = {
    "opdb_feed": (
        "source_table",
        "customer_id",
        "status",
        "country",
        "currency",
        "sku",
    ),
    "web_events": ("event_id", "customer_id", "event", "sku", "device"),
    "catalog_snapshots": ("sku", "title", "category"),
}

FEED_COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count(v) AS null_count,
        count(*) FILTER (v = '' OR v LIKE ' %' OR v LIKE '% ') AS untidy_count,
        count(DISTINCT v) AS distinct_count, first(v ORDER BY n DESC, v) AS top_value,
        coalesce(max(n), 0) AS top_count
    FROM (SELECT {column} AS v, count({column}) OVER (PARTITION BY {column}) AS n FROM {table})
    """ for table, columns in _TEXT_COLUMNS.items() for column in columns)

ORDER_TOTAL_RECONCILIATION = f"""
WITH {SILVER_CTES},
h AS (
    SELECT order_id, count(*) AS n, count(total_amount) AS filled,
        count(DISTINCT total_amount) AS totals, max(total_amount) AS header_total
    FROM headers GROUP BY order_id),
i AS (
    SELECT order_id, count(*) AS n, count(quantity * unit_price) AS filled,
        sum(quantity * unit_price) AS line_total
    FROM items GROUP BY order_id)
SELECT order_id,
    CASE WHEN h.n IS NULL THEN 'no_header' WHEN i.n IS NULL THEN 'no_items'
        WHEN h.filled < h.n OR i.filled < i.n THEN 'null_amount'
        WHEN totals > 1 THEN 'headers_disagree'
        WHEN header_total <> line_total THEN 'mismatch' END AS finding,
    coalesce(h.n, 0) AS headers, coalesce(i.n, 0) AS item_count, header_total, line_total
FROM h FULL JOIN i USING (order_id)
WHERE order_id IS NOT NULL AND finding IS NOT NULL
"""

PURCHASE_ORDER_MATCHING = f"""
WITH {SILVER_CTES}
SELECT DISTINCT ON (event_id) event_id, e.customer_id, ts, order_id, order_ts
FROM (FROM tracked WHERE event = 'purchase') e
LEFT JOIN (FROM headers WHERE order_id IS NOT NULL) h ON h.customer_id = e.customer_id
    AND order_ts BETWEEN ts - INTERVAL 300 SECOND AND ts + INTERVAL 300 SECOND
ORDER BY abs(epoch_us(order_ts) - epoch_us(ts)), order_ts, order_id
"""

DOUBLE_SUBMITTED_ORDERS = f"""
WITH {SILVER_CTES},
baskets AS (
    SELECT order_id, list_sort(list(DISTINCT (sku, quantity, unit_price))) AS basket
    FROM items GROUP BY order_id),
placed AS (FROM latest_headers LEFT JOIN baskets USING (order_id))
SELECT DISTINCT ON (o.order_id) o.order_id, o.order_ts, o.customer_id, o.currency, o.total_amount,
    e.order_id AS repeats_order_id, date_diff('second', e.order_ts, o.order_ts) AS seconds_later
FROM placed o JOIN placed e
    ON e.customer_id = o.customer_id AND e.total_amount = o.total_amount
    AND e.currency IS NOT DISTINCT FROM o.currency
WHERE (e.order_ts, e.order_id) < (o.order_ts, o.order_id) AND seconds_later <= 600
    AND (o.basket IS NULL OR o.basket = e.basket)
ORDER BY e.order_ts DESC, e.order_id DESC
"""

REVENUE_BRIDGE = f"""
WITH {SILVER_CTES},
gross AS (SELECT date, coalesce(sum(usd), 0) AS gross_usd FROM headers GROUP BY date)
SELECT date, gross_usd, gross_usd - coalesce(sum(usd), 0) AS superseded_usd,
    coalesce(sum(usd) FILTER (status = 'cancelled'), 0) AS cancelled_usd,
    coalesce(sum(usd) FILTER (status IS NULL), 0) AS no_status_usd,
    coalesce(sum(usd) FILTER (status <> 'cancelled'), 0) AS net_usd
FROM gross LEFT JOIN latest_headers USING (date) WHERE date IS NOT NULL GROUP BY date, gross_usd
"""

LATE_DIMENSION_IMPACT = f"""
WITH {SILVER_CTES},
arrivals AS (
    SELECT *, (
        SELECT min(file_day) FROM opdb_feed f
        WHERE source_table = 'customers' AND f.customer_id = p.customer_id
            AND epoch_us(op_ts) = epoch_us(valid_from) AND f.status IS NOT DISTINCT FROM p.status
            AND f.country IS NOT DISTINCT FROM p.country) AS arrived
    FROM customer_periods p)
SELECT date, count(*) AS orders, count(*) - count(arrived) AS without_version,
    count(*) FILTER (arrived > file_day) AS version_came_later,
    (max(arrived - file_day) FILTER (arrived > file_day))::INT AS longest_wait_days
FROM headers h
LEFT JOIN arrivals a ON a.customer_id = h.customer_id
    AND order_ts >= valid_from AND order_ts < coalesce(superseded, 'infinity')
WHERE date IS NOT NULL GROUP BY date
"""
