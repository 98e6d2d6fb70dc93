"""Reference DuckDB SQL for the models, over the bronze feeds. Tests compare job output with it.

The queries favour obvious correctness over performance. `SILVER_CTES` holds the common table
expressions shared with the reference queries in other packages.
"""

SILVER_CTES = """
copies AS (SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts) FROM web_events),
tracked AS (
    SELECT *, ts::DATE AS date, load_day + INTERVAL 86399 SECOND AS load_ts,
        (epoch_us(load_ts) - epoch_us(ts)) // 3600000000 AS delay_h
    FROM copies
    QUALIFY 1 = row_number() OVER (
        PARTITION BY event_id
        ORDER BY ts NULLS FIRST, customer_id NULLS FIRST, event NULLS FIRST, sku NULLS FIRST,
            device NULLS FIRST, load_day NULLS LAST)),
timeline AS (FROM tracked WHERE customer_id IS NOT NULL AND ts IS NOT NULL),
versions AS (
    SELECT DISTINCT ON (customer_id, op_ts)
        customer_id, status, country, make_timestamp(epoch_us(op_ts)) AS valid_from
    FROM opdb_feed
    WHERE source_table = 'customers' AND customer_id IS NOT NULL AND op_ts IS NOT NULL
    ORDER BY status NULLS FIRST, country NULLS FIRST),
snapshots AS (
    SELECT DISTINCT ON (sku, snapshot_date)
        sku, title, category, unit_cost, active_flag, snapshot_date AS valid_from
    FROM catalog_snapshots
    WHERE sku IS NOT NULL AND snapshot_date IS NOT NULL
    ORDER BY title NULLS FIRST, category NULLS FIRST, unit_cost NULLS FIRST,
        active_flag NULLS FIRST),
items AS (
    SELECT order_id, sku, quantity, unit_price FROM opdb_feed WHERE source_table = 'order_items'),
headers AS (
    SELECT h.*, if(currency = 'EUR', eur_usd, 1::DECIMAL(12, 6)) AS to_usd,
        (total_amount::DECIMAL(24, 2) * to_usd)::DECIMAL(31, 8) AS usd
    FROM (
        SELECT order_id, customer_id, status, currency, total_amount, file_day,
            make_timestamp(order_timestamp * 1000000) AS order_ts, order_ts::DATE AS date
        FROM opdb_feed WHERE source_table = 'orders') h
    LEFT JOIN fx_rates ON rate_date = date),
latest_headers AS (
    SELECT DISTINCT ON (order_id) * FROM headers WHERE order_id IS NOT NULL
    ORDER BY file_day DESC NULLS LAST, order_ts DESC NULLS LAST, status DESC NULLS LAST,
        customer_id DESC NULLS LAST, currency DESC NULLS LAST, total_amount DESC NULLS LAST),
standing AS (
    FROM headers
    WHERE status <> 'cancelled' AND customer_id IS NOT NULL AND order_ts IS NOT NULL),
customer_periods AS (
    SELECT *, min(valid_from) OVER later AS superseded FROM versions
    WINDOW later AS (PARTITION BY customer_id ORDER BY valid_from
        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)),
product_periods AS (
    SELECT *, min(valid_from) OVER later AS superseded FROM snapshots
    WINDOW later AS (PARTITION BY sku ORDER BY valid_from
        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)),
sold AS (
    SELECT h.order_id, order_ts, date, customer_id, status, currency, i.sku, quantity, unit_price,
        ((quantity::DECIMAL(19, 0) * unit_price)::DECIMAL(24, 2) * to_usd)::DECIMAL(31, 8) AS usd,
        p.category AS listed_category, coalesce(p.category, 'unknown') AS category,
        unit_cost, active_flag
    FROM headers h
    JOIN items i USING (order_id)
    LEFT JOIN product_periods p
        ON p.sku = i.sku AND date >= valid_from AND date < coalesce(superseded, 'infinity'))
"""

DIM_CUSTOMER = f"""
WITH {SILVER_CTES}
SELECT customer_id, status, country, valid_from,
    strftime(coalesce(superseded - INTERVAL 1 SECOND, '9999-12-31'), '%Y-%m-%d %H:%M:%S')
        AS valid_to,
    superseded IS NULL AS is_current
FROM customer_periods
"""

DIM_PRODUCT = f"""
WITH {SILVER_CTES}
SELECT * EXCLUDE (superseded), coalesce(superseded - 1, '9999-12-31') AS valid_to,
    superseded IS NULL AS is_current
FROM product_periods
"""

FACT_ORDERS = f"""
WITH {SILVER_CTES}
SELECT order_id, customer_id, order_ts, status,
    (SELECT count(*) FROM items i WHERE i.order_id = h.order_id) AS item_count,
    currency, total_amount AS total_amount_source, usd AS total_amount_usd
FROM headers h
"""

FACT_ORDER_LINES = f"""
WITH {SILVER_CTES}
SELECT order_id, order_ts, customer_id, currency, sku, quantity, usd AS amount_usd,
    listed_category AS category, unit_cost, active_flag
FROM sold
"""

FACT_WEB_EVENTS = f"WITH {SILVER_CTES} SELECT event_id, ts, customer_id, event, sku, device FROM tracked"

FACT_WEB_EVENTS_V2 = (
    f"WITH {SILVER_CTES} SELECT * EXCLUDE (load_day, date) FROM tracked"
)

GOLD_DAILY_METRICS = f"""
WITH {SILVER_CTES},
traffic AS (
    SELECT date, nullif(count(*) FILTER (event = 'page_view'), 0) AS views,
        count(*) FILTER (event = 'add_to_cart') AS carts,
        count(*) FILTER (event = 'purchase') AS buys
    FROM tracked GROUP BY date),
trade AS (
    SELECT date, count(*) FILTER (status <> 'cancelled') AS orders, sum(usd) AS gmv_usd
    FROM headers GROUP BY date)
SELECT date, orders, gmv_usd, gmv_usd::DOUBLE / nullif(orders, 0) AS aov_usd,
    carts / views AS add_to_cart_rate, buys / views AS conversion_rate
FROM traffic LEFT JOIN trade USING (date)
"""

GOLD_DAILY_LATE_IMPACT = f"""
WITH {SILVER_CTES}
SELECT date, count(*) AS events, count(*) FILTER (delay_h > 6) AS late_events,
    count(*) FILTER (event = 'purchase') AS purchases,
    count(*) FILTER (event = 'purchase' AND delay_h > 6) AS late_purchases,
    late_events / count(*) AS share_late_events,
    late_purchases / nullif(purchases, 0) AS share_late_purchases
FROM tracked GROUP BY date
"""

ORDERS_ASOF_CUSTOMER = f"""
WITH {SILVER_CTES}
SELECT order_id, h.customer_id, order_ts, h.status AS order_status,
    c.status AS customer_status, country, valid_from
FROM headers h
LEFT JOIN customer_periods c ON c.customer_id = h.customer_id
    AND order_ts >= valid_from AND order_ts < coalesce(superseded, 'infinity')
"""

ORDERS_USD_CARRIED_RATE = f"""
WITH {SILVER_CTES},
dated AS (
    SELECT *, (SELECT max(rate_date) FROM fx_rates WHERE eur_usd IS NOT NULL AND rate_date <= date)
        AS rate_date
    FROM headers WHERE currency = 'EUR')
SELECT order_id, order_ts, total_amount, rate_date, eur_usd,
    (date - rate_date)::INT AS rate_age_days,
    (total_amount::DECIMAL(24, 2) * eur_usd)::DECIMAL(31, 8) AS total_amount_usd
FROM dated LEFT JOIN fx_rates USING (rate_date)
"""

EVENTS_ASOF_DIMENSIONS = f"""
WITH {SILVER_CTES}
SELECT event_id, ts, e.customer_id, event, e.sku, status AS customer_status, country, category,
    active_flag
FROM tracked e
LEFT JOIN customer_periods c ON c.customer_id = e.customer_id
    AND ts >= c.valid_from AND ts < coalesce(c.superseded, 'infinity')
LEFT JOIN product_periods p ON p.sku = e.sku
    AND date >= p.valid_from AND date < coalesce(p.superseded, 'infinity')
"""

COMPACT_PRODUCT_HISTORY = f"""
WITH {SILVER_CTES},
islands AS (
    SELECT *, row_number() OVER (PARTITION BY sku ORDER BY valid_from) - row_number() OVER (
        PARTITION BY sku, title, category, unit_cost, active_flag ORDER BY valid_from) AS island
    FROM product_periods)
SELECT sku, title, category, unit_cost, active_flag, min(valid_from) AS valid_from,
    max(coalesce(superseded - 1, '9999-12-31')) AS valid_to,
    bool_or(superseded IS NULL) AS is_current, count(*) AS snapshots
FROM islands GROUP BY sku, title, category, unit_cost, active_flag, island
"""

CATALOG_CHANGES = f"""
WITH {SILVER_CTES},
steps AS (
    SELECT valid_from AS snapshot_date, lag(valid_from) OVER (ORDER BY valid_from) AS earlier
    FROM (SELECT DISTINCT valid_from FROM snapshots) QUALIFY earlier IS NOT NULL),
compared AS (
    SELECT snapshot_date, sku, was.valid_from IS NULL AS is_added,
        now.valid_from IS NULL AS is_removed, was.unit_cost AS old_cost, now.unit_cost AS new_cost,
        concat_ws(',',
            if(was.title IS DISTINCT FROM now.title, 'title', NULL),
            if(was.category IS DISTINCT FROM now.category, 'category', NULL),
            if(was.unit_cost IS DISTINCT FROM now.unit_cost, 'unit_cost', NULL),
            if(was.active_flag IS DISTINCT FROM now.active_flag, 'active_flag', NULL)) AS fields
    FROM (FROM snapshots JOIN steps ON valid_from = earlier) was
    FULL JOIN (FROM snapshots JOIN steps ON valid_from = snapshot_date) now
        USING (snapshot_date, sku))
SELECT snapshot_date, sku,
    CASE WHEN is_added THEN 'added' WHEN is_removed THEN 'removed' ELSE 'changed' END
        AS change_type,
    if(change_type = 'changed', fields, NULL) AS changed_fields, old_cost, new_cost
FROM compared WHERE is_added OR is_removed OR fields <> ''
"""
