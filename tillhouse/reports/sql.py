"""Reference DuckDB SQL for the exact (non-approximate) reports, used to verify jobs in tests."""

from tillhouse.models.sql import SILVER_CTES

_CALENDAR = (
    "calendar AS (SELECT DATE '2024-01-01' + i::INT AS day FROM range(121) r(i))"
)

TOP_CATEGORIES_BY_GMV = f"""
WITH {SILVER_CTES}
SELECT category, sum(usd) AS gmv_usd FROM sold WHERE order_ts >= '2024-04-24'
GROUP BY category ORDER BY gmv_usd DESC NULLS LAST, category LIMIT 5
"""

NET_DAILY_REVENUE = f"""
WITH {SILVER_CTES}
SELECT date, count(*) FILTER (status <> 'cancelled') AS orders,
    count(*) FILTER (status = 'cancelled') AS cancelled,
    count(*) FILTER (status <> 'cancelled' AND usd IS NULL) AS unpriced,
    coalesce(sum(usd) FILTER (status <> 'cancelled'), 0) AS net_usd,
    coalesce(sum(usd) FILTER (status = 'cancelled'), 0) AS cancelled_usd,
    net_usd::DOUBLE / nullif(orders - unpriced, 0) AS net_aov_usd
FROM latest_headers WHERE date IS NOT NULL GROUP BY date
"""

CATEGORY_REVENUE_TREND = f"""
WITH {SILVER_CTES}, {_CALENDAR},
daily AS (SELECT category, date, sum(usd) AS usd FROM sold WHERE date IS NOT NULL GROUP BY ALL)
SELECT category, day AS date,
    coalesce(sum(usd) FILTER (d.date = day), 0) AS gmv_usd,
    coalesce(sum(usd) FILTER (d.date BETWEEN day - 6 AND day), 0) AS gmv_7d,
    coalesce(sum(usd) FILTER (d.date BETWEEN date_trunc('month', day) AND day), 0) AS gmv_mtd,
    gmv_7d::DOUBLE / nullif(sum(usd) FILTER (d.date BETWEEN day - 13 AND day - 7), 0) AS week_ratio
FROM daily d, calendar GROUP BY category, day
"""

REVENUE_CUBE = f"""
WITH {SILVER_CTES},
cells AS (
    SELECT order_id, usd, date_trunc('month', date)::DATE AS month, category,
        coalesce(country, 'unknown') AS country
    FROM sold s
    LEFT JOIN customer_periods c ON c.customer_id = s.customer_id
        AND order_ts >= valid_from AND order_ts < coalesce(superseded, 'infinity')
    WHERE date IS NOT NULL)
SELECT grouping(month, country, category)::INT AS rolled_up, month, country, category,
    count(DISTINCT order_id) AS orders, sum(usd) AS gmv_usd
FROM cells GROUP BY CUBE (month, country, category) HAVING count(*) > 0
"""

CATEGORY_MARGIN = f"""
WITH {SILVER_CTES},
costed AS (
    SELECT *, quantity * unit_cost AS cost, usd IS NOT NULL AND cost IS NOT NULL AS is_whole
    FROM sold WHERE date IS NOT NULL AND status <> 'cancelled')
SELECT date_trunc('week', date)::DATE AS week, category,
    coalesce(sum(usd) FILTER (is_whole), 0) AS revenue_usd,
    coalesce(sum(cost) FILTER (is_whole), 0) AS cost_usd,
    (revenue_usd - cost_usd)::DOUBLE / nullif(revenue_usd, 0) AS margin_rate,
    count(*) FILTER (NOT is_whole) AS skipped_lines
FROM costed GROUP BY week, category
"""

TOP_PRODUCTS_PER_CATEGORY = f"""
WITH {SILVER_CTES},
monthly AS (
    SELECT date_trunc('month', date)::DATE AS month, category, sku, sum(usd) AS gmv_usd,
        sum(quantity)::BIGINT AS units
    FROM sold WHERE sku IS NOT NULL AND date IS NOT NULL AND usd IS NOT NULL GROUP BY ALL)
SELECT month, category,
    (row_number() OVER (PARTITION BY month, category ORDER BY gmv_usd DESC, sku))::INT AS rank,
    sku, gmv_usd, units
FROM monthly QUALIFY rank <= 5
"""

PRODUCT_ABC_CLASSES = f"""
WITH {SILVER_CTES},
ranked AS (
    SELECT *, row_number() OVER w AS rank, sum(gmv_usd) OVER w AS reached,
        sum(gmv_usd) OVER () AS total
    FROM (SELECT sku, sum(usd) AS gmv_usd FROM sold WHERE sku IS NOT NULL GROUP BY sku)
    WHERE gmv_usd > 0 WINDOW w AS (ORDER BY gmv_usd DESC, sku))
SELECT sku, gmv_usd, rank, reached::DOUBLE / total AS cumulative_share,
    CASE WHEN (reached - gmv_usd) * 100 < total * 80 THEN 'A'
        WHEN (reached - gmv_usd) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""

CUSTOMER_BASE_DAILY = f"""
WITH {SILVER_CTES},
states AS (
    SELECT customer_id, country, status, date
    FROM customer_periods, (SELECT DATE '2023-12-31' + i::INT AS date FROM range(122) r(i))
    WHERE valid_from::DATE <= date AND date < coalesce(superseded::DATE, 'infinity'))
SELECT s.date, s.country, s.status, count(*) AS customers,
    count(*) FILTER (eve.date IS NULL OR eve.country IS DISTINCT FROM s.country
        OR eve.status IS DISTINCT FROM s.status) AS entered
FROM states s LEFT JOIN states eve ON eve.customer_id = s.customer_id AND eve.date = s.date - 1
WHERE s.date >= '2024-01-01' GROUP BY ALL
"""

CUSTOMER_SUMMARY = f"""
WITH {SILVER_CTES},
everyone AS (
    SELECT customer_id FROM standing UNION SELECT customer_id FROM tracked
    UNION SELECT customer_id FROM opdb_feed WHERE source_table = 'customers'),
buying AS (
    SELECT customer_id, count(*) AS n, sum(usd) AS usd, min(order_ts) AS first_order_ts,
        max(order_ts) AS last_order_ts
    FROM standing GROUP BY ALL),
browsing AS (SELECT customer_id, count(*) AS n, max(ts) AS last_seen_ts FROM tracked GROUP BY ALL)
SELECT customer_id, status, country, coalesce(buying.n, 0) AS orders, coalesce(usd, 0) AS spend_usd,
    first_order_ts, last_order_ts, coalesce(browsing.n, 0) AS events, last_seen_ts
FROM everyone
LEFT JOIN (FROM customer_periods WHERE superseded IS NULL) USING (customer_id)
LEFT JOIN buying USING (customer_id)
LEFT JOIN browsing USING (customer_id)
WHERE customer_id IS NOT NULL
"""

RFM_SCORES = f"""
WITH {SILVER_CTES},
buyers AS (
    SELECT customer_id, (DATE '2024-05-01' - max(date))::INT AS recency_days, count(*) AS orders,
        coalesce(sum(usd), 0) AS spend_usd
    FROM standing GROUP BY customer_id)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY spend_usd) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
"""

COHORT_RETENTION = f"""
WITH {SILVER_CTES},
members AS (
    SELECT customer_id, date_trunc('week', min(date))::DATE AS cohort_week
    FROM standing GROUP BY customer_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM members GROUP BY ALL),
weeks AS (
    SELECT cohort_week, ((date - cohort_week) // 7)::INT AS week_number, cohort_size,
        count(DISTINCT customer_id) AS buyers, buyers / cohort_size AS retention,
        coalesce(sum(usd), 0) AS revenue_usd
    FROM standing JOIN members USING (customer_id) JOIN sizes USING (cohort_week)
    GROUP BY cohort_week, week_number, cohort_size)
SELECT *, sum(revenue_usd) OVER (PARTITION BY cohort_week ORDER BY week_number) AS cumulative_usd
FROM weeks
"""

ACTIVE_CUSTOMERS = f"""
WITH {SILVER_CTES}, {_CALENDAR},
visits AS (
    SELECT DISTINCT customer_id, date AS seen, min(date) OVER (PARTITION BY customer_id) AS debut
    FROM timeline)
SELECT day AS date, count(DISTINCT customer_id) FILTER (seen = day) AS active_1d,
    count(DISTINCT customer_id) FILTER (seen > day - 7) AS active_7d,
    count(DISTINCT customer_id) AS active_28d,
    count(DISTINCT customer_id) FILTER (debut = day) AS first_seen,
    active_1d / nullif(active_28d, 0) AS stickiness
FROM calendar LEFT JOIN visits ON seen BETWEEN day - 27 AND day GROUP BY day
"""

CONVERSION_FUNNEL = f"""
WITH {SILVER_CTES}
SELECT nullif(count(*) FILTER (event = 'page_view'), 0) AS page_views,
    nullif(count(*) FILTER (event = 'add_to_cart'), 0) AS add_to_cart,
    nullif(count(*) FILTER (event = 'checkout_start'), 0) AS checkout_start,
    nullif(count(*) FILTER (event = 'purchase'), 0) AS purchase,
    add_to_cart / page_views AS add_to_cart_rate, purchase / page_views AS conversion_rate
FROM tracked WHERE ts >= '2024-04-17'
"""

ORDERED_FUNNEL = f"""
WITH {SILVER_CTES},
views AS (
    SELECT customer_id, date, min(ts) AS t1, t1 + INTERVAL 24 HOUR AS expiry
    FROM timeline WHERE event = 'page_view' GROUP BY customer_id, date),
carts AS (
    SELECT *, (SELECT min(ts) FROM timeline e WHERE e.customer_id = a.customer_id
        AND event = 'add_to_cart' AND ts >= t1 AND ts < expiry) AS t2 FROM views a),
checkouts AS (
    SELECT *, (SELECT min(ts) FROM timeline e WHERE e.customer_id = a.customer_id
        AND event = 'checkout_start' AND ts >= t2 AND ts < expiry) AS t3 FROM carts a),
buys AS (
    SELECT *, (SELECT min(ts) FROM timeline e WHERE e.customer_id = a.customer_id
        AND event = 'purchase' AND ts >= t3 AND ts < expiry) AS t4 FROM checkouts a)
SELECT date, count(t1) AS viewed, count(t2) AS carted, count(t3) AS checked_out,
    count(t4) AS purchased
FROM buys GROUP BY date
"""

FUNNEL_BY_CATEGORY_DEVICE = f"""
WITH {SILVER_CTES}
SELECT date_trunc('week', date)::DATE AS week, coalesce(p.category, 'unknown') AS category, device,
    count(*) FILTER (event = 'page_view') AS page_views,
    count(*) FILTER (event = 'add_to_cart') AS add_to_cart,
    count(*) FILTER (event = 'checkout_start') AS checkout_start,
    count(*) FILTER (event = 'purchase') AS purchase,
    add_to_cart / nullif(page_views, 0) AS add_to_cart_rate,
    purchase / nullif(page_views, 0) AS conversion_rate
FROM tracked e
LEFT JOIN product_periods p
    ON p.sku = e.sku AND date >= valid_from AND date < coalesce(superseded, 'infinity')
WHERE ts IS NOT NULL GROUP BY 1, 2, 3
"""

LAST_TOUCH_REVENUE = f"""
WITH {SILVER_CTES},
touches AS (
    SELECT DISTINCT ON (o.customer_id, order_ts) o.customer_id, order_ts, ts, device
    FROM standing o JOIN timeline e ON e.customer_id = o.customer_id AND event = 'page_view'
        AND ts BETWEEN order_ts - INTERVAL 168 HOUR AND order_ts
    ORDER BY ts DESC, event_id NULLS FIRST)
SELECT date, ts IS NOT NULL AS attributed, device, count(*) AS orders,
    coalesce(sum(usd), 0) AS revenue_usd
FROM standing LEFT JOIN touches USING (customer_id, order_ts) GROUP BY ALL
"""

WEB_SESSIONS = f"""
WITH {SILVER_CTES},
paused AS (
    SELECT *, coalesce(ts >= lag(ts) OVER w + INTERVAL 30 MINUTE, true) AS opens FROM timeline
    WINDOW w AS (PARTITION BY customer_id ORDER BY ts, event_id NULLS FIRST)),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY customer_id ORDER BY ts) AS visit FROM paused)
SELECT customer_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
    count(DISTINCT sku) AS skus, max(device) FILTER (opens) AS entry_device,
    count(*) FILTER (event = 'purchase') > 0 AS purchased
FROM numbered GROUP BY customer_id, visit
"""

BURST_TRAFFIC = f"""
WITH {SILVER_CTES},
paced AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id ORDER BY epoch_us(ts)
        RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS pace
    FROM timeline)
SELECT customer_id, max(pace) AS peak_events, first(ts ORDER BY pace DESC, ts) AS peak_ts,
    count(*) AS events, count(*) FILTER (event = 'purchase') AS purchases
FROM paced GROUP BY customer_id HAVING peak_events >= 30
"""

TRAFFIC_ANOMALIES = f"""
WITH {SILVER_CTES}, {_CALENDAR},
counts AS (
    SELECT day, stage, (SELECT count(*) FROM tracked WHERE date = day AND event = stage) AS n
    FROM calendar, unnest(['page_view', 'add_to_cart', 'checkout_start', 'purchase']) s(stage))
SELECT c.day AS date, c.stage AS event, c.n AS events, median(earlier.n)::DOUBLE AS baseline,
    CASE WHEN c.n > 1.5 * baseline THEN 'high' WHEN c.n < 0.5 * baseline THEN 'low'
        ELSE 'normal' END AS flag
FROM counts c JOIN counts earlier
    ON earlier.stage = c.stage AND c.day - earlier.day IN (7, 14, 21, 28)
WHERE c.day >= '2024-01-29' GROUP BY 1, 2, 3
"""

LATE_THRESHOLD_SWEEP = f"""
WITH {SILVER_CTES},
thresholds AS (SELECT unnest([0, 6, 12, 24, 36, 48, 72]) AS threshold_h),
days AS (
    SELECT threshold_h, count(*) AS n, count(*) FILTER (delay_h > threshold_h) AS late,
        avg(coalesce(delay_h > threshold_h, false)::INT) FILTER (event = 'purchase') AS share
    FROM tracked, thresholds GROUP BY threshold_h, date)
SELECT threshold_h, coalesce(sum(late), 0)::BIGINT AS late_events,
    sum(late) / sum(n) AS share_late_events, avg(share) AS avg_daily_late_purchase_share
FROM thresholds LEFT JOIN days USING (threshold_h) GROUP BY threshold_h
"""

LATE_EVENTS_IMPACT = f"""
SELECT share_late_events, avg_daily_late_purchase_share
FROM ({LATE_THRESHOLD_SWEEP}) WHERE threshold_h = 6
"""

LATE_RESTATEMENTS = f"""
WITH {SILVER_CTES},
used AS (
    FROM copies WHERE event_id IS NOT NULL AND ts IS NOT NULL AND load_day IS NOT NULL),
first_sets AS (
    SELECT DISTINCT event_id, ts::DATE AS date, true AS in_first FROM used c
    WHERE ts::DATE = (SELECT min(ts)::DATE FROM used known
        WHERE known.event_id = c.event_id AND known.load_day <= c.ts::DATE)),
final_sets AS (SELECT event_id, min(ts)::DATE AS date, true AS in_final FROM used GROUP BY ALL)
SELECT date, count(in_first) AS first_events, count(in_final) AS final_events,
    count(*) - first_events AS gained, count(*) - final_events AS lost
FROM first_sets FULL JOIN final_sets USING (event_id, date) GROUP BY date
"""

ARRIVAL_COMPLETENESS = f"""
WITH {SILVER_CTES}
SELECT DISTINCT device, (load_day - date)::INT AS lag_days,
    count(*) OVER (PARTITION BY device, lag_days) AS events,
    cume_dist() OVER (PARTITION BY device ORDER BY lag_days) AS arrived_share
FROM tracked WHERE ts IS NOT NULL AND load_day IS NOT NULL
"""

NOWCAST_DAILY_EVENTS = f"""
WITH {SILVER_CTES},
kept AS (FROM tracked WHERE ts IS NOT NULL AND load_day <= '2024-04-30'),
recent AS (
    SELECT date, device, count(*) AS seen FROM kept
    WHERE date BETWEEN '2024-04-24' AND '2024-04-30' GROUP BY ALL),
rated AS (
    SELECT *, (
        SELECT avg((k.load_day - k.date <= DATE '2024-04-30' - r.date)::INT) FROM kept k
        WHERE k.device IS NOT DISTINCT FROM r.device AND k.date < '2024-04-01') AS completeness
    FROM recent r)
SELECT *, seen / nullif(completeness, 0) AS expected FROM rated
"""
