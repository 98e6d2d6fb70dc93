"""The outcome of the order audit in plain DuckDB SQL. Tests compare the job with it."""

from tillhouse.models.sql import SILVER_CTES

PUBLISH_CHECKED_ORDERS = f"""
WITH {SILVER_CTES}
SELECT date,
    CASE WHEN order_id IS NULL OR date IS NULL THEN 'null_key'
        WHEN namesakes > 1 THEN 'repeated_key' ELSE 'published' END AS outcome,
    count(*) AS orders, sum(usd) AS usd
FROM (SELECT *, count(*) OVER (PARTITION BY order_id) AS namesakes FROM headers)
GROUP BY ALL
"""
