"""Brute-force DuckDB reference queries for testing the basket rule and product group jobs."""

_BASKET_CTES = """
members AS (
    SELECT DISTINCT order_id, sku FROM opdb_feed
    WHERE source_table = 'order_items' AND order_id IS NOT NULL AND sku IS NOT NULL),
singles AS (SELECT sku, count(*) AS n FROM members GROUP BY sku),
together AS (
    SELECT order_id, x.sku AS a, y.sku AS b
    FROM members x JOIN members y USING (order_id) WHERE x.sku <> y.sku),
pairs AS (SELECT a, b, count(*) AS n FROM together GROUP BY ALL)
"""

BASKET_RULES = f"""
WITH {_BASKET_CTES},
rules AS (
    SELECT a AS if_sku_1, NULL::VARCHAR AS if_sku_2, b AS then_sku, p.n AS baskets, s.n AS given
    FROM pairs p JOIN singles s ON sku = a
    UNION ALL
    SELECT a, b, sku, count(*), n
    FROM pairs JOIN together USING (a, b) JOIN members USING (order_id)
    WHERE n >= 5 AND a < b AND sku NOT IN (a, b) GROUP BY ALL)
SELECT if_sku_1, if_sku_2, then_sku, baskets, baskets / given AS confidence,
    confidence * (SELECT count(DISTINCT order_id) FROM members) / n AS lift
FROM rules JOIN singles ON sku = then_sku WHERE baskets >= 5 AND baskets * 5 >= given
"""

PRODUCT_GROUPS = f"""
WITH RECURSIVE {_BASKET_CTES},
links AS (
    SELECT a, b FROM pairs p JOIN singles x ON x.sku = a JOIN singles y ON y.sku = b
    WHERE p.n >= 3 AND p.n * 10 >= x.n + y.n - p.n),
reach(sku, other) AS (
    SELECT sku, sku FROM singles UNION SELECT sku, b FROM reach JOIN links ON a = other)
SELECT sku, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY sku
"""
