"""DuckDB SQL reference implementation of price elasticity, used by tests to validate the job."""

from tillhouse.models.sql import SILVER_CTES

PRICE_ELASTICITY = f"""
WITH {SILVER_CTES},
centred AS (
    SELECT *, ln(unit_price) - avg(ln(unit_price)) OVER cell AS x,
        ln(quantity) - avg(ln(quantity)) OVER cell AS y,
        min(unit_price) OVER cell < max(unit_price) OVER cell AS varies
    FROM sold WHERE sku IS NOT NULL AND date IS NOT NULL AND quantity > 0 AND unit_price > 0
    WINDOW cell AS (PARTITION BY category, sku, currency))
SELECT category, count(*) AS line_count, count(DISTINCT (sku, currency)) AS cells,
    if(bool_or(varies), round(sum(x * y) / sum(x * x), 6), NULL) AS elasticity
FROM centred GROUP BY category
"""
