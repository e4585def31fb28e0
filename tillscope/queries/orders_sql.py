"""DuckDB reference SQL for the ``orders`` queries."""

from tillscope.queries.common_sql import (
    contribution_mart_sql,
    month_number,
    trends_mart_sql,
)

_PRICED_LINES = """(
    SELECT 0 AS market_id, strftime(o_orderdate, '%Y-%m') AS date, p_type AS industry, o_custkey,
        l_extendedprice::DECIMAL(28, 2) AS price
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN part ON l_partkey = p_partkey
    WHERE isfinite(l_extendedprice) AND o_orderdate IS NOT NULL AND p_type IS NOT NULL
)"""

ORDER_TRENDS = f"""
    WITH levels AS (
        SELECT market_id, date, industry, sum(price)::DOUBLE AS sales_amount
        FROM {_PRICED_LINES}
        WHERE date BETWEEN '1998-01' AND '2000-12'
        GROUP BY ALL
    )
    SELECT * EXCLUDE (market_id) FROM ({trends_mart_sql("levels")})"""

ORDER_CONTRIBUTION = f"""
    WITH sales AS (
        SELECT market_id, date, n_name AS state, r_name AS region, industry, sum(price)::DOUBLE AS amount
        FROM {_PRICED_LINES}
        JOIN customer ON o_custkey = c_custkey
        JOIN nation ON c_nationkey = n_nationkey
        JOIN region ON n_regionkey = r_regionkey
        WHERE n_name IS NOT NULL AND r_name IS NOT NULL
        GROUP BY ALL
    ),
    rates AS (
        SELECT now.* EXCLUDE (amount), (now.amount / nullif(base.amount, 0) - 1) * 100 AS yoy_pct
        FROM sales AS now LEFT JOIN sales AS base
            ON now.state = base.state AND now.industry = base.industry
            AND {month_number("now.date")} = {month_number("base.date")} + 12
        WHERE now.date BETWEEN '1998-01' AND '2000-12'
    )
    SELECT * EXCLUDE (market_id) FROM ({contribution_mart_sql("rates")})"""
