"""DuckDB SQL equivalents of the ``publishing`` queries."""

from tillscope.queries.common_sql import (
    contribution_mart_sql,
    month_number,
    trends_mart_sql,
)
from tillscope.queries.concentration_sql import TOP5_SHARE
from tillscope.queries.trends_sql import INDUSTRY_MIX_SQL, TOTAL_GROWTH_SQL

TRENDS_MART = trends_mart_sql("national_levels")

CONTRIBUTION_MART = contribution_mart_sql("state_rates")

MART_CONTROL_TOTALS = f"""
    SELECT mart, unnest(['parquet', 'csv']) AS file_format, market_id, count(*) AS row_count,
        min(date) AS first_month, max(date) AS last_month,
        count(*) - count(measure) AS null_measures, sum(measure) AS measure_sum
    FROM (
        SELECT 'marts_market_trends' AS mart, market_id, date, sales_index AS measure FROM ({TRENDS_MART})
        UNION ALL
        SELECT 'marts_growth_contribution', market_id, date, state_contribution FROM ({CONTRIBUTION_MART})
    )
    GROUP BY mart, market_id"""

_MONTHLY_METRICS = f"""(
    SELECT market_id, metric, date, metric_value
    FROM ({TOTAL_GROWTH_SQL})
    UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (total_sales, mom_growth_pct, yoy_growth_pct))
    UNION ALL
    SELECT market_id, 'top5_state_growth_share_pct', date, top5_share_pct FROM ({TOP5_SHARE})
)"""

KPI_SNAPSHOT = f"""
    SELECT market_id, metric, latest_month,
        max(metric_value) FILTER (date = latest_month) AS latest_value,
        avg(metric_value) FILTER ({month_number("date")} > {month_number("latest_month")} - 12)
            AS last_12m_avg
    FROM (
        SELECT market_id, max(date) AS latest_month,
            unnest(['total_sales', 'mom_growth_pct', 'yoy_growth_pct', 'top5_state_growth_share_pct'])
                AS metric
        FROM national_levels
        GROUP BY market_id
    )
    LEFT JOIN {_MONTHLY_METRICS} USING (market_id, metric)
    GROUP BY ALL"""

TRAILING_KPIS = f"""
    SELECT market_id, metric, now.date, now.metric_value,
        avg(past.metric_value) AS last_12m_avg, count(past.metric_value) AS months_used
    FROM {_MONTHLY_METRICS} AS now JOIN {_MONTHLY_METRICS} AS past USING (market_id, metric)
    WHERE {month_number("now.date")} - {month_number("past.date")} BETWEEN 0 AND 11
    GROUP BY ALL"""

CHART_DATA = f"""
    WITH totals AS ({TOTAL_GROWTH_SQL})
    SELECT market_id, 'total_sales_trend' AS chart, 'total' AS series, date AS period,
        total_sales AS chart_value
    FROM totals
    UNION ALL SELECT market_id, 'growth_yoy_mom', 'mom', date, mom_growth_pct FROM totals
    UNION ALL SELECT market_id, 'growth_yoy_mom', 'yoy', date, yoy_growth_pct FROM totals
    UNION ALL SELECT market_id, 'seasonality_heatmap', date[:4], date[6:], total_sales FROM totals
    UNION ALL SELECT market_id, 'industry_share_trend', industry, date, share_pct FROM ({INDUSTRY_MIX_SQL})
    UNION ALL
    SELECT market_id, 'top5_growth_share_trend', 'top5', date, top5_share_pct FROM ({TOP5_SHARE})"""

CSV_ROUND_TRIP_RATES = """
    SELECT market_id, date, nullif(state, '') AS state, nullif(region, '') AS region,
        nullif(industry, '') AS industry, yoy_pct
    FROM state_rates"""
