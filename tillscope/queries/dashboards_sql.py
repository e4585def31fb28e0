"""DuckDB reference SQL for the ``dashboards`` queries."""

from tillscope.queries.common_sql import contribution_mart_sql, ranked_panel_sql


def _resolved_views_sql(fact_table: str) -> str:
    return f"""(
        SELECT view_id, market_id, level_industries, coalesce(rate_industry, 'All Industries') AS choice,
            coalesce(last_month, latest) AS range_end,
            coalesce(first_month, strftime((range_end || '-01')::DATE - INTERVAL 11 MONTH, '%Y-%m'))
                AS range_start
        FROM dashboard_views
        JOIN (SELECT market_id, max(date) AS latest FROM {fact_table} GROUP BY ALL) USING (market_id)
    )"""


SELECTION_GROWTH = f"""
    SELECT view_id, market_id, date, sales_amount,
        sales_amount / nullif(lag(sales_amount) OVER months, 0) - 1 AS mom_growth,
        sales_amount / nullif(lag(sales_amount, 12) OVER months, 0) - 1 AS yoy_growth
    FROM (
        SELECT view_id, market_id, date, range_start, range_end, sum(sales_amount) AS sales_amount
        FROM {_resolved_views_sql("national_levels")} JOIN national_levels USING (market_id)
        WHERE coalesce(len(level_industries), 0) = 0 OR list_contains(level_industries, industry)
        GROUP BY ALL
    )
    WINDOW months AS (PARTITION BY view_id ORDER BY date)
    QUALIFY date BETWEEN range_start AND range_end"""

CONTRIBUTION_SLICES = f"""
    SELECT view_id, mart.*
    FROM ({contribution_mart_sql("state_rates")}) AS mart JOIN {_resolved_views_sql("state_rates")} USING (market_id)
    WHERE industry = choice AND date BETWEEN range_start AND range_end"""

STATE_MAPS = f"""
    SELECT view_id, market_id, date, choice AS industry, state, round(avg(yoy_pct), 9) AS yoy_pct
    FROM state_rates JOIN {_resolved_views_sql("state_rates")} USING (market_id)
    WHERE date = range_end AND choice IN (state_rates.industry, 'All Industries')
    GROUP BY view_id, market_id, date, choice, state"""

_PANEL_BY_VIEW = f"""(
    SELECT view_id, panel.* FROM {ranked_panel_sql()} AS panel JOIN {_resolved_views_sql("state_rates")} USING (market_id)
    WHERE industry = choice AND date BETWEEN range_start AND range_end
)"""

RISK_SHEETS = f"""
    WITH shares AS (
        SELECT market_id, industry, date, n, 100 * sum(pos_yoy) FILTER (state_rank <= n) / any_value(total) AS share
        FROM {ranked_panel_sql()}, (VALUES (5), (10)) AS sizes(n)
        GROUP BY market_id, industry, date, n
    ), latest AS (
        SELECT view_id, market_id, industry, max(date) AS date FROM {_PANEL_BY_VIEW} GROUP BY ALL
    ), changes AS (
        SELECT latest.*, round(share - prior, 9) AS change
        FROM latest
        JOIN shares USING (market_id, industry, date)
        LEFT JOIN (
            SELECT market_id, industry, strftime((date || '-01')::DATE + INTERVAL 12 MONTH, '%Y-%m') AS date, n,
                share AS prior
            FROM shares
        ) USING (market_id, industry, date, n)
        WHERE n = 5
    )
    SELECT view_id, market_id, industry, 'trend' AS sheet, date, n::BIGINT AS position, NULL::VARCHAR AS label,
        share AS chart_value
    FROM (SELECT DISTINCT view_id, market_id, industry, date FROM {_PANEL_BY_VIEW})
    JOIN shares USING (market_id, industry, date)
    UNION ALL
    SELECT view_id, market_id, industry, 'snapshot', date, state_rank, state, 100 * pos_yoy / total
    FROM {_PANEL_BY_VIEW} JOIN latest USING (view_id, market_id, industry, date)
    WHERE state_rank <= 10
    UNION ALL
    SELECT view_id, market_id, industry, 'callout', date, 5, ['falling', 'flat', 'rising'][2 + sign(change)], change
    FROM changes"""

DASHBOARD_CHARTS = f"""
    WITH selections AS ({SELECTION_GROWTH}), mix AS (
        SELECT market_id, date, industry,
            100 * sum(sales_amount) / nullif(sum(sum(sales_amount)) OVER (PARTITION BY market_id, date), 0) AS share
        FROM national_levels
        GROUP BY market_id, date, industry
    )
    SELECT view_id, market_id, 'heatmap_sales' AS sheet, date[:4] AS series, date[6:] AS period,
        sales_amount AS chart_value
    FROM selections
    UNION ALL
    SELECT view_id, market_id, 'heatmap_yoy', date[:4], date[6:], yoy_growth FROM selections
    UNION ALL
    SELECT view_id, market_id, 'industry_share', industry, date, share
    FROM selections JOIN dashboard_views USING (view_id, market_id) JOIN mix USING (market_id, date)
    WHERE coalesce(len(level_industries), 0) = 0 OR list_contains(level_industries, industry)
    UNION ALL
    SELECT view_id, market_id, 'region_contribution', region, date, sum(pos_yoy / total)
    FROM {_PANEL_BY_VIEW}
    GROUP BY ALL
    UNION ALL
    SELECT view_id, market_id, 'top_vs_long_tail', if(state_rank <= 5, 'Top5', 'Rest'), date, sum(pos_yoy / total)
    FROM {_PANEL_BY_VIEW}
    GROUP BY ALL"""
