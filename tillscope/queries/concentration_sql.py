"""DuckDB reference SQL for the ``concentration`` queries."""

from tillscope.queries.common_sql import STATE_GROWTH, month_number, ranked_panel_sql
from tillscope.queries.contribution_sql import WEIGHTED_SHARES


def top5_share_sql(rates_table: str) -> str:
    """Return SQL that computes the state count and top-five share per market and month from a rates table."""
    return f"""
        SELECT market_id, date, count(*) AS state_count,
            100 * list_sum(list(growth ORDER BY growth DESC)[:5]) / nullif(sum(growth), 0) AS top5_share_pct
        FROM (
            SELECT market_id, date, state, greatest(round(avg(yoy_pct), 9), 0) AS growth
            FROM {rates_table}
            GROUP BY ALL
        )
        GROUP BY ALL"""


TOP5_SHARE = top5_share_sql("state_rates")

TOP_STATES = f"""
    SELECT market_id, date, state_rank, state, pos_yoy,
        100 * pos_yoy / nullif(sum(pos_yoy) OVER (PARTITION BY market_id, date), 0) AS share_pct
    FROM {STATE_GROWTH}
    QUALIFY state_rank <= 5"""

SHARE_TREND = f"""
    SELECT market_id, date, industry, count(*) AS row_count,
        100 * sum(pos_yoy / total) FILTER (state_rank <= 5) AS top5_share_pct,
        100 * sum(pos_yoy / total) FILTER (state_rank <= 10) AS top10_share_pct
    FROM {ranked_panel_sql()}
    GROUP BY ALL"""

TOP5_VS_REST = f"""
    SELECT market_id, date, industry, if(state_rank <= 5, 'Top5', 'Rest') AS bucket,
        count(*) AS row_count, count(*) FILTER (pos_yoy > 0) AS growing_rows, sum(pos_yoy / total) AS share
    FROM {ranked_panel_sql()}
    GROUP BY ALL"""

LATEST_TOP_STATES = f"""
    SELECT market_id, date, industry, state_rank, state, region, 100 * pos_yoy / total AS share_pct,
        sum(share_pct) OVER (PARTITION BY market_id, date, industry ORDER BY state_rank) AS cumulative_pct,
        if(state_rank <= 5, 'Top5', 'Top10') AS topn_flag
    FROM {ranked_panel_sql()}
    WHERE state_rank <= 10
    QUALIFY date = max(date) OVER (PARTITION BY market_id)"""

CONCENTRATION_CHANGE = f"""
    WITH shares AS (SELECT *, {month_number("date")} AS month FROM ({TOP5_SHARE}))
    SELECT now.market_id, now.date, now.top5_share_pct, base.top5_share_pct AS prior_share_pct,
        round(now.top5_share_pct - base.top5_share_pct, 9) AS change_pp,
        CASE sign(change_pp) WHEN 1 THEN 'rising' WHEN -1 THEN 'falling' WHEN 0 THEN 'flat' END AS direction
    FROM shares AS now
    LEFT JOIN shares AS base ON now.market_id = base.market_id AND now.month = base.month + 12"""

CONCENTRATION_INDEX = f"""
    WITH shares AS (
        SELECT *, pos_yoy / nullif(sum(pos_yoy) OVER (PARTITION BY market_id, date), 0) AS share
        FROM {STATE_GROWTH}
    )
    SELECT market_id, date, count(*) AS state_count, sum(share * share) AS hhi, 1 / hhi AS effective_states,
        min(state_rank) FILTER (round(so_far, 9) >= 0.5) AS states_for_half
    FROM (SELECT *, sum(share) OVER (PARTITION BY market_id, date ORDER BY state_rank) AS so_far FROM shares)
    GROUP BY market_id, date"""

DEPENDENCY_RATIO = f"""
    SELECT market_id, date, count(*) FILTER (pos_yoy > 0) AS growing_states,
        sum(if(state_rank <= 5, pos_yoy, 0)) AS top5_growth,
        sum(if(state_rank > 5, pos_yoy, 0)) AS rest_growth,
        top5_growth / nullif(rest_growth, 0) AS dependency_ratio
    FROM {STATE_GROWTH}
    GROUP BY market_id, date"""

LEADER_PERSISTENCE = f"""
    WITH months AS (
        SELECT *, {month_number("date")} AS month, pos_yoy > 0 AND state_rank <= 5 AS leads
        FROM {STATE_GROWTH}
    ),
    leads AS (
        SELECT *, row_number() OVER (PARTITION BY market_id, state ORDER BY month) AS lead_no
        FROM months
        WHERE leads
    ),
    runs AS (
        SELECT market_id, state, opening.date, count(*) AS length
        FROM leads AS opening JOIN leads AS later USING (market_id, state)
        WHERE later.month >= opening.month AND later.month - opening.month = later.lead_no - opening.lead_no
        GROUP BY ALL
    )
    SELECT market_id, state, count(*) AS months_present, count(*) FILTER (pos_yoy > 0) AS months_growing,
        count(*) FILTER (leads) AS months_top5, coalesce(max(length), 0) AS longest_run,
        first(date ORDER BY length DESC, date) FILTER (leads) AS run_start
    FROM months LEFT JOIN runs USING (market_id, state, date)
    GROUP BY ALL"""

TIER_TRANSITIONS = f"""
    WITH tiers AS (
        SELECT market_id, state, {month_number("date")} AS month,
            if(state_rank > 10, 'Other', if(state_rank > 5, 'Top10', 'Top5')) AS tier
        FROM {STATE_GROWTH}
    )
    SELECT market_id, base.tier AS from_tier, now.tier AS to_tier, count(*) AS moves,
        count(*) / sum(count(*)) OVER (PARTITION BY market_id, base.tier) AS share
    FROM tiers AS now JOIN tiers AS base USING (market_id, state)
    WHERE now.month = base.month + 1
    GROUP BY market_id, base.tier, now.tier"""

WEIGHTED_CONCENTRATION = f"""
    SELECT *, round(weighted_top5_pct - unweighted_top5_pct, 9) AS shift_pp
    FROM (
        SELECT market_id, date, industry, count(*) AS state_count, count(weight) AS weighted_states,
            sum(weighted_share ** 2) AS weighted_hhi, sum(unweighted_share ** 2) AS unweighted_hhi,
            round(100 * list_sum(max(weighted_share, 5)), 9) AS weighted_top5_pct,
            round(100 * list_sum(max(unweighted_share, 5)), 9) AS unweighted_top5_pct
        FROM ({WEIGHTED_SHARES})
        GROUP BY ALL
    )"""
