"""DuckDB reference SQL for the ``contribution`` queries that can be expressed in SQL."""

from tillscope.queries.common_sql import STATE_GROWTH, ranked_panel_sql

SHARES_BY_REGION = f"""
    SELECT market_id, date, industry, region, count(DISTINCT state) AS state_count,
        sum(pos_yoy) AS pos_yoy, sum(pos_yoy / total) AS share
    FROM {ranked_panel_sql()}
    GROUP BY ALL"""


def _monthly_shares_sql(dimension: str) -> str:
    return f"""
        SELECT market_id, date, '{dimension}' AS dimension, {dimension} AS member,
            sum(greatest(yoy_pct, 0)) AS pos_yoy,
            pos_yoy / nullif(sum(pos_yoy) OVER (PARTITION BY market_id, date), 0) AS share
        FROM state_rates
        GROUP BY market_id, date, {dimension}"""


SHARES_BY_INDUSTRY = f"SELECT market_id, date, member AS industry, pos_yoy, share FROM ({_monthly_shares_sql('industry')})"

SHARES_BY_DIMENSION = " UNION ALL ".join(
    _monthly_shares_sql(name) for name in ("region", "state", "industry")
)

SHARES_BY_HALF_YEAR = f"""
    SELECT market_id, period, industry, region, round(growth, 6) AS pos_yoy,
        growth / nullif(sum(growth) OVER peers, 0) AS share,
        rank() OVER (peers ORDER BY round(growth, 6) DESC) AS region_rank
    FROM (
        SELECT market_id, date[:4] || if(date[6:] <= '06', '-H1', '-H2') AS period, industry, region,
            sum(pos_yoy) AS growth
        FROM {ranked_panel_sql()}
        GROUP BY ALL
    )
    WINDOW peers AS (PARTITION BY market_id, period, industry)"""

TOP_INDUSTRY = f"""
    SELECT market_id, date, if(share IS NULL, NULL, industry) AS industry, 100 * share AS share_pct,
        count(*) OVER month AS industry_count
    FROM ({SHARES_BY_INDUSTRY}) AS shares
    WINDOW month AS (PARTITION BY market_id, date)
    QUALIFY row_number() OVER (month ORDER BY round(pos_yoy, 6) DESC, shares.industry) = 1"""

GROWTH_BREADTH = f"""
    SELECT market_id, date, industry,
        count(*) FILTER (yoy_pct > 0) AS growing, count(*) FILTER (yoy_pct = 0) AS flat,
        count(*) FILTER (yoy_pct < 0) AS declining, count(*) FILTER (yoy_pct IS NULL) AS missing,
        100 * growing / nullif(count(yoy_pct), 0) AS breadth_pct,
        sum(pos_yoy) AS pos_total, sum(greatest(-yoy_pct, 0)) AS neg_total,
        100 * neg_total / nullif(pos_total + neg_total, 0) AS contraction_pct
    FROM {ranked_panel_sql()}
    GROUP BY market_id, date, industry"""

METHOD_SENSITIVITY = f"""
    WITH shares AS (
        SELECT market_id, date, state,
            pos_yoy / if(abs(sum(pos_yoy) OVER month) > 1e-6, sum(pos_yoy) OVER month, NULL) AS floored,
            rate / if(abs(sum(rate) OVER month) > 1e-6, sum(rate) OVER month, NULL) AS signed
        FROM {STATE_GROWTH}
        WHERE rate IS NOT NULL
        WINDOW month AS (PARTITION BY market_id, date)
    ),
    ranked AS (
        SELECT *,
            row_number() OVER (month ORDER BY floored DESC, state) <= 5 AS floored_top,
            row_number() OVER (month ORDER BY signed DESC, state) <= 5 AS signed_top
        FROM shares
        WINDOW month AS (PARTITION BY market_id, date)
    )
    SELECT market_id, date, count(state) AS state_count,
        100 * sum(floored) FILTER (floored_top) AS top5_positive_pct,
        100 * sum(signed) FILTER (signed_top) AS top5_signed_pct,
        if(count(floored + signed) > 0, count(*) FILTER (floored_top AND signed_top), NULL) AS top5_overlap,
        if(min(floored) < max(floored) AND min(signed) < max(signed), corr(floored, signed), NULL)
            AS correlation
    FROM (SELECT DISTINCT market_id, date FROM state_rates) LEFT JOIN ranked USING (market_id, date)
    GROUP BY market_id, date"""

YEARLY_GROWTH_GAPS = """
    SELECT * FROM (
        SELECT market_id, state,
            round(avg(gap) FILTER (year = '2022'), 9) AS gap_2022,
            round(avg(gap) FILTER (year = '2023'), 9) AS gap_2023,
            round(avg(gap) FILTER (year = '2024'), 9) AS gap_2024
        FROM (
            SELECT market_id, state, date[:4] AS year,
                yoy_pct - avg(yoy_pct) OVER (PARTITION BY market_id, date[:4]) AS gap
            FROM state_rates
            WHERE yoy_pct BETWEEN -100 AND 300
        )
        GROUP BY ALL
    )
    WHERE gap_2022 + gap_2023 + gap_2024 IS NOT NULL"""

WEIGHTED_SHARES = f"""
    WITH single AS (
        SELECT market_id, date, state, industry,
            if(rate IS NOT NULL AND sales_amount > 0, sales_amount, NULL) AS weight,
            weight * rate / 100 AS growth
        FROM (
            SELECT market_id, date, state, industry, date[:4]::INT - 1 AS year, avg(yoy_pct) AS rate
            FROM state_rates
            GROUP BY ALL
        )
        LEFT JOIN (SELECT DISTINCT * FROM state_sales) USING (market_id, year, state, industry)
    ), weighted AS (
        SELECT market_id, date, state, coalesce(industry, 'All Industries') AS industry, sum(weight) AS weight,
            round(sum(growth), 6) AS weighted_growth
        FROM single
        GROUP BY market_id, date, state, ROLLUP (single.industry)
    )
    SELECT *, round(100 * (weighted_share - unweighted_share), 9) AS shift_pp
    FROM (
        SELECT *,
            greatest(weighted_growth, 0) / nullif(sum(greatest(weighted_growth, 0)) OVER peers, 0) AS weighted_share
        FROM weighted
        WINDOW peers AS (PARTITION BY market_id, date, industry)
    )
    JOIN (
        SELECT market_id, date, state, industry, sum(pos_yoy / total) AS unweighted_share
        FROM {ranked_panel_sql()}
        GROUP BY ALL
    ) USING (market_id, date, state, industry)"""
