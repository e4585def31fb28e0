-- Each state's and region's share of positive growth, and its tier, per industry and overall.
WITH panel AS (
    SELECT *, if(yoy_pct > 0, yoy_pct, 0) AS pos_yoy
    FROM (
        SELECT market_id, date, region, state, industry, yoy_pct FROM {rates}
        UNION ALL
        SELECT market_id, date, region, state, 'All Industries', round(avg(yoy_pct), 9)
        FROM {rates}
        GROUP BY market_id, date, region, state
    )
),
-- Markets with more rows in a month than one task should hold.
hot AS (
    SELECT DISTINCT market_id FROM {rates} GROUP BY market_id, date HAVING count(*) > 250000
),
-- For all others, one shuffle serves the windows and the published order.
ordinary AS (
    SELECT /*+ BROADCAST(hot), REPARTITION_BY_RANGE(market_id, date, industry) */ *
    FROM panel LEFT ANTI JOIN hot USING (market_id)
),
-- No step holds a hot market's peer group in one task: totals and leaders shrink before their shuffles and are
-- joined back. Identical rows are counted first and told apart last, so they fill each tier exactly.
-- Inside a struct, a null is a join key like any other.
counted AS (
    SELECT *, struct(region) AS area, struct(state, region, yoy_pct) AS entry
    FROM (
        SELECT /*+ BROADCAST(hot) */ market_id, date, region, state, industry, yoy_pct, pos_yoy, count(*) AS copies
        FROM panel LEFT SEMI JOIN hot USING (market_id)
        GROUP BY ALL
    )
),
totals AS (
    SELECT
        market_id, date, industry, area,
        sum(pos_yoy * copies) AS region_growth,
        sum(sum(pos_yoy * copies)) OVER (PARTITION BY market_id, date, industry) AS group_growth
    FROM counted
    GROUP BY market_id, date, industry, area
),
leaders AS (
    SELECT
        market_id, date, industry, entry,
        sum(copies) OVER (PARTITION BY market_id, date, industry ORDER BY place) - copies AS rows_ahead
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY market_id, date, industry
            ORDER BY pos_yoy DESC, state, region NULLS LAST, yoy_pct NULLS LAST
        ) AS place
        FROM counted
    )
    WHERE place <= 10
),
-- Copies are dealt out in runs of 10,000, already in the published order.
runs AS (
    SELECT /*+ REPARTITION_BY_RANGE(market_id, date, industry, state, first_copy) */
        *, explode(sequence(1, copies, 10000)) AS first_copy
    FROM counted
    LEFT JOIN totals USING (market_id, date, industry, area)
    LEFT JOIN leaders USING (market_id, date, industry, entry)
),
scored AS (
    SELECT
        market_id, date, region, state, industry, yoy_pct, pos_yoy,
        sum(pos_yoy) OVER (PARTITION BY market_id, date, industry, region) AS region_growth,
        sum(pos_yoy) OVER (PARTITION BY market_id, date, industry) AS group_growth,
        row_number() OVER (
            PARTITION BY market_id, date, industry
            ORDER BY pos_yoy DESC, state, region NULLS LAST, yoy_pct NULLS LAST
        ) AS place
    FROM ordinary
    UNION ALL
    SELECT market_id, date, region, state, industry, yoy_pct, pos_yoy, region_growth, group_growth, rows_ahead + copy
    FROM runs
    LATERAL VIEW explode(sequence(first_copy, least(first_copy + 9999, copies))) AS copy
)
SELECT
    market_id, date, region, state, industry, yoy_pct, pos_yoy,
    if(has_peers, try_divide(pos_yoy, group_growth), NULL) AS state_contribution,
    if(has_peers, try_divide(region_growth, group_growth), NULL) AS region_contribution,
    if(has_peers AND place <= 10, if(place <= 5, 'Top5', 'Top10'), 'Other') AS topn_flag
FROM (SELECT *, market_id IS NOT NULL AND date IS NOT NULL AND industry IS NOT NULL AS has_peers FROM scored)
SORT BY market_id, date, industry, state
