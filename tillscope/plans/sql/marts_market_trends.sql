-- Each industry's monthly sales with growth against 1 and 12 rows earlier, as fractions, and an index.
-- Keys may repeat without limit, so no window runs over a series' rows. Rows are numbered from counts
-- instead: of a month's narrow bands of amounts, of a band's amounts, and of an amount's copies.
WITH amounts AS (
    SELECT
        market_id, industry, date, sales_amount,
        signum(sales_amount) * floor(1000 * log1p(abs(sales_amount))) AS band,
        count(*) AS copies
    FROM {levels}
    GROUP BY market_id, industry, date, sales_amount
),
bands AS (
    SELECT
        market_id, industry, date, band,
        (sum(size) OVER series) - size AS before_band,
        first(lowest) OVER series AS base
    FROM (
        SELECT market_id, industry, date, band, sum(copies) AS size, min(sales_amount) AS lowest
        FROM amounts
        GROUP BY ALL
    )
    WINDOW series AS (PARTITION BY market_id, industry ORDER BY date, band)
),
-- Copies are dealt out in runs of 10,000.
runs AS (
    SELECT /*+ REPARTITION(market_id, industry, date, sales_amount, first_copy) */
        *, explode(sequence(1, copies, 10000)) AS first_copy
    FROM (
        SELECT
            *,
            sum(copies) OVER (PARTITION BY market_id, industry, date, band ORDER BY sales_amount) - copies AS in_band
        FROM amounts
    )
    JOIN bands USING (market_id, industry, date, band)
),
-- Each row goes to its own place, and to the two later places that look back at it.
offers AS (
    SELECT market_id, industry, date, sales_amount, base, step, before_band + in_band + copy + step AS place
    FROM runs
    LATERAL VIEW explode(sequence(first_copy, least(first_copy + 9999, copies))) AS copy
    LATERAL VIEW explode(array(0, 1, 12)) AS step
),
places AS (
    SELECT
        market_id, industry, place,
        max(date) FILTER (WHERE step = 0) AS date,
        max(sales_amount) FILTER (WHERE step = 0) AS sales_amount,
        max(sales_amount) FILTER (WHERE step = 1) AS one_back,
        max(sales_amount) FILTER (WHERE step = 12) AS twelve_back,
        max(base) AS base
    FROM offers
    GROUP BY market_id, industry, place
)
SELECT
    market_id, date, industry, sales_amount,
    try_divide(sales_amount, one_back) - 1 AS mom_growth_pct,
    try_divide(sales_amount, twelve_back) - 1 AS yoy_growth_pct,
    try_divide(sales_amount, base) * 100 AS sales_index
FROM places
WHERE date IS NOT NULL
ORDER BY market_id, date, industry, place
