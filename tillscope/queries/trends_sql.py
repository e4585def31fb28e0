"""DuckDB SQL equivalents of the ``trends`` queries."""

from tillscope.queries.common_sql import month_number

INDUSTRY_TOTALS_SQL = """
    SELECT market_id, date, industry, sum(sales_amount) AS sales_amount, count(*) AS source_rows
    FROM national_levels
    GROUP BY ALL"""

_INDUSTRY_MONTHS_SQL = (
    f"(SELECT *, {month_number('date')} AS month FROM ({INDUSTRY_TOTALS_SQL}))"
)

TOTAL_SALES_SQL = "SELECT market_id, date, sum(sales_amount) AS total_sales FROM national_levels GROUP BY ALL"

TOTAL_GROWTH_SQL = f"""
    SELECT *,
        (total_sales / nullif(lag(total_sales) OVER months, 0) - 1) * 100 AS mom_growth_pct,
        (total_sales / nullif(lag(total_sales, 12) OVER months, 0) - 1) * 100 AS yoy_growth_pct
    FROM ({TOTAL_SALES_SQL})
    WINDOW months AS (PARTITION BY market_id ORDER BY date)"""

CALENDAR_GROWTH_SQL = f"""
    WITH sums AS {_INDUSTRY_MONTHS_SQL},
    calendar AS (
        SELECT market_id, industry, unnest(generate_series(min(month), max(month))) AS month
        FROM sums
        GROUP BY market_id, industry
    )
    SELECT market_id, strftime(DATE '2000-01-01' + to_months(month::INT), '%Y-%m') AS date, industry,
        sales_amount, coalesce(source_rows, 0) AS source_rows,
        sales_amount / nullif(lag(sales_amount) OVER series, 0) - 1 AS mom_growth_pct,
        sales_amount / nullif(lag(sales_amount, 12) OVER series, 0) - 1 AS yoy_growth_pct
    FROM calendar LEFT JOIN sums USING (market_id, industry, month)
    WINDOW series AS (PARTITION BY market_id, industry ORDER BY month)"""

GROWTH_STABILITY_SQL = f"""
    SELECT market_id, count(yoy) AS growth_months, count(*) FILTER (yoy > 0) AS positive_months,
        avg(yoy) AS avg_yoy_pct, min(yoy) AS min_yoy_pct, max(yoy) AS max_yoy_pct,
        stddev_samp(yoy) AS stddev_yoy_pct,
        first(date ORDER BY total_sales DESC, date) AS peak_month, max(total_sales) AS peak_sales
    FROM (SELECT *, round(yoy_growth_pct, 9) AS yoy FROM ({TOTAL_GROWTH_SQL}))
    GROUP BY market_id"""

INDUSTRY_SHARE_SQL = f"""
    SELECT *, sales_amount / nullif(total_sales, 0) * 100 AS share_pct
    FROM national_levels JOIN ({TOTAL_SALES_SQL}) USING (market_id, date)"""

INDUSTRY_MIX_SQL = f"""
    SELECT market_id, date, industry, sales_amount / nullif(total_sales, 0) * 100 AS share_pct
    FROM ({INDUSTRY_TOTALS_SQL}) JOIN ({TOTAL_SALES_SQL}) USING (market_id, date)"""

INDUSTRY_MIX_SHIFT_SQL = f"""
    WITH now AS (SELECT * FROM ({INDUSTRY_MIX_SQL}) WHERE share_pct IS NOT NULL),
    earlier AS (
        SELECT market_id, (date[:4]::INT + 1) || date[5:] AS date, industry, share_pct AS earlier_pct FROM now
    ),
    paired AS (
        SELECT market_id, date, industry,
            coalesce(share_pct, 0) AS share_pct, coalesce(earlier_pct, 0) AS prior_share_pct
        FROM now FULL JOIN earlier USING (market_id, date, industry)
    )
    SELECT *, round(share_pct - prior_share_pct, 9) AS shift_pp,
        round(sum(abs(share_pct - prior_share_pct)) OVER (PARTITION BY market_id, date) / 2, 9)
            AS mix_change_pp
    FROM paired SEMI JOIN now USING (market_id, date) SEMI JOIN earlier USING (market_id, date)"""

INDUSTRY_MOMENTUM_SQL = f"""
    WITH series AS (
        SELECT market_id, industry, date, sales_amount FROM ({INDUSTRY_TOTALS_SQL})
        UNION ALL
        SELECT market_id, NULL, date, total_sales FROM ({TOTAL_SALES_SQL})
    ),
    yearly AS (
        SELECT now.market_id, now.date[:4]::INT AS year, now.industry, count(*) AS months_used,
            round(avg((now.sales_amount / base.sales_amount - 1) * 100), 9) AS avg_yoy_pct
        FROM series AS now JOIN series AS base
            ON now.market_id = base.market_id AND now.industry IS NOT DISTINCT FROM base.industry
            AND {month_number("now.date")} = {month_number("base.date")} + 12
        WHERE base.sales_amount <> 0
        GROUP BY ALL
    )
    SELECT *, avg_yoy_pct - market_yoy_pct AS gap_pp,
        rank() OVER (PARTITION BY market_id, year ORDER BY avg_yoy_pct DESC) AS momentum_rank
    FROM yearly
    LEFT JOIN (SELECT market_id, year, avg_yoy_pct AS market_yoy_pct FROM yearly WHERE industry IS NULL)
        USING (market_id, year)
    WHERE industry IS NOT NULL"""


def _build_year_pivot_sql(column: str) -> str:
    year_columns = ", ".join(
        f"max({column}) FILTER (date LIKE '{year}%') AS y{year}"
        for year in (2022, 2023, 2024)
    )
    return f"""
        SELECT market_id, date[6:]::INT AS month_no, {year_columns}
        FROM ({TOTAL_GROWTH_SQL})
        WHERE date BETWEEN '2022-01' AND '2024-12'
        GROUP BY ALL"""


SALES_BY_MONTH_AND_YEAR_SQL = _build_year_pivot_sql("total_sales")

GROWTH_BY_MONTH_AND_YEAR_SQL = _build_year_pivot_sql("yoy_growth_pct")

SEASONAL_INDEX_SQL = f"""
    WITH sums AS (SELECT *, date[:4] AS year FROM ({INDUSTRY_TOTALS_SQL})),
    years AS (
        SELECT market_id, industry, year, sum(sales_amount) / 12 AS mean_month
        FROM sums
        GROUP BY ALL
        HAVING count(*) = 12 AND sum(sales_amount) > 0
    )
    SELECT market_id, industry, date[6:]::INT AS month_no,
        avg(100 * sales_amount / mean_month) AS seasonal_index, count(*) AS years_used
    FROM sums JOIN years USING (market_id, industry, year)
    GROUP BY ALL"""
