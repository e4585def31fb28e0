"""SQL fragments shared by the DuckDB reference queries."""

ALL_MONTHS = "(SELECT strftime(DATE '2022-01-01' + to_months(i::INT), '%Y-%m') AS date FROM range(36) t(i))"

TARGET_INDUSTRIES = "(SELECT DISTINCT industry_group AS industry FROM industry_crosswalk WHERE industry_group IS NOT NULL)"

FACTS_UNION = """(
    SELECT 'rates' AS dataset, market_id, date, state, region, industry, yoy_pct AS value FROM state_rates
    UNION ALL
    SELECT 'levels', market_id, date, NULL, NULL, industry, sales_amount FROM national_levels
)"""

STATE_GROWTH = """(
    SELECT *, row_number() OVER (PARTITION BY market_id, date ORDER BY pos_yoy DESC, state) AS state_rank
    FROM (
        SELECT market_id, date, state, round(avg(yoy_pct), 9) AS rate, greatest(rate, 0) AS pos_yoy
        FROM state_rates
        GROUP BY market_id, date, state
    )
)"""


def month_number(month_expr: str) -> str:
    """Return SQL that converts a ``YYYY-MM`` expression to the number of months since January 2000."""
    return f"date_diff('month', DATE '2000-01-01', ({month_expr} || '-01')::DATE)"


def trim_sql(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace from a string expression."""
    return rf"regexp_replace({expr}, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g')"


def number(expr: str) -> str:
    """Return SQL that casts a string expression to a double, or null if it is not a finite number."""
    cast_expr = f"try_cast({trim_sql(expr)} AS DOUBLE)"
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"CASE WHEN regexp_full_match({trim_sql(expr)}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def trends_mart_sql(levels_table: str) -> str:
    """Return SQL that builds the trends mart from a levels table."""
    return f"""
        SELECT market_id, date, industry, sales_amount,
            sales_amount / nullif(recent[-2], 0) - 1 AS mom_growth_pct,
            sales_amount / nullif(recent[-13], 0) - 1 AS yoy_growth_pct,
            sales_amount / nullif(opening, 0) * 100 AS sales_index
        FROM (
            SELECT *, list(sales_amount) OVER (series ROWS 12 PRECEDING) AS recent,
                first(sales_amount) OVER series AS opening
            FROM {levels_table}
            WINDOW series AS (PARTITION BY market_id, industry ORDER BY date, sales_amount)
        )"""


def ranked_panel_sql(rates_table: str = "state_rates") -> str:
    """The rows of a rates table and of its ``All Industries`` rollup, with growth, totals and rank."""
    return f"""(
        SELECT *,
            nullif(sum(pos_yoy) OVER peers, 0) AS total,
            sum(pos_yoy) OVER (PARTITION BY market_id, date, industry, region) AS region_total,
            row_number() OVER (peers ORDER BY pos_yoy DESC, state, region, yoy_pct) AS state_rank
        FROM (
            SELECT *, greatest(yoy_pct, 0) AS pos_yoy
            FROM (
                SELECT market_id, date, region, state, industry, yoy_pct FROM {rates_table}
                UNION ALL
                SELECT market_id, date, region, state, 'All Industries', round(avg(yoy_pct), 9)
                FROM {rates_table}
                GROUP BY market_id, date, region, state
            )
        )
        WINDOW peers AS (PARTITION BY market_id, date, industry)
    )"""


def contribution_mart_sql(rates_table: str) -> str:
    """Return SQL that builds the contribution mart from a rates table."""
    return f"""
        SELECT market_id, date, region, state, industry, yoy_pct, pos_yoy,
            pos_yoy / total AS state_contribution,
            region_total / total AS region_contribution,
            if(state_rank > 10, 'Other', if(state_rank > 5, 'Top10', 'Top5')) AS topn_flag
        FROM {ranked_panel_sql(rates_table)}"""
