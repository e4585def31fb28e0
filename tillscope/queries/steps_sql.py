"""DuckDB SQL equivalents of the ``steps`` queries that can be expressed in SQL."""

from tillscope.queries.common_sql import (
    ALL_MONTHS,
    FACTS_UNION,
    month_number,
    number,
    ranked_panel_sql,
    trim_sql,
)
from tillscope.queries.preparation_sql import RAW_CELLS, SHEET_VALUES
from tillscope.queries.publishing_sql import CONTRIBUTION_MART, TRENDS_MART
from tillscope.queries.quality_sql import FACT_PROFILE, format_labels_sql

CELL_VALUES = f"SELECT cell, count(*) AS cell_count, {number('cell')} AS value FROM {RAW_CELLS} GROUP BY cell"

CODE_TOKENS = """
    SELECT line_id, unnest(range(len(tokens)))::INT AS position, unnest(tokens) AS token
    FROM (SELECT line_id, regexp_extract_all(naics, '[0-9]{3,5}') AS tokens FROM wide_rates)"""

STATE_SPELLINGS = f"SELECT line_id, stateabbr, {trim_sql('stateabbr')} AS state, upper(state) AS lookup_key FROM wide_rates"

SHEET_LINES = f"SELECT DISTINCT market_id, file_name, sheet, row_no, naics, kind_of_business FROM ({SHEET_VALUES})"

STORED_RATES = "SELECT * FROM state_rates"

RATES_IN_WINDOW = f"SELECT * FROM state_rates WHERE date IN {ALL_MONTHS}"

RATES_WITH_REGION = "SELECT * FROM state_rates WHERE region IS NOT NULL"

LATEST_RATES = (
    "SELECT * FROM state_rates QUALIFY date = max(date) OVER (PARTITION BY market_id)"
)

TRAILING_LEVELS = f"""
    SELECT * FROM national_levels
    QUALIFY {month_number("date")} > max({month_number("date")}) OVER (PARTITION BY market_id) - 12"""

DATED_LEVELS = (
    "SELECT *, strptime(date, '%Y-%m')::DATE AS month_start FROM national_levels"
)

CALENDAR_PARTS = f"""
    SELECT DISTINCT market_id, date, year(month_start)::INT AS year, month(month_start)::INT AS month_no,
        year(month_start) || '-H' || (quarter(month_start) + 1) // 2 AS half_year,
        strftime(month_start - INTERVAL 1 YEAR, '%Y-%m') AS year_earlier
    FROM ({DATED_LEVELS})"""


def _expected_months_sql(fact_table: str) -> str:
    return f"""(
        SELECT market_id, unnest((SELECT list(date) FROM {ALL_MONTHS})) AS date
        FROM (SELECT DISTINCT market_id FROM {fact_table})
    )"""


LEVEL_CALENDAR = f"""
    SELECT market_id, date, count(industry) AS row_count
    FROM {_expected_months_sql("national_levels")} LEFT JOIN national_levels USING (market_id, date)
    GROUP BY ALL"""

RATE_MONTH_DIFFERENCES = f"""
    WITH expected AS {_expected_months_sql("state_rates")}, observed AS (SELECT market_id, date FROM state_rates)
    SELECT *, 'missing' AS status FROM (FROM expected EXCEPT FROM observed)
    UNION ALL
    SELECT *, 'unexpected' FROM (FROM observed EXCEPT FROM expected)"""

SET_COMPARISONS = f"""
    SELECT market_id, dataset, missing_months = 0 AND months_present = 36 AS months_equal,
        labels = target AS industries_equal, list_has_all(target, labels) AS industries_subset
    FROM {FACT_PROFILE}"""

INDUSTRY_LISTS = f"SELECT market_id, dataset, {format_labels_sql('labels')} AS industries FROM {FACT_PROFILE}"

DISTINCT_STATES = (
    "SELECT market_id, state, count(*) AS row_count FROM state_rates GROUP BY ALL"
)

UNIONED_FACTS = f"SELECT * FROM {FACTS_UNION}"

SORTED_LEVELS = "SELECT * FROM national_levels ORDER BY market_id, date, industry"

_LEVEL_COLUMNS = "market_id, date, industry, sales_amount"
MONTHLY_GROWTH = f"SELECT {_LEVEL_COLUMNS}, mom_growth_pct FROM ({TRENDS_MART})"
YEARLY_GROWTH = f"SELECT {_LEVEL_COLUMNS}, yoy_growth_pct FROM ({TRENDS_MART})"
SALES_INDEX = f"SELECT {_LEVEL_COLUMNS}, sales_index FROM ({TRENDS_MART})"

FLOORED_RATES = "SELECT *, greatest(yoy_pct, 0) AS pos_yoy FROM state_rates"
STATE_RANKS = f"SELECT * EXCLUDE (total, region_total) FROM {ranked_panel_sql()}"
GROWTH_PANEL = f"SELECT * EXCLUDE (state_rank) FROM ({STATE_RANKS})"
STATE_MEANS = f"SELECT * EXCLUDE (pos_yoy) FROM ({GROWTH_PANEL}) WHERE industry = 'All Industries'"

_RATE_COLUMNS = "market_id, date, state, industry, region, pos_yoy"
STATE_SHARES = f"SELECT {_RATE_COLUMNS}, state_contribution FROM ({CONTRIBUTION_MART})"
REGION_SHARES = (
    f"SELECT {_RATE_COLUMNS}, region_contribution FROM ({CONTRIBUTION_MART})"
)
STATE_TIERS = f"SELECT {_RATE_COLUMNS}, topn_flag FROM ({CONTRIBUTION_MART})"
