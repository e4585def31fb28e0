"""DuckDB SQL equivalents of the ``quality`` queries that can be expressed in SQL."""

from tillscope.queries.common_sql import (
    ALL_MONTHS,
    FACTS_UNION,
    TARGET_INDUSTRIES,
    month_number,
)

_CHECKED_TABLES = f"""(
    SELECT market_id, unnest(['levels', 'rates']) AS dataset FROM (SELECT DISTINCT market_id FROM {FACTS_UNION})
)"""

FACT_PROFILE = f"""(
    SELECT *,
        list_filter(target, lambda label: NOT list_contains(labels, label)) AS absent_labels,
        list_filter(labels, lambda label: NOT list_contains(target, label)) AS stray_labels
    FROM (
        SELECT market_id, dataset, count(date) AS row_count, count(DISTINCT date) AS months_present,
            36 - count(DISTINCT date) FILTER (date BETWEEN '2022-01' AND '2024-12') AS missing_months,
            count(DISTINCT date) FILTER (date NOT BETWEEN '2022-01' AND '2024-12') AS extra_months,
            row_count - count(DISTINCT [date, state, industry]) FILTER (date IS NOT NULL) AS duplicate_rows,
            (row_count - count(value)) / nullif(row_count, 0) * 100 AS missing_pct,
            list_sort(list_distinct(list(industry))) AS labels,
            (SELECT coalesce(list(industry ORDER BY industry), []) FROM {TARGET_INDUSTRIES}) AS target,
            min(value) AS least_value, max(value) AS greatest_value,
            count(*) FILTER (value < -100 OR value > 300) AS implausible,
            count(DISTINCT state) AS states, row_count - count(region) AS regionless
        FROM {_CHECKED_TABLES} LEFT JOIN {FACTS_UNION} USING (market_id, dataset)
        GROUP BY market_id, dataset
    )
)"""


def format_labels_sql(labels_expr: str) -> str:
    """Return a SQL expression that formats a sorted label list for display in reports."""
    return f"if(len({labels_expr}) = 0, 'None', array_to_string({labels_expr}, '; '))"


VALIDATION_REPORT = f"""
    SELECT market_id, dataset, months_present, missing_months, duplicate_rows, missing_pct,
        len(labels) AS industry_count,
        {format_labels_sql("absent_labels")} AS missing_vs_target, {format_labels_sql("stray_labels")} AS unexpected,
        if(dataset = 'rates', least_value, NULL) AS yoy_min,
        if(dataset = 'rates', greatest_value, NULL) AS yoy_max,
        if(dataset = 'rates', implausible, NULL) AS out_of_range_rows,
        if(dataset = 'rates', states, NULL) AS states_present,
        if(dataset = 'rates', regionless, NULL) AS missing_region_rows
    FROM {FACT_PROFILE}"""

QUALITY_CHECK_RESULTS = f"""
    WITH profile AS {FACT_PROFILE}
    SELECT *, violations = 0 AS passed
    FROM (
        SELECT market_id, dataset, 'coverage' AS check_name, missing_months + extra_months AS violations
        FROM profile
        UNION ALL SELECT market_id, dataset, 'uniqueness', duplicate_rows FROM profile
        UNION ALL SELECT market_id, dataset, 'yoy_range', implausible FROM profile WHERE dataset = 'rates'
        UNION ALL
        SELECT market_id, dataset, 'industry_set',
            len(stray_labels) + if(dataset = 'levels', len(absent_labels), 0)
        FROM profile
    )"""

MONTH_COVERAGE = f"SELECT market_id, dataset, months_present, missing_months, extra_months FROM {FACT_PROFILE}"

KEY_UNIQUENESS = (
    f"SELECT market_id, dataset, row_count, duplicate_rows FROM {FACT_PROFILE}"
)

RATE_EXTREMES = """
    SELECT market_id, min(yoy_pct) AS yoy_min, max(yoy_pct) AS yoy_max,
        count(*) FILTER (yoy_pct < -100 OR yoy_pct > 300) AS out_of_range_rows
    FROM state_rates
    GROUP BY ALL"""

NULL_RATES = """
    SELECT market_id, dimension, member, count(*) AS row_count, count(*) - count(yoy_pct) AS null_rows,
        null_rows / row_count * 100 AS null_pct
    FROM (
        SELECT market_id, yoy_pct, unnest(['all', 'date', 'state', 'industry']) AS dimension,
            unnest(['all', date, state, industry]) AS member
        FROM state_rates
    )
    GROUP BY market_id, dimension, member"""

INDUSTRY_LABELS = f"""
    WITH expected AS (
        SELECT *, unnest((SELECT list(industry) FROM {TARGET_INDUSTRIES})) AS industry FROM {_CHECKED_TABLES}
    )
    SELECT market_id, dataset, industry,
        CASE WHEN row_count = 0 THEN 'missing' WHEN industry IN {TARGET_INDUSTRIES} THEN 'ok'
            ELSE 'unexpected' END AS status,
        row_count, months_present, first_month, last_month
    FROM (
        SELECT market_id, dataset, industry, count(date) AS row_count, count(DISTINCT date) AS months_present,
            min(date) AS first_month, max(date) AS last_month
        FROM expected FULL JOIN {FACTS_UNION} USING (market_id, dataset, industry)
        GROUP BY ALL
    )"""

SERIES_GAPS = f"""
    WITH absent AS (
        SELECT *, unnest((SELECT list(date) FROM {ALL_MONTHS})) AS date
        FROM (SELECT DISTINCT dataset, market_id, state, industry FROM {FACTS_UNION})
        EXCEPT
        SELECT dataset, market_id, state, industry, date FROM {FACTS_UNION}
    )
    SELECT dataset, market_id, state, industry,
        min(date) AS gap_start, max(date) AS gap_end, count(*) AS gap_months
    FROM (
        SELECT *, {month_number("date")}
            - row_number() OVER (PARTITION BY dataset, market_id, state, industry ORDER BY date) AS stretch
        FROM absent
    )
    GROUP BY dataset, market_id, state, industry, stretch"""

DUPLICATE_KEYS = f"""
    SELECT dataset, market_id, date, state, industry, count(*) - 1 AS surplus_rows,
        min(value) AS min_value, max(value) AS max_value, count(DISTINCT [value]) > 1 AS conflicting
    FROM {FACTS_UNION}
    GROUP BY ALL
    HAVING count(*) > 1"""

OUT_OF_RANGE_RATES = """
    SELECT *, if(yoy_pct < 0, 'low', 'high') AS side FROM state_rates WHERE yoy_pct < -100 OR yoy_pct > 300"""

LOWEST_VIOLATIONS = f"""
    SELECT market_id,
        row_number() OVER (PARTITION BY market_id ORDER BY yoy_pct, date, state, industry) AS sample_no,
        date, state, industry, yoy_pct
    FROM ({OUT_OF_RANGE_RATES})
    QUALIFY sample_no <= 5"""

EXACT_REPORTING_COVERAGE = """
    SELECT date[:4]::INT AS year, industry, count(*) AS row_count, count(DISTINCT market_id) AS markets,
        count(DISTINCT (market_id, state)) AS states,
        count(DISTINCT (market_id, state)) FILTER (yoy_pct > 0) AS growing_states,
        count(DISTINCT (market_id, state)) FILTER (yoy_pct IS NULL) AS suppressed_states
    FROM state_rates
    GROUP BY ALL"""
