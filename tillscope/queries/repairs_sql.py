"""DuckDB SQL equivalents of the ``repairs`` queries."""

from tillscope.queries.common_sql import trim_sql


def _normalize_key_sql(key_expr: str) -> str:
    return f"nullif(upper({trim_sql(key_expr)}), '')"


REPAIRED_RATES = f"""
    WITH lookup AS (
        SELECT market_id, {_normalize_key_sql("state_abbr")} AS abbr, {_normalize_key_sql("state_name")} AS name, region
        FROM state_region_map
        WHERE abbr IS NOT NULL
    ), keyed AS (
        SELECT market_id, date, yoy_pct, {_normalize_key_sql("state")} AS state_key, {_normalize_key_sql("industry")} AS industry_key
        FROM state_rates
        WHERE date BETWEEN '2022-01' AND '2024-12' AND coalesce(yoy_pct, 0) BETWEEN -100 AND 300
    ), named AS (
        SELECT market_id, date, yoy_pct,
            coalesce(
                (SELECT min(abbr) FROM lookup WHERE lookup.market_id = keyed.market_id AND abbr = state_key),
                (SELECT min(abbr) FROM lookup WHERE lookup.market_id = keyed.market_id AND name = state_key)
            ) AS state,
            (SELECT min(industry_group) FROM industry_crosswalk WHERE {_normalize_key_sql("industry_group")} = industry_key)
                AS industry
        FROM keyed
    )
    SELECT market_id, date, state, region, industry, round(avg(yoy_pct), 9) AS yoy_pct, count(*) AS source_rows
    FROM named
    JOIN (SELECT market_id, abbr AS state, min(region) AS region FROM lookup GROUP BY ALL) USING (market_id, state)
    WHERE region IS NOT NULL AND industry IS NOT NULL
    GROUP BY ALL"""
