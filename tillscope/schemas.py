"""Schema and key definitions for the stored tables."""

LEVELS_SCHEMA = "market_id BIGINT, date STRING, industry STRING, sales_amount DOUBLE"
RATES_SCHEMA = "market_id BIGINT, date STRING, state STRING, region STRING, industry STRING, yoy_pct DOUBLE"

TRENDS_MART_SCHEMA = (
    f"{LEVELS_SCHEMA}, mom_growth_pct DOUBLE, yoy_growth_pct DOUBLE, sales_index DOUBLE"
)
CONTRIBUTION_MART_SCHEMA = (
    "market_id BIGINT, date STRING, region STRING, state STRING, industry STRING, yoy_pct DOUBLE, "
    "pos_yoy DOUBLE, state_contribution DOUBLE, region_contribution DOUBLE, topn_flag STRING"
)

LANDED_FILES_SCHEMA = "file_id BIGINT, market_id BIGINT, file_name STRING, landed_at TIMESTAMP_NTZ, content BINARY"
_REVISION_METADATA_SCHEMA = (
    "withdrawn BOOLEAN, released_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ"
)

# Published table names for the facts and marts.
LEVELS_FACT_NAME = "fact_national_retail_sales"
RATES_FACT_NAME = "fact_state_retail_growth"
TRENDS_MART_NAME = "marts_market_trends"
CONTRIBUTION_MART_NAME = "marts_growth_contribution"

# Tables with a fixed schema. For others, such as wide rates with one column per month, it is inferred.
TABLE_SCHEMAS = {
    "national_levels": LEVELS_SCHEMA,
    "state_rates": RATES_SCHEMA,
    "level_files": LANDED_FILES_SCHEMA,
    "rate_files": LANDED_FILES_SCHEMA,
    "level_revisions": f"revision_id BIGINT, {LEVELS_SCHEMA}, {_REVISION_METADATA_SCHEMA}",
    "rate_revisions": f"revision_id BIGINT, {RATES_SCHEMA}, {_REVISION_METADATA_SCHEMA}",
    "industry_crosswalk": "priority BIGINT, naics_prefix STRING, industry_group STRING, notes STRING",
    "state_region_map": (
        "market_id BIGINT, state_abbr STRING, state_name STRING, region STRING, division STRING, fips STRING"
    ),
    "sheet_cells": (
        "market_id BIGINT, file_name STRING, sheet STRING, row_no INT, col_no INT, cell_text STRING"
    ),
    "dashboard_views": (
        "view_id BIGINT, market_id BIGINT, first_month STRING, last_month STRING, "
        "level_industries ARRAY<STRING>, rate_industry STRING"
    ),
    "state_sales": "market_id BIGINT, year INT, state STRING, industry STRING, sales_amount DOUBLE",
    LEVELS_FACT_NAME: LEVELS_SCHEMA,
    RATES_FACT_NAME: RATES_SCHEMA,
    TRENDS_MART_NAME: TRENDS_MART_SCHEMA,
    CONTRIBUTION_MART_NAME: CONTRIBUTION_MART_SCHEMA,
}

# Intended grain of each fact table. Stored facts may still contain duplicate keys.
LEVEL_KEY = ["market_id", "date", "industry"]
RATE_KEY = ["market_id", "date", "state", "industry"]

MARKET_MONTH_KEY = ["market_id", "date"]
MARKET_INDUSTRY_KEY = ["market_id", "industry"]
MARKET_STATE_KEY = ["market_id", "state"]
RATE_SERIES_KEY = ["market_id", "state", "industry"]
