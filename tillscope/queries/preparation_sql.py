"""DuckDB SQL equivalents of the ``preparation`` queries."""

from tillscope.queries.common_sql import number, trim_sql


def _industry_by_code_sql(source_table: str) -> str:
    return rf"""(
        SELECT naics, min(priority) AS priority, arg_min(industry_group, priority) AS industry
        FROM (SELECT DISTINCT naics, unnest(regexp_extract_all(naics, '\d{{3,5}}')) AS token FROM {source_table})
        JOIN (
            SELECT priority, industry_group, unnest(string_split(naics_prefix, '-')) AS prefix
            FROM industry_crosswalk
            WHERE naics_prefix <> '' AND industry_group <> ''
        ) ON starts_with(token, prefix)
        GROUP BY naics
    )"""


_SHEET = "market_id, file_name, sheet"

_SHEET_CTES = rf"""
    WITH cells AS (SELECT * FROM sheet_cells WHERE sheet IN ('2022', '2023', '2024')),
    headers AS (
        SELECT {_SHEET}, min(row_no) FILTER (cell_text ILIKE '%jan%') AS header_row FROM cells GROUP BY ALL
    ),
    labels AS (
        SELECT {_SHEET}, header_row, col_no, replace({trim_sql("cell_text")}, '.', '') AS label,
            CASE WHEN regexp_full_match(label, '[A-Za-z]{{3}} \d{{4}}')
                THEN strftime(try_strptime(label, '%b %Y'), '%Y-%m') END AS date
        FROM cells JOIN headers USING ({_SHEET})
        WHERE row_no = header_row AND col_no >= 2 AND contains(cell_text, sheet)
    ),
    sheet_values AS (
        SELECT {_SHEET}, row_no, col_no, naics, kind_of_business, date, {number("cell_text")} AS sales_amount
        FROM (SELECT {_SHEET}, row_no, cell_text AS naics FROM cells WHERE col_no = 0)
        JOIN labels USING ({_SHEET})
        LEFT JOIN (SELECT {_SHEET}, row_no, cell_text AS kind_of_business FROM cells WHERE col_no = 1)
            USING ({_SHEET}, row_no)
        LEFT JOIN cells USING ({_SHEET}, row_no, col_no)
        WHERE row_no >= header_row + 2
        QUALIFY count(sales_amount) OVER (PARTITION BY {_SHEET}, row_no) > 0
    )"""

SHEET_HEADERS = f"""{_SHEET_CTES}
    SELECT {_SHEET}, header_row,
        count(col_no) AS month_columns,
        count(col_no) - count(date) AS unparsed_labels,
        if(header_row IS NULL, 'no_header', if(count(col_no) = 0, 'no_month_columns', 'ok')) AS status
    FROM headers LEFT JOIN labels USING ({_SHEET}, header_row)
    GROUP BY {_SHEET}, header_row"""

SHEET_VALUES = f"{_SHEET_CTES} SELECT * FROM sheet_values"

SHEET_LEVELS = f"""{_SHEET_CTES}
    SELECT {_SHEET}, date, industry, coalesce(sum(sales_amount), 0) AS sales_amount
    FROM sheet_values JOIN {_industry_by_code_sql("sheet_values")} USING (naics)
    WHERE date IS NOT NULL
    GROUP BY ALL"""

DOUBLE_COUNTING = rf"""{_SHEET_CTES},
    plain AS (
        SELECT DISTINCT {_SHEET}, row_no, {trim_sql("naics")} AS code
        FROM sheet_values
        WHERE regexp_full_match(code, '\d{{3,}}')
    ),
    primaries AS (
        SELECT {_SHEET}, row_no, true AS is_primary
        FROM plain AS line
        WHERE NOT EXISTS (
            FROM plain AS other
            WHERE other.market_id = line.market_id AND other.file_name = line.file_name
                AND other.sheet = line.sheet AND starts_with(line.code, other.code)
                AND (other.code <> line.code OR other.row_no < line.row_no)
        )
    )
    SELECT {_SHEET}, date, industry,
        coalesce(sum(sales_amount), 0) AS reported_amount,
        coalesce(sum(sales_amount) FILTER (is_primary), 0) AS primary_amount,
        reported_amount / nullif(primary_amount, 0) AS inflation,
        count(DISTINCT row_no) AS line_count,
        count(DISTINCT row_no) FILTER (is_primary) AS primary_lines
    FROM sheet_values
    JOIN {_industry_by_code_sql("sheet_values")} USING (naics)
    LEFT JOIN primaries USING ({_SHEET}, row_no)
    WHERE date IS NOT NULL
    GROUP BY {_SHEET}, date, industry"""

RAW_CELLS = """(
    SELECT line_id, market_id, stateabbr, naics, label[3:6] || '-' || label[7:8] AS date, cell
    FROM wide_rates UNPIVOT INCLUDE NULLS (cell FOR label IN (COLUMNS('^yy[0-9]{6}$')))
)"""

LONG_RATES = f"SELECT * EXCLUDE (cell), {number('cell')} AS yoy_pct FROM {RAW_CELLS}"

LINE_INDUSTRIES = rf"""
    SELECT line_id, naics, coalesce(len(regexp_extract_all(naics, '\d{{3,5}}')), 0) AS token_count,
        priority, industry
    FROM wide_rates LEFT JOIN {_industry_by_code_sql("wide_rates")} USING (naics)"""


def _min_lookup_value_sql(value_expr: str, key_column: str) -> str:
    return f"""(
        SELECT min({value_expr}) FROM state_region_map AS known
        WHERE known.market_id = line.market_id
            AND nullif(upper({trim_sql(key_column)}), '') = upper({trim_sql("line.state")})
    )"""


LINE_REGIONS = f"""
    SELECT line_id, market_id, state, coalesce(by_abbr, by_name) AS region,
        CASE WHEN by_abbr IS NOT NULL THEN 'abbr' WHEN by_name IS NOT NULL THEN 'name' END AS matched_by
    FROM (
        SELECT *,
            {_min_lookup_value_sql("region", "state_abbr")} AS by_abbr,
            {_min_lookup_value_sql("region", "state_name")} AS by_name
        FROM (SELECT line_id, market_id, {trim_sql("stateabbr")} AS state FROM wide_rates) AS line
    )"""

_MAPPED_CELLS = f"""(
    SELECT line_id, market_id, date, state, region, industry, yoy_pct AS rate
    FROM ({LONG_RATES})
    JOIN ({LINE_INDUSTRIES}) USING (line_id)
    JOIN ({LINE_REGIONS}) USING (line_id, market_id)
)"""

MEAN_RATES = f"""
    SELECT market_id, date, state, region, industry,
        round(avg(rate), 9) AS yoy_pct, min(rate) AS yoy_min, max(rate) AS yoy_max,
        count(*) AS line_count, count(rate) AS value_count
    FROM {_MAPPED_CELLS}
    WHERE industry IS NOT NULL AND region IS NOT NULL AND date BETWEEN '2022-01' AND '2024-12'
    GROUP BY ALL"""

SUPPRESSION_MARKERS = f"""
    SELECT market_id, coalesce({trim_sql("cell")}, '') AS marker,
        count(*) AS cell_count, count(DISTINCT line_id) AS line_count,
        min(date) AS first_month, max(date) AS last_month,
        count(*) / any_value(market_cells) * 100 AS cell_pct
    FROM (SELECT *, count(*) OVER (PARTITION BY market_id) AS market_cells FROM {RAW_CELLS})
    WHERE {number("cell")} IS NULL
    GROUP BY ALL"""

CELL_OUTCOMES = f"""
    SELECT market_id,
        CASE
            WHEN date NOT BETWEEN '2022-01' AND '2024-12' THEN 'outside_window'
            WHEN industry IS NULL THEN 'unmapped_code'
            WHEN region IS NULL THEN 'unmapped_state'
            WHEN rate IS NULL THEN 'kept_missing'
            ELSE 'kept'
        END AS outcome,
        count(*) AS cell_count, count(DISTINCT line_id) AS line_count
    FROM {_MAPPED_CELLS}
    GROUP BY ALL"""

REGION_COVERAGE = f"""
    SELECT market_id, count(*) AS line_count, count(*) - count(region) AS missing_region_rows,
        count(DISTINCT state) FILTER (state <> '') AS states_present,
        count(DISTINCT state) FILTER (state <> '' AND region IS NULL) AS unmapped_states,
        (states_present - unmapped_states) / nullif(states_present, 0) * 100 AS mapped_pct,
        missing_region_rows = 0 AS passed
    FROM ({LINE_REGIONS})
    GROUP BY market_id"""

LOOKUP_ISSUES = f"""
    SELECT market_id, key_kind, lookup_key, count(*) AS row_count, count(DISTINCT region) AS region_count,
        CASE WHEN region_count > 1 THEN 'ambiguous' WHEN region_count = 0 THEN 'no_region'
            WHEN row_count > 1 THEN 'repeated' END AS problem
    FROM (
        SELECT market_id, region, 'abbr' AS key_kind, upper({trim_sql("state_abbr")}) AS lookup_key
        FROM state_region_map
        UNION ALL
        SELECT market_id, region, 'name', upper({trim_sql("state_name")}) FROM state_region_map
    )
    WHERE lookup_key <> ''
    GROUP BY market_id, key_kind, lookup_key
    HAVING problem IS NOT NULL"""

_CANONICAL_STATE = f"nullif(upper({trim_sql('state_abbr')}), '')"

SPELLING_VARIANTS = f"""
    SELECT *, count(*) OVER (PARTITION BY market_id, canonical_state) AS spellings
    FROM (
        SELECT *, coalesce(
            {_min_lookup_value_sql(_CANONICAL_STATE, "state_abbr")}, {_min_lookup_value_sql(_CANONICAL_STATE, "state_name")}
        ) AS canonical_state
        FROM (
            SELECT market_id, state, count(*) AS row_count, min(date) AS first_month, max(date) AS last_month
            FROM state_rates
            GROUP BY ALL
        ) AS line
    )
    WHERE canonical_state IS NOT NULL
    QUALIFY spellings > 1"""
