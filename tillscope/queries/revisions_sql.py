"""DuckDB SQL equivalents of the ``revisions`` queries, each computed as a full rebuild."""

from tillscope.queries.common_sql import contribution_mart_sql, trends_mart_sql

_LEVEL_KEY = "market_id, date, industry"
_RATE_KEY = "market_id, date, state, industry"


def _latest_revisions_sql(revisions_table: str, key_cols: str) -> str:
    return f"(SELECT DISTINCT ON ({key_cols}) * FROM {revisions_table} ORDER BY released_at DESC, revision_id DESC)"


def _revised_fact_sql(fact_table: str, revisions_table: str, key_cols: str) -> str:
    return f"""
        SELECT *, NULL::BIGINT AS revision_id FROM {fact_table} ANTI JOIN {revisions_table} USING ({key_cols})
        UNION ALL BY NAME
        SELECT * EXCLUDE (withdrawn, released_at, received_at) FROM {_latest_revisions_sql(revisions_table, key_cols)}
        WHERE NOT withdrawn"""


REVISED_LEVELS = _revised_fact_sql("national_levels", "level_revisions", _LEVEL_KEY)

REVISED_RATES = _revised_fact_sql("state_rates", "rate_revisions", _RATE_KEY)

REVISED_TRENDS = trends_mart_sql(f"({REVISED_LEVELS})")

REVISED_CONTRIBUTION_MONTHS = f"""
    WITH revised AS ({REVISED_RATES})
    SELECT * FROM ({contribution_mart_sql("revised")}) SEMI JOIN rate_revisions USING (market_id, date)"""

RATES_BY_RELEASE = f"""
    WITH releases AS (
        SELECT DISTINCT market_id, strftime(released_at, '%Y-%m') AS release_month FROM rate_revisions
    ), winners AS (
        SELECT DISTINCT ON (release_month, {_RATE_KEY}) *
        FROM releases JOIN rate_revisions USING (market_id)
        WHERE strftime(released_at, '%Y-%m') <= release_month
        ORDER BY released_at DESC, revision_id DESC
    )
    SELECT *, NULL::BIGINT AS revision_id
    FROM (SELECT * FROM state_rates LEFT JOIN releases USING (market_id))
    ANTI JOIN winners USING (release_month, {_RATE_KEY})
    UNION ALL BY NAME
    SELECT * EXCLUDE (withdrawn, released_at, received_at) FROM winners WHERE NOT withdrawn"""

RATE_HISTORY = f"""
    SELECT revision_id, {_RATE_KEY}, yoy_pct, withdrawn, row_number() OVER versions AS version_no,
        released_at AS valid_from, lead(released_at) OVER versions AS valid_to,
        lead(revision_id) OVER versions IS NULL AND NOT withdrawn AS is_current,
        if(withdrawn OR lag(withdrawn) OVER versions, NULL, yoy_pct - lag(yoy_pct) OVER versions) AS change_pp
    FROM (SELECT DISTINCT * FROM rate_revisions)
    WINDOW versions AS (PARTITION BY {_RATE_KEY} ORDER BY released_at, revision_id)"""

FIRST_RELEASE_BIAS = f"""
    WITH firsts AS (
        SELECT DISTINCT ON ({_RATE_KEY}) {_RATE_KEY}, revision_id AS first_id, yoy_pct AS first_rate
        FROM rate_revisions
        WHERE NOT withdrawn AND yoy_pct IS NOT NULL
        ORDER BY released_at, revision_id
    ), changes AS (
        SELECT *, if(NOT withdrawn AND revision_id <> first_id, yoy_pct - first_rate, NULL) AS change_pp
        FROM {_latest_revisions_sql("rate_revisions", _RATE_KEY)} LEFT JOIN firsts USING ({_RATE_KEY})
    )
    SELECT market_id, industry, count(*) AS released_keys, count(*) FILTER (withdrawn) AS withdrawn_keys,
        count(change_pp) AS compared_keys,
        count(*) FILTER (change_pp > 0) AS raised, count(*) FILTER (change_pp < 0) AS lowered,
        count(change_pp) FILTER ((yoy_pct > 0) <> (first_rate > 0)) AS growth_flips,
        avg(change_pp) AS mean_change_pp, avg(abs(change_pp)) AS mean_abs_change_pp
    FROM changes
    GROUP BY ALL"""

LEVEL_REVISION_IMPACT = f"""
    SELECT *, (revised_total / nullif(stored_total, 0) - 1) * 100 AS change_pct
    FROM (
        SELECT market_id, date,
            count(*) FILTER (NOT withdrawn AND known IS NULL) AS inserted,
            count(*) FILTER (NOT withdrawn AND known) AS updated,
            count(*) FILTER (withdrawn AND known) AS deleted
        FROM {_latest_revisions_sql("level_revisions", _LEVEL_KEY)}
        LEFT JOIN (SELECT DISTINCT {_LEVEL_KEY}, true AS known FROM national_levels) USING ({_LEVEL_KEY})
        GROUP BY ALL
    )
    LEFT JOIN (SELECT market_id, date, sum(sales_amount) AS stored_total FROM national_levels GROUP BY ALL)
        USING (market_id, date)
    LEFT JOIN (
        SELECT market_id, date, sum(sales_amount) AS revised_total FROM ({REVISED_LEVELS}) GROUP BY ALL
    ) USING (market_id, date)"""
