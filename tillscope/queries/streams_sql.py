"""DuckDB SQL equivalents of the final ``streams`` tables, computed in batch over the full feed."""

from tillscope.queries.concentration_sql import top5_share_sql
from tillscope.queries.preparation_sql import MEAN_RATES
from tillscope.queries.revisions_sql import REVISED_RATES

RATES_FROM_LINES = (
    f"SELECT market_id, date, state, region, industry, yoy_pct FROM ({MEAN_RATES})"
)

REVISED_TOP5_SHARE = top5_share_sql(f"({REVISED_RATES})")

REVISION_QUALITY = """
    SELECT market_id, strftime(released_at, '%Y-%m-%d') AS release_day, count(*) AS revisions,
        count(*) FILTER (withdrawn) AS withdrawals,
        count(*) FILTER (received_at > released_at + INTERVAL 24 HOUR) AS late_rows,
        count(*) FILTER (NOT withdrawn AND yoy_pct IS NULL) AS null_rates,
        count(*) FILTER (NOT withdrawn AND (yoy_pct < -100 OR yoy_pct > 300)) AS out_of_range_rows,
        count(*) FILTER (NOT withdrawn AND region IS NULL) AS missing_region_rows
    FROM (SELECT DISTINCT * FROM rate_revisions)
    GROUP BY ALL"""

DELIVERY_SESSIONS = """
    WITH marked AS (
        SELECT *, received_at - lag(received_at) OVER (PARTITION BY market_id ORDER BY received_at)
            > INTERVAL 30 MINUTE AS after_silence
        FROM (SELECT DISTINCT * FROM rate_revisions)
    )
    SELECT market_id, min(received_at) AS first_received, max(received_at) AS last_received,
        count(*) AS revisions, min(date) AS first_month, max(date) AS last_month
    FROM (
        SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY market_id ORDER BY received_at) AS burst
        FROM marked
    )
    GROUP BY market_id, burst"""
