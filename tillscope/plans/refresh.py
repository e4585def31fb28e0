"""Incrementally refresh stored tables from a revision feed.

Each job takes the unrevised fact and the full revision history, and seeds its table from the fact on
first use. ``since`` limits processing to keys affected by revisions received at or after that time.
Earlier revisions for those keys are still considered, so a late-arriving revision cannot overwrite a
newer one. The result always matches a full rebuild, and runs are idempotent and safe to retry.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope import schemas
from tillscope.functions.months import min_month
from tillscope.operators.contribution import build_contribution_mart
from tillscope.operators.periods import filter_by_market_months
from tillscope.operators.revisions import apply_latest_revisions, get_latest_revisions
from tillscope.operators.trends import build_trends_mart
from tillscope.schemas import LEVEL_KEY, MARKET_INDUSTRY_KEY, MARKET_MONTH_KEY, RATE_KEY
from tillscope.sinks.revisable_table import RevisableTable
from tillscope.skew import skew_join
from tillscope.storage import materialize, publishing_job, staging


def get_or_create_revisable_table(
    fact: DataFrame, schema: str, key_cols: list[str], folder: str
) -> RevisableTable:
    """Return a stored copy of a fact with a ``revision_id`` column, creating it on first use."""
    table = RevisableTable(
        fact.sparkSession, folder, f"{schema}, revision_id BIGINT", key_cols
    )
    table.seed(fact.withColumn("revision_id", F.lit(None).cast("long")))
    return table


def merge_latest_revisions(table: RevisableTable, latest_revisions: DataFrame) -> None:
    """Upsert the latest revisions and delete withdrawn keys in a table from :func:`get_or_create_revisable_table`."""
    table.replace(latest_revisions, latest_revisions.filter(~F.col("withdrawn")))


def merge_rate_revisions(
    rates: DataFrame, revisions: DataFrame, folder: str, since: datetime | None = None
) -> DataFrame:
    """Merge rate revisions into the stored copy of the fact in ``folder``, and return the full table."""
    table = get_or_create_revisable_table(rates, schemas.RATES_SCHEMA, RATE_KEY, folder)
    with staging(revisions.sparkSession) as stage:
        latest_revisions = stage(
            get_latest_revisions(
                _get_affected_revisions(revisions, RATE_KEY, since), RATE_KEY
            )
        )
        merge_latest_revisions(table, latest_revisions)
    return table.read()


@publishing_job()
def refresh_trends_mart(
    levels: DataFrame, revisions: DataFrame, folder: str, since: datetime | None = None
) -> DataFrame:
    """Recompute the revised series in the trends mart stored in ``folder``, and return the full mart.

    A revision also changes the growth of later rows, so each series is replaced from its first revised month onward.
    """
    mart = RevisableTable(
        levels.sparkSession, folder, schemas.TRENDS_MART_SCHEMA, LEVEL_KEY
    )
    if not mart.is_seeded():
        mart.seed(build_trends_mart(levels))
    start_months = (
        _filter_received_since(revisions, since)
        .groupBy(*MARKET_INDUSTRY_KEY)
        .agg(min_month().alias("first_revised"))
    )
    latest_revisions = get_latest_revisions(
        _get_affected_revisions(revisions, MARKET_INDUSTRY_KEY, since), LEVEL_KEY
    )
    # Include withdrawn keys with a null amount so that their rows are deleted from the mart.
    withdrawn_keys = latest_revisions.filter("withdrawn").select(*LEVEL_KEY)
    revised_levels = apply_latest_revisions(
        skew_join(levels, start_months, MARKET_INDUSTRY_KEY, "left_semi"),
        latest_revisions,
        LEVEL_KEY,
    )
    with staging(revisions.sparkSession) as stage:
        series = stage(
            skew_join(
                revised_levels.unionByName(withdrawn_keys, allowMissingColumns=True),
                start_months,
                MARKET_INDUSTRY_KEY,
            )
        )
        stale_keys = series.filter("date >= first_revised").select(*LEVEL_KEY)
        recomputed = build_trends_mart(series.dropna(subset=["sales_amount"]))
        mart.replace(stale_keys, recomputed.join(stale_keys, LEVEL_KEY, "left_semi"))
    return mart.read()


def refresh_contribution_mart(
    rates: DataFrame, revisions: DataFrame, folder: str, since: datetime | None = None
) -> DataFrame:
    """Recompute and return only the affected months of the contribution mart stored in ``folder``.

    A revised rate affects every share in its market and month, but no others.
    """
    mart = RevisableTable(
        rates.sparkSession, folder, schemas.CONTRIBUTION_MART_SCHEMA, MARKET_MONTH_KEY
    )
    if not mart.is_seeded():
        with publishing_job():
            mart.seed(build_contribution_mart(rates))
    affected_months = materialize(
        _filter_received_since(revisions, since).select(*MARKET_MONTH_KEY).distinct()
    )
    latest_revisions = get_latest_revisions(
        _get_affected_revisions(revisions, MARKET_MONTH_KEY, since), RATE_KEY
    )
    with publishing_job(), staging(revisions.sparkSession) as stage:
        revised_rates = stage(
            apply_latest_revisions(
                filter_by_market_months(rates, affected_months),
                latest_revisions,
                RATE_KEY,
            )
        )
        mart.replace(affected_months, build_contribution_mart(revised_rates))
    return filter_by_market_months(mart.read(), affected_months)


def _filter_received_since(revisions: DataFrame, since: datetime | None) -> DataFrame:
    if since is None:
        return revisions
    return revisions.filter(
        F.col("received_at") >= F.lit(since.isoformat()).cast("timestamp_ntz")
    )


def _get_affected_revisions(
    revisions: DataFrame, key_cols: list[str], since: datetime | None
) -> DataFrame:
    """Return the full revision history of each ``key_cols`` group with a revision received at or after ``since``."""
    if since is None:
        return revisions
    return skew_join(
        revisions,
        _filter_received_since(revisions, since).select(*key_cols).distinct(),
        key_cols,
        "left_semi",
    )
