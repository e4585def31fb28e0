"""Build and publish the trends and contribution marts from the stored facts."""

from pyspark.sql import DataFrame

from tillscope import schemas
from tillscope.operators.contribution import build_contribution_mart
from tillscope.operators.trends import build_trends_mart
from tillscope.session import run_concurrently
from tillscope.sinks.publish import publish_in_order
from tillscope.skew import sort_with_salt
from tillscope.storage import publishing_job


@publishing_job()
def publish_trends_mart(levels: DataFrame, output_dir: str) -> DataFrame:
    """Publish the trends mart, sorted by month and industry within each market."""
    mart = sort_with_salt(build_trends_mart(levels), schemas.LEVEL_KEY)
    return publish_in_order(mart, output_dir, schemas.TRENDS_MART_NAME)


@publishing_job()
def publish_contribution_mart(rates: DataFrame, output_dir: str) -> DataFrame:
    """Publish the contribution mart, sorted by month, industry and state within each market."""
    mart = build_contribution_mart(rates, in_order=True)
    return publish_in_order(mart, output_dir, schemas.CONTRIBUTION_MART_NAME)


def publish_marts(
    levels: DataFrame, rates: DataFrame, output_dir: str
) -> list[DataFrame]:
    """Publish the trends and contribution marts concurrently, and return them in that order."""
    return run_concurrently(
        levels.sparkSession,
        lambda: publish_trends_mart(levels, output_dir),
        lambda: publish_contribution_mart(rates, output_dir),
    )
