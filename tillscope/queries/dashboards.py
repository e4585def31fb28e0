"""Queries that provide the data for each saved dashboard view."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import dashboards
from tillscope.plans import dashboards as jobs
from tillscope.sources.tables import read_facts, read_levels, read_rates, read_table
from tillscope.storage import make_unique_path


def selection_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and growth for each overview's selected industries and date range."""
    return dashboards.selection_growth(
        read_levels(spark, data_dir), _read_views(spark, data_dir)
    )


def dashboard_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contribution mart rows for each breakdown view's industry and date range."""
    return dashboards.contribution_slices(
        read_rates(spark, data_dir), _read_views(spark, data_dir)
    )


def state_growth_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one rate per state for each map view's industry and end month."""
    return dashboards.build_state_maps(
        read_rates(spark, data_dir), _read_views(spark, data_dir)
    )


def risk_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-N trend, latest top states and callout for each risk dashboard's industry and date range."""
    return dashboards.build_risk_sheets(
        read_rates(spark, data_dir), _read_views(spark, data_dir)
    )


def publish_dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all sheets of every saved view and return the heatmaps and the industry, region and top-five shares."""
    views = _read_views(spark, data_dir)
    output_dir = make_unique_path(spark, "dashboards")
    return jobs.publish_dashboards(*read_facts(spark, data_dir), views, output_dir)


def _read_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dashboard_views")
