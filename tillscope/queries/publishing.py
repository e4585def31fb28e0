"""Queries that publish marts and reports from the stored fact tables."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import kpis
from tillscope.plans import marts, reports, sql_marts
from tillscope.sinks import publish
from tillscope.skew import repartition_small_scan
from tillscope.sources.landing import read_crosswalk
from tillscope.sources.tables import read_facts, read_levels, read_rates
from tillscope.storage import make_unique_path


def marts_market_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish monthly sales per industry with growth rates (as fractions) and a base-100 index."""
    return marts.publish_trends_mart(
        read_levels(spark, data_dir), make_unique_path(spark, "trends")
    )


def marts_growth_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each state's and region's share of positive growth and its tier, by industry and overall."""
    return marts.publish_contribution_mart(
        read_rates(spark, data_dir), make_unique_path(spark, "contribution")
    )


def materialize_sql_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the standard SQL marts and return control totals for the Parquet and CSV outputs."""
    output_dir = make_unique_path(spark, "sql-marts")
    published_marts = sql_marts.publish_standard_marts(spark, data_dir, output_dir)
    return sql_marts.compute_control_totals(
        published_marts, sql_marts.STANDARD_MEASURES, output_dir
    )


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the validation report, KPI snapshot and chart data, and return the chart data."""
    (levels, rates), crosswalk = read_facts(spark, data_dir), read_crosswalk(
        spark, data_dir
    )
    return reports.publish_reports(
        levels, rates, crosswalk, make_unique_path(spark, "reports")
    ).chart_data


def metrics_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest value and trailing 12-month average of each market's four headline KPIs."""
    metrics = kpis.compute_monthly_metrics(*read_facts(spark, data_dir))
    return reports.publish_snapshot(metrics, make_unique_path(spark, "snapshot"))


def trailing_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline KPIs and their trailing 12-month averages for every month."""
    return kpis.compute_trailing_average(
        kpis.compute_monthly_metrics(*read_facts(spark, data_dir))
    )


def publish_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the rates fact table as Parquet and CSV, then read the CSV back as a dashboard would."""
    rates = read_rates(spark, data_dir)
    output_dir = make_unique_path(spark, "published")
    publish.publish_table(
        repartition_small_scan(rates, "date"), output_dir, "state_rates"
    )
    return publish.read_csv(spark, output_dir, "state_rates", rates.schema)
