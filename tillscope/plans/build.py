"""End-to-end pipeline from landing files to facts, marts and reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.plans.facts import load_facts
from tillscope.plans.marts import publish_marts
from tillscope.plans.reports import publish_reports
from tillscope.settings import ANALYSIS_WINDOW, VALID_RATE_RANGE, MonthRange, RateRange
from tillscope.sources.landing import read_crosswalk


def build_all(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    window: MonthRange = ANALYSIS_WINDOW,
    plausible: RateRange = VALID_RATE_RANGE,
) -> DataFrame:
    """Publish every layer and return the KPI snapshot with mart row counts per market.

    Each stage reads published upstream output, and an exception aborts the remaining stages. Failed
    markets and validation issues are reported without failing the run. Every output is fully
    overwritten, so an interrupted run can be recovered by rerunning it.
    """
    facts = load_facts(spark, input_dir, output_dir, window)
    trends, contribution = publish_marts(facts.levels, facts.rates, output_dir)
    crosswalk = read_crosswalk(spark, input_dir)
    summary = publish_reports(
        facts.levels, facts.rates, crosswalk, output_dir, window, plausible
    ).snapshot
    for count_col, mart in {
        "trend_rows": trends,
        "contribution_rows": contribution,
    }.items():
        row_counts = mart.groupBy("market_id").agg(F.count("*").alias(count_col))
        summary = summary.join(row_counts, "market_id", "left").fillna(0, [count_col])
    return summary
