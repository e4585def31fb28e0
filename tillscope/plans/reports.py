"""Jobs that publish the validation report, KPI snapshot, chart data and quality gate results from the fact tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.operators import kpis, validation
from tillscope.operators.findings import get_lowest_violations
from tillscope.session import run_concurrently
from tillscope.settings import ANALYSIS_WINDOW, VALID_RATE_RANGE, MonthRange, RateRange
from tillscope.sinks.publish import publish_summary, publish_table, write_csv
from tillscope.storage import staging


@dataclass(frozen=True)
class Reports:
    """The published reports."""

    validation: DataFrame
    snapshot: DataFrame
    chart_data: DataFrame


class QualityGateError(Exception):
    """The facts are not fit to publish. ``verdicts`` holds the outcome of every check."""

    def __init__(
        self, failed_checks: int, failed_markets: int, verdicts: DataFrame
    ) -> None:
        super().__init__(
            f"{failed_checks} check(s) failed in {failed_markets} market(s)"
        )
        self.verdicts = verdicts


def publish_validation(
    levels: DataFrame,
    rates: DataFrame,
    crosswalk: DataFrame,
    output_dir: str,
    window: MonthRange = ANALYSIS_WINDOW,
    valid_range: RateRange = VALID_RATE_RANGE,
) -> DataFrame:
    """Publish the validation report and a sample of out-of-range rates. Violations never fail the job."""
    report = validation.validation_report(
        validation.profile_facts(levels, rates, crosswalk, window, valid_range)
    )
    published_report, _ = run_concurrently(
        levels.sparkSession,
        lambda: publish_table(report, output_dir, "validation_report"),
        lambda: write_csv(
            get_lowest_violations(rates, valid_range), output_dir, "violation_sample"
        ),
    )
    return published_report


def publish_snapshot(metrics: DataFrame, output_dir: str) -> DataFrame:
    """Publish the KPI snapshot, four rows per market, as a single CSV file."""
    return publish_summary(
        kpis.snapshot(metrics), output_dir, "metrics_snapshot", ["market_id", "metric"]
    )


def publish_reports(
    levels: DataFrame,
    rates: DataFrame,
    crosswalk: DataFrame,
    output_dir: str,
    window: MonthRange = ANALYSIS_WINDOW,
    valid_range: RateRange = VALID_RATE_RANGE,
) -> Reports:
    """Publish the validation report, KPI snapshot and chart data, overwriting previous outputs."""
    spark = levels.sparkSession

    def publish_kpis() -> list[DataFrame]:
        with staging(spark) as stage:
            metrics = stage(kpis.compute_monthly_metrics(levels, rates))
            return run_concurrently(
                spark,
                lambda: publish_snapshot(metrics, output_dir),
                lambda: publish_table(
                    kpis.chart_data(metrics, levels), output_dir, "chart_data"
                ),
            )

    report, (snapshot, chart_data) = run_concurrently(
        spark,
        lambda: publish_validation(
            levels, rates, crosswalk, output_dir, window, valid_range
        ),
        publish_kpis,
    )
    return Reports(report, snapshot, chart_data)


def enforce_quality_gate(
    levels: DataFrame,
    rates: DataFrame,
    crosswalk: DataFrame,
    output_dir: str,
    window: MonthRange = ANALYSIS_WINDOW,
    valid_range: RateRange = VALID_RATE_RANGE,
) -> DataFrame:
    """Publish all quality check results, then raise :class:`QualityGateError` if any check failed."""
    profile = validation.profile_facts(levels, rates, crosswalk, window, valid_range)
    check_results = publish_table(
        validation.evaluate_quality_checks(profile), output_dir, "quality_gate"
    )
    failed_checks, failed_markets = (
        check_results.filter(~F.col("passed"))
        .agg(F.count("*"), F.count_distinct("market_id"))
        .first()
    )
    if failed_checks:
        raise QualityGateError(failed_checks, failed_markets, check_results)
    return check_results
