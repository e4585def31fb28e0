"""Data quality checks, detailed findings and profiles for the stored fact tables."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import findings, narratives, profiles, validation
from tillscope.plans import reports
from tillscope.sources.landing import read_crosswalk
from tillscope.sources.tables import read_facts, read_rates
from tillscope.storage import make_unique_path, materialize


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a per-market report on coverage, duplicates, nulls, value range, industries and regions."""
    (levels, rates), crosswalk = read_facts(spark, data_dir), read_crosswalk(
        spark, data_dir
    )
    return reports.publish_validation(
        levels, rates, crosswalk, make_unique_path(spark, "validation")
    )


def validation_markdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each market's validation report as Markdown to share with its data providers."""
    violations = findings.get_lowest_violations(read_rates(spark, data_dir))
    return narratives.render_validation_markdown(
        materialize(_build_fact_profile(spark, data_dir)), violations
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the seven pre-publication quality checks per market; ``tillscope gate`` enforces them."""
    return validation.evaluate_quality_checks(_build_fact_profile(spark, data_dir))


def check_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count months present, missing from the reporting window and outside it, per market and fact table."""
    profile = _build_fact_profile(spark, data_dir)
    return profile.select(
        "market_id", "dataset", "months_present", "missing_months", "extra_months"
    )


def check_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total rows and duplicate-key rows per market and fact table."""
    return _build_fact_profile(spark, data_dir).select(
        "market_id", "dataset", "row_count", "duplicate_rows"
    )


def check_value_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum rate, maximum rate and out-of-range row count per market."""
    return findings.compute_rate_extremes(read_rates(spark, data_dir))


def check_null_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's percentage of null rates by month, by state, by industry and overall."""
    return findings.compute_null_rates(read_rates(spark, data_dir))


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each fact table's industry labels as expected, missing or unexpected, with month coverage."""
    return findings.compare_industry_labels(
        *read_facts(spark, data_dir), read_crosswalk(spark, data_dir)
    )


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive missing months for each series in both fact tables."""
    return findings.find_series_gaps(*read_facts(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in each fact table and flag those with conflicting values."""
    return findings.find_duplicate_keys(*read_facts(spark, data_dir))


def out_of_range_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows with a rate below -100 or above 300 percent."""
    return findings.find_out_of_range_rates(read_rates(spark, data_dir))


def violation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five lowest out-of-range rates per market."""
    return findings.get_lowest_violations(read_rates(spark, data_dir))


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate rate quantiles per market and industry for comparison with the valid range."""
    return profiles.estimate_rate_quantiles(read_rates(spark, data_dir))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of markets and of reporting, growing and suppressed states by year and industry."""
    return profiles.estimate_reporting_coverage(read_rates(spark, data_dir))


def _build_fact_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.profile_facts(
        *read_facts(spark, data_dir), read_crosswalk(spark, data_dir)
    )
