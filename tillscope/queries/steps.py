"""Individual job steps, each run over a full table, for tracing the lineage of a published metric."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.functions import months, numbers, text
from tillscope.operators import (
    contribution,
    findings,
    periods,
    sheets,
    trends,
    validation,
)
from tillscope.operators.long_levels import build_long_levels
from tillscope.operators.wide_rates import month_cells, month_column_names
from tillscope.schemas import LEVEL_KEY, MARKET_MONTH_KEY, MARKET_STATE_KEY, RATE_KEY
from tillscope.settings import ANALYSIS_WINDOW
from tillscope.sinks.publish import publish_summary
from tillscope.skew import sort_with_salt
from tillscope.sources.landing import read_crosswalk, read_feed
from tillscope.sources.long_csv import read_long_lines
from tillscope.sources.tables import read_facts, read_levels, read_rates, read_table
from tillscope.sources.wide_csv import infer_market_layouts
from tillscope.storage import make_unique_path


def month_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct date string in the long-format level files with its parsed month and line count."""
    lines = read_long_lines(read_feed(spark, data_dir, "level_files"))
    date_counts = lines.groupBy("date_text").agg(F.count("*").alias("line_count"))
    return date_counts.withColumn("date", months.parse_month("date_text"))


def parse_period_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month column names in each market's rate files with their parsed months."""
    layouts = infer_market_layouts(read_feed(spark, data_dir, "rate_files"))
    labels = layouts.select(
        "market_id", F.explode("month_columns").alias("period_label")
    )
    return labels.withColumn("date", months.parse_period_code("period_label"))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw rate string with its parsed numeric value and frequency."""
    wide_rates = read_table(spark, data_dir, "wide_rates")
    cells = wide_rates.select(F.inline(month_cells(month_column_names(wide_rates))))
    cell_counts = cells.groupBy("cell").agg(F.count("*").alias("cell_count"))
    return cell_counts.withColumn("value", numbers.parse_number("cell"))


def code_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each raw line's NAICS code into the tokens that are matched against crosswalk prefixes."""
    wide_rates = read_table(spark, data_dir, "wide_rates")
    return wide_rates.select(
        "line_id", F.posexplode(text.code_tokens("naics")).alias("position", "token")
    )


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's raw state, the trimmed value stored in the fact table, and its lookup key."""
    return read_table(spark, data_dir, "wide_rates").select(
        "line_id",
        "stateabbr",
        text.trimmed("stateabbr").alias("state"),
        text.lookup_key("stateabbr").alias("lookup_key"),
    )


def keep_numeric_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the worksheet data rows: those below the header with a code and at least one numeric value."""
    lines = sheets.extract_sheet_lines(read_table(spark, data_dir, "sheet_cells"))
    return lines.select(
        "market_id", "file_name", "sheet", "row_no", "naics", "kind_of_business"
    )


def default_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the long-format levels that default to ``Total Retail`` because their file has no code column."""
    lines = read_long_lines(read_feed(spark, data_dir, "level_files"))
    return build_long_levels(
        lines.filter(~F.col("has_codes")), read_crosswalk(spark, data_dir)
    )


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rates fact table with its declared schema, as every mart and report does."""
    return read_rates(spark, data_dir)


def filter_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the rates to the analysis window."""
    return read_rates(spark, data_dir).filter(ANALYSIS_WINDOW.contains(F.col("date")))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rate rows with a null key column or region. Rows with a suppressed rate are kept."""
    return read_rates(spark, data_dir).dropna(subset=[*RATE_KEY, "region"])


def latest_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the rates to each market's latest month."""
    return periods.filter_latest_month(read_rates(spark, data_dir))


def trailing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the levels to each market's trailing twelve calendar months."""
    return periods.filter_trailing_months(read_levels(spark, data_dir))


def month_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the month start date to the levels, for tools that need a date axis."""
    return read_levels(spark, data_dir).withColumn(
        "month_start", months.month_start("date")
    )


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the year, month number, half-year and prior-year month for each market and month in the levels."""
    return (
        read_levels(spark, data_dir)
        .select(*MARKET_MONTH_KEY)
        .distinct()
        .withColumns(
            {
                "year": months.year_of("date"),
                "month_no": months.month_of_year("date"),
                "half_year": months.half_year("date"),
                "year_earlier": months.month_from_index(
                    months.month_index("date") - 12
                ),
            }
        )
    )


def month_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count level rows for every market and month in the analysis window, including months with no rows."""
    return (
        findings.build_month_calendar(read_levels(spark, data_dir))
        .filter("in_window")
        .drop("in_window")
    )


def set_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months that fail the rates coverage check, labeled ``missing`` or ``unexpected``."""
    calendar = findings.build_month_calendar(read_rates(spark, data_dir))
    status = F.when(F.col("row_count") == 0, "missing").when(
        ~F.col("in_window"), "unexpected"
    )
    return calendar.select(*MARKET_MONTH_KEY, status.alias("status")).dropna()


def set_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per market and fact whether months match the window and industries equal or are a subset of the target."""
    is_subset = F.size("extra_industries") == 0
    return _build_fact_profile(spark, data_dir).select(
        "market_id",
        "dataset",
        (F.col("missing_months") + F.col("extra_months") == 0).alias("months_equal"),
        (is_subset & (F.size("missing_industries") == 0)).alias("industries_equal"),
        is_subset.alias("industries_subset"),
    )


def format_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the industries of each market and fact table as the sorted list shown in reports."""
    labels = text.label_list("industries").alias("industries")
    return _build_fact_profile(spark, data_dir).select("market_id", "dataset", labels)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rate rows per market and state, without normalizing the state values."""
    return (
        read_rates(spark, data_dir)
        .groupBy(*MARKET_STATE_KEY)
        .agg(F.count("*").alias("row_count"))
    )


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both fact tables by column name, producing the input to the data quality checks."""
    return validation.union_facts(*read_facts(spark, data_dir))


def sum_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the levels to one row per key, summing rows with duplicate keys."""
    return trends.compute_industry_totals(read_levels(spark, data_dir))


def safe_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each industry's total sales as a percentage of the monthly total, or null if that is zero."""
    return trends.compute_industry_mix(read_levels(spark, data_dir))


def mom_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trends mart's month-over-month growth as a fraction, using a one-row lag per series."""
    return _select_trend_column(spark, data_dir, "mom_growth_pct")


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trends mart's year-over-year growth as a fraction, using a twelve-row lag per series."""
    return _select_trend_column(spark, data_dir, "yoy_growth_pct")


def sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trends mart's sales index, rebased to 100 at the first row of each series."""
    return _select_trend_column(spark, data_dir, "sales_index")


def all_industries_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the rates across industries for each state and month."""
    return contribution.roll_up_industries(read_rates(spark, data_dir))


def positive_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``pos_yoy``, the year-over-year rate floored at zero, to the rates."""
    return read_rates(spark, data_dir).withColumn(
        "pos_yoy", numbers.positive_part("yoy_pct")
    )


def union_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rates together with their ``All Industries`` rows: the input of every share and rank."""
    return contribution.build_growth_panel(read_rates(spark, data_dir))


def state_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's share of its peer group's positive growth from the contribution mart."""
    return _select_contribution_column(spark, data_dir, "state_contribution")


def region_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's share from the contribution mart, repeated for every state in the region."""
    return _select_contribution_column(spark, data_dir, "region_contribution")


def rank_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's rank tier from the contribution mart."""
    return _select_contribution_column(spark, data_dir, "topn_flag")


def state_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's exact growth rank within its peer group. The mart stores only the tier."""
    return contribution.rank_states_by_growth(read_rates(spark, data_dir))


def sort_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the levels in the same order as the published trends mart."""
    return sort_with_salt(read_levels(spark, data_dir), LEVEL_KEY)


def publish_summary_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a growth summary with one row per market as a single CSV file and return the written rows."""
    summary = trends.compute_growth_stability(read_levels(spark, data_dir))
    return publish_summary(
        summary, make_unique_path(spark, "summary"), "growth_stability", ["market_id"]
    )


def _build_fact_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.profile_facts(
        *read_facts(spark, data_dir), read_crosswalk(spark, data_dir)
    )


def _select_trend_column(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return trends.build_trends_mart(read_levels(spark, data_dir)).select(
        *LEVEL_KEY, "sales_amount", column
    )


def _select_contribution_column(
    spark: SparkSession, data_dir: str, column: str
) -> DataFrame:
    mart = contribution.build_contribution_mart(read_rates(spark, data_dir))
    return mart.select(*RATE_KEY, "region", "pos_yoy", column)
