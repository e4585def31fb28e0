"""Queries that parse, map and aggregate raw sheet cells and rate rows, and audit the dropped data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.functions.text import code_tokens
from tillscope.operators import input_audits, mapping, sheets, wide_rates
from tillscope.plans import scans
from tillscope.skew import repartition_small_scan
from tillscope.sources.landing import read_crosswalk, read_states
from tillscope.sources.tables import read_rates, read_table
from tillscope.storage import make_unique_path


def promote_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header row, month column count and load status of each yearly sheet."""
    return sheets.audit_sheet_headers(read_table(spark, data_dir, "sheet_cells"))


def unpivot_month_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot report sheets to one row per NAICS code and month, before aggregation by industry."""
    return sheets.extract_sheet_values(read_table(spark, data_dir, "sheet_cells"))


def parse_level_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by report sheet, month and industry."""
    cells = read_table(spark, data_dir, "sheet_cells")
    crosswalk = read_crosswalk(spark, data_dir)
    return scans.scan_sheets(cells, crosswalk, make_unique_path(spark, "sheets"))


def double_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much child codes and duplicate blocks inflate each sheet's totals."""
    return sheets.measure_double_counting(
        read_table(spark, data_dir, "sheet_cells"), read_crosswalk(spark, data_dir)
    )


def unpivot_period_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide rate table to one typed row per input line and month."""
    id_cols = ["line_id", "market_id", "stateabbr", "naics"]
    return wide_rates.unpivot_rates(_read_wide_lines(spark, data_dir), id_cols)


def map_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw line's NAICS code to the matching crosswalk rule and its industry."""
    codes = read_table(spark, data_dir, "wide_rates").select(
        "line_id",
        "naics",
        F.size(code_tokens("naics")).cast("long").alias("token_count"),
    )
    return mapping.map_industry(codes, read_crosswalk(spark, data_dir))


def map_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw line's state to a region and record whether it matched by abbreviation or name."""
    lines = read_table(spark, data_dir, "wide_rates").withColumnRenamed(
        "stateabbr", "state"
    )
    mapped_lines = mapping.map_region(lines, read_states(spark, data_dir))
    return mapped_lines.select("line_id", "market_id", "state", "region", "matched_by")


def mean_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rate per state, industry and month, with the min, max and source code counts."""
    crosswalk = read_crosswalk(spark, data_dir)
    states = read_states(spark, data_dir)
    lines = wide_rates.prepare_wide_lines(_read_wide_lines(spark, data_dir))
    series_means = wide_rates.compute_series_means(
        lines, crosswalk, extras=wide_rates.dispersion_exprs()
    )
    return wide_rates.explode_monthly_rates(
        wide_rates.with_regions(series_means, states)
    )


def suppression_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the suppression markers and malformed values that parse to null rates, per market."""
    return input_audits.count_suppression_markers(_read_wide_lines(spark, data_dir))


def dropped_cell_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rate cells loaded into the fact table and those dropped, by reason."""
    crosswalk = read_crosswalk(spark, data_dir)
    states = read_states(spark, data_dir)
    wide_lines = _read_wide_lines(spark, data_dir)
    return scans.audit_dropped_cells(
        wide_lines, crosswalk, states, make_unique_path(spark, "quarantine")
    )


def check_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw lines and states with no region mapping, per market."""
    return input_audits.compute_region_coverage(
        read_table(spark, data_dir, "wide_rates"), read_states(spark, data_dir)
    )


def check_state_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find state lookup keys that are ambiguous, duplicated or missing a region."""
    return input_audits.find_lookup_issues(read_states(spark, data_dir))


def state_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find states with multiple spellings in the rates fact table."""
    return input_audits.find_spelling_variants(
        read_rates(spark, data_dir), read_states(spark, data_dir)
    )


def _read_wide_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the wide rate table, repartitioning small scans for queries that parse every cell."""
    return repartition_small_scan(read_table(spark, data_dir, "wide_rates"), "line_id")
