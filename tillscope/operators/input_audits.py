"""Audit landed files, raw lines and lookups for data that a load would drop, double-count or misinterpret."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.functions.columns import evaluate_once
from tillscope.functions.months import min_month, max_month
from tillscope.functions.numbers import null_to_zero, parse_number, percent
from tillscope.functions.text import empty_to_null, lookup_key, trimmed
from tillscope.operators.mapping import (
    map_industry,
    map_region,
    join_state_lookup,
    build_state_lookup_keys,
)
from tillscope.operators.wide_rates import (
    month_cells,
    month_column_names,
    month_columns_in_window,
)
from tillscope.settings import ANALYSIS_WINDOW, MonthRange
from tillscope.skew import SkewSafeWindow, skew_join
from tillscope.sources.csv_files import (
    ROLE_PATTERNS,
    find_column_for_role,
    parse_header,
    find_month_columns,
)
from tillscope.sources.workbooks import is_workbook
from tillscope.storage import materialize


def build_file_manifest(level_files: DataFrame, rate_files: DataFrame) -> DataFrame:
    """List every landed file with its size, SHA-256 digest and sequence number within its market and feed.

    For duplicates, ``copy_of`` names the first file with the same content in that market and feed.
    """
    size = F.length("content").cast("long").alias("size_bytes")
    digest = F.sha2("content", 256).alias("sha256")
    # Materialize so that file contents are read and hashed only once.
    digests = materialize(
        _union_feeds(level_files, rate_files).select(
            "feed", "market_id", "file_name", size, digest
        )
    )
    file_window = SkewSafeWindow(
        ["feed", "market_id"], ["file_name"], position="file_no"
    )
    numbered_files = file_window.add_to(digests, digests.select("feed", "market_id"))
    content_key = ["feed", "market_id", "size_bytes", "sha256"]
    originals = digests.groupBy(*content_key).agg(F.min("file_name").alias("original"))
    return skew_join(numbered_files, originals, content_key).select(
        "feed",
        "market_id",
        "file_name",
        "file_no",
        "size_bytes",
        "sha256",
        F.nullif(F.col("original"), F.col("file_name")).alias("copy_of"),
    )


def column_roles(level_files: DataFrame, rate_files: DataFrame) -> DataFrame:
    """Infer each CSV file's column roles from its own header alone and check that the required columns exist."""
    headers = _union_feeds(level_files.filter(~is_workbook()), rate_files).select(
        "feed", "file_id", "market_id", evaluate_once(parse_header()).alias("header")
    )
    roles = headers.select(
        "feed",
        "file_id",
        "market_id",
        F.size("header").cast("long").alias("column_count"),
        *[find_column_for_role(role).alias(f"{role}_column") for role in ROLE_PATTERNS],
        F.size(find_month_columns()).cast("long").alias("month_columns"),
    )
    has_level_cols = (
        F.col("date_column").isNotNull() & F.col("value_column").isNotNull()
    )
    has_rate_cols = F.col("state_column").isNotNull() & (F.col("month_columns") > 0)
    return roles.withColumn(
        "usable",
        F.when(F.col("feed") == "levels", has_level_cols).otherwise(has_rate_cols),
    )


def count_suppression_markers(wide_df: DataFrame) -> DataFrame:
    """Count each non-numeric marker in the rate cells, per market. Null cells are reported as ''."""
    month_cols = month_column_names(wide_df)
    cells = wide_df.select("market_id", "line_id", F.inline(month_cells(month_cols)))
    marker_counts = (
        cells.filter(parse_number("cell").isNull())
        .groupBy("market_id", F.coalesce(trimmed("cell"), F.lit("")).alias("marker"))
        .agg(
            F.count("*").alias("cell_count"),
            F.count_distinct("line_id").alias("line_count"),
            F.min("date").alias("first_month"),
            F.max("date").alias("last_month"),
        )
    )
    market_totals = wide_df.groupBy("market_id").agg(
        (F.count("*") * len(month_cols)).alias("market_cells")
    )
    with_totals = skew_join(marker_counts, market_totals, ["market_id"])
    return with_totals.withColumn(
        "cell_pct", percent("cell_count", "market_cells")
    ).drop("market_cells")


def with_drop_reason(
    wide_df: DataFrame, crosswalk: DataFrame, states: DataFrame
) -> DataFrame:
    """Add the ``reason`` each raw line is dropped from the rates fact table, or null if it is retained."""
    mapped = map_region(
        map_industry(wide_df, crosswalk).withColumn("state", F.col("stateabbr")), states
    )
    reason = F.when(F.col("industry").isNull(), "unmapped_code").when(
        F.col("region").isNull(), "unmapped_state"
    )
    return mapped.select(*wide_df.columns, reason.alias("reason"))


def count_cell_outcomes(
    wide_df: DataFrame,
    crosswalk: DataFrame,
    states: DataFrame,
    window: MonthRange = ANALYSIS_WINDOW,
) -> DataFrame:
    """Count all raw month cells per market by outcome: retained in the rates fact table, or dropped and why."""
    in_window_cols = month_columns_in_window(wide_df, window)
    out_of_window_count = len(month_column_names(wide_df)) - len(in_window_cols)
    numeric_cells = F.filter(
        F.array(*in_window_cols).cast("array<string>"),
        lambda cell: parse_number(cell).isNotNull(),
    )
    # Count cells within each line and pre-aggregate equivalent lines to avoid shuffling individual cells.
    line_counts = wide_df.groupBy(
        "market_id", "stateabbr", "naics", F.size(numeric_cells).alias("numbers")
    ).count()
    retained_count = F.when(F.col("reason").isNull(), F.col("numbers")).otherwise(0)

    def build_outcome(name: Column, cell_count: Column) -> Column:
        return F.struct(name.alias("outcome"), cell_count.alias("cells"))

    outcomes = F.array(
        build_outcome(F.lit("outside_window"), F.lit(out_of_window_count)),
        build_outcome(F.lit("kept"), retained_count),
        build_outcome(
            F.coalesce("reason", F.lit("kept_missing")),
            len(in_window_cols) - retained_count,
        ),
    )
    return (
        with_drop_reason(line_counts, crosswalk, states)
        .select("market_id", "count", F.inline(outcomes))
        .filter(F.col("cells") > 0)
        .groupBy("market_id", "outcome")
        .agg(
            F.sum(F.col("cells") * F.col("count")).alias("cell_count"),
            F.sum("count").alias("line_count"),
        )
    )


def compute_region_coverage(wide_df: DataFrame, states: DataFrame) -> DataFrame:
    """Count the raw lines and states with no region mapping, per market.

    These lines are dropped from the rates fact table, so the same check on that table would always pass.
    """
    state_counts = wide_df.groupBy(
        "market_id", empty_to_null(trimmed("stateabbr")).alias("state")
    ).count()
    is_unmapped = F.col("region").isNull()
    unmapped_lines = null_to_zero(F.sum(F.when(is_unmapped, F.col("count"))))
    unmapped_states = F.count(F.when(is_unmapped, F.col("state")))
    return (
        join_state_lookup(state_counts, states, "region")
        .groupBy("market_id")
        .agg(
            F.sum("count").alias("line_count"),
            unmapped_lines.alias("missing_region_rows"),
            F.count("state").alias("states_present"),
            unmapped_states.alias("unmapped_states"),
            percent(F.count("state") - unmapped_states, F.count("state")).alias(
                "mapped_pct"
            ),
            (unmapped_lines == 0).alias("passed"),
        )
    )


def find_lookup_issues(states: DataFrame) -> DataFrame:
    """Find state lookup keys that are ambiguous, have no region or are duplicated."""
    key_counts = (
        build_state_lookup_keys(states)
        .groupBy("market_id", "key_kind", "lookup_key")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("region").alias("region_count"),
        )
    )
    issue_type = (
        F.when(F.col("region_count") > 1, "ambiguous")
        .when(F.col("region_count") == 0, "no_region")
        .when(F.col("row_count") > 1, "repeated")
    )
    return key_counts.withColumn("problem", issue_type).filter(
        F.col("problem").isNotNull()
    )


def find_spelling_variants(rates: DataFrame, states: DataFrame) -> DataFrame:
    """List the variants of states with multiple spellings in the rates fact table, as each is ranked separately."""
    spelling_stats = rates.groupBy("market_id", "state").agg(
        F.count("*").alias("row_count"),
        min_month().alias("first_month"),
        max_month().alias("last_month"),
    )
    canonical_states = states.withColumn(
        "canonical_state", empty_to_null(lookup_key("state_abbr"))
    )
    matched = join_state_lookup(
        spelling_stats, canonical_states, "canonical_state"
    ).filter(F.col("canonical_state").isNotNull())
    state_key = ["market_id", "canonical_state"]
    states_with_variants = (
        matched.groupBy(*state_key)
        .agg(F.count("*").alias("spellings"))
        .filter("spellings > 1")
    )
    return matched.join(states_with_variants, state_key).select(
        "market_id",
        "state",
        "canonical_state",
        "spellings",
        "row_count",
        "first_month",
        "last_month",
    )


def _union_feeds(level_files: DataFrame, rate_files: DataFrame) -> DataFrame:
    levels = level_files.withColumn("feed", F.lit("levels"))
    return levels.unionByName(rate_files.withColumn("feed", F.lit("rates")))
