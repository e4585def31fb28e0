"""Reconcile every value in the landed files, so a load cannot silently drop a file, code or state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.functions.text import empty_to_null, trimmed
from tillscope.operators.long_levels import parse_level_lines
from tillscope.operators.mapping import map_industry_or_total, map_region
from tillscope.operators.sheets import extract_sheet_values
from tillscope.settings import ANALYSIS_WINDOW, MonthRange
from tillscope.skew import skew_join

# Load outcomes in order of precedence. Each value is counted under the first that applies.
LOAD_OUTCOMES = [
    "bad_date",
    "outside_window",
    "unmapped_code",
    "unmapped_state",
    "no_number",
    "used",
]

_FEED_MARKET_KEY = ["feed", "market_id"]


def count_load_outcomes(
    cells: DataFrame,
    csv_lines: DataFrame,
    rate_cells: DataFrame,
    layouts: DataFrame,
    crosswalk: DataFrame,
    states: DataFrame,
    window: MonthRange = ANALYSIS_WINDOW,
) -> DataFrame:
    """Count ``values`` by feed, market, file, load outcome (``fate``), ``lost_code`` and ``lost_state``.

    Args:
        cells, csv_lines: The unpacked workbooks and the raw CSV lines of the levels feed.
        rate_cells, layouts: The month cells of the rates feed, and the layout of each market's files.
    """

    def count_values(values: DataFrame, value_col: str, *keys: str) -> DataFrame:
        """Pre-aggregate value counts before joining to the code and state lookups."""
        flags = window.contains(F.col("date")).alias("in_window"), F.col(
            value_col
        ).isNotNull().alias("has_number")
        return values.groupBy("market_id", "file_id", "naics", *keys, *flags).agg(
            F.count("*").alias("values")
        )

    sheet_counts = count_values(
        extract_sheet_values(cells, window), "sales_amount"
    ).withColumn("has_codes", F.lit(True))
    level_counts = sheet_counts.unionByName(
        count_values(parse_level_lines(csv_lines), "sales_amount", "has_codes")
    )
    code_flags = layouts.select(
        "market_id", F.col("code_column").isNotNull().alias("has_codes")
    )
    rate_counts = map_region(
        skew_join(
            count_values(rate_cells, "yoy_pct", "state"), code_flags, ["market_id"]
        ),
        states,
    )
    all_counts = rate_counts.withColumn("feed", F.lit("rates")).unionByName(
        level_counts.withColumn("feed", F.lit("levels")), allowMissingColumns=True
    )

    missing_industry = F.col("industry").isNull()
    missing_region = (F.col("feed") == "rates") & F.col("region").isNull()
    in_window = F.col("in_window")
    has_number = F.col("has_number")
    conditions = [
        in_window.isNull(),
        ~in_window,
        missing_industry,
        missing_region,
        ~has_number,
        has_number,
    ]
    return (
        map_industry_or_total(all_counts, crosswalk)
        .groupBy(
            *_FEED_MARKET_KEY,
            "file_id",
            F.coalesce(
                *[
                    F.when(condition, outcome)
                    for condition, outcome in zip(conditions, LOAD_OUTCOMES)
                ]
            ).alias("fate"),
            F.when(missing_industry, empty_to_null(trimmed("naics"))).alias(
                "lost_code"
            ),
            F.when(missing_region, empty_to_null("state")).alias("lost_state"),
        )
        .agg(F.sum("values").alias("values"))
    )


def summarize_load_outcomes(
    outcomes: DataFrame, level_files: DataFrame, rate_files: DataFrame
) -> DataFrame:
    """Count files, values read and values per outcome for each feed and market with at least one file."""
    files = level_files.select(F.lit("levels").alias("feed"), "market_id").unionByName(
        rate_files.select(F.lit("rates").alias("feed"), "market_id")
    )
    outcome_counts = outcomes.groupBy(*_FEED_MARKET_KEY).agg(
        F.count_distinct("file_id").alias("files_with_values"),
        F.sum("values").alias("values_read"),
        *[
            F.sum(F.when(F.col("fate") == outcome, F.col("values"))).alias(outcome)
            for outcome in LOAD_OUTCOMES
        ],
        F.count_distinct("lost_code").alias("lost_codes"),
        F.count_distinct("lost_state").alias("lost_states"),
    )
    file_counts = files.groupBy(*_FEED_MARKET_KEY).agg(F.count("*").alias("file_count"))
    files_without_values = (F.col("file_count") - F.col("files_with_values")).alias(
        "files_without_values"
    )
    return (
        file_counts.join(outcome_counts, _FEED_MARKET_KEY, "left")
        .fillna(0)
        .select(
            *_FEED_MARKET_KEY,
            "file_count",
            files_without_values,
            "values_read",
            *LOAD_OUTCOMES,
            "lost_codes",
            "lost_states",
        )
    )


def lost_labels(outcomes: DataFrame) -> DataFrame:
    """Count the values for each code with no industry mapping and each state with no region mapping."""
    labels = F.create_map(F.lit("code"), "lost_code", F.lit("state"), "lost_state")
    unmapped = outcomes.select(
        *_FEED_MARKET_KEY, "values", F.explode(labels).alias("kind", "label")
    ).dropna(subset="label")
    return unmapped.groupBy(*_FEED_MARKET_KEY, "kind", "label").agg(
        F.sum("values").alias("values")
    )
