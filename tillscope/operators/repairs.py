"""Normalize fact tables to their documented format and deduplicate them to one row per key.

Loads preserve their input so that validation can detect data quality issues. These operators resolve them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.functions.numbers import round_stable
from tillscope.functions.text import empty_to_null, lookup_key, trimmed
from tillscope.operators.long_levels import parse_level_lines
from tillscope.operators.mapping import map_industry_or_total, join_state_lookup
from tillscope.operators.sheets import aggregate_sheet_levels
from tillscope.schemas import LEVEL_KEY
from tillscope.settings import ANALYSIS_WINDOW, VALID_RATE_RANGE, MonthRange, RateRange
from tillscope.skew import skew_join


def deduplicate_levels_by_latest_file(
    files: DataFrame,
    cells: DataFrame,
    csv_lines: DataFrame,
    crosswalk: DataFrame,
    window: MonthRange = ANALYSIS_WINDOW,
) -> DataFrame:
    """Return one level per key, from the most recently landed of the ``file_count`` files containing that key.

    Ties on ``landed_at`` are broken by the highest ``file_id``. That file's rows for the key are summed, since
    several codes map to one industry, but duplicate CSV lines count only once. ``cells`` and
    ``csv_lines`` are the unpacked workbooks and the raw CSV lines of ``files``.
    """
    columns = ["file_id", *LEVEL_KEY, "sales_amount"]
    mapped = map_industry_or_total(parse_level_lines(csv_lines), crosswalk)
    csv_levels = (
        mapped.select(*columns, trimmed("naics").alias("code")).distinct().drop("code")
    )
    levels = (
        aggregate_sheet_levels(cells, crosswalk, window)
        .select(*columns)
        .unionByName(csv_levels)
    )
    file_totals = (
        levels.dropna()
        .filter(window.contains(F.col("date")))
        .groupBy("file_id", *LEVEL_KEY)
        .agg(F.sum("sales_amount").alias("sales_amount"))
    )
    return (
        skew_join(file_totals, files.select("file_id", "landed_at"), ["file_id"])
        .groupBy(*LEVEL_KEY)
        .agg(
            F.max(F.struct("landed_at", "file_id", "sales_amount")).alias("last"),
            F.count("*").alias("file_count"),
        )
        .select(*LEVEL_KEY, "last.sales_amount", "last.file_id", "file_count")
    )


def annotate_rate_repairs(
    rates: DataFrame,
    states: DataFrame,
    crosswalk: DataFrame,
    window: MonthRange = ANALYSIS_WINDOW,
    valid_range: RateRange = VALID_RATE_RANGE,
) -> DataFrame:
    """Annotate each row with its ``repaired`` state, region and industry, and a ``reason`` if it must be quarantined.

    Label matching ignores case and surrounding whitespace. The state is normalized to its abbreviation, the
    region is looked up by that abbreviation, and the industry uses the crosswalk's spelling. If a label has
    multiple matches, the minimum is used.
    """
    state_lookup = states.withColumn(
        "abbreviation", empty_to_null(lookup_key("state_abbr"))
    )
    regions = state_lookup.groupBy("market_id", "abbreviation").agg(
        F.min("region").alias("least_region")
    )
    locations = skew_join(
        state_lookup, regions, ["market_id", "abbreviation"], "inner"
    ).withColumn(
        "place",
        F.struct(
            F.col("abbreviation").alias("state"), F.col("least_region").alias("region")
        ),
    )
    industries = crosswalk.groupBy(
        empty_to_null(lookup_key("industry_group")).alias("industry_key")
    ).agg(F.min("industry_group").alias("target"))
    rates_with_location = join_state_lookup(rates, locations, "place").withColumn(
        "industry_key", lookup_key("industry")
    )
    reason = (
        F.when(~window.contains(F.col("date")), "outside_window")
        .when(F.col("target").isNull(), "unknown_industry")
        .when(F.col("place.region").isNull(), "unmapped_state")
        .when(~valid_range.contains(F.col("yoy_pct")), "out_of_range")
    )
    repaired = F.struct(
        "place.state", "place.region", F.col("target").alias("industry")
    )
    return skew_join(rates_with_location, industries, ["industry_key"]).select(
        *rates.columns, repaired.alias("repaired"), reason.alias("reason")
    )


def aggregate_repaired_rates(annotated_rates: DataFrame) -> DataFrame:
    """Aggregate valid rows to one row per repaired key, averaging the rate over its ``source_rows``."""
    valid_rates = annotated_rates.filter(F.col("reason").isNull()).select(
        "market_id", "date", "repaired.*", "yoy_pct"
    )
    return valid_rates.groupBy("market_id", "date", "state", "region", "industry").agg(
        round_stable(F.avg("yoy_pct")).alias("yoy_pct"),
        F.count("*").alias("source_rows"),
    )


def quarantined_rates(annotated_rates: DataFrame) -> DataFrame:
    """Return the rows that cannot be repaired, with their original values and the quarantine reason."""
    return annotated_rates.filter(F.col("reason").isNotNull()).drop("repaired")
