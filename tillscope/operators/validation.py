"""Data quality checks for the stored facts. The validation report and the quality gate share one profile per fact."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.functions.month_masks import month_bit, count_months_in_range, month_span
from tillscope.functions.months import month_index
from tillscope.functions.numbers import null_to_zero, percent
from tillscope.functions.text import label_list
from tillscope.operators.mapping import target_industries
from tillscope.settings import ANALYSIS_WINDOW, VALID_RATE_RANGE, MonthRange, RateRange

DATASETS = ("levels", "rates")

_ROW_COUNT_COLUMNS = [
    "row_count",
    "duplicate_rows",
    "null_rows",
    "out_of_range_rows",
    "missing_region_rows",
]


def union_facts(levels: DataFrame, rates: DataFrame) -> DataFrame:
    """Union both facts, tagging each row with its ``dataset`` and renaming the measure to ``value``.

    Levels have a null ``state`` and ``region``.
    """
    tagged_levels = levels.select(
        F.lit("levels").alias("dataset"),
        "market_id",
        "date",
        "industry",
        F.col("sales_amount").alias("value"),
    )
    tagged_rates = rates.select(
        F.lit("rates").alias("dataset"),
        "market_id",
        "date",
        "state",
        "region",
        "industry",
        F.col("yoy_pct").alias("value"),
    )
    return tagged_rates.unionByName(tagged_levels, allowMissingColumns=True)


def profile_facts(
    levels: DataFrame,
    rates: DataFrame,
    crosswalk: DataFrame,
    window: MonthRange = ANALYSIS_WINDOW,
    valid_range: RateRange = VALID_RATE_RANGE,
) -> DataFrame:
    """Compute all data quality metrics per market and dataset in a single pass over each fact.

    A market that appears in only one fact is profiled as empty in the other.
    """
    group_cols = ["market_id", "dataset"]
    month_idx = F.col("month")
    value = F.col("value")
    is_rate = F.col("dataset") == "rates"
    month_mask = F.bit_or(month_bit(month_idx))
    series_stats = (
        union_facts(levels, rates)
        .withColumn("month", month_index("date"))
        .groupBy(*group_cols, "state", "industry", month_span(month_idx).alias("span"))
        .agg(
            month_mask.alias("months"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.bit_count(month_mask)).alias("duplicate_rows"),
            F.count_if(value.isNull()).alias("null_rows"),
            F.count_if(is_rate & ~valid_range.contains(value)).alias(
                "out_of_range_rows"
            ),
            F.count_if(is_rate & F.col("region").isNull()).alias("missing_region_rows"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )

    # Use three grouping sets to get the distinct months, states and industries.
    min_max_exprs = [
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    ]
    subtotals = series_stats.groupingSets(
        [[*group_cols, "span"], [*group_cols, "state"], [*group_cols, "industry"]],
        *group_cols,
        "span",
        "state",
        "industry",
    ).agg(
        F.bit_or("months").alias("months"),
        *[F.sum(name).alias(name) for name in _ROW_COUNT_COLUMNS],
        *min_max_exprs,
    )
    span_count_exprs = {name: F.col(name) for name in _ROW_COUNT_COLUMNS} | {
        "months_present": F.bit_count("months"),
        "months_in_window": count_months_in_range(
            F.col("span"), F.col("months"), window
        ),
    }
    profiles = subtotals.groupBy(*group_cols).agg(
        *[
            F.sum(F.when(F.col("span").isNotNull(), expr)).alias(name)
            for name, expr in span_count_exprs.items()
        ],
        F.count("state").alias("states_present"),
        F.collect_list("industry").alias("industries"),
        *min_max_exprs,
    )

    actual_industries = F.coalesce("industries", F.array())
    expected_industries = target_industries(crosswalk)
    return (
        _add_missing_datasets(profiles)
        .withColumns(
            {name: null_to_zero(name) for name in [*span_count_exprs, "states_present"]}
        )
        .withColumns(
            {
                "industries": actual_industries,
                "missing_months": len(window.months) - F.col("months_in_window"),
                "extra_months": F.col("months_present") - F.col("months_in_window"),
                "missing_industries": F.array_except(
                    expected_industries, actual_industries
                ),
                "extra_industries": F.array_except(
                    actual_industries, expected_industries
                ),
            }
        )
    )


def validation_report(profile: DataFrame) -> DataFrame:
    """Build a human-readable report on coverage, uniqueness, nulls, value ranges, industries and regions."""

    def rates_only(metric: str) -> Column:
        return F.when(F.col("dataset") == "rates", F.col(metric))

    return profile.select(
        "market_id",
        "dataset",
        "months_present",
        "missing_months",
        "duplicate_rows",
        percent("null_rows", "row_count").alias("missing_pct"),
        F.size("industries").cast("long").alias("industry_count"),
        label_list("missing_industries").alias("missing_vs_target"),
        label_list("extra_industries").alias("unexpected"),
        rates_only("min_value").alias("yoy_min"),
        rates_only("max_value").alias("yoy_max"),
        rates_only("out_of_range_rows").alias("out_of_range_rows"),
        rates_only("states_present").alias("states_present"),
        rates_only("missing_region_rows").alias("missing_region_rows"),
    )


def evaluate_quality_checks(profile: DataFrame) -> DataFrame:
    """Return a pass/fail result and a violation count per market, dataset and check.

    Only the levels fact is required to cover every target industry.
    """
    is_levels = F.col("dataset") == "levels"
    missing_industry_count = F.when(is_levels, F.size("missing_industries")).otherwise(
        0
    )
    violation_exprs = {
        "coverage": F.col("missing_months") + F.col("extra_months"),
        "uniqueness": F.col("duplicate_rows"),
        "industry_set": F.size("extra_industries") + missing_industry_count,
        "yoy_range": F.when(~is_levels, F.col("out_of_range_rows")),
    }
    return (
        profile.withColumns(violation_exprs)
        .unpivot(
            ["market_id", "dataset"], list(violation_exprs), "check_name", "violations"
        )
        .filter(F.col("violations").isNotNull())
        .withColumn("passed", F.col("violations") == 0)
    )


def _add_missing_datasets(profiles: DataFrame) -> DataFrame:
    """Add a row of null metrics for each dataset that a market is missing from."""
    metrics = F.struct(
        *[name for name in profiles.columns if name not in ("market_id", "dataset")]
    )
    metrics_by_dataset = F.map_from_entries(
        F.collect_list(F.struct("dataset", metrics))
    )
    return (
        profiles.groupBy("market_id")
        .agg(metrics_by_dataset.alias("found"))
        .withColumn("dataset", F.explode(F.lit(list(DATASETS))))
        .withColumn("measures", F.try_element_at("found", F.col("dataset")))
        .select("market_id", "dataset", "measures.*")
    )
