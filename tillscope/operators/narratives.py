"""Render results as human-readable text, one summary per market."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.operators.validation import (
    DATASETS,
    evaluate_quality_checks,
    validation_report,
)
from tillscope.skew import top_n_per_group

# Maps each validation report column to its display label and format string.
_VALIDATION_LINES = {
    "months_present": ("Months present", "%d"),
    "missing_months": ("Months missing", "%d"),
    "duplicate_rows": ("Rows that repeat a key", "%d"),
    "missing_pct": ("Values missing", "%.2f%%"),
    "yoy_min": ("Lowest rate", "%.2f%%"),
    "yoy_max": ("Highest rate", "%.2f%%"),
    "out_of_range_rows": ("Rates out of range", "%d"),
    "industry_count": ("Industries", "%d"),
    "missing_vs_target": ("Industries missing", "%s"),
    "unexpected": ("Industries not expected", "%s"),
    "states_present": ("States", "%d"),
    "missing_region_rows": ("Rows without a region", "%d"),
}

# Maps each data quality check to its failure message.
_FAILURE_MESSAGES = {
    "coverage": "month(s) missing or outside the window",
    "uniqueness": "row(s) that repeat a key",
    "industry_set": "industry label(s) that do not match the target",
    "yoy_range": "value(s) out of range",
}


def render_validation_markdown(profile: DataFrame, violations: DataFrame) -> DataFrame:
    """Render a Markdown report per market with fact table metrics, sample out-of-range rates, and conclusions.

    Takes the outputs of ``validation.profile_facts`` and ``findings.get_lowest_violations``.
    """
    sections = _render_metrics_table(validation_report(profile)).join(
        _render_conclusions(evaluate_quality_checks(profile)), "market_id"
    )
    markdown = F.concat_ws("\n\n", "figures", "examples", "conclusions")
    return sections.join(_render_examples(violations), "market_id", "left").select(
        "market_id", markdown.alias("markdown")
    )


def _escape_markdown_cell(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("|"), F.lit(r"\|")), r"\R", " ")


def _render_examples(violations: DataFrame) -> DataFrame:
    labels = [
        _escape_markdown_cell(F.col(name)) for name in ("date", "state", "industry")
    ]
    line = F.format_string("| %s | %s | %s | %.2f%% |", *labels, "yoy_pct")
    lines = F.sort_array(F.collect_list(F.struct("sample_no", line.alias("line"))))[
        "line"
    ]
    heading = "## Lowest rates out of range\n\n| Month | State | Industry | Rate |\n|:--|:--|:--|--:|"
    return violations.groupBy("market_id").agg(
        F.concat_ws("\n", F.lit(heading), lines).alias("examples")
    )


def _render_conclusions(check_results: DataFrame) -> DataFrame:
    failure_message = F.coalesce(
        *[
            F.when(F.col("check_name") == check, message)
            for check, message in _FAILURE_MESSAGES.items()
        ]
    )
    failure_line = F.when(
        ~F.col("passed"),
        F.format_string(
            "- The %s have %d %s.", "dataset", "violations", failure_message
        ),
    )
    summary = F.when(F.bool_and("passed"), "All checks pass.").otherwise(
        "The facts are not fit to publish.\n"
    )
    text = F.concat_ws(
        "\n",
        F.lit("## Conclusions\n"),
        summary,
        F.sort_array(F.collect_list(failure_line)),
    )
    return check_results.groupBy("market_id").agg(text.alias("conclusions"))


def _render_metrics_table(report: DataFrame) -> DataFrame:
    def format_cell(metric: str, fmt: str, dataset: str) -> Column:
        value = F.max(F.when(F.col("dataset") == dataset, F.col(metric)))
        return F.when(
            value.isNotNull(), _escape_markdown_cell(F.format_string(fmt, value))
        ).otherwise("n/a")

    lines = [
        F.format_string(
            f"| {label} | %s | %s |",
            *[format_cell(metric, fmt, dataset) for dataset in DATASETS],
        )
        for metric, (label, fmt) in _VALIDATION_LINES.items()
    ]
    heading = F.format_string(
        "# Validation of market %d\n\n| Check | Levels | Rates |\n|:--|--:|--:|",
        "market_id",
    )
    return report.groupBy("market_id").agg(
        F.concat_ws("\n", heading, *lines).alias("figures")
    )


def build_risk_callouts(changes: DataFrame) -> DataFrame:
    """Return each market's latest ``concentration_change`` row with a summary sentence for the risk dashboard."""
    share = F.col("top5_share_pct")
    direction = F.col("direction")
    abs_change_pp = F.abs("change_pp")
    trend = (
        F.when(
            direction == "rising",
            F.format_string(
                ", up %.1f points on the year: dependence is rising", abs_change_pp
            ),
        )
        .when(
            direction == "falling",
            F.format_string(
                ", down %.1f points on the year: dependence is easing", abs_change_pp
            ),
        )
        .when(direction == "flat", ", the same as a year earlier")
        .otherwise("")
    )
    sentence = F.format_string(
        "The top five states supplied %.1f%% of growth in %s%s.", share, "date", trend
    )
    callout = F.when(share.isNull(), F.format_string("No state grew in %s.", "date"))
    latest = top_n_per_group(changes, ["market_id"], [F.desc("date")], 1, "recency")
    return latest.select(
        "market_id", "date", "direction", callout.otherwise(sentence).alias("callout")
    )
