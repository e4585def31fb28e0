"""Compute the four headline KPIs and the data for the five standard charts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.months import month_index
from tillscope.operators.concentration import top5_share
from tillscope.operators.periods import TRAILING_MONTHS
from tillscope.operators.trends import compute_industry_mix, total_growth
from tillscope.schemas import MARKET_MONTH_KEY

LEVEL_METRICS = ["total_sales", "yoy_growth_pct", "mom_growth_pct"]
CONCENTRATION_METRIC = "top5_state_growth_share_pct"
METRICS = [*LEVEL_METRICS, CONCENTRATION_METRIC]

# Maps each metric to the (chart, series) that plots it over time.
_METRIC_CHARTS = {
    "total_sales": ("total_sales_trend", "total"),
    "yoy_growth_pct": ("growth_yoy_mom", "yoy"),
    "mom_growth_pct": ("growth_yoy_mom", "mom"),
    CONCENTRATION_METRIC: ("top5_growth_share_trend", "top5"),
}


def compute_monthly_metrics(levels: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute each KPI as ``metric`` and ``metric_value`` for every market and month in its source fact table."""
    sales = total_growth(levels).unpivot(
        MARKET_MONTH_KEY, LEVEL_METRICS, "metric", "metric_value"
    )
    concentration = top5_share(rates).select(
        *MARKET_MONTH_KEY,
        F.lit(CONCENTRATION_METRIC).alias("metric"),
        F.col("top5_share_pct").alias("metric_value"),
    )
    return sales.unionByName(concentration)


def snapshot(metrics: DataFrame) -> DataFrame:
    """Return each KPI's latest value and trailing twelve-month average for every market with levels data.

    The latest month comes from the levels fact table. Rates after that month are still included in the average.
    """
    last_level_month = F.max(F.when(F.col("metric").isin(LEVEL_METRICS), F.col("date")))
    with_latest_month = metrics.withColumn(
        "latest_month", last_level_month.over(Window.partitionBy("market_id"))
    )
    recent_metrics = with_latest_month.filter(
        month_index("date") > month_index("latest_month") - TRAILING_MONTHS
    )

    def summarize_metric(metric: str) -> Column:
        value = F.when(F.col("metric") == metric, F.col("metric_value"))
        return F.struct(
            F.lit(metric).alias("metric"),
            F.max(F.when(F.col("date") == F.col("latest_month"), value)).alias(
                "latest_value"
            ),
            F.avg(value).alias("last_12m_avg"),
        )

    return (
        recent_metrics.groupBy("market_id", "latest_month")
        .agg(
            F.array(*[summarize_metric(metric) for metric in METRICS]).alias(
                "summaries"
            )
        )
        .select("market_id", "latest_month", F.inline("summaries"))
        .select("market_id", "metric", "latest_month", "latest_value", "last_12m_avg")
    )


def compute_trailing_average(
    metrics: DataFrame, months: int = TRAILING_MONTHS
) -> DataFrame:
    """Compute each KPI's rolling average over a trailing window of calendar months."""
    trailing_window = (
        Window.partitionBy("market_id", "metric")
        .orderBy(month_index("date"))
        .rangeBetween(1 - months, 0)
    )
    return metrics.select(
        "market_id",
        "metric",
        "date",
        "metric_value",
        F.avg("metric_value").over(trailing_window).alias(f"last_{months}m_avg"),
        F.count("metric_value").over(trailing_window).alias("months_used"),
    )


def chart_data(metrics: DataFrame, levels: DataFrame) -> DataFrame:
    """Build the points for the five standard charts, with one ``chart_value`` per chart, series and period."""

    def build_point(chart: str, series: Column, period: Column) -> Column:
        return F.struct(
            F.lit(chart).alias("chart"), series.alias("series"), period.alias("period")
        )

    metric, month = F.col("metric"), F.col("date")
    heatmap_cell = build_point(
        "seasonality_heatmap", F.substring(month, 1, 4), F.substring(month, 6, 2)
    )
    points = [
        F.when(metric == name, build_point(chart, F.lit(series), month))
        for name, (chart, series) in _METRIC_CHARTS.items()
    ]
    points.append(F.when(metric == "total_sales", heatmap_cell))
    metric_points = metrics.select(
        "market_id",
        F.inline(F.array_compact(F.array(*points))),
        F.col("metric_value").alias("chart_value"),
    )
    industry_share_points = compute_industry_mix(levels).select(
        "market_id",
        F.lit("industry_share_trend").alias("chart"),
        F.col("industry").alias("series"),
        month.alias("period"),
        F.col("share_pct").alias("chart_value"),
    )
    return metric_points.unionByName(industry_share_points)
