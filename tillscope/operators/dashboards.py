"""Build the datasets for all saved dashboard views in one batch.

A view filters by industry and by date. Growth, shares and tiers are always computed before the date
filter is applied, so filtering never changes a metric's value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.functions.columns import ColumnOrName, as_column
from tillscope.functions.months import month_from_index, month_index
from tillscope.functions.numbers import null_to_zero, round_stable
from tillscope.operators import concentration
from tillscope.operators.contribution import (
    PEER_GROUP_KEYS,
    compute_shares_by_region,
    build_contribution_mart,
    build_growth_panel,
    filter_rates_by_peer_groups,
)
from tillscope.operators.periods import (
    TRAILING_MONTHS,
    prefilter_by_months,
    get_market_date_ranges,
)
from tillscope.operators.trends import (
    compute_industry_mix,
    compute_industry_totals,
    period_growth_exprs,
)
from tillscope.schemas import MARKET_INDUSTRY_KEY, MARKET_MONTH_KEY
from tillscope.settings import ALL_INDUSTRIES
from tillscope.skew import broadcast_if_small, skew_join, top_n_per_group
from tillscope.storage import materialize


def selection_growth(levels: DataFrame, views: DataFrame) -> DataFrame:
    """Sum monthly sales over each view's selected industries and add growth rates as fractions."""
    monthly_sales = (
        skew_join(
            _apply_view_defaults(views, levels),
            compute_industry_totals(levels),
            ["market_id"],
            "inner",
        )
        .filter(_is_selected_industry() & (month_index("date") <= F.col("range_end")))
        .groupBy("view_id", "market_id", "range_start", "date")
        .agg(F.sum("sales_amount").alias("sales_amount"))
    )
    growth_exprs = period_growth_exprs("sales_amount", ["view_id"])
    return (
        monthly_sales.withColumns(
            {f"{kind}_growth": expr for kind, expr in growth_exprs.items()}
        )
        .filter(month_index("date") >= F.col("range_start"))
        .drop("range_start")
    )


def contribution_slices(rates: DataFrame, views: DataFrame) -> DataFrame:
    """Return contribution mart rows for each view's industry and date range, computing only those peer groups."""
    view_ranges = broadcast_if_small(_resolve_rate_ranges(views, rates))
    peer_groups = _get_required_peer_groups(view_ranges)
    return _join_to_views(
        build_contribution_mart(
            prefilter_by_months(rates, peer_groups), only=peer_groups
        ),
        view_ranges,
    )


def build_state_maps(rates: DataFrame, views: DataFrame) -> DataFrame:
    """Compute the mean rate per state for each view's last month and industry. Negative rates are not clipped."""
    filter_cols = [
        month_from_index("range_end").alias("date"),
        F.col("choice").alias("industry"),
    ]
    view_filters = _materialize_for_merge_join(
        _apply_view_defaults(views, rates)
        .select("view_id", "market_id", *filter_cols)
        .distinct()
    )
    industry_rates, overall_rates = filter_rates_by_peer_groups(
        prefilter_by_months(rates, view_filters), view_filters
    )
    state_means = (
        industry_rates.filter(F.col("industry") != ALL_INDUSTRIES)
        .unionByName(overall_rates.withColumn("industry", F.lit(ALL_INDUSTRIES)))
        .groupBy(*PEER_GROUP_KEYS, "state")
        .agg(round_stable(F.avg("yoy_pct")).alias("yoy_pct"))
    )
    return skew_join(state_means, view_filters, PEER_GROUP_KEYS, "inner").select(
        "view_id", *state_means.columns
    )


def build_overview_charts(
    selections: DataFrame, levels: DataFrame, views: DataFrame
) -> DataFrame:
    """Build the points for each view's two heatmaps and industry share chart from :func:`selection_growth`.

    Shares are relative to total market sales, regardless of which industries the view selects.
    """
    year = F.substring("date", 1, 4)
    month = F.substring("date", 6, 2)
    heatmaps = [
        _build_chart_point("heatmap_sales", year, month, "sales_amount"),
        _build_chart_point("heatmap_yoy", year, month, "yoy_growth"),
    ]
    view_months = selections.select("view_id", *MARKET_MONTH_KEY).join(
        views.select("view_id", "level_industries"), "view_id"
    )
    shares = skew_join(
        view_months, compute_industry_mix(levels), MARKET_MONTH_KEY, "inner"
    ).filter(_is_selected_industry())
    return _explode_chart_points(selections, *heatmaps).unionByName(
        _explode_chart_points(
            shares,
            _build_chart_point("industry_share", "industry", "date", "share_pct"),
        )
    )


def breakdown_charts(rates: DataFrame, views: DataFrame) -> DataFrame:
    """Build the points for each view's growth share charts: by region, and top five states versus the rest."""
    view_ranges = _materialize_for_merge_join(_resolve_rate_ranges(views, rates))
    peer_groups = _get_required_peer_groups(view_ranges)
    filtered_rates = prefilter_by_months(rates, peer_groups)
    region_shares = _join_to_views(
        compute_shares_by_region(filtered_rates, peer_groups), view_ranges
    )
    bucket_shares = _join_to_views(
        concentration.top5_vs_rest(filtered_rates, peer_groups), view_ranges
    )
    return _explode_chart_points(
        region_shares,
        _build_chart_point("region_contribution", "region", "date", "share"),
    ).unionByName(
        _explode_chart_points(
            bucket_shares,
            _build_chart_point("top_vs_long_tail", "bucket", "date", "share"),
        )
    )


def build_risk_sheets(rates: DataFrame, views: DataFrame) -> DataFrame:
    """Build the three risk dashboard sheets for each view's industry.

    * ``trend``: the top-5 and top-10 shares for every month in the range.
    * ``snapshot``: the top ten states and their shares for the latest month in the range that has data.
    * ``callout``: the YoY change in that month's top-5 share, even if the prior-year month is out of range.
    """

    def compute_view_shares(view_ranges: DataFrame) -> DataFrame:
        peer_groups = _get_required_peer_groups(view_ranges)
        return _join_to_views(
            concentration.share_trend(
                prefilter_by_months(rates, peer_groups), only=peer_groups
            ),
            view_ranges,
        )

    def build_sheet(
        rows: DataFrame, name: str, position: Column, label: Column, value: Column
    ) -> DataFrame:
        return rows.select(
            "view_id",
            "market_id",
            "industry",
            F.lit(name).alias("sheet"),
            "date",
            position.cast("long").alias("position"),
            label.cast("string").alias("label"),
            value.alias("chart_value"),
        )

    trend = materialize(
        compute_view_shares(
            _materialize_for_merge_join(_resolve_rate_ranges(views, rates))
        ).drop("row_count")
    )
    latest = _materialize_for_merge_join(
        top_n_per_group(trend, ["view_id"], [F.desc("date")], 1, "recency")
    )
    top_states = concentration.ranked_leaders(
        build_growth_panel(prefilter_by_months(rates, latest), latest)
    )
    prior_year_bounds = [
        (month_index("date") - 12).alias(bound)
        for bound in ("range_start", "range_end")
    ]
    prior_year = compute_view_shares(
        latest.select("view_id", *MARKET_INDUSTRY_KEY, *prior_year_bounds)
    )
    with_prior = latest.join(
        prior_year.select("view_id", F.col("top5_share_pct").alias("prior")),
        "view_id",
        "left",
    )
    yoy_change = round_stable(F.col("top5_share_pct") - F.col("prior"))

    top_n_shares = [
        F.struct(F.lit(n).alias("n"), F.col(f"top{n}_share_pct").alias("share"))
        for n in concentration.TREND_TOP_N_SIZES
    ]
    trend_points = trend.select("*", F.inline(F.array(*top_n_shares)))
    snapshots = skew_join(top_states, latest, PEER_GROUP_KEYS, "inner")
    return (
        build_sheet(trend_points, "trend", F.col("n"), F.lit(None), F.col("share"))
        .unionByName(
            build_sheet(
                snapshots,
                "snapshot",
                F.col("state_rank"),
                F.col("state"),
                F.col("share_pct"),
            )
        )
        .unionByName(
            build_sheet(
                with_prior,
                "callout",
                F.lit(concentration.TOP_STATE_COUNT),
                concentration.classify_direction(yoy_change),
                yoy_change,
            )
        )
    )


def _build_chart_point(
    sheet: str, series: ColumnOrName, period: ColumnOrName, value: str
) -> Column:
    fields = {
        "sheet": F.lit(sheet),
        "series": series,
        "period": period,
        "chart_value": value,
    }
    return F.struct(*[as_column(field).alias(name) for name, field in fields.items()])


def _explode_chart_points(rows: DataFrame, *points: Column) -> DataFrame:
    return rows.select("view_id", "market_id", F.inline(F.array(*points)))


def _is_selected_industry() -> Column:
    """Check whether a row's industry is in the view's ``level_industries``. A null or empty array matches all."""
    return (null_to_zero(F.array_size("level_industries")) == 0) | F.array_contains(
        "level_industries", F.col("industry")
    )


def _resolve_rate_ranges(views: DataFrame, rates: DataFrame) -> DataFrame:
    """Return each view's industry and date range, clipped to its market's rate data. Empty ranges are dropped."""
    view_ranges = _apply_view_defaults(views, rates).select(
        "view_id",
        "market_id",
        F.col("choice").alias("industry"),
        F.greatest("range_start", month_index("earliest_month")).alias("range_start"),
        F.least("range_end", month_index("latest_month")).alias("range_end"),
    )
    return view_ranges.filter(F.col("range_start") <= F.col("range_end"))


def _get_required_peer_groups(view_ranges: DataFrame) -> DataFrame:
    """Explode the view ranges into peer group keys, without deduplicating across views."""
    view_months = view_ranges.withColumn(
        "month", F.explode(F.sequence("range_start", "range_end"))
    )
    return view_months.select(
        "market_id", month_from_index("month").alias("date"), "industry"
    )


def _join_to_views(rows: DataFrame, view_ranges: DataFrame) -> DataFrame:
    """Range-join peer group rows to all matching views. Each view is one join row, regardless of range length."""
    in_range = month_index("date").between(F.col("range_start"), F.col("range_end"))
    return (
        skew_join(rows, view_ranges, MARKET_INDUSTRY_KEY, "inner")
        .filter(in_range)
        .select("view_id", *rows.columns)
    )


def _materialize_for_merge_join(views: DataFrame) -> DataFrame:
    """Materialize views for a sort-merge join. Final aggregates are cheap to shuffle, so one plan suits any size."""
    return materialize(views).hint("merge")


def _apply_view_defaults(views: DataFrame, fact: DataFrame) -> DataFrame:
    """Views with their defaults filled in: the fact's last twelve months, and ``All Industries``."""
    range_end = month_index(F.coalesce("last_month", "latest_month"))
    return skew_join(
        views, get_market_date_ranges(fact), ["market_id"], "inner"
    ).withColumns(
        {
            "range_start": F.coalesce(
                month_index("first_month"), range_end - (TRAILING_MONTHS - 1)
            ),
            "range_end": range_end,
            "choice": F.coalesce("rate_industry", F.lit(ALL_INDUSTRIES)),
        }
    )
