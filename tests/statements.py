"""Map each named query that can be expressed in plain SQL to its reference SQL statement."""

from tillscope.queries import (
    concentration,
    concentration_sql,
    contribution,
    contribution_sql,
    dashboards,
    dashboards_sql,
    loading,
    loading_sql,
    orders,
    orders_sql,
    preparation,
    preparation_sql,
    publishing,
    publishing_sql,
    quality,
    quality_sql,
    repairs,
    repairs_sql,
    revisions,
    revisions_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
    trends,
    trends_sql,
)

STATEMENTS = {
    loading.raw_file_manifest: loading_sql.FILE_MANIFEST,
    preparation.promote_header: preparation_sql.SHEET_HEADERS,
    preparation.unpivot_month_labels: preparation_sql.SHEET_VALUES,
    preparation.parse_level_sheets: preparation_sql.SHEET_LEVELS,
    preparation.double_count_audit: preparation_sql.DOUBLE_COUNTING,
    preparation.unpivot_period_codes: preparation_sql.LONG_RATES,
    preparation.map_industry: preparation_sql.LINE_INDUSTRIES,
    preparation.map_region: preparation_sql.LINE_REGIONS,
    preparation.mean_rates: preparation_sql.MEAN_RATES,
    preparation.suppression_markers: preparation_sql.SUPPRESSION_MARKERS,
    preparation.dropped_cell_audit: preparation_sql.CELL_OUTCOMES,
    preparation.check_mapping: preparation_sql.REGION_COVERAGE,
    preparation.check_state_lookup: preparation_sql.LOOKUP_ISSUES,
    preparation.state_spelling_variants: preparation_sql.SPELLING_VARIANTS,
    publishing.marts_market_trends: publishing_sql.TRENDS_MART,
    publishing.marts_growth_contribution: publishing_sql.CONTRIBUTION_MART,
    publishing.materialize_sql_marts: publishing_sql.MART_CONTROL_TOTALS,
    publishing.publish_reports: publishing_sql.CHART_DATA,
    publishing.metrics_snapshot: publishing_sql.KPI_SNAPSHOT,
    publishing.trailing_average: publishing_sql.TRAILING_KPIS,
    publishing.publish_table: publishing_sql.CSV_ROUND_TRIP_RATES,
    quality.validation_report: quality_sql.VALIDATION_REPORT,
    quality.quality_gate: quality_sql.QUALITY_CHECK_RESULTS,
    quality.check_coverage: quality_sql.MONTH_COVERAGE,
    quality.check_uniqueness: quality_sql.KEY_UNIQUENESS,
    quality.check_value_range: quality_sql.RATE_EXTREMES,
    quality.check_null_rate: quality_sql.NULL_RATES,
    quality.check_domain: quality_sql.INDUSTRY_LABELS,
    quality.series_gaps: quality_sql.SERIES_GAPS,
    quality.duplicate_keys: quality_sql.DUPLICATE_KEYS,
    quality.out_of_range_rows: quality_sql.OUT_OF_RANGE_RATES,
    quality.violation_sample: quality_sql.LOWEST_VIOLATIONS,
    trends.total_sales: trends_sql.TOTAL_SALES_SQL,
    trends.total_growth: trends_sql.TOTAL_GROWTH_SQL,
    trends.calendar_growth: trends_sql.CALENDAR_GROWTH_SQL,
    trends.growth_stability: trends_sql.GROWTH_STABILITY_SQL,
    trends.industry_share: trends_sql.INDUSTRY_SHARE_SQL,
    trends.industry_mix_shift: trends_sql.INDUSTRY_MIX_SHIFT_SQL,
    trends.industry_momentum: trends_sql.INDUSTRY_MOMENTUM_SQL,
    trends.seasonality_matrix: trends_sql.SALES_BY_MONTH_AND_YEAR_SQL,
    trends.seasonality_yoy: trends_sql.GROWTH_BY_MONTH_AND_YEAR_SQL,
    trends.seasonal_index: trends_sql.SEASONAL_INDEX_SQL,
    contribution.contribution_by_region: contribution_sql.SHARES_BY_REGION,
    contribution.contribution_by_industry: contribution_sql.SHARES_BY_INDUSTRY,
    contribution.contribution_by_dimension: contribution_sql.SHARES_BY_DIMENSION,
    contribution.period_contribution: contribution_sql.SHARES_BY_HALF_YEAR,
    contribution.top_industry_share: contribution_sql.TOP_INDUSTRY,
    contribution.growth_breadth: contribution_sql.GROWTH_BREADTH,
    contribution.contribution_sensitivity: contribution_sql.METHOD_SENSITIVITY,
    concentration.top_n_share: concentration_sql.TOP5_SHARE,
    concentration.top_n_per_month: concentration_sql.TOP_STATES,
    concentration.top_n_share_trend: concentration_sql.SHARE_TREND,
    concentration.top_vs_long_tail: concentration_sql.TOP5_VS_REST,
    concentration.concentration_snapshot: concentration_sql.LATEST_TOP_STATES,
    concentration.concentration_change: concentration_sql.CONCENTRATION_CHANGE,
    concentration.concentration_index: concentration_sql.CONCENTRATION_INDEX,
    concentration.weighted_concentration: concentration_sql.WEIGHTED_CONCENTRATION,
    concentration.growth_dependency_ratio: concentration_sql.DEPENDENCY_RATIO,
    concentration.driver_persistence: concentration_sql.LEADER_PERSISTENCE,
    concentration.tier_transitions: concentration_sql.TIER_TRANSITIONS,
    dashboards.selection_growth: dashboards_sql.SELECTION_GROWTH,
    dashboards.dashboard_slice: dashboards_sql.CONTRIBUTION_SLICES,
    dashboards.state_growth_map: dashboards_sql.STATE_MAPS,
    dashboards.risk_dashboard: dashboards_sql.RISK_SHEETS,
    dashboards.publish_dashboards: dashboards_sql.DASHBOARD_CHARTS,
    repairs.repair_state_rates: repairs_sql.REPAIRED_RATES,
    contribution.weighted_contribution: contribution_sql.WEIGHTED_SHARES,
    revisions.rates_as_of: revisions_sql.RATES_BY_RELEASE,
    revisions.revision_bias: revisions_sql.FIRST_RELEASE_BIAS,
    orders.order_lines_to_trends: orders_sql.ORDER_TRENDS,
    orders.order_lines_to_contribution: orders_sql.ORDER_CONTRIBUTION,
    revisions.merge_rate_revisions: revisions_sql.REVISED_RATES,
    revisions.refresh_market_trends: revisions_sql.REVISED_TRENDS,
    revisions.refresh_growth_contribution: revisions_sql.REVISED_CONTRIBUTION_MONTHS,
    revisions.rate_revision_history: revisions_sql.RATE_HISTORY,
    revisions.level_revision_impact: revisions_sql.LEVEL_REVISION_IMPACT,
    streams.stream_rate_fact: streams_sql.RATES_FROM_LINES,
    streams.stream_level_upsert: revisions_sql.REVISED_LEVELS,
    streams.stream_top5_share: streams_sql.REVISED_TOP5_SHARE,
    streams.stream_quality_monitor: streams_sql.REVISION_QUALITY,
    streams.stream_release_sessions: streams_sql.DELIVERY_SESSIONS,
    steps.coerce_numeric: steps_sql.CELL_VALUES,
    steps.code_tokens: steps_sql.CODE_TOKENS,
    steps.normalize_text: steps_sql.STATE_SPELLINGS,
    steps.keep_numeric_rows: steps_sql.SHEET_LINES,
    steps.scan_parquet: steps_sql.STORED_RATES,
    steps.filter_months: steps_sql.RATES_IN_WINDOW,
    steps.drop_incomplete: steps_sql.RATES_WITH_REGION,
    steps.latest_month: steps_sql.LATEST_RATES,
    steps.trailing_months: steps_sql.TRAILING_LEVELS,
    steps.month_start: steps_sql.DATED_LEVELS,
    steps.calendar_parts: steps_sql.CALENDAR_PARTS,
    steps.month_spine: steps_sql.LEVEL_CALENDAR,
    steps.set_difference: steps_sql.RATE_MONTH_DIFFERENCES,
    steps.set_compare: steps_sql.SET_COMPARISONS,
    steps.format_labels: steps_sql.INDUSTRY_LISTS,
    steps.distinct_values: steps_sql.DISTINCT_STATES,
    steps.union_by_name: steps_sql.UNIONED_FACTS,
    steps.sum_levels: trends_sql.INDUSTRY_TOTALS_SQL,
    steps.safe_ratio: trends_sql.INDUSTRY_MIX_SQL,
    steps.mom_growth: steps_sql.MONTHLY_GROWTH,
    steps.yoy_growth: steps_sql.YEARLY_GROWTH,
    steps.sales_index: steps_sql.SALES_INDEX,
    steps.all_industries_rollup: steps_sql.STATE_MEANS,
    steps.positive_part: steps_sql.FLOORED_RATES,
    steps.union_rollup: steps_sql.GROWTH_PANEL,
    steps.state_contribution: steps_sql.STATE_SHARES,
    steps.region_contribution: steps_sql.REGION_SHARES,
    steps.rank_tier: steps_sql.STATE_TIERS,
    steps.state_rank: steps_sql.STATE_RANKS,
    steps.sort_output: steps_sql.SORTED_LEVELS,
    steps.publish_summary_csv: trends_sql.GROWTH_STABILITY_SQL,
}
