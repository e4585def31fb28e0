"""Build and publish dashboard datasets from the stored facts and saved views."""

from pyspark.sql import DataFrame

from tillscope.operators import dashboards
from tillscope.session import run_concurrently
from tillscope.sinks.publish import publish_table
from tillscope.storage import publishing_job


@publishing_job()
def publish_dashboards(
    levels: DataFrame, rates: DataFrame, views: DataFrame, output_dir: str
) -> DataFrame:
    """Publish the overview, breakdown and risk dashboards for all views, overwriting previous output.

    ``selection_growth``, ``state_growth_map`` and ``risk_dashboard`` are written as separate tables. The
    remaining sheets share the ``dashboard_charts`` table, which is returned.
    """

    def publish_charts() -> DataFrame:
        selections = publish_table(
            dashboards.selection_growth(levels, views), output_dir, "selection_growth"
        )
        overview = dashboards.build_overview_charts(selections, levels, views)
        charts = overview.unionByName(dashboards.breakdown_charts(rates, views))
        return publish_table(charts, output_dir, "dashboard_charts")

    charts, *_ = run_concurrently(
        levels.sparkSession,
        publish_charts,
        lambda: publish_table(
            dashboards.build_state_maps(rates, views), output_dir, "state_growth_map"
        ),
        lambda: publish_table(
            dashboards.build_risk_sheets(rates, views), output_dir, "risk_dashboard"
        ),
    )
    return charts
