"""Jobs that audit raw inputs before they are loaded into the fact tables, and persist the results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.operators.input_audits import (
    count_cell_outcomes,
    build_file_manifest,
    with_drop_reason,
)
from tillscope.operators.reconciliation import (
    summarize_load_outcomes,
    lost_labels,
    count_load_outcomes,
)
from tillscope.operators.sheets import faulty_sheets, aggregate_sheet_levels
from tillscope.session import run_concurrently
from tillscope.settings import ANALYSIS_WINDOW, MonthRange
from tillscope.sinks.publish import (
    publish_table,
    report_issues,
    write_csv,
    write_parquet,
)
from tillscope.sources.landing import LandingInputs
from tillscope.sources.long_csv import read_long_lines
from tillscope.sources.wide_csv import (
    infer_market_layouts,
    read_wide_cells,
    find_invalid_markets,
)
from tillscope.sources.workbooks import (
    filter_non_empty_cells,
    parse_workbooks,
    unreadable_workbooks,
)
from tillscope.storage import materialize, publishing_job, staging


@publishing_job()
def publish_manifest(
    level_files: DataFrame, rate_files: DataFrame, output_dir: str
) -> DataFrame:
    """Publish the manifest of landed files. Fail if a feed is empty, since that indicates a delivery failure."""
    for feed, files in {"levels": level_files, "rates": rate_files}.items():
        if files.isEmpty():
            raise FileNotFoundError(f"no files have landed in the {feed} feed")
    return publish_table(
        build_file_manifest(level_files, rate_files), output_dir, "raw_file_manifest"
    )


def extract_workbook_cells(
    files: DataFrame, output_dir: str, window: MonthRange = ANALYSIS_WINDOW
) -> DataFrame:
    """Return the non-empty cells of all year sheets. Report unreadable files in ``unreadable_workbooks``."""
    parsed_workbooks = materialize(parse_workbooks(files, window))
    report_issues(
        unreadable_workbooks(parsed_workbooks), output_dir, "unreadable_workbooks"
    )
    return filter_non_empty_cells(parsed_workbooks).drop("file_name")


def scan_sheets(
    cells: DataFrame,
    crosswalk: DataFrame,
    output_dir: str,
    window: MonthRange = ANALYSIS_WINDOW,
) -> DataFrame:
    """Aggregate sales by sheet, month and industry. Report sheets that yield no sales in ``faulty_sheets``."""
    report_issues(faulty_sheets(cells, window), output_dir, "faulty_sheets")
    return aggregate_sheet_levels(cells, crosswalk, window)


def scan_rate_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Return every month cell of the rate files. Report markets that yield no cells in ``rate_file_issues``."""
    layouts = materialize(infer_market_layouts(files))
    report_issues(find_invalid_markets(layouts), output_dir, "rate_file_issues")
    return read_wide_cells(files, layouts)


def audit_dropped_cells(
    wide_rates: DataFrame,
    crosswalk: DataFrame,
    states: DataFrame,
    output_dir: str,
    window: MonthRange = ANALYSIS_WINDOW,
) -> DataFrame:
    """Count raw rate cells by load outcome and write unmapped lines to ``quarantined_lines``."""
    lines = with_drop_reason(wide_rates, crosswalk, states)
    write_parquet(
        lines.filter(F.col("reason").isNotNull()), output_dir, "quarantined_lines"
    )
    return count_cell_outcomes(wide_rates, crosswalk, states, window)


def reconcile_load(
    landing: LandingInputs, output_dir: str, window: MonthRange = ANALYSIS_WINDOW
) -> DataFrame:
    """Run :func:`publish_reconciliation` standalone to preview which values a load would drop."""
    spark = landing.level_files.sparkSession
    with staging(spark) as stage:
        parsed_workbooks, layouts = run_concurrently(
            spark,
            lambda: stage(parse_workbooks(landing.level_files, window)),
            lambda: stage(infer_market_layouts(landing.rate_files)),
        )
        return publish_reconciliation(
            landing, parsed_workbooks, layouts, output_dir, window
        )


def publish_reconciliation(
    landing: LandingInputs,
    parsed_workbooks: DataFrame,
    layouts: DataFrame,
    output_dir: str,
    window: MonthRange,
) -> DataFrame:
    """Publish outcome counts for all input values to ``load_reconciliation`` and unmapped labels to ``lost_labels``."""
    source_dfs = (
        parsed_workbooks,
        read_long_lines(landing.level_files),
        read_wide_cells(landing.rate_files, layouts),
    )
    with staging(parsed_workbooks.sparkSession) as stage:
        outcome_counts = stage(
            count_load_outcomes(
                *source_dfs, layouts, landing.crosswalk, landing.states, window
            )
        )
        summary = summarize_load_outcomes(
            outcome_counts, landing.level_files, landing.rate_files
        )
        published_summary, _ = run_concurrently(
            parsed_workbooks.sparkSession,
            lambda: publish_table(summary, output_dir, "load_reconciliation"),
            lambda: write_csv(lost_labels(outcome_counts), output_dir, "lost_labels"),
        )
    return published_summary
