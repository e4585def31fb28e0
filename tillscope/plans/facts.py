"""Load landing files and publish the levels and rates fact tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillscope import schemas
from tillscope.operators.long_levels import build_long_levels
from tillscope.operators.sheets import (
    faulty_sheets,
    detect_sheet_layouts,
    aggregate_sheet_levels,
)
from tillscope.operators.wide_rates import (
    MONTHS_PER_ROW,
    explode_monthly_rates,
    compute_series_means,
    with_regions,
)
from tillscope.plans.scans import publish_reconciliation
from tillscope.session import run_concurrently
from tillscope.settings import ANALYSIS_WINDOW, MonthRange
from tillscope.sinks.publish import publish_table, report_issues, write_csv
from tillscope.skew import (
    Transform,
    broadcast_if_small,
    get_repartition_args,
    skew_join,
)
from tillscope.sources.landing import LandingInputs, read_landing
from tillscope.sources.long_csv import read_long_lines, find_invalid_long_files
from tillscope.sources.wide_csv import (
    infer_market_layouts,
    read_wide_lines,
    find_invalid_markets,
)
from tillscope.sources.workbooks import parse_workbooks, unreadable_workbooks
from tillscope.storage import staging

# Market load errors in priority order. If several apply, only the first is reported.
MARKET_ERRORS = [
    "no_level_files",
    "bad_workbook",
    "bad_sheet",
    "no_rate_files",
    "no_state_column",
    "no_month_columns",
]


@dataclass(frozen=True)
class LoadedFacts:
    """The published facts and a ``report`` with one row of load statistics and any error per market."""

    levels: DataFrame
    rates: DataFrame
    report: DataFrame


@dataclass(frozen=True)
class OpenedLevelFiles:
    """Level files with their parsed workbook cells and sheet layouts, staged once for reuse."""

    files: DataFrame
    cells: DataFrame
    layouts: DataFrame
    window: MonthRange

    @classmethod
    def of(
        cls, files: DataFrame, window: MonthRange, stage: Transform
    ) -> "OpenedLevelFiles":
        """Parse the workbooks in ``files`` and stage their cells and sheet layouts."""
        cells = stage(parse_workbooks(files, window))
        return cls(files, cells, stage(detect_sheet_layouts(cells, window)), window)

    def levels(self, crosswalk: DataFrame) -> DataFrame:
        """Build the levels fact, including each row's source ``file_id``.

        Keys are not deduplicated across files; duplicates are left for validation to detect.
        """
        columns = ["file_id", *schemas.LEVEL_KEY, "sales_amount"]
        sheet_levels = aggregate_sheet_levels(
            self.cells, crosswalk, self.window, layouts=self.layouts
        ).select(*columns)
        csv_levels = build_long_levels(read_long_lines(self.files), crosswalk).select(
            *columns
        )
        return (
            sheet_levels.unionByName(csv_levels)
            .dropna()
            .filter(self.window.contains(F.col("date")))
        )

    def issues(self) -> DataFrame:
        """Return the files and sheets that could not be loaded, each with its ``issue`` and ``detail``."""
        workbook_issues = unreadable_workbooks(self.cells).withColumnRenamed(
            "error", "detail"
        )
        sheet_issues = faulty_sheets(
            self.cells, self.window, self.layouts
        ).withColumnRenamed("status", "detail")
        csv_issues = find_invalid_long_files(self.files).withColumn(
            "detail", F.lit("no date or no value column")
        )
        return (
            sheet_issues.withColumn("issue", F.lit("bad_sheet"))
            .unionByName(
                workbook_issues.withColumn("issue", F.lit("bad_workbook")),
                allowMissingColumns=True,
            )
            .unionByName(
                csv_issues.withColumn("issue", F.lit("skipped_file")),
                allowMissingColumns=True,
            )
            .select("market_id", "file_id", "file_name", "sheet", "issue", "detail")
        )


def load_rate_series(
    files: DataFrame,
    layouts: DataFrame,
    crosswalk: DataFrame,
    states: DataFrame,
    window: MonthRange,
) -> DataFrame:
    """Load the rates fact in packed form (12 months per row) for the valid markets in ``layouts``."""
    return with_regions(
        compute_series_means(
            read_wide_lines(files, layouts, window), crosswalk, window
        ),
        states,
    )


def publish_levels_fact(
    files: DataFrame,
    crosswalk: DataFrame,
    output_dir: str,
    window: MonthRange = ANALYSIS_WINDOW,
) -> DataFrame:
    """Publish the levels fact from all readable inputs and report the rest in ``level_file_issues``."""
    with staging(files.sparkSession) as stage:
        parsed_files = OpenedLevelFiles.of(files, window, stage)
        published_levels, _ = run_concurrently(
            files.sparkSession,
            lambda: _publish_fact(
                parsed_files.levels(crosswalk), output_dir, schemas.LEVELS_FACT_NAME
            ),
            lambda: report_issues(
                parsed_files.issues(), output_dir, "level_file_issues"
            ),
        )
    return published_levels


def publish_rates_fact(
    files: DataFrame,
    crosswalk: DataFrame,
    states: DataFrame,
    output_dir: str,
    window: MonthRange = ANALYSIS_WINDOW,
) -> DataFrame:
    """Publish the rates fact and report markets with invalid files in ``rate_file_issues``."""
    with staging(files.sparkSession) as stage:
        layouts = stage(infer_market_layouts(files))
        series, _ = run_concurrently(
            files.sparkSession,
            lambda: stage(load_rate_series(files, layouts, crosswalk, states, window)),
            lambda: report_issues(
                find_invalid_markets(layouts), output_dir, "rate_file_issues"
            ),
        )
        return _publish_series(series, output_dir, window)


def load_facts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    window: MonthRange = ANALYSIS_WINDOW,
    reconcile: bool = True,
) -> LoadedFacts:
    """Load and publish both facts, all or nothing per market.

    A market with an invalid or missing feed is excluded from both facts and listed in
    ``failed_markets``. Nothing is written to ``output_dir`` until both facts are fully computed, so a
    read failure leaves the previous facts in place. If ``reconcile`` is set, an additional pass over
    the files accounts for every value excluded from the facts.
    """
    landing = read_landing(spark, input_dir)
    with staging(spark) as stage:
        (all_levels, issues, workbook_cells), (all_series, layouts) = run_concurrently(
            spark,
            lambda: _stage_levels(landing, window, stage),
            lambda: _stage_rates(landing, window, stage),
        )
        markets = stage(_find_market_errors(landing, issues, layouts))
        failed_markets = markets.filter(F.col("error").isNotNull())
        failed_market_ids = broadcast_if_small(
            failed_markets.select("market_id"), stage
        )
        levels, series = (
            skew_join(df, failed_market_ids, ["market_id"], "left_anti")
            for df in (all_levels, all_series)
        )
        published_levels, published_rates, *_ = run_concurrently(
            spark,
            lambda: _publish_fact(levels, output_dir, schemas.LEVELS_FACT_NAME),
            lambda: _publish_series(series, output_dir, window),
            lambda: report_issues(failed_markets, output_dir, "failed_markets"),
            lambda: report_issues(issues, output_dir, "level_file_issues"),
            lambda: (
                publish_reconciliation(
                    landing, workbook_cells, layouts, output_dir, window
                )
                if reconcile
                else None
            ),
        )
        report = write_csv(
            _build_load_report(markets, published_levels, published_rates),
            output_dir,
            "load_report",
        )
    return LoadedFacts(published_levels, published_rates, report)


def _stage_levels(
    landing: LandingInputs, window: MonthRange, stage: Transform
) -> list[DataFrame]:
    """Stage and return the level rows, file issues and workbook cells for all markets."""
    parsed_files = OpenedLevelFiles.of(landing.level_files, window, stage)
    levels, issues = run_concurrently(
        parsed_files.files.sparkSession,
        lambda: stage(parsed_files.levels(landing.crosswalk)),
        lambda: stage(parsed_files.issues()),
    )
    return [levels, issues, parsed_files.cells]


def _stage_rates(
    landing: LandingInputs, window: MonthRange, stage: Transform
) -> list[DataFrame]:
    """Stage and return the rate series and layouts for all markets."""
    layouts = stage(infer_market_layouts(landing.rate_files))
    series = load_rate_series(
        landing.rate_files, layouts, landing.crosswalk, landing.states, window
    )
    return [stage(series), layouts]


def _find_market_errors(
    landing: LandingInputs, issues: DataFrame, layouts: DataFrame
) -> DataFrame:
    """Return one row per market found in either feed, with its highest-priority ``error`` or null."""
    level_markets = landing.level_files.select(
        "market_id", F.lit(True).alias("has_levels")
    )
    rate_markets = layouts.select(
        "market_id", F.lit(True).alias("has_rates"), F.col("error").alias("issue")
    )
    feed_statuses = level_markets.unionByName(
        rate_markets, allowMissingColumns=True
    ).unionByName(issues.select("market_id", "issue"), allowMissingColumns=True)
    error_conditions = {
        error: F.bool_or(F.col("issue") == error) for error in MARKET_ERRORS
    } | {
        "no_level_files": F.count("has_levels") == 0,
        "no_rate_files": F.count("has_rates") == 0,
    }
    first_error = F.coalesce(
        *[F.when(error_conditions[error], error) for error in MARKET_ERRORS]
    )
    return feed_statuses.groupBy("market_id").agg(first_error.alias("error"))


def _build_load_report(
    markets: DataFrame, levels: DataFrame, rates: DataFrame
) -> DataFrame:
    level_stats = levels.groupBy("market_id").agg(
        F.count("*").alias("level_rows"), F.sum("sales_amount").alias("level_total")
    )
    rate_stats = rates.groupBy("market_id").agg(
        F.count("*").alias("rate_rows"), F.avg("yoy_pct").alias("mean_rate")
    )
    return (
        markets.join(level_stats, "market_id", "left")
        .join(rate_stats, "market_id", "left")
        .fillna(0, ["level_rows", "rate_rows"])
        .select(
            "market_id", "error", "level_rows", "rate_rows", "level_total", "mean_rate"
        )
    )


def _publish_series(
    series: DataFrame, output_dir: str, window: MonthRange
) -> DataFrame:
    """Publish the rates fact clustered by month and market to enable data skipping on either column."""
    # Shuffling is cheaper while each row still packs 12 months. Size partitions for the sort after the explode.
    partitions = get_repartition_args(
        series.sparkSession, series.count() * MONTHS_PER_ROW
    )
    partitioned = series.repartitionByRange(
        *partitions, "start", *schemas.MARKET_STATE_KEY
    )
    # A consistent sort order within each month improves compression of the files and of downstream shuffles.
    rates = explode_monthly_rates(partitioned, window).sortWithinPartitions(
        *schemas.MARKET_MONTH_KEY, "industry", "region", "state"
    )
    return _publish_fact(rates, output_dir, schemas.RATES_FACT_NAME)


def _publish_fact(df: DataFrame, output_dir: str, table_name: str) -> DataFrame:
    """Conform a fact table to its declared schema and publish it."""
    return publish_table(
        df.to(StructType.fromDDL(schemas.TABLE_SCHEMAS[table_name])),
        output_dir,
        table_name,
    )
