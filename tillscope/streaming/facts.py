"""Streaming jobs that update the fact tables from incoming files, raw lines and revisions.

Late data is always accepted, so no watermark is set and the state holds one entry per key.
"""

from pyspark.sql import DataFrame

from tillscope import schemas
from tillscope.operators.revisions import get_latest_revisions
from tillscope.operators.wide_rates import (
    explode_monthly_rates,
    compute_series_means,
    prepare_wide_lines,
    with_regions,
)
from tillscope.plans.facts import OpenedLevelFiles
from tillscope.plans.refresh import (
    get_or_create_revisable_table,
    merge_latest_revisions,
)
from tillscope.session import run_concurrently
from tillscope.settings import ANALYSIS_WINDOW, MonthRange
from tillscope.sinks.publish import report_issues
from tillscope.sinks.revisable_table import RevisableTable
from tillscope.storage import join_path, make_folder, staging
from tillscope.streaming.job import StreamJob, start_stream, start_upserts


def load_level_files(
    files: DataFrame,
    crosswalk: DataFrame,
    folder: str,
    window: MonthRange = ANALYSIS_WINDOW,
    interval: str | None = None,
) -> StreamJob:
    """Append the rows of each new level file to the fact table in ``folder``, exactly once.

    Each micro-batch writes its own partition and its own report in ``issues``; a replay overwrites both.
    """
    spark = files.sparkSession
    fact_path = join_path(folder, "data")
    make_folder(spark, fact_path)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staging(spark) as stage:
            level_files = OpenedLevelFiles.of(batch_df, window, stage)
            levels = level_files.levels(crosswalk)
            issues = level_files.issues()
            run_concurrently(
                spark,
                lambda: levels.write.mode("overwrite").parquet(
                    join_path(fact_path, f"batch={batch_id}")
                ),
                lambda: report_issues(
                    issues, join_path(folder, "issues"), f"batch-{batch_id}"
                ),
            )

    def read_fact_table() -> DataFrame:
        return (
            spark.read.schema(f"file_id BIGINT, {schemas.LEVELS_SCHEMA}")
            .parquet(fact_path)
            .drop("batch")
        )

    return StreamJob(
        start_stream(files, folder, write_batch, interval), read_fact_table
    )


def maintain_rates_fact(
    wide_lines: DataFrame,
    crosswalk: DataFrame,
    states: DataFrame,
    folder: str,
    window: MonthRange = ANALYSIS_WINDOW,
    interval: str | None = None,
) -> StreamJob:
    """Maintain the rates fact table in ``folder``, updating each series' means as new lines arrive.

    A line covers all months of its series, so a micro-batch replaces only the series it contains.
    """
    fact_table = RevisableTable(
        wide_lines.sparkSession, folder, schemas.RATES_SCHEMA, schemas.RATE_SERIES_KEY
    )

    def upsert(updated_series: DataFrame) -> None:
        fact_table.replace(
            updated_series,
            explode_monthly_rates(with_regions(updated_series, states), window),
        )

    # Repartition to parallelize parsing: a micro-batch is often one file, which would run as a single task.
    repartitioned = wide_lines.repartition(
        wide_lines.sparkSession.sparkContext.defaultParallelism, "line_id"
    )
    series_means = compute_series_means(
        prepare_wide_lines(repartitioned, window), crosswalk, window
    )
    return StreamJob(
        start_upserts(series_means, folder, upsert, interval), fact_table.read
    )


def apply_level_revisions(
    levels: DataFrame, revisions: DataFrame, folder: str, interval: str | None = None
) -> StreamJob:
    """Apply level revisions to a copy of the fact table in ``folder``.

    The state holds the latest revision per key, including withdrawals, so an older revision that arrives
    late can neither overwrite a newer one nor reinsert a withdrawn key.
    """
    fact_table = get_or_create_revisable_table(
        levels, schemas.LEVELS_SCHEMA, schemas.LEVEL_KEY, folder
    )

    def upsert(batch_df: DataFrame) -> None:
        merge_latest_revisions(fact_table, batch_df)

    latest_revisions = get_latest_revisions(revisions, schemas.LEVEL_KEY)
    return StreamJob(
        start_upserts(latest_revisions, folder, upsert, interval), fact_table.read
    )
