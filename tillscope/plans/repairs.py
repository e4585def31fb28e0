"""Jobs that publish the deduplicated fact tables, with one row per key."""

from pyspark.sql import DataFrame

from tillscope.operators.repairs import (
    annotate_rate_repairs,
    deduplicate_levels_by_latest_file,
    quarantined_rates,
    aggregate_repaired_rates,
)
from tillscope.session import run_concurrently
from tillscope.settings import ANALYSIS_WINDOW, VALID_RATE_RANGE, MonthRange, RateRange
from tillscope.sinks.publish import publish_table, write_parquet
from tillscope.sources.long_csv import read_long_lines
from tillscope.sources.workbooks import parse_workbooks
from tillscope.storage import staging


def publish_deduplicated_levels(
    files: DataFrame,
    crosswalk: DataFrame,
    output_dir: str,
    window: MonthRange = ANALYSIS_WINDOW,
) -> DataFrame:
    """Publish ``deduplicated_levels``, using the most recently landed file wherever files overlap."""
    with staging(files.sparkSession) as stage:
        cells = stage(parse_workbooks(files, window))
        levels = deduplicate_levels_by_latest_file(
            files, cells, read_long_lines(files), crosswalk, window
        )
        return publish_table(levels, output_dir, "deduplicated_levels")


def publish_repaired_rates(
    rates: DataFrame,
    states: DataFrame,
    crosswalk: DataFrame,
    output_dir: str,
    window: MonthRange = ANALYSIS_WINDOW,
    valid_range: RateRange = VALID_RATE_RANGE,
) -> DataFrame:
    """Publish ``repaired_rates`` and write all excluded rows to ``quarantined_rates``."""
    with staging(rates.sparkSession) as stage:
        annotated_rates = stage(
            annotate_rate_repairs(rates, states, crosswalk, window, valid_range)
        )
        repaired_rates, _ = run_concurrently(
            rates.sparkSession,
            lambda: publish_table(
                aggregate_repaired_rates(annotated_rates), output_dir, "repaired_rates"
            ),
            lambda: write_parquet(
                quarantined_rates(annotated_rates), output_dir, "quarantined_rates"
            ),
        )
    return repaired_rates
