"""Build, check and refresh the retail facts, marts and reports."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import SparkSession

from tillscope import schemas
from tillscope.operators.revisions import get_rates_as_of_release
from tillscope.plans import (
    build,
    dashboards,
    facts,
    marts,
    refresh,
    repairs,
    reports,
    scans,
    sql_marts,
)
from tillscope.queries.catalog import discover_queries
from tillscope.session import build_session
from tillscope.settings import ANALYSIS_WINDOW, VALID_RATE_RANGE, MonthRange, RateRange
from tillscope.sinks.publish import publish_table
from tillscope.sinks.revisable_table import RevisableTable
from tillscope.sources.landing import (
    read_crosswalk,
    read_feed,
    read_landing,
    read_states,
)
from tillscope.sources.tables import (
    read_facts,
    read_levels,
    read_rates,
    read_table,
    stream_table,
)
from tillscope.streaming import facts as fact_streams
from tillscope.streaming import monitors

log = logging.getLogger(__name__)

EXIT_MISSING_INPUT = 1
EXIT_GATE_FAILED = 3

Options = argparse.Namespace

# Each table that revisions can be applied to: the job, the fact that it starts from, and the feed.
_REFRESHES = {
    "rates": (refresh.merge_rate_revisions, read_rates, "rate_revisions"),
    "trends": (refresh.refresh_trends_mart, read_levels, "level_revisions"),
    "contribution": (refresh.refresh_contribution_mart, read_rates, "rate_revisions"),
}

# Each stream with the table that feeds it.
_STREAM_FEEDS = {
    "level-files": "level_files",
    "rate-lines": "wide_rates",
    "level-revisions": "level_revisions",
    "top5-share": "rate_revisions",
    "quality": "rate_revisions",
    "bursts": "rate_revisions",
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _parse_args(arguments)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:30} {query.__doc__}")
        return 0
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        options.run(build_session(options.master), options)
    except (FileNotFoundError, sql_marts.MissingSqlError) as error:
        log.error("%s", error)
        return EXIT_MISSING_INPUT
    except reports.QualityGateError as error:
        log.error("%s; all verdicts are in %s", error, options.output)
        return EXIT_GATE_FAILED
    return 0


def _build(spark: SparkSession, options: Options) -> None:
    """Publish facts, marts and reports from landed files."""
    build.build_all(
        spark, options.input, options.output, options.window, options.plausible
    )


def _manifest(spark: SparkSession, options: Options) -> None:
    """Publish the size and checksum of every landed file."""
    feeds = [
        read_feed(spark, options.input, name) for name in ("level_files", "rate_files")
    ]
    scans.publish_manifest(*feeds, options.output)


def _facts(spark: SparkSession, options: Options) -> None:
    """Publish the two facts from landed files."""
    facts.load_facts(spark, options.input, options.output, options.window)


def _marts(spark: SparkSession, options: Options) -> None:
    """Publish the two standard marts from stored facts, or the marts of a folder of SQL files."""
    if options.sql:
        sql_marts.publish_sql_marts(
            spark, sql_marts.read_registry(options.sql), options.input, options.output
        )
    else:
        marts.publish_marts(*read_facts(spark, options.input), options.output)


def _reports(spark: SparkSession, options: Options) -> None:
    """Publish the validation report, the KPI snapshot and the chart data from stored facts."""
    inputs = (
        *read_facts(spark, options.input),
        read_crosswalk(spark, options.lookups or options.input),
    )
    reports.publish_reports(*inputs, options.output, options.window, options.plausible)


def _gate(spark: SparkSession, options: Options) -> None:
    """Publish the quality verdicts on stored facts, and exit with status 3 if any check fails."""
    inputs = (
        *read_facts(spark, options.input),
        read_crosswalk(spark, options.lookups or options.input),
    )
    reports.enforce_quality_gate(
        *inputs, options.output, options.window, options.plausible
    )


def _reconcile(spark: SparkSession, options: Options) -> None:
    """Publish what a load makes of every value in the landed files, without loading."""
    scans.reconcile_load(
        read_landing(spark, options.input), options.output, options.window
    )


def _dashboards(spark: SparkSession, options: Options) -> None:
    """Publish the data behind every sheet of every saved dashboard view."""
    views = read_table(spark, options.lookups or options.input, "dashboard_views")
    dashboards.publish_dashboards(
        *read_facts(spark, options.input), views, options.output
    )


def _repair(spark: SparkSession, options: Options) -> None:
    """Publish a fact with one row per key: the levels from landed files, or the stored rates."""
    lookups = options.lookups or options.input
    crosswalk = read_crosswalk(spark, lookups)
    if options.fact == "levels":
        files = read_feed(spark, options.input, "level_files")
        repairs.publish_deduplicated_levels(
            files, crosswalk, options.output, options.window
        )
    else:
        inputs = (
            read_rates(spark, options.input),
            read_states(spark, lookups),
            crosswalk,
        )
        repairs.publish_repaired_rates(
            *inputs, options.output, options.window, options.plausible
        )


def _rewind(spark: SparkSession, options: Options) -> None:
    """Publish the rates fact as it stood at the end of a month, as input for a past report."""
    revisions = read_table(spark, options.input, "rate_revisions")
    rates = get_rates_as_of_release(
        read_rates(spark, options.input), revisions, options.release
    )
    publish_table(rates, options.output, schemas.RATES_FACT_NAME)


def _export(spark: SparkSession, options: Options) -> None:
    """Publish the table that a refresh or a stream keeps as plain Parquet and CSV."""
    publish_table(
        RevisableTable.open(spark, options.input).read(), options.output, options.target
    )


def _refresh(spark: SparkSession, options: Options) -> None:
    """Apply revisions to a stored fact or mart, which is made on first use."""
    job, read_fact, feed = _REFRESHES[options.table]
    job(
        read_fact(spark, options.input),
        read_table(spark, options.input, feed),
        options.output,
        options.since,
    )


def _stream(spark: SparkSession, options: Options) -> None:
    """Keep a table current from a feed, resuming where the last run ended."""
    source = options.input
    shared = {"folder": options.output, "interval": options.interval}
    feed = stream_table(spark, source, _STREAM_FEEDS[options.job])
    match options.job:
        case "level-files":
            crosswalk = read_crosswalk(spark, source)
            job = fact_streams.load_level_files(
                feed, crosswalk, window=options.window, **shared
            )
        case "rate-lines":
            lookups = read_crosswalk(spark, source), read_states(spark, source)
            job = fact_streams.maintain_rates_fact(
                feed, *lookups, window=options.window, **shared
            )
        case "level-revisions":
            job = fact_streams.apply_level_revisions(
                read_levels(spark, source), feed, **shared
            )
        case "top5-share":
            job = monitors.track_top5_share(read_rates(spark, source), feed, **shared)
        case "quality":
            job = monitors.monitor_quality(feed, plausible=options.plausible, **shared)
        case _:
            job = monitors.track_delivery_bursts(feed, **shared)
    job.query.awaitTermination()


def _query(spark: SparkSession, options: Options) -> None:
    """Run a named query and publish its result."""
    publish_table(
        discover_queries()[options.name](spark, options.input),
        options.output,
        options.name,
    )


def _month(text: str) -> str:
    return MonthRange(text, text).first


def _parse_args(arguments: Sequence[str] | None) -> Options:
    parser = argparse.ArgumentParser(prog="tillscope", description=__doc__)
    parser.set_defaults(
        months=(ANALYSIS_WINDOW.first, ANALYSIS_WINDOW.last),
        rates=(VALID_RATE_RANGE.low, VALID_RATE_RANGE.high),
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the named queries.")
    extras = {
        "table": {"choices": _REFRESHES},
        "job": {"choices": _STREAM_FEEDS},
        "name": {"choices": discover_queries(), "metavar": "NAME"},
        "fact": {"choices": ["levels", "rates"]},
        "release": {"type": _month, "help": "month of the release, as YYYY-MM"},
        "target": {"help": "name of the published table"},
        "--months": {
            "nargs": 2,
            "metavar": ("FIRST", "LAST"),
            "help": "analysis window, as YYYY-MM",
        },
        "--rates": {
            "nargs": 2,
            "type": float,
            "metavar": ("LOW", "HIGH"),
            "help": "plausible rates",
        },
        "--lookups": {
            "help": "folder with the lookups and saved views, if it is not the input folder"
        },
        "--sql": {"type": Path, "help": "local folder with one NAME.sql per mart"},
        "--since": {
            "type": datetime.fromisoformat,
            "help": "only what was received from this UTC time on",
        },
        "--interval": {
            "help": "keep running and look for input this often, such as '1 minute'"
        },
    }

    def add(run: Callable[[SparkSession, Options], None], *names: str) -> None:
        command = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        command.add_argument("--input", required=True, help="folder to read from")
        command.add_argument("--output", required=True, help="folder to write to")
        command.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        for name in names:
            command.add_argument(
                name, default=parser.get_default(name.lstrip("-")), **extras[name]
            )
        command.set_defaults(run=run)

    add(_build, "--months", "--rates")
    add(_manifest)
    add(_facts, "--months")
    add(_marts, "--sql")
    add(_reports, "--months", "--rates", "--lookups")
    add(_gate, "--months", "--rates", "--lookups")
    add(_reconcile, "--months")
    add(_dashboards, "--lookups")
    add(_repair, "fact", "--months", "--rates", "--lookups")
    add(_rewind, "release")
    add(_export, "target")
    add(_refresh, "table", "--since")
    add(_stream, "job", "--months", "--rates", "--interval")
    add(_query, "name")

    options = parser.parse_args(arguments)
    if options.command == "rewind" and options.input.rstrip(
        "/"
    ) == options.output.rstrip("/"):
        parser.error(
            "rewind needs an output folder of its own, or it would replace the fact that it reads"
        )
    try:
        options.window, options.plausible = MonthRange(*options.months), RateRange(
            *options.rates
        )
    except ValueError as error:
        parser.error(str(error))
    return options
