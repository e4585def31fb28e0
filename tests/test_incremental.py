"""Test that incremental loads match a full rebuild across batches, out-of-order data, duplicates and restarts."""

import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import builders
from tests.builders import make_revision, table
from tests.support import assert_matches_sql, assert_rows, collect_rows
from tillscope.plans import refresh
from tillscope.queries import revisions_sql, streams_sql
from tillscope.queries.common_sql import contribution_mart_sql
from tillscope.settings import MonthRange
from tillscope.sinks.revisable_table import RevisableTable
from tillscope.sources.landing import read_crosswalk, read_states
from tillscope.sources.tables import (
    read_levels,
    read_rates,
    read_table,
    stream_table,
    table_path,
)
from tillscope.streaming import facts, monitors
from tillscope.streaming.job import STATE_STORE_DEFAULTS

# Stream name -> (source feed, function that starts the job from the static tables, SQL for the expected result).
STREAMS = {
    "rates fact": (
        "wide_rates",
        lambda spark, data_dir, feed, job_dir: facts.maintain_rates_fact(
            feed, read_crosswalk(spark, data_dir), read_states(spark, data_dir), job_dir
        ),
        streams_sql.RATES_FROM_LINES,
    ),
    "level upsert": (
        "level_revisions",
        lambda spark, data_dir, feed, job_dir: facts.apply_level_revisions(
            read_levels(spark, data_dir), feed, job_dir
        ),
        revisions_sql.REVISED_LEVELS,
    ),
    "leaders share": (
        "rate_revisions",
        lambda spark, data_dir, feed, job_dir: monitors.track_top5_share(
            read_rates(spark, data_dir), feed, job_dir
        ),
        streams_sql.REVISED_TOP5_SHARE,
    ),
    "quality": (
        "rate_revisions",
        lambda spark, data_dir, feed, job_dir: monitors.monitor_quality(feed, job_dir),
        streams_sql.REVISION_QUALITY,
    ),
    "bursts": (
        "rate_revisions",
        lambda spark, data_dir, feed, job_dir: monitors.track_delivery_bursts(
            feed, job_dir
        ),
        streams_sql.DELIVERY_SESSIONS,
    ),
}


def append_to_feed(df, data_dir, feed_name):
    df.coalesce(1).write.mode("append").parquet(table_path(data_dir, feed_name))


def fail_after_write(write_func):
    """Wrap a write function to raise after it succeeds, forcing Spark to replay the micro-batch."""

    def write_then_raise(*args):
        write_func(*args)
        raise InterruptedError

    return write_then_raise


@pytest.mark.parametrize("name", STREAMS)
def test_stream_results_are_independent_of_order_and_restarts(
    spark, odd_folder, tmp_path, monkeypatch, configure, name
):
    configure("spark.sql.shuffle.partitions", 2)
    feed_name, start_job, sql = STREAMS[name]
    feed = read_table(spark, odd_folder, feed_name)
    rows = collect_rows(feed)
    random.Random(3).shuffle(rows)

    def run_stream():
        return start_job(
            spark,
            odd_folder,
            stream_table(spark, tmp_path, feed_name),
            str(tmp_path / "job"),
        ).result()

    append_to_feed(spark.createDataFrame(rows[::2], feed.schema), tmp_path, feed_name)
    run_stream()
    append_to_feed(spark.createDataFrame(rows[1::2], feed.schema), tmp_path, feed_name)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            RevisableTable, "replace", fail_after_write(RevisableTable.replace)
        )
        run_stream()
    assert_matches_sql(run_stream(), sql, odd_folder)


def test_each_landed_file_is_loaded_exactly_once(spark, tmp_path, monkeypatch):
    first_batch = [
        (
            1,
            "a.xlsx",
            builders.make_workbook(
                {"2022": builders.REPORT_SHEET, "2023": [["no header"]]}
            ),
        )
    ]
    next_batch = [
        (1, "b.csv", "date,sales\n2022-01,5\n2022-01,5\n2021-12,5"),
        (1, "c.xlsx", ""),
    ]

    def run_stream():
        files = stream_table(spark, tmp_path, "level_files")
        return facts.load_level_files(
            files, builders.crosswalk(spark), str(tmp_path / "job")
        ).result()

    append_to_feed(
        table(spark, "level_files", builders.make_file_rows(first_batch)),
        tmp_path,
        "level_files",
    )
    run_stream()
    append_to_feed(
        table(spark, "level_files", builders.make_file_rows(next_batch, first_id=2)),
        tmp_path,
        "level_files",
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(facts, "report_issues", fail_after_write(facts.report_issues))
        run_stream()
    assert_rows(
        run_stream().groupBy("file_id").sum("sales_amount"), [(1, 320), (2, 10)]
    )
    issues = spark.read.csv(
        str(tmp_path / "job" / "issues"), header=True, recursiveFileLookup=True
    )
    assert_rows(
        issues.select("file_name", "issue"),
        [("a.xlsx", "bad_sheet"), ("c.xlsx", "bad_workbook")],
    )


def test_rates_stream_handles_large_crosswalk_and_short_window(spark, tmp_path):
    rules = [(code, str(code), f"Trade {code}", None) for code in range(100, 3_100)]
    columns = [
        "line_id",
        "market_id",
        "stateabbr",
        "naics",
        "202201",
        "202302",
        "202303",
    ]
    append_to_feed(
        spark.createDataFrame([(1, 1, "ca", "2991, 300", "1.5", "S", "9")], columns),
        tmp_path,
        "wide_rates",
    )
    job = facts.maintain_rates_fact(
        stream_table(spark, tmp_path, "wide_rates"),
        table(spark, "industry_crosswalk", rules),
        builders.states(spark),
        str(tmp_path / "job"),
        MonthRange("2021-12", "2023-02"),
    )
    rates = job.result().select("date", "industry", "yoy_pct")
    assert_rows(rates, [("2022-01", "Trade 299", 1.5), ("2023-02", "Trade 299", None)])


def test_late_record_after_backfill_writes_only_affected_series(spark, tmp_path):
    def ingest_and_list_files(*rows):
        columns = ["line_id", "market_id", "stateabbr", "naics", "202201"]
        append_to_feed(
            spark.createDataFrame(list(rows), columns), tmp_path, "wide_rates"
        )
        feed = stream_table(spark, tmp_path, "wide_rates")
        job_dir = str(tmp_path / "job")
        facts.maintain_rates_fact(
            feed, builders.crosswalk(spark), builders.states(spark, range(50)), job_dir
        ).result()
        return set((tmp_path / "job" / "data").rglob("part-*"))

    backfilled = ingest_and_list_files(
        *[(market, market, "CA", "445", "1") for market in range(50)]
    )
    updated = ingest_and_list_files((50, 1, "CA", "445", "2"))
    assert backfilled < updated
    assert {
        market
        for path in updated - backfilled
        for market in pq.read_table(path)["market_id"].to_pylist()
    } == {1}


def test_stream_uses_rocksdb_state_store_and_restores_session_config(
    spark, odd_folder, tmp_path
):
    job = monitors.monitor_quality(
        stream_table(spark, odd_folder, "rate_revisions"), str(tmp_path)
    )
    job.result()
    assert all(
        "rocksdbGetCount" in state["customMetrics"]
        for state in job.query.lastProgress["stateOperators"]
    )
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_DEFAULTS)


def test_late_revision_merges_two_delivery_sessions(spark, tmp_path):
    def ingest_and_get_session_sizes(*minutes):
        rows = [
            make_revision(
                minute, 1, "2024-05", "CA", "West", "Food", 1.0, released=minute
            )
            for minute in minutes
        ]
        append_to_feed(table(spark, "rate_revisions", rows), tmp_path, "rate_revisions")
        feed = stream_table(spark, tmp_path, "rate_revisions")
        return sorted(
            collect_rows(
                monitors.track_delivery_bursts(feed, str(tmp_path / "job")).result(),
                "revisions",
            )
        )

    assert ingest_and_get_session_sizes(5, 65, 96) == [(1,), (1,), (1,)]
    assert ingest_and_get_session_sizes(35, 5) == [(1,), (3,)]


@pytest.mark.parametrize(
    "job, fact_name, feed_name, sql",
    [
        (
            refresh.merge_rate_revisions,
            "state_rates",
            "rate_revisions",
            revisions_sql.REVISED_RATES,
        ),
        (
            refresh.refresh_trends_mart,
            "national_levels",
            "level_revisions",
            revisions_sql.REVISED_TRENDS,
        ),
        (
            refresh.refresh_contribution_mart,
            "state_rates",
            "rate_revisions",
            contribution_mart_sql(f"({revisions_sql.REVISED_RATES})"),
        ),
    ],
    ids=["rates", "trends", "contribution"],
)
def test_incremental_refresh_matches_full_rebuild(
    spark, odd_folder, tmp_path, job, fact_name, feed_name, sql
):
    fact = read_table(spark, odd_folder, fact_name)
    feed = read_table(spark, odd_folder, feed_name)
    cutoff = builders.BASE_TIMESTAMP + timedelta(hours=50)
    job(fact, feed.filter(f"received_at < '{cutoff}'"), str(tmp_path))
    job(fact, feed, str(tmp_path), since=cutoff - timedelta(hours=1))
    assert_matches_sql(
        RevisableTable.open(spark, str(tmp_path)).read(), sql, odd_folder
    )
