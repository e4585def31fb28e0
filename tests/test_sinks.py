"""Tests that publishing is lossless and that keyed table updates stay atomic when interrupted."""

import csv

import pyarrow.parquet as pq
import pytest

from tests.builders import table
from tests.support import assert_rows
from tillscope import schemas, storage
from tillscope.plans.marts import publish_marts
from tillscope.plans.sql_marts import publish_standard_marts
from tillscope.sinks import publish, revisable_table
from tillscope.sinks.revisable_table import RevisableTable
from tillscope.skew import MAX_TASK_ROWS_SETTING
from tillscope.sources.tables import read_facts


def test_edge_case_values_round_trip_through_parquet_and_csv(spark, tmp_path):
    texts = [
        " padded ",
        'a "quote", too',
        "back\\slash\\",
        "two\nlines",
        "old\r\nbreak",
        "#hash",
        "Ñ\u00a0",
        '"',
    ]
    numbers = [
        0.1 + 0.2,
        -1e-300,
        1.2345678912345678e17,
        None,
        1 / 3,
        5e-324,
        -7.0,
        0.0,
    ]
    rows = [
        (1, "2022-01", text, None, text, number) for text, number in zip(texts, numbers)
    ] * 2
    published_df = publish.publish_table(
        table(spark, "state_rates", rows), tmp_path, "rates"
    )
    assert_rows(published_df, rows, tolerance=0)
    assert_rows(
        publish.read_csv(spark, tmp_path, "rates", schemas.RATES_SCHEMA),
        rows,
        tolerance=0,
    )


def test_republishing_overwrites_existing_rows(spark, tmp_path):
    old_rows = [(1, "2022-01", "CA", "West", "Food", 1.0)] * 20
    new_rows = [(2, "2022-02", "", None, "Food", None)]
    publish.publish_table(table(spark, "state_rates", old_rows), tmp_path, "rates")
    assert_rows(
        publish.publish_table(table(spark, "state_rates", new_rows), tmp_path, "rates"),
        new_rows,
    )
    lines = {
        line
        for part in (tmp_path / "rates.csv").glob("*.csv")
        for line in part.read_text().splitlines()
    }
    assert lines == {
        "market_id,date,state,region,industry,yoy_pct",
        "2,2022-02,,,Food,",
    }


def test_summary_is_written_as_single_sorted_file(spark, tmp_path):
    publish.publish_summary(
        spark.range(3, 0, -1, numPartitions=3), tmp_path, "summary", ["id"]
    )
    assert [part.read_text() for part in (tmp_path / "summary.csv").glob("*.csv")] == [
        "id\n1\n2\n3\n"
    ]


@pytest.mark.parametrize("task_rows", [1_000_000, 100], ids=["ordinary", "mixed"])
@pytest.mark.parametrize("source", ["dataframes", "sql"])
def test_marts_are_published_in_order(
    spark, data_root, tmp_path, configure, source, task_rows
):
    configure(MAX_TASK_ROWS_SETTING, task_rows)
    if source == "sql":
        publish_standard_marts(spark, data_root / "sf0.001", tmp_path)
    else:
        publish_marts(*read_facts(spark, data_root / "sf0.001"), tmp_path)
    readers = {
        "parquet": lambda part: pq.read_table(part).to_pylist(),
        "csv": lambda part: csv.DictReader(
            part.read_text(encoding="utf-8").splitlines()
        ),
    }
    for mart in (schemas.TRENDS_MART_NAME, schemas.CONTRIBUTION_MART_NAME):
        for suffix, read in readers.items():
            rows = [
                row
                for part in sorted((tmp_path / f"{mart}.{suffix}").glob("part-*"))
                for row in read(part)
            ]
            keys = [
                (row["market_id"], row["date"], row["industry"], row.get("state", ""))
                for row in rows
            ]
            assert keys and sorted(keys, key=lambda key: key[0]) == sorted(keys)


STORED_ROWS = [
    (1, "2022-01", "Food", 1.0),
    (1, "2022-02", "Food", 2.0),
    (2, "2022-02", "Food", 3.0),
]


@pytest.fixture
def revisable(spark, tmp_path):
    target_table = RevisableTable(
        spark, str(tmp_path), schemas.LEVELS_SCHEMA, schemas.LEVEL_KEY
    )
    assert target_table.read().collect() == []
    target_table.seed(table(spark, "national_levels", STORED_ROWS))
    return target_table


def test_upsert_writes_only_affected_rows(spark, tmp_path, revisable):
    def get_file_mtimes():
        return {path: path.stat().st_mtime_ns for path in tmp_path.rglob("part-*")}

    changes = [(1, "2022-02", "Food", 9.0), (1, "2022-03", "Food", 4.0)]
    changes_df = table(spark, "national_levels", changes)
    for _ in range(2):
        old_mtimes = get_file_mtimes()
        revisable.replace(changes_df, changes_df)
        revisable.seed(changes_df)
        assert_rows(
            RevisableTable.open(spark, str(tmp_path)).read(),
            [STORED_ROWS[0], STORED_ROWS[2], *changes],
        )
        assert old_mtimes.items() <= get_file_mtimes().items()
        rows_and_tombstones = sum(
            pq.read_metadata(path).num_rows
            for path in get_file_mtimes().keys() - old_mtimes.keys()
        )
        assert rows_and_tombstones == 2 * len(changes)


def test_replace_can_delete_only_row_in_month(spark, revisable):
    deletes_df = table(spark, "national_levels", STORED_ROWS[:1])
    revisable.replace(deletes_df, deletes_df.limit(0))
    assert_rows(revisable.read(), STORED_ROWS[1:])


def test_reader_sees_previous_snapshot_after_interrupted_commit(
    spark, revisable, monkeypatch
):
    changes_df = table(spark, "national_levels", [(1, "2022-02", "Food", 9.0)])

    def interrupt_commit(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "write_note", interrupt_commit)
        revisable.replace(changes_df, changes_df)
    snapshot_df = revisable.read()
    revisable.replace(changes_df, changes_df)
    assert_rows(snapshot_df, STORED_ROWS)
    assert_rows(
        revisable.read(), [STORED_ROWS[0], (1, "2022-02", "Food", 9.0), STORED_ROWS[2]]
    )


@pytest.mark.parametrize("markets", [4, 20_000])
def test_compaction_preserves_deletes_and_skips_large_seed_segment(
    spark, tmp_path, monkeypatch, markets
):
    monkeypatch.setattr(revisable_table, "MAX_SEGMENTS", 3)
    target_table = RevisableTable(
        spark, str(tmp_path), "market_id BIGINT, amount BIGINT", ["market_id"]
    )
    target_table.seed(
        spark.range(markets, numPartitions=1).selectExpr(
            "id AS market_id", "id AS amount"
        )
    )
    seed_segment = target_table.segments()[0]
    expected = {market: market for market in range(markets)}
    for market, amount in [(0, None), (1, 7), (2, None), (1, 8), (2, 9)]:
        change_df = spark.range(market, market + 1).selectExpr(
            "id AS market_id", f"bigint({amount or 'NULL'}) AS amount"
        )
        target_table.replace(change_df, change_df.dropna())
        expected[market] = amount
    assert_rows(
        target_table.read(), [row for row in expected.items() if row[1] is not None]
    )
    assert len(target_table.segments()) <= 3
    assert (seed_segment in target_table.segments()) == (markets > 4)


def test_second_writer_cannot_overwrite_commit(spark, tmp_path):
    storage.write_note(spark, str(tmp_path / "1.json"), "first")
    with pytest.raises(FileExistsError):
        storage.write_note(spark, str(tmp_path / "1.json"), "second")
