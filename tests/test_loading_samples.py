"""Test the file loaders on sample data against a file-by-file reference implementation in plain Python."""

from statistics import fmean

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.support import assert_matches_sql, assert_rows, collect_rows, run_sql
from tillscope import schemas
from tillscope.plans.build import build_all
from tillscope.queries import (
    loading,
    publishing_sql,
    quality_sql,
    repairs,
    steps,
    streams,
)
from tillscope.sources.tables import read_table


@pytest.fixture(scope="module")
def folder(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def expected(folder):
    return brute_force.ReferenceLoader(folder)


@pytest.fixture(scope="module")
def sound_facts(expected):
    """Return the expected level and rate rows for markets without load errors."""
    errors = expected.errors()
    levels = [row[1:] for row in expected.levels()]
    return [
        [row for row in fact if errors[row[0]] is None]
        for fact in (levels, expected.rates())
    ]


def test_column_roles(spark, folder, expected):
    assert_rows(loading.resolve_columns(spark, str(folder)), expected.column_roles())


def test_workbook_cells(spark, folder, expected):
    assert_rows(loading.scan_workbooks(spark, str(folder)), expected.cells())


def test_long_csv_rows(spark, folder, expected):
    rows = list(expected.long_lines())
    assert_rows(loading.scan_long_csv(spark, str(folder)), rows)
    csv_files = [
        file for file in expected.level_files if not brute_force.is_workbook(file)
    ]
    ids_without_code = {
        file["file_id"]
        for file in csv_files
        if not brute_force.infer_column_roles(brute_force.read_csv(file)[0]).code
    }
    assert_rows(
        steps.default_industry(spark, str(folder)),
        [row for row in rows if row[0] in ids_without_code],
    )


def test_date_parsing(spark, folder, expected):
    parsed_dates = collect_rows(steps.month_key(spark, str(folder)))
    assert sum(count for _, count, _ in parsed_dates) == len(
        list(expected.long_lines())
    )
    assert all(
        date == brute_force.parse_month(text, brute_force.CSV_DATE_FORMATS)
        for text, _, date in parsed_dates
    )


def test_wide_csv_cells(spark, folder, expected):
    cells = list(expected.wide_cells())
    assert_rows(loading.scan_wide_csv(spark, str(folder)), cells)
    labels = {(market, label, date) for _, market, _, label, _, _, date, _ in cells}
    assert labels <= set(collect_rows(steps.parse_period_label(spark, str(folder))))


def test_levels_fact(spark, folder, expected):
    assert_rows(
        loading.fact_national_retail_sales(spark, str(folder)),
        [row[1:] for row in expected.levels()],
    )


def test_streamed_levels_fact(spark, folder, expected):
    assert_rows(streams.stream_level_files(spark, str(folder)), expected.levels())


def test_rates_fact(spark, folder, expected):
    assert_rows(loading.fact_state_retail_growth(spark, str(folder)), expected.rates())


def test_deduplicated_levels(spark, folder, expected):
    assert_rows(
        repairs.deduplicated_levels(spark, str(folder)), expected.deduplicated_levels()
    )


def test_reconciliation(spark, folder, expected):
    assert_rows(
        loading.load_reconciliation(spark, str(folder)), expected.reconciliation()
    )


def test_load_report(spark, folder, expected, sound_facts):
    report = []
    for market, error in expected.errors().items():
        amounts, rates = (
            [row[-1] for row in fact if row[0] == market] for fact in sound_facts
        )
        non_null_rates = [rate for rate in rates if rate is not None]
        aggregates = sum(amounts) if amounts else None, (
            fmean(non_null_rates) if non_null_rates else None
        )
        report.append((market, error, len(amounts), len(rates), *aggregates))
    assert_rows(loading.transform_fact_tables(spark, str(folder)), report)


def test_full_build_layers_match_reference_sql(spark, folder, sound_facts, tmp_path):
    for name, rows in zip(("national_levels", "state_rates"), sound_facts):
        columns = [
            field.split()[0] for field in schemas.TABLE_SCHEMAS[name].split(", ")
        ]
        pq.write_table(
            pa.table(dict(zip(columns, zip(*rows)))), tmp_path / f"{name}.parquet"
        )
    pq.write_table(
        pq.read_table(folder / "industry_crosswalk.parquet"),
        tmp_path / "industry_crosswalk.parquet",
    )
    output = str(tmp_path / "output")

    summary = build_all(spark, str(folder), output)

    reference_sql = {
        schemas.TRENDS_MART_NAME: publishing_sql.TRENDS_MART,
        schemas.CONTRIBUTION_MART_NAME: publishing_sql.CONTRIBUTION_MART,
        "validation_report": quality_sql.VALIDATION_REPORT,
        "chart_data": publishing_sql.CHART_DATA,
    }
    for name, sql in reference_sql.items():
        assert_matches_sql(read_table(spark, output, name), sql, tmp_path)
    row_counts_sql = ", ".join(
        f"(SELECT count(*) FROM ({mart}) AS mart WHERE mart.market_id = kpi.market_id)"
        for mart in (publishing_sql.TRENDS_MART, publishing_sql.CONTRIBUTION_MART)
    )
    assert_rows(
        summary,
        run_sql(
            f"SELECT *, {row_counts_sql} FROM ({publishing_sql.KPI_SNAPSHOT}) AS kpi",
            tmp_path,
        )[1],
    )
