"""Test load reconciliation, quarantining and fact deduplication against hand-computed results."""

from datetime import timedelta

from tests import builders
from tests.builders import BASE_TIMESTAMP, table
from tests.support import assert_rows
from tillscope.plans import repairs, scans
from tillscope.queries import steps
from tillscope.sources.landing import LandingInputs
from tillscope.sources.tables import read_table


def read_published_csv(spark, output_dir, name):
    return spark.read.csv(str(output_dir / f"{name}.csv"), header=True)


def test_reconciliation_assigns_one_outcome_per_value(spark, tmp_path):
    long_csv = "date,naics,sales\nsoon,445,1\n2021-12, 722,1\n2022-01,722 ,1\n2022-01,,1\n2022-01,445,S\n2022-01,445,1"
    wide_csv = "state,naics,202112,202201,202213\nCA,445,1,2,3\n zz ,445,1,2,3\nZZ,999,1,2,3\ntexas,445,1,S,3"
    landing = LandingInputs(
        builders.make_level_files_df(
            spark,
            (1, "long.csv", long_csv),
            (1, "notes.txt", "About"),
            (2, "book.xlsx", builders.make_workbook({"2022": builders.REPORT_SHEET})),
        ),
        builders.make_level_files_df(
            spark,
            (1, "wide.csv", wide_csv),
            (2, "uncoded.csv", "state,202201\nCA,1"),
            (3, "empty.csv", ""),
        ),
        builders.crosswalk(spark),
        builders.states(spark, (1, 2)),
    )
    assert_rows(
        scans.reconcile_load(landing, str(tmp_path)),
        [
            ("levels", 1, 2, 1, 6, 1, 1, 2, 0, 1, 1, 1, 0),
            ("levels", 2, 1, 0, 12, 4, 0, 2, 0, 2, 4, 1, 0),
            ("rates", 1, 1, 0, 12, 4, 4, 1, 1, 1, 1, 1, 2),
            ("rates", 2, 1, 0, 1, 0, 0, 0, 0, 0, 1, 0, 0),
            ("rates", 3, 1, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0),
        ],
    )
    unmapped_df = (
        read_published_csv(spark, tmp_path, "lost_labels")
        .filter("market_id = '1'")
        .select("kind", "label", "values")
    )
    assert_rows(
        unmapped_df,
        [
            ("code", "722", "2"),
            ("code", "999", "3"),
            ("state", "zz", "3"),
            ("state", "ZZ", "3"),
        ],
    )


def test_deduplication_keeps_latest_file_per_key(spark, tmp_path):
    files = [
        (9, 0, "2022-01,445,1\n2022-02,445,2\n2022-03,445,3"),
        (
            2,
            1,
            "2022-01,445,10\nJan 2022, 445,10.0\n2022-01,4451,10\n2022-02,445,S\n2022-03,445,30",
        ),
        (3, 1, "2022-03,445,300"),
    ]
    rows = [
        (
            file_id,
            1,
            f"{file_id}.csv",
            BASE_TIMESTAMP + timedelta(days=day),
            f"date,naics,sales\n{lines}".encode(),
        )
        for file_id, day, lines in files
    ]
    result = repairs.publish_deduplicated_levels(
        table(spark, "level_files", rows), builders.crosswalk(spark), str(tmp_path)
    )
    assert_rows(
        result.drop("market_id", "industry"),
        [("2022-01", 20, 2, 2), ("2022-02", 2, 9, 1), ("2022-03", 300, 3, 3)],
    )


def test_rates_are_repaired_or_quarantined_unchanged(spark, tmp_path):
    lookup = [
        (1, " ca", "California", None),
        (1, "CA", None, "West"),
        (1, "XX", "CA", "East"),
        (1, "NR", None, None),
    ]
    valid = [
        ("2022-01", "california", None, "FOOD ", 1.0),
        ("2022-01", "Ca", "East", "Food", 300.0),
    ]
    valid += [("2022-01", "CA", "West", "Food", None)]
    invalid = {
        "outside_window": ("2021-12", "ZZ", None, "Toys", 999.0),
        "unknown_industry": ("2022-01", "ZZ", None, "Toys", 999.0),
        "unmapped_state": ("2022-01", " nr", "West", "food", 999.0),
        "out_of_range": ("2022-01", "ca", None, "food", -100.5),
    }
    repaired_df = repairs.publish_repaired_rates(
        table(spark, "state_rates", [(1, *row) for row in (*valid, *invalid.values())]),
        table(spark, "state_region_map", [(*row, None, None) for row in lookup]),
        builders.crosswalk(spark),
        str(tmp_path),
    )
    assert_rows(repaired_df, [(1, "2022-01", "CA", "West", "Food", 150.5, 3)])
    assert_rows(
        read_table(spark, tmp_path, "quarantined_rates"),
        [(1, *row, reason) for reason, row in invalid.items()],
    )


def test_unmapped_rows_are_quarantined_with_reason(spark, tmp_path):
    rows = [
        (1, 1, "CA", "445", "1"),
        (2, 1, "ZZ", "722", "2"),
        (3, 1, " zz", "445", "S"),
    ]
    wide_df = spark.createDataFrame(
        rows, ["line_id", "market_id", "stateabbr", "naics", "yy202201"]
    )
    scans.audit_dropped_cells(
        wide_df, builders.crosswalk(spark), builders.states(spark), str(tmp_path)
    )
    expected = [(*rows[1], "unmapped_code"), (*rows[2], "unmapped_state")]
    assert_rows(read_table(spark, tmp_path, "quarantined_lines"), expected)


def test_invalid_sheets_are_reported(spark, tmp_path):
    grids = {
        "2022": builders.REPORT_SHEET,
        "2023": [["no header"]],
        "2024": [["Since January"]],
        "Notes": [["x"]],
    }
    cells = table(
        spark,
        "sheet_cells",
        [
            cell
            for name, grid in grids.items()
            for cell in builders.make_cell_rows(grid, sheet=name)
        ],
    )
    scans.scan_sheets(cells, builders.crosswalk(spark), str(tmp_path))
    invalid_sheets_df = read_published_csv(spark, tmp_path, "faulty_sheets").select(
        "sheet", "status"
    )
    assert_rows(
        invalid_sheets_df, [("2023", "no_header"), ("2024", "no_month_columns")]
    )


def test_default_industry_excludes_rows_explicitly_mapped_to_total_retail(
    spark, tmp_path
):
    files = builders.make_level_files_df(
        spark,
        (1, "coded.csv", "date,naics,sales\n2022-01,445,1"),
        (1, "plain.csv", "date,sales\n2022-01,2"),
    )
    files.write.parquet(str(tmp_path / "level_files.parquet"))
    crosswalk = table(spark, "industry_crosswalk", [(1, "44", "Total Retail", None)])
    crosswalk.write.parquet(str(tmp_path / "industry_crosswalk.parquet"))
    assert_rows(
        steps.default_industry(spark, str(tmp_path)),
        [(2, 1, 1, "2022-01", "Total Retail", 2)],
    )
