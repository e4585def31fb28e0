"""Tests for the source readers, using small files with one edge case each. The corrupt files are synthetic."""

import pytest

from tests import builders
from tests.builders import make_level_files_df, make_workbook
from tests.support import assert_rows, collect_rows
from tillscope.operators.input_audits import column_roles
from tillscope.operators.long_levels import build_long_levels
from tillscope.plans import scans
from tillscope.plans.facts import publish_rates_fact
from tillscope.sinks.publish import csv_path
from tillscope.sources import lookups
from tillscope.sources.long_csv import read_long_lines


def read_report_rows(spark, output_dir, name, *columns):
    return collect_rows(
        spark.read.csv(csv_path(output_dir, name), header=True, escape='"'), *columns
    )


def test_parses_workbook_strings_cell_references_and_sheet_names(spark, tmp_path):
    shared_strings = "<si><r><t>Bold</t></r><r><t> &amp; plain </t></r><rPh><t>hint</t></rPh></si><si><t/></si>"
    rows_xml = (
        '<row r="3"><c r="A3" t="s"><v>0</v></c><c r="B3" t="s"><v>1</v></c><c r="C3"/><c r="AB3"><v>1</v></c>'
        '<c r="AB3"><f>1+1</f><v>2.50</v></c><c><v>7</v></c></row>'
        '<row><c t="inlineStr"><is><t>a_x000D_b_x005F_x0041_</t></is></c></row>'
    )
    content = make_workbook(
        {"Notes": [["skipped"]], "2021": [["skipped"]], "2023": rows_xml, "2024": ""},
        shared_strings,
    )
    cells_df = scans.extract_workbook_cells(
        make_level_files_df(spark, (1, "A.XLSX", content), (1, "b.csv", content)),
        tmp_path,
    )
    assert_rows(
        cells_df.drop("file_id", "market_id", "sheet"),
        [(2, 0, "Bold & plain "), (2, 27, "2.50"), (2, 28, "7"), (3, 0, "a\rb_x0041_")],
    )


def test_corrupt_workbooks_are_skipped_and_reported(spark, tmp_path):
    valid_workbook = make_workbook({"2022": [["kept"]]})
    corrupt_workbooks = {
        "empty.xlsx": b"",
        "page.xlsx": b"<html>Try again later</html>",
        "cut.xlsx": valid_workbook[:-40],
        "second_sheet.xlsx": make_workbook({"2022": [["lost"]], "2023": "<row>"}),
        "no_such_string.xlsx": make_workbook(
            {"2022": '<row><c t="s"><v>5</v></c></row>'}
        ),
        "far_row.xlsx": make_workbook(
            {"2022": '<row r="99999999999"><c><v>5</v></c></row>'}
        ),
    }
    files_df = make_level_files_df(
        spark,
        (1, "sound.xlsx", valid_workbook),
        *[(1, *file) for file in corrupt_workbooks.items()]
    )
    assert collect_rows(
        scans.extract_workbook_cells(files_df, tmp_path), "cell_text"
    ) == [("kept",)]
    assert_rows(
        read_report_rows(spark, tmp_path, "unreadable_workbooks", "file_name"),
        zip(corrupt_workbooks),
    )


def test_reads_long_format_files_with_different_headers(spark):
    files_df = make_level_files_df(
        spark,
        (
            1,
            "a.csv",
            '\ufeff"Sales, ""m""", Month ,NAICS\r\n5,4/30/2023,"441, 445"\r\n\r\n \r\n(S),soon\r\n,,',
        ),
        (1, "b.txt", "date,value,sales\n2023-04,1,2\n2023-04,1,2"),
        (1, "c.csv", "period,sales\n2023-04,9"),
        (1, "d.csv", ""),
    )
    assert_rows(
        build_long_levels(read_long_lines(files_df), builders.crosswalk(spark)).drop(
            "market_id"
        ),
        [
            (1, 1, "2023-04", "Food", 5.0),
            (1, 2, None, None, None),
            (1, 3, None, None, None),
            (2, 1, "2023-04", "Total Retail", 1.0),
            (2, 2, "2023-04", "Total Retail", 1.0),
        ],
    )


def test_wide_files_align_by_column_name_within_market(spark, tmp_path):
    files_df = make_level_files_df(
        spark,
        (1, "b.csv", "yy202213,State,yy202201\n1,TX,2"),
        (1, "a.csv", 'state,yy202201,naics\n" CA",3,""'),
        (2, "a.csv", "state,yy202201,202202\nCA,4"),
        (3, "a.csv", "area,202201\nCA,5"),
        (4, "a.csv", "state,pct_202201\nCA,6"),
        (5, "a.csv", ""),
    )
    assert_rows(
        scans.scan_rate_files(files_df, tmp_path).drop("market_id", "line_no", "naics"),
        [
            (1, "yy202201", None, "2022-01", 2.0),
            (1, "yy202213", None, None, 1.0),
            (2, "yy202201", " CA", "2022-01", 3.0),
            (2, "yy202213", " CA", None, None),
            (3, "202202", "CA", "2022-02", None),
        ],
    )
    assert_rows(
        read_report_rows(spark, tmp_path, "rate_file_issues"),
        [("3", "no_state_column"), ("4", "no_month_columns"), ("5", "no_state_column")],
    )


def test_builds_rates_fact_from_wide_files(spark, tmp_path):
    csv_body = "CA,442,9,4.0,S\nCA,444,9,2.0,1.0\n tx ,445,9,S,-3.0\nTexas,445,9,5,5\nUSA,445,9,1,1\nCA,TOTAL,9,1,1"
    files_df = make_level_files_df(
        spark,
        (1, "a.csv", "stateabbr,naics,yy202112,yy202201,yy202202\n" + csv_body),
        (2, "a.csv", "state,yy202301\nCA,1"),
        (2, "b.csv", "state,YY202301,YY202302\nCA,2,5\nTX,,"),
    )
    crosswalk_df = builders.crosswalk(spark)
    states_df = builders.states(spark, (1, 2))
    assert_rows(
        publish_rates_fact(files_df, crosswalk_df, states_df, tmp_path),
        [
            (1, "2022-01", "CA", "West", "Other", 3.0),
            (1, "2022-02", "CA", "West", "Other", 1.0),
            (1, "2022-01", "tx", "South", "Food", None),
            (1, "2022-02", "tx", "South", "Food", -3.0),
            (1, "2022-01", "Texas", "South", "Food", 5.0),
            (1, "2022-02", "Texas", "South", "Food", 5.0),
            (2, "2023-01", "CA", "West", "Total Retail", 1.5),
            (2, "2023-02", "CA", "West", "Total Retail", 5.0),
            (2, "2023-01", "TX", "South", "Total Retail", None),
            (2, "2023-02", "TX", "South", "Total Retail", None),
        ],
    )


def test_column_roles_use_leftmost_match(spark):
    level_files_df = make_level_files_df(
        spark,
        (1, "a.csv", " MONTH ,date,naics value,sales"),
        (1, "b.csv", ""),
        (1, "c.xlsx", ""),
    )
    rate_files_df = make_level_files_df(
        spark, (1, "a.csv", "State_Name,state,yy202201,202201,202202,")
    )
    assert_rows(
        column_roles(level_files_df, rate_files_df).drop("market_id"),
        [
            ("levels", 1, 4, "MONTH", "naics value", "naics value", None, 0, True),
            ("levels", 2, 0, None, None, None, None, 0, False),
            ("rates", 1, 6, None, None, None, "State_Name", 2, True),
        ],
    )


def test_publish_manifest_raises_on_empty_feed(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="rates feed"):
        scans.publish_manifest(
            make_level_files_df(spark, (1, "a.csv", "")),
            make_level_files_df(spark),
            tmp_path,
        )


def test_lookup_readers_preserve_row_order_and_text(spark, tmp_path):
    rules_path = tmp_path / "rules.csv"
    states_path = tmp_path / "states.csv"
    rules_path.write_bytes(
        '\ufeffnaics_prefix,industry_group,notes\r\n9,"Ü, ""x""","a\nb"\r\n\r\n007, y ,""\r\n'.encode()
    )
    states_path.write_text("fips,state_abbr,state_name,region,division\n06,CA,,West,\n")
    assert_rows(
        lookups.list_lookups(
            lookups.read_crosswalk_csv(spark, rules_path),
            lookups.read_states_csv(spark, states_path),
        ),
        [
            ("crosswalk", 1, None, "9", 'Ü, "x"', "a\nb", None),
            ("crosswalk", 2, None, "007", " y ", None, None),
            ("states", None, lookups.DEFAULT_MARKET_ID, "CA", "West", None, "06"),
        ],
    )


def test_lookup_readers_reject_missing_file_and_multi_file_crosswalk(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        lookups.read_states_csv(spark, tmp_path / "absent.csv")
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text("naics_prefix,industry_group,notes\n445,Food,\n")
    with pytest.raises(ValueError, match="single file"):
        lookups.read_crosswalk_csv(spark, tmp_path)
