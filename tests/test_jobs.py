"""End-to-end tests for the jobs and CLI, from raw landing files to published outputs."""

import csv
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from tests import builders
from tests.support import assert_matches_sql, assert_rows
from tillscope import cli, schemas, storage
from tillscope.plans import build, facts, sql_marts
from tillscope.plans.marts import publish_trends_mart
from tillscope.queries import loading, publishing_sql, revisions_sql
from tillscope.queries.catalog import discover_queries
from tillscope.session import run_concurrently
from tillscope.skew import MAX_TASK_ROWS_SETTING
from tillscope.sources.tables import read_table

LEVELS_CSV = "date,naics,sales\n2022-01,445,100\n2022-02,445,110\n"
RATES_CSV = "state,naics,202201,202202\nCA,445,3,1\nTexas,445,1,S\n"
WINDOW = ["--months", "2022-01", "2022-02"]


def write_landing_files(landing_dir, files):
    for name, content in files.items():
        path = landing_dir / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)


def read_published_csv(output_dir, name):
    part_files = sorted((output_dir / f"{name}.csv").glob("*.csv"))
    return [
        row
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]


@pytest.fixture
def landing(tmp_path):
    """Create a landing directory for a single market with no explicit market ID."""
    files = {
        "level_files/sales 2022.csv": LEVELS_CSV,
        "rate_files/change.csv": RATES_CSV,
        "industry_crosswalk.csv": "naics_prefix,industry_group,notes\n445,Food,\n",
        "state_region_map.csv": "state_abbr,state_name,region,division,fips\nCA,,West,,\nTX,Texas,South,,\n",
    }
    write_landing_files(tmp_path / "in", files)
    return tmp_path / "in"


def test_cli_runs_build_and_quality_gate(spark, landing, tmp_path):
    output = tmp_path / "out"
    assert (
        cli.main(["build", "--input", str(landing), "--output", str(output), *WINDOW])
        == 0
    )
    latest_values = {
        row["metric"]: row["latest_value"]
        for row in read_published_csv(output, "metrics_snapshot")
    }
    assert (latest_values["total_sales"], latest_values["yoy_growth_pct"]) == (
        "110.0",
        "",
    )
    mart = read_published_csv(output, schemas.CONTRIBUTION_MART_NAME)
    assert [row["state_contribution"] for row in mart] == ["0.75", "0.25"] * 2 + [
        "1.0",
        "0.0",
    ] * 2
    assert (
        len(list((output / f"{schemas.CONTRIBUTION_MART_NAME}.csv").glob("*.csv"))) == 1
    )
    counts = {
        row["feed"]: (row["values_read"], row["used"])
        for row in read_published_csv(output, "load_reconciliation")
    }
    assert counts == {"levels": ("2", "2"), "rates": ("4", "3")}

    gate_args = [
        "gate",
        "--input",
        str(output),
        "--lookups",
        str(landing),
        "--output",
        str(output),
        *WINDOW,
    ]
    assert cli.main(gate_args) == 0
    assert cli.main([*gate_args, "--rates", "0", "2"]) == cli.EXIT_GATE_FAILED
    check_results = read_published_csv(output, "quality_gate")
    assert len(check_results) == 7
    assert [row["check_name"] for row in check_results if row["passed"] == "false"] == [
        "yoy_range"
    ]


def test_failed_stage_aborts_build_and_rerun_overwrites_stale_output(
    spark, landing, tmp_path, monkeypatch
):
    def fail(*_):
        raise InterruptedError

    output = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(build, "publish_marts", fail)
        build.build_all(spark, str(landing), str(output))
    assert len(read_published_csv(output, schemas.LEVELS_FACT_NAME)) == 2
    assert not (output / "metrics_snapshot.csv").exists()

    write_landing_files(
        landing, {"level_files/sales 2022.csv": "date,naics,sales\n2022-02,445,7\n"}
    )
    summary = build.build_all(spark, str(landing), str(output))
    assert_rows(
        summary.filter("metric = 'total_sales'"),
        [(0, "total_sales", "2022-02", 7, 7, 1, 8)],
    )
    assert [
        row["sales_amount"]
        for row in read_published_csv(output, schemas.LEVELS_FACT_NAME)
    ] == ["7.0"]


def test_market_loads_both_fact_tables_or_neither(spark, tmp_path):
    valid_levels = {"a.csv": LEVELS_CSV, "notes.txt": "About this folder"}
    markets = {
        None: (valid_levels, RATES_CSV),
        "no_level_files": ({}, "area,202201"),
        "bad_workbook": (
            valid_levels
            | {"b.xlsx": "no zip", "c.xlsx": builders.make_workbook({"2022": ""})},
            None,
        ),
        "bad_sheet": (
            valid_levels | {"b.xlsx": builders.make_workbook({"2022": ""})},
            RATES_CSV,
        ),
        "no_rate_files": (valid_levels, None),
        "no_state_column": (valid_levels, "area,pct\nCA,1"),
        "no_month_columns": (valid_levels, "state,pct\nCA,1"),
    }
    for market, (level_files, rate_file) in enumerate(markets.values()):
        write_landing_files(
            tmp_path / "level_files" / f"market_id={market}", level_files
        )
        write_landing_files(
            tmp_path / "rate_files" / f"market_id={market}",
            {"a.csv": rate_file} if rate_file else {},
        )
    builders.crosswalk(spark).write.parquet(
        str(tmp_path / "industry_crosswalk.parquet")
    )
    builders.states(spark, range(len(markets))).write.parquet(
        str(tmp_path / "state_region_map.parquet")
    )

    loaded = facts.load_facts(spark, str(tmp_path), str(tmp_path / "out"))

    failures = [
        (market, error, 0, 0, None, None)
        for market, error in enumerate(markets)
        if error
    ]
    assert_rows(loaded.report, [(0, None, 2, 4, 210, 5 / 3), *failures])
    assert_rows(
        loaded.levels.select("market_id").union(loaded.rates.select("market_id")),
        [(0,)] * 6,
    )
    assert len(read_published_csv(tmp_path / "out", "failed_markets")) == len(failures)


def test_file_discovery_includes_empty_hidden_and_special_character_files(
    spark, landing, tmp_path
):
    march_csv = "date,naics,sales\n2022-03,445,7\n"
    write_landing_files(
        landing / "level_files",
        {
            "_b.csv": march_csv,
            ".c%20é.csv": "date,sales\n2022-04,8",
            "d.xlsx": "",
            "old/e.csv": march_csv,
        },
    )
    manifest = (
        loading.raw_file_manifest(spark, str(landing))
        .filter("feed = 'levels'")
        .select("file_name", "size_bytes")
    )
    assert_rows(
        manifest,
        [
            ("sales 2022.csv", len(LEVELS_CSV)),
            ("_b.csv", len(march_csv)),
            (".c%20é.csv", 20),
            ("d.xlsx", 0),
        ],
    )
    amounts = loading.fact_national_retail_sales(spark, str(landing)).select(
        "sales_amount"
    )
    assert_rows(amounts, [(100,), (110,), (7,), (8,)])
    assert_rows(
        loading.transform_fact_tables(spark, str(landing)),
        [(0, "bad_workbook", 0, 0, None, None)],
    )


@pytest.mark.parametrize("command", ["facts", "marts"])
def test_missing_lookup_or_fact_table_fails_before_writing(spark, tmp_path, command):
    write_landing_files(
        tmp_path / "in",
        {"level_files/a.csv": LEVELS_CSV, "rate_files/a.csv": RATES_CSV},
    )
    exit_code = cli.main(
        [command, "--input", str(tmp_path / "in"), "--output", str(tmp_path / "out")]
    )
    assert exit_code == cli.EXIT_MISSING_INPUT
    assert not (tmp_path / "out").exists()


def test_standard_marts_match_reference_sql(spark, odd_folder, tmp_path):
    marts = sql_marts.publish_standard_marts(spark, odd_folder, tmp_path)
    reference_sql = {
        schemas.TRENDS_MART_NAME: publishing_sql.TRENDS_MART,
        schemas.CONTRIBUTION_MART_NAME: publishing_sql.CONTRIBUTION_MART,
    }
    for name, sql in reference_sql.items():
        assert marts[name].dtypes == read_table(spark, tmp_path, name).dtypes
        assert_matches_sql(marts[name], sql, odd_folder)


def test_custom_sql_applies_to_skewed_market_and_duplicates_fill_each_tier(
    spark, tmp_path, configure
):
    configure(MAX_TASK_ROWS_SETTING, 3)
    df = spark.range(25_001).selectExpr(
        "least(id, 1) AS market_id", "'2024-12' AS date", "'Food' AS industry"
    )
    df.selectExpr("*", "5D AS sales_amount").write.parquet(
        str(tmp_path / "national_levels.parquet")
    )
    df.selectExpr("*", "'CA' AS state", "2D AS yoy_pct").write.parquet(
        str(tmp_path / "state_rates.parquet")
    )
    registry = sql_marts.read_registry(sql_marts.STANDARD_SQL_DIR)
    edited = {
        name: sql.replace("* 100 AS", "* 1000 AS").replace("'Other'", "'Tail'")
        for name, sql in registry.items()
    }
    marts = sql_marts.publish_sql_marts(spark, edited, tmp_path, tmp_path / "out")
    trends = (
        marts[schemas.TRENDS_MART_NAME]
        .groupBy("market_id", "sales_index", "yoy_growth_pct")
        .count()
    )
    assert_rows(trends, [(0, 1000, None, 1), (1, 1000, None, 12), (1, 1000, 0, 24_988)])
    tied_df = marts[schemas.CONTRIBUTION_MART_NAME].filter(
        "market_id = 1 AND industry = 'Food'"
    )
    assert_rows(
        tied_df.groupBy("topn_flag").count(),
        [("Top5", 5), ("Top10", 5), ("Tail", 24_990)],
    )


def test_mart_without_sql_fails_before_writing(spark, odd_folder, tmp_path):
    with pytest.raises(sql_marts.MissingSqlError, match="second"):
        sql_marts.publish_sql_marts(
            spark,
            {"first": "SELECT * FROM {levels}", "second": " "},
            odd_folder,
            tmp_path,
        )
    assert not any(tmp_path.iterdir())


@pytest.mark.parametrize(
    "command, output",
    [
        (["manifest"], "raw_file_manifest.csv"),
        (["marts"], "marts_market_trends.csv"),
        (["reports"], "violation_sample.csv"),
        (["reconcile"], "load_reconciliation.csv"),
        (["dashboards"], "risk_dashboard.csv"),
        (["repair", "levels"], "deduplicated_levels.csv"),
        (["repair", "rates"], "quarantined_rates.parquet"),
        (["rewind", "2024-06"], "fact_state_retail_growth.parquet"),
        (["refresh", "rates", "--since", "2024-06-11"], "data"),
        (["stream", "quality"], "data"),
        (["query", "total_growth"], "total_growth.parquet"),
    ],
    ids=lambda value: value[0] if isinstance(value, list) else "",
)
def test_commands_write_their_output(spark, odd_folder, tmp_path, command, output):
    assert (
        cli.main([*command, "--input", str(odd_folder), "--output", str(tmp_path)]) == 0
    )
    assert any((tmp_path / output).rglob("part-*"))


def test_refreshed_table_can_be_exported(spark, odd_folder, tmp_path):
    assert (
        cli.main(
            [
                "refresh",
                "rates",
                "--input",
                str(odd_folder),
                "--output",
                str(tmp_path / "kept"),
            ]
        )
        == 0
    )
    assert (
        cli.main(
            [
                "export",
                "revised",
                "--input",
                str(tmp_path / "kept"),
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert_matches_sql(
        read_table(spark, tmp_path, "revised"), revisions_sql.REVISED_RATES, odd_folder
    )


def test_list_command_prints_each_query_with_description(capsys):
    assert cli.main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_queries())
    assert all(len(line.split()) > 4 for line in lines)


def test_cluster_requires_shared_folder_setting():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=storage.SHARED_FOLDER_SETTING):
        storage.get_shared_folder(mock_spark)


def test_staging_tables_use_shared_folder_and_are_cleaned_up(spark):
    with storage.staging(spark) as stage:
        part_file = Path(urlparse(stage(spark.range(3)).inputFiles()[0]).path)
        assert part_file.exists() and part_file.is_relative_to(
            urlparse(storage.get_shared_folder(spark)).path
        )
    assert not part_file.parents[1].exists() and part_file.parents[2].exists()


def test_publishing_job_cleans_up_staging_tables_with_skewed_markets(
    spark, odd_folder, tmp_path, configure
):
    def list_staging_dirs():
        return set(
            Path(urlparse(storage.get_shared_folder(spark)).path).glob(
                "tillscope/work-*"
            )
        )

    configure(MAX_TASK_ROWS_SETTING, 3)
    existing_df = storage.materialize(spark.range(3))
    dirs_before = list_staging_dirs()
    with storage.publishing_job():
        run_concurrently(spark, lambda: storage.materialize(existing_df))
        assert list_staging_dirs() > dirs_before
    publish_trends_mart(read_table(spark, odd_folder, "national_levels"), str(tmp_path))
    assert list_staging_dirs() == dirs_before
