"""Marts that analysts define in Spark SQL.

A registry maps each mart's name to one query, in which ``{levels}`` and ``{rates}`` are placeholders for the two
fact tables. Escape literal braces by doubling them. The standard marts also ship in this form, as templates.
"""

from collections.abc import Mapping
from functools import partial, reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope import schemas
from tillscope.functions.months import min_month, max_month
from tillscope.session import run_concurrently
from tillscope.sinks.publish import publish_in_order, read_csv
from tillscope.sources.tables import read_facts

STANDARD_SQL_DIR = Path(__file__).parent / "sql"

# The measure column used to reconcile each standard mart's Parquet and CSV outputs.
STANDARD_MEASURES = {
    schemas.TRENDS_MART_NAME: "sales_index",
    schemas.CONTRIBUTION_MART_NAME: "state_contribution",
}


class MissingSqlError(ValueError):
    """Raised when a mart is registered without a query."""


def read_registry(sql_dir: Path) -> dict[str, str]:
    """Read the registry from a local directory with one ``NAME.sql`` file per mart."""
    registry = {
        file.stem: file.read_text(encoding="utf-8")
        for file in sorted(sql_dir.glob("*.sql"))
    }
    if not registry:
        raise FileNotFoundError(f"no mart SQL in {sql_dir}")
    return registry


def publish_sql_marts(
    spark: SparkSession,
    registry: Mapping[str, str | None],
    facts_dir: str,
    output_dir: str,
) -> dict[str, DataFrame]:
    """Run every registered query against the stored fact tables and publish each result under its mart name.

    All queries are resolved first, so a missing or invalid one fails the job before any mart is overwritten.

    Each query runs as written across all markets. A window function processes each window partition in a
    single task; the standard marts show how to avoid such windows.
    """
    if marts_without_sql := [
        name for name, sql in registry.items() if not (sql and sql.strip())
    ]:
        raise MissingSqlError(f"no SQL for mart(s): {', '.join(marts_without_sql)}")
    levels, rates = read_facts(spark, facts_dir)
    marts = {
        name: spark.sql(sql, levels=levels, rates=rates)
        for name, sql in registry.items()
    }
    writes = [
        partial(publish_in_order, mart, output_dir, name)
        for name, mart in marts.items()
    ]
    return dict(zip(registry, run_concurrently(spark, *writes)))


def publish_standard_marts(
    spark: SparkSession, facts_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Run :func:`publish_sql_marts` for the two marts that ship with the package."""
    return publish_sql_marts(
        spark, read_registry(STANDARD_SQL_DIR), facts_dir, output_dir
    )


def compute_control_totals(
    marts: Mapping[str, DataFrame], measures: Mapping[str, str], output_dir: str
) -> DataFrame:
    """Compute control totals per published mart, file format and market. Parquet and CSV totals must match."""

    def aggregate_totals(name: str, file_format: str, df: DataFrame) -> DataFrame:
        measure = F.col(measures[name])
        labelled_df = df.withColumns(
            {"mart": F.lit(name), "file_format": F.lit(file_format)}
        )
        return labelled_df.groupBy("mart", "file_format", "market_id").agg(
            F.count("*").alias("row_count"),
            min_month().alias("first_month"),
            max_month().alias("last_month"),
            F.count_if(measure.isNull()).alias("null_measures"),
            F.sum(measure).alias("measure_sum"),
        )

    totals = []
    for name, parquet_df in marts.items():
        csv_df = read_csv(parquet_df.sparkSession, output_dir, name, parquet_df.schema)
        totals += [
            aggregate_totals(name, "parquet", parquet_df),
            aggregate_totals(name, "csv", csv_df),
        ]
    return reduce(DataFrame.unionByName, totals)
