"""Read the two manually maintained CSV lookup tables. Values are read as strings to preserve leading zeros."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.storage import exists

# Used for inputs that don't specify a market, such as in a single-market analysis.
DEFAULT_MARKET_ID = 0


def read_crosswalk_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the industry crosswalk, setting each rule's ``priority`` to its 1-based position in the file."""
    rules = _read_text_table(spark, path)
    if len(rules.inputFiles()) != 1:
        raise ValueError(
            f"rule order matters, so the crosswalk must be a single file: {path}"
        )
    # A multi-line CSV file is not splittable, so one task reads the rules in order and assigns IDs from 0.
    priority = F.monotonically_increasing_id() + 1
    return rules.select(
        priority.alias("priority"), "naics_prefix", "industry_group", "notes"
    )


def read_states_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read each market's state-to-region mapping from a CSV file or a folder of CSV files."""
    states = with_market_id(_read_text_table(spark, path))
    return states.select(
        "market_id", "state_abbr", "state_name", "region", "division", "fips"
    )


def list_lookups(crosswalk: DataFrame, states: DataFrame) -> DataFrame:
    """Union both lookups into a single key-value table for review before a load."""
    crosswalk_entries = crosswalk.select(
        F.lit("crosswalk").alias("lookup"),
        F.col("priority").alias("rule_no"),
        F.col("naics_prefix").alias("lookup_key"),
        F.col("industry_group").alias("lookup_value"),
        F.col("notes").alias("detail"),
    )
    state_entries = states.select(
        F.lit("states").alias("lookup"),
        "market_id",
        F.col("state_abbr").alias("lookup_key"),
        F.col("region").alias("lookup_value"),
        F.col("state_name").alias("detail"),
        "fips",
    )
    return crosswalk_entries.unionByName(
        state_entries, allowMissingColumns=True
    ).select(
        "lookup", "rule_no", "market_id", "lookup_key", "lookup_value", "detail", "fips"
    )


def with_market_id(frame: DataFrame) -> DataFrame:
    """Cast ``market_id`` to long, defaulting to ``DEFAULT_MARKET_ID`` if the column is missing."""
    market_id = (
        F.col("market_id") if "market_id" in frame.columns else F.lit(DEFAULT_MARKET_ID)
    )
    return frame.withColumn("market_id", market_id.cast("long"))


def _read_text_table(spark: SparkSession, path: str) -> DataFrame:
    if not exists(spark, path):
        raise FileNotFoundError(f"lookup not found: {path}")
    reader = spark.read.options(
        header=True, multiLine=True, escape='"', enforceSchema=False
    )
    raw_df = reader.csv(str(path))
    return raw_df.replace("", None)
