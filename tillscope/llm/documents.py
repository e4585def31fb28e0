"""Document table helpers shared by all operators."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.skew import broadcast_if_small

# Per-row overhead on top of the text, so that empty documents also count towards task size.
ROW_OVERHEAD_BYTES = 64


def drop_null_ids(docs_df: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``."""
    return docs_df.filter(F.col("doc_id").isNotNull())


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null IDs and replacing null text with an empty string."""
    return drop_null_ids(docs_df).select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def estimate_row_bytes(text: Column) -> Column:
    """Estimate a row's in-memory size in bytes from its text."""
    return F.octet_length(text).cast("long") + ROW_OVERHEAD_BYTES


def compute_group_count(df: DataFrame, total_size: int, group_size: int) -> int:
    """Return the number of groups of ``group_size`` needed for ``total_size``, but enough to use every core."""
    return max(
        math.ceil(total_size / group_size),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def hash_group(num_groups: int | Column, *keys: str | Column) -> Column:
    """Hash keys to a group ID below ``num_groups``. It is deterministic, so task retries assign the same groups."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_groups))


def exclude_documents(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``docs_df`` against ``excluded_df`` on ``doc_id``, keeping all columns of ``docs_df``."""
    ids_df = broadcast_if_small(excluded_df.select("doc_id"))
    return drop_null_ids(docs_df).join(
        ids_df, docs_df["doc_id"] == ids_df["doc_id"], "left_anti"
    )
