"""Exact deduplication using an extendible hash index (Fagin et al., 1979) on shared storage.

A text's *key* is its 64-bit hash. The *directory* maps the leading bits of a key to a *bucket*, which is
a range of keys. A bucket with too many distinct texts is split on its next bit, which doubles the
directory. Splitting cannot separate duplicates of one text, so a bucket skewed by duplicates gets
overflow *pages* instead. Each page is processed by one task, which chains texts that share a key,
resolves collisions by comparing bytes, and stores each distinct text once. Texts are shuffled once,
and no Python runs on the executors.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillscope.llm.documents import (
    hash_group,
    drop_null_ids,
    estimate_row_bytes,
    text_or_empty,
    select_texts,
)
from tillscope.skew import skew_join
from tillscope.sources.tables import read_table, table_path
from tillscope.storage import staging, make_temp_path, materialize_parquet

# The directory is broadcast, so cap it at 2**MAX_DEPTH rows of three numeric columns.
MAX_DEPTH = 22

HashFunction = Callable[[Column], Column]


@dataclass(frozen=True)
class HashIndex:
    """A persisted hash index of a corpus. Texts are compared byte for byte; null equals the empty string.

    Among duplicates, the row with the largest ``doc_id`` is kept. If that row appears more than once,
    every copy counts toward the group size and only one is kept.

    Attributes:
        directory: Maps each ``slot`` to its ``bucket`` and that bucket's number of ``pages``.
        entries: One row per document. Only the ``head`` row of each text on a page stores the text;
            ``keep_id`` and ``group_size`` are per page, and are final unless the bucket has ``overflow``.
        key_of: The hash function. Collisions affect performance but never the result.
    """

    directory: DataFrame
    entries: DataFrame
    key_of: HashFunction

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        index_dir: str,
        bucket_bytes: int = 1 << 22,
        key_of: HashFunction = F.xxhash64,
    ) -> "HashIndex":
        """Index ``docs`` in a new ``index_dir``. Each bucket holds up to about ``bucket_bytes`` of distinct text."""
        with staging(docs.sparkSession) as stage:
            slot_loads = stage(_compute_slot_loads(select_texts(docs), key_of))
            directory = materialize_parquet(
                _grow_directory(slot_loads, bucket_bytes),
                table_path(index_dir, "directory"),
            )
        entries = _build_collision_chains(
            _assign_pages(drop_null_ids(docs), directory, key_of)
        )
        return cls(
            directory,
            materialize_parquet(entries, table_path(index_dir, "entries"), "zstd"),
            key_of,
        )

    @classmethod
    def open(
        cls, spark: SparkSession, index_dir: str, key_of: HashFunction = F.xxhash64
    ) -> "HashIndex":
        """Load the index that :meth:`build` wrote to ``index_dir``."""
        directory, entries = (
            read_table(spark, index_dir, name) for name in ("directory", "entries")
        )
        return cls(directory, entries, key_of)

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``document`` for each row.

        ``document`` is a struct of the row's original columns, with the text emptied.
        """
        join_keys = ["key", "page", "chain"]
        merged = self._merged_heads().select(
            *join_keys, F.struct("keep_id", "group_size").alias("merged")
        )
        resolved_entries = self.entries.join(merged, join_keys, "left").withColumns(
            {
                name: F.coalesce(F.col("merged")[name], name)
                for name in ("keep_id", "group_size")
            }
        )
        is_kept = F.col("head") & (F.col("doc_id") == F.col("keep_id"))
        return resolved_entries.select(
            "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "document"
        )

    def survivors(self) -> DataFrame:
        """Return the deduplicated rows with their original columns."""
        text = F.when(F.col("document.text").isNotNull(), F.col("text"))
        return (
            self._keepers()
            .select(F.col("document").withField("text", text).alias("row"))
            .select("row.*")
        )

    def lookup(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id`` in ``docs`` with the ``keep_id`` of the matching indexed text, or null."""
        indexed_texts = self._keepers().select("key", "text", "keep_id")
        probes = select_texts(docs).withColumn("key", self.key_of(F.col("text")))
        return skew_join(probes, indexed_texts, ["key", "text"]).select(
            "doc_id", "keep_id"
        )

    def _keepers(self) -> DataFrame:
        heads = self.entries.filter(F.col("head") & ~F.col("overflow")).unionByName(
            self._merged_heads()
        )
        return heads.filter(F.col("doc_id") == F.col("keep_id"))

    def _merged_heads(self) -> DataFrame:
        """Return the head rows of overflow pages, with ``keep_id`` and ``group_size`` aggregated across pages."""
        heads = self.entries.filter(F.col("head") & F.col("overflow"))
        totals = heads.groupBy("key", "text").agg(
            F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
        )
        return skew_join(
            heads.drop("keep_id", "group_size"), totals, ["key", "text"], "inner"
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per distinct text; see :class:`HashIndex`."""
    return HashIndex.build(docs, make_temp_path(docs.sparkSession)).survivors()


def _slot(key: Column, depth: int) -> Column:
    """Return the leading ``depth`` bits of a key."""
    return F.shiftright(F.shiftrightunsigned(key, 64 - MAX_DEPTH), MAX_DEPTH - depth)


def _compute_slot_loads(texts: DataFrame, key_of: HashFunction) -> DataFrame:
    """Compute a representative key, the key count, and the total and distinct bytes per slot at ``MAX_DEPTH``."""
    row_sizes = texts.select(
        key_of(F.col("text")).alias("key"),
        estimate_row_bytes(F.col("text")).alias("bytes"),
    )
    key_sizes = row_sizes.groupBy("key").agg(
        F.max("bytes").alias("distinct_bytes"), F.sum("bytes").alias("bytes")
    )
    return _sum_by_slot(key_sizes.withColumn("keys", F.lit(1)), MAX_DEPTH).drop("slot")


def _sum_by_slot(loads: DataFrame, depth: int) -> DataFrame:
    sum_exprs = [
        F.sum(name).alias(name) for name in ("keys", "distinct_bytes", "bytes")
    ]
    return loads.groupBy(_slot(F.col("key"), depth).alias("slot")).agg(
        F.min("key").alias("key"), *sum_exprs
    )


def _grow_directory(slot_loads: DataFrame, bucket_bytes: int) -> DataFrame:
    """Double the directory until no splittable bucket exceeds its capacity.

    A bucket's id is a leading 1 bit followed by its key prefix, so it also encodes the local depth.
    """
    total_bytes = slot_loads.agg(F.sum("distinct_bytes")).first()[0] or 0
    capacity = max(bucket_bytes, total_bytes >> (MAX_DEPTH - 1))
    # At any smaller depth, even the average bucket would exceed its capacity.
    depth = max((total_bytes // capacity).bit_length() - 1, 0)
    slots = slot_loads.sparkSession.range(1 << depth).toDF("slot")
    directory = slots.withColumn("bucket", F.col("slot") + (1 << depth))
    while depth < MAX_DEPTH:
        oversized = _sum_by_slot(slot_loads, depth).filter(
            (F.col("distinct_bytes") > capacity) & (F.col("keys") > 1)
        )
        if oversized.isEmpty():
            break
        flagged = directory.join(
            oversized.select("slot", F.lit(True).alias("split")), "slot", "left"
        )
        directory = flagged.withColumn("bit", F.explode(F.lit([0, 1]))).select(
            (2 * F.col("slot") + F.col("bit")).alias("slot"),
            F.when(F.col("split"), 2 * F.col("bucket") + F.col("bit"))
            .otherwise(F.col("bucket"))
            .alias("bucket"),
        )
        depth += 1
    num_pages = F.greatest(
        F.ceil(F.sum("bytes").over(Window.partitionBy("bucket")) / (2 * capacity)),
        F.lit(1),
    )
    return directory.join(_sum_by_slot(slot_loads, depth), "slot", "left").select(
        "slot", "bucket", num_pages.alias("pages")
    )


def _assign_pages(
    docs: DataFrame, directory: DataFrame, key_of: HashFunction
) -> DataFrame:
    """Hash each document and assign it to a bucket and page."""
    depth = directory.count().bit_length() - 1
    # Store the text in its own column so readers can prune it. The struct still records whether it was null.
    doc_without_text = F.struct("*").withField("text", F.left("text", F.lit(0)))
    keyed_docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        key_of(text_or_empty()).alias("key"),
        text_or_empty().alias("text"),
        doc_without_text.alias("document"),
    )
    return keyed_docs.join(
        F.broadcast(directory), _slot(F.col("key"), depth) == F.col("slot"), "left"
    ).select(
        "bucket",
        hash_group(F.col("pages"), "doc_id").alias("page"),
        (F.col("pages") > 1).alias("overflow"),
        *keyed_docs.columns,
    )


def _build_collision_chains(paged_docs: DataFrame) -> DataFrame:
    """Rank the distinct texts of each key within a page, and compute each text's head row and group size."""
    key_window = Window.partitionBy("bucket", "page", "key").orderBy("text")
    text_window = Window.partitionBy("bucket", "page", "key", "text").orderBy(
        F.desc("doc_id")
    )
    full_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        paged_docs.repartition("bucket", "page")
        .withColumn("head", F.row_number().over(text_window) == 1)
        .withColumns(
            {
                "keep_id": F.max("doc_id").over(full_window),
                "group_size": F.count("*").over(full_window),
            }
        )
        .withColumn("chain", F.dense_rank().over(key_window))
        .withColumn("text", F.when(F.col("head"), F.col("text")))
    )
