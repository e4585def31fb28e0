"""Find benchmark items inside documents by size-partitioned MinHash containment search.

Containment is the fraction of an item's shingles that appear in a document. Jaccard similarity is
unsuitable here because it approaches zero when a short item appears in a long document.

* Items are partitioned by shingle count. A partition's upper bound sets the length of its bottom-k
  MinHash signatures, so short items remain detectable and long ones stay cheap.
* A document's sketch for a partition contains all its hashes up to the maximum in those signatures. It
  therefore grows with the document, and its overlap with a signature estimates containment.
* A signature is slightly longer than the number of shingles a leak may be missing. A document missing
  more signature hashes than that cannot reach the threshold, so there are no false negatives.
* The remaining candidate pairs are verified against the actual words.

The benchmark can be any size: signatures are joined, and only a fixed-size bit filter is broadcast.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm.arrays import (
    Batches,
    list_array,
    lengths_to_offsets,
    segment_ids,
    slice_batches,
)
from tillscope.llm.documents import select_texts, exclude_documents
from tillscope.llm.words import ALPHANUMERIC, Words
from tillscope.skew import skew_join, repartition_small_scan
from tillscope.storage import materialize, staging

# Minimum number of signature hashes that a leak matches, unless the item has fewer shingles.
_GUARANTEED_HITS = 3
_FILTER_BITS = 1 << 26
_BUNDLE_BITS = 12
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\p{L}\p{M}\p{N}]+"

_SIGNATURES_SCHEMA = "item_id BIGINT, words STRING, number INT, width INT, min_hits INT, hashes ARRAY<BIGINT>"
_SKETCHES_SCHEMA = "doc_id BIGINT, text STRING, keys ARRAY<BIGINT>"
_LEAKS_SCHEMA = "doc_id BIGINT, item_id BIGINT, containment DOUBLE"


class _SizePartition(NamedTuple):
    """A partition of similarly sized items. ``number`` salts their hashes to separate them from other partitions."""

    number: int
    width: int
    ceiling: int
    min_hits: int


@dataclass(frozen=True)
class LeakRule:
    """A document leaks an item if it contains at least ``threshold`` of the item's distinct shingles.

    Words are lowercased alphanumeric sequences, so matching ignores case, punctuation and layout.
    An item with fewer than ``shingle_words`` words must appear as one complete phrase. Items and documents
    with no words never match. Duplicate items count once; items with a null ``item_id`` are still
    included in the search.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "expected at least one word to a shingle, and a threshold above 0 and up to 1"
            )

    def _may_lack(self, num_shingles: int) -> int:
        """Return how many of an item's shingles a leak may be missing. Non-decreasing in ``num_shingles``."""
        return num_shingles - max(math.ceil(self.threshold * num_shingles - 1e-9), 1)

    def sign(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Compute each item's normalized words, size partition and MinHash signature."""
        for batch in slice_batches(batches):
            words = _normalize_words(batch["text"])
            widths = np.minimum(words.counts, self.shingle_words)
            for width in np.unique(widths[widths > 0]).tolist():
                hashes, offsets = words.window_hashes(width).view(
                    np.int64
                ), lengths_to_offsets(words.window_counts(width))
                rows = np.flatnonzero(widths == width)
                results = [
                    self._signature(
                        np.unique(hashes[offsets[row] : offsets[row + 1]]), width
                    )
                    for row in rows
                ]
                partition_ids, min_hits, signatures = zip(*results)
                yield pa.record_batch(
                    {
                        "item_id": batch["item_id"].take(rows),
                        "words": words.joined().take(rows),
                        "number": np.array(partition_ids, np.int32),
                        "width": np.full(len(rows), width, np.int32),
                        "min_hits": np.array(min_hits, np.int32),
                        "hashes": pa.array(signatures, pa.list_(pa.int64())),
                    }
                )

    def _signature(self, hashes: np.ndarray, width: int) -> tuple[int, int, np.ndarray]:
        """Return the partition ID, minimum hits for a leak, and signature for an item's sorted hashes."""
        size_class = (len(hashes) - 1).bit_length()
        signature = hashes[: self._may_lack(1 << size_class) + _GUARANTEED_HITS]
        return (
            width + size_class,
            len(signature) - self._may_lack(len(hashes)),
            signature,
        )

    def verify(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Check each document's ``text`` against its candidate ``items`` and yield the confirmed leaks."""
        for batch in slice_batches(batches):
            items = pc.list_flatten(batch["items"])
            overlaps = map(
                self._overlaps, batch["text"].to_pylist(), batch["items"].to_pylist()
            )
            match_counts, item_sizes = np.array(list(chain.from_iterable(overlaps))).T
            doc_ids = batch["doc_id"].take(
                segment_ids(pc.list_value_length(batch["items"]).to_numpy())
            )
            pairs = pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "item_id": items.field("item_id"),
                    "containment": match_counts / item_sizes,
                }
            )
            yield pairs.filter(
                item_sizes - match_counts
                <= [self._may_lack(size) for size in item_sizes]
            )

    def _overlaps(self, text: str, items: list[dict]) -> Iterator[tuple[int, int]]:
        """For each item, yield the number of its distinct shingles found in ``text`` and its total number."""
        doc_shingles_by_width = {}
        for words in (item["words"].split(" ") for item in items):
            width = min(len(words), self.shingle_words)
            if width not in doc_shingles_by_width:
                doc_shingles_by_width[width] = _build_shingles(text.split(" "), width)
            item_shingles = _build_shingles(words, width)
            yield len(item_shingles & doc_shingles_by_width[width]), len(item_shingles)


def find_leaks(
    docs_df: DataFrame, items_df: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per leak with ``doc_id``, ``item_id`` and the exact ``containment``."""
    items_df = (
        items_df.select(F.col("item_id").cast("long").alias("item_id"), "text")
        .dropna(subset="text")
        .distinct()
    )
    with staging(docs_df.sparkSession) as stage:
        signatures_df = stage(
            items_df.mapInArrow(rule.sign, _SIGNATURES_SCHEMA).withColumn(
                "item", F.monotonically_increasing_id()
            )
        )
        keys = F.transform("hashes", lambda value: value.bitwiseXOR(F.col("number")))
        index_df = signatures_df.select(
            "item", "min_hits", F.explode(keys).alias("key")
        )

        sketch_fn = partial(
            _sketch_documents,
            partitions=_build_size_partitions(signatures_df),
            key_filter=_build_bit_filter(index_df),
        )
        sketches_df = repartition_small_scan(
            select_texts(docs_df), "doc_id"
        ).mapInArrow(sketch_fn, _SKETCHES_SCHEMA)
        sketches_df = stage(
            sketches_df.withColumn("row", F.monotonically_increasing_id())
        )

        hits_df = skew_join(
            sketches_df.select("row", F.explode("keys").alias("key")),
            index_df,
            ["key"],
            "inner",
        )
        pairs_df = (
            hits_df.groupBy("row", "item", "min_hits")
            .count()
            .filter(F.col("count") >= F.col("min_hits"))
        )
        with_items_df = skew_join(
            pairs_df,
            signatures_df.select("item", "item_id", "words"),
            ["item"],
            "inner",
        )
        # Batch items so a document containing a whole benchmark is read once per few thousand items, not per item.
        item_batches_df = with_items_df.groupBy(
            "row", F.shiftright("item", _BUNDLE_BITS)
        ).agg(F.collect_list(F.struct("item_id", "words")).alias("items"))
        candidates_df = item_batches_df.join(sketches_df, "row").select(
            "doc_id", "text", "items"
        )
        return materialize(candidates_df.mapInArrow(rule.verify, _LEAKS_SCHEMA))


def build_leak_report(
    docs_df: DataFrame, items_df: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the item with the highest containment for each row.

    That item is reported as ``item_id`` and ``containment``, both null if there is no leak. Ties are
    broken by the smallest ID. Rows with the same ``doc_id`` share their leaks.
    """
    leaks_df = (
        find_leaks(docs_df, items_df, rule)
        .groupBy("doc_id", "item_id")
        .agg(F.max("containment").alias("containment"))
    )
    doc_summary_df = leaks_df.groupBy("doc_id").agg(
        F.count("*").alias("n_items"),
        F.min_by("item_id", F.struct(-F.col("containment"), "item_id")).alias(
            "item_id"
        ),
        F.max("containment").alias("containment"),
    )
    return skew_join(
        select_texts(docs_df).select("doc_id"), doc_summary_df, ["doc_id"]
    ).select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "item_id",
        "containment",
    )


def drop_leaks(
    docs_df: DataFrame, items_df: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return the rows of ``docs_df`` whose ``doc_id`` has no leak."""
    return exclude_documents(docs_df, find_leaks(docs_df, items_df, rule))


def _build_shingles(words: list[str], width: int) -> set[tuple[str, ...]]:
    return set(zip(*(words[shift:] for shift in range(width))))


def _normalize_words(texts: pa.Array) -> Words:
    return Words(
        pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "),
        ALPHANUMERIC,
    )


def _build_size_partitions(signatures_df: DataFrame) -> list[_SizePartition]:
    """Collect the size partitions: one per width below the shingle size and per power of two, a few dozen at most."""
    bounds_df = signatures_df.groupBy("number", "width").agg(
        F.max(F.array_max("hashes")), F.min("min_hits")
    )
    return [_SizePartition(*row) for row in bounds_df.collect()]


def _build_bit_filter(index_df: DataFrame) -> np.ndarray:
    """Build a fixed-size bitset, packed into 64-bit words, with one bit set for each index key."""
    bit_index = F.col("key").bitwiseAND(_FILTER_BITS - 1)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    nonzero_words = (
        index_df.groupBy(F.shiftright(bit_index, 6).alias("word"))
        .agg(F.bit_or(bit_mask).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(_FILTER_BITS // 64, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitset


def _sketch_documents(
    batches: Batches, partitions: list[_SizePartition], key_filter: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield candidate documents with their normalized words and the sketch keys that pass the bit filter."""
    for batch in slice_batches(batches):
        words = _normalize_words(batch["text"])
        hashes_by_width = {
            width: words.window_hashes(width).view(np.int64)
            for width in {p.width for p in partitions}
        }
        hits = [
            _find_candidate_hits(words, hashes_by_width[p.width], p, key_filter)
            for p in partitions
        ]
        rows, keys = np.hstack([np.empty((2, 0), np.int64), *hits])
        candidate_rows, counts = np.unique(rows, return_counts=True)
        is_candidate = np.bincount(rows, minlength=batch.num_rows) > 0
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(candidate_rows),
                "text": words.joined(np.repeat(is_candidate, words.counts)).take(
                    candidate_rows
                ),
                "keys": list_array(
                    keys[np.argsort(rows, kind="stable")], lengths_to_offsets(counts)
                ),
            }
        )


def _find_candidate_hits(
    words: Words, hashes: np.ndarray, partition: _SizePartition, key_filter: np.ndarray
) -> np.ndarray:
    """Return the row indexes and distinct keys of documents that reach a partition's minimum hit count."""
    sketch_indexes = np.flatnonzero(hashes <= partition.ceiling)
    keys = hashes[sketch_indexes] ^ partition.number
    filter_matches = np.flatnonzero(
        (key_filter[(keys & (_FILTER_BITS - 1)) >> 6] >> (keys & 63)) & 1
    )
    rows = (
        np.searchsorted(
            lengths_to_offsets(words.window_counts(partition.width)),
            sketch_indexes[filter_matches],
            side="right",
        )
        - 1
    )
    hits = np.unique(np.stack([rows, keys[filter_matches]]), axis=1)
    return hits[:, np.bincount(hits[0])[hits[0]] >= partition.min_hits]
