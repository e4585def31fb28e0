"""Near-duplicate detection using SimHash (Charikar, 2002) and a Gray-order hierarchical index.

The top levels of the index are distributed. Each node is a *cell*: the fingerprints that match a pattern
under a mask. Two fingerprints at most ``k`` bits apart agree on at least one of any ``k + 1`` disjoint bit
sets, so after a cell is split that many ways, every close pair still shares a child. Cells are split until
each fits in a task, which searches it with a :class:`GrayIndex` and returns only spanning forest edges.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.llm.arrays import (
    Batches,
    get_bytes_and_offsets,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    slice_batches,
)
from tillscope.llm.components import EDGES_SCHEMA, UnionFind, connected_components
from tillscope.llm.documents import (
    compute_group_count,
    hash_group,
    select_texts,
    exclude_documents,
)
from tillscope.llm.gray_index import GrayIndex
from tillscope.llm.words import Words
from tillscope.skew import Transform, skew_join, repartition_small_scan
from tillscope.storage import materialize, staging

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_HASH_SEED = 42
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``doc_id`` and 64-bit SimHash ``fingerprint``.

    Shingles are word n-grams, including repeats, ASCII-lowercased and joined by spaces. A text with fewer
    than ``shingle_words`` words is one shingle. A bit is set if it is set in the XXH64 hash of more than
    half of the shingles, so a tie leaves it unset and a text without words has a fingerprint of zero.
    """
    texts = repartition_small_scan(select_texts(docs), "doc_id")
    return texts.mapInArrow(
        partial(_fingerprint_batches, width=shingle_words),
        "doc_id BIGINT, fingerprint BIGINT",
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``; see :func:`group_fingerprints`.

    Texts without words get no special handling, so they all end up in one component.
    """
    return group_fingerprints(
        materialize(compute_fingerprints(docs, shingle_words)), max_distance
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate ``docs``, keeping the rows with the smallest ``doc_id`` in each near-duplicate group."""
    groups = find_near_duplicates(docs, shingle_words, max_distance)
    return exclude_documents(
        docs, groups.filter(F.col("doc_id") != F.col("component_id"))
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, cell_size: int = 8192
) -> DataFrame:
    """Add ``component_id``, the smallest ``doc_id`` reachable via edges of Hamming distance at most ``max_distance``.

    Identical fingerprints are searched once. Cells with more than ``cell_size`` distinct fingerprints are
    split further without losing any edges. ``fingerprints`` is read twice, so it should be materialized.
    """
    if not 0 <= max_distance < cell_size.bit_length():
        raise ValueError(
            f"max_distance must lie between 0 and log2(cell_size), got {max_distance}"
        )
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    with staging(fingerprints.sparkSession) as stage:
        edges = reduce(
            DataFrame.unionByName,
            _iter_edges_by_depth(nodes, max_distance, cell_size, stage),
        )
        roots = materialize(connected_components(edges, stage))
    components = nodes.join(roots, "node", "left").select(
        "fingerprint", F.coalesce("parent", "node").alias("component_id")
    )
    return skew_join(fingerprints, components, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def _iter_edges_by_depth(
    nodes: DataFrame, max_distance: int, cell_size: int, stage: Transform
) -> Iterator[DataFrame]:
    """Assign fingerprints to cells, repeatedly split oversized cells, and yield the other cells' edges at each depth."""
    root_masks = nodes.sparkSession.range(1).select(
        _child_masks(F.lit(-1).cast("long"), max_distance + 1)
    )
    members = nodes.withColumn(
        "masks", F.lit(root_masks.first()[0]).cast("array<long>")
    )
    num_remaining = nodes.count()
    while True:
        cells = members.select(
            "node", "fingerprint", F.explode("masks").alias("mask")
        ).withColumn("pattern", F.col("fingerprint").bitwiseAND(F.col("mask")))
        cell_stats = cells.groupBy("mask", "pattern").agg(
            F.count("*").alias("size"),
            F.bit_or("fingerprint")
            .bitwiseXOR(F.bit_and("fingerprint"))
            .alias("varying"),
        )
        # A cell can get the same fingerprint from several parents, so also bound its size by its varying bits.
        oversized = stage(
            cell_stats.filter(
                F.least("size", F.pow(2.0, F.bit_count("varying"))) > cell_size
            )
        )
        splits = oversized.select(
            "mask",
            "pattern",
            _child_masks(F.col("varying"), max_distance + 1).alias("masks"),
        )
        cells_with_splits = skew_join(cells, splits, ["mask", "pattern"])
        num_groups = compute_group_count(
            cells, num_remaining * (max_distance + 1), 8 * cell_size
        )
        yield _search_cells(
            cells_with_splits.filter(F.col("masks").isNull()), num_groups, max_distance
        )
        num_remaining = oversized.agg(F.sum("size")).first()[0]
        if not num_remaining:
            return
        members = stage(
            cells_with_splits.filter(F.col("masks").isNotNull())
            .select("node", "fingerprint", "masks")
            .distinct()
        )


def _child_masks(varying_mask: Column, fanout: int) -> Column:
    """Build a cell's child masks: the bits that its members share, plus every ``fanout``-th varying bit."""
    bits = F.array(
        *[F.shiftleft(F.lit(1).cast("long"), position) for position in range(64)]
    )
    varying_bits = F.filter(bits, lambda bit: varying_mask.bitwiseAND(bit) != 0)

    def build_mask(child_idx: Column) -> Column:
        assigned_bits = F.filter(varying_bits, lambda _, idx: idx % fanout == child_idx)
        return F.aggregate(
            assigned_bits,
            F.bitwise_not(varying_mask),
            lambda acc, bit: acc.bitwiseOR(bit),
        )

    return F.transform(F.sequence(F.lit(0), F.lit(fanout - 1)), build_mask)


def _search_cells(cells: DataFrame, num_groups: int, max_distance: int) -> DataFrame:
    def find_spanning_edges(members: pa.Table) -> pa.Table:
        index = GrayIndex(
            members["fingerprint"].to_numpy().view(np.uint64),
            members["cell"].to_numpy(),
        )
        union_find = UnionFind(members["node"].to_numpy())
        for left, right in index.close_pairs(max_distance):
            union_find.merge(left, right)
        return union_find.links()

    members = cells.select(
        "node", "fingerprint", F.xxhash64("mask", "pattern").alias("cell")
    )
    return (
        members.withColumn("group", hash_group(num_groups, "cell"))
        .groupBy("group")
        .applyInArrow(find_spanning_edges, EDGES_SCHEMA)
    )


def _fingerprint_batches(batches: Batches, width: int) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        hashes, counts = _hash_shingles(Words(pc.ascii_lower(batch["text"])), width)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "fingerprint": _majority_bits(hashes, counts)}
        )


def _hash_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles and the shingle count per text."""
    counts = np.maximum(words.window_counts(width), words.counts > 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    ends = starts + np.repeat(np.minimum(words.counts, width), counts)
    data, text_offsets = get_bytes_and_offsets(words.joined())
    word_offsets = lengths_to_offsets(words.ends - words.starts + 1)
    shift = np.repeat((text_offsets - word_offsets[words.offsets])[:-1], counts)
    spans = map(
        slice,
        memoryview(word_offsets[starts] + shift),
        memoryview(word_offsets[ends] + shift - 1),
    )
    hashes = map(
        xxhash.xxh64_intdigest,
        map(data.tobytes().__getitem__, spans),
        repeat(_HASH_SEED),
    )
    return np.fromiter(hashes, "<u8", len(starts)), counts


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute the bitwise majority of each text's hashes, using one histogram per byte position."""
    bin_offsets = segment_ids(counts) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(counts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(
        2 * np.hstack(bit_counts) > counts[:, None], bitorder="little"
    ).view("<i8")
