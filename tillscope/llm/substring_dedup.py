"""Cross-document substring deduplication with a count-min sketch prefilter.

Documents are hash-partitioned into *blocks*, and the window hash space is partitioned into *shards*. Both
counts scale with the corpus, so the sketch never saturates and is neither collected nor broadcast.

1. Each block builds a sketch of its windows. Each shard merges its part of all sketches and tells each
   block which of its windows are duplicate candidates. There may be false positives, but no false negatives.
2. Each block sends only its candidates, with the smallest ``doc_id`` for each. The shards group them by
   128-bit fingerprint and flag those that occur in an earlier document in another block.
3. Each block removes the words covered by duplicate windows.

Windows are deduplicated within a block before sending, so a passage in every document is not a hot key.
Requests are batched into one row per block and shard, and responses use one bit per window.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm import count_min
from tillscope.llm.arrays import (
    list_array,
    lengths_to_offsets,
    segment_ids,
    run_start_mask,
    slice_batches,
)
from tillscope.llm.documents import (
    compute_group_count,
    hash_group,
    estimate_row_bytes,
    select_texts,
)
from tillscope.llm.words import FIRST_SEED, SECOND_SEED, Words

_MIN_BLOCK_BYTES = 1 << 23
_MIN_BYTES_PER_REQUEST = 100

_REQUESTS_SCHEMA = "block BIGINT, shard BIGINT, size BIGINT, payload BINARY"
_RESPONSES_SCHEMA = (
    "block BIGINT, shard BIGINT, size BIGINT, bits BINARY, exact BOOLEAN"
)
_SPANS_TYPE = "ARRAY<STRUCT<start BIGINT, end BIGINT>>"
_RESULT_SCHEMA = f"doc_id BIGINT, n_words BIGINT, n_removed BIGINT, text STRING, removed {_SPANS_TYPE}"

# A window's 128-bit fingerprint and the first document in the block that contains it.
_OCCURRENCE_DTYPE = np.dtype([("high", "<u8"), ("low", "<u8"), ("doc_id", "<i8")])


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 50, block_bytes: int | None = None
) -> DataFrame:
    """Remove every run of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalisation. Windows are matched against the
    original input, so the first document containing a passage keeps it, including any repeats. Rows with the
    same ``doc_id`` are not deduplicated against each other. Texts shorter than ``window`` keep all their words.

    Args:
        block_bytes: Approximate bytes of text held by one task at a time and covered by one shard. A task
            needs about 20 times this much memory. Defaults to 8 MB for up to about 700 GB of text, then
            grows with the square root of the corpus size (100 MB at 100 TB), so that each block still has
            about a dozen windows per shard.

    Returns:
        Per row: ``doc_id``, ``n_words``, ``n_removed``, ``text`` (the remaining words, joined by spaces)
        and ``removed`` (the removed word index ranges, zero-based and end-exclusive).
    """
    if window < 1:
        raise ValueError(f"a window needs at least one word, got {window}")
    texts = select_texts(docs)
    total_bytes = texts.agg(F.sum(estimate_row_bytes(F.col("text")))).first()[0] or 0
    block_bytes = block_bytes or max(
        _MIN_BLOCK_BYTES, math.isqrt(_MIN_BYTES_PER_REQUEST * total_bytes)
    )
    block_count = compute_group_count(texts, total_bytes, block_bytes)
    passes = _BlockPasses(window, shard_bits=(block_count - 1).bit_length())

    # All three passes reuse this shuffle of the texts.
    blocks = (
        texts.withColumn("block", hash_group(block_count, "doc_id"))
        .repartition("block")
        .groupBy("block")
    )
    sketches = blocks.applyInArrow(lambda block: passes.sketch(block), _REQUESTS_SCHEMA)
    estimates = sketches.groupBy("shard").applyInArrow(
        _estimate_repeats, _RESPONSES_SCHEMA
    )
    candidates = blocks.cogroup(estimates.groupBy("block")).applyInArrow(
        lambda block, responses: passes.claim(block, responses), _REQUESTS_SCHEMA
    )
    exact_results = candidates.groupBy("shard").applyInArrow(
        _find_earlier_occurrences, _RESPONSES_SCHEMA
    )
    return blocks.cogroup(
        estimates.unionByName(exact_results).groupBy("block")
    ).applyInArrow(
        lambda block, responses: passes.cut(block, responses), _RESULT_SCHEMA
    )


@dataclass(frozen=True)
class _BlockPasses:
    """Per-block logic for the three passes. Requests are sorted, so they do not depend on row order."""

    window: int
    shard_bits: int

    def sketch(self, block: pa.Table) -> pa.Table:
        keys, counts = np.unique(
            self._keys(self._hashes(_split_block_words(block), FIRST_SEED)),
            return_counts=True,
        )
        return _build_requests(
            block,
            keys,
            lambda span: count_min.serialize_sketch(keys[span], counts[span]),
        )

    def claim(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        _, candidates = self._suspects(block, _split_block_words(block), responses)
        earliest, _ = _find_first_occurrences(candidates)
        return _build_requests(
            block, self._keys(earliest["high"]), lambda span: earliest[span].tobytes()
        )

    def cut(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        batches = _split_block_words(block)
        is_candidate, candidates = self._suspects(block, batches, responses)
        earliest, group_ids = _find_first_occurrences(candidates)
        is_duplicate = np.zeros_like(is_candidate)
        has_earlier_in_block = earliest["doc_id"][group_ids] < candidates["doc_id"]
        is_duplicate[is_candidate] = (
            has_earlier_in_block
            | _unpack_response_bits(responses, exact=True)[group_ids]
        )
        bounds = lengths_to_offsets(
            [words.window_counts(self.window).sum() for words in batches]
        )
        results = [
            self._without(words, is_duplicate[start:end])
            for words, (start, end) in zip(batches, pairwise(bounds))
        ]
        return pa.concat_tables(results).add_column(0, "doc_id", block["doc_id"])

    def _hashes(self, batches: list[Words], seed: int) -> np.ndarray:
        return np.concatenate(
            [words.window_hashes(self.window, seed) for words in batches]
        )

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        """Return the leading bits of each hash: the shard id followed by the 32-bit sketch key."""
        return hashes >> np.uint64(32 - self.shard_bits)

    def _suspects(
        self, block: pa.Table, batches: list[Words], responses: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the windows flagged as duplicate candidates, and an occurrence record per candidate."""
        high = self._hashes(batches, FIRST_SEED)
        keys = self._keys(high)
        sorted_keys = np.sort(keys)
        candidate_keys = sorted_keys[run_start_mask(sorted_keys)][
            _unpack_response_bits(responses, exact=False)
        ]
        is_candidate = np.asarray(pc.is_in(keys, pa.array(candidate_keys)))
        window_counts = np.concatenate(
            [words.window_counts(self.window) for words in batches]
        )
        candidates = np.empty(is_candidate.sum(), _OCCURRENCE_DTYPE)
        candidates["high"] = high[is_candidate]
        candidates["low"] = self._hashes(batches, SECOND_SEED)[is_candidate]
        candidates["doc_id"] = np.repeat(block["doc_id"].to_numpy(), window_counts)[
            is_candidate
        ]
        return is_candidate, candidates

    def _without(self, words: Words, is_duplicate: np.ndarray) -> pa.Table:
        """Remove the words covered by duplicate windows and return the result columns for the batch."""
        window_starts = words.window_starts(self.window)[is_duplicate]
        coverage_deltas = np.zeros(len(words.starts) + 1, np.int32)
        coverage_deltas[window_starts] = 1
        coverage_deltas[window_starts + self.window] -= 1
        is_removed = coverage_deltas.cumsum()[:-1] > 0
        removed_idx = np.flatnonzero(is_removed)
        text_idx = segment_ids(words.counts)[removed_idx]
        run_starts = np.flatnonzero(
            run_start_mask(text_idx, removed_idx - np.arange(len(removed_idx)))
        )
        starts = removed_idx[run_starts] - words.offsets[text_idx[run_starts]]
        spans = pa.StructArray.from_arrays(
            [starts, starts + np.diff(run_starts, append=len(removed_idx))],
            ["start", "end"],
        )
        return pa.table(
            {
                "n_words": words.counts,
                "n_removed": np.bincount(text_idx, minlength=len(words.counts)),
                "text": words.joined(~is_removed),
                "removed": list_array(
                    spans, np.searchsorted(removed_idx[run_starts], words.offsets)
                ),
            }
        )


def _split_block_words(block: pa.Table) -> list[Words]:
    return [Words(batch["text"]) for batch in slice_batches(block.to_batches())]


def _find_first_occurrences(occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the earliest occurrence per fingerprint, sorted by fingerprint, and each input's index into them."""
    order = np.lexsort((occurrences["doc_id"], occurrences["low"], occurrences["high"]))
    is_first = run_start_mask(occurrences["high"][order], occurrences["low"][order])
    group_ids = np.empty(len(occurrences), np.int64)
    group_ids[order] = is_first.cumsum() - 1
    return occurrences[order[is_first]], group_ids


def _estimate_repeats(questions: pa.Table) -> pa.Table:
    sketches = map(
        count_min.from_bytes,
        questions["payload"].to_pylist(),
        questions["size"].to_pylist(),
    )
    keys, counts = map(np.concatenate, zip(*sketches))
    return _build_responses(
        questions, count_min.merge_and_estimate(keys, counts) > 1, exact=False
    )


def _find_earlier_occurrences(questions: pa.Table) -> pa.Table:
    occurrences = np.frombuffer(
        b"".join(questions["payload"].to_pylist()), _OCCURRENCE_DTYPE
    )
    earliest, group_ids = _find_first_occurrences(occurrences)
    return _build_responses(
        questions, earliest["doc_id"][group_ids] < occurrences["doc_id"], exact=True
    )


def _build_requests(
    block: pa.Table, keys: np.ndarray, serialize_slice: Callable[[slice], bytes]
) -> pa.Table:
    """Split the sorted ``keys`` by shard and build one request row with the payload for each slice."""
    shards = (keys >> np.uint64(32)).astype(np.int64)
    bounds = np.append(np.flatnonzero(run_start_mask(shards)), len(keys))
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(bounds) - 1),
            "shard": shards[bounds[:-1]],
            "size": np.diff(bounds),
            "payload": pa.array(
                [serialize_slice(slice(*span)) for span in pairwise(bounds)],
                pa.binary(),
            ),
        }
    )


def _build_responses(questions: pa.Table, bits: np.ndarray, exact: bool) -> pa.Table:
    """Build one response row per request row, packing one bit per requested window."""
    bounds = lengths_to_offsets(questions["size"].to_numpy())
    packed = pa.array(
        [np.packbits(bits[start:end]).tobytes() for start, end in pairwise(bounds)],
        pa.binary(),
    )
    responses = questions.drop_columns("payload").append_column("bits", packed)
    return responses.append_column("exact", pa.repeat(exact, len(packed)))


def _unpack_response_bits(responses: pa.Table, exact: bool) -> np.ndarray:
    """Unpack a block's responses for one pass into a boolean array, in request order."""
    rows = responses.filter(pc.equal(responses["exact"], exact)).sort_by("shard")
    bitmaps = zip(rows["bits"].to_pylist(), rows["size"].to_pylist())
    unpacked = [
        np.unpackbits(np.frombuffer(bits, np.uint8), count=size)
        for bits, size in bitmaps
    ]
    return np.concatenate([np.empty(0, np.uint8), *unpacked]).view(bool)
