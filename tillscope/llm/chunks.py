"""Cache tokenization so that each distinct word is tokenized once per task.

A small set of words makes up most of a corpus. Texts are split into *chunks* at boundaries that no token
can cross, and only chunks missing from the task's cache are passed to the tokenizer.
"""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa

from tillscope.llm.arrays import (
    Batches,
    binary_array,
    get_bytes_and_offsets,
    slice_batches,
)

# Every lookup rehashes the cached chunks, so use large slices to amortize the cost.
_LOOKUP_BYTES = 1 << 22
_MEMO_BYTES = 1 << 23


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def slice_for_lookup(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield a task's rows in slices sized for :class:`ChunkCache` lookups."""
    yield from slice_batches(batches, size=_LOOKUP_BYTES)
    # The worker is reused across tasks, so release the hash table memory that Arrow would otherwise retain.
    pa.default_memory_pool().release_unused()


def split_into_chunks(
    texts: pa.Array, find_splits: Callable[[np.ndarray], np.ndarray]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks; return all chunks and the offsets that delimit each text's chunks.

    ``find_splits`` takes the concatenated bytes of all texts and returns the positions where a chunk may start.
    """
    data, text_offsets = get_bytes_and_offsets(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[find_splits(data)] = True
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return binary_array(data, chunk_offsets, pa.string()), np.searchsorted(
        chunk_offsets, text_offsets
    )


class ChunkCache:
    """Memoize a function of chunks, caching results for the first few megabytes of distinct chunks."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array]) -> None:
        self._compute = compute
        self._chunks = pa.array([], pa.string())
        self._results = compute(self._chunks)

    def __call__(self, chunks: pa.Array) -> pa.Array:
        num_cached = len(self._chunks)
        encoded = pa.concat_arrays([self._chunks, chunks]).dictionary_encode()
        results = pa.concat_arrays(
            [self._results, self._compute(encoded.dictionary[num_cached:])]
        )
        num_retained = int(
            np.searchsorted(
                get_bytes_and_offsets(encoded.dictionary)[1][1:], _MEMO_BYTES
            )
        )
        self._chunks, self._results = (
            encoded.dictionary[:num_retained],
            results[:num_retained],
        )
        return results.take(encoded.indices[num_cached:])
