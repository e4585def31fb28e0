"""Vectorized word splitting and hashing over byte ranges, without creating a Python object per word."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillscope.llm.arrays import (
    binary_array,
    make_byte_mask,
    get_bytes_and_offsets,
    list_array,
    mix64,
    concat_ranges,
    translate,
)

# Byte masks for splitting: a word is a contiguous run of matching bytes.
NON_WHITESPACE = ~make_byte_mask(b" \t\n\v\f\r")
ALPHANUMERIC = make_byte_mask(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
)

# Odd multipliers that define two independent hash families.
FIRST_SEED = 0x9E3779B97F4A7C15
SECOND_SEED = 0xD6E8FEB86659FD93

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """The words in an array of texts, indexed consecutively across all texts.

    Attributes:
        data: Concatenated bytes of the padded texts.
        starts, ends: Byte range of each word in ``data``.
        offsets: Index of each text's first word, followed by the total word count.
        counts: Word count of each text.
    """

    def __init__(
        self, texts: pa.Array, word_byte_mask: np.ndarray = NON_WHITESPACE
    ) -> None:
        # Space padding separates adjacent texts and keeps an 8-byte read from anywhere in a word in bounds.
        padded = pc.binary_join_element_wise(texts.cast(pa.string()), "", " " * 8)
        self.data, self.byte_offsets = get_bytes_and_offsets(padded)
        self._edges = np.flatnonzero(
            np.diff(translate(self.data, word_byte_mask), prepend=False)
        )
        self.starts, self.ends = self._edges.reshape(-1, 2).T.copy()
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    def prefixes(self, size: int) -> np.ndarray:
        """Return the first ``size`` bytes (at most 8) of each word, packed into an integer."""
        return self._read(self.starts, np.minimum(self.ends - self.starts, size))

    def hashes(self, seed: int = FIRST_SEED) -> np.ndarray:
        """Return a 64-bit hash of each word, computed by summing the hashes of its 8-byte chunks."""

        def hash_chunks(
            positions: np.ndarray, remaining_bytes: np.ndarray
        ) -> np.ndarray:
            return mix64(
                self._read(positions, np.minimum(remaining_bytes, 8))
                ^ (remaining_bytes.view(np.uint64) * np.uint64(seed))
            )

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_chunk_counts)
        chunk_starts = self.starts[word_indices] + 8 * concat_ranges(
            1, extra_chunk_counts
        )
        np.add.at(
            hashes,
            word_indices,
            hash_chunks(chunk_starts, self.ends[word_indices] - chunk_starts),
        )
        return hashes

    def window_counts(self, width: int) -> np.ndarray:
        """Return the number of sliding windows of ``width`` words (n-grams) in each text."""
        return np.maximum(self.counts - width + 1, 0)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the index of the first word in each window of ``width`` words."""
        return concat_ranges(self.offsets[:-1], self.window_counts(width))

    def window_hashes(self, width: int, seed: int = FIRST_SEED) -> np.ndarray:
        """Return a 64-bit polynomial rolling hash of each window. The cost is independent of ``width``."""
        word_count = len(self.starts)
        if word_count < width:
            return np.empty(0, np.uint64)
        prefix_sums = np.zeros(word_count + 1, np.uint64)
        np.cumsum(
            self.hashes(seed) * np.full(word_count, seed, np.uint64).cumprod(),
            out=prefix_sums[1:],
        )
        inverse_powers = np.full(
            word_count - width + 1, pow(seed, -1, 1 << 64), np.uint64
        ).cumprod()
        return mix64(
            ((prefix_sums[width:] - prefix_sums[:-width]) * inverse_powers)[
                self.window_starts(width)
            ]
        )

    def joined(self, keep_mask: np.ndarray | None = None) -> pa.Array:
        """Join each text's words with single spaces, optionally filtering them by ``keep_mask``."""
        word_indices = (
            np.arange(len(self.starts))
            if keep_mask is None
            else np.flatnonzero(keep_mask)
        )
        words_and_separators = binary_array(
            self.data, np.append(self._edges, len(self.data)), pa.string()
        )
        words_by_text = list_array(
            words_and_separators.take(2 * word_indices),
            np.searchsorted(word_indices, self.offsets),
        )
        return pc.binary_join(words_by_text, " ")

    def _read(self, positions: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(
            (max(len(self.data) - 7, 0),), "<u8", self.data, strides=(1,)
        )
        return uint64_view[positions] & _LOW_BYTE_MASKS[sizes]
