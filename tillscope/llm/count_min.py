"""A count-min sketch (Cormode and Muthukrishnan, 2005) that distinguishes unique keys from repeated ones.

A single partition's sketch uses few of the merged sketch's cells, so it is stored in sparse form:
the 32-bit keys that identify those cells, each with a count that saturates at two.
"""

import numpy as np

# One odd multiplier per sketch row, used to hash a key to its cell in that row.
_ROW_MULTIPLIERS = (0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35)
# With this many cells per key in each row, about 1% of unique keys are falsely reported as repeated.
_CELLS_PER_KEY = 4
_MAX_ROW_BITS = 28


def merge_and_estimate(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Merge concatenated sparse sketches and estimate the total count of each key.

    The estimate is the minimum of the key's cells. Collisions only increase those, so it never undercounts.
    """
    row_bits = min((len(keys) * _CELLS_PER_KEY).bit_length(), _MAX_ROW_BITS)
    counts = counts.astype(np.uint32)
    estimates = np.full(len(keys), np.iinfo(np.uint32).max, np.uint32)
    for multiplier in _ROW_MULTIPLIERS:
        cells = ((keys * np.uint32(multiplier)) >> np.uint32(32 - row_bits)).astype(
            np.intp
        )
        row = np.zeros(1 << row_bits, np.uint32)
        np.add.at(row, cells, counts)
        np.minimum(estimates, row[cells], out=estimates)
    return estimates


def serialize_sketch(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Serialize a sparse sketch using 33 bits per key: the keys, then a bitmap marking counts greater than one."""
    return keys.astype("<u4").tobytes() + np.packbits(counts > 1).tobytes()


def from_bytes(data: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a sparse sketch with ``size`` keys into its keys and counts."""
    is_repeated = np.unpackbits(
        np.frombuffer(data, np.uint8, offset=4 * size), count=size
    )
    return np.frombuffer(data, "<u4", size), is_repeated + 1
