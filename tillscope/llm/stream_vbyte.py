"""Stream VByte codec (Lemire, Kurz and Rupp, 2018): encodes unsigned 32-bit integers in 1 to 4 bytes each.

Lengths are stored separately from the data as 2-bit codes, four per control byte, starting at the least
significant bits. Data bytes are little-endian. The last group of four is zero-padded.
"""

import numpy as np

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
# Maps each control byte to a mask of which of its four integers' 16 bytes are stored.
_STORED_BYTE_MASKS = (
    np.arange(4) <= ((np.arange(256)[:, None] >> _SHIFTS) & 3)[:, :, None]
).reshape(256, 16)


def control_size(count: int) -> int:
    """Return the number of control bytes needed for ``count`` integers."""
    return (count + 3) // 4


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode integers and return the control bytes and the data bytes."""
    padded = np.zeros(4 * control_size(len(values)), "<u4")
    padded[: len(values)] = values
    length_codes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = sum(length_codes[i::4] << shift for i, shift in enumerate(_SHIFTS))
    return control, np.compress(
        _STORED_BYTE_MASKS.take(control, axis=0).ravel(), padded.view(np.uint8)
    )


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode ``count`` integers from the output of :func:`encode`."""
    values = np.zeros(16 * len(control), np.uint8)
    values[np.flatnonzero(_STORED_BYTE_MASKS.take(control, axis=0))] = data
    return values.view("<u4")[:count]
