"""Stream VByte: 32-bit integers in one to four bytes each, with lengths in separate control bytes.

The layout follows Lemire, Kurz and Rupp, "Stream VByte: Faster Byte-Oriented Integer
Compression" (2018). Each control byte holds four 2-bit codes (length minus one), starting from the
least significant bits. The data bytes are little-endian.
"""

import numpy as np

_SHIFTS = np.arange(0, 8, 2)

# For each control byte, a mask of which of its four integers' 16 bytes are stored.
_STORED_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None] >> _SHIFTS & 3)[..., None]
).reshape(256, 16)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned 32-bit integers as control bytes and data bytes."""
    values = np.ascontiguousarray(values, "<u4")
    codes = np.zeros(4 * control_size(len(values)), np.uint8)
    for limit in (0xFF, 0xFFFF, 0xFFFFFF):
        codes[: len(values)] += values > limit
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    return control, values.view(np.uint8)[_stored_byte_indices(control, len(values))]


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode ``count`` integers from the output of :func:`encode`."""
    values = np.zeros(count, "<u4")
    values.view(np.uint8)[_stored_byte_indices(control, count)] = data
    return values


def control_size(count: int) -> int:
    """Return the number of control bytes needed for ``count`` integers."""
    return (count + 3) // 4


def _stored_byte_indices(control: np.ndarray, count: int) -> np.ndarray:
    return np.flatnonzero(_STORED_BYTE_MASKS.take(control, axis=0).ravel()[: 4 * count])
