"""Stream VByte: variable-length integers with separate control bytes (Lemire, Kurz and Rupp, 2018).

Each value takes one to four little-endian data bytes. Its length minus one is stored in a two-bit
field of a control byte. Each control byte covers four values, with the first in the lowest bits.
"""

import numpy as np

from ordermart.llm import arrays

# Lookup tables by control byte: the lengths, offsets, total size and masks of its four values.
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
_OFFSETS = np.cumsum(_LENGTHS, axis=1) - _LENGTHS
_GROUP_BYTES = _LENGTHS.sum(axis=1)
_VALUE_MASKS = ((1 << 8 * _LENGTHS) - 1).astype(np.uint32)
_BYTE_MASKS = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)


def control_size(count: int) -> int:
    """Return the number of control bytes needed for `count` values."""
    return (count + 3) // 4


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned 32-bit values, returning the control bytes and data bytes."""
    groups = np.zeros((control_size(len(values)), 4), "<u4")
    groups.ravel()[: len(values)] = values
    fields = sum((groups >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = fields[:, 0] | fields[:, 1] << 2 | fields[:, 2] << 4 | fields[:, 3] << 6
    data = (
        groups.ravel()
        .view(np.uint8)
        .compress(_BYTE_MASKS.take(control, axis=0).ravel())
    )
    return control, data[: len(data) - (groups.size - len(values))]


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode `count` values from the control and data bytes produced by `encode`."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint32_windows = np.ndarray(len(data) + 4, "<u4", padded, strides=(1,)).copy()
    offsets = _OFFSETS.take(control, axis=0)
    offsets += arrays.lengths_to_offsets(_GROUP_BYTES.take(control))[:-1, None]
    return (uint32_windows.take(offsets) & _VALUE_MASKS.take(control, axis=0)).ravel()[
        :count
    ]
