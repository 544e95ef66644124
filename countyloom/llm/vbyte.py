"""Stream VByte: unsigned 32-bit integers in one to four bytes each, with separate control bytes.

A control byte holds the byte lengths of four integers, two bits each, and the data stream holds
only their significant bytes (Lemire, Kurz and Rupp, "Stream VByte", 2018). One lookup per control
byte gives which of 16 bytes are stored, so encoding and decoding are a lookup and a masked copy.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from countyloom.llm.batches import lengths_to_offsets, segment_sums

# For each control byte, the byte lengths of its four integers and which of their bytes are stored.
_VALUE_LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
_STORED_BYTE_MASKS = (np.arange(4) < _VALUE_LENGTHS[:, :, None]).reshape(256, 16)
_DATA_BYTES = _VALUE_LENGTHS.sum(axis=1).astype(np.uint8)


class EncodedStreams(NamedTuple):
    """Encoded sequences, each zero-padded to whole control bytes so it decodes independently."""

    control: np.ndarray
    data: np.ndarray

    def offsets(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the control and data stream offsets for sequences of the given lengths."""
        control_offsets = lengths_to_offsets((lengths + 3) // 4)
        return control_offsets, lengths_to_offsets(
            segment_sums(_DATA_BYTES.take(self.control), control_offsets)
        )


def _value_mask(lengths: np.ndarray) -> np.ndarray:
    """Return a mask over the padded sequences that is true for values and false for padding."""
    run_lengths = np.column_stack([lengths, -lengths % 4]).ravel()
    return np.repeat(np.tile([True, False], len(lengths)), run_lengths)


def encode(values: np.ndarray, lengths: np.ndarray) -> EncodedStreams:
    """Encode sequences of the given lengths that are concatenated in `values`."""
    is_value = _value_mask(lengths)
    padded = np.zeros(len(is_value), "<u4")
    padded[is_value] = values
    length_codes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = (
        length_codes[0::4]
        | length_codes[1::4] << 2
        | length_codes[2::4] << 4
        | length_codes[3::4] << 6
    )
    return EncodedStreams(
        control,
        padded.view(np.uint8).compress(
            _STORED_BYTE_MASKS.take(control, axis=0).ravel()
        ),
    )


def decode(streams: EncodedStreams, lengths: np.ndarray) -> np.ndarray:
    """Decode sequences of the given lengths into one concatenated array."""
    padded = np.zeros(16 * len(streams.control), np.uint8)
    padded[np.flatnonzero(_STORED_BYTE_MASKS.take(streams.control, axis=0))] = (
        streams.data
    )
    return padded.view("<u4")[_value_mask(lengths)]
