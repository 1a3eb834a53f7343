"""Tests for serializing columns passed between the tasks of consecutive queries."""

import numpy as np
import pyarrow as pa
import pytest

from kinfold.learning.blocks import blocks_of, serialize_array


def test_small_integers_serialize_to_one_byte_each():
    assert len(serialize_array(np.arange(1_000, dtype=np.int32) % 200)) == 1_002


@pytest.mark.parametrize(
    "parts",
    [
        [np.int32([0, 255]), np.int32([256, 70_000]), np.int32([-2, 1])],
        [np.int64([2**63 - 1]), np.int64([-(2**63)]), np.int64([])],
        [np.uint8([3]), np.uint16([3, 300])],
        [np.int8([0, 127])],
        [np.array([1.0, np.nan])],
    ],
)
def test_serialization_round_trip_preserves_values_and_dtype(parts):
    (block,) = blocks_of(
        [
            pa.record_batch({"fit": [0], "own": [serialize_array(part)]})
            for part in parts
        ],
        [None],
    )
    np.testing.assert_array_equal(block["own"], np.concatenate(parts), strict=True)
