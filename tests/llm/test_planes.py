"""Round-trip and compression tests for the byte-plane and delta encodings used for shuffle data."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cratehouse.llm.planes import (
    delta_decode,
    decode_byte_planes,
    delta_encode,
    encode_byte_planes,
)


@settings(database=None, deadline=None)
@given(st.sets(st.integers(0, 2**64 - 1)))
def test_delta_encoding_round_trips_sorted_keys(keys):
    assert delta_decode(
        delta_encode(np.array(sorted(keys), np.uint64))
    ).tolist() == sorted(keys)


@settings(database=None, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 255), st.integers(-(2**63), 2**63 - 1))))
def test_byte_plane_encoding_round_trips_records(records):
    dtype = np.dtype([("level", np.uint8), ("count", np.int64)])
    assert (
        decode_byte_planes(encode_byte_planes(np.array(records, dtype)), dtype).tolist()
        == records
    )


def test_mixed_truncated_and_full_width_keys_compress_to_under_half_size():
    hashes = np.random.default_rng(0).integers(0, 2**64, 200_000, np.uint64)
    keys = np.sort(
        np.append(hashes[:20_000] | np.uint64(1), hashes[20_000:] << np.uint64(24))
    )
    assert len(pa.compress(delta_encode(keys), "lz4")) < keys.nbytes / 2
