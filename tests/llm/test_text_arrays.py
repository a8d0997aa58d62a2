"""Hashes over byte arrays against plain-Python versions."""

import numpy as np
import pytest

from landline.llm.text_arrays import byte_hash, winnow


@pytest.mark.parametrize("size", [0, 1, 6, 7, 8, 300])
def test_hashes_of_every_place(size):
    hashes = byte_hash(np.random.default_rng(size).integers(0, 3, size, dtype=np.uint8))
    places = np.arange(size)
    assert hashes.every(7).tolist() == hashes.spans(places, np.minimum(places + 7, size)).tolist()


@pytest.mark.parametrize("kind", [np.uint32, np.uint64])
@pytest.mark.parametrize("size", [0, 3, 8, 200])
def test_winnow(kind, size):
    dealt = np.random.default_rng(size)
    hashes, valid = dealt.integers(0, 50, size).astype(kind), dealt.random(size) < 0.7
    odd = [int(h) | 1 for h in hashes]
    smallest = [min(odd[i : i + 8]) if valid[i] else 0 for i in range(size)]
    picked = [any(smallest[i] == odd[p] for i in range(max(0, p - 7), p + 1)) for p in range(size)]
    got_picked, got_smallest = winnow(hashes, valid, 8)
    assert got_picked.tolist() == picked
    assert got_smallest.tolist() == smallest
    assert got_smallest.dtype == kind
