"""Texts as numpy arrays: word spans and rolling hashes over whole Arrow columns.

A column is cut into slices of about a megabyte. A slice is one byte array plus the offsets of its
documents, so every step below is a handful of numpy passes instead of a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SPACE_BYTES = bytes([0x20, *range(0x09, 0x0E)])

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20250101).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into ``(first row, bytes, document offsets)``; NULL is an empty text.

    A slice holds whole documents: as many as fit into ``limit`` bytes, or a single longer one.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def byte_class(separators: bytes) -> np.ndarray:
    """A 256-entry table that is True for bytes of words and False for ``separators``."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


def word_spans(data: np.ndarray, documents: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each document's first word (plus the total)."""
    inside = np.concatenate([is_word[data], [False]])
    edges = documents[1:-1]
    before = np.concatenate([[False], inside[:-1]])
    before[edges] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.concatenate([inside[1:], [False]])
    after[edges[edges > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, documents)


def _tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverse_powers
    if len(_powers) <= size:
        length = 1 << int(size).bit_length()
        with np.errstate(over="ignore"):
            for name, base in (("_powers", _BASE), ("_inverse_powers", _INVERSE)):
                table = np.full(length, base, np.uint64)
                table[0] = 1
                globals()[name] = np.multiply.accumulate(table)
    return _powers, _inverse_powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all of their bits."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


class RollingHash:
    """Hashes of arbitrary spans of one sequence of 64-bit values, each in constant time."""

    def __init__(self, values: np.ndarray):
        powers, _ = _tables(len(values))
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.multiply(values, powers[: len(values)], out=self.sums[1:])
        np.cumsum(self.sums[1:], out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        _, inverse = _tables(len(self.sums))
        return mix((self.sums[ends] - self.sums[starts]) * inverse[starts])

    def every(self, width: int) -> np.ndarray:
        """Hashes of the spans of ``width`` values that start at each place; the last ones end with the sequence."""
        _, inverse = _tables(len(self.sums))
        count = len(self.sums) - 1
        whole = max(count - width + 1, 0)
        hashes = np.empty(count, np.uint64)
        np.subtract(self.sums[width:], self.sums[:whole], out=hashes[:whole])
        np.subtract(self.sums[-1], self.sums[whole:-1], out=hashes[whole:])
        return mix(np.multiply(hashes, inverse[:count], out=hashes))


def byte_hash(data: np.ndarray) -> RollingHash:
    return RollingHash(_BYTE_VALUES[data])


def sliding(values: np.ndarray, width: int, reduce: np.ufunc, fill: int) -> np.ndarray:
    """``reduce`` over ``values[i : i + width]`` for every i (missing values are ``fill``).

    ``width`` is a power of two: each pass doubles the span covered.
    """
    step = 1
    while step < width:
        covered = np.empty_like(values)
        inside = max(len(values) - step, 0)
        reduce(values[:inside], values[step:], out=covered[:inside])
        reduce(values[inside:], values.dtype.type(fill), out=covered[inside:])
        values = covered
        step *= 2
    return values


def winnow(hashes: np.ndarray, valid: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Pick the smallest hash of every valid window of ``width`` consecutive hashes.

    ``valid[i]`` says whether the window that starts at i lies inside one document. Returns the mask
    of picked positions and each window's smallest hash (0 where invalid). The pick depends on the
    window's content alone, so equal windows pick equal places.
    """
    hashes = hashes | hashes.dtype.type(1)
    smallest = sliding(hashes, width, np.minimum, np.iinfo(hashes.dtype).max) * valid
    largest_before = sliding(smallest[::-1], width, np.maximum, 0)[::-1]
    return largest_before == hashes, smallest


def as_signed(values: np.ndarray) -> np.ndarray:
    """64-bit hashes as Spark's bigint."""
    return np.ascontiguousarray(values).view(np.int64)


def first_of_each(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each row is the first with its combination of ``keys``, and how often that occurs."""
    order = np.lexsort((np.arange(len(keys[0])), *keys))
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.logical_or.reduce([k[order][1:] != k[order][:-1] for k in keys])
    sizes = np.diff(np.append(np.flatnonzero(new), len(order)))
    first, copies = np.empty(len(order), bool), np.empty(len(order), np.int64)
    first[order], copies[order] = new, np.repeat(sizes, sizes)
    return first, copies
